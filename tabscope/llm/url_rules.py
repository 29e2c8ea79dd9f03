"""Allow and block rules on host and path prefixes, by a sort-merge range join.

A host's labels are reversed, so a rule's host is a prefix of all hosts that it
covers and the covered addresses form one interval of the sorted order. Both
sides are dealt to the same ranges and sorted; one sweep per range keeps a stack
of the rules whose interval holds the current address.
"""

from __future__ import annotations

import bisect
import re

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Host, path prefix and verdict of the rules applied by default.
DEFAULT_RULES = [
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
]

#: At most about this many sampled addresses decide where the ranges begin.
BOUNDARY_SAMPLE = 10_000

_ADDRESS = re.compile(r"://([^/?#]*)([^?#]*)", re.S)
_FOLD = {c: c + 32 for c in range(65, 91)}
_END = "\x00"  # ends each label and sorts below all other characters


def split_url(url: str | None) -> tuple[str, str]:
    """Host, with A-Z lower-cased, and path; both empty without ``://``."""
    found = _ADDRESS.search(url) if url else None
    return (found[1].translate(_FOLD), found[2]) if found else ("", "")


def host_key(host: str) -> str:
    return "".join(label + _END for label in reversed(host.split(".")))


def _sweep(frames):
    """Rows sorted by range and key, rules before addresses: the longest fitting rule of each address."""
    part, stack = None, []
    for frame in frames:
        out = []
        for row in frame.itertuples(index=False):
            if row.part != part:
                part, stack = row.part, []
            while stack and not row.key.startswith(stack[-1][0]):
                stack.pop()
            if row.is_rule:
                if not stack or stack[-1][0] != row.key:
                    stack.append((row.key, row.host, {}))
                paths = stack[-1][2]
                paths[row.path] = min(row.verdict, paths.get(row.path, row.verdict), key=["block", "allow"].index)
                continue
            best = None
            for _, host, paths in stack:
                if row.host != host and not row.host.endswith("." + host):
                    continue
                for n in {len(p) for p in paths} if len(paths) > 8 else map(len, paths):
                    if (verdict := paths.get(row.path[:n])) and (best is None or len(host) + n >= len(best[0])):
                        best = (host + row.path[:n], verdict)
            out.append((row.id, row.host, row.path, *(best or (None, None))))
        yield pd.DataFrame(out, columns=["id", "host", "path", "rule", "verdict"])


def judge_urls(pages: DataFrame, rules: DataFrame, id_col: str = "page_id", url_col: str = "url",
               default: str = "allow") -> DataFrame:
    """One row per page: id, host, path, the longest rule that fits, and its verdict.

    ``rules`` has the columns host, path and verdict (allow or block). A rule fits
    its host and all subdomains if the page's path starts with the rule's. Without
    a fitting rule ``rule`` is null and the verdict is ``default``. If a rule is
    given with both verdicts, block holds. Rules with a null or an empty host are
    ignored. Null urls and urls without ``://`` have an empty host and path.
    """
    spark = pages.sparkSession
    urls = pages.select(F.col(id_col).cast("string").alias("id"), F.col(url_col).alias("url"))
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    share = min(1.0, BOUNDARY_SAMPLE / max(1, urls.count()))
    salt = F.pmod(F.xxhash64("url", "id"), F.lit(1 << 20))
    seen = sorted((host_key(split_url(u)[0]), s) for u, s in
                  urls.select("url", salt).sample(share, seed=1).limit(2 * BOUNDARY_SAMPLE).collect())
    bounds = [seen[len(seen) * k // parts] for k in range(1, parts)] if seen else []

    def place_urls(frames):
        for frame in frames:
            split = [split_url(u) for u in frame.url]
            keys = [host_key(h) for h, _ in split]
            yield pd.DataFrame({
                "part": [bisect.bisect_right(bounds, at) for at in zip(keys, frame.salt, strict=True)],
                "key": keys, "is_rule": False, "host": [h for h, _ in split],
                "path": [p for _, p in split], "verdict": None, "id": frame.id})

    def place_rules(frames):
        for frame in frames:
            rows = [(part, key, True, host, path, verdict, None)
                    for host, path, verdict in frame.itertuples(index=False)
                    for key in [host_key(host)]
                    for part in range(bisect.bisect_right(bounds, (key, -1)),
                                      bisect.bisect_right(bounds, (key + chr(0x10FFFF), 0)) + 1)]
            yield pd.DataFrame(rows, columns=["part", "key", "is_rule", "host", "path", "verdict", "id"])

    kind = pages.schema[id_col].dataType.simpleString()
    schema = "part int, key string, is_rule boolean, host string, path string, verdict string, id string"
    known = rules.where("host <> '' and path is not null").select(F.lower("host"), "path", "verdict")
    events = urls.withColumn("salt", salt).mapInPandas(place_urls, schema).union(known.mapInPandas(place_rules, schema))
    judged = (events.repartition(parts, "part").sortWithinPartitions("part", "key", F.desc("is_rule"))
              .mapInPandas(_sweep, "id string, host string, path string, rule string, verdict string"))
    return judged.select(F.col("id").cast(kind).alias(id_col), "host", "path", "rule",
                         F.coalesce("verdict", F.lit(default)).alias("verdict"))


def judge_page_urls(spark: SparkSession, base_dir: str) -> DataFrame:
    """The verdict of the default rules on every page's url."""
    rules = spark.createDataFrame(DEFAULT_RULES, "host string, path string, verdict string")
    return judge_urls(spark.read.parquet(f"{base_dir}/pages.parquet"), rules)
