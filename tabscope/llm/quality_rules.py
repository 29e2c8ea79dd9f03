"""Learned decision lists over text statistics, in DataFrame functions only.

Sequential covering learns the list: a rule grows one threshold at a time until
it covers hardly any good text, is pruned on rows held back for that, and the
rows it covers are set aside before the next rule grows. The finished list is an
ordered Spark conditional expression.
"""

from __future__ import annotations

from functools import reduce
from math import log2
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"

#: Ratios that the rules may test, from the statistics of text_statistics.
FEATURES = {
    "word_length": "word_chars / n_words",
    "symbol_rate": "n_symbols / n_words",
    "shout_rate": "n_shouts / n_words",
    "capital_rate": "n_capitals / word_chars",
    "repeat_rate": "n_repeat_words / n_words",
    "duplicate_line_rate": "n_dup_lines / n_words",
}

MAX_RULES, MAX_CONDITIONS, QUANTILES = 8, 4, 24
#: A rule must reject this share of bad among what it rejects, on the rows held back.
LEAST_PRECISION = 0.95


class Condition(NamedTuple):
    """One threshold on one feature; ``above`` includes the threshold itself."""

    feature: str
    above: bool
    threshold: float

    def column(self) -> Column:
        value = F.col(self.feature)
        return value >= self.threshold if self.above else value < self.threshold


Rule = list[Condition]


def holds(rule: Rule) -> Column:
    return reduce(lambda x, y: x & y, (c.column() for c in rule))


def _length_without(pattern: str) -> Column:
    return F.length("text") - F.length(F.regexp_replace("text", pattern, ""))


def text_statistics(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row: the id and counts over the whole text; null counts as empty.

    n_words; word_chars, code points in words; n_symbols, characters of #*$%&|<>;
    n_shouts, exclamation marks; n_capitals, letters A-Z; n_dup_lines, lines with a
    word that equal an earlier line; n_repeat_words, words inside any three-word
    run that occurs twice or more in the text, its first occurrence included.
    """
    df = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    df = df.select(
        "id", F.regexp_extract_all("text", F.lit(WORD), F.lit(0)).alias("words"),
        F.length(F.regexp_replace("text", r"[\x20\x09-\x0D]+", "")).cast("long").alias("word_chars"),
        _length_without("[" + SYMBOLS + "]+").cast("long").alias("n_symbols"),
        _length_without("!+").cast("long").alias("n_shouts"),
        _length_without("[A-Z]+").cast("long").alias("n_capitals"),
        F.filter(F.split("text", "\n"), lambda x: x.rlike(WORD)).alias("lines"))
    df = df.select(
        "id", "word_chars", "n_symbols", "n_shouts", "n_capitals",
        F.size("words").cast("long").alias("n_words"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        # hashes of all three-word runs, by position
        F.slice(F.transform("words", lambda w, i: F.xxhash64(w, F.get("words", i + 1), F.get("words", i + 2))),
                F.lit(1), F.greatest(F.size("words") - 2, F.lit(0))).alias("runs"))
    # The low bits of each hash give way to its position, so that plain sorted
    # longs bring equal runs together; the full hashes then confirm neighbours.
    df = df.withColumn("mask", F.expr("shiftleft(1L, length(bin(size(runs)))) - 1"))
    df = df.withColumn("sorted", F.sort_array(F.transform(
        "runs", lambda h, i: h.bitwiseAND(F.bitwise_not("mask")).bitwiseOR(i.cast("long")))))
    run_at = lambda x: F.get("runs", x.bitwiseAND(F.col("mask")).cast("int"))
    same = lambda x, y: (x.bitwiseXOR(y) <= F.col("mask")) & (x.bitwiseXOR(y) >= 0) & (run_at(x) == run_at(y))
    repeated = F.filter("sorted", lambda x, k: F.coalesce(same(x, F.get("sorted", k + 1)), F.lit(False)) | (
        (k > 0) & F.coalesce(same(x, F.get("sorted", F.greatest(k - 1, F.lit(0)))), F.lit(False))))
    df = df.withColumn("places", F.sort_array(F.transform(repeated, lambda x: x.bitwiseAND(F.col("mask")))))
    covered = F.aggregate(
        F.transform("places", lambda p, k: F.least(F.lit(3), F.coalesce(F.get("places", k + 1), p + 3) - p)),
        F.lit(0).cast("long"), lambda total, x: total + x)
    return df.select(F.col("id").alias(id_col), "n_words", "word_chars", "n_symbols", "n_dup_lines",
                     covered.alias("n_repeat_words"), "n_shouts", "n_capitals")


def learn_rules(rows: DataFrame) -> list[Rule]:
    """A decision list that finds the rows with ``bad`` true.

    ``rows`` has the feature columns, the boolean ``bad`` and the boolean ``held_back``
    (rows that prune and judge rules rather than grow them). Only counts per
    feature interval come to the driver. Without bad rows the list is empty.
    """
    rows = rows.where("bad is not null")
    points = [k / QUANTILES for k in range(1, QUANTILES)]
    cuts = {f: set() for f in FEATURES}
    for row in rows.groupBy("bad").agg(*(F.percentile_approx(f, points).alias(f) for f in FEATURES)).collect():
        for f in FEATURES:
            cuts[f].update(row[f] or [])
    cuts = {f: sorted(v) for f, v in cuts.items()}
    # per row and feature, the number of thresholds that it reaches
    level = lambda f: reduce(lambda x, y: x + y, ((F.col(f) >= c).cast("int") for c in cuts[f]), F.lit(0))
    grid = (rows.select("bad", "held_back", *(level(f).alias(f) for f in FEATURES))
            .groupBy("bad", "held_back", *FEATURES).count().checkpoint())
    as_level = lambda c: c._replace(threshold=cuts[c.feature].index(c.threshold) + 1)

    def counts(df: DataFrame, *by: str) -> dict:
        found: dict = {}
        for *key, bad, n in df.groupBy(*by, "bad").agg(F.sum("count")).collect():
            found.setdefault(tuple(key), [0, 0])[not bad] += n
        return found

    rules: list[Rule] = []
    left = grid
    while len(rules) < MAX_RULES:
        rule: Rule = []
        covered = left.where("not held_back")
        long_form = "stack({}, {}) as (feature, level)".format(
            len(FEATURES), ", ".join(f"'{f}', {f}" for f in FEATURES))
        while len(rule) < MAX_CONDITIONS:
            table = counts(covered.selectExpr("bad", "count", long_form), "feature", "level")
            bad = sum(b for (f, _), (b, _) in table.items() if f == "word_length")
            good = sum(g for (f, _), (_, g) in table.items() if f == "word_length")
            if not bad or not good:
                break
            best = (0.0, None)
            for f in FEATURES:
                for k, cut in enumerate(cuts[f], 1):
                    for above in (True, False):
                        hit = [v for (g, at), v in table.items() if g == f and (at >= k) == above]
                        b, g = sum(x for x, _ in hit), sum(x for _, x in hit)
                        if b:
                            gain = b * (log2(b / (b + g)) - log2(bad / (bad + good)))
                            best = max(best, (gain, Condition(f, above, cut)), key=lambda x: x[0])
            if best[1] is None:
                break
            rule.append(best[1])
            covered = covered.where(as_level(best[1]).column())
        if not rule:
            break
        held = left.where("held_back")
        scored = []
        for n in range(1, len(rule) + 1):
            b, g = counts(held.where(holds([as_level(c) for c in rule[:n]]))).get((), [0, 0])
            scored.append(((b - g) / (b + g) if b + g else -1.0, b, -n))
        worth, _, n = max(scored)
        if worth < 2 * LEAST_PRECISION - 1:
            break
        rules.append(rule[:-n])
        left = left.where(~holds([as_level(c) for c in rules[-1]])).checkpoint()
    return rules


def first_rule(rules: list[Rule]) -> Column:
    """The number, from 1, of the first rule that holds; null if none does."""
    out = F.lit(None).cast("int")
    for k, rule in reversed(list(enumerate(rules, 1))):
        out = F.when(holds(rule), k).otherwise(out)
    return out


def judge_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Text statistics and a verdict per row of ``docs``.

    ``labels`` has the id and ``quality`` (1 good, 0 bad). ``base_failed`` marks texts
    of under 50 words or with over half of their words in repeated three-word runs.
    The list is learned from labelled texts that pass this. ``rule`` numbers the first
    learned rule that rejects a text; ``kept`` is true for texts that neither rejects.
    Null and empty texts have zero counts and fail. Repeated rows are judged alike.
    """
    stats = text_statistics(docs, id_col, text_col).withColumn(
        "base_failed", (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))).checkpoint()
    rated = stats.where("not base_failed").withColumns({f: F.expr(c) for f, c in FEATURES.items()})
    known = labels.groupBy(id_col).agg((F.min("quality") == 0).alias("bad"))
    rules = learn_rules(rated.join(known, id_col).withColumn(
        "held_back", F.pmod(F.xxhash64(id_col), F.lit(3)) == 0))
    judged = stats.withColumns({f: F.when(~F.col("base_failed"), F.expr(c)) for f, c in FEATURES.items()})
    return judged.withColumn("rule", first_rule(rules)).select(
        id_col, "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & F.col("rule").isNull()).alias("kept"), "rule")


def judge_document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Text statistics and the learned quality verdict of every document."""
    read = lambda name: spark.read.parquet(f"{base_dir}/{name}.parquet")
    return judge_quality(read("documents"), read("labels"))
