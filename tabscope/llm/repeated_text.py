"""Remove long byte strings that occur more than once in a corpus.

Two equal strings hold the same content-chosen anchor (the substring of ANCHOR
bytes with the least hash) at the same distance. So every window of the removal
length is dealt to the group of its anchor, and only windows of one group can be
equal. Successive windows with one anchor form a context. Equal contexts are
counted before any text moves; different contexts with one anchor are joined,
their suffixes sorted in two stages, and adjacent common prefixes tell which
windows repeat. Groups of very many contexts, as around a phrase that much of the
corpus shares, are split by window hash over many tasks instead.

Passages of a number of words are found alike, in texts whose words are replaced by
hashes of equal length; their windows are compared by hash.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabscope.llm.suffix_array import two_stage_suffix_array
from tabscope.llm.words import Slice, hash_ranges, lists_of, slices, words_of

ANCHOR = 64
#: Anchor groups of more contexts than this are split over tasks by window hash.
WIDE = 300
#: Suffixes of about this many bytes are sorted at once.
SORT_BYTES = 1 << 15
#: Windows per task of a split group, on average.
SPLIT_WINDOWS = 250_000
#: Bytes that stand for a word where passages are measured in words.
CODE_BYTES = 6
#: Passages of over 50 words are long enough to go wherever they repeat.
LONG_PASSAGE = 51
#: Text bytes that are searched for anchors at once: each takes about 100 bytes of memory.
SEARCH_BYTES = 1 << 18


def window_minima(values: np.ndarray, width: int) -> np.ndarray:
    """The least value of every run of ``width`` values."""
    n = len(values) - width + 1
    padded = np.full(-(-len(values) // width) * width, np.iinfo(values.dtype).max, values.dtype)
    padded[:len(values)] = values
    blocks = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[:n], ahead[width - 1:width - 1 + n])


def find_contexts(data: np.ndarray, bounds: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Of texts laid end to end: text number, start, windows, anchor hash and content hash of every context."""
    empty = tuple(np.zeros(0, np.int64) for _ in range(5))
    if len(data) < length:
        return empty
    grams = hash_ranges(data, np.arange(len(data) - ANCHOR + 1), np.arange(ANCHOR, len(data) + 1))
    bits = np.uint64(len(grams).bit_length())
    placed = (grams >> bits << bits) | np.arange(len(grams), dtype=np.uint64)
    anchor = window_minima(placed, length - ANCHOR + 1) & ((np.uint64(1) << bits) - np.uint64(1))
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    start = np.flatnonzero(text[:len(data) - length + 1] == text[length - 1:])
    if not len(start):
        return empty
    anchor = anchor[start].astype(np.int64)
    new = np.flatnonzero(np.append(True, (np.diff(anchor) != 0) | (np.diff(start) != 1)))
    last = np.append(new[1:], len(start)) - 1
    return (text[start[new]], start[new] - bounds[text[start[new]]], last - new + 1,
            grams[anchor[new]].view(np.int64), hash_ranges(data, start[new], start[last] + length).view(np.int64))


def _runs(values: np.ndarray) -> np.ndarray:
    """Pairs of first and last of each run of consecutive numbers, flat."""
    cut = np.flatnonzero(np.diff(values) != 1)
    return np.stack([np.append(values[:1], values[cut + 1]), np.append(values[cut], values[-1:])], 1).ravel()


def _sorted_repeats(block: list[bytes], length: int) -> list[np.ndarray]:
    """Per context, the runs of windows that occur more than once in the block, by suffix sorting."""
    data = b"".join(block)
    ends = np.cumsum([len(c) for c in block])
    order = np.array(two_stage_suffix_array(data, length))
    owner = np.searchsorted(ends, order, "right")
    whole = order + length <= ends[owner]  # the others run into the next context
    order, owner = order[whole], owner[whole]
    places = order.tolist()
    equal = np.array([data[a:a + length] == data[b:b + length] for a, b in zip(places, places[1:])], bool)
    hit = np.append(equal, False) | np.append(False, equal)
    order, owner = np.sort(order[hit]), np.sort(owner[hit])
    starts = ends - [len(c) for c in block]
    edges = np.searchsorted(owner, np.arange(len(block) + 1))
    return [_runs(order[a:b] - starts[k]) if b > a else np.zeros(0, np.int64)
            for k, (a, b) in enumerate(zip(edges, edges[1:]))]


def _window_hashes(data: np.ndarray, bounds: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of contexts laid end to end: context number, offset in it and hash of every window."""
    windows = np.diff(bounds) - length + 1
    owner = np.repeat(np.arange(len(windows)), windows)
    offset = np.arange(len(owner)) - np.repeat(np.cumsum(windows) - windows, windows)
    start = bounds[owner] + offset
    return owner, offset, hash_ranges(data, start, start + length)


def _hashed_repeats(block: list[bytes], length: int) -> list[np.ndarray]:
    """What _sorted_repeats finds, by window hashes."""
    bounds = np.cumsum([0, *(len(c) for c in block)])
    owner, offset, value = _window_hashes(np.frombuffer(b"".join(block), np.uint8), bounds, length)
    _, back, count = np.unique(value, return_inverse=True, return_counts=True)
    hit = count[back] > 1
    return [_runs(x) for x in np.split(offset[hit], np.searchsorted(owner[hit], np.arange(1, len(block))))]


def _search_groups(repeats, length: int):
    """Per context, the windows that also occur in another context of its anchor, as ``repeats`` finds them."""

    def search(batches):
        def done():
            found = repeats([c for _, c in held], length)
            return pa.RecordBatch.from_arrays(
                [pa.array([h for h, _ in held], pa.int64()), lists_of(found, pa.int32())], ["content", "runs"])

        held, size, group = [], 0, None
        for batch in batches:
            for anchor, content, text in zip(*(c.to_pylist() for c in batch.columns)):
                if anchor != group and size > SORT_BYTES:
                    yield done()
                    held, size = [], 0
                group = anchor
                held.append((content, text))
                size += len(text)
        if held:
            yield done()

    return search


def _hash_windows(length: int, buckets: int):
    """Window hashes of contexts, packed into one row per batch and bucket."""

    def pack(batches):
        for batch in batches:
            for part in slices(batch.column(1)):
                content = np.asarray(batch.column(0))[part.first:part.first + len(part.bounds) - 1]
                owner, offset, value = _window_hashes(part.data, part.bounds, length)
                bucket = (value % np.uint64(buckets)).astype(np.int64)
                order = np.argsort(bucket, kind="stable")
                edges = np.searchsorted(bucket[order], np.arange(buckets + 1))
                rows = [order[a:b] for a, b in zip(edges, edges[1:]) if b > a]
                yield pa.RecordBatch.from_pydict({
                    "bucket": [int(bucket[r[0]]) for r in rows], "value": [value[r].tobytes() for r in rows],
                    "content": [content[owner[r]].tobytes() for r in rows],
                    "offset": [offset[r].astype(np.int32).tobytes() for r in rows]})

    return pack


def _match_windows(batches):
    """Per context and bucket, the windows whose hash occurs more than once."""

    def done():
        value, content, offset = (np.concatenate([np.frombuffer(row[k], kind) for row in held])
                                  for k, kind in enumerate((np.uint64, np.int64, np.int32)))
        _, back, count = np.unique(value, return_inverse=True, return_counts=True)
        hit = count[back] > 1
        order = np.lexsort([offset[hit], content[hit]])
        content, offset = content[hit][order], offset[hit][order]
        found, at = np.unique(content, return_index=True)
        return pa.RecordBatch.from_arrays([pa.array(found), lists_of(
            [_runs(x) for x in np.split(offset, at[1:])] if len(found) else [], pa.int32())], ["content", "runs"])

    held, bucket = [], None
    for batch in batches:
        for b, *row in zip(*(c.to_pylist() for c in batch.columns)):
            if held and b != bucket:
                yield done()
                held = []
            bucket = b
            held.append(row)
    if held:
        yield done()


def _coded(part: Slice) -> Slice:
    """The texts with CODE_BYTES of its hash for each word and nothing between them."""
    words = words_of(part)
    codes = hash_ranges(part.data, words.start, words.end).view(np.uint8).reshape(-1, 8)[:, :CODE_BYTES]
    return Slice(part.first, codes.ravel(), np.searchsorted(words.text, np.arange(len(part.bounds))) * CODE_BYTES)


def _contexts(docs: DataFrame, searches: list[tuple[int, bool]]) -> DataFrame:
    """The contexts that each search finds, on disk as lists, one row per text: (text, key, digest, start0, windows0...).

    ``text`` is a number that takes less room than key and digest wherever contexts are compared.
    """
    kinds = {"start": pa.int32(), "windows": pa.int32(), "anchor": pa.int64(), "content": pa.int64()}
    names = [f"{name}{search}" for search in range(len(searches)) for name in kinds]

    def contexts(batches):
        for batch in batches:
            for part in slices(batch.column(2), SEARCH_BYTES):
                texts, lists = len(part.bounds) - 1, []
                for length, coded in searches:
                    data = _coded(part) if coded else part
                    text, *found = find_contexts(data.data, data.bounds, length)
                    edges = pa.array(np.searchsorted(text, np.arange(texts + 1)), pa.int32())
                    lists += [pa.ListArray.from_arrays(edges, pa.array(x, kind)) for x, kind in zip(found, kinds.values())]
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(i).slice(part.first, texts) for i in range(2)), *lists], ["key", "digest", *names])

    types = ", ".join(f"{name} array<{'int' if name[0] in 'sw' else 'long'}>" for name in names)
    found = docs.mapInArrow(contexts, f"key string, digest long, {types}")
    return (found.where(" or ".join(f"size(start{search}) > 0" for search in range(len(searches))))
            .select(F.monotonically_increasing_id().alias("text"), "*").checkpoint())


def _parts(column: pa.Array, coded: bool):
    for part in slices(column, SEARCH_BYTES):
        yield _coded(part) if coded else part


def _cut(searches: list[tuple[int, bool]]):
    """The bytes of the contexts that each search needs of a text."""

    def cut(batches):
        for batch in batches:
            needs = batch.column(1).to_pylist()
            for search, (length, coded) in enumerate(searches):
                wanted = [[n for n in of_text if n["search"] == search] for of_text in needs]
                texts = [i for i, of_text in enumerate(wanted) if of_text]
                out = []
                for part in _parts(batch.column(0).take(pa.array(texts, pa.int64())), coded):
                    for begin, text in zip(part.bounds[:-1].tolist(), texts[part.first:]):
                        for n in wanted[text]:
                            at = begin + n["start"]
                            out.append((search, n["anchor"], n["content"], n["wide"],
                                        part.data[at:at + n["windows"] + length - 1].tobytes()))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([x[k] for x in out], kind) for k, kind in
                     enumerate((pa.int32(), pa.int64(), pa.int64(), pa.bool_(), pa.binary()))],
                    ["search", "anchor", "content", "wide", "bytes"])

    return cut


def _marked_spans(found: DataFrame, shared: DataFrame, texts: DataFrame, length: int, coded: bool) -> DataFrame:
    """(text, runs) of one search, of its contexts with a shared anchor, the different ones, and the bytes of these."""
    result = "content long, runs array<int>"
    narrow = (texts.where("not wide").select("anchor", "content", "bytes").repartition("anchor")
              .sortWithinPartitions("anchor").mapInArrow(
                  _search_groups(_hashed_repeats if coded else _sorted_repeats, length), result))
    windows = texts.where("wide").agg(F.sum(F.length("bytes") - length + 1)).first()[0] or 0
    split = (texts.where("wide").select("content", "bytes")
             .mapInArrow(_hash_windows(length, 1 + windows // SPLIT_WINDOWS),
                         "bucket long, value binary, content binary, offset binary")
             .repartition("bucket").sortWithinPartitions("bucket").mapInArrow(_match_windows, result))
    partly = (narrow.union(split).where("size(runs) > 0").groupBy("content")
              .agg(F.flatten(F.collect_list("runs")).alias("runs")))

    marks = (shared.select("anchor", "content", "times").join(partly, "content", "left")
             .where("times > 1 or runs is not null")
             .select("anchor", "content", F.when(F.col("times") == 1, F.col("runs")).alias("runs"))
             .checkpoint())  # joined alone, a passage of very many documents can be split over tasks
    return found.join(marks, ["anchor", "content"]).select("text", F.coalesce(
        F.transform("runs", lambda x: x + F.col("start")),
        F.array("start", F.col("start") + F.col("windows") - 1)).alias("runs"))


def repeated_spans(docs: DataFrame, searches: list[tuple[int, bool]]) -> DataFrame:
    """Per text with repeats (key, digest, runs0, runs1...): for each search, the flat list of first and last start
    of its repeated windows.

    ``docs`` has key, digest and text, as bytes; the first two name a text. A search is the length
    of its windows and whether they are bytes of the texts' word codes. The texts move once for all searches.
    """
    contexts, found, shared, needs = _contexts(docs, searches), [], [], []
    names = contexts.select("text", "key", "digest")
    for search in range(len(searches)):
        lists = [F.col(f"{name}{search}").alias(name) for name in ("start", "windows", "anchor", "content")]
        every = contexts.select("text", F.inline(F.arrays_zip(*lists)))
        common = every.groupBy("anchor").count().where("count > 1")  # nothing else can repeat
        found.append(every.join(common, "anchor", "left_semi").checkpoint())
        kinds = found[-1].groupBy("anchor", "content").agg(
            F.count("*").alias("times"), F.min(F.struct("text", "start", "windows")).alias("at"))
        groups = kinds.groupBy("anchor").agg(F.count("*").alias("contexts"))
        shared.append(kinds.join(groups, "anchor").checkpoint())
        needs.append(shared[-1].where("contexts > 1").select("at.text", F.struct(
            F.lit(search).alias("search"), "anchor", "content", (F.col("contexts") > WIDE).alias("wide"),
            "at.start", "at.windows").alias("need")))
    needed = reduce(DataFrame.union, needs).groupBy("text").agg(F.collect_list("need").alias("needs")).join(names, "text")
    texts = (docs.join(needed.drop("text"), ["key", "digest"]).select("text", "needs")
             .mapInArrow(_cut(searches), "search int, anchor long, content long, wide boolean, bytes binary").checkpoint())
    spans = reduce(DataFrame.union, (
        _marked_spans(found[i], shared[i], texts.where(F.col("search") == i), *search).select("text", F.lit(i).alias("search"), "runs")
        for i, search in enumerate(searches)))
    runs = [F.flatten(F.collect_list(F.when(F.col("search") == i, F.col("runs")))).alias(f"runs{i}") for i in range(len(searches))]
    # Equal texts of one name have equal runs.
    return spans.groupBy("text").agg(*runs).join(names, "text").drop("text").dropDuplicates(["key", "digest"])


def _word_ranges(text: str, runs: list[int], least_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Where the whole words of each run of repeated windows start and end in the text's bytes."""
    words = words_of(next(slices(pa.array([text]))))
    first = -(-np.array(runs[::2]) // CODE_BYTES)
    last = np.array(runs[1::2]) // CODE_BYTES + least_words - 1
    return words.start[first], words.end[last]


def _remove(docs: DataFrame, id_col: str, text_col: str, length: int, least_words: int | None,
            added: dict[str, str]) -> DataFrame:
    """``docs`` without the text column but with those of the following that ``added`` names, with their types.

    n_bytes, n_removed, n_spans and kept are of the cut by bytes alone; rest is what the cut by words leaves of kept.
    """

    def cover(size: int, start, end) -> np.ndarray:
        steps = np.zeros(size + 1, np.int32)
        np.add.at(steps, start, 1)
        np.add.at(steps, end, -1)
        return np.cumsum(steps)[:-1] > 0

    def remove(batches):
        for batch in batches:
            columns = {name: [] for name in added}
            for text, runs, word_runs in zip(*(c.to_pylist() for c in batch.columns[:3]), strict=True):
                data = (text or "").encode()
                kept, gone, spans = data, np.zeros(len(data) if runs or word_runs else 0, bool), 0
                if runs:
                    gone = cover(len(data), runs[::2], np.array(runs[1::2]) + length)
                    spans = int(np.count_nonzero(gone[1:] & ~gone[:-1]) + gone[0])
                    kept = np.frombuffer(data, np.uint8)[~gone].tobytes()
                rest = kept
                if word_runs:
                    gone = gone | cover(len(data), *_word_ranges(text, word_runs, least_words))
                    rest = np.frombuffer(data, np.uint8)[~gone].tobytes()
                row = {"n_bytes": len(data), "n_removed": len(data) - len(kept), "n_spans": spans, "kept": kept, "rest": rest}
                for name, kind in added.items():
                    columns[name].append(row[name].decode("utf-8", "ignore") if kind == "string" else row[name])
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[3:], *(pa.array(columns[name], arrow[kind]) for name, kind in added.items())],
                [*batch.schema.names[3:], *(f"__{name}" for name in added)])

    arrow = {"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}
    others = [c for c in docs.columns if c != text_col]
    keyed = docs.select(F.coalesce(F.col(id_col).cast("string"), F.lit("")).alias("__key"),
                        F.xxhash64(text_col).alias("__digest"), F.col(text_col).alias("__text"), *others)
    texts = keyed.select(F.col("__key").alias("key"), F.col("__digest").alias("digest"),
                         F.col("__text").cast("binary").alias("text"))
    searches = [(length, False)] + ([] if least_words is None else [(least_words * CODE_BYTES, True)])
    spans = repeated_spans(texts, searches).select(
        F.col("key").alias("__key"), F.col("digest").alias("__digest"), F.col("runs0").alias("__runs"),
        (F.lit(None).cast("array<int>") if least_words is None else F.col("runs1")).alias("__word_runs"))
    joined = keyed.join(spans, ["__key", "__digest"], "left")
    schema = [*(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.select(others).schema),
              *(f"__{name} {kind}" for name, kind in added.items())]
    return joined.select("__text", "__runs", "__word_runs", *others).mapInArrow(remove, ", ".join(schema))


def remove_repeated(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 400,
                    least_words: int | None = None) -> DataFrame:
    """Cut every byte covered by a ``length``-byte string that starts anywhere else in the corpus too.

    Texts are taken as UTF-8 bytes, null as empty; strings never cross texts but may
    overlap in one. All occurrences go, the first included. Returns one row per input
    row: id, ``n_bytes``, ``n_removed``, ``n_spans`` (removed runs) and ``kept``, the
    remaining bytes joined. Texts shorter than ``length`` stay whole. Repeated rows are
    repeats of each other, whatever their ids.

    With ``least_words`` (11 or more), a further column ``rest`` has the bytes that remain
    if all repeated passages of that many words go too, however few bytes they have.
    """
    added = {"n_bytes": "long", "n_removed": "long", "n_spans": "long", "kept": "binary"}
    if least_words is not None:
        added["rest"] = "binary"
    return _remove(docs.select(id_col, text_col), id_col, text_col, length, least_words, added).toDF(id_col, *added)


def without_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 400,
                    least_words: int | None = None) -> DataFrame:
    """``docs``, all rows and columns, with what remove_repeated leaves of each text.

    Characters that a cut has split go too. With ``least_words`` (11 or more), so do all
    passages of that many words that start anywhere else too, however few bytes they
    have and whatever white space is between their words.
    """
    return (_remove(docs, id_col, text_col, length, least_words, {"rest": "string"})
            .withColumnRenamed("__rest", text_col).select(docs.columns))


def remove_repeated_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """What remains of every document without the 400-byte strings that repeat in the corpus.

    ``text`` also lacks the repeated passages of LONG_PASSAGE words that have fewer bytes. It
    has a replacement sign where a cut has split a character.
    """
    found = remove_repeated(spark.read.parquet(f"{base_dir}/documents.parquet"), least_words=LONG_PASSAGE)
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"),
                        F.make_valid_utf8(F.col("rest").cast("string")).alias("text"))
