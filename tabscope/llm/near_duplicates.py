"""Near-duplicate documents by banded MinHash and odd sketches.

Each document's set of word shingles is sampled by MinHash. Runs of samples
("bands") key the candidate buckets; all samples are also folded into a parity
bitmap, the odd sketch. The number of bits in which two sketches differ tells
how many samples differ, so most false candidates go without a look at their
texts. What remains is confirmed on the full shingle sets.

A bucket never emits all of its pairs. Documents with equal sets count as one.
In each bucket everything is first compared with the smallest id; those links
merge most of a large group at once. Only documents that are still in different
groups are then compared with each other. Pairs inside one group can't change
it, so the groups are those of all links. A second parity bitmap holds all shingles
of a document. Two of these never differ in more bits than the sets differ in
shingles, which rules out nearly all pairs of a large group of loosely related
texts before they are emitted, and never a true one.
"""

from __future__ import annotations

from functools import reduce
from math import exp, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabscope.llm.components import connected_components
from tabscope.llm.words import lists_of, mix, shingles_by_text, slices

#: 32 bands of 5 samples miss a pair of similarity 0.8 about 3 times in a million.
BANDS, BAND_ROWS = 32, 5
SAMPLES = BANDS * BAND_ROWS
SKETCH_WORDS = 8  # of 64 bits
SHINGLES_PER_WORD = 32  # at most, in the parity bitmap of a whole set

_RANDOM = np.random.default_rng(11)
_FLIPS = _RANDOM.integers(0, 2**32, (SAMPLES, 1), dtype=np.uint32)
_FACTORS = _RANDOM.integers(0, 2**32, (SAMPLES, 1), dtype=np.uint32) | np.uint32(1)
_SALTS = mix(np.arange(1, SAMPLES + 1, dtype=np.uint64))


def minhash(shingles: np.ndarray) -> np.ndarray:
    """The smallest of the shingles under each of SAMPLES hash functions."""
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(SAMPLES, 2**32 - 1, np.uint32)
    for at in range(0, len(short), 4096):
        np.minimum(least, ((short[at:at + 4096] ^ _FLIPS) * _FACTORS).min(axis=1), out=least)
    return least


def parity_bitmap(hashes: np.ndarray, words: int) -> np.ndarray:
    """``words`` 64-bit words; a bit is set if an odd number of the hashes fall on it."""
    bits = (hashes % np.uint64(64 * words)).astype(np.int64)
    return np.packbits(np.bincount(bits, minlength=64 * words) & 1).view(np.int64)


def parity_words(shingles: int) -> int:
    """Size of the bitmap of a whole set: a power of two, so that a larger one folds to a smaller."""
    return 1 << (max(shingles - 1, 0) // SHINGLES_PER_WORD).bit_length()


def sketch_limit(similarity: float) -> int:
    """Differing sketch bits that a pair of this similarity exceeds with odds below one in a million."""
    bits = 64 * SKETCH_WORDS
    differing = 2 * (SAMPLES * (1 - similarity) + 4.8 * sqrt(SAMPLES * similarity * (1 - similarity)))
    mean = bits / 2 * (1 - exp(-2 * min(differing, 2 * SAMPLES) / bits))
    return int(mean + 2 * sqrt(mean)) + 1


def signatures(docs: DataFrame, id_col: str, text_col: str, shingle_words: int) -> DataFrame:
    """Per row: id, n_shingles, two sums that stand for the whole set, band keys, sketch and parity bitmap."""

    def sign(batches):
        for batch in batches:
            for part in slices(batch.column(1)):
                sets = shingles_by_text(part, shingle_words)
                bands, sketches = [], []
                parities = [parity_bitmap(s, parity_words(len(s))) for s in sets]
                for s in sets:
                    if not len(s):
                        bands.append(np.zeros(0, np.int64))
                        sketches.append(np.zeros(SKETCH_WORDS, np.int64))
                        continue
                    samples = minhash(s).astype(np.uint64)
                    salted = mix(samples + _SALTS)
                    bands.append(mix(salted.reshape(BANDS, BAND_ROWS).sum(axis=1, dtype=np.uint64)).view(np.int64))
                    sketches.append(parity_bitmap(salted, SKETCH_WORDS))
                sums = np.array([[s.sum(dtype=np.uint64), mix(s).sum(dtype=np.uint64)] for s in sets], np.uint64)
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(part.first, len(sets)),
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array(sums[:, 0].view(np.int64)), pa.array(sums[:, 1].view(np.int64)),
                    lists_of(bands, pa.int64()), lists_of(sketches, pa.int64()),
                    lists_of(parities, pa.int64()),
                ], ["id", "n_shingles", "s1", "s2", "bands", "sketch", "parity"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(
        sign, f"id {kind}, n_shingles long, s1 long, s2 long, bands array<long>, sketch array<long>, parity array<long>")


def may_link(percent: int) -> Column:
    """Whether documents a and b can be similar enough, by their set sizes, sketches and parity bitmaps."""
    bits = reduce(lambda x, y: x + y, (F.bit_count(F.col("sketch_a")[k].bitwiseXOR(F.col("sketch_b")[k]))
                                       for k in range(SKETCH_WORDS)))
    sizes = 100 * F.least("n_shingles_a", "n_shingles_b") >= percent * F.greatest("n_shingles_a", "n_shingles_b")
    xor = lambda x, y: x.bitwiseXOR(y)
    words = F.least(F.size("parity_a"), F.size("parity_b"))

    def folded(bitmap: str) -> Column:
        halves = F.zip_with(F.slice(bitmap, 1, words), F.slice(bitmap, words + 1, words), xor)
        return F.when(F.size(bitmap) > words, halves).otherwise(F.col(bitmap))

    differing = F.aggregate(F.zip_with(folded("parity_a"), folded("parity_b"), xor), F.lit(0),
                            lambda total, word: total + F.bit_count(word))
    bound = (100 + percent) * differing <= (100 - percent) * (F.col("n_shingles_a") + F.col("n_shingles_b"))
    return F.when(sizes & (bits <= sketch_limit(percent / 100)), bound).otherwise(False)


def confirm(pairs: DataFrame, texts: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """The pairs (a, b) whose full shingle sets are similar enough."""

    def check(batches):
        for batch in batches:
            sets = []
            for ids, column in ((0, 2), (1, 3)):
                codes = batch.column(ids).dictionary_encode()
                where = np.asarray(codes.indices)
                _, first, back = np.unique(where, return_index=True, return_inverse=True)
                known = [s for part in slices(batch.column(column).take(pa.array(first)))
                         for s in shingles_by_text(part, shingle_words)]
                sets.append((known, back))
            (left, i), (right, j) = sets
            same = []
            for x, y in zip(i, j, strict=True):
                s, t = left[x], right[y]
                if 100 * min(len(s), len(t)) < percent * max(len(s), len(t)):
                    same.append(False)
                    continue
                both = np.concatenate([s, t])
                both.sort()
                shared = int(np.count_nonzero(both[1:] == both[:-1]))
                same.append(100 * shared >= percent * (len(both) - shared))
            yield batch.select([0, 1]).filter(pa.array(same, pa.bool_()))

    kind = pairs.schema["a"].dataType.simpleString()
    used = texts.join(pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct(), "id", "left_semi")
    full = (pairs.join(used.toDF("b", "text_b"), "b").join(used.toDF("a", "text_a"), "a")
            .select("a", "b", "text_a", "text_b"))
    return full.mapInArrow(check, f"a {kind}, b {kind}")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents that share at least ``percent`` per cent of their shingles.

    Returns one row per input row: the id, ``n_shingles``, ``component_id`` (the
    smallest id that can be reached over links, its own included) and ``kept``
    (whether it is that id). Words are compared with A-Z lower-cased. Texts
    shorter than a shingle have one shingle, their whole word sequence; null,
    empty and blank texts have none and link with nothing. Rows without an id
    are returned with a null component and kept. Rows that share an id share its
    group. An empty table gives an empty result; other columns are ignored.
    """
    signed = signatures(docs, id_col, text_col, shingle_words).checkpoint()
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where("id is not null")
    linkable = signed.where("n_shingles > 0 and id is not null")
    classes = linkable.groupBy("s1", "s2", "n_shingles").agg(F.min("id").alias("rep"))
    heads = (linkable.join(classes.select(F.col("rep").alias("id")), "id", "left_semi")
             .dropDuplicates(["id", "s1", "s2"]))

    keyed = heads.select("id", F.explode("bands").alias("key"))
    hubs = keyed.groupBy("key").agg(F.min("id").alias("hub"), F.max("id").alias("last")).where("hub <> last")
    buckets = keyed.join(hubs.select("key", "hub"), "key").checkpoint()
    traits = ["id", "n_shingles", "sketch", "parity"]
    side = lambda rows, x: rows.select("key", "main", *(F.col(c).alias(f"{c}_{x}") for c in ("group", *traits)))
    of = lambda x: heads.select(F.col("id").alias(x), *(F.col(c).alias(f"{c}_{x}") for c in traits[1:]))

    stars = (buckets.where("id <> hub").select(F.col("hub").alias("a"), F.col("id").alias("b")).distinct()
             .join(of("b"), "b").join(of("a"), "a").where(may_link(percent)).select("a", "b"))
    links = confirm(stars.checkpoint(), texts, shingle_words, percent).checkpoint()
    groups = connected_components(links)

    placed = (buckets.select("key", "id").join(groups.toDF("id", "group"), "id", "left")
              .withColumn("group", F.coalesce("group", "id")))
    mixed = (placed.groupBy("key", "group").count()
             .groupBy("key").agg(F.max_by("group", F.struct("count", "group")).alias("main"),
                                 F.count("*").alias("groups")).where("groups > 1"))
    apart = placed.join(mixed.select("key", "main"), "key").join(heads.select(*traits), "id").checkpoint()
    rest = (side(apart, "a").where("group_a <> main").join(side(apart, "b").drop("main"), "key")
            .where("group_a <> group_b and (group_b = main or id_a < id_b)").where(may_link(percent))
            .select(F.col("id_a").alias("a"), F.col("id_b").alias("b")).distinct())
    more = confirm(rest.checkpoint(), texts, shingle_words, percent).checkpoint()
    if not more.isEmpty():
        groups = connected_components(links.union(more))

    member = (linkable.select("id", "s1", "s2", "n_shingles").join(classes, ["s1", "s2", "n_shingles"])
              .join(groups.toDF("rep", "component"), "rep", "left")
              .groupBy("id").agg(F.min(F.coalesce("component", "rep")).alias("component")))
    return (signed.select("id", "n_shingles").join(member, "id", "left")
            .select(F.col("id").alias(id_col), "n_shingles",
                    F.coalesce("component", "id").alias("component_id"))
            .withColumn("kept", F.col(id_col).eqNullSafe(F.col("component_id"))))


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """The documents without near duplicates: of each group the smallest id stays.

    All columns are kept. Of rows that share an id one stays; rows without an id all stay.
    """
    gone = near_duplicates(docs, id_col, text_col, shingle_words, percent).where("not kept").select(id_col)
    left = docs.join(gone.distinct(), id_col, "left_anti")
    return (left.where(F.col(id_col).isNotNull()).dropDuplicates([id_col])
            .unionByName(docs.where(F.col(id_col).isNull())).select(docs.columns))


def near_duplicate_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of documents that share 80 per cent of their four-word shingles."""
    return near_duplicates(spark.read.parquet(f"{base_dir}/documents.parquet"), shingle_words=4)
