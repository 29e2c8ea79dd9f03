"""Text quality by ordinal regression on graded ratings.

All grades share one weight per hashed text feature; ordered thresholds on the
weighted sum separate them (a cumulative-link model). This gives an expected grade
for ranking and the probability of reaching a grade for selection.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabscope.llm.language_id import in_share, sample_share
from tabscope.llm.words import IS_SPACE, Slice, lists_of, mix, slices, words_of

BUCKETS = 1 << 14
#: The weights are fitted on about this many rated texts, chosen by a hash of their ids.
FIT_TEXTS = 8_000
STEPS, RATE, DECAY = 300, 0.1, 1e-5

_BREAKS = IS_SPACE.copy()
_BREAKS[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True


class OrdinalModel(NamedTuple):
    weights: np.ndarray
    thresholds: np.ndarray  # ascending; one fewer than there are grades


def hashed_features(part: Slice) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text number, bucket and value of the non-zero features; each text's values have length 1.

    Features are the words, the runs of signs, and words that repeat the one before.
    """
    words, signs = words_of(part), words_of(part, _BREAKS)
    again = np.flatnonzero((words.hash[1:] == words.hash[:-1]) & (words.text[1:] == words.text[:-1]))
    text = np.concatenate([words.text, signs.text, words.text[again]]).astype(np.int64)
    bucket = np.concatenate([words.hash, mix(signs.hash), np.full(len(again), 1, np.uint64)]) % np.uint64(BUCKETS)
    cells, count = np.unique(text * BUCKETS + bucket.astype(np.int64), return_counts=True)
    text, value = cells // BUCKETS, np.log1p(count)
    norm = np.sqrt(np.bincount(text, value ** 2, len(part.bounds) - 1))
    return text, cells % BUCKETS, value / norm[text]


def _reach(sums: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
    """Per text, the probabilities of at least grade 0, 1, ... and of one above the highest, which is 0."""
    inner = 1 / (1 + np.exp(np.clip(thresholds - sums[:, None], -40, 40)))
    return np.hstack([np.ones((len(sums), 1)), inner, np.zeros((len(sums), 1))])


def fit(rated: DataFrame) -> OrdinalModel:
    """Weights and thresholds from ``rated(text, grade)``; grades are whole numbers from 0. Nulls are ignored."""

    def features(batches):
        for batch in batches:
            for part in slices(batch.column(0)):
                text, bucket, value = hashed_features(part)
                edges = np.searchsorted(text, np.arange(1, len(part.bounds) - 1))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(1).slice(part.first, len(part.bounds) - 1),
                     lists_of(np.split(bucket, edges), pa.int32()), lists_of(np.split(value, edges), pa.float32())],
                    ["grade", "buckets", "weights"])

    rows = rated.where("text is not null and grade is not null").select("text", F.col("grade").cast("int"))
    table = rows.mapInArrow(features, "grade int, buckets array<int>, weights array<float>").toArrow()
    grade = np.asarray(table["grade"])
    if not len(grade) or grade.max() == 0:
        return OrdinalModel(np.zeros(BUCKETS), np.zeros(1))
    sizes = table["buckets"].combine_chunks().value_lengths()
    owner = np.repeat(np.arange(len(grade)), np.asarray(sizes))
    bucket = np.asarray(table["buckets"].combine_chunks().flatten())
    value = np.asarray(table["weights"].combine_chunks().flatten())
    levels = int(grade.max())
    share = np.array([(grade >= k).mean() for k in range(1, levels + 1)]).clip(1e-3, 1 - 1e-3)
    weights, thresholds = np.zeros(BUCKETS), np.log((1 - share) / share)
    moments = np.zeros((2, BUCKETS + levels))
    each = np.arange(len(grade))
    for step in range(1, STEPS + 1):
        reach = _reach(np.bincount(owner, value * weights[bucket], len(grade)), thresholds)
        low, high = reach[each, grade], reach[each, grade + 1]
        slope = 1 - low - high  # of the log likelihood by the weighted sum
        gradient = np.concatenate([np.bincount(bucket, value * slope[owner], BUCKETS), np.zeros(levels)])
        within = np.maximum(low - high, 1e-9)
        for k in range(levels):
            gradient[BUCKETS + k] = (np.where(grade == k, high * (1 - high), 0) - np.where(
                grade == k + 1, low * (1 - low), 0))[(grade == k) | (grade == k + 1)].dot(
                    1 / within[(grade == k) | (grade == k + 1)])
        gradient /= len(grade)
        gradient[:BUCKETS] -= DECAY * weights
        moments[0] = 0.9 * moments[0] + 0.1 * gradient
        moments[1] = 0.99 * moments[1] + 0.01 * gradient ** 2
        move = RATE * (moments[0] / (1 - 0.9 ** step)) / (np.sqrt(moments[1] / (1 - 0.99 ** step)) + 1e-8)
        weights = weights + move[:BUCKETS]
        thresholds = np.maximum.accumulate(thresholds + move[BUCKETS:])
    return OrdinalModel(weights, thresholds)


def grade_texts(docs: DataFrame, model: OrdinalModel, at_least: int = 1, id_col: str = "doc_id",
                text_col: str = "text") -> DataFrame:
    """Per row: the id, ``expected_grade``, and ``tail_probability`` of reaching grade ``at_least``.

    Null, empty and blank texts have no features and score 0 for both.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # BUCKETS numbers

    def predict(batches):
        weights, thresholds = shared.value
        for batch in batches:
            for part in slices(batch.column(1)):
                texts = len(part.bounds) - 1
                text, bucket, value = hashed_features(part)
                reach = _reach(np.bincount(text, value * weights[bucket], texts), thresholds)
                some = np.bincount(text, minlength=texts) > 0
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(part.first, texts), pa.array(reach[:, 1:].sum(axis=1) * some),
                     pa.array(reach[:, min(at_least, len(thresholds))] * some)],
                    ["id", "expected_grade", "tail_probability"])

    kind = docs.schema[id_col].dataType.simpleString()
    return (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
            .mapInArrow(predict, f"id {kind}, expected_grade double, tail_probability double")
            .withColumnRenamed("id", id_col))


def grade_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Expected grade of every document, and whether it is likelier than not to be sound.

    Two judgements make the rating: 0 poor, 1 sound but toxic, 2 sound and civil.
    A fifth of the documents is held out from fitting.
    """
    read = lambda name: spark.read.parquet(f"{base_dir}/{name}.parquet")
    docs, labels = read("documents"), read("labels")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    ratings = (labels.where(~held_out & in_share("doc_id", sample_share(labels, FIT_TEXTS)))
               .groupBy("doc_id").agg(F.min(F.col("quality") * (2 - F.col("toxic"))).alias("grade")))
    graded = grade_texts(docs, fit(docs.join(ratings, "doc_id").select("text", "grade")))
    return graded.select("doc_id", held_out.alias("held_out"), "expected_grade", "tail_probability",
                         (F.col("tail_probability") >= 0.5).alias("kept"))
