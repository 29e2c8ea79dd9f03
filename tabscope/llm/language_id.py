"""Language identification with bit-sliced Bloom filters of byte n-grams.

One table serves all languages: each slot holds a bit per language, so a lookup
returns every language that knows an n-gram. A text's n-grams are counted per
language, the counts are corrected for the filters' false positives, and the
largest one decides.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabscope.llm.words import FOLD, Slice, mix, slices

GRAM_BYTES = 5
SLOTS = 1 << 20
#: The filters are fitted on about this many labelled texts of each language, chosen by a hash of
#: their ids, or on all if it has fewer.
FIT_TEXTS = 8_000
#: Each language keeps at most this many n-grams, the most frequent ones.
GRAMS_PER_LANGUAGE = 40_000
#: An n-gram belongs to each language in which it is at least this frequent, relative to the one where it is most so.
LEAST_SHARE = 0.3


class Filters(NamedTuple):
    languages: list[str]
    slots: np.ndarray  # a bit per language
    false_positive: np.ndarray  # by language
    fallback: int  # for texts of which no n-gram is known


def _grams(part: Slice) -> tuple[np.ndarray, np.ndarray]:
    """Hashed n-grams of the slice, and the number of the text that each is in."""
    n = len(part.data) - GRAM_BYTES + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    data, value = FOLD[part.data], np.zeros(n, np.uint64)
    for k in range(GRAM_BYTES):
        value = (value << np.uint64(8)) | data[k:k + n]
    text = np.repeat(np.arange(len(part.bounds) - 1), np.diff(part.bounds))
    inside = text[:n] == text[GRAM_BYTES - 1:]
    return mix(value[inside]), text[:n][inside]


def _places(grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return ((grams & np.uint64(SLOTS - 1)).astype(np.int64),
            ((grams >> np.uint64(32)) & np.uint64(SLOTS - 1)).astype(np.int64))


def fit_filters(labelled: DataFrame) -> Filters:
    """Filters of the languages in ``labelled(text, lang)``, 64 at most; rows with nulls are ignored."""

    def count(batches):
        for batch in batches:
            names = np.array(batch.column(1).to_pylist(), object)
            for part in slices(batch.column(0)):
                grams, text = _grams(part)
                for lang in set(names[part.first:part.first + len(part.bounds) - 1]):
                    mine = names[part.first + text] == lang
                    found, n = np.unique(grams[mine], return_counts=True)
                    yield pa.RecordBatch.from_pydict(
                        {"lang": [lang] * len(found), "gram": found.view(np.int64), "n": n})

    rows = labelled.where("text is not null and lang is not null").select("text", "lang")
    counts = rows.mapInArrow(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(
        F.sum("n").alias("n")).checkpoint()
    totals = {r.lang: r.total for r in counts.groupBy("lang").agg(F.sum("n").alias("total")).collect()}
    languages = sorted(totals)
    if len(languages) > 64:
        raise ValueError("at most 64 languages fit one table")
    slots = np.zeros(SLOTS, np.uint64)
    if languages:
        size = F.create_map(*(F.lit(x) for item in totals.items() for x in item))
        rates = counts.where("n > 1").withColumn("rate", F.col("n") / size[F.col("lang")])
        peaks = rates.groupBy("gram").agg(F.max("rate").alias("peak"))
        own = rates.join(peaks, "gram").where(F.col("rate") >= LEAST_SHARE * F.col("peak"))
        for k, lang in enumerate(languages):
            top = own.where(F.col("lang") == lang).orderBy(F.desc("n"), "gram").limit(GRAMS_PER_LANGUAGE)
            grams = np.array([r.gram for r in top.select("gram").collect()], np.int64).view(np.uint64)
            for place in _places(grams):
                slots[place] |= np.uint64(1 << k)
    filled = np.array([np.mean(slots >> np.uint64(k) & np.uint64(1)) for k in range(len(languages))])
    most = max(range(len(languages)), key=lambda k: totals[languages[k]], default=0)
    return Filters(languages, slots, filled ** 2, most)


def identify(docs: DataFrame, filters: Filters, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row: the id, ``lang_pred`` and ``score``, the language's share of all corrected counts.

    Null texts and texts without a letter are ``und`` with score 0. Texts with
    letters but no known n-gram get the language with most training text, score 0.
    """
    languages = pa.array([*filters.languages, "und"])
    model = docs.sparkSession.sparkContext.broadcast(filters)  # SLOTS words of 8 bytes

    def predict(batches):
        known = model.value
        n_langs = len(known.languages)
        for batch in batches:
            letters = batch.column(2).to_numpy(zero_copy_only=False)
            for part in slices(batch.column(1)):
                texts = len(part.bounds) - 1
                grams, text = _grams(part)
                first, second = _places(grams)
                mask = known.slots[first] & known.slots[second]
                total = np.bincount(text, minlength=texts)
                counts = np.array([np.bincount(text[(mask >> np.uint64(k) & np.uint64(1)).astype(bool)], minlength=texts)
                                   for k in range(n_langs)]).reshape(n_langs, texts)
                noise = known.false_positive[:, None]
                counts = np.maximum(0, (counts - total * noise) / np.maximum(1 - noise, 1e-9))
                sums = counts.sum(axis=0)
                best = np.where(sums > 0, counts.argmax(axis=0) if n_langs else 0, known.fallback)
                score = (counts.max(axis=0) if n_langs else sums) / np.maximum(sums, 1e-9)
                has = letters[part.first:part.first + texts] & (n_langs > 0)
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(part.first, texts),
                    languages.take(pa.array(np.where(has, best, n_langs))),
                    pa.array(np.where(has, np.minimum(score, 1.0), 0.0))], ["id", "lang_pred", "score"])

    kind = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"),
                       F.coalesce(F.col(text_col).rlike(r"\p{L}"), F.lit(False)).alias("letters"))
    return rows.mapInArrow(predict, f"id {kind}, lang_pred string, score double").withColumnRenamed("id", id_col)


def sample_share(df: DataFrame, most: int) -> float:
    """The share of rows that leaves about ``most`` of them."""
    return min(1.0, most / max(1, df.count()))


def in_share(id_col: str, share: float):
    """Whether a row belongs to that share, by a hash of its id."""
    return F.pmod(F.xxhash64(F.lit("fit"), F.col(id_col)), F.lit(1_000_000)) < int(share * 1_000_000)


def sample_languages(docs: DataFrame, most: int, id_col: str = "doc_id") -> DataFrame:
    """The labelled texts of ``docs``, about ``most`` of each language."""
    rows = docs.where("text is not null and lang is not null")
    counts = {r.lang: r["count"] for r in rows.groupBy("lang").count().collect()}
    if not counts:
        return rows
    size = F.create_map(*(F.lit(x) for item in counts.items() for x in item))[F.col("lang")]
    place = F.pmod(F.xxhash64(F.lit("fit"), F.col(id_col)), F.lit(1 << 40)) / (1 << 40)
    return rows.where(place * size < most)


def identify_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The language of every document; a quarter of the documents is held out from training."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    labelled = sample_languages(docs.where(~held_out), FIT_TEXTS)
    found = identify(docs, fit_filters(labelled.select("text", "lang")))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
