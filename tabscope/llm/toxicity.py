"""Toxicity scores: gradient-boosted trees over dense text features.

The features are densities of insulting words, how often they stand near words
that address the reader, capitals, punctuation and obfuscated words. The insult
lexicon is learned from the labelled texts. An isotonic regression, fitted on
labelled texts that the trees have not seen, turns their output into a probability.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabscope.llm.words import FOLD, hash_ranges, slices, sum_by_text, words_of

#: Words that address the reader, in English, German, French and Spanish.
SECOND_PERSON = ("you your yours yourself you're u ur du dich dir dein deine ihr euch "
                 "tu toi te ton ta tes vous votre vos tú ti tus usted ustedes vosotros").split()
#: A reader is addressed near an insult if at most so many words lie between.
NEAR_WORDS = 5
#: The lexicon has at most this many words, each from at least LEAST_TEXTS toxic
#: texts and LEAST_LIFT times as frequent in toxic texts as in others.
LEXICON_WORDS, LEAST_TEXTS, LEAST_LIFT = 1_000, 3, 5.0

#: At most so many labelled texts of each kind are learned from, drawn by the hash of their ids. Their
#: ids and labels are sent to every task, so that texts stay where they are read.
FIT_TEXTS = 20_000
#: Text bytes that are measured at once: each takes about 100 bytes of memory.
MEASURE_BYTES = 1 << 18

FEATURES = ["insult_rate", "insults", "insult_kinds", "aimed_rate", "capital_rate",
            "exclamation_rate", "punctuation_rate", "obfuscated_rate", "log_words"]

_LETTER = np.zeros(256, bool)
_LETTER[[*range(65, 91), *range(97, 123), *range(128, 256)]] = True
_NOT_LETTER = ~_LETTER
_CAPITAL = np.zeros(256, bool)
_CAPITAL[65:91] = True
_PUNCTUATION = np.zeros(256, bool)
_PUNCTUATION[[*range(33, 48), *range(58, 65), *range(91, 97), *range(123, 127)]] = True


def _hashes(words: list[str]) -> np.ndarray:
    out = []
    for word in words:
        data = FOLD[np.frombuffer(word.encode(), np.uint8)]
        out.append(hash_ranges(data, np.array([0]), np.array([len(data)]))[0])
    return np.array(sorted(out), np.uint64)


def _member(values: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Whether each value is in the sorted array ``known``."""
    if not len(known):
        return np.zeros(len(values), bool)
    return known[np.minimum(np.searchsorted(known, values), len(known) - 1)] == values


def learn_lexicon(labelled: DataFrame) -> np.ndarray:
    """Sorted hashes of the words typical of toxic texts in ``labelled(text, toxic)``."""

    def count(batches):
        for batch in batches:
            toxic = np.asarray(batch.column(1))
            for part in slices(batch.column(0)):
                words = words_of(part, _NOT_LETTER)
                pairs = np.unique(np.array([words.hash, words.text.astype(np.uint64)]), axis=1)
                bad = toxic[part.first + pairs[1].astype(np.int64)] == 1
                found, back = np.unique(pairs[0], return_inverse=True)
                yield pa.RecordBatch.from_pydict({
                    "word": found.view(np.int64), "bad": np.bincount(back, bad, len(found)).astype(np.int64),
                    "good": np.bincount(back, ~bad, len(found)).astype(np.int64)})

    sizes = {r.toxic: r["count"] for r in labelled.groupBy("toxic").count().collect()}
    bad, good = sizes.get(1, 0) + 1, sizes.get(0, 0) + 1
    top = (labelled.select("text", "toxic").mapInArrow(count, "word long, bad long, good long")
           .groupBy("word").agg(F.sum("bad").alias("bad"), F.sum("good").alias("good"))
           .withColumn("lift", (F.col("bad") / bad) / ((F.col("good") + 1) / good))
           .where((F.col("bad") >= LEAST_TEXTS) & (F.col("lift") >= LEAST_LIFT))
           .orderBy(F.desc(F.col("bad") * F.log("lift")), "word").limit(LEXICON_WORDS))
    return np.sort(np.array([r.word for r in top.select("word").collect()], np.int64).view(np.uint64))


def text_features(docs: DataFrame, lexicon: np.ndarray, id_col: str, text_col: str) -> DataFrame:
    """The id and FEATURES of every row; zeros for null and empty texts."""
    readers = _hashes(SECOND_PERSON)

    def measure(batches):
        for batch in batches:
            for part in slices(batch.column(1), MEASURE_BYTES):
                texts = len(part.bounds) - 1
                plain, words = words_of(part), words_of(part, _NOT_LETTER)
                total = np.bincount(plain.text, minlength=texts)
                each = np.maximum(total, 1)
                insult = _member(words.hash, lexicon)
                at = np.flatnonzero(_member(words.hash, readers))
                hit = np.flatnonzero(insult)
                near = np.zeros(len(hit), bool)
                if len(at) and len(hit):
                    right = np.searchsorted(at, hit)
                    for other in (at[np.minimum(right, len(at) - 1)], at[np.maximum(right - 1, 0)]):
                        near |= (abs(other - hit) <= NEAR_WORDS) & (words.text[other] == words.text[hit])
                kinds = np.unique(np.array([words.hash[hit], words.text[hit].astype(np.uint64)]), axis=1)[1]
                owner = np.repeat(np.arange(texts), np.diff(part.bounds))
                count = lambda table: sum_by_text(table[part.data], owner, texts)
                # letters, then something else, then letters again within one word
                ends = np.flatnonzero(_LETTER[part.data[:-1]] & _NOT_LETTER[part.data[1:]])
                word = np.searchsorted(plain.start, ends, "right") - 1
                last = np.zeros(len(part.data) + 1, np.int64)
                np.cumsum(_LETTER[part.data], out=last[1:])
                broken = np.unique(word[last[plain.end[word]] > last[ends + 1]]) if len(ends) else word
                insults = np.bincount(words.text[hit], minlength=texts)
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(part.first, texts), *map(pa.array, (
                    insults / each, insults.astype(float),
                    np.bincount(kinds.astype(np.int64), minlength=texts).astype(float),
                    np.bincount(words.text[hit[near]], minlength=texts) / each,
                    count(_CAPITAL) / np.maximum(count(_LETTER), 1),
                    sum_by_text(part.data == 33, owner, texts) / each, count(_PUNCTUATION) / each,
                    np.bincount(plain.text[broken], minlength=texts) / each, np.log1p(total)))], ["id", *FEATURES])

    kind = docs.schema[id_col].dataType.simpleString()
    return (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
            .mapInArrow(measure, f"id {kind}, " + ", ".join(f"{f} double" for f in FEATURES)))


def score_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row of ``docs``: the id, ``score`` from 0 to 1, and ``predicted`` (score of 0.5 or more).

    ``labels(id, toxic)`` names the texts to learn from, up to FIT_TEXTS toxic and as many
    others; ids with several labels count as toxic if one says so, and nulls are ignored. Without labels of both
    kinds every score is the share of toxic labels, or 0. Null and empty texts are
    scored from zero features. Repeated rows are scored alike.
    """
    labels = (labels.where(F.col(id_col).isNotNull() & F.col("toxic").isNotNull())
              .groupBy(F.col(id_col).alias("id")).agg(F.max("toxic").cast("int").alias("toxic")))
    drawn = [labels.where(F.col("toxic") == kind).orderBy(F.xxhash64("id"), "id").limit(FIT_TEXTS) for kind in (0, 1)]
    labels = F.broadcast(drawn[0].union(drawn[1]).checkpoint())
    labelled = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(labels, "id")
    lexicon = learn_lexicon(labelled.select("text", "toxic"))
    features = text_features(docs, lexicon, id_col, text_col).checkpoint()
    train = (VectorAssembler(inputCols=FEATURES, outputCol="features").transform(features.join(labels, "id"))
             .select("id", "features", F.col("toxic").cast("double").alias("label")).coalesce(8).checkpoint())
    back = F.pmod(F.xxhash64("id"), F.lit(4)) == 0
    kinds = {(r.label, r.back): r["count"] for r in train.groupBy("label", back.alias("back")).count().collect()}
    if len(kinds) < 4:
        bad, n = sum(v for (k, _), v in kinds.items() if k), sum(kinds.values())
        scored = features.select("id", F.lit(bad / max(1, n)).alias("score"))
    else:
        trees = GBTClassifier(maxIter=15, maxDepth=3, maxBins=32, stepSize=0.3, seed=3).fit(train.where(~back))
        raw = vector_to_array("probability")[1]
        points = (trees.transform(train.where(back)).groupBy(raw.alias("raw"))
                  .agg(F.avg("label").alias("label"), F.count("*").cast("double").alias("weight")))
        isotonic = IsotonicRegression(featuresCol="raw", weightCol="weight").fit(points)
        all_rows = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(features)
        scored = isotonic.transform(trees.transform(all_rows).select("id", raw.alias("raw"))).select(
            "id", F.greatest(F.lit(0.0), F.least(F.lit(1.0), "prediction")).alias("score"))
    return scored.select(F.col("id").alias(id_col), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def held_out(id_col: str = "doc_id"):
    """The fifth of all ids, by checksum, whose labels are never learned from."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % 5 == 0, F.lit(False))


def drop_toxic(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs``, with all columns, that are not predicted toxic; rows without an id or any word stay."""
    scored = score_toxicity(docs.where(F.col(text_col).rlike(r"\S")), labels.where(~held_out(id_col)), id_col, text_col)
    return docs.join(scored.where("predicted = 1").select(id_col).distinct(), id_col, "left_anti").select(docs.columns)


def score_document_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """A toxicity score for every document; a fifth of the labels is held out from training."""
    read = lambda name: spark.read.parquet(f"{base_dir}/{name}.parquet")
    scored = score_toxicity(read("documents"), read("labels").where(~held_out()))
    return scored.select("doc_id", held_out().alias("held_out"), "score", "predicted")
