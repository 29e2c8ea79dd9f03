"""Phrases whose words occur together far more often than apart, for each language.

Counts are exact. One table holds every frequent phrase of one to ``longest`` words. It
is merged with itself twice: in prefix order, where a phrase meets its leading words, and
in suffix order, where it meets its trailing words. That gives the counts on both sides of
every cut, and the counts of the phrases that extend another by a word on either side.

Most phrases are rare, and a phrase is no more frequent than the word pairs in it. Longer
phrases are therefore counted only where all their word pairs may be frequent, which a
bitmap of fixed size tells.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabscope.llm.words import FOLD, SLICE_BYTES, Slice, mix, slices, words_of

#: Bytes that end a piece of text; no phrase reaches across them.
ENDS_PIECE = np.zeros(256, bool)
ENDS_PIECE[[*b".,;:!?", *range(10, 14)]] = True
ENDS_WORD = ENDS_PIECE.copy()
ENDS_WORD[[32, 9]] = True

#: Bits of the bitmap of frequent word pairs: 4 MB, sent to every task. A pair of another
#: text may share its bit, so a full bitmap costs time, never a count.
PAIR_BITS = 1 << 25
_COUNTS = "lang string, words int, phrase string, n long"


def _parts(column: pa.Array) -> Iterator[Slice]:
    """The texts in slices of about SLICE_BYTES; longer texts are cut at the ends of pieces."""
    for part in slices(column):
        if len(part.data) <= SLICE_BYTES or len(part.bounds) > 2:
            yield part
            continue
        cuts = np.append(np.flatnonzero(ENDS_PIECE[part.data]) + 1, len(part.data))
        at = 0
        while at < len(part.data):
            k = np.searchsorted(cuts, at + SLICE_BYTES, "right")
            end = int(cuts[k - 1]) if k and cuts[k - 1] > at else int(cuts[k])
            yield Slice(part.first, part.data[at:end], np.array([0, end - at]))
            at = end


def _pair_bits(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (mix(left * np.uint64(3) + right) % np.uint64(PAIR_BITS)).astype(np.int64)


def _count_part(part: Slice, sizes: range, pairs: np.ndarray | None) -> Iterator[tuple[int, pa.Array, np.ndarray]]:
    """(words, phrases, counts) of each size in one slice; size 0 is the empty phrase, found once per word."""
    words = words_of(part, ENDS_WORD)
    total = len(words.start)
    if not total:
        return
    letters = FOLD[part.data[~ENDS_WORD[part.data]]]
    offsets = np.concatenate([[0], np.cumsum(words.end - words.start)]).astype(np.int32)
    coded = pa.StringArray.from_buffers(total, pa.py_buffer(offsets), pa.py_buffer(letters)).dictionary_encode()
    ids, names = coded.indices.to_numpy().astype(np.int64), coded.dictionary
    stops = np.cumsum(ENDS_PIECE[part.data])
    follows = (stops[words.start[:-1]] == stops[words.start[1:]]) & (words.text[:-1] == words.text[1:])
    if pairs is not None:
        bits = _pair_bits(words.hash[:-1], words.hash[1:])
        follows &= (pairs[bits >> 3] >> (bits & 7)) & 1 == 1
    if 0 in sizes:
        yield 0, pa.array([""]), np.array([total])
    at, rank = np.arange(total), ids  # where phrases start, and equal numbers for equal phrases
    for size in range(1, sizes.stop):
        if size > 1:
            more = at + size - 1 < total
            more[more] = follows[at[more] + size - 2]
            at, rank = at[more], rank[more] * len(names) + ids[at[more] + size - 1]
        if not len(at):
            return
        _, first, rank, counts = np.unique(rank, return_index=True, return_inverse=True, return_counts=True)
        if size in sizes:
            terms = [names.take(pa.array(ids[at[first] + k])) for k in range(size)]
            yield size, pc.binary_join_element_wise(*terms, " ") if size > 1 else terms[0], counts


def count_phrases(texts: DataFrame, sizes: range, pairs: np.ndarray | None = None) -> DataFrame:
    """Occurrences ``n`` of every phrase of ``texts(lang, text)`` by lang and number of words.

    With ``pairs``, phrases that hold a word pair outside this bitmap are left out.
    """
    shared = texts.sparkSession.sparkContext.broadcast(pairs)

    def run(batches):
        for batch in batches:
            langs = batch.column(0)
            for lang in pc.unique(langs):
                for part in _parts(batch.column(1).filter(pc.equal(langs, lang))):
                    for size, phrases, counts in _count_part(part, sizes, shared.value):
                        yield pa.RecordBatch.from_arrays(
                            [pa.repeat(lang, len(phrases)), pa.repeat(pa.scalar(size, pa.int32()), len(phrases)),
                             phrases, pa.array(counts, pa.int64())], ["lang", "words", "phrase", "n"])

    return texts.mapInArrow(run, _COUNTS).groupBy("lang", "words", "phrase").agg(F.sum("n").alias("n"))


def _pair_bitmap(pairs: DataFrame) -> np.ndarray:
    """A bitmap of the word pairs in column ``phrase``; what reaches the driver is no larger than it."""

    def run(batches):
        for batch in batches:
            for part in slices(batch.column(0)):
                hashes = words_of(part).hash
                bits = _pair_bits(hashes[::2], hashes[1::2])
                yield pa.RecordBatch.from_arrays([pa.array(bits >> 3), pa.array(1 << (bits & 7))], ["byte", "bit"])

    cells = (pairs.select("phrase").mapInArrow(run, "byte long, bit long")
             .groupBy("byte").agg(F.expr("cast(bit_or(bit) as int)").alias("bits"))
             .select(F.col("byte").cast("int").alias("byte"), "bits").toArrow())
    bitmap = np.zeros(PAIR_BITS >> 3, np.uint8)
    bitmap[cells["byte"].to_numpy()] = cells["bits"].to_numpy()
    return bitmap


def collocations(docs: DataFrame, lang_col: str = "lang", text_col: str = "text", longest: int = 4,
                 least: int = 30, absorbed_pct: int = 80, top: int | None = 2000) -> DataFrame:
    """The phrases of 2 to ``longest`` words with the strongest ties, best first, per language.

    A-Z count as a-z. Phrases occur within pieces of text that ``. , ; : ! ?`` and line ends
    bound. One that occurs ``n`` >= ``least`` times is scored at its weakest cut into two parts:
    2,000,000 n / (left + right), where left and right count the parts on their own, rounded
    down. Phrases that mostly (``absorbed_pct``) occur within one longer frequent phrase are left
    out. Null languages count as ``und``; null and empty texts have no words. Columns: lang,
    rank, phrase, n, left, right, total (all words of the language), score.
    """
    texts = docs.select(F.coalesce(lang_col, F.lit("und")).alias("lang"), F.col(text_col).alias("text"))
    short = count_phrases(texts, range(3)).where((F.col("n") >= least) | (F.col("words") == 0)).checkpoint()
    pairs = _pair_bitmap(short.where("words = 2"))
    counts = short.where("words > 0")
    if longest > 2:
        long = count_phrases(texts, range(3, longest + 1), pairs).where(F.col("n") >= least)
        counts = counts.union(long).checkpoint()

    phrases = counts.where("words > 1")
    cuts = (phrases.withColumn("cut", F.explode(F.expr("sequence(1, words - 1)")))
            .withColumn("head", F.expr("substring_index(phrase, ' ', cut)"))
            .withColumn("tail", F.expr("substring(phrase, length(head) + 2)")))
    in_prefix_order = counts.select("lang", F.col("phrase").alias("head"), F.col("n").alias("left"))
    in_suffix_order = counts.select("lang", F.col("phrase").alias("tail"), F.col("n").alias("right"))
    whole = "cast({} as decimal(19, 0))".format
    score = F.expr(f"cast((2000000 * {whole('n')}) div ({whole('left')} + {whole('right')}) as bigint)")
    weakest = (cuts.join(in_prefix_order.hint("merge"), ["lang", "head"]).join(in_suffix_order.hint("merge"), ["lang", "tail"])
               .groupBy("lang", "phrase", "n").agg(F.min(F.struct(score.alias("score"), "cut", "left", "right")).alias("at")))

    # A phrase inside a longer one is also inside one that has a single word more and is no rarer.
    inner = F.array(F.expr("substring_index(phrase, ' ', words - 1)"),
                    F.expr("substring(phrase, length(substring_index(phrase, ' ', 1)) + 2)"))
    extended = (phrases.where("words > 2").select("lang", F.explode(inner).alias("phrase"), "n")
                .groupBy("lang", "phrase").agg(F.max("n").alias("longer")))
    absorbed = F.expr(f"100 * {whole('longer')} >= {absorbed_pct} * {whole('n')}")
    kept = (weakest.join(extended.hint("merge"), ["lang", "phrase"], "left")
            .where(F.col("longer").isNull() | ~absorbed)
            .select("lang", "phrase", "n", "at.left", "at.right", "at.score"))
    best_first = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("n"), "phrase")
    ranked = kept.withColumn("rank", F.row_number().over(best_first))
    if top is not None:
        ranked = ranked.where(F.col("rank") <= top)
    totals = short.where("words = 0").select("lang", F.col("n").alias("total"))
    return ranked.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "n",
                                              "left", "right", "total", "score")


def mine_collocations(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 2,000 strongest phrases of each language of the documents, with the counts behind their scores."""
    found = collocations(spark.read.parquet(f"{base_dir}/documents.parquet"))
    return found.select("lang", "rank", "phrase", F.col("n").alias("a"), F.col("left").alias("l"),
                        F.col("right").alias("r"), F.col("total").alias("n"), "score")
