"""How the tokens of two tokenizers line up, in each text and over a whole corpus.

Both token sequences of a text spell the same bytes. Where a token of each ends at the same
byte, the text can be cut for both; between two such cuts lies a smallest group of tokens
that match as a whole. Words are cut off first, and each different word is aligned once per
block of texts. The cuts inside words are found by divide and conquer: an interval is split at
the common end nearest to its middle, then both halves are, until no interval has one inside.

Tokens of the two sides whose bytes overlap are linked. In how many texts of the corpus a
pair of ids is linked says which tokens stand for each other. To count that, the texts of a
block share one list of their pairs, so that a frequent pair is sent once per block.
"""

from __future__ import annotations

import functools
import hashlib
import json
import os
from collections.abc import Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tabscope.llm.word_bpe import byte_letters

#: Texts are worked through in blocks of about this many bytes; a longer text is a block alone.
BLOCK_BYTES = 1 << 22


class Aligned(NamedTuple):
    """Tokens of words in groups: group g has first[first_at[g]:first_at[g + 1]], second alike."""

    whole: np.ndarray  # whether both token sequences spell the word
    group_at: np.ndarray  # groups before each word, and in all
    first: np.ndarray
    second: np.ndarray
    first_at: np.ndarray
    second_at: np.ndarray


def _nearest(first: np.ndarray, second: np.ndarray, at: np.ndarray, forward: bool) -> np.ndarray:
    """The places in ``first`` of the closest common values from the places ``at`` on, or before them; -1 if none."""
    at = at.copy()
    todo = np.arange(len(at))
    while len(todo):
        value = first[at[todo]]
        if forward:
            other = second[np.searchsorted(second, value)]
        else:
            place = np.searchsorted(second, value, "right") - 1
            other = np.where(place < 0, -1, second[place])
        apart = other != value
        todo, other = todo[apart], other[apart]
        at[todo] = np.searchsorted(first, other) if forward else np.searchsorted(first, other, "right") - 1
        todo = todo[at[todo] >= 0]
    return at


def common_ends(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """The places in ``first`` of all values that ``second`` has too. Both ascend, and share their last value."""
    if not len(first):
        return np.zeros(0, np.int64)
    common = np.zeros(len(first), bool)
    common[-1] = True
    low, high = np.array([-1]), np.array([len(first) - 1])
    while len(low):
        inside = high - low > 1
        low, high = low[inside], high[inside]
        middle = (low + high) // 2
        cut = _nearest(first, second, middle, True)
        after = cut == high
        cut[after] = _nearest(first, second, middle[after], False)
        found = cut > low
        low, high, cut = low[found], high[found], cut[found]
        common[cut] = True
        low, high = np.concatenate([low, cut]), np.concatenate([cut, high])
    return np.flatnonzero(common)


#: How texts fall into words under byte-level BPE of this kind.
_BYTE_LEVEL_WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def _byte_level(file: bytes) -> tuple[tiktoken.Encoding, list[bytes]]:
    """An encoder for a byte-level BPE file of the tokenizers library, and the bytes of each id."""
    spec = json.loads(file)
    steps, ids = spec["pre_tokenizer"] or {}, spec["model"]["vocab"]
    merges = [m.replace(" ", "") if isinstance(m, str) else "".join(m) for m in spec["model"]["merges"]]
    if (spec["normalizer"] or steps.get("type") != "ByteLevel" or steps["add_prefix_space"] or not steps["use_regex"]
            or [ids[m] for m in merges] != [*range(256, 256 + len(merges))]):
        raise ValueError("the first tokenizer is not plain byte-level BPE with ids in the order of its merges")
    special = {t["content"] for t in spec["added_tokens"]}  # their strings in a text are ordinary text
    byte_of = {c: b for b, c in enumerate(byte_letters())}
    ranks = {bytes(byte_of[c] for c in name): i for name, i in ids.items() if name not in special}
    return tiktoken.Encoding("first", pat_str=_BYTE_LEVEL_WORDS, mergeable_ranks=ranks, special_tokens={}), sorted(ranks, key=ranks.get)


class TokenizerPair:
    """A byte-level BPE file of the tokenizers library and a SentencePiece model, given as bytes."""

    def __init__(self, first: bytes, second: bytes):
        self.first, names = _byte_level(first)
        self.second = SentencePieceProcessor(model_proto=second)
        pieces = [self.second.id_to_piece(i) for i in range(self.second.get_piece_size())]
        if any(regex.search(r"[^▁]▁", p) for p in pieces):
            raise ValueError("the second tokenizer has pieces that reach across spaces")
        self.bytes = (names, [bytes([int(p[3:5], 16)]) if self.second.is_byte(i) else p.replace("▁", " ").encode()
                              for i, p in enumerate(pieces)])
        self.sizes = tuple(np.array([len(b) for b in side]) for side in self.bytes)
        #: Each id as text behind each of the signs that come before ids.
        self.numerals = pa.array([f"{sign}{i}" for i in range(max(map(len, self.bytes))) for sign in ",;|"], pa.large_string())

    def align(self, words: list[str]) -> Aligned:
        """Both token sequences of words that all begin with a space, and their common groups."""
        first = [self.first.encode_ordinary(word) for word in words]  # spells every word
        second = self.second.encode([word[1:] for word in words], num_threads=1)  # puts the space there itself
        whole = np.ones(len(words), bool)
        for k, (word, ids) in enumerate(zip(words, second, strict=True)):
            if b"".join(map(self.bytes[1].__getitem__, ids)) != word.encode():
                whole[k] = False
                first[k] = second[k] = []
        at = np.cumsum([0, *map(len, first)])
        first, second = (np.fromiter(chain.from_iterable(side), np.int64) for side in (first, second))
        ends = [np.cumsum(sizes[side]) for sizes, side in zip(self.sizes, (first, second), strict=True)]
        cuts = common_ends(*ends)
        first_at = np.append(0, cuts + 1)
        second_at = np.append(0, np.searchsorted(ends[1], ends[0][cuts]) + 1)
        return Aligned(whole, np.searchsorted(first_at, at), first, second, first_at, second_at)

    def written(self, words: Aligned) -> pa.Array:
        """The groups of each word as ``;1,2|3;4|5,6``."""
        codes = np.zeros(len(words.first) + len(words.second), np.int64)
        group = np.arange(len(words.first_at) - 1)
        for ids, at, before, sign in ((words.first, words.first_at, words.second_at[:-1], 1),
                                      (words.second, words.second_at, words.first_at[1:], 2)):
            code = ids * 3
            code[at[:-1]] += sign
            codes[np.arange(len(ids)) + before[np.repeat(group, np.diff(at))]] = code
        bounds = (words.first_at + words.second_at)[words.group_at]
        _, offsets, data = self.numerals.take(pa.array(codes)).buffers()
        return pa.LargeStringArray.from_buffers(len(bounds) - 1, pa.py_buffer(np.frombuffer(offsets, np.int64)[bounds]), data)

    def links(self, words: Aligned) -> np.ndarray:
        """Every pair of overlapping tokens, in order, as first id * number of second ids + second id."""
        if not len(words.first):
            return np.zeros(0, np.int64)
        ends = [np.cumsum(sizes[side]) for sizes, side in zip(self.sizes, (words.first, words.second), strict=True)]
        closes = np.zeros((2, ends[0][-1] + 1), bool)  # whether a token of each side ends at this byte
        for side in range(2):
            closes[side, ends[side]] = True
        shared = np.flatnonzero(closes.any(axis=0))  # each link ends where either of its tokens does
        first, second = (ids[np.cumsum(row)[shared - 1]] for ids, row in zip((words.first, words.second), closes, strict=True))
        return first * len(self.bytes[1]) + second


def _sizes(words: Aligned) -> np.ndarray:
    """Of each word: first tokens, second tokens, groups and links."""
    first, second, groups = (np.diff(x) for x in (words.first_at[words.group_at], words.second_at[words.group_at], words.group_at))
    return np.stack([first, second, groups, first + second - groups], axis=1)


def _words(texts: pa.Array) -> tuple[np.ndarray, list[str], np.ndarray]:
    """The texts, with a space before each, as numbers of different words; then the words, and where each text begins.

    A word begins at a space behind a visible character, unless the text ends with it. Neither side has
    tokens that reach across.
    Null and empty texts have no words.
    """
    texts = texts.cast(pa.large_string()).fill_null("")
    space, nothing = pa.scalar(" ", pa.large_string()), pa.scalar("", pa.large_string())
    texts = pc.if_else(pc.equal(texts, nothing), nothing, pc.binary_join_element_wise(space, texts, nothing))
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if offsets[0] == offsets[-1]:
        return np.zeros(0, np.int64), [], np.zeros(len(texts) + 1, np.int64)
    letters = np.frombuffer(data, np.uint8)[:offsets[-1]]
    visible = (letters > 32) & (letters < 127)
    visible[1:] |= (letters[:-1] >= 0xC3) & (letters[:-1] <= 0xDF)  # ends a character of U+00C0 to U+07FF
    begins = letters == 32
    begins[1:] &= visible[:-1]
    begins[offsets[1:][np.diff(offsets) > 0] - 1] = False
    begins[offsets[:-1][np.diff(offsets) > 0]] = True
    at = np.append(np.flatnonzero(begins), len(letters))
    coded = pa.LargeStringArray.from_buffers(len(at) - 1, pa.py_buffer(at), data).dictionary_encode()
    return coded.indices.to_numpy().astype(np.int64), coded.dictionary.to_pylist(), np.searchsorted(at, offsets)


def _gather(values: np.ndarray, at: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """The lists values[at[r]:at[r + 1]] of all ``rows``, one after another."""
    sizes = np.diff(at)[rows]
    return values[np.arange(sizes.sum()) + np.repeat(at[rows] - np.cumsum(sizes) + sizes, sizes)]


def _sum_between(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    return np.diff(np.append(0, np.cumsum(values))[bounds])


@functools.lru_cache(1)
def _open(first: bytes, second: bytes) -> TokenizerPair:
    """Made once per Python worker."""
    return TokenizerPair(first, second)


def load_files(folder: str | None = None) -> tuple[bytes, bytes]:
    """byte_bpe_50k.json and piece_bpe_32k.model of the folder, by default the one that TOKENIZER_DIR names."""
    found = []
    for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"):
        with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
            found.append(file.read())
    return tuple(found)


def _lists(values: list[np.ndarray], kind: pa.DataType) -> pa.Array:
    ends = np.cumsum([0, *map(len, values)])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate([np.zeros(0, np.int64), *values]), kind))


def align_tokens(docs: DataFrame, files: tuple[bytes, bytes], text_col: str = "text") -> DataFrame:
    """``docs`` with the tokens of each whole text under both tokenizers and their smallest common groups.

    New columns: ``first_ids`` and ``second_ids``, and in ``first_ends`` and ``second_ends`` the number
    of tokens up to the end of each group. Columns of these names are replaced, all others and all rows
    stay. Null and empty texts, and texts that a tokenizer does not spell byte for byte, have empty lists.
    """
    names = ["first_ids", "second_ids", "first_ends", "second_ends"]

    def run(batches):
        pair = _open(*files)
        for batch in batches:
            for part in _blocks(batch):
                code, different, text_at = _words(part.columns[-1])
                words = pair.align(different)
                spelled = _sum_between(~words.whole[code], text_at) == 0
                keep = np.repeat(spelled, np.diff(text_at))
                code, text_at = code[keep], np.append(0, np.cumsum(np.diff(text_at) * spelled))
                lists = []
                for ids, at in ((words.first, words.first_at), (words.second, words.second_at)):
                    word_at = at[words.group_at]
                    lists.append(_lists(_gather(ids, word_at, code), _sum_between(np.diff(word_at)[code], text_at)))
                for at in (words.first_at, words.second_at):
                    groups = _sum_between(np.diff(words.group_at)[code], text_at)
                    ends = np.append(0, np.cumsum(_gather(np.diff(at), words.group_at, code)))
                    lists.append(_lists(ends[1:] - np.repeat(ends[np.cumsum(groups) - groups], groups), groups))
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], *lists], [*batch.schema.names[:-1], *names])

    kept = docs.drop(*names)
    schema = kept.select("*", *(F.array(F.lit(0)).alias(n) for n in names)).schema
    return docs.select(*(F.col(f"`{c}`") for c in kept.columns), F.col(text_col).alias("__input")).mapInArrow(run, schema)


def _lists(values: np.ndarray, sizes: np.ndarray, kind: pa.DataType = pa.int32()) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(sizes)), pa.int32()), pa.array(values, kind))


def _blocks(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Consecutive rows whose texts, in the last column, have about BLOCK_BYTES together."""
    size = np.cumsum(pc.binary_length(batch.columns[-1]).fill_null(0).to_numpy().astype(np.int64))
    begin = 0
    while begin < len(batch):
        end = int(np.searchsorted(size, (size[begin - 1] if begin else 0) + BLOCK_BYTES)) + 1
        yield batch.slice(begin, end - begin)
        begin = end


_COUNTS = ["first_tokens", "second_tokens", "groups", "links"]


def _measure(pair: TokenizerPair, texts: pa.Array) -> tuple[np.ndarray, list[str], np.ndarray, np.ndarray, np.ndarray]:
    """Counts and digest of each text; then text, pair and number of links of each different pair in a text."""
    code, different, text_at = _words(texts)
    words = pair.align(different)
    sizes = _sizes(words)
    spelled = _sum_between(~words.whole[code], text_at) == 0
    counts = np.stack([_sum_between(column[code], text_at) * spelled for column in sizes.T], axis=1)
    written = [""] * len(texts)
    if len(code):
        _, offsets, data = pair.written(words).take(pa.array(code)).buffers()
        bounds, data = np.frombuffer(offsets, np.int64)[text_at].tolist(), memoryview(data or b"")
        for number in np.flatnonzero(counts[:, 0]).tolist():
            written[number] = hashlib.sha256(data[bounds[number] + 1:bounds[number + 1]]).hexdigest()  # no sign at the start

    text = np.repeat(np.arange(len(texts)), np.diff(text_at))
    used = spelled[text]
    key, times = np.unique(text[used] * len(different) + code[used], return_counts=True)
    text, code = np.divmod(key, max(len(different), 1))
    link_at, pairs = np.append(0, np.cumsum(sizes[:, 3])), len(pair.bytes[0]) * len(pair.bytes[1])
    key = np.repeat(text * pairs, sizes[code, 3]) + _gather(pair.links(words), link_at, code)
    order = np.argsort(key, kind="stable")
    key, times = key[order], np.repeat(times, sizes[code, 3])[order]
    first = np.flatnonzero(np.diff(key, prepend=-1))
    text, found = np.divmod(key[first], pairs)
    return counts, written, text, found, np.add.reduceat(times, first) if len(first) else times


def score_links(docs: DataFrame, files: tuple[bytes, bytes], text_col: str = "text") -> DataFrame:
    """``docs`` with measures of how each whole text's tokens line up, and how usual their links are.

    New columns: the numbers of ``first_tokens``, ``second_tokens``, ``groups`` and ``links`` (pairs of
    tokens that overlap); ``groups_sha256`` of the groups written as ``1,2|3;4|5,6`` (empty without
    tokens); ``link_docs``, the sum over the links of the number of rows that hold the same pair of ids;
    and ``best_links``, how many links have the highest such number of their first id. Columns of these
    names are replaced, all others and all rows stay. Texts are left without tokens as in align_tokens.
    """
    kept = docs.drop(*_COUNTS, "groups_sha256", "best_links", "link_docs")
    rows = kept.select("*", *(F.lit(0).cast("long").alias(c) for c in _COUNTS), F.lit("").alias("groups_sha256"))
    names = rows.columns
    width = SentencePieceProcessor(model_proto=files[1]).get_piece_size()

    def measure(batches):
        pair, number = _open(*files), TaskContext.get().partitionId() << 32
        for batch in batches:
            for part in _blocks(batch):
                counts, written, text, found, times = _measure(pair, part.columns[-1])
                different, place = np.unique(found, return_inverse=True)
                row = pa.StructArray.from_arrays([*part.columns[:-1], *map(pa.array, counts.T), pa.array(written)], names)
                ends = np.searchsorted(text, np.arange(1, len(part) + 1))
                lists = ((ends, pa.int32()), (place, pa.int32()), (times, pa.int32()), (different, pa.int64()),
                         (np.bincount(place, minlength=len(different)), pa.int32()))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([number]), pa.ListArray.from_arrays(pa.array([0, len(row)], pa.int32()), row),
                     *(_lists(values, [len(values)], kind) for values, kind in lists)],
                    ["block", "rows", "ends", "place", "times", "pairs", "docs"])
                number += 1

    def settle(batches):
        for batch in batches:
            for k in range(len(batch)):
                row, ends, place, times, docs_of, best = (c.slice(k, 1).flatten() for c in batch.columns)
                place, times = place.to_numpy(), times.to_numpy().astype(np.int64)
                sums = [np.append(0, np.cumsum(times * x.to_numpy(zero_copy_only=False)[place]))[np.append(0, ends.to_numpy())]
                        if len(place) else np.zeros(len(row) + 1, np.int64) for x in (best, docs_of)]
                yield pa.RecordBatch.from_arrays([*row.flatten(), *(pa.array(np.diff(x)) for x in sums)],
                                                 [*names, "best_links", "link_docs"])

    nested = F.array(F.struct(*(F.col(f"`{c}`") for c in rows.columns)))
    schema = rows.select(F.lit(0).cast("long").alias("block"), nested.alias("rows"),
                         *(F.array(F.lit(0)).alias(c) for c in ("ends", "place", "times")),
                         F.array(F.lit(0).cast("long")).alias("pairs"), F.array(F.lit(0)).alias("docs")).schema
    blocks = docs.select(*(F.col(f"`{c}`") for c in kept.columns), F.col(text_col).alias("__input")).mapInArrow(measure, schema).checkpoint()
    asked = (blocks.select("block", F.posexplode(F.arrays_zip("pairs", "docs")).alias("at", "link"))
             .select("block", "at", F.col("link.pairs").alias("pair"), "link.docs"))
    known = asked.groupBy("pair").agg(F.sum("docs").alias("docs")).withColumn("first", F.expr(f"pair div {width}"))
    most = known.groupBy("first").agg(F.max("docs").alias("most"))  # no more rows than the vocabulary has ids
    known = known.join(F.broadcast(most), "first").select("pair", F.col("docs").alias("in_docs"), (F.col("docs") == F.col("most")).alias("best"))
    answers = (asked.join(known, "pair").groupBy("block")
               .agg(F.array_sort(F.collect_list(F.struct("at", "in_docs", "best"))).alias("answer")))
    found = blocks.join(answers, "block", "left").select(
        "rows", "ends", "place", "times", F.coalesce("answer.in_docs", F.array().cast("array<bigint>")).alias("in_docs"),
        F.coalesce("answer.best", F.array().cast("array<boolean>")).alias("best"))
    return found.mapInArrow(settle, rows.select("*", F.lit(0).cast("long").alias("best_links"), F.lit(0).cast("long").alias("link_docs")).schema)


def align_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """How the tokens of every document line up under both tokenizers, and how usual its token links are."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet").select("doc_id", "text")
    return score_links(docs.select("doc_id", "text"), load_files()).select(
        "doc_id", F.col("first_tokens").alias("n_a"), F.col("second_tokens").alias("n_b"), F.col("groups").alias("n_groups"),
        F.col("links").alias("n_links"), F.col("best_links").alias("n_best"), F.col("link_docs").alias("count_sum"), "groups_sha256")
