"""Encode and decode texts with a byte-pair vocabulary that marks word ends.

The distinct words of many texts are merged together. Their symbols lie in one flat
array; each round finds the rank of every neighbouring pair by binary search over the
sorted merges, and merges the pair of lowest rank in every word at once.
"""

from __future__ import annotations

import hashlib
import json
import os
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Texts are worked through in groups of about this many characters; longer texts are cut at white space.
GROUP_CHARS = 1 << 20
_NO_MERGE = np.iinfo(np.int32).max


@dataclass
class Vocabulary:
    """Tokens by id, merges sorted by pair, and how texts fall into words."""

    tokens: list[str]
    special: dict[str, int]
    pattern: str
    inner: np.ndarray  # id of each byte inside a word
    final: np.ndarray  # id of each byte at the end of a word
    pairs: np.ndarray  # left id * 2**32 + right id, ascending
    ranks: np.ndarray
    merged: np.ndarray


def byte_letters() -> list[str]:
    """The printable letter that stands for each byte: itself, or the next free one from U+0100 on."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = iter(range(256, 512))
    return [chr(b) if b in shown else chr(next(others)) for b in range(256)]


def load_vocabulary(path: str | None = None) -> Vocabulary:
    """Read a tokenizer file, by default word_bpe_49k.json in the folder that TOKENIZER_DIR names.

    It must lower-case and compose the text (NFC), split it by one pattern, and merge bytes with
    a word-end suffix; any other kind is refused.
    """
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        spec = json.load(file)
    model = spec["model"]
    steps = [s["type"] for s in (spec["normalizer"] or {}).get("normalizers", [])]
    splits = [s["type"] for s in (spec["pre_tokenizer"] or {}).get("pretokenizers", [])]
    suffix = model.get("end_of_word_suffix")
    if steps != ["NFC", "Replace", "Lowercase"] or splits != ["Split", "ByteLevel"] or not suffix or spec["decoder"]:
        raise ValueError("not a lower-casing byte-pair vocabulary with word ends")
    ids = model["vocab"]
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    tokens = [""] * (max(*ids.values(), *special.values()) + 1)
    for token, i in (ids | special).items():
        tokens[i] = token
    merges = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
    pairs = np.array([(ids[a] << 32) + ids[b] for a, b in merges])
    order = np.argsort(pairs)
    letters = byte_letters()
    return Vocabulary(tokens, special, spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"],
                      np.array([ids[c] for c in letters]), np.array([ids[c + suffix] for c in letters]),
                      pairs[order], order.astype(np.int32), np.array([ids[a + b] for a, b in merges])[order])


def merge_words(vocabulary: Vocabulary, data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of many words that lie in ``data`` one after another, and the number of the word of each id."""
    symbols = vocabulary.inner[data]
    symbols[ends - 1] = vocabulary.final[data[ends - 1]]
    word = np.repeat(np.arange(len(ends)), np.diff(ends, prepend=0))
    rank = np.full(len(symbols), _NO_MERGE, np.int32)  # of each symbol with the next one of its word
    target = np.zeros(len(symbols), np.int64)

    def look_up(at: np.ndarray) -> None:
        rank[at] = _NO_MERGE
        at = at[at + 1 < len(symbols)]
        at = at[word[at] == word[at + 1]]
        key = (symbols[at] << 32) + symbols[at + 1]
        found = np.minimum(np.searchsorted(vocabulary.pairs, key), len(vocabulary.pairs) - 1)
        known = vocabulary.pairs[found] == key
        rank[at[known]], target[at[known]] = vocabulary.ranks[found[known]], vocabulary.merged[found[known]]

    look_up(np.arange(len(symbols)))
    done = []
    while len(symbols):
        starts = np.flatnonzero(np.diff(word, prepend=-1))
        lowest = np.repeat(np.minimum.reduceat(rank, starts), np.diff(starts, append=len(word)))
        open_ = lowest < _NO_MERGE
        if not open_.all():  # words without a pair to merge are complete
            done.append((word[~open_], symbols[~open_]))
            symbols, word, rank, target, lowest = (x[open_] for x in (symbols, word, rank, target, lowest))
        at = np.flatnonzero(rank == lowest)
        first = np.diff(at, prepend=-2) != 1  # of three equal symbols, the first two merge
        at = at[(np.arange(len(at)) - np.maximum.accumulate(np.where(first, np.arange(len(at)), 0))) % 2 == 0]
        symbols[at] = target[at]
        keep = np.ones(len(symbols), bool)
        keep[at + 1] = False
        symbols, word, rank, target = (x[keep] for x in (symbols, word, rank, target))
        at -= np.arange(len(at))
        look_up(np.concatenate([at, at[at > 0] - 1]))
    if not done:
        return symbols, word
    word, symbols = (np.concatenate(x) for x in zip(*done, strict=True))
    order = np.argsort(word, kind="stable")
    return symbols[order], word[order]


class Encoder:
    """Encodes lists of texts; made once per task."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.words = regex.compile(vocabulary.pattern).findall
        self.special = regex.compile("(" + "|".join(map(regex.escape, sorted(vocabulary.special, key=len, reverse=True))) + ")")

    def _words_of(self, text: str) -> list[str]:
        """Special tokens are found in the text as it stands, all other words in its lower-cased form."""
        if self.vocabulary.special and (parts := self.special.split(text))[1:]:
            return [w for i, part in enumerate(parts) for w in ([part] if i % 2 else self._lower_words(part))]
        return self._lower_words(text)

    def _lower_words(self, text: str) -> list[str]:
        # A capital sigma becomes the plain small one, also at the end of a word.
        return self.words(unicodedata.normalize("NFC", text).replace("Σ", "σ").lower())

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The token ids of each text."""
        if not texts:
            return []
        found = [self._words_of(t) for t in texts]
        coded = pa.array([w for words in found for w in words], pa.large_string()).dictionary_encode()
        names, ends = coded.dictionary, np.cumsum([len(words) for words in found])
        if not len(names):
            return [np.zeros(0, np.int32)] * len(texts)
        _, offsets, data = names.buffers()
        offsets = np.frombuffer(offsets, np.int64)[1:len(names) + 1]
        ids, word = merge_words(self.vocabulary, np.frombuffer(data, np.uint8)[:offsets[-1]], offsets)
        special = pc.index_in(names, pa.array(self.vocabulary.special, pa.large_string())).fill_null(-1).to_numpy()
        if (special >= 0).any():
            first = np.diff(word, prepend=-1) > 0
            values = np.array([*self.vocabulary.special.values()])
            ids = np.where(special[word] >= 0, values[special[word]], ids)
            keep = first | (special[word] < 0)
            ids, word = ids[keep], word[keep]
        sizes = np.bincount(word, minlength=len(names))
        begins = np.cumsum(sizes) - sizes
        codes = coded.indices.to_numpy()
        sizes, begins = sizes[codes], begins[codes]
        after = np.cumsum(sizes)
        flat = ids[np.arange(after[-1]) + np.repeat(begins - after + sizes, sizes)].astype(np.int32)
        return np.split(flat, np.concatenate([[0], after])[ends[:-1]])


def _groups(texts: list[str | None]) -> Iterator[list[tuple[int, str]]]:
    """(number, text or part of a text) in groups of bounded size."""
    group, size = [], 0
    for number, text in enumerate(texts):
        at, text = 0, text or ""
        while at < len(text) or at == 0:
            end = min(at + GROUP_CHARS, len(text))
            if end < len(text):
                space = regex.compile(r"\s").search(text, end)
                end = space.start() if space else len(text)
            group.append((number, text[at:end]))
            size += end - at
            if size >= GROUP_CHARS:
                yield group
                group, size = [], 0
            at = max(end, 1)
    yield group


def encode(docs: DataFrame, vocabulary: Vocabulary, text_col: str = "text", to: str = "token_ids") -> DataFrame:
    """``docs`` with the token ids of each whole text in column ``to``; null and empty texts have none.

    Special tokens whose strings stand in a text are recognised; none are added.
    """

    def run(batches):
        encoder = Encoder(vocabulary)
        for batch in batches:
            texts = batch.column(batch.num_columns - 1).to_pylist()
            ids, sizes = [], np.zeros(len(texts) + 1, np.int64)
            for group in _groups(texts):
                for (number, _), part in zip(group, encoder.encode([t for _, t in group]), strict=True):
                    ids.append(part)
                    sizes[number + 1] += len(part)
            flat = np.concatenate(ids) if ids else np.zeros(0, np.int32)
            column = pa.ListArray.from_arrays(pa.array(np.cumsum(sizes).astype(np.int32)), pa.array(flat, pa.int32()))
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], column], [*batch.schema.names[:-1], to])

    kept = [F.col(f"`{c}`") for c in docs.columns if c != to]
    schema = docs.select(kept).withColumn("__input", F.array(F.lit(0))).schema
    schema[-1].name = schema.names[-1] = to
    return docs.select(*kept, F.col(text_col).alias("__input")).mapInArrow(run, schema)


def decode(tokens: DataFrame, vocabulary: Vocabulary, ids_col: str = "token_ids", to: str = "decoded") -> DataFrame:
    """``tokens`` with their strings joined by spaces, as this kind of vocabulary decodes; null lists give empty text."""

    def run(batches):
        names = pa.array(vocabulary.tokens, pa.string())
        for batch in batches:
            for at in range(0, len(batch), 256):
                part = batch.slice(at, 256)
                column = part.column(part.schema.get_field_index(ids_col))
                sizes = column.value_lengths().fill_null(0).to_numpy()
                words = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(sizes)).astype(np.int32)), names.take(column.flatten()))
                yield pa.RecordBatch.from_arrays([*part.columns, pc.binary_join(words, " ")], [*part.schema.names, to])

    others = tokens.drop(to)
    return others.mapInArrow(run, others.withColumn(to, F.lit("")).schema)


def _digests(tokens: DataFrame, ids_col: str, to: str) -> DataFrame:
    """The SHA-256 of each id list, written as little-endian 32-bit integers."""

    def run(batches):
        for batch in batches:
            column = batch.column(batch.schema.get_field_index(ids_col))
            flat = column.flatten().to_numpy().astype("<u4")
            ends = np.cumsum(column.value_lengths().fill_null(0).to_numpy()).tolist()
            found = [hashlib.sha256(flat[a:b]).hexdigest() for a, b in zip([0, *ends], ends)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found)], [*batch.schema.names, to])

    return tokens.mapInArrow(run, tokens.withColumn(to, F.lit("")).schema)


def round_trip_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Token counts and digests of the ids and of the decoded text of every document."""
    vocabulary = load_vocabulary()
    docs = spark.read.parquet(f"{base_dir}/documents.parquet").select("doc_id", "text")
    tokens = _digests(encode(docs, vocabulary), "token_ids", "ids_sha256").drop("text")
    return decode(tokens, vocabulary).select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"), "ids_sha256",
        F.sha2("decoded", 256).alias("decoded_sha256"))
