"""Find benchmark items that leaked into training texts.

The test items form an inverted index with BM25 weights, long ones in parts that a
passage can hold. Each passage of every document is a query, and block-max WAND
retrieves all items of which a part is above a threshold.
Most passages end before that: upper bounds per block of items are summed for all
passages at once, and none of their blocks can reach the threshold. For retrieved
items the document must also hold most of the question's and of the answer's word runs.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabscope.llm.words import Words, rolling, slices, words_of

#: Passages are two neighbouring steps of this many words, so they overlap by half.
#: Items are indexed in parts of at most one step, which lie whole in some passage wherever they start.
STEP_WORDS = 64
#: The least BM25 score, as a share of the score of the item's own text, or of one of its parts.
LEAST_SCORE = 0.5
#: The least share of three-word runs found, for the question and for the answer.
LEAST_OVERLAP = 0.6
RUN_WORDS = 3
#: Items are indexed in blocks of about this many parts, each a pass over the documents.
ITEMS_PER_INDEX = 20_000

K1, B = 1.2, 0.75
_POSTING_BLOCK = 64
#: Items per block of the bounds that are summed for all passages at once. Words in more
#: than _MOST_BLOCKS blocks only count by the most that they give an item of the block.
_BOUND_BLOCK, _MOST_BLOCKS = 4, 64


class Postings(NamedTuple):
    """The parts of items that hold a term, ascending, their weights, and bounds per block and overall."""

    items: list[int]
    weights: list[float]
    block_bounds: list[float]
    bound: float


class BlockBounds(NamedTuple):
    """Per rarer term, ascending, its blocks and its greatest weight in each; from common terms, one sum per block."""

    terms: np.ndarray
    edges: np.ndarray
    blocks: np.ndarray
    weights: np.ndarray
    common: np.ndarray


class ItemIndex(NamedTuple):
    ids: list
    runs: list[tuple[int, np.ndarray, np.ndarray]]  # their length, those of the question, those of the answer
    owner: list[int]  # the item of each part
    terms: dict[int, Postings]
    bounds: BlockBounds


def split_item(text: str) -> tuple[str, str]:
    """Question and answer: the answer is the last line or sentence, if there is more than one."""
    parts = re.split(r"(?<=[.!?:])\s+|\n+", text.strip())
    return (text.strip()[:-len(parts[-1])], parts[-1]) if len(parts) > 1 else (text, text)


def _words(text: str) -> np.ndarray:
    return np.concatenate([words_of(part).hash for part in slices(pa.array([text]))])


def _item_runs(text: str, hashes: np.ndarray) -> tuple[int, np.ndarray, np.ndarray]:
    """The run length in words, and the runs that touch the question and the answer."""
    size = min(RUN_WORDS, len(hashes))
    runs = rolling(hashes, size)
    answer = len(_words(split_item(text)[1]))
    if answer == len(hashes):
        return size, runs, runs
    return size, runs[:len(hashes) - answer], runs[max(0, len(hashes) - answer - size + 1):]


def build_index(items: list[tuple]) -> ItemIndex:
    """Index (id, text) pairs. Weights are scaled so that the own text of each part of an item scores 1."""
    items = [(i, text, _words(text)) for i, text in items if text]
    items = [x for x in items if len(x[2])]
    if not items:
        return ItemIndex([], [], [], {}, None)
    split = [np.array_split(words, -(-len(words) // STEP_WORDS)) for *_, words in items]
    owner = [k for k, pieces in enumerate(split) for _ in pieces]
    parts = [words for pieces in split for words in pieces]
    counts = [np.unique(words, return_counts=True) for words in parts]
    term, frequency = np.unique(np.concatenate([c[0] for c in counts]), return_counts=True)
    rarity = np.log(1 + (len(parts) - frequency + 0.5) / (frequency + 0.5))
    mean = np.mean([len(words) for words in parts])
    lists: dict[int, tuple[list, list]] = {}
    for k, ((terms, tf), words) in enumerate(zip(counts, parts, strict=True)):
        weight = rarity[np.searchsorted(term, terms)] * tf * (K1 + 1) / (tf + K1 * (1 - B + B * len(words) / mean))
        for t, w in zip(terms.tolist(), (weight / weight.sum()).tolist(), strict=True):
            entry = lists.setdefault(t, ([], []))
            entry[0].append(k)
            entry[1].append(w)
    terms, rare = {}, []
    common = np.zeros(len(parts))
    for t, (at, weights) in sorted(lists.items()):
        blocks = [max(weights[k:k + _POSTING_BLOCK]) for k in range(0, len(at), _POSTING_BLOCK)]
        terms[t] = Postings(at, weights, blocks, max(blocks))
        most: dict[int, float] = {}
        for k, w in zip(at, weights, strict=True):
            most[k // _BOUND_BLOCK] = max(w, most.get(k // _BOUND_BLOCK, 0.0))
        if len(most) > _MOST_BLOCKS:
            common[at] += weights
        else:
            rare.append((t, most))
    bounds = BlockBounds(
        np.array([t for t, _ in rare], np.uint64), np.cumsum([0, *(len(most) for _, most in rare)]),
        np.array([k for _, most in rare for k in most], np.int64), np.array([w for _, most in rare for w in most.values()]),
        np.maximum.reduceat(common, np.arange(0, len(parts), _BOUND_BLOCK)))
    runs = [_item_runs(text, words) for _, text, words in items]
    return ItemIndex([i for i, *_ in items], runs, owner, terms, bounds)


def retrieve(index: ItemIndex, terms: list[int], threshold: float) -> dict[int, float]:
    """All parts of items whose score for the distinct query terms reaches the threshold, by block-max WAND."""
    found = {}
    cursors = [[p.items[0], 0, p] for t in terms if (p := index.terms.get(t))]

    def forward(cursor: list, item: int) -> None:
        items = cursor[2].items
        at = cursor[1] = bisect_left(items, item, cursor[1])
        cursor[0] = items[at] if at < len(items) else -1

    while cursors:
        cursors.sort(key=lambda c: c[0])
        total, pivot = 0.0, None
        for k, cursor in enumerate(cursors):
            total += cursor[2].bound
            if total >= threshold:
                pivot = k
                break
        if pivot is None:
            break
        item = cursors[pivot][0]
        while pivot + 1 < len(cursors) and cursors[pivot + 1][0] == item:
            pivot += 1
        near = cursors[:pivot + 1]
        for cursor in near:
            if cursor[0] < item:
                forward(cursor, item)
        blocks = [(c, c[1] // _POSTING_BLOCK) for c in near if c[0] >= 0]
        if sum(c[2].block_bounds[b] for c, b in blocks) >= threshold:
            score = sum(c[2].weights[c[1]] for c in near if c[0] == item)
            if score >= threshold:
                found[item] = score
            following = item + 1
        else:  # no item before the end of the nearest block, or before the next list starts, can reach it
            ends = [c[2].items[min((b + 1) * _POSTING_BLOCK, len(c[2].items)) - 1] + 1 for c, b in blocks]
            following = max(item + 1, min(ends + [c[0] for c in cursors[pivot + 1:]]))
        for cursor in near:
            if 0 <= cursor[0] < following:
                forward(cursor, following)
        cursors = [c for c in cursors if c[0] >= 0]
    return found


def _able_passages(hashes: np.ndarray, step: np.ndarray, joined: np.ndarray, bounds: BlockBounds) -> np.ndarray:
    """The passages in which the bounds of some block of items reach the threshold.

    ``step`` numbers each word's step; ``joined`` tells whether a step's passage goes on into the next.
    """
    steps, blocks = len(joined), len(bounds.common)
    sums = np.zeros((steps, blocks))
    if len(bounds.terms):
        at = np.minimum(np.searchsorted(bounds.terms, hashes), len(bounds.terms) - 1)
        known = bounds.terms[at] == hashes
        before = known & (step > 0) & joined[step - 1]  # these words also end the passage before
        cells = np.unique(np.concatenate([step[known], step[before] - 1]) * len(bounds.terms)
                          + np.concatenate([at[known], at[before]]))
        owner, term = cells // len(bounds.terms), cells % len(bounds.terms)
        size = np.diff(bounds.edges)[term]
        place = np.arange(size.sum()) + np.repeat(bounds.edges[term] - np.cumsum(size) + size, size)
        sums = np.bincount(np.repeat(owner, size) * blocks + bounds.blocks[place], bounds.weights[place],
                           steps * blocks).reshape(steps, blocks)
    return np.flatnonzero((sums + bounds.common >= LEAST_SCORE - 1e-9).any(axis=1))


def _candidates(words: Words, index: ItemIndex) -> dict[int, dict[int, float]]:
    """Per text, the retrieved items with the best score of a part over its passages."""
    first = np.searchsorted(words.text, words.text)  # each word's first word of its text
    step = (np.arange(len(words.text)) - first) // STEP_WORDS
    starts = np.flatnonzero(np.append(True, (np.diff(step) != 0) | (np.diff(words.text) != 0)))
    ends = np.append(starts[1:], len(words.text))
    joined = np.append(words.text[starts[1:]] == words.text[starts[:-1]], False)
    passage_end = np.where(joined, np.append(ends[1:], 0), ends)
    able = _able_passages(words.hash, np.repeat(np.arange(len(starts)), ends - starts), joined, index.bounds)
    found: dict[int, dict[int, float]] = {}
    for k in able:
        best = found.setdefault(int(words.text[starts[k]]), {})
        terms = np.unique(words.hash[starts[k]:passage_end[k]]).tolist()
        for part, score in retrieve(index, terms, LEAST_SCORE).items():
            item = index.owner[part]
            best[item] = max(score, best.get(item, 0.0))
    return found


def _matches(texts: pa.Array, index: ItemIndex) -> list[tuple]:
    """Row, item id, score and overlaps of every text that holds an item."""
    found = []
    for part in slices(texts):
        words = words_of(part)
        if not len(words.text) or not index.ids:
            continue
        for text, scores in _candidates(words, index).items():
            a, b = np.searchsorted(words.text, [text, text + 1])
            for item, score in scores.items():
                size, *runs = index.runs[item]
                own = rolling(words.hash[a:b], size)
                shares = [float(np.isin(r, own).mean()) for r in runs]
                if min(shares) >= LEAST_OVERLAP:
                    found.append((part.first + text, index.ids[item], score, *shares))
    return found


def _indexes(items: DataFrame):
    """Broadcast indexes of ``items(item, text)``, each of about ITEMS_PER_INDEX parts."""
    parts = F.ceil(F.size(F.split("text", r"[\x20\x09-\x0D]+")) / STEP_WORDS)
    blocks = 1 + (items.agg(F.sum(parts)).first()[0] or 0) // ITEMS_PER_INDEX
    for k in range(blocks):
        block = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == k).collect()
        yield items.sparkSession.sparkContext.broadcast(build_index(sorted((tuple(r) for r in block), key=str)))


def find_leaks(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
               item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """One row per document and test item that it holds: both ids, the BM25 score as a
    share of the item's own, and the shares of question and answer found. The score of
    an item of over STEP_WORDS words is that of its best part; the shares are of it all.

    Case of A-Z is ignored. An item's answer is its last sentence or line; an item
    with just one is its own answer. Null and empty texts and items match nothing.
    Repeated documents are reported each; items with equal texts too.
    """
    kinds = [docs.schema[id_col].dataType.simpleString(), items.schema[item_col].dataType.simpleString()]
    names = ["doc", "item", "score", "question_overlap", "answer_overlap"]
    queries = docs.select(F.col(id_col).alias("doc"), F.col(text_col).alias("text"))
    pairs = items.select(F.col(item_col).alias("item"), F.col(item_text_col).alias("text")).where("text is not null")
    item_type = pa.int64() if kinds[1] in ("int", "bigint") else pa.string()

    def search(index):
        def scan(batches):
            for batch in batches:
                rows = _matches(batch.column(1), index.value)
                cols = list(zip(*rows, strict=True)) or [()] * 5
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(cols[0], pa.int64())), pa.array(cols[1], item_type),
                     *(pa.array(c, pa.float64()) for c in cols[2:])], names)
        return scan

    out = None
    for index in _indexes(pairs):
        kind = "long" if item_type == pa.int64() else "string"
        found = queries.mapInArrow(search(index), f"doc {kinds[0]}, item {kind}, score double, "
                                                  "question_overlap double, answer_overlap double")
        out = found if out is None else out.union(found)
    return out.select(F.col("doc").alias(id_col), F.col("item").cast(kinds[1]).alias(item_col), *names[2:])


def drop_leaks(docs: DataFrame, items: DataFrame, text_col: str = "text", item_col: str = "item_id",
               item_text_col: str = "text") -> DataFrame:
    """The rows of ``docs``, with all columns, whose text holds no test item."""
    where = docs.columns.index(text_col)

    def clean(index):
        def scan(batches):
            for batch in batches:
                keep = np.ones(len(batch), bool)
                keep[[row for row, *_ in _matches(batch.column(where), index.value)]] = False
                yield batch.filter(pa.array(keep))
        return scan

    for index in _indexes(items.select(F.col(item_col).alias("item"), F.col(item_text_col).alias("text"))
                          .where("text is not null")):
        docs = docs.mapInArrow(clean(index), docs.schema)
    return docs


def find_benchmark_leaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every benchmark item that a document holds."""
    read = lambda name: spark.read.parquet(f"{base_dir}/{name}.parquet")
    return find_leaks(read("documents"), read("benchmark"))
