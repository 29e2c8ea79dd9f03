"""Encode and decode text columns with a SentencePiece model.

Texts of ordinary length are encoded where they are read. Giant ones are split
into chunks that tasks segment independently, see tabscope.llm.segmentation.
"""

from __future__ import annotations

import json
import os
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabscope.llm.segmentation import Chunk, PieceModel, boundary_states

#: Longer texts are split, into chunks of CHUNK_CHARS.
GIANT_CHARS, CHUNK_CHARS = 100_000, 8_192
_ROWS = 256  # encoded at once
_IDS = pa.list_(pa.int32())


def load_model(path: str | None = None) -> PieceModel:
    """The model file, by default piece_bpe_32k.model in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return PieceModel(file.read())


def _id_lists(rows: list[list[int]]) -> pa.Array:
    offsets = np.cumsum([0, *map(len, rows)])
    flat = np.fromiter(chain.from_iterable(rows), np.int32, offsets[-1])
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(flat))


def _encode_giants(giants: DataFrame, model: PieceModel, chunk_chars: int) -> DataFrame:
    """Token ids by ``digest`` of the distinct texts in ``giants(digest, text)``."""

    def split(batches):
        margin = model.longest
        for batch in batches:
            for digest, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                text = model.processor.normalize(text)
                for number, at in enumerate(range(0, len(text), chunk_chars)):
                    begin = max(0, at - margin)
                    end = min(len(text), at + chunk_chars)
                    yield pa.RecordBatch.from_pydict({
                        "digest": [digest], "number": [number], "text": [text[begin:end + margin]],
                        "begin": [at - begin], "end": [end - begin]})

    def measure(batches):
        for batch in batches:
            found = []
            for text, begin, end in zip(*(c.to_pylist() for c in batch.columns[2:]), strict=True):
                entries, exits, matrix = Chunk(model, text, begin, end).transfer()
                cells = [(int(i), int(j), float(matrix[i, j])) for i, j in zip(*np.nonzero(matrix > -np.inf))]
                found.append(json.dumps([entries, exits, cells]))
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(found, pa.string())],
                                             ["digest", "number", "transfer"])

    def combine(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values("number")
        transfers = []
        for entries, exits, cells in map(json.loads, frame.transfer):
            matrix = np.full((len(entries), len(exits)), -np.inf)
            for i, j, weight in cells:
                matrix[i, j] = weight
            transfers.append((list(map(tuple, entries)), list(map(tuple, exits)), matrix))
        return pd.DataFrame({"digest": frame.digest, "number": frame.number,
                             "states": [[*a, *b] for a, b in boundary_states(transfers)]})

    def trace(batches):
        for batch in batches:
            rows = [[i for p in Chunk(model, text, begin, end).pieces_between((s[0], s[1]), (s[2], s[3]))
                     for i in model.ids(p)]
                    for text, begin, end, s in zip(*(c.to_pylist() for c in batch.columns[2:]), strict=True)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], _id_lists(rows)], ["digest", "number", "ids"])

    chunks = (giants.mapInArrow(split, "digest string, number long, text string, begin long, end long")
              .repartition("digest", "number").dropDuplicates(["digest", "number"]).checkpoint())
    states = (chunks.mapInArrow(measure, "digest string, number long, transfer string")
              .groupBy("digest").applyInPandas(combine, "digest string, number long, states array<int>"))
    pieces = (chunks.join(states, ["digest", "number"])
              .select("digest", "number", "text", "begin", "end", "states")
              .mapInArrow(trace, "digest string, number long, ids array<int>"))
    return pieces.groupBy("digest").agg(F.sort_array(F.collect_list(F.struct("number", "ids"))).alias("parts")).select(
        "digest", F.flatten("parts.ids").alias("ids"))


def encode(docs: DataFrame, model: PieceModel, text_col: str = "text", to: str = "token_ids",
           giant_chars: int = GIANT_CHARS, chunk_chars: int = CHUNK_CHARS) -> DataFrame:
    """``docs`` with the token ids of each whole text, as the model's own encoder gives them.

    All other columns and all rows stay, in no set order. Null and empty texts have no
    tokens. Characters outside the vocabulary become byte tokens.
    """
    def plain(batches):
        for batch in batches:
            for at in range(0, len(batch), _ROWS):
                part = batch.slice(at, _ROWS)
                ids = model.processor.encode([t or "" for t in part.column(part.num_columns - 1).to_pylist()], num_threads=1)
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], _id_lists(ids)], [*part.schema.names[:-1], to])

    kept = [c for c in docs.columns if c != to]
    giant = F.coalesce(F.length(text_col) > giant_chars, F.lit(False))
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.select(kept).schema), f"`{to}` array<int>"])
    short = docs.where(~giant).select(*kept, F.col(text_col).alias("__input")).mapInArrow(plain, schema)
    long = docs.where(giant).withColumn("__digest", F.sha2(text_col, 256))
    ids = _encode_giants(long.select(F.col("__digest").alias("digest"), F.col(text_col).alias("text")), model, chunk_chars)
    return short.union(long.join(ids.toDF("__digest", "__ids"), "__digest").select(*kept, "__ids"))


def decode(tokens: DataFrame, model: PieceModel, ids_col: str = "token_ids", to: str = "decoded") -> DataFrame:
    """``tokens`` with the text of each list of ids; a null list gives an empty text."""

    def run(batches):
        for batch in batches:
            for at in range(0, len(batch), _ROWS):
                part = batch.slice(at, _ROWS)
                column = part.column(part.schema.get_field_index(ids_col))
                flat = column.flatten().to_numpy(zero_copy_only=False).tolist()
                ends = np.cumsum(column.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)).tolist()
                ids = [flat[a:b] for a, b in zip([0, *ends], ends)]
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.array(model.processor.decode(ids, num_threads=1), pa.string())],
                    [*part.schema.names, to])

    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in tokens.schema), f"`{to}` string"])
    return tokens.mapInArrow(run, schema)


def encode_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Token ids of every document, and whether they decode to exactly its text."""
    model = load_model()
    docs = spark.read.parquet(f"{base_dir}/documents.parquet").select("doc_id", "text")
    back = decode(encode(docs, model), model)
    return back.select("doc_id", F.size("token_ids").cast("long").alias("n_tokens"), "token_ids",
                       (F.col("decoded") == F.coalesce("text", F.lit(""))).alias("restored"))
