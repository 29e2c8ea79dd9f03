"""Write one headered CSV folder per dataset and verify the files read back.

CSV rules: a header line, comma separators, no index column, fields with
commas, quotes or line breaks quoted with doubled inner quotes, null written
as an empty field, spaces kept, and numbers written in a form that reads back
to the same value. NaN is written as null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabscope.functions.values import clean_number, qcol

CSV_OPTIONS = {"header": "true", "sep": ",", "quote": '"', "escape": '"',
               "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
               "nullValue": "", "emptyValue": "", "multiLine": "true", "encoding": "UTF-8"}

# Rows that one CSV file holds, about.
ROWS_PER_FILE = 1_000_000


def _normalised(df: DataFrame, key: str) -> DataFrame:
    """NaN as null and empty text as null: what a reader gets back."""
    cols = []
    for f in df.schema.fields:
        if f.name == key:
            cols.append(qcol(f.name))
        elif isinstance(f.dataType, (T.FloatType, T.DoubleType)):
            cols.append(clean_number(qcol(f.name)).alias(f.name))
        elif isinstance(f.dataType, T.StringType):
            cols.append(F.when(qcol(f.name) != "", qcol(f.name)).alias(f.name))
        else:
            cols.append(qcol(f.name))
    return df.select(*cols)


def write_csv_folders(df: DataFrame, key: str, path: str, rows_per_file: int = ROWS_PER_FILE) -> None:
    """One folder ``<key>=<value>`` per dataset, with one file for about every ``rows_per_file`` rows.

    A small dataset gives one file. A large one is dealt over several tasks by the content of
    its rows, and each of its files has the header line.
    """
    out = df.select(*[clean_number(qcol(f.name)).alias(f.name)
                      if isinstance(f.dataType, (T.FloatType, T.DoubleType)) else qcol(f.name)
                      for f in df.schema.fields])
    files = df.groupBy(F.col(key).alias("_key")).agg(F.ceil(F.count(F.lit(1)) / rows_per_file).alias("_files"))
    part = F.pmod(F.xxhash64(*[qcol(c) for c in df.columns]), F.coalesce("_files", F.lit(1)))
    (out.join(files, F.col(key) == F.col("_key"), "left").withColumn("_part", part)
     .repartition(key, "_part").drop("_key", "_files", "_part")
     .write.partitionBy(key).options(**CSV_OPTIONS).csv(path))


def read_csv_folders(spark, path: str, schema: T.StructType) -> DataFrame:
    return spark.read.options(**CSV_OPTIONS).schema(schema).csv(path)


def export_and_verify(df: DataFrame, key: str, path: str) -> DataFrame:
    """Write, read back and compare multisets of rows per dataset.

    Returns (key, rows_written, roundtrip_ok).
    """
    write_csv_folders(df, key, path)
    data_schema = T.StructType([f for f in df.schema.fields if f.name != key]
                               + [df.schema[key]])
    back = read_csv_folders(df.sparkSession, path, data_schema).select(*df.columns)
    before, after = _normalised(df, key), _normalised(back, key)
    both = before.withColumn("_more", F.lit(1)).unionByName(after.withColumn("_more", F.lit(-1)))
    diff = both.groupBy(*map(qcol, df.columns)).agg(F.sum("_more").alias("_more")).where("_more != 0")
    bad = diff.groupBy(key).agg(F.count(F.lit(1)).alias("_bad"))
    written = df.groupBy(key).agg(F.count(F.lit(1)).alias("rows_written"))
    return written.join(bad, key, "left").select(
        key, "rows_written", F.col("_bad").isNull().alias("roundtrip_ok"))
