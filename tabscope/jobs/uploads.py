"""Jobs over uploaded files: registration, CSV parsing, type inference,
conversions and CSV export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabscope.functions.values import clean_number
from tabscope.session import new_work_path
from tabscope.sources import csv_files as CF
from tabscope.sources import csv_lines as CL
from tabscope.sources import export as EX
from tabscope.tables import SHEET_DATA_COLUMNS, SHEET_KEY, read_table, sheet_rows

# Accepted file types (lower-case extension) and the upload size limit in bytes.
ACCEPTED_EXTENSIONS = ["csv", "xlsx", "xls"]
MAX_UPLOAD_BYTES = 50 * 1024 * 1024


def _parsed(spark: SparkSession, base_dir: str) -> dict[str, DataFrame]:
    return CL.parse_lines(read_table(spark, base_dir, "upload_lines"), SHEET_KEY)


def ingest_csv_uploads(spark: SparkSession, base_dir: str) -> DataFrame:
    """Parse every CSV upload into header-named text cells.

    Writes three tables below the shared folder: the cells, the quarantined
    over-long lines, and the data rows and columns per upload. Returns the
    cells as written.
    """
    out = new_work_path(spark, "ingest_csv_uploads")
    parsed = _parsed(spark, base_dir)
    parsed["cells"].write.parquet(f"{out}/cells")
    parsed["rejected"].write.parquet(f"{out}/quarantine")
    cells = spark.read.parquet(f"{out}/cells")
    rows = cells.groupBy(SHEET_KEY).agg(F.count_distinct("line_no").alias("data_rows"))
    stats = (parsed["headers"].select(SHEET_KEY, F.col("columns").alias("data_columns"))
             .join(rows, SHEET_KEY, "left").fillna(0, ["data_rows"]))
    stats.write.parquet(f"{out}/upload_stats")
    return cells


def infer_upload_types(spark: SparkSession, base_dir: str) -> DataFrame:
    """bigint, double, boolean or string per CSV upload column."""
    parsed = _parsed(spark, base_dir)
    return CL.infer_types(parsed["cells"], parsed["headers"], SHEET_KEY)


def load_csv_files(spark: SparkSession, folder: str) -> DataFrame:
    """Every cell of the CSV files in the ``upload_id=<id>`` folders below ``folder``, with its column's type.

    Writes three tables below the shared folder: the typed cells, the quarantined over-long
    lines with file and position, and the columns, types and row count of each file. Returns
    the cells as written.
    """
    out = new_work_path(spark, "load_csv_files")
    for name, table in CF.load_typed_cells(spark, folder, SHEET_KEY).items():
        table.write.parquet(f"{out}/{name}")
    return spark.read.parquet(f"{out}/cells")


def to_int(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every CSV cell as a whole number; one fractional value fails its column."""
    return CL.to_int_cells(_parsed(spark, base_dir)["cells"], SHEET_KEY)


def to_float(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every CSV cell as a double; unreadable values become null."""
    return CL.to_float_cells(_parsed(spark, base_dir)["cells"], SHEET_KEY)


def register_uploads(spark: SparkSession, base_dir: str) -> DataFrame:
    """File type and size check of every upload, with its row and column counts."""
    uploads = read_table(spark, base_dir, "uploads")
    name = F.col("file_name")
    ext = F.when(F.instr(name, ".") > 0, F.lower(F.substring_index(name, ".", -1))).otherwise(F.lit(""))
    typed_ok = ext.isin(ACCEPTED_EXTENSIONS)
    size_ok = F.col("size_bytes") <= MAX_UPLOAD_BYTES
    reg = uploads.select(SHEET_KEY, "session_id", ext.alias("extension"),
                         (typed_ok & size_ok).alias("accepted"),
                         F.when(~typed_ok, "unsupported_type").when(~size_ok, "too_large").alias("reason"))
    parsed = _parsed(spark, base_dir)
    csv_counts = parsed["headers"].join(
        parsed["cells"].groupBy(SHEET_KEY).agg(F.count_distinct("line_no").alias("_lines")),
        SHEET_KEY, "left").select(SHEET_KEY, F.coalesce("_lines", F.lit(0)).alias("csv_rows"),
                                  F.col("columns").alias("csv_columns"))
    sheet_counts = sheet_rows(spark, base_dir).groupBy(SHEET_KEY).agg(F.count(F.lit(1)).alias("sheet_rows"))
    out = reg.join(csv_counts, SHEET_KEY, "left").join(sheet_counts, SHEET_KEY, "left")
    has_csv = F.col("csv_columns").isNotNull()
    has_sheet = F.col("sheet_rows").isNotNull()
    return out.select(
        SHEET_KEY, "session_id", "extension", "accepted", "reason",
        F.when(F.col("accepted") & has_csv, F.col("csv_rows"))
        .when(F.col("accepted") & has_sheet, F.col("sheet_rows")).cast("long").alias("row_count"),
        F.when(F.col("accepted") & has_csv, F.col("csv_columns"))
        .when(F.col("accepted") & has_sheet, F.lit(len(SHEET_DATA_COLUMNS))).cast("int").alias("column_count"))


def export_cleaned_csv(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write each upload's rows as a headered CSV folder and check the round trip."""
    rows = sheet_rows(spark, base_dir).select(SHEET_KEY, *SHEET_DATA_COLUMNS)
    out = new_work_path(spark, "export_cleaned_csv")
    return EX.export_and_verify(rows, SHEET_KEY, out)
