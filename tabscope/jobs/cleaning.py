"""Single-step cleaning jobs over every uploaded sales sheet.

Each job applies one cleaning step to one column of every upload, the way a
cleaning recipe would, and reports per row what happened.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabscope.functions.values import clean_number
from tabscope.operators import clean as C
from tabscope.tables import SHEET_DATA_COLUMNS, SHEET_KEY, SHEET_ORDER, sheet_rows

KEYS = [SHEET_KEY]


def _rows(spark: SparkSession, base_dir: str, *cols: str) -> DataFrame:
    return sheet_rows(spark, base_dir).select(SHEET_KEY, SHEET_ORDER, *cols)


def fill_mean(spark: SparkSession, base_dir: str) -> DataFrame:
    """Null sales take the upload's mean sales (the default fill)."""
    out = C.fill_missing(_rows(spark, base_dir, "sales"), KEYS, "sales", "mean")
    return out.select(SHEET_KEY, SHEET_ORDER, "sales", "filled")


def fill_median(spark: SparkSession, base_dir: str) -> DataFrame:
    """Null profit takes the upload's interpolated median profit."""
    out = C.fill_missing(_rows(spark, base_dir, "profit"), KEYS, "profit", "median")
    return out.select(SHEET_KEY, SHEET_ORDER, "profit", "filled")


def fill_mode(spark: SparkSession, base_dir: str) -> DataFrame:
    """Null region takes the upload's most frequent region (smallest on ties)."""
    out = C.fill_missing(_rows(spark, base_dir, "region"), KEYS, "region", "mode")
    return out.select(SHEET_KEY, SHEET_ORDER, "region", "filled")


def drop_null_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows whose sales is null or NaN are removed."""
    return C.drop_null_rows(_rows(spark, base_dir, "sales"), "sales")


def drop_column(spark: SparkSession, base_dir: str) -> DataFrame:
    """The note column is removed from every upload."""
    return C.drop_column(_rows(spark, base_dir, *SHEET_DATA_COLUMNS), "note")


def to_datetime(spark: SparkSession, base_dir: str) -> DataFrame:
    """order_date text parsed into timestamps; non-dates become null."""
    out = C.to_datetime(_rows(spark, base_dir, "order_date"), "order_date", "order_ts")
    return out.select(SHEET_KEY, SHEET_ORDER, "order_ts")


def to_string(spark: SparkSession, base_dir: str) -> DataFrame:
    """rating as text, nulls kept as nulls."""
    out = C.to_text(_rows(spark, base_dir, "rating"), "rating", "rating_text")
    return out.select(SHEET_KEY, SHEET_ORDER, "rating_text")


def drop_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whole-row de-duplication per upload, keeping the first row in file order."""
    return C.drop_duplicates(_rows(spark, base_dir, *SHEET_DATA_COLUMNS), KEYS,
                             SHEET_DATA_COLUMNS, SHEET_ORDER)


def cast_strict(spark: SparkSession, base_dir: str) -> DataFrame:
    """customer_age as an 8-bit integer; one value out of range fails the upload's step."""
    out = C.cast_range_check(_rows(spark, base_dir, "customer_age"), KEYS, "customer_age",
                             -128, 127, "tinyint", "age_int8")
    return out.select(SHEET_KEY, SHEET_ORDER, "age_int8", "step_ok")


def normalize_minmax(spark: SparkSession, base_dir: str) -> DataFrame:
    """sales rescaled to 0..1 per upload by its minimum and maximum."""
    out = C.normalize(_rows(spark, base_dir, "sales"), KEYS, "sales", "minmax")
    return out.select(SHEET_KEY, SHEET_ORDER, "sales", "step_ok")


def normalize_zscore(spark: SparkSession, base_dir: str) -> DataFrame:
    """profit standardised per upload by its mean and sample standard deviation."""
    out = C.normalize(_rows(spark, base_dir, "profit"), KEYS, "profit", "zscore")
    return out.select(SHEET_KEY, SHEET_ORDER, "profit", "step_ok")
