"""Column expressions shared by all operators."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def qcol(name: str) -> Column:
    """Reference a column by its exact name, even with dots or spaces."""
    return F.col("`" + name.replace("`", "``") + "`")


def clean_number(c: Column) -> Column:
    """A numeric column as double, with NaN and infinities turned into null."""
    d = c.cast("double")
    return F.when(F.isnan(d) | (F.abs(d) == float("inf")), F.lit(None).cast("double")).otherwise(d)


def round_half_up(c: Column, digits: int) -> Column:
    """Round half away from zero, with NaN and infinities made null first."""
    return F.round(clean_number(c), digits)


def is_numeric_type(dtype: T.DataType) -> bool:
    return isinstance(dtype, T.NumericType) and not isinstance(dtype, T.BooleanType)


def numeric_columns(df: DataFrame, columns: list[str]) -> list[str]:
    types = {f.name: f.dataType for f in df.schema.fields}
    return [c for c in columns if is_numeric_type(types[c])]


def text_columns(df: DataFrame, columns: list[str]) -> list[str]:
    types = {f.name: f.dataType for f in df.schema.fields}
    return [c for c in columns if isinstance(types[c], T.StringType)]


def data_columns(df: DataFrame, exclude: list[str]) -> list[str]:
    """All columns in schema order except bookkeeping ones."""
    return [f.name for f in df.schema.fields if f.name not in set(exclude)]


def dtype_name(dtype: T.DataType) -> str:
    return dtype.simpleString()


def _java_style_text(x: float) -> str | None:
    """Shortest round-trip decimal text of a double, in the familiar layout.

    Plain notation with at least one fractional digit for magnitudes in
    [1e-3, 1e7), otherwise ``d.dddE±n``. ``repr`` gives the shortest digits.
    """
    if x is None or x != x or x in (float("inf"), float("-inf")):
        return None
    if x == 0:
        return "-0.0" if str(x).startswith("-") else "0.0"
    digits = repr(x)
    mantissa, _, exp = digits.lower().partition("e")
    sign = "-" if mantissa.startswith("-") else ""
    mantissa = mantissa.lstrip("-")
    whole, _, frac = mantissa.partition(".")
    frac = frac.rstrip("0") if frac else ""
    exponent = int(exp) if exp else 0
    # normalise to a digit string and a decimal exponent
    all_digits = (whole + frac).lstrip("0")
    point = len(whole) + exponent  # position of the decimal point in whole+frac
    lead_zeros = len(whole + frac) - len((whole + frac).lstrip("0"))
    point -= lead_zeros
    all_digits = all_digits.rstrip("0") or "0"
    a = abs(x)
    if 1e-3 <= a < 1e7:
        if point <= 0:
            text = "0." + "0" * (-point) + all_digits
        elif point >= len(all_digits):
            text = all_digits + "0" * (point - len(all_digits)) + ".0"
        else:
            text = all_digits[:point] + "." + all_digits[point:]
        return sign + text
    e = point - 1
    return sign + all_digits[0] + "." + (all_digits[1:] or "0") + "E" + str(e)


@F.pandas_udf(T.StringType())
def double_text(values: pd.Series) -> pd.Series:
    """Vectorised wrapper of the shortest-text rule for doubles."""
    return values.map(lambda v: None if pd.isna(v) else _java_style_text(float(v)))


def value_text(c: Column, dtype: T.DataType) -> Column:
    """Text of a value as shown to users: strings as they are, integers in
    plain decimal and doubles by the shortest round-trip rule."""
    if isinstance(dtype, (T.FloatType, T.DoubleType)):
        return double_text(clean_number(c))
    return c.cast("string")
