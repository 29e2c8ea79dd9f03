"""Reference SQL (DuckDB dialect) stating what the profiling jobs return.

Each constant is a plain query over the ``sheet_rows`` table; tests run it
in DuckDB on small tables and compare it with the Spark job. It is a
statement of the result, not an implementation used by the library.
"""

from __future__ import annotations

from tabscope.tables import SHEET_DATA_COLUMNS, SHEET_NUMERIC_COLUMNS

_NUM = set(SHEET_NUMERIC_COLUMNS)


def _val(c: str) -> str:
    return f"CASE WHEN isnan({c}::DOUBLE) THEN NULL ELSE {c}::DOUBLE END" if c in _NUM else c


def _union(template: str, cols: list[str]) -> str:
    return "\nUNION ALL\n".join(
        template.format(name=c, pos=i, val=_val(c), raw=c) for i, c in enumerate(cols))


def _r(expr: str, digits: int) -> str:
    return f"round(CAST({expr} AS DECIMAL(38,12)), {digits})::DOUBLE"


_LONG_ALL = _union("SELECT upload_id, '{name}' AS column_name, {pos} AS col_pos, "
                   "{val} AS v FROM sheet_rows", SHEET_DATA_COLUMNS)
_LONG_NUM = _union("SELECT upload_id, '{name}' AS column_name, {pos} AS col_pos, "
                   "{val} AS v FROM sheet_rows", SHEET_NUMERIC_COLUMNS)

TABLE_SHAPE_SQL = """
SELECT upload_id, count(*)::BIGINT AS row_count, 11::INTEGER AS column_count
FROM sheet_rows GROUP BY upload_id
"""

MISSING_PROFILE_SQL = f"""
WITH long AS ({_LONG_ALL})
SELECT upload_id, column_name, count(*) FILTER (WHERE v IS NULL)::BIGINT AS missing_count,
       {_r("100.0 * count(*) FILTER (WHERE v IS NULL) / count(*)", 2)} AS missing_pct
FROM long GROUP BY upload_id, column_name
"""

DISTINCT_COUNTS_SQL = f"""
WITH long AS ({_LONG_ALL})
SELECT upload_id, column_name, count(DISTINCT v)::BIGINT AS unique_count
FROM long GROUP BY upload_id, column_name
"""

SKEWNESS_SQL = f"""
WITH long AS ({_LONG_NUM}),
m AS (SELECT upload_id, column_name, count(v) AS n, avg(v) AS mu, min(v) AS lo, max(v) AS hi
      FROM long GROUP BY 1, 2),
c AS (SELECT l.upload_id, l.column_name, m.n, m.lo, m.hi,
             avg(power(v - mu, 2)) AS m2, avg(power(v - mu, 3)) AS m3
      FROM long l JOIN m USING (upload_id, column_name) WHERE v IS NOT NULL
      GROUP BY 1, 2, 3, 4, 5)
SELECT m.upload_id, m.column_name, m.n::BIGINT AS n,
       CASE WHEN m.n < 3 THEN NULL WHEN m.lo = m.hi THEN 0.0
            ELSE {_r("sqrt(m.n * (m.n - 1)) / (m.n - 2) * c.m3 / power(c.m2, 1.5)", 4)} END
         AS skewness
FROM m LEFT JOIN c USING (upload_id, column_name)
"""

IQR_OUTLIERS_SQL = f"""
WITH long AS ({_LONG_NUM}),
q AS (SELECT upload_id, column_name, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.75) AS q3
      FROM long GROUP BY 1, 2)
SELECT q.upload_id, q.column_name, q.q1, q.q3,
       count(*) FILTER (WHERE q.q3 > q.q1 AND (l.v < q.q1 - 1.5 * (q.q3 - q.q1)
                                             OR l.v > q.q3 + 1.5 * (q.q3 - q.q1)))::BIGINT
         AS outlier_count
FROM q JOIN long l USING (upload_id, column_name)
GROUP BY 1, 2, 3, 4
"""

_PAIRS = "\nUNION ALL\n".join(
    f"SELECT upload_id, '{a}' AS col_a, '{b}' AS col_b, {_val(a)} AS x, {_val(b)} AS y "
    f"FROM sheet_rows" for a in SHEET_NUMERIC_COLUMNS for b in SHEET_NUMERIC_COLUMNS)

CORRELATION_MATRIX_SQL = f"""
WITH p AS ({_PAIRS}),
s AS (SELECT upload_id, col_a, col_b, regr_count(x, y) AS n,
             var_pop(x) FILTER (WHERE x IS NOT NULL AND y IS NOT NULL) AS vx,
             var_pop(y) FILTER (WHERE x IS NOT NULL AND y IS NOT NULL) AS vy,
             corr(x, y) AS r
      FROM p GROUP BY 1, 2, 3)
SELECT upload_id, col_a, col_b, {_r("r", 4)} AS corr
FROM s WHERE n >= 2 AND vx > 0 AND vy > 0
"""

DUPLICATE_COUNT_SQL = f"""
WITH n AS (SELECT upload_id, {", ".join(_val(c) + " AS " + c for c in SHEET_DATA_COLUMNS)}
           FROM sheet_rows),
g AS (SELECT upload_id, count(*) AS copies FROM n
      GROUP BY upload_id, {", ".join(SHEET_DATA_COLUMNS)})
SELECT upload_id, sum(copies)::BIGINT AS row_count, count(*)::BIGINT AS distinct_rows,
       (sum(copies) - count(*))::BIGINT AS duplicate_rows
FROM g GROUP BY upload_id
"""
