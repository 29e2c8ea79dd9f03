"""Callers' SQL over single datasets, with a row cap for display."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from itertools import batched

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Rows returned to the asker at most.
RESULT_ROWS = 20
# Questions that run side by side, and those whose answers are written together.
PARALLEL_QUESTIONS = 8
WRITTEN_TOGETHER = 200
ANSWER_SCHEMA = "query_id long, dataset long, row_no int, answer string, error string"


def query_table(spark: SparkSession, path: str, sql: str, view: str = "df", limit: int = RESULT_ROWS,
                schema: StructType | None = None) -> DataFrame:
    """Run one SELECT over the Parquet table at ``path``, which it names as ``view``; at most
    ``limit`` rows come back.

    The view lives in a session of its own, so that questions can run side by side. The SQL
    is read as a named subquery: statements that change anything are syntax errors. With the
    table's ``schema``, Spark need not run a job to find it.
    """
    session = spark.newSession()
    session.conf.set("spark.sql.session.timeZone", spark.conf.get("spark.sql.session.timeZone"))
    reader = session.read if schema is None else session.read.schema(schema)
    reader.parquet(path).createOrReplaceTempView(view)
    return session.sql(f"WITH answer AS (\n{sql.strip().rstrip(';')}\n) SELECT * FROM answer LIMIT {limit}")


def answer_questions(questions: DataFrame, tables: DataFrame, key: str, work: str) -> DataFrame:
    """Run every question (query_id, ``key``, sql) over the rows of its own dataset.

    Returns (query_id, dataset, row_no, answer, error): one row per result row, with its
    values as a JSON object, in the order that the question asks for. A question with no result
    rows has one row without row_no; one that can't run has a row with Spark's error
    condition, such as ``UNRESOLVED_COLUMN.WITH_SUGGESTION``, or ``PATH_NOT_FOUND`` for a
    dataset without rows.

    One pass writes the rows of all datasets in question below the fresh folder ``work``,
    each to its own folder, so that a question reads only its dataset. Only the few
    result rows of a batch of questions pass through the driver.
    """
    spark = questions.sparkSession
    asked = questions.select("query_id", F.col(key).alias("dataset"), "sql")
    (tables.withColumn("dataset", F.col(key)).join(asked.select("dataset").distinct(), "dataset", "left_semi")
     .write.partitionBy("dataset").parquet(f"{work}/tables"))

    def answer(question) -> list[tuple]:
        about = (question.query_id, question.dataset)
        try:
            rows = query_table(spark, f"{work}/tables/dataset={question.dataset}", question.sql, schema=tables.schema).select(
                F.to_json(F.struct("*"), {"ignoreNullFields": "false"}).alias("answer")).collect()
        except PySparkException as error:
            if not error.getCondition():  # not the question's fault
                raise
            return [(*about, None, None, error.getCondition())]
        return [(*about, n, r.answer, None) for n, r in enumerate(rows, 1)] or [(*about, None, None, None)]

    spark.createDataFrame([], ANSWER_SCHEMA).write.parquet(f"{work}/answers")
    with ThreadPoolExecutor(PARALLEL_QUESTIONS) as pool:
        for some in batched(asked.toLocalIterator(), WRITTEN_TOGETHER):
            rows = [row for answers in pool.map(answer, some) for row in answers]
            spark.createDataFrame(rows, ANSWER_SCHEMA).coalesce(1).write.mode("append").parquet(f"{work}/answers")
    return spark.read.schema(ANSWER_SCHEMA).parquet(f"{work}/answers")
