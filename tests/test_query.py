"""Saved questions run over their own datasets; those that can't run say why."""

import json
import time
from concurrent.futures import ThreadPoolExecutor

import duckdb
from tabscope.operators.query import answer_questions, query_table


def test_answers_keep_their_order_and_failures_have_reasons(spark, scratch):
    rows = spark.createDataFrame([(1, n, "a" if n % 2 else None) for n in range(50)] + [(2, 7, "b")],
                                 "upload_id long, n int, t string")
    asked = spark.createDataFrame([
        (1, 1, "SELECT n, t FROM df ORDER BY n DESC -- last ones first"), (2, 2, "select count(*) AS c from df;"),
        (3, 2, "SELECT n FROM df WHERE n > 100"), (4, 1, "SELECT nope FROM df"), (5, 1, "SELECT n FROM other"),
        (6, 1, "SELEC n"), (7, 1, "DROP VIEW df"), (8, 9, "SELECT n FROM df"), (9, 1, "SELECT n / 0 FROM df"),
        (10, 2, "WITH x AS (SELECT n FROM df) SELECT n, n FROM x")], "query_id long, upload_id long, sql string")
    got = {}
    for r in answer_questions(asked, rows, "upload_id", f"{scratch}/work").orderBy("query_id", "row_no").collect():
        got.setdefault(r.query_id, []).append((r.row_no, r.answer, r.error))
    assert [(n, json.loads(a)) for n, a, _ in got[1]] == [
        (i + 1, {"n": 49 - i, "t": "a" if (49 - i) % 2 else None}) for i in range(20)]
    assert got[2] == [(1, '{"c":1}', None)]
    assert got[3] == [(None, None, None)]
    reasons = {q: got[q][0][2] for q in range(4, 10)}
    assert reasons == {4: "UNRESOLVED_COLUMN.WITH_SUGGESTION", 5: "TABLE_OR_VIEW_NOT_FOUND", 6: "PARSE_SYNTAX_ERROR",
                       7: "PARSE_SYNTAX_ERROR", 8: "PATH_NOT_FOUND", 9: "DIVIDE_BY_ZERO"}
    assert got[10][0][0] == 1 and got[10][0][2] is None


def test_a_known_schema_saves_a_job(spark, scratch):
    table = spark.range(3).coalesce(1)
    table.write.parquet(f"{scratch}/table")
    context = spark.sparkContext

    def ask():
        context.setJobGroup("known schema", "")
        return query_table(spark, f"{scratch}/table", "SELECT id FROM df WHERE id > 0", schema=table.schema).collect()

    with ThreadPoolExecutor(1) as pool:  # the job group and the query's session stay in its thread
        rows = pool.submit(ask).result()
    assert [r.id for r in rows] == [1, 2]
    while not (jobs := context.statusTracker().getJobIdsForGroup("known schema")):
        time.sleep(0.1)
    assert len(jobs) == 1
