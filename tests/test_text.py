from pyspark.sql import functions as F

from tabscope.functions.dates import parse_datetime_text
from tabscope.operators import replies as R


def test_dates_accept_only_real_dates_in_known_forms(spark):
    rows = [" 2024-02-29 ", "2025-02-30", "2024-13-01", "3/4/2024", "2024/3/4", "2024-01-05T10:11:12",
            "2024-01-05 24:00:00", "Jan 5, 2024", "2024", None]
    df = spark.createDataFrame([(r,) for r in rows], "s string")
    got = [r[0] for r in df.select(parse_datetime_text(F.col("s")).cast("string")).collect()]
    assert got == ["2024-02-29 00:00:00", None, None, "2024-03-04 00:00:00", "2024-03-04 00:00:00",
                   "2024-01-05 10:11:12", None, None, None, None]


def test_json_recovery_rules(spark):
    # replies are made up for the test
    texts = ['{"a": 1}', '```json\n{"a": 2}\n```', 'Here it is: {"a": 3} hope it helps',
             'see {"a": "}"} ok', 'no object here', '{"a": 1, "a": 2}', "[1, 2, 3]", "", None,
             '{"a": {"b": "\\"}"}} tail']
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "reply_id int, text string")
    got = [(r["method"], r["json"]) for r in R.with_recovered(df).orderBy("reply_id").collect()]
    assert got[0] == ("direct", '{"a": 1}')
    assert got[1] == ("fence", '{"a": 2}')
    assert got[2] == ("balanced", '{"a": 3}')
    assert got[3] == ("balanced", '{"a": "}"}')
    assert got[4] == (None, None) and got[5] == (None, None) and got[6] == (None, None)
    assert got[7] == (None, None) and got[8] == (None, None)
    assert got[9] == ("balanced", '{"a": {"b": "\\"}"}}')


def test_missing_required_keys_in_order(spark):
    df = spark.createDataFrame([(1, "critic", '{"summary": 1, "approved": null}'),
                                (2, "query", "nothing")], "reply_id int, agent string, text string")
    got = {r["reply_id"]: (r["missing_keys"], r["valid"])
           for r in R.with_missing_keys(R.with_recovered(df)).collect()}
    assert got[1] == (["quality_score", "issues", "corrections"], False)
    assert got[2] == (None, False)


def test_heavy_rows_are_spread_over_small_tasks(spark):
    from tabscope.tables import spread_rows
    rows = spread_rows(spark.range(0, 1000, 1, 1), 50)
    sizes = rows.rdd.glom().map(len).collect()
    assert len(sizes) == 20 and max(sizes) <= 60 and sum(sizes) == 1000


def test_replies_are_parsed_only_after_they_are_dealt_over_tasks(spark, scratch, capsys):
    from tabscope.jobs.replies import parse_planner_replies
    # replies are made up for the test
    rows = [(1, "planner", '{"cleaning_steps": [{"action": "normalize", "column": "x"}, 3]}'), (2, "planner", "no object"),
            (3, "insight", '{"cleaning_steps": [{"action": "normalize"}]}'), (4, "planner", None)]
    spark.createDataFrame([(i, "s", a, t) for i, a, t in rows], "reply_id long, session_id string, agent string, text string") \
        .write.parquet(f"{scratch}/llm_replies.parquet")
    steps = parse_planner_replies(spark, scratch)
    steps.explain()
    parsed, _, read = capsys.readouterr().out.partition("Exchange")
    assert "parseJson" in parsed and "agent" in read and "parseJson" not in read
    assert [(r.reply_id, r.step_pos, r.action, r.column_name, r.params) for r in steps.collect()] == [(1, 1, "normalize", "x", "{}")]
