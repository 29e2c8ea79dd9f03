import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from tabscope.operators import ranking
from tabscope.operators.ranking import exact_quantiles, running_total


def test_exact_quantiles_match_numpy_with_a_hot_group(spark):
    rng = np.random.default_rng(7)
    groups = np.concatenate([np.zeros(6000, dtype=int), rng.integers(1, 40, 3000)])
    values = np.round(rng.normal(100, 30, len(groups)), 1)
    values[::17] = 5.0  # many repeats of one value
    pdf = pd.DataFrame({"g": groups, "v": values})
    df = spark.createDataFrame(pdf).repartition(5)
    got = exact_quantiles(df, ["g"], "v", [0.25, 0.5, 0.75]).toPandas().set_index("g")
    for g, part in pdf.groupby("g"):
        want = np.quantile(part.v.to_numpy(), [0.25, 0.5, 0.75])
        row = got.loc[g]
        assert row["n"] == len(part)
        assert np.allclose([row["q_0"], row["q_1"], row["q_2"]], want, rtol=0, atol=1e-9)


def test_quantiles_of_narrowed_groups_match_numpy(spark, monkeypatch):
    """Groups are narrowed here from 1,000 values on, with a sketch coarse enough to matter."""
    monkeypatch.setattr(ranking, "WHOLE_GROUP", 1000)
    monkeypatch.setattr(ranking, "SKETCH_ACCURACY", 100)
    rng = np.random.default_rng(9)
    parts = {1: rng.normal(0, 1, 30_000), 2: np.repeat([1.0, 2.0], [5000, 5000]), 3: rng.integers(0, 5, 7001).astype(float),
             4: np.full(2000, 3.5), 5: rng.normal(0, 1, 1000), 6: np.exp(rng.normal(0, 9, 20_001))}
    pdf = pd.concat([pd.DataFrame({"g": g, "v": v}) for g, v in parts.items()])
    probs = [0.0, 0.01, 0.25, 0.5, 0.999, 1.0]
    rows = exact_quantiles(spark.createDataFrame(pdf).repartition(9), ["g"], "v", probs).collect()
    assert len(rows) == len(parts)
    for row in rows:
        assert [row[f"q_{i}"] for i in range(len(probs))] == np.quantile(parts[row.g], probs).tolist()


def test_quantiles_single_value_and_nulls(spark):
    df = spark.createDataFrame([(1, 3.0), (1, None), (2, None)], "g int, v double")
    got = {r["g"]: r for r in exact_quantiles(df, ["g"], "v", [0.5]).collect()}
    assert got[1]["q_0"] == 3.0 and 2 not in got


def test_running_total_numbers_rows_within_groups(spark):
    rng = np.random.default_rng(3)
    pdf = pd.DataFrame({"g": rng.integers(0, 3, 5000), "t": rng.permutation(5000)})
    df = spark.createDataFrame(pdf).repartition(7)
    out = running_total(df, ["g"], ["t"], before_col="b", total_col="n").toPandas()
    out = out.sort_values(["g", "t"])
    expected = out.groupby("g").cumcount()
    assert (out["b"].to_numpy() == expected.to_numpy()).all()
    assert (out["n"] == out.groupby("g")["t"].transform("size")).all()


def test_running_total_across_many_small_batches(spark):
    rng = np.random.default_rng(5)
    pdf = pd.DataFrame({"g": rng.integers(0, 4, 3000), "t": rng.permutation(3000),
                        "w": rng.integers(1, 4, 3000)})
    old = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "37")
    try:
        out = running_total(spark.createDataFrame(pdf), ["g"], ["t"], weight=F.col("w"),
                            before_col="b", total_col="n").toPandas()
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", old)
    out = out.sort_values(["g", "t"])
    expected = out.groupby("g")["w"].cumsum() - out["w"]
    assert (out["b"].to_numpy() == expected.to_numpy()).all()
    assert (out["n"] == out.groupby("g")["w"].transform("sum")).all()


def test_small_groups_need_no_sketch_and_no_copies_of_values(spark, capsys):
    rows = spark.range(3000).selectExpr("id % 3 AS g", "CAST(id AS double) AS v")
    found = exact_quantiles(rows, ["g"], "v", [0.25, 0.5])
    assert {r.g: (r.n, r.q_0, r.q_1) for r in found.collect()} == {
        g: (1000, 749.25 + g, 1498.5 + g) for g in range(3)}
    found.explain()
    final = capsys.readouterr().out.split("Initial Plan")[0]
    assert "collect_list" in final and "explode" not in final and "percentile_approx" not in final
