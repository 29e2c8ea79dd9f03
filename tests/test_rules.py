from pyspark.sql import functions as F


def test_upload_registration(spark, data_dir):
    import os
    from tabscope.jobs.uploads import register_uploads
    base = os.path.join(data_dir, "sf0.001")
    out = register_uploads(spark, base).toPandas()
    uploads = spark.read.parquet(f"{base}/uploads.parquet").toPandas().set_index("upload_id")
    for r in out.itertuples():
        name = uploads.loc[r.upload_id, "file_name"]
        ext = name.rsplit(".", 1)[1].lower() if "." in name else ""
        assert r.extension == ext
        ok = ext in ("csv", "xlsx", "xls") and uploads.loc[r.upload_id, "size_bytes"] <= 52_428_800
        assert r.accepted == ok
        assert (r.reason is None) == ok
        if not ok:
            assert r.reason == ("unsupported_type" if ext not in ("csv", "xlsx", "xls") else "too_large")
            assert r.row_count != r.row_count or r.row_count is None


def test_describe_all_matches_pandas(spark, data_dir):
    import os

    import numpy as np
    import pandas as pd

    from tabscope.jobs.statistics import describe_all
    base = os.path.join(data_dir, "sf0.001")
    got = describe_all(spark, base).toPandas().set_index(["upload_id", "column_name", "stat"])
    rows = pd.read_parquet(f"{base}/sheet_rows.parquet")
    for uid, part in list(rows.groupby("upload_id"))[:10]:
        prod = part["product"].dropna()
        counts = prod.value_counts()
        top = sorted(counts[counts == counts.max()].index)[0] if len(counts) else None
        assert got.loc[(uid, "product", "count"), "num_value"] == len(prod)
        assert got.loc[(uid, "product", "unique"), "num_value"] == prod.nunique()
        assert got.loc[(uid, "product", "top"), "text_value"] == top
        sales = part["sales"].replace([np.inf, -np.inf], np.nan).dropna()
        if len(sales) > 1:
            assert np.isclose(got.loc[(uid, "sales", "50%"), "num_value"], sales.quantile(0.5))
            assert np.isclose(got.loc[(uid, "sales", "std"), "num_value"], sales.std())


def test_findings_pick_emptiest_column_and_most_outliers(spark, scratch):
    import pandas as pd

    from tabscope.jobs.quality import findings
    n = 20
    pdf = pd.DataFrame({
        "upload_id": [7] * n, "row_no": list(range(n)),
        "order_date": ["2024-01-%02d" % (i + 1) for i in range(n)],
        "product": ["p"] * n, "category": ["c"] * n,
        "region": [None] * 9 + ["North"] * 11,                    # 45% empty: drop_column
        "sales": [float(10 + i) for i in range(n - 3)] + [1000.0, 2000.0, 3000.0],  # three outliers
        "quantity": list(range(n)), "discount": [0.1] * n,
        "profit": [float(i) for i in range(n)], "customer_age": [30 + i for i in range(n)],
        "rating": [4.0] * n, "note": ["x"] * n,
        "loaded_at": pd.Timestamp("2024-02-01")})
    spark.createDataFrame(pdf).write.parquet(f"{scratch}/sheet_rows.parquet")
    got = {r["category"]: r for r in findings(spark, scratch).collect()}
    assert (got["recommendation"]["subject"], got["recommendation"]["action"],
            got["recommendation"]["metric_value"]) == ("region", "drop_column", 45.0)
    assert (got["anomaly"]["subject"], got["anomaly"]["metric_value"]) == ("sales", 3.0)
    assert got["pattern"]["subject"] in {"customer_age~profit", "customer_age~quantity", "profit~quantity"}
