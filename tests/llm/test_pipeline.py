"""All stages of the corpus pipeline, one after another."""

import random

import corpus_pipeline
from pyspark.sql import functions as F


def test_all_stages_take_effect(spark, data_dir, scratch):
    """Made-up rows join real documents: copies, one passage that two texts share, a benchmark item, and odd texts."""
    source = f"{data_dir}/sf0.01"  # smaller tables have too few labels to learn from
    docs = spark.read.parquet(f"{source}/documents.parquet").where("text is not null")
    item = spark.read.parquet(f"{source}/benchmark.parquet").where(
        F.size(F.split("text", r"\s+")) < 45).orderBy(F.desc(F.length("text"))).first().text  # too short for the repeated-text stage
    words = lambda k, n, rng=random.Random(4), seen={}: seen.setdefault((k, n), " ".join(
        "".join(rng.choices("abdeilmnorstu", k=rng.randrange(3, 9))) for _ in range(n)))
    own = {-1: words(1, 80), -2: words(1, 80), -3: words(2, 60) + " " + words(3, 70), -4: words(4, 60) + " " + words(3, 70),
           -5: words(5, 40) + " " + item + " " + words(6, 40), -6: "", -7: None, -8: words(7, 100)}
    made = spark.createDataFrame([*own.items()], "doc_id long, text string").select(
        "doc_id", "text", F.lit("en").alias("lang"), F.lit("made").alias("source"), F.length("text").cast("long").alias("n_chars"))
    docs.unionByName(made.select(docs.columns)).write.parquet(f"{scratch}/documents.parquet")
    for name in ("labels", "benchmark"):
        spark.read.parquet(f"{source}/{name}.parquet").write.parquet(f"{scratch}/{name}.parquet")

    rows = {r.doc_id: r for r in corpus_pipeline.run(spark, scratch).collect()}
    kept = {k for k in own if k in rows}
    assert kept in ({-1, -3, -4, -6, -7, -8}, {-2, -3, -4, -6, -7, -8})
    assert [rows[k].text.strip() for k in (-3, -4, -8)] == [words(2, 60), words(4, 60), words(7, 100)]
    assert all(len(r.token_ids) > 0 for r in rows.values() if r.text)
    assert docs.count() * 0.5 < len(rows) < docs.count() + len(own)
