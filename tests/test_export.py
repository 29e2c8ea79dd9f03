from pathlib import Path

from tabscope.sources import export
from tabscope.sources.export import export_and_verify, write_csv_folders

AWKWARD = ['a,b', 'say "hi"', "two\nlines", "  spaced ", "", None, "Nº2", "\\", '\\"']


def test_awkward_values_read_back(spark, scratch):
    rows = [(k, t, x, n) for k in (1, 2) for n, (t, x) in enumerate(zip(AWKWARD, [0.1, 1e-7, float("nan"), None, 1e300] * 2))]
    df = spark.createDataFrame(rows + rows[:1], "k long, t string, x double, n long")
    got = {r.k: (r.rows_written, r.roundtrip_ok) for r in export_and_verify(df, "k", f"{scratch}/out").collect()}
    assert got == {1: (10, True), 2: (9, True)}


def test_small_datasets_give_one_file_and_large_ones_several(spark, scratch):
    df = spark.range(3000).selectExpr("CASE WHEN id < 2900 THEN 1 ELSE id END AS k", "id AS n").repartition(7)
    # Spark merges tasks as small as these unless told not to
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        write_csv_folders(df, "k", f"{scratch}/out", rows_per_file=500)
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    files = {d.name: list(d.glob("part-*.csv")) for d in Path(f"{scratch}/out").glob("k=*")}
    assert len(files) == 101
    assert 1 < len(files.pop("k=1")) <= 6
    assert all(len(f) == 1 and f[0].read_text().splitlines()[0] == "n" for f in files.values())


def test_rows_are_read_back_once_and_lost_or_extra_copies_are_noticed(spark, scratch, monkeypatch, capsys):
    read = export.read_csv_folders

    def changed(*args):
        back = read(*args)
        return back.where("k != 1 or n != 3").union(back.where("k = 2 and n = 3"))

    df = spark.createDataFrame([(k, n, "a") for k in (1, 2, 3) for n in (3, 3, 4)], "k long, n long, t string")
    export_and_verify(df, "k", f"{scratch}/same").explain()
    assert capsys.readouterr().out.count("FileScan csv") == 1
    monkeypatch.setattr(export, "read_csv_folders", changed)
    got = {r.k: (r.rows_written, r.roundtrip_ok) for r in export_and_verify(df, "k", f"{scratch}/changed").collect()}
    assert got == {1: (3, False), 2: (3, False), 3: (3, True)}
