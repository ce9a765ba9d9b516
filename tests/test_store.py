"""Stored tables change as a whole, whatever stops a job halfway."""

import re
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from dockflow import jobs
from dockflow.operators import quality
from dockflow.plans import ingest, refresh, store
from dockflow.plans.store import VersionedTable
from dockflow.session import configure

from helpers import plan, raw_rows


def rows(spark, values):
    return spark.createDataFrame(values, "n long, ym string")


def content(table, parts=None):
    return sorted(r.n for r in table.read(parts).collect())


def test_parts_are_replaced_removed_and_kept(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path / "t"), "n long", "ym")
    assert content(table) == []
    table.replace(rows(spark, [(1, "202403"), (2, "202404"), (3, "d1/a b.zip")]), [])
    table.replace(rows(spark, [(5, "202404")]), ["202404", "202403"])
    assert content(table) == [3, 5] and content(table, ["202404", "202401"]) == [5]
    assert set(table.parts()) == {"202404", "d1/a b.zip"}


def test_a_stop_before_the_switch_changes_nothing(spark, tmp_path, monkeypatch):
    table = VersionedTable(spark, str(tmp_path / "t"), "n long", "ym")
    table.replace(rows(spark, [(1, "202403"), (2, "202404")]), [])

    def stop(self, state):
        raise RuntimeError("stopped")

    with monkeypatch.context() as m:
        m.setattr(VersionedTable, "_publish", stop)
        with pytest.raises(RuntimeError):
            table.replace(table.read().withColumn("ym", F.lit("202403")), ["202403", "202404"])
    assert content(table) == [1, 2]
    # The replay computes the part from its old rows, which are still there.
    table.replace(table.read(["202403"]).select((F.col("n") + 10).alias("n"), F.lit("202403").alias("ym")), ["202403"])
    assert content(table) == [2, 11]


def test_old_versions_do_not_pile_up(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path / "t"), "n long", "ym")
    for i in range(5):
        before = table.read()
        table.replace(rows(spark, [(i, "202403")]), ["202403"])
        assert i == 0 or [r.n for r in before.collect()] == [i - 1]
    assert len([p for p in (tmp_path / "t").iterdir() if p.name != "_parts"]) == 2


CRAWLS = [(u, f"2024-03-31 {h}:{m:02d}:00", str(u * 10 + m)) for h in (22, 23) for m in (1, 11) for u in (1, 2)]


def test_tables_of_one_and_several_files_agree(spark, tmp_path):
    raw = raw_rows(spark, CRAWLS).coalesce(1).withColumn("dt", F.col("dt").cast("timestamp_ntz"))
    raw.write.parquet(str(tmp_path / "one"))
    (tmp_path / "file").mkdir()
    next((tmp_path / "one").glob("part-*")).rename(tmp_path / "file" / "station_snapshots.parquet")
    ordered = spark.read.parquet(str(tmp_path / "file" / "station_snapshots.parquet")).collect()
    for i in range(3):
        part = spark.createDataFrame(ordered[i * 3:i * 3 + 3], raw.schema).coalesce(1)
        part.write.mode("append").parquet(str(tmp_path / "folder" / "station_snapshots.parquet"))
    for job in (jobs.stream_hourly_rentals, jobs.stream_hourly_availability, jobs.current_station_status, jobs.late_snapshot_merge, jobs.hourly_rentals_refresh):
        one, several = (sorted(map(str, job(spark, str(tmp_path / t)).collect())) for t in ("file", "folder"))
        assert one == several and one, job.__name__


def test_split_follows_file_order(spark, tmp_path):
    for i in range(4):
        spark.range(i * 10, i * 10 + 5 + i).coalesce(1).write.parquet(str(tmp_path / f"part={i}"))
    first, second = refresh.split_in_file_order(spark.read.parquet(str(tmp_path)))
    ids = [sorted(r.id for r in half.collect()) for half in (first, second)]
    assert len(ids[0]) == 13 and len(ids[1]) == 13 and max(ids[0]) < min(ids[1])


def test_a_half_leaves_out_files_of_the_other(spark, tmp_path):
    for i in range(4):
        spark.range(i * 10, i * 10 + 10).coalesce(1).write.parquet(str(tmp_path / f"part={i}"))
    for half in refresh.split_in_file_order(spark.read.parquet(str(tmp_path))):
        rows = half.select("id")
        rows.collect()
        scan = rows._jdf.queryExecution().executedPlan().collectLeaves().head()
        assert scan.metrics().apply("numFiles").value() <= 3


def test_recompute_sees_rows_that_arrived_later(spark, tmp_path):
    path = str(tmp_path / "station_snapshots.parquet")
    write = lambda some: raw_rows(spark, some).withColumn("dt", F.col("dt").cast("timestamp_ntz")).write.mode("append").parquet(path)
    write(CRAWLS[:4])
    before = jobs.hourly_rentals(spark, str(tmp_path)).count()
    write(CRAWLS[4:])
    assert jobs.hourly_rentals(spark, str(tmp_path)).count() == before
    assert jobs.hourly_rentals(spark, str(tmp_path), recompute=True).count() > before


def test_availability_never_gathers_raw_rows_by_station_hour(spark):
    plan = quality.hourly_availability(raw_rows(spark, CRAWLS))._jdf.queryExecution().executedPlan().toString()
    exchanges = [line for line in plan.splitlines() if "hashpartitioning(" in line]
    assert len(exchanges) == 2
    assert "hashpartitioning(_a#" in exchanges[1] and ", _b#" in exchanges[1]  # repeats are found by the whole row's digest
    assert "partial_avg" in plan


def test_numbers_end_where_the_text_ends(spark):
    from dockflow.functions.columns import bike_id, plain_double

    row = spark.createDataFrame([("12\n", "12")], "a string, b string").select(bike_id("a"), plain_double("a"), bike_id("b"), plain_double("b")).first()
    assert tuple(row) == (None, None, 12, 12.0)


def test_hard_text_survives_the_csv_export(spark, tmp_path):
    from dockflow.plans import ingest

    # Station names made up to break CSV files.
    names = ['a,"b"', "back\\slash\\", ' " ', "line\nbreak", "  spaced  ", "Łódź – główna", '""', "\\\"", "x"]
    raw = raw_rows(spark, [(i, "2024-03-01 00:01:00.123456" if i else "2024-04-01 00:01:00", "1,2") for i in range(len(names))])
    name = F.element_at(F.array(*map(F.lit, names)), (F.col("uid") + 1).cast("int"))
    raw = raw.withColumn("name", name).withColumn("lat", F.lit(52.1) + F.col("uid") / 3).withColumn("bikes", F.lit("5+"))
    ingest.export_monthly_csv(raw, str(tmp_path / "csv"))
    ingest.export_monthly_csv(raw.filter("uid > 0"), str(tmp_path / "csv"))
    back = {r.uid: r for r in ingest.read_monthly_csv(spark, str(tmp_path / "csv")).collect()}
    assert {u: r.name for u, r in back.items()} == dict(enumerate(names))
    assert {u: r.lat for u, r in back.items()} == {r.uid: r.lat for r in raw.collect()}
    assert back[1].dt == datetime(2024, 3, 1, 0, 1, 0, 123456) and back[1].bikes is None and back[1].bike_numbers == ["1", "2"]
    assert (back[0].month, back[1].month) == ("202404", "202403")


def test_snapshots_lie_in_folders_by_month(spark, data_dir, tmp_path):
    archives = spark.read.parquet(f"{data_dir}/sf0.001/day_archives.parquet")
    rows, _ = ingest.ingest_archives(archives, str(tmp_path))
    months = {r[0] for r in rows.select(F.date_format("dt", "yyyyMM")).distinct().collect()}
    folders = {p.parent.name for p in tmp_path.glob("snapshots/*/src=*/ym=*/*.parquet")}
    assert folders == {f"ym={m}" for m in months}
    assert not list(tmp_path.glob("snapshots/*/src=*/*.parquet"))


def test_a_task_reads_little_of_a_file(spark):
    """Snapshots grow fiftyfold when they are read, and a monthly export sorts what a task has read."""
    assert configure(spark).conf.get("spark.sql.files.maxPartitionBytes") == "16m"


def test_large_shuffles_start_from_many_partitions(spark):
    """Spark merges small partitions, but never splits what a task sorts or gathers."""
    rows = configure(spark).range(10).selectExpr("id % 3 AS n").groupBy("n").count()
    assert re.search(r"hashpartitioning\(n#\w+, 256\)", plan(rows))


def test_stored_tables_are_packed_well(spark, tmp_path):
    store.write_table(spark.range(10), str(tmp_path / "t"))
    assert list(tmp_path.glob("t/*.zstd.parquet"))
