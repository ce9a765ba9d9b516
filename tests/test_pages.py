"""Page parsing against a plain-Python reading of the same rules."""

import io
import json
import re
import zipfile
from datetime import datetime

from pyspark.sql import functions as F

from dockflow.plans import ingest

MARKER = "var CITYBIKE_PLACES_DB = '"
REGION = "CityBike Metro"


def python_parse(fname, raw: bytes):
    """First failing stage and the typed places, in plain Python."""
    try:
        html = raw.decode("utf-8")
    except UnicodeDecodeError:
        return "decode", []
    line = next((ln for ln in html.split("\n") if MARKER in ln), None)
    if line is None:
        return "extract_json", []
    m = re.match(r"^.*" + re.escape(MARKER) + r"(.*)';", line, re.S)
    text = m.group(1) if m else ""
    if not text:
        return "extract_json", []
    text = text.replace("Lemaire\\'a", "Lemairea")
    try:
        regions = json.loads(text)
        assert isinstance(regions, list)
        assert all(isinstance(r, dict) and isinstance(r.get("region_info"), dict) for r in regions)
        wanted = [r for r in regions if r["region_info"].get("name") == REGION]
        places = wanted[0]["places"]
        assert isinstance(places, list)
    except Exception:
        return "process_json", []
    try:
        dt = datetime.strptime(fname[:8] + fname[9:15], "%Y%m%d%H%M%S")
    except ValueError:
        return "extract_timestamp", []
    return None, [(p.get("uid"), p.get("name"), p.get("bike_numbers") or [], dt) for p in places]


def _spark_result(parsed_df, snaps_df):
    stages = {(r.source, r.fname): r.stage for r in parsed_df.collect()}
    rows = sorted(
        (r.uid, r.name, tuple(r.bike_numbers), r.dt) for r in snaps_df.collect()
    )
    return stages, rows


def _python_result(pages):
    stages, rows = {}, []
    for source, fname, raw in pages:
        stage, places = python_parse(fname, raw)
        stages[(source, fname)] = stage
        rows += [(int(u), n, tuple(str(b) for b in bn), dt) for u, n, bn, dt in places]
    return stages, sorted(rows)


def _page(places_json, regions_before=1):
    # A made-up crawled page for the test.
    decoy = '{"region_info":{"name":"Elsewhere"},"places":[]}'
    body = ",".join([decoy] * regions_before + [places_json])
    return f"<html>\n<script>\n  var X = 1;\n  {MARKER}[{body}]';\n</script>\n</html>"


def test_monthly_csv_export_round_trip(spark, data_dir, tmp_path):
    from dockflow.sources.snapshots import load_snapshots

    snap = load_snapshots(spark, f"{data_dir}/sf0.001/station_snapshots.parquet")
    ingest.export_monthly_csv(snap, str(tmp_path / "csv"))
    back = ingest.read_monthly_csv(spark, str(tmp_path / "csv"))
    def key(r):
        return (r.uid, r.dt, r.name, tuple(r.bike_numbers), r.bikes, r.lat)

    assert sorted(map(key, back.collect()), key=str) == sorted(map(key, snap.collect()), key=str)
    months = sorted(r.month for r in snap.select(F.date_format("dt", "yyyyMM").alias("month")).distinct().collect())
    one = ingest.read_monthly_csv(spark, str(tmp_path / "csv"), months[0])
    assert one.count() == snap.filter(F.date_format("dt", "yyyyMM") == months[0]).count()


def test_month_rerun_replaces_only_that_month(spark, tmp_path):
    def archive(day, uids):
        buf = io.BytesIO()
        places = ",".join(f'{{"uid":{u},"bike_numbers":["{u}0"]}}' for u in uids)
        with zipfile.ZipFile(buf, "w") as z:
            z.writestr(f"{day}_000100-d001.html", _page('{"region_info":{"name":"CityBike Metro"},"places":[' + places + "]}"))
        return (f"d001/{day}.zip", buf.getvalue())

    schema = "path string, content binary"
    out = str(tmp_path / "out")
    first = spark.createDataFrame([archive("20240331", [1, 2]), archive("20240401", [3])], schema)
    ingest.ingest_archives(first, out)
    # April's archive is fixed and ingested again, on its own.
    again = spark.createDataFrame([archive("20240331", [9]), archive("20240401", [4, 5])], schema)
    snaps, _ = ingest.ingest_archives(again, out, month="202404")
    assert sorted(r.uid for r in snaps.collect()) == [1, 2, 4, 5]


def test_each_source_is_replaced_as_a_whole(spark, tmp_path):
    def archive(day, pages):
        buf = io.BytesIO()
        with zipfile.ZipFile(buf, "w") as z:
            for name, uid in pages:
                good = '{"region_info":{"name":"CityBike Metro"},"places":[{"uid":' + str(uid) + "}]}"
                z.writestr(name, _page(good) if uid else "maintenance")
        return (f"d001/{day}.zip", buf.getvalue())

    schema, out = "path string, content binary", str(tmp_path / "out")
    march = archive("20240331", [("20240331_000100-d001.html", 1), ("20240331_001100-d001.html", 2)])
    # This page of April's archive was crawled a minute before midnight in March.
    edge, broken = ("20240331_235900-d001.html", 3), ("20240401_000900-d001.html", None)
    ingest.ingest_archives(spark.createDataFrame([march, archive("20240401", [edge, broken])], schema), out)
    april = spark.createDataFrame([archive("20240401", [edge, (broken[0], 4)])], schema)
    for _ in range(2):
        snaps, log = ingest.ingest_archives(april, out, month="202404")
        assert sorted(r.uid for r in snaps.collect()) == [1, 2, 3, 4]
        assert log.count() == 0


def test_a_second_day_of_pages_keeps_the_first(spark, tmp_path):
    good = '{"region_info":{"name":"CityBike Metro"},"places":[{"uid":7}]}'
    schema, out = "archive string, fname string, html string", str(tmp_path / "out")
    for day in ("20240401", "20240402", "20240402"):
        page = (f"d001/{day}.zip", f"{day}_000100-d001.html", _page(good))
        snaps, _ = ingest.ingest_pages(spark.createDataFrame([page], schema), out)
    assert sorted(r.dt.day for r in snaps.collect()) == [1, 2]
