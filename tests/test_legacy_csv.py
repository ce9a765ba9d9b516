"""Legacy CSV lines bound by each file's own header."""

import csv

from dockflow.sources import legacy_csv


def test_matches_python_csv(spark, data_dir):
    lines = spark.read.parquet(f"{data_dir}/sf0.01/snapshot_csv_lines.parquet")
    got = legacy_csv.load_csv_snapshots(lines).count()
    bad = legacy_csv.csv_quarantine(legacy_csv.parse_csv_lines(lines)).count()
    pdf = lines.toPandas()
    good = 0
    for _, g in pdf.groupby("file"):
        g = g.sort_values("line_no")
        header = next(csv.reader([g.line.iloc[0]]))
        for line in g.line.iloc[1:]:
            vals = next(csv.reader([line]))
            if len(vals) == len(header) and dict(zip(header, vals)).get("uid", "").isdigit():
                good += 1
    assert got == good and got + bad == len(pdf) - pdf.file.nunique()


def test_binding_by_header_and_quarantine(spark):
    # Made-up export lines for the test: two files with different column orders.
    rows = [
        ("a.csv", 1, "uid,dt,bikes,bike_numbers,name"),
        ("a.csv", 2, '7,2024-03-01 00:01:00,5+,"1,2",Plac, Nowy'),
        ("a.csv", 3, '7,2024-03-01 00:11:00,3,"1,2,3","Plac, Nowy"'),
        ("b.csv", 1, ",name,uid,dt"),
        ("b.csv", 2, '0,"Say ""hi""",8,2024-03-01 00:01:00'),
        ("b.csv", 3, "1,Broken,8,2024-03-01 00:0"),
    ]
    lines = spark.createDataFrame(rows, "file string, line_no bigint, line string")
    good = {(r.uid, r.name, r.bikes, tuple(r.bike_numbers)) for r in legacy_csv.load_csv_snapshots(lines).collect()}
    assert good == {(7, "Plac, Nowy", 3.0, ("1", "2", "3")), (8, 'Say "hi"', None, ())}
    bad = {(r.file, r.line_no) for r in legacy_csv.csv_quarantine(legacy_csv.parse_csv_lines(lines)).collect()}
    assert bad == {("a.csv", 2), ("b.csv", 3)}


def test_very_long_quoted_field(spark):
    bikes = ",".join(str(10000 + i) for i in range(20_000))
    lines = [("f", 1, "uid,dt,bike_numbers"), ("f", 2, f'5,2024-03-01 00:01:00,"{bikes}"')]
    table = spark.createDataFrame(lines, "file string, line_no long, line string")
    assert len(legacy_csv.load_csv_snapshots(table).first().bike_numbers) == 20_000
