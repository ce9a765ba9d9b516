import gzip
import hashlib

import pytest

from dockflow.llm import warc
from dockflow.llm.stored import new_folder


def one(i, payload, refers_to=None):
    return warc.record(i, f"http://x/{i}", payload, hashlib.sha256(payload).hexdigest(), len(payload), refers_to)


@pytest.fixture(scope="module")
def records():
    return [one(i, f"<p>page {i}</p>".encode() * 30) for i in range(6)]


def test_pages_survive_a_round_trip(spark):
    same = "<p>the same</p>" * 20
    html = {5: same, 3: same, 9: same, 1: None, 2: "", 4: "short", 6: "short", 7: "ä🙂\r\n\r\n" * 50, 8: "WARC/1.1\r\n\x1f " * 9000}
    rows = [(i, f"http://x/{i}\r\nX: y", h, "extra") for i, h in html.items()] + [(None, None, same, "extra")]
    path = new_folder(spark)
    warc.write_archive(spark.createDataFrame(rows, "page_id long, url string, html string, size string"), path)
    found = {r.record_id: r for r in warc.read_archive(spark, path).collect()}
    assert len(found) == len(rows) and not any(r.problem for r in found.values())
    for i, text in html.items():
        r, data = found[f"<urn:page:{i}>"], (text or "").encode()
        assert (r.payload_bytes, r.payload_digest) == (len(data), hashlib.sha256(data).hexdigest())
        again = i in (5, 9)
        assert (r.record_type, r.refers_to) == (("revisit", "<urn:page:3>") if again else ("response", None))
        assert bytes(r.payload) == (b"" if again else data)
    assert found["<urn:page:>"].refers_to == "<urn:page:3>"


# The damage in these tests is made up.
@pytest.mark.parametrize("packed", [True, False])
def test_damage_costs_only_the_damaged_records(records, packed):
    parts = [gzip.compress(r) if packed else r for r in records]
    bad = bytearray(parts[1])
    bad[len(bad) // 2] ^= 0xFF
    data = b"".join([parts[0], bytes(bad), parts[2], b"noise" * 7, parts[3], parts[4][:-30], parts[5]])
    found = list(warc.salvage(data))
    assert [f["record_id"] for f in found if "record_id" in f] == [f"<urn:page:{i}>" for i in (0, 2, 3, 5)]
    gaps = [(f["start"], f["stop"]) for f in found if f.get("problem")]
    starts = [sum(map(len, parts[:i])) for i in range(7)]
    assert gaps == [(starts[1], starts[2]), (starts[3], starts[3] + 35), (starts[5] - len(parts[4]) + 35 + len(parts[4]) - len(parts[4]), starts[5] + 35 - 30)]


def test_damage_inside_a_member_costs_only_the_damaged_record(records):
    bad = records[1].replace(b"page 1", b"page X", 1)
    whole = gzip.compress(records[0] + bad + records[2])
    found = list(warc.salvage(whole + gzip.compress(records[3])))
    assert [f.get("record_id") for f in found] == ["<urn:page:0>", None, "<urn:page:2>", "<urn:page:3>"]
    inside = f"(unpacked bytes {len(records[0])} to {len(records[0]) + len(bad)})"
    assert found[1]["problem"] == f"payload digest differs {inside}"
    assert {(f["start"], f["stop"]) for f in found[:3]} == {(0, len(whole))}


@pytest.mark.parametrize("level", [0, 6])
@pytest.mark.parametrize("cut", [True, False])
def test_a_damaged_member_yields_what_comes_before_the_damage(records, level, cut):
    member = gzip.compress(b"".join(records[:3]), level)
    member = member[:-8] if cut else member[:-8] + b"\0" * 8
    found = list(warc.salvage(member + gzip.compress(records[3])))
    assert [f["record_id"] for f in found if "record_id" in f] == [f"<urn:page:{i}>" for i in range(4)]
    assert [(f["start"], f["stop"]) for f in found if "problem" in f][-1] == (0, len(member))


def test_nothing_but_noise_is_one_gap():
    assert [(f["start"], f["stop"]) for f in warc.salvage(b"\x1f\x8b\x08 WARC/1. nothing")] == [(0, 19)]
    assert list(warc.salvage(b"")) == []


def test_files_are_bounded_by_bytes(spark):
    html = [(i, "u", f"{i} " + "".join(chr(33 + (i * j * j) % 90) for j in range(500))) for i in range(300)]
    path = new_folder(spark)
    warc.write_archive(spark.createDataFrame(html, "page_id long, url string, html string").coalesce(1), path, group_bytes=4000)
    files = spark.read.format("binaryFile").load(path).select("length").collect()
    assert len(files) > 2 and max(f.length for f in files) <= warc.GROUPS_PER_FILE * 4100
    found = warc.read_archive(spark, path).collect()
    assert {r.record_id: bytes(r.payload).decode() for r in found} == {f"<urn:page:{i}>": h for i, _, h in html}


def test_gaps_are_logged(spark, records):
    folder = new_folder(spark)
    data = records[0] + b"noise" + records[1]  # made-up damage
    rows = [("f", g["start"], g["stop"], g.get("problem")) for g in warc.salvage(data)]
    warc.log_gaps(spark.createDataFrame(rows, "file string, start long, stop long, problem string"), f"{folder}/gaps")
    assert [(r.start, r.stop) for r in spark.read.parquet(f"{folder}/gaps").collect()] == [(len(records[0]), len(records[0]) + 5)]


def test_empty_table(spark):
    path = new_folder(spark)
    warc.write_archive(spark.createDataFrame([], "page_id long, url string, html string"), path)
    assert warc.read_archive(spark, path).filter("record_id IS NOT NULL").count() == 0
