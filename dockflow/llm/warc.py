"""Write web pages as WARC archives and read archives back, damaged or not.

Every record is a gzip member of its own. Spark's text writer stores the
files, with an empty gzip member as line separator, so an archive appears only
when its task commits and any file system that Spark knows will do.

Reading never gives up on a file. A record is checked (gzip checksum, version
line, declared lengths, payload digest); where a check fails, the reader looks
for the next gzip member or version line that starts a valid record, goes on
from there, and reports the bytes between as a gap with the reason. The same
search runs over the content of a member, also over what a damaged one yields
before the damage.

Defined results: null html is an empty payload. Payloads of at least
``LEAST_REVISIT_BYTES`` that repeat are stored once, by the page with the
smallest id; the others are revisit records. A null page_id is written as an
empty id and never stands for others. An empty table makes an archive without
records. Columns other than ``page_id``, ``url`` and ``html`` are ignored.
"""

from __future__ import annotations

import gzip
import hashlib
import re
import zlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockflow.llm.stored import new_folder, written
from dockflow.session import ship_package

LEAST_REVISIT_BYTES = 100
#: An archive file holds so many groups of records, and a group so many packed
#: bytes or a single larger record, so that one file fits in a task's memory.
GROUPS_PER_FILE, GROUP_BYTES = 8, 8 << 20
VERSION = b"WARC/1.1\r\n"
_EMPTY_MEMBER = gzip.compress(b"", mtime=0)
_MEMBER, _LINE = b"\x1f\x8b\x08", b"WARC/1."
_ID = "<urn:page:{}>"


def record(page_id: int | None, url: str | None, payload: bytes, digest: str, size: int, refers_to: int | None) -> bytes:
    """One WARC record. A revisit has ``refers_to`` and stores no payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    headers = [
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: {_ID.format('' if page_id is None else page_id)}",
        "WARC-Target-URI: " + re.sub(r"[\r\n]", " ", url or ""),
        f"WARC-Payload-Digest: sha256:{digest}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if refers_to is not None:
        headers.insert(2, f"WARC-Refers-To: {_ID.format(refers_to)}")
    return VERSION + "\r\n".join(headers).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def write_archive(pages: DataFrame, path: str, group_bytes: int = GROUP_BYTES) -> None:
    """Write ``page_id, url, html`` rows as archive files below ``path``."""
    payload = F.encode(F.coalesce(F.col("html"), F.lit("")), "UTF-8")
    rows = pages.select("page_id", "url", payload.alias("payload"))
    rows = rows.select("*", F.sha2("payload", 256).alias("digest"), F.octet_length("payload").cast("long").alias("size"))
    again = rows.filter(F.col("size") >= LEAST_REVISIT_BYTES).groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("n"))
    again = written(again.filter("n > 1 AND first IS NOT NULL").select(F.col("digest").alias("_digest"), "first"))
    rows = rows.join(again, F.col("digest") == F.col("_digest"), "left")
    refers_to = F.when(F.col("page_id").isNull() | (F.col("page_id") != F.col("first")), F.col("first"))
    rows = rows.select("page_id", "url", "payload", "digest", "size", refers_to.alias("refers_to"))

    def members(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, size = [], 0
        for batch in batches:
            ids = [[None if pd.isna(x) else int(x) for x in batch[c]] for c in ("page_id", "refers_to")]
            parts = zip(ids[0], batch["url"], batch["payload"], batch["digest"], batch["size"], ids[1], strict=True)
            for x in parts:
                member = gzip.compress(record(*x), 6, mtime=0)
                if held and size + len(member) > group_bytes:
                    yield pd.DataFrame({"members": [b"".join(held)]})
                    held, size = [], 0
                held.append(member)
                size += len(member)
        if held:
            yield pd.DataFrame({"members": [b"".join(held)]})

    text = rows.mapInPandas(members, "members binary").select(F.col("members").cast("string"))
    writer = text.write.option("lineSep", _EMPTY_MEMBER.decode("latin-1")).option("encoding", "ISO-8859-1")
    writer.option("maxRecordsPerFile", GROUPS_PER_FILE).text(path)


def parse_record(data: bytes, at: int = 0) -> tuple[dict, int]:
    """The record that starts at ``at`` and where it ends. Raises ValueError
    with the reason if any check fails."""
    if data[at:at + len(_LINE)] != _LINE:
        raise ValueError("no version line")
    head_end = data.find(b"\r\n\r\n", at)
    if head_end < 0:
        raise ValueError("headers do not end")
    lines = data[at:head_end].decode("utf-8", "replace").split("\r\n")[1:]
    headers = {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}
    length = headers.get("content-length", "")
    if not (length.isascii() and length.isdigit()):
        raise ValueError("no content length")
    start, stop = head_end + 4, head_end + 4 + int(length)
    if data[stop:stop + 4] != b"\r\n\r\n":
        raise ValueError("content length does not meet the record's end")
    http, blank, payload = data[start:stop].partition(b"\r\n\r\n")
    kind = headers.get("warc-type", "")
    digest = headers.get("warc-payload-digest", "").removeprefix("sha256:")
    size = len(payload)
    if kind == "revisit":
        declared = re.search(rb"(?im)^content-length:\s*(\d+)", http)
        size = int(declared[1]) if declared else 0
    elif blank and digest and hashlib.sha256(payload).hexdigest() != digest:
        raise ValueError("payload digest differs")
    fields = {"record_type": kind, "record_id": headers.get("warc-record-id"), "refers_to": headers.get("warc-refers-to"), "url": headers.get("warc-target-uri")}
    return fields | {"payload_digest": digest, "payload_bytes": size, "payload": payload}, stop + 4


def _member(data: bytes, at: int) -> tuple[bytes, int, str]:
    """The content of the gzip member at ``at``, where it ends, and what is
    wrong with it, if anything; the content then ends at the damage."""
    reader, out = zlib.decompressobj(31), []
    while not reader.eof:
        chunk = data[at:at + 65536]
        if not chunk:
            return b"".join(out), at, "gzip member is cut off"
        before = reader.copy()
        try:
            out.append(reader.decompress(chunk))
        except zlib.error:
            try:  # byte by byte, as a failing call returns nothing
                for at in range(at, at + len(chunk)):
                    out.append(before.decompress(data[at:at + 1]))
            except zlib.error:
                pass
            return b"".join(out), at, "gzip member is damaged"
        at += len(chunk)
    return b"".join(out), at - len(reader.unused_data), ""


def _unpacked(content: bytes) -> tuple[list[dict], str]:
    """Records and gaps in a member's content, and the first gap's problem.
    Gaps say where they lie in the content."""
    found, first = [], ""
    for one in salvage(content, packed=False):
        start, stop = one.pop("start"), one.pop("stop")
        if "problem" in one:
            first = first or one["problem"]
            one["problem"] += f" (unpacked bytes {start} to {stop})"
        found.append(one)
    return found, first


def salvage(data: bytes, packed: bool = True) -> Iterator[dict]:
    """All valid records of an archive file, in order, and the gaps between
    them. Each has ``start`` and ``stop`` in bytes; gaps have a ``problem``.
    What comes from a gzip member has the member's place. After the records of
    a damaged member follows a gap from its start to the next valid record.
    Without ``packed``, gzip members are not looked for."""
    at, gap, why = 0, None, ""
    following = {_MEMBER: -1, _LINE: -1} if packed else {_LINE: -1}
    rescued: list[dict] = []
    while at < len(data):
        try:
            if packed and data.startswith(_MEMBER, at):
                content, stop, damage = _member(data, at)
                found, problem = _unpacked(content)
                if (damage or problem) and all("problem" in one for one in found):
                    raise ValueError(damage or problem)
                if damage:
                    if gap is not None:
                        yield {"start": gap, "stop": at, "problem": why}
                    for one in found:
                        yield one | {"start": at, "stop": stop}
                    gap, why, rescued = at, damage, found
                    raise ValueError(damage)
            elif data[at:at + 1] in (b"\r", b"\n") and gap is None:
                found, stop = [], at + 1
            else:
                one, stop = parse_record(data, at)
                if one in rescued:  # a damaged member that stores its content as it is
                    raise ValueError("read already")
                found = [one]
        except ValueError as problem:
            if gap is None:
                gap, why = at, str(problem)
            for mark, place in following.items():
                if place <= at:
                    place = data.find(mark, at + 1)
                    following[mark] = len(data) if place < 0 else place
            at = min(following.values())
            continue
        if gap is not None:
            yield {"start": gap, "stop": at, "problem": why}
            gap, rescued = None, []
        for one in found:
            yield one | {"start": at, "stop": stop}
        at = stop
    if gap is not None:
        yield {"start": gap, "stop": len(data), "problem": why}


def read_archive(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """Records and gaps of all archive files below ``path``; the gaps, rows
    with a ``problem``, are the quarantine log."""
    schema = (
        "file string, start long, stop long, problem string, record_type string, record_id string, refers_to string, "
        "url string, payload_digest string, payload_bytes long, payload binary"
    )
    names = [x.split()[0] for x in schema.split(", ")]

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for file, content in zip(batch["path"], batch["content"], strict=True):
                rows = []
                for found in salvage(bytes(content)):
                    if not payloads:
                        found.pop("payload", None)
                    rows.append([file, *(found.get(n) for n in names[1:])])
                    if len(rows) == 1000:
                        yield pd.DataFrame(rows, columns=names).astype({"payload_bytes": "Int64"})
                        rows = []
                yield pd.DataFrame(rows, columns=names).astype({"payload_bytes": "Int64"})

    files = spark.read.format("binaryFile").load(path).select("path", "content")
    return files.mapInPandas(read, schema)


def log_gaps(found: DataFrame, path: str) -> None:
    """Store which bytes of which files were passed over, and why."""
    found.filter("problem IS NOT NULL").select("file", "start", "stop", "problem").write.parquet(path)


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Archive all pages and report what the archives say about each. Gaps are
    logged in the folder ``quarantine`` beside the ``archives``."""
    ship_package(spark)
    path = new_folder(spark)
    write_archive(spark.read.parquet(f"{sf_dir}/pages.parquet"), f"{path}/archives")
    found = written(read_archive(spark, f"{path}/archives", payloads=False).drop("payload", "url"))
    log_gaps(found, f"{path}/quarantine")
    records = found.filter("problem IS NULL")

    def page(column: str):
        return F.regexp_extract(column, r"<urn:page:(-?\d+)>", 1).try_cast("long")

    return records.select(page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", page("refers_to").alias("refers_to"))
