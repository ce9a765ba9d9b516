"""Stored results: write once, reuse until a recompute is asked for.

A stored table is a Parquet folder written by one Spark job; the job's
``_SUCCESS`` marker is what makes it reusable, so a job that died halfway is
simply recomputed. Tables that are maintained in parts, such as months, are
:class:`VersionedTable`: readers see all parts of a change or none.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from dockflow.session import checkpoint_root, hadoop_path, path_exists

#: Stored tables are written once and kept, so they are packed more tightly than by default.
COMPRESSION = "zstd"


def is_stored(spark: SparkSession, path: str) -> bool:
    return path_exists(spark, f"{path}/_SUCCESS")


def read_stored(
    spark: SparkSession, path: str, columns: Sequence[str] | None = None, schema: str | None = None
) -> DataFrame:
    """Read a stored table; with ``schema`` an empty table reads as no rows."""
    reader = spark.read.option("basePath", path)
    if schema:
        reader = reader.schema(schema)
    df = reader.parquet(path)
    return df.select(*columns) if columns else df


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] = (), replace: str = "all") -> None:
    """Write ``df`` to ``path``.

    ``replace="all"`` replaces the whole table; ``replace="partitions"``
    replaces only the partitions present in ``df`` and leaves the others.
    """
    mode = "static" if replace == "all" else "dynamic"
    w = df.write.mode("overwrite").option("partitionOverwriteMode", mode).option("compression", COMPRESSION)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def stored(
    spark: SparkSession,
    path: str,
    compute: Callable[[], DataFrame],
    recompute: bool = False,
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """The table at ``path`` if it is complete, else ``compute()`` written there.

    The result is always read back from storage, which also cuts the lineage
    of everything computed before it.
    """
    if recompute or not is_stored(spark, path):
        df = compute()
        columns = df.columns
        write_table(df, path, partition_by)
    else:
        columns = None
    out = read_stored(spark, path)
    if columns is not None:
        out = out.select(*columns)
    return out


@contextmanager
def staged(df: DataFrame) -> Iterator[DataFrame]:
    """``df`` written to the shared checkpoint folder while the block runs, so
    that several outputs can be taken from one computation."""
    spark = df.sparkSession
    path = f"{checkpoint_root(spark)}/dockflow/staged/{uuid4().hex}"
    df.write.parquet(path)
    try:
        yield spark.read.schema(df.schema).parquet(path)
    finally:
        fs, folder = hadoop_path(spark, path)
        fs.delete(folder, True)


class VersionedTable:
    """A stored table whose parts are replaced as a whole.

    New rows go to a folder of their own. The change takes effect when a small
    manifest, listing the folder of every part, is renamed into place; a job
    that stops before that leaves the table as it was, and a new part may be
    computed from the old one. There must be one writer at a time. Folders
    that this process wrote and two later changes no longer list are deleted;
    the last state before a change stays readable.
    """

    _made: dict[str, list[str]] = {}

    def __init__(self, spark: SparkSession, path: str, schema: str, part: str, within: Sequence[str] = ()):
        """``part`` names the column (text, not in ``schema``) that rows are
        divided by when they are written; ``within`` names further ones, for
        folders inside a part."""
        self.spark, self.path, self.schema, self.part, self.within = spark, path.rstrip("/"), schema, part, within

    def _manifests(self) -> list[str]:
        fs, folder = hadoop_path(self.spark, f"{self.path}/_parts")
        names = [f.getPath().getName() for f in fs.listStatus(folder)] if fs.exists(folder) else []
        return sorted(n for n in names if n.endswith(".json"))

    def _load(self, name: str) -> dict[str, str]:
        fs, file = hadoop_path(self.spark, f"{self.path}/_parts/{name}")
        stream = fs.open(file)
        try:
            return json.loads(self.spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
        finally:
            stream.close()

    def parts(self) -> dict[str, str]:
        """The folder of every part, by its value."""
        names = self._manifests()
        return self._load(names[-1]) if names else {}

    def read(self, parts: Iterable[str] | None = None) -> DataFrame:
        """The table, or some of its parts."""
        there = self.parts()
        folders = [f"{self.path}/{there[p]}" for p in (there if parts is None else parts) if p in there]
        if not folders:
            return self.spark.createDataFrame([], self.schema)
        # Parts lie in folders of different versions, which have no common root to find partitions from.
        return self.spark.read.schema(self.schema).option("recursiveFileLookup", "true").parquet(*folders)

    def replace(self, rows: DataFrame, parts: Iterable[str]) -> None:
        """Replace ``parts`` by ``rows``; a part without rows is removed."""
        version = uuid4().hex
        rows.write.option("compression", COMPRESSION).partitionBy(self.part, *self.within).parquet(f"{self.path}/{version}")
        fs, folder = hadoop_path(self.spark, f"{self.path}/{version}")
        names = [f.getPath().getName() for f in fs.listStatus(folder) if f.isDirectory()]
        state = {p: f for p, f in self.parts().items() if p not in set(parts)}
        state |= {unquote(n.partition("=")[2]): f"{version}/{n}" for n in names if n.startswith(f"{self.part}=")}
        self._publish(state)
        self._made.setdefault(self.path, []).append(version)
        self._drop_unlisted()

    def _publish(self, state: dict[str, str]) -> None:
        names = self._manifests()
        number = 1 + (int(names[-1].partition(".")[0]) if names else 0)
        fs, draft = hadoop_path(self.spark, f"{self.path}/_parts/draft-{uuid4().hex}")
        out = fs.create(draft, False)
        out.write(bytearray(json.dumps(state).encode()))
        out.close()
        if not fs.rename(draft, hadoop_path(self.spark, f"{self.path}/_parts/{number:012d}.json")[1]):
            raise RuntimeError(f"another writer changed {self.path}")

    def _drop_unlisted(self) -> None:
        listed = {f.partition("/")[0] for name in self._manifests()[-2:] for f in self._load(name).values()}
        for version in [v for v in self._made[self.path] if v not in listed]:
            fs, folder = hadoop_path(self.spark, f"{self.path}/{version}")
            fs.delete(folder, True)
            self._made[self.path].remove(version)
