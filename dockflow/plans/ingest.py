"""Ingest jobs: archives and crawled pages into a snapshot table and an error
log.

Both outputs are kept by source: by archive month for archives, by archive
for single pages. Ingesting a source again replaces all that came from it and
nothing else, whatever months its crawl times fall in and even if it now
yields nothing. Below its source, the snapshot table is partitioned by the
month of the crawl time (``ym``). Pages are parsed once and written twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dockflow.plans.store import VersionedTable, staged
from dockflow.sources import pages as P
from dockflow.sources.snapshots import SNAPSHOT_COLUMNS, TYPED_SCHEMA, typed_snapshots

LOG_SCHEMA = "fname string, stage string, error string"
#: The part that holds rows whose source names no month.
NO_SOURCE = "__HIVE_DEFAULT_PARTITION__"


def snapshot_table(spark: SparkSession, out_dir: str) -> VersionedTable:
    return VersionedTable(spark, f"{out_dir}/snapshots", TYPED_SCHEMA, "src", ["ym"])


def error_table(spark: SparkSession, out_dir: str) -> VersionedTable:
    return VersionedTable(spark, f"{out_dir}/errors", LOG_SCHEMA, "src")


def read_archive_files(spark: SparkSession, folder: str, month: str | None = None) -> DataFrame:
    """Daily ZIP archives below ``folder`` as ``path, modification_time, length, content``.

    ``month`` (``yyyyMM``) keeps only archives whose file name starts with it;
    the glob is applied while listing, so other months are never read.
    """
    glob = f"{month}*.zip" if month else "*.zip"
    return (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", glob)
        .option("recursiveFileLookup", "true")
        .load(folder)
    )


def month_archives(archives: DataFrame, month: str | None) -> DataFrame:
    """Archives of one month, by file-name prefix (all when ``month`` is None)."""
    if month is None:
        return archives
    return archives.filter(F.substring_index(F.col("path"), "/", -1).startswith(month))


def _write_outputs(parsed: DataFrame, out_dir: str, source: Column, sources: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Write both outputs and replace ``sources``, a column of their names."""
    spark = parsed.sparkSession
    names = [NO_SOURCE if r[0] is None else r[0] for r in sources.distinct().collect()]
    snapshots, errors = snapshot_table(spark, out_dir), error_table(spark, out_dir)
    with staged(parsed) as pages:
        places = P.typed_places(pages, source)
        # Unlike a repartition, a rebalance may split a month that is too large for one task.
        snapshots.replace(places.withColumn("ym", F.date_format("dt", "yyyyMM")).hint("rebalance", "src", "ym"), names)
        log = P.error_log(pages).select(F.coalesce("fname", "source").alias("fname"), "stage", "error", source.alias("src"))
        errors.replace(log, names)
    return snapshots.read(), errors.read()


def ingest_archives(archives: DataFrame, out_dir: str, month: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Parse the archives (of one month, or all) into ``out_dir``/snapshots and
    ``out_dir``/errors; returns both tables as stored.

    An archive that cannot be opened is logged with stage ``read_archive``
    and does not stop the job.
    """
    archives = month_archives(archives, month)
    months = archives.select(P.archive_month(F.col("path")))
    return _write_outputs(P.parse_pages(P.archive_pages(archives)), out_dir, P.archive_month("source"), months)


def ingest_pages(pages: DataFrame, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """Parse unarchived pages; those of an archive replace what was ingested
    for it before."""
    return _write_outputs(P.parse_pages(P.crawled_pages(pages)), out_dir, F.col("source"), pages.select("archive"))


#: Every text is quoted and comes back as it was; null and empty text do not
#: differ in the files.
CSV_OPTIONS = {
    "header": "true", "quoteAll": "true", "escape": '"', "multiLine": "true", "nullValue": "", "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
}
CSV_TIME = "yyyy-MM-dd HH:mm:ss.SSSSSS"


def export_monthly_csv(snapshots: DataFrame, out_dir: str, months_only: bool = True) -> None:
    """Write snapshots, raw or typed, as gzip CSV: one folder per month
    (``ym=yyyyMM``), with a header, a fixed column order and no index column.

    With ``months_only`` only the months present in ``snapshots`` are
    replaced, so exporting one month again leaves the others untouched.
    """
    bikes = F.array_join("bike_numbers", ",") if "array" in dict(snapshots.dtypes)["bike_numbers"] else F.col("bike_numbers")
    text = {"bike_numbers": bikes, "dt": F.date_format("dt", CSV_TIME)}
    flat = snapshots.select(*(text.get(c, F.col(c).cast("string")).alias(c) for c in SNAPSHOT_COLUMNS), F.date_format("dt", "yyyyMM").alias("ym"))
    writer = flat.write.mode("overwrite").option("partitionOverwriteMode", "dynamic" if months_only else "static")
    writer.options(**CSV_OPTIONS).option("compression", "gzip").partitionBy("ym").csv(out_dir)


def read_monthly_csv(spark: SparkSession, folder: str, month: str | None = None) -> DataFrame:
    """Typed snapshots from a CSV export written by :func:`export_monthly_csv`,
    with the ``month`` they are stored under.

    Every column is read as text (no inference) and typed like the Parquet
    export; ``month`` prunes the scan to one ``ym`` folder.
    """
    text = ", ".join(f"{c} string" for c in SNAPSHOT_COLUMNS) + ", ym string"
    df = spark.read.options(**CSV_OPTIONS).option("basePath", folder).schema(text).csv(folder)
    if month is not None:
        df = df.filter(F.col("ym") == month)
    typed = typed_snapshots(df.withColumn("dt", F.to_timestamp("dt", CSV_TIME)), keep=("ym",))
    return typed.withColumnRenamed("ym", "month")
