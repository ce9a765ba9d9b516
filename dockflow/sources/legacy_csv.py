"""Legacy monthly CSV exports, given as lines (``file, line_no, line``).

Every file has its own column order (line 1 is its header), and some files
start each line with an unnamed row index. Spark's CSV reader binds columns
by position across files, so the lines are parsed here with column
expressions and bound by each file's own header names instead. The header
table (one row per file) is joined to its lines; AQE broadcasts it when its
measured size is small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockflow.functions.columns import plain_double, split_bikes
from dockflow.session import cut_lineage, sized_broadcast
from dockflow.sources.snapshots import SNAPSHOT_COLUMNS

# One field after its comma: a double-quoted field (quotes doubled inside)
# or unquoted text. Lines get a leading comma, so every field has one and
# every match consumes at least one character. The possessive loops never
# backtrack, so a field of any length takes constant stack.
FIELD = r',("(?:[^"]++|"")*+"|[^,"]*)'
CSV_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"


def _fields(line: Column) -> Column:
    return F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(FIELD), 1)


def _covers(line: Column, fields: Column) -> Column:
    """The fields (and their commas) account for every character of the line;
    otherwise a stray quote made the matcher skip text."""
    used = F.aggregate(fields, F.lit(0), lambda acc, f: acc + F.length(f) + 1)
    return used == F.length(line) + 1


def _unquote(field: Column) -> Column:
    inner = F.replace(F.substring(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"'))
    return F.nullif(F.when(field.startswith('"'), inner).otherwise(field), F.lit(""))


def parse_csv_lines(lines: DataFrame) -> DataFrame:
    """Bind every data line to its file's header.

    Output: the snapshot columns (typed), ``file``, ``line_no`` and
    ``problem``: null for a good line, else why it is quarantined.
    """
    headers = lines.filter(F.col("line_no") == 1).select(
        "file", F.transform(_fields(F.col("line")), _unquote).alias("names")
    )
    # One row per file: materialised, counted and broadcast, so a very large
    # file never funnels all its lines into one join partition.
    headers = sized_broadcast(cut_lineage(headers))
    data = lines.filter(F.col("line_no") > 1).select("file", "line_no", "line", _fields(F.col("line")).alias("raw"))
    joined = data.join(headers, "file", "left").withColumn("vals", F.transform("raw", _unquote))

    def value(name: str) -> Column:
        # `get` gives null for index -1, i.e. a column the file does not have.
        return F.get(F.col("vals"), F.array_position(F.col("names"), F.lit(name)).cast("int") - 1)

    typed = joined.select(
        "file",
        "line_no",
        "line",
        "names",
        "raw",
        value("uid").try_cast("bigint").alias("uid"),
        value("lat").try_cast("double").alias("lat"),
        value("lng").try_cast("double").alias("lng"),
        value("name").alias("name"),
        value("number").alias("number"),
        plain_double(value("bikes")).alias("bikes"),
        plain_double(value("bike_racks")).alias("bike_racks"),
        plain_double(value("free_racks")).alias("free_racks"),
        value("place_type").alias("place_type"),
        split_bikes(value("bike_numbers")).alias("bike_numbers"),
        F.try_to_timestamp(value("dt"), F.lit(CSV_TIME_FORMAT)).alias("dt"),
    )
    problem = (
        F.when(F.col("names").isNull(), F.lit("file has no header line"))
        .when(F.size("raw") != F.size("names"), F.lit("field count differs from the header"))
        .when(~_covers(F.col("line"), F.col("raw")), F.lit("unbalanced quotes"))
        .when(F.col("uid").isNull(), F.lit("uid does not parse"))
        .when(F.col("dt").isNull(), F.lit("dt does not parse"))
    )
    return typed.withColumn("problem", problem).drop("names", "raw", "line")


def _where(parsed: DataFrame, keep: Column, columns) -> DataFrame:
    """Rows where ``keep`` holds, as a generator over a conditional array: a
    filter would be pushed below the parse and repeat it."""
    row = F.struct(*columns)
    return parsed.select(F.explode(F.when(keep, F.array(row))).alias("r")).select("r.*")


def good_rows(parsed: DataFrame) -> DataFrame:
    """Typed snapshots of the good lines of :func:`parse_csv_lines`."""
    return _where(parsed, F.col("problem").isNull(), SNAPSHOT_COLUMNS)


def load_csv_snapshots(lines: DataFrame) -> DataFrame:
    """Typed snapshots of the good lines."""
    return good_rows(parse_csv_lines(lines))


def csv_quarantine(parsed: DataFrame) -> DataFrame:
    """The malformed lines of :func:`parse_csv_lines`: ``file, line_no, problem``."""
    return _where(parsed, F.col("problem").isNotNull(), ["file", "line_no", "problem"])


def combined_snapshots(export: DataFrame, legacy: DataFrame) -> DataFrame:
    """Typed snapshots of both exports, matched by column name, with their ``source``."""
    return export.withColumn("source", F.lit("export")).unionByName(
        legacy.withColumn("source", F.lit("legacy")), allowMissingColumns=True
    )
