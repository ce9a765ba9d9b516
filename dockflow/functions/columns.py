"""Column expressions shared by the snapshot jobs.

Everything here is a built-in Spark expression, so it stays inside
whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# A count as reported by a terminal is usable only when it is a plain decimal
# number; `5+` (older terminals) and `?` (unknown) are not.
PLAIN_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"

# A bike id is a list token made only of ASCII digits, with a value above 0.
BIKE_TOKEN = r"^[0-9]+\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def plain_double(c) -> Column:
    """Text that is a plain decimal number as double, anything else null."""
    c = _col(c)
    return F.when(c.rlike(PLAIN_DECIMAL), c.try_cast("double"))


def is_bike_token(token) -> Column:
    """True when a list token is a bike id, false when it is junk."""
    t = _col(token)
    v = t.try_cast("bigint")
    # Most tokens are written as Spark writes the number; the pattern is for the others.
    return F.coalesce((v > 0) & ((v.cast("string") == t) | t.rlike(BIKE_TOKEN)), F.lit(False))


def bike_id(token) -> Column:
    """A list token as a bike id (bigint), or null when it is junk."""
    return F.when(is_bike_token(token), _col(token).try_cast("bigint"))


def split_bikes(c) -> Column:
    """A comma-joined bike list as an array; null or empty text gives []."""
    c = _col(c)
    return F.coalesce(F.split(F.nullif(c, F.lit("")), ","), F.array().cast("array<string>"))


def lists_valid_bike(bike_numbers) -> Column:
    """True when the (array) bike list holds at least one valid bike id."""
    return F.exists(_col(bike_numbers), lambda t: is_bike_token(t))


def lists_no_bikes(bike_numbers) -> Column:
    """True when the (array) bike list is empty."""
    return F.size(_col(bike_numbers)) == 0


def counts_for_clock(bike_numbers) -> Column:
    """A row that lists a valid bike or lists no bikes defines a clock crawl."""
    return lists_valid_bike(bike_numbers) | lists_no_bikes(bike_numbers)


def month_key(dt) -> Column:
    """``yyyyMM`` text of a wall-clock time."""
    return F.date_format(_col(dt), "yyyyMM")


def hour_start(dt) -> Column:
    return F.date_trunc("hour", _col(dt))


def epoch_seconds(dt) -> Column:
    """Seconds since 1970 of a wall-clock timestamp (UTC session)."""
    return F.unix_seconds(_col(dt).cast("timestamp"))


def calendar_columns(dt="dt") -> dict[str, Column]:
    """Day, month, weekday (Monday 0), hour and ISO week of a wall-clock time."""
    c = _col(dt)
    return {
        "D": F.to_date(c),
        "month": F.month(c),
        "dayofweek": F.weekday(c),
        "hour": F.hour(c),
        "weeknum": F.weekofyear(c),
    }


def row_digest(columns: Sequence[str]) -> list[Column]:
    """Two 64-bit hashes that tell rows apart by all ``columns``, nulls included
    (Spark's hashes skip nulls, so their places are hashed as well)."""
    values = [*(F.col(c).isNull() for c in columns), *(F.col(c) for c in columns)]
    return [F.xxhash64(F.lit(seed), *values) for seed in (1, 2)]


def signed_ratio(num, den) -> Column:
    """``num / den`` with ``x/0`` as signed infinity and ``0/0`` as null."""
    n, d = _col(num), _col(den)
    inf = F.lit(float("inf"))
    return (
        F.when(d != 0, n / d)
        .when(n > 0, inf)
        .when(n < 0, -inf)
    )
