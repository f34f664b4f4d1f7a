"""Column expressions: key hygiene, lenient number parsing and day arithmetic.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; none is a Python UDF.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MS_PER_DAY = 86_400_000


def is_placeholder(c: Column, placeholders: Iterable[str]) -> Column:
    """True for NULL and for any exact placeholder string."""
    return c.isNull() | c.isin(list(placeholders))


def clean_id(c: Column, placeholders: Iterable[str]) -> Column:
    """The value itself, or NULL where it is a placeholder."""
    return F.when(~is_placeholder(c, placeholders), c)


def is_blank(line: Column) -> Column:
    """True for an empty or white-space-only line."""
    return line.rlike(r"^\s*$")


def integer_or_null(c: Column) -> Column:
    """Whole numbers only (JSON number or digit string); anything else is NULL."""
    return F.when(c.rlike(r"^-?[0-9]+$"), c.try_cast("bigint"))


def truncated_integer(c: Column) -> Column:
    """Any decimal number truncated toward zero; non-numbers (NaN, '#', 'n/a') are NULL."""
    whole = F.when(c.rlike(r"^\s*[+-]?[0-9]+\.[0-9]*\s*$"), F.regexp_replace(c, r"\.[0-9]*\s*$", "")).otherwise(c)
    # Most values are plain whole numbers, which need no decimal.
    return F.coalesce(c.try_cast("bigint"), whole.try_cast("decimal(38,9)").try_cast("bigint"))


def flag_is_one(c: Column) -> Column:
    """1 when the raw value is 1 or "1", else 0 (so 2, true and NULL are 0)."""
    return F.when(c == F.lit("1"), F.lit(1)).otherwise(F.lit(0))


def yyyymmdd_to_date(c: Column) -> Column:
    """An integer day such as 20261031 as a DATE."""
    return F.to_date(c.cast("string"), "yyyyMMdd")


def date_to_yyyymmdd(c: Column) -> Column:
    """A DATE as an integer day such as 20261031."""
    return F.date_format(c, "yyyyMMdd").cast("int")


def day_start_ms(report_dt: Column, days_back: int, time_zone: str) -> Column:
    """Epoch ms of local midnight, in time_zone, of report day minus days_back days.

    The result does not depend on the session time zone.
    """
    d = F.date_sub(yyyymmdd_to_date(report_dt), days_back)
    midnight = F.make_timestamp_ltz(
        F.year(d), F.month(d), F.dayofmonth(d), F.lit(0), F.lit(0), F.lit(0), F.lit(time_zone)
    )
    return F.unix_millis(midnight)


def epoch_day(ts_ms: Column) -> Column:
    """UTC day number (days since 1970-01-01) of an epoch-ms time, floored."""
    return ((ts_ms - F.pmod(ts_ms, F.lit(MS_PER_DAY))) / F.lit(MS_PER_DAY)).cast("long")


def compute_once(df: DataFrame, columns: list[Column]) -> DataFrame:
    """Select columns so that later filters cannot re-evaluate their expressions.

    Catalyst pushes a filter below a projection by inlining the projected
    expressions into the condition; for an expensive expression such as a
    JSON parse that means evaluating it again for the filter. Producing the
    columns through a one-element inline (a generator) keeps them computed
    exactly once per row, and filters on them are applied afterwards.
    """
    return df.select(F.inline(F.array(F.struct(*columns))))
