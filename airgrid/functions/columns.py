"""Scalar Column expressions shared by the operators.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from airgrid.functions.vocabulary import KNOT_IN_MS

def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def site_code(state: str | Column, county: str | Column, number: str | Column) -> Column:
    """``State_County_Number.0``; null when any part is null.

    Site numbers are unique only within a county, so all three parts are kept.
    The number is written with one decimal, the form the exclusion rules and
    allow-lists use.
    """
    number_text = F.concat(_col(number).cast("bigint").cast("string"), F.lit(".0"))
    return F.concat(_col(state), F.lit("_"), _col(county), F.lit("_"), number_text)


def local_timestamp(date: str | Column, time: str | Column) -> Column:
    """Wall-clock ``timestamp_ntz`` from ``yyyy-MM-dd`` or ``yyyy/MM/dd`` and ``HH:mm``.

    Null for anything else, including impossible dates such as 2013-02-30 and
    hours outside 00-23.  No time zone is applied, so daylight-saving changes
    never move a reading.  The form is checked with length and character
    tests (removing the digits must leave exactly the separators), which is
    much cheaper per row than a regular expression.
    """
    d, t = _col(date), _col(time)
    sep = F.substring(d, 5, 1)
    date_form = (
        (F.length(d) == 10)
        & sep.isin("-", "/")
        & (F.substring(d, 8, 1) == sep)
        & (F.translate(d, "0123456789", "") == F.concat(sep, sep))
    )
    time_form = (F.length(t) == 5) & (F.translate(t, "0123456789", "") == ":") & (F.substring(t, 3, 1) == ":")
    ts = F.try_make_timestamp_ntz(
        F.substring(d, 1, 4).cast("int"),
        F.substring(d, 6, 2).cast("int"),
        F.substring(d, 9, 2).cast("int"),
        F.substring(t, 1, 2).cast("int"),
        F.substring(t, 4, 2).cast("int"),
        F.lit(0),
    )
    return F.when(date_form & time_form, ts)


def epoch_seconds(ts: str | Column) -> Column:
    """Seconds since 1970-01-01 of a wall-clock timestamp, without any zone."""
    t = _col(ts)
    return (
        F.datediff(F.to_date(t), F.lit("1970-01-01").cast("date")).cast("bigint") * 86400
        + F.hour(t) * 3600
        + F.minute(t) * 60
        + F.second(t)
    )


def add_days(ts: str | Column, days: int) -> Column:
    """Shift a timestamp by whole days."""
    return _col(ts) + F.make_dt_interval(F.lit(days))


def calendar_parts(ts: str | Column) -> dict[str, Column]:
    """Date, year, month (1-12), hour (0-23) and weekday (Monday 0 .. Sunday 6)."""
    t = _col(ts)
    return {
        "date": F.to_date(t),
        "year": F.year(t),
        "month": F.month(t),
        "hour": F.hour(t),
        "weekday": F.weekday(t),
    }


ONE_HOT_DOMAINS: dict[str, list[int]] = {
    "hour": list(range(24)),
    "weekday": list(range(7)),
    "month": list(range(1, 13)),
}


def one_hot_columns(ts: str | Column, parts: tuple[str, ...] = ("hour", "weekday", "month")) -> list[Column]:
    """0/1 indicator columns ``<part>_<value>`` over fixed domains.

    Every column exists whether or not its value occurs, so the schema does not
    depend on the data.
    """
    cal = calendar_parts(ts)
    out = []
    for part in parts:
        for v in ONE_HOT_DOMAINS[part]:
            out.append((cal[part] == F.lit(v)).cast("int").alias(f"{part}_{v}"))
    return out


def clean_measurement(value: str | Column) -> Column:
    """NaN becomes null, the only missing-value marker downstream."""
    v = _col(value)
    return F.when(~F.isnan(v), v)


def convert_value(parameter: str | Column, value: str | Column, compat: bool = False) -> Column:
    """SI units for the three weather parameters that need them; others unchanged.

    Millibars x 100 give Pa, (F - 32) x 5/9 gives Celsius and knots x 0.5144 give
    m/s.  ``compat=True`` divides knots by 0.5144 as the original study did.
    """
    p, v = _col(parameter), _col(value)
    wind = v / F.lit(KNOT_IN_MS) if compat else v * F.lit(KNOT_IN_MS)
    return (
        F.when(p == "Barometric pressure", v * 100.0)
        .when(p == "Outdoor Temperature", (v - 32.0) * 5.0 / 9.0)
        .when(p == "Wind Speed - Resultant", wind)
        .otherwise(v)
    )


def stem_of(name: str | Column) -> Column:
    """File name text before its first dot (may be empty)."""
    return F.substring_index(_col(name), ".", 1)


def _last_piece(stem: Column) -> Column:
    return F.substring_index(stem, "_", -1)


def _all_digits(text: Column) -> Column:
    return (F.length(text) > 0) & (F.translate(text, "0123456789", "") == "")


def file_group_of(source_file: str | Column) -> Column:
    """Group token of ``hourly_<group>_<year>.csv`` (``RH_DP`` keeps its underscore).

    Plain substring arithmetic rather than a regular expression, since it runs
    once per reading.  Empty when the name has no such form.
    """
    stem = stem_of(source_file)
    size = F.length(stem) - F.lit(7) - F.length(_last_piece(stem)) - F.lit(1)
    return F.when(stem.startswith("hourly_") & (size > 0), F.substring(stem, 8, size)).otherwise(F.lit(""))


def file_year_of(source_file: str | Column) -> Column:
    """Year of ``hourly_<group>_<year>.csv``; null when it is not a number."""
    stem = stem_of(source_file)
    last = _last_piece(stem)
    return F.when(F.instr(stem, "_") > 0, F.when(_all_digits(last), last.try_cast("int")))


def format_percent(x: str | Column) -> Column:
    """``x * 100`` rounded half to even to 2 places, as shortest text, plus ``%``."""
    return F.concat(F.bround(_col(x) * 100.0, 2).cast("string"), F.lit("%"))
