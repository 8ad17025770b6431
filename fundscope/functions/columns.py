"""Column expressions shared by the jobs (all JVM-side, no Python UDFs)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def div(a: str | Column, b: str | Column) -> Column:
    """a / b, null when b is zero or null (never raises under ANSI mode)."""
    return F.try_divide(col(a), col(b))


def is_finite(c: str | Column) -> Column:
    """True for a non-null value that is neither NaN nor infinite."""
    x = col(c)
    return x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf")))


def month_diff(later: str | Column, earlier: str | Column) -> Column:
    """Calendar months between two dates: 12 * Δyear + Δmonth."""
    a, b = col(later), col(earlier)
    return (F.year(a) - F.year(b)) * 12 + (F.month(a) - F.month(b))


def iso_week_year(date: str | Column) -> Column:
    """ISO 8601 week-numbering year: the calendar year of the week's Thursday."""
    d = col(date)
    iso_dow = ((F.dayofweek(d) + 5) % 7) + 1  # Monday = 1 ... Sunday = 7
    return F.year(F.date_add(d, F.lit(4) - iso_dow))


def period_label(date: str | Column, freq: str) -> Column:
    """Label of the calendar period holding ``date``.

    week: ISO week-year and zero-padded ISO week ('2021-W01'); month: 'YYYY-MM';
    quarter: 'YYYY-Qn'; year: 'YYYY'; day: 'YYYY-MM-DD'.
    """
    d = col(date)
    if freq == "week":
        return F.format_string("%04d-W%02d", iso_week_year(d), F.weekofyear(d))
    if freq == "month":
        return F.date_format(d, "yyyy-MM")
    if freq == "quarter":
        return F.format_string("%04d-Q%d", F.year(d), F.quarter(d))
    if freq == "year":
        return F.format_string("%04d", F.year(d))
    if freq == "day":
        return F.date_format(d, "yyyy-MM-dd")
    raise ValueError(f"unknown frequency {freq!r}")


def strip_one_leading_zero_upper(c: str | Column) -> Column:
    """Normalise a futures code: drop one leading '0' and upper-case."""
    return F.upper(F.regexp_replace(col(c), "^0", ""))


def maturity_years(text: str | Column) -> Column:
    """Parse remaining maturity text 'N年M天' into N + M/365 years.

    Text starting with '-' (past maturity) or not of that form is null.
    """
    t = F.trim(col(text))
    ok = t.rlike(r"^[0-9]+年[0-9]+天$")
    years = F.regexp_extract(t, r"^([0-9]+)年", 1).cast("double")
    days = F.regexp_extract(t, r"年([0-9]+)天$", 1).cast("double")
    return F.when(ok, years + days / 365.0)


def round_half_away(c: str | Column, places: int) -> Column:
    """Round half away from zero (Spark's ``round`` is HALF_UP on magnitudes)."""
    return F.round(col(c), places)
