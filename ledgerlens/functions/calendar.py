"""Calendar attributes of trade dates, for the silver table and the report."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .numeric import col_

NAME_WIDTH = 9  # month and day names in silver are right-padded to this width


def padded_month_name(d: Column | str) -> Column:
    return F.rpad(F.date_format(col_(d), "MMMM"), NAME_WIDTH, " ")


def padded_day_name(d: Column | str) -> Column:
    return F.rpad(F.date_format(col_(d), "EEEE"), NAME_WIDTH, " ")


def sunday_zero_weekday(d: Column | str) -> Column:
    """Sunday 0 to Saturday 6."""
    return F.dayofweek(col_(d)) - 1


def monday_one_weekday(d: Column | str) -> Column:
    """Monday 1 to Sunday 7."""
    return F.weekday(col_(d)) + 1


def report_week(d: Column | str) -> Column:
    """Week number whose weeks start on Sunday and whose week 1 holds 1 January."""
    d = col_(d)
    first_dow = F.dayofweek(F.trunc(d, "year"))
    return (F.floor((F.dayofyear(d) + first_dow - 2) / 7) + 1).cast("bigint")


def week_label(d: Column | str) -> Column:
    return F.concat(F.lit("W"), F.lpad(report_week(d).cast("string"), 2, "0"))


def month_year_label(d: Column | str) -> Column:
    """English short month and year, such as 'Mar 2026'."""
    return F.date_format(col_(d), "MMM yyyy")


def month_sort(d: Column | str) -> Column:
    d = col_(d)
    return (F.year(d) * 100 + F.month(d)).cast("bigint")


def date_parts(d: Column | str) -> dict[str, Column]:
    """The silver table's calendar columns for a trade date."""
    d = col_(d)
    return {
        "trade_year": F.year(d),
        "trade_month": F.month(d),
        "month_name": padded_month_name(d),
        "day_of_week_num": sunday_zero_weekday(d),
        "day_of_week_name": padded_day_name(d),
        "iso_week": F.weekofyear(d),
        "trade_quarter": F.quarter(d),
    }
