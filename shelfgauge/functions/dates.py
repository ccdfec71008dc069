"""Dates in file names, calendar attributes and reporting periods. Weeks start on Monday."""

from shelfgauge.functions.sql import literal

# Stores use two date formats in their file names: YYYY-MM-DD and DD-MM-YYYY.
_YEAR_FIRST_PATTERN = literal("[0-9]{4}-[0-9]{2}-[0-9]{2}")
_DAY_FIRST_PATTERN = literal("([0-9]{2})-([0-9]{2})-([0-9]{4})")


def extract_date_string(file_name: str) -> str:
    """Extract a file name's date as YYYY-MM-DD, or null. Year-first matches take precedence."""
    reordered_date = f"regexp_replace(regexp_substr({file_name}, {_DAY_FIRST_PATTERN}), {_DAY_FIRST_PATTERN}, '$3-$2-$1')"
    return (
        f"coalesce(regexp_substr({file_name}, {_YEAR_FIRST_PATTERN}), {reordered_date})"
    )


def parse_date(text: str) -> str:
    """Parse a YYYY-MM-DD string, returning null for invalid dates, including any in year 0."""
    return f"IF(startswith({text}, '0000'), NULL, try_cast({text} AS DATE))"


def week_start(date_expr: str) -> str:
    """Return the Monday on or before `date_expr`."""
    return f"trunc({date_expr}, 'week')"


def month_start(date_expr: str) -> str:
    """Return the first day of the month containing `date_expr`."""
    return f"trunc({date_expr}, 'month')"


def week_label(date_expr: str) -> str:
    """The week of `day` as 'Monday/Sunday', such as '2025-12-29/2026-01-04'."""
    return f"concat(string({week_start(date_expr)}), '/', string(date_add({week_start(date_expr)}, 6)))"


def calendar_attributes(date_expr: str) -> dict[str, str]:
    """Return the date dimension expressions, keyed by column name."""
    return {
        "year_no": f"year({date_expr})",
        "month_no": f"month({date_expr})",
        "day_no": f"day({date_expr})",
        "quarter_no": f"quarter({date_expr})",
        "day_of_week": f"weekday({date_expr})",
        "week_of_year": f"weekofyear({date_expr})",
        "month_name": f"date_format({date_expr}, 'MMMM')",
        "is_weekend": f"weekday({date_expr}) >= 5",
    }
