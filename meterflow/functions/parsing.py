"""Parse strings into dates, timestamps and numbers.

Leading and trailing spaces are ignored, and malformed values become null. Parsing uses Spark's
casts, but each function first rejects input that a cast would wrongly accept, such as ``1.5d`` or
``18:30``. Results are independent of the session time zone and ANSI mode.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    concat_ws,
    instr,
    lit,
    nanvl,
    octet_length,
    raise_error,
    stack,
    substring_index,
    trim,
    when,
)

_ISO_DATE = r"^ *(?!0000)\d{4}-\d\d-\d\d *\z"
_NON_DECIMAL_CHAR = r"[^ 0-9.eE+-]"


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return when(F.abs(value) < float("inf"), value)


def coerce_numeric(text: Column) -> Column:
    """Parse a finite decimal such as ``-1.5``, ``.5`` or ``2e3`` as a double; return null otherwise."""
    number = when(~text.rlike(_NON_DECIMAL_CHAR), text.try_cast("double"))
    # Modulo infinity preserves finite numbers and turns an overflow into NaN. Unlike
    # ``finite_or_null``, it references its operand once, so the text is parsed only once.
    return nanvl(number % float("inf"), lit(None).cast("double"))


def parse_timestamp(date: Column, time: Column, strict: bool = False) -> Column:
    """Parse a ``d/M/yyyy`` date and an ``H:mm:ss`` time into a ``timestamp_ntz``.

    Invalid input returns null, or fails the query if ``strict`` is set.
    """
    date, time = trim(date), trim(time)
    day_and_month = substring_index(date, "/", 2)
    day = substring_index(date, "/", 1)
    month = substring_index(day_and_month, "/", -1)
    year = substring_index(date, "/", -1)
    # This runs for every reading, and regexes would double its cost. The cast validates digits and
    # ranges, and the appended fraction makes it require seconds, so only field widths need checking.
    is_well_formed = (
        (octet_length(date) - octet_length(day_and_month) == len("/yyyy"))
        & (octet_length(time) - instr(time, ":") == len("mm:ss"))
        & ~date.endswith("/0000")
    )
    iso_string = concat(year, lit("-"), month, lit("-"), day, lit(" "), time, lit(".0"))
    parsed = when(is_well_formed, iso_string.try_cast("timestamp_ntz"))
    return (
        _raise_if_unparsed(parsed, "d/M/yyyy H:mm:ss time", date, time)
        if strict
        else parsed
    )


def parse_day(text: Column, strict: bool = False) -> Column:
    """Parse a ``yyyy-MM-dd`` date. Invalid input returns null, or fails the query if ``strict`` is set."""
    parsed = when(text.rlike(_ISO_DATE), text.try_cast("date"))
    return _raise_if_unparsed(parsed, "yyyy-MM-dd date", text) if strict else parsed


def _raise_if_unparsed(
    parsed: Column, expected_format: str, *raw_values: Column
) -> Column:
    message = concat(
        lit(f"Not a real {expected_format}: '"), concat_ws(" ", *raw_values), lit("'")
    )
    return coalesce(parsed, raise_error(message))


def with_pushdown_barrier(**columns: Column) -> Column:
    """Select the named expressions and block predicate pushdown so later filters do not re-evaluate them.

    Catalyst pushes a filter below a projection by inlining the projected expressions. It
    cannot push one below a generator, so the columns are produced by a one-row ``stack``.
    """
    return stack(lit(1), *columns.values()).alias(*columns)
