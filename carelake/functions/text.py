"""Column expressions that turn landed text into typed values.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation.  Malformed input gives NULL rather than an error, whatever the
session's ANSI setting.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A calendar date as landed: four-digit year, two-digit month and day.
DATE_PATTERN = r"^\d{4}-\d{2}-\d{2}\z"

# A wall-clock time as landed: a date, optionally 'T' or one space and
# HH:MM:SS with up to six fraction digits, optionally a zone offset that is
# dropped rather than applied.
WALLCLOCK_PATTERN = (
    r"^(\d{4}-\d{2}-\d{2})(?:[T ](\d{2}:\d{2}:\d{2}(?:\.\d{1,6})?)(?:Z|[+-]\d{2}(?::?\d{2})?)?)?\z"
)

# A plain decimal number such as 87.0, -1.0, .5 or 1e2.
DECIMAL_PATTERN = r"^[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c: Column | str) -> Column:
    """Remove leading and trailing U+0020 only; tabs and other characters stay."""
    return F.trim(_col(c))


def parse_date(c: Column | str) -> Column:
    """YYYY-MM-DD text to a date; impossible dates and other shapes give NULL."""
    c = _col(c)
    return F.when(c.rlike(DATE_PATTERN), c.try_cast("date"))


def parse_wallclock(c: Column | str) -> Column:
    """Landed time text to ``timestamp_ntz``.

    A bare date is midnight; a trailing offset is ignored; anything else is NULL.
    """
    c = _col(c)
    day = F.regexp_extract(c, WALLCLOCK_PATTERN, 1)
    clock = F.regexp_extract(c, WALLCLOCK_PATTERN, 2)
    text = F.concat(day, F.lit(" "), F.when(clock == "", F.lit("00:00:00")).otherwise(clock))
    return F.when(c.rlike(WALLCLOCK_PATTERN), text.try_cast("timestamp_ntz"))


def parse_decimal(c: Column | str) -> Column:
    """Plain decimal text to a double; 'n/a', '12,5', 'NaN' and the like give NULL."""
    c = _col(c)
    return F.when(c.rlike(DECIMAL_PATTERN), c.try_cast("double"))


def parse_flag(c: Column | str) -> Column:
    """'true' or 'false' in any letter case to a boolean, else NULL."""
    low = F.lower(_col(c))
    return F.when(low == "true", F.lit(True)).when(low == "false", F.lit(False))


def base_name(path: Column | str) -> Column:
    """The part of a path after its last '/'."""
    return F.regexp_extract(_col(path), r"([^/]*)$", 1)


def file_format(path: Column | str) -> Column:
    """Text after the last '.' of the base name, case kept.

    Empty when the base name has no '.' after its first character, so a hidden
    name such as '.notes' has no format while '.batch.csv' has 'csv'.
    """
    rest = F.substring(base_name(path), 2, 1 << 30)
    return F.when(rest.contains("."), F.regexp_extract(rest, r"\.([^.]*)$", 1)).otherwise(F.lit(""))


def bronze_key(path: Column | str) -> Column:
    """Object key of a landed file in bronze storage: ``bronze/<base name>``."""
    return F.concat(F.lit("bronze/"), base_name(path))


def format_id(prefix: str, number: Column | str, width: int) -> Column:
    """Prefix plus a zero-padded number, e.g. ``P000042``; longer numbers are kept whole."""
    return F.format_string(f"{prefix}%0{width}d", _col(number))
