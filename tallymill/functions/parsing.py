"""Parse typed values from dirty text. Malformed input yields null instead of raising an error.

Each cast is guarded by a regex, because Spark's casts are more lenient than the file formats (they accept
`2024-1` as a date, for example) and because a failed cast is far more expensive than a failed match.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallymill.functions import ColumnOrName, as_column

NUMBER_TYPE = "decimal(18,4)"

# Padding is any run of characters up to U+0020: spaces, tabs and control characters.
_PADDING = r"[\x00-\x20]*+"
_INTEGER = r"[+-]?[0-9]++"
_MANTISSA = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)"
_NUMBER = _MANTISSA + "(?:[eE][+-]?0*[0-9]{1,4})?"
# Values that round to zero but need special handling: the cast rejects 0E99, and rescaling 1E-9999999 stalls the task.
_EXTREME_ZERO = (
    rf"(?=[^1-9]*[eE]){_MANTISSA}[eE][+-]?[0-9]+|{_MANTISSA}[eE]-0*+[0-9]{{5,}}"
)
_YEAR = r"(?!0000)[0-9]{4}"


def _full_match_pattern(pattern: str) -> str:
    return rf"\A{_PADDING}(?:{pattern}){_PADDING}\z"


def matches(text: ColumnOrName, pattern: str) -> Column:
    """Check whether the entire text matches the regex, ignoring leading and trailing padding."""
    return F.rlike(text, F.lit(_full_match_pattern(pattern)))


def is_blank(text: ColumnOrName) -> Column:
    """Check whether the text is empty or contains only padding."""
    return matches(text, "")


def is_any_of(text: ColumnOrName, *words: str) -> Column:
    """Check whether the text equals one of `words`, ignoring padding and ASCII case."""
    return matches(text, "(?i)" + "|".join(rf"\Q{word}\E" for word in words))


def trim(text: ColumnOrName) -> Column:
    """Strip leading and trailing padding. Spark's built-in `trim` only strips spaces."""
    return F.regexp_extract(text, r"(?s)[^\x00-\x20](?:.*[^\x00-\x20])?", 0)


def non_empty(text: ColumnOrName) -> Column:
    """Trim the text, returning null if it is blank."""
    return F.when(~is_blank(text), trim(text))


def cleaned(text: ColumnOrName) -> Column:
    """Trim the text, returning null if it is blank or the literal `NULL` (case-insensitive)."""
    return F.when(~matches(text, "(?i:null)?"), trim(text))


def flag(text: ColumnOrName) -> Column:
    """Parse a boolean flag: `1` is true and everything else is false, including `true`, `01` and null."""
    return F.coalesce(matches(text, "1"), F.lit(False))


def integer(text: ColumnOrName) -> Column:
    """Parse ASCII digits with an optional sign as a 64-bit integer."""
    return F.when(matches(text, _INTEGER), as_column(text).try_cast("bigint"))


def small_integer(text: ColumnOrName) -> Column:
    """Parse ASCII digits with an optional sign as a 32-bit integer."""
    return F.when(matches(text, _INTEGER), as_column(text).try_cast("int"))


def hour_of_day(text: ColumnOrName) -> Column:
    """Parse an hour of the day as an integer from 0 to 23."""
    return F.when(
        matches(text, r"\+?0*(?:1?[0-9]|2[0-3])|-0+"), as_column(text).try_cast("int")
    )


def number(text: ColumnOrName) -> Column:
    """Parse a number with an optional exponent as a decimal, rounded half up to four places.

    Decimals are used because, unlike doubles, their sum does not depend on row order.
    """
    parsed = F.when(matches(text, _NUMBER), as_column(text).try_cast(NUMBER_TYPE))
    return F.coalesce(parsed, F.when(matches(text, _EXTREME_ZERO), 0))


def iso_date(text: ColumnOrName) -> Column:
    """Parse a valid calendar date in `yyyy-MM-dd` format."""
    return F.when(
        matches(text, _YEAR + "-[0-9]{2}-[0-9]{2}"), as_column(text).try_cast("date")
    )


def short_date(text: ColumnOrName) -> Column:
    """Parse a valid calendar date in `M/d/yy` format, interpreting the year as 2000 to 2099."""
    pattern = "([0-9]{1,2})/([0-9]{1,2})/([0-9]{2})"
    iso_text = F.regexp_replace(text, _full_match_pattern(pattern), "20$3-$1-$2")
    return F.when(matches(text, pattern), iso_text.try_cast("date"))


def compact_date(text: ColumnOrName) -> Column:
    """Parse a valid calendar date in `yyyyMMdd` format. Requires exactly eight digits with no padding."""
    parts = F.substring(text, 1, 4), F.substring(text, 5, 2), F.substring(text, 7, 2)
    is_eight_digits = F.rlike(text, F.lit(rf"\A{_YEAR}[0-9]{{4}}\z"))
    return F.when(is_eight_digits, F.concat_ws("-", *parts).try_cast("date"))


def offset_minutes(text: ColumnOrName) -> Column:
    """Parse a UTC offset such as `-03:30` into signed minutes."""
    offset = trim(text)
    minutes = F.substring(offset, 2, 2).try_cast("int") * 60 + F.substring(
        offset, 5, 2
    ).try_cast("int")
    sign = F.when(offset.startswith("-"), -1).otherwise(1)
    return F.when(matches(text, "[+-][0-9]{2}:[0-9]{2}"), sign * minutes)
