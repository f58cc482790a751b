"""Numeric column expressions: tolerant parsing, rates and percentage text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from regiolens.functions.text import ColumnOrName, _col

# Leading or trailing white space.
_EDGE_SPACE = r"^\s+|\s+$"


# An unsigned number: digits before the point, the first digit after it, and the rest.
_NUMBER = r"^\+?(\d*)\.?(\d?)\d*$"


def parse_positive_int(c: ColumnOrName) -> Column:
    """Parse numeric text into an integer, rounding half up ('100.5' -> 101, '200.0' -> 200).

    White space around the number is ignored. Null, zero however written, and text
    that is not an unsigned decimal number give null. Rounding looks at the text's own
    digits, so no length of fraction is cut.
    """
    text = F.regexp_replace(_col(c), _EDGE_SPACE, "")
    whole = F.concat(F.lit("0"), F.regexp_extract(text, _NUMBER, 1)).try_cast("int")
    up = F.when(F.regexp_extract(text, _NUMBER, 2) >= "5", 1).otherwise(0)
    return F.when(text.rlike(_NUMBER) & text.rlike("[1-9]"), F.try_add(whole, up))


def to_number(c: ColumnOrName) -> Column:
    """Decimal text to a double, white space around it ignored; other text, infinities included, gives null."""
    text = F.regexp_replace(_col(c), _EDGE_SPACE, "")
    number = F.when(text.rlike(r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"), text.try_cast("double"))
    return F.when(F.abs(number) < float("inf"), number)


def to_int(c: ColumnOrName, type_name: str = "bigint") -> Column:
    """Integer text to an integer ('06' -> 6); text that is not an integer gives null."""
    return _col(c).try_cast(type_name)


def rate_per(num: ColumnOrName, den: ColumnOrName, scale: float = 1000.0) -> Column:
    """``scale * num / den`` as a double; null when the denominator is 0 or null."""
    return F.try_divide(_col(num).cast("double") * F.lit(scale), _col(den).cast("double"))


def format_percent(share: ColumnOrName) -> Column:
    """A share in [0, 1] as percentage text with two decimals: 0.5882 -> '58.82%'."""
    return F.format_string("%.2f%%", _col(share) * F.lit(100.0))


def format_percent_value(pct: ColumnOrName) -> Column:
    """A percentage as text with two decimals: 58.8235 -> '58.82%'."""
    return F.format_string("%.2f%%", _col(pct))
