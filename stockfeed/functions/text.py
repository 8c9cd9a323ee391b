"""Text rendering of feed values and lines."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that end a line in barcode text: CR, LF, LINE SEPARATOR, PARAGRAPH SEPARATOR.
LINE_BREAK_PATTERN = "[\\r\\n\\u2028\\u2029]"


def strip_line_endings(c: Column) -> Column:
    """Remove every CR, LF, U+2028 and U+2029; blanks and other characters stay."""
    return F.regexp_replace(c, LINE_BREAK_PATTERN, "")


def price_text(price: Column) -> Column:
    """Plain decimal text without trailing fractional zeros: 49.99, 30, 12.5; '' for NULL."""
    plain = price.cast("string")
    no_zeros = F.regexp_replace(plain, "(\\.[0-9]*?)0+$", "$1")
    return F.coalesce(F.regexp_replace(no_zeros, "\\.$", ""), F.lit(""))


def _quoted(value: Column, escape: bool) -> Column:
    text = F.coalesce(value.cast("string"), F.lit(""))
    if escape:
        text = F.replace(text, F.lit('"'), F.lit('""'))
    return F.concat(F.lit('"'), text, F.lit('"'))


def feed_line(values: Sequence[Column], escape: bool = False) -> Column:
    """Fields in double quotes joined by commas; NULL is "".

    ``escape=False`` copies quotes inside a value as they are (the original bytes);
    ``escape=True`` doubles them, giving a valid CSV record.
    """
    return F.concat_ws(",", *[_quoted(v, escape) for v in values])
