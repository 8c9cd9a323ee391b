"""Code matching and SKU building.

Codes are text and leading zeros matter. Fixed-width fields of the shop system pad codes
with trailing blanks, so codes compare after removing trailing blanks; case matters unless
lenient matching is asked for.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def code_key(c: Column | str) -> Column:
    """Match key of a code: trailing blanks removed, case kept. NULL stays NULL."""
    return F.rtrim(F.col(c) if isinstance(c, str) else c)


def lenient_key(c: Column | str) -> Column:
    """Match key ignoring case and trailing blanks, as the old database matched."""
    return F.upper(code_key(c))


def slot_suffix(slot: Column | str) -> Column:
    """Three-digit size suffix: slot 1 is '001', slot 13 is '013'."""
    s = F.col(slot) if isinstance(slot, str) else slot
    return F.lpad(s.cast("string"), 3, "0")


def parent_sku(ref: Column, colour_group: Column) -> Column:
    """Parent SKU: style code followed by the colour group; NULL when either is NULL."""
    return F.concat(ref, colour_group)


def size_sku(new_style: Column | str, slot: Column | str) -> Column:
    """Size SKU: parent SKU (empty when NULL) followed by the three-digit slot."""
    parent = F.col(new_style) if isinstance(new_style, str) else new_style
    return F.concat(F.coalesce(parent, F.lit("")), slot_suffix(slot))
