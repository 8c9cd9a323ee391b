"""Sellable quantity and stock flags of one size."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def net_quantity(gross: Column, reserved: Column, legacy: bool = True) -> Column:
    """Gross minus reserved when gross is positive, else 0; a NULL reservation is 0.

    The original feed lets reservations above gross stock give a negative quantity;
    with ``legacy=False`` the quantity is floored at 0.
    """
    net = F.when(gross > 0, gross - F.coalesce(reserved, F.lit(0))).otherwise(F.lit(0))
    net = net.cast("bigint")
    return net if legacy else F.greatest(net, F.lit(0).cast("bigint"))


def size_in_stock(gross: Column, net: Column, legacy: bool = True) -> Column:
    """1 when the size can be sold, else 0.

    Legacy: gross positive and net non-zero, so a negative net reads as in stock.
    Corrected: net positive.
    """
    cond = (gross > 0) & (net != 0) if legacy else net > 0
    return F.when(cond, F.lit(1)).otherwise(F.lit(0))
