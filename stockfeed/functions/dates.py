"""Season-aware sort date of a style."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SORT_DATE_FORMAT = "yyyy/MM/dd"


def season_sort_date(last_delivery: Column, season_code: Column, season: str) -> Column:
    """Last delivery date as yyyy/MM/dd, one calendar year later for the current season.

    The season matches ignoring case only (a leading blank does not match, NULL never
    does). 29 February moves to 28 February of the next year.
    """
    shifted = F.when(F.lower(season_code) == F.lit(season.lower()),
                     F.add_months(last_delivery, 12)).otherwise(last_delivery)
    return F.date_format(shifted, SORT_DATE_FORMAT)
