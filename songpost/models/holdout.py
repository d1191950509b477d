"""Date-based holdout split: the days reserved for evaluation and excluded from training."""

from pyspark.sql import Column
from pyspark.sql.functions import dayofmonth

HELD_OUT_DAYS_OF_MONTH = (5, 10, 15, 20, 25, 30)


def is_held_out(date: Column | str) -> Column:
    """Flag held-out dates. Whole days are held out across all stations to prevent leakage between same-day rows."""
    return dayofmonth(date).isin(*HELD_OUT_DAYS_OF_MONTH)
