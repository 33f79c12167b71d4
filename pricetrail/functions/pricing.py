"""Scalar Column functions over a listing's price pair."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NEW = "new"
CHANGED = "changed"


def change_pct(price: Column | str, previous: Column | str) -> Column:
    """``(price - previous) / previous * 100`` as a double, rounded half away
    from zero to 2 places; NULL when previous is NULL or 0.

    The difference is taken as bigint so two large ints cannot overflow.
    """
    price, previous = F.col(price) if isinstance(price, str) else price, (
        F.col(previous) if isinstance(previous, str) else previous
    )
    diff = price.cast("bigint") - previous.cast("bigint")
    ratio = F.try_divide(diff.cast("double"), previous.cast("double"))
    return F.when(previous != 0, F.round(ratio * F.lit(100.0), 2)).cast("double")


def change_status(previous: Column | str) -> Column:
    """``new`` for a listing without a previous price, else ``changed``.

    The two labels sort changes before new entries, as the report needs."""
    previous = F.col(previous) if isinstance(previous, str) else previous
    return F.when(previous.isNull(), F.lit(NEW)).otherwise(F.lit(CHANGED))


def price_trend(price: Column | str, previous: Column | str) -> Column:
    """Whether the latest price rose, fell or held since the last run, or is new."""
    price = F.col(price) if isinstance(price, str) else price
    previous = F.col(previous) if isinstance(previous, str) else previous
    return (
        F.when(previous.isNull(), F.lit("new"))
        .when(price > previous, F.lit("up"))
        .when(price < previous, F.lit("down"))
        .otherwise(F.lit("same"))
    )
