"""The trade-weighted average used at every roll-up level.

``sum(rate * w) / sum(w)`` over the rows whose weight is positive.  A null
rate counts as 0 and keeps its weight; a null, zero, negative or NaN weight
carries no weight.  With no usable weight the result is 0.0, not null.
When every counted rate is the same, that rate is returned exactly, free of
the rounding of the two sums (a sector wholly at 100% reads 100.0, not
99.99999999999999).

The sums, minimum and maximum are ordinary aggregate functions, so Spark computes them with a
partial (map-side) aggregation before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def positive_weight(weight: Column | str) -> Column:
    """True where a weight counts in a weighted average (NaN > 0 is true in Spark)."""
    w = _col(weight)
    return w.isNotNull() & (w > 0) & ~F.isnan(w)


def weighted_avg(rate: Column | str, weight: Column | str) -> Column:
    """Aggregate expression: the weighted mean of ``rate`` by positive ``weight``."""
    r, w = _col(rate), _col(weight)
    ok = positive_weight(w)
    rate = F.coalesce(r, F.lit(0.0))
    num = F.sum(F.when(ok, rate * w))
    den = F.sum(F.when(ok, w))
    low, high = F.min(F.when(ok, rate)), F.max(F.when(ok, rate))
    return F.coalesce(F.when(low == high, low).otherwise(F.try_divide(num, den)), F.lit(0.0))
