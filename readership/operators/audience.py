"""Distinct active users per period with labelled totals.

``active_users`` counts distinct users for every subset of the segment dimensions. A total row
carries its label (e.g. ``'All Channels'``) in place of the dimension. Which dimensions a row rolls
up is kept apart from their values, so a stored value that happens to equal a label stays its own
group, and a NULL dimension value stays NULL while still counting in the totals.

Exact counts first gather the segments in which a user was seen in a period, combined on the map
side, so a heavy user never sends all rows through one shuffle partition. The user then counts once in
each of these segments and totals. So the raw rows are neither multiplied nor sorted by user for
each total. Estimates merge sketches over grouping sets instead.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_RSD = 0.01  # relative standard deviation of the HyperLogLog++ estimate


def active_users(
    df: DataFrame,
    period: str,
    dims: list[str],
    labels: list[str],
    user: str,
    exact: bool = True,
    rsd: float = DEFAULT_RSD,
    value: str = "sub_count",
    count: Column | None = None,
    extra: dict[str, Column] | None = None,
) -> DataFrame:
    """Distinct non-NULL ``user`` per ``period`` for every subset of ``dims`` (0 for none).

    ``labels[i]`` replaces ``dims[i]`` in rows where that dimension is rolled up. ``count`` replaces
    the aggregate that counts users, for rows that hold them in another form. ``extra`` adds further
    aggregates over the rows of each subset.
    """
    subsets = [c for k in range(len(dims), -1, -1) for c in combinations(dims, k)]
    if exact and count is None and not extra:
        counts = _count_by_user(df, period, dims, subsets, user)
    else:
        if count is None:
            count = F.count_distinct(user) if exact else F.approx_count_distinct(user, rsd)
        counts = df.groupingSets([[period, *c] for c in subsets], period, *dims).agg(
            count.alias("__n"), *[column.alias(name) for name, column in (extra or {}).items()], *[F.grouping(d).cast("boolean").alias(f"__all_{d}") for d in dims])
    shown = [F.when(F.col(f"__all_{d}"), F.lit(label)).otherwise(F.col(d)).alias(d) for d, label in zip(dims, labels)]
    return counts.select(period, *shown, F.col("__n").cast("bigint").alias(value), *(extra or {}))


def _count_by_user(df: DataFrame, period: str, dims: list[str], subsets: list[tuple[str, ...]], user: str) -> DataFrame:
    seen = df.groupBy(period, F.col(user).alias("__user")).agg(F.collect_set(F.struct(*dims)).alias("__segments"))

    def rolled_up(kept: tuple[str, ...]) -> Column:
        """The user's distinct segments with only the dimensions ``kept``."""
        none = {d: F.lit(None).cast(df.schema[d].dataType) for d in dims}
        return F.array_distinct(F.transform("__segments", lambda segment: F.struct(
            *[(segment[d] if d in kept else none[d]).alias(d) for d in dims], *[F.lit(d not in kept).alias(f"__all_{d}") for d in dims])))

    rows = seen.select(period, "__user", F.inline(F.concat(*map(rolled_up, subsets))))
    return rows.groupBy(period, *dims, *[f"__all_{d}" for d in dims]).agg(F.count("__user").alias("__n"))
