"""Pooled rank statistics without a single-task sort.

The information coefficient is the Spearman correlation of a signal with a
later return: the Pearson correlation of average ranks (tied values share
the mean of their positions).  Ranking a pooled population with an
unpartitioned window would put every row into one task, so ranks are built
from the counts of distinct values:

1. count rows per distinct value (map-side partial aggregation);
2. range-partition the values, so that every partition is a slice of the value
   axis, and take running counts inside each slice;
3. offset every slice by the total of the slices below it.

Equal values always share a slice, so the ranks are exact.

A correlation needs only one side's ranks on the rows.  The other side's are
multiplied with the sums of the first over each distinct value, so a signal with
three values is never a join key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import QuantileDiscretizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def ranked_values(counts: DataFrame, value: str, groups: Sequence[str], out: str,
                  slices: int | None = None, centred: bool = False) -> DataFrame:
    """Adds the average rank of each distinct ``value`` within its group.

    ``counts`` has one row per group and value, with its number of rows in ``_c``.
    A centred rank has the group's mean rank subtracted.  Without ``slices``,
    adaptive execution sizes the slices to the data.
    """
    numbers = [slices] if slices else []
    # The slice numbers must not change between the two reads below.
    sliced = (counts.repartitionByRange(*numbers, *groups, value)
              .withColumn("_slice", F.spark_partition_id()).checkpoint(eager=True))
    totals = sliced.groupBy(*groups, "_slice").agg(F.sum("_c").alias("_t"))
    group = Window.partitionBy(*groups)
    lower = group.orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    mean = (F.sum("_t").over(group) + 1) / 2.0 if centred else F.lit(0.0)
    offsets = totals.select(*groups, "_slice", (
        F.coalesce(F.sum("_t").over(lower), F.lit(0)) - mean).alias("_off"))
    upto = (Window.partitionBy(*groups, "_slice").orderBy(value)
            .rowsBetween(Window.unboundedPreceding, 0))
    return (sliced.withColumn("_cum", F.sum("_c").over(upto)).join(offsets, [*groups, "_slice"])
            .withColumn(out, F.col("_off") + F.col("_cum") - (F.col("_c") - 1) / 2.0)
            .drop("_slice", "_cum", "_off"))


def average_ranks(df: DataFrame, value: str, groups: Sequence[str] = (), out: str = "rank",
                  slices: int | None = None, weight: str | None = None,
                  centred: bool = False) -> DataFrame:
    """Adds the average rank (1-based) of ``value`` within each group of ``groups``.

    NULL values get a NULL rank and do not take a position.  With ``weight``, a
    row stands for that many equal ones.
    """
    keys = list(groups) or ["_all"]
    base = df if groups else df.withColumn("_all", F.lit(0))
    size = F.sum(weight) if weight else F.count(F.lit(1))
    counts = base.where(F.col(value).isNotNull()).groupBy(*keys, value).agg(size.alias("_c"))
    ranks = ranked_values(counts, value, keys, out, slices, centred).drop("_c")
    return base.join(ranks, [*keys, value], "left").drop("_all")


def pearson(x: Column | str, y: Column | str) -> Column:
    """Sample Pearson correlation; NULL when either side is constant or n < 2."""
    x = F.col(x) if isinstance(x, str) else x
    y = F.col(y) if isinstance(y, str) else y
    den = F.stddev_samp(x) * F.stddev_samp(y)
    return F.try_divide(F.covar_samp(x, y), F.when(den != 0, den))


def rank_ics(rows: DataFrame, groups: Sequence[str], slices: int | None = None) -> DataFrame:
    """Exact Spearman correlation of several signals with one outcome per group.

    ``rows`` has the groups, the outcome ``y`` and ``signals``, an array of
    (signal, x).  No value may be NULL.  The outcome is ranked once for all signals.
    Returns groups + signal + n + ic; ic is NULL when either side is constant.
    """
    # Rows that agree in everything are counted first, which keeps an outcome that
    # many rows share, such as a return of zero, small in the join on outcomes.
    counted = (rows.groupBy(*groups, "y", "signals").agg(F.count(F.lit(1)).alias("rows"))
               .checkpoint(eager=True))
    ranked = average_ranks(counted, "y", groups, "_ry", slices, weight="rows", centred=True)
    n, ry = F.col("rows"), F.col("_ry")
    cells = [*groups, "signal"]
    by_value = (ranked.select(*groups, "rows", "_ry", F.inline("signals")).groupBy(*cells, "x")
                .agg(F.sum(n).alias("_c"), F.sum(n * ry).alias("_sum"),
                     F.sum(n * ry * ry).alias("_squares")))
    rx = F.col("_rx")
    spread = F.sqrt(F.sum(F.col("_c") * rx * rx)) * F.sqrt(F.sum("_squares"))
    return (ranked_values(by_value, "x", cells, "_rx", slices, centred=True).groupBy(*cells)
            .agg(F.sum("_c").alias("n"),
                 F.try_divide(F.sum(rx * F.col("_sum")), F.when(spread != 0, spread)).alias("ic")))


def rank_ic(df: DataFrame, x: str, y: str, groups: Sequence[str] = (),
            slices: int | None = None) -> DataFrame:
    """Exact pooled Spearman correlation of x and y per group.

    Rows where either value is NULL are dropped before ranking.
    Returns groups + n + ic.
    """
    signal = F.array(F.struct(F.lit(x).alias("signal"), F.col(x).alias("x")))
    pairs = (df.where(F.col(x).isNotNull() & F.col(y).isNotNull())
             .select(*groups, F.col(y).alias("y"), signal.alias("signals")))
    return rank_ics(pairs, groups, slices).drop("signal")


def approx_ranks(df: DataFrame, value: str, out: str, buckets: int = 2000,
                 relative_error: float = 1e-4) -> DataFrame:
    """Approximate average ranks from quantile buckets; every row keeps a rank.

    Rows in one bucket share the bucket's mid-rank, so the rank error of a
    row is at most its bucket's count.  The fitted splits are a bounded
    sketch (at most ``buckets`` + 1 numbers).
    """
    disc = QuantileDiscretizer(numBuckets=buckets, inputCol=value, outputCol="_b",
                               relativeError=relative_error, handleInvalid="skip")
    bucketed = disc.fit(df).transform(df)
    counts = bucketed.groupBy("_b").agg(F.count(F.lit(1)).alias("_c"))
    w = Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    mids = counts.select("_b", (F.coalesce(F.sum("_c").over(w), F.lit(0))
                                + (F.col("_c") + 1) / 2.0).alias(out))
    return bucketed.join(F.broadcast(mids), "_b").drop("_b")


def approx_rank_ic(df: DataFrame, x: str, y: str, buckets: int = 2000) -> DataFrame:
    """Pooled Spearman correlation from bucketed ranks: one row (n, ic).

    Every row counts (no sampling); only the ranks are approximate.
    """
    pairs = df.where(F.col(x).isNotNull() & F.col(y).isNotNull()).select(x, y)
    pairs = pairs.checkpoint(eager=True)
    ranked = approx_ranks(approx_ranks(pairs, x, "_rx", buckets), y, "_ry", buckets)
    return ranked.agg(F.count(F.lit(1)).alias("n"), pearson("_rx", "_ry").alias("ic"))
