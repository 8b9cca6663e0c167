"""Box-plot figures of daily returns per company name.

Two quartile definitions (Hyndman and Fan, 1996):

* type 7, the default: linear interpolation between order statistics at
  position ``1 + p (n - 1)``;
* type 5, what charting tools tend to draw: position ``p n + 1/2``, clamped
  to the first and last values.

Whiskers follow Tukey: the most extreme values within 1.5 IQR of the box;
values beyond them are outliers.  The order statistics are read
from a per-company histogram of distinct values with running counts, so
repeated values are combined before anything is ordered.
"""

from __future__ import annotations

from collections.abc import Callable
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barforge.operators.joins import broadcast_if_small
from barforge.session import shared_root

QUARTILES = (0.25, 0.5, 0.75)
RESULT = ["company_name", "n", "q1", "median", "q3", "lower_whisker", "upper_whisker", "outliers"]


def _values(selection: DataFrame, stable: bool = False) -> DataFrame:
    """Non-NULL returns of the selection as ``company_name, v (double), dv (decimal)``.

    With ``stable`` the values are computed once and checkpointed to the
    cluster's shared checkpoint folder, because the callers read them
    several times and each read would otherwise recompute the selection's
    windows.
    """
    values = selection.filter(F.col("daily_return_pct").isNotNull()).select(
        "company_name", F.col("daily_return_pct").cast("double").alias("v"), F.col("daily_return_pct").alias("dv")
    )
    if stable:
        shared_root(values.sparkSession)
        values = values.checkpoint()
    return values


def _whiskers(values: DataFrame, quartiles: DataFrame) -> DataFrame:
    """Join the quartiles back to the values and find whiskers and outliers."""
    # Returns have 4 decimals and quartiles lie at quarters between two of them, so 6 decimals are exact.
    exact = {c: F.round(c, 6).cast("decimal(20,6)") for c in ("q1", "q3")}
    reach = (exact["q3"] - exact["q1"]) * F.lit(Decimal("1.5"))
    inside = (F.col("dv") >= exact["q1"] - reach) & (F.col("dv") <= exact["q3"] + reach)
    # One row for each company; the values then need no shuffle by company before they are summed up.
    joined = values.join(broadcast_if_small(quartiles.checkpoint()), "company_name")
    return joined.groupBy("company_name").agg(
        F.first("n").alias("n"),
        F.first("q1").alias("q1"),
        F.first("median").alias("median"),
        F.first("q3").alias("q3"),
        F.min(F.when(inside, F.col("v"))).alias("lower_whisker"),
        F.max(F.when(inside, F.col("v"))).alias("upper_whisker"),
        F.count_if(~inside).alias("outliers"),
    ).select(*RESULT)


def return_distribution(selection: DataFrame) -> DataFrame:
    """Per company name: n, type-7 quartiles, whiskers and outlier count."""
    return _distribution(selection, lambda p, n: 1 + p * (n - 1))


def return_distribution_type5(selection: DataFrame) -> DataFrame:
    """As :func:`return_distribution` with type-5 quartiles."""
    return _distribution(selection, lambda p, n: F.least(F.greatest(p * n + 0.5, F.lit(1.0)), n.cast("double")))


def order_statistics(values: DataFrame, wanted: DataFrame, buckets: int = 64) -> DataFrame:
    """The ``r``-th smallest ``v`` per company for each wanted ``(company_name, r)``.

    No step orders a company's whole sample.  Approximate quantiles (a
    mergeable sketch) cut each company's values into about ``buckets``
    value ranges; counts per range give each range's first rank; only the
    ranges holding a wanted rank are opened, and only as a histogram of
    their distinct values.  The result is exact: the sketch only decides
    where ranges start.
    """
    cuts = [i / buckets for i in range(1, buckets)]
    bounds = values.groupBy("company_name").agg(F.percentile_approx("v", cuts, 10_000).alias("_bounds"))
    # A row holds all bounds of a company, so fewer of them may be sent out than usual.
    placed = values.join(broadcast_if_small(bounds, 20_000), "company_name").select(
        "company_name", "v", F.size(F.filter("_bounds", lambda b: b < F.col("v"))).alias("_bucket")
    )
    sizes = placed.groupBy("company_name", "_bucket").agg(F.count(F.lit(1)).alias("_count"))
    running = Window.partitionBy("company_name").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, 0)
    ranges = sizes.select(
        "company_name", "_bucket", (F.sum("_count").over(running) - F.col("_count")).alias("_before"), "_count"
    )
    targets = wanted.join(ranges, "company_name").filter(
        (F.col("r") > F.col("_before")) & (F.col("r") <= F.col("_before") + F.col("_count"))
    )
    opened = targets.select("company_name", "_bucket").distinct()
    hist = placed.join(opened, ["company_name", "_bucket"], "left_semi").groupBy("company_name", "_bucket", "v").agg(
        F.count(F.lit(1)).alias("_c")
    )
    inside = Window.partitionBy("company_name", "_bucket").orderBy("v").rowsBetween(Window.unboundedPreceding, 0)
    ranked = hist.select(
        "company_name", "_bucket", "v", (F.sum("_c").over(inside) - F.col("_c")).alias("_lo"), F.sum("_c").over(inside).alias("_hi")
    )
    hits = targets.join(ranked, ["company_name", "_bucket"]).filter(
        (F.col("r") - F.col("_before") > F.col("_lo")) & (F.col("r") - F.col("_before") <= F.col("_hi"))
    )
    return hits.select("company_name", "r", "v")


def _distribution(selection: DataFrame, position: Callable[[Column, Column], Column]) -> DataFrame:
    """The box-plot figures with each quartile at ``position(share, n)`` among the ordered values."""
    values = _values(selection, stable=True)
    sizes = values.groupBy("company_name").agg(F.count(F.lit(1)).alias("n"))
    names = ["q1", "median", "q3"]
    positions = sizes.select(
        "company_name",
        "n",
        *[
            position(F.lit(p), F.col("n")).alias(f"_h_{nm}")
            for p, nm in zip(QUARTILES, names)
        ],
    )
    wanted = None
    for nm in names:
        lo = F.floor(F.col(f"_h_{nm}")).cast("long")
        for r in (lo, F.least(lo + 1, F.col("n"))):
            part = positions.select("company_name", r.alias("r"))
            wanted = part if wanted is None else wanted.unionByName(part)
    wanted = wanted.distinct()
    at = order_statistics(values, wanted)
    picks = []
    for nm in names:
        lo = F.floor(F.col(f"_h_{nm}")).cast("long")
        picks += [
            F.max(F.when(F.col("r") == lo, F.col("v"))).alias(f"_v_lo_{nm}"),
            F.max(F.when(F.col("r") == F.least(lo + 1, F.col("n")), F.col("v"))).alias(f"_v_hi_{nm}"),
        ]
    h_cols = [f"_h_{nm}" for nm in names]
    q = positions.join(at, "company_name").groupBy("company_name", "n", *h_cols).agg(*picks)
    quartiles = q.select(
        "company_name",
        F.col("n").cast("bigint").alias("n"),
        *[
            (
                F.col(f"_v_lo_{nm}")
                + (F.col(f"_h_{nm}") - F.floor(F.col(f"_h_{nm}"))) * (F.col(f"_v_hi_{nm}") - F.col(f"_v_lo_{nm}"))
            ).alias(nm)
            for nm in names
        ],
    )
    return _whiskers(values, quartiles)


def approx_return_quartiles(selection: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate per-company quartiles (Greenwald-Khanna sketch), for very large selections.

    Each quartile is a value present in the data whose rank is within
    ``n / accuracy`` of the exact one; ``n`` is exact.
    """
    values = _values(selection)
    q = values.groupBy("company_name").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("v", list(QUARTILES), accuracy).alias("_q"),
    )
    return q.select("company_name", "n", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"), F.col("_q")[2].alias("q3"))
