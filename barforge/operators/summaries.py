"""Small summaries of daily returns that can be merged over any range of months.

One row per company and month holds the number and sum of the returns, a KLL
sketch of their distribution and a HyperLogLog sketch of the symbols.  Merged
sketches are as accurate as ones built at once, so a report over years reads only these rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barforge.operators.refresh import month_of

SUMMARY = "company_name string, n long, total decimal(38,4), returns binary, symbols binary, month int"
# Ranks are within 0.7% at this size; up to as many returns are kept as they are.
SKETCH_SIZE = 512


def summarise_returns(fact: DataFrame, dim: DataFrame) -> DataFrame:
    """One summary per company name and month of the fact's non-NULL returns."""
    from barforge.operators.joins import broadcast_if_small

    names = broadcast_if_small(dim.select("symbol", "company_name"))
    rows = fact.filter("daily_return_pct is not null").join(names, "symbol")
    return rows.groupBy("company_name", month_of().alias("month")).agg(
        F.count("*").alias("n"),
        F.sum("daily_return_pct").cast("decimal(38,4)").alias("total"),
        F.kll_sketch_agg_double(F.col("daily_return_pct").cast("double"), SKETCH_SIZE).alias("returns"),
        F.hll_sketch_agg("symbol").alias("symbols"),
    ).select("company_name", "n", "total", "returns", "symbols", "month")


def return_report(summaries: DataFrame) -> DataFrame:
    """Per company name: n, tickers, mean and quartiles of the returns that the summaries stand for."""
    merged = summaries.groupBy("company_name").agg(
        F.sum("n").alias("n"),
        F.sum("total").alias("total"),
        F.kll_merge_agg_double("returns", SKETCH_SIZE).alias("returns"),
        F.hll_sketch_estimate(F.hll_union_agg("symbols")).alias("tickers"),
    )
    quartile = lambda share: F.kll_sketch_get_quantile_double("returns", F.lit(share))
    return merged.select(
        "company_name",
        "n",
        "tickers",
        (F.col("total").cast("double") / F.col("n")).alias("avg_return"),
        quartile(0.25).alias("q1"),
        quartile(0.5).alias("median"),
        quartile(0.75).alias("q3"),
    )
