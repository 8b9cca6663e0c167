"""Dimension upsert and its previews."""

from datetime import datetime, timezone

import pytest

from barforge.operators import dimension
from barforge.schemas import BASKET
from helpers import dim_frame, raw_frame

RUN = datetime(2027, 1, 1, tzinfo=timezone.utc)


def test_last_entry_wins_and_unlisted_symbols_stay(spark):
    dim = dim_frame(spark, {"A": ("Alpha", "IT", "NSE"), "B": ("Beta", "IT", "NSE")})
    basket = spark.createDataFrame(
        [(1, "A", "Alpha", "IT", "NSE"), (5, "A", "Alpha", "IT ", "NSE"), (2, "C", "Gamma", "Energy", "BSE")], BASKET
    )
    out = {r.symbol: r for r in dimension.upsert_dimension(dim, basket, RUN).collect()}
    assert set(out) == {"A", "B", "C"}
    assert out["A"].sector == "IT "  # text kept exactly as written
    assert out["B"].updated_at != out["A"].updated_at
    assert out["C"].updated_at == RUN.replace(tzinfo=None)
    diff = {r.symbol: (r.change, r.entries) for r in dimension.dimension_diff(dim, basket).collect()}
    assert diff == {"A": ("changed", 2), "C": ("new", 1)}


def test_missing_attribute_fails(spark):
    dim = dim_frame(spark, {"A": ("Alpha", "IT", "NSE")})
    basket = spark.createDataFrame([(1, "A", "Alpha", None, "NSE")], BASKET)
    with pytest.raises(Exception, match="basket entry"):
        dimension.upsert_dimension(dim, basket, RUN).collect()


def test_dropped_symbols_keep_their_history(spark):
    dim = dim_frame(spark, {"A": ("Alpha", "IT", "NSE"), "B": ("Beta", "IT", "NSE"), "Z": ("Zed", "IT", "NSE")})
    basket = spark.createDataFrame([(1, "A", "Alpha", "IT", "NSE")], BASKET)
    raw = raw_frame(spark, {"A": [1], "B": [1, 2]})
    got = {r.symbol: (r.rows, r.latest is None) for r in dimension.dropped_symbols(dim, basket, raw).collect()}
    assert got == {"B": (2, False), "Z": (0, True)}


def test_dual_listings(spark):
    dim = dim_frame(spark, {"X.NS": ("Xeno", "IT", "NSE"), "X.BO": ("Xeno", "IT", "BSE"), "Y": ("Yak", "IT", "NSE")})
    (r,) = dimension.dual_listings(dim).collect()
    assert (r.company_name, r.symbols, r.n) == ("Xeno", ["X.BO", "X.NS"], 2)
