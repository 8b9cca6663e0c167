"""A live price feed as a Spark data source: ``spark.read.format("price_feed")``.

The feed is asked only for the symbols and dates that the query's filters name, and
tasks share the symbols::

    price_feed.register(spark)
    replies = spark.read.format("price_feed").option("fetch", "vendor_client:history").load()
    bars = normalize.vendor_batch(replies.filter("symbol in ('ABCD', 'KLMN') and trade_date >= date'2026-11-01'"))

``fetch`` names a function that executors can import, as described at
:data:`barforge.operators.feed.Fetch`.  Rows are shaped like the vendor log, with the trading
date added.  For a plan with a window for each of very many symbols, use
``barforge.plans.pipeline.feed_source``.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from datetime import date, timedelta
from hashlib import blake2b
from importlib import import_module

import pandas as pd
from pyspark.sql import SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, EqualTo, Filter, GreaterThan, GreaterThanOrEqual, In, InputPartition, LessThan, LessThanOrEqual
from pyspark.sql.types import DateType, StructField, StructType

from barforge.operators.feed import ask
from barforge.schemas import VENDOR_BARS

DAY = timedelta(days=1)


def register(spark: SparkSession) -> None:
    """Make the format known to ``spark`` and let filters reach it."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(PriceFeed)


class PriceFeed(DataSource):
    """Options: ``fetch`` (``module:function``); ``symbols_per_task`` (100); ``backfill_days`` (365), the window's length
    where no filter gives its start; ``skip_failed`` (false), to leave out symbols whose calls fail instead of failing the query."""

    @classmethod
    def name(cls) -> str:
        return "price_feed"

    def schema(self) -> StructType:
        return StructType([*VENDOR_BARS.fields, StructField("trade_date", DateType(), True)])

    def reader(self, schema: StructType) -> DataSourceReader:
        return FeedReader(self.options)


@dataclass
class SymbolRange(InputPartition):
    """The symbols of one task and the dates to ask for, both ends included."""

    symbols: list[str]
    start: date
    end: date


class FeedReader(DataSourceReader):
    def __init__(self, options: dict[str, str]):
        self.fetch = options["fetch"]
        self.per_task = int(options.get("symbols_per_task", 100))
        self.backfill = timedelta(days=int(options.get("backfill_days", 365)))
        self.skip_failed = options.get("skip_failed", "false").lower() == "true"
        self.symbols: set[str] | None = None
        self.start, self.end = date.min, date.max

    def pushFilters(self, filters: list[Filter]) -> Iterator[Filter]:
        """Narrow the request by each filter.  Filters on dates are checked again by Spark, as a feed may send more than was asked for."""
        for item in filters:
            match item:
                case EqualTo(("symbol",), value):
                    self._only({value})
                case In(("symbol",), values):
                    self._only(set(values))
                case _:
                    self._narrow(item)
                    yield item

    def _only(self, symbols: set[str]) -> None:
        self.symbols = symbols if self.symbols is None else self.symbols & symbols

    def _narrow(self, item: Filter) -> None:
        match item:
            case EqualTo(("trade_date",), day):
                self.start, self.end = max(self.start, day), min(self.end, day)
            case GreaterThanOrEqual(("trade_date",), day):
                self.start = max(self.start, day)
            case GreaterThan(("trade_date",), day):
                self.start = max(self.start, day + DAY)
            case LessThanOrEqual(("trade_date",), day):
                self.end = min(self.end, day)
            case LessThan(("trade_date",), day):
                self.end = min(self.end, day - DAY)

    def partitions(self) -> list[SymbolRange]:
        if self.symbols is None:
            raise ValueError("a feed can't list its symbols: filter on symbol with = or IN")
        end = date.today() if self.end == date.max else self.end
        start = end - self.backfill if self.start == date.min else self.start
        names = sorted(s for s in self.symbols if s is not None) if start <= end else []
        return [SymbolRange(names[i : i + self.per_task], start, end) for i in range(0, len(names), self.per_task)]

    def read(self, partition: SymbolRange) -> Iterator[tuple]:
        if partition is None:  # Spark asks for one empty task where there is nothing to read
            return
        module, function = self.fetch.split(":")
        fetch = getattr(import_module(module), function)
        for symbol in partition.symbols:
            frame, _, outcome, error = ask(fetch, symbol, partition.start, partition.end)
            if outcome == "error" and not self.skip_failed:
                raise RuntimeError(f"{symbol}: {error}")
            if frame is None:
                continue
            request = f"{symbol}|{partition.start}|{partition.end}".encode()
            reply_id = int.from_bytes(blake2b(request, digest_size=8).digest(), "big", signed=True)
            received = pd.Timestamp.now(tz="UTC").to_pydatetime()
            for row_no, row in enumerate(frame.itertuples(index=False)):
                prices = (float(x) for x in (row.vendor_open, row.vendor_high, row.vendor_low, row.vendor_close, row.vendor_volume))
                yield (reply_id, row_no, symbol, received, row.vendor_date, *prices, None, _leading_date(row.vendor_date))


def _leading_date(text: str) -> date | None:
    try:
        return date.fromisoformat(text[:10])
    except ValueError:
        return None
