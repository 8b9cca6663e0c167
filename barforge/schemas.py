"""Stored table and result schemas."""

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

PRICE = DecimalType(14, 4)
RETURN_PCT = DecimalType(10, 4)
PRICE_COLUMNS = ["open", "high", "low", "close"]
KEY = ["symbol", "trade_date"]

BASKET = StructType(
    [
        StructField("position", LongType(), False),
        StructField("symbol", StringType(), False),
        StructField("company_name", StringType(), True),
        StructField("sector", StringType(), True),
        StructField("exchange", StringType(), True),
    ]
)

DIM_STOCK = StructType(
    [
        StructField("symbol", StringType(), False),
        StructField("company_name", StringType(), False),
        StructField("sector", StringType(), False),
        StructField("exchange", StringType(), False),
        StructField("updated_at", TimestampType(), False),
    ]
)

BAR = StructType(
    [
        StructField("symbol", StringType(), False),
        StructField("trade_date", DateType(), False),
        StructField("open", PRICE, True),
        StructField("high", PRICE, True),
        StructField("low", PRICE, True),
        StructField("close", PRICE, True),
        StructField("volume", LongType(), True),
    ]
)

RAW_PRICES = StructType(
    [StructField("id", LongType(), False)]
    + list(BAR.fields)
    + [StructField("ingested_at", TimestampType(), False)]
)

FACT_DAILY_PRICES = StructType(
    list(BAR.fields)
    + [
        StructField("daily_return_pct", RETURN_PCT, True),
        StructField("ma_7", PRICE, True),
    ]
)

VENDOR_BARS = StructType(
    [
        StructField("reply_id", LongType(), False),
        StructField("row_no", IntegerType(), False),
        StructField("symbol", StringType(), False),
        StructField("received_at", TimestampType(), False),
        StructField("vendor_date", StringType(), False),
        StructField("vendor_open", DoubleType(), True),
        StructField("vendor_high", DoubleType(), True),
        StructField("vendor_low", DoubleType(), True),
        StructField("vendor_close", DoubleType(), True),
        StructField("vendor_volume", DoubleType(), True),
        StructField("vendor_adj_close", DoubleType(), True),
    ]
)

FEED_ATTEMPTS = StructType(
    [
        StructField("attempt_id", LongType(), False),
        StructField("request_id", LongType(), False),
        StructField("run_date", DateType(), False),
        StructField("symbol", StringType(), False),
        StructField("attempt", IntegerType(), False),
        StructField("outcome", StringType(), False),
        StructField("message", StringType(), True),
        StructField("reply_id", LongType(), True),
        StructField("started_at", TimestampType(), False),
    ]
)

QUALITY_REPORT = StructType(
    [
        StructField("position", IntegerType(), False),
        StructField("check_name", StringType(), False),
        StructField("status", StringType(), False),
        StructField("observed", LongType(), True),
        StructField("message", StringType(), True),
    ]
)

RUN_OUTCOME = StructType(
    [
        StructField("new_rows", LongType(), False),
        StructField("planned", LongType(), False),
        StructField("up_to_date", LongType(), False),
        StructField("loaded", LongType(), False),
        StructField("empty", LongType(), False),
        StructField("failed", LongType(), False),
        StructField("quality_ok", BooleanType(), False),
        StructField("exit_code", IntegerType(), False),
    ]
)

STORED_TABLES = {
    "raw_prices": RAW_PRICES,
    "dim_stock": DIM_STOCK,
    "fact_daily_prices": FACT_DAILY_PRICES,
}
