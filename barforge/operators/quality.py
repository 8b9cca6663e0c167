"""Data-quality checks on the rebuilt fact, the check suite and the constraint audit.

Checks report, they never block: the fact is published before they run.
Each check is an aggregate over the fact that yields ``observed`` and
``passed``; the suite evaluates the four single-pass checks in one job and
the two grouped ones separately, and only the six result rows reach the
driver.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barforge.schemas import KEY, PRICE_COLUMNS, QUALITY_REPORT

FRESHNESS_DAYS = 7


def _any_null_price() -> F.Column:
    return F.col("open").isNull() | F.col("high").isNull() | F.col("low").isNull() | F.col("close").isNull()


def check_not_empty(fact: DataFrame) -> DataFrame:
    """observed = fact rows; passes when there is at least one."""
    return fact.agg(F.count(F.lit(1)).alias("observed")).select("observed", (F.col("observed") > 0).alias("passed"))


def check_coverage(fact: DataFrame, dim: DataFrame) -> DataFrame:
    """Dimension symbols with no fact row, sorted; passes when there are none."""
    missing = dim.select("symbol").distinct().join(fact.select("symbol").distinct(), "symbol", "left_anti")
    return missing.agg(F.sort_array(F.collect_list("symbol")).alias("missing")).select(
        F.size("missing").cast("bigint").alias("observed"),
        "missing",
        (F.size("missing") == 0).alias("passed"),
    )


def check_freshness(fact: DataFrame, as_of: date, max_age_days: int = FRESHNESS_DAYS) -> DataFrame:
    """Age in days of the fact's latest date; passes up to ``max_age_days`` (future dates pass, empty fails)."""
    latest = fact.agg(F.max("trade_date").alias("latest"))
    observed = F.datediff(F.lit(as_of), F.col("latest")).cast("bigint")
    return latest.select(
        "latest",
        observed.alias("observed"),
        F.coalesce(observed <= max_age_days, F.lit(False)).alias("passed"),
    )


def check_null_ohlc(fact: DataFrame) -> DataFrame:
    """Rows with any NULL among open, high, low, close (volume is not checked)."""
    return fact.agg(F.count_if(_any_null_price()).alias("observed")).select(
        "observed", (F.col("observed") == 0).alias("passed")
    )


def check_high_low(fact: DataFrame) -> DataFrame:
    """Rows whose high is below their low; equal or NULL values pass."""
    return fact.agg(F.count_if(F.col("high") < F.col("low")).alias("observed")).select(
        "observed", (F.col("observed") == 0).alias("passed")
    )


def check_duplicates(fact: DataFrame) -> DataFrame:
    """Keys stored more than once (``observed``) and the surplus rows beyond the first."""
    repeated = fact.groupBy(*KEY).count().filter(F.col("count") > 1)
    return repeated.agg(
        F.count(F.lit(1)).alias("observed"),
        F.coalesce(F.sum(F.col("count") - 1), F.lit(0)).cast("bigint").alias("surplus"),
    ).select("observed", "surplus", (F.col("observed") == 0).alias("passed"))


@dataclass(frozen=True)
class Check:
    """A named check: a function of (fact, dim) giving one row with ``observed`` and ``passed``."""

    name: str
    run: Callable[[DataFrame, DataFrame], DataFrame]
    describe: Callable[[dict], str] = lambda r: f"observed {r['observed']}"


def standard_checks(as_of: date) -> list[Check]:
    """The six checks, in report order."""
    return [
        Check("fact_table_not_empty", lambda f, d: check_not_empty(f), lambda r: f"{r['observed']:,} rows in the fact"),
        Check(
            "every_ticker_has_data",
            check_coverage,
            lambda r: "every symbol has data"
            if r["observed"] == 0
            else f"{r['observed']} symbols without data: " + ", ".join(r["missing"]),
        ),
        Check(
            "freshness",
            lambda f, d: check_freshness(f, as_of),
            lambda r: "no data" if r["latest"] is None else f"latest trade date {r['latest']}, {r['observed']} days old",
        ),
        Check("no_null_ohlc", lambda f, d: check_null_ohlc(f), lambda r: f"{r['observed']} rows with a NULL price"),
        Check("high_low_sanity", lambda f, d: check_high_low(f), lambda r: f"{r['observed']} rows with high < low"),
        Check(
            "no_duplicate_rows",
            lambda f, d: check_duplicates(f),
            lambda r: f"{r['observed']} keys stored more than once",
        ),
    ]


def fact_profile(fact: DataFrame, as_of: date, max_age_days: int = FRESHNESS_DAYS) -> dict[str, dict]:
    """The four single-pass checks from one aggregate over the fact (one scan instead of four)."""
    p = fact.agg(
        F.count(F.lit(1)).alias("rows"),
        F.max("trade_date").alias("latest"),
        F.count_if(_any_null_price()).alias("nulls"),
        F.count_if(F.col("high") < F.col("low")).alias("inverted"),
    ).first()
    age = None if p["latest"] is None else (as_of - p["latest"]).days
    return {
        "fact_table_not_empty": {"observed": p["rows"], "passed": p["rows"] > 0},
        "freshness": {"latest": p["latest"], "observed": age, "passed": age is not None and age <= max_age_days},
        "no_null_ohlc": {"observed": p["nulls"], "passed": p["nulls"] == 0},
        "high_low_sanity": {"observed": p["inverted"], "passed": p["inverted"] == 0},
    }


def run_checks(
    spark: SparkSession,
    fact: DataFrame,
    dim: DataFrame,
    checks: list[Check],
    precomputed: dict[str, dict] | None = None,
) -> tuple[DataFrame, bool]:
    """Run every check in order without stopping early.

    ``precomputed`` holds results already evaluated together (see
    :func:`fact_profile`); the other checks run one by one.  A check that
    raises is reported as 'ERROR' and fails the suite; the others still
    run.  Returns the report (position, check_name, status, observed,
    message) and the overall verdict.
    """
    precomputed = precomputed or {}
    rows = []
    for pos, check in enumerate(checks, start=1):
        try:
            r = precomputed.get(check.name) or check.run(fact, dim).first().asDict()
            status = "PASS" if r["passed"] else "FAIL"
            observed = None if r.get("observed") is None else int(r["observed"])
            message = check.describe(r)
        except Exception as exc:  # a broken check must not stop the suite
            status, observed, message = "ERROR", None, f"{type(exc).__name__}: {exc}"
        rows.append((pos, check.name, status, observed, message))
    ok = all(r[2] == "PASS" for r in rows)
    return spark.createDataFrame(rows, QUALITY_REPORT), ok


def run_standard_checks(
    spark: SparkSession, fact: DataFrame, dim: DataFrame, as_of: date, extra: list[Check] | None = None
) -> tuple[DataFrame, bool]:
    """The six standard checks (plus ``extra`` ones after them) with the single-pass ones fused.

    If the fused aggregate fails, every check runs on its own so the
    failure is pinned to the check that raised.
    """
    try:
        pre = fact_profile(fact, as_of)
    except Exception:  # evaluate one by one to isolate the broken check
        pre = None
    return run_checks(spark, fact, dim, standard_checks(as_of) + list(extra or []), pre)


def violating_rows(fact: DataFrame, own_rules: dict[str, str] | None = None) -> DataFrame:
    """The rows of ``fact`` (with ``id``) that break a rule, each once, with the names of all rules it breaks.

    The rules are those of the row checks, in their order, and then ``own_rules``: names
    with SQL conditions on the fact's columns.  A row breaks one of these where its condition is false, not
    where it is NULL.  Only keys are grouped to find repeated ones; no whole row is shuffled for it.
    """
    from barforge.operators.joins import broadcast_if_small

    repeated = fact.groupBy(*KEY).count().filter("count > 1").select(*KEY, F.lit(True).alias("_repeated"))
    broken = [
        F.when(_any_null_price(), F.lit("no_null_ohlc")),
        F.when(F.col("high") < F.col("low"), F.lit("high_low_sanity")),
        F.when(F.col("_repeated"), F.lit("no_duplicate_rows")),
        *[F.when(~F.expr(condition), F.lit(name)) for name, condition in (own_rules or {}).items()],
    ]
    tagged = fact.join(broadcast_if_small(repeated), KEY, "left").withColumn("rules", F.array_compact(F.array(*broken)))
    return tagged.filter(F.size("rules") > 0).select("id", *KEY, *PRICE_COLUMNS, "rules")


def constraint_audit(raw: DataFrame, dim: DataFrame, fact: DataFrame | None = None) -> DataFrame:
    """Violations of the keys, NOT NULL rules and foreign key the stored tables declare.

    Seven rows, zeros included: raw_prices pk_id, not_null and unique_key;
    dim_stock pk_symbol and not_null; fact_daily_prices pk and fk_symbol.
    Without ``fact``, the fact is the one the stored bars and dimension
    define (the tracked bars), and its key check reuses the stored bars'
    per-key counts, so the bars are grouped by key once for both.
    """
    ids = raw.groupBy("id").count()
    raw_pk = ids.agg(
        F.coalesce(F.sum(F.when(F.col("id").isNull() | (F.col("count") > 1), F.col("count"))), F.lit(0))
    )
    raw_nn = raw.agg(F.count_if(F.col("symbol").isNull() | F.col("trade_date").isNull() | F.col("ingested_at").isNull()))
    keyed = raw.groupBy(*KEY).count()
    raw_uk = keyed.agg(F.count_if(F.col("count") > 1))
    dim_keys = dim.groupBy("symbol").count()
    dim_pk = dim_keys.agg(
        F.coalesce(F.sum(F.when(F.col("symbol").isNull() | (F.col("count") > 1), F.col("count"))), F.lit(0))
    )
    dim_nn = dim.agg(
        F.count_if(
            F.col("company_name").isNull()
            | F.col("sector").isNull()
            | F.col("exchange").isNull()
            | F.col("updated_at").isNull()
        )
    )
    if fact is None:
        from barforge.operators.joins import broadcast_if_small

        known = broadcast_if_small(dim.select("symbol").distinct())
        fact_pk = keyed.join(known, "symbol", "left_semi").agg(F.count_if(F.col("count") > 1))
        fact = raw.join(known, "symbol", "left_semi")
    else:
        fact_pk = fact.groupBy(*KEY).count().agg(F.count_if(F.col("count") > 1))
    fact_fk = fact.join(dim.select("symbol").distinct(), "symbol", "left_anti").agg(F.count(F.lit(1)))
    parts = [
        ("raw_prices", "pk_id", raw_pk),
        ("raw_prices", "not_null", raw_nn),
        ("raw_prices", "unique_key", raw_uk),
        ("dim_stock", "pk_symbol", dim_pk),
        ("dim_stock", "not_null", dim_nn),
        ("fact_daily_prices", "pk", fact_pk),
        ("fact_daily_prices", "fk_symbol", fact_fk),
    ]
    out = None
    for table, name, agg in parts:
        row = agg.toDF("violations").select(
            F.lit(table).alias("table_name"), F.lit(name).alias("constraint_name"), F.col("violations").cast("bigint")
        )
        out = row if out is None else out.unionByName(row)
    return out
