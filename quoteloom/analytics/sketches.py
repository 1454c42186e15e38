"""Approximate price quantiles and distinct counts using bounded-size sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quoteloom.assets import STOCKS
from quoteloom.functions.utc import utc_date
from quoteloom.plans.lakehouse import month_of
from quoteloom.plans.unified import ASSET
from quoteloom.sources.table import Table

# 2**14 registers: at most 16 KB per sketch, with a standard error of 0.8%.
_REGISTER_BITS = 14


def price_quantiles(quotes: DataFrame, accuracy: int = 2_000) -> DataFrame:
    """Estimate p05, p50 and p95 prices per asset, with rank error at most 1/``accuracy``."""
    levels = {"p05": 0.05, "p50": 0.5, "p95": 0.95}
    asset_stats = quotes.groupBy(*ASSET).agg(
        F.count("*").alias("quote_count"),
        F.percentile_approx("price", list(levels.values()), accuracy).alias(
            "quantiles"
        ),
    )
    quantiles = {name: F.col("quantiles")[index] for index, name in enumerate(levels)}
    return asset_stats.withColumns(quantiles).drop("quantiles")


def daily_sketches(spark: SparkSession, path: str) -> Table:
    """Return the table of raw stock row counts and quote and symbol HyperLogLogs per load day."""
    schema = "load_day date, row_count bigint, quotes binary, symbols binary"
    return Table(spark, path, schema, ["load_day"], month_of("load_day"))


def store_sketches(raw: DataFrame, sketch_table: Table) -> None:
    """Upsert sketches for each load day in ``raw``, which must contain all rows for those days."""
    valid_rows = raw.filter(F.col("symbol").isNotNull())
    sketches = valid_rows.groupBy(utc_date("loaded_at").alias("load_day")).agg(
        F.count("*").alias("row_count"),
        F.hll_sketch_agg(F.xxhash64(*STOCKS.key), _REGISTER_BITS).alias("quotes"),
        F.hll_sketch_agg(F.xxhash64("symbol"), _REGISTER_BITS).alias("symbols"),
    )
    sketch_table.upsert(sketches)


def distinct_counts(sketches: DataFrame) -> DataFrame:
    """Estimate distinct quotes and symbols per day, week and overall by merging daily sketches."""
    day = F.col("load_day")
    periods = {
        "day": day,
        "week": F.trunc(day, "week"),
        "all": F.lit(None).cast("date"),
    }
    grains = [
        F.struct(F.lit(g).alias("grain"), p.alias("period")) for g, p in periods.items()
    ]
    return (
        sketches.select("*", F.inline(F.array(*grains)))
        .groupBy("grain", "period")
        .agg(
            F.coalesce("period", F.min(day)).alias("period_start"),
            F.sum("row_count").alias("row_count"),
            F.hll_sketch_estimate(F.hll_union_agg("quotes")).alias("distinct_quotes"),
            F.hll_sketch_estimate(F.hll_union_agg("symbols")).alias("distinct_symbols"),
        )
        .drop("period")
    )
