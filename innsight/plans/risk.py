"""Cancellation risk of upcoming bookings, learnt from bookings settled before a cut-off.

The score is a hierarchically smoothed cancellation rate. Training rows are
grouped at increasingly specific levels (deposit type, then lead-time band,
market segment, special requests and prior cancellations); each level's rate
is shrunk toward its parent level's rate with a prior weight, so rare cells
fall back to their parents and unseen cells take the parent's rate. Every
level is one grouped aggregate whose size is bounded by the number of
distinct cells, not by the number of bookings; scoring is a chain of
lookups into those small tables.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from innsight.operators.lookup import sized_broadcast
from innsight.plans.silver import silver_from_tables
from innsight.sources.storage import checkpoint_root

CUTOFF = dt.date(2017, 1, 1)
PRIOR_WEIGHT = 20.0
THRESHOLD = 0.5
# Lead-time bands in days: [0, 7), [7, 30), [30, 60), ... [365, inf).
LEAD_EDGES = [7, 30, 60, 90, 120, 180, 240, 365]


def lead_band(lead_time: Column) -> Column:
    band = F.lit(0)
    for edge in LEAD_EDGES:
        band = band + F.when(lead_time >= edge, 1).otherwise(0)
    return F.when(lead_time.isNull(), F.lit(-1)).otherwise(band)


def features(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            "__lead_band": lead_band(F.col("lead_time")),
            "__requests": F.least(F.coalesce(F.col("total_of_special_requests"), F.lit(0)), F.lit(3)),
            "__prior_cancel": (F.coalesce(F.col("previous_cancellations"), F.lit(0)) > 0).cast("int"),
        }
    )


LEVELS = [
    ["deposit_type"],
    ["deposit_type", "__lead_band"],
    ["deposit_type", "__lead_band", "market_segment"],
    ["deposit_type", "__lead_band", "market_segment", "__requests"],
    ["deposit_type", "__lead_band", "market_segment", "__requests", "__prior_cancel"],
]


def fit(training: DataFrame) -> tuple[float, list[DataFrame]]:
    """Global rate and per-level (keys, cancelled, rows) tables from labelled rows.

    The labelled rows are aggregated once, at the finest level; that small
    table is checkpointed to the shared checkpoint folder, and every coarser
    level and the global rate are aggregated from it, not from the bookings.
    """
    checkpoint_root(training.sparkSession)
    finest = LEVELS[-1]
    cells = (
        features(training)
        .filter(F.col("is_canceled").isNotNull())
        .groupBy(*finest)
        .agg(F.sum("is_canceled").cast("double").alias("__c"), F.count(F.lit(1)).cast("double").alias("__n"))
        .checkpoint(eager=True)
    )
    total = cells.agg(F.sum("__n").alias("n"), F.sum("__c").alias("c")).collect()[0]
    base = float(total["c"] or 0) / float(total["n"]) if total["n"] else 0.0
    tables = [
        cells.groupBy(*keys).agg(F.sum("__c").alias(f"__c{i}"), F.sum("__n").alias(f"__n{i}"))
        for i, keys in enumerate(LEVELS)
    ]
    return base, tables


def score(rows: DataFrame, base: float, tables: list[DataFrame], prior: float = PRIOR_WEIGHT) -> DataFrame:
    """Add risk_score and high_risk to ``rows`` from fitted level tables."""
    scored = features(rows)
    for i, (keys, t) in enumerate(zip(LEVELS, tables)):
        t = sized_broadcast(t.withColumnsRenamed({k: f"__k{i}_{k}" for k in keys}))
        cond = None
        for k in keys:
            c = scored[k].eqNullSafe(t[f"__k{i}_{k}"])
            cond = c if cond is None else cond & c
        scored = scored.join(t, cond, "left").drop(*[f"__k{i}_{k}" for k in keys])
    p = F.lit(base)
    for i in range(len(LEVELS)):
        c = F.coalesce(F.col(f"__c{i}"), F.lit(0.0))
        n = F.coalesce(F.col(f"__n{i}"), F.lit(0.0))
        p = (c + F.lit(prior) * p) / (n + F.lit(prior))
    helper = [f"__c{i}" for i in range(len(LEVELS))] + [f"__n{i}" for i in range(len(LEVELS))]
    out = scored.withColumn("risk_score", p.cast("double")).drop(*helper, "__lead_band", "__requests", "__prior_cancel")
    return out.withColumn("high_risk", F.when(F.col("risk_score") >= THRESHOLD, 1).otherwise(0))


def cancellation_risk(silver: DataFrame, cutoff: dt.date = CUTOFF) -> DataFrame:
    """Score bookings arriving on or after ``cutoff`` from those arriving before it."""
    training = silver.filter(F.col("arrival_date") < F.lit(cutoff))
    upcoming = silver.filter(F.col("arrival_date") >= F.lit(cutoff))
    base, tables = fit(training)
    # Scoring reads only feature columns; the true label is passed through.
    scored = score(upcoming, base, tables)
    return scored.select(
        "hotel", "arrival_date", "market_segment", "deposit_type", "lead_time", "is_canceled", "risk_score", "high_risk"
    )


def cancellation_risk_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return cancellation_risk(silver_from_tables(spark, folder))


CALIBRATION_BANDS = 10


def risk_calibration(scored: DataFrame, bands: int = CALIBRATION_BANDS) -> DataFrame:
    """Scored bookings grouped into equal-width score bands, with the mean
    predicted risk and the observed cancellation rate of each band."""
    band = F.least(F.floor(F.col("risk_score") * bands), F.lit(bands - 1)).cast("int")
    return (
        scored.withColumn("band", band)
        .groupBy("band")
        .agg(
            F.count(F.lit(1)).alias("bookings"),
            F.round(F.avg("risk_score"), 4).alias("mean_risk"),
            F.round(F.avg("is_canceled"), 4).alias("observed_rate"),
        )
        .select(
            "band", (F.col("band") / bands).alias("band_low"), ((F.col("band") + 1) / bands).alias("band_high"),
            "bookings", "mean_risk", "observed_rate",
        )
        .orderBy("band")
    )


def risk_calibration_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return risk_calibration(cancellation_risk(silver_from_tables(spark, folder)))
