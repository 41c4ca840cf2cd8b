"""Forecasts of pool yields from their own history.

Features are window functions over each pool's rows in time order, so every
prediction uses only that pool's earlier rows. Fitting is distributed: the
window forecaster scores all candidate blends in one aggregation pass and
keeps the best (a handful of numbers reach the driver), and the trend
classifier chooses among Spark ML models on a held-out month.
"""

from __future__ import annotations

import datetime as dt
import itertools

from pyspark.ml import Pipeline
from pyspark.ml.classification import GBTClassifier, LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pocketyield.functions import amounts
from pocketyield.functions.timebuckets import ntz_literal, utc_day

FORECAST_START = dt.date(2024, 6, 1)
TRAILING_ROWS = (8, 48)
MEDIAN_ACCURACY = 1000
BLEND_STEPS = 10


def _log_yield() -> F.Column:
    return F.log1p(F.col("yield_per_dollar"))


def yield_forecast(windows: DataFrame, start: dt.date = FORECAST_START) -> DataFrame:
    """Predicted yield of every finite-yield window from ``start`` on whose pool has an earlier window.

    The forecast in log space is ``w * last + (1 - w) * level`` of
    ``ln(1 + yield)``, where ``level`` is the mean or the median of the
    pool's previous ``k`` windows (the median resists the occasional extreme
    window); the level, ``k`` and ``w`` are chosen by mean absolute error on
    windows before ``start``. ``w = 1`` is the previous-window forecast, so the
    fit never does worse than it in training.
    """
    finite = windows.where(amounts.is_finite(F.col("yield_per_dollar"))).withColumn("_z", _log_yield()).checkpoint()
    ordered = Window.partitionBy("pool").orderBy("evt_block_time")
    feats = {"_last": F.lag("_z").over(ordered)}
    for k in TRAILING_ROWS:
        frame = ordered.rowsBetween(-k, -1)
        feats[f"_mean{k}"] = F.avg("_z").over(frame)
        feats[f"_median{k}"] = F.percentile_approx("_z", 0.5, MEDIAN_ACCURACY).over(frame)
    featured = finite.withColumns(feats).where(F.col("_last").isNotNull())
    cutoff = ntz_literal(start)
    levels = [f"_{kind}{k}" for k in TRAILING_ROWS for kind in ("mean", "median")]
    candidates = list(itertools.product(levels, [i / BLEND_STEPS for i in range(BLEND_STEPS + 1)]))

    def blend(level: str, w: float) -> F.Column:
        return F.lit(w) * F.col("_last") + F.lit(1.0 - w) * F.col(level)

    errors = (
        featured.where(F.col("evt_block_time") < cutoff)
        .agg(*[F.avg(F.abs(F.col("_z") - blend(lv, w))).alias(f"e{i}") for i, (lv, w) in enumerate(candidates)])
        .first()
    )
    scored = [(errors[f"e{i}"], i) for i in range(len(candidates)) if errors and errors[f"e{i}"] is not None]
    best_level, best_w = candidates[min(scored)[1]] if scored else (levels[0], 1.0)
    return featured.where(F.col("evt_block_time") >= cutoff).select(
        "pool", "evt_block_time", F.expm1(blend(best_level, best_w)).alias("predicted_yield")
    )


VALIDATION_DAYS = 31
TREND_FEATURES = ["f_level", "f_vs_week", "f_change", "f_had_yesterday", "f_week_days", "f_active_share"]


def _trend_rows(daily: DataFrame) -> DataFrame:
    """Finite-yield pool-days with their label and features."""
    finite = daily.where(amounts.is_finite(F.col("yield_per_dollar"))).withColumns(
        {"day": utc_day("evt_block_time"), "_z": _log_yield()}
    )
    finite = finite.withColumn("_d", F.datediff("day", F.lit(dt.date(1970, 1, 1))))
    ordered = Window.partitionBy("pool").orderBy("_d")
    last_week = ordered.rangeBetween(-7, -1)
    so_far = ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = finite.withColumns(
        {
            "_next_d": F.lead("_d").over(ordered),
            "_next_z": F.lead("_z").over(ordered),
            "_prev_d": F.lag("_d").over(ordered),
            "_prev_z": F.lag("_z").over(ordered),
            "_week_mean": F.avg("_z").over(last_week),
            "_week_days": F.count(F.lit(1)).over(last_week),
            "_active": F.count(F.lit(1)).over(so_far),
            "_first_d": F.min("_d").over(so_far),
        }
    )
    rows = rows.withColumns(
        {
            "label": ((F.col("_next_d") == F.col("_d") + 1) & (F.col("_next_z") > F.col("_z"))).cast("double"),
            "f_level": F.col("_z"),
            "f_vs_week": F.col("_z") - F.coalesce(F.col("_week_mean"), F.col("_z")),
            "f_change": F.when(F.col("_prev_d") == F.col("_d") - 1, F.col("_z") - F.col("_prev_z")).otherwise(0.0),
            "f_had_yesterday": (F.col("_prev_d") == F.col("_d") - 1).cast("double"),
            "f_week_days": F.col("_week_days").cast("double"),
            "f_active_share": F.col("_active") / (F.col("_d") - F.col("_first_d") + 1),
        }
    ).fillna(0.0, subset=["label", "f_had_yesterday"])
    return rows


def _candidates() -> dict[str, Pipeline]:
    assemble = VectorAssembler(inputCols=TREND_FEATURES, outputCol="_raw")
    scale = StandardScaler(inputCol="_raw", outputCol="features")
    return {
        "logistic": Pipeline(
            stages=[assemble, scale, LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01)]
        ),
        "trees": Pipeline(
            stages=[assemble, GBTClassifier(featuresCol="_raw", labelCol="label", maxIter=30, maxDepth=3, seed=7)]
        ),
    }


def _accuracy(scored: DataFrame) -> float | None:
    hit = ((vector_to_array("probability")[1] >= 0.5) == (F.col("label") == 1.0)).cast("double")
    return scored.agg(F.avg(hit)).first()[0]


def yield_trend_classifier(daily: DataFrame, start: dt.date = FORECAST_START) -> DataFrame:
    """Whether each pool's daily yield rises the next calendar day, for labelled pool-days from ``start`` on.

    A pool-day's label is true when the pool has a finite yield the next day
    and it is higher; the data's last day has no next day, so its label is false. Features are the pool's recent level, change and activity.
    Candidates (a logistic regression, gradient-boosted trees and the
    training set's base rate) are compared on the last month before
    ``start``; the best is refitted on all days before ``start``. The base
    rate is kept unless a model beats it on that month.
    """
    rows = _trend_rows(daily.checkpoint())
    train = rows.where(F.col("day") < F.lit(start)).cache()
    test = rows.where(F.col("day") >= F.lit(start))
    split = start - dt.timedelta(days=VALIDATION_DAYS)
    fit_part = train.where(F.col("day") < F.lit(split))
    valid = train.where(F.col("day") >= F.lit(split))
    base_rate = train.agg(F.avg("label")).first()[0] or 0.0
    valid_rate = valid.agg(F.avg("label")).first()[0]
    classes = fit_part.select("label").distinct().count()
    best_name, best_accuracy = None, None
    if valid_rate is not None:
        best_accuracy = valid_rate if base_rate >= 0.5 else 1.0 - valid_rate
        for name, pipeline in _candidates().items():
            if classes < 2:
                continue  # nothing to tell apart
            accuracy = _accuracy(pipeline.fit(fit_part).transform(valid))
            if accuracy is not None and accuracy > best_accuracy:
                best_name, best_accuracy = name, accuracy
    if best_name is None:
        probability = F.lit(float(base_rate))
        scored = test
    else:
        scored = _candidates()[best_name].fit(train).transform(test)
        probability = vector_to_array("probability")[1]
    result = scored.select("pool", "day", (probability >= 0.5).alias("rises"), probability.alias("probability"))
    train.unpersist()
    return result
