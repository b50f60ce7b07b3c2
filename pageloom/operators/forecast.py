"""Predict a report's record count from its request, so that long page chains can be scheduled first.

The model is additive in ln(1 + records): a linear term in ln(days), plus a filter effect and an account
effect. Each effect is the mean residual of the preceding terms, shrunk towards zero. Because there is one
weight per account, the model is stored as a table: (term, level, weight).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    datediff,
    expm1,
    expr,
    greatest,
    least,
    lit,
    log,
    log1p,
    when,
    zeroifnull,
)

from pageloom.functions.dates import parse_strict_date
from pageloom.operators.skew import skew_join
from pageloom.storage import materialize, create_local_df

_SHRINKAGE = 0.5
_DEFAULT_DAYS = 7
_MAX_LOG_SIZE = 40
# Round weights to a fixed scale so that floating-point summation order can't change a prediction.
_WEIGHT_EXPR = "CAST({} AS DECIMAL(18, 6)) AS weight"


def train(history: DataFrame) -> DataFrame:
    """Fit the model on past requests and their `actual_records`. With no history, the model predicts zero."""
    training_df = _with_features(history).withColumn("size", log1p("actual_records"))
    # Clamp the slope to [0, 1]: record counts never decrease with range length and grow at most linearly.
    fit_stats = training_df.selectExpr(
        "least(greatest(regr_slope(size, log_days), 0D), 1D)",
        "avg(size)",
        "avg(log_days)",
    )
    slope, mean_log_size, mean_log_days = (value or 0.0 for value in fit_stats.first())
    intercept = mean_log_size - slope * mean_log_days

    residual_sum = F.sum(col("size") - intercept - slope * col("log_days"))
    residuals = training_df.groupBy("account", "filters").agg(
        count("*").alias("requests"), residual_sum.alias("left_over")
    )
    residuals = materialize(residuals, "forecast-cells")
    effect = expr(
        _WEIGHT_EXPR.format(f"sum(left_over) / (sum(requests) + {_SHRINKAGE})")
    )
    filter_effects = residuals.groupBy("filters").agg(effect)
    account_effects = (
        skew_join(residuals, filter_effects, ["filters"])
        .withColumn("left_over", expr("left_over - requests * weight"))
        .groupBy("account")
        .agg(effect)
    )
    coefficients = create_local_df(
        history.sparkSession,
        [("intercept", intercept), ("slope", slope)],
        "level STRING, value DOUBLE",
    )
    return (
        coefficients.selectExpr("'line' AS term", "level", _WEIGHT_EXPR.format("value"))
        .union(filter_effects.selectExpr("'filters'", "*"))
        .union(account_effects.selectExpr("'account'", "*"))
    )


def predict(requests: DataFrame, model: DataFrame) -> DataFrame:
    """Add `predicted_records`, which is always finite and non-negative."""
    coefficients = dict(model.filter("term = 'line'").select("level", "weight").take(2))
    scored = _with_features(requests)
    for term in ("filters", "account"):
        weights = model.filter(col("term") == term).selectExpr(
            f"level AS {term}", f"weight AS {term}_effect"
        )
        scored = skew_join(scored, weights, [term], "left")
    effects = zeroifnull("filters_effect") + zeroifnull("account_effect")
    log_size = (
        col("log_days") * float(coefficients["slope"])
        + float(coefficients["intercept"])
        + effects
    )
    prediction = expm1(least(greatest(log_size, lit(0.0)), lit(_MAX_LOG_SIZE)))
    return scored.select(*requests.columns, prediction.alias("predicted_records"))


def _with_features(requests: DataFrame) -> DataFrame:
    days = (
        datediff(
            parse_strict_date(col("end_date")), parse_strict_date(col("start_date"))
        )
        + 1
    )
    return requests.withColumns(
        {
            "log_days": log(when(days > 0, days).otherwise(_DEFAULT_DAYS)),
            "filters": expr(
                "concat(if(lower(active_records_only) = 'true', 'active:', 'any:'), lob)"
            ),
            "account": expr("string(account_id)"),
        }
    )
