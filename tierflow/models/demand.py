"""Daily demand forecasting by product and region."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierflow.functions.amounts import fraction
from tierflow.jobs import job
from tierflow.models.artifacts import report_quality, store_learned
from tierflow.operators.joins import lookup_join
from tierflow.operators.periods import with_age_days
from tierflow.plans.reports import PRODUCT_DAILY
from tierflow.plans.warehouse import open_layers
from tierflow.session import new_checkpoint_dir

WEEK = 7
_SERIES_KEYS = ["product", "region"]
_FALLBACK_WEIGHT = 1e-9


def forecast_week(history_df: DataFrame, weekly_decay: float = 0.75) -> DataFrame:
    """Forecast ``predicted_units`` per series for ``age_days`` 0 to 6, from ``units_sold`` at ``age_days`` >= 7.

    Most series are too sparse to estimate their own weekly seasonality, so the forecast is top-down. Chain-wide units
    are forecast for each weekday from trading days only, then allocated by each series' historical share of sales. In
    both steps, each week has ``weekly_decay`` times the weight of the following week. The latest day may be incomplete,
    so it is used only as a fallback when no other data is available.
    """
    weight = F.pow(F.lit(weekly_decay), F.floor(F.col("age_days") / WEEK))
    weight = F.when(F.col("age_days") == WEEK, _FALLBACK_WEIGHT).otherwise(weight)
    weighted_units = F.sum(F.col("units_sold") * weight)
    daily_totals_df = history_df.groupBy("age_days").agg(
        F.sum("units_sold").alias("units_sold")
    )
    weekday_avg_df = daily_totals_df.groupBy(
        (F.col("age_days") % WEEK).alias("weekday")
    ).agg(fraction(weighted_units, F.sum(weight)).alias("units"))
    total_forecast = weekday_avg_df.select(
        F.map_from_entries(F.collect_list(F.struct("weekday", "units")))
    ).scalar()
    sales_share = fraction("weighted_units", history_df.select(weighted_units).scalar())
    predicted_units = F.zeroifnull(
        sales_share * F.try_element_at(total_forecast, "age_days")
    )
    return (
        history_df.groupBy(*_SERIES_KEYS)
        .agg(weighted_units.alias("weighted_units"))
        .withColumn("age_days", F.explode(F.lit(list(range(WEEK)))))
        .select(*_SERIES_KEYS, "age_days", predicted_units.alias("predicted_units"))
    )


def _daily_units(spark: SparkSession, source: str) -> DataFrame:
    layers = open_layers(spark, source)
    return layers.reusable(
        layers.report(PRODUCT_DAILY).select(*_SERIES_KEYS, "sales_date", "units_sold")
    )


@job
def product_demand_outlook(spark: SparkSession, source: str) -> DataFrame:
    """Forecast the seven days after the latest sale from the full sales history, for bakery production planning."""
    daily_df = _daily_units(spark, source)
    horizon_end_df = daily_df.select(F.date_add(F.max("sales_date"), WEEK))
    sales_date = F.date_sub(horizon_end_df.scalar(), "age_days").alias("sales_date")
    return forecast_week(
        with_age_days(daily_df, "sales_date", as_of=horizon_end_df)
    ).select(*_SERIES_KEYS, sales_date, "predicted_units")


@job
def product_demand_forecast(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Backtest the forecast on the held-out latest week, against actual sales and a previous-week baseline."""
    target = target or new_checkpoint_dir(spark, "demand")
    daily_df = _daily_units(spark, source)
    history_df = with_age_days(daily_df, "sales_date")
    is_held_out = F.col("age_days") < WEEK

    actuals_df = (
        history_df.filter(F.col("age_days") < 2 * WEEK)
        .groupBy(*_SERIES_KEYS, (F.col("age_days") % WEEK).alias("weekday"))
        .agg(
            F.sum(F.when(is_held_out, F.col("units_sold"))).alias("actual_units"),
            F.sum(F.when(~is_held_out, F.col("units_sold"))).alias("baseline_units"),
        )
        .withColumnRenamed("weekday", "age_days")
    )
    predictions_df = forecast_week(history_df.filter(~is_held_out))
    comparison_df = lookup_join(
        predictions_df, actuals_df, [*_SERIES_KEYS, "age_days"], match_nulls=True
    ).select(
        *_SERIES_KEYS,
        F.date_sub(daily_df.select(F.max("sales_date")).scalar(), "age_days").alias(
            "sales_date"
        ),
        F.zeroifnull("actual_units").alias("actual_units"),
        F.zeroifnull("baseline_units").alias("baseline_units"),
        "predicted_units",
    )
    forecast_df = store_learned(
        comparison_df,
        target,
        "demand_forecast",
        "The forecast of the held-out week and its outcome",
    )

    metrics_df = forecast_df.agg(
        F.sum((F.col("predicted_units") - F.col("actual_units")) ** 2).alias(
            "model_squared_error"
        ),
        F.sum((F.col("baseline_units") - F.col("actual_units")) ** 2).alias(
            "baseline_squared_error"
        ),
        F.sum("predicted_units").alias("predicted_total"),
        F.sum("actual_units").alias("actual_total"),
    )
    report_quality(metrics_df, target, "demand")
    return forecast_df
