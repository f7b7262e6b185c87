"""Propensity model for near-term repeat purchases."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tierflow.functions.amounts import fraction
from tierflow.jobs import job
from tierflow.models.artifacts import report_quality
from tierflow.operators.periods import with_age_days
from tierflow.operators.ranking import with_rank_stats
from tierflow.plans.warehouse import open_layers
from tierflow.session import run_concurrently, materialize, new_checkpoint_dir


def build_customer_features(
    daily_sales: DataFrame, cutoff_days_ago: int, horizon_days: int
) -> DataFrame:
    """Build customer features as of the cutoff, with a ``returned`` label for the following ``horizon_days``.

    ``daily_sales`` holds each customer's ``sales`` per ``age_days``. The features are recency, visit counts over the
    last one and two horizons, and total visits and sales normalized by the length of the observed history. Using rates
    keeps them comparable between the training cutoff and the scoring cutoff, which has a longer history.
    """
    days_before = F.col("age_days") - cutoff_days_ago
    recency = F.min(F.when(days_before >= 0, days_before))
    visits = [
        F.log1p(F.count_if(days_before.between(0, periods * horizon_days - 1)))
        for periods in (1, 2)
    ]
    prior_sales = F.sum(F.when(days_before >= 0, F.col("sales")))
    horizons_observed = (F.max("oldest_age") - cutoff_days_ago + 1) / horizon_days
    rates = [
        F.log1p(F.try_divide(count, horizons_observed))
        for count in (F.count_if(days_before >= 0), prior_sales)
    ]
    with_oldest_age = daily_sales.withColumn(
        "oldest_age", daily_sales.select(F.max("age_days")).scalar()
    )
    customers = with_oldest_age.groupBy("customer_id").agg(
        prior_sales.alias("prior_transactions"),
        F.bool_or(days_before.between(-horizon_days, -1)).alias("returned"),
        recency.alias("recency_days"),
        F.array(F.log1p(recency / horizon_days), *visits, *rates).alias("features"),
    )
    return customers.dropna(subset="prior_transactions")


def fit_propensity_model(training_df: DataFrame) -> Column:
    """Fit a logistic regression and return the probability of ``returned`` as an expression over ``features``."""
    num_customers, num_returned = training_df.select(
        F.count("*"), F.count_if("returned")
    ).first()
    if num_returned in (0, num_customers):
        # Fitting needs both classes, so fall back to the Laplace-smoothed base rate.
        return F.lit((num_returned + 1) / (num_customers + 2))
    examples = training_df.select(
        array_to_vector("features"), F.col("returned").cast("double")
    ).toDF("features", "label")
    model = LogisticRegression(regParam=1 / num_customers, tol=1e-4).fit(examples)
    weights = enumerate(model.coefficients.toArray().tolist())
    log_odds = (
        sum(F.col("features")[index] * weight for index, weight in weights)
        + model.intercept
    )
    return 1 / (1 + F.exp(-log_odds))


def area_under_roc(df: DataFrame, scores: dict[str, Column], label: str) -> DataFrame:
    """Return one row with the ROC AUC of each integer-valued score. Tied pairs count as 0.5."""
    scored = df.select(
        label, *[score.cast("bigint").alias(name) for name, score in scores.items()]
    )
    positives = with_rank_stats(
        scored.unpivot(label, list(scores), "scorer", "score"), "score", ["scorer"]
    ).filter(label)
    num_pos = F.count("*").cast("double")
    u_statistic = (
        F.sum(F.col("rows_below") + F.col("rows_equal") / 2) - num_pos * num_pos / 2
    )
    aucs = positives.groupBy("scorer").agg(
        fraction(u_statistic, num_pos * (F.max("rows_total") - num_pos)).alias("area")
    )
    return aucs.agg(
        *[
            F.max(F.when(F.col("scorer") == name, F.col("area"))).alias(name)
            for name in scores
        ]
    )


def _customer_days(spark: SparkSession, source: str) -> DataFrame:
    """Count daily sales per customer, with ``age_days`` relative to the latest sale overall, including guest sales."""
    sales = open_layers(spark, source).sales
    daily_sales = materialize(
        sales.groupBy("customer_id", "txn_date").agg(F.count("*").alias("sales"))
    )
    return with_age_days(daily_sales, "txn_date").dropna(subset="customer_id")


@job
def customer_return_outlook(
    spark: SparkSession, source: str, horizon_days: int = 14
) -> DataFrame:
    """Predict each customer's probability of buying in the next ``horizon_days``, for win-back targeting."""
    daily_sales = _customer_days(spark, source)
    probability = fit_propensity_model(
        materialize(build_customer_features(daily_sales, horizon_days, horizon_days))
    )
    return build_customer_features(daily_sales, 0, horizon_days).select(
        "customer_id",
        "prior_transactions",
        "recency_days",
        probability.alias("return_probability"),
    )


@job
def customer_return_propensity(
    spark: SparkSession, source: str, target: str | None = None, horizon_days: int = 14
) -> DataFrame:
    """Backtest the propensity model on the latest ``horizon_days``, training on the preceding period."""
    daily_sales = _customer_days(spark, source)
    probability, holdout_df = run_concurrently(
        spark,
        [
            lambda: fit_propensity_model(
                materialize(
                    build_customer_features(daily_sales, 2 * horizon_days, horizon_days)
                )
            ),
            lambda: materialize(
                build_customer_features(daily_sales, horizon_days, horizon_days)
            ),
        ],
    )
    scored = holdout_df.withColumn("return_probability", probability)

    scores = {
        "model_auc": F.col("return_probability") * 1e6,
        "recency_auc": -F.col("recency_days"),
    }
    rates = {
        "predicted_rate": F.avg("return_probability"),
        "actual_rate": F.avg(F.col("returned").cast("double")),
    }
    metrics = area_under_roc(scored, scores, "returned").withColumns(
        {name: scored.select(rate).scalar() for name, rate in rates.items()}
    )
    report_quality(
        metrics, target or new_checkpoint_dir(spark, "propensity"), "propensity"
    )
    return scored.select(
        "customer_id", "prior_transactions", "returned", "return_probability"
    )
