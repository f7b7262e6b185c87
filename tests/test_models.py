"""Tests that evaluate the models on holdout periods or against reference implementations."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.comparing import assert_same_rows, run_sql, values
from tests.landing import (
    CARD_NUMBER,
    customer,
    make_parent_rows,
    sale,
    shop,
    make_supplier,
    parse_utc,
)
from tierflow.definitions import get_definition
from tierflow.may_2024 import MONTH_START
from tierflow.models.demand import product_demand_forecast, product_demand_outlook
from tierflow.models.price_limits import learned_price_limits
from tierflow.models.propensity import (
    customer_return_outlook,
    customer_return_propensity,
)
from tierflow.models.recommendations import (
    product_recommendations,
    build_purchase_vectors,
)
from tierflow.models.rule_suggestions import suggest_quality_rules
from tierflow.models.shop_effects import franchise_revenue_drivers
from tierflow.sources.landing import read_source
from tierflow.sources.tables import Table


@pytest.fixture(scope="module")
def clean_sales(sample) -> pd.DataFrame:
    sales = run_sql(get_definition("clean_transactions"), sample).to_pandas(
        date_as_object=False
    )
    return sales.assign(age=(sales.txn_date.max() - sales.txn_date).dt.days)


def read_stored_table(spark, target, table_name):
    return Table(spark, f"{target}/{table_name}").read()


def reference_roc_auc(scores: pd.Series, labels: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def make_repeat_customer_rows():
    """Build rows for six customers who purchase at different intervals throughout April and May."""
    days = enumerate(pd.date_range("2024-04-01", "2024-05-30"))
    return [
        *make_parent_rows(),
        *[customer(key) for key in range(2, 7)],
        *[
            sale(
                10 * day_index + key,
                customerid=key,
                datetime=str(day),
                product=f"Bun {key + day_index % 3}",
            )
            for day_index, day in days
            for key in range(1, 7)
            if day_index % key**2 == 0
        ],
    ]


def test_demand_forecast_beats_seasonal_naive_baseline(
    spark, sample, target, clean_sales
):
    forecast = product_demand_forecast(spark, sample, target).toPandas()

    model_error = ((forecast.predicted_units - forecast.actual_units) ** 2).sum()
    baseline_error = ((forecast.baseline_units - forecast.actual_units) ** 2).sum()
    assert model_error < baseline_error
    assert forecast.predicted_units.sum() == pytest.approx(
        forecast.actual_units.sum(), rel=0.3
    )
    assert forecast.predicted_units.between(0, np.finfo(float).max).all()
    assert (
        forecast.baseline_units.sum()
        == clean_sales[clean_sales.age.between(7, 13)].quantity.sum()
    )
    assert set(
        forecast.groupby(["product", "region"], dropna=False).sales_date.nunique()
    ) == {7}

    metrics = read_stored_table(spark, target, "demand_quality").first()
    assert metrics.model_squared_error == pytest.approx(model_error)
    assert metrics.baseline_squared_error == baseline_error


def test_return_propensity_ranks_as_well_as_recency_and_is_calibrated(
    spark, sample, target, clean_sales
):
    scored = (
        customer_return_propensity(spark, sample, target)
        .toPandas()
        .set_index("customer_id")
        .sort_index()
    )
    history_by_customer = clean_sales[clean_sales.age >= 14].groupby("customer_id")

    assert scored.prior_transactions.to_dict() == history_by_customer.size().to_dict()
    assert list(scored.returned) == list(
        scored.index.isin(clean_sales[clean_sales.age < 14].customer_id)
    )
    auc = reference_roc_auc(scored.return_probability, scored.returned)
    assert (
        auc >= reference_roc_auc(-history_by_customer.age.min(), scored.returned) - 0.03
    )
    assert scored.return_probability.between(0, 1).all()
    assert scored.return_probability.mean() == pytest.approx(
        scored.returned.mean(), abs=0.1
    )
    assert read_stored_table(
        spark, target, "propensity_quality"
    ).first().model_auc == pytest.approx(auc, abs=1e-4)


def test_recommendations_exclude_purchased_products_and_beat_popularity_baseline(
    spark, sample, target, clean_sales
):
    recs = (
        product_recommendations(spark, sample, target)
        .orderBy("customer_id", "position")
        .toPandas()
    )
    customer_sales = clean_sales.dropna(subset="customer_id")
    train_sales = customer_sales[customer_sales.age >= 7]
    train_products = train_sales.groupby("customer_id")["product"].agg(set).to_dict()
    holdout_products = (
        customer_sales[customer_sales.age < 7]
        .groupby("customer_id")["product"]
        .agg(set)
        .to_dict()
    )
    buyer_counts = train_sales.groupby("product").customer_id.nunique()
    popularity_ranking = sorted(
        buyer_counts.index, key=lambda product: (-buyer_counts[product], product)
    )

    assert set(recs.customer_id) == set(train_products)
    hits = popularity_hits = 0
    for customer_id, customer_recs in recs.groupby("customer_id"):
        candidates = [
            product
            for product in popularity_ranking
            if product not in train_products[customer_id]
        ]
        assert list(customer_recs.position) == list(
            range(1, min(5, len(candidates)) + 1)
        )
        assert customer_recs["product"].is_unique and set(
            customer_recs["product"]
        ) <= set(candidates)
        assert customer_recs.score.is_monotonic_decreasing
        hits += len(
            holdout_products.get(customer_id, set()) & set(customer_recs["product"])
        )
        popularity_hits += len(
            holdout_products.get(customer_id, set()) & set(candidates[:5])
        )
    assert hits >= 1.2 * popularity_hits
    assert values(read_stored_table(spark, target, "recommendation_quality")) == [
        (hits, popularity_hits)
    ]


def test_recommendations_are_limited_to_products_in_training_data(spark, landing):
    source = landing.deliver(
        *make_parent_rows(),
        customer(2),
        sale(1, product="Bun"),
        sale(2, product="bun"),
        sale(3, customerid=2, product="Bun"),
        sale(4, customerid=None, product="Sold to guests only"),
        sale(5, datetime="2024-05-01", product="Sold in the last week only"),
    )
    assert values(
        product_recommendations(spark, source), "customer_id", "position", "product"
    ) == [(2, 1, "bun")]


def test_recommends_remaining_products_when_customer_bought_most_of_catalog(
    spark, landing
):
    customer_sales = [sale(key, product=f"Bun {key}") for key in range(300)]
    other_sales = [sale(key, customerid=2, product=f"Tart {key}") for key in (301, 302)]
    source = landing.deliver(
        *make_parent_rows(),
        customer(2),
        *customer_sales,
        *other_sales,
        sale(400, datetime="2024-05-01"),
    )
    recs_df = product_recommendations(spark, source).where("customer_id = 1")
    assert values(recs_df, "position", "product") == [(1, "Tart 301"), (2, "Tart 302")]


@pytest.mark.parametrize(
    ("model", "outcome"),
    [
        (product_demand_forecast, ["actual_units"]),
        (customer_return_propensity, ["returned"]),
        (product_recommendations, []),
    ],
)
def test_holdout_sales_do_not_leak_into_predictions(spark, landing, model, outcome):
    expected = (
        model(spark, landing.deliver(*make_repeat_customer_rows()))
        .drop(*outcome)
        .toArrow()
    )
    holdout_sales = [
        sale(
            -key, customerid=key, datetime="2024-05-29", quantity="90", totalprice="225"
        )
        for key in range(1, 7)
    ]
    assert expected.num_rows
    assert_same_rows(
        model(spark, landing.deliver(*holdout_sales)).drop(*outcome), expected
    )


@pytest.mark.parametrize(
    ("outlook", "back_test", "end_of_horizon"),
    [
        (product_demand_outlook, product_demand_forecast, "2024-06-06"),
        (customer_return_outlook, customer_return_propensity, "2024-06-13"),
    ],
)
def test_outlook_matches_later_backtest_predictions(
    spark, landing, outlook, back_test, end_of_horizon
):
    predictions = (
        outlook(spark, landing.deliver(*make_repeat_customer_rows()))
        .drop("recency_days")
        .toArrow()
    )
    updated_source = landing.deliver(sale(-1, end_of_horizon, datetime=end_of_horizon))
    assert predictions.num_rows
    assert_same_rows(
        back_test(spark, updated_source).select(*predictions.column_names), predictions
    )


@pytest.mark.parametrize("chain", ["sample", "awkward"])
def test_shop_effects_match_dense_least_squares_fit(spark, request, chain):
    source = request.getfixturevalue(chain)
    shops = (
        franchise_revenue_drivers(spark, source).toPandas().set_index("franchise_id")
    )
    performance = (
        run_sql(get_definition("franchise_performance"), source)
        .to_pandas()
        .set_index("franchise_id")
    )
    assert shops.avg_daily_revenue.to_dict() == performance.avg_daily_revenue.to_dict()

    design_matrix = pd.get_dummies(
        shops[["size", "region", "supplier_ingredient"]], dummy_na=True
    ).to_numpy(float)
    revenue = shops.avg_daily_revenue.to_numpy(float)
    fitted = np.exp(
        design_matrix @ np.linalg.lstsq(design_matrix, np.log(revenue), rcond=None)[0]
    )
    assert shops.expected_daily_revenue.to_numpy() == pytest.approx(fitted, rel=1e-9)
    assert shops.performance_ratio.to_numpy() == pytest.approx(
        revenue / fitted, rel=1e-9
    )


def test_shop_effects_handle_collinear_categories(spark, landing):
    source = landing.deliver(
        *make_parent_rows(),
        make_supplier(2, ingredient="salt"),
        shop(2),
        shop(3, size="L", country="UK", supplierid=2),
        *[
            sale(key, franchiseid=key, price=price)
            for key, price in ((1, "2"), (2, "8"), (3, "5"))
        ],
    )
    assert values(
        franchise_revenue_drivers(spark, source), "expected_daily_revenue"
    ) == pytest.approx([4, 4, 5])


def test_price_limits_allow_boundary_values_and_are_learned_from_earlier_loads_only(
    spark, landing, target
):
    history = [
        sale(-key, "2024-04-03", price)
        for key, price in enumerate(["1", "2", "3", "4", "5", "6"], start=1)
    ]
    recent_sales = [
        sale(key, price=price)
        for key, price in enumerate(["0.99", "1.00", "9.00", "9.01"], start=1)
    ]
    source = landing.deliver(
        *make_parent_rows(), *history, *recent_sales, sale(5, product="bun")
    )
    actual = values(
        learned_price_limits(spark, source, MONTH_START, target),
        "transaction_id",
        "verdict",
    )
    assert actual == [(1, "low"), (2, "ok"), (3, "ok"), (4, "high"), (5, "unknown")]
    assert values(read_stored_table(spark, target, "usual_prices")) == [("Bun", 3)]


def test_suggested_rules_report_accurate_failure_counts(spark, awkward):
    suggestions = suggest_quality_rules(spark, awkward, MONTH_START).toPandas()
    assert set(suggestions.rule_kind) == {
        "not_null",
        "range",
        "allowed_values",
        "pattern",
    }
    assert not suggestions.condition.str.contains(CARD_NUMBER).any()
    conditions = (
        suggestions[suggestions.source_table == "raw_transactions"]
        .set_index("rule")
        .condition
    )
    assert conditions["paymentmethod_allowed_values"].endswith(
        "IN ('AMEX', 'MASTERCARD', 'VISA')"
    )

    is_history = F.col("_arrived_at") < F.lit(MONTH_START)
    for table, rules in suggestions.groupby("source_table"):
        failure_counts = F.array(
            *[
                F.count_if(~F.expr(condition).eqNullSafe(True))
                for condition in rules.condition
            ]
        )
        actual = dict(
            read_source(spark, awkward, table)
            .groupBy(is_history)
            .agg(failure_counts)
            .collect()
        )
        assert actual == {
            True: list(rules.history_failures),
            False: list(rules.recent_failures),
        }


def test_suggests_allowed_values_rule_for_long_value_lists(spark, sample):
    country_rules_df = suggest_quality_rules(spark, sample, MONTH_START).where(
        "rule = 'country_allowed_values'"
    )
    assert values(country_rules_df, "source_table") == [
        "raw_customers",
        "raw_franchises",
    ]


def test_suggests_range_rule_with_support_for_few_large_values_regardless_of_column_name(
    spark, landing
):
    raw_data = {
        "supplierid": [1, 2],
        "paid": ["2.5e20", "3.5e20"],
        "_arrived_at": [parse_utc("2024-04-01")] * 2,
    }
    landing.add("raw_suppliers", pa.table(raw_data))
    range_rules_df = suggest_quality_rules(spark, landing.path, MONTH_START).where(
        "rule_kind = 'range'"
    )
    ((rule, support, condition),) = values(
        range_rules_df, "rule", "supporting_rows", "condition"
    )
    assert (rule, support) == ("paid_range", 2)
    assert values(
        spark.sql("SELECT explode(array('1e20', '3e20', '5e20')) AS paid").where(
            condition
        )
    ) == ["3e20"]


def test_lapsed_customer_scores_vary_with_purchase_history(spark, sample):
    predictions = customer_return_outlook(spark, sample).toPandas()
    lapsed = predictions[predictions.recency_days >= 28]
    distinct_histories = lapsed.drop_duplicates(["recency_days", "prior_transactions"])
    assert (
        distinct_histories.return_probability.nunique() == len(distinct_histories) > 100
    )
    assert lapsed.return_probability.corr(lapsed.prior_transactions) > 0


def test_purchase_vectors_have_no_index_collisions_for_5000_products(spark):
    purchases_df = spark.range(5000).selectExpr(
        "id AS customer_id", "concat('Bun ', id) AS product"
    )
    features = [
        row.features
        for row in build_purchase_vectors(purchases_df).select("features").collect()
    ]
    assert sorted(index for vector in features for index in vector.indices) == list(
        range(5000)
    )


def test_partial_last_day_does_not_lower_demand_outlook(spark, landing):
    complete_days = [
        str(day) for day in pd.date_range("2024-04-01", "2024-04-18") for _ in range(10)
    ]
    sales = [
        sale(key, datetime=day)
        for key, day in enumerate([*complete_days, "2024-04-19 08:00"])
    ]
    forecast_df = product_demand_outlook(
        spark, landing.deliver(*make_parent_rows(), *sales)
    )
    assert values(forecast_df, "predicted_units") == pytest.approx([10] * 7)
