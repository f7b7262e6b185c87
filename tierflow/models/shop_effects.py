"""Fixed-effects regression of daily shop revenue on size, region and main ingredient."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tierflow.jobs import job
from tierflow.models.artifacts import store_learned
from tierflow.operators.joins import lookup_join
from tierflow.plans import entities
from tierflow.plans.reports import shop_day_totals, shop_totals
from tierflow.plans.warehouse import open_layers
from tierflow.session import create_literal_df, materialize, new_checkpoint_dir

_INGREDIENT = "supplier_ingredient"
# Validation allows only these sizes and regions. Ingredients are free text, so their cardinality is unbounded.
_CATEGORIES = [
    *[("size", size) for size in entities.SHOP_SIZES],
    *[
        ("region", region)
        for region in (*dict.fromkeys(entities.REGIONS.values()), None)
    ],
]


def _indicators() -> list[Column]:
    return [
        F.col(factor).eqNullSafe(category).cast("double")
        for factor, category in _CATEGORIES
    ]


def fit_effects(shops: DataFrame) -> DataFrame:
    """Estimate the ``effect`` of each ``factor`` and ``category`` on ``log_revenue`` by least squares.

    Demeaning the size and region indicators within each ingredient absorbs the ingredient effects (Frisch and Waugh,
    1933), leaving ten normal equations that are aggregated in Spark. Their minimum-norm solution exists even when
    categories are collinear. Each ingredient's effect is then its mean residual, which includes the intercept.
    """
    group_totals = materialize(
        shops.groupBy(_INGREDIENT, "size", "region").agg(
            F.count("*").alias("shops"), F.sum("log_revenue").alias("sum")
        )
    )
    count = F.col("shops")
    window = Window.partitionBy(_INGREDIENT)
    demeaned = F.array(
        *[
            x - F.sum(x * count).over(window) / F.sum(count).over(window)
            for x in _indicators()
        ]
    )
    cross_products = [
        F.sum(count * F.col("x") * F.col("all_x")[index])
        for index in range(len(_CATEGORIES))
    ]
    equations = np.zeros((len(_CATEGORIES), len(_CATEGORIES) + 1))
    for row_index, *sums in (
        group_totals.withColumn("all_x", demeaned)
        .select("*", F.posexplode("all_x").alias("row", "x"))
        .groupBy("row")
        .agg(*cross_products, F.sum(F.col("x") * F.col("sum")))
        .collect()
    ):
        equations[row_index] = sums
    coefficients = np.linalg.lstsq(equations[:, :-1], equations[:, -1], rcond=1e-11)[
        0
    ].tolist()

    fitted = sum(
        x * effect for x, effect in zip(_indicators(), coefficients, strict=True)
    )
    mean_residual = F.sum(F.col("sum") - count * fitted) / F.sum(count)
    ingredient_effects = group_totals.groupBy(F.lit(_INGREDIENT), _INGREDIENT).agg(
        mean_residual
    )
    records = [
        {"factor": factor, "category": category, "effect": effect}
        for (factor, category), effect in zip(_CATEGORIES, coefficients, strict=True)
    ]
    size_region_effects = create_literal_df(
        shops.sparkSession, records, "factor string, category string, effect double"
    )
    return size_region_effects.union(ingredient_effects)


def with_expected_revenue(shops: DataFrame, effects: DataFrame) -> DataFrame:
    """Add ``expected_daily_revenue`` predicted from the stored ``effects``, or null for an unseen ingredient."""
    factors = ["size", "region", _INGREDIENT]
    with_effects = shops
    for factor in factors:
        lookup_df = (
            effects.filter(F.col("factor") == factor)
            .select("category", "effect")
            .toDF(factor, f"{factor}_effect")
        )
        with_effects = lookup_join(with_effects, lookup_df, factor, match_nulls=True)
    expected = F.exp(sum(F.col(f"{factor}_effect") for factor in factors))
    return with_effects.select(*shops.columns, expected.alias("expected_daily_revenue"))


@job
def franchise_revenue_drivers(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Model daily revenue by size, region and ingredient, and compare each shop's actual and expected revenue."""
    layers = open_layers(spark, source)
    totals = shop_totals(layers, shop_day_totals(layers))
    shops = materialize(
        totals.select(
            "franchise_id", "size", "region", _INGREDIENT, "avg_daily_revenue"
        )
    )
    effects = store_learned(
        fit_effects(shops.withColumn("log_revenue", F.log("avg_daily_revenue"))),
        target or new_checkpoint_dir(spark, "effects"),
        "revenue_effects",
        "Additive effects of size, region and ingredient on the logarithm of a shop's daily revenue",
    )
    ratio = F.col("avg_daily_revenue") / F.col("expected_daily_revenue")
    return with_expected_revenue(shops, effects).withColumn("performance_ratio", ratio)
