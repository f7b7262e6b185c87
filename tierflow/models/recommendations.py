"""Recommend products based on the purchases of similar customers.

Customers are clustered by purchase history, and products are ranked once per cluster. This avoids pairwise customer
or product comparisons, as well as a cross join of customers with the full catalogue.
"""

from __future__ import annotations

from pyspark.ml.feature import IDF, CountVectorizerModel, Normalizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierflow.jobs import job
from tierflow.models.artifacts import report_quality, store_learned
from tierflow.models.clustering import fit_k_means
from tierflow.operators.joins import lookup_join
from tierflow.operators.latest import top_n_per_key
from tierflow.operators.ordered import with_row_number
from tierflow.operators.periods import with_age_days
from tierflow.plans.warehouse import open_layers
from tierflow.session import materialize, new_checkpoint_dir

# Pseudo-count of average customers used to smooth each cluster's purchase rates towards the global rates.
_PRIOR_MEMBERS = 10
# Pseudo-cluster of all customers, ranked by overall popularity.
_GLOBAL_CLUSTER_ID = -1
# Ranks are bucketed across tasks to avoid skew from customers who have bought nearly every product.
_RANKS_PER_BUCKET = 128


def build_purchase_vectors(purchases: DataFrame) -> DataFrame:
    """Return each customer's ``owned`` product count and L2-normalized, IDF-weighted ``features``.

    Each product has its own index, so feature vectors and centroids are bounded by the catalogue size.
    """
    products = purchases.groupBy("customer_id").agg(
        F.collect_set("product").alias("products")
    )
    profiles = materialize(
        products.withColumn("owned", F.size("products").cast("bigint"))
    )
    vocabulary = sorted(
        name for (name,) in purchases.select("product").distinct().collect()
    )
    counts = CountVectorizerModel.from_vocabulary(
        vocabulary, "products", "counts"
    ).transform(profiles)
    weights = IDF(inputCol="counts", outputCol="weights").fit(counts).transform(counts)
    return Normalizer(inputCol="weights", outputCol="features").transform(weights)


def cluster_customers(
    purchases: DataFrame, tastes: int, max_passes: int, seed: int = 0
) -> DataFrame:
    """Return each customer's cluster ID (``taste``) and ``owned`` product count.

    ``purchases`` must contain distinct ``(customer_id, product)`` rows.
    """
    if not purchases.isEmpty():
        vectors = build_purchase_vectors(purchases)
        if model := fit_k_means(vectors, tastes, max_passes, seed):
            return model.transform(vectors).selectExpr(
                "customer_id", "owned", "prediction AS taste"
            )
    return purchases.groupBy("customer_id").agg(
        F.count("*").alias("owned"), F.lit(0).alias("taste")
    )


def rank_products(purchases: DataFrame, members: DataFrame, tastes: int) -> DataFrame:
    """Return each product's smoothed purchase rate (``score``) and rank (``place``) in every cluster."""
    cluster_sizes = dict(members.groupBy("taste").count().collect())
    num_customers = sum(cluster_sizes.values())
    global_rate = F.count("*") / num_customers
    rates = [
        (F.count_if(F.col("taste") == i) + global_rate * _PRIOR_MEMBERS)
        / (cluster_sizes.get(i, 0) + _PRIOR_MEMBERS)
        for i in range(tastes)
    ]
    scores = (
        lookup_join(purchases, members, "customer_id", "inner")
        .groupBy("product")
        .agg(
            F.map_from_arrays(
                F.lit([_GLOBAL_CLUSTER_ID, *range(tastes)]),
                F.array(global_rate, *rates),
            ).alias("scores")
        )
        .select("product", F.explode("scores").alias("taste", "score"))
    )
    return with_row_number(scores, "taste", [F.desc("score"), "product"], "place")


def recommend_unpurchased(
    members: DataFrame, rankings: DataFrame, purchases: DataFrame, count: int
) -> DataFrame:
    """Return each customer's top ``count`` unpurchased products from their cluster's ranking.

    Only the first ``owned + count`` ranks need to be considered.
    """
    bucket_start = F.col("first")
    max_rank = F.col("owned") + count
    ranks = (
        members.withColumn(
            "first", F.explode(F.sequence(F.lit(1), max_rank, F.lit(_RANKS_PER_BUCKET)))
        )
        .repartition("customer_id", "first")
        .withColumn(
            "place",
            F.explode(
                F.sequence(
                    bucket_start,
                    F.least(bucket_start + _RANKS_PER_BUCKET - 1, max_rank),
                )
            ),
        )
    )
    candidates = lookup_join(ranks, rankings, ["taste", "place"], "inner").join(
        purchases, ["customer_id", "product"], "left_anti"
    )
    return top_n_per_key(candidates, ["customer_id", "taste"], ["place"], count)


@job
def product_recommendations(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    count: int = 5,
    tastes: int = 16,
    held_out_days: int = 7,
    max_passes: int = 100,
) -> DataFrame:
    """Recommend unpurchased products to each customer and count the hits in the latest ``held_out_days``.

    Clustering runs until the centroids converge, for at most ``max_passes`` iterations.
    """
    target = target or new_checkpoint_dir(spark, "recommendations")
    date_ranges = open_layers(spark, source).sales.groupBy("customer_id", "product")
    date_ranges = materialize(
        date_ranges.agg(
            F.min("txn_date").alias("first_day"), F.max("txn_date").alias("last_day")
        )
    )
    purchases = with_age_days(date_ranges, "last_day").dropna(subset="customer_id")
    training_df = purchases.filter(
        F.datediff("as_of", "first_day") >= held_out_days
    ).select("customer_id", "product")
    holdout_df = purchases.filter(F.col("age_days") < held_out_days)

    members = materialize(cluster_customers(training_df, tastes, max_passes))
    rankings = store_learned(
        rank_products(training_df, members, tastes),
        target,
        "taste_rankings",
        "The products ranked for each taste",
    )
    # The baseline is only used to count hits, so skip customers with no purchases in the holdout period.
    returning_members = members.join(
        holdout_df.select("customer_id").distinct(), "customer_id", "left_semi"
    )
    with_baseline = members.unionByName(
        returning_members.withColumn("taste", F.lit(_GLOBAL_CLUSTER_ID))
    )
    recommendations = materialize(
        recommend_unpurchased(with_baseline, rankings, training_df, count)
    )

    is_baseline = F.col("taste") == _GLOBAL_CLUSTER_ID
    hits = recommendations.join(holdout_df, ["customer_id", "product"], "left_semi")
    metrics = hits.agg(
        F.count_if(~is_baseline).alias("model_hits"),
        F.count_if(is_baseline).alias("popularity_hits"),
    )
    report_quality(metrics, target, "recommendation")
    return recommendations.filter(~is_baseline).select(
        "customer_id", "position", "product", "score"
    )
