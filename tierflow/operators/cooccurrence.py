"""Exact item co-occurrence counts that scale to very large baskets."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierflow.functions.amounts import fraction
from tierflow.operators.joins import lookup_join, union_all
from tierflow.session import materialize


def find_frequent_pairs(
    df: DataFrame, basket_key: Sequence[str], item_col: str, max_width: int = 128
) -> DataFrame:
    """Return item pairs ``a < b`` that co-occur in at least two baskets, with their basket counts and ``lift``.

    Baskets with up to ``max_width`` distinct items are collected into arrays, and identical arrays are expanded into
    pairs only once. Wider baskets are never collected whole; see :func:`_count_wide_basket_pairs`.
    """
    items = materialize(
        df.select(*basket_key, F.col(item_col).alias("item")).distinct()
    )
    basket_sizes = items.groupBy(*basket_key).agg(F.count("*").alias("size"))
    wide_baskets = materialize(basket_sizes.filter(F.col("size") > max_width))

    if wide_baskets.isEmpty():
        counts = _count_narrow_basket_pairs(items, basket_key)
    else:
        narrow_pairs = materialize(
            _count_narrow_basket_pairs(
                lookup_join(items, wide_baskets, basket_key, "left_anti"), basket_key
            )
        )
        wide_items = lookup_join(items, wide_baskets, basket_key, "left_semi").select(
            F.struct(*basket_key).alias("basket"), "item"
        )
        counts = _sum_pair_counts(
            narrow_pairs.unionByName(
                _count_wide_basket_pairs(
                    materialize(wide_items), narrow_pairs, max_width
                )
            )
        )

    pairs = counts.filter(F.col("together") >= 2)
    item_counts = items.groupBy("item").count()
    for side in ("a", "b"):
        pairs = lookup_join(pairs, item_counts.toDF(side, f"baskets_{side}"), side)
    num_baskets = basket_sizes.select(F.count("*")).scalar()
    lift = fraction("together", "baskets_a") * fraction(num_baskets, "baskets_b")
    return pairs.select(
        "a", "b", "together", "baskets_a", "baskets_b", lift.alias("lift")
    )


def _sum_pair_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy("a", "b").agg(F.sum("together").alias("together"))


def _count_narrow_basket_pairs(
    items: DataFrame, basket_key: Sequence[str]
) -> DataFrame:
    itemsets = items.groupBy(*basket_key).agg(
        F.sort_array(F.collect_list("item")).alias("items")
    )
    itemset_counts = (
        itemsets.filter(F.size("items") > 1)
        .groupBy("items")
        .agg(F.count("*").alias("together"))
    )
    exploded = itemset_counts.select(
        "items", "together", F.posexplode("items").alias("place", "a")
    )
    return _sum_pair_counts(
        exploded.withColumn(
            "b", F.explode(F.slice("items", F.col("place") + 2, F.size("items")))
        )
    )


def _count_wide_basket_pairs(
    items: DataFrame, narrow_pairs: DataFrame, tile_size: int
) -> DataFrame:
    """Return the wide baskets' contribution to each pair whose total count can still reach two.

    A pair with an item that occurs in only one wide basket can reach two only if it also occurs in a narrow basket, so
    those pairs are looked up rather than generated. Items in several wide baskets are paired by a tiled self-join,
    which spreads the work across tasks.
    """
    item_stats = items.groupBy("item").agg(
        F.count("*").alias("baskets"), F.min("basket").alias("basket")
    )
    singletons = item_stats.filter(F.col("baskets") == 1).select("item", "basket")

    joined = lookup_join(
        lookup_join(narrow_pairs, singletons.toDF("a", "home_a"), "a"),
        singletons.toDF("b", "home_b"),
        "b",
    )
    candidates = joined.withColumns(
        {"basket": F.coalesce("home_a", "home_b"), "item": F.nvl2("home_a", "b", "a")}
    )
    matched_pairs = lookup_join(candidates, items, ["basket", "item"], "left_semi")

    shared_items = items.join(singletons, "item", "left_anti")
    tile_counts = shared_items.groupBy("basket").agg(
        F.ceil(F.count("*") / tile_size).alias("tiles")
    )
    tiles = (
        lookup_join(shared_items, tile_counts, "basket")
        .groupBy("basket", F.pmod(F.xxhash64("item"), "tiles").alias("tile"))
        .agg(F.collect_list("item").alias("items"))
    )
    replicated_tiles = tiles.select(
        "basket",
        F.col("tile").alias("home"),
        F.col("items").alias("visitors"),
        F.explode(F.sequence(F.lit(0), "tile")).alias("tile"),
    )
    generated_pairs = (
        replicated_tiles.join(tiles.hint("merge"), ["basket", "tile"])
        .withColumn("visitor", F.explode("visitors"))
        .withColumn("item", F.explode("items"))
        .filter("home <> tile OR visitor < item")
        .select(
            F.least("visitor", "item").alias("a"),
            F.greatest("visitor", "item").alias("b"),
        )
    )
    return union_all(
        pairs.select("a", "b", F.lit(1).alias("together"))
        for pairs in (matched_pairs, generated_pairs)
    )
