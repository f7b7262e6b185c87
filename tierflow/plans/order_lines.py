"""Order lines: an additional entity that requires only a declarative definition."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierflow.functions.parsing import to_id
from tierflow.jobs import job
from tierflow.operators.conform import Entity
from tierflow.operators.joins import lookup_join
from tierflow.operators.rules import Rule, not_null
from tierflow.plans.cleaning import with_list_as_text
from tierflow.plans.silver import Silver
from tierflow.session import new_checkpoint_dir
from tierflow.sources.landing import read_source, stream_source, with_lineage


def order_lines(orders: DataFrame) -> Entity:
    """Define the order lines entity for ``orders``.

    Order lines have no arrival timestamp, so deduplication keeps the version with the latest ship date.
    """
    order_lookup = orders.select(
        F.col("o_orderkey").alias("order_id"),
        F.col("o_orderdate").alias("_ordered_at"),
        F.lit(True).alias("_order_found"),
    )
    return Entity(
        name="order_lines",
        source="lineitem",
        description="The current version of each order line, with the day of its order",
        key=["order_id", "line_no"],
        sequence=["ship_date", "part_id", "discount"],
        columns={
            "order_id": to_id("l_orderkey"),
            "line_no": F.col("l_linenumber").try_cast("int"),
            "part_id": to_id("l_partkey"),
            "discount": F.col("l_discount").try_cast("double"),
            "ship_date": F.col("l_shipdate").try_cast("date"),
        },
        enrich=lambda lines: lookup_join(lines, order_lookup, "order_id"),
        derived={"order_date": F.col("_ordered_at").try_cast("date")},
        rules=[
            not_null("order_id", "line_no", name="key_not_null"),
            Rule("order_known", "_order_found"),
            Rule("discount_in_range", "discount >= 0 AND discount < 0.1"),
        ],
        warnings=[Rule("shipped_after_order", "ship_date >= order_date")],
    )


@job
def conform_new_entity(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Clean the order lines with the same validation, quarantine, logging and upsert as the built-in entities."""
    entity = order_lines(read_source(spark, source, "orders"))
    raw = with_lineage(
        stream_source(spark, source, entity.source), entity.source, clock=None
    )
    table = Silver(spark, target or new_checkpoint_dir(spark, "silver")).load(
        raw, entity, parents={}
    )
    return with_list_as_text(table.read(), "_dq_warnings").drop("_ingested_at")
