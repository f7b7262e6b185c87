"""Root cause and remediation analysis for quarantined rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tierflow.functions.amounts import percent, total
from tierflow.jobs import job
from tierflow.operators import conform
from tierflow.operators.conform import Entity
from tierflow.operators.joins import lookup_join, tagged_union
from tierflow.operators.rules import matches
from tierflow.plans import entities
from tierflow.plans.warehouse import open_layers
from tierflow.session import materialize

# Accept any character where the strict pattern requires a dot, so that ana@localhost passes.
LOOSE_EMAIL_PATTERN = entities.EMAIL_PATTERN.replace(r"\.", ".")


@job
def quarantine_rule_combinations(spark: SparkSession, source: str) -> DataFrame:
    """Group quarantined rows by their exact set of failed rules, since one root cause tends to fail the same set."""
    combinations = (
        open_layers(spark, source)
        .quarantine()
        .groupBy(
            "entity", F.array_join("dq_failed_rules", ",").alias("dq_failed_rules")
        )
        .agg(
            F.count("*").alias("records"),
            F.count_distinct("record_key").alias("distinct_keys"),
            F.min("_ingested_at").alias("first_seen"),
            F.max("_ingested_at").alias("last_seen"),
        )
        .withColumn("of_entity", F.sum("records").over(Window.partitionBy("entity")))
    )
    return combinations.withColumn("share_pct", percent("records", "of_entity")).select(
        "entity",
        "dq_failed_rules",
        "records",
        "distinct_keys",
        "share_pct",
        "first_seen",
        "last_seen",
    )


@job
def quarantine_resolution(spark: SparkSession, source: str) -> DataFrame:
    """Classify each rejected key as fixed (a valid version followed), stale (only earlier ones) or open (none)."""
    layers = open_layers(spark, source)
    key = ["entity", "record_key"]

    def get_valid_versions(entity: Entity) -> DataFrame:
        valid = layers.valid(entity.without_warnings)
        return valid.select(
            conform.record_key(entity).alias("record_key"), "_ingested_at"
        )

    grouped = layers.quarantine().dropna(subset="record_key").groupBy(*key)
    aggregations = F.count("*").alias("rejected_rows"), F.max("_ingested_at").alias(
        "last_rejected_at"
    )
    rejections = materialize(grouped.agg(*aggregations))
    post_rejection_ts = F.when(
        F.col("_ingested_at") >= F.col("last_rejected_at"), F.col("_ingested_at")
    )
    resolutions = (
        lookup_join(layers.per_entity(get_valid_versions), rejections, key, "inner")
        .groupBy(*key)
        .agg(F.min(post_rejection_ts).alias("fixed_at"))
        .withColumn("status", F.when(F.isnull("fixed_at"), "stale").otherwise("fixed"))
    )
    return rejections.join(resolutions, key, "left").fillna({"status": "open"})


@job
def rejection_cascade(spark: SparkSession, source: str) -> DataFrame:
    """Group sales rejected for an unknown franchise or customer by that parent, with what fixing it would release."""
    layers = open_layers(spark, source)
    sales = entities.transactions()
    fk_rules = [rule for rule in sales.rules if rule.link]
    parent_refs = [
        F.struct(
            F.lit(rule.link.parent.name).alias("parent_entity"),
            F.when(
                F.array_contains("_dq_failed_rules", rule.name), F.col(rule.link.column)
            ).alias("parent_id"),
        )
        for rule in fk_rules
    ]
    is_sole_cause = F.size("_dq_failed_rules") == 1
    blocked_sales = (
        layers.checked(sales)
        .select("_dq_failed_rules", "total_price", F.inline(F.array(*parent_refs)))
        .dropna(subset="parent_id")
        .groupBy("parent_entity", "parent_id")
        .agg(
            F.count("*").alias("blocked_rows"),
            F.count_if(is_sole_cause).alias("sole_cause_rows"),
            total("total_price", is_sole_cause).alias("sole_cause_amount"),
        )
    )

    def get_failed_rules(parent: Entity) -> DataFrame:
        checked = layers.checked(parent.without_warnings)
        return checked.select(
            F.col(parent.key[0]).alias("parent_id"),
            F.explode("_dq_failed_rules").alias("rule"),
        )

    parent_failures = (
        tagged_union(
            "parent_entity",
            {
                rule.link.parent.name: get_failed_rules(rule.link.parent)
                for rule in fk_rules
            },
        )
        .groupBy("parent_entity", "parent_id")
        .agg(F.sort_array(F.collect_set("rule")).alias("rules"))
    )
    return blocked_sales.join(
        parent_failures, ["parent_entity", "parent_id"], "left"
    ).select(
        "parent_entity",
        "parent_id",
        F.when(F.isnull("rules"), "missing").otherwise("rejected").alias("cause"),
        F.concat_ws(",", "rules").alias("parent_rules"),
        "blocked_rows",
        "sole_cause_rows",
        "sole_cause_amount",
    )


@job
def email_rule_impact(
    spark: SparkSession, source: str, pattern: str = LOOSE_EMAIL_PATTERN
) -> DataFrame:
    """Preview a relaxed email rule: the customers it would accept or change and the sales it would release."""
    layers = open_layers(spark, source)
    relaxed_entity = entities.customers().with_rule(
        matches("email_valid", "email", pattern)
    )
    valid = conform.valid(layers.checked_now(relaxed_entity), relaxed_entity)
    proposed = conform.current(valid, relaxed_entity).select(
        "customer_id", "email", "_row_hash"
    )
    current = layers.customers.selectExpr(
        "customer_id", "email AS email_now", "_row_hash AS hash_now"
    )
    blocked_sales = (
        layers.checked(entities.transactions())
        .filter(F.col("_dq_failed_rules") == F.lit(["customer_known"]))
        .groupBy("customer_id")
        .agg(F.count_distinct("transaction_id").alias("released_sales"))
    )
    affected = proposed.join(current, "customer_id", "left").filter(
        ~F.col("_row_hash").eqNullSafe(F.col("hash_now"))
    )
    return affected.join(blocked_sales, "customer_id", "left").select(
        "customer_id",
        F.when(F.isnull("hash_now"), "admitted").otherwise("changed").alias("effect"),
        "email_now",
        F.col("email").alias("email_after"),
        F.zeroifnull("released_sales").alias("released_sales"),
    )
