"""Repairs for quarantined rows with known formatting errors."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tierflow.functions.records import named, record, source_columns
from tierflow.functions.text import upper_case
from tierflow.jobs import job
from tierflow.operators import conform
from tierflow.operators.conform import Entity
from tierflow.plans import entities
from tierflow.plans.layers import Layers
from tierflow.plans.silver import Silver
from tierflow.plans.warehouse import Warehouse, open_layers
from tierflow.session import materialize, new_checkpoint_dir
from tierflow.sources.tables import Table

# Maps a raw string to its repaired value, or to null if the fix does not apply.
Fix = Callable[[Column], Column]


def plain_amount(text: Column) -> Column:
    """Normalize amounts such as ``$4.50``, ``4.50 USD`` and ``4,50`` to ``4.50``."""
    is_formatted = text.rlike(
        r"\A *(?:\$[0-9]+\.[0-9]{2}|[0-9]+\.[0-9]{2} USD|[0-9]+,[0-9]{2}) *\z"
    )
    return F.when(is_formatted, F.translate(text, ",$ USD", "."))


def year_first(text: Column) -> Column:
    """Reformat ``31/05/2024 09:30`` as ``2024-05-31 09:30:00``, without checking that the timestamp is valid."""
    pattern = r"\A *([0-9]{2})/([0-9]{2})/([0-9]{4}) ([0-9]{2}:[0-9]{2}) *\z"
    return F.when(
        text.rlike(pattern), F.regexp_replace(text, pattern, "$3-$2-$1 $4:00")
    )


def unspaced_brand(text: Column) -> Column:
    """Remove spaces and tabs from an unrecognized card brand if that makes it valid."""
    stripped = F.translate(text, " \t", "")
    return F.when(
        ~upper_case(text).isin(*entities.CARD_BRANDS)
        & F.upper(stripped).isin(*entities.CARD_BRANDS),
        stripped,
    )


SALE_FIXES: Mapping[str, Fix] = {
    "datetime": year_first,
    "unitprice": plain_amount,
    "totalprice": plain_amount,
    "paymentmethod": unspaced_brand,
}


def repair_quarantined_rows(
    layers: Layers, quarantine: DataFrame, entity: Entity, fixes: Mapping[str, Fix]
) -> DataFrame:
    """Apply ``fixes``, keyed by source column, to the quarantined rows of ``entity`` and revalidate them.

    Only rows with at least one applicable fix are returned. In addition to the validated columns, ``_fixed`` lists
    the repaired columns and ``_failed_before`` lists the rules that originally failed.
    """
    raw = layers.raw(entity)
    columns = source_columns(raw)
    fixes_by_column = {name.lower(): fix for name, fix in fixes.items()}
    (record_field,) = raw.select(record(columns, entity.sensitive)).schema
    parsed = quarantine.filter(F.col("entity") == entity.name).select(
        F.inline(
            F.array(
                F.from_json("raw_record", record_field.dataType, {"timeZone": "UTC"})
            )
        ),
        "_source_table",
        "_ingested_at",
        F.col("dq_failed_rules").alias("_failed_before"),
    )
    fixable_columns = [
        name
        for name, dtype in parsed.dtypes
        if dtype == "string" and name.lower() in fixes_by_column
    ]
    fixed_values = {
        name: fixes_by_column[name.lower()](named(name)) for name in fixable_columns
    }
    fixed_columns = F.concat_ws(
        ",", *[F.when(value.isNotNull(), name) for name, value in fixed_values.items()]
    )
    updates = {
        name: F.coalesce(value, named(name)) for name, value in fixed_values.items()
    }
    fixed_rows = parsed.withColumns(updates | {"_fixed": fixed_columns}).filter(
        "_fixed <> ''"
    )
    typed = conform.typed(fixed_rows, entity, carry=["_fixed", "_failed_before"])
    return conform.validate_rows(typed, entity, layers.parent_keys(entity))


@job
def quarantine_repair(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Repair amounts, dates and card brands in quarantined sales, and write those that now pass for resubmission.

    Rows are written in the source schema, with cards still masked. The quarantine and clean tables are not modified.
    """
    layers = open_layers(spark, source)
    sales = entities.transactions()
    target = target or new_checkpoint_dir(spark, "repair")
    if isinstance(layers, Warehouse):
        sales = layers.entity(sales.name)
        quarantine = layers.quarantine()
    else:
        quarantine = Silver(
            spark, new_checkpoint_dir(spark, "rejects")
        ).quarantine.store(conform.rejected(layers.checked(sales), sales))
    revalidated = materialize(
        repair_quarantined_rows(layers, quarantine, sales, SALE_FIXES)
    )
    output_table = Table(
        spark,
        f"{target}/repaired_transactions",
        "Mended sales, ready for resubmission",
        "quarantine",
    )
    output_table.replace(
        revalidated.filter("_is_valid").select(
            "_record.*", "_source_table", "_ingested_at"
        )
    )
    return revalidated.select(
        "transaction_id",
        "_ingested_at",
        F.col("_fixed").alias("fixed_columns"),
        "txn_ts",
        "unit_price",
        "total_price",
        "payment_method",
        F.array_join("_failed_before", ",").alias("rules_before"),
        F.array_join("_dq_failed_rules", ",").alias("rules_after"),
        F.col("_is_valid").alias("repaired"),
    )
