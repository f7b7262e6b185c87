"""Customer data erasure. Sales are retained with their PII removed, so revenue is unchanged."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from datetime import datetime
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tierflow.functions.parsing import to_id
from tierflow.functions.records import (
    to_json_record,
    fingerprint,
    named,
    record,
    source_columns,
)
from tierflow.functions.times import utc_day
from tierflow.jobs import job
from tierflow.operators.conform import Entity
from tierflow.operators.joins import lookup_join, union_all
from tierflow.plans import entities
from tierflow.plans.refresh import validate_new_rows, get_or_build_warehouse
from tierflow.plans.silver import record_hash
from tierflow.plans.upkeep import settle
from tierflow.plans.warehouse import Warehouse
from tierflow.session import run_concurrently, fits_broadcast, materialize
from tierflow.sources.tables import Batch, Table

# PII columns of a sale. Order matters: customer, card, note.
_RAW_PII_COLUMNS = ("customerid", "cardnumber", "note")
_TYPED_PII_COLUMNS = ("customer_id", "card_last4")


def erase(warehouse: Warehouse, customer_ids: DataFrame) -> Warehouse:
    """Delete the given customers and redact the PII in their sales.

    ``customer_ids`` is a single-column DataFrame of any size.

    Row hashes, validation results, deduplication results and read offsets are preserved. Every table that held the
    PII is rewritten, so it remains only in :meth:`Warehouse.unused_folders`; the erasure is complete once the operator
    deletes those folders. To finish an interrupted erasure, rerun it with the same IDs.
    """
    spark, silver = warehouse.spark, warehouse.silver
    customers = warehouse.entity("customers")
    sales = warehouse.entity("transactions")
    bitmap = _build_id_bitmap(customer_ids)
    for entity in warehouse.entities:
        validate_new_rows(warehouse, entity)
        silver.catch_up(entity)

    def rewrite(
        table: Table, id_column: str, transform: Callable[[DataFrame], DataFrame]
    ) -> None:
        table.replace(
            transform(_with_erased_flag(table.read(), to_id(id_column), bitmap)).drop(
                "_erased"
            )
        )

    def rewrite_clean(
        entity: Entity, transform: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Transform the clean table directly, since deduplicating again would select the same versions."""
        table = silver.table(entity)
        validation_table = silver.verdicts(entity)
        df = transform(
            _with_erased_flag(table.read(), to_id("customer_id"), bitmap)
        ).drop("_erased")
        layout_preserved = (
            fits_broadcast(bitmap) and len(table.manifest()["loads"]) == 1
        )
        table.replace(
            df,
            Batch(validation_table.name, validation_table.version()),
            arranged=layout_preserved,
        )

    def drop_rows(df: DataFrame) -> DataFrame:
        return df.filter(~F.col("_erased"))

    def redact_clean(df: DataFrame) -> DataFrame:
        return df.withColumns(_mask_if_erased(dict.fromkeys(_TYPED_PII_COLUMNS)))

    def redact_validated(df: DataFrame) -> DataFrame:
        raw_struct = _parse_raw_record(warehouse, "_raw_record")
        pii_fields = _find_pii_columns(warehouse.raw(sales))
        redacted_json = to_json_record(
            reduce(lambda struct, name: struct.dropFields(name), pii_fields, raw_struct)
        )
        masked_columns = _mask_if_erased(
            dict.fromkeys(_TYPED_PII_COLUMNS) | {"_raw_record": redacted_json}
        )
        return df.withColumns(masked_columns).withColumn("_record_hash", record_hash())

    def redact_raw(df: DataFrame) -> DataFrame:
        existing_hash = F.col("_row_hash") if "_row_hash" in df.columns else None
        hashes = {
            "_row_hash": F.when(F.col("_erased"), fingerprint(df)).otherwise(
                existing_hash
            )
        }
        return df.withColumns(
            _mask_if_erased(dict.fromkeys(_find_pii_columns(df))) | hashes
        )

    rewrites = [
        (silver.verdicts(customers), "customer_id", drop_rows),
        (silver.verdicts(sales), "customer_id", redact_validated),
        (warehouse.raw_table(customers), "customerid", drop_rows),
        (warehouse.raw_table(sales), "customerid", redact_raw),
    ]
    run_concurrently(spark, [partial(rewrite, *args) for args in rewrites])
    run_concurrently(
        spark,
        [
            partial(rewrite_clean, customers, drop_rows),
            partial(rewrite_clean, sales, redact_clean),
        ],
    )
    run_concurrently(
        spark, [partial(silver.catch_up, entity) for entity in warehouse.entities]
    )
    silver.quarantine.fold()
    return settle(warehouse)


def find_inactive_customers(warehouse: Warehouse, since: datetime) -> DataFrame:
    """Return the ingested customer IDs that have no clean sale on or after the UTC date of ``since``."""
    all_ids = (
        warehouse.checked(entities.customers())
        .select("customer_id")
        .dropna()
        .distinct()
    )
    active_ids = (
        warehouse.sales.filter(F.col("txn_date") >= utc_day(F.lit(since)))
        .select("customer_id")
        .distinct()
    )
    return all_ids.join(active_ids, "customer_id", "left_anti")


def audit_personal_data(warehouse: Warehouse) -> dict[tuple[str, str], DataFrame]:
    """Return ``customer_id``, ``has_card`` and ``has_note`` for every stored row, keyed by entity and layer."""
    customers = entities.customers()
    sales = entities.transactions()

    def flag_pii(
        df: DataFrame, id_column: str, card_column: str = "", note_column: str = ""
    ) -> DataFrame:
        columns = {name.lower() for name in df.columns}
        flags = (
            F.isnotnull(name) if name in columns else F.lit(False)
            for name in (card_column, note_column)
        )
        return df.select(to_id(id_column), *flags).toDF(
            "customer_id", "has_card", "has_note"
        )

    quarantined = {
        e.name: warehouse.quarantine().filter(F.col("entity") == e.name)
        for e in (customers, sales)
    }
    quarantined_sales = quarantined[sales.name].select(
        F.inline(F.array(_parse_raw_record(warehouse, "raw_record")))
    )
    return {
        (customers.name, "bronze"): flag_pii(warehouse.raw(customers), "customerid"),
        (customers.name, "silver"): flag_pii(warehouse.customers, "customer_id"),
        (customers.name, "quarantine"): flag_pii(
            quarantined[customers.name], "record_key"
        ),
        (sales.name, "bronze"): flag_pii(warehouse.raw(sales), *_RAW_PII_COLUMNS),
        (sales.name, "silver"): flag_pii(warehouse.sales, *_TYPED_PII_COLUMNS),
        (sales.name, "quarantine"): flag_pii(quarantined_sales, *_RAW_PII_COLUMNS),
    }


@job
def erase_customers(
    spark: SparkSession,
    source: str,
    ids: str | None = None,
    lapsed_since: datetime | None = None,
) -> DataFrame:
    """Erase the customers in the Parquet table ``ids``, or inactive since ``lapsed_since``, and audit each layer.

    Previous table versions retain the erased values until you delete the folders listed by ``unused_folders``.
    """
    if (ids is None) == (lapsed_since is None):
        raise ValueError("Name the customers either by ids or by lapsed_since")
    warehouse = get_or_build_warehouse(spark, source)
    ids_to_erase = (
        spark.read.parquet(ids)
        if ids
        else find_inactive_customers(warehouse, lapsed_since)
    )
    ids_to_erase = materialize(
        ids_to_erase.select(to_id("customer_id").alias("_id")).dropna().distinct()
    )
    bitmap = _build_id_bitmap(ids_to_erase)

    def audit(state: Warehouse, **measures: Column) -> DataFrame:
        summaries = (
            _with_erased_flag(df, F.col("customer_id"), bitmap).agg(
                *map(F.lit, entity_layer), *measures.values()
            )
            for entity_layer, df in audit_personal_data(state).items()
        )
        return union_all(
            summary.toDF("entity", "layer", *measures) for summary in summaries
        )

    before = materialize(
        audit(warehouse, rows_before=F.count("*"), erased_rows=F.count_if("_erased"))
    )
    metrics = {
        "customers_after": F.count_distinct("customer_id"),
        "card_rows": F.count_if("has_card"),
        "note_rows": F.count_if("has_note"),
    }
    joined = before.join(
        audit(erase(warehouse, ids_to_erase), rows_after=F.count("*"), **metrics),
        ["entity", "layer"],
    )
    return joined.select(
        "entity", "layer", "rows_before", "rows_after", "erased_rows", *metrics
    )


def _build_id_bitmap(customer_ids: DataFrame) -> DataFrame:
    """Encode the IDs as a sparse bitmap, with one ``_bits`` mask per non-empty ``_word`` of 64 consecutive IDs.

    The bitmap has at most one row per ID. Dense IDs need far fewer rows, so even a long list can be broadcast.
    """
    ids = customer_ids.toDF("_id").select(to_id("_id").alias("_id")).dropna()
    bits = F.bit_or(F.expr("shiftleft(1L, int(_id & 63))")).alias("_bits")
    return materialize(ids.groupBy(F.shiftright("_id", 6).alias("_word")).agg(bits))


def _with_erased_flag(
    df: DataFrame, customer_id: Column, bitmap: DataFrame
) -> DataFrame:
    joined = lookup_join(
        df.withColumn("_word", F.shiftright(customer_id, 6)), bitmap, "_word"
    )
    bit = F.getbit("_bits", customer_id.bitwiseAND(63).cast("int"))
    return joined.withColumn("_erased", bit.eqNullSafe(1)).drop("_word", "_bits")


def _mask_if_erased(replacements: Mapping[str, Column | None]) -> dict[str, Column]:
    return {
        name: F.when(F.col("_erased"), value).otherwise(named(name))
        for name, value in replacements.items()
    }


def _find_pii_columns(raw_sales: DataFrame) -> list[str]:
    return [name for name in raw_sales.columns if name.lower() in _RAW_PII_COLUMNS]


def _parse_raw_record(warehouse: Warehouse, json_column: str) -> Column:
    """Parse a sale's stored JSON record into a struct of the source columns."""
    sales = entities.transactions()
    raw = warehouse.raw(sales)
    (field,) = raw.select(record(source_columns(raw), sales.sensitive)).schema
    return F.from_json(json_column, field.dataType, {"timeZone": "UTC"})
