"""Refresh a warehouse's reports. Daily reports are recomputed and written incrementally, for changed dates only."""

from __future__ import annotations

from datetime import date
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierflow.operators.joins import lookup_join, union_all
from tierflow.plans import entities, reports
from tierflow.plans.publishing import Report, publish
from tierflow.plans.warehouse import Warehouse
from tierflow.session import run_concurrently, create_literal_df
from tierflow.sources.tables import Batch

# Maps each input table name to the version that a report was built from.
InputVersions = dict[str, int]


class Restatement(NamedTuple):
    """The scope of a restatement: ``days`` with changed totals and IDs of ``shops`` with changed attributes, if any."""

    days: list[date]
    shops: DataFrame | None


def publish_reports(warehouse: Warehouse) -> None:
    """Publish each report that is stale relative to the clean tables or the quarantine."""
    spark, silver = warehouse.spark, warehouse.silver
    input_versions = {
        table.name: table.version()
        for table in (*map(silver.table, warehouse.entities), silver.quarantine)
    }
    previous_versions = {
        report.name: warehouse.report_table(report).manifest().get("notes")
        for report in reports.ALL_REPORTS
    }

    def refresh_report(report: Report, restatement: Restatement | None = None) -> None:
        if previous_versions[report.name] != input_versions:
            restated_df, delete_keys = compute_restated_rows(
                warehouse, report, restatement
            )
            batch = Batch(report.name, sum(input_versions.values()))
            publish(
                report,
                restated_df,
                warehouse.report_table(report),
                warehouse.log,
                batch,
                delete_keys,
                notes=input_versions,
            )
        run_concurrently(
            spark,
            [
                partial(refresh_report, downstream)
                for downstream in reports.DOWNSTREAM_REPORTS.get(report.name, ())
            ],
        )

    def refresh_sales_reports() -> None:
        restatement = _get_combined_restatement(
            warehouse,
            [previous_versions[report.name] for report in reports.DAILY_REPORTS],
        )
        run_concurrently(
            spark,
            [
                partial(refresh_report, report, restatement)
                for report in reports.DAILY_REPORTS
            ],
        )

    run_concurrently(
        spark,
        [
            refresh_sales_reports,
            *[partial(refresh_report, report) for report in reports.QUALITY_REPORTS],
        ],
    )


def get_restatement_since(
    warehouse: Warehouse, input_versions: InputVersions
) -> Restatement | None:
    """Return the restatement for clean table changes since ``input_versions``, or None if a full rebuild is needed."""
    sales_table, franchise_table = map(
        warehouse.silver.table, (entities.transactions(), entities.franchises())
    )
    date_dfs, changed_franchises_df = [], None
    if sales_table.version() != input_versions[sales_table.name]:
        if not (changes := sales_table.changes(input_versions[sales_table.name])):
            return None
        # A correction may change a sale's date, so restate both the old and the new date.
        date_dfs += [
            df.select(F.col("txn_date").alias("sales_date"))
            for df in (changes.rows, *changes.outdated)
        ]
    if franchise_table.version() != input_versions[franchise_table.name]:
        if not (
            changes := franchise_table.changes(input_versions[franchise_table.name])
        ):
            return None
        attributes = F.struct(*reports.SHOP_ATTRIBUTES)
        before_df = franchise_table.read(
            version=input_versions[franchise_table.name]
        ).select("franchise_id", attributes.alias("before"))
        changed_franchises_df = changes.rows.join(before_df, "franchise_id").filter(
            attributes != F.col("before")
        )
        # Reports group by a franchise's current country and region, so a country change affects all of its sales dates.
        relocated_df = changed_franchises_df.filter("country <> before.country").select(
            "franchise_id"
        )
        franchise_daily_df = warehouse.report(reports.FRANCHISE_DAILY)
        date_dfs.append(
            lookup_join(
                franchise_daily_df, relocated_df, "franchise_id", "left_semi"
            ).select("sales_date")
        )
    # Safe to collect: there is at most one row per calendar day.
    dates = (
        sorted(day for (day,) in union_all(date_dfs).distinct().collect())
        if date_dfs
        else []
    )
    return Restatement(
        dates,
        (
            None
            if changed_franchises_df is None
            else changed_franchises_df.select("franchise_id")
        ),
    )


def compute_restated_rows(
    warehouse: Warehouse, report: Report, restatement: Restatement | None
) -> tuple[DataFrame, list[DataFrame] | None]:
    """Return restated rows and the keys of the stored rows they replace. Without a restatement, rebuild all rows."""
    if restatement is None:
        return report.build(warehouse), None
    dates, franchise_ids_df = restatement
    restated_df = report.build(
        warehouse.with_sales(warehouse.sales.filter(F.col("txn_date").isin(dates)))
    )
    delete_keys = [
        create_literal_df(
            warehouse.spark,
            [{"sales_date": str(day)} for day in dates],
            "sales_date date",
        )
    ]
    if report is reports.FRANCHISE_DAILY and franchise_ids_df is not None:
        other_dates_df = reports.shop_day_totals(warehouse).filter(
            ~F.col("sales_date").isin(dates)
        )
        enriched_df = reports.with_shop_attributes(
            warehouse,
            lookup_join(other_dates_df, franchise_ids_df, "franchise_id", "left_semi"),
        )
        return restated_df.unionByName(enriched_df), [*delete_keys, franchise_ids_df]
    return restated_df, delete_keys


def _get_combined_restatement(
    warehouse: Warehouse, start_versions: list[InputVersions | None]
) -> Restatement | None:
    """Merge the restatements of all daily reports. Their input versions differ only after an interrupted run."""
    if not all(start_versions):
        return None
    restatements = [
        get_restatement_since(warehouse, dict(start))
        for start in {tuple(start.items()) for start in start_versions}
    ]
    if not all(restatements):
        return None
    franchise_dfs = [r.shops for r in restatements if r.shops is not None]
    return Restatement(
        sorted({day for r in restatements for day in r.days}),
        union_all(franchise_dfs) if franchise_dfs else None,
    )
