"""Registration of stored tables as SQL views."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from tierflow.functions.records import quote_identifier
from tierflow.session import run_concurrently
from tierflow.sources.tables import Table, to_sql_literal


def create_views(tables: Sequence[Table], schema: str | None = None) -> None:
    """Register the current version of each table as a view with the same name.

    With a ``schema``, the views are persisted in the catalog, with the table's description as the comment and its
    layer as a property. Otherwise they are session-scoped temporary views.
    """
    spark = tables[0].spark

    def create_view(table: Table) -> None:
        if schema is None:
            table.read().createOrReplaceTempView(table.name)
            return
        manifest = table.manifest()
        spark.sql(
            f"CREATE OR REPLACE VIEW {schema}.{quote_identifier(table.name)}"
            f" COMMENT {to_sql_literal(manifest['description'])} TBLPROPERTIES ('layer' = {to_sql_literal(manifest['layer'])})"
            f" AS {table.as_sql()}"
        )

    if schema and not spark.catalog.databaseExists(schema):
        spark.sql(f"CREATE SCHEMA {schema}")
    run_concurrently(spark, [partial(create_view, table) for table in tables])
