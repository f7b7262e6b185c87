"""Conform raw rows to an entity definition: cast, validate, and split them into valid and rejected rows.

All steps up to the split are row-level and support both batch and streaming DataFrames.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierflow.functions.records import (
    to_json_record,
    fingerprint,
    named,
    record,
    source_columns,
)
from tierflow.functions.times import utc_day
from tierflow.operators.joins import mark_references
from tierflow.operators.latest import latest_per_key
from tierflow.operators.rules import (
    ForeignKey,
    Rule,
    all_pass,
    count_outcomes,
    failed_rule_names,
)

QUARANTINE = "quarantine"
WARNING = "warning"

# Columns that validated rows have in addition to the clean table schema, used to build the quarantine table.
VALIDATION_COLUMNS = (
    "_source_table",
    "_is_valid",
    "_dq_failed_rules",
    "_raw_record",
    "_judged_at",
)


@dataclass(frozen=True, eq=False)
class Entity:
    """Schema, keys and data quality rules for one record type.

    Attributes:
        name: Name used in reports and logs.
        source: Name of the source table.
        key: Typed columns that form the primary key.
        columns: Typed columns, as expressions over the source columns.
        rules: Rules that quarantine a row on failure.
        warnings: Rules that flag a row on failure but keep it.
        enrich: Transform for the typed rows. Added columns are visible to ``derived`` and the rules but not stored.
        derived: Additional stored columns, as expressions over the typed and enriched columns.
        sensitive: Source columns that are masked in the quarantine, except for their last four characters.
        ids: Source columns that hold identifiers of this or another record, rather than measures.
        day: For events, the stored event date column. Event keys should be numeric and increase over time.
        sequence: Ordering columns for deduplication. The valid version with the greatest values is kept for each key.
        description: Description stored with the clean table.
    """

    name: str
    source: str
    key: Sequence[str]
    columns: Mapping[str, Column]
    rules: Sequence[Rule] = ()
    warnings: Sequence[Rule] = ()
    enrich: Callable[[DataFrame], DataFrame] | None = None
    derived: Mapping[str, Column] = field(default_factory=dict)
    sensitive: Sequence[str] = ()
    ids: Sequence[str] = ()
    day: str | None = None
    sequence: Sequence[str] = ("_ingested_at", "_row_hash")
    description: str = ""

    def __post_init__(self) -> None:
        name_counts = Counter(rule.name for rule in (*self.rules, *self.warnings))
        if duplicate_names := sorted(
            name for name, count in name_counts.items() if count > 1
        ):
            raise ValueError(
                f"{self.name} uses a rule name twice: {', '.join(duplicate_names)}"
            )
        if "" in name_counts:
            raise ValueError(f"{self.name} has a rule without a name")
        if missing_columns := [
            name
            for name in (*self.key, *self.sequence)
            if name not in self.stored_columns
        ]:
            raise ValueError(
                f"{self.name} has no column {', '.join(missing_columns)} for its key or sequence"
            )

    @property
    def stored_columns(self) -> list[str]:
        """Column names of the clean table. ``_row_hash`` is included only if ``sequence`` uses it."""
        hash_columns = ["_row_hash"] if "_row_hash" in self.sequence else []
        return [
            *self.columns,
            *self.derived,
            "_dq_warnings",
            *hash_columns,
            "_ingested_at",
        ]

    @property
    def links(self) -> list[ForeignKey]:
        """Distinct foreign keys used by the rules and warnings."""
        return list(
            dict.fromkeys(
                rule.link for rule in (*self.rules, *self.warnings) if rule.link
            )
        )

    @cached_property
    def without_warnings(self) -> Entity:
        """This entity with its warnings removed, so readers that ignore them can skip their lookups."""
        return replace(self, warnings=()) if self.warnings else self

    @cached_property
    def typing(self) -> list[Column]:
        """Typed column expressions, aliased to their output names."""
        return [column.alias(name) for name, column in self.columns.items()]

    @cached_property
    def verdict(self) -> dict[str, Column]:
        """Validation result columns that evaluate the rules and warnings on a typed row."""
        return {
            "_is_valid": all_pass(self.rules),
            "_dq_failed_rules": failed_rule_names(self.rules),
            "_dq_warnings": failed_rule_names(self.warnings),
        }

    def with_rule(self, rule: Rule) -> Entity:
        """Return a copy in which ``rule`` replaces the quarantine rule of the same name."""
        if rule.name not in {existing.name for existing in self.rules}:
            raise ValueError(f"{self.name} has no rule {rule.name}")
        return replace(
            self,
            rules=[
                rule if existing.name == rule.name else existing
                for existing in self.rules
            ],
        )


# Maps each parent entity to a single-column DataFrame of the distinct keys in its clean table.
ParentKeys = Mapping[Entity, DataFrame]


def typed(raw_df: DataFrame, entity: Entity, carry: Sequence[str] = ()) -> DataFrame:
    """Cast and enrich each raw row, adding its hash, lineage columns and masked source ``_record``.

    ``carry`` lists additional metadata columns to pass through.
    """
    masked_record = record(source_columns(raw_df), entity.sensitive).alias("_record")
    df = raw_df.select(
        *entity.typing,
        fingerprint(raw_df),
        masked_record,
        "_source_table",
        "_ingested_at",
        *carry,
    )
    if entity.enrich:
        df = entity.enrich(df)
    return df.withColumns(dict(entity.derived)) if entity.derived else df


def validate_rows(
    typed_df: DataFrame, entity: Entity, parents: ParentKeys
) -> DataFrame:
    """Add ``_dq_warnings`` and ``VALIDATION_COLUMNS`` without dropping rows. ``_raw_record`` is null for valid rows."""
    parent_keys = {
        foreign_key.column: parents[foreign_key.parent] for foreign_key in entity.links
    }
    audit_columns = {
        "_raw_record": F.when(~F.col("_is_valid"), to_json_record("_record")),
        "_judged_at": F.current_timestamp(),
    }
    return (
        mark_references(typed_df, parent_keys)
        .withColumns(entity.verdict)
        .withColumns(audit_columns)
    )


def checked(raw_df: DataFrame, entity: Entity, parents: ParentKeys) -> DataFrame:
    """Cast and validate raw rows."""
    return validate_rows(typed(raw_df, entity), entity, parents)


def valid(validated_df: DataFrame, entity: Entity) -> DataFrame:
    """Return the rows that pass every rule, in the clean table schema, without deduplicating."""
    return validated_df.filter("_is_valid").select(*map(named, entity.stored_columns))


def current(valid_df: DataFrame, entity: Entity) -> DataFrame:
    """Deduplicate by key, keeping the latest version according to ``entity.sequence``."""
    if "_row_hash" not in entity.sequence:
        return latest_per_key(valid_df, entity.key, entity.sequence)
    # The hash dominates a report's shuffle size. Its binary form sorts identically and is half as long.
    packed_df = valid_df.withColumn("_row_hash", F.unhex("_row_hash"))
    return latest_per_key(packed_df, entity.key, entity.sequence).withColumn(
        "_row_hash", F.lower(F.hex("_row_hash"))
    )


def record_key(entity: Entity) -> Column:
    """Return the key as a slash-delimited string, or null if any key column is null."""
    parts = [
        part for name in entity.key for part in (F.lit("/"), F.col(name).cast("string"))
    ]
    return F.concat(*parts[1:])


def rejected(
    validated_df: DataFrame, entity: Entity, carry: Sequence[str] = ()
) -> DataFrame:
    """Return the rows that fail a rule, in the shared quarantine schema plus the ``carry`` columns."""
    return validated_df.filter(~F.col("_is_valid")).select(
        F.lit(entity.name).alias("entity"),
        record_key(entity).alias("record_key"),
        F.col("_dq_failed_rules").alias("dq_failed_rules"),
        F.col("_raw_record").alias("raw_record"),
        "_source_table",
        "_ingested_at",
        F.col("_judged_at").alias("quarantined_at"),
        *carry,
    )


def count_daily_rule_results(validated_df: DataFrame, entity: Entity) -> DataFrame:
    """Count the rows that passed and failed each rule and warning, per ingestion date."""
    severities = {rule.name: QUARANTINE for rule in entity.rules} | {
        rule.name: WARNING for rule in entity.warnings
    }
    dated_df = validated_df.withColumn("arrival_date", utc_day("_ingested_at"))
    return count_outcomes(
        dated_df,
        F.concat("_dq_failed_rules", "_dq_warnings"),
        severities,
        by=["arrival_date"],
    )
