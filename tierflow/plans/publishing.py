"""Write-audit-publish for reports: a new version becomes visible to readers only after it passes its audit."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tierflow.operators.rules import Rule
from tierflow.plans.layers import Layers
from tierflow.session import create_literal_df
from tierflow.sources.tables import Batch, Partition, Table

ABORT = "abort"
MONITOR = "monitor"


@dataclass(frozen=True, eq=False)
class Report:
    """A query over the layers, with blocking (``abort``) and non-blocking (``monitor``) data quality checks."""

    name: str
    description: str
    build: Callable[[Layers], DataFrame]
    abort: Sequence[Rule] = ()
    monitor: Sequence[Rule] = ()

    def table(
        self, spark: SparkSession, base_path: str, partitions: Sequence[Partition] = ()
    ) -> Table:
        """Return the report's gold table under ``base_path``."""
        return Table(
            spark, f"{base_path}/{self.name}", self.description, "gold", partitions
        )


@dataclass(frozen=True)
class CheckResult:
    """Pass and fail counts for one check on a report."""

    rule: str
    severity: str
    passed_records: int
    failed_records: int


class CheckFailed(Exception):
    """A report failed a blocking check and was not published. ``outcomes`` holds the results of all its checks."""

    def __init__(self, message: str, outcomes: Sequence[CheckResult]) -> None:
        super().__init__(message)
        self.outcomes = list(outcomes)


class ExpectationLog:
    """A per-run handle to the table that stores the pass and fail counts of all runs.

    Batch numbers are namespaced by ``scope``; a full refresh restarts the numbering under a new scope.
    """

    def __init__(self, spark: SparkSession, base_path: str, scope: str = "") -> None:
        self.table = Table(
            spark,
            f"{base_path}/expectation_log",
            "Pass and fail counts of every rule and check",
            "log",
        )
        self.run_id = uuid.uuid4().hex
        self._scope = scope

    def record(self, counts: DataFrame, batch: Batch | None = None) -> None:
        """Append counts per ``dataset``, ``rule`` and, for source rows, ``arrival_date``."""
        entries = counts.select(
            F.lit(self.run_id).alias("run_id"),
            F.lit(batch.number if batch else None).cast("bigint").alias("batch_no"),
            F.current_timestamp().alias("logged_at"),
            "dataset",
            (
                "arrival_date"
                if "arrival_date" in counts.columns
                else F.lit(None).cast("date").alias("arrival_date")
            ),
            "rule",
            "severity",
            "passed_records",
            "failed_records",
        )
        self.table.append(
            entries, batch and Batch(f"{self._scope}/{batch.writer}", batch.number)
        )

    def last_batch(self, writer: str) -> int | None:
        """Return the last batch number logged by ``writer`` in this scope, if any."""
        return self.table.last_batch(f"{self._scope}/{writer}")

    def of_this_run(self) -> DataFrame:
        """Return the log entries of the current run."""
        return self.table.read().filter(F.col("run_id") == self.run_id)


def publish(
    report: Report,
    rows: DataFrame,
    table: Table,
    log: ExpectationLog,
    batch: Batch | None = None,
    outdating: Sequence[DataFrame] | None = None,
    notes: Mapping[str, object] | None = None,
) -> list[CheckResult]:
    """Write ``rows`` as the new version of ``report`` and log the check results collected during the write.

    If ``outdating`` is given, only stored rows with those keys are replaced, and only the new rows are checked.
    Logging is idempotent per ``batch``, so retries do not duplicate its counts.

    Raises:
        CheckFailed: A row fails a blocking check. The previous version stays in place.
    """
    spark = rows.sparkSession
    write = partial(table.append, outdating=outdating) if outdating else table.replace
    checks = [(rule, ABORT) for rule in report.abort] + [
        (rule, MONITOR) for rule in report.monitor
    ]
    results: list[CheckResult] = []
    if not checks:
        write(rows, notes=notes)
        return results

    observation = Observation()
    failures = F.array(*[F.count_if(~rule.passes) for rule, _ in checks])

    def audit() -> None:
        counts = observation.get
        for (rule, severity), failed_count in zip(
            checks, counts["failures"], strict=True
        ):
            results.append(
                CheckResult(
                    rule.name, severity, counts["rows"] - failed_count, failed_count
                )
            )
        entries = [{"dataset": report.name, **asdict(result)} for result in results]
        schema = "dataset string, rule string, severity string, passed_records bigint, failed_records bigint"
        log.record(create_literal_df(spark, entries, schema), batch)
        errors = [
            f"{r.rule} ({r.failed_records} rows)"
            for r in results
            if r.severity == ABORT and r.failed_records
        ]
        if errors:
            raise CheckFailed(
                f"{report.name} was not published: it fails {', '.join(errors)}",
                results,
            )

    write(
        rows.observe(
            observation, F.count("*").alias("rows"), failures.alias("failures")
        ),
        audit=audit,
        notes=notes,
    )
    return results
