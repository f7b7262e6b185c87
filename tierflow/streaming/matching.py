"""Match the sales stream against the customer stream."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierflow.functions.times import DAY, seconds_between, add_duration
from tierflow.jobs import job
from tierflow.operators import conform
from tierflow.operators.joins import lookup_join
from tierflow.plans import entities
from tierflow.plans.layers import Layers
from tierflow.plans.warehouse import open_layers
from tierflow.session import run_concurrently, materialize, new_checkpoint_dir
from tierflow.sources.batches import process_available_batches
from tierflow.sources.merge import merge
from tierflow.sources.tables import Batch, Table

_SALE_COLUMNS = ("transaction_id", "customer_id", "_row_hash", "_ingested_at")


class CustomerMatcher:
    """Classifies each sale as ``known`` (customer existed), ``waited`` (arrived within the timeout) or ``expired``.

    Batches may arrive out of order, so only ``known`` is final immediately: a later batch can always contain an earlier
    version of the customer. All other sales stay pending in a state table until the sources have caught up.
    """

    def __init__(
        self, spark: SparkSession, target: str, timeout: timedelta = DAY
    ) -> None:
        self._spark = spark
        self._target = target
        self._deadline = add_duration("_ingested_at", timeout)
        self.customers = Table(
            spark,
            f"{target}/known_customers",
            "Since when each customer is known",
            "silver",
        )
        self.waiting = Table(
            spark,
            f"{target}/waiting_sales",
            "Sales that wait for their customer",
            "silver",
        )
        self.outcomes = Table(
            spark, f"{target}/matched_sales", "Sales and how their wait ended", "silver"
        )

    def take_in(self, layers: Layers) -> None:
        """Ingest both streams, record customer arrival times and emit the sales whose customer arrived first."""
        self._drop_settled()
        sales = entities.transactions()
        customers = entities.customers()
        sales_stream = (
            conform.typed(layers.raw_stream(sales), sales)
            .dropna(subset="customer_id")
            .select(*_SALE_COLUMNS)
        )
        customer_stream = conform.checked(
            layers.raw_stream(customers), customers, parents={}
        ).filter("_is_valid")
        events = sales_stream.unionByName(
            customer_stream.select("customer_id", "_ingested_at"),
            allowMissingColumns=True,
        )
        process_available_batches(events, self._target, "matching", self._handle)

    def settle(self, complete_through: datetime | None = None) -> None:
        """Finalize pending sales that rows arriving after ``complete_through`` cannot affect, or all if it is None."""
        sales = self._with_known_at(self.waiting.read())
        if complete_through is not None:
            sales = sales.filter(
                F.least("known_at", self._deadline) <= F.lit(complete_through)
            )
        if sales.isEmpty():
            return
        batch = self._settlement()
        self.outcomes.append(
            self._decided(sales).withColumn("_settlement", F.lit(batch.number)), batch
        )
        self._drop_settled()

    def _handle(self, rows: DataFrame, batch: Batch) -> None:
        def get_earliest_arrivals(customers: DataFrame) -> DataFrame:
            return customers.groupBy("customer_id").agg(
                F.min("known_at").alias("known_at")
            )

        rows = materialize(rows)
        is_sale = F.isnotnull("_row_hash")
        customer_arrivals = rows.filter(~is_sale).select(
            "customer_id", F.col("_ingested_at").alias("known_at")
        )
        merge(
            self.customers,
            customer_arrivals,
            ["customer_id"],
            get_earliest_arrivals,
            batch,
        )
        sales = self._decided(self._with_known_at(rows.filter(is_sale)))
        is_final = F.col("outcome") == "known"
        run_concurrently(
            self._spark,
            [
                lambda: self.outcomes.append(sales.filter(is_final), batch),
                lambda: self.waiting.append(
                    sales.filter(~is_final).select(*_SALE_COLUMNS), batch
                ),
            ],
        )

    def _with_known_at(self, sales: DataFrame) -> DataFrame:
        return lookup_join(sales, self.customers.read(), "customer_id")

    def _decided(self, sales: DataFrame) -> DataFrame:
        is_within_deadline = F.col("known_at") <= self._deadline
        is_already_known = F.col("known_at") <= F.col("_ingested_at")
        outcome = (
            F.when(is_already_known, "known")
            .when(is_within_deadline, "waited")
            .otherwise("expired")
        )
        wait_seconds = F.when(
            is_within_deadline,
            F.greatest(seconds_between("_ingested_at", "known_at"), F.lit(0)),
        )
        return sales.select(
            *_SALE_COLUMNS, outcome.alias("outcome"), wait_seconds.alias("wait_seconds")
        )

    def _settlement(self) -> Batch:
        return Batch("settlement", self.waiting.version())

    def _drop_settled(self) -> None:
        """Remove finalized sales from the state table, including after a run interrupted once outcomes were written."""
        batch = self._settlement()
        if self.outcomes.has(batch):
            finalized = self.outcomes.read().filter(
                F.col("_settlement") == batch.number
            )
            delete_keys = finalized.select("customer_id", "_ingested_at").distinct()
            self.waiting.replace(
                lookup_join(
                    self.waiting.read(), delete_keys, delete_keys.columns, "left_anti"
                ).select(*_SALE_COLUMNS)
            )


@job
def stream_wait_for_customer(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    complete_through: datetime | None = None,
) -> DataFrame:
    """Match each sale to its customer record, waiting up to a day for late arrivals, and store the outcome.

    If the sources are still receiving data, set ``complete_through`` to the time up to which they are complete; sales
    unresolved by then stay pending for the next run. If omitted, the input is complete and unmatched sales expire.
    """
    matcher = CustomerMatcher(spark, target or new_checkpoint_dir(spark, "matching"))
    matcher.take_in(open_layers(spark, source))
    matcher.settle(complete_through)
    return matcher.outcomes.read().drop("_settlement")
