"""Test session configuration, the shared checkpoint directory and concurrent execution."""

from __future__ import annotations

import time
from unittest import mock

import pytest

from tierflow.plans.cleaning import typed_transactions
from tierflow.session import (
    apply_defaults,
    run_concurrently,
    materialize,
    new_checkpoint_dir,
    tune_shuffle_partitions,
)
from tierflow.sources.landing import source_bytes


def test_materialize_writes_to_checkpoint_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in files
    )


def test_cluster_requires_checkpoint_dir():
    mock_spark = mock.Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_checkpoint_dir(mock_spark, "rows")


def test_user_config_overrides_defaults(spark, configure):
    configure("spark.sql.adaptive.forceOptimizeSkewedJoin", "false")
    apply_defaults(spark)
    tune_shuffle_partitions(spark, lambda: 2**40)
    assert spark.conf.get("spark.sql.adaptive.forceOptimizeSkewedJoin") == "false"
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"


def test_shuffle_partitions_scale_with_job_input_size(spark, configure, landing):
    configure("spark.sql.shuffle.partitions", 8)
    configure("spark.tierflow.sizedPartitions", 0)
    spark.conf.unset("spark.sql.shuffle.partitions")
    tune_shuffle_partitions(spark, lambda: 2**40)
    assert spark.conf.get("spark.sql.shuffle.partitions") == "16384"
    typed_transactions(spark, landing.path)
    assert spark.conf.get("spark.sql.shuffle.partitions") == str(
        spark.sparkContext.defaultParallelism
    )


def test_source_bytes_supports_catalog_sources(spark):
    spark.sql("CREATE SCHEMA sized")
    spark.range(1000).write.saveAsTable("sized.sales_customers")
    assert (
        source_bytes(spark, "catalog:sized")
        == source_bytes(spark, "catalog:sized.sales_*")
        > 1000
    )


def test_run_concurrently_waits_for_running_steps_before_raising(spark):
    finished = []

    def slow_step() -> None:
        time.sleep(0.2)
        finished.append(True)

    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, [lambda: 1 / 0, slow_step])
    assert finished
