"""Tests that the session helpers leave the caller's SparkSession unchanged."""

import pytest
from pyspark.sql import SparkSession

from tillhouse.session import cached, run_concurrently, clone_session


def test_clone_session_inherits_runtime_config_without_modifying_original(
    spark, configure
):
    configure({"fs.example.endpoint": "north"})
    SparkSession.builder.config("spark.task.maxFailures", "7").getOrCreate()
    cloned_session = clone_session(spark, {"spark.sql.shuffle.partitions": "3"})
    assert cloned_session.conf.get("fs.example.endpoint") == "north"
    assert cloned_session.conf.get("spark.sql.shuffle.partitions") == "3"
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"


def test_cached_coalesces_small_result_and_unpersists_on_exit(spark, configure):
    configure({"spark.sql.shuffle.partitions": "200"})
    with cached(spark.range(1000).selectExpr("id % 500 AS key").distinct()) as df:
        assert df.selectExpr("spark_partition_id()").distinct().count() == 1
    assert not df.is_cached
    assert (
        spark.conf.get("spark.sql.optimizer.canChangeCachedPlanOutputPartitioning")
        == "false"
    )


def test_concurrent_actions_inherit_local_properties_and_all_finish_before_raising(
    spark,
):
    sc, owners = spark.sparkContext, []
    sc.setLocalProperty("owner", "nightly")
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: owners.append(sc.getLocalProperty("owner"))
        )
    assert owners == ["nightly"]
