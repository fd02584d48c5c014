"""Frequent join keys are dealt out over tasks without changing the result."""

from __future__ import annotations

from statistics import median

import pytest
from pyspark.sql import functions as F

from encore.operators.joins import frequent_keys, spread_join


@pytest.fixture
def folds(spark):
    """10,000 listeners; two in three hide song 1 and share seed 2."""
    usual = F.col("user") % 3 > 0
    seed = F.when(usual, 2).otherwise(F.col("user") % 50)
    hidden = F.when(usual, 1).otherwise(F.when(F.col("user") % 2 == 0, F.lit(None)).otherwise(F.col("user") % 70))
    return spark.range(10_000).select(F.col("id").alias("user")).select("user", seed.alias("seed"), hidden.alias("hidden"))


@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize("keys", [["seed"], ["seed", "hidden"]])
def test_result_equals_a_plain_join(folds, keys, how):
    one = folds.select(*keys).distinct().where("seed != 7").withColumn("value", F.hash(*keys))
    want = folds.join(one, keys, how)
    got = spread_join(folds, one, keys, "user", how, task_rows=500).select(*want.columns)
    assert got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty()


def test_frequent_keys_are_found_by_both_values(folds):
    assert [tuple(row) for row in frequent_keys(folds, ["seed", "hidden"], 500).collect()] == [(2, 1, 6666)]


def task_sizes(joined):
    # The sum keeps Spark from dropping a join that nothing reads.
    return [row["n"] for row in joined.groupBy(F.spark_partition_id()).agg(F.count("user").alias("n"), F.sum("value")).collect()]


def test_no_task_reads_far_more_than_others(spark, folds):
    """With the join's partitions as Spark deals them, and no broadcast or later split."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.shuffle.partitions": "8",
    }
    before = {name: spark.conf.get(name) for name in settings}
    one = folds.select("seed", "hidden").distinct().withColumn("value", F.lit(1))
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        joined = spread_join(folds, one, ["seed", "hidden"], "user", "left", task_rows=50)
        sizes = task_sizes(joined)
        worst = max(task_sizes(folds.join(one, ["seed", "hidden"], "left")))
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert max(sizes) <= 3 * median(sizes) < worst
