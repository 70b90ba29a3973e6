"""Tables for many fits: their partitions follow from the cores once there are enough rows."""

from __future__ import annotations

from foldwise.operators.training import training_table


def test_partitions_stay_few_as_rows_grow(spark):
    cores = spark.sparkContext.defaultParallelism
    sizes = [training_table(spark.range(n), rows_each=10).rdd.getNumPartitions() for n in (5, 30, 1000 * cores)]
    assert sizes == [1, min(3, 2 * cores), 2 * cores]
    assert training_table(spark.range(1000 * cores), rows_each=10, most_rows=200).rdd.getNumPartitions() == 5 * cores
