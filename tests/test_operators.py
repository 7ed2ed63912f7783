"""Generic operators on small made-up frames, and invariance of the audit to partitioning."""

import os
import random
import uuid

from pyspark.sql import Window
from pyspark.sql import functions as F

import oracle
from curato.operators import joins
from curato.operators.joins import left_join_small_left
from curato.operators.ranking import common_prefix, first_per_key, rank_desc
from curato.plans import reports as R
from curato.plans.context import CatalogContext


def test_rows_of_a_common_key_are_joined_in_several_tasks(spark, monkeypatch):
    monkeypatch.setattr(joins, "ROWS_PER_TASK", 20)
    keys = ["hot"] * 30 + ["x", "x", "y", None]
    left = spark.createDataFrame([(k, n // 2) for n, k in enumerate(keys)], "k string, a int")
    right = spark.createDataFrame([(k, n // 3) for n, k in enumerate(keys + ["z"])], "k string, b int")
    pairs = spark.createDataFrame([("hot", 900), ("x", 4), ("y", 1)], "k string, pairs long")
    found = joins.join_in_parts(left, right, "k", pairs)
    assert sorted(map(tuple, found.collect())) == sorted(map(tuple, left.join(right, "k").collect()))
    assert found.where("k = 'hot'").select(F.spark_partition_id()).distinct().count() > 1


def test_values_reached_through_common_items_are_counted_once(spark, monkeypatch):
    monkeypatch.setattr(joins, "PAIRS_PER_ROW", 2)
    rng = random.Random(5)
    item = lambda: rng.choice(["a", "a", "b", "c", None, *map(str, range(40))])
    holders = spark.createDataFrame([((rng.choice(["t", None]), rng.randrange(30)), item()) for _ in range(150)],
                                    "k struct<x: string, y: int>, i string")
    reached = spark.createDataFrame([(item(), rng.choice([None, *range(60)])) for _ in range(300)], "i string, v int")
    expected = holders.join(reached, "i").groupBy("k").agg(F.count_distinct("v").alias("reached")).where("reached > 0")
    assert sorted(map(str, joins.count_reached(holders, reached, "k", "i", "v").collect())) == sorted(map(str, expected.collect()))


def test_left_join_small_left_keeps_unmatched_once(spark):
    small = spark.createDataFrame([("x", 1), ("y", 2), ("", 3)], "k string, s int")
    big = spark.createDataFrame([("x", "p"), ("x", "q"), ("", "r"), ("z", "t")], "k string, b string")
    want = [("", 3, "r"), ("x", 1, "p"), ("x", 1, "q"), ("y", 2, None)]
    assert sorted(tuple(r) for r in left_join_small_left(small, big, "k").collect()) == want
    # Beyond the broadcast bound the same rows come from a shuffle join.
    assert sorted(tuple(r) for r in left_join_small_left(small, big, "k", max_rows=1).collect()) == want


def test_first_per_key_orders_nulls_first_and_breaks_ties(spark):
    df = spark.createDataFrame([("g", "b", "1"), ("g", None, "9"), ("g", None, "2"), ("h", "a", None)],
                               "k string, o string, p string")
    got = sorted(tuple(r) for r in first_per_key(df, ["k"], ["o", "p"]).collect())
    assert got == [("g", None, "2"), ("h", "a", None)]


def test_rank_desc_matches_row_number_even_with_a_shared_prefix(spark):
    rows = [("item", f"ch{i % 7:03d}") for i in range(40)] + [("item", "zz"), ("other", "ab"), ("other", "ab")]
    df = spark.createDataFrame(rows, "g string, v string")
    got = rank_desc(df, "g", "v", "r", bucket_chars=2).collect()
    by_group = {}
    for r in got:
        by_group.setdefault(r["g"], []).append((r["v"], r["r"]))
    for g, pairs in by_group.items():
        ranks = sorted(r for _, r in pairs)
        assert ranks == list(range(1, len(pairs) + 1))
        ordered = [v for v, _ in sorted(pairs, key=lambda x: x[1])]
        assert ordered == sorted(ordered, reverse=True)


def test_audit_does_not_depend_on_partitioning(spark, data_dir):
    source = os.path.join(data_dir, "odd")
    first = oracle.spark_rows(R.curation_audit(CatalogContext.load(spark, source)))
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        second = oracle.spark_rows(R.curation_audit(CatalogContext.load(spark, source)))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert not oracle.diff(first, second)


def test_rank_desc_on_a_hot_group_matches_row_number(spark):
    """One made-up item holds a third of all rows, spread over many channel ids."""
    rng = random.Random(5)
    channels = [str(uuid.UUID(int=rng.getrandbits(128))) for _ in range(600)]
    rows = [("hot", rng.choice(channels)) for _ in range(3000)]
    rows += [(f"item{i % 50}", rng.choice(channels)) for i in range(6000)]
    df = spark.createDataFrame(rows, "g string, v string")
    got = rank_desc(df, "g", "v", "r").groupBy("g", "v").agg(
        F.min("r").alias("lo"), F.max("r").alias("hi"), F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy("g").orderBy(F.col("v").desc())
    want = df.withColumn("r", F.row_number().over(w)).groupBy("g", "v").agg(
        F.min("r").alias("lo"), F.max("r").alias("hi"), F.count(F.lit(1)).alias("n"))
    assert not oracle.diff(oracle.spark_rows(got), oracle.spark_rows(want))


def test_common_prefix(spark):
    df = spark.createDataFrame([("course-12",), ("course-17",), ("course-2",), (None,)], "id string")
    assert common_prefix(df, "id") == "course-" and common_prefix(df.limit(0), "id") == ""
