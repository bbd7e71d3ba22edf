"""Numbering rows within groups cut into cells, checked by brute force."""

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from tillbook.operators.positions import number_within


def tens():
    """Tens of ts; rows without one lead a descending order, in blocks of 100 ids."""
    return F.struct(F.col("ts").isNull(), F.coalesce(F.floor(F.col("ts") / 10), F.floor(F.col("id") / 100)))


def test_hot_group_split_across_partitions(spark):
    rng = random.Random(7)
    rows = []
    for i in range(6000):
        # One group holds about a third of the rows; ties in ts are broken by id.
        group = 1 if rng.random() < 0.34 else rng.randint(2, 60)
        ts = rng.choice([None, rng.randint(0, 500)])
        rows.append((i, group, ts))
    df = spark.createDataFrame(rows, "id bigint, g bigint, ts bigint")
    order = [F.col("ts").desc_nulls_first(), F.col("id").desc()]
    got = number_within(df, "g", tens(), order, descending=True, amount="ts")
    expected = df.withColumn("rn", F.row_number().over(Window.partitionBy("g").orderBy(*order)))
    so_far = Window.partitionBy("g").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    expected = expected.withColumn("sum", F.coalesce(F.sum("ts").over(so_far), F.lit(0)))
    joined = got.join(expected.select("id", "rn", "sum"), "id")
    assert joined.count() == len(rows)
    assert joined.where("rn != position or sum != total").count() == 0


def test_single_row_groups_and_empty_input(spark):
    df = spark.createDataFrame([(1, 1), (2, 2), (3, 3)], "id bigint, g bigint")
    got = number_within(df, "g", F.lit(0), [F.col("id").asc()])
    assert sorted(tuple(r) for r in got.select("id", "position").collect()) == [(1, 1), (2, 1), (3, 1)]
    empty = spark.createDataFrame([], "id bigint, g bigint")
    assert number_within(empty, "g", F.lit(0), [F.col("id").asc()]).count() == 0


def test_exact_repeats_count_once(spark):
    rng = random.Random(11)
    base = [(i, 1 if i % 3 else rng.randint(2, 9), rng.choice([None, rng.randint(0, 50)]),
             rng.choice([None, "x", "y"])) for i in range(400)]
    # Every fifth row is delivered two or three times, identical.
    rows = base + [r for r in base if r[0] % 5 == 0] + [r for r in base if r[0] % 25 == 0]
    rng.shuffle(rows)
    df = spark.createDataFrame(rows, "id bigint, g bigint, ts bigint, note string").dropDuplicates()
    order = [F.col("ts").desc_nulls_first(), F.col("id").desc()]
    got = number_within(df, "g", tens(), order, descending=True)
    expected = df.withColumn("rn", F.row_number().over(Window.partitionBy("g").orderBy(*order)))
    assert got.count() == len(base)
    joined = got.join(expected.select("id", "rn"), "id")
    assert joined.count() == len(base)
    assert joined.where("rn != position").count() == 0


def test_one_group_holding_every_row(spark):
    df = spark.range(0, 5000).select(F.col("id"), F.lit(7).cast("bigint").alias("g"))
    got = number_within(df, "g", F.floor(F.col("id") / 100), [F.col("id").desc()], descending=True)
    rows = got.select("id", "position").collect()
    assert len(rows) == 5000
    assert all(r.position == 5000 - r.id for r in rows)
