"""Joins whose plan holds whatever the sizes and the most frequent keys are."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.session import job_folder

# A key is frequent if it has more than one in so many rows, so there are fewer such keys.
FREQUENT_SHARE = 10_000
# Keys with fewer rows are never split, however few rows there are in all.
TASK_ROWS = 1_000


def with_known_size(df: DataFrame, name: str = "join-side") -> DataFrame:
    """``df`` written to shared storage and read again.

    Spark then knows its bytes and broadcasts it only if they are below
    ``spark.sql.autoBroadcastJoinThreshold``. The rows are computed once and no
    cache has to be released.
    """
    spark = df.sparkSession
    folder = job_folder(spark, name)
    df.write.parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)


def frequent_keys(rows: DataFrame, keys: list[str], most: int) -> DataFrame:
    """The combinations of ``keys`` with more than ``most`` rows, and their number ``n``.

    A combination is at most as frequent as each of its values. So rows without
    a frequent value in every key are left out before combinations are counted.
    """
    for key in keys if len(keys) > 1 else []:
        values = rows.groupBy(key).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > most).select(key)
        rows = rows.join(F.broadcast(with_known_size(values, "frequent-values")), key, "left_semi")
    return rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > most)


def spread_join(
    many: DataFrame, one: DataFrame, keys: list[str], spread_by: str, how: str = "inner", task_rows: int = TASK_ROWS
) -> DataFrame:
    """Join ``many`` rows with ``one`` row per key, dealing out the rows of frequent keys.

    A key with more rows than fit a task is split into parts by a hash of
    ``spread_by``, and its row in ``one`` is repeated for each part. ``how`` is
    'inner' or 'left'. ``many`` is read several times, so it should be stored.
    """
    most = max(task_rows, many.count() // FREQUENT_SHARE)
    parts = F.ceil(F.col("n") / most).cast("int").alias("__parts")
    # At most FREQUENT_SHARE rows.
    frequent = F.broadcast(with_known_size(frequent_keys(many, keys, most).select(*keys, parts), "frequent-keys"))
    part = F.coalesce(F.pmod(F.xxhash64(spread_by), F.col("__parts")), F.lit(0)).cast("int")
    dealt = many.join(frequent, keys, "left").withColumn("__part", part).drop("__parts")
    every = F.sequence(F.lit(0), F.coalesce("__parts", F.lit(1)) - 1)
    repeated = one.join(frequent, keys, "left").withColumn("__part", F.explode(every)).drop("__parts")
    return dealt.join(repeated, [*keys, "__part"], how).drop("__part")
