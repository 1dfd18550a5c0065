"""Reading corpus tables and keeping intermediate tables in the shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickframe.session import configure, run_dir

# Keys are hashed to so many bits, in words of 64.
BITS = 1 << 24


def read_corpus(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """One corpus table, ``<base_dir>/<name>.parquet``."""
    configure(spark)
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the shared checkpoint folder and read it from there.

    Later steps then neither repeat the work nor depend on an executor that
    may be lost, and they read only the columns they need.
    """
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def thinned(rows: DataFrame, keys: DataFrame, key: str = "doc_id", how: str = "left_semi") -> DataFrame:
    """The ``rows`` whose key may be among ``keys`` or, with ``left_anti``, those whose key is surely not.

    Every task gets the hashed keys as bits, of which there is a fixed number.
    An exact join that needs few of the rows then shuffles only these few.
    Null is a key like any other.
    """

    def place(df: DataFrame) -> DataFrame:
        bit = F.pmod(F.xxhash64(F.col(key).cast("long")), F.lit(BITS))
        return df.withColumn("_word", F.shiftright(bit, 6)).withColumn("_bit", F.call_function("shiftleft", F.lit(1).cast("long"), (bit % 64).cast("int")))

    held = place(keys.select(key)).groupBy("_word").agg(F.bit_or("_bit").alias("_held")).withColumnRenamed("_word", "_at")
    found = (F.col("_word") == F.col("_at")) & (F.col("_bit").bitwiseAND(F.col("_held")) != 0)
    return place(rows).join(F.broadcast(held), found, how).drop("_word", "_bit")
