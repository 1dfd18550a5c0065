"""Exact duplicates through an extendible-hash index kept on shared files."""

from __future__ import annotations

from math import ceil, log2

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tickframe.llm.storage import stored

# One space stands for each run of white space; a single space is left as it is.
RUN = r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+"


def exact_duplicates(
    docs: DataFrame, text: str = "text", doc_id: str = "doc_id", capacity: int = 1_000_000, key_bits: int = 64
) -> DataFrame:
    """Which document stays of each group of equal texts.

    Texts are equal when their bytes are, after each run of white space
    became one space; a null text counts as empty. Returns for every row of
    ``docs``: ``doc_id``, ``keep_id`` (the smallest of the group),
    ``group_size``, ``kept`` and ``text_sha256``. Rows that repeat the
    smallest ``doc_id`` are that one document and are all kept; a null
    ``doc_id`` is only kept where the group has no other. Other columns are
    ignored. ``capacity`` bounds the documents of one index bucket and
    ``key_bits`` is the length of the hash by which texts are looked up.
    """
    body = F.regexp_replace(F.coalesce(F.col(text), F.lit("")), RUN, " ")
    rows = docs.select(F.col(doc_id).alias("doc_id"), body.alias("body"))
    rows = rows.withColumn("key", F.shiftleft(F.shiftrightunsigned(F.xxhash64("body"), 64 - key_bits), 64 - key_bits))
    index = build_index(rows, capacity)
    rows = rows.select("doc_id", "key", F.sha2("body", 256).alias("text_sha256"))
    return rows.join(index, ["key", "text_sha256"]).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"
    )


def build_index(rows: DataFrame, capacity: int) -> DataFrame:
    """An entry per distinct text, stored by bucket: ``bucket, key, text_sha256, keep_id, group_size``.

    The directory names the bucket that owns each key. There, the least and the
    greatest text of a key are compared byte by byte. If they are equal, so are
    all texts of the key. Otherwise the key holds a chain, and its texts
    get an entry each. Copies are combined before they move to their owner.
    """
    bits = max(0, ceil(log2(max(1, rows.count()) / capacity))) + 4  # a few more than even buckets need
    leaf = F.shiftrightunsigned("key", 64 - bits)
    leaves = stored(directory(rows.select(leaf.alias("leaf")), bits, capacity), "directory")
    owned = rows.join(F.broadcast(leaves), leaf == F.col("leaf")).select("bucket", "key", "body", "doc_id")
    entry = [F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size")]
    keys = owned.groupBy("bucket", "key").agg(F.min("body").alias("least"), F.max("body").alias("greatest"), *entry)
    digest = F.when(F.col("least") == F.col("greatest"), F.sha2("least", 256)).alias("text_sha256")
    keys = stored(keys.select("bucket", "key", digest, "keep_id", "group_size"), "keys")
    chained = owned.join(keys.where("text_sha256 is null").select("bucket", "key"), ["bucket", "key"], "left_semi")
    chains = chained.groupBy("bucket", "key", "body").agg(*entry)
    chains = chains.select("bucket", "key", F.sha2("body", 256).alias("text_sha256"), "keep_id", "group_size")
    entries = keys.where("text_sha256 is not null").unionByName(chains)
    return stored(entries.repartition("bucket").sortWithinPartitions("bucket", "key"), "index")


def directory(entries: DataFrame, bits: int, capacity: int) -> DataFrame:
    """The bucket that owns each leaf, a value of the key's first ``bits`` bits.

    Every doubling splits a bucket by one more bit. A bucket stops at the
    first depth at which it holds no more than ``capacity`` entries; at the
    last depth it may hold more. A bucket's number is its bits after a 1.
    """
    leaves = entries.groupBy("leaf").agg(F.count("*").alias("n"))
    depths = leaves.withColumn("depth", F.explode(F.sequence(F.lit(0), F.lit(bits))))
    depths = depths.withColumn("bucket", F.expr(f"shiftleft(1L, depth) + shiftright(leaf, {bits} - depth)"))
    held = F.sum("n").over(Window.partitionBy("bucket"))
    fitting = depths.withColumn("held", held).where((F.col("held") <= capacity) | (F.col("depth") == bits))
    return fitting.groupBy("leaf").agg(F.min("bucket").alias("bucket"))
