"""Removal of lines that many documents repeat."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickframe.llm.storage import stored

WHITE_SPACE = "\t\n\x0b\x0c\r "


def lower_ascii(text: Column) -> Column:
    """Lower-case A-Z only; the faster ``lower`` does the same to pure ASCII text."""
    translated = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(translated)


def drop_repeated_lines(
    docs: DataFrame, text: str = "text", doc_id: str = "doc_id", min_chars: int = 20, min_docs: int = 3
) -> DataFrame:
    """Each document without the lines that at least ``min_docs`` documents hold.

    Lines are compared without white space at their ends and with A-Z
    lower-cased; shorter ones than ``min_chars`` code points always stay. The
    largest ``doc_id`` that holds a repeated line keeps it, as often as it has
    it. The result has one row per row of ``docs``: ``document``, a struct of
    all its columns with the cleaned text, ``n_lines`` before dropping and
    ``n_dropped``. A null text counts as one empty line and comes back empty.
    Rows that share a ``doc_id`` count as one document, as do all rows
    without one; these never keep a repeated line.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    columns = [body.alias(c) if c == text else F.col(f"`{c}`") for c in docs.columns]
    rows = docs.select(F.struct(*columns).alias("document"), F.col(doc_id).alias("id"), body.alias("body"))
    rows = rows.withColumn("row_key", F.xxhash64("id", "body"))

    lines = rows.select("id", "row_key", F.posexplode(F.split("body", "\n", -1)).alias("at", "line"))
    keys = lines.select("id", "row_key", "at", lower_ascii(F.btrim("line", F.lit(WHITE_SPACE))).alias("line"))
    keys = keys.where(F.char_length("line") >= min_chars).select("id", "row_key", "at", F.xxhash64("line").alias("line"))
    keys = stored(keys, "line-keys")

    repeated = keys.groupBy("line").agg(F.count_distinct(F.struct("id")).alias("docs"), F.max("id").alias("keeper"))
    # Stored first, so that the join can split a line that very many documents hold.
    repeated = stored(repeated.where(F.col("docs") >= min_docs), "repeated-lines")
    drops = keys.join(repeated, "line").where(~F.col("id").eqNullSafe(F.col("keeper")))
    drops = drops.groupBy(F.col("id").alias("drop_id"), F.col("row_key").alias("drop_key")).agg(
        F.sort_array(F.collect_set("at")).alias("drops")
    )
    same = (F.col("row_key") == F.col("drop_key")) & F.col("id").eqNullSafe(F.col("drop_id"))
    joined = rows.drop("body").join(drops, same, "left")
    lines = F.split(F.col(f"document.`{text}`"), "\n", -1)
    kept = F.when(F.col("drops").isNull(), F.col(f"document.`{text}`")).otherwise(_without(lines, F.col("drops")))
    return joined.select(
        F.col("document").withField(f"`{text}`", kept).alias("document"),
        F.size(lines).cast("long").alias("n_lines"),
        F.coalesce(F.size("drops"), F.lit(0)).cast("long").alias("n_dropped"),
    )


def _without(lines: Column, drops: Column) -> Column:
    """The lines, joined again, but for those at the sorted positions ``drops``: the runs between them, in order."""

    def runs(all_lines: Column) -> Column:
        before = F.concat(F.array(F.lit(-1)), drops)
        after = F.concat(drops, F.array(F.size(all_lines)))
        return F.array_join(F.flatten(F.zip_with(before, after, lambda a, b: F.slice(all_lines, a + 2, b - a - 1))), "\n")

    # As a lambda's argument the lines are split once, not once for each run.
    return F.transform(F.array(lines), runs)[0]
