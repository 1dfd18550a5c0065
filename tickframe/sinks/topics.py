"""Topic and archive sinks: JSON messages, line protocol, Parquet and JSON archives.

Each writer takes a batch DataFrame; the streaming jobs call the same
functions from ``foreachBatch`` or use the file sinks directly. Where a
broker connector is installed, ``write_messages`` accepts
``fmt="kafka"`` with its options; otherwise messages land as JSON lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# ISO-8601 UTC text keeping every microsecond digit.
ISO_MICROS = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

TRADE_ARCHIVE_CLEAN = ["symbol_id", "exchange", "event_type", "price", "quantity", "time_exchange", "time_ingest"]
TRADE_ARCHIVE_RAW = ["symbol_id", "price", "quantity", "time_exchange"]
BAR_COLUMNS = ["symbol_id", "window_end", "open", "high", "low", "close", "volume"]


def to_messages(df: DataFrame, key_col: str) -> DataFrame:
    """Rows as ``(key, value)`` messages: value is the row as a JSON object, nulls omitted."""
    value = F.to_json(F.struct(*df.columns), {"timestampFormat": ISO_MICROS})
    return df.select(F.col(key_col).cast("string").alias("key"), value.alias("value"))


def write_messages(messages: DataFrame, path: str | None = None, fmt: str = "json", options: dict | None = None) -> None:
    """Publish ``(key, value)`` messages: to a broker (``fmt="kafka"``) or as JSON lines under ``path``."""
    writer = messages.write.format(fmt).options(**(options or {}))
    if fmt == "kafka":
        writer.save()
    else:
        writer.mode("append").save(path)


def plain_decimal(x: Column) -> Column:
    """Shortest decimal text of a double that reads back as the same double, with no exponent."""
    s = x.cast("string")
    sign = F.when(s.startswith("-"), F.lit("-")).otherwise(F.lit(""))
    mant = F.regexp_replace(F.substring_index(s, "E", 1), "^-", "")
    exp = F.substring_index(s, "E", -1).cast("int")
    stripped = F.regexp_replace(F.regexp_replace(mant, r"\.", ""), "0+$", "")
    digits = F.when(stripped == "", F.lit("0")).otherwise(stripped)
    point = F.instr(mant, ".") - 1 + exp
    n = F.length(digits)
    e_form = (
        F.when(point <= 0, F.concat(sign, F.lit("0."), F.repeat(F.lit("0"), -point), digits))
        .when(point >= n, F.concat(sign, digits, F.repeat(F.lit("0"), point - n)))
        .otherwise(F.concat(sign, F.substr(digits, F.lit(1), point), F.lit("."), F.substr(digits, point + 1)))
    )
    special = F.isnan(x) | (x == F.lit(float("inf"))) | (x == F.lit(float("-inf")))
    return (
        F.when(x.isNull(), F.lit(None))
        .when(special, s)
        .when(F.instr(s, "E") > 0, e_form)
        .otherwise(F.regexp_replace(s, r"\.0$", ""))
    )


def line_protocol(trades: DataFrame, measurement: str = "trades") -> DataFrame:
    """One ``trades,symbol=S price=P,quantity=Q N`` line per trade; N is epoch nanoseconds."""
    t = trades.filter(F.col("time_exchange").isNotNull())
    nanos = (F.unix_micros("time_exchange").cast("decimal(38,0)") * F.lit(1000)).cast("decimal(38,0)").cast("string")
    line = F.concat(
        F.lit(f"{measurement},symbol="),
        F.col("symbol_id"),
        F.lit(" price="),
        plain_decimal(F.col("price")),
        F.lit(",quantity="),
        plain_decimal(F.col("quantity")),
        F.lit(" "),
        nanos,
    )
    return t.select(line.alias("line"))


def archive_parquet(df: DataFrame, path: str, mode: str = "append") -> None:
    """Snappy-compressed Parquet archive."""
    df.write.mode(mode).option("compression", "snappy").parquet(path)


def archive_json(df: DataFrame, path: str, mode: str = "append") -> None:
    """JSON-lines archive with ISO-8601 UTC times."""
    df.write.mode(mode).option("timestampFormat", ISO_MICROS).json(path)
