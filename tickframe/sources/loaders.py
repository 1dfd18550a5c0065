"""Loaders for normalized topics: trades, one-minute bars, risk metrics, line protocol, packets.

They read landed messages the way the topic-to-table loader reads them:
a missing number defaults to 0.0, an explicit null or non-numeric text
skips the message, and a missing or unparseable time falls back to
``as_of``. All parsing is JSON variant and regex expressions; nothing
shuffles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickframe.functions import parsing as P
from tickframe.functions.timeutil import ts_lit

RAW_TRADES_TOPIC = "market_data_raw"
BARS_TOPIC = "ohlcv_1m"
METRICS_TOPIC = "metrics_derived"
SENTIMENT_TOPIC = "sentiment_ilp"

BAR_FIELDS = ("open", "high", "low", "close", "volume")
RISK_FIELDS = ("volatility", "liquidity", "rsi", "cvar_95")


def _objects(messages: DataFrame, topic: str) -> DataFrame:
    m = messages.filter(F.col("topic") == F.lit(topic)).select(
        "msg_id", "received_at", P.parse_json("payload").alias("v")
    )
    return m.filter(P.is_object(F.col("v")))


def _symbol(v):
    x = P.field(v, "symbol_id")
    return F.when(x.isNull(), F.lit("UNKNOWN")).otherwise(F.try_variant_get(x, "$", "string"))


def _with_numbers(df: DataFrame, names) -> DataFrame:
    ok = F.lit(True)
    for n in names:
        df = df.withColumn(f"_{n}", P.loader_number(F.col("v"), n, 0.0))
        ok = ok & F.col(f"_{n}.ok")
    return df.filter(ok)


def trade_messages(messages: DataFrame, as_of, topic: str = RAW_TRADES_TOPIC) -> DataFrame:
    """Normalized trade messages of a topic to stored trade rows (with ``msg_id`` and ``parsed``).

    ``parsed`` tells whether the time was read from the message rather than
    defaulted to ``as_of``.
    """
    m = _objects(messages, topic)
    m = _with_numbers(m, ("price", "quantity")).withColumn("_ts", P.parse_time(P.json_string(F.col("v"), "time_exchange"), P.ISO_ANY))
    return m.select(
        "msg_id",
        _symbol(F.col("v")).alias("symbol"),
        F.col("_price.value").alias("price"),
        F.col("_quantity.value").alias("quantity"),
        F.coalesce(F.col("_ts"), ts_lit(as_of)).alias("timestamp"),
        P.json_integer(F.col("v"), "sequence").alias("sequence"),
        F.col("_ts").isNotNull().alias("parsed"),
    )


def load_trade_messages(messages: DataFrame, as_of, topic: str = RAW_TRADES_TOPIC) -> DataFrame:
    return trade_messages(messages, as_of, topic).drop("msg_id", "parsed")


def parse_bar_time(v):
    """window_end of a bar message: ISO-8601 with a zone, or plain UTC text; null otherwise."""
    text = P.json_string(v, "window_end")
    return F.coalesce(P.parse_time(text, P.ISO_WITH_ZONE), P.parse_time(text, P.PLAIN_UTC))


def bar_messages(messages: DataFrame, as_of) -> DataFrame:
    """One-minute bar messages to ``ohlcv_1m`` rows (with ``msg_id``, ``received_at`` and ``parsed``).

    ``parsed`` tells whether window_end was read from the message rather
    than defaulted to ``as_of``.
    """
    m = _objects(messages, BARS_TOPIC)
    m = _with_numbers(m, BAR_FIELDS).withColumn("_ts", parse_bar_time(F.col("v")))
    return m.select(
        "msg_id",
        "received_at",
        _symbol(F.col("v")).alias("symbol"),
        *[F.col(f"_{n}.value").alias(n) for n in BAR_FIELDS],
        F.coalesce(F.col("_ts"), ts_lit(as_of)).alias("timestamp"),
        F.col("_ts").isNotNull().alias("parsed"),
    )


def load_bar_messages(messages: DataFrame, as_of) -> DataFrame:
    return bar_messages(messages, as_of).select("symbol", *BAR_FIELDS, "timestamp")


def risk_messages(messages: DataFrame, as_of) -> DataFrame:
    """Derived risk-metric messages to ``market_risk`` rows (with ``msg_id``)."""
    m = _objects(messages, METRICS_TOPIC)
    m = _with_numbers(m, RISK_FIELDS)
    return m.select(
        "msg_id",
        _symbol(F.col("v")).alias("symbol"),
        *[F.col(f"_{n}.value").alias(n) for n in RISK_FIELDS],
        F.coalesce(parse_bar_time(F.col("v")), ts_lit(as_of)).alias("timestamp"),
    )


def load_risk_messages(messages: DataFrame, as_of) -> DataFrame:
    return risk_messages(messages, as_of).drop("msg_id")


def _kv(pairs, key: str):
    """Value of the first ``key=value`` element of an array of such texts, or null."""
    hit = F.filter(pairs, lambda x: F.substring_index(x, "=", 1) == F.lit(key))
    return F.regexp_extract(F.try_element_at(hit, F.lit(1)), r"^[^=]*=(.*)$", 1)


def sentiment_lines(lines: DataFrame, measurement: str = "sentiment") -> DataFrame:
    """Line-protocol text ``name,tag=v,... field=v,... ns`` to sentiment rows (keeps ``msg_id``).

    A line needs exactly three space-separated parts, an integer epoch in
    nanoseconds and numeric field values; other lines are dropped.
    """
    parts = F.split(F.col("payload"), " ")
    m = lines.select("msg_id", parts.alias("_parts")).filter(F.size("_parts") == 3)
    head = F.split(F.try_element_at("_parts", F.lit(1)), ",")
    fields = F.split(F.try_element_at("_parts", F.lit(2)), ",")
    m = m.select(
        "msg_id",
        F.try_element_at(head, F.lit(1)).alias("_measurement"),
        F.slice(head, F.lit(2), F.size(head)).alias("_tags"),
        fields.alias("_fields"),
        F.try_element_at("_parts", F.lit(3)).alias("_ns"),
    )
    numeric = F.forall(
        "_fields", lambda f: (F.instr(f, "=") > 0) & F.substring(f, F.instr(f, "=") + 1, F.length(f)).rlike(P.STRICT_FLOAT)
    )
    m = m.filter(
        (F.col("_measurement") == F.lit(measurement)) & F.col("_ns").rlike(P.INTEGER_TEXT) & numeric
    )
    ns = F.col("_ns").try_cast("bigint")
    m = m.filter(ns.isNotNull())
    return m.select(
        "msg_id",
        F.timestamp_micros(F.expr("try_cast(_ns AS BIGINT) div 1000")).alias("timestamp"),
        _kv(F.col("_tags"), "symbol").alias("symbol"),
        _kv(F.col("_tags"), "source").alias("source"),
        _kv(F.col("_fields"), "sentiment_score").try_cast("double").alias("sentiment_score"),
        _kv(F.col("_fields"), "impact_score").try_cast("double").alias("impact_score"),
    )


def load_sentiment_lines(messages: DataFrame) -> DataFrame:
    m = messages.filter((F.col("topic") == F.lit(SENTIMENT_TOPIC)) & F.col("payload").isNotNull())
    return sentiment_lines(m).drop("msg_id")


def project_packets(messages: DataFrame) -> DataFrame:
    """Normalized trade messages to the compact direct-feed packet record."""
    m = _objects(messages, RAW_TRADES_TOPIC)
    v = F.col("v")

    def number(name):
        x = P.field(v, name)
        return F.coalesce(F.when(P.is_number_kind(x), F.try_variant_get(x, "$", "double")), F.lit(0.0))

    def micros(name):
        return F.coalesce(F.unix_micros(P.parse_time(P.json_string(v, name), P.ISO_ANY)), F.lit(0)).cast("bigint")

    return m.select(
        "msg_id",
        F.coalesce(P.json_string(v, "symbol_id"), F.lit("UNKNOWN")).alias("symbol"),
        number("price").alias("price"),
        number("quantity").alias("quantity"),
        F.coalesce(P.json_integer(v, "E"), F.lit(0)).cast("bigint").alias("timestamp"),
        F.lit(False).alias("is_snapshot"),
        F.lit(0).cast("bigint").alias("sequence_id"),
        micros("time_exchange").alias("time_exchange"),
        micros("time_ingest").alias("time_ingest"),
    )
