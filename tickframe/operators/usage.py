"""API usage analytics over the gateway request log.

``resolve_entitlements`` joins each request to its key, subscription and
tier. Rate limiting and credit charging are replays of per-user sequential
rules; they run as Spark jobs like this:

* each user's requests are cut into chunks at gaps of at least one
  window (see :mod:`tickframe.operators.chunks`); the sliding-window limiter
  restarts empty at such a gap, so chunks are independent;
* chunks are hash-partitioned, sorted inside partitions, and folded by
  ``mapInPandas``, which streams each sorted partition through and keeps
  only the admitted times of the current window (at most ``rate_limit``
  values), so no group is ever collected;
* credits: while a user's balance stays at least 1, the admitted set is
  exactly the rate limiter's, and the balance is a closed form of prefix
  sums of admitted costs. Prefix sums across chunks come from per-chunk
  totals. Only the chunk in which the balance reaches zero is folded a
  second time, because after that point requests stop taking slots.
"""

from __future__ import annotations

from collections import deque

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickframe.functions.timeutil import interval_micros, window_start
from tickframe.operators.chunks import gap_chunks
from tickframe.session import checkpoint_root, ship_package
from tickframe.sources.symbols import bounded_broadcast

# The bootstrap administrator: never limited or charged.
EXEMPT_USER = "00000000-0000-0000-0000-000000000000"
# Endpoints that cost 10 credits on top of the 1 every admitted request costs.
EXPENSIVE_ENDPOINTS = ("/v1/trades/historical", "/v1/mcp")
DIRECT_STREAM_ENDPOINT = "/v1/ws/ds"
DEFAULT_RATE_LIMIT = 10
BASE_COST = 1
EXTRA_COST = 10

RESOLVED_COLUMNS = [
    "sequence", "timestamp", "endpoint", "user_id", "tier_id", "rate_limit", "credits_remaining",
    "ds_mode_enabled", "status",
]


def entitlements(keys: DataFrame, subscriptions: DataFrame, tiers: DataFrame) -> DataFrame:
    """Key hash to user, tier, rate limit, opening credits and direct-stream right."""
    active = keys.filter(F.col("is_active")).groupBy("key_hash").agg(F.min_by("user_id", F.col("id")).alias("user_id"))
    sub = subscriptions.groupBy("user_id").agg(
        F.max_by(F.struct("tier_id", "credits_remaining"), F.struct("tier_id", "credits_remaining")).alias("_s")
    ).select("user_id", F.col("_s.tier_id").alias("tier_id"), F.col("_s.credits_remaining").alias("credits_remaining"))
    tier = bounded_broadcast(tiers.select(F.col("id").alias("tier_id"), "rate_limit_per_second", "ds_mode_enabled"))
    ent = active.join(sub, "user_id", "inner").join(tier, "tier_id", "inner")
    return ent.select(
        "key_hash",
        "user_id",
        "tier_id",
        F.coalesce("rate_limit_per_second", F.lit(DEFAULT_RATE_LIMIT)).alias("rate_limit"),
        "credits_remaining",
        F.coalesce("ds_mode_enabled", F.lit(False)).alias("ds_mode_enabled"),
    )


def resolve_entitlements(
    requests: DataFrame, keys: DataFrame, subscriptions: DataFrame, tiers: DataFrame, keep: tuple[str, ...] = ()
) -> DataFrame:
    """Every request with its user and tier; status 401 unresolved, 403 direct stream without the right, else 200.

    ``keep`` names extra request columns to carry through.
    """
    ent = entitlements(keys, subscriptions, tiers)
    r = requests.withColumn("key_hash", F.sha2(F.col("api_key"), 256))
    j = r.join(ent, "key_hash", "left")
    status = (
        F.when(F.col("user_id").isNull(), F.lit(401))
        .when((F.col("endpoint") == DIRECT_STREAM_ENDPOINT) & ~F.col("ds_mode_enabled"), F.lit(403))
        .otherwise(F.lit(200))
    )
    return j.select(*RESOLVED_COLUMNS[:-1], status.alias("status"), *keep)


FOLD_FIELDS = [
    T.StructField("_admitted", T.BooleanType()),
    T.StructField("_in_window", T.LongType()),
    T.StructField("_pos", T.LongType()),
    T.StructField("_acnt", T.LongType()),
    T.StructField("_asum", T.LongType()),
]


def _limiter(window_us: int):
    """Fold over sorted partitions: admit while fewer than rate_limit admitted in (t - window, t]."""

    def run(batches):
        current = None
        admitted_times: deque = deque()
        pos = acnt = asum = 0
        for pdf in batches:
            n = len(pdf)
            users = pdf["user_id"].to_numpy()
            chunks = pdf["_chunk"].to_numpy()
            ts = pdf["_us"].to_numpy()
            limits = pdf["rate_limit"].to_numpy()
            costs = pdf["_cost"].to_numpy()
            admitted = np.zeros(n, dtype=bool)
            in_window = np.zeros(n, dtype=np.int64)
            positions = np.zeros(n, dtype=np.int64)
            counts = np.zeros(n, dtype=np.int64)
            sums = np.zeros(n, dtype=np.int64)
            for i in range(n):
                key = (users[i], chunks[i])
                if key != current:
                    current = key
                    admitted_times.clear()
                    pos = acnt = asum = 0
                t = ts[i]
                while admitted_times and admitted_times[0] <= t - window_us:
                    admitted_times.popleft()
                c = len(admitted_times)
                in_window[i] = c
                pos += 1
                positions[i] = pos
                if c < limits[i]:
                    admitted[i] = True
                    admitted_times.append(t)
                    acnt += 1
                    asum += int(costs[i])
                counts[i] = acnt
                sums[i] = asum
            yield pdf.assign(_admitted=admitted, _in_window=in_window, _pos=positions, _acnt=counts, _asum=sums)

    return run


def _fold_chunks(df: DataFrame, window_us: int) -> DataFrame:
    """Run the limiter over every (user, chunk), in (timestamp, sequence) order."""
    ship_package(df.sparkSession)
    schema = T.StructType(df.schema.fields + FOLD_FIELDS)
    ordered = df.repartition("user_id", "_chunk").sortWithinPartitions("user_id", "_chunk", "_us", "sequence")
    return ordered.mapInPandas(_limiter(window_us), schema)


def _prepared(resolved: DataFrame, window: str):
    window_us = interval_micros(window)
    r = resolved.filter(F.col("status") != 401)
    exempt = r.filter(F.col("user_id") == EXEMPT_USER)
    limited = r.filter(F.col("user_id") != EXEMPT_USER)
    cost = F.when(F.col("endpoint").isin(*EXPENSIVE_ENDPOINTS), F.lit(BASE_COST + EXTRA_COST)).otherwise(F.lit(BASE_COST))
    limited = limited.withColumn("_cost", cost.cast("long"))
    limited = gap_chunks(limited, ["user_id"], "timestamp", ["sequence"], window_us)
    return exempt, _fold_chunks(limited, window_us), window_us


def rate_limit_replay(resolved: DataFrame, window: str = "1 second") -> DataFrame:
    """Per user, admit a request when fewer than rate_limit admitted requests lie in (t - window, t]."""
    exempt, folded, _ = _prepared(resolved, window)
    out = folded.select(
        "sequence",
        "user_id",
        "timestamp",
        F.when(F.col("_admitted"), F.col("status")).otherwise(F.lit(429)).alias("status"),
        F.when(F.col("_admitted"), F.col("rate_limit") - F.col("_in_window") - 1).cast("int").alias("remaining"),
    )
    ex = exempt.select("sequence", "user_id", "timestamp", "status", F.lit(None).cast("int").alias("remaining"))
    return out.unionByName(ex)


def _zero_chunk_recheck(window_us: int):
    """In the chunk where the balance reaches zero, later requests take no slot: recount slots."""

    def run(batches):
        current = None
        slots: deque = deque()
        for pdf in batches:
            n = len(pdf)
            users = pdf["user_id"].to_numpy()
            ts = pdf["_us"].to_numpy()
            limits = pdf["rate_limit"].to_numpy()
            takes = pdf["_slot"].to_numpy()
            after = pdf["_after_zero"].to_numpy()
            throttled = np.zeros(n, dtype=bool)
            for i in range(n):
                if users[i] != current:
                    current = users[i]
                    slots.clear()
                t = ts[i]
                while slots and slots[0] <= t - window_us:
                    slots.popleft()
                if after[i]:
                    throttled[i] = len(slots) >= limits[i]
                elif takes[i]:
                    slots.append(t)
            yield pdf[["user_id", "_chunk", "_pos"]].assign(_throttled=throttled)

    return run


def credit_ledger(resolved: DataFrame, window: str = "1 second") -> DataFrame:
    """Rate limiting and credit charging replayed together per user.

    Returns sequence, user_id, timestamp, endpoint, status, charged and
    balance_after for every request with status other than 401.
    """
    exempt, folded, window_us = _prepared(resolved, window)
    checkpoint_root(folded.sparkSession)
    # The folded rows feed several branches below; a reliable checkpoint in
    # the shared folder computes them once and cuts the lineage.
    folded = folded.withColumn("_b0", F.coalesce("credits_remaining", F.lit(0)).cast("long")).checkpoint()

    # Prefix sums across a user's chunks, from per-chunk totals.
    totals = folded.groupBy("user_id", "_chunk").agg(F.max("_acnt").alias("_tc"), F.max("_asum").alias("_ts"))
    before = Window.partitionBy("user_id").orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.select(
        "user_id",
        "_chunk",
        F.coalesce(F.sum("_tc").over(before), F.lit(0)).alias("_oc"),
        F.coalesce(F.sum("_ts").over(before), F.lit(0)).alias("_os"),
    )
    rows = folded.join(totals, ["user_id", "_chunk"], "inner")
    rows = rows.withColumn("_a", F.col("_oc") + F.col("_acnt")).withColumn("_s", F.col("_os") + F.col("_asum"))

    # m: first admitted request whose balance before is at most 10 (from then on
    # every admitted request costs 1); z = m + that balance: the zero point.
    low = F.col("_admitted") & ((F.col("_b0") - (F.col("_s") - F.col("_cost"))) <= F.lit(EXTRA_COST))
    marks = rows.filter(low).groupBy("user_id").agg(
        F.min("_a").alias("_m"), F.min_by(F.col("_b0") - (F.col("_s") - F.col("_cost")), F.col("_a")).alias("_bm")
    )
    marks = marks.withColumn("_z", F.col("_m") + F.greatest(F.col("_bm"), F.lit(0)))
    rows = rows.join(marks, "user_id", "left")
    big = F.lit(2**62)
    m = F.coalesce("_m", big)
    z = F.coalesce("_z", big)
    a = F.col("_a")

    balance = (
        F.when(a < m, F.col("_b0") - F.col("_s"))
        .when(a < z, F.col("_bm") - (a - m + 1))
        .otherwise(F.least(F.col("_b0"), F.lit(0)))
    )
    rows = rows.withColumn("_balance", balance).checkpoint()

    # The chunk holding the zero point: recount slots for throttled requests after it.
    zero_chunk = rows.filter(F.col("_admitted") & (a == z)).select("user_id", F.col("_chunk").alias("_zc"))
    in_zero = rows.join(zero_chunk, "user_id", "inner").filter(F.col("_chunk") == F.col("_zc"))
    in_zero = in_zero.withColumn("_slot", F.col("_admitted") & (a < z)).withColumn(
        "_after_zero", ~F.col("_admitted") & (a >= z)
    )
    ship_package(rows.sparkSession)
    recheck_schema = "user_id string, _chunk bigint, _pos bigint, _throttled boolean"
    recheck = (
        in_zero.select("user_id", "_chunk", "_pos", "_us", "rate_limit", "_slot", "_after_zero")
        .repartition("user_id", "_chunk")
        .sortWithinPartitions("user_id", "_chunk", "_pos")
        .mapInPandas(_zero_chunk_recheck(window_us), recheck_schema)
        .filter(F.col("_throttled"))
    )
    rows = rows.join(recheck, ["user_id", "_chunk", "_pos"], "left")

    expensive = F.col("endpoint").isin(*EXPENSIVE_ENDPOINTS)
    admitted = F.col("_admitted")
    status = (
        F.when(admitted & (a < m), F.col("status"))
        .when(admitted & (a < z), F.when(expensive, F.lit(402)).otherwise(F.col("status")))
        .when(admitted, F.lit(402))
        .when(a < z, F.lit(429))
        .when(F.coalesce("_throttled", F.lit(False)), F.lit(429))
        .otherwise(F.lit(402))
    )
    charged = (
        F.when(admitted & (a < m), F.col("_cost"))
        .when(admitted & (a < z), F.lit(BASE_COST))
        .otherwise(F.lit(0))
    )
    out = rows.select(
        "sequence",
        "user_id",
        "timestamp",
        "endpoint",
        status.cast("int").alias("status"),
        charged.cast("int").alias("charged"),
        F.col("_balance").cast("int").alias("balance_after"),
    )
    ex = exempt.select(
        "sequence",
        "user_id",
        "timestamp",
        "endpoint",
        "status",
        F.lit(0).alias("charged"),
        F.coalesce("credits_remaining", F.lit(0)).cast("int").alias("balance_after"),
    )
    return out.unionByName(ex)


def closing_balances(ledger: DataFrame) -> DataFrame:
    """Each user's balance after their last request (latest time, then sequence; ties take the lower balance)."""
    last = F.struct("timestamp", "sequence", (-F.col("balance_after")).alias("_nb"))
    return ledger.groupBy("user_id").agg(F.max_by("balance_after", last).alias("closing_balance"))


def final_statuses(resolved: DataFrame, ledger: DataFrame) -> DataFrame:
    """Every request with its final status: 401 from resolution, otherwise the ledger's."""
    unauth = resolved.filter(F.col("status") == 401).select("timestamp", "status")
    return unauth.unionByName(ledger.select("timestamp", "status"))


def request_rates(statuses: DataFrame, interval: str = "1 minute") -> DataFrame:
    """Requests and requests per second by status per epoch-aligned window."""
    seconds = interval_micros(interval) / 1_000_000
    g = statuses.groupBy(window_start("timestamp", interval).alias("window_start"), "status").agg(
        F.count(F.lit(1)).alias("requests")
    )
    return g.withColumn("per_second", F.col("requests") / F.lit(float(seconds)))


def usage_billing_daily(ledger: DataFrame) -> DataFrame:
    """Per user and UTC day: requests by outcome, credits spent and closing balance."""
    last = F.struct("timestamp", "sequence", (-F.col("balance_after")).alias("_nb"))
    s = F.col("status")
    return ledger.groupBy("user_id", F.to_date("timestamp").alias("day")).agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(s == 200).alias("ok"),
        F.count_if(s == 429).alias("throttled"),
        F.count_if(s == 402).alias("unpaid"),
        F.count_if(s == 403).alias("refused"),
        F.sum("charged").cast("bigint").alias("credits_spent"),
        F.max_by("balance_after", last).alias("closing_balance"),
    )


def api_key_audit(keys: DataFrame, requests: DataFrame) -> DataFrame:
    """Every API key with its use: number of requests, the latest, and those since the key expired.

    ``in_use_after_end`` marks keys that were used after they expired, or that
    are switched off and were used at all. Log rows with one ``sequence`` are one
    request.
    """
    log = requests.where("api_key is not null").select(F.sha2("api_key", 256).alias("key_hash"), "sequence", "timestamp")
    log = log.dropDuplicates(["sequence"])
    ends = keys.select("key_hash", "expires_at").distinct()
    expired = F.count_if(F.col("timestamp") >= F.col("expires_at")).alias("expired_requests")
    counts = [F.count("*").alias("requests"), F.max("timestamp").alias("last_used_at"), expired]
    used = log.join(ends, "key_hash").groupBy(F.col("key_hash").alias("_hash"), F.col("expires_at").alias("_end")).agg(*counts)
    same = (F.col("key_hash") == F.col("_hash")) & F.col("expires_at").eqNullSafe(F.col("_end"))
    found = keys.join(used, same, "left").withColumns({name: F.coalesce(name, F.lit(0)) for name in ("requests", "expired_requests")})
    after_end = (F.col("expired_requests") > 0) | (~F.col("is_active") & (F.col("requests") > 0))
    return found.select(
        "id", "user_id", "is_active", "expires_at", "requests", "last_used_at", "expired_requests", after_end.alias("in_use_after_end")
    )
