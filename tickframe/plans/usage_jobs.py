"""Jobs over the API request log: entitlements, rate limits, credits, rates and billing."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tickframe.operators import tiers, usage
from tickframe.session import run_dir
from tickframe.tables import read_table


def resolved_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    return usage.resolve_entitlements(
        read_table(spark, base_dir, "api_requests"),
        read_table(spark, base_dir, "api_keys"),
        read_table(spark, base_dir, "user_subscriptions"),
        read_table(spark, base_dir, "subscription_tiers"),
    )


def resolve_entitlements(spark: SparkSession, base_dir: str) -> DataFrame:
    return resolved_requests(spark, base_dir)


def rate_limit_replay(spark: SparkSession, base_dir: str) -> DataFrame:
    return usage.rate_limit_replay(resolved_requests(spark, base_dir), "1 second")


def credit_ledger(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ledger; every user's closing balance is also written as a table beside the run."""
    ledger = usage.credit_ledger(resolved_requests(spark, base_dir), "1 second")
    usage.closing_balances(ledger).write.mode("overwrite").parquet(os.path.join(run_dir(spark, "balances"), "closing"))
    return ledger


def request_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    resolved = resolved_requests(spark, base_dir)
    ledger = usage.credit_ledger(resolved, "1 second")
    return usage.request_rates(usage.final_statuses(resolved, ledger), "1 minute")


def usage_billing_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    return usage.usage_billing_daily(usage.credit_ledger(resolved_requests(spark, base_dir), "1 second"))


def tier_what_if(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many of each user's requests every subscription tier would throttle."""
    return tiers.tier_what_if(resolved_requests(spark, base_dir), read_table(spark, base_dir, "subscription_tiers"))


RESOLVE_ENTITLEMENTS_SQL = """
WITH k AS (SELECT key_hash, arg_min(user_id, id) AS user_id FROM api_keys WHERE is_active GROUP BY key_hash),
s AS (SELECT user_id, arg_max(tier_id, (tier_id, credits_remaining)) AS tier_id,
             arg_max(credits_remaining, (tier_id, credits_remaining)) AS credits_remaining
      FROM user_subscriptions GROUP BY user_id),
e AS (SELECT k.key_hash, k.user_id, s.tier_id, coalesce(t.rate_limit_per_second, 10) AS rate_limit, s.credits_remaining,
             coalesce(t.ds_mode_enabled, false) AS ds_mode_enabled
      FROM k JOIN s USING (user_id) JOIN subscription_tiers t ON t.id = s.tier_id)
SELECT r.sequence, r.timestamp, r.endpoint, e.user_id, e.tier_id, e.rate_limit, e.credits_remaining, e.ds_mode_enabled,
       CASE WHEN e.user_id IS NULL THEN 401 WHEN r.endpoint = '/v1/ws/ds' AND NOT e.ds_mode_enabled THEN 403 ELSE 200 END AS status
FROM api_requests r LEFT JOIN e ON e.key_hash = sha256(r.api_key)
"""


def route_subscriptions(spark: SparkSession, base_dir: str) -> DataFrame:
    from tickframe.operators import subscriptions

    return subscriptions.route_subscriptions(read_table(spark, base_dir, "api_requests"), read_table(spark, base_dir, "trade_ticks"))


def api_key_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """How each API key is used, above all after it expired or was switched off."""
    return usage.api_key_audit(read_table(spark, base_dir, "api_keys"), read_table(spark, base_dir, "api_requests"))


API_KEY_AUDIT_SQL = """
WITH r AS (SELECT sequence, any_value(sha256(api_key)) AS key_hash, any_value(timestamp) AS used_at
           FROM api_requests WHERE api_key IS NOT NULL GROUP BY sequence)
SELECT id, user_id, is_active, expires_at, count(r.sequence) AS requests, max(used_at) AS last_used_at,
       count(*) FILTER (used_at >= expires_at) AS expired_requests,
       count(*) FILTER (used_at >= expires_at) > 0 OR (NOT is_active AND count(r.sequence) > 0) AS in_use_after_end
FROM api_keys LEFT JOIN r USING (key_hash) GROUP BY id, user_id, is_active, expires_at
"""
