"""Declared schemas of every table the jobs read or write.

Reads never infer a schema: each input is read with the struct declared
here, so a drifting upstream file fails loudly instead of silently changing
column types.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)

MARKETS = T.StructType(
    [
        T.StructField("market_id", T.IntegerType()),
        T.StructField("market_code", T.StringType()),
        T.StructField("market_name", T.StringType()),
        T.StructField("currency_code", T.StringType()),
        T.StructField("utc_offset_minutes", T.IntegerType()),
        T.StructField("msisdn_prefix", T.StringType()),
        T.StructField("low_balance_threshold", MONEY),
        T.StructField("launched_on", T.DateType()),
    ]
)

PROCESS_TOKENS = T.StructType(
    [
        T.StructField("token", T.StringType()),
        T.StructField("process_key", T.StringType()),
    ]
)

SNAPSHOT_COLUMNS = T.StructType(
    [
        T.StructField("market_id", T.IntegerType()),
        T.StructField("msisdn", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("balance", MONEY),
        T.StructField("plan_code", T.StringType()),
        T.StructField("activation_date", T.DateType()),
    ]
)

SUBSCRIBER_SNAPSHOTS = T.StructType(
    [T.StructField("snapshot_date", T.DateType())] + SNAPSHOT_COLUMNS.fields
)

_EVENT_HEAD = [
    T.StructField("event_id", T.LongType()),
    T.StructField("market_id", T.IntegerType()),
    T.StructField("msisdn", T.StringType()),
    T.StructField("event_ts", T.TimestampNTZType()),
]
_DELIVERY = T.StructField("delivery_date", T.DateType())

TOPUP_COLUMNS = T.StructType(
    _EVENT_HEAD
    + [
        T.StructField("amount", MONEY),
        T.StructField("channel", T.StringType()),
    ]
)

PACK_COLUMNS = T.StructType(
    _EVENT_HEAD
    + [
        T.StructField("pack_type", T.StringType()),
        T.StructField("pack_name", T.StringType()),
        T.StructField("validity_days", T.IntegerType()),
        T.StructField("qty", T.LongType()),
        T.StructField("amount", MONEY),
    ]
)

ADJUSTMENT_COLUMNS = T.StructType(
    _EVENT_HEAD
    + [
        T.StructField("amount", MONEY),
        T.StructField("reason_code", T.StringType()),
        T.StructField("reason_text", T.StringType()),
    ]
)

LOW_BALANCE_COLUMNS = T.StructType(
    _EVENT_HEAD
    + [
        T.StructField("balance", MONEY),
        T.StructField("threshold", MONEY),
        T.StructField("notify_channel", T.StringType()),
    ]
)


def with_delivery(columns: T.StructType) -> T.StructType:
    """A feed's file columns plus the ``delivery_date`` of the file."""
    return T.StructType(list(columns.fields) + [_DELIVERY])


TOPUP_EVENTS = with_delivery(TOPUP_COLUMNS)
PACK_PURCHASES = with_delivery(PACK_COLUMNS)
ADJUSTMENT_EVENTS = with_delivery(ADJUSTMENT_COLUMNS)
LOW_BALANCE_EVENTS = with_delivery(LOW_BALANCE_COLUMNS)

# Feed name -> columns of its delivered file (without delivery_date).
FEED_COLUMNS = {
    "topup": TOPUP_COLUMNS,
    "pack": PACK_COLUMNS,
    "adjustment": ADJUSTMENT_COLUMNS,
    "low_balance": LOW_BALANCE_COLUMNS,
}

# Table name -> declared schema, for every input table the jobs read.
TABLES = {
    "markets": MARKETS,
    "process_tokens": PROCESS_TOKENS,
    "subscriber_snapshots": SUBSCRIBER_SNAPSHOTS,
    "snapshot_archive": SUBSCRIBER_SNAPSHOTS,
    "topup_events": TOPUP_EVENTS,
    "pack_purchases": PACK_PURCHASES,
    "adjustment_events": ADJUSTMENT_EVENTS,
    "low_balance_events": LOW_BALANCE_EVENTS,
}

RECHARGE_DAILY = T.StructType(
    [
        T.StructField("market_id", T.IntegerType()),
        T.StructField("msisdn", T.StringType()),
        T.StructField("week_end", T.DateType()),
        T.StructField("weekday", T.IntegerType()),
        T.StructField("activity_date", T.DateType()),
        T.StructField("qty", T.LongType()),
        T.StructField("amount", MONEY),
    ]
)

PACK_DAILY = T.StructType(
    [
        T.StructField("market_id", T.IntegerType()),
        T.StructField("msisdn", T.StringType()),
        T.StructField("week_end", T.DateType()),
        T.StructField("activity_date", T.DateType()),
        T.StructField("pack_type", T.StringType()),
        T.StructField("qty", T.LongType()),
        T.StructField("amount", MONEY),
    ]
)

TOKENS = PROCESS_TOKENS

CALENDAR = T.StructType(
    [
        T.StructField("week_start", T.DateType()),
        T.StructField("week_end", T.DateType()),
        T.StructField("last_monthly_date", T.DateType()),
        T.StructField("status", T.StringType()),
    ]
)

POPULATION = T.StructType(
    [
        T.StructField("market_id", T.IntegerType()),
        T.StructField("msisdn", T.StringType()),
        T.StructField("week_end", T.DateType()),
    ]
)

AUDIT = T.StructType(
    [
        T.StructField("feed", T.StringType()),
        T.StructField("file_date", T.DateType()),
        T.StructField("status", T.StringType()),
        T.StructField("row_count", T.LongType()),
        T.StructField("run_id", T.StringType()),
        T.StructField("run_ts", T.TimestampType()),
    ]
)

WEEKDAYS = ("mon", "tue", "wed", "thu", "fri", "sat", "sun")

# Pack types that get their own feature cells, in output order.
LISTED_PACK_TYPES = ("DATA", "VOICE", "VOICEDATA", "VOICESMSDATA")

RECHARGE_FEATURES = (
    ["rech_qty", "rech_amount", "rech_avg_qty", "rech_avg_amount"]
    + [f"rech_qty_{d}" for d in WEEKDAYS]
    + [f"rech_amount_{d}" for d in WEEKDAYS]
    + ["rech_last_date"]
    + [
        f"rech_{m}_x{b}"
        for b in (1, 2, 3)
        for m in ("avg_qty", "avg_amount", "ticket")
    ]
)

PACK_FEATURES = (
    ["pack_qty", "pack_amount", "pack_avg_qty", "pack_avg_amount"]
    + [
        f"pack_{m}_{t.lower()}"
        for t in LISTED_PACK_TYPES
        for m in ("qty", "amount")
    ]
    + ["pack_last_date"]
)
