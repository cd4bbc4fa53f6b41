"""Declared schemas of every input and output table.

Reads always apply these schemas, so a file with a drifting type fails or is
cast on load instead of changing the meaning of a comparison downstream.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, D, TS = T.StringType(), T.DateType(), T.TimestampNTZType()
QTY, PRICE, GROSS = T.DecimalType(20, 6), T.DecimalType(20, 10), T.DecimalType(20, 2)
L = T.LongType()


def _struct(*cols) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


_TRADE_BODY = [
    ("trade_date", D), ("settle_date", D), ("account_id", S), ("security_id", S),
    ("side", S), ("quantity", QTY), ("price", PRICE), ("gross_amount", GROSS),
    ("currency", S), ("trader", S), ("status", S), ("created_ts", TS),
    ("extract_date", D),
]

SOURCE_TRADES = _struct(("source_trade_id", S), *_TRADE_BODY)
TARGET_TRADES = _struct(("target_trade_id", S), ("legacy_trade_id", S), *_TRADE_BODY)
ACCOUNT_MAP = _struct(("source_account_id", S), ("target_account_id", S))
SECURITY_MAP = _struct(("source_security_id", S), ("target_security_id", S))
BREAK_TAXONOMY = _struct(("break_code", S), ("severity", S), ("owner_team", S), ("description", S))
RECON_BREAKS = _struct(
    ("break_id", L), ("break_code", S), ("object_type", S), ("source_trade_id", S),
    ("target_trade_id", S), ("detected_at", TS), ("status", S), ("details", S),
)
BREAK_STATUS_EVENTS = _struct(("event_id", L), ("break_id", L), ("event_ts", TS), ("status", S), ("changed_by", S))
BREAK_WAIVERS = _struct(
    ("waiver_id", L), ("break_id", L), ("approver", S), ("evidence_ref", S), ("approved_ts", TS), ("reason", S),
)
BREAK_EVIDENCE = _struct(("evidence_id", L), ("break_id", L), ("item", S), ("note", S), ("recorded_ts", TS))
RECON_DAILY_SUMMARY = _struct(
    ("as_of_date", D), ("break_code", S), ("severity", S), ("owner_team", S),
    ("break_count", L), ("open_count", L), ("closed_count", L),
)
TRADE_EXCLUSIONS = _struct(("source_trade_id", S), ("reason", S), ("approved_by", S), ("added_ts", TS))
QUANTITY_RULES = _struct(("source_security_id", S), ("quantity_tol", QTY), ("rule_note", S))

BREAKS = _struct(("break_code", S), ("source_trade_id", S), ("target_trade_id", S), ("details", S))

DECLARED = {
    "source_trades": SOURCE_TRADES,
    "target_trades": TARGET_TRADES,
    "account_map": ACCOUNT_MAP,
    "security_map": SECURITY_MAP,
    "break_taxonomy": BREAK_TAXONOMY,
    "recon_breaks": RECON_BREAKS,
    "break_status_events": BREAK_STATUS_EVENTS,
    "break_waivers": BREAK_WAIVERS,
    "break_evidence": BREAK_EVIDENCE,
    "recon_daily_summary": RECON_DAILY_SUMMARY,
    "trade_exclusions": TRADE_EXCLUSIONS,
    "quantity_rules": QUANTITY_RULES,
}

# Required (NOT NULL) columns of the loaded inputs, keyed by table.
REQUIRED = {
    "source_trades": ["source_trade_id", "trade_date", "account_id", "security_id", "side", "quantity"],
    "target_trades": ["target_trade_id", "trade_date", "account_id", "security_id", "side", "quantity"],
    "account_map": ["source_account_id", "target_account_id"],
    "security_map": ["source_security_id", "target_security_id"],
    "break_taxonomy": ["break_code", "severity", "owner_team", "description"],
}

# Primary key of each loaded input.
KEYS = {
    "source_trades": "source_trade_id",
    "target_trades": "target_trade_id",
    "account_map": "source_account_id",
    "security_map": "source_security_id",
    "break_taxonomy": "break_code",
}
