"""Identity of a break across runs: its code and both trade ids, two NULLs being equal."""

IDENTITY = ["break_code", "source_trade_id", "target_trade_id"]
