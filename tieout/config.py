"""Run parameters: conversion window, tolerances and rule profile.

Tolerances are exact decimals, never floats: a price that differs by exactly
the tolerance passes, which only holds in decimal arithmetic.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field, replace
from decimal import Decimal


@dataclass(frozen=True)
class ReconConfig:
    """Frozen parameters of one reconciliation run.

    ``start``/``end`` bound ``trade_date`` on each side, both ends included.
    ``price_tol`` and ``gross_tol`` are absolute differences allowed before a
    price or gross break is raised.  ``profile`` selects the rule list.
    """

    start: dt.date = dt.date(2026, 1, 1)
    end: dt.date = dt.date(2026, 1, 31)
    price_tol: Decimal = Decimal("0.0001")
    gross_tol: Decimal = Decimal("1.00")
    profile: str = "standard"
    # Optional controls, off by default so the standard result is unchanged.
    currency_check: bool = False
    options: dict = field(default_factory=dict, compare=False, hash=False)

    def with_(self, **kw) -> "ReconConfig":
        return replace(self, **kw)


STANDARD = ReconConfig()
COMPACT = ReconConfig(profile="compact")
