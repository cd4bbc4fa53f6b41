"""End-to-end plans: reconciliation runs, register upkeep, reports, sign-off."""
