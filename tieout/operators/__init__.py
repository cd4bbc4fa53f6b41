"""DataFrame operators of the reconciliation: filters, lookups, matches, rules."""
