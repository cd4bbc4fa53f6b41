"""Column-level helpers: diagnostic text, status normalisation, identities."""
