"""Typed readers and loaders for the reconciliation inputs."""
