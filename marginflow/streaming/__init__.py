"""Incremental refresh: keyed merges of re-delivered rows into versioned state tables."""
