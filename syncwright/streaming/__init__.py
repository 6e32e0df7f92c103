"""Structured Streaming jobs: continuous sync and live ledger status."""
