"""Structured Streaming: keep the ledger tables current while exchanges land."""
