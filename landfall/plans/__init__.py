"""Composed plans: the ledger ingest from landed exchanges to the three stored tables."""
