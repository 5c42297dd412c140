"""Structured Streaming jobs over landed ledger rows."""
