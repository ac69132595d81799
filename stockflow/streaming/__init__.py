"""Structured Streaming jobs: landing the ledger and exporting movements as it arrives."""
