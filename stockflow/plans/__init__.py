"""Whole runs: the incremental export and the ledger rebuild, with their writes."""
