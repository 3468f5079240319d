"""Whole jobs: ingest, fatigue, ledger, the composed run and open-day carry-over."""
