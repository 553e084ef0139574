"""Structured Streaming jobs: ingest, scheduled merge, archive and live monitors.

Every job checkpoints its progress, and every sink is idempotent per
micro-batch id, so a stop, an executor loss or a replayed batch neither
loses nor repeats rows.
"""
