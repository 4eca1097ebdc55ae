"""Reusable DataFrame operators: numbering, ordered scans, deduplication, audits,
summaries, sketches and the guarded change replay."""
