"""recordmill: Spark jobs that turn raw record feeds into typed tables and reports.

The library reads key-value text, JSON documents, CSV rows, pickled and MessagePack
records; conforms, deduplicates and validates them; replays an ordered product change
log with guarded stock and price rules; and answers top-k, summary, frequency and join
reports. Every function takes and returns Spark DataFrames (or writes them), so the
work runs on the cluster and scales with the inputs.
"""
