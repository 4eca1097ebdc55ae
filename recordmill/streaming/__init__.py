"""Structured Streaming jobs: files or rows that land over time keep a published
table current. Each micro-batch is merged in ``foreachBatch`` and committed as one
atomic snapshot version carrying the batch id, so a batch replayed after a restart
is recognised and applied once; Spark's own checkpoint tracks the source files."""
