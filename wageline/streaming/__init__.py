"""Structured Streaming jobs: running department totals, incremental cleaning, page ingest.

Each job keeps its progress in a checkpoint folder, so a stopped job restarts
where it left off. Cleaned rows and pages go through the file sink, whose
micro-batches count as a whole or not at all; the department totals are
rewritten whole after every micro-batch.
"""
