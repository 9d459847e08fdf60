"""Structured Streaming jobs.

The jobs accept arbitrarily late data, so none uses a watermark. State is kept in warehouse tables, except for a few
running totals. Each job resumes from its checkpoint and handles replayed batches idempotently.
"""
