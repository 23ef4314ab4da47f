"""Structured Streaming versions of the jobs.

Each job takes a streaming DataFrame and returns a `DataStreamWriter`; the caller sets the
checkpoint location and trigger. Spark replays a micro-batch if the query stops before committing
it, so every job's writes are idempotent.
"""
