"""Incremental versions of the ingest and panel jobs on Structured Streaming.

Each stream reads raw files with an explicit schema and keeps one running row
per key in the state store (a streaming aggregate with the same associative
merge as the batch job: latest or first row per key, or a block's set of bars).
Every micro-batch appends the keys it touched to a change table, and the final
tables fold those changes, so they equal the batch results whatever the batch
sizes and survive restarts from the checkpoint.
"""
