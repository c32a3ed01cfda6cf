"""Structured Streaming versions of the jobs: continuous import, upsert, flatten, route, count.

Every stream records its progress in a checkpoint folder, so a restart
neither loses nor repeats input.  Sinks are idempotent: cell tables are
append-only with newest-version-wins reads, and per-batch side tables are
written to a ``batch_id`` partition that a replayed batch overwrites.
"""
