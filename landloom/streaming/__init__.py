"""Incremental jobs built on Structured Streaming.

Scenes can arrive months late and duplicates arbitrarily far apart, so no job may use a watermark to drop rows.
Each job maintains state that can be updated with any row at any time, and writes it idempotently, so replaying
a batch after a restart is safe. The final result is independent of input order and batch boundaries.

Every ``start`` processes the available data and then stops, unless it is given a trigger ``interval``.
"""
