"""Structured Streaming jobs that watch a directory and incrementally update warehouse tables.

No job sets a watermark, because late data must never be dropped. State bounded by the number of calendar days
is kept in Spark's state store. State that grows with the number of applications is kept in warehouse tables.
"""
