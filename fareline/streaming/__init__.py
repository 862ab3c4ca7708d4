"""Structured Streaming jobs that read the input tables as file streams.

By default a job processes all available files, stops and returns its table. When restarted with
the same output folder, it resumes from its checkpoint. Set ``TriggerConfig.poll_seconds`` to keep
it running instead.

Trips can reach the warehouse months late and must not be dropped, so no job uses a watermark.
Spark's state store therefore holds only aggregates whose size is independent of the trip count.
State that grows with the trip count, such as the IDs used for deduplication, is stored in tables,
from which a micro-batch reads only the affected months or ID ranges.

Each job's checkpoint is stored in its output folder. The tables record micro-batch IDs, so the
checkpoint and tables must be kept or deleted together. Restarting with a different input, year or
rules raises an error.
"""
