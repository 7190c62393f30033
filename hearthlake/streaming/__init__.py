"""Incremental table updates with Structured Streaming.

The checkpoint tracks which files have been processed. Spark replays an interrupted micro-batch,
and every sink here is idempotent, so a restart neither loses nor duplicates rows.
No job sets an event-time watermark: corrections can arrive weeks late and must not be dropped.
"""
