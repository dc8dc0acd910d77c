"""meterflow: Spark jobs for smart-meter load-profile readings.

Readings arrive as XML or CSV files and as JSON records on a raw topic. The jobs
decode and repair them, join them to time-valid master data, find duplicates and
meter-id collisions, keep versioned corrections, fill missing 15-minute slots,
hold and replay late readings, plan and track backfills, and report data
quality per file and per meter. Every job is a DataFrame transformation, so the
same code runs in batch and inside Structured Streaming micro-batches.
"""

__all__ = ["config"]
