"""Structured Streaming jobs that incrementally update tables as readings and trips arrive.

Rows can arrive days late and must still be counted, so no job drops late data. State is kept per
station, or per station and window, and never per row; planning keeps state for open windows only.
Every micro-batch is written idempotently, so a restart from the checkpoint neither loses nor
duplicates data.

Each ``start_*`` function returns the running query. The query stops once all available input is
processed, unless ``every`` sets a trigger interval such as ``"1 minute"``. Restarting with settings
that differ from those of the first run raises an error.
"""
