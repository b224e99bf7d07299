"""Streaming jobs that incrementally update results from the live logs.

Records can arrive days late or be duplicated, so these jobs use no watermarks: late data is never dropped,
and results do not depend on micro-batch boundaries or restarts. Fixed-size per-key state
is kept in Spark's state store. State that grows with a key's history is stored in Parquet, where a hot key can
be distributed across tasks.
"""
