"""Structured Streaming jobs that process files as they arrive.

Results are independent of file order and micro-batch boundaries. The jobs persist their state in
partitioned Parquet tables, and each batch reads and writes only the partitions it needs.
"""

# Maximum files per micro-batch. A backlog is processed oldest file first, with a commit per batch.
FILES_PER_BATCH = 10_000
