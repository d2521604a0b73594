"""Spark jobs that turn a nonprofit registry and captured rating pages into a profile table.

* ``operators``: batch jobs on the registry, the captured pages and the profile table.
* ``plans``: ingestion pipelines from a key list to stored profiles, and their maintenance jobs.
* ``streaming``: streaming jobs that process files as they arrive.
* ``sources``: directories of CSV files or saved pages, and keyed catalog tables.
* ``functions``: shared utilities for JSON parsing and skew handling.
* ``llm``: optional operators that prepare a text corpus for training a language model.
"""

__version__ = "0.2.0"
