"""DuckDB statements of what some jobs return, kept beside the jobs as plain SQL files.

Each statement reads the tables as views named after them.
"""

from __future__ import annotations

import os

_HERE = os.path.dirname(__file__)

SQL_FILES = {
    "compact_aggregates": "compacted_results.sql",
    "aggregate_version_history": "result_version_history.sql",
    "partition_offset_summary": "topic_partition_summary.sql",
}


def statement(job: str) -> str:
    with open(os.path.join(_HERE, SQL_FILES[job]), encoding="utf-8") as f:
        return f.read()
