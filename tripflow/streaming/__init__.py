"""Structured Streaming jobs over folders that continuously receive Parquet files.

Each `start_...` function returns the running query. Its checkpoint is stored in a hidden subfolder of its output, so
restarting with the same paths resumes where it stopped, without losing or duplicating rows.
"""

from tripflow.streaming.pace import CATCH_UP, Pace

__all__ = ["CATCH_UP", "Pace"]
