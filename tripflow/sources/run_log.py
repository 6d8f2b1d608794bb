"""Track which monthly slices a job has completed and how much of their input it processed."""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field
from datetime import date, datetime

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tripflow.functions import clock
from tripflow.plans.period import ArrivalStats
from tripflow.sources import storage
from tripflow.sources.columnar import create_local_df

_SCHEDULER_SCHEMA = (
    "activity string, slice_start date, run_status string, started_at timestamp_ntz"
)
_SCHEMA = """slice_start date, covered_until timestamp_ntz, counts map<string, bigint>, input_rows bigint,
             recorded_at timestamp_ntz"""


@dataclass(frozen=True)
class CompletedSlice:
    """A run that processed all rows of its slice that had arrived by `covered_until`, `input_rows` in total."""

    covered_until: datetime
    counts: Mapping[str, int] = field(default_factory=dict)
    input_rows: int | None = None


class RunLog:
    """Append-only log of completed runs, stored in a hidden folder that readers of the job's target ignore.

    A slice is recorded only after its output is complete, so a failure in between causes a harmless rerun. Progress
    is tracked by the data's own arrival times and row counts, so a slice that receives more rows is reprocessed.
    """

    def __init__(self, spark: SparkSession, target: str, activity: str):
        self._spark = spark
        self._activity = activity
        self._path = storage.join_path(target, "_runs", activity)

    def finished(self) -> dict[date, CompletedSlice]:
        """Return the latest completed run for each slice."""
        if not storage.exists(self._spark, self._path):
            return {}
        runs = self._spark.read.schema(_SCHEMA).parquet(self._path).collect()
        runs.sort(key=lambda run: run.recorded_at)
        return {
            run.slice_start: CompletedSlice(
                run.covered_until, run.counts, run.input_rows
            )
            for run in runs
        }

    def coverage(
        self,
        scheduler_log_path: str | None = None,
        arrivals: Mapping[date, ArrivalStats] | None = None,
    ) -> dict[date, datetime]:
        """Return the arrival-time watermark of each completed slice.

        A run's watermark is reset if its input row count differs from the current count in `arrivals`, because rows
        can be loaded long after they arrive. Successful runs of the same activity in the external scheduler's log at
        `scheduler_log_path` advance the watermark to their start time; its other attempts are ignored.
        """
        current_counts = {
            month: sum(stats.rows) for month, stats in (arrivals or {}).items()
        }
        watermarks = [
            (
                month,
                (
                    run.covered_until
                    if current_counts.get(month, run.input_rows) == run.input_rows
                    else datetime.min
                ),
            )
            for month, run in self.finished().items()
        ]
        return dict(sorted([*watermarks, *self.scheduled(scheduler_log_path).items()]))

    def scheduled(self, scheduler_log_path: str | None) -> dict[date, datetime]:
        """Return the start time of each slice's latest successful run in the external scheduler's log, if given."""
        if not scheduler_log_path:
            return {}
        runs_df = self._spark.read.schema(_SCHEDULER_SCHEMA).parquet(scheduler_log_path)
        succeeded_df = runs_df.filter(
            (col("activity") == self._activity) & (col("run_status") == "Succeeded")
        )
        return dict(
            succeeded_df.groupBy("slice_start").agg(F.max("started_at")).collect()
        )

    def record(self, runs: Mapping[date, CompletedSlice]) -> None:
        if runs:
            now = clock.utc_now()
            rows = [
                (m, run.covered_until, list(run.counts.items()), run.input_rows, now)
                for m, run in runs.items()
            ]
            create_local_df(self._spark, rows, _SCHEMA).coalesce(1).write.parquet(
                self._path, mode="append"
            )

    def record_months(
        self,
        months: Iterable[date],
        arrivals: Mapping[date, ArrivalStats],
        counts: Mapping[date, Mapping[str, int]] | None = None,
    ) -> dict[date, CompletedSlice]:
        """Mark the given months as completed for all their `arrivals` and return the recorded runs."""
        runs = {
            month: CompletedSlice(
                arrivals[month].latest,
                counts[month] if counts else {},
                sum(arrivals[month].rows),
            )
            for month in months
        }
        self.record(runs)
        return runs
