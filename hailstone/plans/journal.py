"""A durable log of runs, stages and attempts, used to resume failed runs."""

import json
import logging
from collections.abc import Callable
from datetime import datetime, timezone
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from hailstone.sources.folders import Folder

log = logging.getLogger(__name__)

MAX_STAGE_ATTEMPTS = 2
FINISHED = "finished"
ENTRY_SCHEMA = """
    run_no int, stage string, attempt int, succeeded boolean, outcome string, recorded_at timestamp
"""


class Journal:
    """A run log with one small JSON file per attempt. `outcome` is the stage's result as JSON."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._folder = Folder(spark, path)
        self._folder.create()

    def entries(self) -> DataFrame:
        return self._spark.read.json(self._folder.path, ENTRY_SCHEMA).dropna(
            subset="recorded_at"
        )

    def open_run(self) -> "Run":
        """Resume the unfinished run if there is one, otherwise start a new run."""
        finished_files = self._folder.find(f"run-*-{FINISHED}-*.json")
        run_no = (
            max((int(name.split("-")[1]) for name in finished_files), default=0) + 1
        )
        return Run(self, run_no)

    def record(
        self, run_no: int, stage: str, attempt: int, succeeded: bool, outcome: Any
    ) -> None:
        now = datetime.now(timezone.utc)
        entry = {
            "run_no": run_no,
            "stage": stage,
            "attempt": attempt,
            "succeeded": succeeded,
            "outcome": json.dumps(outcome),
            "recorded_at": now.isoformat(),
        }
        file_name = f"run-{run_no:06d}-{stage}-{now:%Y%m%dT%H%M%S%f}.json"
        self._folder.write_new_file(file_name, json.dumps(entry))


class Run:
    """A single pipeline run, including any stage attempts made before it was resumed."""

    def __init__(self, journal: Journal, run_no: int):
        self.number = run_no
        self._journal = journal
        self._earlier_attempts = (
            journal.entries().filter(col("run_no") == run_no).collect()
        )

    def stage(self, name: str, task: Callable[[], Any], always: bool = False) -> Any:
        """Run `task`, which must be idempotent, with one retry and return its result.

        A second failure is re-raised, so no downstream stage runs. A resumed run skips stages that
        already succeeded, unless `always` is set.
        """
        prior_attempts = [
            entry for entry in self._earlier_attempts if entry.stage == name
        ]
        successful_attempts = [entry for entry in prior_attempts if entry.succeeded]
        if successful_attempts and not always:
            return json.loads(successful_attempts[0].outcome)
        last_attempt = len(prior_attempts) + MAX_STAGE_ATTEMPTS
        for attempt in range(len(prior_attempts) + 1, last_attempt + 1):
            try:
                outcome = task()
            except Exception as error:
                # Record only the exception type: the message may contain a URL with credentials.
                self._journal.record(
                    self.number, name, attempt, False, type(error).__name__
                )
                if attempt == last_attempt:
                    raise
                log.warning(
                    "run %d: %s raised %s, retrying", self.number, name, type(error)
                )
            else:
                self._journal.record(self.number, name, attempt, True, outcome)
                log.info("run %d: %s done", self.number, name)
                return outcome

    def finish(self, **summary: Any) -> None:
        self._journal.record(self.number, FINISHED, 1, True, summary)
