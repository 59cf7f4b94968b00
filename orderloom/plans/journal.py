"""Track a table replacement job's progress in the lake so that a later run can resume it."""

import json
from dataclasses import dataclass
from typing import Any

from orderloom import files
from orderloom.sources.lake import Lake

_BEGUN = "begun"
_APPROVED = "approved"
_FINISHED = "finished"
_PLAN_FILE = "plan.json"


@dataclass(frozen=True)
class Journal:
    """A directory of marker files for one attempt: begun, approved, job-specific steps, finished.

    The attempt ids of a ``job`` must sort by start time.
    """

    lake: Lake
    job: str
    attempt: str

    @classmethod
    def interrupted(cls, lake: Lake, job: str) -> "Journal | None":
        """Return the latest attempt approved to modify tables, if it exists and is unfinished."""
        for attempt in reversed(_list_attempts(lake, job)):
            journal = cls(lake, job, attempt)
            steps = journal.steps()
            if _APPROVED in steps:
                return None if _FINISHED in steps else journal
        return None

    def is_latest(self) -> bool:
        return self.attempt == _list_attempts(self.lake, self.job)[-1]

    def steps(self) -> set[str]:
        return set(files.list_names(self.lake.spark, self._path("")))

    def mark(self, step: str) -> None:
        files.write_text(self.lake.spark, self._path(step))

    def begin(self) -> None:
        self.mark(_BEGUN)

    def approve(self, **plan: Any) -> None:
        """Save the recovery plan and mark the attempt approved. Call before modifying any table."""
        files.write_text(self.lake.spark, self._path(_PLAN_FILE), json.dumps(plan))
        self.mark(_APPROVED)

    def plan(self) -> dict[str, Any]:
        return json.loads(files.read_text(self.lake.spark, self._path(_PLAN_FILE)))

    def finish(self) -> None:
        self.mark(_FINISHED)

    def _path(self, step: str) -> str:
        return f"{self.lake.journal_path(self.job)}/{self.attempt}/{step}"


def _list_attempts(lake: Lake, job: str) -> list[str]:
    return files.list_names(lake.spark, lake.journal_path(job))
