"""Atomic commits on plain files.

Each write goes to a new numbered subdirectory and is committed only once its ``_SUCCESS`` marker
exists. Interrupted writes are invisible to readers, and overwrites need no renames or deletes,
so the protocol is also safe on object stores. Concurrent writers to a directory are not supported.

Commits are grouped into pages of 100 and looked up by number, so reads never list the full history.
"""

import hashlib
import json
import os
import uuid
from collections.abc import Callable
from dataclasses import dataclass
from typing import Literal, NamedTuple

from pyspark.sql import DataFrameWriter, SparkSession

from ticketloom.sources import files

CommitKind = Literal["replace", "append", "upsert"]

_SUCCESS_MARKER = "_SUCCESS"
_JSON_FILE = "_value.json"
_PAGE_SIZE = 100


class Commit(NamedTuple):
    """A completed write. ``span`` counts the commits it covers, ending with itself, and exceeds 1 for a compaction."""

    number: int
    kind: CommitKind
    span: int
    path: str


@dataclass(frozen=True)
class CommitFolder:
    """The commit history of one table, export or report."""

    spark: SparkSession
    path: str

    def commits(self) -> list[Commit]:
        """Return all commits, oldest first."""
        return self._finished("[0-9]*/[0-9]*")

    def last(self) -> Commit | None:
        return max(self._last_page(), default=None)

    def live(self) -> list[Commit]:
        """Return the commits in the current snapshot, oldest first, starting from the latest overwrite."""
        recent_commits = {commit.number: commit for commit in self._last_page()}
        live_commits = []
        number = max(recent_commits, default=0)
        while number:
            live_commits.append(
                recent_commits.get(number)
                or self._finished(f"{self._numbered(number)}-*")[0]
            )
            number = (
                0
                if live_commits[-1].kind == "replace"
                else number - live_commits[-1].span
            )
        return live_commits[::-1]

    def newest(self) -> str:
        """Return the path of the latest commit."""
        if not (last_commit := self.last()):
            raise FileNotFoundError(f"Nothing has been written to {self.path}.")
        return last_commit.path

    def find(self, token: str) -> str | None:
        """Return the path of the commit with the given idempotency token, if any."""
        for attempt_path in files.matching(
            self.spark, os.path.join(self._attempts(token), "*")
        ):
            number, _, suffix = os.path.basename(attempt_path).partition("-")
            for commit in self._finished(f"{self._numbered(int(number))}-{suffix}"):
                return commit.path
        return None

    def write(
        self,
        writer: DataFrameWriter,
        kind: CommitKind = "replace",
        token: str | None = None,
        span: int = 1,
    ) -> str:
        """Save a configured writer's output as the next commit and return its path."""
        path = self._next_path(kind, span)
        if token is not None:
            files.create(
                self.spark, os.path.join(self._attempts(token), os.path.basename(path))
            )
        writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true").save(
            path
        )
        return path

    def write_with(self, write_fn: Callable[[str], object]) -> None:
        """Overwrite the contents by calling ``write_fn`` with the new commit path, e.g. to save a model."""
        path = self._next_path("replace", 1)
        write_fn(path)
        files.create(self.spark, os.path.join(path, _SUCCESS_MARKER))

    def write_json(self, value: dict) -> None:
        """Overwrite the contents with one small JSON object, without starting a Spark job."""
        self.write_with(
            lambda path: files.create(
                self.spark, os.path.join(path, _JSON_FILE), json.dumps(value)
            )
        )

    def read_json(self) -> dict | None:
        """Return the JSON object from the latest commit, if any."""
        last_commit = self.last()
        return last_commit and json.loads(
            files.first_line(self.spark, os.path.join(last_commit.path, _JSON_FILE))
        )

    def _finished(self, pattern: str) -> list[Commit]:
        commits = []
        for marker_path in files.matching(
            self.spark, os.path.join(self.path, pattern, _SUCCESS_MARKER)
        ):
            commit_dir = os.path.dirname(marker_path)
            number, kind, span, _ = os.path.basename(commit_dir).split("-")
            commits.append(Commit(int(number), kind, int(span), commit_dir))
        return commits

    def _last_page(self) -> list[Commit]:
        for page in map(
            os.path.basename,
            reversed(files.matching(self.spark, os.path.join(self.path, "[0-9]*"))),
        ):
            if not page.isdigit():
                raise ValueError(
                    f"{self.path} was written by version 0.1, which had no pages. Build it anew."
                )
            if commits := self._finished(f"{page}/[0-9]*"):
                return commits
        return []

    def _attempts(self, token: str) -> str:
        return os.path.join(
            self.path, "tokens", hashlib.sha256(token.encode()).hexdigest()[:24]
        )

    @staticmethod
    def _numbered(number: int) -> str:
        return f"{number // _PAGE_SIZE:08d}/{number:010d}"

    def _next_path(self, kind: CommitKind, span: int) -> str:
        number = last_commit.number + 1 if (last_commit := self.last()) else 1
        return os.path.join(
            self.path, f"{self._numbered(number)}-{kind}-{span}-{uuid.uuid4().hex[:8]}"
        )
