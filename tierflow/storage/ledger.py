"""A durable log of the operations on a store, used for recovery after a restart.

Each operation writes small JSON marker files to the store's `_ledger` directory, which Spark's
readers ignore: one when it begins and one when it completes or is abandoned. The log is append-only.
"""

from __future__ import annotations

import json
import re
from dataclasses import dataclass, replace
from typing import Any
from urllib.parse import quote, unquote

from tierflow.errors import RunStateError
from tierflow.runtime.files import Directory
from tierflow.storage.stores import Store

BEGUN = "begun"
DONE = "done"
ABANDONED = "abandoned"
_MARKER_PATTERN = re.compile(rf"(\d+)_(.*)\.({BEGUN}|{DONE}|{ABANDONED})\.json")


@dataclass(frozen=True)
class LedgerEntry:
    """One operation in a ledger. Entries are numbered from 1 in start order."""

    number: int
    name: str
    state: str

    @property
    def marker(self) -> str:
        """The marker file name for this entry and state."""
        return f"{self.number:08d}_{quote(self.name, safe='')}.{self.state}.json"


class Ledger:
    """An append-only log of one kind of operation on a store, such as runs or rewrites."""

    def __init__(self, store: Store, kind: str) -> None:
        self._store = store
        self._kind = kind
        self._folder: Directory | None = None

    def steps(self) -> list[LedgerEntry]:
        """Return every entry in its latest state, oldest first, using one directory listing."""
        directory = self._directory()
        latest: dict[int, LedgerEntry] = {}
        for match in filter(
            None, map(_MARKER_PATTERN.fullmatch, directory.names() if directory else [])
        ):
            entry = LedgerEntry(int(match[1]), unquote(match[2]), match[3])
            if entry.state != BEGUN or entry.number not in latest:
                latest[entry.number] = entry
        return [latest[number] for number in sorted(latest)]

    def done(self) -> list[LedgerEntry]:
        """Return the completed entries, oldest first."""
        return [entry for entry in self.steps() if entry.state == DONE]

    def unfinished(self) -> list[LedgerEntry]:
        """Return the entries that began but were neither completed nor abandoned."""
        return [entry for entry in self.steps() if entry.state == BEGUN]

    def find(self, name: str) -> LedgerEntry | None:
        """Return the completed entry with the given name, if any."""
        return next((entry for entry in self.done() if entry.name == name), None)

    def next_number(self) -> int:
        """Return the sequence number for the next entry."""
        return max((entry.number for entry in self.steps()), default=0) + 1

    def details(self, entry: LedgerEntry) -> dict[str, Any]:
        """Read the metadata stored in the entry's marker file."""
        return json.loads(self._directory().read_text(entry.marker))

    def begin(self, name: str, **details: Any) -> LedgerEntry:
        """Record the start of an operation, with the metadata needed to recover it."""
        return self._mark(LedgerEntry(self.next_number(), name, BEGUN), details)

    def finish(self, entry: LedgerEntry, **details: Any) -> LedgerEntry:
        """Mark the entry as done, or raise if a concurrent job recovered it as interrupted."""
        if entry not in self.unfinished():
            raise RunStateError(
                f"Another job wrote to {self._store.target} during {entry.name} and settled it"
            )
        return self._mark(replace(entry, state=DONE), details)

    def note(self, name: str, **details: Any) -> LedgerEntry:
        """Record an operation that needs no recovery, marking it as done immediately."""
        return self._mark(LedgerEntry(self.next_number(), name, DONE), details)

    def last_details(self) -> dict[str, Any] | None:
        """Return the metadata of the last completed entry, if any."""
        return self.details(completed[-1]) if (completed := self.done()) else None

    def abandon(self, entry: LedgerEntry) -> LedgerEntry:
        """Record that the operation was rolled back."""
        return self._mark(replace(entry, state=ABANDONED), {})

    def _mark(self, entry: LedgerEntry, details: dict[str, Any]) -> LedgerEntry:
        self._directory().write_text(entry.marker, json.dumps(details))
        return entry

    def _directory(self) -> Directory | None:
        if self._folder is None and (location := self._store.location()):
            self._folder = Directory(
                self._store.spark, f"{location}/_ledger/{self._kind}"
            )
        return self._folder
