"""Commit log that tracks a table's numbered commit folders and resolves its snapshots."""

from itertools import takewhile
from typing import NamedTuple

from playledger.sources.folders import Folder

APPEND = "append"
REPLACE = "replace"
POSITION_MARKER = "_position-"
BASE_MARKER = "_base-"

# Minimum number of commits of a similar tier needed to trigger compaction.
MERGE_FACTOR = 8


class Commit(NamedTuple):
    """A completed write. Inherits the previous commit's ``position`` unless it sets its own.

    Its rows apply on top of the snapshot at commit ``base``, or form a full snapshot if ``base``
    is ``None``.
    """

    number: int = 0
    mode: str = APPEND
    position: int | None = None
    base: int | None = None

    @property
    def folder(self) -> str:
        """The commit's data folder, relative to the table root."""
        return f"commit={self.number}/mode={self.mode}"


class CommitLog:
    """The log of commits under ``root``. Commits are immutable, so their metadata is cached."""

    def __init__(self, root: Folder) -> None:
        self._root = root
        self._known = {0: Commit()}

    def folder(self, number: int) -> Folder:
        """Return the folder for the given commit number."""
        return self._root / f"commit={number}"

    def numbers(self) -> list[int]:
        """Return all commit numbers on disk, sorted, using a single listing of the root."""
        names = (name for name in self._root.names() if name.startswith("commit="))
        return sorted(int(name.removeprefix("commit=")) for name in names)

    def last(self, list_again: bool = False) -> Commit:
        """Return the latest commit, or commit 0 if there is none.

        Probes forward from the latest cached commit if possible; ``list_again`` forces a listing.
        """
        number = max(self._known)
        if list_again or not number or not self.folder(number).exists():
            return self._get(max(self.numbers(), default=0))
        while self.folder(number + 1).exists():
            number += 1
        return self._get(number)

    def live(self, until: int | None = None) -> list[Commit]:
        """Return the commits in the current snapshot, or the one at ``until``, oldest first."""
        commits = []
        number = self.last().number if until is None else until
        while number:
            commits.append(self._get(number))
            number = commits[-1].base
        return commits[::-1]

    def between(self, after: int, until: int) -> list[Commit]:
        """Return the commits in the range ``(after, until]`` that are still on disk."""
        return [
            self._get(n) for n in range(after + 1, until + 1) if self.folder(n).exists()
        ]

    def first_at(self, position: int, latest: Commit) -> Commit | None:
        """Return the oldest commit on disk at ``position``, if any. Positions never decrease."""
        earliest, commit = None, latest
        while commit.position is not None and commit.position >= position:
            earliest = commit if commit.position == position else earliest
            (commit,) = self.between(commit.number - 2, commit.number - 1) or [Commit()]
        return earliest

    def worth_merging(self) -> list[Commit]:
        """Return the latest commits to compact, once enough of a similar tier have accumulated.

        A commit's tier reflects how many writes it covers. Tiered compaction keeps both write
        amplification and the number of live commits logarithmic in the number of writes.
        """
        newest_first = self.live()[::-1]
        candidates = list(
            takewhile(
                lambda c: _compaction_tier(c) <= _compaction_tier(newest_first[0]),
                newest_first,
            )
        )
        return candidates[::-1] if len(candidates) >= MERGE_FACTOR else []

    def _get(self, number: int) -> Commit:
        if number not in self._known:
            names = self.folder(number).names()
            if not names:
                raise FileNotFoundError(
                    f"{self.folder(number).path} is needed but was dropped"
                )

            def parse_marker(prefix: str) -> int | None:
                return next(
                    (int(n.removeprefix(prefix)) for n in names if prefix in n), None
                )

            if f"mode={APPEND}" in names:
                mode, base = APPEND, number - 1
            else:
                mode, base = REPLACE, parse_marker(BASE_MARKER)
            self._known[number] = Commit(
                number, mode, parse_marker(POSITION_MARKER), base
            )
        return self._known[number]


def append_globs_after(number: int) -> list[str]:
    """Return glob patterns for all existing and future append folders after commit ``number``."""
    digits = str(number)
    same_width = [
        f"{digits[:index]}[{int(digit) + 1}-9]{'?' * (len(digits) - index - 1)}"
        for index, digit in enumerate(digits)
        if digit != "9"
    ]
    return [
        f"commit={glob}/mode={APPEND}"
        for glob in (*same_width, f"{'?' * len(digits)}?*")
    ]


def _compaction_tier(commit: Commit) -> float:
    if commit.base is None:
        return float("inf")
    write_count, tier = commit.number - commit.base, 0
    while write_count >= MERGE_FACTOR:
        write_count = write_count // MERGE_FACTOR
        tier = tier + 1
    return tier
