"""Track which partitions of a table have changed since each consumer last processed it."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

from vidmetrics.sinks.partitioned import PartitionedTable, PartitionScope

# Downstream consumers of the snapshot table.
CONSUMERS = ("compaction", "video_index", "marks", "summary", "publication")
COMPACTION, VIDEO_INDEX, MARKS, SUMMARY, PUBLICATION = CONSUMERS


class Backlog:
    """Per-consumer progress, persisted in the table's `_backlog.json`. Only the table's writer may use it.

    Changes are recorded before they are applied, and a consumer's backlog is cleared only after processing, so a
    crash can at worst cause reprocessing. Date partitions added or dropped by external programs are also detected,
    but external changes within a partition are not.
    """

    def __init__(self, table: PartitionedTable):
        self._table = table
        self._file = table.root / "_backlog.json"

    def has_followers(self) -> bool:
        return bool(self._positions())

    def note(self, scope: PartitionScope, *consumers: str) -> None:
        """Mark the partitions in `scope` as pending for `consumers`. Call this before changing them."""
        states = self._positions()
        if not states or not scope.dates:
            return
        new_dates = set(scope.dates) - self._table.dates()
        for name, state in states.items():
            state["seen"] = _format_dates(_parse_dates(state["seen"]) | new_dates)
            if name in consumers:
                state["dates"] = _format_dates(
                    _parse_dates(state["dates"]) | set(scope.dates)
                )
                all_buckets = state["buckets"] is None or scope.buckets is None
                state["buckets"] = (
                    None if all_buckets else sorted({*state["buckets"], *scope.buckets})
                )
        self._file.write_json(states)

    def due(self, consumer: str) -> PartitionScope:
        """Return the partitions pending for `consumer`, or all partitions if it has no saved state."""
        table_dates = self._table.dates()
        state = self._positions().get(consumer)
        if state is None:
            return PartitionScope(table_dates)
        unseen_dates = table_dates - _parse_dates(state["seen"])
        return PartitionScope(
            unseen_dates | table_dates & _parse_dates(state["dates"]),
            None if unseen_dates else state["buckets"],
        )

    def must_start_over(self, consumer: str) -> bool:
        """Return whether `consumer` needs a full refresh: it is new, or may hold rows no longer in the table."""
        state = self._positions().get(consumer)
        return state is None or not _parse_dates(
            state["seen"]
        ) <= self._table.dates() | _parse_dates(state["dates"])

    def clear(self, consumer: str) -> None:
        """Mark `consumer` as caught up with the table."""
        caught_up_state = {
            "seen": _format_dates(self._table.dates()),
            "dates": [],
            "buckets": [],
        }
        if (states := self._positions()).get(consumer) != caught_up_state:
            self._file.write_json(states | {consumer: caught_up_state})

    def forget(self, *consumers: str) -> None:
        """Delete the saved state of `consumers` to force a full refresh."""
        if states := self._positions():
            self._file.write_json(
                {name: state for name, state in states.items() if name not in consumers}
            )

    def _positions(self) -> dict[str, dict]:
        return self._file.read_json() or {}


def _parse_dates(date_strings: Iterable[str]) -> set[date]:
    return set(map(date.fromisoformat, date_strings))


def _format_dates(dates: Iterable[date]) -> list[str]:
    return sorted(map(str, dates))
