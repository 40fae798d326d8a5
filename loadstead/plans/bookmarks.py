"""Load bookmarks for append-only tables. They are committed with the data, so the two stay consistent."""

from collections.abc import Iterable, Sequence
from datetime import datetime

from loadstead.functions.clock import as_utc


def _format_timestamps(timestamps: Iterable[datetime]) -> list[str]:
    return [as_utc(ts).isoformat() for ts in timestamps]


def _parse_timestamps(iso_strings: Iterable[str]) -> set[datetime]:
    return set(map(datetime.fromisoformat, iso_strings))


class Bookmarks:
    """Reads and updates a table's state in place; see `Store.append_missing`."""

    def __init__(self, state: dict):
        self._state = state

    def extracts(self, source_name: str) -> set[datetime]:
        """Return the extract times to skip for this source: those already loaded or retracted."""
        return (
            _parse_timestamps(self._state.get("extracts", {}).get(source_name, []))
            | self.retracted()
        )

    def add_extracts(self, source_name: str, extract_times: Iterable[datetime]) -> None:
        """Mark these extracts as loaded for this source."""
        self._state.setdefault("extracts", {}).setdefault(source_name, []).extend(
            _format_timestamps(extract_times)
        )

    def retracted(self) -> set[datetime]:
        """Return the timestamps of faulty extracts that were removed from the table."""
        return _parse_timestamps(self._state.get("retracted", []))

    def retract(self, extract_time: datetime) -> None:
        """Mark an extract as retracted so that it is not reloaded."""
        self._state.setdefault("retracted", []).extend(
            _format_timestamps([extract_time])
        )

    def runs(self) -> dict[datetime, datetime] | None:
        """Return a map of run time to extract time, or None if the table has no run history yet."""
        runs = self._state.get("runs")
        return runs and {
            datetime.fromisoformat(run): datetime.fromisoformat(extract)
            for run, extract in runs.items()
        }

    def add_runs(self, extract_by_run_time: dict[datetime, datetime]) -> None:
        """Record which extract was loaded at each run time."""
        self._state.setdefault("runs", {}).update(
            zip(
                _format_timestamps(extract_by_run_time),
                _format_timestamps(extract_by_run_time.values()),
            )
        )

    def ignored(self) -> list[str] | None:
        """Return the columns excluded from the stored fingerprints, or None if not recorded."""
        return self._state.get("ignored")

    def set_ignored(self, columns: Sequence[str]) -> None:
        """Record the columns excluded from the stored fingerprints."""
        self._state["ignored"] = sorted(set(columns))
