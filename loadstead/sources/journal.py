"""An append-only log of versioned records, in which the latest record holds the current state.

Each record is stored as a diff against a base version: the base of version n is n with its lowest set bit cleared.
A read therefore opens O(log n) files, and each change is written O(log n) times.
"""

from bisect import bisect_left

from pyspark.sql import SparkSession

from loadstead.sources.files import Folder


def _compute_diff(old, new) -> dict:
    if isinstance(old, dict) and isinstance(new, dict):
        changed = {
            key: _compute_diff(old.get(key), new[key])
            for key in new
            if key not in old or old[key] != new[key]
        }
        return {"change": changed, "drop": [key for key in old if key not in new]}
    if isinstance(old, list) and isinstance(new, list) and new[: len(old)] == old:
        return {"extend": new[len(old) :]}
    return {"set": new}


def _apply_diff(old, diff: dict):
    if "change" in diff:
        dropped_keys = set(diff["drop"])
        changed = {
            key: _apply_diff(old.get(key), nested_diff)
            for key, nested_diff in diff["change"].items()
        }
        return {
            key: value for key, value in old.items() if key not in dropped_keys
        } | changed
    if "extend" in diff:
        return old + diff["extend"]
    # A journal's earliest records may be full snapshots rather than diffs.
    return diff.get("set", diff)


class Journal:
    """A log of records with consecutive versions starting at 1. Only one writer can commit a given version."""

    def __init__(self, spark: SparkSession, path: str):
        self._folder = Folder(spark, path)
        # Cached (version, record) pairs: the latest known record, preceded by its base records.
        self._chain: list[tuple[int, dict]] = [(0, {})]

    @staticmethod
    def _name(version: int) -> str:
        return f"{version:012d}"

    def _is_free(self, version: int) -> bool:
        return not self._folder.has_record(self._name(version))

    def _chain_to(self, version: int) -> list[tuple[int, dict]]:
        cached = [entry for entry in self._chain if entry[0] <= version]
        if cached[-1][0] == version:
            return cached
        chain = self._chain_to(version & (version - 1))
        return [
            *chain,
            (
                version,
                _apply_diff(
                    chain[-1][1], self._folder.read_record(self._name(version))
                ),
            ),
        ]

    def latest(self) -> tuple[int, dict]:
        """Return the latest version and record, or `(0, {})` if the journal is empty.

        Uses exponential search to avoid listing a long journal.
        """
        version, offset = self._chain[-1][0], 1
        while not self._is_free(version + offset):
            offset *= 2
        version += bisect_left(
            range(version + 1, version + offset), True, key=self._is_free
        )
        self._chain = chain = self._chain_to(version)
        return chain[-1]

    def add(self, version: int, record: dict) -> bool:
        """Commit the record as `version`, returning False if that version already exists."""
        chain = self._chain_to(version & (version - 1))
        committed = self._folder.publish_record(
            self._name(version), _compute_diff(chain[-1][1], record)
        )
        if committed:
            self._chain = [*chain, (version, record)]
        return committed
