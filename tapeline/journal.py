"""A journal for state that persists across runs, such as job progress or a table's manifest."""

from __future__ import annotations

import json
from bisect import bisect_left

from pyspark.sql import SparkSession

from tapeline import files


class Journal:
    """A log of small, numbered, single-line JSON entries. Each entry is written atomically."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def get(self, seq_no: int) -> dict | None:
        """Return the entry with this sequence number, or None if it does not exist."""
        if self._lacks(seq_no):
            return None
        return json.loads(files.read_text(self.spark, self._file(seq_no)))

    def put(self, seq_no: int, entry: dict) -> None:
        """Write an entry. Sequence numbers must be consecutive and never reused."""
        files.create_text_file(
            self.spark, self._file(seq_no), json.dumps(entry, sort_keys=True) + "\n"
        )

    def latest(self) -> dict | None:
        """Return the latest entry, or None if the journal is empty."""
        return self.get(self.last_number())

    def append(self, entry: dict) -> None:
        """Write an entry with the next sequence number."""
        self.put(self.last_number() + 1, entry)

    def last_number(self) -> int:
        """Return the last sequence number, or 0. Exponential search avoids a slow file listing."""
        upper_bound = 1
        while not self._lacks(upper_bound):
            upper_bound *= 2
        return bisect_left(range(1, upper_bound), True, key=self._lacks)

    def _lacks(self, seq_no: int) -> bool:
        return not files.exists(self.spark, self._file(seq_no))

    def _file(self, seq_no: int) -> str:
        return f"{self.path}/{seq_no:08d}.json"
