"""Merge overlapping spans and remove them from a block's documents."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from raincheck.llm.arrays import binary_array, lengths_to_offsets, list_array

SPANS_TYPE = "array<struct<start: long, end: long>>"


class Spans(NamedTuple):
    """Sorted, merged [start, end) spans in a block that never cross the row offsets in `bounds`."""

    start: np.ndarray
    end: np.ndarray
    row: np.ndarray
    bounds: np.ndarray

    @classmethod
    def covering(cls, start: np.ndarray, end: np.ndarray, bounds: np.ndarray) -> Spans:
        """Merge overlapping or adjacent spans within each row."""
        order = np.argsort(start)
        start = start[order]
        end = np.maximum.accumulate(end[order])
        row = np.searchsorted(bounds, start, side="right") - 1
        is_new_span = np.ones(len(start), bool)
        is_new_span[1:] = (start[1:] > end[:-1]) | (row[1:] != row[:-1])
        return cls(
            start[is_new_span], end[np.roll(is_new_span, -1)], row[is_new_span], bounds
        )

    def removed_per_row(self) -> np.ndarray:
        return np.diff(lengths_to_offsets(self.end - self.start)[self._row_bounds()])

    def listed_per_row(self) -> pa.Array:
        """Return each row's spans as `SPANS_TYPE`, with offsets relative to the row's start."""
        row_starts = self.bounds[self.row]
        pairs = pa.record_batch(
            {"start": self.start - row_starts, "end": self.end - row_starts}
        )
        return list_array(pairs.to_struct_array(), self._row_bounds())

    def cut_from(self, data: np.ndarray) -> pa.Array:
        """Return each row's bytes with the spans removed."""
        edges = np.concatenate(
            [[0], np.column_stack([self.start, self.end]).ravel(), [len(data)]]
        )
        keep_mask = np.repeat(np.arange(len(edges) - 1) % 2 == 0, np.diff(edges))
        return binary_array(
            data[keep_mask], self.bounds - lengths_to_offsets(self.removed_per_row())
        )

    def _row_bounds(self) -> np.ndarray:
        return np.searchsorted(self.row, np.arange(len(self.bounds)))
