"""NumPy helpers for processing batches of variable-length (ragged) arrays inside a task."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


@dataclass(frozen=True)
class Ragged:
    """The shape of an Arrow list column whose values are handled as one flat array."""

    lengths: np.ndarray

    @classmethod
    def of(cls, lists: pa.Array) -> "Ragged":
        return cls(pc.list_value_length(lists).to_numpy().astype(np.int64))

    @property
    def starts(self) -> np.ndarray:
        """The start offset of each list in the flat array."""
        return np.cumsum(self.lengths) - self.lengths

    @property
    def owners(self) -> np.ndarray:
        """The parent list index of each value."""
        return np.repeat(np.arange(len(self.lengths)), self.lengths)

    @property
    def positions(self) -> np.ndarray:
        """The index of each value within its list."""
        return np.arange(self.lengths.sum()) - np.repeat(self.starts, self.lengths)

    def slices(self, size: int) -> list[slice]:
        """Slice lists into batches, each with fewer than ``size`` values before its last list."""
        batch_starts = np.flatnonzero(np.diff(self.starts // size, prepend=-1)).tolist()
        return list(map(slice, batch_starts, [*batch_starts[1:], len(self.lengths)]))

    def lists(self, values: np.ndarray) -> pa.Array:
        """Build a list column of this shape from flat values."""
        offsets = np.append(self.starts, len(values)).astype(np.int32)
        return pa.ListArray.from_arrays(offsets, values)


def flat(lists: pa.Array) -> np.ndarray:
    """Flatten an Arrow list column into a NumPy array."""
    return pc.list_flatten(lists).to_numpy(zero_copy_only=False)


def align_to_calendar(
    dates: pa.Array, values: pa.Array, calendar: np.ndarray, fill=0
) -> np.ndarray:
    """Pivot values into a matrix: one row per list, one column per date of the sorted ``calendar``.

    Values whose dates are not in the calendar are dropped.
    """
    flat_dates = flat(dates)
    flat_values = flat(values)
    col_indices = np.searchsorted(calendar, flat_dates)
    in_calendar = np.searchsorted(calendar, flat_dates, side="right") > col_indices
    matrix = np.full((len(dates), len(calendar)), fill, dtype=flat_values.dtype)
    matrix[Ragged.of(dates).owners[in_calendar], col_indices[in_calendar]] = (
        flat_values[in_calendar]
    )
    return matrix


def solve_linear_recurrence(decay: np.ndarray, inputs: np.ndarray) -> np.ndarray:
    """Solve ``y[t] = decay[t] * y[t - 1] + inputs[t]`` along the last axis with a prefix scan.

    A zero in ``decay`` starts a new series, so one call handles multiple series. Each pass doubles
    the stride, so a history of n values takes log2(n) vector operations.
    """
    decay, result = (
        np.array(operand, dtype=float) for operand in np.broadcast_arrays(decay, inputs)
    )
    stride = 1
    while decay[..., stride:].any():
        result[..., stride:] += decay[..., stride:] * result[..., :-stride]
        decay[..., stride:] *= decay[..., :-stride].copy()
        stride *= 2
    return result
