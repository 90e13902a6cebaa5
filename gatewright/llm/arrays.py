"""NumPy and Arrow steps that the operators share inside their tasks."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one, with the finalizer of SplitMix64."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each of some consecutive segments starts, followed by where the last one ends."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def lengths_to_segment_ids(lengths: np.ndarray) -> np.ndarray:
    """The number of the segment that each element belongs to."""
    return np.repeat(np.arange(len(lengths)), lengths)


def expand_spans(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """The indexes ``start, start + 1, ...`` of every span, one span after the other."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def segment_sums(
    values: np.ndarray, offsets: np.ndarray, dtype: type | None = None
) -> np.ndarray:
    """The sum of each segment along the first axis; zero for an empty one."""
    sums = np.zeros((len(offsets) - 1, *values.shape[1:]), dtype or values.dtype)
    filled = np.flatnonzero(np.diff(offsets))
    if len(filled):
        sums[filled] = np.add.reduceat(
            values[: offsets[-1]], offsets[filled], dtype=sums.dtype
        )
    return sums


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Whether each row differs from the row before it in any column."""
    starts = np.ones(len(columns[0]), bool)
    starts[1:] = np.logical_or.reduce([column[1:] != column[:-1] for column in columns])
    return starts


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """The offsets of the runs of equal rows."""
    return np.append(np.flatnonzero(run_starts(*columns)), len(columns[0]))


def distinct_per_segment(
    values: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each segment's distinct values in ascending order, how often each occurs, and the new offsets."""
    values = values.copy()
    for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        values[start:end].sort()
    fresh = run_starts(values)
    fresh[offsets[offsets < len(values)]] = True
    firsts = np.flatnonzero(fresh)
    return (
        values[firsts],
        np.diff(firsts, append=len(values)),
        np.searchsorted(firsts, offsets),
    )


def bounded_slices(
    offsets: np.ndarray, max_size: int, max_rows: int
) -> Iterator[slice]:
    """Cut segments into consecutive slices within both limits. A larger segment is a slice of its own."""
    start, count = 0, len(offsets) - 1
    while start < count:
        fitting = int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1
        end = min(max(fitting, start + 1), start + max_rows)
        yield slice(start, end)
        start = end


def merge_labels(labels: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Union-find over arrays: ``labels`` name each row's lowest connected row, before and after the new links."""
    labels = labels.copy()
    while (apart := labels[left] != labels[right]).any():
        left, right = left[apart], right[apart]
        ends = labels[left], labels[right]
        np.minimum.at(labels, np.maximum(*ends), np.minimum(*ends))
        while not np.array_equal(jumped := labels[labels], labels):
            labels = jumped
    return labels


def list_array(values: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))


def list_parts(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """The values and offsets of a list column, in which a null list is empty."""
    lengths = lists.value_lengths().fill_null(0).to_numpy()
    return lists.flatten().to_numpy(zero_copy_only=False), lengths_to_offsets(lengths)


def iter_complete_groups(
    batches: Iterable[pa.RecordBatch], keys: list[str]
) -> Iterator[tuple[pa.RecordBatch, list[slice]]]:
    """Cut sorted batches anew so that no group of equal integer ``keys`` spans two, and name each group's rows.

    This serves many small groups with one transfer from the JVM. The caller must bound the size of a group.
    """
    waiting = None
    for batch in batches:
        if waiting is not None:
            batch = pa.concat_batches([waiting, batch])
        if not batch.num_rows:
            continue
        starts = np.flatnonzero(
            run_starts(*[batch[key].to_numpy() for key in keys])
        ).tolist()
        waiting = batch[starts[-1] :]
        if starts[-1]:
            yield batch[: starts[-1]], list(map(slice, starts, starts[1:]))
    if waiting is not None:
        yield waiting, [slice(0, waiting.num_rows)]
