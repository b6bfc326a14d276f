"""NumPy and Arrow helpers for the work inside tasks."""

from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from martloom.session import pickle_module_by_value

pickle_module_by_value(__name__)

# The masks of a 64-bit number's lowest 0 to 8 bytes.
LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)

# Words up to this many bytes are hashed all at once, eight bytes a step.
_SHORT_WORD_BYTES = 32


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit numbers one to one. The constants are those of SplitMix64."""
    mixed = values.view(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> np.uint64(30)
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(27)
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> np.uint64(31)
    return mixed


def combine_hashes(hashes: np.ndarray, *others: np.ndarray) -> np.ndarray:
    """Extend hashes by further 64-bit columns, whose order matters."""
    for other in others:
        hashes = mix64(
            hashes.view(np.uint64) * np.uint64(0xD1342543DE82EF95)
            + other.view(np.uint64)
        )
    return hashes


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Where pieces of these lengths start when laid end to end, and where the last one stops."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers of all ranges ``[start, start + length)``, one range after another."""
    offsets = lengths_to_offsets(lengths)
    numbers = np.repeat(starts - offsets[:-1], lengths)
    numbers += np.arange(offsets[-1])
    return numbers


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Whether each row differs from the one before it."""
    opens = np.zeros(len(columns[0]), bool)
    opens[:1] = True
    for values in columns:
        opens[1:] |= values[1:] != values[:-1]
    return opens


def find_run_bounds(*columns: np.ndarray) -> np.ndarray:
    """Where the runs of equal rows start, and where the last one stops."""
    return np.append(np.flatnonzero(run_start_mask(*columns)), len(columns[0]))


def iter_chunk_bounds(sizes: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Consecutive index ranges whose sizes add up to ``limit`` plus at most their last item."""
    return pairwise(find_run_bounds(lengths_to_offsets(sizes)[:-1] // limit).tolist())


def rebatch_by_text_size(
    batches: Iterable[pa.RecordBatch], limit: int
) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``limit`` bytes of ``body``. No text is ever split."""
    for batch in batches:
        for first, stop in iter_chunk_bounds(
            pc.binary_length(batch["body"]).to_numpy(), limit
        ):
            yield batch.slice(first, stop - first)


def to_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """An Arrow list column from flat values."""
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def flatten_list_array(
    lists: pa.ChunkedArray | pa.Array,
) -> tuple[np.ndarray, np.ndarray]:
    """The lengths and the flat values of an Arrow list column."""
    lengths = np.asarray(pc.list_value_length(lists).fill_null(0), np.int64)
    return lengths, np.asarray(pc.list_flatten(lists))


class WordBatch(NamedTuple):
    """The words of several texts. Those of text ``i`` are ``offsets[i]:offsets[i + 1]``."""

    offsets: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray
    hashes: np.ndarray


def split_words(texts: Sequence[bytes]) -> WordBatch:
    """Each word's first byte within its text, its size and a 64-bit hash of it."""
    joined = b" ".join([b"", *texts, b" " * 8])
    data = np.frombuffer(joined, np.uint8)
    solid = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    edges = np.flatnonzero(solid[1:] != solid[:-1]) + 1
    starts = edges[::2]
    sizes = edges[1::2] - edges[::2]

    eights = np.ndarray(len(joined) - 7, "<u8", joined, strides=(1,))
    hashes = combine_hashes(
        mix64(sizes), eights[starts] & LOW_BYTE_MASKS[np.minimum(sizes, 8)]
    )
    for done in range(8, _SHORT_WORD_BYTES, 8):
        longer = np.flatnonzero(sizes > done)
        rest = (
            eights[starts[longer] + done]
            & LOW_BYTE_MASKS[np.minimum(sizes[longer] - done, 8)]
        )
        hashes[longer] = combine_hashes(hashes[longer], rest)
    for word in np.flatnonzero(sizes > _SHORT_WORD_BYTES):
        hashes[word] = xxhash.xxh3_64_intdigest(
            data[starts[word] : starts[word] + sizes[word]]
        )

    origins = lengths_to_offsets([len(text) + 1 for text in texts]) + 1
    offsets = np.searchsorted(starts, origins)
    return WordBatch(
        offsets, starts - np.repeat(origins[:-1], np.diff(offsets)), sizes, hashes
    )
