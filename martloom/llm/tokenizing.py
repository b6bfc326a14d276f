"""Tokenize text in Spark tasks using a ``tokenizers`` file.

Natural text repeats words often, so texts are split into pieces at boundaries the tokenizer would
not merge across, and each worker tokenizes each distinct piece once and caches the result. If
splitting changes the token ids of a probe text, the encoder falls back to tokenizing whole texts.
"""

import os
from array import array
from collections.abc import Iterable, Iterator, Sequence
from itertools import batched, chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from martloom.llm.arrays import (
    LOW_BYTE_MASKS,
    rebatch_by_text_size,
    combine_hashes,
    lengths_to_offsets,
    concat_ranges,
)
from martloom.session import pickle_module_by_value

pickle_module_by_value(__name__)

# A worker resets its cache when usage exceeds 75% of PIECE_SLOTS or MAX_CACHED_IDS token ids.
PIECE_SLOTS = 2**21
MAX_CACHED_IDS = 2**23

_TEXT_BYTES_PER_BATCH = 2**19
_PIECES_PER_CALL = 1000
_PROBE_TEXT = (
    "It's one,  two...\nThree!\n\nfour; 56 été: x?) a*b#) \t y  z. \n End".encode()
)


def _byte_mask(values: Iterable[int]) -> np.ndarray:
    return np.isin(np.arange(256), list(values))


_IS_LETTER = _byte_mask(
    [*range(ord("A"), ord("Z") + 1), *range(ord("a"), ord("z") + 1)]
)
_IS_WORD_TERMINATOR = _byte_mask(b'.,;:!?"#$%&*)\n')
_IS_VISIBLE_ASCII = _byte_mask(range(0x21, 0x7F))
# UTF-8 lead bytes, excluding any that can start a Unicode whitespace character.
_IS_NON_SPACE_LEAD_BYTE = _IS_VISIBLE_ASCII | _byte_mask(
    {*range(0xC3, 0xF5)} - {0xE1, 0xE2, 0xE3}
)


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def _piece_start_mask(data: np.ndarray) -> np.ndarray:
    """Mark where a piece may start: a space before a word, a word terminator, or a line start."""
    prev_bytes = data[:-2]
    curr_bytes = data[1:-1]
    next_bytes = data[2:]
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-2] = ((curr_bytes == 0x20) & _IS_NON_SPACE_LEAD_BYTE[next_bytes]) | (
        _IS_WORD_TERMINATOR[curr_bytes] & _IS_LETTER[prev_bytes]
    )
    newlines = np.flatnonzero(curr_bytes == 0x0A)
    is_boundary[newlines + 2] |= (
        _IS_VISIBLE_ASCII[prev_bytes[newlines]] & _IS_LETTER[next_bytes[newlines]]
    )
    return is_boundary


def _compute_cache_keys(
    buffer: bytes, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Build two 64-bit key halves per piece: its bytes and length, or a hash if over 15 bytes."""
    starts = bounds[:-1]
    sizes = np.minimum(np.diff(bounds), 16)
    ngrams = np.ndarray(len(buffer) - 7, "<u8", buffer, strides=(1,))
    low = ngrams[starts] & LOW_BYTE_MASKS[np.minimum(sizes, 8)]
    high = ngrams[starts + 8] & LOW_BYTE_MASKS[np.clip(sizes - 8, 0, 7)]
    for index in np.flatnonzero(sizes == 16).tolist():
        digest = xxhash.xxh3_128_intdigest(buffer[bounds[index] : bounds[index + 1]])
        high[index], low[index] = divmod(digest >> 8, 2**64)
    return low, high | sizes.view(np.uint64) << 56


class _PieceCache:
    """Linear-probing hash table that maps each piece to its slice of ``ids``."""

    def __init__(self):
        self._low, self._high = np.zeros((2, PIECE_SLOTS), np.uint64)
        self.firsts, self.counts = np.zeros((2, PIECE_SLOTS), np.int32)
        self.ids, self._pieces = array("I"), 0

    def is_full(self) -> bool:
        return 4 * self._pieces > 3 * PIECE_SLOTS or len(self.ids) > MAX_CACHED_IDS

    def slots(self, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, list[int]]:
        """Look up or insert keys, returning their slots and one input index per inserted key."""
        slots = combine_hashes(low, high).view(np.int64) & (PIECE_SLOTS - 1)
        inserted = []
        pending = np.flatnonzero(
            (self._low[slots] != low) | (self._high[slots] != high)
        )
        while len(pending):
            probed = slots[pending]
            insertable = pending[self._high[probed] == 0]
            new_slots, first_indices = np.unique(slots[insertable], return_index=True)
            self._low[new_slots], self._high[new_slots] = (
                low[insertable[first_indices]],
                high[insertable[first_indices]],
            )
            inserted += insertable[first_indices].tolist()
            collided = (self._low[probed] != low[pending]) | (
                self._high[probed] != high[pending]
            )
            pending = pending[collided]
            slots[pending] = (probed[collided] + 1) % PIECE_SLOTS
        self._pieces += len(inserted)
        return slots, inserted

    def fill(self, slots: np.ndarray, ids: list[list[int]]) -> None:
        offsets = lengths_to_offsets(list(map(len, ids)))
        self.firsts[slots], self.counts[slots] = len(self.ids) + offsets[:-1], np.diff(
            offsets
        )
        self.ids.extend(chain.from_iterable(ids))


class PieceEncoder:
    """Tokenizer wrapper with a bounded cache of token ids per piece."""

    def __init__(self, definition: str):
        # Spark allocates one core per task.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._known = _PieceCache()
        self.cutting = True
        expected = self._tokenizer.encode(
            _PROBE_TEXT.decode(), add_special_tokens=False
        ).ids
        self.cutting = self.encode([_PROBE_TEXT])[1].tolist() == expected

    def _ids_of(
        self, buffer: bytes, bounds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the token counts and concatenated ids of the pieces delimited by ``bounds``."""
        if self._known.is_full():
            self._known = _PieceCache()
        slots, cache_misses = self._known.slots(*_compute_cache_keys(buffer, bounds))
        for indices in map(np.array, batched(cache_misses, _PIECES_PER_CALL)):
            spans = zip(
                bounds[indices].tolist(), bounds[indices + 1].tolist(), strict=True
            )
            texts = [
                buffer[start:stop].decode(errors="replace") for start, stop in spans
            ]
            encodings = self._tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
            self._known.fill(slots[indices], [encoding.ids for encoding in encodings])
        counts = self._known.counts[slots]
        ids = np.frombuffer(self._known.ids, np.uint32)
        return counts, ids[concat_ranges(self._known.firsts[slots], counts)]

    def encode(self, texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return ``(offsets, ids)``, where text ``i`` maps to ``ids[offsets[i]:offsets[i + 1]]``."""
        buffer = b"".join([*texts, bytes(16)])
        text_offsets = lengths_to_offsets(list(map(len, texts)))
        data = np.frombuffer(buffer, np.uint8)[: text_offsets[-1]]
        is_boundary = (
            _piece_start_mask(data) if self.cutting else np.zeros(len(data) + 1, bool)
        )
        is_boundary[text_offsets] = True
        bounds = np.flatnonzero(is_boundary)
        step = PIECE_SLOTS // 16
        chunks = (
            bounds[start : start + step + 1] for start in range(0, len(bounds), step)
        )
        counts, ids = zip(
            *(self._ids_of(buffer, chunk) for chunk in chunks), strict=True
        )
        offsets = lengths_to_offsets(np.concatenate(counts))
        return offsets[np.searchsorted(bounds, text_offsets)], np.concatenate(ids)


class DocumentEncoder:
    """Encodes documents in Spark tasks. The tokenizer file is only required on the driver."""

    def __init__(self, spark: SparkSession, path: str, end_id: int):
        self._shared = spark.sparkContext.broadcast(
            {"definition": Path(path).read_text("utf-8")}
        )
        self._end_id = end_id

    def __call__(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
        """Tokenize ``body`` and yield ``(batch, offsets, ids)``, ending each text with ``end_id``."""
        # Workers retain broadcast values between tasks, which preserves the piece cache. The encoder
        # is only stored back at the end, so a failed task cannot leave it partially updated.
        worker_state = self._shared.value
        encoder = worker_state.pop("encoder", None) or PieceEncoder(
            worker_state["definition"]
        )
        for batch in rebatch_by_text_size(batches, _TEXT_BYTES_PER_BATCH):
            offsets, ids = encoder.encode(batch["body"].to_pylist())
            terminated_ids = np.insert(ids, offsets[1:], self._end_id)
            yield batch, offsets + np.arange(len(offsets)), terminated_ids
        worker_state["encoder"] = encoder


def serialize_token_ids(offsets: np.ndarray, ids: np.ndarray) -> pa.Array:
    """Serialize ``ids``, split at ``offsets``, to a binary column of little-endian uint32 values."""
    buffers = [
        None,
        pa.py_buffer(4 * offsets),
        pa.py_buffer(ids.astype("<u4", copy=False)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )
