"""Patched frame-of-reference (PFOR) encoding of 32-bit integers (Zukowski et al., 2006).

Values are encoded in blocks of 128; the last block is padded with its last value. Block layout:

====================  ==========================================================================
4 bytes               the block minimum, little-endian, which is subtracted from every value
3 bytes               the bit ``width``, the exception count, and the exception ``size``
``width`` x 16 bytes  the low bits: one 128-bit plane per bit, lowest bit and index first
each exception        1 byte for its index, and ``size`` bytes for the bits above ``width``
====================  ==========================================================================
"""

import math

import numpy as np

from martloom.llm.arrays import lengths_to_offsets, concat_ranges
from martloom.session import pickle_module_by_value

pickle_module_by_value(__name__)

BLOCK_SIZE = 128

_HEADER_DTYPE = np.dtype(
    [("minimum", "<u4"), ("width", "u1"), ("count", "u1"), ("size", "u1")]
)
_BIT_PLANE_DTYPE = np.dtype(f"V{BLOCK_SIZE // 8}")


def _bit_length(values: np.ndarray) -> np.ndarray:
    return np.frexp(values)[1]


def _unaligned_view(data: np.ndarray, dtype: np.dtype) -> np.ndarray:
    """Return a view whose element ``i`` is the value starting at byte offset ``i``."""
    return np.ndarray(max(0, len(data) - dtype.itemsize + 1), dtype, data, strides=(1,))


def _locate_exceptions(
    offsets: np.ndarray, headers: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the block index and byte offset of every exception."""
    width, count, size = (
        headers[name].astype(np.int64) for name in ("width", "count", "size")
    )
    block_idx = np.repeat(np.arange(len(headers)), count)
    list_offsets = offsets + _HEADER_DTYPE.itemsize + width * _BIT_PLANE_DTYPE.itemsize
    return block_idx, list_offsets[block_idx] + concat_ranges(
        np.zeros_like(count), count
    ) * (1 + size[block_idx])


def encode(values: np.ndarray, percentile: float = 90) -> tuple[np.ndarray, bytes]:
    """Encode ``values`` and return each block's byte offset along with the encoded bytes.

    Each block's bit width is chosen to fit at least ``percentile`` percent of its values.
    """
    padded = np.concatenate([values, np.repeat(values[-1:], -len(values) % BLOCK_SIZE)])
    frames = padded.astype(np.uint32, copy=False).reshape(-1, BLOCK_SIZE)
    headers = np.zeros(len(frames), _HEADER_DTYPE)
    headers["minimum"] = frames.min(axis=1)
    frames = frames - headers["minimum"][:, None]
    kth = max(0, math.ceil(BLOCK_SIZE * percentile / 100) - 1)
    headers["width"] = width = _bit_length(np.partition(frames, kth, axis=1)[:, kth])
    high_bits = (frames.astype(np.uint64) >> headers["width"][:, None]).astype(
        np.uint32
    )
    headers["count"] = count = np.count_nonzero(high_bits, axis=1)
    headers["size"] = size = (_bit_length(high_bits.max(axis=1)) + 7) // 8

    bounds = lengths_to_offsets(
        _HEADER_DTYPE.itemsize + width * _BIT_PLANE_DTYPE.itemsize + count * (1 + size)
    )
    offsets = bounds[:-1]
    data = np.zeros(bounds[-1], np.uint8)
    _unaligned_view(data, _HEADER_DTYPE)[offsets] = headers
    planes = _unaligned_view(data, _BIT_PLANE_DTYPE)[_HEADER_DTYPE.itemsize :]
    for bit in range(width.max(initial=0)):
        plane = np.packbits(frames & np.uint32(1 << bit) != 0, bitorder="little").view(
            _BIT_PLANE_DTYPE
        )
        planes[offsets[width > bit] + bit * _BIT_PLANE_DTYPE.itemsize] = plane[
            width > bit
        ]
    block_idx, exception_offsets = _locate_exceptions(offsets, headers)
    exception_idx = np.flatnonzero(high_bits != 0)
    data[exception_offsets], exception_bits = (
        exception_idx % BLOCK_SIZE,
        high_bits.ravel()[exception_idx],
    )
    for byte in range(size.max(initial=0)):
        has_byte = size[block_idx] > byte
        data[exception_offsets[has_byte] + 1 + byte] = (
            exception_bits[has_byte] >> 8 * byte
        ) & 0xFF
    return offsets, data.tobytes()


def decode(offsets: np.ndarray, encoded: bytes) -> np.ndarray:
    """Decode the blocks at the given byte ``offsets`` without reading any other block."""
    data = np.frombuffer(encoded, np.uint8)
    headers = _unaligned_view(data, _HEADER_DTYPE)[offsets]
    width, size = headers["width"], headers["size"]
    frames = np.zeros((len(offsets), BLOCK_SIZE), np.uint32)
    planes = _unaligned_view(data, _BIT_PLANE_DTYPE)[_HEADER_DTYPE.itemsize :]
    for bit in range(width.max(initial=0)):
        plane = np.zeros(len(offsets), _BIT_PLANE_DTYPE)
        plane[width > bit] = planes[
            offsets[width > bit] + bit * _BIT_PLANE_DTYPE.itemsize
        ]
        bits = np.unpackbits(plane.view(np.uint8), bitorder="little").reshape(
            -1, BLOCK_SIZE
        )
        frames |= bits.astype(np.uint32) << np.uint32(bit)
    block_idx, exception_offsets = _locate_exceptions(offsets, headers)
    exception_bits = np.zeros(len(block_idx), np.uint32)
    for byte in range(size.max(initial=0)):
        has_byte = size[block_idx] > byte
        exception_bits[has_byte] |= data[exception_offsets[has_byte] + 1 + byte].astype(
            np.uint32
        ) << np.uint32(8 * byte)
    frames[block_idx, data[exception_offsets]] |= exception_bits << width[block_idx]
    return (frames + headers["minimum"][:, None]).ravel()
