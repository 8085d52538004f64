"""Byte-aligned encoding of unsigned 32-bit integers, with separate control and data streams.

See Lemire, Kurz and Rupp, "Stream VByte" (2018). Each value takes one to four little-endian data bytes. A control byte
stores ``length - 1`` for four values, two bits each, starting at the least significant bits. Every row starts a new
control byte so that it can be decoded independently; its last group is zero-padded.
"""

import numpy as np
import pyarrow as pa

from marquee.llm.batches import build_binary_column, flatten_bytes, sizes_to_offsets

_GROUP_SIZE = 4
_LENGTHS = (np.arange(256)[:, None] >> 2 * np.arange(_GROUP_SIZE) & 3) + 1
# Lookup tables by control byte: the group's data byte count, and a mask of which of its 16 decoded bytes are stored.
_GROUP_BYTES = _LENGTHS.sum(axis=1)
_STORED_BYTE_MASKS = (np.arange(4) < _LENGTHS[:, :, None]).reshape(256, 4 * _GROUP_SIZE)


def _non_padding_mask(sizes: np.ndarray) -> np.ndarray:
    """Return a mask over the padded rows that is true for values and false for padding."""
    return np.repeat(
        np.tile([True, False], len(sizes)),
        np.column_stack([sizes, -sizes % _GROUP_SIZE]).ravel(),
    )


def encode(values: np.ndarray, sizes: np.ndarray) -> tuple[pa.Array, pa.Array]:
    """Encode ``values`` as per-row control bytes and data bytes. ``sizes`` gives the number of values in each row."""
    is_value = _non_padding_mask(sizes)
    padded = np.zeros(len(is_value), "<u4")
    padded[is_value] = values
    length_codes = sum((padded >= 1 << bits).view(np.uint8) for bits in (8, 16, 24))
    control = sum(
        length_codes[slot::_GROUP_SIZE] << 2 * slot for slot in range(_GROUP_SIZE)
    )
    data = np.compress(
        _STORED_BYTE_MASKS.take(control, axis=0).ravel(), padded.view(np.uint8)
    )
    group_offsets = sizes_to_offsets(-(-sizes // _GROUP_SIZE))
    return build_binary_column(control, group_offsets), build_binary_column(
        data, sizes_to_offsets(_GROUP_BYTES.take(control))[group_offsets]
    )


def decode(control: pa.Array, data: pa.Array, sizes: np.ndarray) -> np.ndarray:
    """Decode all rows into one flat array. Raise ``ValueError`` if the streams and ``sizes`` are inconsistent."""
    (control, group_offsets), (data, data_offsets) = flatten_bytes(
        control
    ), flatten_bytes(data)
    if (np.diff(group_offsets) != -(-sizes // _GROUP_SIZE)).any() or (
        sizes_to_offsets(_GROUP_BYTES.take(control))[group_offsets] != data_offsets
    ).any():
        raise ValueError("control bytes, data bytes and lengths disagree")
    padded = np.zeros(len(control) * _GROUP_SIZE, "<u4")
    padded.view(np.uint8)[np.flatnonzero(_STORED_BYTE_MASKS.take(control, axis=0))] = (
        data
    )
    return padded[_non_padding_mask(sizes)]
