"""Split texts at guaranteed token boundaries so that each distinct piece is tokenised only once per batch."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from meterworks.llm.arrays import binary_array, unpack_binary_array
from meterworks.llm.batches import decode_texts
from meterworks.llm.words import SPACE

# Larger slices contain more repeated pieces, so they deduplicate better.
PIECE_SLICE_BYTES = 16 << 20

# Possible leading bytes of a UTF-8 whitespace character.
_MAY_BEGIN_SPACE = np.isin(
    np.arange(256), [*range(0x09, 0x0E), *range(0x1C, 0x21), 0xC2, 0xE1, 0xE2, 0xE3]
)
_IS_ASCII_LETTER = np.array([bytes([byte]).isalpha() for byte in range(256)])


class EncodedPieces(NamedTuple):
    """Dictionary-encoded pieces. Text ``i`` is the entries of ``distinct`` at ``indices[bounds[i]:bounds[i + 1]]``."""

    distinct: list[str]
    indices: np.ndarray
    bounds: np.ndarray


def split_pieces(texts: pa.LargeBinaryArray) -> EncodedPieces:
    """Split texts into dictionary-encoded pieces.

    Splits occur before each space whose next byte cannot start whitespace, and between an ASCII letter and a full
    stop or comma. Pre-tokenisers split there too, whether they drop whitespace or attach a space to the next word.
    """
    data, text_offsets = unpack_binary_array(texts)
    is_boundary = np.append(data == SPACE, True)
    is_boundary[:-2] &= ~_MAY_BEGIN_SPACE[data[1:]]
    punctuation_indices = np.flatnonzero((data == ord(".")) | (data == ord(",")))
    is_boundary[punctuation_indices] = _IS_ASCII_LETTER[data[punctuation_indices - 1]]
    is_boundary[text_offsets] = True
    offsets = np.flatnonzero(is_boundary)
    encoded = binary_array(data, offsets).dictionary_encode()
    return EncodedPieces(
        decode_texts(encoded.dictionary),
        encoded.indices.to_numpy(),
        np.searchsorted(offsets, text_offsets),
    )
