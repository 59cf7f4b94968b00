"""Tokenize a block of texts into lowercased words without creating a Python object per word."""

import re
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from orderloom.llm.arrays import binary_array, binary_parts

_SPACE = ord(" ")


@dataclass(frozen=True)
class Words:
    """A tokenized block of texts. Each word in ``data`` is followed by exactly one space."""

    data: np.ndarray
    byte_offsets: np.ndarray
    text_offsets: np.ndarray

    def encode(self) -> tuple[pa.Array, np.ndarray]:
        """Dictionary-encode the words, returning the distinct byte strings and each word's index."""
        encoded = binary_array(self.data, self.byte_offsets).dictionary_encode()
        return pc.binary_slice(encoded.dictionary, 0, -1), encoded.indices.to_numpy()


@cache
def _build_translation_table(word: str) -> bytes:
    """Build a byte translation table that lowercases A-Z and maps every separator to a space."""
    lowercased = bytes(range(256)).lower()
    return bytes(
        byte if re.fullmatch(word, chr(byte)) else _SPACE for byte in lowercased
    )


def _find_redundant_spaces(data: np.ndarray) -> np.ndarray:
    """Return the indices of spaces that do not directly follow a word."""
    is_redundant = data == _SPACE
    is_redundant[1:] &= data[:-1] == _SPACE
    return np.flatnonzero(is_redundant)


def split_words(texts: pa.Array | pa.ChunkedArray, word: str) -> Words:
    """Split texts into lowercased words matching the regex ``word``.

    The pattern must be a repeated character class that excludes only ASCII characters.
    """
    data, text_ends = binary_parts(
        pc.binary_join_element_wise(texts.cast(pa.binary()), b"", b" ")
    )
    data = np.frombuffer(
        data.tobytes().translate(_build_translation_table(word)), np.uint8
    )
    redundant_indices = _find_redundant_spaces(data)
    data = np.delete(data, redundant_indices)
    byte_offsets = np.flatnonzero(np.concatenate([[True], data == _SPACE]))
    return Words(
        data,
        byte_offsets,
        np.searchsorted(
            byte_offsets, text_ends - np.searchsorted(redundant_indices, text_ends)
        ),
    )
