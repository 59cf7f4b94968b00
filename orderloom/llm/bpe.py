"""Batched byte-level BPE tokenization, many times faster than encoding each text separately.

The tokenizer's split pattern always starts a new token where whitespace follows non-whitespace.
Texts are split there, and each distinct chunk in a block is encoded once. Simple chunks use
tiktoken, loaded with the same merges. All others (long chunks, other scripts, added tokens) fall
back to the ``tokenizers`` library, so the ids always match its output for the full text.
"""

import json
import os
import re
from functools import lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from tokenizers import Tokenizer

from orderloom.llm.arrays import (
    binary_array,
    binary_parts,
    list_array,
    lengths_to_offsets,
)

DEFAULT_TOKENIZER_FILE = "byte_bpe_50k.json"

# Split pattern used by the byte-level pre-tokenizer.
_SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_SIMPLE_CHUNK_PATTERN = r"^[\t-\r ]{1,16}[!-~\x{A1}-\x{24F}]{1,64}$"
_CHUNKS_PER_CALL = 4096


def read_tokenizer_json(path: str | None = None) -> str:
    """Read and validate a tokenizer JSON file, by default ``$TOKENIZER_DIR/byte_bpe_50k.json``."""
    text = Path(
        path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER_FILE)
    ).read_text(encoding="utf-8")
    definition = json.loads(text)
    settings = [
        (definition["pre_tokenizer"] or {}).get(key)
        for key in ("type", "add_prefix_space", "use_regex")
    ]
    if definition["normalizer"] or settings != ["ByteLevel", False, True]:
        raise ValueError(
            "only byte-level BPE without a normaliser or a prefix space is supported"
        )
    return text


def _bytes_by_symbol() -> dict[str, int]:
    """Map vocabulary symbols to bytes. Printable bytes represent themselves; others use U+0100 onwards."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    unprintable = sorted(set(range(256)) - set(printable))
    return {chr(byte): byte for byte in printable} | {
        chr(256 + i): byte for i, byte in enumerate(unprintable)
    }


def _split_into_chunks(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts at whitespace boundaries and return the chunks with each text's offset into them."""
    data, text_offsets = binary_parts(texts)
    is_start = np.zeros(len(data) + 1, bool)
    is_start[2:-1] = (data[2:] == 0x20) | ((data[2:] >= 0x09) & (data[2:] <= 0x0D))
    # Split only after printable ASCII or a two-byte character from U+00C0 onwards; neither is whitespace.
    is_start[2:-1] &= ((data[1:-1] > 0x20) & (data[1:-1] < 0x7F)) | (
        (data[:-2] > 0xC2) & (data[:-2] < 0xE0)
    )
    is_start[text_offsets] = True
    offsets = np.flatnonzero(is_start)
    return binary_array(data, offsets), np.searchsorted(offsets, text_offsets)


class BlockEncoder:
    def __init__(self, definition: str):
        self._general = Tokenizer.from_str(definition)
        added_tokens = {
            token.content for token in self._general.get_added_tokens_decoder().values()
        }
        self._added_token = "|".join(map(re.escape, added_tokens)) or r"\z."
        byte_decoder = _bytes_by_symbol()
        merges = json.loads(definition)["model"]["merges"]
        vocab = list(
            dict.fromkeys(
                [*byte_decoder, *("".join(pair).replace(" ", "") for pair in merges)]
            )
        )
        ranks = {
            bytes(map(byte_decoder.get, token)): rank
            for rank, token in enumerate(vocab)
        }
        self._fast = tiktoken.Encoding(
            "own", pat_str=_SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
        )
        self._id_of_rank = np.array(
            list(map(self._general.token_to_id, vocab)), np.uint32
        )
        self._bytes_of_rank = np.array(list(map(len, vocab)))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode texts and return a flat array of token ids with each text's offset into it."""
        chunks, text_offsets = _split_into_chunks(texts)
        dict_encoded = chunks.dictionary_encode()
        distinct_chunks = dict_encoded.dictionary.cast(pa.string())
        is_simple = pc.and_not(
            pc.match_substring_regex(distinct_chunks, _SIMPLE_CHUNK_PATTERN),
            pc.match_substring_regex(distinct_chunks, self._added_token),
        ).to_numpy(zero_copy_only=False)

        id_lists = [pa.array([], pa.list_(pa.uint32()))]
        positions = []
        for mask, encode in (
            (is_simple, self._encode_ordinary),
            (~is_simple, self._encode_any),
        ):
            positions.append(np.flatnonzero(mask))
            subset = distinct_chunks.filter(mask)
            id_lists += [
                encode(subset[i : i + _CHUNKS_PER_CALL])
                for i in range(0, len(subset), _CHUNKS_PER_CALL)
            ]
        ids = (
            pa.concat_arrays(id_lists)
            .take(np.argsort(np.concatenate(positions)))
            .take(dict_encoded.indices)
        )
        return ids.values.to_numpy(), ids.offsets.to_numpy()[text_offsets]

    def _encode_ordinary(self, chunks: pa.Array) -> pa.Array:
        """Encode simple chunks as one string. Safe because each starts with whitespace and ends without it."""
        data, offsets = binary_parts(chunks)
        ranks = self._fast.encode_to_numpy(
            data.tobytes().decode(), disallowed_special=()
        )
        return list_array(
            self._id_of_rank[ranks],
            np.searchsorted(lengths_to_offsets(self._bytes_of_rank[ranks]), offsets),
        )

    def _encode_any(self, chunks: pa.Array) -> pa.Array:
        ids = [
            self._general.encode(chunk, add_special_tokens=False).ids
            for chunk in chunks.to_pylist()
        ]
        return list_array(
            np.fromiter(chain.from_iterable(ids), np.uint32),
            lengths_to_offsets(list(map(len, ids))),
        )


@lru_cache(maxsize=1)
def block_encoder(definition: str) -> BlockEncoder:
    """Return an encoder that is cached per worker process and reused across tasks."""
    return BlockEncoder(definition)
