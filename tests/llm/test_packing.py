import json
import zlib
from collections import Counter, defaultdict
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from orderloom.llm.bpe import block_encoder, read_tokenizer_json
from orderloom.llm.packing import (
    PackingConfig,
    Piece,
    assemble_sequences,
    pack_best_fit,
    pack_documents,
)
from orderloom.llm.queries import packing_layout
from tests.llm.corpora import make_df, generate_prose, read_rows

TOKENIZER_DEFINITION = read_tokenizer_json()
TOKENIZER = Tokenizer.from_str(TOKENIZER_DEFINITION)
FRAGMENTS = [
    *" \n\t\u00a0\u0085\u2003\x1c'Éß漢",
    "  ",
    "'s",
    "the",
    "42",
    "!!",
    "<|endoftext|>",
]


def encode_text(text):
    return np.array(
        [*TOKENIZER.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
    )


def sequence_sizes(pieces):
    """Return the sorted token counts of the sequences, asserting that each sequence's pieces are contiguous."""
    spans_by_sequence = defaultdict(list)
    for piece in pieces:
        spans_by_sequence[piece.sequence_id].append((piece.offset, piece.length))
    for spans in spans_by_sequence.values():
        offsets, lengths = zip(*sorted(spans))
        assert min(lengths) > 0 and list(offsets) == [0, *accumulate(lengths)][:-1]
    return sorted(
        sum(length for _, length in spans) for spans in spans_by_sequence.values()
    )


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=4)).map("".join),
        max_size=5,
    )
)
def test_block_encoder_matches_reference_tokenizer(texts):
    ids, offsets = block_encoder(TOKENIZER_DEFINITION).encode(
        pa.array(texts, pa.string())
    )
    assert [ids[start:stop].tolist() for start, stop in pairwise(offsets)] == [
        encode_text(text)[:-1].tolist() for text in texts
    ]


def test_block_encoder_supports_token_ids_out_of_merge_order():
    definition = json.loads(TOKENIZER_DEFINITION)
    text = generate_prose(1, 200)
    vocabulary = definition["model"]["vocab"]
    vocabulary |= {
        token: 50_000 - token_id
        for token, token_id in vocabulary.items()
        if token_id <= 50_000
    }
    ids, _ = block_encoder(json.dumps(definition)).encode(pa.array([text]))
    assert ids.tolist() == Tokenizer.from_str(json.dumps(definition)).encode(text).ids


def test_every_token_is_packed_exactly_once(spark, tables):
    pieces = packing_layout(spark, tables).collect()
    encoded_docs = defaultdict(list)
    coverage_deltas = Counter()
    for doc_id, text in read_rows(tables, "documents"):
        ids = encode_text(text)
        encoded_docs[doc_id, len(ids)].append(ids)
        coverage_deltas.update(
            {(doc_id, len(ids), 0): -1, (doc_id, len(ids), len(ids)): 1}
        )
    for piece in pieces:
        doc_key, end = (piece.doc_id, piece.doc_tokens), piece.start + piece.length
        assert piece.ids_crc32 in [
            zlib.crc32(ids[piece.start : end]) for ids in encoded_docs[doc_key]
        ]
        coverage_deltas.update({(*doc_key, piece.start): 1, (*doc_key, end): -1})
    assert not any(coverage_deltas.values())
    assert all(1008 <= size <= 1024 for size in sequence_sizes(pieces)[1:])


def test_partial_sequences_are_merged_hierarchically_across_tasks(spark):
    docs = [(n, generate_prose(n, 3 + n % 17)) for n in range(200)]
    config = PackingConfig(length=64, open_windows=4, max_padding=1, merge_fan_in=2)
    pieces_df = pack_documents(
        make_df(spark, "documents", docs).repartition(7), settings=config
    )
    rows = pieces_df.collect()
    assert all(63 <= size <= 64 for size in sequence_sizes(rows)[1:])
    for doc_id, text in docs:
        sorted_pieces = sorted(
            (row.start, row.ids) for row in rows if row.doc_id == doc_id
        )
        assert b"".join(ids for _, ids in sorted_pieces) == encode_text(text).tobytes()

    for sequence in assemble_sequences(pieces_df, 64).collect():
        sorted_pieces = sorted(
            (row.offset, row.ids)
            for row in rows
            if row.sequence_id == sequence.sequence_id
        )
        padded_length = sequence.n_tokens if sequence.n_tokens.bit_count() == 1 else 64
        assert sequence.ids == b"".join(ids for _, ids in sorted_pieces).ljust(
            4 * padded_length, b"\0"
        )


@pytest.mark.parametrize(
    "lengths, max_padding, windows",
    [
        ([5, 7, 3, 5], 9, [[7, 3], [5, 5]]),
        ([6, 8, 7, 4], 9, [[8], [6, 4], [7]]),
        ([6, 8, 7, 4], 1, [[8, 2], [6, 4], [5]]),
        ([6, 8, 10, 2], 1, [[10], [8, 2], [6]]),
    ],
    ids=["tightest window", "fullest is emitted", "cut to fill", "full piece"],
)
def test_best_fit_packing_with_two_open_windows(lengths, max_padding, windows):
    pieces = [
        Piece(n, 0, length, bytes(4 * length)) for n, length in enumerate(lengths)
    ]
    packed = pack_best_fit(pieces, length=10, open_windows=2, max_padding=max_padding)
    assert [[piece.length for piece in window.pieces] for window in packed] == windows
