"""Pack tokenized documents into training sequences using bounded-space online bin packing.

Each task keeps a fixed number of bins (windows) open and assigns every piece to the best-fitting one.
If none fits, the fullest bin is emitted so a new one can be opened (Csirik and Johnson, "Bounded Space
On-Line Bin Packing: Best Is Better than First", 2001). Finally, each task repacks its underfilled
bins, leaving at most one, which is merged with the leftovers of other tasks.
"""

import bisect
import itertools
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from functools import partial, reduce
from operator import attrgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    col,
    collect_list,
    concat,
    floor,
    lit,
    make_valid_utf8,
    rpad,
    sort_array,
    struct,
    when,
)

from orderloom.llm.bpe import block_encoder, read_tokenizer_json
from orderloom.llm.documents import text_or_empty
from orderloom.llm.tasks import map_groups, map_partitions, iter_text_blocks
from orderloom.scratch import materialize_with_metrics

ID_BYTES = 4
"""Token ids are stored as little-endian unsigned 32-bit integers."""

_BLOCK_BYTES = 8 * 2**20
_PIECES_PER_BATCH = 1024
_PIECE_SCHEMA = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("start", pa.int64()),
        ("doc_tokens", pa.int64()),
        ("ids", pa.binary()),
        ("length", pa.int64()),
        ("sequence_id", pa.int64()),
        ("offset", pa.int64()),
        ("left_by", pa.int64()),
    ]
)


@dataclass(frozen=True)
class PackingConfig:
    """Packing settings. A piece is split to fill a sequence that would need more than ``max_padding`` padding."""

    length: int = 1024
    open_windows: int = 128
    max_padding: int = 16
    merge_fan_in: int = 32
    separator_id: int = 0

    def __post_init__(self) -> None:
        if (
            not 0 <= self.max_padding < self.length
            or self.open_windows < 1
            or self.merge_fan_in < 2
        ):
            raise ValueError(f"impossible settings: {self}")


class Piece(NamedTuple):
    doc_id: int | None
    start: int
    doc_tokens: int
    ids: bytes

    @property
    def length(self) -> int:
        return len(self.ids) // ID_BYTES

    def part(self, start: int, stop: int) -> "Piece":
        return Piece(
            self.doc_id,
            self.start + start,
            self.doc_tokens,
            self.ids[start * ID_BYTES : stop * ID_BYTES],
        )


@dataclass
class SequenceBin:
    room: int
    pieces: list[Piece] = field(default_factory=list)

    def add(self, piece: Piece) -> None:
        self.pieces.append(piece)
        self.room -= piece.length


def pack_best_fit(
    pieces: Iterable[Piece], length: int, open_windows: int, max_padding: int
) -> Iterator[SequenceBin]:
    """Pack pieces of at most ``length`` tokens by best fit. Full-length pieces bypass the open bins.

    Only bins still open at the end of the input can have more free capacity than ``max_padding``.
    """
    open_bins: list[SequenceBin] = []
    capacity_key = attrgetter("room")
    for piece in pieces:
        if (
            len(open_bins) == open_windows
            and open_bins[-1].room < piece.length < length
        ):
            fullest_bin = open_bins.pop(0)
            if (free_capacity := fullest_bin.room) > max_padding:
                fullest_bin.add(piece.part(0, free_capacity))
                piece = piece.part(free_capacity, piece.length)
            yield fullest_bin
        best_fit_index = bisect.bisect_left(open_bins, piece.length, key=capacity_key)
        target_bin = (
            open_bins.pop(best_fit_index)
            if best_fit_index < len(open_bins)
            else SequenceBin(length)
        )
        target_bin.add(piece)
        if target_bin.room:
            bisect.insort(open_bins, target_bin, key=capacity_key)
        else:
            yield target_bin
    yield from open_bins


def _pack_pieces(
    pieces: Iterable[Piece], settings: PackingConfig
) -> Iterator[SequenceBin]:
    """Pack by best fit, then repack the pieces of underfilled bins using a single open bin."""
    pieces_to_repack: list[Piece] = []
    for sequence_bin in pack_best_fit(
        pieces, settings.length, settings.open_windows, settings.max_padding
    ):
        if sequence_bin.room > settings.max_padding:
            pieces_to_repack += sequence_bin.pieces
        else:
            yield sequence_bin
    yield from pack_best_fit(pieces_to_repack, settings.length, 1, settings.max_padding)


def _emit_piece_batches(
    bins: Iterable[SequenceBin], level: int, group_id: int, max_padding: int
) -> Iterator[pa.RecordBatch]:
    """Yield batches of pieces, assigning sequence ids to bins within ``max_padding`` and marking the rest as leftovers."""

    def iter_rows() -> Iterator[tuple]:
        for sequence_id, sequence_bin in enumerate(bins, level << 57 | group_id << 32):
            offset = 0
            for piece in sequence_bin.pieces:
                assignment = (
                    (sequence_id, offset, None)
                    if sequence_bin.room <= max_padding
                    else (None, None, group_id)
                )
                yield *piece, piece.length, *assignment
                offset += piece.length

    for rows in itertools.batched(iter_rows(), _PIECES_PER_BATCH):
        yield pa.record_batch(
            [list(column) for column in zip(*rows)], schema=_PIECE_SCHEMA
        )


def _tokenize(
    batches: Iterable[pa.RecordBatch], tokenizer: str, settings: PackingConfig
) -> Iterator[Piece]:
    separator = settings.separator_id.to_bytes(ID_BYTES, "little")
    for block in iter_text_blocks(batches, _BLOCK_BYTES):
        ids, offsets = block_encoder(tokenizer).encode(block["text"])
        for doc_id, (start, stop) in zip(
            block["doc_id"].to_pylist(), itertools.pairwise(offsets.tolist())
        ):
            document = Piece(
                doc_id,
                0,
                stop - start + 1,
                ids[start:stop].astype("<u4").tobytes() + separator,
            )
            for piece_start in range(0, document.length, settings.length):
                yield document.part(piece_start, piece_start + settings.length)


def _pack_partition(
    tokenizer: str, settings: PackingConfig, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    bins = _pack_pieces(_tokenize(batches, tokenizer, settings), settings)
    return _emit_piece_batches(
        bins, 0, TaskContext.get().partitionId(), settings.max_padding
    )


def _merge_leftovers(
    settings: PackingConfig, level: int, is_last: bool, leftovers: pa.Table
) -> Iterator[pa.RecordBatch]:
    pieces = map(Piece, *(leftovers[name].to_pylist() for name in Piece._fields))
    sorted_pieces = sorted(
        pieces, key=lambda piece: (-piece.length, piece.doc_id or 0, piece.start)
    )
    max_padding = settings.length if is_last else settings.max_padding
    return _emit_piece_batches(
        _pack_pieces(sorted_pieces, settings),
        level,
        leftovers["left_by"][0].as_py(),
        max_padding,
    )


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str | None = None,
    settings: PackingConfig = PackingConfig(),
) -> DataFrame:
    """Tokenize documents and pack them into sequences, returning one row per piece.

    Every token, including each document's trailing separator, appears in exactly one piece.
    ``doc_id``, ``start``, ``length`` and ``doc_tokens`` locate a piece in its document, and
    ``sequence_id`` and ``offset`` in its sequence; ``ids`` holds its token ids as bytes. Null or empty
    text yields only the separator. At most one sequence needs more than ``max_padding`` padding tokens.
    Sequence ids are unique but not consecutive. The result is materialized before it is returned, so
    it is stable across repeated reads and executor loss.
    """
    texts = docs.select(
        "doc_id", make_valid_utf8(text_or_empty()).cast("binary").alias("text")
    )
    packed = map_partitions(
        texts,
        partial(_pack_partition, read_tokenizer_json(tokenizer_file), settings),
        _PIECE_SCHEMA,
    )
    assigned_dfs = []
    for level in itertools.count(1):
        packed, metrics = materialize_with_metrics(packed, last_group=F.max("left_by"))
        assigned_dfs.append(packed.filter(col("left_by").isNull()).drop("left_by"))
        if metrics["last_group"] is None:
            return reduce(DataFrame.unionByName, assigned_dfs)
        leftovers = packed.filter(col("left_by").isNotNull()).withColumn(
            "left_by", floor(col("left_by") / settings.merge_fan_in)
        )
        merge = partial(
            _merge_leftovers,
            settings,
            level,
            metrics["last_group"] < settings.merge_fan_in,
        )
        packed = map_groups(leftovers, "left_by", merge, _PIECE_SCHEMA)


def padded_length(num_tokens: Column, length: int) -> Column:
    """Return the padded sequence length: ``num_tokens`` if it is a power of two, otherwise ``length``."""
    return when(bit_count(num_tokens) == 1, num_tokens).otherwise(length)


def assemble_sequences(
    pieces: DataFrame, length: int = PackingConfig.length
) -> DataFrame:
    """Return one row per sequence with ``sequence_id``, ``n_tokens``, ``piece_lengths`` and zero-padded ``ids``."""
    sorted_pieces = sort_array(collect_list(struct("offset", "length", "ids")))
    concatenated_ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    padded_bytes = (ID_BYTES * padded_length(col("n_tokens"), length)).cast("int")
    return (
        pieces.groupBy("sequence_id")
        .agg(F.sum("length").alias("n_tokens"), sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            "n_tokens",
            col("pieces.length").alias("piece_lengths"),
            rpad(concatenated_ids, padded_bytes, lit(b"\0")).alias("ids"),
        )
    )
