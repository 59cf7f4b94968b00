"""A positional inverted index with phrase search.

The corpus is split into size-bounded shards, and the index holds one posting list per shard and
term. No posting list or search task is therefore larger than a shard, regardless of term frequency.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    coalesce,
    col,
    count,
    explode,
    lit,
    min_by,
    pmod,
    xxhash64,
)

from orderloom.llm.arrays import (
    lengths_to_offsets,
    offsets_to_parent_indices,
    encode_delta_lists,
    concat_ranges,
    run_offsets,
    slices_by_weight,
    sort_with_indices,
    decode_delta_lists,
)
from orderloom.llm.documents import text_hash, text_or_empty
from orderloom.llm.expressions import ALNUM_TOKEN_PATTERN
from orderloom.llm.tasks import (
    make_record_batch,
    map_cogroups,
    map_partitions,
    iter_text_blocks,
)
from orderloom.llm.words import split_words
from orderloom.scratch import (
    broadcast_if_small,
    materialize,
    materialize_with_metrics,
    new_scratch_path,
    store,
)

SHARD_BYTES = 8 * 2**20
PHRASES_PER_TASK = 200_000

_DOCUMENT_START = ""
"""Sentinel term that cannot occur in any text. Its postings are the document start positions."""
_CANDIDATES_PER_BATCH = 2**19
_POSITION_BITS = 32

_INDEX_SCHEMA = pa.schema(
    [
        ("shard", pa.int64()),
        ("term", pa.binary()),
        ("frequency", pa.int32()),
        ("gaps", pa.binary()),
        ("slot", pa.int32()),
        ("doc_id", pa.int64()),
        ("text_hash", pa.int64()),
        ("n_words", pa.int64()),
    ]
)
_MATCH_SCHEMA = pa.schema(
    [
        ("shard", pa.int64()),
        ("slot", pa.int32()),
        ("item_id", pa.string()),
        ("exact", pa.bool_()),
        ("start", pa.int64()),
        ("end", pa.int64()),
    ]
)


def _encode_posting_lists(
    shard: int, terms: pa.Array, positions: np.ndarray, offsets: np.ndarray
) -> pa.RecordBatch:
    gaps = encode_delta_lists(positions, offsets)
    return make_record_batch(
        _INDEX_SCHEMA,
        len(terms),
        shard=shard,
        term=terms,
        frequency=np.diff(offsets),
        gaps=gaps,
    )


def _build_index_shards(
    shard_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for shard, block in enumerate(
        iter_text_blocks(batches, shard_bytes), TaskContext.get().partitionId() << 32
    ):
        words = split_words(block["text"], ALNUM_TOKEN_PATTERN)
        terms, codes = words.encode()
        _, positions_by_term = sort_with_indices(codes)
        yield _encode_posting_lists(
            shard, terms, positions_by_term, lengths_to_offsets(np.bincount(codes))
        )
        yield _encode_posting_lists(
            shard,
            pa.array([_DOCUMENT_START]),
            words.text_offsets[:-1],
            lengths_to_offsets([len(block)]),
        )
        yield make_record_batch(
            _INDEX_SCHEMA,
            len(block),
            shard=shard,
            slot=np.arange(len(block)),
            doc_id=block["doc_id"],
            text_hash=block["text_hash"],
            n_words=np.diff(words.text_offsets),
        )


class _ShardPostings:
    """A subset of one shard's posting lists, stored as a single sorted array of (list id, position) keys."""

    def __init__(self, lists: pa.Table):
        self._terms = lists["term"].combine_chunks()
        positions, self._offsets = decode_delta_lists(lists["gaps"])
        self.lengths = np.diff(self._offsets)
        self._keys = (
            offsets_to_parent_indices(self._offsets) << _POSITION_BITS
        ) + positions

    def numbers(self, terms: pa.Array) -> np.ndarray:
        """Return the posting list id of each term, or -1 if absent."""
        return (
            pc.index_in(terms.cast(pa.binary()), self._terms)
            .fill_null(-1)
            .to_numpy()
            .astype(np.int64)
        )

    def positions(self, lists: np.ndarray) -> np.ndarray:
        """Return the concatenated positions of the given posting lists."""
        return self._keys[concat_ranges(self._offsets[lists], self.lengths[lists])] % (
            1 << _POSITION_BITS
        )

    def distance_to_next(
        self, lists: np.ndarray, positions: np.ndarray, direction: int
    ) -> np.ndarray:
        """Return the distance to each list's nearest posting in ``direction``, or a very large value if none exists."""
        search_keys = (lists << _POSITION_BITS) + positions
        indices = np.searchsorted(self._keys, search_keys + (direction < 0)) - (
            direction < 0
        )
        distance = direction * (self._keys.take(indices, mode="clip") - search_keys)
        return np.where(distance < 0, 1 << (_POSITION_BITS - 1), distance)


def _intersect_postings(
    postings: _ShardPostings, phrases: np.ndarray, slack: int
) -> tuple[np.ndarray, ...]:
    """Return the phrase index, start and end of each match. Phrases are equal-length rows of posting list ids."""
    length = phrases.shape[1]
    frequency_order = np.argsort(postings.lengths[phrases], axis=1)
    rarest = phrases[np.arange(len(phrases)), frequency_order[:, 0]]
    phrase_ids = offsets_to_parent_indices(lengths_to_offsets(postings.lengths[rarest]))
    position = postings.positions(rarest)
    for rank in range(1, length):
        offset = frequency_order[phrase_ids, rank]
        shift = offset - frequency_order[phrase_ids, 0]
        min_position = position + shift - slack * (shift < 0)
        is_candidate = (
            postings.distance_to_next(phrases[phrase_ids, offset], min_position, 1)
            <= slack
        )
        phrase_ids = phrase_ids[is_candidate]
        position = position[is_candidate]

    # Extend each candidate in both directions from its rarest term, taking the nearest occurrence of each term.
    bounds = {-1: position.copy(), 1: position.copy()}
    total_gap = np.zeros(len(phrase_ids), np.int64)
    for direction, cursor in bounds.items():
        for step in range(1, length):
            offset = frequency_order[phrase_ids, 0] + direction * step
            active = np.flatnonzero(
                (offset >= 0) & (offset < length) & (total_gap <= slack)
            )
            list_ids = phrases[phrase_ids[active], offset[active]]
            gap = postings.distance_to_next(
                list_ids, cursor[active] + direction, direction
            )
            total_gap[active] += gap
            cursor[active] += direction * (gap + 1)
    is_match = total_gap <= slack
    return phrase_ids[is_match], bounds[-1][is_match], bounds[1][is_match] + 1


def _merge_spans(
    keys: list[np.ndarray], start: np.ndarray, end: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent spans with equal keys. Return each merged span's first input index and its end."""
    order = np.lexsort([start, *keys])
    group_offsets = (
        offsets_to_parent_indices(run_offsets(*(key[order] for key in keys)))
        << _POSITION_BITS
    )
    running_max_end = np.maximum.accumulate(end[order] + group_offsets)
    run_starts = np.flatnonzero(
        np.concatenate(
            [[True], (start[order] + group_offsets)[1:] > running_max_end[:-1]]
        )
    )
    return order[run_starts], np.maximum.reduceat(end[order], run_starts)


def _search_shard(
    slack: int, lists: pa.Table, asked: pa.Table
) -> Iterator[pa.RecordBatch]:
    if not len(asked):
        return
    postings = _ShardPostings(lists)
    terms = asked["terms"].combine_chunks()
    document_starts = postings.positions(postings.numbers(pa.array([_DOCUMENT_START])))
    items = asked["item_id"].combine_chunks().dictionary_encode("encode")
    lengths = terms.value_lengths().to_numpy()
    for length in np.unique(lengths):
        rows = np.flatnonzero(lengths == length)
        phrases = postings.numbers(terms.take(rows).flatten()).reshape(-1, length)
        has_all_terms = (phrases >= 0).all(axis=1)
        phrases = phrases[has_all_terms]
        item_codes = items.indices.to_numpy()[rows[has_all_terms]]
        for chunk in slices_by_weight(
            postings.lengths[phrases].min(axis=1), _CANDIDATES_PER_BATCH
        ):
            phrase_ids, start, end = _intersect_postings(
                postings, phrases[chunk], slack
            )
            slot, last_slot = (
                np.searchsorted(document_starts, [start, end - 1], "right") - 1
            )
            same_doc = slot == last_slot
            if not same_doc.any():
                continue
            slot = slot[same_doc]
            item = item_codes[chunk][phrase_ids[same_doc]]
            start = start[same_doc]
            end = end[same_doc]
            exact = end - start == length
            first_span, end = _merge_spans([slot, item, exact], start, end)
            yield make_record_batch(
                _MATCH_SCHEMA,
                len(first_span),
                shard=asked["shard"][0].as_py(),
                slot=slot[first_span],
                item_id=items.dictionary.take(item[first_span]),
                exact=exact[first_span],
                start=start[first_span] - document_starts[slot[first_span]],
                end=end - document_starts[slot[first_span]],
            )


@dataclass(frozen=True)
class PositionalIndex:
    """An inverted index stored as a table with one row per posting list and one row per document."""

    table: DataFrame

    @classmethod
    def build(
        cls, docs: DataFrame, path: str | None = None, shard_bytes: int = SHARD_BYTES
    ) -> "PositionalIndex":
        """Index every word in one pass without a shuffle. Pass a new ``path`` to persist the index."""
        texts = docs.select(
            "doc_id",
            text_hash().alias("text_hash"),
            text_or_empty().cast("binary").alias("text"),
        )
        index_df = map_partitions(
            texts, partial(_build_index_shards, shard_bytes), _INDEX_SCHEMA
        )
        return cls(
            store(index_df, path or new_scratch_path(docs.sparkSession, "postings"))
        )

    @property
    def postings(self) -> DataFrame:
        """Posting lists: ``shard``, ``term``, ``frequency`` and ``gaps`` (varint-encoded position deltas)."""
        return self.table.filter(col("term").isNotNull()).select(
            "shard", "term", "frequency", "gaps"
        )

    @property
    def documents(self) -> DataFrame:
        """Document metadata: ``doc_id``, ``text_hash`` and ``n_words``, keyed by ``shard`` and ``slot``."""
        return self.table.filter(col("slot").isNotNull()).select(
            "shard", "slot", "doc_id", "text_hash", "n_words"
        )

    def search(
        self,
        phrases: DataFrame,
        slack: int = 0,
        phrases_per_task: int = PHRASES_PER_TASK,
    ) -> DataFrame:
        """Find where the ``terms`` of each ``item_id`` occur in order, with up to ``slack`` intervening words.

        Returns ``shard``, ``slot``, ``item_id``, ``start`` and ``end`` (word positions in the
        document, end exclusive) and ``exact``, which is true if there are no intervening words.
        Overlapping or adjacent matches of an item are merged on a best-effort basis.

        Each phrase is routed only to shards that contain its rarest term, and only the posting lists of
        query terms are shuffled. Inputs with more than ``phrases_per_task`` phrases are searched in blocks.
        """
        typed_phrases = phrases.select(
            col("item_id").cast("string"), col("terms").cast("array<binary>")
        )
        phrases, metrics = materialize_with_metrics(typed_phrases, rows=count("*"))
        num_blocks = max(math.ceil(metrics["rows"] / phrases_per_task), 1)
        phrases = phrases.withColumn(
            "block", pmod(xxhash64("item_id"), lit(num_blocks))
        )

        terms_with_sentinel = array_append("terms", lit(_DOCUMENT_START).cast("binary"))
        query_terms = phrases.select(
            "block", explode(terms_with_sentinel).alias("term")
        ).distinct()
        posting_lists = materialize(
            self.postings.join(materialize(query_terms.coalesce(num_blocks)), "term")
        )
        frequencies = posting_lists.groupBy("block", "term").agg(
            F.sum("frequency").alias("frequency")
        )
        phrases_by_rarest_term = materialize(
            phrases.withColumn("term", explode("terms"))
            .join(
                broadcast_if_small(frequencies.coalesce(num_blocks)),
                ["block", "term"],
                "left",
            )
            .groupBy(*phrases.columns)
            .agg(min_by("term", coalesce("frequency", lit(0))).alias("term"))
            .coalesce(num_blocks)
        )
        term_shards = posting_lists.select(
            *(col(name).alias(name) for name in ("shard", "block", "term"))
        )
        shard_queries = term_shards.join(
            phrases_by_rarest_term, ["block", "term"]
        ).drop("term")
        return map_cogroups(
            posting_lists,
            shard_queries,
            ["shard", "block"],
            partial(_search_shard, slack),
            _MATCH_SCHEMA,
        )
