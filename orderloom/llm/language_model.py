"""An n-gram language model of a whole corpus, stored as sharded Elias-Fano tries.

Smoothing pools the counts of all orders under a Dirichlet prior centred on the unigram model::

    p(w | u v) = (c(u v w) + c(v w) + m(v) p(w)) / (c(u v) + c(v) + m(v))

The prior strength m(v) grows with the count of v, as does its number of distinct continuations.
Each trie node stores numerator / m as its probability, and m / denominator of the *next* word as
its back-off weight. Applying that weight one token early (Heafield et al., "Language Model Rest
Costs and Space-Efficient Storage", 2012) allows each token to be scored with a single lookup.

No n-grams are pruned. Tokens are shuffled to their shard for scoring, so no task loads the whole model.
"""

import json
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from functools import lru_cache, partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from orderloom import files
from orderloom.llm.arrays import (
    binary_array,
    binary_parts,
    factorize,
    mix,
    lengths_to_offsets,
    offsets_to_parent_indices,
    encode_varint_lists,
    encode_delta_lists,
    run_offsets,
    slices_by_weight,
    decode_varint_lists,
    decode_delta_lists,
)
from orderloom.llm.ngram_counts import (
    Sharding,
    SuffixCounts,
    Unigrams,
    find_frequent_suffixes,
    merge_partial_counts,
    build_packed_counts,
    build_ngram_paths,
    iter_token_blocks,
)
from orderloom.llm.ngram_trie import TrieLevel, TrieMatches, NgramTrie, quantize
from orderloom.llm.tasks import (
    make_record_batch,
    map_groups,
    map_partitions,
    eager_shuffle_cleanup,
    stream_groups,
)
from orderloom.llm.vocabulary import BOUNDARY_ID, EncodedCorpus, encode_corpus
from orderloom.scratch import new_scratch_path

ORDER = 3
SHARD_TOKENS = 2**21

_PACKED_BYTES_PER_BATCH = 3 * 2**20
_SHARD_SCHEMA = pa.schema([("shard", pa.int64()), ("ngrams", pa.int64())])
_REQUEST_SCHEMA = pa.schema(
    [
        ("shard", pa.int64()),
        ("block", pa.int64()),
        ("ids", pa.binary()),
        ("rows", pa.binary()),
        ("tokens", pa.binary()),
    ]
)
_RESPONSE_SCHEMA = pa.schema(
    [("block", pa.int64()), ("rows", pa.binary()), ("scores", pa.binary())]
)
_SCORE_SCHEMA = pa.schema([("row", pa.int64()), ("score", pa.float64())])
_UNIGRAM_SCORE_SCHEMA = pa.schema(
    [
        ("row", pa.int64()),
        ("doc_id", pa.int64()),
        ("n_tokens", pa.int64()),
        ("n_known", pa.int64()),
        ("unigram_score", pa.float64()),
    ]
)


def prior_strength(counts: np.ndarray) -> np.ndarray:
    """Return the Dirichlet prior strength m(v), given the count of v."""
    return 16 * np.maximum(counts, 1) ** 0.75


class _TrieBuilder:
    """Smooths and encodes trie nodes level by level.

    For each node (w, v, u) of the latest level, it tracks the smoothing numerator divided by m(v),
    the counts in the next word's denominator, m(w) and m(v).
    """

    def __init__(self, unigrams: Unigrams, order: int):
        self._unigrams, self._order = unigrams, order
        self._numerator = self._next_counts = self._word_prior = self._context_prior = (
            np.empty(0, np.float32)
        )
        self.levels: list[TrieLevel] = []

    def add_level(
        self, parents: np.ndarray, ids: np.ndarray, counts: np.ndarray
    ) -> None:
        """Add the next trie level. Nodes must be sorted by parent and id."""
        depth = len(self.levels) + 1
        counts = counts.astype(np.float32, copy=False)
        links = TrieLevel.link(parents, ids, parent_count=max(len(self._numerator), 1))
        if depth == 1:
            self._numerator = self._unigrams.probability(counts)
            self._next_counts, self._word_prior = counts, prior_strength(counts)
        else:
            self._context_prior = (
                prior_strength(self._unigrams.count(ids).astype(np.float32))
                if depth == 2
                else self._context_prior[parents]
            )
            self._numerator = self._numerator[parents] + counts / self._context_prior
            self._next_counts, self._word_prior = (
                self._next_counts[parents] + counts,
                self._word_prior[parents],
            )
        backoffs = (
            -np.log10(1 + self._next_counts / self._word_prior)
            if depth < self._order
            else np.empty(0)
        )
        self.levels.append(
            TrieLevel(
                *links,
                *quantize(np.log10(self._numerator), counts),
                *quantize(backoffs, counts),
            )
        )


@dataclass(frozen=True)
class _TrieStore:
    """Locates, builds and reads the model's trie files from within Spark tasks."""

    folder: str
    order: int
    unigrams: Unigrams
    sharding: Sharding

    def path(self, shard: int | None = None) -> str:
        """Return the path of a shard's trie, or of the frequent-suffix trie if ``shard`` is None."""
        return (
            f"{self.folder}/{'frequent' if shard is None else f'shard-{shard:06}'}.trie"
        )

    def build_frequent(self, suffix_counts: SuffixCounts) -> None:
        builder, node_by_path = _TrieBuilder(self.unigrams, self.order), {(): 0}
        for length in range(1, self.order):
            paths = sorted(path for path in suffix_counts if len(path) == length)
            nodes = [
                (node_by_path[path[:-1]], path[-1], suffix_counts[path])
                for path in paths
            ]
            builder.add_level(*np.array(nodes, np.int64).reshape(-1, 3).T)
            node_by_path = {path: node for node, path in enumerate(paths)}
        NgramTrie(builder.levels).save(self.path())

    def build_shard(
        self, shard: int, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        id_range = self.unigrams.distinct + 2
        id_type = np.min_scalar_type(-id_range - 1)

        def unpack_counts(packed: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
            ids = decode_varint_lists(packed["ids"])[0].astype(id_type)
            return ids.reshape(-1, self.order), decode_varint_lists(packed["counts"])[
                0
            ].astype(np.int32)

        paths, weights = merge_partial_counts(
            unpack_counts(chunk)
            for batch in batches
            for chunk in _split_packed_batch(batch)
        )
        builder = _TrieBuilder(self.unigrams, self.order)
        nodes = np.int64(0)
        hashes = np.zeros(1, np.uint64)
        for depth in range(self.order):
            keys, nodes = factorize(nodes * np.int64(id_range) + paths[:, depth])
            parents, ids = (keys // id_range).astype(np.int32), (
                keys % id_range
            ).astype(id_type)
            counts = np.bincount(nodes, weights).astype(np.float32)
            if depth < self.order - 1:
                # Shard-local counts are complete except for frequent suffixes, which span shards.
                hashes = mix(hashes[parents], ids)
                counts = np.maximum(counts, self.sharding.count_if_frequent(hashes))
            builder.add_level(parents, ids, counts)
        NgramTrie(builder.levels).save(self.path(shard))
        yield make_record_batch(
            _SHARD_SCHEMA,
            1,
            shard=shard,
            ngrams=len(builder.levels[-1].probability_codes),
        )

    def request(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield one scoring request per block and shard, with the n-gram paths and their source rows."""
        for block, ids, text_offsets in iter_token_blocks(
            batch.sort_by("row") for batch in batches
        ):
            paths = build_ngram_paths(ids, self.order)
            sort_indices, shards = self.sharding.deal(paths)
            rows = block["row"].to_numpy()[
                offsets_to_parent_indices(text_offsets)[sort_indices]
            ]
            shard_offsets = run_offsets(shards)
            row_offsets = run_offsets(shards, rows)
            shard_run_offsets = np.searchsorted(row_offsets, shard_offsets)
            yield make_record_batch(
                _REQUEST_SCHEMA,
                len(shard_offsets) - 1,
                shard=shards[shard_offsets[:-1]],
                block=block["row"][0].as_py(),
                ids=encode_varint_lists(
                    paths.take(sort_indices, axis=0).ravel(), self.order * shard_offsets
                ),
                rows=encode_delta_lists(rows[row_offsets[:-1]], shard_run_offsets),
                tokens=encode_varint_lists(np.diff(row_offsets), shard_run_offsets),
            )

    def answer(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield one response per request with each text's partial score. Expects requests sorted by shard."""
        frequent_trie = NgramTrie.open(self.path())
        open_shard = lru_cache(1)(NgramTrie.open)
        for batch in batches:
            for start, stop in pairwise(run_offsets(batch["shard"].to_numpy())):
                shard_trie = open_shard(self.path(batch["shard"][start].as_py()))
                for requests in _split_packed_batch(batch[start:stop]):
                    paths = decode_varint_lists(requests["ids"])[0].reshape(
                        -1, self.order
                    )
                    token_counts, text_offsets = decode_varint_lists(requests["tokens"])
                    sums = np.add.reduceat(
                        self._token_scores(shard_trie, frequent_trie, paths),
                        lengths_to_offsets(token_counts)[:-1],
                    )
                    scores = binary_array(
                        sums.view(np.uint8), sums.itemsize * text_offsets
                    )
                    yield make_record_batch(
                        _RESPONSE_SCHEMA,
                        len(requests),
                        block=requests["block"],
                        rows=requests["rows"],
                        scores=scores,
                    )

    def _token_scores(
        self, shard_trie: NgramTrie, frequent_trie: NgramTrie, paths: np.ndarray
    ) -> np.ndarray:
        """Score each token by its longest match.

        A shard may be missing a frequent suffix, so short matches are also looked up in ``frequent_trie``.
        """

        def score_matches(matches: TrieMatches, word_ids: np.ndarray) -> np.ndarray:
            match_scores = matches.probabilities + matches.backoffs * (
                word_ids != BOUNDARY_ID
            )
            return np.where(
                matches.depths > 0, match_scores, np.log10(self.unigrams.probability(0))
            )

        shard_matches = shard_trie.longest_match(paths)
        scores = score_matches(shard_matches, paths[:, 0])
        short_idx = np.flatnonzero(shard_matches.depths < self.order - 1)
        frequent_matches = frequent_trie.longest_match(paths[short_idx])
        is_longer = frequent_matches.depths > shard_matches.depths[short_idx]
        scores[short_idx[is_longer]] = score_matches(
            frequent_matches, paths[short_idx, 0]
        )[is_longer]
        return scores


def _split_packed_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    for row_slice in slices_by_weight(
        pc.binary_length(batch["ids"]).to_numpy(), _PACKED_BYTES_PER_BATCH
    ):
        yield batch[row_slice]


def _sum_shard_scores(
    first_backoff: float, replies: pa.Table
) -> Iterator[pa.RecordBatch]:
    rows, inverse_indices = np.unique(
        decode_delta_lists(replies["rows"])[0], return_inverse=True
    )
    sums = np.bincount(
        inverse_indices, binary_parts(replies["scores"])[0].view(np.float64)
    )
    yield make_record_batch(
        _SCORE_SCHEMA, len(rows), row=rows, score=first_backoff + sums
    )


def _score_unigrams(
    unigrams: Unigrams, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for block, ids, offsets in iter_token_blocks(batches):
        counts = unigrams.count(ids)
        yield make_record_batch(
            _UNIGRAM_SCORE_SCHEMA,
            len(block),
            **{name: block[name] for name in ("row", "doc_id", "n_tokens")},
            n_known=np.add.reduceat(counts > 0, offsets[:-1], dtype=np.int64),
            unigram_score=np.add.reduceat(
                np.log10(unigrams.probability(counts)), offsets[:-1]
            ),
        )


def _lists_to_arrays(fields: dict) -> dict:
    lists = {name: value for name, value in fields.items() if isinstance(value, list)}
    return fields | {
        name: np.array(value, "u8" if name == "hashes" else "i8")
        for name, value in lists.items()
    }


class LanguageModel:
    """A model loaded from a directory written by :meth:`train`, which must be readable by all executors."""

    def __init__(self, spark: SparkSession, model_dir: str):
        metadata = json.loads(
            files.read_text(spark, f"{model_dir}/model.json"),
            object_hook=_lists_to_arrays,
        )
        self.unigrams = Unigrams(**metadata["unigrams"])
        self.vocabulary = spark.read.schema(
            "word binary, id bigint, count bigint"
        ).parquet(f"{model_dir}/vocabulary")
        sharding = Sharding(**metadata["sharding"])
        self._tries = _TrieStore(
            files.qualify_path(spark, model_dir),
            metadata["order"],
            self.unigrams,
            sharding,
        )

    @classmethod
    def train(
        cls,
        corpus: EncodedCorpus,
        model_dir: str | None = None,
        order: int = ORDER,
        shard_tokens: int = SHARD_TOKENS,
    ) -> "LanguageModel":
        """Train on the corpus texts flagged as ``learned``, and write the model to a new ``model_dir``.

        ``shard_tokens`` bounds per-task memory. A model trained on no texts scores every text as 0.
        """
        if order < 2:
            raise ValueError("order must be at least 2")
        spark = corpus.texts.sparkSession
        texts = corpus.texts.filter("learned").select("n_tokens", "ids")
        model_dir = files.make_folder(
            spark, model_dir or new_scratch_path(spark, "language-model")
        )
        unigrams = Unigrams.of(corpus)
        frequent_suffixes = find_frequent_suffixes(texts, unigrams, order, shard_tokens)
        trie_store = _TrieStore(
            model_dir,
            order,
            unigrams,
            Sharding.of(frequent_suffixes, unigrams.tokens, shard_tokens),
        )
        trie_store.build_frequent(frequent_suffixes)
        with eager_shuffle_cleanup(spark):
            counts = build_packed_counts(texts, order, trie_store.sharding)
            stream_groups(
                counts, "shard", trie_store.build_shard, _SHARD_SCHEMA
            ).write.parquet(f"{model_dir}/shards")
        corpus.vocabulary.write.parquet(f"{model_dir}/vocabulary")
        files.write_text(
            spark,
            f"{model_dir}/model.json",
            json.dumps(asdict(trie_store), default=np.ndarray.tolist),
        )
        return cls(spark, model_dir)

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_tokens``, ``n_known``, ``unigram_score`` and ``score`` for each document.

        Both scores are log10 probabilities of the words plus the end-of-text token; null or empty
        texts are scored on that token alone. All out-of-vocabulary words share one probability.
        """
        return self.score_encoded(encode_corpus(docs, vocabulary=self.vocabulary).texts)

    def score_encoded(self, texts: DataFrame) -> DataFrame:
        """Like :meth:`score`, for texts that are already encoded with this model's vocabulary."""
        requests = map_partitions(
            texts.select("row", "n_tokens", "ids"), self._tries.request, _REQUEST_SCHEMA
        )
        # Shards are read-only, so Spark can split a skewed shard's requests across partitions.
        rebalanced = requests.hint("rebalance", "shard").sortWithinPartitions("shard")
        responses = map_partitions(rebalanced, self._tries.answer, _RESPONSE_SCHEMA)

        boundary_count = self.unigrams.counts[BOUNDARY_ID]
        first_backoff = float(
            -np.log10(
                1
                + (self._tries.order - 1)
                * boundary_count
                / prior_strength(boundary_count)
            )
        )
        scores = map_groups(
            responses, "block", partial(_sum_shard_scores, first_backoff), _SCORE_SCHEMA
        )
        unigram_scores = map_partitions(
            texts, partial(_score_unigrams, self.unigrams), _UNIGRAM_SCORE_SCHEMA
        )
        return unigram_scores.join(scores, "row").drop("row")
