"""Allow or block URLs using explicit rules, falling back to a trained classifier when no rule matches."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    regexp_extract,
    struct,
    when,
)

from orderloom.llm.arrays import binary_parts, mix, offsets_to_parent_indices
from orderloom.llm.documents import bounded_sample
from orderloom.llm.expressions import lower_ascii
from orderloom.llm.logistic import FtrlConfig, LogisticModel, SparseRows, train_logistic
from orderloom.scratch import materialize

MAX_LABELLED_ROWS = 100_000
THRESHOLD = 0.5

TRAINING_CONFIG = FtrlConfig(learning_rate=3.0, l1=2.0, passes=10)
"""Few of a URL's n-grams are informative, so a strong L1 penalty keeps the other weights at zero."""

_SHORTEST_NGRAM, _LONGEST_NGRAM = 3, 5
_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule for paths that start with ``path``, on ``host`` and all its subdomains."""

    verdict: Literal["allow", "block"]
    host: str
    path: str

    @property
    def name(self) -> str:
        return self.host + self.path


def _extract_host(url: Column) -> Column:
    return lower_ascii(
        regexp_extract(coalesce(url, lit("")), _HOST_AND_PATH_PATTERN, 1)
    )


def _path(url: Column) -> Column:
    return regexp_extract(coalesce(url, lit("")), _HOST_AND_PATH_PATTERN, 2)


def _hash_character_ngrams(parts: pa.Array, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and hash of every UTF-8 byte n-gram in ``parts``, with boundary markers added."""
    data, offsets = binary_parts(pc.binary_join_element_wise(b"^", parts, b"$", b""))
    parent_indices = offsets_to_parent_indices(offsets)
    bytes_left = offsets[1:][parent_indices] - np.arange(len(data))
    rolling_hash, row_indices, hashes = seed, [], []
    for length in range(1, _LONGEST_NGRAM + 1):
        rolling_hash = mix(rolling_hash, np.roll(data, 1 - length))
        if length >= _SHORTEST_NGRAM:
            row_indices.append(parent_indices[bytes_left >= length])
            hashes.append(rolling_hash[bytes_left >= length])
    return np.concatenate(row_indices), np.concatenate(hashes)


def url_features(addresses: pa.Array) -> SparseRows:
    """Return hashed character n-gram features of ``host/path`` strings, hashing host and path separately."""
    parts = pc.extract_regex(
        addresses.cast(pa.binary()), r"(?s)^(?P<host>[^/]*)(?P<path>.*)"
    )
    bags = [
        _hash_character_ngrams(parts.field(name), seed)
        for seed, name in enumerate(("host", "path"))
    ]
    return SparseRows.of_bags(len(addresses), bags)


def train_url_classifier(
    labelled_df: DataFrame,
    max_labelled_rows: int = MAX_LABELLED_ROWS,
    config: FtrlConfig = TRAINING_CONFIG,
) -> LogisticModel:
    """Train on at most ``max_labelled_rows`` distinct rows of ``url`` and a boolean ``blocked``.

    Rows with a null in either column are ignored. With no training rows, the model blocks nothing.
    """
    url = col("url")
    examples = (
        labelled_df.dropna(subset=["url", "blocked"])
        .select(
            concat(_extract_host(url), _path(url)).alias("text"),
            col("blocked").cast("int").alias("label"),
        )
        .distinct()
    )
    return train_logistic(
        materialize(bounded_sample(examples, max_labelled_rows)), url_features, config
    )


def _longest_matching_rule(
    rules: Sequence[UrlRule], host: Column, path: Column
) -> Column:
    rule_matches = [
        when(
            ((host == rule.host) | host.endswith(f".{rule.host}"))
            & path.startswith(rule.path),
            struct(lit(rule.name).alias("name"), lit(rule.verdict).alias("verdict")),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.name))
    ]
    return coalesce(
        *rule_matches, lit(None).cast("struct<name: string, verdict: string>")
    )


def classify_urls(
    pages: DataFrame,
    model: LogisticModel,
    rules: Sequence[UrlRule] = (),
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and ``block_score`` for every row.

    The host follows the first ``://`` and is lower-cased; the path ends at ``?`` or ``#``. Both are
    empty for a null ``url`` or one without ``://``. The longest matching rule applies, with ties going
    to the earlier rule. If none matches, ``rule`` is null and a score above ``threshold`` blocks the URL.
    """
    host = col("host")
    path = col("path")
    rule = col("rule")
    scored_df = pages.select(
        "page_id",
        _extract_host(col("url")).alias("host"),
        _path(col("url")).alias("path"),
    ).withColumns(
        {
            "rule": _longest_matching_rule(rules, host, path),
            "block_score": model.probability(concat(host, path)),
        }
    )
    model_verdict = when(col("block_score") > threshold, "block").otherwise("allow")
    return scored_df.select(
        "page_id",
        host,
        path,
        rule["name"].alias("rule"),
        coalesce(rule["verdict"], model_verdict).alias("verdict"),
        "block_score",
    )
