"""Detect benchmark contamination in training documents using a positional index."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    explode,
    greatest,
    least,
    lit,
    size,
    sort_array,
    transform,
    when,
)

from orderloom.llm.documents import document_key, keyed_rows, text_or_empty
from orderloom.llm.expressions import (
    ALNUM_TOKEN_PATTERN,
    indices,
    let,
    lower_ascii,
    extract_words,
)
from orderloom.llm.positional_index import PositionalIndex
from orderloom.scratch import materialize

WINDOW_WORDS = 10
PHRASE_SLOP = 2


def build_benchmark_windows(
    benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Return ``item_id`` and ``terms`` per sliding word window. Short items yield one, empty items none."""

    def build_windows(words: Column) -> Column:
        window_size = least(size(words), lit(window_words))
        num_windows = when(window_size > 0, size(words) - window_size + 1).otherwise(0)
        return transform(
            indices(num_windows),
            lambda start: transform(indices(window_size), lambda i: words[start + i]),
        )

    terms = explode(
        let(
            extract_words(lower_ascii(text_or_empty()), ALNUM_TOKEN_PATTERN),
            build_windows,
        )
    )
    return benchmark.select("item_id", terms.alias("terms"))


def measure_contamination(
    index: PositionalIndex,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    slop: int = PHRASE_SLOP,
) -> DataFrame:
    """Measure each indexed document's overlap with the ``text`` of benchmark items.

    Returns ``doc_id``, ``text_hash`` and ``n_words``, plus ``n_hit``, the number of words covered by
    exact window matches, and ``items``, the sorted ids of those windows' items as strings.
    ``n_near`` counts the words covered by near matches, which have 1 to ``slop`` inserted words.
    Items that share an id count as one; items with a null id add to the counts but are not listed.
    """
    doc_keys = ["shard", "slot"]
    preceding_rows = (
        Window.partitionBy(*doc_keys)
        .orderBy("start", "end")
        .rowsBetween(Window.unboundedPreceding, -1)
    )

    def count_newly_covered(condition: Column) -> Column:
        covered_until = greatest(
            "start", F.max(when(condition, col("end"))).over(preceding_rows)
        )
        return when(condition, greatest(col("end") - covered_until, lit(0)))

    is_exact = col("exact")
    hits_df = (
        index.search(build_benchmark_windows(benchmark, window_words), slop)
        .withColumns(
            {
                "hit": count_newly_covered(is_exact),
                "near": count_newly_covered(~is_exact),
            }
        )
        .groupBy(*doc_keys)
        .agg(
            F.sum("hit").alias("n_hit"),
            F.sum("near").alias("n_near"),
            sort_array(collect_set(when(is_exact, col("item_id")))).alias("items"),
        )
    )
    return index.documents.join(hits_df, doc_keys, "left").select(
        "doc_id",
        "text_hash",
        "n_words",
        coalesce("n_hit", lit(0)).alias("n_hit"),
        coalesce("items", array().cast("array<string>")).alias("items"),
        coalesce("n_near", lit(0)).alias("n_near"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Drop documents whose text contains an exact match for any benchmark window."""
    index = PositionalIndex.build(docs)
    matches_df = (
        index.search(build_benchmark_windows(benchmark, window_words))
        .select("shard", "slot")
        .distinct()
    )
    contaminated_df = index.documents.join(matches_df, ["shard", "slot"], "left_semi")
    keys_df = materialize(
        contaminated_df.select(document_key(col("text_hash")).alias("key")).distinct()
    )
    return keyed_rows(docs).join(keys_df, "key", "left_anti").select("row.*")
