"""Full-table reports for each corpus operator, exposed as functions of ``(spark, data_dir)``.

``data_dir`` contains the Parquet tables ``documents`` (``doc_id``, ``text``), ``labels`` (``doc_id``,
``quality``), ``benchmark`` (``item_id``, ``text``) and ``pages`` (``page_id``, ``url``, ``html``).
Reports contain counts and digests instead of texts, so results are cheap to store and compare.
"""

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    lower,
    lpad,
    sha1,
    sha2,
    size,
    sort_array,
    substring_index,
    transform,
    when,
)

from orderloom.llm import license_templates, secret_scan, warc
from orderloom.llm.decontamination import measure_contamination
from orderloom.llm.documents import is_held_out
from orderloom.llm.language_model import LanguageModel
from orderloom.llm.license_scan import find_licenses
from orderloom.llm.packing import pack_documents
from orderloom.llm.positional_index import PositionalIndex
from orderloom.llm.quality_classifier import (
    THRESHOLD,
    score_quality,
    train_quality_classifier,
)
from orderloom.llm.quality_rules import apply_quality_rules, learn_quality_rules
from orderloom.llm.simhash import find_near_duplicate_groups
from orderloom.llm.vocabulary import encode_corpus
from orderloom.queries.dataset import table_path
from orderloom.scratch import new_scratch_path, short_lived_scratch

LABEL_FOLDS = 3
TEXT_FOLDS = 5


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the training split of the labels. One third is held out for evaluation."""
    return read_table(spark, data_dir, "labels").filter(~is_held_out(LABEL_FOLDS))


def _join_with_commas(values: Column) -> Column:
    return array_join(values, ",")


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash in hex and the minimum id in its near-duplicate group."""
    groups = find_near_duplicate_groups(read_table(spark, data_dir, "documents"))
    hex_fingerprint = lpad(lower(F.hex("fingerprint")), 16, "0")
    return groups.select("doc_id", hex_fingerprint.alias("fingerprint"), "component_id")


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secrets as ``kind:start:end``, with counts and a digest of the generic kinds.

    Spans of generic kinds cover the whole match, so an assignment's span starts at the variable name.
    """
    spans = col("spans")
    generic_kinds = [rule.kind for rule in secret_scan.GENERIC_RULES]
    rules = [
        replace(rule, whole_match=rule.kind in generic_kinds)
        for rule in secret_scan.RULES
    ]

    def filter_spans(*kinds: str) -> Column:
        return F.filter(spans, lambda span: span["kind"].isin(*kinds))

    def format_spans(span_array: Column) -> Column:
        return _join_with_commas(
            transform(
                span_array, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
            )
        )

    return secret_scan.find_secrets(
        read_table(spark, data_dir, "documents"), rules
    ).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in generic_kinds
        ),
        sha2(format_spans(filter_spans(*generic_kinds)), 256).alias("base_sha256"),
        format_spans(spans).alias("spans"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics and whether it passes the fixed and learned quality rules."""
    docs = read_table(spark, data_dir, "documents")
    evaluated_df = apply_quality_rules(
        docs, learn_quality_rules(docs, read_training_labels(spark, data_dir))
    )
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return evaluated_df.select("doc_id", *count_cols, "base_failed", "kept", "rule")


def with_piece_checksums(pieces: DataFrame) -> DataFrame:
    """Add a CRC-32 checksum of ``ids`` to each packed piece."""
    return pieces.select(
        "doc_id",
        "start",
        "length",
        crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def packing_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece in the packed training sequences."""
    return with_piece_checksums(
        pack_documents(read_table(spark, data_dir, "documents"))
    ).drop("ids")


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's count of words overlapping the benchmark and a digest of the matched items."""
    index = PositionalIndex.build(read_table(spark, data_dir, "documents"))
    return measure_contamination(
        index, read_table(spark, data_dir, "benchmark")
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("items").cast("bigint").alias("n_items"),
        sha2(_join_with_commas(col("items")), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
        "n_near",
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under unigram and trigram models trained on an 80% split."""
    corpus = encode_corpus(
        read_table(spark, data_dir, "documents"), learn_from=~is_held_out(TEXT_FOLDS)
    )
    model = LanguageModel.train(corpus)
    return model.score_encoded(corpus.texts).select(
        "doc_id",
        is_held_out(TEXT_FOLDS).alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.unigrams.tokens).cast("bigint").alias("train_tokens"),
        col("unigram_score").alias("base_score"),
        "score",
    )


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report where each document names a licence family, all matched labels, and the highest coverage."""
    matches = col("matches")
    name_matches = F.filter(
        matches, lambda match: match["template"] < len(license_templates.NAME_TEMPLATES)
    )

    def format_labels(match_array: Column) -> Column:
        return _join_with_commas(sort_array(array_distinct(match_array["label"])))

    return find_licenses(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        size(name_matches).cast("bigint").alias("n_base"),
        array_min(name_matches["word"]).alias("first_word"),
        array_max(name_matches["word"]).alias("last_word"),
        format_labels(name_matches).alias("base_labels"),
        format_labels(matches).alias("labels"),
        coalesce(array_max(matches["coverage"]), lit(0.0)).alias("score"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's predicted probability of being labelled high quality."""
    docs = read_table(spark, data_dir, "documents")
    return score_quality(
        docs, train_quality_classifier(docs, read_training_labels(spark, data_dir))
    ).select(
        "doc_id",
        is_held_out(LABEL_FOLDS).alias("held_out"),
        "score",
        (col("score") >= THRESHOLD).cast("int").alias("predicted"),
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages, make the archives seekable, and list the records as read back by offset."""
    seekable_dir = new_scratch_path(spark, "archives")
    with short_lived_scratch(spark):
        raw_archives = warc.write_archives(
            read_table(spark, data_dir, "pages"), new_scratch_path(spark, "whole-files")
        )
        index = warc.normalize_archives(raw_archives, seekable_dir)

    fields = col("fields")
    is_revisit = fields["warc-type"] == "revisit"
    declared_length = col("http_fields")["content-length"].cast("bigint")
    declared_digest = substring_index(fields["warc-payload-digest"], ":", -1)
    return warc.read_records(index).select(
        fields["page-id"].cast("bigint").alias("page_id"),
        when(is_revisit, declared_length)
        .otherwise(length("payload"))
        .alias("payload_bytes"),
        when(is_revisit, declared_digest)
        .otherwise(sha1("payload"))
        .alias("payload_digest"),
        fields["warc-type"].alias("record_type"),
        fields["refers-to-page-id"].cast("bigint").alias("refers_to"),
    )
