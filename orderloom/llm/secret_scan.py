"""Find and redact credentials using a trigram index, in pure Spark SQL.

Each rule's regex is converted to a Boolean query over trigrams. The postings of those trigrams
identify the candidate documents for each rule, and the regex runs only on those. A rule without a
required trigram runs on every document.
"""

import operator
from collections.abc import Collection, Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    arrays_zip,
    coalesce,
    col,
    collect_set,
    concat,
    flatten,
    get,
    greatest,
    inline,
    is_valid_utf8,
    length,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

from orderloom.llm.documents import document_key, keyed_rows, text_hash, text_or_empty
from orderloom.llm.expressions import (
    nested_literal,
    indices,
    let,
    prefix_scan,
    unpack_struct,
)
from orderloom.llm.trigram_query import (
    ANY_TEXT,
    is_satisfied,
    build_trigram_query,
    trigrams_of,
)
from orderloom.scratch import materialize

PLACEHOLDER = "[REDACTED]"

_RULES_DDL = "array<struct<kind: string, pattern: string, group: int, min_length: int, whole_match: boolean>>"


@dataclass(frozen=True)
class SecretRule:
    """A rule that flags capture group ``group`` of ``pattern`` if it has at least ``min_length`` characters.

    The group must end where the match does, and a match must not be empty. Matches are leftmost and
    non-overlapping; one that is too short is dropped but still consumes its input. A span covers
    only the secret, or the entire match if ``whole_match`` is set.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1
    whole_match: bool = False


GENERIC_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=8,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]+", min_length=16),
    SecretRule("hex", r"[0-9a-f]{32,}"),
)

# Publicly documented credential formats.
FORMAT_RULES = (
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[A-Za-z0-9+/=\s]+-----END [A-Z ]+-----",
    ),
    SecretRule("github_token", r"(?<!\w)gh[pousr]_[A-Za-z0-9]{36,}"),
    SecretRule("slack_token", r"(?<!\w)xox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("stripe_key", r"(?<!\w)[rs]k_live_[A-Za-z0-9]{16,}"),
    SecretRule("google_key", r"(?<!\w)AIza[A-Za-z0-9_-]{35}"),
    SecretRule("web_token", r"(?<![\w-])eyJ[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{8,}"),
    SecretRule("url_password", r"://[^\s/:@]+:([^\s/@]+)(?=@)", group=1, min_length=4),
)

RULES = GENERIC_RULES + FORMAT_RULES


def build_trigram_index(
    docs: DataFrame, allowlist: Collection[str] | None = None
) -> DataFrame:
    """Return a ``trigram`` and document ``key`` posting for each distinct byte trigram of lower-cased text.

    Store the full index to scan for new rules later, or pass ``allowlist`` to index only those trigrams.
    """

    def extract_distinct_trigrams(text_bytes: Column) -> Column:
        def trigram_at(start: Column) -> Column:
            return substring(text_bytes, start + 1, 3).cast("string")

        def should_index(pos: Column) -> Column:
            return (
                is_valid_utf8(trigram_at(pos))
                if allowlist is None
                else trigram_at(pos).isin(sorted(allowlist))
            )

        return array_distinct(
            transform(
                F.filter(indices(length(text_bytes) - 2), should_index), trigram_at
            )
        )

    # Cast to binary for constant-time substrings; a string is scanned from its start on every call.
    trigrams = let(lower(text_or_empty()).cast("binary"), extract_distinct_trigrams)

    def build_postings(key: Column) -> Column:
        return transform(
            trigrams, lambda trigram: struct(trigram.alias("trigram"), key.alias("key"))
        )

    return docs.select(inline(let(document_key(text_hash()), build_postings)))


def find_candidate_rules(index: DataFrame, rules: Sequence[SecretRule]) -> DataFrame:
    """Return ``key`` and ``candidates``, the positions of the indexed rules whose query a document satisfies.

    Grouping the postings by document computes the intersections and unions for all rules in one shuffle.
    """
    candidate_ids = [
        when(is_satisfied(query, col("trigrams")), rule_id)
        for rule_id, rule in enumerate(rules)
        if (query := build_trigram_query(rule.pattern)) != ANY_TEXT
    ]
    return (
        index.filter(col("trigram").isin(sorted(_required_trigrams(rules))))
        .groupBy("key")
        .agg(collect_set("trigram").alias("trigrams"))
        .select(
            "key",
            array_compact(array(*candidate_ids).cast("array<int>")).alias("candidates"),
        )
        .filter(size("candidates") > 0)
    )


def _required_trigrams(rules: Sequence[SecretRule]) -> frozenset[str]:
    return frozenset().union(
        *(trigrams_of(build_trigram_query(rule.pattern)) for rule in rules)
    )


def _verified_spans(text: Column, rule: Column, rule_id: Column) -> Column:
    """Return the spans that the rule matches. End offsets are cumulative sums of gap and match lengths."""

    def build_spans(matches: Column) -> Column:
        gaps = F.slice(split(text, rule["pattern"]), 1, size(matches))
        segments = zip_with(gaps, matches, lambda gap, match: concat(gap, match))
        match_structs = arrays_zip(
            regexp_extract_all(text, rule["pattern"], rule["group"]).alias("secret"),
            matches.alias("whole"),
            prefix_scan(
                transform(segments, lambda segment: length(segment)), operator.add
            ).alias("end"),
            prefix_scan(
                transform(segments, lambda segment: octet_length(segment)), operator.add
            ).alias("byte_end"),
        )
        valid_matches = F.filter(
            match_structs, lambda match: length(match["secret"]) >= rule["min_length"]
        )
        return when(size(matches) > 0, transform(valid_matches, to_span))

    def to_span(match: Column) -> Column:
        span_text = when(rule["whole_match"], match["whole"]).otherwise(match["secret"])
        return struct(
            (match["end"] - length(span_text)).alias("start"),
            rule_id.alias("rule"),
            match["end"].alias("end"),
            rule["kind"].alias("kind"),
            (match["byte_end"] - octet_length(span_text)).alias("byte_start"),
            match["byte_end"].alias("byte_end"),
        )

    return let(regexp_extract_all(text, rule["pattern"], 0), build_spans)


def _rows_with_spans(
    docs: DataFrame, rules: Sequence[SecretRule], index: DataFrame | None
) -> DataFrame:
    if index is None:
        index = build_trigram_index(docs, _required_trigrams(rules))
    unindexed = [
        rule_id
        for rule_id, rule in enumerate(rules)
        if build_trigram_query(rule.pattern) == ANY_TEXT
    ]
    always_run = nested_literal(unindexed, "array<int>")
    rule_array = nested_literal(list(map(asdict, rules)), _RULES_DDL)
    spans_per_rule = transform(
        coalesce(concat("candidates", always_run), always_run),
        lambda rule_id: let(
            rule_array[rule_id],
            lambda rule: _verified_spans(col("row.text"), rule, rule_id),
        ),
    )
    spans = sort_array(flatten(array_compact(spans_per_rule)))
    # Materialize the candidates so Spark knows their size and can broadcast them if they are small.
    return (
        keyed_rows(docs)
        .join(materialize(find_candidate_rules(index, rules)), "key", "left")
        .select("row", unpack_struct(struct(spans.alias("spans"))))
    )


def find_secrets(
    docs: DataFrame, rules: Sequence[SecretRule] = RULES, index: DataFrame | None = None
) -> DataFrame:
    """Return ``doc_id`` and ``spans``, a possibly empty array of (``kind``, ``start``, ``end``) structs.

    Offsets are in code points, and ``end`` is exclusive. Spans are sorted by start, then by rule order;
    spans from different rules may overlap. ``index`` is a stored result of :func:`build_trigram_index`.
    """
    scanned_df = _rows_with_spans(docs.select("doc_id", "text"), rules, index)
    spans = transform(
        "spans",
        lambda span: struct(*(span[f].alias(f) for f in ("kind", "start", "end"))),
    )
    return scanned_df.select("row.doc_id", spans.alias("spans"))


def redact_secrets(
    docs: DataFrame,
    rules: Sequence[SecretRule] = RULES,
    index: DataFrame | None = None,
    placeholder: str = PLACEHOLDER,
) -> DataFrame:
    """Return all rows with secrets in ``text`` replaced by ``placeholder``, merging overlapping spans.

    Null texts and texts without secrets are unchanged.
    """
    text, spans = col("row.text"), col("spans")

    def redact_spans(data: Column, max_ends: Column) -> Column:
        def gap_before_span(i: Column) -> Column:
            start = coalesce(get(max_ends, i - 1), lit(0))
            stop = coalesce(get(spans, i)["byte_start"], length(data))
            return when(
                stop >= start, substring(data, start + 1, stop - start).cast("string")
            )

        return array_join(
            transform(indices(size(spans) + 1), gap_before_span), placeholder
        )

    redacted = let(
        text.cast("binary"),
        lambda data: let(
            prefix_scan(spans["byte_end"], greatest),
            lambda max_ends: redact_spans(data, max_ends),
        ),
    )
    row = col("row").withField("text", when(size(spans) > 0, redacted).otherwise(text))
    return _rows_with_spans(docs, rules, index).select(unpack_struct(row))
