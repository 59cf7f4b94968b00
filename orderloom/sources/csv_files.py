"""Line-based CSV reader that produces typed fields and an error reason for each malformed line.

Spark's CSV reader cannot distinguish missing fields from extra fields or malformed quoting, and it
supports only one null token. Files are therefore scanned as splittable text and each line is
parsed with ``from_csv``, which keeps the raw line available.
"""

import csv
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, DataFrameReader, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    collect_set,
    concat,
    concat_ws,
    decode,
    from_csv,
    get,
    lit,
    min_by,
    monotonically_increasing_id,
    octet_length,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    replace,
    transform,
    when,
)
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from orderloom.errors import HeaderError
from orderloom.feed import ROW_NO
from orderloom.operators.columns import normalize_name_expr
from orderloom.scratch import broadcast_if_small, materialize
from orderloom.sources.positions import (
    FILE_NAME,
    IS_FIRST_IN_FILE,
    PATH,
    SEQUENCE,
    SPLIT,
    extract_file_name,
    with_positions,
)
from orderloom.sources.quoted_breaks import (
    UNRESOLVED,
    merge_lines_within_partitions,
    merge_unresolved_lines,
)

ENCODING = "ISO-8859-1"

# Values parsed as null, in addition to the empty string.
NULL_TOKENS = ("NA", "N/A", "n/a", "#N/A", "null", "NULL", "None", "NaN", "nan")

MAX_HEADER_VARIANTS = 100

# Possessive quantifiers keep matching linear and avoid stack overflows on long lines.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|(?!"))[^,]*+'
_UNCLOSED_QUOTE_PATTERN = rf'^(?:{_FIELD_PATTERN},)*+"(?:[^"]++|"")*+\z'
_DIALECT = {"escape": '"'}

# Java would parse "3d", "2f" and hexadecimal strings as floating-point numbers.
_JAVA_ONLY_NUMBER_PATTERN = "[xXdD]|(?<![nN])[fF]"

_VARIANT = "_variant"


@dataclass(frozen=True)
class CsvOptions:
    """CSV parsing options for a delivery.

    ``multi_line`` allows line breaks in quoted fields, at the cost of an extra pass through Arrow.
    ``decimal_integers`` accepts values such as ``4.0`` as integers.
    """

    encoding: str = ENCODING
    null_tokens: Sequence[str] = NULL_TOKENS
    multi_line: bool = False
    decimal_integers: bool = False


@dataclass(frozen=True)
class CsvScan:
    """A parsed delivery, split into three DataFrames that all have ``file_name`` and ``row_no``."""

    headers: DataFrame
    """The first ``line`` of each file."""

    records: DataFrame
    """The typed fields of each valid line."""

    bad_lines: DataFrame
    """Each non-empty malformed ``line``, with the error reason in ``problem``."""


def read_lines(
    reader: DataFrameReader | DataStreamReader,
    path: str,
    options: CsvOptions = CsvOptions(),
) -> DataFrame:
    """Recursively read and decode the lines of all files at ``path``, as a batch or a stream."""
    return reader.text(
        path, recursiveFileLookup=True, lineSep="\n" if options.multi_line else None
    ).select(
        col("_metadata.file_path").alias(PATH),
        col("_metadata.file_block_start").alias(SPLIT),
        decode(col("value").cast("binary"), options.encoding).alias("line"),
    )


def _with_line_numbers(lines_df: DataFrame) -> DataFrame:
    """Add a scan-order sequence number if missing. Must be called before any join."""
    return (
        lines_df
        if SEQUENCE in lines_df.columns
        else lines_df.withColumn(SEQUENCE, monotonically_increasing_id())
    )


def with_header_variants(lines_df: DataFrame) -> tuple[DataFrame, list[list[str]]]:
    """Return the lines and the distinct headers, ordered by file name.

    If there are multiple header variants, each line is tagged with the index of its file's variant.
    """
    # Adding collect_set makes Spark use hash aggregation. On its own, min_by would sort all lines.
    first_lines_df = materialize(
        _with_line_numbers(lines_df.filter(col(SPLIT) == 0))
        .groupBy(PATH)
        .agg(
            min_by("line", SEQUENCE).alias("header"), collect_set(SPLIT).alias("splits")
        )
    )
    headers_df = first_lines_df.groupBy("header").agg(
        F.min(extract_file_name(col(PATH))).alias(FILE_NAME)
    )
    headers = [
        row.header
        for row in headers_df.orderBy(FILE_NAME, "header").take(MAX_HEADER_VARIANTS + 1)
    ]
    if len(headers) > MAX_HEADER_VARIANTS:
        raise HeaderError(
            f"the files begin with more than {MAX_HEADER_VARIANTS} different lines"
        )
    if len(headers) > 1:
        variant_index = array_position(lit(headers), col("header")) - 1
        variants_df = broadcast_if_small(
            first_lines_df.select(PATH, variant_index.alias(_VARIANT))
        )
        lines_df = _with_line_numbers(lines_df).join(variants_df, PATH)
    return lines_df, [split_header(header) for header in headers]


def parse_lines(
    lines_df: DataFrame,
    schema: StructType,
    options: CsvOptions = CsvOptions(),
    column_orders: Sequence[Sequence[str]] = (),
) -> CsvScan:
    """Parse ``lines_df`` using ``schema``. Missing trailing fields and missing columns become null.

    ``column_orders`` lists the columns of each variant from :func:`with_header_variants`; if omitted,
    fields are matched by position. The result is materialized once, which also keeps line positions
    stable. If the schema already has a ``row_no``, records keep it instead of the generated one.
    """

    def parse_and_materialize(df: DataFrame) -> DataFrame:
        return materialize(
            _with_fields(df, schema, options, column_orders or [schema.names])
        )

    if options.multi_line:
        merged_df = merge_lines_within_partitions(
            _with_line_numbers(lines_df), _UNCLOSED_QUOTE_PATTERN
        )
        first_pass_df = parse_and_materialize(merged_df)
        second_pass_df = parse_and_materialize(
            merge_unresolved_lines(first_pass_df.select(merged_df.columns))
        )
        parsed_df = with_positions(
            first_pass_df.filter(col(UNRESOLVED).isNull())
            .drop(UNRESOLVED)
            .unionByName(second_pass_df)
        )
    else:
        parsed_df = with_positions(parse_and_materialize(_with_line_numbers(lines_df)))
    body_df = parsed_df.filter(~col(IS_FIRST_IN_FILE))
    field_columns = [f"_{index}" for index in range(len(schema))]
    metadata_columns = [
        name for name in (FILE_NAME, ROW_NO) if name not in schema.names
    ]
    return CsvScan(
        headers=parsed_df.filter(IS_FIRST_IN_FILE).select(FILE_NAME, ROW_NO, "line"),
        records=body_df.filter(col("problem").isNull())
        .select(*field_columns, *metadata_columns)
        .toDF(*schema.names, *metadata_columns),
        bad_lines=body_df.filter("problem != 'empty'").select(
            FILE_NAME, ROW_NO, "problem", "line"
        ),
    )


def _select_by_variant(exprs: Sequence[Column]) -> Column:
    result = exprs[0]
    for variant_index, expr in enumerate(exprs[1:], 1):
        result = when(col(_VARIANT) == variant_index, expr).otherwise(result)
    return result


def _with_fields(
    lines_df: DataFrame,
    schema: StructType,
    options: CsvOptions,
    column_orders: Sequence[Sequence[str]],
) -> DataFrame:
    """Add typed fields ``_0``, ``_1``, etc. and ``problem``. Keep the raw ``line`` only on error."""
    field_types = dict(enumerate(field.dataType.simpleString() for field in schema))

    def build_cast_expr(index: int) -> str:
        value_sql = f"get(texts, {index})"
        if options.decimal_integers and field_types[index] in ("int", "bigint"):
            value_sql = f"regexp_replace({value_sql}, '(?<=[0-9])[.]0+ *$', '')"
        return f"try_cast({value_sql} AS {field_types[index]}) AS _{index}"

    def align_to_schema(column_order: Sequence[str]) -> Column:
        field_exprs = (
            f"fields._{column_order.index(name)}" if name in column_order else "NULL"
            for name in schema.names
        )
        return F.expr(f"array({', '.join(field_exprs)})")

    string_schema = ", ".join(
        f"_{index} string" for index in range(max(map(len, column_orders)))
    )
    # Checking null tokens field by field would generate a method too large for the JVM to
    # JIT-compile, which runs many times slower than this array transform.
    string_values = transform(
        _select_by_variant(
            [align_to_schema(column_order) for column_order in column_orders]
        ),
        lambda value: _nullify_tokens(value, ["", *options.null_tokens]),
    )
    return (
        lines_df.withColumn("fields", from_csv("line", string_schema, _DIALECT))
        .withColumn("texts", string_values)
        .selectExpr("*", *map(build_cast_expr, field_types))
        .withColumn(
            "problem",
            _detect_parse_error(
                field_types, [len(column_order) for column_order in column_orders]
            ),
        )
        .withColumn("line", when(col("problem").isNotNull(), col("line")))
        .drop("fields", "texts")
    )


def _nullify_tokens(value: Column, tokens: list[str]) -> Column:
    exceeds_token_length = octet_length(value) > max(
        len(token.encode()) for token in tokens
    )
    return when(exceeds_token_length | ~value.isin(tokens), value)


def _detect_parse_error(
    field_types: dict[int, str], column_counts: Sequence[int]
) -> Column:
    """Return a line's parse error, or null if valid. ``column_counts`` has one entry per header variant."""
    numeric_indices = [
        index for index, type_name in field_types.items() if type_name != "string"
    ]
    cast_failures = (
        f"(_{index} IS NULL AND get(texts, {index}) IS NOT NULL)"
        for index in numeric_indices
    )
    raw_doubles = concat_ws(
        ",",
        *(
            get("texts", index)
            for index in numeric_indices
            if field_types[index] == "double"
        ),
    )
    has_invalid_number = F.expr(
        " OR ".join(cast_failures) or "false"
    ) | raw_doubles.rlike(_JAVA_ONLY_NUMBER_PATTERN)

    line = col("line")
    fits_header = _select_by_variant(
        [line.rlike(_record_pattern(f"{{0,{count - 1}}}")) for count in column_counts]
    )
    is_well_formed = line.rlike(_record_pattern("*"))
    return (
        when(line == "", "empty")
        .when(
            ~fits_header,
            when(is_well_formed, "too_many_fields").otherwise("unclosed_quote"),
        )
        .when(has_invalid_number, "unreadable_number")
    )


def _record_pattern(quantifier: str) -> str:
    return rf"^{_FIELD_PATTERN}(?:,{_FIELD_PATTERN}){quantifier}+\z"


def parse_header_fields(headers_df: DataFrame) -> DataFrame:
    """Explode each header ``line`` into one row per field: ``position``, ``raw_name`` and normalized ``name``."""
    passthrough_columns = [name for name in headers_df.columns if name != "line"]
    fields = regexp_extract_all(
        concat(lit(","), "line"), lit(f"(?s),({_FIELD_PATTERN}|.*)"), 1
    )
    field = col("field")
    unquoted = regexp_extract(field, r'(?s)^"(.*?)"?\z', 1)
    raw_name = when(field.startswith('"'), replace(unquoted, lit('""'), lit('"')))
    return (
        headers_df.filter(col("line") != "")
        .select(*passthrough_columns, posexplode(fields).alias("index", "field"))
        .select(
            *passthrough_columns,
            (col("index") + 1).alias("position"),
            raw_name.otherwise(field).alias("raw_name"),
        )
        .withColumn("name", normalize_name_expr(col("raw_name")))
    )


def split_header(line: str) -> list[str]:
    return next(csv.reader([line])) if line else []
