"""Helpers to normalize, validate and rename columns, and to union and unpivot DataFrames."""

from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    explode,
    inline,
    lit,
    lower,
    struct,
    translate,
)
from pyspark.sql.types import StructType

from orderloom.errors import HeaderError

_CANONICAL_NAME_KEY = "stands_for"


def column(name: str) -> Column:
    """Reference a column by its exact name, even if the name contains dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def normalize_name(header: str) -> str:
    """Warehouse spelling: ``order date (DateOrders)`` becomes ``order_date_dateorders``."""
    return header.lower().translate(str.maketrans(" ", "_", "()"))


def normalize_name_expr(header: Column) -> Column:
    """Apply the :func:`normalize_name` rules to a column of header strings."""
    return translate(lower(header), " ()", "_")


def normalize_headers(df: DataFrame) -> DataFrame:
    """Rename every column to its canonical name, raising ``HeaderError`` if any names collide."""
    names = [
        field.metadata.get(_CANONICAL_NAME_KEY) or normalize_name(field.name)
        for field in df.schema
    ]
    duplicates = sorted(name for name, count in Counter(names).items() if count > 1)
    if duplicates:
        raise HeaderError(f"headers collide once normalised: {', '.join(duplicates)}")
    return df.toDF(*names)


def with_raw_headers(df: DataFrame, headers: Mapping[str, str]) -> DataFrame:
    """Rename columns to their raw headers. :func:`normalize_headers` reverses the rename.

    If a header does not normalize to the column's name, that name is stored in the column metadata.
    """
    raw_headers = {name: headers.get(name, name) for name in df.columns}
    metadata_by_name = {
        name: {_CANONICAL_NAME_KEY: name}
        for name, header in raw_headers.items()
        if normalize_name(header) != name
    }
    if not metadata_by_name:
        return df.toDF(*raw_headers.values())
    return df.select(
        *(
            column(name).alias(header, metadata=metadata_by_name.get(name))
            for name, header in raw_headers.items()
        )
    )


def require_columns(headers: Iterable[str], required: Iterable[str]) -> None:
    """Raise ``HeaderError`` if any required column is missing from the normalized headers."""
    present = {normalize_name(header) for header in headers}
    missing = [name for name in required if name not in present]
    if missing:
        raise HeaderError(f"required columns are missing: {', '.join(missing)}")


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def unpivot_variants(
    df: DataFrame,
    id_columns: Sequence[str],
    variant_column: str,
    variants: Mapping[str, Mapping[str, Column]],
) -> DataFrame:
    """Unpivot each row into one row per variant, so that all variants share one scan and one shuffle.

    The result has the ``id_columns``, the variant's name in ``variant_column`` and the variant's fields.
    """
    structs = [
        struct(
            lit(name).alias(variant_column),
            *(value.alias(field) for field, value in fields.items()),
        )
        for name, fields in variants.items()
    ]
    return df.select(*id_columns, inline(array(*structs)))


def empty_frame(spark: SparkSession, schema: str) -> DataFrame:
    """Create a DataFrame with the given schema that the optimizer recognizes as empty."""
    fields = StructType.fromDDL(schema)
    null_columns = (
        lit(None).cast(field.dataType).alias(field.name) for field in fields
    )
    return spark.range(1).select(*null_columns).filter(lit(False))


def frame_from_values(
    spark: SparkSession, name: str, values: Iterable[str]
) -> DataFrame:
    """Create a single-column DataFrame of string literals.

    Union it with another DataFrame before aggregating to include empty groups in the result.
    """
    values_array = lit(list(values)).cast("array<string>")
    return spark.range(1, numPartitions=1).select(explode(values_array).alias(name))
