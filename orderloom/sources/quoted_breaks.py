"""Reassemble CSV records with line breaks in quoted fields, within each partition where possible.

Each line preserves, toggles or sets the quote state (inside or outside quotes). A task processes
*runs* of consecutive lines whose initial state is unknown, so it tracks both possibilities. They
converge at the first line that sets the state. Only the lines before that, and any record still open
at the end of the run, remain *unresolved* until the initial state is derived from per-run summaries.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    expr,
    last,
    left,
    length,
    lit,
    max_by,
    sort_array,
    struct,
    when,
)
from pyspark.sql.types import StructType

from orderloom.scratch import broadcast_if_small
from orderloom.sources.positions import PATH, SEQUENCE, SPLIT

UNRESOLVED = "_unsettled"

# For each initial run state, outside (0) or inside (1) quotes: whether a row starts and ends inside
# quotes, and the number of completed records that precede it in the run.
_MARKER_COLUMNS = (
    "_run",
    "_begins_0",
    "_begins_1",
    "_ends_0",
    "_ends_1",
    "_record_0",
    "_record_1",
)
_MARKER_TYPES = ("long", "boolean", "boolean", "boolean", "boolean", "long", "long")


def merge_lines_within_partitions(
    lines_df: DataFrame, unclosed_quote_pattern: str
) -> DataFrame:
    """Merge each record that is complete under both initial states into one ``line``, without a shuffle.

    All other rows have a null ``line`` and a value in ``UNRESOLVED``, for :func:`merge_unresolved_lines`.
    ``unclosed_quote_pattern`` matches a record whose last field has no closing quote.
    """

    # Nested so that it is pickled by value and executors do not need this library installed.
    def merge_batch_lines(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        def forward_fill_indices(mask: np.ndarray) -> np.ndarray:
            return np.maximum.accumulate(np.where(mask, np.arange(len(mask)), 0))

        for batch in filter(len, batches):
            paths = batch[PATH]
            sequence = batch[SEQUENCE].to_numpy()
            is_new_file = np.asarray(pc.not_equal(paths[1:], paths[:-1]))
            is_run_start = np.append(
                True,
                is_new_file | (np.diff(batch[SPLIT]) != 0) | (np.diff(sequence) != 1),
            )
            transitions = np.stack([batch["_from_outside"], batch["_from_inside"]])
            toggle_counts = np.cumsum(transitions[0] & ~transitions[1])
            last_reset = forward_fill_indices(
                is_run_start | (transitions[0] == transitions[1])
            )
            end_states = transitions[:, last_reset] ^ (
                (toggle_counts - toggle_counts[last_reset]) % 2 == 1
            )
            start_states = np.where(
                is_run_start, [[False], [True]], np.roll(end_states, 1, axis=1)
            )

            fragment_starts = np.flatnonzero(~start_states.all(axis=0))
            offsets = np.append(fragment_starts, len(batch))
            line_groups = pa.LargeListArray.from_arrays(offsets, batch["line"])
            merged_lines = pc.binary_join(
                line_groups, pa.scalar("\n", batch["line"].type)
            )
            end_states = end_states[:, offsets[1:] - 1]
            run_starts = forward_fill_indices(is_run_start[fragment_starts])
            record_indices = np.cumsum(~end_states, axis=1) - ~end_states
            markers = (
                sequence[fragment_starts[run_starts]],
                *start_states[:, fragment_starts],
                *end_states,
                *(record_indices - record_indices[:, run_starts]),
            )
            passthrough_arrays = (
                batch.select(passthrough_columns).take(fragment_starts).columns
            )
            yield pa.record_batch(
                [*passthrough_arrays, merged_lines, *markers],
                names=[*passthrough_columns, "line", *_MARKER_COLUMNS],
            )

    passthrough_columns = [name for name in lines_df.columns if name != "line"]
    schema = StructType(
        [lines_df.schema[name] for name in (*passthrough_columns, "line")]
    )
    for name, data_type in zip(_MARKER_COLUMNS, _MARKER_TYPES):
        schema.add(name, data_type)
    transition_columns = {
        "_from_outside": col("line").rlike(unclosed_quote_pattern),
        "_from_inside": concat(lit('"'), "line").rlike(unclosed_quote_pattern),
    }
    is_unresolved = expr("_begins_0 OR _begins_1 OR _ends_0 OR _ends_1")
    return (
        lines_df.withColumns(transition_columns)
        .mapInArrow(merge_batch_lines, schema)
        .select(
            *passthrough_columns,
            when(~is_unresolved, _strip_carriage_return(col("line"))).alias("line"),
            when(is_unresolved, struct("line", *_MARKER_COLUMNS)).alias(UNRESOLVED),
        )
    )


def merge_unresolved_lines(df: DataFrame) -> DataFrame:
    """Return one ``line`` per record left unresolved by :func:`merge_lines_within_partitions`.

    ``df`` is scanned three times. Only records made up of multiple fragments are shuffled.
    """
    passthrough_columns = [
        name for name in df.columns if name not in (SPLIT, SEQUENCE, "line", UNRESOLVED)
    ]
    unresolved_df = df.filter(col(UNRESOLVED).isNotNull()).select(
        *passthrough_columns, SPLIT, SEQUENCE, f"{UNRESOLVED}.*"
    )
    resolved_df = unresolved_df.join(
        broadcast_if_small(_compute_initial_states(unresolved_df)),
        [PATH, SPLIT, "_run"],
    )
    is_partial_record = _select_by_state("_begins") | _select_by_state("_ends")
    merged_df = (
        resolved_df.filter(is_partial_record)
        .groupBy(
            *passthrough_columns, col("records_before") + _select_by_state("_record")
        )
        .agg(sort_array(collect_list(struct(SPLIT, SEQUENCE, "line"))).alias("parts"))
        .select(
            *passthrough_columns,
            *(col("parts")[0][name].alias(name) for name in (SPLIT, SEQUENCE)),
            array_join("parts.line", "\n").alias("line"),
        )
    )
    records_df = (
        resolved_df.filter(~is_partial_record)
        .select(merged_df.columns)
        .union(merged_df)
    )
    return records_df.withColumn("line", _strip_carriage_return(col("line")))


def _compute_initial_states(unresolved_df: DataFrame) -> DataFrame:
    """Compute each run's initial quote ``state`` and its record offset, ``records_before``.

    The state is derived from the last run that set it and the number of toggles since. The offset
    prevents record numbers from colliding across runs.
    """
    preceding_runs = (
        Window.partitionBy(PATH)
        .orderBy(SPLIT, "_run")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    end_if_outside = col("_ends_0")
    end_if_inside = col("_ends_1")
    toggle_count = col("flips")
    reset_state = when(
        end_if_outside == end_if_inside, end_if_outside.cast("int") + toggle_count
    )
    run_record_count = _select_by_state("_record") + (~_select_by_state("_ends")).cast(
        "int"
    )
    return (
        unresolved_df.groupBy(PATH, SPLIT, "_run")
        .agg(
            *(
                max_by(name, SEQUENCE).alias(name)
                for name in ("_ends_0", "_ends_1", "_record_0", "_record_1")
            )
        )
        .withColumn(
            "flips", count_if(end_if_outside & ~end_if_inside).over(preceding_runs)
        )
        .withColumn(
            "state",
            (
                coalesce(
                    last(reset_state, ignorenulls=True).over(preceding_runs), lit(0)
                )
                + toggle_count
            )
            % 2,
        )
        .withColumn(
            "records_before",
            coalesce(F.sum(run_record_count).over(preceding_runs), lit(0)),
        )
        .select(PATH, SPLIT, "_run", "state", "records_before")
    )


def _select_by_state(prefix: str) -> Column:
    return when(col("state") == 0, col(f"{prefix}_0")).otherwise(col(f"{prefix}_1"))


def _strip_carriage_return(line: Column) -> Column:
    return when(line.endswith("\r"), left(line, length(line) - 1)).otherwise(line)
