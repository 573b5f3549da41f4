"""Layout inference and loading for files whose columns are not in the expected order.

Each value votes for the invoice columns it could belong to, and each file is assigned the highest-scoring column
order. The header takes precedence unless the values clearly contradict it.
"""

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.operators.joins import lookup
from starmart.plans.ingest.delivery import parse_header_names, most_common_header
from starmart.plans.ingest.load import RawLoad, append_valid_records, with_next_load_id
from starmart.plans.ingest.records import (
    convert_fields,
    parse_line_fields,
    add_line_numbers,
)
from starmart.plans.ingest.votes import count_votes, is_data_row
from starmart.plans.star import Star
from starmart.schema import INVOICE_COLUMNS, RAW_TABLE
from starmart.sources.landing import Landing
from starmart.sources.scratch import Scratch
from starmart.sources.store import Store

LAYOUTS = "file_layouts"

# Vote margin required to override a column's header position: a fixed base plus a per-record increment.
_MIN_REMAP_VOTES = 0.6
_MIN_REMAP_VOTES_PER_RECORD = 0.25
_NUM_COLUMNS = len(INVOICE_COLUMNS)


def infer_layouts(lines: DataFrame, star: Star, scratch: Scratch) -> DataFrame:
    """Infer each file's layout from its numbered lines and the warehouse's dimension labels.

    ``header`` is ``usual``, ``changed`` or ``absent``. ``positions`` holds the 0-based field index of each invoice
    column, and ``moved_columns`` lists the columns that are not in their default position.
    """
    lines = lines.withColumn("fields", parse_line_fields())
    is_first_line = F.col("line_no") == 0
    header_names = F.when(
        ~is_data_row(F.col("fields")), parse_header_names(F.col("line"))
    )
    files = lines.where(is_first_line).select("file_path", header_names.alias("names"))
    files = files.withColumn(
        "usual", most_common_header(files.where(F.size("names") == _NUM_COLUMNS))
    )

    records = lines.where(
        F.when(is_first_line, is_data_row(F.col("fields"))).otherwise(True)
    )
    vote_matrix = F.sort_array(
        F.collect_list(F.array_prepend("votes", F.col("position")))
    )
    by_file = count_votes(records, star).groupBy("file_path")
    file_votes = by_file.agg(
        vote_matrix.alias("ballot"), F.max("voters").alias("records")
    )

    header_positions = F.transform(
        "usual", lambda name: F.array_position("names", name) - 1
    )
    scoring_columns = {
        "named_at": header_positions,
        "ballot": F.coalesce("ballot", F.array()),
        "records": F.zeroifnull("records"),
    }
    files = scratch.keep(
        files.join(file_votes, "file_path", "left")
        .withColumns(scoring_columns)
        .withColumn("stays", _has_default_layout())
    )
    positions_udf = F.pandas_udf(_choose_positions, "array<int>")
    default_layouts = files.where("stays").withColumn(
        "positions", F.col("named_at").cast("array<int>")
    )
    inferred_layouts = files.where("NOT stays").withColumn(
        "positions", positions_udf("named_at", F.flatten("ballot"), "records")
    )

    moved_columns = F.filter(
        F.lit(list(INVOICE_COLUMNS)),
        lambda _, index: F.col("positions")[index] != index,
    )
    header_status = (
        F.when(F.isnull("names"), "absent")
        .when(F.col("names") == F.col("usual"), "usual")
        .otherwise("changed")
    )
    return default_layouts.union(inferred_layouts).select(
        "file_path",
        header_status.alias("header"),
        F.greatest(F.array_size("names"), F.array_max("positions") + 1).alias(
            "field_count"
        ),
        "positions",
        F.array_join(moved_columns, ",").alias("moved_columns"),
    )


def _has_default_layout() -> Column:
    """Check that a file has the usual header and no column reaches the remap threshold. True for nearly all files."""

    def is_below_remap_threshold(column_index: Column) -> Column:
        default_votes = F.zeroifnull(
            F.get(F.filter("ballot", lambda row: row[0] == column_index), 0)[
                column_index + 1
            ]
        )
        threshold = (
            default_votes
            + _MIN_REMAP_VOTES
            + _MIN_REMAP_VOTES_PER_RECORD * F.col("records")
        )
        return F.forall("ballot", lambda row: row[column_index + 1] < threshold) & (
            threshold > 0
        )

    column_indices = F.sequence(F.lit(0), F.lit(_NUM_COLUMNS - 1))
    return F.col("named_at").eqNullSafe(column_indices.cast("array<long>")) & F.forall(
        column_indices, is_below_remap_threshold
    )


def _choose_positions(
    named_at: pd.Series, ballots: pd.Series, records: pd.Series
) -> pd.Series:
    return pd.Series(
        [
            _resolve_file_positions(*file_args)
            for file_args in zip(named_at, ballots, records)
        ],
        dtype=object,
    )


def _resolve_file_positions(
    named_at: np.ndarray | None, flat_votes: np.ndarray, records: int
) -> np.ndarray:
    """Return each column's field index in one file, given header positions (``named_at``) and per-position votes."""
    column_indices = np.arange(_NUM_COLUMNS)
    named_at = (
        np.full(_NUM_COLUMNS, -1)
        if named_at is None
        else np.nan_to_num(named_at.astype(float), nan=-1).astype(int)
    )
    vote_matrix = flat_votes.reshape(-1, _NUM_COLUMNS + 1)
    # If the header names every invoice column, any other fields are excluded as candidates.
    candidates = np.unique(named_at[named_at >= 0])
    if len(candidates) < _NUM_COLUMNS:
        candidates = np.unique([*candidates, *column_indices, *vote_matrix[:, 0]])
    vote_matrix = vote_matrix[np.isin(vote_matrix[:, 0], candidates)]
    scores = np.zeros((_NUM_COLUMNS, len(candidates)))
    scores[:, np.searchsorted(candidates, vote_matrix[:, 0])] = vote_matrix[:, 1:].T
    # Prefer a column's header position, falling back to its default unless the header assigns that to another column.
    expected = np.searchsorted(
        candidates, np.where(named_at >= 0, named_at, column_indices)
    )
    has_expected = (named_at >= 0) | ~np.isin(column_indices, named_at)
    scores[column_indices[has_expected], expected[has_expected]] += (
        _MIN_REMAP_VOTES + _MIN_REMAP_VOTES_PER_RECORD * records
    )
    # Break ties by default column order, since tax and income usually hold the same amounts.
    scores += 1e-5 * np.outer(column_indices, np.arange(len(candidates)))
    return candidates[solve_linear_assignment(scores)].astype(np.int32)


def solve_linear_assignment(scores: np.ndarray) -> np.ndarray:
    """Assign a distinct column to each row, maximizing the total score.

    Rows are added one at a time and may reassign earlier rows. The best augmenting path is found by relaxing all
    columns until none improves.
    """
    best_columns = scores.argmax(axis=1)
    if len(set(best_columns)) == len(scores):
        return best_columns
    row_by_column = np.full(scores.shape[1], -1)
    for row in range(len(scores)):
        path_scores = scores[row].astype(float)
        predecessor = np.full(len(row_by_column), -1)
        improved = True
        while improved:
            improved = False
            for assigned in np.flatnonzero(row_by_column >= 0):
                new_scores = (
                    path_scores[assigned]
                    + scores[row_by_column[assigned]]
                    - scores[row_by_column[assigned], assigned]
                )
                is_better = new_scores > path_scores + 1e-6
                path_scores[is_better], predecessor[is_better] = (
                    new_scores[is_better],
                    assigned,
                )
                improved |= is_better.any()
        column = np.where(row_by_column < 0, path_scores, -np.inf).argmax()
        while predecessor[column] >= 0:
            row_by_column[column], column = (
                row_by_column[predecessor[column]],
                predecessor[column],
            )
        row_by_column[column] = row
    return np.argsort(row_by_column)[-len(scores) :]


def load_repaired(landing: Landing, star: Star, store: Store) -> RawLoad:
    """Append each file to the raw table using its inferred column order, and record its layout in ``file_layouts``.

    The first line is loaded if it is a data row, and fields that map to no invoice column are dropped. Records that
    are still invalid after reordering are quarantined.
    """
    with store.change() as change, Scratch(store.spark, "layouts") as scratch:
        lines = add_line_numbers(landing.lines(), scratch)
        layouts = change.append(
            LAYOUTS, with_next_load_id(infer_layouts(lines, star, scratch), change)
        ).rows
        lines_with_layout = lookup(
            lines, (layouts, ["file_path"]), spread_by="line_no"
        ).withColumns(
            {
                "record_no": F.col("line_no")
                + (F.col("header") == "absent").cast("long"),
                "fields": parse_line_fields(),
            }
        )
        extra_field = F.slice("fields", F.col("field_count") + 1, 1)
        reordered_fields = F.concat(
            F.transform("positions", lambda position: F.get("fields", position)),
            extra_field,
        )
        records = convert_fields(
            lines_with_layout.where(F.col("record_no") > 0),
            reordered_fields,
            landing.dialect,
        )
        return append_valid_records(
            change, scratch.keep(records.drop("fields", "positions"))
        )


def read_repaired_records(store: Store) -> DataFrame:
    """Read the raw rows written by ``load_repaired``, with their file's ``header`` status and ``moved_columns``."""
    snapshot = store.snapshot()
    joined = lookup(
        snapshot.read(RAW_TABLE),
        (snapshot.read(LAYOUTS), ["load_id", "file_path"]),
        spread_by="raw_id",
    )
    return joined.select(
        "file_path", "record_no", *INVOICE_COLUMNS, "header", "moved_columns"
    )
