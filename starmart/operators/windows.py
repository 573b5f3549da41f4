"""Running aggregates over ordered groups of any size.

A Spark window sorts each group in a single task. To handle skew, large groups are split into ordered chunks. The
window is evaluated per chunk and merged with the partial aggregates of the other chunks, one row per chunk. Chunk
boundaries are sampled, but only affect how the work is distributed: results are exact for any boundaries.
"""

import json
import math
from collections.abc import Callable, Sequence
from enum import Enum
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, DecimalType

from starmart.operators.joins import null_safe_join
from starmart.operators.ranges import find_range_index
from starmart.session import get_shuffle_parallelism

MIN_PIECE_ROWS = 10_000
MAX_CHUNK_ROWS = 2_000_000
# Bounds the sample, the boundary list and the broadcast aggregates. Beyond it, chunks grow and their sorts spill.
MAX_CHUNKS = 50_000
_CHUNKS_PER_TASK = 4
_SAMPLES_PER_CHUNK = 16


class WindowFrame(Enum):
    """The rows of a group that an aggregate covers, relative to the current row."""

    EARLIER = "the rows before it"
    SO_FAR = "the rows before it and itself"
    LATER = "the rows after it"
    ALL = "the whole group"


class RunningAggregate(NamedTuple):
    """A window aggregate. ``function`` must be ``F.sum``, ``F.min`` or ``F.max`` so partial results can be merged."""

    function: Callable[[Column], Column]
    value: Column
    over: WindowFrame = WindowFrame.SO_FAR


def row_number() -> RunningAggregate:
    """Return an aggregate for the 1-based row number within a group, as a bigint."""
    return RunningAggregate(F.sum, F.lit(1))


class OrderedGroups:
    """Groups of ``rows`` partitioned by ``keys`` and sorted ascending by ``order``. Empty keys give a global order.

    The constructor counts and samples the key and order columns of ``rows``; pass ``row_count`` to skip the count.
    If any group is split, ``scan`` reads its input twice, so ``rows`` should be a plain scan or a materialized table.
    """

    def __init__(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        row_count: int | None = None,
        min_piece_rows: int | None = None,
    ):
        self.keys, self.order = list(keys), list(order)
        # Boundaries identify their group by hash to stay compact. Groups that collide simply share boundaries.
        self._group = F.xxhash64(*keys) if keys else F.lit(0).cast("long")
        self._position = F.struct(self._group.alias("_group"), *order)
        positions = rows.select(self._position.alias("position"))
        self._position_type = positions.schema["position"].dataType
        total_rows = rows.count() if row_count is None else row_count
        target_rows = min(
            total_rows
            // (_CHUNKS_PER_TASK * get_shuffle_parallelism(rows.sparkSession)),
            MAX_CHUNK_ROWS,
        )
        chunk_rows = max(
            min_piece_rows or MIN_PIECE_ROWS,
            target_rows,
            math.ceil(total_rows / MAX_CHUNKS),
        )
        self._cuts = (
            _sample_boundaries(positions, chunk_rows)
            if total_rows > chunk_rows
            else "[]"
        )

    def scan(self, rows: DataFrame, **columns: RunningAggregate) -> DataFrame:
        """Add the named running aggregates to ``rows``, which may be any table with the same key and order columns."""
        boundary_groups = [boundary["_group"] for boundary in json.loads(self._cuts)]
        if not boundary_groups:
            return rows.withColumns(self._within(self.keys, columns))

        chunk_keys = [*self.keys, "_piece"]
        is_split = F.expr(
            f"_group IN ({', '.join(f'{group}L' for group in sorted(set(boundary_groups)))})"
        )
        boundaries = F.from_json(F.lit(self._cuts), ArrayType(self._position_type))
        chunked = rows.withColumn("_group", self._group).withColumn(
            "_piece",
            F.when(
                is_split,
                find_range_index(boundaries, len(boundary_groups), self._position),
            ).otherwise(0),
        )
        chunk_aggregates = (
            chunked.filter(is_split)
            .groupBy(*chunk_keys)
            .agg(
                *[
                    column.function(column.value).alias(name)
                    for name, column in columns.items()
                ]
            )
        )
        cross_chunk_aggregates = chunk_aggregates.select(
            *chunk_keys,
            *[
                function(F.col(name))
                .over(
                    _build_window_spec(
                        self.keys,
                        ["_piece"],
                        WindowFrame.EARLIER if frame is WindowFrame.SO_FAR else frame,
                    )
                )
                .alias(f"_carried_{name}")
                for name, (function, _, frame) in columns.items()
            ],
        )
        windowed = chunked.withColumns(self._within(chunk_keys, columns))
        merged_columns = {
            name: _merge_partial_aggregates(
                column,
                F.col(name),
                F.col(f"_carried_{name}"),
                windowed.schema[name].dataType,
            )
            for name, column in columns.items()
        }
        # Safe to broadcast: one row per chunk of a split group, so at most about 2 * MAX_CHUNKS rows.
        joined = null_safe_join(
            windowed, F.broadcast(cross_chunk_aggregates), chunk_keys, "left"
        ).withColumns(merged_columns)
        return joined.drop(
            "_group", "_piece", *[f"_carried_{name}" for name in columns]
        )

    def _within(
        self, keys: list[str], columns: dict[str, RunningAggregate]
    ) -> dict[str, Column]:
        return {
            name: function(value).over(_build_window_spec(keys, self.order, frame))
            for name, (function, value, frame) in columns.items()
        }


def _sample_boundaries(positions: DataFrame, chunk_rows: int) -> str:
    """Sample chunk boundaries about ``chunk_rows`` apart within each large group, as a sorted JSON array."""
    samples_per_chunk = min(_SAMPLES_PER_CHUNK, chunk_rows)
    group_window = Window.partitionBy("position._group").orderBy("position")
    samples = positions.sample(samples_per_chunk / chunk_rows, seed=0).withColumn(
        "number", F.row_number().over(group_window)
    )
    boundaries = samples.filter(F.col("number") % samples_per_chunk == 0)
    return boundaries.agg(F.to_json(F.sort_array(F.collect_list("position")))).first()[
        0
    ]


def _build_window_spec(
    keys: list[str], order: list[str], frame: WindowFrame
) -> WindowSpec:
    window = Window.partitionBy(*keys)
    if frame is WindowFrame.ALL:
        return window
    # Reverse the sort for LATER to get a growing frame; Spark recomputes a shrinking frame for every row.
    direction = F.desc if frame is WindowFrame.LATER else F.asc
    frame_end = Window.currentRow if frame is WindowFrame.SO_FAR else -1
    return window.orderBy(*map(direction, order)).rowsBetween(
        Window.unboundedPreceding, frame_end
    )


def _merge_partial_aggregates(
    column: RunningAggregate, local: Column, cross_chunk: Column, kind: DataType
) -> Column:
    if column.over is WindowFrame.ALL:
        return F.coalesce(cross_chunk, local)
    if column.function is not F.sum:
        return {F.min: F.least, F.max: F.greatest}[column.function](local, cross_chunk)
    # Cap the precision at 37: adding two 38-digit decimals would lose one digit of scale.
    operand_type = (
        DecimalType(min(kind.precision, 37), kind.scale)
        if isinstance(kind, DecimalType)
        else kind
    )
    return F.coalesce(
        (local.cast(operand_type) + cross_chunk.cast(operand_type)).cast(kind),
        local,
        cross_chunk,
    )
