"""Skew-resistant window functions that avoid processing all rows of a key in one task.

Each key's rows are split into blocks that are contiguous in the sort order. The window function
runs within each block, and only one or two rows per block are shuffled again to combine the blocks.
If a key can have very many blocks, as with sparse offsets, those rows are split recursively.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from windrow.operators.windows import alias_columns
from windrow.session import materialize, shuffle_partitions

BLOCK = "_block"
RANGE = "_range"
ROWS = "_rows"
BLOCK_OFFSETS_PER_TASK = 256
MAX_BLOCK_OFFSETS = 65_536
MAX_ROWS_PER_WINDOW = 4 * MAX_BLOCK_OFFSETS
# Each level groups 2**LEVEL_BITS blocks, leaving about a millionth as many to combine.
LEVEL_BITS = 20
# Sort order of a key's records, even when they span several partitions.
ARRIVAL_ORDER = ("msg_offset", "partition_no")


@dataclass(frozen=True)
class BlockedOrder:
    """A per-key sort order split into blocks. ``block`` must be non-decreasing along ``order``.

    ``levels`` is the number of times blocks are regrouped before a single task combines the rest.
    """

    keys: Sequence[str]
    order: Sequence[Column | str]
    block: Column
    levels: int = 0

    def coarser(self, block: Column, order: Sequence[Column | str]) -> Self:
        """Return the next level's order for the rows that link blocks, given each row's ``block``."""
        return BlockedOrder(
            self.keys, order, F.shiftright(block, LEVEL_BITS), self.levels - 1
        )


def arrival_order(log: DataFrame, keys: Sequence[str]) -> BlockedOrder:
    """Return the order in which each key's records were appended to ``log``.

    A block is a range of offsets. Small blocks spread a hot key evenly, while large ones leave fewer
    to combine. Block size scales with the shuffle partition count, a proxy for data volume.
    """
    block_size = min(
        BLOCK_OFFSETS_PER_TASK * shuffle_partitions(log.sparkSession), MAX_BLOCK_OFFSETS
    )
    block = F.shiftright("msg_offset", block_size.bit_length() - 1)
    return BlockedOrder(keys, ARRIVAL_ORDER, block, levels=1)


def with_previous(
    df: DataFrame,
    order: BlockedOrder,
    columns: Sequence[str],
    *,
    distinct: bool = False,
) -> DataFrame:
    """Add a ``previous`` struct with ``columns`` from the key's preceding row, or null if none.

    With ``distinct``, duplicate rows are removed, starting map-side to reduce the shuffle.
    """
    blocks = df.withColumn(BLOCK, order.block)
    if distinct:
        row_sets = blocks.groupBy(*order.keys, BLOCK).agg(
            F.collect_set(F.struct(*df.drop(*order.keys).columns)).alias(ROWS)
        )
        blocks = row_sets.select(*order.keys, BLOCK, F.inline_outer(ROWS))
    else:
        blocks = blocks.repartition(*order.keys, BLOCK)
    linked = _link_across_blocks(
        blocks.withColumn("_open", F.lit(True)), order, columns
    )
    return linked.select(*df.columns, "previous")


def _link_across_blocks(
    blocks: DataFrame, order: BlockedOrder, columns: Sequence[str]
) -> DataFrame:
    """Find the preceding row for each row that is still unresolved (``_open``).

    ``blocks`` is already shuffled, so both branches of the union reuse one exchange.
    """
    is_top_level = order.levels < 0
    window = Window.partitionBy(*order.keys, *[] if is_top_level else [BLOCK])
    window = window.orderBy(*order.order, F.desc("_open"))
    is_first = F.lag("_open").over(window).isNull()
    lagged = F.struct(*(F.lag(name).over(window).alias(name) for name in columns))
    linked = blocks.withColumns(
        {
            "previous": F.when(~is_first, lagged),
            "_last": F.lead("_open").over(window).isNull(),
        }
    )
    if is_top_level:
        return linked.where("_open")
    # Among the boundary rows, each block's first row follows the previous block's last row.
    is_block_start = F.col("previous").isNull()
    parent_order = order.coarser(F.col(BLOCK), order.order)
    boundaries = linked.where(is_block_start | F.col("_last")).withColumns(
        {"_open": is_block_start, BLOCK: parent_order.block}
    )
    if parent_order.levels >= 0:
        boundaries = boundaries.select(blocks.columns).repartition(*order.keys, BLOCK)
    return linked.where(F.col("_open") & ~is_block_start).unionByName(
        _link_across_blocks(boundaries, parent_order, columns)
    )


def block_totals(
    df: DataFrame,
    order: BlockedOrder,
    *,
    sums: Mapping[str, Column] | None = None,
    maxima: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Compute ``sums``, ``maxima`` and the row count (``ROWS``) per key and ``BLOCK``."""
    return df.groupBy(*order.keys, order.block.alias(BLOCK)).agg(
        F.count("*").alias(ROWS),
        *(F.sum(column).alias(name) for name, column in (sums or {}).items()),
        *(F.max(column).alias(name) for name, column in (maxima or {}).items()),
    )


def with_running_totals(
    df: DataFrame,
    order: BlockedOrder,
    *,
    sums: Mapping[str, Column] | None = None,
    maxima: Mapping[str, Column] | None = None,
    blocks: DataFrame | None = None,
    shuffle: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Add running ``sums`` and ``maxima``, up to and including each row.

    Pass ``blocks`` to reuse ``block_totals`` already computed with the same arguments. It may omit
    keys that have only one block.

    If ``df`` was already partitioned with ``shuffle`` by ``BLOCK`` and some of the keys, the
    carry-over rows are partitioned the same way, so ``df`` is not shuffled again.
    """
    sums, maxima = sums or {}, maxima or {}
    if blocks is None:
        blocks = block_totals(df, order, sums=sums, maxima=maxima)
    aggregates = {name: F.sum(name) for name in sums} | {
        name: F.max(name) for name in maxima
    }
    rows = df.withColumns({BLOCK: order.block, **sums, **maxima})
    return _accumulate(
        rows, blocks.drop(ROWS), order, aggregates, Window.currentRow, shuffle
    )


def _accumulate(
    df: DataFrame,
    blocks: DataFrame,
    order: BlockedOrder,
    aggregates: dict[str, Column],
    frame_end: int,
    shuffle: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Replace each value with its running aggregate, up to the row offset ``frame_end``."""

    def build_running_columns(
        keys: Sequence[str], order_by: Sequence[Column | str], end: int
    ) -> dict[str, Column]:
        window = Window.partitionBy(*keys).orderBy(*order_by)
        frame = window.rowsBetween(Window.unboundedPreceding, end)
        return {name: aggregate.over(frame) for name, aggregate in aggregates.items()}

    # Prepend a carry-over row to each block, holding the key's totals from all earlier blocks.
    if order.levels:
        parent_order = order.coarser(F.col("_inner"), ["_inner"])
        child_blocks = blocks.withColumnRenamed(BLOCK, "_inner").withColumn(
            BLOCK, parent_order.block
        )
        parent_blocks = child_blocks.groupBy(*order.keys, BLOCK).agg(
            *alias_columns(aggregates)
        )
        carry_rows = _accumulate(
            child_blocks, parent_blocks, parent_order, aggregates, -1
        ).withColumnRenamed("_inner", BLOCK)
    else:
        carry_rows = blocks.withColumns(build_running_columns(order.keys, [BLOCK], -1))
    return (
        df.withColumn("_real", F.lit(True))
        .unionByName(
            shuffle(carry_rows) if shuffle else carry_rows, allowMissingColumns=True
        )
        .withColumns(
            build_running_columns(
                [*order.keys, BLOCK], ["_real", *order.order], frame_end
            )
        )
        .where("_real")
        .drop(BLOCK, "_real")
    )


def assign_range_blocks(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> tuple[DataFrame, BlockedOrder]:
    """Range-partition any sort order into similarly sized blocks, with the block ID in ``RANGE``."""
    # Range boundaries are sampled, so materialize before two branches of a plan depend on them.
    partitioned = df.repartitionByRange(*keys, *order).withColumn(
        RANGE, F.spark_partition_id()
    )
    return materialize(partitioned), BlockedOrder(keys, order, F.col(RANGE))
