"""Co-locate items that share a blocking key, without enumerating candidate pairs.

Near-duplicates share most of their keys. A plain self-join would emit every pair once per key, and
shuffling each item to all its keys would replicate it a hundred times. Instead, each item is a
*resident* of one primary cell, given by its most frequent key, so a cluster of near-duplicates maps
to very few cells. It is also replicated as a *non-resident* to each larger cell in which a resident
shares one of its keys.
"""

from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from windrow.llm.batches import Arrays
from windrow.llm.components import local_component_ids
from windrow.session import materialize

TILE_KEY = ["cell", "low", "high"]
EDGE_SUMMARY_SCHEMA = "id bigint, other bigint, links bigint"


def assign_cells(items: DataFrame) -> DataFrame:
    """Assign items to cells, returning rows of ``id``, ``cell`` and ``resident``.

    ``items`` has one row per ``id`` with its ``keys``, and is read twice. Two items with a common
    key share exactly one cell in which at least one is a resident. Items that share no key are
    not assigned to any cell.
    """
    postings = items.select("id", F.explode("keys").alias("key"))
    key_counts = (
        postings.groupBy("key").agg(F.count("*").alias("holders")).where("holders > 1")
    )
    # Materializing the aggregates forces a new shuffle, which lets AQE split skewed join keys.
    primary_cells = materialize(
        postings.join(materialize(key_counts), "key")
        .groupBy("id")
        .agg(
            F.collect_list("key").alias("keys"),
            F.max(F.struct("holders", "key")).alias("home"),
        )
    )
    shared_keys = primary_cells.select("id", "home", F.explode("keys").alias("key"))
    cells_by_key = shared_keys.select("key", F.col("home").alias("host")).distinct()
    return (
        shared_keys.join(cells_by_key, "key")
        .where("host >= home")
        .selectExpr("id", "host.key AS cell", "host = home AS resident")
        .distinct()
    )


def assign_tiles(members: DataFrame, block_size: int) -> DataFrame:
    """Split cells into blocks and assign members to tiles, one ``TILE_KEY`` per pair of blocks.

    ``members`` also needs ``places``, each member's weight towards the block size, and ``core``,
    which flags members of a cell that are already known to be connected. Pairs of non-residents
    and pairs of core members are skipped. Every other pair is compared in one tile, with one
    member in the ``low`` block and the other in the ``high`` block.
    """
    categories = list(product((False, True), repeat=2))
    conditions = [
        (F.col("resident") == resident) & (F.col("core") == core)
        for resident, core in categories
    ]
    block_counts = [
        F.least(
            F.ceil(F.sum(F.when(cond, F.col("places"))) / block_size), F.count_if(cond)
        )
        for cond in conditions
    ]
    cells = materialize(
        members.groupBy("cell").agg(F.array(*block_counts).alias("blocks"))
    )

    def encode_block_id(category: int, index: Column) -> Column:
        return index * len(categories) + category

    def list_block_ids(category: int) -> Column:
        placeholders = F.array_repeat(F.lit(0), F.col("blocks")[category].cast("int"))
        return F.transform(
            placeholders, lambda _, index: encode_block_id(category, index)
        )

    block_cases, partner_cases = [], []
    for category, (resident, core) in enumerate(categories):
        eligible = [
            i
            for i, (r, c) in enumerate(categories)
            if (resident or r) and not (core and c)
        ]
        index = F.pmod(F.xxhash64("id"), F.col("blocks")[category])
        block_cases.append(
            F.when(conditions[category], encode_block_id(category, index))
        )
        partner_cases.append(
            F.when(conditions[category], F.concat(*map(list_block_ids, eligible)))
        )
    assignments = members.join(cells, "cell").select(
        *("id", "cell"),
        F.coalesce(*block_cases).alias("block"),
        F.explode(F.coalesce(*partner_cases)).alias("partner"),
    )
    return assignments.selectExpr(
        "id",
        "cell",
        "block",
        "least(block, partner) AS low",
        "greatest(block, partner) AS high",
    )


def split_tile(tile: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices of a tile's two blocks, identical if a block is paired with itself."""
    block_ids = tile["block"].to_numpy()
    return tuple(
        np.flatnonzero(block_ids == tile[side].to_numpy()) for side in ("low", "high")
    )


def summarize_edges(
    tile: pa.RecordBatch, left: np.ndarray, right: np.ndarray
) -> Arrays:
    """Aggregate the edges between a tile's rows into ``EDGE_SUMMARY_SCHEMA`` arrays.

    Each row represents ``copies`` identical items. For each row with edges, return its ID, the
    minimum ID reachable within the tile, and the total ``copies`` of its neighbors.
    """
    ids = tile["id"].to_numpy()
    copies = tile["copies"].to_numpy()
    degrees = np.zeros(len(ids), np.int64)
    np.add.at(degrees, left, copies[right])
    np.add.at(degrees, right, copies[left])
    has_edges = degrees > 0
    return (
        ids[has_edges],
        local_component_ids(ids, left, right)[has_edges],
        degrees[has_edges],
    )
