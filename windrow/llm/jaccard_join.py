"""Near-duplicate detection using the exact Jaccard similarity of word shingles.

1. The first scan computes each shingle set's size and fingerprint and finds the frequent shingles,
   which sort last in the global order. Identical sets are deduplicated before the search.
2. The second scan applies prefix filtering: each set gets a few rare shingles as search keys, and
   any similar set shares at least one of them. Most sets share no key and are pruned.
3. Sets that share a key are grouped into cells, which are split into blocks. Each block is
   self-joined using a prefix tree and emits one edge per set rather than every similar pair.
4. The most representative set of a cell, its leader, is replicated to all of its blocks. Sets
   connected to the leader need no further comparison, so a cluster of near duplicates has linear
   cost. The remaining sets then probe the prefix tree of every block in their cell.
"""

from collections.abc import Callable
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from windrow.llm.batches import (
    Arrays,
    map_groups,
    temp_column_name,
    sanitized_text,
    with_batch_columns,
)
from windrow.llm.cells import (
    EDGE_SUMMARY_SCHEMA,
    TILE_KEY,
    assign_cells,
    assign_tiles,
    summarize_edges,
    split_tile,
)
from windrow.llm.components import connected_components, local_component_ids
from windrow.llm.prefix_tree import find_similar_pairs
from windrow.llm.ragged import (
    RaggedArray,
    lengths_to_offsets,
    concat_ranges,
    run_offsets,
)
from windrow.llm.shingles import Shingler
from windrow.operators.joins import broadcast_if_small
from windrow.session import materialize

MAX_FREQUENT_SHINGLES = 500_000
# A set with more shingles than this occupies multiple slots in a block.
SHINGLES_PER_PLACE = 1024
SIZE_CLASS_RATIO = 1.1
# Fraction of a set's shingles added to its prefix beyond the minimum required length.
SURPLUS = Fraction(1, 16)
PROFILE = "n_shingles bigint, fingerprint binary, repeated array<bigint>, holders array<bigint>"
BLOCK = ["cell", "part", "wave"]


def near_duplicate_groups(
    docs: DataFrame,
    *,
    words: int = 5,
    similarity: float = 0.75,
    count_links: bool = False,
    block_size: int = 256,
) -> DataFrame:
    """Return the ``doc_id``, ``n_shingles`` and ``component_id`` of each row.

    Two documents share an edge if their sets of ``words``-word shingles have a Jaccard similarity
    of at least ``similarity``. ``component_id`` is the minimum id in the connected component. No
    edge is missed, and ``block_size`` only affects how the work is partitioned. Shingles are
    compared by 63-bit hashes.

    ``count_links`` adds ``n_links``, the number of other documents directly connected to each one.
    This disables the leader optimization, so the cost is quadratic in the size of a cluster.

    A text shorter than ``words`` words is one shingle; null or blank text has no shingles or edges.
    Duplicate rows are searched once and counted as copies. Different texts with the same id belong
    to one group, and their edges are not distinguished. A row with a null id has no edges and gets
    a null ``component_id``.
    """
    if words < 1 or not 0 < similarity <= 1:
        raise ValueError(
            "a shingle needs a word, and the similarity lies above 0 and up to 1"
        )
    threshold = Fraction(similarity).limit_denominator(10**6)
    texts = docs.select(
        F.col("doc_id").cast("long").alias("id"), sanitized_text().alias("text")
    )
    profile_fn = partial(_profile_texts, Shingler(words))
    profiles = materialize(
        with_batch_columns(texts, F.col("text"), PROFILE, profile_fn).drop("text")
    )
    shingler = Shingler(words, _frequent_shingles(profiles))
    texts = _reduce_duplicate_keys(
        texts.where("id IS NOT NULL"), "id", lambda df: df.distinct()
    )

    valid_profiles = profiles.where("id IS NOT NULL AND n_shingles > 0")
    by_fingerprint = valid_profiles.groupBy("fingerprint", "n_shingles")
    unique_sets = materialize(
        by_fingerprint.agg(F.min("id").alias("id"), F.count("*").alias("copies"))
    )
    duplicate_edges = valid_profiles.join(
        unique_sets.selectExpr("fingerprint", "id AS other"), "fingerprint"
    )
    candidates = materialize(_with_search_keys(unique_sets, texts, shingler, threshold))
    if count_links:
        edges = _count_similar_pairs(
            candidates, texts, partial(_join_tile, shingler, threshold), block_size
        )
    else:
        edges = _find_connecting_edges(
            candidates, texts, partial(_join_block, shingler, threshold), block_size
        )

    edge_columns = ["id", "other"]
    components = connected_components(
        edges.select(edge_columns).union(duplicate_edges.select(edge_columns))
    )
    groups = profiles.join(components, "id", "left")
    columns = [
        "id AS doc_id",
        "n_shingles",
        "coalesce(component_id, id) AS component_id",
    ]
    if not count_links:
        return groups.selectExpr(*columns)
    edge_totals = unique_sets.join(
        edges.groupBy("id").agg(F.sum("links").alias("links")), "id", "left"
    )
    degrees = edge_totals.selectExpr(
        "fingerprint", "copies - 1 + zeroifnull(links) AS links"
    )
    with_degrees = groups.join(degrees, "fingerprint", "left")
    return with_degrees.selectExpr(
        *columns, "if(id IS NULL, 0, zeroifnull(links)) AS n_links"
    )


def drop_near_duplicates(
    docs: DataFrame, *, words: int = 5, similarity: float = 0.75
) -> DataFrame:
    """Keep the row with the minimum id in each group from ``near_duplicate_groups``.

    If several rows have that id, keep the one whose text sorts last. Rows with a null id are kept.
    """
    groups = near_duplicate_groups(docs, words=words, similarity=similarity).dropna()
    duplicate_ids = groups.where("doc_id != component_id").select("doc_id")
    retained_docs = docs.join(
        broadcast_if_small(duplicate_ids), "doc_id", "left_anti"
    ).to(docs.schema)
    return _reduce_duplicate_keys(retained_docs, "doc_id", _deduplicate_by_id)


def _reduce_duplicate_keys(
    df: DataFrame, key: str, deduplicate: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``deduplicate`` only to rows with a duplicate ``key``. Null keys pass through."""
    key_counts = df.select(key).dropna().groupBy(key).count()
    duplicate_keys = broadcast_if_small(key_counts.where("count > 1").select(key))
    if duplicate_keys.isEmpty():
        return df
    deduplicated = materialize(deduplicate(df.join(duplicate_keys, key, "left_semi")))
    return df.join(duplicate_keys, key, "left_anti").union(deduplicated).to(df.schema)


def _deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Keep one row per ``doc_id``. Each task shuffles at most one row per id."""
    row_number_col = temp_column_name()
    id_window = Window.partitionBy("doc_id").orderBy(
        F.desc("text"), F.to_json(F.struct("*"))
    )
    return (
        docs.withColumn(row_number_col, F.row_number().over(id_window))
        .where(F.col(row_number_col) == 1)
        .drop(row_number_col)
    )


def _profile_texts(shingler: Shingler, texts: pa.Array) -> Arrays:
    """Compute the ``PROFILE`` fields. The first row stores the batch's repeated shingles."""
    shingle_sets = shingler.sets(texts)
    shingles = np.sort(shingle_sets.values)
    runs = run_offsets(shingles)
    doc_counts = np.diff(runs)
    is_repeated = doc_counts > 1
    first_row_offsets = (
        np.minimum(np.arange(shingle_sets.size + 1), 1) * is_repeated.sum()
    )
    return (
        shingle_sets.lengths,
        [xxhash.xxh3_128_digest(row) for row in shingle_sets.rows()],
        RaggedArray(shingles[runs[:-1][is_repeated]], first_row_offsets).to_lists(),
        RaggedArray(doc_counts[is_repeated], first_row_offsets).to_lists(),
    )


def _frequent_shingles(profiles: DataFrame) -> np.ndarray:
    """Return the heavy-hitter shingles, ordered by ascending frequency.

    Each accounts for over ``1 / MAX_FREQUENT_SHINGLES`` of all repeats, which bounds the result
    size. The list only affects performance, not the resulting groups.
    """
    repeats = profiles.select(F.inline(F.arrays_zip("repeated", "holders")))
    total = repeats.agg(F.zeroifnull(F.sum("holders"))).first()[0]
    counts = repeats.groupBy("repeated").agg(F.sum("holders").alias("holders"))
    frequent = counts.where(F.col("holders") > total / MAX_FREQUENT_SHINGLES).toArrow()
    return frequent.sort_by("holders")["repeated"].to_numpy()


def _prefixes(shingler: Shingler, similarity: Fraction, texts: pa.Array) -> Arrays:
    """Return each set's prefix: as many shingles as a similar set can lack, plus the surplus."""
    shingle_sets = shingler.sets(texts)
    sizes = shingle_sets.lengths
    min_overlap = -(-sizes * similarity.numerator // similarity.denominator)
    surplus = -(-sizes * SURPLUS.numerator // SURPLUS.denominator)
    lengths = np.minimum(sizes - min_overlap + surplus, sizes)
    return [
        RaggedArray(
            shingle_sets.values[concat_ranges(shingle_sets.offsets[:-1], lengths)],
            lengths_to_offsets(lengths),
        ).to_lists()
    ]


def _with_search_keys(
    unique_sets: DataFrame, texts: DataFrame, shingler: Shingler, similarity: Fraction
) -> DataFrame:
    """Return ``id``, ``n_shingles``, ``copies`` and ``keys`` for sets that pass the prefix filter.

    The prefixes of two similar sets share at least a ``SURPLUS`` fraction of their intersection.
    Each set can therefore prune one fewer than that many keys, and the rarest shared shingle is
    still a key of both. The most frequent keys are pruned, which filters out documents that only
    quote a passage.
    """
    prefix_fn = partial(_prefixes, shingler, similarity)
    prefixes = with_batch_columns(
        texts, F.col("text"), "prefix array<bigint>", prefix_fn
    )
    # Frequent shingles are known to be shared, so skip counting them and salt by id to avoid skew.
    is_frequent = F.col("key") >= 0
    doc_count = F.count("*").over(Window.partitionBy("key", "spread"))
    shared_keys = (
        prefixes.select("id", F.explode("prefix").alias("key"))
        .withColumn("spread", F.when(is_frequent, F.col("id")))
        .withColumn("holders", F.when(is_frequent, 2**63 - 1).otherwise(doc_count))
        .where("holders > 1")
        .groupBy("id")
        .agg(
            F.sort_array(F.collect_set(F.struct("holders", "key")))["key"].alias("keys")
        )
    )
    overlap_ratio = similarity * SURPLUS
    num_pruned = F.expr(
        f"(n_shingles * {overlap_ratio.numerator} - 1) DIV {overlap_ratio.denominator}"
    )
    size_aggs = F.min("n_shingles").alias("n_shingles"), F.sum("copies").alias("copies")
    return (
        shared_keys.join(unique_sets.groupBy("id").agg(*size_aggs), "id")
        .where(F.size("keys") > num_pruned)
        .withColumn(
            "keys", F.slice("keys", 1, (F.size("keys") - num_pruned).cast("int"))
        )
    )


def _find_connecting_edges(
    candidates: DataFrame, texts: DataFrame, join_block: partial, block_size: int
) -> DataFrame:
    """Return (``id``, ``other``) edges with the same connected components as all similar pairs."""

    def join_blocks(assignments: DataFrame) -> DataFrame:
        assignments = broadcast_if_small(
            assignments.select("id", *BLOCK, "leader", "stored", "probes")
        )
        schema = "cell bigint, id bigint, other bigint, with_leader boolean"
        return materialize(
            map_groups(texts.join(assignments, "id"), BLOCK, schema, join_block)
        )

    leader_scores = candidates.select(
        "id", "n_shingles", F.expr("size(keys) / n_shingles AS typical")
    )
    members = materialize(assign_cells(candidates).join(leader_scores, "id"))
    cells = materialize(_plan_blocks_and_leaders(members, block_size))
    leader_block_ids = F.when(F.col("id") == F.col("leader"), _all_block_ids("parts"))
    block_id = F.explode(leader_block_ids.otherwise(F.array(_hash_block_id("parts"))))
    assignments = materialize(members.join(cells, "cell").withColumn("part", block_id))
    first_pass = join_blocks(
        assignments.selectExpr("*", "0 AS wave", "true AS stored", "true AS probes")
    )

    disconnected = materialize(
        first_pass.where("NOT with_leader").join(
            assignments.where("parts > 1"), ["cell", "id"]
        )
    )
    if disconnected.isEmpty():
        return first_pass.select("id", "other")
    num_probe_blocks = _blocks(F.sum(_block_slots()), F.count("*"), block_size)
    probe_plan = materialize(
        disconnected.groupBy("cell").agg(num_probe_blocks.alias("waves"))
    )
    side_flags = {"stored": F.col("hosts"), "probes": ~F.col("hosts")}
    build_side = assignments.join(probe_plan, "cell").withColumns(
        {"wave": F.explode(_all_block_ids("waves")), "hosts": F.lit(True)}
    )
    probe_side = disconnected.join(probe_plan, "cell").withColumns(
        {
            "part": F.explode(_all_block_ids("parts")),
            "wave": _hash_block_id("waves"),
            "hosts": F.lit(False),
        }
    )
    second_pass = join_blocks(
        build_side.union(probe_side.select(build_side.columns)).withColumns(side_flags)
    )
    return first_pass.union(second_pass).select("id", "other")


def _plan_blocks_and_leaders(members: DataFrame, block_size: int) -> DataFrame:
    """Return each cell's block count and leader.

    The leader is the set with the highest ``typical`` score in the most common size bucket.
    """
    size_bucket = F.floor(F.log(SIZE_CLASS_RATIO, "n_shingles"))
    bucket_stats = members.groupBy("cell", size_bucket).agg(
        F.count("*").alias("sets"),
        F.sum(_block_slots()).alias("places"),
        F.max(F.struct("typical", "id")).alias("best"),
    )
    return bucket_stats.groupBy("cell").agg(
        _blocks(F.sum("places"), F.sum("sets"), block_size).alias("parts"),
        F.max(F.struct("sets", "best"))["best"]["id"].alias("leader"),
    )


def _count_similar_pairs(
    candidates: DataFrame, texts: DataFrame, join_tile: partial, block_size: int
) -> DataFrame:
    """Summarize all similar pairs as ``EDGE_SUMMARY_SCHEMA`` rows, finding each exactly once."""
    sizes = candidates.select(
        "id", _block_slots().alias("places"), F.lit(False).alias("core")
    )
    tiles = assign_tiles(
        materialize(assign_cells(candidates).join(sizes, "id")), block_size
    )
    assignments = broadcast_if_small(
        tiles.join(candidates.select("id", "copies"), "id")
    )
    return materialize(
        map_groups(
            texts.join(assignments, "id"), TILE_KEY, EDGE_SUMMARY_SCHEMA, join_tile
        )
    )


def _block_slots() -> Column:
    return F.greatest(F.col("n_shingles") / SHINGLES_PER_PLACE, F.lit(1))


def _blocks(places: Column, num_sets: Column, block_size: int) -> Column:
    return F.least(F.ceil(places / block_size), num_sets)


def _hash_block_id(count: str) -> Column:
    return F.pmod(F.xxhash64("id"), F.col(count))


def _all_block_ids(count: str) -> Column:
    return F.sequence(F.lit(0), F.col(count) - 1)


def _join_block(
    shingler: Shingler, similarity: Fraction, block: pa.RecordBatch
) -> Arrays:
    """Return each set's component id within the block and whether it is connected to the leader."""
    ids = block["id"].to_numpy()
    build_indices, probe_indices = (
        np.flatnonzero(block[side]) for side in ("stored", "probes")
    )
    shingle_sets = shingler.sets(block["text"])
    component_ids = local_component_ids(
        ids, *find_similar_pairs(shingle_sets, build_indices, probe_indices, similarity)
    )
    return (
        block["cell"],
        ids,
        component_ids,
        np.isin(component_ids, component_ids[ids == block["leader"].to_numpy()]),
    )


def _join_tile(
    shingler: Shingler, similarity: Fraction, tile: pa.RecordBatch
) -> Arrays:
    shingle_sets = shingler.sets(tile["text"])
    return summarize_edges(
        tile, *find_similar_pairs(shingle_sets, *split_tile(tile), similarity)
    )
