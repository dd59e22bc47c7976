"""Mixing sources to target weights, by pivotal dependent rounding.

A source that is to give 1.3 times its size gives every document once, and a second time with
probability 0.3. Independent draws would miss the target by chance. Here two undecided documents
meet, and one takes expected words from the other until one of them has all its words or none. The
direction is drawn so that no document's probability changes, and their sum stays as it was. The one
that is still undecided meets the next. Small groups do this side by side, and their leftovers meet
in the next level of a tree. Everything is made of built-in expressions.
"""

import math
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from windrow.llm.batches import temp_column_name
from windrow.llm.words import WORD_PATTERN
from windrow.operators.joins import broadcast_if_small
from windrow.operators.ordered import RANGE, assign_range_blocks, with_running_totals
from windrow.session import materialize

FAN_IN = 64
DOCUMENT = ["doc_id", "source"]


def named_weights(weights: Mapping[str | None, float], default: float = 0.0) -> Column:
    """The weight of a source by its name."""
    weight = F.lit(default)
    for source, value in weights.items():
        weight = F.when(F.col("source").eqNullSafe(source), value).otherwise(weight)
    return weight


def cycling_weights(cycle: Sequence[float]) -> Column:
    """Weights that repeat along the sources, in the order of their code points with null last."""
    return F.array(*map(F.lit, cycle))[(F.col("source_rank") - 1) % len(cycle)]


def plan_mix(
    docs: DataFrame,
    weight: Column,
    *,
    scale: float = 1.0,
    max_copies: int = 2,
    seed: int = 0,
) -> DataFrame:
    """Decide how many ``copies`` of each row a mix takes.

    The ``size`` of a row is its number of words. The sources share ``scale`` times all sizes by
    ``weight``, an expression of a ``source``, its ``source_size`` and its ``source_rank`` by name,
    from 1. No ``target`` exceeds ``max_copies`` times the source's size; the excess is shared
    among the others by weight. The words ``taken`` from a source miss its target by at most half
    of one document, the one left at the root, which is rounded to the nearer side. The result
    depends on the ``seed``, but not on the order or partitioning of the rows.

    Null is a source and an id like any other. A null or negative weight counts as 0. A document
    without words gets only the whole copies that all of its source get. Rows with the same id and
    source are drawn as one document: each keeps its own size, and all get the same copies.
    """
    if scale < 0 or max_copies < 1:
        raise ValueError(
            "the scale cannot be negative, and at least one copy must be allowed"
        )
    words = F.zeroifnull(F.regexp_count("text", F.lit(WORD_PATTERN))).cast("long")
    sized = materialize(docs.select(*DOCUMENT, words.alias("size")))
    positive = F.greatest(weight.cast("double"), F.lit(0.0))
    sources = materialize(_ranked_sources(sized).withColumn("weight", positive))
    rate = F.zeroifnull(F.try_divide("target", "source_size"))
    targets = sources.withColumn("target", _target_size(sources, scale, max_copies))
    rated = _join_null_safe(sized, targets.withColumn("rate", rate), ["source"])

    most_documents = sources.agg(F.max("documents")).first()[0] or 0
    winners = _sample_extra_copies(rated, most_documents, seed).withColumn(
        "extra", F.lit(1)
    )
    copies = F.floor("rate") + F.zeroifnull("extra")
    return _join_null_safe(rated, winners, DOCUMENT).select(
        *("doc_id", "source", "size", "source_size", "target"),
        copies.alias("copies"),
        (copies * F.col("size")).alias("taken"),
    )


def apply_mix(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Give each row as often as the ``plan`` says, with its columns as they are."""
    copies = temp_column_name()
    copy = temp_column_name()
    taken = (
        plan.where("copies > 0")
        .select(*DOCUMENT, F.col("copies").alias(copies))
        .distinct()
    )
    repeats = F.explode(F.array_repeat(F.lit(0), F.col(copies).cast("int")))
    return (
        _join_null_safe(docs, taken, DOCUMENT)
        .withColumn(copy, repeats)
        .drop(copies, copy)
    )


def _ranked_sources(sized: DataFrame) -> DataFrame:
    """One row per source. They are ranked range by range, as they can be as many as web hosts."""
    totals = F.sum("size").alias("source_size"), F.count("*").alias("documents")
    by_name = [F.col("source").asc_nulls_last()]
    ranged, order = assign_range_blocks(
        sized.groupBy("source").agg(*totals), [], by_name
    )
    return with_running_totals(ranged, order, sums={"source_rank": F.lit(1)}).drop(
        RANGE
    )


def _join_null_safe(
    rows: DataFrame, details: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """A left join in which null keys match each other."""
    names = {key: temp_column_name() for key in keys}
    matches = [F.col(key).eqNullSafe(F.col(name)) for key, name in names.items()]
    details = broadcast_if_small(details.withColumnsRenamed(names))
    return rows.join(details, matches, "left").drop(*names.values())


def _target_size(sources: DataFrame, scale: float, max_copies: int) -> Column:
    """Raise the words per unit of weight until the sources that are not yet full take the rest."""
    most = F.col("source_size") * float(max_copies)
    level = 0.0
    while True:
        full = F.col("weight") * level >= most
        left = scale * F.sum("source_size") - F.sum(F.when(full, most).otherwise(0))
        raised = sources.agg(
            F.try_divide(left, F.sum(F.when(~full, F.col("weight"))))
        ).first()[0]
        if raised is None or raised <= level:
            return F.least(F.col("weight") * level, most)
        level = raised


def _sample_extra_copies(rated: DataFrame, most_documents: int, seed: int) -> DataFrame:
    """The ``source`` and ``doc_id`` of the documents that get one more than their whole copies."""
    leaf = F.pmod(
        F.xxhash64("doc_id", F.lit(seed)), F.ceil(F.col("documents") / FAN_IN)
    )
    mass = F.col("size") * (F.col("rate") - F.floor("rate"))
    whole = rated.groupBy(*DOCUMENT, "documents", "rate").agg(
        F.sum("size").alias("size")
    )
    undecided = whole.select(
        "source", leaf.alias("node"), "doc_id", "size", mass.alias("mass")
    )
    nobody = _sampling_state(
        F.lit(None).cast("long"), F.lit(0), F.lit(0), F.array().cast("array<bigint>")
    )

    winners, width = [], most_documents
    while not winners or width > 1:
        order, draw = (
            _uniform_hash(seed, len(winners), use).alias(use)
            for use in ("order", "draw")
        )
        entrants = F.sort_array(
            F.collect_list(F.struct(order, "doc_id", "size", "mass", draw))
        )
        level = materialize(
            undecided.where("mass > 0")
            .groupBy("source", "node")
            .agg(F.aggregate(entrants, nobody, _pivotal_sampling_step).alias("state"))
        )
        winners.append(
            level.select("source", F.explode("state.winners").alias("doc_id"))
        )
        undecided = level.select(
            "source", F.expr(f"node DIV {FAN_IN} AS node"), "state.*"
        )
        width = math.ceil(width / FAN_IN)
    nearer_to_all = undecided.where("2 * mass >= size").select("source", "doc_id")
    return reduce(DataFrame.union, winners, nearer_to_all)


def _uniform_hash(*salts: int | str) -> Column:
    """A number from 0 up to 1 that depends only on the document and the salts."""
    return (
        F.shiftrightunsigned(F.xxhash64("doc_id", "source", *map(F.lit, salts)), 11)
        / 2.0**53
    )


def _sampling_state(
    doc_id: Column, size: Column, mass: Column, winners: Column
) -> Column:
    """The undecided document, its expected words, and those that were rounded up so far."""
    return F.struct(
        doc_id.alias("doc_id"),
        size.cast("long").alias("size"),
        mass.cast("double").alias("mass"),
        winners.alias("winners"),
    )


def _pivotal_sampling_step(pivot: Column, entrant: Column) -> Column:
    """Move mass between two documents until one of them is decided, and keep the other."""
    total = pivot["mass"] + entrant["mass"]
    winners = pivot["winners"]

    def transfer(taker: Column, giver: Column) -> Column:
        with_taker = F.array_append(winners, taker["doc_id"])
        taker_full = _sampling_state(
            giver["doc_id"], giver["size"], total - taker["size"], with_taker
        )
        giver_empty = _sampling_state(taker["doc_id"], taker["size"], total, winners)
        return F.when(total >= taker["size"], taker_full).otherwise(giver_empty)

    highest = F.least(pivot["size"], total)
    lowest = total - F.least(entrant["size"], total)
    pivot_takes = entrant["draw"] * (highest - lowest) < pivot["mass"] - lowest
    return F.when(pivot_takes, transfer(pivot, entrant)).otherwise(
        transfer(entrant, pivot)
    )
