"""Licence detection using the Dice coefficient of word bigrams, in built-in Spark expressions.

A passage of p bigrams can reach a coefficient of d with a template of t bigrams only if
2 min(p, t) >= d (p + t) and they share at least t d / (2 - d) bigrams. The second bound is applied
to the whole text as a prefilter, which rules out nearly every document without splitting it into
passages. Templates that pass are also matched with a sliding window, so a notice is found
regardless of line wrapping or surrounding text. The scan is one projection with no join or shuffle.
"""

import json
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from windrow.llm.licence_texts import RESERVED, TEMPLATES, Template

# Size limit for the templates, which are embedded in the query plan as literals.
MAX_TEMPLATE_BYTES = 8 << 20
# Paragraph, line and sentence delimiters. A line with only a comment marker also ends a paragraph.
PASSAGE_DELIMITERS = (r"\n[^\p{L}\p{N}\n]*+\n", r"\n", r"\n|[.!?]\s")
MATCHES = "array<struct<licence: string, dice: double, passage: string>>"
ROUNDING_TOLERANCE = 1e-9


def scan_licences(
    docs: DataFrame, templates: Sequence[Template] = TEMPLATES, threshold: float = 0.8
) -> DataFrame:
    """Add all ``matches`` in the text, and the ``licence`` and ``dice`` of the best one.

    Each sentence, line and paragraph, as well as the whole text, is compared with the templates,
    ignoring case, punctuation and whitespace. Each distinct ``passage`` matches its most similar
    template if their coefficient is at least ``threshold``. Each template is also compared with
    every window of the same word count that starts with one of its bigrams. A matching window is
    reported as normalized lowercase words, unless a passage already contains that notice. It
    replaces passages that contain only part of the notice and match a different licence.

    Matches are sorted by descending score, with ``RESERVED`` after all grants and ties broken by
    licence name. Null text and text without matches get a null ``licence`` and ``dice``.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must lie above 0 and up to 1")
    compiled, known_bigrams = _compile_templates(docs.sparkSession, templates)
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))

    def prefilter_templates(shared_bigrams: Column) -> Column:
        def has_min_overlap(template: Column) -> Column:
            min_overlap = (
                F.size(template["bigrams"]) * (threshold / (2 - threshold))
                - ROUNDING_TOLERANCE
            )
            overlap = F.size(F.array_intersect(shared_bigrams, template["bigrams"]))
            return (F.size(shared_bigrams) >= min_overlap) & (overlap >= min_overlap)

        return F.filter(compiled, has_min_overlap)

    def find_matches(candidates: Column) -> Column:
        splits = (F.split(text, delimiter) for delimiter in PASSAGE_DELIMITERS)
        passages = F.array_distinct(F.concat(F.array(text), *splits))
        passage_matches = F.transform(
            passages, lambda passage: _best_match(passage, candidates, threshold)
        )
        window_matches = _let(
            _words(text), lambda words: _windows(words, candidates, threshold)
        )
        reconciled = _let(
            window_matches,
            lambda windows: _reconcile_matches(
                F.array_compact(passage_matches), windows
            ),
        )
        return F.when(F.size(candidates) > 0, _sort_matches(reconciled)).otherwise(
            F.array()
        )

    matches = _let(
        _let(F.array_intersect(known_bigrams, _bigrams(text)), prefilter_templates),
        find_matches,
    )
    best_match = F.get("matches", 0)
    return docs.withColumn("matches", matches).withColumns(
        {"licence": best_match["licence"], "dice": best_match["dice"]}
    )


def _let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once however often it is referenced."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def _words(text: Column) -> Column:
    """Tokenize text into lowercase alphanumeric words, normalizing "licence" to "license"."""
    normalized = F.replace(F.lower(text), F.lit("licenc"), F.lit("licens"))
    return F.regexp_extract_all(normalized, F.lit(r"[\p{L}\p{N}]+"), 0)


def _pairs(words: Column) -> Column:
    num_pairs = F.greatest(F.size(words) - 1, F.lit(0))
    return F.transform(
        F.slice(words, 2, num_pairs), lambda word, i: F.xxhash64(words[i], word)
    )


def _bigrams(text: Column) -> Column:
    """Return the hash of each pair of adjacent words."""
    return _let(_words(text), _pairs)


def _compile_templates(
    spark: SparkSession, templates: Sequence[Template]
) -> tuple[Column, Column]:
    """Return literals for the templates (``licence``, ``bigrams``, ``length``) and all bigrams."""

    def to_literal(value: list, schema: str) -> Column:
        return F.from_json(F.lit(json.dumps(value)), schema)

    if sum(len(text.encode()) for _, text in templates) > MAX_TEMPLATE_BYTES:
        raise ValueError(f"the templates exceed {MAX_TEMPLATE_BYTES} bytes")
    texts = to_literal([text for _, text in templates], "array<string>")
    template_bigrams = (
        spark.range(0, 1, 1, 1).select(F.transform(texts, _bigrams)).first()[0]
    )
    compiled = [
        {"licence": licence, "bigrams": sorted(set(bigrams)), "length": len(bigrams)}
        for (licence, _), bigrams in zip(templates, template_bigrams)
        if bigrams
    ]
    known_bigrams = sorted(
        {bigram for template in compiled for bigram in template["bigrams"]}
    )
    schema = "array<struct<licence: string, bigrams: array<bigint>, length: int>>"
    return to_literal(compiled, schema), to_literal(known_bigrams, "array<bigint>")


def _score(bigrams: Column, template: Column) -> Column:
    """Return the Dice coefficient (``negated`` for sorting), ``licence`` and ``shared`` bigrams."""

    def build_score(shared_bigrams: Column) -> Column:
        dice = (
            2 * F.size(shared_bigrams) / (F.size(bigrams) + F.size(template["bigrams"]))
        )
        licence = template["licence"].alias("licence")
        return F.struct(
            (-dice).alias("negated"), licence, shared_bigrams.alias("shared")
        )

    return _let(F.array_intersect(template["bigrams"], bigrams), build_score)


def _build_match(score: Column, passage: Column) -> Column:
    fields = (score[name].alias(name) for name in ("negated", "licence", "shared"))
    return F.struct(*fields, passage.alias("passage"))


def _best_match(passage: Column, candidates: Column, threshold: float) -> Column:
    """Return the passage's best match, or null if no template meets the threshold."""

    def select_best(bigrams: Column) -> Column:
        def passes_size_filter(template: Column) -> Column:
            passage_size = F.size(bigrams)
            template_size = F.size(template["bigrams"])
            return (
                2
                * F.least(passage_size, template_size)
                / (passage_size + template_size)
                >= threshold
            )

        eligible = F.filter(candidates, passes_size_filter)
        scores = F.transform(eligible, lambda template: _score(bigrams, template))
        passing_scores = F.filter(scores, lambda score: -score["negated"] >= threshold)
        return F.array_min(
            F.transform(passing_scores, lambda score: _build_match(score, passage))
        )

    return _let(F.array_distinct(_bigrams(passage)), select_best)


def _windows(words: Column, candidates: Column, threshold: float) -> Column:
    """Return the distinct sliding-window matches, one per notice."""

    def match_templates(bigrams: Column) -> Column:
        per_template = F.transform(
            candidates,
            lambda template: _match_sliding_windows(bigrams, template, threshold),
        )
        return F.sort_array(F.flatten(per_template))

    def to_match(window: Column) -> Column:
        window_words = F.transform(
            F.sequence(window["start"], window["end"]), lambda i: words[i]
        )
        return _build_match(window["score"], F.array_join(window_words, " "))

    best_windows = _let(
        _let(_pairs(words), match_templates), _suppress_overlapping_windows
    )
    return F.array_distinct(F.transform(best_windows, to_match))


def _match_sliding_windows(
    bigrams: Column, template: Column, threshold: float
) -> Column:
    """Return the template's windows that meet the threshold, clamped to the end of the text."""
    template_bigrams = template["bigrams"]
    length = F.least(template["length"], F.size(bigrams))
    min_overlap = F.ceil(
        F.size(template_bigrams) * (threshold / (2 - threshold)) - ROUNDING_TOLERANCE
    ).cast("int")

    def find_starts(hits: Column) -> Column:
        dense_hits = F.filter(
            hits, lambda hit, i: F.get(hits, i + min_overlap - 1) < hit + length
        )
        max_start = F.size(bigrams) - length
        return F.array_distinct(
            F.transform(dense_hits, lambda hit: F.least(hit, max_start))
        )

    def score_window(start: Column) -> Column:
        window_bigrams = F.transform(
            F.sequence(start, start + length - 1), lambda i: bigrams[i]
        )
        score = _score(F.array_distinct(window_bigrams), template).alias("score")
        end = (start + length).alias("end")
        size = F.size(template_bigrams).alias("size")
        return F.struct(start.alias("start"), end, size, score)

    hit_positions = F.transform(
        bigrams, lambda bigram, i: F.when(F.array_contains(template_bigrams, bigram), i)
    )
    windows = F.transform(
        _let(F.array_compact(hit_positions), find_starts), score_window
    )
    return F.filter(windows, lambda window: -window["score"]["negated"] >= threshold)


def _suppress_overlapping_windows(windows: Column) -> Column:
    """Scan sorted windows, dropping the worse of two that overlap by over half of the shorter one.

    Windows are ranked by matched minus missing template bigrams. The Dice coefficient is unsuitable
    because the first two clauses of a BSD 3-Clause licence match the 2-Clause template perfectly.
    """

    def rank_key(window: Column) -> Column:
        score = window["score"]
        penalty = window["size"] - 2 * F.size(score["shared"])
        return F.struct(penalty, score["negated"], score["licence"])

    # The accumulator is copied at every step, so it stores only window indices.
    def merge_window(acc: Column, i: Column) -> Column:
        previous = windows[acc["last"]]
        current = windows[i]
        overlap = F.least(previous["end"], current["end"]) - current["start"]
        min_length = F.least(
            previous["end"] - previous["start"], current["end"] - current["start"]
        )
        keep_current = acc.withField("last", i)
        keep_both = keep_current.withField("kept", append_last(acc))
        keep_best = F.when(
            rank_key(current) < rank_key(previous), keep_current
        ).otherwise(acc)
        return F.when(2 * overlap > min_length, keep_best).otherwise(keep_both)

    def append_last(acc: Column) -> Column:
        return F.concat(acc["kept"], F.array(acc["last"]))

    initial_state = F.struct(
        F.array().cast("array<int>").alias("kept"), F.lit(0).alias("last")
    )
    selected_indices = F.aggregate(
        F.transform(windows, lambda _, i: i), initial_state, merge_window, append_last
    )
    return F.array_compact(F.transform(selected_indices, lambda i: F.get(windows, i)))


def _reconcile_matches(passages: Column, windows: Column) -> Column:
    """Drop passages that are part of another licence's notice, then add any uncovered windows."""

    def covers(outer: Column, inner: Column) -> Column:
        return F.size(F.array_except(inner["shared"], outer["shared"])) == 0

    def should_keep(passage: Column) -> Column:
        def supersedes_passage(window: Column) -> Column:
            licence_differs = window["licence"] != passage["licence"]
            return licence_differs & covers(window, passage) & ~covers(passage, window)

        return ~F.exists(windows, supersedes_passage)

    def add_uncovered_windows(retained_passages: Column) -> Column:
        def is_uncovered(window: Column) -> Column:
            licence = window["licence"]
            return ~F.exists(
                retained_passages,
                lambda passage: (passage["licence"] == licence)
                & covers(passage, window),
            )

        return F.concat(retained_passages, F.filter(windows, is_uncovered))

    return _let(F.filter(passages, should_keep), add_uncovered_windows)


def _sort_matches(matches: Column) -> Column:
    def sort_key(match: Column) -> Column:
        fields = (match[name].alias(name) for name in ("negated", "licence", "passage"))
        return F.struct((match["licence"] == RESERVED).alias("reserved"), *fields)

    return F.transform(
        F.sort_array(F.transform(matches, sort_key)),
        lambda match: F.struct(match["licence"], -match["negated"], match["passage"]),
    ).cast(MATCHES)
