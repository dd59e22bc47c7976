"""Document quality scoring based on line-level classification.

A conditional random field labels each line good or bad, using metrics of that line and the adjacent
lines. A document's score is the length-weighted mean probability that its lines are good. Scores
depend only on the text, and no metric relies on a language-specific vocabulary.
"""

import string
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from windrow.llm.batches import Arrays, sanitized_text, with_batch_columns
from windrow.llm.crf import Crf, fit, marginals
from windrow.llm.ragged import RaggedArray, run_offsets, run_start_mask
from windrow.llm.words import LINE_FEED, char_start_mask, split_words

BAD, GOOD = 0, 1
RATIO_THRESHOLDS = (0.03, 0.1, 0.25, 0.45, 0.7, 0.9)
# Each metric is binarized into one feature per threshold, set when the metric exceeds it.
THRESHOLDS = {
    "words": (0, 2, 5, 10, 20, 50, 150),
    "word_length": (2.5, 3.5, 4.5, 6, 8, 11, 20),
    "short": RATIO_THRESHOLDS,
    "upper_case": RATIO_THRESHOLDS,
    "capitalized": RATIO_THRESHOLDS,
    "with_symbols": RATIO_THRESHOLDS,
    "with_digits": RATIO_THRESHOLDS,
    "without_letters": RATIO_THRESHOLDS,
    "sentence_ends": RATIO_THRESHOLDS,
    "same_as_previous": RATIO_THRESHOLDS,
    "distinct": RATIO_THRESHOLDS,
    "ends_sentence": (0.5,),
}
LETTERS = np.isin(np.arange(256), [*string.ascii_letters.encode(), *range(128, 256)])
DIGITS = np.isin(np.arange(256), list(string.digits.encode()))
SENTENCE_ENDS = np.isin(np.arange(256), list(b".!?"))
PUNCTUATION = np.isin(np.arange(256), list(b".,;:!?'\"()-"))


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_documents: int = 4000,
    max_lines: int = 64,
    penalty: float = 1.0,
) -> Crf:
    """Train the model on ``labels``, which map ``doc_id`` to a ``quality`` of 1 (good) or 0 (bad).

    At most ``max_documents`` labelled documents are sampled by id hash, and each contributes up to
    ``max_lines`` consecutive lines. Lines inherit their document's label. Documents are
    concatenated in pairs so that the model also sees quality transitions within a sequence.

    Labels other than 0 and 1 are ignored. A document with both labels is treated as bad, and
    documents are deduplicated by id. With no labels, the model scores every line 0.5.
    """
    sampled_labels = (
        labels.where(F.col("quality").isin(BAD, GOOD))
        .groupBy("doc_id")
        .agg(F.min("quality").cast("long").alias("quality"))
        .join(docs.select("doc_id"), "doc_id", "left_semi")
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_documents)
    )
    labelled_df = docs.select("doc_id", "text").join(
        F.broadcast(sampled_labels), "doc_id"
    )
    max_start = F.greatest(F.size("lines") - max_lines, F.lit(0))
    line_slice = F.slice(
        "lines", F.pmod(F.hash("doc_id"), max_start + 1) + 1, max_lines
    )
    examples = (
        with_batch_columns(
            labelled_df,
            sanitized_text(),
            "lines array<array<float>>",
            _line_features_batch,
        )
        .groupBy(F.xxhash64("doc_id").alias("order"), "quality")
        .agg(F.max(line_slice).alias("lines"))
        .toArrow()
        .sort_by("order")
    )
    lines = examples["lines"].combine_chunks()
    metrics = lines.flatten().flatten().to_numpy().reshape(-1, len(THRESHOLDS))
    line_labels = np.repeat(examples["quality"].to_numpy(), lines.value_lengths())
    pair_offsets = np.append(lines.offsets.to_numpy()[:-1:2], len(metrics))
    return fit(
        _features(metrics, pair_offsets),
        RaggedArray(line_labels, pair_offsets),
        2,
        penalty=penalty,
    )


def score_quality(docs: DataFrame, model: Crf) -> DataFrame:
    """Add a document ``score`` from 0 to 1 and ``line_scores``, with one entry per non-blank line.

    A null or blank text has no lines and scores 0.
    """
    schema = "score double, line_scores array<double>"
    return with_batch_columns(
        docs, sanitized_text(), schema, partial(_score_batch, model)
    )


def drop_low_quality(docs: DataFrame, model: Crf, threshold: float = 0.5) -> DataFrame:
    """Keep the rows whose score is at least ``threshold``, preserving the input columns."""
    scored_df = score_quality(docs.select(F.struct("*").alias("row"), "text"), model)
    return scored_df.where(F.col("score") >= threshold).select("row.*")


def _score_batch(model: Crf, texts: pa.Array) -> Arrays:
    metrics, lengths = _extract_line_features(RaggedArray.from_texts(texts))
    emissions = np.einsum(
        "lf,fk->lk", _features(metrics, lengths.offsets, bool), model.weights
    )
    line_scores = marginals(emissions, model.transitions, lengths.offsets)[
        :, GOOD
    ].clip(0, 1)
    scores = RaggedArray(
        line_scores * lengths.values, lengths.offsets
    ).sums() / lengths.sums().clip(1)
    # Round off floating-point noise, which depends on the other texts in the batch.
    return (
        scores.round(12),
        RaggedArray(line_scores.round(12), lengths.offsets).to_lists(),
    )


def _line_features_batch(texts: pa.Array) -> Arrays:
    metrics, lengths = _extract_line_features(RaggedArray.from_texts(texts))
    lines = RaggedArray(
        metrics.ravel(), np.arange(len(metrics) + 1) * len(THRESHOLDS)
    ).to_lists()
    return [RaggedArray(lines, lengths.offsets).to_lists()]


def _features(
    metrics: np.ndarray, offsets: np.ndarray, dtype: type = np.float32
) -> np.ndarray:
    """Binarize the metrics and concatenate the features of the current, previous and next lines."""
    current = np.hstack(
        [
            metrics[:, [i]] > thresholds
            for i, thresholds in enumerate(THRESHOLDS.values())
        ]
    )
    previous = np.roll(current, 1, axis=0)
    following = np.roll(current, -1, axis=0)
    previous[offsets[offsets < len(current)]] = False
    following[offsets[offsets > 0] - 1] = False
    return np.hstack([current, previous, following], dtype=dtype)


def _extract_line_features(texts: RaggedArray) -> tuple[np.ndarray, RaggedArray]:
    """Return one row of metrics per non-blank line, and the line lengths grouped by text."""
    words = split_words(texts)
    line_breaks = np.sort(
        np.append(np.flatnonzero(texts.values == LINE_FEED), texts.offsets)
    )
    line_ids = np.searchsorted(line_breaks, words.starts, "right")
    offsets = run_offsets(line_ids)
    word_counts = np.diff(offsets)

    word_metrics = {
        name: v[words.codes]
        for name, v in _extract_word_features(words.vocabulary).items()
    }
    line_word_keys = line_ids << 32 | words.codes
    word_metrics["same_as_previous"] = ~run_start_mask(line_word_keys)
    word_metrics["distinct"] = run_start_mask(np.sort(line_word_keys))
    line_metrics = {
        name: RaggedArray(values, offsets).sums() / word_counts
        for name, values in word_metrics.items()
    }
    line_metrics |= {
        "words": word_counts,
        "ends_sentence": word_metrics["sentence_ends"][offsets[1:] - 1],
    }

    metrics = np.column_stack([line_metrics[name] for name in THRESHOLDS]).astype(
        np.float32
    )
    lengths = (line_metrics["word_length"] + 1) * word_counts
    return metrics, RaggedArray(lengths, np.searchsorted(offsets, words.offsets))


def _extract_word_features(vocabulary: pa.Array) -> dict[str, np.ndarray]:
    data, offsets = RaggedArray.from_texts(vocabulary)
    vocab_strings = vocabulary.cast(pa.large_string())

    def count_per_word(mask: np.ndarray) -> np.ndarray:
        return RaggedArray(mask, offsets).sums()

    length = count_per_word(char_start_mask(data))
    num_letters = count_per_word(LETTERS[data])
    num_symbols = count_per_word(~(LETTERS | DIGITS | PUNCTUATION)[data])
    return {
        "word_length": length,
        "short": (length <= 3) & (num_letters > 0),
        "upper_case": pc.utf8_is_upper(vocab_strings).to_numpy(zero_copy_only=False)
        & (length > 1),
        "capitalized": pc.utf8_is_title(vocab_strings).to_numpy(zero_copy_only=False),
        "with_symbols": (num_symbols > 0) | (count_per_word(SENTENCE_ENDS[data]) > 1),
        "with_digits": count_per_word(DIGITS[data]) > 0,
        "without_letters": num_letters == 0,
        "sentence_ends": SENTENCE_ENDS[data[offsets[1:] - 1]],
    }
