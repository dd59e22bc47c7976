"""Detection and masking of personally identifiable information (PII).

Regex patterns detect PII with a fixed format. A tagger uses word shape and context to detect the
rest, such as names, street addresses, local phone numbers and credentials.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from windrow.llm.batches import (
    Arrays,
    temp_column_name,
    sanitized_text,
    with_batch_columns,
)
from windrow.llm.pii_patterns import (
    PATTERNS,
    PREFILTER_PATTERN,
    Span,
    find_pattern_spans,
)
from windrow.llm.pii_tagger import Tagger

SPANS = "spans array<struct<kind: string, start: int, end: int, by_pattern: boolean>>"


def train_tagger(
    examples: DataFrame, *, max_examples: int = 2000, penalty: float = 0.1
) -> Tagger:
    """Train a tagger on short texts labelled with ``spans`` of ``kind``, ``start`` and ``end``.

    At most ``max_examples`` rows are sampled by hash. Null texts and incomplete spans are ignored,
    and a null ``spans`` value means that the text contains no PII.
    """
    valid_df = examples.select("text", "spans").where(F.col("text").isNotNull())
    labelled = []
    for text, spans in valid_df.orderBy(F.xxhash64("text", "spans")).take(max_examples):
        parsed_spans = (
            Span(span["kind"], span["start"], span["end"])
            for span in spans or ()
            if span
        )
        labelled.append((text, [span for span in parsed_spans if None not in span]))
    return Tagger(labelled, penalty)


def find_personal_data(docs: DataFrame, tagger: Tagger) -> DataFrame:
    """Add a ``spans`` column of detected PII, with ``kind``, ``start``, ``end`` and ``by_pattern``.

    Offsets are in code points, and ``end`` is exclusive. All pattern spans are kept, and tagger
    spans that overlap them are dropped. Spans are sorted by kind (pattern kinds first, in
    ``PATTERNS`` order) and then by start. A null or empty text has no spans.
    """
    return with_batch_columns(
        docs, sanitized_text(), SPANS, lambda texts: [_detect_spans(tagger, texts)]
    )


def mask_personal_data(docs: DataFrame, tagger: Tagger) -> DataFrame:
    """Replace each PII span in ``text`` with a placeholder for its kind, such as ``[EMAIL]``.

    Overlapping spans are merged and use the first span's kind. Null and PII-free texts are unchanged.
    """
    masked_col = temp_column_name()
    masked_df = with_batch_columns(
        docs, sanitized_text(), f"{masked_col} string", partial(_mask_batch, tagger)
    )
    return masked_df.withColumn("text", F.coalesce(masked_col, "text")).drop(masked_col)


def _detect_spans(
    tagger: Tagger, texts: pa.Array
) -> list[list[tuple[str, int, int, bool]]]:
    kind_order = [*PATTERNS, *tagger.kinds]
    passes_prefilter = pc.match_substring_regex(texts, PREFILTER_PATTERN).to_pylist()
    result = []
    for i, tagger_spans in enumerate(tagger.tag(texts)):
        pattern_spans = (
            find_pattern_spans(texts[i].as_py()) if passes_prefilter[i] else []
        )
        spans = [(*span, True) for span in pattern_spans]
        spans += [
            (*span, False)
            for span in _drop_overlapping_spans(pattern_spans, tagger_spans)
        ]
        result.append(
            sorted(spans, key=lambda span: (kind_order.index(span[0]), span[1]))
        )
    return result


def _drop_overlapping_spans(
    pattern_spans: list[Span], tagger_spans: list[Span]
) -> list[Span]:
    if not pattern_spans or not tagger_spans:
        return tagger_spans
    covered = np.zeros(max(span.end for span in pattern_spans), bool)
    for span in pattern_spans:
        covered[span.start : span.end] = True
    return [span for span in tagger_spans if not covered[span.start : span.end].any()]


def _mask_batch(tagger: Tagger, texts: pa.Array) -> Arrays:
    """Return a single column of masked texts, with null where no PII was detected."""
    texts_with_spans = zip(texts, _detect_spans(tagger, texts))
    return [
        [
            _mask_text(text.as_py(), spans) if spans else None
            for text, spans in texts_with_spans
        ]
    ]


def _mask_text(text: str, spans: list[tuple[str, int, int, bool]]) -> str:
    parts, cursor = [], 0
    for kind, start, end, _ in sorted(spans, key=lambda span: span[1]):
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])
