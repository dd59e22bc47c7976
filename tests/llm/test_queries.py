"""End-to-end tests for the corpus queries and pipeline on full tables."""

import hashlib
import zlib
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    brute_force_groups,
    reference_pii_spans,
    read_rows,
    with_conflicting_columns,
    split_words,
)
from tests.support import assert_rows, connect_duckdb, create_df
from windrow.llm import queries, queries_sql
from windrow.session import scratch_dir, shared_dir

QUERIES = [
    queries.near_duplicates,
    queries.embedding_duplicates,
    queries.embedding_neighbours,
    queries.licence_scan,
    queries.source_mix,
    queries.personal_data,
    queries.quality_scores,
    queries.token_counts,
    queries.piece_round_trip,
    queries.shard_layout,
]


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def make_pipeline_query(rows):
    """Build a query that runs the pipeline stages on ``rows`` and checks intermediate schemas."""

    def run(spark, data_dir):
        schema = (
            "doc_id bigint, text string, lang string, source string, n_chars bigint"
        )
        results = [with_conflicting_columns(create_df(spark, rows, schema))]
        for name, stage in corpus_pipeline.STAGES:
            stage(spark, results[-1], data_dir).write.parquet(
                path := scratch_dir(spark, name)
            )
            results.append(spark.read.parquet(path))
        assert all(result.dtypes == results[0].dtypes for result in results[:-1])
        return results[-1]

    return run


# Synthetic text containing a fake email address.
LETTER = "Erha the onor of eath in andth. Write to ada@example.org for inble on it. Reon is at."
EDGE_CASE_ROWS = [
    (n, text, None, None, None)
    for n, text in [*enumerate(EDGE_CASE_TEXTS), (None, LETTER)]
] * 2
ON_ODD_ROWS = make_pipeline_query(EDGE_CASE_ROWS)
ON_NO_ROWS = make_pipeline_query([])


@pytest.fixture(scope="module")
def result(spark, data_dir):
    """Yield a lookup of rows by query. Queries run concurrently, as each leaves most cores idle."""
    with ThreadPoolExecutor(spark.sparkContext.defaultParallelism) as pool:
        futures = {
            query: pool.submit(
                lambda q: q(spark.newSession(), data_dir).collect(), query
            )
            for query in (corpus_pipeline.run, ON_ODD_ROWS, ON_NO_ROWS, *QUERIES)
        }
        yield lambda query: futures[query].result()


@pytest.fixture(scope="module")
def texts(data_dir):
    return dict(read_rows(data_dir, "documents", "doc_id", "text"))


@pytest.fixture(scope="module")
def pieces():
    return SentencePieceProcessor(
        model_file=queries.tokenizer_path(queries.PIECE_MODEL)
    )


@pytest.mark.parametrize("query", QUERIES[:3])
def test_result_matches_reference_sql(result, data_dir, query):
    statement = getattr(queries_sql, query.__name__.upper())
    assert_rows(result(query), connect_duckdb(data_dir).sql(statement).fetchall())


def test_licence_scan_detects_licence_notices(result, texts):
    notices = {
        "Released under the MIT License.": "MIT",
        "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
        "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
        "General Public License, version 3.": "GPL-3.0",
        "All rights reserved.": "All-Rights-Reserved",
    }
    expected = {
        n: sorted(v for k, v in notices.items() if k in text)
        for n, text in texts.items()
    }
    actual = {row.doc_id: row.licences for row in result(queries.licence_scan)}
    assert actual == {n: ",".join(names) for n, names in expected.items()} and any(
        actual.values()
    )


def test_source_mix_allocates_150_percent_of_total_word_count(result, texts):
    rows = result(queries.source_mix)
    sampled_words = Counter()
    assert {row.doc_id: row.size for row in rows} == {
        n: len(split_words(t)) for n, t in texts.items()
    }
    targets = {row.source: row.target for row in rows}
    assert sum(targets.values()) == pytest.approx(1.5 * sum(row.size for row in rows))
    for row in rows:
        sampled_words[row.source] += row.taken
        assert row.target <= 2 * row.source_size and row.taken in (
            0,
            row.size,
            2 * row.size,
        )
    for source, target in targets.items():
        assert (
            abs(sampled_words[source] - target)
            <= max(r.size for r in rows if r.source == source) / 2
        )


def test_pii_tagger_supplements_regex_spans_and_ignores_clean_texts(result, texts):
    tagger_span_count = 0
    for row in result(queries.personal_data):
        regex_spans = reference_pii_spans(texts[row.doc_id])
        serialized, kinds = [":".join(map(str, span)) for span in regex_spans], Counter(
            s[0] for s in regex_spans
        )
        counts = [kinds[kind] for kind in ("email", "ip", "card", "phone")]
        assert row[1:6] == (*counts, sha256(",".join(serialized)))
        spans = list(filter(None, row.spans.split(",")))
        assert spans[: len(serialized)] == serialized
        assert not spans or any(map(str.isdigit, texts[row.doc_id]))
        tagger_span_count += len(spans) - len(serialized)
    assert tagger_span_count


def test_quality_model_recall_on_held_out_labels(result, data_dir):
    labels = dict(read_rows(data_dir, "labels", "doc_id", "quality"))
    rows = result(queries.quality_scores)
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1) for row in rows
    )
    for label in (0, 1):
        predictions = [
            r.predicted for r in rows if r.held_out and labels.get(r.doc_id) == label
        ]
        assert predictions.count(label) >= 0.95 * len(predictions) > 0


def test_tokenization_matches_reference_libraries(result, texts, pieces):
    tokenizer = Tokenizer.from_file(queries.tokenizer_path(queries.TOKENIZER))
    counts = map(len, tokenizer.encode_batch(list(texts.values())))
    expected = [
        (n, len(t.encode()), c, c > 2048) for (n, t), c in zip(texts.items(), counts)
    ]
    assert_rows(result(queries.token_counts), expected)
    expected = [
        (n, len(ids), sha256(",".join(map(str, ids))), sha256(pieces.decode(ids)))
        for n, ids in zip(texts, pieces.encode(list(texts.values())))
    ]
    assert_rows(result(queries.piece_round_trip), expected)


def test_shard_sizes_are_balanced(result, texts):
    rows = result(queries.shard_layout)
    sizes = Counter()
    expected = [
        (n, len(t.encode()) + 1, zlib.crc32(t.encode()), "bytes")
        for n, t in texts.items()
    ]
    assert_rows([row[:4] for row in rows], expected)
    for row in rows:
        sizes[row.shard] += row.size
    assert [sizes[shard] for shard in range(8)] == pytest.approx(
        [sizes.total() / 8] * 8, rel=0.08
    )


def test_pipeline_applies_every_stage(spark, result, texts, pieces):
    rows = result(corpus_pipeline.run)
    (output_dir,) = Path(shared_dir(spark)).glob("corpus-*")
    filtered, deduplicated, masked, mixed = (
        [
            (row["doc_id"], row["text"])
            for row in pq.read_table(output_dir / name).to_pylist()
        ]
        for name, _ in corpus_pipeline.STAGES[:-1]
    )
    assert set(filtered) < set(texts.items()) and len(filtered) > 0.8 * len(texts)
    assert_rows(
        deduplicated,
        {(min_id, texts[min_id]) for _, _, min_id, _ in brute_force_groups(filtered)},
    )
    assert dict(masked).keys() == dict(deduplicated).keys() and set(masked) != set(
        deduplicated
    )
    assert not any(reference_pii_spans(text) for _, text in masked)
    assert set(mixed) < set(masked) and set(Counter(mixed).values()) == {1, 2}
    assert_rows(
        [(r.doc_id, r.ids) for r in rows],
        [(n, pieces.encode(text)) for n, text in mixed],
    )


def test_pipeline_handles_edge_case_rows_and_empty_input(result, pieces):
    decoded_texts = {
        pieces.decode(row.ids) for row in result(ON_ODD_ROWS) if row.doc_id is None
    }
    assert decoded_texts == {LETTER.replace("ada@example.org", "[EMAIL]")}
    assert result(ON_NO_ROWS) == []
