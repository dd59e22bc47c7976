"""Test data helpers and pure-Python reference implementations for the corpus operators."""

import os
import random
import re
from collections import Counter
from collections.abc import Iterable
from itertools import combinations

import pyarrow.parquet as pq
from hypothesis import settings
from hypothesis import strategies as st
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import create_df

DOCUMENTS = "doc_id bigint, text string"
EMBEDDINGS = "vec_id bigint, embedding array<float>"
# Names that the operators use for output and intermediate columns.
CONFLICTING_COLUMNS = (
    "id key size shard slot score spans ids begins ends decoded n_tokens matches licence dice "
    "copies weight rate target count row lines other vector component_id quality a.b"
).split()
# Synthetic texts covering edge cases that tend to break text processing.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c ",
    "one",
    "  two  spaces   and more ",
    "line\r\nends\n\n\nand\ttabs\x00nul",
    "no break em　 wide\u0085 next\u001c sep",
    "ΟΔΟΣ İstanbul Straße é ́ ﬁ Ｆｕｌｌ ①",
    "漢字とかな🙂👩‍👩‍👧 \U0010ffff �﻿",
    "▁ mark▁▁ ▁",
    "it's <s> </s> <unk> <0x41> a<|endoftext|>b <|ENDOFTEXT|> <|startoftext|>",
    "a" * 3000,
    " " * 300 + "x",
]
many_examples = settings(max_examples=60)
tricky_texts = st.lists(
    st.text("ab the  \n▁'s1é́ ​Σ¨ﬁ", max_size=30) | st.text(max_size=30), max_size=12
)


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    return create_df(spark, enumerate(texts), DOCUMENTS)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit("extra") for name in CONFLICTING_COLUMNS})


def read_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    table = pq.read_table(
        os.path.join(data_dir, f"{table_name}.parquet"), columns=list(columns)
    )
    return [tuple(row.values()) for row in table.to_pylist()]


def random_words(rng: random.Random, count: int) -> list[str]:
    """Generate ``count`` random words."""
    return [
        "".join(rng.choices("aeiounrstl", k=rng.randint(2, 8))) for _ in range(count)
    ]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^ \t-\r]+", text or "")


def shingle_set(text: str | None, width: int = 5) -> frozenset:
    words = [word.encode().lower() for word in split_words(text)]
    starts = range(max(len(words) - width + 1, 1)) if words else ()
    return frozenset(tuple(words[start : start + width]) for start in starts)


def reference_components(
    ids: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    components = {node: {node} for node in ids}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def brute_force_groups(
    rows: Iterable[tuple], width: int = 5, threshold_pct: int = 75
) -> list[tuple]:
    """Return each document's id, shingle count, component id and degree by comparing all pairs."""
    shingles = {doc_id: shingle_set(text, width) for doc_id, text in rows}
    edges = [
        (src, dst)
        for (src, a), (dst, b) in combinations(shingles.items(), 2)
        if not a.isdisjoint(b) and 100 * len(a & b) >= threshold_pct * len(a | b)
    ]
    degrees = Counter(doc_id for edge in edges for doc_id in edge)
    return [
        (n, len(shingles[n]), root, degrees[n])
        for n, root in reference_components(shingles, edges).items()
    ]


def reference_pii_spans(text: str) -> list[tuple]:
    """Find PII spans using simple, unoptimized regular expressions."""

    def extract_digits(match):
        return re.sub(r"\D", "", match)

    def is_luhn_valid(number):
        doubled = "".join(
            str(int(d) * (1 + n % 2)) for n, d in enumerate(reversed(number))
        )
        return sum(map(int, doubled)) % 10 == 0

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (r"[0-9]+(\.[0-9]+){3}", lambda m: max(map(int, m.split("."))) <= 255),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda m: 13 <= len(extract_digits(m)) <= 19
            and is_luhn_valid(extract_digits(m)),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda m: 9 <= len(extract_digits(m)) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
