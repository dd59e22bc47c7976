"""Test licence detection against brute-force scoring of all passages, windows and templates."""

import random
import re
import textwrap
from itertools import pairwise

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    random_words,
    with_conflicting_columns,
)
from tests.support import assert_rows, get_executed_plan
from windrow.llm.licence_texts import (
    BSD_GRANT,
    BSD_THIRD_CLAUSE,
    MIT_GRANT,
    TEMPLATES,
    Template,
)
from windrow.llm.licences import scan_licences

RESERVED = "All-Rights-Reserved"
DISCLAIMER = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY
EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF
MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT
HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR
CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES;
LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF
LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE)
ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH
DAMAGE."""


def reference_words(text):
    return re.findall(r"[^\W_]+", text.lower().replace("licenc", "licens"))


def bigrams(text):
    return set(pairwise(reference_words(text)))


TEMPLATE_SETS = [
    (name, bigrams(text), len(reference_words(text)) - 1) for name, text in TEMPLATES
]


def score(candidate, name, template):
    return (
        -2 * len(candidate & template) / (len(candidate) + len(template)),
        name,
        frozenset(candidate & template),
    )


def reference_windows(text, threshold):
    words = reference_words(text)
    candidates = []
    selected = []
    pairs = list(pairwise(words))
    for name, template, length in TEMPLATE_SETS:
        length = min(length, len(pairs))
        for start in {
            min(i, len(pairs) - length) for i, p in enumerate(pairs) if p in template
        }:
            match = score(set(pairs[start : start + length]), name, template)
            if -match[0] >= threshold:
                candidates.append((start, start + length, len(template), match))
    for start, end, size, match in sorted(candidates):
        cost = (size - 2 * len(match[2]), *match[:2])
        span = set(range(start, end))
        if selected and 2 * len(span & selected[-1][1]) > min(
            len(span), len(selected[-1][1])
        ):
            if cost >= selected[-1][0]:
                continue
            selected.pop()
        selected.append((cost, span, (*match, " ".join(words[start : end + 1]))))
    return {match for *_, match in selected}


def reference_matches(text, threshold=0.8):
    separators = r"\n(?:[^\w\n]|_)*\n", r"\n", r"\n|[.!?][ \t-\r]"
    matches, windows = [], reference_windows(text, threshold)
    for passage in {
        text,
        *(part for sep in separators for part in re.split(sep, text)),
    }:
        passage_bigrams = bigrams(passage)
        neg_dice, name, shared = min(
            score(passage_bigrams, name, t) for name, t, _ in TEMPLATE_SETS
        )
        if -neg_dice >= threshold and not any(
            w[1] != name and w[2] > shared for w in windows
        ):
            matches.append((neg_dice, name, shared, passage))
    matches += [
        w for w in windows if not any(p[1] == w[1] and p[2] >= w[2] for p in matches)
    ]
    ranked = sorted(
        (name == RESERVED, neg_dice, name, passage)
        for neg_dice, name, _, passage in matches
    )
    return [(name, -neg_dice, passage) for _, neg_dice, name, passage in ranked]


def scan_licence_names(spark, texts):
    result_df = scan_licences(documents(spark, texts))
    return result_df.selectExpr(
        "text", "licence", "array_distinct(matches.licence)", "dice"
    )


def test_distinguishes_standard_bsd_variants(spark):
    def build_licence_file(grant):
        clauses = [textwrap.fill(part, 72) for part in re.split(r"\s(?=\d\. )", grant)]
        return "\n\n".join(
            ["Copyright (c) Nobody\nAll rights reserved.", *clauses, DISCLAIMER]
        )

    # The copyright holder is fictitious.
    bsd2 = build_licence_file(BSD_GRANT)
    bsd3 = build_licence_file(f"{BSD_GRANT} {BSD_THIRD_CLAUSE}")
    expected = {
        bsd2: ["BSD-2-Clause"],
        re.sub(r"\d\. ", "* ", bsd2): ["BSD-2-Clause"],
        bsd3: ["BSD-3-Clause"],
        bsd3.replace("the copyright holder", "Nobody and Sons"): ["BSD-3-Clause"],
        f"{bsd3}\n\n{bsd2}": ["BSD-2-Clause", "BSD-3-Clause"],
    }
    rows = [(text, names[0], [*names, RESERVED]) for text, names in expected.items()]
    assert_rows(scan_licence_names(spark, expected).drop("dice"), rows)


def test_detects_every_template_embedded_in_wrapped_prose(spark):
    prose = "and so the story goes on without a full stop " * 5
    expected = {
        textwrap.fill(f"{prose}{text} {prose}", width): name
        for name, text in TEMPLATES
        for width in (30, 72)
    }
    # On its own, the first line matches GPL version 2 equally well.
    expected[
        "This work is licensed under the GNU General Public License,\nversion 3."
    ] = "GPL-3.0"
    rows = [
        (text, name, [name], reference_matches(text)[0][1])
        for text, name in expected.items()
    ]
    assert_rows(scan_licence_names(spark, expected), rows)


def test_detects_notices_regardless_of_position_and_format(spark):
    commented = "# " + MIT_GRANT.replace("any person", "anyone").replace("\n", "\n# ")
    expected = {
        "Some story. Released under the MIT licence. More of it.": "MIT",
        f"# Copyright Nobody\n#\n{commented}\n#\n" + "x = y + 1\n" * 50: "MIT",
        "intro\r\nLICENSED UNDER CC BY-NC 4.0\r\noutro": "CC-BY-NC-4.0",
        "Licensed under CC BY 4.0.": "CC-BY-4.0",
        "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
        "// SPDX-License-Identifier: Apache-2.0": "Apache-2.0",
        "filler words here\n" * 30_000 + "All rights reserved.": "All-Rights-Reserved",
        "She studied at MIT and lost the license for her car.": None,
    }
    result_df = scan_licences(documents(spark, expected))
    assert_rows(result_df.select("doc_id", "licence"), enumerate(expected.values()))
    assert not re.search("Exchange|Python", get_executed_plan(result_df))


def test_pruning_preserves_all_matches(spark):
    rng = random.Random(0)

    def perturb_random_template():
        words = rng.choice(rng.choice([TEMPLATES, TEMPLATES[-14:]])).text.split(" ")
        num_words = rng.randrange(len(words) // 2 + 1)
        return " ".join(
            rng.choice([words[num_words:], words + random_words(rng, 2 * num_words)])
        )

    texts = [
        rng.choice(["\n", "\n\n", ". "]).join(
            [perturb_random_template(), perturb_random_template()]
        )
        for _ in range(150)
    ]
    for threshold in (0.8, 0.6):
        result_df = scan_licences(documents(spark, texts), threshold=threshold)
        expected = [(text, reference_matches(text, threshold)) for text in texts]
        assert_rows(result_df.select("text", "matches"), expected)


def test_custom_templates_and_tie_breaking(spark):
    templates = [
        Template("B", "free for all"),
        Template("A", "Free, for all!"),
        Template("C", ""),
    ]
    docs = documents(spark, ["free for all uses"])
    assert_rows(scan_licences(docs, templates).select("licence", "dice"), [("A", 0.8)])
    assert_rows(scan_licences(docs, []).select("licence", "dice"), [(None, None)])


def test_handles_edge_case_rows(spark):
    docs = with_conflicting_columns(documents(spark, EDGE_CASE_TEXTS))
    result_df = scan_licences(docs.union(docs)).select("matches", "licence", "dice")
    assert_rows(result_df, [([], None, None)] * 2 * len(EDGE_CASE_TEXTS))
    assert scan_licences(docs.limit(0)).count() == 0
