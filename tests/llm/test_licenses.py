"""Test license signatures, overlap resolution, and core name matching against brute force."""

import random
import re

from hypothesis import HealthCheck, Phase, given, settings
from hypothesis import strategies as st

from erario.llm import queries
from erario.llm.license_signatures import SIGNATURES, Signature
from erario.llm.licenses import scan_licenses
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents,
    sort_rows,
    read_corpus_rows,
    write_corpus,
)

CORE_LICENSES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}


def reference_core_mentions(text):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text)
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercased)
    mentions = [
        (i, label)
        for i in range(len(words))
        for phrase, label in CORE_LICENSES.items()
        if words[i : i + phrase.count(" ") + 1] == phrase.split()
    ]
    first, last = (mentions[0][0], mentions[-1][0]) if mentions else (None, None)
    return (
        len(words),
        len(mentions),
        first,
        last,
        ",".join(sorted({label for _, label in mentions})),
    )


def run_license_scan(spark, texts, *signatures):
    df = spark.createDataFrame([(text,) for text in texts], "text string")
    return scan_licenses(df, *signatures).collect()


def generate_signature_examples(signature):
    examples = set()

    @settings(
        max_examples=12,
        database=None,
        derandomize=True,
        phases=[Phase.generate],
        suppress_health_check=list(HealthCheck),
    )
    @given(st.from_regex(signature.pattern.replace("[^ ]+", "acme"), fullmatch=True))
    def collect_examples(example):
        examples.add(example)

    collect_examples()
    return examples


def test_core_names_match_brute_force(spark, tmp_path, sample_dir):
    rng = random.Random(2)
    fragments = [
        "MIT ",
        "License-",
        "license",
        "apache\n",
        "General_",
        "public ",
        "lesser ",
    ]
    fragments += ["é", " ", "\xa0"]
    texts = ["".join(rng.choices(fragments, k=80)) for _ in range(150)]
    texts += [*EDGE_CASE_TEXTS, "MİT license", "submit licenses"]
    texts.append("the MIT License, or Apache license 2. " * 8000)
    rows = make_documents(texts) + read_corpus_rows(sample_dir, "documents")
    rows += [rows[0], (None, "mit license", None, None, None)]
    actual = queries.document_licenses(
        spark, write_corpus(tmp_path, documents=rows)
    ).collect()
    expected = [(row[0], *reference_core_mentions(row[1] or "")) for row in rows]
    assert sort_rows(row[:6] for row in actual) == sort_rows(expected)
    for row in actual:
        assert set(row.base_labels.split(",")) - {""} <= set(row.labels.split(","))
        assert 0 <= row.score <= 1


def test_every_signature_passes_its_own_prefilter(spark):
    cases = [
        (i, text)
        for i, signature in enumerate(SIGNATURES)
        for text in generate_signature_examples(signature)
    ]
    assert len({i for i, _ in cases}) == len(SIGNATURES) > 250
    rows = run_license_scan(spark, [f"See: {text}." for _, text in cases])
    matched = [{detection.priority for detection in row.detections} for row in rows]
    assert not [
        (i, text)
        for (i, text), priorities in zip(cases, matched)
        if i not in priorities
    ]


def test_assigns_most_specific_label_to_notices(spark):
    expected = {
        "under the GNU Lesser General Public License": ["lgpl"],
        "GNU Affero General Public License, version 3": ["agpl-3.0"],
        "Licensed under the Apache License, Version 2.0.": ["apache-2.0"],
        "// SPDX-License-Identifier: GPL-2.0-or-later": ["gpl-2.0-or-later"],
        "Licensed under CC BY-NC-SA 4.0.": ["cc-by-nc-sa"],
        "GPLv3 or the MIT License. All rights reserved.": [
            "gpl-3.0",
            "mit",
            "all-rights-reserved",
        ],
        "TOUS DROITS RÉSERVÉS": ["all-rights-reserved"],
        "This is not released under the MIT License.": [],
        "Er kam mit dem Zug, ohne driving license.": [],
    }
    rows = run_license_scan(spark, expected)
    assert [[detection.label for detection in row.licenses] for row in rows] == list(
        expected.values()
    )
    assert [row.score for row in rows] == [
        0.7,
        0.85,
        0.95,
        1.0,
        0.85,
        0.85,
        0.5,
        0.0,
        0.0,
    ]


def test_overlap_suppression_matches_brute_force(spark):
    patterns = ["b c", "a b", "c", "a b c a", "c a", "a a", "(?:a|b) b", "b a c"]
    signatures = [
        Signature(pattern, ("a", "b", "c"), pattern, 0.5, "name")
        for pattern in patterns
    ]
    rng = random.Random(4)
    for row in run_license_scan(
        spark, [" ".join(rng.choices("abc", k=40)) for _ in range(60)], signatures
    ):
        spans = [(d.start, d.end, d.priority) for d in row.detections]

        def contains(outer, inner):
            same_span = outer[:2] == inner[:2]
            return (
                outer[2] < inner[2]
                if same_span
                else outer[0] <= inner[0] and inner[1] <= outer[1]
            )

        maximal = [
            span for span in spans if not any(contains(other, span) for other in spans)
        ]
        suppressed = {
            a
            for a in maximal
            for b in maximal
            if b[0] < a[1] and a[0] < b[1] and b[2] < a[2]
        }
        assert [(d.start, d.end, d.priority) for d in row.licenses] == sorted(
            set(maximal) - suppressed
        )
