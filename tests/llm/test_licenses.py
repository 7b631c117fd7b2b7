import random
import re

import pyarrow as pa
import pytest

from hayari.llm.license_notices import NOTICES
from hayari.llm.licenses import LicenseScanner, scan_licenses
from hayari.llm.queries import document_licenses
from tests.llm.corpora import (
    create_documents_df,
    make_documents,
    generate_text,
    with_conflicting_columns,
    words,
)
from tests.support.compare import assert_same_rows, get_physical_plan

LICENSE_LINES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
    "GPL-3.0": "licensed under the GNU General Public License, version 3.",
    "LicenseRef-All-Rights-Reserved": "All rights reserved.",
    "MIT": "Released under the MIT License.",
}


def extract_trigrams(text: str) -> list[tuple]:
    tokens = re.findall("[a-z0-9]+", text.lower())
    return list(zip(tokens, tokens[1:], tokens[2:]))


def test_detects_license_lines_in_corpus(spark, corpus_dir, documents):
    expected = [
        (
            row["doc_id"],
            tuple(
                name
                for name, line in LICENSE_LINES.items()
                if line in (row["text"] or "")
            ),
        )
        for row in documents
    ]
    assert any(names for _, names in expected)
    assert_same_rows(
        document_licenses(spark, corpus_dir).select("doc_id", "licenses"), expected
    )


def test_distinguishes_similar_notices_at_any_offset():
    rng = random.Random(1)
    texts = [
        f"{generate_text(rng, rng.randrange(99))} {notice.upper()} é"
        for _, notice in NOTICES
    ]
    actual = [
        [match["license"] for match in matches]
        for matches in LicenseScanner().scan(pa.array(texts))
    ]
    assert actual == [[name] for name, _ in NOTICES]


@pytest.mark.parametrize("rows", [1, 2])
def test_lsh_banding_matches_brute_force_search(rows):
    rng = random.Random(rows)
    notices = [
        (f"made-up-{size}", generate_text(rng, size))
        for size in (3, 9, 15, 28, 54, 130)
    ]
    scanner = LicenseScanner(notices, rows=rows)
    assert all(
        (1 - template.least_similarity**rows) ** scanner.bands <= 1e-6
        for template in scanner.templates
    )
    texts, expected = [], []
    for (name, notice), template in list(zip(notices, scanner.templates)) * 60:
        edited_words = [
            generate_text(rng, 3) if rng.random() < 0.06 else word
            for word in notice.split()
        ]
        texts.append(
            " ".join(words(rng, rng.randrange(40)) + edited_words + words(rng, 9))
        )
        text_trigrams, notice_trigrams = extract_trigrams(texts[-1]), set(
            extract_trigrams(notice)
        )
        max_overlap = max(
            len(notice_trigrams.intersection(text_trigrams[i : i + template.reach]))
            for i in range(len(text_trigrams))
        )
        expected.append(
            [(name, max_overlap / len(notice_trigrams))]
            if 5 * max_overlap >= 4 * len(notice_trigrams)
            else []
        )
    actual = scanner.scan(pa.array(texts))
    assert [
        [(m["license"], m["containment"]) for m in matches] for matches in actual
    ] == expected
    assert 100 < sum(map(len, expected)) < 300


def test_scan_preserves_rows_and_returns_byte_offsets_without_shuffle(spark):
    prefix = "ü " * 400_000
    rows = make_documents(
        [None, "", "All rights", "reserved", f"{prefix}“All\nrights—RESERVED”"]
    )
    rows += [
        rows[-1],
        {"doc_id": None, "text": "under the MIT license or under CC BY 4.0"},
    ]
    docs = with_conflicting_columns(create_documents_df(spark, rows, partitions=1))
    result = scan_licenses(docs)
    rights_reserved_match = (
        ("LicenseRef-All-Rights-Reserved",),
        (1_200_003,),
        (1_200_024,),
    )
    assert_same_rows(
        result.select("doc_id", "licenses", "matches.start", "matches.end"),
        [
            *((doc_id, (), (), ()) for doc_id in range(4)),
            *[(4, *rights_reserved_match)] * 2,
            (None, ("CC-BY-4.0", "MIT"), (0, 25), (21, 40)),
        ],
    )
    assert get_physical_plan(result).count(") Exchange") == get_physical_plan(
        docs
    ).count(") Exchange")


def test_rejects_notice_shorter_than_shingle_size():
    with pytest.raises(ValueError, match="fewer than 3 words"):
        LicenseScanner([("MIT", "MIT License")])
