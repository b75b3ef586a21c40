import random
import re

import pytest

from lendflow.llm.license_templates import LicenseTemplate
from lendflow.llm.licenses import scan_licenses
from lendflow.llm.queries import detect_document_licenses
from tests.llm.corpora import EDGE_CASE_TEXTS, make_corpus
from tests.support.tables import assert_same_rows, read_records, collect_rows

LICENSE_FAMILIES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}


def find_license_mentions(text: str | None) -> tuple:
    lowered = (text or "").encode().lower().decode()
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
    matches = [
        (pos, label)
        for phrase, label in LICENSE_FAMILIES.items()
        for pos in range(len(words))
        if " ".join(words[pos : pos + phrase.count(" ") + 1]) == phrase
    ]
    starts = [pos for pos, _ in matches]
    labels = sorted({label for _, label in matches})
    start_range = min(starts, default=None), max(starts, default=None)
    return len(words), len(matches), *start_range, ",".join(labels)


def test_query_matches_brute_force_search(spark, small_source, tmp_path):
    rng = random.Random(3)
    fragments = "GNU general_public cc CC by BY-NC MIT license License. apache Licenseé İ K 2.0".split()
    texts = [
        *(doc["text"] for doc in read_records(small_source, "documents")),
        *(" ".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(300)),
        *EDGE_CASE_TEXTS,
        "cc by " * 12_000,
        "filler " * 100_000 + "the MIT\nLicense",
    ]
    make_corpus(spark, enumerate(texts)).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    actual = collect_rows(detect_document_licenses(spark, str(tmp_path)))
    expected = [
        (doc_id, *find_license_mentions(text)) for doc_id, text in enumerate(texts)
    ]
    assert_same_rows([row[:6] for row in actual], expected)
    for *_, base_labels, labels, score in actual:
        assert set(filter(None, base_labels.split(","))) <= set(labels.split(","))
        assert 0.6 <= score <= 1 if labels else score == 0


def test_fuzzy_matching_allows_edits_but_requires_key_phrases(spark):
    bsd_notice = "Redistribution and use in source and binary forms, with or without {}, are {} provided"
    rows = [
        (1, "Code. Licensed under the Apache License, Version 2.0."),
        (2, "licenced under an Apache License, see version 2.0"),
        (3, "Licensed under the Apache License, Version 1.1"),
        (
            4,
            bsd_notice.format("any change", "permitted")
            + " that the following conditions are met",
        ),
        (
            5,
            bsd_notice.format("modification", "forbidden")
            + " that the following conditions are met",
        ),
        *[(None, "All rights reserved")] * 2,
    ]
    matches_df = scan_licenses(make_corpus(spark, rows)).selectExpr(
        "doc_id", "inline(matches)"
    )
    expected = [
        (1, "apache", 4, 5, True),
        (1, "apache-2.0", 4, 8, True),
        (2, "apache", 3, 4, True),
        (2, "apache-2.0", 3, 8, False),
        (3, "apache", 3, 4, True),
        (4, "bsd", 0, 14, False),
        *[(None, "all-rights-reserved", 0, 2, True)] * 2,
    ]
    assert_same_rows(matches_df.withColumn("score", matches_df.score == 1), expected)


def test_accepts_empty_input_and_rejects_template_without_key_phrase(spark):
    assert scan_licenses(make_corpus(spark, [])).isEmpty()
    with pytest.raises(ValueError, match="key phrase"):
        scan_licenses(
            make_corpus(spark, []), [LicenseTemplate("vague", "do what you like")]
        )
