import math
from random import Random

import pytest

from starsift.llm.licenses import default_templates, scan_licenses
from starsift.sources.tables import TooLargeError
from tests.comparison import physical_plan
from tests.llm.made_up import make_documents_df, table

TEMPLATES_SCHEMA = "label string, text string"


@pytest.mark.parametrize("threshold", [0.6, 0.9])
def test_candidate_filters_keep_all_blocks_meeting_the_threshold(spark, threshold):
    rng = Random(0)
    vocabulary = [f"w{i}" for i in range(25)]

    def random_line(min_words, max_words):
        return " ".join(
            rng.choices(vocabulary, range(1, 26), k=rng.randint(min_words, max_words))
        )

    templates = [(f"t{i}", random_line(4, 16)) for i in range(20)]
    texts = ["\n\n".join(random_line(1, 40) for _ in range(3)) for _ in range(120)]
    edge_cases = [templates[0], (None, "w1"), ("none", None), ("blank", " - ")]
    docs_df = make_documents_df(spark, enumerate(texts))
    templates_df = table(spark, templates + edge_cases, TEMPLATES_SCHEMA)
    result_df = scan_licenses(docs_df, templates_df, threshold=threshold)
    expected = [
        (doc_id, block_index, label, len(words & set(block_text.split())) / len(words))
        for doc_id, doc_text in enumerate(texts)
        for block_index, block_text in enumerate(doc_text.split("\n\n"))
        for label, words in (
            (label, set(template.split())) for label, template in templates
        )
        if len(words & set(block_text.split()))
        >= math.ceil(threshold * len(words) - 1e-9)
    ]
    actual = [
        (row.doc_id, *match) for row in result_df.collect() for match in row.matches
    ]
    assert sorted(actual) == sorted(expected) and len(expected) > 200
    assert not any(
        node in physical_plan(result_df)
        for node in ("Python", "Cartesian", "NestedLoop")
    )


def test_detects_phrases_and_notices_in_edge_case_texts(spark):
    wrapped_notice = (
        "Redistribution and use in source and binary forms, with or\nwithout changes, are "
        "permitted provided that the following\nconditions are met."
    )
    cases = [
        (None, 0, [], []),
        ("", 0, [], []),
        ("MIT\0license; the mit_LICENSE", 5, [(0, "mit"), (3, "mit")], []),
        ("mit licensé MİT license mit\xa0license 😀", 6, [], []),
        ("by cc.\nBy", 3, [(1, "cc-by")], []),
        ("Released under the Apache License.", 5, [(3, "apache")], []),
        ("All rights.\nReserved.", 3, [], []),
        (wrapped_notice, 21, [], ["bsd"]),
        (
            "a " * 200_000 + "CC BY-NC licensed under",
            200_005,
            [(200_000, "cc-by")],
            ["cc-by-nc"],
        ),
    ] * 2
    docs_df = make_documents_df(spark, [(None, text) for text, *_ in cases])
    actual = [
        (
            row.n_words,
            list(map(tuple, row.mentions)),
            [match.label for match in row.matches],
        )
        for row in scan_licenses(docs_df, default_templates(spark)).collect()
    ]
    assert sorted(actual) == sorted(case[1:] for case in cases)


def test_empty_tables(spark):
    row = scan_licenses(
        make_documents_df(spark, [(1, "cc by")]), table(spark, [], TEMPLATES_SCHEMA)
    ).first()
    assert len(row.mentions) == 1 and row.matches == []
    assert (
        scan_licenses(make_documents_df(spark, []), default_templates(spark)).collect()
        == []
    )


def test_rejects_templates_exceeding_the_word_limit(spark):
    with pytest.raises(TooLargeError):
        scan_licenses(
            make_documents_df(spark, []),
            default_templates(spark),
            max_template_words=10,
        )
