"""Test license matching against brute-force edit distance over word spans. Typos are synthetic."""

import random

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from postpulse.llm import licenses
from postpulse.llm.licenses import Notice
from tests.llm import corpus


def find_matching_notices(text, *notices):
    (result,) = licenses.find_notices(
        pa.array([text]), notices or licenses.NOTICES
    ).to_pylist()
    return result["notices"]


def edit_distance(left, right):
    row = list(range(len(right) + 1))
    for i, a in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, b in enumerate(right):
            row.append(min(prev_row[j] + (a != b), prev_row[j + 1] + 1, row[-1] + 1))
    return row[-1]


@pytest.mark.parametrize(
    "notice",
    [Notice("x", "all rights reserved", 2), Notice("x", "creative commons", 3)],
)
def test_seed_filter_has_no_false_negatives(notice):
    rng = random.Random(0)
    for _ in range(300):
        chars = list(notice.phrase)
        for _ in range(rng.randint(0, notice.max_edits + 1)):
            index = rng.randrange(len(chars) + 1)
            chars[index : index + rng.randint(0, 1)] = rng.choice(
                ["", "x", "e", " ", "é"]
            )
        words = ["so", *"".join(chars).split(), "on"]
        spans = [" ".join(words[a:b]) for b in range(len(words) + 1) for a in range(b)]
        min_distance = min(edit_distance(span, notice.phrase) for span in spans)
        text = " ".join(words)
        matches = find_matching_notices(text, notice)
        expected = [min_distance] if min_distance <= notice.max_edits else []
        assert [match["edits"] for match in matches] == expected, text
        for match in matches:
            assert (
                edit_distance(text[match["start"] : match["end"]], notice.phrase)
                == min_distance
            )


def test_match_offsets_refer_to_original_text():
    text = "😀 é -- (CC  BY-NC 4.0); GNU Genral\nPublic Licence. ALL RIGHTS RESERVED"
    actual = [
        (
            match["label"],
            match["edits"],
            match["first_word"],
            text[match["start"] : match["end"]],
        )
        for match in find_matching_notices(text)
    ]
    assert actual == [
        ("cc-by", 0, 2, "CC  BY"),
        ("cc-by-nc", 0, 2, "CC  BY-NC"),
        ("gpl", 2, 8, "Genral\nPublic Licence"),
        ("reserved", 0, 11, "ALL RIGHTS RESERVED"),
    ]


def test_requires_word_boundaries_and_keeps_adjacent_and_overlapping_matches():
    assert (
        find_matching_notices("acc by, cc bye, cc byé, please submit license plates")
        == []
    )
    assert [m["first_word"] for m in find_matching_notices("cc by cc by cc by")] == [
        0,
        2,
        4,
    ]
    assert [
        m["first_word"]
        for m in find_matching_notices("la la la", Notice("x", "la la", 1))
    ] == [0, 1]


def test_rejects_invalid_notices():
    for phrase, max_edits in (("CC-BY", 0), ("", 0), ("mit", 2)):
        with pytest.raises(ValueError):
            Notice("x", phrase, max_edits)


def test_labels_and_confidence_for_edge_cases(spark):
    texts = [
        None,
        "",
        corpus.LONG_TEXT + " all rights reservd",
        *["MIT License, cc by, CC BY"] * 2,
    ]
    docs_df = corpus.make_documents_df(spark, texts).withColumn("notices", lit(1))
    notices = col("notices")
    summary_columns = licenses.match_labels(notices), licenses.match_confidence(notices)
    assert licenses.with_notices(docs_df).select(
        "n_words", *summary_columns
    ).collect() == [
        *[(0, [], 0.0)] * 2,
        (400_003, ["reserved"], 1 - 1 / 19),
        *[(6, ["cc-by", "mit"], 1.0)] * 2,
    ]
