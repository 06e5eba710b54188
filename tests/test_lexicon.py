"""Test word and post scores against hand-computed values."""

from postpulse import schemas
from postpulse.operators import lexicon, scoring
from postpulse.operators.posts import filter_mappable_posts
from postpulse.settings import BoundingBox
from tests import awkward
from tests.builders import make_df, lexicon_lines, make_post, posts
from tests.compare import assert_rows

SMALL_LEXICON = (
    "a\t1\t0.625\t0\tgood#1",
    "n\t2\t0.5\t0\tgood#1\ta gloss",
    "a\t3\t0\t0.625\tbad#1",
    "n\t4\t0\t0\tday#1",
    "s\t5\t1\t0\tgood#1 satellite#1",
    "r\t6\t0\t0.5\tnot#1",
)


def make_lexicon_df(spark, *lines):
    return make_df(spark, lexicon_lines(*lines)[::-1], schemas.LEXICON_LINES_SCHEMA)


def small_word_lookup(spark):
    return scoring.build_word_lookup(
        lexicon.compute_word_scores(make_lexicon_df(spark, *SMALL_LEXICON))
    )


def test_file_order_affects_standard_scores_but_not_rank_based_scores(spark):
    senses_df = lexicon.parse_senses(
        make_lexicon_df(
            spark,
            "a\t1\t0.25\t0\tordered#1",
            "a\t2\t0.5\t0\tordered#2 reversed#2",
            "a\t3\t0.25\t0\treversed#1",
            "a\t4\t0.75\t0\tgap#3 twice#1 twice#1",
        )
    )
    expected_in_file_order = [
        ("ordered", "a", [0.25, 0.5], 1 / 3),
        ("reversed", "a", [0.25, 0.0, 0.5], 5 / 22),
        ("gap", "a", [0.0, 0.0, 0.75], 3 / 22),
        ("twice", "a", [0.75, 0.75], 0.75),
    ]
    expected_by_rank = {
        "ordered": 1 / 3,
        "reversed": 1 / 3,
        "gap": 3 / 22,
        "twice": 1.5,
    }
    assert_rows(lexicon.class_scores_in_file_order(senses_df), expected_in_file_order)
    assert_rows(
        lexicon.class_scores_by_rank(senses_df).drop("pos"), expected_by_rank.items()
    )


def test_word_scores_average_the_four_main_parts_of_speech(spark):
    expected = [
        ("good", 2, 56.25),
        ("bad", 1, -62.5),
        ("day", 1, 0.0),
        ("not", 1, -50.0),
    ]
    assert_rows(
        lexicon.compute_word_scores(make_lexicon_df(spark, *SMALL_LEXICON)), expected
    )


def test_malformed_lines_are_skipped_and_reported(spark):
    malformed_df = make_lexicon_df(spark, *awkward.MALFORMED_LEXICON_LINES)
    assert lexicon.parse_senses(malformed_df).isEmpty()
    assert_rows(
        lexicon.find_malformed_lines(malformed_df),
        lexicon_lines(*awkward.MALFORMED_LEXICON_LINES)[2:],
    )


def test_parses_line_with_many_terms(spark):
    terms = " ".join(f"w{n}#1" for n in range(50_000))
    assert (
        lexicon.parse_senses(make_lexicon_df(spark, f"a\t1\t0.5\t0\t{terms}")).count()
        == 50_000
    )


def test_scores_propagate_transitively_over_distinct_synonyms(spark):
    lexicon_df = make_lexicon_df(
        spark,
        "a\t1\t0.8\t0\tup#1",
        "a\t2\t0\t0.4\tdown#1",
        "s\t3\t0\t0\tup#1 down#1 near#1",
        "s\t4\t0\t0\tup#1 near#1",
        "n\t5\t0\t0\tnear#1 far#1",
        "n\t6\t0\t0\talone#1",
    )
    expected = [("up", 0, 80.0), ("down", 0, -40.0), ("near", 1, 10.0), ("far", 2, 5.0)]
    assert_rows(lexicon.propagate_scores(lexicon_df), [*expected, ("alone", None, 0.0)])


def test_post_scores(spark, either_join):
    cases = {
        "good bad": -3.125,
        "RT @ann: it's good http://x.co/1 #yay": 28.125,
        "good @ann day": 18.75,
        "good\nday": 0.0,
        "Good day": 0.0,
        "": 0.0,
    }
    df = posts(spark, *[make_post(text) for text in cases] * 3).repartition(2)
    assert_rows(
        scoring.score_posts(df, small_word_lookup(spark), "text"), [*cases.items()] * 3
    )


def test_normalized_scores_apply_case_folding_tokenization_and_negation(
    spark, either_join
):
    cases = [
        ("NOT Good", 2, -28.125),
        ("good-day", 2, 28.125),
        ("no no bad", 3, 62.5 / 3),
    ]
    df = posts(spark, *(make_post(text) for text, _, _ in cases), make_post("#only"))
    scored_df = scoring.score_posts_normalized(df, small_word_lookup(spark), "text")
    assert_rows(scored_df, [*cases, ("#only", 0, 0.0)])


def test_mappable_posts_are_filtered_by_exact_language_and_bounding_box(spark):
    df = posts(
        spark,
        make_post("kept", place=(25.5, -125.0)),
        make_post("kept", place=(49.0, -67.0)),
        make_post("south", place=(25.49, -80.0)),
        make_post("east", place=(40.0, -66.99)),
        make_post("nowhere"),
        make_post(None, place=(40.0, -80.0)),
        *(
            make_post("language", place=(40.0, -80.0), lang=lang)
            for lang in ("EN", "en-gb", None)
        ),
        make_post("madrid", place=(40.4, -3.7), lang="es"),
    )
    assert_rows(filter_mappable_posts(df).select("text"), [("kept",)] * 2)
    iberia = BoundingBox(south=36, north=44, west=-10, east=4)
    assert_rows(filter_mappable_posts(df, "es", iberia).select("text"), [("madrid",)])
