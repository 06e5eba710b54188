"""Test query boundary conditions against manually computed results."""

from math import sqrt

import pytest

from postpulse.queries.catalog import QUERIES
from tests import awkward
from tests.builders import at, write_data_dir, lexicon_lines, make_post
from tests.compare import assert_rows

WEST, EAST = (36.0, -105.0), (35.0, -99.0)
# Sentiment scores: good = 50, bad = -25, fine = 3.
LEXICON = lexicon_lines(
    "a\t1\t0.5\t0\tgood#1", "a\t2\t0\t0.25\tbad#1", "a\t3\t0.03\t0\tfine#1"
)


@pytest.fixture
def run(spark, tmp_path):
    def run_query(name, posts=(), scores=()):
        data_dir = write_data_dir(
            tmp_path / name,
            posts=posts,
            score_lines=[(line_id, at(), line) for line_id, line in enumerate(scores)],
            lexicon_lines=LEXICON,
            state_shapes=awkward.SHAPES,
            state_codes=awkward.CODES,
        )
        return QUERIES[name](spark, data_dir)

    return run_query


def make_retweet(original_id, minute, retweet_count, **overrides):
    return make_post(
        "RT", minute, retweets=retweet_count, original_post_id=original_id, **overrides
    )


def test_burst_requires_five_uses_and_four_times_trailing_hour_average(run):
    uses = {
        "a": {-5: 24, 0: 8},
        "b": {-60: 24, 0: 7},
        "c": {-65: 24, 0: 5},
        "d": {0: 4},
    }
    rows = [
        make_post(f"#{tag} " * n, minute)
        for tag in uses
        for minute, n in uses[tag].items()
    ]
    expected = [(at(min(uses[tag])), tag, 24, 0.0, 24.0) for tag in "abc"]
    expected += [(at(0), "a", 8, 2.0, 6 / sqrt(3)), (at(0), "c", 5, 0.0, 5.0)]
    assert_rows(run("hashtag_bursts", rows), expected)


def test_one_minute_off_leaderboard_emits_out_move_and_ends_streak(run):
    rows = [make_post("#a", 0), make_post("#b #b", 2), make_post("#a", 6)]
    expected_moves = [
        (at(1), "a", 1, None, "new"),
        (at(3), "b", 1, None, "new"),
        (at(3), "a", 2, 1, "down"),
        (at(6), "a", None, 2, "out"),
        (at(7), "a", 2, None, "new"),
        (at(8), "a", 1, 2, "up"),
        (at(8), "b", None, 1, "out"),
        (at(12), "a", None, 1, "out"),
    ]
    assert_rows(
        run("hashtag_rank_moves", rows).filter("move != 'same'"), expected_moves
    )
    expected_streaks = [
        ("a", at(1), at(5), 5, 1, 1, at(1)),
        ("b", at(3), at(7), 5, 1, 2, at(3)),
        ("a", at(7), at(11), 5, 1, 1, at(7)),
    ]
    assert_rows(run("hashtag_trend_spells", rows), expected_streaks)


def test_decreasing_retweet_count_gives_negative_velocity_over_full_gap(run):
    first = make_retweet(1, 0, 10)
    rows = [
        first,
        first,
        make_retweet(1, 4.99, 12),
        make_retweet(1, 5, None),
        make_retweet(1, 15, 9),
    ]
    expected = [(1, at(0), 12, 2, None, None), (1, at(15), 9, 1, -3, -0.2)]
    assert_rows(run("retweet_velocity", rows), expected)


def test_original_posts_are_ranked_once_with_ties_broken_by_lower_id(run):
    rows = [
        make_retweet(original_id, 0, n)
        for original_id, n in [(4, 5), (3, 5), (2, 5), (9, 6), (9, 7)]
    ]
    rankings = [(1, 9, 7, 2), (2, 2, 5, 1), (3, 3, 5, 1)]
    expected = [
        (at(minute), *ranking) for minute in range(1, 6) for ranking in rankings
    ]
    assert_rows(run("top_original_posts", rows), expected)


def test_hotspots_include_diagonally_adjacent_cells(run):
    scores = (
        ["1,0.25,-0.25", "1,0.5,0"] * 4 + ["-1,10,10"] * 8 + ["1,20,20", "-1,20,20"]
    )
    expected = [
        (-1, 0, 8, 1.0, sqrt(8), "hot"),
        (0, 1, 8, 1.0, sqrt(8), "hot"),
        (20, 20, 8, -1.0, -sqrt(8), "cold"),
        (40, 40, 2, 0.0, 0.0, "plain"),
    ]
    assert_rows(run("sentiment_hotspots", scores=scores), expected)


def test_dense_cells_connect_diagonally_but_not_through_sparse_cell(run):
    scores = ["1,0,0", "3,0.0625,-0.0625", "5,0,0.125"] * 2 + ["9,0,0.0625"]
    expected = [(-1, 1, 2, 4, 1 / 32, -1 / 32, 2.0), (2, 0, 1, 2, 0.0, 0.125, 5.0)]
    assert_rows(run("dense_area_sentiment", scores=scores), expected)


def test_word_contribution_is_weighted_by_its_share_of_each_post(run):
    rows = [make_post("good good bad day", 0, WEST), make_post("good", 0, WEST)]
    expected = [
        ("US-WL", "positive", 1, "good", 3, 37.5),
        ("US-WL", "negative", 1, "bad", 1, -3.125),
    ]
    assert_rows(run("state_word_contributions", rows), expected)


def test_alert_requires_score_change_above_three_and_five_posts_in_both_hours(run):
    hours = {
        0: ("day", 5),
        1: ("fine", 5),
        2: ("good", 5),
        3: ("day", 4),
        5: ("good", 5),
    }
    rows = [
        make_post(text, 60 * hour, WEST)
        for hour, (text, n) in hours.items()
        for _ in range(n)
    ]
    expected = [
        ("US-WL", at(0), 5, 0.0, None, False),
        ("US-WL", at(60), 5, 3.0, 3.0, False),
        ("US-WL", at(120), 5, 50.0, 47.0, True),
        ("US-WL", at(180), 4, 0.0, -50.0, False),
        ("US-WL", at(300), 5, 50.0, None, False),
    ]
    assert_rows(run("stream_sentiment_alerts", rows), expected)


def test_coordinated_retweets_match_within_sixty_seconds_including_viral_posts(run):
    retweet_times = {
        10: {1: 59, 2: 119, 3: 120},
        11: {1: 0, 3: 0},
        99: {1: 0, 2: 20, 3: 81},
    }
    retweet_times[99] |= dict.fromkeys(range(100, 400), 0)
    rows = [
        make_retweet(original_id, second / 60, None, user_id=user_id)
        for original_id, seconds_by_user in retweet_times.items()
        for user_id, second in seconds_by_user.items()
    ]
    repeat_retweet = make_retweet(99, 81 / 60, None, user_id=1)
    assert_rows(
        run("coordinated_retweeters", [*rows, repeat_retweet]), [(1, 2, 2, 40.0, 3, 2)]
    )
