"""Test sliding windows, rankings and trend report formatting."""

from collections import Counter
from datetime import timedelta
from itertools import combinations
from random import Random

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from postpulse.operators import cooccurrence, hashtags, reports, retweets, trend_changes
from postpulse.settings import MINUTE, Leaderboard, ReportSettings, SlidingWindow
from tests.builders import at, make_post, posts
from tests.compare import assert_rows, collect_rows


def test_window_includes_start_and_excludes_end(spark):
    leaderboard_df = hashtags.top_hashtags(
        posts(spark, make_post("#a", 0.5), make_post("#a", 1))
    )
    counts = {1: 1, 2: 2, 3: 2, 4: 2, 5: 2, 6: 1}
    assert_rows(
        leaderboard_df, [(at(minute), 1, "a", n) for minute, n in counts.items()]
    )


def test_same_text_can_hold_multiple_ranks_for_300_minutes(spark):
    events = [(10, "x"), (10, "x"), (11, "x"), (9, "z"), (9, "y\n"), (99, None)]
    leaderboard_df = retweets.top_retweets(
        posts(spark, *(make_post(t, 0.5, retweets=n) for n, t in events))
    )
    expected = [(1, 11, "x"), (2, 10, "x"), (3, 9, "y ")]
    assert_rows(
        leaderboard_df,
        [(at(minute), *row) for minute in range(1, 301) for row in expected],
    )


@settings(max_examples=4, deadline=None, derandomize=True)
@given(
    slide=st.sampled_from([1, 2, 3, 5]), extra=st.integers(0, 9), size=st.integers(1, 4)
)
@example(slide=2, extra=5, size=2)
def test_pane_aggregation_matches_full_window_leaderboards(spark, slide, extra, size):
    rng, length = Random(slide + extra), slide + extra
    events = [
        (rng.randrange(80) / 4, rng.choice("abcde"), rng.randrange(6))
        for _ in range(99)
    ]
    df = posts(
        spark, *(make_post(f"#{t}", m, retweets=n) for m, t, n in events)
    ).repartition(5)
    leaderboard = Leaderboard(SlidingWindow(length * MINUTE, slide * MINUTE), size)
    top_tags, top_pairs = [], []
    for end in range(0, 40, slide):
        window_events = [
            (tag, n) for minute, tag, n in events if end - length <= minute < end
        ]
        tag_counts = sorted(
            (-n, tag) for tag, n in Counter(tag for tag, _ in window_events).items()
        )
        pairs = sorted({(-n, f"#{tag}") for tag, n in window_events})
        top_tags += [
            (at(end), rank, t, -n) for rank, (n, t) in enumerate(tag_counts[:size], 1)
        ]
        top_pairs += [
            (at(end), rank, -n, t) for rank, (n, t) in enumerate(pairs[:size], 1)
        ]
    assert_rows(hashtags.top_hashtags(df, leaderboard), top_tags)
    assert_rows(retweets.top_retweets(df, leaderboard), top_pairs)


def test_report_blocks_cover_empty_windows_and_dst_transition(spark):
    df = posts(
        spark,
        make_post("#b #a,#b", 52),
        make_post("RT @ann: 100%\nsure", 59.5, retweets=1200),
    )
    blocks_df = reports.build_report_blocks(
        reports.build_report_windows(df),
        hashtags.top_hashtags(df),
        retweets.top_retweets(df),
    )
    lines = dict(collect_rows(blocks_df))
    assert sorted(lines) == [at(minute) for minute in range(53, 61)]
    assert lines[at(53)][1:3] == ("(2,b)", "(1,a)")
    assert len(lines[at(58)]) == 3
    assert lines[at(60)] == (
        "Top 25 hashtags captured from 11/03/2024 01:55:00 to 11/03/2024 01:00:00 (Pacific Time):",
        "3 most retweeted Tweets in this time window:",
        "RT @ann: 100% sure (retweeted 1200 times)",
        "-" * 46,
    )


def test_gap_of_exactly_five_minutes_continues_session(spark):
    df = posts(
        spark,
        make_post("#a #a", 0),
        make_post("#a", 5),
        make_post("#a", created_at=at(10, 1)),
    )
    sessions_df = trend_changes.merge_sessions(trend_changes.compute_activity_spans(df))
    assert_rows(sessions_df, [("a", at(0), at(5), 3), ("a", at(10, 1), at(10, 1), 1)])


@pytest.mark.parametrize("min_posts", [2, 3])
def test_finds_all_frequent_pairs_in_long_tag_lists(spark, min_posts):
    rng = Random(3)
    tag_sets = [
        sorted(rng.sample("abcdefghijklmnop", rng.randint(1, 12))) for _ in range(12)
    ]
    tag_sets += [tag_sets[0], ["a", "x1"], ["x1", "x2"], ["x1", "x2"], ["x3", "z"]]
    spam_tags = {"a", "b", *(f"x{n}" for n in range(20_000))}
    tag_sets += [[tag] for tag in spam_tags]
    df = posts(
        spark, *(make_post("#" + " #".join(tags)) for tags in [*tag_sets, spam_tags])
    )
    pair_counts = Counter(pair for tags in tag_sets for pair in combinations(tags, 2))
    pair_counts.update([pair for pair in pair_counts if spam_tags.issuperset(pair)])
    pairs_df = cooccurrence.tag_pairs(df, min_posts, block_tags=4).select(
        "tag_a", "tag_b", "n_both"
    )
    assert_rows(
        pairs_df, [(*pair, n) for pair, n in pair_counts.items() if n >= min_posts]
    )


@pytest.mark.parametrize(
    "build",
    [
        lambda: SlidingWindow(MINUTE, timedelta(0)),
        lambda: SlidingWindow(MINUTE, 2 * MINUTE),
        lambda: Leaderboard(SlidingWindow(MINUTE), 0),
        lambda: ReportSettings(
            hashtags=Leaderboard(SlidingWindow(2 * MINUTE, 2 * MINUTE), 1)
        ),
        lambda: ReportSettings(zone="Atlantis/Capital"),
    ],
)
def test_rejects_invalid_settings(build):
    with pytest.raises(ValueError):
        build()
