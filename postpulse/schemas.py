"""Explicit input schemas. Schema inference is never used."""

POSTS_SCHEMA = """
    post_id bigint, created_at timestamp, received_at timestamp, user_id bigint,
    text string, lang string,
    geo struct<latitude: double, longitude: double>,
    retweeted_status struct<retweet_count: int>,
    original_post_id bigint, original_user_id bigint
"""
FEED_LINES_SCHEMA = "line_id bigint, received_at timestamp, payload string"
LEXICON_LINES_SCHEMA = "line_no bigint, line string"
SCORE_LINES_SCHEMA = "line_id bigint, written_at timestamp, line string"
SCORE_CSV_SCHEMA = "score double, lat double, lon double"
GEOCODER_REPLIES_SCHEMA = (
    "reply_id bigint, asked_at timestamp, lat double, lon double, address string"
)
STATE_SHAPES_SCHEMA = """
    region_id bigint, state_name string, country string,
    rings array<array<struct<lon: double, lat: double>>>
"""
STATE_CODES_SCHEMA = "state_name string, state_code string"
POST_LABELS_SCHEMA = "post_id bigint, label string, held_out boolean"
WORD_SCORES_SCHEMA = "word string, n_pos int, score double"
