"""Tests for hashtag extraction and tokenization against known cases and reference regexes."""

import regex
from hypothesis import given, settings
from hypothesis import strategies as st

from postpulse.functions import text
from tests.builders import make_df

WORD_CHAR_PATTERN = r"[\p{L}\p{Nd}_]"
URL_PATTERN = rf"(?<!{WORD_CHAR_PATTERN})(https?|ftp|file)://[-a-zA-Z0-9_+&@#/%?=~|!:,.;]*[-a-zA-Z0-9_+&@#/%=~|]"
NOISE_PATTERN = rf"[@#][a-zA-Z0-9_]*|(?<!{WORD_CHAR_PATTERN})RT(?!{WORD_CHAR_PATTERN})|[^@#\p{{L}}\p{{N}} ]+"
CHARACTERS = "aRT9_#@'/.,:$\\ \n\t\ré²٣\u0301\u2028𝐀🙂東"
TEXT_FRAGMENTS = [*CHARACTERS, "RT", "'s", "'re", "http", "s://", "://", "ftp"]


def apply(spark, column_fn, texts):
    df = make_df(spark, [(input_text,) for input_text in texts], "text string")
    return dict(df.select("text", column_fn("text")).collect())


def test_hashtags(spark):
    cases = {
        "#Go #go #Go": ["Go", "go", "Go"],
        "#a,#b.#c:#d": ["a", "b", "c", "d"],
        "#a#b ##c": ["ab", "c"],
        "# x": [""],
        "x#y (#z)": [],
        "🙂#y #z": ["z"],
        "#win! #cut…": ["win!", "cut…"],
        "#東京\n#b\r": ["東京", "b\r"],
        "no tags": [],
        None: None,
    }
    assert apply(spark, text.hashtags, cases) == cases


def test_tokens(spark):
    cases = {
        "RT @ann: it's good http://x.co/1 #yay": ["it", "good"],
        "good @ann day": ["good", "", "day"],
        "good\nday": ["goodday"],
        "Good day": ["Good", "day"],
        "don't": ["dont"],
        "'sad'": ["ad"],
        "it’s": ["its"],
        "well-off a_b": ["welloff", "ab"],
        "#café": ["é"],
        "!!!": [""],
        "": [""],
        "éRT 𝐀RT RT_ 🙂RT ²RT": ["éRT", "𝐀RT", "RT", "", "²"],
        "xhttp://a.b http:'s//a.b c": ["xhttpab", "", "c"],
        None: None,
    }
    assert apply(spark, text.tokens, cases) == cases


def test_very_long_text_is_not_truncated(spark):
    long_text = (
        "good é! #a " * 30_000
        + "x" * 100_000
        + " http://"
        + "y" * 100_000
        + " #last end"
    )
    assert apply(spark, text.tokens, [long_text])[long_text][-4:] == [
        "x" * 100_000,
        "",
        "",
        "end",
    ]
    assert apply(spark, text.hashtags, [long_text])[long_text] == ["a"] * 30_000 + [
        "last"
    ]


def test_folded_words_joins_negation_to_next_word(spark):
    sentence = "Knot GOOD, not-bad; Not good @ann"
    words_by_text = apply(
        spark, lambda column: text.folded_words(column, ["not"]), [sentence]
    )
    assert words_by_text[sentence] == ["knot", "good", "not", "bad", "not good"]


@settings(max_examples=10, deadline=None, derandomize=True)
@given(st.randoms(use_true_random=True))
def test_optimized_patterns_match_reference_regexes(spark, rng):
    texts = [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randint(0, 14))) for _ in range(2000)
    ]
    tokens = apply(spark, text.tokens, texts)
    tags = apply(spark, text.hashtags, texts)
    for input_text in texts:
        cleaned = regex.sub(
            NOISE_PATTERN,
            "",
            regex.sub(URL_PATTERN, "", regex.sub("'(s|m|re|ve)", "", input_text)),
        )
        assert tokens[input_text] == cleaned.strip(" ").split(" "), repr(input_text)
        parts = regex.split("[ .,:\n\t]", input_text)
        assert tags[input_text] == [
            part.replace("#", "") for part in parts if part.startswith("#")
        ]
