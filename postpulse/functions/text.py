"""Column expressions that extract hashtags, mentions, links and words from post text."""

from collections.abc import Sequence
from string import ascii_letters, digits

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    col,
    instr,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    sort_array,
    split,
    substr,
    transform,
    trim,
    when,
)

# The meaning of \b changed between Java 17 and 21, so word boundaries use this explicit character
# class. U+10000 is an ordinary letter; including a supplementary character in the pattern makes
# Java evaluate lookbehinds by code point instead of by UTF-16 code unit.
_WORD = "[\\p{L}\\p{Nd}_\U00010000]"

# Patterns for hashtags, mentions, contractions, links and the retweet marker. Lookbehinds run only
# after the literal prefix has matched, which keeps scanning plain text fast.
TAG_SEPARATORS = r" .,:\n\t"
HASHTAG = rf"#(?<![^{TAG_SEPARATORS}]#)([^{TAG_SEPARATORS}]*)"
MENTION = r"@(\w+)"
CONTRACTION = r"'(?:s|m|re|ve)"
SCHEME = r"(?:https?|ftp|file)"
LINK = rf"{SCHEME}(?<!{_WORD}{SCHEME})://([-\w+&@#/%?=~|!:,.;]*[-\w+&@#/%=~|])"
MARKUP = rf"[@#]\w*|RT(?<!{_WORD}RT)(?!{_WORD})"
SYMBOLS = r"[^@#\p{L}\p{N} ]+"

# Matches all input and captures everything except markup and symbols. Consuming runs of characters
# that can start neither is twice as fast as trying both patterns at every position.
_PLAIN_CHARS = ascii_letters.replace("R", "") + digits + " "
_PROSE = rf"([{_PLAIN_CHARS}]*)(?:{MARKUP}|{SYMBOLS}|([\p{{L}}\p{{Nd}}]+|\p{{N}})|\z)"


def _to_column(text: Column | str) -> Column:
    return col(text) if isinstance(text, str) else text


def extract_hashtag_tokens(text: Column | str) -> Column:
    """Extract the tokens prefixed with ``#``. Use ``tag_name`` to convert each to its tag."""
    from_first_tag = substr(text, instr(text, "#") - 1)
    return regexp_extract_all(from_first_tag, lit(HASHTAG), 1)


def tag_name(piece: Column) -> Column:
    """Remove every ``#`` from a token, keeping case and punctuation. The result may be empty."""
    return replace(piece, lit("#"))


def hashtags(text: Column | str) -> Column:
    """Extract all hashtags in order, including duplicates."""
    return transform(extract_hashtag_tokens(text), tag_name)


def distinct_hashtags(text: Column | str) -> Column:
    """Extract the distinct non-empty hashtags, sorted by code point."""
    return sort_array(array_distinct(array_remove(hashtags(text), "")))


def extract_mentions(text: Column | str) -> Column:
    """Extract the handle after each ``@``, without normalizing it."""
    return regexp_extract_all(text, lit(MENTION), 1)


def extract_link_targets(text: Column | str) -> Column:
    """Extract the part of each link after ``://``."""
    return regexp_extract_all(text, lit(LINK), 1)


def extract_link_host(target: Column | str) -> Column:
    """Extract the lowercase host from a link target, or an empty string if it has none."""
    return lower(regexp_extract(target, r"\A[^/:?#]*", 0))


def to_single_line(text: Column | str) -> Column:
    """Replace each line feed with a space. Carriage returns are preserved."""
    return replace(text, lit("\n"), lit(" "))


def _strip_contractions_and_links(text: Column | str) -> Column:
    """Remove contractions and links.

    Most texts have neither, so a much cheaper substring check guards each regex.
    """
    raw = _to_column(text)
    stripped = when(raw.contains("'"), regexp_replace(raw, CONTRACTION, "")).otherwise(
        raw
    )
    return when(raw.contains("/"), regexp_replace(stripped, LINK, "")).otherwise(
        stripped
    )


def clean_text(text: Column | str) -> Column:
    """Remove contractions, links, mentions, hashtags, ``RT`` and symbols.

    No separator is inserted, so words split by a hyphen or line break are concatenated.
    """
    return trim(regexp_replace(_strip_contractions_and_links(text), _PROSE, "$1$2"))


def tokens(text: Column | str) -> Column:
    """Split the cleaned text on spaces. Returns at least one token; tokens may be empty."""
    return split(clean_text(text), " ")


def words(text: Column | str) -> Column:
    """Return the non-empty tokens of the text."""
    return array_remove(tokens(text), "")


def folded_words(text: Column | str, joined_to_next: Sequence[str] = ()) -> Column:
    """Extract lowercase alphanumeric tokens, treating every symbol as a separator.

    A word in ``joined_to_next`` forms one token with the next if a single space separates them.
    """
    plain_text = regexp_replace(_strip_contractions_and_links(text), MARKUP, "")
    prefixes = "".join(f"{word} |" for word in joined_to_next)
    return regexp_extract_all(
        lower(plain_text), lit(rf"(?:{prefixes})[\p{{L}}\p{{N}}]+"), 0
    )


def folded_tag(tag: Column | str) -> Column:
    """Normalize a tag by lowercasing it and removing non-alphanumeric characters."""
    return regexp_replace(lower(tag), r"[^\p{L}\p{N}]+", "")
