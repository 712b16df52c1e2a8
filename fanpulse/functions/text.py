"""Column expressions for post text.  All of them stay inside the JVM.

The token rules here are shared by training, batch scoring and streaming, so a
post is tokenized the same way wherever it is scored.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Python's str.split() white space: tab to carriage return, U+001C to U+001F,
# space, U+0085 and every Unicode separator (Zs, Zl, Zp), no-break space included.
# Java's \s misses most of these, so the class is spelt out.
WHITESPACE = r"[\t-\r\x1c-\x20\x85\p{Z}]+"

# Maximal runs of ASCII letters: the letters-only tokenizer of the sentiment model.
ASCII_LETTER_RUN = r"[a-zA-Z]+"

# Maximal runs of Unicode letters, digits and underscores (Java's \w is ASCII only).
WORD_RUN = r"[\p{L}\p{N}_]+"

# A word run that may start with one @ or #: the tokens the tracking filter matches.
TRACK_TOKEN = r"[@#]?[\p{L}\p{N}_]+"

# Replacement for posts that match no team tag.
NO_TEAM = "Some Team"

# Format of post creation times, e.g. "Sat Nov 01 00:02:03 +0000 2025".  Spark
# rejects the day-name field when parsing, so it is checked separately and the
# rest is parsed from the fifth character on.
CREATED_AT_TAIL_FORMAT = "MMM dd HH:mm:ss Z yyyy"
DAY_NAME_PREFIX = r"^(Mon|Tue|Wed|Thu|Fri|Sat|Sun) "


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def empty_string_array() -> Column:
    return F.array().cast("array<string>")


def strip_markup(text: Column | str) -> Column:
    """Drop @mentions, #tags and the bare `RT` marker; rejoin with single spaces.

    Null text stays null; text of only markup or white space becomes "".
    """
    pieces = F.split(_col(text), WHITESPACE)
    kept = F.filter(
        pieces,
        lambda t: (t != "") & ~t.startswith("@") & ~t.startswith("#") & (t != "RT"),
    )
    return F.array_join(kept, " ")


def letter_tokens(text: Column | str) -> Column:
    """Lower-cased runs of ASCII letters, in order with repeats; [] for null."""
    runs = F.regexp_extract_all(_col(text), F.lit(ASCII_LETTER_RUN), 0)
    return F.coalesce(F.transform(runs, F.lower), empty_string_array())


def post_tokens(text: Column | str) -> Column:
    """The scoring tokenizer: strip social markup, then take letter runs."""
    return letter_tokens(strip_markup(text))


def word_runs(text: Column | str) -> Column:
    """Runs of Unicode letters, digits and underscores with case kept."""
    return F.coalesce(F.regexp_extract_all(_col(text), F.lit(WORD_RUN), 0),
                      empty_string_array())


def track_tokens(text: Column | str) -> Column:
    """Lower-cased `[@#]?word` tokens used to match tracked terms."""
    runs = F.regexp_extract_all(_col(text), F.lit(TRACK_TOKEN), 0)
    return F.coalesce(F.transform(runs, F.lower), empty_string_array())


def space_words(text: Column | str) -> Column:
    """Split on U+0020 only; doubled, leading or trailing spaces give empty words."""
    return F.split(_col(text), " ", -1)


def has_secure_link(text: Column | str) -> Column:
    """True when the text contains `https` (case-sensitive); null for null text."""
    return _col(text).contains("https")


def parse_created_at(created_at: Column | str) -> Column:
    """Post creation text to a UTC timestamp; null when it does not parse."""
    c = _col(created_at)
    return F.when(
        c.rlike(DAY_NAME_PREFIX) & c.contains(" +0000 "),
        F.try_to_timestamp(F.substring(c, 5, 1 << 20), F.lit(CREATED_AT_TAIL_FORMAT)),
    )
