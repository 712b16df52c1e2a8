"""Small hand-kept dictionaries turned into literal expressions.

Team tags and tracked terms are usually tables of a few dozen to a few hundred
rows.  Such a table is read once on the driver and compiled into the plan as
literals, so matching a post against it is a projection evaluated where the
post already is: no join and no shuffle.  Only a table that `fits` is treated
so; `fanpulse.operators.posts` joins a larger one.
"""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fanpulse.functions import text as tx

# Largest dictionary compiled into a plan as literals.
MAX_DICTIONARY_ROWS = 20_000


def let(value: Column, body) -> Column:
    """Evaluate `value` once per row and pass it to `body` as a lambda variable.

    The optimizer may copy a column expression into every place that reads it;
    a lambda variable is computed once, however often the body reads it.
    """
    return F.element_at(F.transform(F.array(value), body), 1)


def fits(df: DataFrame, limit: int = MAX_DICTIONARY_ROWS) -> bool:
    """Whether a dictionary is small enough to be compiled into a plan."""
    return df.limit(limit + 1).count() <= limit


def collect_bounded(df: DataFrame, columns: list[str],
                    limit: int = MAX_DICTIONARY_ROWS) -> list[tuple]:
    """Rows of a small dictionary table, refusing one larger than `limit`."""
    rows = df.select(*columns).limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(
            f"dictionary has more than {limit} rows; it is too large to compile into the plan")
    return [tuple(r) for r in rows]


def teams_by_tag(tags: DataFrame) -> dict[str, list[str]]:
    """topic -> its tags, from a (tag, topic) table; null entries are ignored."""
    by_topic: dict[str, set[str]] = defaultdict(set)
    for tag, topic in collect_bounded(tags, ["tag", "topic"]):
        if tag is not None and topic is not None:
            by_topic[topic].add(tag)
    return {k: sorted(v) for k, v in by_topic.items()}


def team_list_expr(text: Column, tags_by_topic: dict[str, list[str]]) -> Column:
    """Sorted distinct topics whose tags occur as case-sensitive substrings of text.

    Topics are ordered once in Python (code-point order, as Spark sorts
    strings), so each row needs only substring tests and no sort.
    """
    if not tags_by_topic:
        return tx.empty_string_array()
    parts = []
    for topic in sorted(tags_by_topic):
        hit = None
        for tag in tags_by_topic[topic]:
            cond = F.instr(text, tag) > 0 if tag != "" else F.lit(True)
            hit = cond if hit is None else (hit | cond)
        parts.append(F.when(hit, F.lit(topic)))
    return F.coalesce(F.array_compact(F.array(*parts)), tx.empty_string_array())


def teams_string(team_list: Column, no_team: str = tx.NO_TEAM) -> Column:
    """Space-joined team names, or the no-team label for an empty list."""
    return F.when(F.size(team_list) > 0, F.array_join(team_list, " ")).otherwise(F.lit(no_team))


def terms_by_topic(tracked: DataFrame) -> dict[str, list[list[str]]]:
    """topic -> list of terms, each term as its lower-cased words."""
    out: dict[str, list[list[str]]] = defaultdict(list)
    for topic, terms in collect_bounded(tracked, ["topic", "terms"]):
        if topic is None or terms is None:
            continue
        for term in terms:
            if term is None:
                continue
            words = [w for w in term.lower().split(" ") if w != ""]
            if words and words not in out[topic]:
                out[topic].append(words)
    return dict(out)


def matched_topics_expr(tokens: Column, terms: dict[str, list[list[str]]]) -> Column:
    """Sorted topics having a term whose every word is among the tokens."""
    if not terms:
        return tx.empty_string_array()
    parts = []
    for topic in sorted(terms):
        hit = None
        for words in terms[topic]:
            cond = None
            for w in words:
                c = F.array_contains(tokens, w)
                cond = c if cond is None else (cond & c)
            hit = cond if hit is None else (hit | cond)
        if hit is not None:
            parts.append(F.when(hit, F.lit(topic)))
    if not parts:
        return tx.empty_string_array()
    return F.coalesce(F.array_compact(F.array(*parts)), tx.empty_string_array())
