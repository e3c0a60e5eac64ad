"""Detect PII and secrets in text using regular expressions that run in the JVM.

A single scan wraps every entity match and name candidate in markers. Later steps split on these markers, producing
segments that alternate between unmatched text and matches.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_compact,
    array_join,
    coalesce,
    concat,
    concat_ws,
    get,
    inline,
    left,
    lit,
    regexp_replace,
    replace,
    right,
    split,
    struct,
    transform,
    when,
)

from meterflow.llm.names import name_candidate_pattern

# Vendor API key prefixes, mapped to the pattern for the rest of the key.
API_KEY_PATTERNS = {
    "A[KS]IA": r"[A-Z\d]{16}",
    "gh[oprsu]_": r"[A-Za-z\d]{36}",
    "glpat-": r"[\w-]{20}",
    "AIza": r"[\w-]{35}",
    "[rs]k_(?:live|test)_": r"[A-Za-z\d]{24,99}",
    "xox[abp]-": r"\d{10,13}-[A-Za-z\d-]{10,72}",
}

_OCTET = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
_HEX_PAIR = r"\p{XDigit}{2}"
_HEX_GROUP = r"(?::\p{XDigit}{1,4})"
# Entity types identifiable by format alone. The first matching pattern takes precedence.
_ENTITY_PATTERNS = {
    "email": r"[\p{L}\p{N}_][\p{L}\p{N}._%+-]{0,63}+@(?:[\p{L}\p{N}-]{1,63}\.){1,8}\p{L}{2,24}",
    # Numbers without separators must have a card issuer's prefix and length, which excludes ISBNs and timestamps.
    "card": r"4\d{12}(?:\d{3}){0,2}|(?:2[2-7]|5\d)\d{14}|3\d{13,15}|6\d{15,18}"
    r"|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5}",
    "ssn": r"\d{3}-\d{2}-\d{4}",
    "ip": rf"(?=\d)(?<!\d\.){_OCTET}(?:\.{_OCTET}){{3}}(?!\.\d)",
    # Match only global and local unicast addresses, which excludes times and scoped names such as "face::add".
    "ipv6": r"(?:[23]\p{XDigit}|[fF][c-eC-E])"
    rf"{_HEX_PAIR}(?:{_HEX_GROUP}{{7}}|{_HEX_GROUP}{{0,5}}:{_HEX_GROUP}{{1,6}})(?!:\p{{XDigit}})",
    "mac": rf"(?<!\b{_HEX_PAIR}:){_HEX_PAIR}(?::{_HEX_PAIR}){{5}}(?!:\p{{XDigit}})",
    "phone": r"(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\)[\p{Punct} ]{0,4}|\d{3}[ .-])\d{3}[ .-]\d{4}|\+\d(?:[ .-]?\d){8,13}"
    r"|0[1-9]\d{0,3}[ -]\d{3,4}[ -]\d{3,4}|0[1-9](?: \d\d){4}",
    "iban": r"[A-Z]{2}\d{2} ?[A-Z\d]{4}(?: ?\d{4}){2,6}(?: ?\d{1,3})?",
    "secret": "|".join(prefix + suffix for prefix, suffix in API_KEY_PATTERNS.items()),
}
# A password, secret, token or key value that contains a digit. The first lookbehind is only an optimization.
_ASSIGNED_SECRET = (
    r"""(?<=[=:] ?["']?)(?<=(?i:password|passwd|pwd|secret|token|key)["']? ?[=:] ?["']?)"""
    r"""(?=[^\s"',;\d]{0,200}+\d)[^\s"',;]{5,}[\p{L}\p{N}]"""
)
# Any number of 13 to 19 digits that closely follows a card keyword.
_CARD_AFTER_KEYWORD = r"(?=\d{13})(?<=(?i:card|karte|carte|tarjeta)\D{1,12})\d{13,19}"
_WORD_START = r"(?<![\p{L}\p{N}])(?:"
_WORD_END = r")(?![\p{L}\p{N}])"
_NON_NAME_PATTERN = "|".join(
    [_ASSIGNED_SECRET, *_ENTITY_PATTERNS.values(), _CARD_AFTER_KEYWORD]
)
# Markers start with a NUL character, so NULs in the input must be escaped.
_NUL = "\x00"
_MARK = "\x00\x01"
_ESCAPED_NUL = "\x00\x02"
# Context for classifying a name candidate: the number of preceding segments and the characters taken from each.
_CONTEXT_PIECES, _CONTEXT_LENGTH = 9, 40


def mark_entities(text: Column) -> Column:
    """Wrap entity matches and name candidates in markers."""
    escaped = replace(text, lit(_NUL), lit(_ESCAPED_NUL))
    return _mark_matches(
        escaped,
        lit(f"{_NON_NAME_PATTERN}|{name_candidate_pattern(unless=_NON_NAME_PATTERN)}"),
    )


def has_entity_markers(marked: Column) -> Column:
    return coalesce(marked.contains(_MARK), lit(False))


def unescaped(piece: Column) -> Column:
    """Restore escaped NUL characters in a segment that contains no markers."""
    return replace(piece, lit(_ESCAPED_NUL), lit(_NUL))


def extract_name_candidates(texts: DataFrame) -> DataFrame:
    """Extract name candidates (``run``) with ``before`` and ``after`` context from each ``row``'s ``marked`` text."""

    def build_candidate(piece: Column, index: Column) -> Column:
        length = lit(_CONTEXT_LENGTH)
        preceding = (
            right(get("pieces", index - offset), length)
            for offset in range(_CONTEXT_PIECES, 0, -1)
        )
        before = concat_ws("", *preceding)
        after = left(get("pieces", index + 1), length)
        candidate = struct(
            piece.alias("run"), before.alias("before"), after.alias("after")
        )
        return when((index % 2 == 1) & (classify_mention(piece) == "name"), candidate)

    segments = texts.select("row", split("marked", _MARK).alias("pieces"))
    return segments.select(
        "row", inline(array_compact(transform("pieces", build_candidate)))
    )


def split_gaps_and_mentions(marked: Column, names: Column) -> Column:
    """Split marked text into an array of alternating gaps and entity mentions.

    ``names`` is a ``|``-separated word list, or null. Every case-insensitive occurrence of these words is a mention.
    """

    def reapply_markers(piece: Column, index: Column) -> Column:
        marked_entity = when(
            (index % 2 == 1) & (classify_mention(piece) != "name"),
            concat(lit(_MARK), piece, lit(_MARK)),
        )
        return marked_entity.when(names.isNull(), piece).otherwise(
            _mark_matches(piece, concat(lit("(?iu)"), names))
        )

    return transform(
        split(array_join(transform(split(marked, _MARK), reapply_markers), ""), _MARK),
        unescaped,
    )


def classify_mention(mention: Column) -> Column:
    """Classify a mention as email, card, ssn, ip, ipv6, mac, phone, iban, secret or name."""
    patterns = [*_ENTITY_PATTERNS.items(), ("card", r"\d{13,19}"), ("name", r"\D+")]
    return coalesce(
        *(
            when(mention.rlike(f"^(?:{pattern})$"), lit(label))
            for label, pattern in patterns
        ),
        lit("secret"),
    )


def _mark_matches(text: Column, pattern: Column) -> Column:
    return regexp_replace(
        text, concat(lit(_WORD_START), pattern, lit(_WORD_END)), f"{_MARK}$0{_MARK}"
    )
