"""Evaluate user-supplied Python regex patterns as Spark expressions.

Patterns run in the JVM, except those that repeat a group. Java's regex engine uses a stack frame
per repetition, so a long message would crash the executor with a stack overflow. Such patterns run
in an Arrow UDF on non-recursive engines, and only on messages that pass the substring prefilter.
"""

import re
import warnings
from contextlib import suppress
from string import ascii_lowercase

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, lit, regexp_extract, substring, when

from commitsift.functions.logic import any_of

_TOKEN = re.compile(
    r"\\.|\[\^?\]?(?:\\.|[^\]\\])*\]|\{(?:\d+|\d*,\d*)\}|\(\?P<\w+>|.", re.DOTALL
)
_NO_JAVA_EQUIVALENT = re.compile(r"(?<!\\)\(\?(?:P=|[#(aL])")
_UNSAFE_FOR_LITERAL_EXTRACTION = re.compile(r"\(\?[a-z-]|\\[0-9xuUN]")
_JAVA_TOKEN_MAP = {"{": r"\{", r"\Z": r"\z"}

# d: a dot excludes only line feeds. U: \w, \d and \b are Unicode-aware. i-u: ignore ASCII case only.
_FLAGS = "(?dU)"
_CASE_INSENSITIVE_FLAGS = "(?dUi-u)"

# Java may also use a stack frame for each counted repetition of a single character.
_MAX_COUNTED_REPEATS = 200

# Syntax that RE2 accepts but interprets differently from Python.
_RE2_INCOMPATIBLE = re.compile(r"\\[0-9A-Za-z]|\(\?[^:]|\$|\{,|\[:")


def problem(pattern: str) -> str | None:
    """Validate a pattern, returning ``'empty'``, ``'malformed'``, or None if it is valid."""
    if not pattern:
        return "empty"
    try:
        with warnings.catch_warnings(action="ignore", category=FutureWarning):
            re.compile(pattern)
    except (re.error, OverflowError):
        return "malformed"
    masked_tokens = [
        "x" if token[0] in "[\\" else token for token in _TOKEN.findall(pattern)
    ]
    if "]" in masked_tokens or _NO_JAVA_EQUIVALENT.search("".join(masked_tokens)):
        return "malformed"
    return None


def _to_java_token(token: str) -> str:
    if token.startswith("["):
        class_body = re.sub(
            r"(\\.)|[\[\]&]", lambda match: match[1] or "\\" + match[0], token[1:-1]
        )
        return f"[{class_body}]"
    if token.startswith("{,"):
        return "{0" + token[1:]
    if token.startswith("(?P"):
        return "("
    return _JAVA_TOKEN_MAP.get(token, token)


def _to_java_pattern(pattern: str) -> str:
    return "".join(map(_to_java_token, _TOKEN.findall(pattern)))


def required_literals(pattern: str) -> list[str]:
    """Return literals such that every match contains at least one; empty if none can be derived.

    Each is the longest required literal substring of one top-level alternative.
    """
    if _UNSAFE_FOR_LITERAL_EXTRACTION.search(pattern):
        return []
    literals, candidates, depth = [], [""], 0
    for token in [*_TOKEN.findall(pattern), "|"]:
        depth += token.startswith("(") - (token == ")")
        is_literal = (
            not token[1].isalnum()
            if token[0] == "\\"
            else token[0] not in ".^$|()[{?*+"
        )
        if depth == 0 and token == "|":
            literals.append(max(candidates, key=len))
            candidates = [""]
        elif depth == 0 and is_literal:
            candidates[-1] += token[-1]
        else:
            if token[0] in "?*{":
                candidates[-1] = candidates[-1][:-1]
            candidates.append("")
    return list(dict.fromkeys(literals)) if all(literals) else []


def may_overflow_stack(pattern: str) -> bool:
    """Check whether recursion depth in Java's regex engine could grow with the message length."""
    tokens = _TOKEN.findall(pattern)
    return any(
        prev_token == ")"
        or any(int(n) > _MAX_COUNTED_REPEATS for n in re.findall(r"\d+", token))
        for prev_token, token in zip(tokens, tokens[1:])
        if token in ("*", "+") or (token[0], token[-1]) == ("{", "}")
    )


def _to_lowercase_pattern(pattern: str) -> str:
    """Rewrite a pattern to emulate ASCII case-insensitive matching on lowercased text."""

    def lowercase_token(token: str) -> str:
        if not token.startswith("["):
            return token.lower() if len(token) == 1 and token.isascii() else token
        included_letters = "".join(
            re.findall(token, ascii_lowercase, re.IGNORECASE | re.ASCII)
        )
        if not token.startswith("[^"):
            return f"(?:{'|'.join([token, *included_letters])})"
        excluded_letters = "".join(
            letter for letter in ascii_lowercase if letter not in included_letters
        )
        return re.sub(r"(?<!\\)-\Z", r"\\-", token[:-1]) + excluded_letters + "]"

    return "".join(map(lowercase_token, _TOKEN.findall(pattern)))


def _first_match_offset(text: Column, pattern: str) -> Column:
    """Return the byte offset of the first match, or -1 if there is none.

    RE2 processes a whole batch in linear time. Unsupported patterns fall back to Python's ``re``.
    """

    def find_offset(text: str | None) -> int | None:
        if text is None:
            return None
        return (
            len(text[: match.start()].encode())
            if (match := re.search(pattern, text))
            else -1
        )

    def find_offsets(texts: pa.Array) -> pa.Array:
        if not _RE2_INCOMPATIBLE.search(pattern):
            with suppress(pa.ArrowInvalid):
                return pc.find_substring_regex(texts, pattern).cast(pa.int32())
        return pa.array(map(find_offset, texts.to_pylist()), pa.int32())

    return arrow_udf(find_offsets, "int")(text)


def _search_with_prefilter(
    text: Column, pattern: str, literals: list[str], any_case: bool
) -> Column:
    prefilter = (
        any_of([text.contains(literal) for literal in literals])
        if literals
        else lit(True)
    )
    if may_overflow_stack(pattern):
        search_pattern = _to_lowercase_pattern(pattern) if any_case else pattern
        return prefilter & (
            _first_match_offset(when(prefilter, text), search_pattern) >= 0
        )
    return prefilter & text.rlike(
        (_CASE_INSENSITIVE_FLAGS if any_case else _FLAGS) + _to_java_pattern(pattern)
    )


def occurs(text: Column, pattern: str) -> Column:
    """Check whether the pattern matches anywhere in the text.

    Most rows are ruled out by a substring prefilter, which is several times cheaper than the regex.
    """
    return _search_with_prefilter(
        text, pattern, required_literals(pattern), any_case=False
    )


def occurs_in_any_case(lowered_text: Column, pattern: str) -> Column:
    """Like :func:`occurs`, but ignoring ASCII case. The text must already be ASCII-lowercased."""
    literals = [
        literal.encode().lower().decode() for literal in required_literals(pattern)
    ]
    return _search_with_prefilter(lowered_text, pattern, literals, any_case=True)


def lead_up(text: Column, pattern: str) -> Column:
    """Return the text before the first match, or an empty string if there is no match."""
    if may_overflow_stack(pattern):
        return substring(
            text.cast("binary"), 1, _first_match_offset(text, pattern)
        ).cast("string")
    return regexp_extract(
        text, rf"{_FLAGS}\A(?s:.*?)(?={_to_java_pattern(pattern)})", 0
    )
