"""Lines and functions of C, C++ and CUDA source text, with built-in functions only.

No expression here backtracks, so a source of any length takes linear time and constant stack.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_remove,
    coalesce,
    concat,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    rtrim,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

# What is not code: comments, preprocessor lines and quoted literals.
_COMMENT = r"//[^\n]*+|/\*(?:[^*]++|\*(?!/))*+(?:\*/)?+"
_DIRECTIVE = r"(?<![^\n])[ \t]*+#(?:[^\n\\]++|\\\r?\n|\\)*+"
_LITERAL = r""""(?:[^"\\\n]++|\\[^\n])*+"|'(?:[^'\\\n]++|\\[^\n])*+'"""
_NON_CODE = f"{_COMMENT}|{_DIRECTIVE}|{_LITERAL}"

_CODE_SEGMENT = rf"""(?:{_NON_CODE}|[^{{}};/"'\n]++|[/"'\n])*+[{{}};]?+"""
_DECLARATION_PREFIX = (
    rf"\A(?:{_DIRECTIVE}|{_COMMENT}|\s|(?:public|protected|private)\s*+:(?!:))*+"
)
_ANNOTATION = r"\b(?:__attribute__|__launch_bounds__|__declspec|alignas)\s*+" + (
    r"\((?:[^()]++|\((?:[^()]++|\([^()]*+\))*+\))*+\)"
)
_FUNCTION_NAME = r"(?<![\w:~])((?:\w++(?:<[^<>()]*+>)?+::)*+(?:operator\b(?:\s*+\(\)|[^(]++)|~?+\w++))\s*+\("
_SCOPE_NAME = r"\b(?:class|struct|union|namespace)\s++(\w++(?:::\w++)*+)(?!\s*+[,>=])"

_PARSER_STATE_SCHEMA = """
    struct<
        place: int, scopes: array<string>, depth: int, start: int, name: string, strays: int,
        found: array<struct<name: string, start: int, stop: int>>
    >
"""


def _append_newline(source: Column | str) -> Column:
    return concat(coalesce(source, lit("")), lit("\n"))


def split_code_segments(source: Column | str) -> Column:
    """The source and one more line feed, cut after each brace and semicolon of its code."""
    return regexp_extract_all(_append_newline(source), lit(_CODE_SEGMENT), 0)


def _append_function_span(walk: Column, stop: Column) -> Column:
    begun = (walk[name].alias(name) for name in ("name", "start"))
    return array_append(walk["found"], struct(*begun, stop.alias("stop")))


def _update_parser_state(walk: Column, stretch: Column) -> Column:
    """Outside functions, a brace opens a function if a parameter list precedes it, else a scope."""
    place = walk["place"] + 1
    scopes = walk["scopes"]
    depth = walk["depth"]

    def then(**changed: Column) -> Column:
        names = ("scopes", "depth", "start", "name", "strays", "found")
        return struct(place, *(changed.get(name, walk[name]) for name in names)).cast(
            _PARSER_STATE_SCHEMA
        )

    opens = stretch.endswith("{")
    closes = stretch.endswith("}")
    head = regexp_replace(stretch, f"{_NON_CODE}|{_ANNOTATION}", " ")
    name = array_append(
        array_remove(scopes, ""), rtrim(regexp_extract(head, _FUNCTION_NAME, 1))
    )
    return (
        when(~opens & ~closes, then())
        .when(
            closes & (depth == 1),
            then(depth=lit(0), found=_append_function_span(walk, place)),
        )
        .when(depth > 0, then(depth=when(opens, depth + 1).otherwise(depth - 1)))
        .when(closes & (size(scopes) == 0), then(strays=walk["strays"] + 1))
        .when(closes, then(scopes=F.slice(scopes, 1, size(scopes) - 1)))
        .when(
            head.contains("(") & ~head.rlike(r"=\s*+\{\z"),
            then(depth=lit(1), start=place, name=array_join(name, "::")),
        )
        .otherwise(
            then(scopes=array_append(scopes, regexp_extract(head, _SCOPE_NAME, 1)))
        )
    )


def functions(pieces: Column | str) -> Column:
    """The ``functions`` in the :func:`stretches` of a source, and whether it ``is_balanced``.

    Definitions are found by brace depth, so layout does not matter and nothing needs to compile.
    Each has a ``name``, prefixed with its classes and namespaces, and its ``text`` from the
    template or return type on. A body that is never closed runs to the end of the source.
    """

    def with_text(function: Column) -> Column:
        own = F.slice(
            pieces, function["start"], function["stop"] - function["start"] + 1
        )
        text = regexp_replace(array_join(own, ""), rf"{_DECLARATION_PREFIX}|\n\z", "")
        return struct(function["name"].alias("name"), text.alias("text"))

    def finish(walk: Column) -> Column:
        found = when(
            walk["depth"] > 0, _append_function_span(walk, walk["place"])
        ).otherwise(walk["found"])
        unmatched = walk["depth"] + size(walk["scopes"]) + walk["strays"]
        return struct(
            transform(found, with_text).alias("functions"),
            (unmatched == 0).alias("is_balanced"),
        )

    zero, none = lit(0), array()
    outset = struct(zero, none, zero, zero, lit(""), zero, none).cast(
        _PARSER_STATE_SCHEMA
    )
    return aggregate(pieces, outset, _update_parser_state, finish)


def has_keyword(line: Column, keywords: Sequence[str]) -> Column:
    """Whether a line contains any of the keywords, in any ASCII case."""
    return (
        line.rlike("(?i)" + "|".join(map(re.escape, keywords)))
        if keywords
        else lit(False)
    )


def line_changes(
    before: Column | str, after: Column | str, keywords: Sequence[str]
) -> Column:
    """``changed_lines`` between two sources, and the ``keyword_lines`` among them.

    A line text changes by the difference in how often it occurs. Empty lines and a final carriage
    return are ignored, and a null source has no lines. Both sides' lines are sorted together with
    opposite signs, so one pass adds up each text's balance.
    """

    def signed_lines(source: Column | str, sign: int) -> Column:
        lines = split(replace(_append_newline(source), lit("\r\n"), lit("\n")), "\n")
        return transform(
            lines, lambda line: struct(line.alias("line"), lit(sign).alias("n"))
        )

    def step(tally: Column, entry: Column) -> Column:
        is_same = tally["line"] == entry["line"]
        settled = when(is_same, 0).otherwise(F.abs(tally["n"]))
        with_keyword = when(
            (settled > 0) & has_keyword(tally["line"], keywords), settled
        )
        return struct(
            entry["line"].alias("line"),
            (when(is_same, tally["n"]).otherwise(0) + entry["n"]).alias("n"),
            (tally["changed_lines"] + settled).alias("changed_lines"),
            (tally["keyword_lines"] + with_keyword.otherwise(0)).alias("keyword_lines"),
        )

    # Every side has an empty line, which sorts last: it settles the others and is never counted.
    entries = sort_array(
        concat(signed_lines(before, -1), signed_lines(after, 1)), asc=False
    )
    counts = (lit(0).alias(name) for name in ("n", "changed_lines", "keyword_lines"))
    return aggregate(entries, struct(lit("").alias("line"), *counts), step)
