import random
import re
from collections import Counter

from pyspark.sql.functions import lit

from commitsift.frames import evaluate_once, create_literal_df
from commitsift.functions import code
from commitsift.operators.source_code import extract_changed_functions
from commitsift.sources.tables import Tables

SOURCE = """\
#include "grid.h"
int declared_only(int n);
static int table[] = { scale(1), 2 };
struct point {
    int x;
};

static inline int
sum(const int *values,
    int (*weigh)(int))
{
    for (int i = 0; i < 3; ++i) {
        if (values[i]) { return i; }
    }
}

__global__ void __launch_bounds__(256) blur(float *pixels) {
    pixels[0] = 1;
}
int one() { return 1; } // short
Grid::Grid(int n)
    : size(n), cells(n * n)
{
}
bool Grid::operator==(const Grid &other) const {
    return true;
}
namespace outer::inner {
namespace {
    template <class T, class U = int>
    class Box final : public Base<T> {
    public:
        // A brace in a comment: {
        template <typename V>
        V get(V fallback = V()) const { return log("} \\" }", '{'), fallback; }
        ~Box() { /* } */ }
        int operator()(int n) { struct Local { void f() {} }; return [&] { return n; }(); }
    };
}
#define OPEN(x) \\
    x() {
extern "C" {
    void bridge(void) {}
}
}
"""


def parse_functions(spark, source):
    df = create_literal_df(spark, [(source,)], "source string")
    segmented = evaluate_once(df, pieces=code.split_code_segments("source"))
    (parsed,) = segmented.select(code.functions("pieces")).first()
    return dict(parsed.functions), parsed.is_balanced


def test_extracts_functions_by_brace_depth(spark):
    definitions, is_balanced = parse_functions(spark, SOURCE)
    namespace_members = ["Box::get", "Box::~Box", "Box::operator()", "bridge"]
    assert is_balanced and list(definitions) == [
        *("sum", "blur", "one", "Grid::Grid", "Grid::operator=="),
        *(f"outer::inner::{name}" for name in namespace_members),
    ]
    assert definitions["sum"].startswith("static inline int\nsum(")
    assert definitions["sum"].endswith("return i; }\n    }\n}")
    assert definitions["one"] == "int one() { return 1; }"
    assert definitions["outer::inner::Box::get"].startswith("template <typename V>")
    assert definitions["outer::inner::Box::get"].endswith("fallback; }")


def test_unbalanced_sources_are_flagged(spark):
    assert parse_functions(spark, "void cut() { work(); /* }") == (
        {"cut": "void cut() { work(); /* }"},
        False,
    )
    assert parse_functions(spark, "}\nvoid f() {}") == ({"f": "void f() {}"}, False)
    assert parse_functions(spark, None) == ({}, True)


def test_extracts_only_changed_functions(spark):
    unchanged = "void same() {\n  a();\n}"
    overload = "int f(char c) {\n  return 0;\n}"
    old = "int f(int n) {\n  return 1;\n}"
    new = "int f(int n) {\n  return 2;\n}"
    deleted = "void gone() {\n}"
    added = "void fresh() {\r\n}"
    source_pairs = create_literal_df(
        spark,
        [
            (
                "a.c",
                "\n".join([unchanged, overload, old, deleted]),
                "\n".join([new, overload, unchanged]),
            ),
            ("b.c", None, added),
            ("c.c", None, None),
            ("d.c", unchanged, unchanged.replace("\n", "\r\n")),
            (
                "e.h",
                "struct S {\n  int\n  g() {}\n};",
                "struct S {\n  long\n  g() {}\n};",
            ),
        ],
        "path string, source_before string, source_after string",
    ).withColumns(
        {name: lit("x") for name in ("repo_url", "commit_hash", "pattern_sets")}
    )
    changed = extract_changed_functions(source_pairs).drop(
        "repo_url", "commit_hash", "pattern_sets"
    )
    changed = changed.filter("is_balanced").drop("is_balanced")
    assert sorted(changed.collect()) == [
        ("a.c", "f", "modified", old, new),
        ("a.c", "gone", "deleted", deleted, None),
        ("b.c", "fresh", "added", None, added),
        ("e.h", "S::g", "modified", "int\n  g() {}", "long\n  g() {}"),
    ]


def test_large_and_minified_sources_are_handled(spark):
    long_body = "void big() {\n" + "    step();\n" * 50_000 + "}"
    minified_line = "data " + 'item("1"), ' * 30_000 + "/*" + "* " * 50_000 + "*/;"
    assert parse_functions(spark, f"{minified_line}\n{long_body}") == (
        {"big": long_body},
        True,
    )


def test_changed_lines_match_multiset_difference(spark):
    rng = random.Random(7)

    def generate_source():
        return rng.choice(
            [None, "".join(rng.choices(["a", "b", "\n", "\n", "\r"], k=30))]
        )

    def count_lines(text):
        return Counter(
            filter(None, (line.removesuffix("\r") for line in (text or "").split("\n")))
        )

    df = create_literal_df(
        spark,
        [(generate_source(), generate_source()) for _ in range(300)],
        "a string, b string",
    )
    for before, after, counts in df.select(
        "*", code.line_changes("a", "b", ["AB"])
    ).collect():
        old_counts = count_lines(before)
        new_counts = count_lines(after)
        changed = list(
            ((old_counts - new_counts) + (new_counts - old_counts)).elements()
        )
        assert counts.changed_lines == len(changed)
        assert counts.keyword_lines == sum("ab" in line for line in changed)


def brute_force_function_bodies(source):
    """Extract function bodies character by character. Return None if braces are unbalanced."""
    non_code_pattern = r"""//.*|/\*(?s:.*?)(?:\*/|\Z)|^[ \t]*#(?:\\\r?\n|.)*|(["'])(?:\\.|(?!\1).)*+\1"""
    masked = re.sub(
        non_code_pattern, lambda match: " " * len(match[0]), source, flags=re.MULTILINE
    )
    bodies = []
    brace_stack = []
    has_parameters = False
    for offset, character in enumerate(masked):
        if character == "{":
            brace_stack.append(
                offset if has_parameters and not any(brace_stack) else None
            )
        elif character == "}" and not brace_stack:
            return None
        elif character == "}" and (start := brace_stack.pop()):
            bodies.append(source[start : offset + 1])
        has_parameters = character == "(" or (has_parameters and character not in "{};")
    return None if brace_stack else bodies


def test_function_extraction_matches_brute_force_on_sample_sources(spark, data_root):
    versions = Tables(spark, str(data_root / "sf0.01"))["code_versions"]
    sources = versions.select("source_after").dropna().distinct()
    segmented = evaluate_once(sources, pieces=code.split_code_segments("source_after"))
    for source, parsed in segmented.select(
        "source_after", code.functions("pieces")
    ).collect():
        bodies = brute_force_function_bodies(source)
        assert parsed.is_balanced == (bodies is not None)
        if parsed.is_balanced:
            for (name, text), body in zip(parsed.functions, bodies, strict=True):
                unqualified_name = name.rpartition("::")[2]
                assert (
                    text.endswith(body)
                    and unqualified_name
                    and unqualified_name in text.removesuffix(body)
                )
