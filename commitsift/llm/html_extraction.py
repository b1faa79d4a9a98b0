"""Extract the main content of web pages using line-block text density.

Stripping the markup leaves lines of text, with blank lines in place of layout and menus. Density is
the total text length in a sliding window of lines. It rises sharply where prose begins and drops to
zero where it ends, and the text between those points is taken as the article.
"""

from itertools import accumulate, groupby, pairwise

import pyarrow as pa
from pyspark.sql import Column

from commitsift.llm.html_lines import Line, extract_text_lines
from commitsift.llm.texts import make_text_udf, sanitize_text

WINDOW_LINES = 3
DENSITY_THRESHOLD_CHARACTERS = 80

# Keeps density above zero when entering or leaving one container, but not between two containers.
_BLANKS_PER_TAG = WINDOW_LINES - 1

# Comments can be longer than the article, so boost the score of the region with the title.
_TITLE_BONUS = 4


def _is_menu(line: Line) -> bool:
    may_be_content_link = line.place.block in ("p", "h1", "h2", "h3") and line.links < 3
    return line.link_characters >= 0.7 * len(line.text) and not may_be_content_link


def _content_length(line: Line) -> int:
    if line.place.article or line.place.block == "h1":
        return len(line.text)
    return 0 if _is_menu(line) else len(line.text) - line.link_characters


def _insert_blank_lines(lines: list[Line]) -> list[Line | None]:
    """Insert blanks (``None``) for the markup between lines, except within a container group."""
    padded: list[Line | None] = lines[:1]
    for previous, line in pairwise(lines):
        n_tags = (
            0
            if line.family == previous.family
            else line.tags_before - previous.tags_before
        )
        is_boundary = n_tags > 1 or line.place.article != previous.place.article
        padded += [None] * (WINDOW_LINES if is_boundary else n_tags * _BLANKS_PER_TAG)
        padded.append(line)
    return padded


def _find_dense_regions(
    page: list[Line | None], min_density: int
) -> list[tuple[int, list[Line]]]:
    """Return ``(score, lines)`` for each run of nonzero density whose peak reaches the threshold.

    A standalone title is attached to the following region.
    """
    padding = [0] * (WINDOW_LINES - 1)
    lengths = [_content_length(line) if line else 0 for line in page]
    prefix_sums = list(accumulate([*padding, *lengths, *padding], initial=0))
    # ``densities[i]`` is the total content length of the window ending at line ``i``.
    densities = [
        last - first for first, last in zip(prefix_sums, prefix_sums[WINDOW_LINES:])
    ]
    threshold = max(1, min(min_density, max(densities)))

    regions, pending_title = [], []
    for has_text, run in groupby(range(len(densities)), lambda i: densities[i] > 0):
        if has_text:
            start, *_, end = run
            lines = [line for line in page[start : end - len(padding) + 1] if line]
            titles = [line for line in lines if line.place.block == "h1"]
            if max(densities[start : end + 1]) >= threshold:
                score = sum(lengths[start:end]) * (
                    _TITLE_BONUS if titles or pending_title else 1
                )
                regions.append((score, lines if titles else pending_title + lines))
            pending_title = titles if titles == lines else []
    return regions


def extract_main_text(
    page: str, min_density: int = DENSITY_THRESHOLD_CHARACTERS
) -> str:
    """Extract a page's highest-scoring region and any continuations in the same container group."""
    lines = extract_text_lines(page)
    lines = [line for line in lines if line.place.in_main] or lines
    regions = _find_dense_regions(_insert_blank_lines(lines), min_density)
    if not regions:
        return ""
    _, best_region = max(regions, key=lambda region: region[0])
    group = max(best_region, key=_content_length).family
    selected = [
        lines for _, lines in regions if max(lines, key=_content_length).family == group
    ]
    if group == "body":
        selected = [best_region]
    unique_lines = {id(line): line for lines in selected for line in lines}
    return "\n\n".join(
        line.text for line in unique_lines.values() if not _is_menu(line)
    )


def main_text(
    html: Column | str = "html", min_density: int = DENSITY_THRESHOLD_CHARACTERS
) -> Column:
    """Extract the article from a full HTML page, joining its blocks in order with two newlines.

    Character references are decoded and whitespace is collapsed. Scripts, styles, forms, menus and
    elements marked as headers, footers, sidebars, notices, ads or comments are stripped first. If a
    page marks its main content, only that is searched. The threshold is ``min_density`` characters
    per window, capped at the page's peak density so that short articles are still found. Ties go to
    the first region. Null input and pages without prose return ``""``.
    """

    def extract_batch(pages: pa.Array) -> pa.Array:
        texts = [extract_main_text(page, min_density) for page in pages.to_pylist()]
        return pa.array(texts, pa.string())

    return make_text_udf(extract_batch, "string")(sanitize_text(html))
