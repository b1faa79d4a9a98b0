"""Strip HTML markup, producing one line of text per block."""

import html
import re
from collections import Counter
from dataclasses import dataclass
from itertools import accumulate
from typing import NamedTuple

_MARKUP = re.compile(
    r"""<(?: !--.*?(?:-->|\Z)
           | (script|style|textarea|title)(?=[\s/>]).*?(?:</\1(?=[\s/>])[^>]*+>?|\Z)
           | [!?][^>]*+>?
           | (/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>? )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_DECIMAL_REFERENCE = re.compile(r"&#0*([0-9]{1,9})[0-9]*")
_NAME_TOKEN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

# HTML tags, grouped by their role in a page.
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_HEADING_TAGS = set("h1 h2 h3 h4 h5 h6".split())
_BOILERPLATE_TAGS = set("aside dialog footer form header menu nav".split())
_CONTAINER_TAGS = (
    set("article body center div main section td".split()) | _BOILERPLATE_TAGS
)
_BLOCK_TAGS = (_CONTAINER_TAGS | _HEADING_TAGS).union(
    """address blockquote br caption dd details dl dt fieldset figcaption figure hr li ol p pre
    summary table th tr ul""".split()
)
_NON_TEXT_TAGS = set(
    "audio button canvas iframe noscript object select svg template video".split()
)
_SIBLING_CLOSED_TAGS = set("a dd dt li td th tr".split())

# Words in a class, id or role that mark an element as boilerplate.
_BOILERPLATE_WORDS = set(
    """ad ads adsense advert advertisement advertising adverts alert aside banner breadcrumb
    breadcrumbs comment comments complementary consent contentinfo cookie cookies copyright dialog
    disqus footer gdpr header login masthead menu modal nav navbar navigation newsletter notice
    pager pagination popup promo recommended related replies reply share sharing sidebar social
    sponsor sponsored subscribe toolbar topbar widget""".split()
)

# Words indicating that a name describes the page rather than the element, as in ``has-sidebar``.
_QUALIFIERS = set("category has layout no tag with without".split())


@dataclass
class _Container:
    """An element that groups blocks. ``outer`` is its parent's index, ``lines`` its line count."""

    outer: int
    name: str
    classes: str
    lines: int = 0


class Element(NamedTuple):
    """An open element, including state inherited from its ancestors."""

    name: str = ""
    first_line: int = 0
    is_furniture: bool = False
    is_hidden: bool = False
    is_link: bool = False
    block: str = ""
    container: int = 0
    in_main: bool = False
    article: int = 0


class Line(NamedTuple):
    """A block's text, its link statistics and the number of container tags preceding it.

    ``family`` is the container group. Lines in one group belong together even if not adjacent.
    """

    text: str
    link_characters: int
    links: int
    tags_before: int
    place: Element
    family: str = ""


def _read_attributes(source: str) -> tuple[str, set[str], bool, bool]:
    """Return an element's class, its boilerplate hints, and its hidden and main-content flags."""
    if not source:
        return "", set(), False, False
    attrs = {
        name.lower(): value.strip("\"'") for name, value in _ATTRIBUTE.findall(source)
    }
    hints = set()
    for name in " ".join(attrs.get(key, "") for key in ("class", "id", "role")).split():
        if _QUALIFIERS.isdisjoint(
            words := set(map(str.lower, _NAME_TOKEN.findall(name)))
        ):
            hints |= _BOILERPLATE_WORDS & words
    is_hidden = "hidden" in attrs or "display:none" in attrs.get("style", "").replace(
        " ", ""
    )
    return attrs.get("class", ""), hints, is_hidden, attrs.get("role") == "main"


def _decode_entities(fragment: str) -> str:
    """Decode HTML entities, truncating decimal references to nine significant digits.

    Python refuses to parse integers with thousands of digits; nine digits are still out of range.
    """
    return html.unescape(_DECIMAL_REFERENCE.sub(r"&#\1", fragment))


class _TagStripper:
    """Collects text lines while tracking tag nesting, tolerating missing or unmatched tags."""

    def __init__(self) -> None:
        self.lines: list[Line] = []
        self.containers = [_Container(0, "body", "")]
        self.furniture: list[tuple[int, int]] = []
        self._open = [Element()]
        self._open_names = Counter()
        self._pieces, self._link_pieces = [], []
        self._tags = 0

    def text(self, fragment: str) -> None:
        if fragment and not self._open[-1].is_hidden:
            self._pieces.append(fragment := _decode_entities(fragment))
            if self._open[-1].is_link and fragment.strip():
                self._link_pieces.append(fragment)

    def end_line(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            link_chars = min(
                len(" ".join(" ".join(self._link_pieces).split())), len(text)
            )
            n_links = len(self._link_pieces)
            self.lines.append(
                Line(text, link_chars, n_links, self._tags, self._open[-1])
            )
        self._pieces, self._link_pieces = [], []

    def start(self, name: str, attributes: str) -> None:
        is_block = name in _BLOCK_TAGS
        if is_block:
            self.end("p")
        if name in _SIBLING_CLOSED_TAGS and name in (
            self._open[-1].name,
            self._open[-1].block,
        ):
            self.end(name)
        if name in _VOID_TAGS or (
            not is_block and attributes.endswith(('"/', "'/", " /"))
        ):
            return

        parent = self._open[-1]
        classes, hints, is_hidden, is_main = _read_attributes(attributes)
        hints |= _BOILERPLATE_TAGS & {name}
        is_boilerplate = bool(hints - {"header"} if parent.article else hints)
        is_boilerplate &= not is_main and name not in ("html", "body", "main")
        container = parent.container
        if name in _CONTAINER_TAGS and not is_boilerplate:
            self.containers.append(_Container(container, name, classes.strip()))
            container, self._tags = len(self.containers) - 1, self._tags + 1
        is_hidden |= name in _NON_TEXT_TAGS or (is_boilerplate and not is_block)
        self._open_names[name] += 1
        self._open.append(
            Element(
                name=name,
                first_line=len(self.lines),
                is_furniture=is_boilerplate and is_block,
                is_hidden=parent.is_hidden or is_hidden,
                is_link=parent.is_link
                or (name == "a" and "href" in attributes.lower()),
                block=name if is_block else parent.block,
                container=container,
                in_main=parent.in_main or is_main or name in ("main", "article"),
                article=parent.article or (container if name == "article" else 0),
            )
        )

    def end(self, name: str) -> None:
        """Close the innermost open ``name`` element and its descendants; ``""`` closes them all."""
        if name in _BLOCK_TAGS:
            self.end_line()
        if name and not self._open_names[name]:
            return
        while len(self._open) > 1:
            if self._open[-1].name in _BLOCK_TAGS:
                self.end_line()
            closed = self._open.pop()
            self._open_names[closed.name] -= 1
            if closed.is_furniture:
                self.furniture.append((closed.first_line, len(self.lines)))
            elif closed.name in _CONTAINER_TAGS:
                self.containers[closed.container].lines = (
                    len(self.lines) - closed.first_line
                )
                self._tags += 1
            if closed.name == name:
                return


def _remove_boilerplate(
    lines: list[Line], boilerplate_spans: list[tuple[int, int]]
) -> list[Line]:
    """Drop boilerplate spans, except page wrappers with the title, article and most of the text."""
    cum_chars = list(accumulate((len(line.text) for line in lines), initial=0))
    cum_titles = list(
        accumulate((line.place.block == "h1" for line in lines), initial=0)
    )
    cum_paragraphs = list(
        accumulate((line.place.block == "p" for line in lines), initial=0)
    )
    cum_main_lines = list(accumulate((line.place.in_main for line in lines), initial=0))
    depth_deltas = [0] * (len(lines) + 1)
    for start, stop in boilerplate_spans:
        is_wrapper = (
            cum_titles[stop] > cum_titles[start]
            and cum_main_lines[stop] - cum_main_lines[start] == cum_main_lines[-1]
            and 2 * (cum_paragraphs[stop] - cum_paragraphs[start]) > cum_paragraphs[-1]
            and 2 * (cum_chars[stop] - cum_chars[start]) > cum_chars[-1]
        )
        depth_deltas[start] += not is_wrapper
        depth_deltas[stop] -= not is_wrapper
    return [line for line, depth in zip(lines, accumulate(depth_deltas)) if not depth]


def _group_containers(containers: list[_Container]) -> list[str]:
    """Return a group key for each container, based on its enclosing article or its tag and class.

    A single-line container is treated as a paragraph of its parent, unless it has a class and its
    parent is in the ``body`` group.
    """
    groups = ["body"]
    for index, container in enumerate(containers[1:], 1):
        parent_group = groups[container.outer]
        is_paragraph = container.lines == 1 and not (
            container.classes and parent_group == "body"
        )
        if container.name == "body" or parent_group.startswith("article"):
            groups.append(parent_group)
        elif container.name == "article":
            groups.append(f"article {index}")
        elif is_paragraph:
            groups.append(parent_group)
        else:
            is_anonymous = container.name in ("div", "td") and not container.classes
            groups.append(
                f"{container.name} {index if is_anonymous else container.classes}"
            )
    return groups


def extract_text_lines(page: str) -> list[Line]:
    """Extract a page's visible text blocks, excluding those marked up as boilerplate."""
    stripper, offset = _TagStripper(), 0
    for markup in _MARKUP.finditer(page):
        stripper.text(page[offset : markup.start()])
        offset = markup.end()
        _, slash, name, attributes = markup.groups()
        if slash:
            stripper.end(name.lower())
        elif name:
            stripper.start(name.lower(), attributes)
    stripper.text(page[offset:])
    stripper.end("")
    stripper.end_line()
    groups = _group_containers(stripper.containers)
    lines = _remove_boilerplate(stripper.lines, stripper.furniture)
    return [line._replace(family=groups[line.place.container]) for line in lines]
