"""A chat template and matching parser for round-trip validation of rendered turns."""

import re
from collections.abc import Iterator
from typing import NamedTuple


class Turn(NamedTuple):
    """A parsed turn. ``start`` and ``stop`` delimit its escaped text in the rendered string."""

    role: str
    text: str
    start: int
    stop: int


class _Field:
    """Parsing and escaping rules for a field that must not contain unescaped control strings.

    The escape character only escapes itself or the first character of a control string. Anywhere
    else it is treated as a literal, so most backslashes need no escaping.
    """

    def __init__(self, escape: str, *controls: str) -> None:
        self._escape = escape
        esc = re.escape(escape)
        control = "|".join(map(re.escape, controls))
        special = re.escape(
            "".join(sorted({escape, *(string[0] for string in controls)}))
        )
        self.pattern = (
            f"((?:[^{special}]++|{esc}[{special}]|(?!{control})[{special}])*+)"
        )
        self._escaped = re.compile(f"{esc}([{special}])")
        self._conflicting = re.compile(rf"(?={control}|{esc}(?:[{special}]|\Z))")
        self._special = re.compile(f"(?=[{special}])")

    def spellings(self, content: str) -> Iterator[str]:
        """Yield the content unchanged, then with obvious conflicts escaped, then fully escaped."""
        yield content
        yield self._conflicting.sub(lambda _: self._escape, content)
        yield self._special.sub(lambda _: self._escape, content)

    def unescape(self, escaped: str) -> str:
        return self._escaped.sub(r"\1", escaped)


class ChatTemplate:
    """Renders and parses newline-terminated ``opening role separator text closing`` turns."""

    def __init__(
        self,
        opening: str = "### ",
        separator: str = ": ",
        closing: str = "</turn>",
        escape: str = "\\",
    ) -> None:
        controls = (opening, separator, closing)
        if len(escape) != 1 or not all(controls) or escape in "".join(controls):
            raise ValueError(
                "Control strings must not be empty or hold the one escape character"
            )
        self._opening, self._separator, self._closing = controls
        self._role = _Field(escape, *controls)
        self._text = _Field(escape, opening, closing)
        # All quantifiers are possessive, so the parser never backtracks.
        self._turn = re.compile(
            f"{re.escape(opening)}{self._role.pattern}{re.escape(separator)}"
            f"{self._text.pattern}{re.escape(closing)}\n"
        )

    def _read(self, match: re.Match) -> Turn:
        return Turn(
            self._role.unescape(match[1]), self.unescape(match[2]), *match.span(2)
        )

    def unescape(self, escaped: str) -> str:
        """Recover a turn's original text from its escaped form."""
        return self._text.unescape(escaped)

    def parse(self, rendered: str) -> Iterator[Turn]:
        """Yield the turns in a rendered string. Raise ``ValueError`` on malformed input."""
        offset = 0
        while offset < len(rendered):
            if not (match := self._turn.match(rendered, offset)):
                raise ValueError(f"No well-formed turn starts at character {offset}")
            yield self._read(match)
            offset = match.end()

    def render(self, role: str, text: str) -> tuple[str, Turn]:
        """Return a turn in rendered and parsed form, increasing escaping until it round-trips."""
        for role_field, text_field in zip(
            self._role.spellings(role), self._text.spellings(text)
        ):
            rendered = f"{self._opening}{role_field}{self._separator}{text_field}{self._closing}\n"
            match = self._turn.fullmatch(rendered)
            if match and (turn := self._read(match))[:2] == (role, text):
                return rendered, turn
        raise ValueError("The template's control strings are ambiguous")
