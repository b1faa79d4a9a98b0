"""Format conversations for training with a loss mask, and compute digests of the output.

Turns are streamed through each task in order and emitted in *parts* of bounded size, so no row or
task has to hold an entire conversation. Nearly every conversation fits in a single part.
"""

import hashlib
from collections.abc import Collection, Iterable, Iterator
from itertools import groupby
from operator import itemgetter

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, call_function, coalesce, col, lit

from commitsift.frames import map_partition_rows
from commitsift.llm.chat_template import ChatTemplate
from commitsift.llm.texts import sanitize_text

PART_CHARACTERS = 1 << 20
TURNS_PER_SECTION = 1024

_PARTS_SCHEMA = (
    "conv_id bigint, section bigint, part int, text string, "
    "loss_spans array<struct<start: int, stop: int>>"
)
_DIGESTS_SCHEMA = (
    "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, "
    "formatted_chars bigint"
)


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    trained_roles: Collection[str] = ("assistant",),
    part_characters: int = PART_CHARACTERS,
    together: bool = False,
) -> DataFrame:
    """Render rows of ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored.

    Each turn is escaped until it round-trips through the parser. To reconstruct a conversation,
    concatenate ``text`` ordered by ``section`` and ``part``. Each range of 1,024 turn numbers is a
    section, which spreads very long conversations across tasks. A new part starts once the current
    one reaches ``part_characters``; turns are never split. ``loss_spans`` holds the code point
    offsets of each ``trained_roles`` text in the part. With ``together``, one task emits all parts
    of a conversation in order, so :func:`compute_conversation_digests` can skip its shuffle.

    Null roles and texts are treated as empty. Rows with a null ``conv_id`` form one conversation,
    null turn numbers sort last, ties are broken by role and then text, and duplicates are kept.
    """

    def build_parts(section: Iterable[tuple]) -> Iterator[tuple[str, list]]:
        rendered_turns, spans, size = [], [], 0
        for *_, role, text in section:
            rendered, turn = template.render(role, text)
            rendered_turns.append(rendered)
            if role in trained_roles:
                spans.append((size + turn.start, size + turn.stop))
            size += len(rendered)
            if size >= part_characters:
                yield "".join(rendered_turns), spans
                rendered_turns, spans, size = [], [], 0
        if rendered_turns:
            yield "".join(rendered_turns), spans

    def render_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        for key, section in groupby(rows, itemgetter(0, 1)):
            yield from (
                (*key, index, *part) for index, part in enumerate(build_parts(section))
            )

    turn_id = col("turn").cast("bigint")
    section = coalesce(
        call_function("div", turn_id, lit(TURNS_PER_SECTION)), lit(2**63 - 1)
    )
    sorted_turns = (
        turns.select(
            col("conv_id").cast("bigint"),
            section.alias("section"),
            turn_id,
            sanitize_text("role").alias("role"),
            sanitize_text("text").alias("text"),
        )
        .repartition(*(["conv_id"] if together else ["conv_id", "section"]))
        .sortWithinPartitions(
            "conv_id", "section", asc_nulls_last("turn"), "role", "text"
        )
    )
    return map_partition_rows(
        sorted_turns.drop("turn"), render_partition, _PARTS_SCHEMA
    )


def compute_conversation_digests(
    parts: DataFrame, template: ChatTemplate = ChatTemplate(), together: bool = False
) -> DataFrame:
    """Compute digests of formatted conversations using only their text and loss spans.

    Returns one row per ``conv_id`` with ``n_turns``, ``turns_sha256`` of the newline-terminated
    roles and texts, ``loss_chars`` and ``loss_sha256`` of the unescaped text in the loss spans, and
    ``formatted_chars``. SHA-256 is sequential, so one task streams all parts of a conversation.
    Set ``together`` if they come directly from :func:`format_conversations` with that option.
    """

    def hash_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        for conv_id, conv_parts in groupby(rows, itemgetter(0)):
            turns_hash = hashlib.sha256()
            loss_hash = hashlib.sha256()
            n_turns = loss_chars = formatted_chars = 0
            for _, text, spans in conv_parts:
                formatted_chars += len(text)
                for turn in template.parse(text):
                    n_turns += 1
                    turns_hash.update(f"{turn.role}\n{turn.text}\n".encode())
                for span in spans:
                    loss_text = template.unescape(text[span["start"] : span["stop"]])
                    loss_chars += len(loss_text)
                    loss_hash.update(loss_text.encode())
            loss_fields = loss_chars, loss_hash.hexdigest()
            yield conv_id, n_turns, turns_hash.hexdigest(), *loss_fields, formatted_chars

    if not together:
        parts = parts.repartition("conv_id").sortWithinPartitions(
            "conv_id", "section", "part"
        )
    return map_partition_rows(
        parts.select("conv_id", "text", "loss_spans"), hash_partition, _DIGESTS_SCHEMA
    )
