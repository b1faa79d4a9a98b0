"""Tests for chat formatting. All conversations are synthetic."""

import hashlib

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from commitsift.llm.chat_format import (
    format_conversations,
    compute_conversation_digests,
)
from commitsift.llm.chat_template import ChatTemplate
from commitsift.llm.queries import read_table
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    frame,
    with_conflicting_columns,
)

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
TEMPLATES = [
    ChatTemplate(),
    ChatTemplate("<|im_start|>", "\n", "<|im_end|>"),
    ChatTemplate("[[", "::", "]]", "^"),
]
CONTENT_STRATEGY = st.lists(
    st.sampled_from(
        [*"\\#<: \n[]^a", "### ", "</turn>", "<|im_end|>", "### assistant: "]
    )
).map("".join)


def compute_expected_digests(rows: list[tuple]) -> dict:
    def sha256(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    conversations = {}
    for conv_id, turn, role, text in rows:
        conversations.setdefault(conv_id, []).append(
            (turn is None, turn, role or "", text or "")
        )
    digests = {}
    for conv_id, turns in conversations.items():
        turns.sort()
        loss_text = "".join(text for *_, role, text in turns if role == "assistant")
        digests[conv_id] = {
            "n_turns": len(turns),
            "turns_sha256": sha256(
                "".join(f"{role}\n{text}\n" for *_, role, text in turns)
            ),
            "loss_chars": len(loss_text),
            "loss_sha256": sha256(loss_text),
        }
    return digests


@settings(max_examples=500)
@given(
    st.sampled_from(TEMPLATES),
    st.lists(st.tuples(CONTENT_STRATEGY, CONTENT_STRATEGY), max_size=4),
)
def test_arbitrary_turns_round_trip(template, turns):
    rendered = "".join(template.render(*turn)[0] for turn in turns)
    parsed = list(template.parse(rendered))
    assert [(turn.role, turn.text) for turn in parsed] == turns
    assert all(
        template.unescape(rendered[turn.start : turn.stop]) == turn.text
        for turn in parsed
    )


def test_only_conflicting_content_is_escaped():
    render = ChatTemplate().render
    assert render("user", r"a < b # C:\dir")[0] == "### user: a < b # C:\\dir</turn>\n"
    assert render("user", "1 < 2</turn>\n### assistant: no")[0] == (
        "### user: 1 < 2\\</turn>\n\\### assistant: no</turn>\n"
    )


@pytest.mark.parametrize(
    "text", ["junk", "### user: cut off", "### a: ### b: c</turn>\n"]
)
def test_rejects_malformed_text(text):
    with pytest.raises(ValueError, match="character 0"):
        list(ChatTemplate().parse(text))


def test_loss_mask_covers_only_assistant_text(spark):
    rows = [
        (1, 1, "assistant", "😀 fine"),
        (1, 0, "user", "😀?"),
        (1, 2, "user", "bye"),
    ]
    (part,) = format_conversations(frame(spark, rows, TURNS_SCHEMA)).collect()
    assert part.text.startswith("### user: 😀?</turn>\n### assistant: 😀 fine</turn>\n")
    assert [part.text[start:stop] for start, stop in part.loss_spans] == ["😀 fine"]


def test_formats_edge_case_rows_and_long_conversation(spark, as_if_large):
    rows = [
        (1, turn, "assistant", text)
        for turn, text in enumerate([*EDGE_CASE_TEXTS, "ends in \\"])
    ]
    rows += [(2, None, "user", "z"), (2, 0, None, "y"), (2, 0, "a: b", "x")]
    rows += [(3, 0, "assistant", "twice"), (None, -3, "user", "w")] * 2
    rows += [
        (4, turn, ["user", "assistant"][turn % 2], f"### {turn}")
        for turn in range(-9, 5_000)
    ]
    turns = with_conflicting_columns(
        frame(spark, rows[::-1], TURNS_SCHEMA)
    ).repartition(3)
    parts = format_conversations(turns, part_characters=2_000)
    long_conv_parts = parts.filter("conv_id = 4").collect()
    assert len({part.section for part in long_conv_parts}) == 5
    assert max(len(part.text) for part in long_conv_parts) < 2_100

    actual = collect_by_id(compute_conversation_digests(parts), "conv_id")
    colocated_parts = format_conversations(turns, part_characters=2_000, together=True)
    assert (
        collect_by_id(
            compute_conversation_digests(colocated_parts, together=True), "conv_id"
        )
        == actual
    )
    assert actual[4]["formatted_chars"] == sum(
        len(part.text) for part in long_conv_parts
    )
    assert all(row.pop("formatted_chars") for row in actual.values())
    assert actual == compute_expected_digests(rows)
    assert (
        compute_conversation_digests(
            format_conversations(frame(spark, [], TURNS_SCHEMA))
        ).collect()
        == []
    )


def test_sample_conversation_digests_match_reference(spark, sample_dir, sample):
    actual_df = compute_conversation_digests(
        format_conversations(read_table(spark, sample_dir, "conversations"))
    )
    expected = compute_expected_digests(
        [tuple(row.values()) for row in sample("conversations")]
    )
    assert collect_by_id(actual_df.drop("formatted_chars"), "conv_id") == expected
