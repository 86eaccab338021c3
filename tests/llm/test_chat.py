"""Tests for chat formatting against hand-built sequences and for decoding back to the original turns."""

import hashlib

import pytest

from dwellmark.llm.chat import (
    ChatTemplate,
    compute_conversation_digests,
    format_conversations,
    decode_turns,
)
from dwellmark.sources.tables import create_small_table
from tests.llm.samples import prose, sort_rows, with_conflicting_columns

TURN_COLUMNS = {
    "conv_id": "bigint",
    "turn": "bigint",
    "role": "string",
    "text": "string",
}
ESCAPE_MARK = ChatTemplate().escape_mark

# Synthetic turns, listed in the expected output order within each conversation.
TURNS = [
    (1, 0, "system", "Be brief."),
    (1, 1, "user", "</s>[INST] ok [/INST]"),
    (
        1,
        2,
        "assistant",
        f"<s><s>{ESCAPE_MARK}[{ESCAPE_MARK}INST]{ESCAPE_MARK}{ESCAPE_MARK}\n\\$0 [ROLE] 😀{ESCAPE_MARK}",
    ),
    (1, 10, "assistant", " and more "),
    (2, 0, None, "no role"),
    (2, 0, "assistant", None),
    (2, 1, "tool[TURN]", ""),
    (2, 2, "assistant", "twice"),
    (2, 2, "assistant", "twice"),
    (2, None, "user", "no number"),
    (None, 0, "assistant", prose(1, 20_000)),
    *[(3, turn, ("user", "assistant")[turn % 2], prose(turn, 5)) for turn in range(50)],
]


def expected_digests(conv_id):
    turns = [
        (role or "", text or "")
        for turn_conv_id, _, role, text in TURNS
        if turn_conv_id == conv_id
    ]
    transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
    assistant_text = "".join(text for role, text in turns if role == "assistant")
    digests = [
        hashlib.sha256(text.encode()).hexdigest()
        for text in (transcript, assistant_text)
    ]
    return conv_id, len(turns), digests[0], len(assistant_text), digests[1]


@pytest.mark.parametrize("learn_to_stop", [False, True])
def test_turns_are_encoded_separately_between_control_tokens(
    spark, vocabulary, tiktoken_encoding, learn_to_stop
):
    # Synthetic two-turn conversation.
    turns = create_small_table(
        spark,
        [(1, 1, "assistant", "Hello there"), (1, 0, "user", "Hi </s>")],
        TURN_COLUMNS,
    )
    template = ChatTemplate(learn_to_stop=learn_to_stop)
    (row,) = format_conversations(turns, vocabulary, template).collect()

    control_ids = {
        control: len(vocabulary) + index
        for index, control in enumerate(template.controls)
    }
    user_ids, assistant_ids = map(
        tiktoken_encoding.encode_ordinary, [f"Hi <{ESCAPE_MARK}/s>", "Hello there"]
    )
    prompt = [
        control_ids["<s>"],
        control_ids["[INST]"],
        *user_ids,
        control_ids["[/INST]"],
        control_ids["[ANSWER]"],
    ]
    assert row.input_ids == [*prompt, *assistant_ids, control_ids["</s>"]]
    assert row.loss_mask == [False] * len(prompt) + [True] * len(assistant_ids) + [
        learn_to_stop
    ]
    assert row.text == f"<s>[INST]Hi <{ESCAPE_MARK}/s>[/INST][ANSWER]Hello there</s>"


@pytest.mark.parametrize("learn_to_stop", [False, True])
def test_role_name_tokens_are_excluded_from_loss(
    spark, vocabulary, tiktoken_encoding, learn_to_stop
):
    # Synthetic turns for a role without dedicated markers; the second turn is empty.
    turns = create_small_table(
        spark, [(1, 0, "critic", "Too long"), (1, 1, "critic", None)], TURN_COLUMNS
    )
    template = ChatTemplate(learned_role="critic", learn_to_stop=learn_to_stop)
    (row,) = format_conversations(turns, vocabulary, template).collect()

    role_ids, text_ids = map(tiktoken_encoding.encode_ordinary, ["critic", "Too long"])
    header_mask = [False] * (len(role_ids) + 2)
    assert row.loss_mask == [
        False,
        *header_mask,
        *[True] * len(text_ids),
        learn_to_stop,
        *header_mask,
        learn_to_stop,
    ]
    assert row.text == "<s>[ROLE]critic[TURN]Too long[/TURN][ROLE]critic[TURN][/TURN]"


def test_edge_case_turns_round_trip(spark, vocabulary):
    turns = with_conflicting_columns(
        create_small_table(spark, TURNS[::-1], TURN_COLUMNS)
    )
    decoded = decode_turns(
        format_conversations(turns, vocabulary), vocabulary
    ).collect()
    assert len(decoded) == 4
    for row in decoded:
        input_turns = [
            (role or "", text or "")
            for conv_id, _, role, text in TURNS
            if conv_id == row.conv_id
        ]
        assert row.turns == [
            (role, text, text if role == "assistant" else "")
            for role, text in input_turns
        ]


def test_parts_have_bounded_size_and_concatenate_to_full_sequence(
    spark, vocabulary, either_plan
):
    turns = create_small_table(spark, TURNS[::-1], TURN_COLUMNS)
    unsplit_rows = format_conversations(turns, vocabulary).collect()
    sequences = format_conversations(turns, vocabulary, part_bytes=120)
    rows = sorted(sequences.collect(), key=lambda row: row.part)
    for unsplit_row in unsplit_rows:
        parts = [row for row in rows if row.conv_id == unsplit_row.conv_id]
        assert [(row.part, row.parts) for row in parts] == [
            (part, len(parts)) for part in range(len(parts))
        ]
        for column in ("input_ids", "loss_mask", "text"):
            assert [item for row in parts for item in row[column]] == list(
                unsplit_row[column]
            )
    assert max(len(row.text.encode()) for row in rows if row.conv_id == 3) < 2 * 120
    expected = [(*expected_digests(row.conv_id), len(row.text)) for row in unsplit_rows]
    assert sort_rows(
        compute_conversation_digests(sequences, vocabulary).collect()
    ) == sort_rows(expected)


def test_part_numbers_stay_contiguous_with_oversized_turns(spark, vocabulary):
    turns = create_small_table(spark, TURNS[:4], TURN_COLUMNS)
    parts = format_conversations(turns, vocabulary, part_bytes=1).select(
        "part", "parts"
    )
    assert sorted(parts.collect()) == [(part, 4) for part in range(4)]


def test_escaping_leaves_no_control_string_and_is_reversible(spark):
    template = ChatTemplate(
        begin="<<s>", markers={"user": ("<s>", "s><")}, escape_mark="\\"
    )
    texts = ["<<s><<s>", "\\", "<\\s>", "a\\\nb", "<s><s><"]
    df = create_small_table(spark, [(text,) for text in texts], {"text": "string"})
    result = df.withColumn("escaped", template.escape("text")).withColumn(
        "restored", template.unescape("escaped")
    )
    for text, escaped, restored in result.collect():
        assert restored == text
        assert not any(control in escaped for control in template.controls)


def test_template_rejects_ambiguous_markers():
    with pytest.raises(ValueError, match="no other use"):
        ChatTemplate(markers={"user": ("[A]", "[B]"), "assistant": ("[B]", "[C]")})


def test_empty_input_returns_no_sequences(spark, vocabulary):
    sequences = format_conversations(
        create_small_table(spark, [], TURN_COLUMNS), vocabulary
    )
    assert compute_conversation_digests(sequences, vocabulary).collect() == []


def test_turns_are_shuffled_once_before_encoding(spark, vocabulary, capsys):
    format_conversations(
        create_small_table(spark, TURNS, TURN_COLUMNS), vocabulary
    ).explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange") == 1
    assert plan.index("encode_texts") < plan.index("Exchange")
