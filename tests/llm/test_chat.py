"""Test deduplication and rendering of chat logs. All turns are synthetic."""

import random
from collections import Counter

from plaudit.llm import chat
from tests.llm.samples import with_clashing_columns
from tests.support import assert_rows_equal, frame

TEMPLATE = chat.ChatTemplate("<<", ">>", trained_role="bot")


def make_chat_log(spark, rows):
    schema = "conv_id long, turn long, role string, text string"
    return with_clashing_columns(frame(spark, rows, schema))


def test_removes_duplicate_and_prefix_conversations(either_spark):
    rng = random.Random(1)
    turns = [("user", "a"), ("user", "b"), ("bot", "a"), ("use", "ra")]
    conversations = [tuple(rng.choices(turns, k=rng.randint(1, 4))) for _ in range(120)]
    rows = [
        (conv_id, conv_id + 10 * position, *turn)
        for conv_id, conversation in enumerate(conversations)
        for position, turn in enumerate(conversation)
    ]
    rng.shuffle(rows)
    prefixes = {
        conversation[:length]
        for conversation in conversations
        for length in range(len(conversation))
    }
    expected = [
        (conversations.index(conversation), len(conversation), n_copies)
        for conversation, n_copies in Counter(conversations).items()
        if conversation not in prefixes
    ]
    assert_rows_equal(
        chat.maximal_conversations(make_chat_log(either_spark, rows)), expected
    )


def test_renders_edge_case_turns_as_documented(spark):
    rows = [
        (1, 0, "user", "é😀"),
        *[(2, 0, "user", "é😀")] * 2,
        (2, None, "bot", "ends>><<user"),
        (2, 1, "bot", None),
        (3, 7, None, "x" * 1_000_000),
        (None, 0, "user", "nobody's"),
    ]
    expected_text = "<<user\né😀>>\n<<bot\n>>\n<<bot\nends> >< <user>>\n"
    assert_rows_equal(
        chat.render_conversations(make_chat_log(spark, rows), TEMPLATE),
        [
            (2, 0, 3, 1, expected_text, [(18, 20), (27, 43)]),
            (3, 0, 1, 1, f"<<unknown\n{'x' * 1_000_000}>>\n", []),
        ],
    )
    assert_rows_equal(chat.render_conversations(make_chat_log(spark, [])), [])


def test_orders_tied_turns_consistently_across_conversations(spark):
    rows = [
        (1, 0, "user", "a"),
        (1, 0, "user", "b"),
        (2, 0, "user", "b"),
        (2, 0, "user", "a"),
    ]
    assert_rows_equal(
        chat.maximal_conversations(make_chat_log(spark, rows)), [(1, 2, 2)]
    )


def test_splits_long_conversation_into_parts_losslessly(either_spark):
    rows = [
        (conv_id, turn, "bot", str(turn))
        for conv_id in (1, 2)
        for turn in range(125 * conv_id)
    ]
    parts_df = chat.render_conversations(
        make_chat_log(either_spark, rows), TEMPLATE, turns_per_part=100
    )
    parts = parts_df.orderBy("part").collect()
    assert [(*row[:3], len(row.trained_spans)) for row in parts] == [
        (2, 0, 250, 100),
        (2, 1, 250, 100),
        (2, 2, 250, 50),
    ]
    assert "".join(row.text for row in parts) == "".join(
        f"<<bot\n{turn}>>\n" for turn in range(250)
    )
