from collections import Counter

from playledger.llm.quotes import format_conversations, link_replies
from tests.llm.support import with_conflicting_columns, prose, table

MESSAGES_SCHEMA = "conv_id long, turn long, role string, text string"


def test_splits_thread_into_reply_chains_and_strips_quotes(spark):
    # Synthetic email thread.
    texts = [
        "How do I sort a very long list? It must be stable.",
        "An unrelated notice.",
        "On Monday, Ann wrote:\r\n\r\n> HOW do I sort\r\n> a very long list?\r\n\r\n"
        "Merge it.\r\n```\r\n>>> merge()\r\n```",
        "That worked.\n\nBo wrote:\n> Ann wrote:\n"
        "> > How do I sort a very long list? It must be stable.\n>\n> Merge it.",
        "> It must be stable\nWhy?\n> Never said by anyone.\nAnd when?",
        "> A lost message.\n>> That worked!\nGlad to hear.",
    ]
    rows = [
        (1, turn, "user" if turn % 3 == 0 else "assistant", text)
        for turn, text in enumerate(texts)
    ]
    chains = (
        format_conversations(link_replies(table(spark, rows, MESSAGES_SCHEMA)))
        .orderBy("opening_turn")
        .collect()
    )
    assert [
        (row.answers_turn, [message.turn for message in row.messages]) for row in chains
    ] == [
        (None, [0, 2, 3, 5]),
        (None, [1]),
        (0, [4]),
    ]
    assert chains[0].text == (
        "<|user|>\nHow do I sort a very long list? It must be stable.<|end|>\n"
        "<|assistant|>\nMerge it.\n```\n>>> merge()\n```<|end|>\n"
        "<|user|>\nThat worked.<|end|>\n"
        "<|assistant|>\nGlad to hear.<|end|>\n"
    )
    assert chains[2].messages[0].body == "Why?\n\nAnd when?"


def test_handles_edge_case_messages(spark):
    # Synthetic messages.
    long_text = prose(1, 100_000)
    rows = [
        (1, 0, None, None),
        (1, 1, "a", ""),
        (1, 2, "a", "> Later."),
        (1, 3, "a", "Later.\n> Later."),
    ]
    rows += [
        (1, 4, "a", "Later."),
        (1, 4, "a", "Later."),
        (1, 4, "b", "Same turn."),
        (1, None, "b", "> later\nLast."),
    ]
    rows += [
        (2, 9, "a", "> Later."),
        (None, 0, "a", long_text),
        (None, 1, "b", f"> {long_text}\nLong."),
    ]
    linked_df = link_replies(
        with_conflicting_columns(
            table(spark, rows, MESSAGES_SCHEMA), "message", "body", "parent"
        )
    )
    actual = linked_df.select(
        "conv_id", "turn", "body", "parent_turn", "position"
    ).collect()
    assert Counter(actual) == Counter(
        [
            (1, 0, "", None, 0),
            (1, 1, "", None, 0),
            (1, 2, "", None, 0),
            (1, 3, "Later.", None, 0),
            (1, 4, "Later.", None, 0),
            (1, 4, "Same turn.", None, 0),
            (1, None, "Last.", 4, 1),
            (2, 9, "", None, 0),
            (None, 0, long_text, None, 0),
            (None, 1, "Long.", 0, 1),
        ]
    )
    assert "<|unknown|>\n<|end|>\n" in {
        row.text for row in format_conversations(linked_df).collect()
    }


def test_splits_long_chain_quoting_same_passage_into_parts(spark):
    rows = [(1, turn, "user", "> Thanks.\nThanks.") for turn in range(70)]
    parts = (
        format_conversations(link_replies(table(spark, rows, MESSAGES_SCHEMA)), 32)
        .orderBy("part")
        .collect()
    )
    assert [(row.opening_turn, row.part, row.answers_turn) for row in parts] == [
        (0, 0, None),
        (0, 1, 31),
        (0, 2, 63),
    ]
    assert [message.turn for row in parts for message in row.messages] == list(
        range(70)
    )


def test_empty_input(spark):
    assert (
        format_conversations(link_replies(table(spark, [], MESSAGES_SCHEMA))).collect()
        == []
    )
