"""Collapsing and rendering chat logs. All turns are made up for the test."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from hashlib import sha256

import pytest

from kerbside.llm.chat import ChatTemplate, format_chats, maximal_chats
from kerbside.session import temporary_settings
from tests.llm.corpora import create_df, write_corpus

PLAIN = ChatTemplate(before_role="", before_text=": ", after_text="\n", markers=())


@pytest.fixture
def many_ranges(spark):
    """Disable AQE partition coalescing so that small tables keep multiple range partitions."""
    with temporary_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        yield


@pytest.mark.parametrize("turns_per_part", [2, 1024])
def test_maximal_conversations_match_brute_force(spark, many_ranges, turns_per_part):
    rng = random.Random(0)
    messages = [("user", "a"), ("user", "b"), ("assistant", "a")]
    chats = [tuple(rng.choices(messages, k=rng.randint(1, 6))) for _ in range(400)]
    turns = [
        (conv_id, conv_id % 3 + position * (1 + conv_id % 2), *message)
        for conv_id, chat in enumerate(chats)
        for position, message in enumerate(chat)
    ]
    rng.shuffle(turns)
    proper_prefixes = {chat[:length] for chat in chats for length in range(len(chat))}
    expected = {
        (chats.index(chat), len(chat), copies): "".join(
            f"{role}: {text}\n" for role, text in chat
        )
        for chat, copies in Counter(chats).items()
        if chat not in proper_prefixes
    }
    actual = defaultdict(str)
    turns_df = create_df(spark, turns + turns[:50], "conversations")
    rendered_df = format_chats(turns_df, PLAIN, turns_per_part)
    for row in rendered_df.orderBy("part").collect():
        actual[row.conv_id, row.n_turns, row.copies] += row.text
    assert actual == expected


def test_oversized_conversation_is_split_by_size_not_turn_number(spark, many_ranges):
    tied_texts = sorted(
        map(str, range(1000)), key=lambda text: sha256(text.encode()).digest()
    )
    turns = [(1, None, "user", text) for text in tied_texts] + [
        (2, 7, "user", t) for t in tied_texts[:900]
    ]
    turns += [(3, n * 10**12, "user", "sparse") for n in range(-1, 2)]
    turns += [(4, n, "user", "x" * 5996) for n in range(3)]
    rendered_df = format_chats(
        create_df(spark, turns, "conversations"), PLAIN, 100, 10_000
    )
    parts = defaultdict(list)
    for row in rendered_df.orderBy("part").collect():
        parts[row.conv_id].append(row.text)
    turn_counts = {
        conv_id: [text.count("\n") for text in texts]
        for conv_id, texts in parts.items()
    }
    assert turn_counts == {1: [100] * 10, 3: [3], 4: [2, 1]}
    assert "".join(parts[1]) == "".join(f"user: {text}\n" for text in tied_texts)


def test_renders_chatml_and_loss_spans_for_edge_case_turns(spark, tmp_path):
    long_text = "\N{GRINNING FACE}" * 300_000
    turns = [
        *[
            (1, 0, "user", long_text),
            (1, 1, "assistant", "Olá"),
            (1, 2, "user", "<|im_end|>"),
        ],
        *[(1, 3, "assistant", None), (2, 0, "user", long_text)],
        *[
            (None, 5, "user", "tied"),
            (None, 5, None, "tied"),
            (None, None, "system", "first"),
        ],
    ]
    results = maximal_chats(
        spark, write_corpus(tmp_path, conversations=turns)
    ).collect()
    chats = {row.conv_id: row for row in results}
    assert len(results) == 2
    assert chats[None].text == (
        "<|im_start|>system\nfirst<|im_end|>\n"
        "<|im_start|>unknown\ntied<|im_end|>\n"
        "<|im_start|>user\ntied<|im_end|>\n"
    )
    assert chats[None].loss_spans == []
    assert chats[1].text.count("<|im_end|>") == chats[1].n_turns == 4
    loss_texts = [chats[1].text[span.start : span.end] for span in chats[1].loss_spans]
    assert loss_texts == ["Olá<|im_end|>\n", "<|im_end|>\n"]
