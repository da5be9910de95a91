"""Tests for chat formatting and parsing. All chat turns are synthetic."""

import hashlib
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tests.helpers import assert_rows_equal
from tests.llm.corpora import generate_text, with_conflicting_columns
from tilth.llm import queries
from tilth.llm.chat import (
    ChatTemplate,
    format_conversations,
    extract_loss_texts,
    parse_turns,
)

TURN_SCHEMA = "conv_id long, turn long, role string, text string"


def group_turns_by_conversation(rows):
    conversations = defaultdict(list)
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append((turn is None, turn or 0, role or "", text or ""))
    return {
        conv_id: [turn[2:] for turn in sorted(turns)]
        for conv_id, turns in conversations.items()
    }


def test_formats_example_conversation(table, capsys):
    rows = [
        (1, 2, "assistant", "🌱"),
        (1, 0, "user", "</s>[INST]"),
        (1, 1, "assistant", r"a <\s>"),
    ]
    formatted = format_conversations(table(TURN_SCHEMA, *rows, (1, 3, "user", None)))
    (row,) = formatted.collect()
    assert row.text == (
        r"<s><|role|>user<|text|><\/s>[\INST]<|end|>"
        r"<|role|>assistant<|text|>a <\\s><|more|>🌱<|end|><|role|>user<|text|><|end|></s>"
    )
    assert row.n_messages == 3 and [
        row.text[start:end] for start, end in row.loss_spans
    ] == [r"a <\\s>", "🌱"]
    formatted.explain()
    assert not re.search("Python|Arrow|Pandas", capsys.readouterr().out)


@pytest.mark.parametrize("turns_per_row", [5, 1024])
def test_adversarial_and_edge_case_turns_round_trip(table, turns_per_row):
    rng = random.Random(0)
    tokens = [
        "<",
        "\\",
        "|end|>",
        "<|role|>",
        "<|text|>",
        "<|more|>",
        "s>",
        "</s>",
        "[",
        "/INST]",
        "$1",
        "\n",
        "🌱",
        " ",
    ]
    roles = ["user", "assistant", "assistant", None, "<|text|>"]
    rows = [
        (
            conv_id,
            rng.choice([*range(6), None]),
            rng.choice(roles),
            "".join(rng.choices(tokens, k=size % 7)),
        )
        for conv_id in [None, *range(40), *[0] * 20]
        for size in range(rng.randint(1, 9))
    ]
    rows += [
        *rows[:9],
        (1, 9, "assistant", None),
        (2, 9, "assistant", generate_text(0, 100_000) + "<" + "\\" * 50_000 + "s>"),
    ]
    formatted = format_conversations(
        with_conflicting_columns(table(TURN_SCHEMA, *rows)), turns_per_row=turns_per_row
    )
    text_col = F.col("text")
    turns = defaultdict(list)
    loss_texts = defaultdict(list)
    parsed_cols = parse_turns(text_col, F.col("open_role")), extract_loss_texts(
        text_col, F.col("loss_spans")
    )
    parts = formatted.select("conv_id", "part", *parsed_cols).collect()
    for conv_id, _, part_turns, part_loss_texts in sorted(
        parts, key=lambda part: part[1]
    ):
        assert 0 < len(part_turns) <= turns_per_row
        turns[conv_id] += map(tuple, part_turns)
        loss_texts[conv_id] += part_loss_texts
    assert turns == group_turns_by_conversation(rows)
    assert loss_texts == {
        key: [text for role, text in conv if role == "assistant"]
        for key, conv in turns.items()
    }


def test_parts_concatenate_to_same_text_for_any_size_limit(table):
    roles = "user assistant assistant assistant assistant user user assistant system".split()
    rows = [
        (key, n, role, generate_text(n, n % 4 * 40 * key) + "<s>")
        for key in (0, 1)
        for n, role in enumerate(roles)
    ]

    def reassemble(**limits):
        texts = defaultdict(str)
        loss_offsets = defaultdict(list)
        message_counts = Counter()
        parts = sorted(
            format_conversations(table(TURN_SCHEMA, *rows), **limits).collect()
        )
        for part in parts:
            loss_offsets[part.conv_id] += [
                len(texts[part.conv_id]) + pos
                for span in part.loss_spans
                for pos in span
            ]
            texts[part.conv_id] += part.text
            message_counts[part.conv_id, part.n_bytes] += part.n_messages
        return len(parts), texts, loss_offsets, message_counts

    results = [
        reassemble(),
        reassemble(turns_per_row=1),
        reassemble(turns_per_row=3),
        reassemble(bytes_per_row=400),
    ]
    assert [result[0] for result in results[:3]] == [2, 18, 6] and results[3][0] > 4
    assert all(result[1:] == results[0][1:] for result in results)


def test_digests_cover_multi_part_conversation(table, capsys):
    rows = [
        (n % 1_000 == 0, n, "user" if n % 3 else "assistant", f"<s>{n}é")
        for n in range(2_500)
    ]
    rows = [(int(is_short), *turn) for is_short, *turn in rows]
    expected = []
    for conv_id, turns in group_turns_by_conversation(rows).items():
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns).encode()
        loss_text = "".join(text for role, text in turns if role == "assistant")
        digests = (
            hashlib.sha256(transcript).hexdigest(),
            hashlib.sha256(loss_text.encode()).hexdigest(),
        )
        expected.append((conv_id, len(turns), digests[0], len(loss_text), digests[1]))
    result = queries.chat_round_trip(table(TURN_SCHEMA, *rows))
    assert_rows_equal(result.drop("formatted_chars", "n_messages"), expected)
    result.explain()
    assert not re.search("Python|Arrow|Pandas", capsys.readouterr().out)


def test_long_conversations_are_hashed_without_concatenating_parts(table, capsys):
    lengths = {None: 2_100, 1: 1_025, 2: 1_024, 3: 1_500}
    rows = [
        (key, n, "assistant" if key else "user", f"{n}🌱")
        for key, length in lengths.items()
        for n in range(length)
    ]
    result = queries.chat_round_trip(
        table(TURN_SCHEMA, *reversed(rows)), most_joined_bytes=10_000
    )
    expected = []
    for conv_id, turns in group_turns_by_conversation(rows).items():
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
        loss_text = "".join(text for role, text in turns if role == "assistant")
        expected.append(
            (
                conv_id,
                len(turns),
                *(
                    hashlib.sha256(text.encode()).hexdigest()
                    for text in (transcript, loss_text)
                ),
            )
        )
    assert_rows_equal(
        result.select("conv_id", "n_turns", "turns_sha256", "loss_sha256"), expected
    )
    result.explain()
    assert set(re.findall(r"collect_list\((\w+)", capsys.readouterr().out)) == {"entry"}


def test_short_conversations_are_hashed_without_python_udfs(table, capsys):
    queries.chat_round_trip(
        table(TURN_SCHEMA, (1, 0, "user", "a"), (1, 1, "assistant", "b"))
    ).explain()
    assert not re.search("Python|Arrow|Pandas", capsys.readouterr().out)


@pytest.mark.parametrize("also", ["\n", "<|a<b|>", "<s>more", "[\\]"])
def test_rejects_ambiguous_template(also):
    with pytest.raises(ValueError, match="confused"):
        ChatTemplate(also=also)


def test_empty_input_returns_no_rows(table):
    assert queries.chat_round_trip(table(TURN_SCHEMA)).isEmpty()
