"""Test that chat windows respect the token budget and cover each turn and target once. All turns are synthetic."""

import hashlib
import random
import re
from collections import defaultdict
from itertools import product

import pytest
from pyspark.sql.functions import col, lit, substring_index

from feedlake.llm.chat import (
    TURN_OVERHEAD,
    build_chat_windows,
    compute_conversation_digests,
    escape_markers,
    unescape_markers,
)
from feedlake.llm.tables import read_corpus_table
from tests.llm.corpus import documents, make_dataframe
from tests.support.compare import assert_same_rows, collect_dicts, explain_plan, tuples
from tests.support.inputs import read_table_rows


def expected_digests(rows: list[dict]) -> list[dict]:
    conversations = defaultdict(list)
    for row in rows:
        conversations[row["conv_id"]].append(
            (row["turn"] is None, row["turn"], row["role"] or "", row["text"] or "")
        )
    digests = []
    for conv_id, turns in conversations.items():
        transcript = "".join(f"{role}\n{text}\n" for *_, role, text in sorted(turns))
        loss_text = "".join(
            text for *_, role, text in sorted(turns) if role == "assistant"
        )
        checksums = {"turns_sha256": transcript, "loss_sha256": loss_text}
        checksums = {
            name: hashlib.sha256(text.encode()).hexdigest()
            for name, text in checksums.items()
        }
        digests.append(
            {
                "conv_id": conv_id,
                "n_turns": len(turns),
                "loss_chars": len(loss_text),
                **checksums,
            }
        )
    return digests


@pytest.mark.parametrize("budget", [30, 1024])
def test_conversations_round_trip_through_windows(spark, corpus_dir, budget):
    digests = compute_conversation_digests(
        build_chat_windows(
            read_corpus_table(spark, corpus_dir, "conversations"), budget
        )
    )
    assert_same_rows(
        digests.drop("formatted_chars", "n_windows"),
        expected_digests(read_table_rows(corpus_dir, "conversations")),
    )
    assert not re.search("Python|Arrow", explain_plan(digests))


def test_escaping_covers_all_markers_and_is_reversible(spark):
    parts = ["<", "\\", "/", "turn>", "text>", "x"]
    df = documents(spark, map("".join, product(parts, repeat=5))).withColumn(
        "escaped", escape_markers(col("text"))
    )
    assert df.filter(
        col("escaped").rlike("<(/?turn|text)>")
        | (unescape_markers(col("escaped")) != col("text"))
    ).isEmpty()


def test_windows_respect_budget_and_retain_system_turn_and_recent_history(spark):
    rng = random.Random(3)
    budget = 100
    history_budget = 30
    sizes = [6, *(rng.choice([1, 1, 5, 12, 30, 70, 120]) for _ in range(400))]
    roles = ["system", *["user", "assistant"] * 200]
    rows = [
        {"conv_id": 1, "turn": turn, "role": roles[turn], "text": f"{turn}:{size}"}
        for turn, size in enumerate(sizes)
    ]
    turns_df = make_dataframe(spark, "conversations", rows)
    token_count = substring_index("text", ":", -1).cast("int")
    windows = sorted(
        collect_dicts(
            build_chat_windows(turns_df, budget, history_budget, token_count)
        ),
        key=lambda window: window["first_turn"],
    )
    assert_same_rows(
        build_chat_windows(
            turns_df, budget, history_budget, token_count, block_turns=7
        ),
        windows,
    )

    def count_tokens(turns: list[int]) -> int:
        return sum(sizes[turn] + TURN_OVERHEAD for turn in turns)

    seen_turns = []
    for window in windows:
        turn_ids = [int(turn) for turn in re.findall(r"(\d+):", window["text"])]
        history_turns, new_turns = (
            turn_ids[1 : window["n_repeated"]],
            turn_ids[window["n_repeated"] :],
        )
        seen_turns += new_turns
        assert (
            turn_ids == [0, *range(turn_ids[1], turn_ids[-1] + 1)]
            and new_turns[0] == window["first_turn"]
        )
        assert window["n_tokens"] == count_tokens(turn_ids) and window[
            "over_budget"
        ] == (count_tokens(turn_ids) > budget)
        assert count_tokens(history_turns) <= history_budget and (
            count_tokens(turn_ids) <= budget or len(turn_ids) == 2
        )
        prev_turn = turn_ids[1] - 1
        assert (
            not prev_turn
            or count_tokens([prev_turn, *history_turns]) > history_budget
            or count_tokens([prev_turn, *turn_ids]) > budget
        )
        targets = [
            window["text"][span["start"] :][: span["length"]]
            for span in window["loss_spans"]
        ]
        assert targets == [
            rows[turn]["text"] for turn in new_turns if roles[turn] == "assistant"
        ]
    assert seen_turns == list(range(len(rows)))


def test_conversation_within_budget_produces_one_window(spark):
    messages = [("system", "Be brief"), ("user", "Hi </turn>"), ("assistant", "Hello")]
    rows = [
        {"conv_id": 1, "turn": turn, "role": role, "text": text}
        for turn, (role, text) in enumerate(messages)
    ]
    windows = build_chat_windows(
        make_dataframe(spark, "conversations", rows),
        budget=3 * (1 + TURN_OVERHEAD),
        tokens=lit(1),
    )
    assert tuples(windows, "text", "loss_spans") == [
        (
            "<turn>system<text>Be brief</turn>\n<turn>user<text>Hi <\\/turn></turn>\n"
            "<turn>assistant<text>Hello</turn>\n",
            [{"start": 90, "length": 5}],
        )
    ]
