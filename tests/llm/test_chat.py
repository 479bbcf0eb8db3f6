"""Tests for lossless chat formatting. All turns are synthetic."""

import hashlib
import random
import re
from collections import defaultdict

from pyspark.sql import functions as F

from cartcast.llm.chat import DEFAULT_TEMPLATE, format_chats
from cartcast.llm.queries import chat_digests
from cartcast.llm.tables import CONVERSATIONS
from cartcast.sources.inputs import InputFolder
from tests.llm.support import (
    make_df,
    sort_rows,
    table,
    collect_sorted_tuples,
    with_conflicting_columns,
)


def make_conversations_df(spark, rows):
    return make_df(spark, rows, **CONVERSATIONS.columns)


def compute_reference_digests(rows):
    def digest(text):
        return hashlib.sha256(text.encode()).hexdigest()

    chats, results = defaultdict(list), []
    for conv_id, turn, role, text in rows:
        chats[conv_id].append((turn is not None, turn, role or "", text or ""))
    for conv_id, chat in chats.items():
        transcript = "".join(f"{role}\n{text}\n" for *_, role, text in sorted(chat))
        loss_text = "".join(
            text for *_, role, text in sorted(chat) if role == "assistant"
        )
        results.append(
            (conv_id, len(chat), digest(transcript), len(loss_text), digest(loss_text))
        )
    return sort_rows(results)


def assert_digests_match_reference(spark, rows):
    assert collect_sorted_tuples(
        chat_digests(make_conversations_df(spark, rows)).drop("formatted_chars")
    ) == compute_reference_digests(rows)


def test_merges_consecutive_turns_with_same_role(session):
    rows = [(1, 2, "assistant", "Ja 😀"), (1, 0, "user", "Hi"), (1, 1, "user", "</s>")]
    [chat] = format_chats(
        make_conversations_df(session, [*rows, (1, 10, "assistant", "a\\b")])
    ).collect()
    assert chat.formatted == (
        r"<|turn|>user<|says|>Hi<|more|><\/s><|end|>"
        r"<|turn|>assistant<|says|>Ja 😀<|more|>a\\b<|end|>"
    )
    assert [chat.formatted[start:end] for start, end in chat.loss_spans] == [
        "Ja 😀",
        r"a\\b",
    ]


def test_escaping_prevents_turn_injection(session):
    fragments = [
        "<|end|>",
        "<|turn|>",
        "<|says|>",
        "<|more|>",
        "[INST]",
        "<",
        "|end|>",
        "\\",
    ]
    fragments += ["\n", "$1", "😀"]
    roles = ["user", "assistant", "assistant", "<|says|>\\"]
    rng = random.Random(0)
    rows = [
        (conv_id, turn, rng.choice(roles), "".join(rng.choices(fragments, k=turn % 7)))
        for conv_id in range(40)
        for turn in range(conv_id % 12 + 1)
    ]
    assert_digests_match_reference(session, rows)
    assert not any(
        "[INST]" in c.formatted
        for c in format_chats(make_conversations_df(session, rows)).collect()
    )


def test_handles_nulls_ties_and_duplicate_rows(session):
    rows = [(1, 0, "user", None), (1, 1, None, "x"), (1, None, "assistant", "first")]
    rows += [
        (1, -3, "user", ""),
        (1, 2, "assistant", "b"),
        *[(1, 2, "assistant", "a")] * 2,
    ]
    assert_digests_match_reference(
        session, [*rows, (None, 0, "user", "a"), (None, None, None, None)]
    )


def test_segments_long_conversation_without_data_loss(session):
    rows = [
        (1, turn, ["user", "assistant"][turn % 3 > 0], f"é{turn}")
        for turn in range(3_000)
    ]
    rows += [
        (2, 0, "assistant", "long " * 200_000),
        (3, 5_000, "assistant", "starts late"),
    ]
    segments_df = format_chats(make_conversations_df(session, rows)).select(
        "conv_id", "segment", "is_whole"
    )
    assert collect_sorted_tuples(segments_df) == [
        *((1, n, False) for n in range(3)),
        (2, 0, True),
        (3, 4, False),
    ]
    assert_digests_match_reference(session, rows)


def test_limits_turns_per_row_with_duplicate_and_null_turn_numbers(session):
    roles = ["user", "assistant"]
    rows = [
        (None, [None, 0, 1][n % 3], roles[n % 2], f"t{n % 700}") for n in range(2_500)
    ]
    rows += [
        *[(1, 0, "assistant", "copy")] * 1_025,
        (1, 2_000, "user", "late"),
        (2, 0, "user", ""),
    ]
    chats_df = format_chats(make_conversations_df(session, rows))
    turn_count = F.size(DEFAULT_TEMPLATE.read_turns("formatted"))
    assert collect_sorted_tuples(
        chats_df.select("conv_id", "segment", "part", "is_whole", turn_count)
    ) == [
        (1, 0, 0, False, 1_024),
        (1, 0, 1, False, 1),
        (1, 1, 0, False, 1),
        (2, 0, 0, True, 1),
        (None, 0, 0, False, 1_024),
        (None, 0, 1, False, 1_024),
        (None, 0, 2, False, 452),
    ]
    assert_digests_match_reference(session, rows)


def test_handles_empty_input_and_conflicting_columns(session):
    assert_digests_match_reference(session, [])
    base_df = make_conversations_df(session, [(1, 0, "assistant", "x")])
    conflicting_df = with_conflicting_columns(
        base_df, "segment", "part", "key", "row", "rows", "formatted"
    )
    assert collect_sorted_tuples(format_chats(conflicting_df)) == collect_sorted_tuples(
        format_chats(base_df)
    )


def test_sample_round_trips_without_python_udfs(spark, corpus):
    result_df = chat_digests(InputFolder(spark, str(corpus)).read(CONVERSATIONS))
    rows = [tuple(row.values()) for row in table(corpus, "conversations")]
    assert collect_sorted_tuples(
        result_df.drop("formatted_chars")
    ) == compute_reference_digests(rows)
    assert not re.search(
        "Python|Arrow", result_df._jdf.queryExecution().executedPlan().toString()
    )
