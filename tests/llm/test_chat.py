"""Tests for reply-tree branch selection and lossless chat template round trips. All turns are synthetic."""

from __future__ import annotations

import hashlib
import random
from fractions import Fraction
from itertools import groupby

from millwright.llm.chat import (
    CONTROL_STRINGS,
    format_conversations,
    parse_turns,
    with_audit_columns,
)
from millwright.llm.queries import formatted_conversations
from millwright.llm.reply_trees import select_top_branches, turns_to_messages
from millwright.llm.tables import CONVERSATIONS, read_corpus_table
from tests.support import assert_same_rows, make_df, run_statement

MESSAGES_SCHEMA = "conv_id long, message_id long, parent_id long, role string, text string, score double, node string"
TURNS_SCHEMA = "conv_id long, turn long, role string, text string, message_id string"
BRANCHES_SCHEMA = (
    "conv_id long, branch int, branch_score double, turn long, role string, text string"
)


def test_top_branches_match_brute_force(spark):
    rng = random.Random(0)
    rows, expected = [], []
    for conv_id in (None, 1, 2, 3):
        parents = {node: rng.randrange(max(0, node - 3), node) for node in range(1, 20)}
        scores = [rng.randrange(2) for _ in range(20)]
        rows += [
            (conv_id, node, parents.get(node), "user", "", scores[node], "junk")
            for node in range(20)
        ]
        paths = [[leaf] for leaf in range(20) if leaf not in parents.values()]
        for path in paths:
            while path[0]:
                path.insert(0, parents[path[0]])
        paths.sort(
            key=lambda path: (
                -Fraction(sum(scores[node] for node in path), len(path)),
                -len(path),
                path[-1],
            )
        )
        top_paths = paths if conv_id is None else paths[:3]
        expected += [
            (conv_id, rank, *step)
            for rank, path in enumerate(top_paths, 1)
            for step in enumerate(path)
        ]
    branches_df = select_top_branches(make_df(spark, MESSAGES_SCHEMA, rows), top=3)
    assert_same_rows(
        branches_df.select("conv_id", "branch", "turn", "message_id").collect(),
        expected,
    )


def test_treats_orphans_as_roots_and_drops_cycles_and_duplicates(spark):
    cycles = [
        (1, node, parent, "user", "loop", 9.0)
        for node, parent in [(1, 2), (2, 3), (3, 1), (4, 3), (5, 5)]
    ]
    tree = [
        (1, 6, 404, None, "orphan", None),
        (1, 7, 6, "assistant", "worse", 0.0),
        (1, 7, 6, "assistant", None, 1.0),
    ]
    selected = select_top_branches(
        make_df(spark, MESSAGES_SCHEMA, cycles + tree + tree), top=5
    ).collect()
    assert sorted(selected) == [
        (1, 1, 0.5, 0, 6, "", "orphan"),
        (1, 1, 0.5, 1, 7, "assistant", ""),
    ]


def test_flat_turns_preserve_all_rows_in_order(spark):
    rows = [
        (None, "assistant", "z"),
        (5, "user", "b"),
        (5, "user", "b"),
        (5, "user", "a"),
        (-1, None, None),
    ]
    turns_df = make_df(spark, TURNS_SCHEMA, [(1, *values) for values in rows])
    (row,) = format_conversations(
        select_top_branches(turns_to_messages(turns_df))
    ).collect()
    assert (
        row.formatted
        == "<s>[ROLE][/ROLE][/TURN][INST]a[/INST][INST]b[/INST][INST]b[/INST]z</s>"
    )
    assert [row.formatted[start:end] for start, end in row.loss_spans] == ["z"]


def test_turns_with_null_conv_id_become_separate_conversations(splitting_spark):
    rows = [(None, i % 3, "user", str(i)) for i in range(200)]
    formatted = format_conversations(
        select_top_branches(
            turns_to_messages(make_df(splitting_spark, TURNS_SCHEMA, rows))
        )
    ).collect()
    assert sorted(row.formatted for row in formatted) == sorted(
        f"<s>[INST]{text}[/INST]" for *_, text in rows
    )


def test_query_and_sql_statement_match_source_turns(spark, medium_source):
    rows = sorted(read_corpus_table(spark, medium_source, CONVERSATIONS).collect())
    expected = []
    for conv_id, turns in groupby(rows, lambda row: row.conv_id):
        messages = [(turn.role, turn.text or "") for turn in turns]
        loss_text = "".join(text for role, text in messages if role == "assistant")
        transcript = "".join(f"{role}\n{text}\n" for role, text in messages)
        digests = [
            hashlib.sha256(text.encode()).hexdigest()
            for text in (transcript, loss_text)
        ]
        expected.append(
            (conv_id, len(messages), digests[0], len(loss_text), digests[1])
        )
    columns, sql_rows = run_statement("formatted_conversations", medium_source)
    assert (
        sorted(formatted_conversations(spark, medium_source).select(*columns).collect())
        == expected
    )
    assert sorted(sql_rows) == expected


def test_turn_ordering_handles_gaps_ties_nulls_and_extreme_values(spark):
    numberings = [
        (0, 1, 2),
        (7, 8, 9),
        (0, 2, 5),
        (1, 1, 3),
        (1, 2, None),
        (None,) * 3,
        (-(2**63), 0, 2**63 - 1),
    ]
    rows = [
        (conv_id, turn, "user", text)
        for conv_id, turns in enumerate(numberings)
        for turn, text in zip(turns, "abc")
    ]
    formatted = format_conversations(
        select_top_branches(turns_to_messages(make_df(spark, TURNS_SCHEMA, rows)))
    ).collect()
    assert [row.formatted for row in formatted] == [
        "<s>[INST]a[/INST][INST]b[/INST][INST]c[/INST]"
    ] * len(numberings)


def test_selects_main_branch_of_oversized_tree_with_side_replies(splitting_spark):
    main_branch = [
        (1, turn, turn - 1, "user", f"turn {turn}", 1.0) for turn in range(30)
    ]
    side_replies = [(1, 100 + i, min(i, 28), "user", "aside", 0.0) for i in range(200)]
    selected = select_top_branches(
        make_df(splitting_spark, MESSAGES_SCHEMA, main_branch + side_replies), top=2
    ).collect()
    texts = [f"turn {turn}" for turn in range(30)]
    assert [row.text for row in sorted(selected)] == [*texts, *texts[:-1], "aside"]


def test_branch_selection_and_formatting_share_one_shuffle(spark):
    messages_df = make_df(
        spark,
        MESSAGES_SCHEMA,
        [
            (conv_id, turn, turn - 1, "user", "hi", 0.0)
            for conv_id in (1, 2)
            for turn in (0, 1)
        ],
    )
    plan = (
        format_conversations(select_top_branches(messages_df))
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert plan.count("Exchange") == 1


def test_arbitrary_turns_round_trip_and_loss_covers_only_assistant_text(spark):
    rng = random.Random(0)
    fragments = [
        *CONTROL_STRINGS,
        *"\\\\<[/]>\n🙂é$ ",
        "s>",
        "/s>",
        "INST]",
        "<\\/s>",
        "$1",
        "word",
    ]
    roles = ["system", "user", "assistant", "assistant", "tool", "[/ROLE]</s>", ""]
    conversations = [
        [
            (rng.choice(roles), "".join(rng.choices(fragments, k=rng.randrange(9))))
            for _ in range(i % 6 + 1)
        ]
        for i in range(200)
    ]
    conversations.append([("assistant", "a[0] < b\\ " * 100_000)])
    rows = [
        (conv_id, 1, 0.0, turn, *message)
        for conv_id, turns in enumerate(conversations)
        for turn, message in enumerate(turns)
    ]
    formatted = sorted(
        with_audit_columns(
            format_conversations(make_df(spark, BRANCHES_SCHEMA, rows))
        ).collect()
    )

    assert [parse_turns(row.formatted) for row in formatted] == conversations
    assert formatted[-1].formatted == f"<s>{conversations[-1][0][1]}</s>"
    for row, turns in zip(formatted, conversations):
        responses = [text for role, text in turns if role == "assistant"]
        assert row.formatted.count("</s>") == len(responses) == len(row.loss_spans)
        assert (row.n_turns, row.loss_chars) == (len(turns), len("".join(responses)))
        assert (
            row.loss_sha256 == hashlib.sha256("".join(responses).encode()).hexdigest()
        )
        assert (
            row.turns_sha256
            == hashlib.sha256(
                "".join("%s\n%s\n" % turn for turn in turns).encode()
            ).hexdigest()
        )


def test_empty_input_returns_no_conversations(spark):
    assert (
        with_audit_columns(
            format_conversations(
                select_top_branches(turns_to_messages(make_df(spark, TURNS_SCHEMA, [])))
            )
        ).collect()
        == []
    )
