"""Tests for reply tree paths and chat template round trips. All chat turns are synthetic."""

from __future__ import annotations

import random
import re
import statistics

import pytest
from pyspark.sql.functions import col, lit

from shelfcast.llm.chat import (
    format_conversations,
    extract_loss_span_texts,
    parse_turns,
)
from shelfcast.llm.reply_trees import transcripts_to_trees
from shelfcast.operators.skew import SKEW_THRESHOLD_SETTING
from shelfcast.session import create_small_dataframe
from tests.llm.corpus import LONG_TEXT

MESSAGE_SCHEMA = (
    "conv_id int, message_id int, parent_id int, role string, text string, score double"
)
TURN_SCHEMA = "conv_id int, turn int, role string, text string"


def collect_parsed_branches(messages, **options):
    """Map (conversation, branch) to its parsed turns and loss span texts."""
    text = col("formatted")
    spans = col("loss_spans")
    formatted_df = format_conversations(messages, **options)
    parsed_df = formatted_df.select(
        "conv_id", "branch", parse_turns(text), extract_loss_span_texts(text, spans)
    )
    return {
        (conv_id, branch): (turns, loss_texts)
        for conv_id, branch, turns, loss_texts in parsed_df.collect()
    }


def collect_branch_texts(messages, **options):
    return {
        key: [t.text for t in turns]
        for key, (turns, _) in collect_parsed_branches(messages, **options).items()
    }


def test_renders_template_and_loss_mask_without_python_udfs(spark, capsys):
    turns = create_small_dataframe(
        spark,
        [(1, 0, "user", "😀 </turn>"), (1, 1, "assistant", r"a\b <i>")],
        TURN_SCHEMA,
    )
    formatted_df = format_conversations(transcripts_to_trees(turns))
    assert formatted_df.select("formatted", "loss_spans").first() == (
        "<turn><role>user</role>😀 <\\/turn></turn>\n<turn><role>assistant</role>a\\b <i></turn>\n",
        [(69, 76)],
    )
    formatted_df.explain()
    assert not re.search("Python|Arrow|Pandas", capsys.readouterr().out)


def test_round_trip_preserves_arbitrary_text_and_roles(spark):
    rng = random.Random(1)
    fragments = [
        "<",
        "\\",
        "/",
        "turn>",
        "role>",
        "</turn>\n",
        "<turn><role>",
        "$1",
        "\ufeff",
        "😀",
        "\n",
    ]

    def make_fuzz_text():
        return "".join(rng.choices(fragments, k=rng.randrange(8)))

    conversations = [
        [
            (rng.choice(["assistant", make_fuzz_text()]), make_fuzz_text())
            for _ in range(4)
        ]
        for _ in range(300)
    ]
    conversations.append([("assistant", LONG_TEXT), ("assistant", "end")])
    rows = [
        (conv_id, n, *turn)
        for conv_id, turns in enumerate(conversations)
        for n, turn in enumerate(turns)
    ]
    assert collect_parsed_branches(
        transcripts_to_trees(create_small_dataframe(spark, rows, TURN_SCHEMA))
    ) == {
        (conv_id, 1): (turns, [text for role, text in turns if role == "assistant"])
        for conv_id, turns in enumerate(conversations)
    }


@pytest.mark.parametrize("paths_per_tree", [2, None])
def test_root_to_leaf_paths_match_reference_implementation(
    spark, set_conf, paths_per_tree
):
    set_conf(SKEW_THRESHOLD_SETTING, 10)
    rng, rows, expected = random.Random(2), [], {}
    parent_fns = [
        lambda n: n - 1,
        lambda n: 0,
        lambda n: (n - 1) // 2 * 2,
        *[rng.randrange] * 5,
    ]
    for conv_id, get_parent in enumerate(parent_fns):
        paths, scores = {0: [0]}, [rng.choice([None, 0.0, 1.0, 2.0]) for _ in range(37)]
        for node in range(1, len(scores)):
            paths[node] = [*paths[get_parent(node)], node]
        rows += [
            (conv_id, n, [None, *p][-2], "user", str(n), scores[n])
            for n, p in paths.items()
        ]

        def sort_key(path):
            non_null_scores = [
                scores[node] for node in path if scores[node] is not None
            ]
            return -statistics.fmean(non_null_scores or [-1]), -len(path), path[-1]

        internal_nodes = {node for path in paths.values() for node in path[:-1]}
        ranked_paths = sorted(
            (path for node, path in paths.items() if node not in internal_nodes),
            key=sort_key,
        )
        for branch, path in enumerate(ranked_paths[:paths_per_tree], start=1):
            expected[conv_id, branch] = list(map(str, path))
    assert (
        collect_branch_texts(
            create_small_dataframe(spark, rows, MESSAGE_SCHEMA),
            paths_per_tree=paths_per_tree,
        )
        == expected
    )


def test_handles_orphans_cycles_duplicates_and_nulls(spark):
    rows = [
        (1, 5, 99, "user", "orphan", None),
        (1, 6, 5, "user", "reply", float("nan")),
        (1, 6, 5, "user", "reply", float("nan")),
        (1, 6, 5, "user", "second version", None),
        (2, 1, 2, "user", "cycle", 1.0),
        (2, 2, 1, "user", "cycle", 1.0),
        (2, 3, 2, "user", "under a cycle", 1.0),
        (None, 1, None, None, None, None),
        (None, None, 1, "user", "no id", None),
    ]
    conflicting_columns = dict.fromkeys(
        ["node", "above", "position", "branch", "turn", "content"], lit(0)
    )
    messages = create_small_dataframe(spark, rows, MESSAGE_SCHEMA).withColumns(
        conflicting_columns
    )
    assert collect_branch_texts(messages) == {
        (1, 1): ["orphan", "reply"],
        (None, 1): ["", "no id"],
    }


def test_transcripts_keep_rows_with_tied_or_null_turn_numbers(spark):
    rows = [
        (1, None, "user", "d"),
        (1, 7, "user", "c"),
        (1, 7, "user", "b"),
        (1, -2, None, "a"),
    ]
    turns = create_small_dataframe(spark, [*rows, rows[0]], TURN_SCHEMA).withColumn(
        "score", lit("theirs")
    )
    assert collect_branch_texts(transcripts_to_trees(turns)) == {(1, 1): list("abcdd")}


def test_empty_input_returns_no_conversations(spark):
    assert (
        collect_parsed_branches(
            transcripts_to_trees(create_small_dataframe(spark, [], TURN_SCHEMA))
        )
        == {}
    )
