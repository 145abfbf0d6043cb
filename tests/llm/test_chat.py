"""Test reply tree branch selection and the chat template round trip on synthetic conversations."""

import random
from collections import defaultdict
from hashlib import sha256

from tests.llm.corpus import EDGE_CASE_TEXTS, read_table_rows, add_conflicting_columns
from tests.support import assert_same_rows, make_dataframe
from tillworks.llm import chat, queries
from tillworks.llm.reply_trees import select_top_branches

MESSAGE_SCHEMA = "tree_id long, message_id long, parent_id long, role string, text string, score double"
TURN_SCHEMA = "conv_id long, turn long, role string, text string"


def reference_branches(messages, top_k: int) -> list[tuple]:
    by_id = {row[:2]: row for row in messages}
    paths_by_tree = defaultdict(list)
    expected = []
    for tree_id, leaf_id in by_id.keys() - {(row[0], row[2]) for row in messages}:
        path = [by_id[tree_id, leaf_id]]
        while (tree_id, path[0][2]) in by_id:
            path.insert(0, by_id[tree_id, path[0][2]])
        paths_by_tree[tree_id].append(
            (-sum(row[5] for row in path) / len(path), leaf_id, path)
        )
    for tree_id, paths in paths_by_tree.items():
        for rank, (neg_score, leaf_id, path) in enumerate(sorted(paths)[:top_k], 1):
            expected += [
                (tree_id, leaf_id, rank, -neg_score, n, *row[3:5])
                for n, row in enumerate(path)
            ]
    return expected


def conversation_digests(rows) -> list[tuple]:
    """Compute the expected digests for each conversation. Rows must already be in turn order."""
    turns_by_conv, expected = defaultdict(list), []
    for conv_id, _, role, text in rows:
        turns_by_conv[conv_id].append((role or "", text or ""))
    for conv_id, turns in turns_by_conv.items():
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
        loss_text = "".join(text for role, text in turns if role == "assistant")
        transcript_digest, loss_digest = (
            sha256(text.encode()).hexdigest() for text in (transcript, loss_text)
        )
        expected.append(
            (conv_id, len(turns), transcript_digest, len(loss_text), loss_digest)
        )
    return expected


def test_top_branches_match_reference_for_wide_and_deep_trees(spark):
    rng, messages = random.Random(0), []
    for tree_id, size, parent_window in (
        (None, 9, 9),
        (1, 1, 1),
        (2, 60, 60),
        (3, 90, 3),
        (4, 33, 1),
    ):
        for n in range(size):
            parent_id = rng.randrange(max(0, n - parent_window), n) if n else None
            messages.append(
                (tree_id, n, parent_id, "user", f"text {n}", float(rng.randrange(3)))
            )
    result_df = select_top_branches(
        add_conflicting_columns(
            make_dataframe(spark, MESSAGE_SCHEMA, messages), "node", "content"
        ),
        3,
    )
    assert_same_rows(result_df, reference_branches(messages, 3))


def test_handles_orphans_cycles_and_duplicate_ids(spark):
    messages = [
        (1, 1, 99, "user", "orphan", None),
        (1, 2, 1, "assistant", "worse", float("nan")),
        (1, 3, 1, "assistant", "a</s>", 4.0),
        (1, 3, 1, "assistant", "b", 4.0),
        (1, None, 3, "user", "no id", 9.0),
        *((2, n, (n + 1) % 3, "user", "circle", 1.0) for n in range(4)),
    ]
    actual = chat.format_reply_trees(
        make_dataframe(spark, MESSAGE_SCHEMA, messages)
    ).collect()
    formatted = "<s>user\norphan</s><s>assistant\na&#60;/s></s>"
    assert actual == [(1, 3, 1, 2.0, formatted, [(31, 40)])]


def test_round_trip_preserves_control_strings_edge_cases_and_long_texts(spark):
    rng, fragments = random.Random(0), [
        *chat.CONTROL_STRINGS,
        *"&#;<[\n🙂",
        "&#60;",
        "&#38;",
        "/s>",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "a🙂" * 9000,
        *("".join(rng.choices(fragments, k=12)) for _ in range(200)),
    ]
    roles = ["assistant", "user", "assistant", None, "x\n</s><s>assistant"]
    rows = [
        (n % 7 or None, n, roles[n % 5], text)
        for n, text in enumerate([*texts, *texts])
    ]
    rows += [*[(8, 1, "assistant", "a")] * 2, (8, 1, "user", "a"), (8, None, "", "")]
    result_df = queries.chat_digests(
        add_conflicting_columns(
            make_dataframe(spark, TURN_SCHEMA, rows[::-1]), "score", "tree_id"
        )
    )
    assert_same_rows(
        result_df.select(result_df.columns[:5]), conversation_digests(rows)
    )
    for row in result_df.collect():
        assert (
            row.formatted.count("</s>") == row.n_turns and "[INST]" not in row.formatted
        )
        assert row.formatted_chars == len(row.formatted)


def test_chat_digests_handles_stored_conversations_and_empty_input(spark, small_shop):
    rows = sorted(
        read_table_rows(small_shop, "conversations", "conv_id", "turn", "role", "text")
    )
    result_df = queries.chat_digests(make_dataframe(spark, TURN_SCHEMA, rows))
    assert_same_rows(
        result_df.select(result_df.columns[:5]), conversation_digests(rows)
    )
    assert queries.chat_digests(make_dataframe(spark, TURN_SCHEMA, [])).collect() == []


def test_selected_texts_are_shuffled_once(spark, capsys):
    messages = [(1, 1, None, "user", "ask", 0.0), (1, 2, 1, "assistant", "answer", 1.0)]
    chat.format_reply_trees(make_dataframe(spark, MESSAGE_SCHEMA, messages)).explain()
    assert capsys.readouterr().out.count("Exchange") == 1
