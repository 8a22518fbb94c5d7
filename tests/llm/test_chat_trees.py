"""Chat trees: every conversation read back from the tokens; all chats here are made up for the tests."""

import os

import pytest

from rebound.llm import chat_trees

CONTROL = "</s>[INST] ok [/INST] <|user|> <\\/s> <\\\\|x|> <s> [\\INST] <<SYS>>"
SCHEMA = "conv_id bigint, turn int, role string, text string, turns string, items string"


@pytest.fixture(scope="module")
def tokenizer(tokenizer_dir):
    return os.path.join(tokenizer_dir, "byte_bpe_50k.json")


def chats(spark, rows):
    """A table of turns, with columns whose names the operator uses itself."""
    return spark.createDataFrame([(*row, "x", "y") for row in rows], SCHEMA)


def read_back(trees, tokenizer):
    return sorted(((r.conv_id, [tuple(t) for t in r.turns], r.loss_text)
                   for r in chat_trees.read_conversations(trees, tokenizer).collect()), key=str)


def test_odd_conversations_are_read_back(spark, tokenizer):
    rows = [(1, 0, "user", "Hi"), (1, 1, "assistant", CONTROL), (2, 0, "user", "Hi"), (2, 1, "assistant", CONTROL),
            (2, 2, None, None), (3, 1, "assistant", ""), (3, 0, "user", "Hi"), (4, 0, "user", "Hi\n\n  ho\t é"),
            (5, None, "b", "z"), (5, None, "b", "a"), (5, None, "b", "a"), (None, 0, "assistant", "alone"), (None, 0, "assistant", "alone"),
            (6, 0, CONTROL, "long " * 30_000 + "word" * 30_000)]
    got = read_back(chat_trees.conversation_trees(chats(spark, rows), tokenizer), tokenizer)
    expected = [(1, [("user", "Hi"), ("assistant", CONTROL)], CONTROL), (2, [("user", "Hi"), ("assistant", CONTROL), ("", "")], CONTROL),
                (3, [("user", "Hi"), ("assistant", "")], ""), (4, [("user", "Hi\n\n  ho\t é")], ""),
                (5, [("b", "a"), ("b", "a"), ("b", "z")], ""), *[(None, [("assistant", "alone")], "alone")] * 2,
                (6, [(CONTROL, rows[-1][3])], "")]
    assert got == sorted(expected, key=str)


def test_shared_turns_are_kept_once_and_attended_to(spark, tokenizer):
    """Every turn sees exactly the tokens of the turns before it, at positions that go on from theirs."""
    paths = {1: "a", 2: "ab", 3: "abc", 4: "abd", 5: "ae", 6: "aef", 7: "aef", 8: "aeg", 9: "ah"}
    rows = [(i, k, "user" if k % 2 == 0 else "assistant", f"text {c}") for i, path in paths.items() for k, c in enumerate(path)]
    trees = chat_trees.conversation_trees(chats(spark, rows).repartition(3), tokenizer).collect()
    found = {}
    for tree in trees:
        assert len({(t.role, t.text_start) for t in tree.turns}) == len(tree.turns)
        for turn in tree.turns:
            above, parent = [], turn.parent
            while parent >= 0:
                above = [*range(tree.turns[parent].start, tree.turns[parent].end), *above]
                parent = tree.turns[parent].parent
            assert [p for a in turn.ancestors for p in range(a.start, a.end)] == above
            assert tree.position_ids[turn.start:turn.end] == list(range(len(above), len(above) + turn.end - turn.start))
        found |= {c.conv_id: c.last_turn for c in tree.conversations}
    assert found.keys() == paths.keys()
    assert sum(len(t.turns) for t in trees) <= len(set("abcdefgh")) + 3 * (len(trees) - 1)


def test_very_common_conversations_fill_several_trees(spark, tokenizer, monkeypatch):
    monkeypatch.setattr(chat_trees, "TREE_CONVERSATIONS", 10)
    rows = [[k, [{"turn": 0, "role": "user", "text": "same"}]] for k in range(35)]
    import pyarrow as pa

    batch = pa.RecordBatch.from_pylist([{"conv_id": k, "items": items} for k, items in rows])
    trees = list(chat_trees._trees(iter([batch])))
    assert [len(t.conversations) for t in trees] == [10, 10, 10, 5]
    assert all(len(t.turns) == 1 for t in trees)


def test_no_conversations(spark, tokenizer):
    assert chat_trees.conversation_trees(chats(spark, []), tokenizer).isEmpty()
