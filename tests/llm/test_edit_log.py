"""Counts after edits against fresh counts of the whole text."""

import random
import unicodedata
from collections import defaultdict

import pytest

from rebound.llm import edit_log, jobs

EDIT_COLUMNS = "edit_id long, doc_id long, seq long, position long, removed long, inserted string"
OTHER_WHITE_SPACE = "\t\n\v\f\r\x85"


def plain_count(text):
    """Tokens by reading characters one by one."""
    count, in_word = 0, False
    for c in text:
        kind = unicodedata.category(c)
        word = kind[0] in "LMN"
        count += (not in_word) if word else not (kind[0] == "Z" or c in OTHER_WHITE_SPACE)
        in_word = word
    return count


def replay(edits):
    """The counts after each edit of one document, with the text kept as a plain string."""
    text = ""
    for edit_id, position, removed, inserted in edits:
        start = min(max(position or 0, 0), len(text))
        text = text[:start] + (inserted or "") + text[start + max(removed or 0, 0):]
        yield edit_id, len(text), plain_count(text)


@pytest.mark.parametrize("piece_chars", [1, 3, 512])
def test_counts_follow_random_edits(monkeypatch, piece_chars):
    """Made-up edits in and between words, past the ends, over whole texts."""
    monkeypatch.setattr(edit_log, "PIECE_CHARS", piece_chars)
    pick, text, edited = random.Random(piece_chars), "", edit_log.EditedText()
    for _ in range(3000):
        position, removed = pick.randrange(-2, len(text) + 4), pick.choice([0, 0, 1, 2, 5, -1, pick.randrange(40)])
        inserted = "".join(pick.choices("ab1é́  .\n\x1c\U0001f600漢", k=pick.choice([0, 1, 2, 9])))
        edited.edit(position, removed, inserted)
        start = min(max(position, 0), len(text))
        text = text[:start] + inserted + text[start + max(removed, 0):]
        assert edited.counts == (len(text), plain_count(text))
    assert str(edited) == text


def test_typing_leaves_few_pieces():
    edited = edit_log.EditedText()
    for k in range(20_000):
        edited.edit(k // 2, 0, "x")

    def pieces(node):
        return 1 + pieces(node.left) + pieces(node.right) if node else 0

    assert edited.counts == (20_000, 1)
    assert pieces(edited.tree) < 200


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_job_equals_replayed_log(spark, data_dir, folder):
    by_doc = defaultdict(list)
    for r in jobs.read(spark, f"{data_dir}/{folder}", "document_edits").collect():
        by_doc[r.doc_id].append((r.seq, r.edit_id, r.position, r.removed, r.inserted))
    expected = {counts for edits in by_doc.values() for counts in replay([e[1:] for e in sorted(edits)])}
    got = jobs.token_counts_after_edits(spark, f"{data_dir}/{folder}").collect()
    assert {(r.edit_id, r.n_chars, r.n_tokens) for r in got} == expected
    assert len(got) == sum(map(len, by_doc.values()))


def test_odd_rows(spark):
    """Made-up edits with nulls, a repeated row, a very long text and a further column of a clashing name."""
    rows = [(1, 7, 1, 0, 0, "one two"), (2, 7, 2, None, None, None), (3, 7, 3, 99, 5, " x"), (3, 7, 3, 99, 5, " x"),
            (4, None, None, 0, 0, "a"), (5, None, 2, 0, 0, "b "), (6, 8, 1, 0, 0, "long word " * 200_000), (7, 8, 2, 4, 1, "")]
    edits = spark.createDataFrame(rows, EDIT_COLUMNS).selectExpr("*", "'x' as n_tokens")
    got = sorted((r.edit_id, r.n_chars, r.n_tokens) for r in edit_log.counts_after_edits(edits).collect())
    assert got == [(1, 7, 2), (2, 7, 2), (3, 9, 3), (3, 11, 4), (4, 1, 1), (5, 3, 2), (6, 2_000_000, 400_000), (7, 1_999_999, 399_999)]
    assert edit_log.counts_after_edits(edits.limit(0)).collect() == []
