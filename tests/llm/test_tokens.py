"""Tokenizing, packing, token files and edited counts against the tokenizer run on whole texts."""

import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from rebound.llm import packing, simple8b, token_counts, token_files, tokens
from rebound.llm.tokens import WordCachedEncoder, WordCounter

LETTERS = " \n\t\r ab.'s12é́<>"


def odd_texts(count=1500):
    """Texts made up to hold every mix of white space, marks and letters."""
    pick = random.Random(4)
    texts = [None, "", " ", "\n", "a  b", "x <|endoftext|> y", "\0a b", " lead", "tail\n", "\r\n\r\nx", "naïve ΑΣ. 　x",
             "İstanbul. \u0958, ſo, ŉa... it's! x</w> a,b C++ Don't. Ça, (où)?"]
    return texts + ["".join(pick.choices(LETTERS, k=pick.randrange(1, 30))) for _ in range(count)]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_ids_equal_those_of_whole_texts(tokenizer_dir, name):
    words, whole, texts = WordCachedEncoder(f"{tokenizer_dir}/{name}"), Tokenizer.from_file(f"{tokenizer_dir}/{name}"), odd_texts()
    for text, ids in zip(texts, words.encode(texts)):
        assert ids.tolist() == whole.encode(text or "", add_special_tokens=False).ids, repr(text)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
@pytest.mark.parametrize("chars", [1, 200, 4_000_000])
def test_ids_of_many_texts_equal_those_of_whole_texts(tokenizer_dir, monkeypatch, name, chars):
    monkeypatch.setattr(tokens, "CHARS_AT_ONCE", chars)
    words, whole = WordCachedEncoder(f"{tokenizer_dir}/{name}"), Tokenizer.from_file(f"{tokenizer_dir}/{name}")
    texts = [*odd_texts(), "it's, it's' a|> <|endoftext|", "Où?! où?!. x.Σ aΣ.b, été's", None]  # made up as well
    for text, ids in zip(texts, words.encode_many(texts), strict=True):
        assert ids.tolist() == whole.encode(text or "", add_special_tokens=False).ids, repr(text)
    assert list(words.encode_many([])) == []


def test_many_texts_learn_a_word_once_whatever_signs_follow(tokenizer_dir):
    words = WordCachedEncoder(f"{tokenizer_dir}/byte_bpe_50k.json")
    list(words.encode_many(["a word. a word, a word!", "a word", " word?"]))
    assert set(words.words) == {"", "a", " a", " word", ".", ",", "!", "?"}


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_edited_counts_equal_new_counts(tokenizer_dir, name):
    words, pick = WordCachedEncoder(f"{tokenizer_dir}/{name}"), random.Random(5)
    for text in odd_texts(400):
        text = text or ""
        (chars, tokens), = words.segment_counts([text])
        counted = token_counts.CountedText(text, chars, tokens, words)
        for _ in range(4):
            position, removed = pick.randrange(-1, len(text) + 3), pick.randrange(6)
            inserted = "".join(pick.choices(LETTERS, k=pick.randrange(5)))
            counted.edit(position, removed, inserted)
            start = min(max(position, 0), len(text))
            text = text[:start] + inserted + text[start + removed:]
        whole = words.tokenizer.encode(text, add_special_tokens=False).ids
        assert ("".join(counted.parts), counted.tree.total) == (text, (len(text), len(whole)))


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_a_counter_keeps_a_number_for_each_word_and_none_of_edited_ones(tokenizer_dir, name):
    words, whole, texts = WordCounter(f"{tokenizer_dir}/{name}"), Tokenizer.from_file(f"{tokenizer_dir}/{name}"), odd_texts()
    for text, (chars, tokens) in zip(texts, words.segment_counts(texts)):
        assert (chars.sum(), tokens.sum()) == (len(text or ""), len(whole.encode(text or "", add_special_tokens=False).ids)), repr(text)
    assert {type(n) for n in words.words.values()} == {int, type(None)}
    (chars, tokens), = words.segment_counts(["a b"])
    counted = token_counts.CountedText("a b", chars, tokens, words)
    counted.edit(1, 0, "typed once")
    assert counted.tree.total == (13, len(whole.encode("atyped once b", add_special_tokens=False).ids))
    assert "atyped" not in words.words and " once" not in words.words


def test_kept_trees_take_further_edits(spark, documents, tokenizer_dir):
    path = f"{tokenizer_dir}/byte_bpe_50k.json"
    edits = "array(named_struct('position', 2, 'removed', 3, 'inserted', 'new words'), null)"
    docs = documents([(1, "some text that is long enough"), (2, None), (2, "")]).selectExpr("*", f"cast({edits} as {token_counts.EDITS}) as edits")
    first = token_counts.apply_edits(token_counts.with_token_trees(docs, path), path)
    assert sorted(first.drop("token_tree").collect()) == sorted(token_counts.apply_edits(docs, path).drop("token_tree").collect())
    again = token_counts.apply_edits(first.selectExpr("*", f"cast({edits} as {token_counts.EDITS}) as edits"), path).collect()
    whole = Tokenizer.from_file(path)
    assert [r.n_tokens for r in again] == [len(whole.encode(r.text, add_special_tokens=False).ids) for r in again]


def test_documents_without_a_tree_are_counted_anew(spark, documents, tokenizer_dir):
    """New documents among counted ones, one of them very long, and an empty table."""
    path = f"{tokenizer_dir}/byte_bpe_50k.json"
    edits = f"cast(array(named_struct('position', 3, 'removed', 1, 'inserted', 'x y')) as {token_counts.EDITS}) as edits"
    counted = token_counts.with_token_trees(documents([(1, "some text"), (2, "more text " * 60_000), (3, "new"), (4, None)]), path)
    some = counted.withColumn("token_tree", F.when(F.col("doc_id") < 3, F.col("token_tree"))).selectExpr("*", edits)
    whole = Tokenizer.from_file(path)
    got = token_counts.apply_edits(some, path).collect()
    assert [r.text[:6] for r in got] == ["somx y", "morx y", "newx y", "x y"]
    assert [r.n_tokens for r in got] == [len(whole.encode(r.text, add_special_tokens=False).ids) for r in got]
    assert max(r.encoded_chars for r in got) < 30
    assert token_counts.apply_edits(some.limit(0), path).isEmpty()


@pytest.mark.parametrize("highest", [0, 1, 7, 50_256, 2**31, 2**60 - 1, 2**60, 2**64 - 1])
@pytest.mark.parametrize("count", [0, 1, 239, 240, 241, 3000])
def test_coded_integers_come_back(highest, count):
    values = np.random.default_rng(count).integers(0, highest, count, dtype=np.uint64, endpoint=True)
    values[count // 3:count // 2] = 0
    words, offsets = simple8b.encode(values)
    assert (simple8b.decode(words, count, offsets) == values).all()


def test_token_files_hold_every_id_in_order(spark, documents, tokenizer_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(token_files, "RUN_IDS", 50)
    path, texts = f"{tokenizer_dir}/byte_bpe_50k.json", odd_texts(300)
    rows = [(7 * k % 313, t) for k, t in enumerate(texts)]
    token_files.write_token_files(documents(rows).repartition(5), path, str(tmp_path / "ids"))
    got = token_files.read_documents(spark, str(tmp_path / "ids")).orderBy("start").collect()
    whole, start = Tokenizer.from_file(path), 0
    for (doc_id, text), row in zip(sorted(rows), got, strict=True):
        ids = np.array([*whole.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        assert tuple(row) == (doc_id, start, len(ids), zlib.crc32(ids))
        start += len(ids)


def test_every_id_is_packed_once_and_sequences_are_full(spark, documents, tokenizer_dir):
    path = f"{tokenizer_dir}/word_bpe_49k.json"
    rows = [(k, t) for k, t in enumerate([*odd_texts(300), "long text " * 3000])]
    pieces = packing.pack_documents(documents(rows).repartition(3), path, capacity=256, window=4).collect()
    whole = Tokenizer.from_file(path)
    ids = {k: np.array([*whole.encode(t or "", add_special_tokens=False).ids, 2], "<u4") for k, t in rows}
    ends, sequences = defaultdict(int), defaultdict(int)
    for p in sorted(pieces, key=lambda p: (p.doc_id, p.start)):
        assert p.start == ends[p.doc_id] and p.doc_tokens == len(ids[p.doc_id])
        assert p.ids_crc32 == zlib.crc32(ids[p.doc_id][p.start:p.start + p.length])
        ends[p.doc_id] += p.length
    assert ends == {k: len(v) for k, v in ids.items()}
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == sequences[p.sequence_id]
        sequences[p.sequence_id] += p.length
    assert all(n <= 256 and n & (n - 1) == 0 for n in sequences.values())


def test_documents_go_to_the_sequence_of_lowest_cost():
    pieces = packing.pack([(0, 60), (1, 40), (2, 30), (3, 30), (4, 40)], 100, 0.01)
    assert [(p.doc, p.sequence) for p in pieces] == [(0, 0), (1, 1), (4, 1), (2, 0), (3, 1), (3, 0)]


@pytest.mark.parametrize("job", ["pack", "files", "edits"])
def test_empty_tables(spark, documents, tokenizer_dir, tmp_path, job):
    docs, path = documents([]), f"{tokenizer_dir}/byte_bpe_50k.json"
    if job == "pack":
        assert packing.pack_documents(docs, path).count() == 0
    elif job == "files":
        token_files.write_token_files(docs, path, str(tmp_path / "ids"))
        assert token_files.read_documents(spark, str(tmp_path / "ids")).count() == 0
    else:
        assert token_counts.with_token_trees(docs, path).count() == 0
