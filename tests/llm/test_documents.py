"""Operators on documents against brute force, and classifiers by held-out accuracy, on texts made up here."""

import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
import xxhash

import corpus_pipeline
from rebound.llm import decontamination, quality_classifier, quality_rules, simhash, toxicity
from rebound.llm.components import connected_components

SYLLABLES = "ba de fi go lu ma ne pi so tu ra ve".split()


def sentence(pick, words):
    return " ".join("".join(pick.choices(SYLLABLES, k=pick.randrange(1, 5))) for _ in range(words)).capitalize() + "."


def article(pick, sentences=12):
    return "\n".join(sentence(pick, pick.randrange(6, 14)) for _ in range(sentences))


def test_components_reach_across_long_chains_and_stars(spark):
    pick = random.Random(1)
    links = [(k, k + 1) for k in range(100, 140)] + [(500, k) for k in range(501, 900)]
    links += [(pick.randrange(1000, 1200), pick.randrange(1000, 1200)) for _ in range(120)] + [(7, 7), (None, 3), (900, 899)]
    top = {n: n for link in links if None not in link for n in link}

    def root(n):
        return n if top[n] == n else root(top[n])

    for a, b in links:
        if a is not None and root(a) != root(b):
            top[max(root(a), root(b))] = min(root(a), root(b))
    linked = {n for a, b in links if a is not None and a != b for n in (a, b)}
    got = connected_components(spark.createDataFrame(links, "a bigint, b bigint")).collect()
    assert sorted(tuple(r) for r in got) == sorted((n, root(n)) for n in linked)


def fingerprint_by_hand(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    runs = [" ".join(words[k:k + 3]) for k in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(r.encode(), 42) for r in runs]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("text", [None, "", " \n", "One", "one two", "É A b c", "a b c d " * 30, "x  y\tz\x1cq w"])
def test_fingerprints(text):
    assert simhash.fingerprint(text) % 2**64 == fingerprint_by_hand(text)


@pytest.mark.parametrize("crowd", [2, 64])
@pytest.mark.parametrize("distance", [0, 1, 2])
def test_no_link_is_lost_or_added(spark, monkeypatch, crowd, distance):
    """Fingerprints around a few centres, so that blocks are crowded, against all pairs."""
    monkeypatch.setattr(simhash, "CROWD", crowd)
    pick = random.Random(distance)
    centres = [pick.getrandbits(64) for _ in range(4)]
    prints = sorted({c ^ sum(1 << b for b in pick.sample(range(64), pick.randrange(4))) for c in centres for _ in range(80)})
    nodes = spark.createDataFrame([(p - 2**64 * (p >= 2**63), k) for k, p in enumerate(prints)], "simhash bigint, node bigint")
    got = {r.node: r.component for r in connected_components(simhash.fingerprint_links(nodes, distance, 4)).collect()}
    group = list(range(len(prints)))
    for a in range(len(prints)):
        for b in range(a):
            if (prints[a] ^ prints[b]).bit_count() <= distance and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    assert [got.get(k, k) for k in range(len(prints))] == group


def test_near_duplicate_rows(spark, documents):
    text = article(random.Random(2))
    rows = [(5, text), (3, text), (3, text), (9, None), (8, ""), (None, text), (1, "other words entirely")]
    got = Counter((r.doc_id, r.component_id) for r in simhash.near_duplicates(documents(rows)).collect())
    assert got == Counter([(5, 3), (3, 3), (3, 3), (9, 8), (8, 8), (None, None), (1, 1)])
    assert simhash.near_duplicates(documents([])).count() == 0


def counts_by_hand(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [x for x in (text or "").split("\n") if x.strip(" \t\n\v\f\r")]
    windows = [tuple(words[k:k + 3]) for k in range(len(words) - 2)]
    seen = Counter(windows)
    repeated = {k + j for k, w in enumerate(windows) if seen[w] > 1 for j in range(3)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated))


def test_rule_counts(spark, documents):
    pick = random.Random(3)
    texts = [None, "", " \t", "a", "a b c a b c", "a a a a a", "𝒳 é|* \x1c", "x\n\nx\n \nx\r\ny"]
    texts += [" ".join(pick.choices(["a", "b", "c#", "d\n", "é"], k=pick.randrange(40))) for _ in range(200)]
    got = quality_rules.with_counts(documents(list(enumerate(texts)))).collect()
    assert {r.doc_id: tuple(r[c] for c in quality_rules.COUNTS) for r in got} == {k: counts_by_hand(t) for k, t in enumerate(texts)}


def test_vocabulary_counts_at_any_length(spark, documents):
    pick = random.Random(14)
    rows = [(n, " ".join(pick.choices([f"w{k}" for k in range(300)], k=n))) for n in (1_900, 2_100, 40_000)]
    rows.append((20_000, " ".join(f"w{k % 4_000}" for k in range(20_000))))  # as many as in a long book chapter
    got = quality_rules.with_votes(quality_rules.with_counts(documents(rows))).collect()
    assert {r.doc_id: r.vote_vocabulary for r in got} == {1_900: 0, 2_100: 0, 40_000: 0, 20_000: None}


def test_rules_reject_a_fault_that_only_one_of_them_sees(spark, documents):
    pick = random.Random(4)
    rows = [(k, article(pick) if k % 10 else article(pick).replace(" ", " | ")) for k in range(300)] + [(300, None), (301, "too short")]
    got = {r.doc_id: (r.base_failed, r.kept) for r in quality_rules.judge_documents(documents(rows)).collect()}
    assert got == {k: (k >= 300, bool(k % 10) and k < 300) for k in range(302)}
    assert quality_rules.judge_documents(documents([])).count() == 0


def leaks_by_hand(text, items):
    words = decontamination.words_of(text)
    return {i for i, t in items if (w := decontamination.words_of(t)) and any(words[k:k + len(w)] == w for k in range(len(words)))}


def test_every_planted_item_is_found(spark, documents, monkeypatch):
    monkeypatch.setattr(decontamination, "INDEX_ITEMS", 30)  # several indexes
    monkeypatch.setattr(decontamination, "PASSAGE", 40)
    pick = random.Random(5)
    items = [(k, " ".join(sentence(pick, pick.randrange(6, 20)) for _ in range(pick.randrange(1, 4)))) for k in range(70)]
    rows = []
    for k in range(200):
        parts = [sentence(pick, 12) for _ in range(pick.randrange(40))]
        for _ in range(pick.randrange(3)):
            parts.insert(pick.randrange(len(parts) + 1), pick.choice(items)[1].upper())
        rows.append((k, " ".join(parts)))
    rows += [(900, None), (901, "")]
    benchmark = spark.createDataFrame([*items, (98, None), (99, " "), (None, "x")], "item_id bigint, text string")
    expected = {(k, i) for k, t in rows for i in leaks_by_hand(t, items)}
    assert {(r.doc_id, r.item_id) for r in decontamination.find_leaks(documents(rows), benchmark).collect()} == expected
    clean = decontamination.without_leaks(documents(rows), benchmark)
    assert clean.columns == documents([]).columns
    assert {r.doc_id for r in clean.collect()} == {k for k, _ in rows} - {k for k, _ in expected}
    assert decontamination.find_leaks(documents(rows), benchmark.limit(0)).count() == 0


def test_scores_do_not_depend_on_the_number_of_indexes(spark, documents, monkeypatch):
    """Also with repeated rows on both sides and a very long text."""
    pick = random.Random(8)
    items = [(k, " ".join(sentence(pick, pick.randrange(5, 20)) for _ in range(2))) for k in range(40)]
    rows = [(k, sentence(pick, 30) + " ".join(t for _, t in pick.sample(items, 2)) + sentence(pick, 9)) for k in range(30)]
    rows += [rows[0], (31, (sentence(pick, 5000) + items[3][1]) * 5)]
    benchmark = spark.createDataFrame([*items, items[0], items[1]], "item_id bigint, text string")
    found = []
    for size in (7, 1000):
        monkeypatch.setattr(decontamination, "INDEX_ITEMS", size)
        found.append(sorted(map(tuple, decontamination.find_leaks(documents(rows), benchmark).collect())))
    assert len(found[0]) == 2 * 31 + 1
    assert found[0] == [pytest.approx(hit) for hit in found[1]]


def labelled(pick, name, spoil, share, count=700):
    rows = [(k, k % share == 0) for k in range(count)]
    texts = [(k, spoil(article(pick)) if bad else article(pick)) for k, bad in rows] + [(count, None), (count + 1, "")]
    return texts, [(k, int(bad if name == "toxic" else not bad)) for k, bad in rows] + [(3, None), (None, 1)]


@pytest.mark.parametrize("operator, name, spoil, share", [
    (quality_classifier, "quality", lambda t: t.upper().replace(" ", " $ "), 7),
    # Made-up insults: clean texts have none of these words.
    (toxicity, "toxic", lambda t: t.replace(" ", " zorkhead ", 2).replace("\n", " vilegrub\n", 2), 6),
])
def test_classifiers_are_right_about_held_out_documents(spark, documents, operator, name, spoil, share):
    texts, labels = labelled(random.Random(6), name, spoil, share)
    docs, labels = documents(texts), spark.createDataFrame(labels, f"doc_id bigint, {name} int")
    got = {r.doc_id: r for r in operator.score_documents(docs, labels).collect()}
    truth = {r.doc_id: r[name] for r in labels.dropna().collect()}
    held_out = [k for k in truth if zlib.crc32(str(k).encode()) % 5 == 0]
    assert [k for k in truth if got[k].held_out] == held_out
    assert np.mean([got[k].predicted == truth[k] for k in held_out]) > 0.97
    assert len(got) == len(texts) and all(0 <= r.score <= 1 for r in got.values())
    assert operator.score_documents(docs.limit(0), labels).count() == 0
    assert operator.score_documents(docs, labels.limit(0)).count() == len(texts)


def test_calibration_rises_with_the_score():
    at, share = quality_classifier.isotonic(np.arange(5.0), np.array([0, 3, 1, 8, 10]), np.full(5, 10))
    assert (np.diff(at) > 0).all() and (np.diff(share) >= 0).all() and share[0] == 0 and share[-1] == 1


def test_pipeline_stages_keep_columns_and_clean_documents(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    documents = docs = spark.read.parquet(f"{root}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, root)
        assert kept.schema == documents.schema, name
        assert 0.7 * docs.count() < kept.count() <= docs.count(), name
        docs = spark.createDataFrame(kept.collect(), documents.schema)
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, root)
    assert {r.doc_id for r in packed.select("doc_id").distinct().collect()} == {r.doc_id for r in docs.collect()}


def test_different_texts_under_one_id_stay(spark, documents):
    one, other, third = (article(random.Random(k)) for k in (11, 12, 13))
    rows = [(3, one), (3, one), (3, other), (5, one), (7, other), (2, third), (3, third), (None, one)]
    kept = corpus_pipeline.drop_near_duplicates(spark, documents(rows), "")
    assert Counter((r.doc_id, r.text) for r in kept.collect()) == Counter([(3, one), (3, other), (2, third), (None, one)])


def test_pipeline_without_documents(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    docs = spark.read.parquet(f"{root}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, root).count() == 0
