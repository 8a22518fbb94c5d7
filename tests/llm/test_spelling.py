"""Spelling variants against comparing all pairs of words, on made-up words."""

import random
import re
from collections import Counter
from itertools import combinations

from rebound.llm import spelling


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:k] + b[k + 1:] == a for k in range(len(b)))


def groups_by_hand(texts):
    words = Counter(w for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")))
    words = {w: n for w, n in words.items() if len(w) >= 5 and n >= 3}
    near = {w: set() for w in words}
    for a, b in combinations(words, 2):
        if one_edit(a, b):
            near[a].add(b)
            near[b].add(a)
    form = {w: f for w, others in near.items() if others and words[f := min(others, key=lambda o: (-words[o], o))] >= 2 * words[w]}
    rows = []
    for word, n in words.items():
        root = word
        while root in form:
            root = form[root]
        rows.append((word, form.get(word), root, n, len(near[word]), words.get(form.get(word))))
    return sorted(rows)


def test_equals_comparing_all_pairs(documents):
    pick = random.Random(3)
    words = ["".join(pick.choices("abÉ", k=pick.randrange(4, 9))) for _ in range(400)]
    words += [w + w for w in words[:60]] + ["Color", "colour", "colouur", "x" * 3000, "x" * 3001]
    texts = [" ".join(pick.choices(words, [1 / k for k in range(1, len(words) + 1)], k=80)) for _ in range(60)]
    texts += [None, "", "12 ?", "color " * 50, "colour " * 20, "colouur " * 4, *[f"{'x' * 3000},{'x' * 3001}"] * 3, texts[0]]
    got = spelling.variant_groups(documents(list(enumerate(texts))))
    assert sorted(map(tuple, got.collect()), key=lambda r: r[0]) == groups_by_hand(texts)


def test_no_documents(documents):
    assert spelling.variant_groups(documents([])).isEmpty()


def test_acceptor_is_the_smallest():
    acceptor = spelling.Acceptor(["tapes", "taps", "tops", "topes"])
    assert len(acceptor.ways) == 6  # after t, ta or to, tap or top, -pe, -s and the start
    assert sorted(acceptor.one_edit_pairs()) == [("tapes", "topes"), ("taps", "tapes"), ("taps", "tops"), ("tops", "topes")]
