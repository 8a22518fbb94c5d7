"""Spelling variants: words one letter apart, grouped around their commonest form."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rebound.llm.shared import stored

#: Shorter words are too close to each other to be variants.
LEAST_LETTERS = 5
#: Rarer words aren't looked at.
LEAST_COUNT = 3
#: A word's common form occurs at least this many times as often.
FORM_RATIO = 2
# Words that a task counts before it hands the counts on.
_KEPT_WORDS = 200_000
_WORD = re.compile("[A-Za-zÀ-ÿ]+")


class Acceptor:
    """The smallest automaton that accepts just the given words.

    State 0 has no way on. A state's number is greater than those of the states it
    leads to, and states from which the same endings are accepted are one state.
    """

    def __init__(self, words: Iterable[str]):
        self.ways: list[dict[str, int]] = [{}]  # of each state, the next state by letter
        self.ends: list[bool] = [True]  # whether a word may end there
        self._known: dict[tuple, int] = {(True, ()): 0}
        path: list[tuple[dict[str, int], bool]] = [({}, False)]  # states of the last word, still open
        last = ""
        for word in sorted(set(words)):
            shared = next((k for k, (x, y) in enumerate(zip(last, word)) if x != y), min(len(last), len(word)))
            self._close(path, last, shared)
            path += [({}, False) for _ in range(len(word) - shared)]
            path[-1] = (path[-1][0], True)
            last = word
        self._close(path, last, 0)
        self.start = self._state(*path[0])

    def _close(self, path: list[tuple[dict[str, int], bool]], word: str, depth: int) -> None:
        while len(path) > depth + 1:
            state = self._state(*path.pop())
            path[-1][0][word[len(path) - 1]] = state

    def _state(self, ways: dict[str, int], end: bool) -> int:
        key = (end, tuple(ways.items()))
        if key not in self._known:
            self._known[key] = len(self.ways)
            self.ways.append(ways)
            self.ends.append(end)
        return self._known[key]

    def common_endings(self, one: int, other: int) -> list[str]:
        """The endings accepted from both states."""
        found, waiting = [], [(one, other, "")]
        while waiting:
            one, other, read = waiting.pop()
            if self.ends[one] and self.ends[other]:
                found.append(read)
            there = self.ways[other]
            waiting += [(state, there[c], read + c) for c, state in self.ways[one].items() if c in there]
        return found

    def one_edit_pairs(self) -> list[tuple[str, str]]:
        """All pairs of accepted words that differ by one replaced or one added letter.

        This is the composition of the acceptor, a transducer that makes one edit, and the
        acceptor again. Until the edit both acceptors are in the same state, so each state
        is looked at once for edits made right there; after the edit both read the same
        letters. Of a pair with an added letter the shorter word comes first. A pair that
        several edits explain is listed once.
        """
        pairs: list[set[tuple[str, str]]] = []
        for state, ways in enumerate(self.ways):  # the states it leads to come first
            found = {(c + x, c + y) for c, there in ways.items() for x, y in pairs[there]}
            steps = list(ways.items())
            for k, (c, there) in enumerate(steps):
                found.update((e, c + e) for e in self.common_endings(state, there))
                for d, elsewhere in steps[k + 1:]:
                    found.update((c + e, d + e) for e in self.common_endings(there, elsewhere))
            pairs.append(found)
        return list(pairs[self.start])


def word_counts(docs: DataFrame) -> DataFrame:
    """``word`` and its occurrences ``n`` in the whole ``text`` of all documents.

    Words are runs of Latin letters up to U+00FF; only A-Z are put in lower case.
    """

    def counted(counts: Counter[str]) -> pa.RecordBatch:
        return pa.record_batch([pa.array(counts, pa.string()), pa.array(counts.values(), pa.int64())], ["word", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()
        for batch in batches:
            for text in batch["text"]:
                if text.is_valid:
                    counts.update(_WORD.findall(text.as_py().encode().lower().decode()))
                if len(counts) > _KEPT_WORDS:
                    yield counted(counts)
                    counts.clear()
        yield counted(counts)

    return docs.select("text").mapInArrow(count, "word string, n bigint").groupBy("word").agg(F.sum("n").alias("n"))


def near_words(words: DataFrame) -> DataFrame:
    """All pairs of different words that are one inserted, deleted or replaced letter apart.

    ``words`` has distinct ``word`` with ``n``. Returns ``a``, ``n_a``, ``b``, ``n_b``,
    each pair once.

    One edit leaves the first half or the second half of the shorter word as it is. So words
    are put together by length and shared half, once for either half; the acceptors of such a
    part begin in the state that the shared half leads to (words with a shared second half
    are read backwards). A part holds only words that differ in the other half of that
    length, whatever the size of the corpus or how often a word occurs.
    """
    size = F.char_length("word")
    parts = []
    for longer in (0, 1):  # the word as the shorter or equal one of a pair, then as the longer one
        short = size - longer
        half = F.floor(short / 2).cast("int")
        rest = short - half
        parts += [
            _part(F.lit(True), short, F.left("word", half), F.substring("word", half + 1, size)),
            _part(F.lit(False), short, F.right("word", rest), F.reverse(F.left("word", size - rest))),
        ]
    member = F.explode(F.array(*parts)).alias("part")
    grouped = (words.select("n", member).select("part.*", "n").groupBy("forward", "short", "shared")
               .agg(F.collect_list("rest").alias("rests"), F.collect_list("n").alias("counts")).where(F.size("rests") > 1))

    def listed(rows: list[tuple[str, int, str, int]]) -> pa.RecordBatch:
        kinds = {"a": pa.string(), "n_a": pa.int64(), "b": pa.string(), "n_b": pa.int64()}
        return pa.record_batch([pa.array([r[k] for r in rows], kind) for k, kind in enumerate(kinds.values())], list(kinds))

    def compose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows: list[tuple[str, int, str, int]] = []
            for forward, short, shared, rests, counts in zip(*(column.to_pylist() for column in batch.columns)):
                n = dict(zip(rests, counts))
                own = short - len(shared)
                for x, y in Acceptor(n).one_edit_pairs():
                    # Pairs of two longer words are another part's, and so are those that share both halves.
                    if len(x) > own or not forward and y[1:] == x:
                        continue
                    a, b = (shared + x, shared + y) if forward else (x[::-1] + shared, y[::-1] + shared)
                    rows.append((a, n[x], b, n[y]))
                if len(rows) > _KEPT_WORDS:
                    yield listed(rows)
                    rows = []
            yield listed(rows)

    return grouped.mapInArrow(compose, "a string, n_a bigint, b string, n_b bigint")


def _part(forward: Column, short: Column, shared: Column, rest: Column) -> Column:
    return F.struct(forward.alias("forward"), short.alias("short"), shared.alias("shared"), rest.alias("rest"))


def variant_groups(docs: DataFrame, least_letters: int = LEAST_LETTERS, least_count: int = LEAST_COUNT) -> DataFrame:
    """Every word of the documents' texts with its commoner form and the root of its group.

    ``docs`` needs only ``text``; other columns aren't read. Returns for each ``word`` of at
    least ``least_letters`` letters and ``least_count`` occurrences ``n``:

    * ``n_near``: how many other such words are one letter apart from it;
    * ``form``, ``form_n``: the commonest of them (of equals the first in code point order),
      if it occurs at least ``FORM_RATIO`` times as often, else null;
    * ``root``: the word that following forms ends at; the word itself if it has none.

    Null and empty texts have no words; repeated rows count each time. No texts give no rows.
    """
    words = stored(word_counts(docs).where((F.char_length("word") >= least_letters) & (F.col("n") >= least_count)), "words")
    pairs = near_words(words)
    sides = pairs.select(F.explode(F.array(
        F.struct(F.col("a").alias("word"), F.struct((-F.col("n_b")).alias("order"), F.col("b").alias("word")).alias("near")),
        F.struct(F.col("b").alias("word"), F.struct((-F.col("n_a")).alias("order"), F.col("a").alias("word")).alias("near"))
    )).alias("side")).select("side.*")
    nearest = sides.groupBy("word").agg(F.count("*").alias("n_near"), F.min("near").alias("near"))
    has_form = -F.col("near.order") >= FORM_RATIO * F.col("n")
    forms = stored(words.join(nearest, "word", "left").select(
        "word", F.when(has_form, F.col("near.word")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("bigint").alias("n_near"),
        F.when(has_form, -F.col("near.order")).alias("form_n")), "forms")
    return forms.join(_roots(forms), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def _roots(forms: DataFrame) -> DataFrame:
    """``word`` and ``root`` of the words that have a form.

    Every round replaces a word's root so far by that one's own, which doubles the steps
    taken. Counts at least double at each step too, so there are few rounds.
    """
    links = stored(forms.where("form is not null").select("word", F.col("form").alias("root")), "roots")
    while True:
        onward = links.select(F.col("word").alias("root"), F.col("root").alias("onward"))
        if links.join(onward, "root", "left_semi").isEmpty():
            return links
        links = stored(links.join(onward, "root", "left").select("word", F.coalesce("onward", "root").alias("root")), "roots")
