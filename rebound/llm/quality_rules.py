"""Document quality by rules that vote or abstain, weighed by how reliable each proves to be."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rebound.llm.shared import stored

_SPACE = r"[\x20\x09-\x0D]+"
_SPACES = " \t\n\x0b\x0c\r"
_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_SYMBOLS = "#*$%&|<>"
WINDOW = 3
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
_OTHER_COUNTS = ["n_lines", "n_distinct_words", "n_capitals", "n_exclamations"]

#: A document that fails one of these is rejected whatever the votes say.
LEAST_WORDS = 50
MOST_REPEATED_PERCENT = 50

# Each rule: the condition for a vote against the document, then that for a vote for it.
# Where neither holds the rule abstains. The longer a text, the fewer of its words are new: from
# 2,000 words on, the least vocabulary grows with the square root of the length.
RULES = {
    "symbols": ("n_symbols * 10 > n_words", "n_symbols * 100 <= n_words"),
    "capitals": ("n_capitals * 10 > word_chars * 3", "n_capitals * 10 < word_chars"),
    "shouting": ("n_exclamations * 5 > n_words", "n_exclamations * 20 <= n_words"),
    "repeated_phrases": ("n_repeat_words * 4 > n_words", "n_repeat_words * 10 <= n_words"),
    "repeated_lines": ("n_dup_lines * 3 > n_lines", "n_dup_lines = 0 and n_lines > 1"),
    "vocabulary": ("n_distinct_words * 10 < n_words * 3 and n_distinct_words * n_distinct_words < n_words * 180", "n_distinct_words * 2 > n_words"),
    "word_length": ("word_chars < n_words * 3 or word_chars > n_words * 9", "word_chars between n_words * 4 and n_words * 8"),
}
MOST_ROUNDS = 25
#: Rules vote against a document on strong signs only, so each is right about this share
#: of good documents at least. Without that, a common fault that a single rule sees
#: could pass for one of good documents.
LEAST_RIGHT_ON_GOOD = 0.98


def _removed(text: Column, letters: str) -> Column:
    """How many characters of ``text`` are among ``letters``."""
    return (F.char_length(text) - F.char_length(F.translate(text, letters, ""))).cast("bigint")


def with_counts(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the counts of each whole text that the rules read; all 0 for a null text.

    Words are runs of anything but ASCII white space. ``n_repeat_words`` counts the
    words inside three-word windows that occur more than once in the text. Windows are
    compared by 64-bit hashes of their words, which tell the windows of one text apart
    for all practical purposes. Everything is computed within the row, so nothing is
    shuffled.
    """
    text = F.coalesce("text", F.lit(""))
    trimmed = F.trim(text, F.lit(_SPACES))
    lines = F.filter(F.split(text, "\n"), lambda line: F.translate(line, _SPACES, "") != "")
    split = docs.select(
        "doc_id",
        F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, _SPACE)).alias("words"),
        lines.alias("lines"),
        F.char_length(F.translate(text, _SPACES, "")).cast("bigint").alias("word_chars"),
        _removed(text, _SYMBOLS).alias("n_symbols"),
        _removed(text, _CAPITALS).alias("n_capitals"),
        _removed(text, "!").alias("n_exclamations"))

    def size(array: str | Column) -> Column:
        return F.size(array).cast("bigint")

    last = F.size("words") - WINDOW
    window = F.transform(
        F.when(last >= 0, F.sequence(F.lit(0), last)).otherwise(F.array().cast("array<int>")),
        lambda i: F.struct(F.xxhash64(*[F.get("words", i + k) for k in range(WINDOW)]).alias("hash"), i.alias("at")))
    windows = split.select(
        "doc_id", "word_chars", "n_symbols", "n_capitals", "n_exclamations",
        size("words").alias("n_words"), size(F.array_distinct("words")).alias("n_distinct_words"),
        size("lines").alias("n_lines"), (size("lines") - size(F.array_distinct("lines"))).alias("n_dup_lines"),
        F.sort_array(window).alias("windows"))

    def repeated(w: Column, k: Column) -> Column:
        def same(other: Column) -> Column:
            return F.coalesce(F.get("windows", other)["hash"] == w["hash"], F.lit(False))

        return same(k - 1) | same(k + 1)

    starts = windows.withColumn("starts", F.sort_array(F.transform(F.filter("windows", repeated), lambda w: w["at"])))
    # A window adds the words up to the next repeated one's start, three at most.
    added = F.transform("starts", lambda at, k: F.least(F.coalesce(F.get("starts", k + 1) - at, F.lit(WINDOW)), F.lit(WINDOW)))
    return starts.select("doc_id", F.aggregate(added, F.lit(0).cast("bigint"), lambda a, x: a + x).alias("n_repeat_words"),
                         *[c for c in COUNTS + _OTHER_COUNTS if c != "n_repeat_words"])


def with_votes(counts: DataFrame) -> DataFrame:
    """Add one column per rule: 1 for, 0 against, null where it abstains."""
    return counts.select("*", *[
        F.when(F.expr(against), 0).when(F.expr(in_favour), 1).alias(f"vote_{name}")
        for name, (against, in_favour) in RULES.items()])


class RuleWeights:
    """The share of good documents, and how often each rule is right about good and bad ones."""

    def __init__(self, good: float = 0.8, right: dict[str, tuple[float, float]] | None = None):
        self.good = good
        self.right = right or {name: (0.99, 0.4) for name in RULES}

    def posterior(self) -> Column:
        """The probability that a document is good, given its votes."""
        odds = F.lit(math.log(self.good / (1 - self.good)))
        for name, (on_good, on_bad) in self.right.items():
            vote = F.col(f"vote_{name}")
            odds += (F.when(vote == 1, math.log(on_good / (1 - on_bad)))
                     .when(vote == 0, math.log((1 - on_good) / on_bad)).otherwise(0.0))
        return 1 / (1 + F.exp(-odds))


def estimate_weights(votes: DataFrame) -> RuleWeights:
    """Estimate rule accuracies without labels, by expectation maximisation over all documents.

    Documents with the same votes count as one row with their number, so each round
    reads at most three to the power of the number of rules rows. A round weighs every
    document by its current probability of being good, then counts how often each rule
    agreed. Without documents the starting values stand.
    """
    names = [f"vote_{name}" for name in RULES]
    patterns = stored(votes.groupBy(*names).agg(F.count("*").alias("n")).coalesce(1), "vote-patterns")
    weights = RuleWeights()
    for _ in range(MOST_ROUNDS):
        good, bad = F.col("n") * F.col("p"), F.col("n") * (1 - F.col("p"))
        sums = [F.sum("n").alias("all"), F.sum(good).alias("good")]
        for v in names:
            sums += [F.sum(F.when(F.col(v) == 1, good)).alias(f"{v}_right_good"), F.sum(F.when(F.col(v).isNotNull(), good)).alias(f"{v}_good"),
                     F.sum(F.when(F.col(v) == 0, bad)).alias(f"{v}_right_bad"), F.sum(F.when(F.col(v).isNotNull(), bad)).alias(f"{v}_bad")]
        row = patterns.withColumn("p", weights.posterior()).agg(*sums).first()
        if not row["all"]:
            return weights

        def share(part: float | None, whole: float | None) -> float:
            return ((part or 0.0) + 1) / ((whole or 0.0) + 2)  # never quite 0 or 1

        new = RuleWeights(share(row["good"], row["all"]), {
            name: (max(LEAST_RIGHT_ON_GOOD, share(row[f"vote_{name}_right_good"], row[f"vote_{name}_good"])),
                   share(row[f"vote_{name}_right_bad"], row[f"vote_{name}_bad"])) for name in RULES})
        moved = max(abs(a - b) for name in RULES for a, b in zip(new.right[name], weights.right[name]))
        weights = new
        if moved < 0.001:
            break
    return weights


def judge_documents(docs: DataFrame, least_quality: float = 0.5) -> DataFrame:
    """Judge every row of ``docs`` by its whole ``text``.

    Returns ``doc_id``, the counts of ``COUNTS``, ``base_failed`` (fewer than
    ``LEAST_WORDS`` words, or over half of them in repeated phrases), ``quality`` (the
    probability that the document is good, given the rules' votes) and ``kept``: it
    passed the base rules and has at least ``least_quality``. Null and empty texts fail.
    """
    counts = stored(with_counts(docs), "quality-counts")
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))
    votes = with_votes(counts.withColumn("base_failed", failed))
    weights = estimate_weights(votes.where("not base_failed"))
    return votes.withColumn("quality", weights.posterior()).select(
        "doc_id", *COUNTS, "base_failed", "quality", (~F.col("base_failed") & (F.col("quality") >= least_quality)).alias("kept"))
