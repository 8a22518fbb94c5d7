"""Token counts of documents that are edited, without encoding them anew."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from rebound.llm.tokens import WordCachedEncoder, counter

# A document's segments in text order: characters and tokens of each, as ``packed`` numbers.
TREE = "struct<chars: binary, tokens: binary>"
# Applied one after the other, each to the text that the earlier ones left. Positions
# and lengths are in characters.
EDITS = "array<struct<position: int, removed: int, inserted: string>>"

_BATCH = 1000  # documents at a time


def packed(numbers: np.ndarray) -> bytes:
    """Unsigned numbers in the fewest bytes that hold the greatest, after a byte that tells how many those are."""
    width = next(w for w in (1, 2, 4) if numbers.max(initial=0) < 1 << 8 * w)
    return bytes([width]) + numbers.astype(f"<u{width}").tobytes()


def unpacked(data: bytes) -> np.ndarray:
    """The numbers that ``packed`` was given."""
    return np.frombuffer(data, f"<u{data[0]}", offset=1)


class SegmentTree:
    """Sums over leaves that are replaced in place.

    A binary tree in an array: node 1 is the root and node ``k`` has the children
    ``2k`` and ``2k + 1``. Each node holds the characters and tokens below it.
    """

    def __init__(self, chars: np.ndarray, tokens: np.ndarray):
        self.width = 1 << max(0, len(chars) - 1).bit_length()
        sums = np.zeros((2, 2 * self.width), np.int64)
        sums[:, self.width:self.width + len(chars)] = chars, tokens
        level = self.width
        while level > 1:
            half = level // 2
            sums[:, half:level] = sums[:, level:2 * level:2] + sums[:, level + 1:2 * level:2]
            level = half
        # Lists, as edits read and change single numbers.
        self.chars, self.tokens = sums.tolist()

    @property
    def total(self) -> tuple[int, int]:
        return self.chars[1], self.tokens[1]

    def find(self, position: int) -> tuple[int, int]:
        """The leaf that holds the character at ``position`` and the characters before the leaf."""
        node, before = 1, 0
        while node < self.width:
            node *= 2
            left = self.chars[node]
            if position - before >= left:
                before += left
                node += 1
        return node - self.width, before

    def replace(self, leaf: int, chars: int, tokens: int) -> None:
        """Set a leaf and update the sums above it."""
        node = leaf + self.width
        more_chars, more_tokens = chars - self.chars[node], tokens - self.tokens[node]
        while node:
            self.chars[node] += more_chars
            self.tokens[node] += more_tokens
            node //= 2

    def leaves(self) -> tuple[np.ndarray, np.ndarray]:
        """Characters and tokens of the leaves that hold any characters."""
        chars, tokens = (np.array(side[self.width:], "<u4") for side in (self.chars, self.tokens))
        return chars[chars > 0], tokens[chars > 0]


class CountedText:
    """A text with the token count of each of its segments.

    An edit encodes the segments it touches, and those next to it, as one: a space at
    its edge may join or part segments. Everything else keeps its count.
    """

    def __init__(self, text: str, chars: np.ndarray, tokens: np.ndarray, words: WordCachedEncoder):
        self.words = words
        self.tree = SegmentTree(chars, tokens)
        ends = np.cumsum(chars, dtype=np.int64).tolist()
        self.parts = [text[a:b] for a, b in zip([0, *ends[:-1]], ends)] or [""]
        self.encoded_chars = 0

    def edit(self, position: int, removed: int, inserted: str) -> None:
        """Replace ``removed`` characters from ``position`` on; both are cut to the text."""
        size = self.tree.total[0]
        start = min(max(position, 0), size)
        end = min(start + max(removed, 0), size)
        first, before = self._segment(start - 1)
        last, _ = self._segment(end)
        old = "".join(self.parts[first:last + 1])
        new = old[:start - before] + inserted + old[end - before:]
        self.encoded_chars += len(new)
        for leaf in range(first + 1, last + 1):
            self.parts[leaf] = ""
            self.tree.replace(leaf, 0, 0)
        self.parts[first] = new
        self.tree.replace(first, len(new), self.words.count(new))

    def _segment(self, position: int) -> tuple[int, int]:
        """The segment at ``position``, or the nearest one, and the characters before it."""
        size = self.tree.total[0]
        return self.tree.find(min(max(position, 0), size - 1)) if size else (0, 0)


def with_token_trees(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Count the tokens of every whole text once and keep the count of each segment.

    Adds ``n_tokens`` and ``token_tree`` to the columns of ``docs`` (replacing columns
    of those names). A null text has no tokens.
    """

    kept = docs.drop("n_tokens", "token_tree")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (whole.slice(k, _BATCH) for whole in batches for k in range(0, whole.num_rows, _BATCH)):
            found = counter(tokenizer).segment_counts(batch["text"].to_pylist())
            tree = pa.StructArray.from_arrays([pa.array(map(packed, side), pa.binary()) for side in zip(*found)], ["chars", "tokens"])
            counts = pa.array([int(tokens.sum()) for _, tokens in found], pa.int64())
            yield pa.record_batch([*batch.columns, counts, tree], [*batch.schema.names, "n_tokens", "token_tree"])

    tree_type = T.StructType().add("chars", T.BinaryType()).add("tokens", T.BinaryType())
    return kept.mapInArrow(count, T.StructType([*kept.schema, T.StructField("n_tokens", T.LongType()), T.StructField("token_tree", tree_type)]))


def apply_edits(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Edit documents and bring their token counts up to date.

    ``docs`` has ``doc_id``, ``text``, ``edits`` as ``EDITS`` says, which may be null or
    empty, and ``token_tree`` as ``with_token_trees`` or this function made it for that
    text. A text without a tree, such as a new one, is first counted once in whole.
    Returns ``doc_id``, the edited ``text``, its ``n_tokens``, its ``token_tree`` for
    later edits, and ``encoded_chars``, the characters that had to be encoded.
    Null positions and lengths count as 0, a null insertion as empty, a null text as
    an empty one.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words = counter(tokenizer)
        for batch in (whole.iloc[k:k + _BATCH] for whole in batches for k in range(0, len(whole), _BATCH)):
            if "token_tree" in batch:
                leaves = [t and (unpacked(t["chars"]), unpacked(t["tokens"])) for t in batch["token_tree"]]
            else:
                leaves = [None] * len(batch)
            new = [k for k, counts in enumerate(leaves) if counts is None]
            for k, counts in zip(new, words.segment_counts([batch["text"].iat[k] for k in new])):
                leaves[k] = counts
            rows = []
            for text, (chars, tokens), edits in zip(batch["text"], leaves, batch["edits"]):
                counted = CountedText(text or "", chars, tokens, words)
                for e in edits if edits is not None else ():
                    if e is not None:
                        counted.edit(_whole(e["position"]), _whole(e["removed"]), e["inserted"] or "")
                chars, tokens = counted.tree.leaves()
                rows.append(("".join(counted.parts), counted.tree.total[1],
                             {"chars": packed(chars), "tokens": packed(tokens)}, counted.encoded_chars))
            out = pd.DataFrame(rows, columns=["text", "n_tokens", "token_tree", "encoded_chars"])
            out.insert(0, "doc_id", batch["doc_id"].array)
            yield out

    read = [c for c in ("doc_id", "text", "token_tree", "edits") if c != "token_tree" or c in docs.columns]
    return docs.select(*read).mapInPandas(
        run, f"doc_id bigint, text string, n_tokens bigint, token_tree {TREE}, encoded_chars bigint")


def _whole(number: float | None) -> int:
    """A number of an edit; pandas hands them over as floats, null as NaN, where any is null."""
    return 0 if pd.isna(number) else int(number)
