"""Token counts of documents after every edit in a log, without counting whole texts anew."""

from __future__ import annotations

import random
from collections.abc import Iterator
from itertools import pairwise

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A run of letters, marks and numbers, or any other character but white space.
TOKEN = regex.compile(r"[\p{L}\p{M}\p{N}]+|[^\p{White_Space}]")
WORD_CHARACTER = regex.compile(r"[\p{L}\p{M}\p{N}]")
PIECE_CHARS = 512  # longest text of a tree node


class Piece:
    """A node of a tree over a text's pieces in order, with the counts of all pieces below it.

    Trees are balanced by random ranks: a node's rank is above those of its children.
    """

    __slots__ = ("chars", "closes", "first", "last", "left", "opens", "own", "rank", "right", "text", "tokens")

    def __init__(self, text: str, rank: float):
        self.text, self.rank = text, rank
        self.left: Piece | None = None
        self.right: Piece | None = None
        self.own = len(TOKEN.findall(text))
        self.first, self.last = (WORD_CHARACTER.match(c) is not None for c in (text[0], text[-1]))
        self.update()

    def update(self) -> None:
        """Sum up the counts below. A word that runs over from one piece to the next is one token."""
        self.chars, self.tokens, self.opens, self.closes = len(self.text), self.own, self.first, self.last
        if self.left:
            self.chars += self.left.chars
            self.tokens += self.left.tokens - (self.left.closes and self.first)
            self.opens = self.left.opens
        if self.right:
            self.chars += self.right.chars
            self.tokens += self.right.tokens - (self.last and self.right.opens)
            self.closes = self.right.closes


def joined(left: Piece | None, right: Piece | None) -> Piece | None:
    """One tree of the pieces of ``left``, then those of ``right``."""
    if left is None or right is None:
        return left or right
    if left.rank > right.rank:
        left.right = joined(left.right, right)
        left.update()
        return left
    right.left = joined(left, right.left)
    right.update()
    return right


def parted(tree: Piece | None, position: int) -> tuple[Piece | None, Piece | None]:
    """The pieces before ``position``, where one piece ends and the next begins, and those after it."""
    if tree is None:
        return None, None
    before = tree.left.chars if tree.left else 0
    if position <= before:
        left, tree.left = parted(tree.left, position)
        tree.update()
        return left, tree
    tree.right, right = parted(tree.right, position - before - len(tree.text))
    tree.update()
    return tree, right


class EditedText:
    """A text that starts empty, and its counts."""

    def __init__(self) -> None:
        self.tree: Piece | None = None
        self.ranks = random.Random(0)

    @property
    def counts(self) -> tuple[int, int]:
        """Characters and tokens of the whole text."""
        return (self.tree.chars, self.tree.tokens) if self.tree else (0, 0)

    def edit(self, position: int, removed: int, inserted: str) -> None:
        """Take out ``removed`` characters from ``position`` on, then put ``inserted`` there.

        Both are cut to the text. Only the pieces around the two ends are counted anew, as one
        with what is put in, so that typing doesn't leave ever more short pieces.
        """
        size = self.counts[0]
        start = min(max(position, 0), size)
        end = min(start + max(removed, 0), size)
        first, head = self._piece(start - 1) if start else (0, "")
        last, tail = self._piece(end) if end < size else (size, "")
        text = head[:start - first] + inserted + tail[end - last:]
        self.tree, after = parted(self.tree, last + len(tail))
        self.tree, _ = parted(self.tree, first)
        parts = -(-len(text) // PIECE_CHARS)
        for a, b in pairwise(len(text) * k // parts for k in range(parts + 1 if parts else 0)):
            self.tree = joined(self.tree, Piece(text[a:b], self.ranks.random()))
        self.tree = joined(self.tree, after)

    def _piece(self, position: int) -> tuple[int, str]:
        """Where the piece that holds the character at ``position`` begins, and its text."""
        node, begin = self.tree, 0
        while True:
            before = begin + (node.left.chars if node.left else 0)
            if position < before:
                node = node.left
            elif position < before + len(node.text):
                return before, node.text
            else:
                node, begin = node.right, before + len(node.text)

    def __str__(self) -> str:
        parts, above, node = [], [], self.tree
        while above or node:
            while node:
                above.append(node)
                node = node.left
            node = above.pop()
            parts.append(node.text)
            node = node.right
        return "".join(parts)


def counts_after_edits(edits: DataFrame) -> DataFrame:
    """Characters and tokens of each document's whole text right after each of its edits.

    ``edits`` has ``edit_id``, ``doc_id``, ``seq``, ``position``, ``removed`` and ``inserted``;
    other columns are ignored. Documents start empty; edits apply by ``seq``, then ``edit_id``.
    A repeated row is applied again. Null numbers count as 0, a null insertion as empty, and
    edits without a document as those of one more document.

    Spark sorts the log by document. A task reads its part as a stream and holds the text of
    one document at a time, however many edits it has.
    """
    number = [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("position", "removed")]
    log = edits.select("edit_id", "doc_id", "seq", *number, F.coalesce("inserted", F.lit("")).alias("inserted"))
    order = ["doc_id", "seq", "edit_id", "position", "removed", "inserted"]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        document, text = None, EditedText()
        for batch in batches:
            found = []
            for doc_id, *edit in zip(*(batch[c].to_pylist() for c in ("doc_id", "position", "removed", "inserted"))):
                if doc_id != document:
                    document, text = doc_id, EditedText()
                text.edit(*edit)
                found.append(text.counts)
            chars, tokens = zip(*found) if found else ((), ())
            yield pa.record_batch([batch["edit_id"], batch["doc_id"], batch["seq"], pa.array(chars, pa.int64()), pa.array(tokens, pa.int64())],
                                  ["edit_id", "doc_id", "seq", "n_chars", "n_tokens"])

    return log.repartition("doc_id").sortWithinPartitions(*order).mapInArrow(
        count, "edit_id bigint, doc_id bigint, seq bigint, n_chars bigint, n_tokens bigint")
