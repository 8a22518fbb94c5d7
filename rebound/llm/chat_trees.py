"""Chat conversations as token trees: turns that conversations share are kept once."""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rebound.llm.tokens import WordCachedEncoder, encoder

#: Roles whose texts a model learns to write.
LEARNT_ROLES = frozenset({"assistant"})
#: A tree takes no more conversations once it holds this many characters or conversations.
TREE_CHARS = 100_000
TREE_CONVERSATIONS = 1_000
# Strings that chat templates use to mark turns, as their first character and the rest.
_CONTROL = r"(?:\||/?s>|/?INST\]|/?SYS>)"
_OPEN = re.compile(rf"([<\[]\\*)(?={_CONTROL})")
_ESCAPED = re.compile(rf"([<\[]\\*)\\(?={_CONTROL})")

TREE_SCHEMA = (
    "input_ids array<int>, position_ids array<int>, "
    "turns array<struct<role: string, start: int, text_start: int, text_end: int, end: int, parent: int, "
    "ancestors: array<struct<start: int, end: int>>>>, "
    "loss_spans array<struct<start: int, end: int>>, conversations array<struct<conv_id: bigint, last_turn: int>>")
_SPAN = pa.struct([("start", pa.int32()), ("end", pa.int32())])
_TREE_TYPES = pa.schema([
    ("input_ids", pa.list_(pa.int32())), ("position_ids", pa.list_(pa.int32())),
    ("turns", pa.list_(pa.struct([("role", pa.string()), *((n, pa.int32()) for n in (
        "start", "text_start", "text_end", "end", "parent")), ("ancestors", pa.list_(_SPAN))]))),
    ("loss_spans", pa.list_(_SPAN)),
    ("conversations", pa.list_(pa.struct([("conv_id", pa.int64()), ("last_turn", pa.int32())])))])


def escape(text: str) -> str:
    r"""Put a backslash into every control string of a text, as in ``<\/s>``; ``unescape`` takes it out."""
    return _OPEN.sub(r"\1\\", text)


def unescape(text: str) -> str:
    """The text that ``escape`` was given."""
    return _ESCAPED.sub(r"\1", text)


def turn_marks(role: str) -> tuple[str, str]:
    """What the template puts before and after the text of a turn."""
    return f"<|{escape(role)}|>\n", "</s>\n"


class Tree:
    """Turns in depth-first order, each with the number of the turn before it in its conversations."""

    def __init__(self) -> None:
        self.turns: list[tuple[str, str, int]] = []  # role, text, turn before (-1: none)
        self.conversations: list[tuple[int | None, int]] = []  # id, number of the last turn
        self.chars = 0
        self._path: list[int] = []  # turns of the conversation added last

    def shared_turns(self, turns: list[tuple[str, str]]) -> int:
        """How many of a conversation's first turns are those of the conversation added last."""
        for k, (number, turn) in enumerate(zip(self._path, turns)):
            if self.turns[number][:2] != turn:
                return k
        return min(len(self._path), len(turns))

    def add(self, conv_id: int | None, turns: list[tuple[str, str]]) -> None:
        del self._path[self.shared_turns(turns):]
        for role, text in turns[len(self._path):]:
            self.turns.append((role, text, self._path[-1] if self._path else -1))
            self._path.append(len(self.turns) - 1)
            self.chars += len(text)
        self.conversations.append((conv_id, self._path[-1]))

    @property
    def full(self) -> bool:
        return self.chars >= TREE_CHARS or len(self.conversations) >= TREE_CONVERSATIONS

    def formatted(self, words: WordCachedEncoder) -> dict[str, object]:
        """The tree as a row of ``TREE_SCHEMA``."""
        marks = [turn_marks(role) for role, _, _ in self.turns]
        pieces = words.encode([p for (head, tail), (_, text, _) in zip(marks, self.turns) for p in (head, escape(text), tail)])
        edges = np.concatenate(([0], np.cumsum([len(p) for p in pieces]))).tolist()
        turns, positions, after = [], [], []
        for k, (role, _, parent) in enumerate(self.turns):
            start, text_start, text_end, end = edges[3 * k:3 * k + 4]
            before = after[parent] if parent >= 0 else 0
            positions.append(np.arange(before, before + end - start, dtype=np.int32))
            after.append(before + end - start)
            seen = []
            if parent >= 0:
                above = turns[parent]
                seen = above["ancestors"] + [{"start": above["start"], "end": above["end"]}]
                if len(seen) > 1 and seen[-2]["end"] == above["start"]:
                    seen[-2:] = [{"start": seen[-2]["start"], "end": above["end"]}]
            turns.append({"role": role, "start": start, "text_start": text_start, "text_end": text_end, "end": end,
                          "parent": parent, "ancestors": seen})
        return {
            "input_ids": np.concatenate(pieces).astype(np.int32), "position_ids": np.concatenate(positions), "turns": turns,
            "loss_spans": [{"start": t["text_start"], "end": t["text_end"]} for t in turns if t["role"] in LEARNT_ROLES],
            "conversations": [{"conv_id": i, "last_turn": last} for i, last in self.conversations]}


def conversation_trees(turns: DataFrame, tokenizer: str) -> DataFrame:
    """Conversations merged where they begin alike, as rows of ``TREE_SCHEMA`` to train on.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns aren't read.
    A conversation is its rows by ``turn``; rows that share a number are ordered by role and
    text, and repeated rows stay. A null role or text is an empty one. Rows without a
    ``conv_id`` are conversations of one turn. No rows give no trees.

    A tree lists the tokens of its turns depth first, each shared turn once. A token's
    ``position_ids`` entry is its place within its conversation. A turn's tokens attend to
    the tokens before them in the turn and to the intervals ``ancestors``, the turns before
    it in its conversations. ``loss_spans`` are the texts of ``LEARNT_ROLES``. Control
    strings in texts are escaped.

    Only conversations whose first turn occurs in another one as well are brought together,
    sorted by their turns. Where very many share a beginning, they fill several trees, in
    several tasks; each of these repeats the shared turns once.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    rows = turns.select("conv_id", turn.alias("item"))
    known = rows.where("conv_id is not null")
    firsts = (known.select("conv_id", "item.turn", F.xxhash64("item.role", "item.text").alias("digest")).groupBy("conv_id")
              .agg(F.min(F.struct("turn", "digest"))["digest"].alias("first")))
    common = firsts.groupBy("first").agg(F.count("*").alias("n")).where("n > 1")
    beginnings = firsts.join(common, "first", "left").select("conv_id", F.col("n").isNotNull().alias("is_shared"))
    whole = (known.join(beginnings, "conv_id").groupBy("conv_id", "is_shared")
             .agg(F.array_sort(F.collect_list("item")).alias("items")))
    alone = whole.where("not is_shared").select("conv_id", "items").union(
        rows.where("conv_id is null").select("conv_id", F.array("item")))
    path = F.transform("items", lambda t: F.xxhash64(t["role"], t["text"])).alias("path")
    together = (whole.where("is_shared").select("conv_id", "items", path).repartitionByRange("path", "conv_id")
                .sortWithinPartitions("path", "conv_id").select("conv_id", "items"))

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = encoder(tokenizer)
        for some in batched(_trees(batches), 100):
            yield pa.RecordBatch.from_pylist([t.formatted(words) for t in some], _TREE_TYPES)

    return alone.mapInArrow(build, TREE_SCHEMA).union(together.mapInArrow(build, TREE_SCHEMA))


def _trees(batches: Iterator[pa.RecordBatch]) -> Iterator[Tree]:
    """The trees of sorted conversations."""
    tree = Tree()
    for batch in batches:
        for conv_id, items in zip(batch["conv_id"], batch["items"]):
            turns = [(t["role"], t["text"]) for t in items.as_py()]
            if tree.conversations and (tree.full or not tree.shared_turns(turns)):
                yield tree
                tree = Tree()
            tree.add(conv_id.as_py(), turns)
    if tree.conversations:
        yield tree


def read_conversations(trees: DataFrame, tokenizer: str) -> DataFrame:
    """The conversations of ``conversation_trees``' result, from its tokens alone.

    Returns per conversation ``conv_id``, its ``turns`` (role and text), ``loss_text``, all
    text in its loss spans, and ``formatted_chars``, its length with marks and escapes.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decode = encoder(tokenizer).tokenizer.decode_batch
        kinds = pa.schema([("conv_id", pa.int64()), ("turns", pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))),
                           ("loss_text", pa.string()), ("formatted_chars", pa.int64())])
        for tokens, turns, losses, conversations in (row for batch in batches for row in zip(
                batch["input_ids"], *(batch[name].to_pylist() for name in ("turns", "loss_spans", "conversations")))):
            ids = tokens.values.to_numpy()
            spans = {(t[a], t[b]) for t in turns for a, b in (("start", "text_start"), ("text_start", "text_end"), ("text_end", "end"))}
            spans = sorted(spans | {(s["start"], s["end"]) for s in losses})
            text = dict(zip(spans, decode([ids[a:b].tolist() for a, b in spans], skip_special_tokens=False)))
            said = [unescape(text[t["text_start"], t["text_end"]]) for t in turns]
            sizes = [len(text[t["start"], t["text_start"]]) + len(text[t["text_start"], t["text_end"]]) + len(text[t["text_end"], t["end"]])
                     for t in turns]
            learnt = {s["start"]: unescape(text[s["start"], s["end"]]) for s in losses}
            for some in batched(conversations, 100):
                out = []
                for conversation in some:
                    path, k = [], conversation["last_turn"]
                    while k >= 0:
                        path.append(k)
                        k = turns[k]["parent"]
                    path.reverse()
                    out.append({"conv_id": conversation["conv_id"], "turns": [{"role": turns[k]["role"], "text": said[k]} for k in path],
                                "loss_text": "".join(learnt.get(turns[k]["text_start"], "") for k in path),
                                "formatted_chars": sum(sizes[k] for k in path)})
                yield pa.RecordBatch.from_pylist(out, kinds)

    return trees.mapInArrow(read, "conv_id bigint, turns array<struct<role: string, text: string>>, "
                                  "loss_text string, formatted_chars bigint")


def digests(conversations: DataFrame) -> DataFrame:
    """Sizes and SHA-256 digests of ``read_conversations``' result, to compare with the source."""
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return conversations.select(
        "conv_id", F.size("turns").cast("bigint").alias("n_turns"), _sha256(F.array_join(lines, "")).alias("turns_sha256"),
        F.char_length("loss_text").cast("bigint").alias("loss_chars"), _sha256(F.col("loss_text")).alias("loss_sha256"),
        "formatted_chars")


def _sha256(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)
