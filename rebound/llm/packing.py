"""Packing documents into token sequences of fixed length with balanced attention cost."""

from __future__ import annotations

import heapq
import zlib
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame

from rebound.llm.tokens import KEPT_WORDS, encoder

SCHEMA = ("doc_id bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, "
          "sequence_id bigint, offset bigint")


class Piece(NamedTuple):
    """``length`` tokens of document number ``doc`` from its token ``start`` on, at ``offset`` of a sequence."""

    doc: int
    start: int
    length: int
    sequence: int
    offset: int


def attention_cost(length: int, quadratic: float) -> float:
    """Estimated cost of a run of tokens that attend to each other, in units of one token."""
    return length + quadratic * length * length


def pack(lengths: Iterable[tuple[int, int]], capacity: int, quadratic: float) -> list[Piece]:
    """Pack ``(doc, tokens)`` pairs whose tokens sum to a multiple of ``capacity`` into full sequences.

    A document of ``capacity`` tokens or more first fills sequences of its own. What
    is left is placed in descending order, each document in the sequence of lowest
    cost so far that has room. If it has more tokens than that sequence has room for,
    it is cut there and its rest goes on to the next lowest one.
    """
    pieces, rest, total = [], [], 0
    for doc, tokens in lengths:
        total += tokens
        for start in range(0, tokens - capacity + 1, capacity):
            pieces.append(Piece(doc, start, capacity, len(pieces), 0))
        if tokens % capacity:
            rest.append((tokens % capacity, doc, tokens - tokens % capacity))
    if total % capacity:
        raise ValueError(f"{total} tokens don't fill sequences of {capacity}")
    rest.sort(key=lambda r: (-r[0], r[1]))
    lowest = [(0.0, sequence, 0) for sequence in range(len(pieces), total // capacity)]
    for tokens, doc, start in rest:
        while tokens:
            cost, sequence, used = heapq.heappop(lowest)
            length = min(tokens, capacity - used)
            pieces.append(Piece(doc, start, length, sequence, used))
            if used + length < capacity:
                heapq.heappush(lowest, (cost + attention_cost(length, quadratic), sequence, used + length))
            start, tokens = start + length, tokens - length
    return pieces


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int = 2, capacity: int = 4096,
                   quadratic: float = 1 / 4096, window: int = 512, kept_words: int = KEPT_WORDS) -> DataFrame:
    """Tokenize ``docs`` and pack every token into sequences of at most ``capacity`` tokens.

    Reads ``doc_id`` and ``text``; a document's tokens are its text's ids by the
    ``tokenizer`` file and ``end_id`` (null or empty text: ``end_id`` alone). Returns
    one row per piece of a document: ``start`` and ``length`` in its tokens,
    ``ids_crc32`` of its ids as little-endian unsigned 32-bit integers, the document's
    ``doc_tokens``, and the piece's ``sequence_id`` and ``offset``. Rows that share a
    ``doc_id`` are packed as separate documents.

    Each task packs the documents it reads, ``window`` full sequences at a time, so
    texts aren't shuffled and memory is bounded by the window and the longest
    document. All sequences are full but for the last tokens of a task: these make
    sequences whose lengths are powers of two, which need no padding either.
    ``kept_words`` bounds the words whose ids a worker remembers; fewer take less
    memory and more time.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        first = TaskContext.get().partitionId() << 33
        waiting: list[tuple[object, np.ndarray, int, int]] = []  # id, tokens to pack, those before, all
        held = 0

        def packed(size: int, count: int) -> pd.DataFrame:
            """Pack the first ``size * count`` waiting tokens into ``count`` sequences."""
            nonlocal first, held
            taken, room = 0, size * count
            while room and taken < len(waiting):
                room -= min(room, len(waiting[taken][1]))
                taken += 1
            part = waiting[:taken]
            over = sum(len(w[1]) for w in part) - size * count
            doc_id, ids, before, tokens = part[-1]
            fits = len(ids) - over
            waiting[:taken] = [(doc_id, ids[fits:], before + fits, tokens)] if over else []
            part[-1] = (doc_id, ids[:fits], before, tokens)
            pieces = pack(((k, len(w[1])) for k, w in enumerate(part)), size, quadratic)
            out = pd.DataFrame({
                "doc_id": pd.array([part[p.doc][0] for p in pieces], dtype="Int64"),
                "start": [part[p.doc][2] + p.start for p in pieces],
                "length": [p.length for p in pieces],
                "ids_crc32": [zlib.crc32(part[p.doc][1][p.start:p.start + p.length]) for p in pieces],
                "doc_tokens": [part[p.doc][3] for p in pieces],
                "sequence_id": [first + p.sequence for p in pieces],
                "offset": [p.offset for p in pieces],
            })
            first += count
            held -= size * count
            return out

        for batch in batches:
            for at in range(0, len(batch), 1000):
                part = batch.iloc[at:at + 1000]
                for doc_id, ids in zip(part["doc_id"].tolist(), encoder(tokenizer, kept_words).encode(part["text"].tolist())):
                    ids = np.append(ids, np.uint32(end_id))
                    waiting.append((None if pd.isna(doc_id) else int(doc_id), ids, 0, len(ids)))
                    held += len(ids)
                while held >= window * capacity:
                    yield packed(capacity, window)
        if held >= capacity:
            yield packed(capacity, held // capacity)
        while held:
            yield packed(1 << (held.bit_length() - 1), 1)

    return docs.select("doc_id", "text").mapInPandas(run, SCHEMA)
