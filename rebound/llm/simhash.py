"""Near-duplicate documents by SimHash fingerprints, matched on shared blocks of bits."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rebound.llm.components import connected_components
from rebound.llm.shared import stored

BITS = 64
SEED = 42
# Fingerprints that share a block key are compared pair by pair up to this many;
# beyond it, comparing through single-bit changes makes fewer rows than the pairs would.
CROWD = 64


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """The text's 64-bit SimHash as a signed integer.

    Words are runs of anything but ASCII white space, with A-Z in lower case. Every
    run of ``shingle`` words counts once per occurrence; a shorter text is one
    shingle. A bit is set if over half the shingles' XXH64 values set it. A null text
    or one without words gives 0.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    last = ends[shingle - 1:] if len(words) >= shingle else ends[-1:]
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[s:e], SEED) for s, e in zip(starts.tolist(), last.tolist())), "<u8", len(last))
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    chosen = 2 * bits.sum(axis=0, dtype=np.int64) > len(hashes)
    return int(np.packbits(chosen, bitorder="little").view("<i8")[0])


def with_fingerprints(docs: DataFrame, shingle: int = 3, also: Sequence[str] = ()) -> DataFrame:
    """``doc_id``, the columns ``also`` and the bigint ``simhash`` of each document."""

    @F.pandas_udf("bigint")
    def simhash(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in parts:
            yield pd.Series([fingerprint(t, shingle) for t in texts], dtype="int64")

    return docs.select("doc_id", *also, simhash("text").alias("simhash"))


def near_duplicates(docs: DataFrame, shingle: int = 3, max_distance: int = 2, blocks: int = 4,
                    also: Sequence[str] = ()) -> DataFrame:
    """Group documents whose fingerprints are linked by steps of at most ``max_distance`` bits.

    Returns, for each row of ``docs`` (``doc_id``, ``text``; other columns are not
    read, but those named in ``also`` are handed on), ``doc_id``, ``fingerprint`` (16
    hexadecimal digits), ``component_id``, the smallest ``doc_id`` reachable through links,
    itself included, and ``component``, a number of the group that differs from all other
    groups' even where ids repeat. A row without a ``doc_id`` gets its fingerprint, but links
    nothing and has a null ``component_id`` and ``component``.

    Copies share a fingerprint and are reduced to one row before any comparison. The
    bits are split into ``blocks`` blocks; two fingerprints within ``max_distance``
    bits agree on at least ``blocks - max_distance`` of them, so only rows sharing
    such blocks are compared. See ``fingerprint_links`` for crowded blocks.
    """
    prints = stored(with_fingerprints(docs, shingle, also), "simhash")
    nodes = stored(prints.where("doc_id is not null").groupBy("simhash").agg(F.min("doc_id").alias("least_id")), "simhash-nodes")
    found = connected_components(fingerprint_links(nodes.select("simhash", F.col("simhash").alias("node")), max_distance, blocks))
    reached = (nodes.withColumnRenamed("simhash", "node").join(found, "node", "left")
               .select(F.col("node").alias("simhash"), F.coalesce("component", "node").alias("component"), "least_id"))
    ids = reached.groupBy("component").agg(F.min("least_id").alias("component_id"))
    groups = reached.drop("least_id").join(ids, "component")
    known = F.col("doc_id").isNotNull()
    return prints.join(groups, "simhash", "left").select(
        "doc_id", *also, F.lpad(F.lower(F.hex("simhash")), 16, "0").alias("fingerprint"),
        F.when(known, F.col("component_id")).alias("component_id"), F.when(known, F.col("component")).alias("component"))


def fingerprint_links(nodes: DataFrame, max_distance: int, blocks: int) -> DataFrame:
    """Links ``a``, ``b`` between nodes that connect all fingerprints within ``max_distance`` bits.

    ``nodes`` has one row per distinct ``simhash`` with its ``node`` id. Fingerprints
    that agree on a set of blocks are compared pair by pair. Where more than ``CROWD``
    share one, as in a large group of near copies, pairs would grow with the square
    of the group. There each fingerprint is instead listed under itself and under
    every change of up to half the distance: two fingerprints meet under one entry
    exactly if they are close enough. An entry has few members whatever the size of
    the group, since fingerprints are distinct.
    """
    if not 0 <= max_distance < blocks or max_distance > 2:
        raise ValueError("max_distance must be 0, 1 or 2 and below the number of blocks")
    keyed = nodes.select("*", F.posexplode(F.array(*[F.col("simhash").bitwiseAND(F.lit(m)) for m in _masks(
        blocks, blocks - max_distance)])).alias("choice", "key"))
    sizes = keyed.groupBy("choice", "key").agg(F.count("*").alias("members")).where("members > 1")
    shared = stored(keyed.join(sizes, ["choice", "key"]), "simhash-blocks")

    few = shared.where(F.col("members") <= CROWD).select("choice", "key", "simhash", "node")
    other = few.select("choice", "key", F.col("simhash").alias("simhash_b"), F.col("node").alias("node_b"))
    near = F.bit_count(F.col("simhash").bitwiseXOR(F.col("simhash_b"))) <= max_distance
    pairs = (few.join(other, ["choice", "key"]).where((F.col("simhash") < F.col("simhash_b")) & near)
             .select(F.col("node").alias("a"), F.col("node_b").alias("b")))

    crowded = shared.where(F.col("members") > CROWD).select("simhash", "node").distinct()
    entries = crowded.select("node", F.explode(_entries(F.col("simhash"), max_distance)).alias("entry"))
    meeting = entries.groupBy("entry").agg(F.min("node").alias("b"), F.collect_set("node").alias("nodes"))
    return pairs.union(meeting.where(F.size("nodes") > 1).select(F.explode("nodes").alias("a"), "b"))


def _entries(simhash: Column, max_distance: int) -> Column:
    """Entries under which two fingerprints meet exactly if they differ in at most ``max_distance`` bits."""
    bits = [_signed(1 << bit) for bit in range(BITS)]
    if max_distance == 1:  # without one bit, equal
        return F.array(*[F.struct(F.lit(k).alias("bit"), simhash.bitwiseAND(F.lit(~b)).alias("rest"))
                         for k, b in enumerate(bits)])
    changes = [simhash.bitwiseXOR(F.lit(b)) for b in bits] if max_distance == 2 else []
    return F.array(*[F.struct(F.lit(-1).alias("bit"), c.alias("rest")) for c in [simhash, *changes]])


def _masks(blocks: int, kept: int) -> Iterable[int]:
    """A mask for every choice of ``kept`` of the ``blocks`` blocks of bits."""
    edges = [BITS * k // blocks for k in range(blocks + 1)]
    block = [(1 << high) - (1 << low) for low, high in zip(edges, edges[1:])]
    return [_signed(sum(choice)) for choice in combinations(block, kept)]


def _signed(value: int) -> int:
    return value - (1 << BITS) if value >= 1 << (BITS - 1) else value
