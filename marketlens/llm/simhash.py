"""Near-duplicate documents by SimHash fingerprints and anchor-point covering.

A fingerprint has 64 bits, cut into blocks. A key is one block or several side by
side; there are so many blocks that two fingerprints which differ in at most
``max_bits`` bits differ in at most one bit of some key. For each key the anchors
are the words of a perfect Hamming code (with the bits beyond the code's length as
they are), so every value lies within one bit of its nearest anchor. A fingerprint
is sent to all anchors within that covering radius plus the one bit of the key, as
far as they are nearest to any value one bit away; close fingerprints thus always
meet. Large tables have longer keys, so that few others meet at an anchor.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from marketlens.llm.components import components
from marketlens.llm.tasks import annotate, paired_parts, slices, stored

SEED = 42
MOST = 8192  # rows compared with each other in one block
SHORT = 48  # groups up to this size are compared row by row, all groups at once
COPY = 2000  # comparisons that cost as much as sending a fingerprint to one more anchor


def fingerprint(text: bytes, words: int) -> int:
    """SimHash of the text's word shingles as a signed 64-bit number; 0 without words."""
    parts = text.lower().split()
    if not parts:
        return 0
    shingles = map(b" ".join, zip(*(parts[i:] for i in range(words)))) if len(parts) >= words else [b" ".join(parts)]
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), np.uint64)
    counts = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 15):
        bits = np.unpackbits(hashes[at:at + (1 << 15)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts += bits.sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, words: int) -> DataFrame:
    """doc_id and ``bits``, the fingerprint of the whole text; null texts count as empty."""
    def compute(texts: pa.Array) -> list[pa.Array]:
        return [pa.array([fingerprint(t or b"", words) for t in texts.cast(pa.binary()).to_pylist()], pa.int64())]

    return annotate(docs, StructType().add("bits", "long"), compute, keep=["doc_id"])


def keys(max_bits: int, joined: int) -> list[list[int]]:
    """The bit positions of each key of ``joined`` blocks.

    If every key held two differing bits or more, the blocks together would
    hold more than ``max_bits``.
    """
    blocks = max_bits // 2 + 1 if joined == 1 else max(max_bits + joined - 1, joined)
    edges = np.linspace(0, 64, blocks + 1).astype(int).tolist()
    return [[at for i in chosen for at in range(edges[i], edges[i + 1])] for chosen in combinations(range(blocks), joined)]


def joined_blocks(rows: int, max_bits: int) -> int:
    """How many blocks to join in a key: more keys cost copies, longer keys save comparisons."""
    def cost(joined: int) -> float:
        found = keys(max_bits, joined)
        bits = len(found[0])
        checks = (bits + 1).bit_length() - 1  # a Hamming code of 2 ** checks - 1 bits
        copies = 2 ** (checks - 1) + bits - 2 ** checks + 1
        return len(found) * copies * (COPY + rows * copies / 2 ** (bits - checks))

    return min(range(1, 5), key=cost)


def anchors(bits: np.ndarray, max_bits: int, joined: int = 1) -> tuple[np.ndarray, np.ndarray]:
    """Anchors that each fingerprint is sent to: row numbers and anchor numbers."""
    rows, found, chosen = [], [], keys(max_bits, joined)
    for number, key in enumerate(chosen):
        code = 2 ** ((len(key) + 1).bit_length() - 1) - 1
        value, syndrome = np.zeros((2, len(bits)), np.int64)
        for i, at in enumerate(key):
            bit = (bits >> at) & 1
            value |= bit << i
            if i < code:
                syndrome ^= bit * (i + 1)
        # The value itself and each one a bit away, with the bit that leads on to the nearest code word.
        flips = np.concatenate([[0], 1 << np.arange(len(key))])
        off = syndrome[:, None] ^ np.concatenate([np.arange(code + 1), np.zeros(len(key) - code, int)])
        homes = np.sort(value[:, None] ^ flips ^ np.where(off, 1 << np.maximum(off - 1, 0), 0), axis=1)
        new = np.ones(homes.shape, bool)
        new[:, 1:] = homes[:, 1:] != homes[:, :-1]
        rows.append(np.nonzero(new)[0])
        found.append(homes[new] * len(chosen) + number)
    return np.concatenate(rows), np.concatenate(found)


def differing(one: np.ndarray, other: np.ndarray | np.int64) -> np.ndarray:
    """Number of bits in which fingerprints differ; counted unsigned, so that the top bit counts like any other."""
    return np.bitwise_count((one ^ other).view(np.uint64))


def short_links(key: np.ndarray, bits: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links within equal keys of sorted rows, each row against the next, the one after it and so on."""
    left, right, at, step = [], [], np.arange(len(key)), 0
    while len(at):
        step += 1
        at = at[at + step < len(key)]
        at = at[key[at] == key[at + step]]
        close = at[differing(bits[at], bits[at + step]) <= max_bits]
        left.append(bits[close])
        right.append(bits[close + step])
    return np.concatenate(left or [bits[:0]]), np.concatenate(right or [bits[:0]])


def group_links(bits: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that span each connected set of one group; a reached row is not compared again as a target."""
    left, right, rest = [], [], np.unique(bits)
    while len(rest):
        reached, rest = [rest[:1]], rest[1:]
        while reached:
            for one in reached.pop():
                close = differing(rest, one) <= max_bits
                if close.any():
                    reached.append(rest[close])
                    left.append(np.full(close.sum(), one))
                    right.append(rest[close])
                    rest = rest[~close]
    return np.concatenate(left or [bits[:0]]), np.concatenate(right or [bits[:0]])


def near_links(distinct: DataFrame, max_bits: int) -> DataFrame:
    """Links a, b that connect all values of ``bits`` differing in ``max_bits`` bits or fewer."""
    if not 0 <= max_bits <= 7:
        raise ValueError("max_bits must lie between 0 and 7")
    joined = joined_blocks(distinct.count(), max_bits)

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in slices(batches, 4096):
            bits = rows.column(0).to_numpy(zero_copy_only=False)
            at, anchor = anchors(bits, max_bits, joined)
            yield pa.record_batch([pa.array(anchor), pa.array(bits[at])], names=["anchor", "bits"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept: list[tuple[np.ndarray, np.ndarray]] = []
        for batch in batches:
            if not batch.num_rows:
                continue
            block, bits = (batch.column(i).to_numpy(zero_copy_only=False) for i in range(2))
            kept.append((block, bits))
            if block[0] == block[-1] and kept[0][0][0] == block[-1]:
                continue
            block, bits = (np.concatenate(x) for x in zip(*kept))
            last = np.searchsorted(block == block[-1], True)
            kept = [(block[last:], bits[last:])]
            yield from linked(block[:last], bits[:last])
        if kept:
            yield from linked(*(np.concatenate(x) for x in zip(*kept)))

    def linked(block: np.ndarray, bits: np.ndarray) -> Iterator[pa.RecordBatch]:
        starts = np.flatnonzero(np.concatenate([[True], block[1:] != block[:-1]]))
        sizes = np.diff(np.append(starts, len(block)))
        short = np.repeat(sizes <= SHORT, sizes)
        found = [short_links(block[short], bits[short], max_bits)]
        found += [group_links(bits[s:s + n], max_bits) for s, n in zip(starts, sizes) if n > SHORT]
        for a, b in found:
            if len(a):
                yield pa.record_batch([pa.array(a), pa.array(b)], names=["a", "b"])

    spread_out = distinct.select("bits").mapInArrow(spread, "anchor long, bits long")
    blocks = paired_parts(spread_out, "anchor", "bits", MOST).select(
        F.xxhash64("anchor", "low", "high").alias("block"), "bits")
    return blocks.repartition("block").sortWithinPartitions("block").mapInArrow(compare, "a long, b long")


def near_duplicates(docs: DataFrame, words: int = 4, max_bits: int = 4) -> DataFrame:
    """Group documents whose fingerprints are linked, directly or through others.

    Returns doc_id, ``bits`` (the fingerprint as a signed number) and
    component_id, the smallest doc_id of the group, for every row of ``docs``.
    Null and empty texts have the fingerprint 0. Repeated rows are returned
    repeatedly. A null doc_id is no candidate for component_id. Other columns
    are not read. An empty table gives an empty result.
    """
    prints = stored(fingerprints(docs, words))
    distinct = stored(prints.groupBy("bits").agg(F.min("doc_id").alias("first")))
    groups = components(near_links(distinct, max_bits))
    marked = (distinct.join(groups, distinct.bits == groups.node, "left")
              .select("bits", "first", F.coalesce("component", "bits").alias("component")))
    smallest = marked.groupBy("component").agg(F.min("first").alias("component_id"))
    return (prints.join(marked.join(smallest, "component").select("bits", "component_id"), "bits")
            .select("doc_id", "bits", "component_id"))
