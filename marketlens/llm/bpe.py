"""Byte-level BPE as a lazily determinised transducer, and a streaming decoder.

A token can end a text's encoding only where it follows the last token of the
encoding of what stands before it. The transducer therefore follows, for every
place where the next token may begin, that last token and the way into the
vocabulary's trie. A set of such pairs is one deterministic state; states and
their transitions are made when a text first needs them.
"""

from __future__ import annotations

import base64
import codecs
import struct
from collections.abc import Iterable, Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from marketlens.llm.tasks import annotate

# The split pattern that belongs to the rank files.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
MOST_STATES = 400_000  # states kept before they are made anew
MOST_WORDS = 1_500_000  # words whose ids a worker remembers
START = -1


class Transducer:
    """Turns bytes into the ids that merging by rank gives, in one pass from left to right."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = {i: token for token, i in ranks.items()}
        self.trie: dict[int, int] = {}  # node * 256 + byte: next node; 0 is the root
        self.ends: dict[int, int] = {}  # node: the token that ends there
        nodes = 1
        for token, i in ranks.items():
            node = 0
            for byte in token:
                node = self.trie.setdefault(node << 8 | byte, nodes)
                nodes += node == nodes
            self.ends[node] = i
        self.inner = {step >> 8 for step in self.trie}  # nodes that a longer token goes on from
        self.lengths = {i: len(token) for token, i in ranks.items()}
        self.forget()

    def forget(self) -> None:
        """Drop all states but the first, and what was found for them."""
        self.states = [((0, START),)]
        self.numbers = {self.states[0]: 0}
        self.steps: dict[int, tuple[int, int, bool]] = {}  # state * 256 + byte: what step() returns
        self.follows: dict[tuple[int, int], bool] = {}  # last token, token: may_follow()

    @lru_cache(maxsize=None)
    def halves(self, token: bytes) -> tuple[bytes, ...]:
        """The two parts that are merged last into a token; other parts if merging doesn't give it."""
        parts = [token[i:i + 1] for i in range(len(token))]
        while len(parts) > 2:
            found = [(self.ranks.get(a + b, len(self.ranks)), i) for i, (a, b) in enumerate(zip(parts, parts[1:]))]
            rank, i = min(found)
            if rank >= self.ranks[token]:
                break
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
        return tuple(parts)

    def may_follow(self, last: int, token: int) -> bool:
        """Whether two tokens stay as they are when the bytes of both are merged together.

        Goes back in time from the finished tokens, undoing the later merge first.
        The parts that face each other must not merge before either is taken up
        by its own token; at equal rank the leftmost merge comes first.
        """
        right = self.tokens[token]
        if len(self.halves(right)) > 2:
            return False
        if last == START:
            return True
        left, left_until, right_until = self.tokens[last], len(self.ranks), len(self.ranks)
        while True:
            across = self.ranks.get(left + right, len(self.ranks))
            if across < left_until and across <= right_until:
                return False
            if self.ranks[left] > self.ranks[right]:
                if len(left) == 1:
                    return True
                left_until, left = self.ranks[left], self.halves(left)[-1]
            else:
                if len(right) == 1:
                    return True
                right_until, right = self.ranks[right], self.halves(right)[0]

    def step(self, state: int, byte: int) -> tuple[int, int, bool]:
        """Make the transition from ``state`` by ``byte``.

        Returns the next state, the last token there, and whether all tokens up
        to there are settled because no longer one is under way.
        """
        live, last = [], START
        for node, before in self.states[state]:
            node = self.trie.get(node << 8 | byte)
            if node is None:
                continue
            if node in self.inner:
                live.append((node, before))
            token = self.ends.get(node)
            if token is not None and last == START:
                known = self.follows.get((before, token))
                if known is None:
                    known = self.follows[before, token] = self.may_follow(before, token)
                if known:
                    last = token
        key = (*live, (0, last))
        number = self.numbers.setdefault(key, len(self.states))
        if number == len(self.states):
            self.states.append(key)
        self.steps[state << 8 | byte] = out = number, last, not live
        return out

    def encode(self, piece: bytes) -> list[int]:
        """Ids of one piece; tokens are put out as soon as none can reach across their end."""
        if piece in self.ranks:
            return [self.ranks[piece]]
        if len(self.states) > MOST_STATES:
            self.forget()
        steps, state, lasts, out = self.steps, 0, [], []
        for byte in piece:
            state, last, settled = steps.get(state << 8 | byte) or self.step(state, byte)
            lasts.append(last)
            if settled:
                out += self.settled(lasts)
                lasts.clear()
        return out + self.settled(lasts)

    def settled(self, lasts: list[int]) -> list[int]:
        """The tokens that lead to the last place, found from there backwards."""
        out, at = [], len(lasts)
        while at:
            out.append(lasts[at - 1])
            at -= self.lengths[lasts[at - 1]]
        return out[::-1]


class WordIds(dict):
    """Ids (little-endian unsigned 32-bit) of the pieces seen so far."""

    def __init__(self, transducer: Transducer):
        self.transducer = transducer

    def __missing__(self, piece: str) -> bytes:
        found = self.transducer.encode(piece.encode())
        ids = struct.pack(f"<{len(found)}I", *found)
        if len(self) > MOST_WORDS:
            self.clear()
        if len(piece) < 64:
            self[piece] = ids
        return ids


class Codec:
    """Encodes and decodes whole texts by a rank file."""

    def __init__(self, path: str):
        with open(path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.transducer = Transducer(ranks)
        self.known = WordIds(self.transducer)
        self.pieces = regex.compile(SPLIT)

    def encode(self, text: str) -> bytes:
        """Ids of the text as little-endian unsigned 32-bit numbers."""
        return b"".join(map(self.known.__getitem__, self.pieces.findall(text)))

    def decode(self, ids: Iterable[int], together: int = 4096) -> Iterator[str]:
        """Text of a stream of ids, in parts; a character cut by a token waits for its other bytes."""
        utf8, part = codecs.getincrementaldecoder("utf-8")("replace"), []
        for i in ids:
            part.append(self.transducer.tokens[i])
            if len(part) == together:
                yield utf8.decode(b"".join(part))
                part.clear()
        yield utf8.decode(b"".join(part), True)


@lru_cache(maxsize=2)
def codec(path: str) -> Codec:
    """The codec of a rank file, kept between the tasks of a worker."""
    return Codec(path)


def encode_documents(docs: DataFrame, ranks: str, keep: Sequence[str] | None = None) -> DataFrame:
    """Encode the whole text of every row of ``docs`` and decode the ids again.

    Adds ids (little-endian unsigned 32-bit) and decoded. Null texts count as
    empty, and empty texts have no ids. ``ranks`` is the path of a rank file on
    every machine. ``keep`` names the columns to return beside these, by default
    all; columns with their names are replaced.
    """
    def compute(texts: pa.Array) -> list[pa.Array]:
        own = codec(ranks)
        ids = [own.encode(text or "") for text in texts.to_pylist()]
        decoded = ["".join(own.decode(np.frombuffer(i, "<u4").tolist())) for i in ids]
        return [pa.array(ids, pa.binary()), pa.array(decoded, pa.string())]

    return annotate(docs, StructType().add("ids", "binary").add("decoded", "string"), compute, keep)
