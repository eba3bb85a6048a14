"""Pack tokenised documents into fixed-length training sequences.

Documents are cut into pieces of at most one sequence. The histogram of piece
lengths, not the pieces, is packed: lengths are placed longest first, each into
the packs that are shortest so far, and a pack stands for many sequences alike.
Pieces then find their place by their rank among the pieces of their length.
"""

from __future__ import annotations

import heapq
import string
import struct
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from marketlens.llm.tasks import numbered, slices, stored, with_row

CACHED = 600_000  # words whose ids a worker remembers
SIGNS = string.punctuation.encode()
# Characters that byte-level vocabularies write for bytes that aren't printable in Latin-1.
HIDDEN = [*range(33), *range(127, 161), 173]
WRITTEN = {byte: 256 + i for i, byte in enumerate(HIDDEN)}
PIECES = "doc_id long, doc_tokens long, start long, length long, ids binary"


class WordIds(dict):
    """Ids (little-endian unsigned 32-bit) of lower-cased words, found when first asked for.

    For byte-level tokenizers that drop white space and lower-case texts, the ids
    of a text are those of its words in order, so only new words reach the
    tokenizer. Of these, words of small letters go straight to its BPE model,
    since its other steps would leave them as they are.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.model = self.tokenizer.model

    def __missing__(self, word: bytes) -> bytes:
        head = word.rstrip(SIGNS)
        text = head.decode()
        last = unicodedata.normalize("NFC", text[-1:].lower())  # may end in a mark, which joins the signs
        if head != word and last.isalnum():  # signs after a letter or digit are encoded by themselves
            ids = self[head] + self[word[len(head):]]
        elif head == word and text.isalpha() and text == text.lower() and unicodedata.is_normalized("NFC", text):
            found = self.model.tokenize(text if text.isascii() else word.decode("latin-1").translate(WRITTEN))
            ids = struct.pack(f"<{len(found)}I", *[token.id for token in found])
        else:
            found = self.tokenizer.encode(word.decode(), add_special_tokens=False).ids
            ids = struct.pack(f"<{len(found)}I", *found)
        self[word] = ids
        return ids

    def encode(self, text: bytes) -> bytes:
        """Ids of a whole text."""
        if len(self) > CACHED:
            self.clear()
        return b"".join(map(self.__getitem__, text.lower().split()))


@lru_cache(maxsize=2)
def word_ids(path: str) -> WordIds:
    """The word ids of a tokenizer file, kept between the tasks of a worker."""
    return WordIds(path)


def token_pieces(docs: DataFrame, tokenizer: str, end_id: int = 1, most: int = 2048) -> DataFrame:
    """Tokenise whole texts, add ``end_id`` to each and cut them into pieces.

    Returns doc_id, doc_tokens (with the end id), start, length and ids
    (little-endian unsigned 32-bit) per piece. ``tokenizer`` is the path of a
    tokenizer file on every machine. Null and empty texts give the end id alone.
    """
    end = np.array([end_id], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = word_ids(tokenizer)
        for rows in slices(batches):
            texts = rows.column(1).cast(pa.binary()).to_pylist()
            out = []
            for doc, text in zip(rows.column(0).to_pylist(), texts):
                ids = known.encode(text or b"") + end
                out += [(doc, len(ids) // 4, at // 4, min(most, (len(ids) - at) // 4), ids[at:at + 4 * most])
                        for at in range(0, len(ids), 4 * most)]
            if out:
                columns = [pa.array(c, t) for c, t in zip(zip(*out), [pa.int64()] * 4 + [pa.binary()])]
                yield pa.record_batch(columns, names=["doc_id", "doc_tokens", "start", "length", "ids"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, PIECES)


def place_lengths(histogram: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Shortest-pack-first packing of a length histogram.

    Returns places (length, first rank, end rank, first sequence, offset): the
    pieces of that length with those ranks start at ``offset`` in consecutive
    sequences. At most one pack is split per length, so there are few places
    whatever the counts.
    """
    packs: list[tuple[int, int, int]] = []  # tokens used, first sequence, sequences
    places, sequences = [], 0
    for length in sorted(histogram, reverse=True):
        rank, total = 0, histogram[length]
        while rank < total:
            if packs and packs[0][0] + length <= capacity:
                used, first, count = heapq.heappop(packs)
                taken = min(count, total - rank)
                if taken < count:
                    heapq.heappush(packs, (used, first + taken, count - taken))
                layers = 1
            else:  # a new pack is the shortest until no further piece of this length fits
                layers = min(capacity // length, total - rank)
                used, first, taken = 0, sequences, (total - rank) // layers
                sequences += taken
            for _ in range(layers):
                places.append((length, rank, rank + taken, first, used))
                rank, used = rank + taken, used + length
            heapq.heappush(packs, (used, first, taken))
    return places


def pack(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Give every row of ``pieces`` a sequence_id and an offset in that sequence.

    ``pieces`` has a column length, 1 to ``capacity``; other columns are kept, but
    for any named like the new ones. Sequences are gapless from offset 0. Repeated
    rows are pieces of their own. An empty table gives an empty result.

    Only row numbers and lengths are ranked and placed; the other columns, token
    ids among them, are joined to their places once.
    """
    rows = with_row(pieces.drop("sequence_id", "offset"))
    histogram = {r.length: r["count"] for r in rows.groupBy("length").count().collect()}
    if any(not 0 < length <= capacity for length in histogram):
        raise ValueError(f"piece lengths must lie between 1 and {capacity}")
    places = rows.sparkSession.createDataFrame(place_lengths(histogram, capacity),
                                               "length long, _from long, _to long, _first long, offset long")
    ranked = numbered(rows.select("_row", "length"), "length").withColumnRenamed("_at", "_rank")
    placed = stored(ranked.join(places, "length").where("_rank >= _from and _rank < _to").select(
        "_row", (F.col("_first") + F.col("_rank") - F.col("_from")).alias("sequence_id"), "offset"))
    return rows.join(placed, "_row").drop("_row")
