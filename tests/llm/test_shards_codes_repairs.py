"""Sharding, vector compression and conversation repair, against plain versions written here."""

from __future__ import annotations

import hashlib
import heapq
import random
import re
import zlib

import numpy as np
import pytest

from marketlens.llm import codes, queries, repair, sharding

NAN = float("nan")


# Sharding

@pytest.mark.parametrize("loads", [[0] * 8, [500, 3, 0, 0, 90, 0, 0, 7]])
def test_groups_go_to_the_least_loaded_shard(loads):
    for groups, size in ((1, 7), (8, 1), (100, 13), (5, 4)):
        heap, taken = [(load, i) for i, load in enumerate(loads)], [0] * 8
        heapq.heapify(heap)
        for _ in range(groups):
            load, i = heapq.heappop(heap)
            taken[i] += 1
            heapq.heappush(heap, (load + size, i))
        got = sharding.deal(loads, groups, size)
        assert sorted(l + n * size for l, n in zip(loads, got)) == sorted(l + n * size for l, n in zip(loads, taken))


def test_size_classes_are_exact_when_small_and_close_when_large(spark):
    sizes = [1, 2, 4095, 4096, 5001, 1_000_003, 2**40 + 12345]
    from pyspark.sql import functions as F
    rows = spark.createDataFrame([(s,) for s in sizes], "size long").select("size", sharding.size_class(F.col("size"))).collect()
    assert all(s == c for s, c in rows if s < 8192 and not s % 2 or s < 4096)
    assert all(c <= s <= c * (1 + 1 / 2048) for s, c in rows)


def test_equal_texts_share_a_shard_and_bytes_are_even(spark, scratch):
    # A third of all rows are copies of one text; null, empty and repeated rows are included.
    rng = random.Random(2)
    texts = ["copy " * 3] * 400 + ["é" * rng.randint(1, 60) + str(i) for i in range(790)] + [None, None, "", "x" * 5000]
    rows = [(i, t, "clash", "clash") for i, t in enumerate(texts)] + [(3, texts[3], "clash", "clash")]
    spark.createDataFrame(rows, "doc_id long, text string, shard string, _row string").repartition(5).write.parquet(
        f"{scratch}/documents.parquet")
    got = queries.sharded_documents(spark, scratch).collect()
    assert len(got) == len(rows) and {r.law for r in got} == {"bytes"} and {r.grown_shard for r in got} == {None}
    homes, slots, loads = {}, {}, [0] * 8
    for r in got:
        said = (texts[r.doc_id] or "").encode()
        assert (r["size"], r.text_crc32) == (len(said) + 1, zlib.crc32(said))
        homes.setdefault(said, set()).add(r.shard)
        slots.setdefault(r.shard, []).append(r.slot)
        loads[r.shard] += r["size"]
    assert all(len(home) == 1 for home in homes.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(loads) - min(loads) <= 60


def test_sharding_of_few_rows_and_none(spark):
    rows = spark.createDataFrame([("a", 5, 1), ("a", 5, 2)], "g string, size long, slot int")
    got = sharding.shard_rows(rows, "g", "size", 3).collect()
    assert len({r.shard for r in got}) == 1 and sorted(r.slot for r in got) == [0, 1]
    assert sharding.shard_rows(rows.limit(0), "g", "size", 3).count() == 0


# Vector compression

def plain_codes(vectors: np.ndarray, parts: int, entries: int, rounds: int):
    """Lloyd's rounds that compare every part with every entry."""
    whole = np.floor(4096 * vectors).astype(np.int64).reshape(len(vectors), parts, -1)
    books = whole[:entries].transpose(1, 0, 2).copy()
    for step in range(rounds + 1):
        far = ((whole[:, :, None] - books) ** 2).sum(axis=3)
        nearest = far.argmin(axis=2)
        if step == rounds:
            return nearest, far.min(axis=2).sum(axis=1), books
        for part in range(parts):
            for entry in set(nearest[:, part].tolist()):
                mine = whole[nearest[:, part] == entry, part]
                books[part, entry] = mine.sum(axis=0) // len(mine)


def vector_rows(spark, data, labels=None, first=0):
    rows = [(first + i, None if v is None else [None if x is None else float(x) for x in v], labels[i] if labels else i % 3, "clash")
            for i, v in enumerate(data)]
    return spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int, codes string")


@pytest.mark.parametrize("spread", [4, 400])  # coarse values give many ties and copies
def test_codes_equal_plain_rounds(spark, spread):
    data = np.random.default_rng(spread).integers(-spread, spread, (900, 16)).astype(np.float32) / spread
    odd = [None, [NAN] * 16, [None] + [1.0] * 15, [float("inf")] * 16]
    table = vector_rows(spark, data.tolist()).unionByName(vector_rows(spark, odd, first=-9))
    found = codes.compress(table.repartition(6), parts=4, entries=8, rounds=5)
    near, error, books = plain_codes(data.astype(float), 4, 8, 5)
    got = {r.vec_id: r for r in found.rows.collect()}
    assert len(got) == len(data) and (found.codebooks == books).all()
    assert all(list(got[i].codes) == near[i].tolist() and got[i].error == error[i] for i in range(len(data)))


def test_unmoved_entries_are_not_compared_again(monkeypatch):
    seen = []
    plain = codes.distances
    monkeypatch.setattr(codes, "distances", lambda parts, entries: seen.append((len(parts), len(entries))) or plain(parts, entries))
    parts, entries = np.array([[0], [4], [9]]), np.array([[0], [5], [9]])
    code, far = codes.assign(parts, entries, np.array([False, True, False]), np.array([0, 1, 2]), np.array([0, 9, 0]))
    assert (code.tolist(), far.tolist()) == ([0, 1, 2], [0, 1, 0])
    assert seen == [(1, 3), (2, 1)]  # one part lost its entry's distance, two meet the moved entry alone


def test_codes_of_few_vectors_and_none(spark, scratch):
    table = vector_rows(spark, [[1.0] * 8, [1.0] * 8, [0.0] * 8, None], labels=[None, None, 4, 4])
    table.write.parquet(f"{scratch}/embeddings.parquet")
    rows = sorted(queries.compressed_vectors(spark, scratch).collect())
    said = ",".join(",".join(str(x) for x in (4096, 4096, 0)) for _ in range(8))
    assert [(r.vec_id, r.code, r.error, r.label_error) for r in rows] == [
        (0, "00" * 8, 0, 0), (1, "00" * 8, 0, 0), (2, "02" * 8, 0, 0)]
    assert {r.codebooks_sha256 for r in rows} == {hashlib.sha256(said.encode()).hexdigest()}
    assert codes.compress(table.where("vec_id = 3")).rows.count() == 0
    with pytest.raises(ValueError, match="equal parts"):
        codes.compress(vector_rows(spark, [[1.0] * 9]))


# Conversation repair. All conversations are made up for the tests.

def plain_repair(rows: list[tuple[str, str]]) -> tuple[int, str, str]:
    """Lowest (cost, audit) over all edits with at most one row added beside each one, and the repaired text."""
    best = {"": (0, "", [])}
    seen = set()

    def roles(text: str) -> str:
        return text if re.fullmatch("s?(ua)*u?", text) else "!"

    def inserted(found: dict) -> dict:
        for _ in range(2):
            for done, (cost, audit, out) in list(found.items()):
                for new in ("user", "assistant"):
                    offer(found, roles(done + new[0]), cost + 2, audit + "I", [*out, new + ":"])
        return found

    def offer(found: dict, done: str, cost: int, audit: str, out: list) -> None:
        done = done[:1] + done[-1:] if done != "!" and len(done) > 3 else done  # what may follow depends on the end alone
        if done != "!" and (done not in found or (cost, audit) < found[done][:2]):
            found[done] = cost, audit, out

    for role, text in rows:
        gone = not text.strip() or (role, text) in seen
        extra = not gone and text.strip()[-1] not in ".!?"
        seen.add((role, text))
        after = {}
        for done, (cost, audit, out) in inserted(best).items():
            offer(after, done, cost + 3, audit + "D", out)
            if not gone:
                offer(after, roles(done + role[0]), cost + extra, audit + "K", [*out, f"{role}:{text}"])
                for new in ("user", "assistant"):
                    offer(after, roles(done + new[0]), cost + 2 + extra, audit + "R", [*out, f"{new}:{text}"])
        best = after
    whole = [value for done, value in inserted(best).items() if re.fullmatch("(s?(ua)+)?", done) or re.fullmatch("[su]a", done)]
    cost, audit, out = min(whole, key=lambda v: v[:2])
    return cost, audit, "\n".join(out)


@pytest.mark.parametrize("part", [2, 512])  # short parts make every conversation a long one
def test_repairs_are_the_cheapest(spark, monkeypatch, part):
    monkeypatch.setattr(repair, "PART", part)
    rng = random.Random(part)
    chats = {i: [(rng.choice(["system", "user", "user", "assistant", "assistant", "tool"]),
                  rng.choice(["One.", "Two!", "Three", " ", "", "Four?", f"Five {i}.", "Six. "])) for _ in range(rng.randint(1, 9))]
             for i in range(150)}
    rows = [(i, turn, role, text, "clash") for i, chat in chats.items() for turn, (role, text) in enumerate(chat)]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, part string")
    got = {r.conv_id: r for r in queries.repaired_conversations(table, table).collect()}
    for i, chat in chats.items():
        cost, audit, text = plain_repair(chat)
        assert (got[i].cost, got[i].audit) == (cost, audit)
        assert got[i].repaired_sha256 == hashlib.sha256(text.encode()).hexdigest()
        assert got[i].gaps == 0


def test_faults_of_conversations(spark):
    rows = [(1, None, "user", "First."), (1, 2, "user", "Hello."), (1, 2, "user", "Hello."), (1, 5, None, "Hm."), (1, 6, "assistant", "cut off"),
            (2, 0, "user", None), (None, 0, "user", "Who?"), (None, 1, "assistant", "You.")]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    ids = spark.createDataFrame([(1,), (1,), (2,), (3,)], "conv_id long")
    empty = hashlib.sha256(b"").hexdigest()
    got = {r.conv_id: tuple(r)[1:] for r in queries.repaired_conversations(table, ids).collect()}
    # Conversation 1: the second greeting goes, the first becomes the answer, and the row without a role asks the last question.
    text = "user:First.\nassistant:Hello.\nuser:Hm.\nassistant:cut off"
    assert got[1] == (2, 0, 1, 1, 4, 8, "KRDRK", hashlib.sha256(text.encode()).hexdigest())
    assert got[2] == (0, 1, 0, 0, 0, 3, "D", empty)
    assert got[3] == (0, 0, 0, 0, 0, 0, "", empty)
    conversations, turns = repair.repair_conversations(table)
    assert conversations.where("conv_id is null").first().audit == "KK"
    assert [t.edit for t in turns.where("conv_id is null").first().turns] == ["K", "K"]
    assert repair.repair_conversations(table.limit(0))[0].count() == 0
