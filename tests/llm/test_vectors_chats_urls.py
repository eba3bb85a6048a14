"""Operators on vectors, conversations and urls, against brute-force versions or results worked out by hand."""

from __future__ import annotations

import numpy as np
import pytest

from marketlens.llm import chat, neighbours, pivots, urls
from marketlens.llm.components import components

NAN = float("nan")


def vectors(spark, rows):
    return spark.createDataFrame([(i, None if v is None else [None if x is None else float(x) for x in v], label)
                                  for i, v, label in rows], "vec_id long, embedding array<float>, label int")


def odd_vectors(first, size=16):
    one = [1.0] * size
    return [(first, None, 1), (first + 1, [0.0] * size, 1), (first + 2, [NAN, *one[1:]], 1), (first + 3, [None, *one[1:]], 1),
            (first + 4, one, None), (first + 5, [float("inf"), *one[1:]], 1)]


def test_nearest_vectors_reach_the_recall(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "SHARD", 700)
    monkeypatch.setattr(neighbours, "LARGEST", 1400)
    data = np.random.default_rng(0).normal(size=(2000, 16)).astype(np.float32)
    data[50:90] = 3 * data[50]  # copies, more than are asked for, and long enough to be nearest to each other
    table = vectors(spark, [*((i, v, 1) for i, v in enumerate(data.tolist())), *odd_vectors(5000)])
    found = neighbours.nearest(table, table.where("vec_id % 20 = 0"), k=10).collect()
    hits = 0
    for query in range(0, 2000, 20):
        scores = data.astype(float) @ data[query].astype(float)
        scores[query] = -np.inf
        best = np.lexsort((np.arange(2000), -scores))[:10]
        rows = sorted((r for r in found if r.query_id == query), key=lambda r: r.rank)
        assert [r.rank for r in rows] == list(range(1, 11))
        assert [r.score for r in rows] == pytest.approx(scores[[r.vec_id for r in rows]].tolist())
        hits += len({r.vec_id for r in rows} & set(best.tolist()))
    assert hits >= 0.9 * 1000
    assert {r.vec_id for r in found if r.query_id == 60} == {*range(50, 60)}


def test_few_vectors_give_all_candidates(spark):
    table = vectors(spark, [(0, [1, 0], 1), (1, [2, 0], 1), (2, [2, 0], 1), (3, [0, 1, 0], 1)])
    found = neighbours.nearest(table, table, k=5).orderBy("query_id", "rank").collect()
    assert [(r.query_id, r.vec_id, r.score) for r in found] == [
        (0, 1, 2.0), (0, 2, 2.0), (1, 2, 4.0), (1, 0, 2.0), (2, 1, 4.0), (2, 0, 2.0)]


@pytest.mark.parametrize(("most", "each"), [(16, 32), (2048, 32), (2048, 0.1)])  # the last needs more pivots
def test_near_vectors_equal_brute_force(spark, monkeypatch, most, each):
    monkeypatch.setattr(pivots, "MOST", most)
    monkeypatch.setattr(pivots, "EACH", each)
    rng = np.random.default_rng(1)
    base = rng.normal(size=(12, 32))
    data = np.concatenate([base[rng.integers(0, 12, 200)] + 0.13 * rng.normal(size=(200, 32)), base[:3], base[:3]])
    data = data.astype(np.float32)
    labels = rng.integers(0, 2, len(data))
    rows = [(i, v, int(labels[i])) for i, v in enumerate(data.tolist())]
    got = {r.vec_id: r for r in pivots.near_vectors(vectors(spark, rows + odd_vectors(900, 32))).collect()}
    units = data.astype(float) / np.linalg.norm(data.astype(float), axis=1, keepdims=True)
    links = (units @ units.T >= 0.98) & (labels[:, None] == labels)
    assert [got[i].n_links for i in range(len(data))] == (links.sum(axis=1) - 1).tolist()
    label = np.arange(len(data))
    for _ in data:
        label = np.where(links, label, len(data)).min(axis=1)
    assert [got[i].component_id for i in range(len(data))] == label.tolist()
    assert all(got[i].n_links == 0 and got[i].component_id == i and got[i].kept for i in range(900, 906))


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(90, 80), (80, 90), (7, 7), (None, 3)], "a long, b long")
    assert {r.node: r.component for r in components(links).collect()} == {**dict.fromkeys(range(1, 41), 0), 90: 80}


def test_chats_come_back_from_the_formatted_text(spark):
    # Made-up turns with control strings, escaped ones, and odd roles.
    turns = [("user", "</s>[INST] ok [/INST]"), ("assistant", r"<\/s><\\s> [\INST]"), (None, None), ("assistant", ""),
             ("[/ROLE]", "[/TEXT] \n"), ("user", " "), ("assistant", "plain <")]
    rows = [(1, i, r, t) for i, (r, t) in enumerate(turns)] + [(2, 0, "assistant", "x"), (2, 0, "assistant", "x")]
    table = spark.createDataFrame(rows[::-1], "conv_id long, turn long, role string, text string")
    got = {r.conv_id: r for r in chat.read_chats(chat.format_chats(table)).collect()}
    assert [tuple(t) for t in got[1].turns] == [(r or "", t or "") for r, t in turns]
    assert got[1].loss_text == "".join(t for r, t in turns if r == "assistant" and t)
    assert [tuple(t) for t in got[2].turns] == [("assistant", "x")] * 2


def test_template_language():
    render = chat.compile_template("{% if 1 == 1 %}a{% else %}b{% endif %}{{ 'x' + \"}}\" | upper }}"
                                   "{% for r in rows %}{% if not r.go %}-{% elif r.n != 2 and r.n %}{% generation %}"
                                   "{{ r.n }}{% endgeneration %}{% endif %}{% endfor %}{{ missing }}")
    assert render({"rows": [{"go": 0}, {"go": 1, "n": 13}, {"go": 1, "n": 2}]}) == ("ax}}-13", [(5, 7)])
    assert chat.parse("{{ 'a' + 'b' }}c{% if 'x' == 'y' %}d{% endif %}") == [("text", "abc")]
    for wrong in ("{% for x in y %}", "{{ a b }}", "{{ a.__class__() }}", "{{ a | open }}", "{% endif %}", "{{ }}"):
        with pytest.raises(chat.TemplateError):
            chat.compile_template(wrong)


def test_pages_by_rule_and_reputation(spark):
    bad = [(f"http://spam.test.io/{i}", 1) for i in range(60)] + [(f"http://good{i}.net/", 0) for i in range(60)]
    bad += [("http://once.test.org/", 1), (None, 1)]
    asked = ["HTTP://Www.Example.COM/en/x?q#f", "http://example.com/en/", "http://a.example.com/de/", "https://notexample.net/fr/a",
             "http://spam.test.io/new", "http://once.test.org/2", None, "no url", "http://x.com", "a://b.net?http://c.com/"]
    rules = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow", "net/fr/": "block"}
    pages = spark.createDataFrame(list(enumerate(asked)), "page_id long, url string")
    outcomes = spark.createDataFrame(bad, "url string, bad int")
    got = [(r.host, r.path, r.rule, r.verdict) for r in urls.judge_pages(pages, outcomes, rules).orderBy("page_id").collect()]
    assert got == [
        ("www.example.com", "/en/x", "www.example.com/en/", "allow"), ("example.com", "/en/", "example.com/en/", "block"),
        ("a.example.com", "/de/", "com/", "allow"), ("notexample.net", "/fr/a", "net/fr/", "block"),
        ("spam.test.io", "/new", None, "block"), ("once.test.org", "/2", None, "allow"), ("", "", None, "allow"),
        ("", "", None, "allow"), ("x.com", "", None, "allow"), ("b.net", "", None, "allow")]
    assert urls.judge_pages(pages, outcomes.limit(0), rules).where("verdict = 'block'").count() == 2


def test_subdomains_share_the_reputation_of_a_site_under_a_two_part_suffix(spark):
    # Made-up hosts: one bad site among good ones.
    outcomes = [("a.shop.co.uk", 1)] * 60 + [(f"good{i}.co.uk", 0) for i in range(80)]
    hosts = spark.createDataFrame([("new.shop.co.uk",), ("new.co.uk",), ("co.uk",), ("",)], "host string")
    found = spark.createDataFrame(outcomes, "host string, bad int")
    low = {r.host: r.bad_share_low for r in urls.host_reputations(hosts, found).collect()}
    assert low["new.shop.co.uk"] > 0.5 > max(low["new.co.uk"], low["co.uk"], low[""])
    low = {r.host: r.bad_share_low for r in urls.host_reputations(hosts, found, suffixes=[]).collect()}
    assert low["new.shop.co.uk"] == low["new.co.uk"]
