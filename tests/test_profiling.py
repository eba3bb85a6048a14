"""Profiling: SQL definitions where one exists, laws for the model fits."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from marketlens import catalog
from marketlens.plans import profiling as pf
from marketlens.sources.keyed import KeyedTable
from tests.oracle import duck_rows, oracle_text

SQL_QUERIES = ["behaviour_matrix", "cluster_index", "classification_metrics", "customer_score",
               "profile_labels", "profile_upsert"]


@pytest.fixture(scope="module")
def matrix_np(spark, sf001):
    cols, rows = duck_rows(sf001, oracle_text("behaviour_matrix"))
    return np.array([[float(v) for v in r[1:]] for r in rows])


def test_kmeans_laws(spark, sf001):
    matrix = catalog.behaviour_matrix(spark, sf001)
    model = pf.fit_pca(matrix)
    rows = pf.kmeans_clusters(pf.pca_scores(matrix, model), seed=11).select("cluster", "scores").collect()
    labels = np.array([r["cluster"] for r in rows])
    pts = np.array([r["scores"] for r in rows])
    assert set(labels) == {0, 1, 2}
    means = np.array([pts[labels == k].mean(axis=0) for k in range(3)])
    d = ((pts[:, None, :] - means[None, :, :]) ** 2).sum(axis=2)
    own = d[np.arange(len(pts)), labels]
    assert np.all(own <= d.min(axis=1) + 1e-9)


def test_stratified_holdout_exact(spark, sf001):
    df = catalog.stratified_holdout(spark, sf001, seed=3)
    counts = df.groupBy("label").agg(F.count("*").alias("n"),
                                     F.count_if(F.col("split") == "train").alias("t")).collect()
    for r in counts:
        assert r["t"] == 7 * r["n"] // 10
    again = catalog.stratified_holdout(spark, sf001, seed=3).repartition(3)
    assert sorted(df.collect()) == sorted(again.collect())


def test_classifier_accuracy_and_reload(spark, sf001, scratch):
    path = f"{scratch}/forest"
    pred = catalog.profile_classifier(spark, sf001, model_path=path)
    test = pred.where(F.col("split") == "test")
    acc = test.where(F.col("label") == F.col("predicted")).count() / test.count()
    assert acc >= 0.95
    reloaded = PipelineModel.load(path)
    matrix = pf.planted_label(catalog.behaviour_matrix(spark, sf001))
    again = pf.predict(reloaded, matrix).select("customer_id", "predicted")
    joined = pred.join(again.withColumnRenamed("predicted", "p2"), "customer_id")
    assert joined.where(F.col("predicted") != F.col("p2")).count() == 0


def test_feature_importance(spark, sf001, scratch):
    path = f"{scratch}/importance"
    rows = catalog.feature_importance(spark, sf001, csv_path=path).orderBy("rank").collect()
    assert sum(r["importance"] for r in rows) == pytest.approx(1.0, abs=1e-9)
    assert {rows[0]["feature"], rows[1]["feature"]} == {"asp", "return_items_frac"}
    back = spark.read.option("header", True).csv(path)
    assert back.count() == 7


def test_approx_bounds_within_rank_error(spark, sf001):
    got = {r["feature"]: r for r in catalog.approx_winsor_bounds(spark, sf001).collect()}
    powered = pf.powered_ratios(catalog.customer_360(spark, sf001)).toPandas()
    for f in pf.RATIOS:
        v = np.sort(powered[f].to_numpy())
        n = len(v)
        for p, name in ((0.01, "p01"), (0.99, "p99")):
            ranks = np.where(np.isclose(v, got[f][name]))[0]
            assert len(ranks) and np.min(np.abs(ranks - p * (n - 1))) <= 0.001 * n + 1
        assert got[f]["p01"] <= got[f]["p99"]


def test_score_bounds_and_csv(spark, sf001, scratch):
    path = f"{scratch}/bounds"
    df = catalog.customer_score(spark, sf001, csv_path=path)
    lo, hi = df.agg(F.min("score"), F.max("score")).first()
    assert 0.0 <= lo <= hi <= 100.0
    assert spark.read.option("header", True).csv(path).count() == 2


def test_upsert_is_idempotent(spark, sf001, scratch):
    merged = catalog.profile_upsert(spark, sf001, folder=scratch)
    current = catalog.customer_location(spark, sf001)
    table = KeyedTable(spark, scratch, ["customer_id"])
    counts = table.merge(current)
    assert counts["new"] == 0 and counts["replaced"] == current.count()
    assert sorted(table.read().drop("status").collect()) == sorted(merged.drop("status").collect())


def test_profiling_runs_share_one_store(spark, sf0001, scratch):
    """The second run replaces, adds and keeps customers, and each run keeps its forest and figures."""
    ends = ("2024-12-31", "2025-06-30")
    customers = [{r.customer_id for r in catalog.customer_360(spark, sf0001, end).select("customer_id").collect()} for end in ends]
    for end in ends:
        catalog.customer_profiling(spark, sf0001, end, store=scratch)
    rows = {r.customer_id: r for r in pf.profile_changes(spark, scratch).collect()}
    first, second = customers
    for status, ids in {"new": second - first, "replaced": second & first, "kept": first - second}.items():
        assert ids and {c for c, r in rows.items() if r.status == status} == ids
    assert all(r.profile in (0, 1, 2) and 0 <= r.score <= 100 for r in rows.values())
    assert all(r.profile == r.previous_profile for r in rows.values() if r.status == "kept")
    assert all((r.previous_profile is None) == (r.status == "new") for r in rows.values())
    medians = {p: np.median([r.score for r in rows.values() if r.status != "kept" and r.profile == p])
               for p in {r.profile for r in rows.values() if r.status != "kept"}}
    assert medians[0] == max(medians.values()) and medians[1] == min(medians.values())
    counts = spark.read.option("header", True).csv(f"{scratch}/runs/run=2/counts").collect()
    assert {r.status: int(r.customers) for r in counts} == {
        "new": len(second - first), "replaced": len(second & first), "kept": len(first - second)}
    for run in (1, 2):
        PipelineModel.load(f"{scratch}/runs/run={run}/forest")
        accuracy = spark.read.option("header", True).csv(f"{scratch}/runs/run={run}/forest/accuracy").collect()
        assert {r.split for r in accuracy} == {"train", "test"} and all(float(r.accuracy) > 0.8 for r in accuracy)
