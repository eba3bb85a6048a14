"""Lifetime features, segment clustering and look-alike scoring."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from marketlens import catalog
from marketlens.operators import grouped_clusters as gc

SQL_QUERIES = ["lifetime_features", "lifetime_matrix", "cluster_summary", "value_tiers", "buyer_cohorts",
               "cohort_densities", "divergence_weights", "target_centre", "lookalike_similarity",
               "lookalike_scores"]


def test_divergence_weights_sum_to_one(spark, sf001):
    sums = catalog.divergence_weights(spark, sf001).groupBy("segment", "category").agg(
        F.sum("weight").alias("w")).collect()
    assert sums and all(r["w"] is None or abs(r["w"] - 1) < 1e-9 for r in sums)


def test_segment_clustering_laws(spark, sf001, scratch):
    feats = catalog.lifetime_features(spark, sf001)
    tiers = catalog.segment_clustering(spark, sf001, summary_path=f"{scratch}/summary")
    assert tiers.count() == feats.count() == tiers.select("customer_id").distinct().count()
    rank = {"low": 0, "moderate": 1, "high": 2, "elite": 3}
    means = (tiers.join(feats.select("customer_id", "order_value"), "customer_id")
             .groupBy("segment", "tier").agg(F.avg("order_value").alias("m")).collect())
    by_seg: dict = {}
    for r in means:
        by_seg.setdefault(r["segment"], []).append((rank[r["tier"]], r["m"]))
    for seg, pairs in by_seg.items():
        ms = [m for _, m in sorted(pairs)]
        assert all(a < b for a, b in zip(ms, ms[1:])), seg
    again = catalog.segment_clustering(spark, sf001)
    assert sorted(again.collect()) == sorted(tiers.collect())
    assert spark.read.parquet(f"{scratch}/summary").count() > 0


def test_lookalike_groups_follow_shares(spark, sf001, scratch):
    scores = catalog.lookalike_scores(spark, sf001, centres_path=f"{scratch}/centres")
    feats = catalog.lifetime_features(spark, sf001)
    j = scores.join(feats, "customer_id")
    for c in range(8):
        wrong = j.where((F.col(f"group_{c}") == "target") != (F.col(f"share_{c}") > 0)).count()
        assert wrong == 0
    assert spark.read.parquet(f"{scratch}/centres").count() > 0


def test_groups_are_clustered_side_by_side(spark):
    """Three well parted clouds in each of two groups are found again, whatever their place and size."""
    random = np.random.default_rng(1)
    clouds = {"a": [(0, 0, 0), (9, 0, 0), (0, 9, 0)], "b": [(50, 1, 1), (50, 1, 9), (58, 1, 1)], "alone": [(1, 2, 3)]}
    rows = [(f"{name}{i}-{j}", name, [float(x) for x in np.array(centre) + random.normal(0, 0.3, 3)])
            for name, centres in clouds.items() for i, centre in enumerate(centres)
            for j in range(1 if name == "alone" else 40 * (i + 1))]
    table = spark.createDataFrame(rows, "id string, name string, values array<double>").repartition(5)
    sizes, models = gc.fit_components(table, 3, 2)
    assert sizes == {"a": 240, "b": 240, "alone": 1}
    values = np.array([v for _, name, v in rows if name == "b"])
    scores = gc.project(table, models).where("name = 'b'").toPandas()["values"]
    largest = np.sort(np.linalg.eigvalsh(np.cov(values.T)))[::-1][:2]
    assert np.allclose(np.var(np.stack(scores), axis=0, ddof=1), largest)
    scores = gc.project(table, models)
    found = gc.label(scores, gc.fit_centres(scores, sizes, "id", 3, seed=5)).collect()
    clusters = {}
    for r in found:
        clusters.setdefault((r.name, r.id.split("-")[0]), set()).add(r.cluster)
    assert len(clusters) == 7 and all(len(c) == 1 for c in clusters.values())
    assert len({(name, *c) for (name, _), c in clusters.items()}) == 7
