"""Customer profiling: behaviour matrix, PCA, k-means, a random forest that
learns the clusters, a 0-100 value score and profile labels, merged into
a stored table of profiles.

Everything up to the matrix is one DataFrame plan. The matrix is then kept
(checkpointed when a shared folder is configured) because the model fits
read it many times. Only model parameters reach the driver: a 12 x 12
covariance, six components, three centres, feature importances and a few
percentiles.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import PCA, StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.functions import signed_power
from marketlens.operators.stats import (
    approx_quantile_bounds,
    clip_to_bounds,
    clip_to_quantiles,
    exact_quantiles,
    stratified_split,
    wide_quantiles,
)
from marketlens.plans.customers import behaviour_flags, behaviour_ratios, nps_band
from marketlens.session import materialise
from marketlens.sources.keyed import STATUS, KeyedTable, found_paths
from marketlens.sources.sinks import write_csv

RATIOS = ["asp", "refund_per_sales", "return_items_frac", "contacts_per_order", "qc_fail_per_return",
          "items_per_order", "cancelled_orders_frac", "exchange_items_frac", "discount_per_sales"]
NPS_INDICATORS = {"nps_detractor": "Detractor", "nps_passive": "Passive", "nps_promoter": "Promoter"}
MATRIX_FEATURES = RATIOS + list(NPS_INDICATORS)
# The seven behaviour features the classifier and the score use.
CLASSIFIER_FEATURES = ["asp", "return_items_frac", "exchange_items_frac", "discount_per_sales",
                       "cancelled_orders_frac", "qc_fail_per_return", "contacts_per_order"]
PENALISED = ["return_items_frac", "exchange_items_frac", "discount_per_sales", "cancelled_orders_frac",
             "qc_fail_per_return", "contacts_per_order"]
PROFILE_NAMES = {0: "best", 1: "worst", 2: "good"}


# ---------------------------------------------------------------- matrix

def powered_ratios(customers: DataFrame) -> DataFrame:
    """Behaviour ratios after ``sign(x) * |x|**0.33``, with the NPS class."""
    rows = behaviour_ratios(customers.withColumn("nps_class", nps_band("recent_nps")),
                            carry=["nps_class"])
    return rows.select("customer_id", "nps_class",
                       *[signed_power(c, 0.33).alias(c) for c in RATIOS])


def behaviour_matrix(customers: DataFrame) -> DataFrame:
    """Nine powered ratios clipped to their exact 1st and 99th percentiles,
    plus 0/1 indicators of the NPS class."""
    rows = clip_to_quantiles(powered_ratios(customers), RATIOS, 0.01, 0.99)
    flags = {n: F.when(F.col("nps_class") == v, 1).otherwise(0) for n, v in NPS_INDICATORS.items()}
    return rows.withColumns(flags).select("customer_id", *MATRIX_FEATURES)


def approx_winsor_bounds(customers: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Sketch-based clip bounds of the powered ratios (rank error below n / accuracy)."""
    return approx_quantile_bounds(powered_ratios(customers), RATIOS, 0.01, 0.99, accuracy)


def digit_class(customer_id: Column | str, position: int = -1) -> Column:
    """The digit at ``position`` of the id (from the end), modulo 3."""
    c = F.col(customer_id) if isinstance(customer_id, str) else customer_id
    return (F.substring(c, position, 1).cast("int") % 3).cast("int")


def stratified_holdout(matrix: DataFrame, seed: int = 7) -> DataFrame:
    """Exact 70/30 split within each class of the id's last digit mod 3."""
    rows = matrix.select("customer_id", digit_class("customer_id").alias("label"))
    return stratified_split(rows, "customer_id", "label", 0.7, seed).select("customer_id", "label", "split")


# ---------------------------------------------------------------- PCA and k-means

def fit_pca(matrix: DataFrame, features: Sequence[str] = MATRIX_FEATURES, k: int = 6) -> PipelineModel:
    """Centred, unscaled PCA: assemble, subtract column means, project."""
    pipe = Pipeline(stages=[
        VectorAssembler(inputCols=list(features), outputCol="_raw", handleInvalid="error"),
        StandardScaler(inputCol="_raw", outputCol="_centred", withMean=True, withStd=False),
        PCA(inputCol="_centred", outputCol="_pcs", k=k),
    ])
    return pipe.fit(matrix)


def pca_variance(matrix: DataFrame, model: PipelineModel,
                 features: Sequence[str] = MATRIX_FEATURES) -> DataFrame:
    """Eigenvalues of the sample covariance for each kept component.

    The fitted ratios are scaled by the total variance (one aggregate), and
    singular values follow as ``sqrt((n - 1) * eigenvalue)``.
    """
    ratios = model.stages[-1].explainedVariance.toArray().tolist()
    stats = matrix.agg(F.count(F.lit(1)).alias("n"),
                       *[F.var_samp(c).alias(c) for c in features]).first()
    n = stats["n"]
    total = sum(float(stats[c] or 0.0) for c in features)
    rows, running = [], 0.0
    for i, r in enumerate(ratios, start=1):
        running += r
        ev = r * total
        rows.append((i, ev, r, running, float((max(n - 1, 0) * ev) ** 0.5)))
    return matrix.sparkSession.createDataFrame(
        rows, "component INT, explained_variance DOUBLE, explained_variance_ratio DOUBLE, "
              "cumulative_ratio DOUBLE, singular_value DOUBLE")


def pca_loadings(spark: SparkSession, model: PipelineModel, features: Sequence[str] = MATRIX_FEATURES,
                 components: int = 3, top: int = 10) -> DataFrame:
    """Top features by absolute loading on the first ``components`` components."""
    pc = model.stages[-1].pc.toArray()
    rows = [(j + 1, f, float(abs(pc[i, j]))) for j in range(min(components, pc.shape[1]))
            for i, f in enumerate(features)]
    df = spark.createDataFrame(rows, "component INT, feature STRING, abs_loading DOUBLE")
    w = Window.partitionBy("component").orderBy(F.desc("abs_loading"), "feature")
    return (df.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top)
            .select("component", "rank", "feature", "abs_loading"))


def pca_scores(matrix: DataFrame, model: PipelineModel) -> DataFrame:
    """Each customer's centred row projected on the components, as ``scores``."""
    return model.transform(matrix).withColumn("scores", vector_to_array("_pcs")).drop(
        "_raw", "_centred")


def kmeans_clusters(scored: DataFrame, k: int = 3, seed: int = 11, max_iter: int = 300) -> DataFrame:
    """k-means++ (parallel initialisation) on the PCA scores, run until the
    centres stop moving so each customer is nearest its own cluster's mean."""
    km = KMeans(k=k, seed=seed, maxIter=max_iter, tol=0.0, featuresCol="_pcs",
                predictionCol="cluster", initMode="k-means||")
    model = km.fit(scored)
    return model.transform(scored).withColumn("cluster", F.col("cluster").cast("int"))


# ---------------------------------------------------------------- cluster profiles

def cluster_index(rows: DataFrame, label: str, features: Sequence[str] = MATRIX_FEATURES) -> DataFrame:
    """Each cluster's feature means over the population mean, plus a
    population row. One grouped aggregate with a rollup, then unpivot."""
    agg = rows.rollup(label).agg(*[F.avg(c).alias(c) for c in features],
                                 F.grouping(label).alias("_total"))
    long = agg.select(
        F.when(F.col("_total") == 1, F.lit("Population")).otherwise(F.col(label).cast("string"))
        .alias("cluster"),
        F.explode(F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).alias("mean"))
                            for c in features])).alias("_f")).select("cluster", "_f.*")
    pop = long.where(F.col("cluster") == "Population").select(
        "feature", F.col("mean").alias("population_mean"))
    out = long.join(F.broadcast(pop), "feature")
    return out.select("cluster", "feature", F.col("mean").alias("cluster_mean"), "population_mean",
                      F.when(F.col("population_mean") != 0,
                             F.col("mean") / F.col("population_mean")).alias("index"))


# ---------------------------------------------------------------- classifier

def planted_label(matrix: DataFrame) -> DataFrame:
    """Stand-in classes: 2 for asp at or above its median with no returns,
    1 for asp at or above the median otherwise, else 0."""
    med = exact_quantiles(matrix, "asp", [0.5]).first()
    hi = F.col("asp") >= F.lit(med["quantile"] if med else None)
    return matrix.withColumn("label", F.when(hi & (F.col("return_items_frac") == 0), 2)
                             .when(hi, 1).otherwise(0).cast("int"))


def fit_forest(train: DataFrame, features: Sequence[str] = CLASSIFIER_FEATURES, label: str = "label",
               trees: int = 150, depth: int = 5, seed: int = 2) -> PipelineModel:
    """Random forest of ``trees`` trees of depth at most ``depth`` with
    square-root feature sampling."""
    pipe = Pipeline(stages=[
        VectorAssembler(inputCols=list(features), outputCol="_features"),
        RandomForestClassifier(featuresCol="_features", labelCol=label, predictionCol="_pred",
                               numTrees=trees, maxDepth=depth, featureSubsetStrategy="sqrt",
                               seed=seed),
    ])
    return pipe.fit(train.withColumn(label, F.col(label).cast("double")))


def predict(model: PipelineModel, rows: DataFrame) -> DataFrame:
    out = model.transform(rows).withColumn("predicted", F.col("_pred").cast("int"))
    return out.drop("_features", "_pred", "rawPrediction", "probability")


def feature_importance(spark: SparkSession, model: PipelineModel,
                       features: Sequence[str] = CLASSIFIER_FEATURES) -> DataFrame:
    """Normalised impurity importance per feature, ranked (ties by name)."""
    imp = model.stages[-1].featureImportances.toArray()
    df = spark.createDataFrame([(f, float(imp[i])) for i, f in enumerate(features)],
                               "feature STRING, importance DOUBLE")
    w = Window.orderBy(F.desc("importance"), "feature")
    return df.withColumn("rank", F.row_number().over(w))


def classification_metrics(rows: DataFrame, split: str = "split", actual: str = "actual",
                           predicted: str = "predicted") -> DataFrame:
    """Confusion counts, row shares and split accuracy. The windows run over
    the aggregated cells, a table of at most splits x classes x classes rows."""
    cells = rows.groupBy(split, actual, predicted).agg(F.count(F.lit(1)).alias("count"))
    by_actual = Window.partitionBy(split, actual)
    by_split = Window.partitionBy(split)
    hit = F.when(F.col(actual) == F.col(predicted), F.col("count")).otherwise(0)
    return cells.select(
        F.col(split).alias("split"), F.col(actual).alias("actual"), F.col(predicted).alias("predicted"),
        "count", (F.col("count") / F.sum("count").over(by_actual)).alias("row_share"),
        (F.sum(hit).over(by_split) / F.sum("count").over(by_split)).alias("accuracy"))


def digit_sum_class(customer_id: Column | str) -> Column:
    """Sum of the id's digits, modulo 3."""
    c = F.col(customer_id) if isinstance(customer_id, str) else customer_id
    digits = F.transform(F.split(c, ""), lambda ch: F.coalesce(ch.cast("int"), F.lit(0)))
    return (F.aggregate(digits, F.lit(0), lambda acc, x: acc + x) % 3).cast("int")


# ---------------------------------------------------------------- score and labels

def raw_score(matrix: DataFrame, weights: dict[str, float] | None = None) -> Column:
    w = {c: 1.0 for c in ["asp", *PENALISED]}
    w.update(weights or {})
    penalty = None
    for c in PENALISED:
        term = F.lit(w[c]) * F.col(c)
        penalty = term if penalty is None else penalty + term
    return F.lit(w["asp"]) * F.col("asp") - penalty


def score_bounds(matrix: DataFrame, weights: dict[str, float] | None = None) -> DataFrame:
    """Exact 1st and 99th percentiles of the raw score: ``p, quantile``."""
    return exact_quantiles(matrix.select(raw_score(matrix, weights).alias("raw_score")),
                           "raw_score", [0.01, 0.99])


def customer_score(matrix: DataFrame, weights: dict[str, float] | None = None,
                   bounds: tuple[float, float] | None = None, carry: Sequence[str] = ()) -> DataFrame:
    """Raw score clipped to its percentile bounds (or given ones), scaled to 0-100."""
    rows = matrix.select("customer_id", *carry, raw_score(matrix, weights).alias("raw_score"))
    lo, hi = bounds if bounds is not None else percentile_pair(score_bounds(matrix, weights))
    if lo is None or hi is None:
        return rows.withColumn("score", F.lit(None).cast("double"))
    x = F.least(F.greatest(F.col("raw_score"), F.lit(lo)), F.lit(hi))
    # Divided first, so that rounding takes no score beyond 100.
    score = F.lit(100.0) * ((x - F.lit(lo)) / F.lit(hi - lo)) if hi != lo else F.lit(None).cast("double")
    return rows.withColumn("score", score)


def percentile_pair(bounds: DataFrame) -> tuple[float | None, float | None]:
    """The (1st, 99th) percentile values of a ``p, quantile`` table (two rows)."""
    found = {r["p"]: r["quantile"] for r in bounds.collect()}
    return found.get(0.01), found.get(0.99)


def profile_labels(scored: DataFrame, cls: str = "class") -> DataFrame:
    """Class with the highest median score -> 0 'best', lowest -> 1 'worst',
    others -> 2 'good'. Equal medians rank the smaller class higher."""
    med = exact_quantiles(scored, "score", [0.5], by=[cls]).select(cls, F.col("quantile").alias("_m"))
    ranked = med.withColumns({
        "_hi": F.row_number().over(Window.orderBy(F.desc_nulls_last("_m"), cls)),
        "_n": F.count(F.lit(1)).over(Window.partitionBy()),
    })
    profile = (F.when(F.col("_hi") == 1, 0).when(F.col("_hi") == F.col("_n"), 1).otherwise(2)
               .cast("int"))
    names = F.create_map(*[x for k, v in PROFILE_NAMES.items() for x in (F.lit(k), F.lit(v))])
    table = ranked.select(cls, profile.alias("profile")).withColumn(
        "profile_name", F.element_at(names, F.col("profile")))
    return scored.join(table, cls, "left")


# ---------------------------------------------------------------- whole job

PROFILE_COLUMNS = ["customer_id", "channel", "online_flag", "location_type", "detractor_flag", "satisfaction", "cluster",
                   "profile", "profile_name", "score"]


def store_forest(model: PipelineModel, predictions: DataFrame, actual: str, path: str) -> None:
    """Save a fitted forest in ``path``, with its accuracy on each split as CSV in ``path/accuracy``."""
    model.write().overwrite().save(path)
    cells = classification_metrics(predictions, actual=actual)
    write_csv(cells.select("split", "accuracy").distinct(), f"{path}/accuracy")


def profile_table(spark: SparkSession, store: str) -> KeyedTable:
    return KeyedTable(spark, f"{store}/profiles", ["customer_id"])


def run_profiling(customers: DataFrame, store: str, seed: int = 7, partitions: int | None = None) -> None:
    """Feature table -> matrix -> PCA -> k-means -> forest learning the clusters -> 0-100
    score, weighted by the forest's importances -> profile of each predicted class -> merge
    into the profiles in ``store``.

    The run's customers replace their stored profiles; others stay. ``store/runs``
    keeps the forest of each run with its accuracy, and as CSV the feature weights,
    the score's percentiles and how many customers were new, replaced and kept.

    The profile comes from the forest's prediction, so customers scored in
    later runs can be profiled by the saved forest without re-clustering.
    The matrix is repartitioned by customer and kept, so fits are
    reproducible for a given seed and partition count.
    """
    customers = materialise(customers)
    spark = customers.sparkSession
    flags = behaviour_flags(customers).withColumn("channel", F.when(F.col("online_flag") == 1, "Online").otherwise("Offline"))
    matrix = behaviour_matrix(customers)
    n_parts = partitions or spark.sparkContext.defaultParallelism
    matrix = materialise(matrix.repartition(n_parts, "customer_id").sortWithinPartitions("customer_id"))
    pca = fit_pca(matrix)
    clustered = kmeans_clusters(pca_scores(matrix, pca), seed=seed).select(
        "customer_id", *MATRIX_FEATURES, "cluster")
    split = materialise(stratified_split(clustered, "customer_id", "cluster", 0.7, seed))
    forest = fit_forest(split.where(F.col("split") == "train"), label="cluster")
    importance = feature_importance(spark, forest)
    weights = _weights(importance)
    predicted = materialise(predict(forest, split))
    percentiles = materialise(score_bounds(predicted, weights))
    scored = materialise(customer_score(predicted, weights, percentile_pair(percentiles), carry=["cluster", "predicted"]))
    labelled = profile_labels(scored, "predicted").join(flags, "customer_id", "left").select(*PROFILE_COLUMNS)

    run = f"{store}/runs/run={len(found_paths(spark, f'{store}/runs/run=*')) + 1}"
    store_forest(forest, predicted, "cluster", f"{run}/forest")
    write_csv(importance, f"{run}/weights")
    write_csv(percentiles, f"{run}/score_bounds")
    counts = profile_table(spark, store).merge(labelled)
    write_csv(spark.createDataFrame(list(counts.items()), "status string, customers long"), f"{run}/counts")


def profile_changes(spark: SparkSession, store: str) -> DataFrame:
    """Each stored customer with the profile before the last run and after it."""
    table = profile_table(spark, store)
    *_, before, _ = table.versions()
    earlier = table.read(before).select("customer_id", F.col("profile").alias("previous_profile"))
    return table.read().join(earlier, "customer_id", "left").select(
        "customer_id", STATUS, "previous_profile", "profile", "score", "online_flag", "location_type", "detractor_flag")


# ---------------------------------------------------------------- scoring with a stored model

def store_scoring_model(customers: DataFrame, folder: str, seed: int = 7) -> None:
    """Train on ``customers`` and store in ``folder`` all that later scoring needs: the
    forest, and as CSV the clip bounds, the feature weights and the score's percentiles."""
    spark = customers.sparkSession
    ratios = materialise(powered_ratios(customers))
    bounds = materialise(wide_quantiles(ratios, CLASSIFIER_FEATURES, [0.01, 0.99]))
    matrix = materialise(planted_label(clip_to_bounds(ratios, CLASSIFIER_FEATURES, bounds)))
    split = stratified_split(matrix, "customer_id", "label", 0.7, seed)
    forest = fit_forest(split.where(F.col("split") == "train"))
    importance = feature_importance(spark, forest)
    forest.save(f"{folder}/forest")
    write_csv(bounds, f"{folder}/clip_bounds")
    write_csv(importance, f"{folder}/weights")
    write_csv(score_bounds(matrix, _weights(importance)), f"{folder}/score_bounds")


def _weights(importance: DataFrame) -> dict[str, float]:
    return {r["feature"]: r["importance"] for r in importance.collect()}


def score_with_stored_model(customers: DataFrame, folder: str) -> DataFrame:
    """Score ``customers`` from the files in ``folder`` alone, so that a customer's row
    doesn't depend on who else is scored."""
    spark = customers.sparkSession

    def parameters(name: str, schema: str) -> DataFrame:
        return spark.read.schema(schema).option("header", True).csv(f"{folder}/{name}")

    bounds = parameters("clip_bounds", "feature STRING, p DOUBLE, quantile DOUBLE")
    weights = _weights(parameters("weights", "feature STRING, importance DOUBLE, rank INT"))
    percentiles = percentile_pair(parameters("score_bounds", "p DOUBLE, quantile DOUBLE"))
    rows = clip_to_bounds(powered_ratios(customers), CLASSIFIER_FEATURES, bounds)
    scored = customer_score(rows, weights, percentiles, carry=CLASSIFIER_FEATURES)
    return predict(PipelineModel.load(f"{folder}/forest"), scored).select(
        "customer_id", *CLASSIFIER_FEATURES, "raw_score", "score", "predicted")
