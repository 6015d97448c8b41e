"""Training, validation and model jobs over the observation and station tables.

The labelled station-day table (features, thresholds and labels) is built
once per input folder and materialised in the shared checkpoint folder, so
the pivot and windows are not recomputed by every pass of a model fit.
Each public function takes ``(spark, tables_dir)``.
"""

from __future__ import annotations

import statistics

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tempest.operators import evaluation, events, features, models, sampling
from tempest.operators.features import FEATURE_NAMES
from tempest.plans import inputs
from tempest.plans.events import label_station_days
from tempest.session import free_shuffles, materialize, work_dir
from tempest.sources import table_path, write_json, write_table, write_training_sets

KEY = ("station_id", "date", "latitude", "longitude")
TEST_SHARE = 0.2
SEED = 42

_SPLITS: dict[tuple, DataFrame] = {}
_FORESTS: dict[tuple, tuple[str, models.ModelBundle]] = {}


def _tables_now(spark: SparkSession, root: str) -> tuple:
    """Names this session and the present state of the tables that training reads: changed files give another value.

    Only the tables' files are listed; none is opened.
    """
    state = [spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(table_path(root, name))
             .select(F.xxhash64("path", "length", "modificationTime").alias("file")).agg(F.count("file"), F.bit_xor("file")).first()
             for name in ("observations", "station_lines")]
    return (spark.sparkContext.applicationId, root, *map(tuple, state))


def complete_labelled_days(spark: SparkSession, root: str) -> DataFrame:
    """Labelled station-days with all 34 features, minus rows missing tmax, tmin or prcp."""
    feats = materialize(features.event_features(features.pivot_station_days(
        inputs.typed_observations(spark, root), inputs.stations(spark, root))))
    labelled = events.flag_events(feats, events.event_thresholds(feats))
    return labelled.filter(F.col("tmax").isNotNull() & F.col("tmin").isNotNull() & F.col("prcp").isNotNull())


def split_days(spark: SparkSession, root: str) -> DataFrame:
    """Complete labelled station-days with ``is_test`` (stratified 80/20, seed 42).

    Their features are stored once per run. Labels and ``is_test`` follow from them row by row.
    """
    memo = _tables_now(spark, root)
    if memo not in _SPLITS:
        _SPLITS[memo] = sampling.stratified_split(complete_labelled_days(spark, root), KEY, test_share=TEST_SHARE, seed=SEED)
    return _SPLITS[memo]


def split_train_test(spark: SparkSession, root: str) -> DataFrame:
    """Complete labelled station-days with a stratified 80/20 ``is_test`` flag."""
    return split_days(spark, root).select(*KEY, "extreme_event", "is_test")


def class_weights(spark: SparkSession, root: str) -> DataFrame:
    """Balanced class weights N / (K * n_class) of the complete labelled station-days.

    Counting classes needs labels only, so neither the other features nor the split are built.
    """
    return sampling.class_weights(label_station_days(spark, root).where("tmax IS NOT NULL AND tmin IS NOT NULL AND prcp IS NOT NULL"))


def _train(spark, root):
    return split_days(spark, root).filter(~F.col("is_test"))


def _test(spark, root):
    return split_days(spark, root).filter(F.col("is_test"))


def _scored_rows(bundle: models.ModelBundle, test: DataFrame) -> DataFrame:
    scored = models.predict(bundle, test, keep=(*KEY, "extreme_event"))
    return scored.select(*KEY, F.col("extreme_event").alias("label"), "prediction", "probability")


def trained_forest(spark: SparkSession, root: str) -> tuple[str, models.ModelBundle]:
    """Fit (once per run and folder) the random forest on the training rows and save its bundle."""
    memo = _tables_now(spark, root)
    if memo not in _FORESTS:
        bundle = models.fit_random_forest(_train(spark, root))
        path = work_dir(spark, "event-forest")
        models.save_bundle(bundle, path, spark)
        _FORESTS[memo] = (path, bundle)
    return _FORESTS[memo]


def fit_random_forest(spark: SparkSession, root: str) -> DataFrame:
    """Held-out predictions of the random forest (100 trees, depth 5, seed 42)."""
    _, bundle = trained_forest(spark, root)
    return _scored_rows(bundle, _test(spark, root))


def fit_boosted_trees(spark: SparkSession, root: str, rounds: int = 100) -> DataFrame:
    """Held-out predictions of class-weighted boosted trees (100 rounds, depth 5, rate 0.1)."""
    train = sampling.with_class_weights(_train(spark, root))
    bundle = models.fit_boosted_trees(train, rounds=rounds)
    return _scored_rows(bundle, _test(spark, root))


def feature_importance(spark: SparkSession, root: str) -> DataFrame:
    _, bundle = trained_forest(spark, root)
    return models.feature_importance(bundle, spark, top_n=20)


def _metrics_of(scored: DataFrame) -> dict:
    m = evaluation.classification_metrics(scored).first().asDict()
    auc = evaluation.roc_auc(scored).filter(F.col("class_name") == "weighted").first()
    m["auc"] = auc["auc"] if auc else None
    return m


def cross_validate(spark: SparkSession, root: str, folds: int = 5) -> DataFrame:
    """Five stratified folds of the training rows: scaling and forest refitted on four, scored on the fifth."""
    train = sampling.stratified_folds(_train(spark, root), KEY, folds=folds, seed=SEED)

    def run_fold(f: int) -> tuple[int, int, float]:
        bundle = models.fit_random_forest(train.filter(F.col("fold") != f))
        scored = _scored_rows(bundle, train.filter(F.col("fold") == f))
        m = evaluation.classification_metrics(scored).first()
        return f, int(m["support"]), float(m["f1"])

    # A fit keeps all its rows in memory or on the executors' disks until it ends. So the folds are
    # fitted one after the other, and there is never more than one such copy.
    scores = [run_fold(f) for f in range(1, folds + 1)]
    mean = statistics.fmean(s for _, _, s in scores)
    std = statistics.pstdev([s for _, _, s in scores])
    return spark.createDataFrame([(f, n, s, mean, std) for f, n, s in scores],
                                 "fold int, fold_rows bigint, weighted_f1 double, mean_f1 double, std_f1 double")


def model_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Save the forest bundle, reload it in a fresh session and check it scores the test rows identically."""
    path, bundle = trained_forest(spark, root)
    test = _test(spark, root)
    before = _scored_rows(bundle, test)
    fresh = spark.newSession()
    reloaded = models.load_bundle(fresh, path)
    after = _scored_rows(reloaded, test)
    diff = before.join(after.withColumnsRenamed({"prediction": "p2", "probability": "q2"}), list(KEY), "full_outer")
    mismatches = diff.filter(~(F.col("prediction").eqNullSafe(F.col("p2")) & F.col("probability").eqNullSafe(F.col("q2"))))
    n = before.count()
    identical = mismatches.limit(1).count() == 0
    return spark.createDataFrame(
        [(reloaded.version, reloaded.n_features, reloaded.feature_names, n, identical)],
        "model_version string, n_features int, feature_names array<string>, test_rows_scored bigint, identical boolean")


def train_event_classifier(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Training job: features and labels in the box, 80/20 split, scaled forest, evaluation, saved artefacts.

    Writes under ``out``: train and test rows, the model bundle, the JSON
    evaluation report, the per-class report and the confusion matrix.
    Returns one row of test-set results.
    """
    out = out or work_dir(spark, "train-event-classifier")
    train, test = _train(spark, root), _test(spark, root)
    # A fit keeps a copy of its rows on disk where memory is short. It is gone before the sets are written.
    _, bundle = trained_forest(spark, root)
    free_shuffles(spark)
    write_training_sets(train, test, out)
    models.save_bundle(bundle, f"{out}/model", spark)
    scored = materialize(_scored_rows(bundle, test))
    write_json(evaluation.evaluation_report(spark, scored, training_seconds=bundle.training_seconds), f"{out}/report")
    write_table(evaluation.classification_report(scored), f"{out}/per_class")
    write_table(evaluation.confusion_matrix(scored), f"{out}/confusion")
    m = _metrics_of(scored)
    n_train, n_test = train.count(), test.count()
    return spark.createDataFrame(
        [(m["accuracy"], m["precision"], m["recall"], m["f1"], m["auc"], n_train, n_test, bundle.training_seconds)],
        "accuracy double, precision double, recall double, f1 double, auc double, train_rows bigint, "
        "test_rows bigint, training_seconds double")


def smote_training_rows(spark: SparkSession, root: str) -> DataFrame:
    """Training rows with minority classes oversampled to the majority size (features as one array)."""
    train = models.fill_features(_train(spark, root))
    rows = train.select(*KEY, "extreme_event", F.array(*FEATURE_NAMES).alias("features"))
    return sampling.smote(rows, "features", KEY, k=5, seed=SEED)


def smote_oversample(spark: SparkSession, root: str) -> DataFrame:
    """Training rows with minority classes oversampled to the majority size."""
    return smote_training_rows(spark, root)


def _unpack(rows: DataFrame) -> DataFrame:
    return rows.select("station_id", "date", "extreme_event", "is_synthetic",
                       *[F.col("features")[i].alias(n) for i, n in enumerate(FEATURE_NAMES)])


def train_and_compare_models(spark: SparkSession, root: str, out: str | None = None, rounds: int = 100) -> DataFrame:
    """Compare mode: the forest and boosted trees on the same split, the trees on SMOTE-balanced rows.

    Writes both bundles and the comparison table as CSV with a header.
    """
    out = out or work_dir(spark, "compare-models")
    results = []
    path, forest = trained_forest(spark, root)
    test = _test(spark, root)
    m = _metrics_of(materialize(_scored_rows(forest, test)))
    models.save_bundle(forest, f"{out}/random_forest", spark)
    results.append(("random_forest", m["accuracy"], m["precision"], m["recall"], m["f1"], m["auc"], forest.training_seconds))
    balanced = materialize(_unpack(smote_training_rows(spark, root))).withColumn("weight", F.lit(1.0))
    boosted = models.fit_boosted_trees(balanced, rounds=rounds)
    m = _metrics_of(materialize(_scored_rows(boosted, test)))
    models.save_bundle(boosted, f"{out}/boosted_trees", spark)
    results.append(("boosted_trees", m["accuracy"], m["precision"], m["recall"], m["f1"], m["auc"], boosted.training_seconds))
    return evaluation.compare_models(spark, results, f"{out}/comparison")
