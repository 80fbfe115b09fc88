"""Streaming queries over logged scores and over unlabelled records, which may be late, duplicated or out of order.

Late records are never dropped, so there is no watermark: queries that deduplicate on ``record_id`` retain every key in
a disk-backed state store on the executors. Queries over scores maintain running sums, so their state size is
independent of the number of scores.
"""

from collections.abc import Iterator, Mapping, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit, when
from pyspark.sql.streaming import StreamingQuery

from riskloom.cards import ACCOUNTS, PREDICTION_SCHEMA, RECORD_SCHEMA
from riskloom.functions.columns import (
    column,
    unpivot_features,
    nan_as_null,
    numbers,
    utc_date,
)
from riskloom.functions.scores import (
    CONFUSION_CELLS,
    confusion_counts,
    class_indicators,
)
from riskloom.models.catalog import DEFAULT_LOCK
from riskloom.operators.distributions import fences
from riskloom.operators.preparation import PreparationEstimator, count_categories
from riskloom.operators.quantiles import exact_quantiles
from riskloom.operators.splitting import TRAIN, VALIDATION, join_splits
from riskloom.queries.diagnostics import (
    add_up,
    error_rates,
    segment_label,
    with_outcomes,
)
from riskloom.queries.evaluation import (
    compute_additive_metrics,
    count_by_threshold_bin,
    select_best_thresholds,
    sweep_thresholds_from_counts,
)
from riskloom.queries.features import read_preparation, write_preparation
from riskloom.queries.modelling import publish_model, read_model
from riskloom.runtime import join_group_statistics, cached, materialize_statistics
from riskloom.sources.folders import Folder
from riskloom.spec import TableSpec
from riskloom.streaming.keyed_lookup import count_by_lookup
from riskloom.streaming.live_table import (
    VersionedTable,
    frozen,
    start_report_stream,
    start,
    state_on_disk,
    read_parquet_stream,
)
from riskloom.streaming.partitioned_table import KeyedTable, PartitionedTable

OutlierFences = Mapping[str, Sequence[float]]

RECORD_KEY = "record_id"


# Daily data quality counts: missing values, outliers and unseen categories


def fit_outlier_fences(train: DataFrame, columns: Sequence[str]) -> OutlierFences:
    """Compute the lower and upper outlier fences for each column with a non-zero interquartile range."""
    quartiles = exact_quantiles(
        unpivot_features(train, numbers(train, columns)),
        ["feature"],
        {"q1": 0.25, "q3": 0.75},
    )
    return dict(
        quartiles.where(col("q1") < col("q3"))
        .select("feature", array(*fences()))
        .collect()
    )


def compute_daily_counts(
    records: DataFrame, spec: TableSpec, outlier_fences: OutlierFences
) -> DataFrame:
    """Count records by UTC date of ``observed_at``, feature and ``value``.

    For categorical features, ``value`` is the category code. For numeric features, it is 1 if strictly outside the
    outlier fences and 0 otherwise.
    """
    values = {name: nan_as_null(records, name) for name in spec.features}
    for name in spec.numeric:
        is_outlier = (
            ~values[name].between(*outlier_fences[name])
            if name in outlier_fences
            else lit(False)
        )
        values[name] = when(values[name].isNotNull(), is_outlier.cast("tinyint"))
    unpivoted = unpivot_features(
        records, values, keep=[utc_date("observed_at").alias("observed_date")]
    )
    return unpivoted.groupBy("observed_date", "feature", "value").count()


def build_daily_report(
    counts: DataFrame, spec: TableSpec, known_codes: DataFrame
) -> DataFrame:
    """Aggregate the output of :func:`compute_daily_counts` to one row per day and feature.

    ``known_codes`` must have ``feature`` and ``value`` columns.
    """
    code_lookup = known_codes.select("feature", "value", lit(True).alias("is_known"))
    value, count = col("value"), col("count")
    is_unusual = when(col("feature").isin(*spec.numeric), value == 1).otherwise(
        col("is_known").isNull()
    )
    return (
        counts.join(code_lookup, ["feature", "value"], "left")
        .groupBy("observed_date", "feature")
        .agg(
            F.sum(count).alias("n_records"),
            F.sum(when(value.isNull(), count).otherwise(0)).alias("n_missing"),
            F.sum(when(value.isNotNull() & is_unusual, count).otherwise(0)).alias(
                "n_unusual"
            ),
        )
    )


# Streaming queries over unlabelled records


def _deduplicate_stream(records: DataFrame) -> DataFrame:
    """Deduplicate on ``record_id``, first within each Arrow batch to reduce the rows shuffled to the state store."""

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch[RECORD_KEY]
            yield batch.take(pc.index_in(keys.unique(), keys))

    return records.mapInArrow(deduplicate_batches, records.schema).dropDuplicates(
        [RECORD_KEY]
    )


def score_stream(
    records: DataFrame,
    model_folder: Folder,
    spec: TableSpec,
    out: Folder,
    every: str | None = None,
) -> StreamingQuery:
    """Append each new record's ``y_prob`` and ``y_pred``, using a model snapshot taken when the query first starts."""
    model = read_model(
        frozen(out, lambda folder: read_model(model_folder).save(folder / "model"))
    )
    scored = model.score(_deduplicate_stream(records)).select(
        RECORD_KEY, column(spec.id), "y_prob", "y_pred"
    )
    with state_on_disk(out.spark):
        return start(
            scored.writeStream.format("parquet").option("path", f"{out.path}/table"),
            out,
            every,
        )


def prepare_stream(
    records: DataFrame,
    train: DataFrame,
    spec: TableSpec,
    out: Folder,
    every: str | None = None,
) -> StreamingQuery:
    """Append each new record's ``features``, using preprocessing fitted on ``train`` when the query first starts."""
    preprocessor = read_preparation(
        frozen(
            out,
            lambda folder: write_preparation(
                folder, PreparationEstimator(spec).fit(train)
            ),
        )
    )
    prepared = preprocessor.transform(_deduplicate_stream(records)).select(
        RECORD_KEY, column(spec.id), "features"
    )
    with state_on_disk(out.spark):
        return start(
            prepared.writeStream.format("parquet").option("path", f"{out.path}/table"),
            out,
            every,
        )


def get_latest_records_table(spec: TableSpec, out: Folder) -> KeyedTable:
    """Return the sink table of :func:`upsert_latest_stream`."""
    return KeyedTable(out, spec.id, ["observed_at", RECORD_KEY])


def upsert_latest_stream(
    records: DataFrame, spec: TableSpec, out: Folder, every: str | None = None
) -> StreamingQuery:
    """Upsert each key's latest record by event time. The table is the only state, and only affected buckets change."""
    return start(
        records.writeStream.foreachBatch(get_latest_records_table(spec, out).upsert),
        out,
        every,
    )


def get_quality_table(out: Folder) -> PartitionedTable:
    """Return the sink table of :func:`quality_stream`."""
    return PartitionedTable(out, "observed_date")


def quality_stream(
    records: DataFrame,
    train: DataFrame,
    spec: TableSpec,
    out: Folder,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain daily counts of missing values and of outliers or unseen categories relative to ``train``.

    Each micro-batch merges its new records' counts into their date partitions, however old, and leaves other
    partitions unchanged.
    """

    def save_baseline(folder: Folder) -> None:
        with cached(train):
            folder.write_document(
                "fences.json", fit_outlier_fences(train, spec.numeric)
            )
            count_categories(train, spec.codes).write.parquet(f"{folder.path}/codes")

    baseline = frozen(out, save_baseline)
    quality_table = get_quality_table(out)
    outlier_fences = baseline.read_document("fences.json")
    known_codes = out.spark.read.parquet(f"{baseline.path}/codes")
    sum_exprs = [
        F.sum(name).alias(name) for name in ("n_records", "n_missing", "n_unusual")
    ]

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        report = build_daily_report(
            compute_daily_counts(batch_df, spec, outlier_fences), spec, known_codes
        )
        quality_table.merge(
            report,
            batch_id,
            lambda df: df.groupBy("observed_date", "feature").agg(*sum_exprs),
        )

    with state_on_disk(out.spark):
        return start(
            _deduplicate_stream(records)
            .writeStream.outputMode("update")
            .foreachBatch(merge_batch),
            out,
            every,
        )


# Streaming queries over logged scores


def metrics_stream(
    scores: DataFrame, runs: DataFrame, out: Folder, every: str | None = None
) -> StreamingQuery:
    """Maintain confusion counts, classification metrics and losses per run and split at the run's locked threshold."""
    scores_with_threshold = join_group_statistics(
        scores, runs.select("run_id", "locked_threshold"), ["run_id"]
    )
    metrics = compute_additive_metrics(
        scores_with_threshold, ["run_id", "split"], col("locked_threshold")
    )
    return start_report_stream(metrics, lambda df: df, out, every)


def threshold_stream(
    scores: DataFrame, out: Folder, every: str | None = None
) -> StreamingQuery:
    """Maintain each run's best F1 threshold over all its validation scores so far."""
    group_cols = ["run_id"]
    counts = count_by_threshold_bin(
        scores.where(col("split") == VALIDATION), group_cols
    )
    return start_report_stream(
        counts,
        lambda df: select_best_thresholds(
            sweep_thresholds_from_counts(df, group_cols), group_cols, ["f1"]
        ),
        out,
        every,
    )


def get_segment_table(segment: str, out: Folder) -> VersionedTable:
    """Return the sink table of :func:`segment_stream`."""
    return VersionedTable(out, lambda counts: add_up(counts, ["run_id", segment]))


def segment_stream(
    scores: DataFrame,
    runs: DataFrame,
    lookup_table: DataFrame,
    spec: TableSpec,
    segment: str,
    out: Folder,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain each run's validation confusion counts by one of the spec's segments in the static ``lookup_table``.

    The first micro-batch loads each key's segment into the state store. Later batches never reread the lookup table,
    even after a restart, and fetch only the state entries for their own keys.
    """
    segment_table = get_segment_table(segment, out)
    group_cols = ["run_id", segment]
    outcomes = with_outcomes(
        scores.where((col("split") == VALIDATION) & col("y_true").isNotNull()), runs
    )
    counts = count_by_lookup(
        outcomes, lookup_table, spec.id, segment, ["run_id", "y_true", "y_pred"], out
    )
    confusion_exprs = confusion_counts(
        col("y_pred") == 1,
        *[indicator * col("count") for indicator in class_indicators()],
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        segment_table.upsert(
            materialize_statistics(batch_df.groupBy(*group_cols).agg(*confusion_exprs)),
            batch_id,
        )

    with state_on_disk(out.spark):
        return start(counts.writeStream.foreachBatch(upsert_batch), out, every)


# Job entry points that read the credit card tables from a data directory. Each processes all available input and
# stops; a later call with the same ``out`` resumes from the checkpoint.


def stream_score_accounts(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Score each incoming record once with the ``DEFAULT_LOCK`` model, which is fitted only on the first run."""
    accounts = spark.read.parquet(f"{data_dir}/accounts.parquet")
    splits = spark.read.parquet(f"{data_dir}/saved_splits.parquet")
    incoming = read_parquet_stream(
        spark, f"{data_dir}/incoming_accounts.parquet", RECORD_SCHEMA
    )
    folder = Folder.at(spark, out)
    model_folder = folder / "model"
    if model_folder.find_current() is None:
        publish_model(accounts, splits, ACCOUNTS, DEFAULT_LOCK, model_folder)
    score_stream(incoming, model_folder, ACCOUNTS, folder).awaitTermination()
    return spark.read.parquet(f"{folder.path}/table")


def stream_prepared_features(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Compute features once per incoming record, using a preprocessing snapshot fitted on the train accounts."""
    accounts = spark.read.parquet(f"{data_dir}/accounts.parquet")
    splits = spark.read.parquet(f"{data_dir}/saved_splits.parquet")
    incoming = read_parquet_stream(
        spark, f"{data_dir}/incoming_accounts.parquet", RECORD_SCHEMA
    )
    train = join_splits(accounts, splits, ACCOUNTS, [TRAIN])
    folder = Folder.at(spark, out)
    prepare_stream(incoming, train, ACCOUNTS, folder).awaitTermination()
    return spark.read.parquet(f"{folder.path}/table")


def stream_latest_accounts(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Return each account's latest record by event time, handling late and duplicate records."""
    incoming = read_parquet_stream(
        spark, f"{data_dir}/incoming_accounts.parquet", RECORD_SCHEMA
    )
    folder = Folder.at(spark, out)
    upsert_latest_stream(incoming, ACCOUNTS, folder).awaitTermination()
    return get_latest_records_table(ACCOUNTS, folder).read().drop("observed_at")


def stream_daily_input_quality(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Count missing values and outliers or unseen categories per day and feature, using train as the baseline."""
    accounts = spark.read.parquet(f"{data_dir}/accounts.parquet")
    splits = spark.read.parquet(f"{data_dir}/saved_splits.parquet")
    incoming = read_parquet_stream(
        spark, f"{data_dir}/incoming_accounts.parquet", RECORD_SCHEMA
    )
    train = join_splits(accounts, splits, ACCOUNTS, [TRAIN])
    folder = Folder.at(spark, out)
    quality_stream(incoming, train, ACCOUNTS, folder).awaitTermination()
    return get_quality_table(folder).read()


def stream_running_metrics(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Return confusion counts, F1 and losses per run and split over all the scores logged so far."""
    runs = spark.read.parquet(f"{data_dir}/model_runs.parquet")
    scores = read_parquet_stream(
        spark, f"{data_dir}/predictions.parquet", PREDICTION_SCHEMA
    )
    folder = Folder.at(spark, out)
    metrics_stream(scores, runs, folder).awaitTermination()
    return (
        VersionedTable(folder)
        .read()
        .select("run_id", "split", *CONFUSION_CELLS, "f1", "log_loss", "brier_score")
    )


def stream_best_threshold(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Return each run's best F1 threshold over the validation scores logged so far."""
    scores = read_parquet_stream(
        spark, f"{data_dir}/predictions.parquet", PREDICTION_SCHEMA
    )
    folder = Folder.at(spark, out)
    threshold_stream(scores, folder).awaitTermination()
    return (
        VersionedTable(folder)
        .read()
        .select(
            "run_id", "n", "threshold", "f1", "balanced_accuracy", "precision", "recall"
        )
    )


def stream_segment_errors(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Return each run's error counts and rate by latest repayment status over the validation scores logged so far."""
    runs = spark.read.parquet(f"{data_dir}/model_runs.parquet")
    accounts = spark.read.parquet(f"{data_dir}/accounts.parquet")
    scores = read_parquet_stream(
        spark, f"{data_dir}/predictions.parquet", PREDICTION_SCHEMA
    )
    folder = Folder.at(spark, out)
    segment_stream(scores, runs, accounts, ACCOUNTS, "pay_0", folder).awaitTermination()
    return error_rates(get_segment_table("pay_0", folder).read()).select(
        "run_id",
        segment_label("pay_0").alias("pay_status"),
        "n",
        "fp_count",
        "fn_count",
        "error_rate",
    )
