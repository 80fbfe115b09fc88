"""Command-line interface with one subcommand per stage, batch job and streaming job on card accounts."""

import argparse
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from riskloom.cards import ACCOUNT_SCHEMA, ACCOUNTS, PREDICTION_SCHEMA, RECORD_SCHEMA
from riskloom.functions.columns import utc_month
from riskloom.models.catalog import SEARCH_LEARNERS, create_learners
from riskloom.models.training import Learner
from riskloom.operators.splitting import SEED, TRAIN, SplitShares, join_splits
from riskloom.plans.study import STAGES, Study
from riskloom.queries import (
    diagnostics,
    evaluation,
    extracts,
    modelling,
    reasons,
    stability,
    streams,
)
from riskloom.queries.diagnostics import diagnose
from riskloom.queries.extracts import read_csv_table, read_sheet_files
from riskloom.queries.features import population_stability
from riskloom.queries.modelling import publish_feature_importance, read_lock
from riskloom.queries.modelling import compare as compare_families
from riskloom.queries.modelling import tune as tune_and_lock
from riskloom.session import build_session
from riskloom.sources.folders import Folder, Published
from riskloom.streaming.live_table import read_parquet_stream

Arguments = argparse.Namespace
Command = Callable[[SparkSession, Arguments, Folder], Published | StreamingQuery]

OPTIONS = {
    "accounts": {
        "required": True,
        "help": "the labelled table: Parquet, or CSV if the path ends in .csv",
    },
    "sheets": {
        "required": True,
        "help": "a folder of delivered CSV files, or a .parquet table of their lines",
    },
    "splits": {"required": True, "help": "Parquet table of id, y_true and split"},
    "predictions": {"required": True, "help": "Parquet table of logged scores"},
    "runs": {
        "required": True,
        "help": "Parquet register of runs with their locked thresholds",
    },
    "records": {
        "required": True,
        "help": "Parquet table of unlabelled records; in bulk also a stream-latest folder",
    },
    "model": {"required": True, "help": "output folder of the final stage"},
    "calibration": {"required": True, "help": "output folder of learn-calibration"},
    "lock": {
        "required": True,
        "help": "JSON file with model_name, settings and threshold, or a tuning folder",
    },
    "search": {
        "help": "JSON file of {family: [settings, ...]} to tune instead of the built-in search"
    },
    "stage": {
        "choices": list(STAGES),
        "help": "run this stage alone, on what the earlier ones saved",
    },
    "seed": {"type": int, "default": SEED},
    "folds": {"type": int, "default": stability.FOLDS},
    "resamples": {"type": int, "default": stability.RESAMPLES},
    "test-share": {"type": float, "default": SplitShares.test},
    "validation-share": {"type": float, "default": SplitShares.validation},
    "every": {
        "help": "keep running at this interval, such as '1 minute', instead of ending once caught up"
    },
    "out": {
        "required": True,
        "help": "output folder, on storage that all executors share",
    },
}


def _read_accounts(spark: SparkSession, args: Arguments) -> DataFrame:
    if args.accounts.endswith(".csv"):
        return read_csv_table(spark, args.accounts, ACCOUNT_SCHEMA)
    return spark.read.parquet(args.accounts)


def _read_sheet_lines(spark: SparkSession, args: Arguments) -> DataFrame:
    if args.sheets.rstrip("/").endswith(".parquet"):
        return spark.read.parquet(args.sheets)
    return read_sheet_files(spark, args.sheets)


def _load_search_learners(spark: SparkSession, args: Arguments) -> Sequence[Learner]:
    return (
        create_learners(Folder(spark, args.search).read_document())
        if args.search
        else SEARCH_LEARNERS
    )


def _read_records(spark: SparkSession, args: Arguments) -> DataFrame:
    latest_table = streams.get_latest_records_table(
        ACCOUNTS, Folder(spark, args.records)
    )
    return (
        latest_table.read()
        if latest_table.exists()
        else spark.read.parquet(args.records)
    )


def load_sheets(spark: SparkSession, args: Arguments, out: Folder) -> Published:
    """Load CSV extracts into a typed table and quarantine malformed rows."""
    return extracts.load_sheets(
        _read_sheet_lines(spark, args), ACCOUNT_SCHEMA.names, ACCOUNTS, out
    )


def merge_sheets(spark: SparkSession, args: Arguments, out: Folder) -> Published:
    """Merge corrections from CSV extracts into the accounts table and publish the result."""
    accounts = _read_accounts(spark, args).select(ACCOUNT_SCHEMA.names)
    return extracts.merge_sheets(
        accounts, _read_sheet_lines(spark, args), ACCOUNTS, out
    )


def study(spark: SparkSession, args: Arguments, out: Folder) -> Published:
    """Run every unfinished stage of a study, or the one named by --stage."""
    fractions = SplitShares(args.test_share, args.validation_share)
    plan = Study(
        _read_accounts(spark, args),
        ACCOUNTS,
        out,
        args.seed,
        fractions,
        searched=_load_search_learners(spark, args),
    )
    return plan.run_stage(args.stage) if args.stage else Published(out, plan.run())


def compare(spark: SparkSession, args: Arguments, out: Folder) -> Published:
    """Compare the model families on a given split."""
    accounts = _read_accounts(spark, args)
    splits = spark.read.parquet(args.splits)
    return compare_families(accounts, splits, ACCOUNTS, out, seed=args.seed)


def tune(spark: SparkSession, args: Arguments, out: Folder) -> Published:
    """Tune hyperparameters and thresholds on a given split, and lock the best configuration."""
    accounts = _read_accounts(spark, args)
    splits = spark.read.parquet(args.splits)
    return tune_and_lock(
        accounts, splits, ACCOUNTS, out, _load_search_learners(spark, args), args.seed
    )


def refit(spark: SparkSession, args: Arguments, out: Folder) -> Published:
    """Refit a locked configuration on a given split and evaluate it once on the test set."""
    accounts = _read_accounts(spark, args)
    splits = spark.read.parquet(args.splits)
    return modelling.refit_and_test(
        accounts, splits, ACCOUNTS, Folder(spark, args.lock), out, args.seed
    )


def retrain(spark: SparkSession, args: Arguments, out: Folder) -> Published:
    """Merge CSV extracts, extend the split assignments and refit a locked configuration."""
    accounts = _read_accounts(spark, args)
    splits = spark.read.parquet(args.splits)
    lock = Folder(spark, args.lock)
    base_df = accounts.select(ACCOUNT_SCHEMA.names)
    fractions = SplitShares(args.test_share, args.validation_share)
    return modelling.retrain(
        base_df,
        _read_sheet_lines(spark, args),
        splits,
        ACCOUNTS,
        lock,
        out,
        fractions,
        args.seed,
    )


def importance(spark: SparkSession, args: Arguments, out: Folder) -> Published:
    """Compute feature importance for a locked configuration."""
    accounts = _read_accounts(spark, args)
    splits = spark.read.parquet(args.splits)
    learner = read_lock(Folder(spark, args.lock)).learner
    return publish_feature_importance(
        accounts, splits, ACCOUNTS, learner, out, args.seed
    )


def cross_validate(spark: SparkSession, args: Arguments, out: Folder) -> Published:
    """Cross-validate a locked configuration on the non-test accounts to measure metric variability."""
    accounts = _read_accounts(spark, args)
    splits = spark.read.parquet(args.splits)
    return stability.cross_validate(
        accounts, splits, ACCOUNTS, Folder(spark, args.lock), out, args.folds, args.seed
    )


def leader_gaps(spark: SparkSession, args: Arguments, out: Folder) -> Published:
    """Compute bootstrap confidence intervals for the gaps between each stage's best logged run and its other runs."""
    predictions = spark.read.parquet(args.predictions)
    runs = spark.read.parquet(args.runs)
    gaps = stability.leader_gaps(
        predictions, runs, ACCOUNTS.id, args.resamples, seed=args.seed
    )
    with out.new_version() as folder:
        gaps.write.parquet(f"{folder.path}/gaps")
    return Published(folder, spark.read.parquet(f"{folder.path}/gaps"))


def explain_records(spark: SparkSession, args: Arguments, out: Folder) -> Published:
    """Score unlabelled records with a saved model and report the top reasons for each positive prediction."""
    return reasons.explain_records(
        _read_records(spark, args), ["record_id", "id"], Folder(spark, args.model), out
    )


def score(spark: SparkSession, args: Arguments, out: Folder) -> Published:
    """Batch score unlabelled records with a saved model."""
    return modelling.score_records(
        _read_records(spark, args), ["record_id", "id"], Folder(spark, args.model), out
    )


def drift(spark: SparkSession, args: Arguments, out: Folder) -> Published:
    """Measure monthly feature drift relative to the training split."""
    accounts = _read_accounts(spark, args)
    splits = spark.read.parquet(args.splits)
    train = join_splits(accounts, splits, ACCOUNTS, [TRAIN])
    records = (
        _read_records(spark, args)
        .distinct()
        .withColumn("observed_month", utc_month("observed_at"))
    )
    with out.new_version() as folder:
        population_stability(
            train, records, ACCOUNTS, ["observed_month"]
        ).write.parquet(f"{folder.path}/drift")
    return Published(folder, spark.read.parquet(f"{folder.path}/drift"))


def learn_calibration(spark: SparkSession, args: Arguments, out: Folder) -> Published:
    """Fit a probability calibration for each run on its logged validation scores."""
    return diagnostics.learn_calibration(spark.read.parquet(args.predictions), out)


def calibrate(spark: SparkSession, args: Arguments, out: Folder) -> Published:
    """Apply a saved calibration to logged scores, with or without labels."""
    predictions = spark.read.parquet(args.predictions)
    with out.new_version() as folder:
        diagnostics.calibrate(
            predictions, Folder(spark, args.calibration)
        ).write.parquet(f"{folder.path}/scores")
    return Published(folder, spark.read.parquet(f"{folder.path}/scores"))


def diagnose_logged(spark: SparkSession, args: Arguments, out: Folder) -> Published:
    """Publish calibration diagnostics, failure modes and hard examples for logged validation scores."""
    predictions = spark.read.parquet(args.predictions)
    runs = spark.read.parquet(args.runs)
    return diagnose(predictions, runs, _read_accounts(spark, args), ACCOUNTS, out)


def export_logged(spark: SparkSession, args: Arguments, out: Folder) -> Published:
    """Export logged scores and their predicted labels as CSV."""
    return evaluation.export_scores(
        spark.read.parquet(args.predictions), spark.read.parquet(args.runs), out
    )


def stream_scores(spark: SparkSession, args: Arguments, out: Folder) -> StreamingQuery:
    """Score a stream of records."""
    record_stream = read_parquet_stream(spark, args.records, RECORD_SCHEMA)
    return streams.score_stream(
        record_stream, Folder(spark, args.model), ACCOUNTS, out, args.every
    )


def stream_features(
    spark: SparkSession, args: Arguments, out: Folder
) -> StreamingQuery:
    """Transform a stream of records into model features."""
    accounts = _read_accounts(spark, args)
    splits = spark.read.parquet(args.splits)
    record_stream = read_parquet_stream(spark, args.records, RECORD_SCHEMA)
    train = join_splits(accounts, splits, ACCOUNTS, [TRAIN])
    return streams.prepare_stream(record_stream, train, ACCOUNTS, out, args.every)


def stream_latest(spark: SparkSession, args: Arguments, out: Folder) -> StreamingQuery:
    """Upsert the latest record for each account from a stream."""
    record_stream = read_parquet_stream(spark, args.records, RECORD_SCHEMA)
    return streams.upsert_latest_stream(record_stream, ACCOUNTS, out, args.every)


def stream_quality(spark: SparkSession, args: Arguments, out: Folder) -> StreamingQuery:
    """Maintain daily counts of missing and anomalous values in a stream of records."""
    accounts = _read_accounts(spark, args)
    splits = spark.read.parquet(args.splits)
    record_stream = read_parquet_stream(spark, args.records, RECORD_SCHEMA)
    train = join_splits(accounts, splits, ACCOUNTS, [TRAIN])
    return streams.quality_stream(record_stream, train, ACCOUNTS, out, args.every)


def stream_metrics(spark: SparkSession, args: Arguments, out: Folder) -> StreamingQuery:
    """Update each run's metrics as scores are logged."""
    prediction_stream = read_parquet_stream(spark, args.predictions, PREDICTION_SCHEMA)
    return streams.metrics_stream(
        prediction_stream, spark.read.parquet(args.runs), out, args.every
    )


def stream_thresholds(
    spark: SparkSession, args: Arguments, out: Folder
) -> StreamingQuery:
    """Update each run's best threshold as scores are logged."""
    prediction_stream = read_parquet_stream(spark, args.predictions, PREDICTION_SCHEMA)
    return streams.threshold_stream(prediction_stream, out, args.every)


def stream_segments(
    spark: SparkSession, args: Arguments, out: Folder
) -> StreamingQuery:
    """Update each run's error breakdown by latest repayment status as scores are logged."""
    prediction_stream = read_parquet_stream(spark, args.predictions, PREDICTION_SCHEMA)
    runs = spark.read.parquet(args.runs)
    accounts = _read_accounts(spark, args)
    return streams.segment_stream(
        prediction_stream, runs, accounts, ACCOUNTS, "pay_0", out, args.every
    )


COMMANDS: dict[Command, Sequence[str]] = {
    load_sheets: ["sheets"],
    merge_sheets: ["accounts", "sheets"],
    study: ["accounts", "stage", "seed", "test-share", "validation-share", "search"],
    compare: ["accounts", "splits", "seed"],
    tune: ["accounts", "splits", "seed", "search"],
    refit: ["accounts", "splits", "lock", "seed"],
    retrain: [
        "accounts",
        "sheets",
        "splits",
        "lock",
        "seed",
        "test-share",
        "validation-share",
    ],
    importance: ["accounts", "splits", "lock", "seed"],
    cross_validate: ["accounts", "splits", "lock", "folds", "seed"],
    leader_gaps: ["predictions", "runs", "resamples", "seed"],
    explain_records: ["model", "records"],
    score: ["model", "records"],
    drift: ["records", "accounts", "splits"],
    learn_calibration: ["predictions"],
    calibrate: ["predictions", "calibration"],
    diagnose_logged: ["predictions", "runs", "accounts"],
    export_logged: ["predictions", "runs"],
    stream_scores: ["records", "model", "every"],
    stream_features: ["records", "accounts", "splits", "every"],
    stream_latest: ["records", "every"],
    stream_quality: ["records", "accounts", "splits", "every"],
    stream_metrics: ["predictions", "runs", "every"],
    stream_thresholds: ["predictions", "every"],
    stream_segments: ["predictions", "runs", "accounts", "every"],
}


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="riskloom", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command, options in COMMANDS.items():
        name = command.__name__.replace("_", "-")
        help_text = command.__doc__
        subparser = subparsers.add_parser(name, help=help_text, description=help_text)
        subparser.set_defaults(command=command)
        for option in (*options, "out"):
            subparser.add_argument(f"--{option}", **OPTIONS[option])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    spark = build_session()
    result = args.command(spark, args, Folder(spark, args.out))
    if isinstance(result, Published):
        result.table.show(truncate=False)
        print(f"Published {result.folder.path}")
    else:
        result.awaitTermination()
