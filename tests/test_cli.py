import json
from dataclasses import asdict
from functools import partial

import pytest
from pyspark.sql.functions import col

from riskloom import cli
from riskloom.models.catalog import Lock
from tests.support import QUICK_LEARNERS

TABLE_OPTIONS = {
    "accounts": "accounts",
    "sheets": "account_sheets",
    "splits": "saved_splits",
    "predictions": "predictions",
    "runs": "model_runs",
    "records": "incoming_accounts",
}
TREES = QUICK_LEARNERS[1]


def run(command, data_dir, out, *extra_args: str) -> None:
    table_options = [
        option for option in cli.COMMANDS[command] if option in TABLE_OPTIONS
    ]
    table_args = [
        f"--{option}={data_dir}/{TABLE_OPTIONS[option]}.parquet"
        for option in table_options
    ]
    cli.main(
        [
            command.__name__.replace("_", "-"),
            *table_args,
            f"--out={out.path}",
            *extra_args,
        ]
    )


@pytest.mark.parametrize(
    "command",
    [
        cli.load_sheets,
        cli.merge_sheets,
        cli.diagnose_logged,
        cli.export_logged,
        cli.drift,
        cli.leader_gaps,
    ],
)
def test_batch_commands_print_published_path(odd_dir, out, capsys, command):
    run(command, odd_dir, out)
    assert f"Published {out.current().path}" in capsys.readouterr().out


@pytest.mark.parametrize(
    "command",
    [
        cli.stream_features,
        cli.stream_latest,
        cli.stream_quality,
        cli.stream_metrics,
        cli.stream_thresholds,
        cli.stream_segments,
    ],
)
def test_stream_commands_process_available_data_and_exit(odd_dir, out, command):
    run(command, odd_dir, out)
    assert (out / "table").exists() and (out / "checkpoint/commits/0").exists()


def test_study_stages_run_separately_and_feed_refit_and_scoring(
    spark, odd_dir, tmp_path, out
):
    search_path = tmp_path / "search.json"
    search_path.write_text(json.dumps({TREES.family: [asdict(TREES)]}))
    run(
        cli.study,
        odd_dir,
        out,
        "--stage=prepare",
        "--seed=3",
        "--test-share=0.5",
        "--validation-share=0.1",
    )
    run(cli.study, odd_dir, out, "--stage=tune", f"--search={search_path}")
    run(cli.refit, odd_dir, out / "final", f"--lock={out.path}/tune")
    run(cli.stream_scores, odd_dir, out / "scored", f"--model={out.path}/final")

    summary = (out / "prepare").current().read_document("split_summary.json")
    assert (
        summary["seed"] == 3
        and {row["split"]: row["row_share"] for row in summary["splits"]}["test"] == 0.5
    )
    assert (out / "final").current().read_document("summary.json")[
        "settings"
    ] == asdict(TREES)
    assert spark.read.parquet((out / "scored" / "table").path).count() > 0


def test_retrain_output_feeds_comparison_tuning_and_scoring_of_streaming_table(
    spark, odd_dir, tmp_path, out, monkeypatch
):
    monkeypatch.setattr(
        cli, "compare_families", partial(cli.compare_families, learners=[TREES])
    )
    (tmp_path / "search.json").write_text(json.dumps({TREES.family: [asdict(TREES)]}))
    (tmp_path / "lock.json").write_text(json.dumps(Lock(TREES, 0.5).to_document()))
    run(cli.retrain, odd_dir, out / "refresh", f"--lock={tmp_path}/lock.json")
    retrain_output = (out / "refresh").current()
    table_args = (
        f"--accounts={retrain_output.path}/accounts",
        f"--splits={retrain_output.path}/splits",
    )
    run(cli.compare, odd_dir, out / "compare", *table_args)
    run(
        cli.tune, odd_dir, out / "tune", *table_args, f"--search={tmp_path}/search.json"
    )
    n_train = (
        spark.read.parquet((retrain_output / "splits").path)
        .where(col("split") == "train")
        .count()
    )
    assert (out / "compare").current().read_document("summary.json")[
        "n_train"
    ] == n_train
    assert (out / "tune").current().read_document("lock.json")["settings"] == asdict(
        TREES
    )

    run(cli.stream_latest, odd_dir, out / "latest")
    run(
        cli.score,
        odd_dir,
        out / "scored",
        f"--model={retrain_output.path}/final",
        f"--records={out.path}/latest",
    )
    n_accounts = spark.read.parquet((out / "latest/table").path).count()
    assert (
        spark.read.parquet(((out / "scored").current() / "scores").path).count()
        == n_accounts
    )
    run(
        cli.explain_records,
        odd_dir,
        out / "why",
        f"--model={retrain_output.path}/final",
        f"--records={out.path}/latest",
    )
    assert (
        spark.read.parquet(((out / "why").current() / "decisions").path).count()
        == n_accounts
    )
    run(
        cli.cross_validate,
        odd_dir,
        out / "folds",
        f"--lock={tmp_path}/lock.json",
        "--folds=2",
    )
    assert len((out / "folds").current().read_document("summary.json")["folds"]) == 2


def test_calibrate_applies_fitted_calibration(spark, odd_dir, out):
    run(cli.learn_calibration, odd_dir, out / "learned")
    run(cli.calibrate, odd_dir, out / "applied", f"--calibration={out.path}/learned")
    assert (
        0
        <= spark.read.parquet(((out / "applied").current() / "scores").path)
        .first()
        .calibrated_prob
        <= 1
    )
