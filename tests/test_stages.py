"""Test study stages: published outputs, inputs to downstream stages, and data leakage prevention."""

import json
import math
import shutil
import subprocess
import sys
from dataclasses import replace
from pathlib import Path

import pandas as pd
import pytest
from pyspark.sql.functions import col

from riskloom import ACCOUNTS
from riskloom.models.catalog import Lock
from riskloom.models.fitted import FittedModel
from riskloom.queries import modelling
from riskloom.queries.modelling import compare, read_lock, tune
from riskloom.sources.folders import Folder
from tests.support import QUICK_LEARNERS

_, TREES, NETWORK = QUICK_LEARNERS
SEARCH_CONFIGS = (
    replace(TREES, max_iterations=1, max_leaves=2),
    TREES,
    NETWORK,
    replace(NETWORK, first_epoch_steps=1),
)


def read_report(folder: Folder, name: str) -> pd.DataFrame:
    part_files = Path(folder.path, name).glob("*.csv")
    return pd.concat(
        [pd.read_csv(path, float_precision="round_trip") for path in part_files],
        ignore_index=True,
    )


def average_precision(scored: pd.DataFrame) -> float:
    return (
        scored.y_prob[scored.y_true == 1]
        .map(lambda score: scored.y_true[scored.y_prob >= score].mean())
        .mean()
    )


def f1(scored: pd.DataFrame, threshold: float) -> float:
    predicted_positive = scored.y_prob >= threshold
    return (
        2
        * scored.y_true[predicted_positive].sum()
        / (predicted_positive.sum() + scored.y_true.sum())
    )


def test_search_saves_top_ranked_model(accounts, splits, out):
    ranked_df = modelling.search(
        accounts, splits, ACCOUNTS, out, SEARCH_CONFIGS[:2]
    ).table
    best = ranked_df.where(col("config_rank") == 1).first()
    assert (
        FittedModel.load(out.current() / "models" / TREES.family).learner
        == SEARCH_CONFIGS[best.config_idx - 1]
    )


def test_read_lock_accepts_handwritten_file(spark, tmp_path):
    path = tmp_path / "choice.json"
    path.write_text(
        json.dumps(
            {
                "model_name": NETWORK.family,
                "settings": {"hidden_layers": [4]},
                "threshold": 0.3,
            }
        )
    )
    assert read_lock(Folder(spark, str(path))) == Lock(
        type(NETWORK)(hidden_layers=(4,)), 0.3
    )
