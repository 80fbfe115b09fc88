from collections import Counter
from math import comb
from random import Random

import pandas as pd
import pytest
from pyspark.sql.functions import col, lit, xxhash64

from riskloom.llm import quality
from riskloom.llm.quality import (
    RiskPolicy,
    binomial_cdf,
    build_quality_report,
    clopper_pearson_upper_bound,
)
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    as_multiset,
    document,
    generate_prose,
    split_words,
)
from tests.support import create_df

LABEL_SCHEMA = "doc_id long, quality int"
MEASURED_SCHEMA = "doc_id long, stratum string, base_failed boolean, levels_passed int"
BASE_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def compute_base_statistics(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    n_repeated = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    base_failed = len(words) < 50 or 2 * n_repeated > len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        base_failed,
    )


def exact_binomial_cdf(events: int, trials: int, rate: float) -> float:
    return sum(
        comb(trials, count) * rate**count * (1 - rate) ** (trials - count)
        for count in range(events + 1)
    )


def test_only_base_rules_apply_without_labels(spark, odd_rows):
    texts = ("a b c\n\n \na b c\na b c \n#<x>& a a a a", "a a a a", "a a a")
    rows = [*odd_rows, *(document(1, text) for text in texts)]
    evaluated = quality.evaluate_quality(
        create_df(spark, DOCUMENT_SCHEMA, rows), create_df(spark, LABEL_SCHEMA, [])
    )
    expected = [
        (row[0], *stats, not stats[-1])
        for row in rows
        for stats in [compute_base_statistics(row[1])]
    ]
    assert as_multiset(
        evaluated.select(*BASE_COLUMNS, "kept").collect()
    ) == as_multiset(expected)


def test_binomial_cdf_and_upper_bound_are_exact(spark):
    cases = create_df(
        spark,
        "events long, trials long",
        [(0, 1), (0, 59), (3, 100), (40, 900), (7, 7)],
    )
    columns = col("events"), col("trials")
    rows = cases.select(
        *columns,
        binomial_cdf(*columns, lit(0.05)),
        clopper_pearson_upper_bound(*columns, lit(0.01)),
    ).collect()
    for events, trials, cdf, bound in rows:
        assert cdf == pytest.approx(exact_binomial_cdf(events, trials, 0.05), rel=1e-9)
        assert (
            bound == 1
            if events == trials
            else exact_binomial_cdf(events, trials, bound)
            == pytest.approx(0.01, rel=1e-6)
        )
    cdf_at_mean = binomial_cdf(lit(50_000), lit(1_000_000), lit(0.05))
    assert spark.range(1).select(cdf_at_mean).first()[0] == pytest.approx(
        0.5, abs=0.002
    )


def test_calibration_picks_strictest_useful_level_per_stratum_under_bonferroni_correction(
    spark,
):
    """Bad documents span all levels and outnumber good ones, so only the false rejection guarantee limits the cutoffs.
    Each level rejects another 1% of good documents, so the true rate exceeds the limit from level 11.
    """
    random = Random(8)
    policy = RiskPolicy(max_false_rejection=0.1)
    n_strata = 30
    good_levels = {
        str(stratum): [min(random.randrange(100), 24) for _ in range(300)]
        for stratum in range(n_strata)
    }
    cases = [(name, passed, 1) for name in good_levels for passed in good_levels[name]]
    cases += [(name, passed % 24, 0) for name in good_levels for passed in range(480)]
    metrics = create_df(
        spark,
        MEASURED_SCHEMA,
        [(n, name, False, passed) for n, (name, passed, _) in enumerate(cases)],
    )
    labels = create_df(
        spark, LABEL_SCHEMA, [(n, label) for n, (_, _, label) in enumerate(cases)]
    )
    calibration = quality.calibrate_cutoffs(metrics, labels, policy).collect()
    assert len(calibration) == n_strata
    for row in calibration:
        n_rejected = [
            sum(passed < level for passed in good_levels[row.stratum])
            for level in range(25)
        ]
        assert row.level == max(
            level
            for level in range(25)
            if exact_binomial_cdf(n_rejected[level], 300, 0.1) <= 0.05 / n_strata
        )
        assert (
            0 < row.level <= 10
            and row.false_rejections / 300 < row.false_rejection_bound <= 0.1
        )


@pytest.mark.parametrize(
    ("pooled", "certified"), [(False, ["en"]), (True, ["en", "de", "fr", None])]
)
def test_drops_low_quality_documents_only_in_certified_strata_without_shuffling_text(
    spark, pooled, certified
):
    random = Random(9)
    languages = ["en"] * 150 + ["de", "fr", None] * 50 + ["unlabelled"] * 10
    texts = [generate_prose(random, 80) for _ in languages]
    # Every fifth text is deliberately corrupted.
    input_texts = [
        text if n % 5 else text.replace(" ", "### ") for n, text in enumerate(texts)
    ]
    rows = [document(n, input_texts[n], lang) for n, lang in enumerate(languages)]
    rows += [
        rows[0],
        rows[1],
        document(None, rows[0][1]),
        document(None, texts[0]),
        document(5, texts[5]),
    ]
    labels = [(n, int(n % 5 > 0)) for n in range(300)] + [
        (1, 1),
        (2, 0),
        (None, 1),
        (301, None),
        (999, 1),
    ]
    tables = create_df(spark, DOCUMENT_SCHEMA, rows), create_df(
        spark, LABEL_SCHEMA, labels
    )
    filtered = quality.keep_good_documents(
        *tables, RiskPolicy(pool_small_strata=pooled)
    )
    assert as_multiset(filtered.collect()) == as_multiset(
        r for r in rows if "###" not in r[1] or r[2] not in certified
    )
    plan = filtered._jdf.queryExecution().executedPlan().toString()
    assert not any(
        node in plan
        for node in ("Python", "Arrow", "Pandas", "Exchange hashpartitioning")
    )


def test_many_strata_are_joined_without_broadcast(spark, monkeypatch):
    monkeypatch.setattr(quality, "SMALL_TABLE_ROWS", 1)
    metrics = create_df(
        spark,
        MEASURED_SCHEMA,
        [(1, "a", False, 3), (2, "a", False, 4), (3, "b", False, 0)],
    )
    schema = "stratum string, level int, false_rejection_bound double"
    evaluated = quality.apply_cutoffs(
        metrics, create_df(spark, schema, [("a", 4, 0.04), ("c", 2, 0.03)])
    )
    actual = evaluated.select(
        "doc_id", "level", "false_rejection_bound", "kept"
    ).collect()
    assert sorted(actual) == [
        (1, 4, 0.04, False),
        (2, 4, 0.04, True),
        (3, 0, 0.0, True),
    ]


def test_per_language_bound_holds_on_holdout_labels(spark, data_root):
    documents, labels = (
        spark.read.parquet(f"{data_root}/sf0.1/{name}.parquet")
        for name in ("documents", "labels")
    )
    is_holdout = xxhash64("doc_id") % 2 == 0
    evaluated = quality.evaluate_quality(documents, labels.where(~is_holdout)).where(
        ~col("base_failed")
    )
    holdout = evaluated.join(labels.where(is_holdout), "doc_id").toPandas()
    assert holdout.stratum.nunique() == 4 and (holdout.level > 0).all()
    for _, rows in holdout.groupby("stratum"):
        assert (
            1 - rows.kept[rows.quality == 1].mean()
            <= rows.false_rejection_bound.max()
            <= 0.05
        )
        assert rows.kept[rows.quality == 0].mean() < 0.1


def test_metrics_cover_very_long_text_without_truncation(spark):
    text = generate_prose(Random(3), 300_000)
    metrics = quality.compute_quality_metrics(
        create_df(spark, DOCUMENT_SCHEMA, [document(1, text)])
    )
    assert metrics.select(*BASE_COLUMNS).collect() == [
        (1, *compute_base_statistics(text))
    ]


def test_empty_input_returns_no_rows(spark, no_docs):
    assert (
        quality.keep_good_documents(
            no_docs, create_df(spark, LABEL_SCHEMA, [(1, 1)])
        ).collect()
        == []
    )


def test_quality_report_agrees_with_labels(spark, data_root):
    report = build_quality_report(spark, str(data_root / "sf0.01")).toPandas()
    eligible = report[~report.base_failed]
    labelled = eligible[eligible.level > 0].merge(
        pd.read_parquet(data_root / "sf0.01/labels.parquet")
    )
    assert eligible.kept[eligible.level == 0].all()
    assert labelled.groupby("quality").kept.mean().to_dict() == pytest.approx(
        {0: 0, 1: 1}, abs=0.01
    )
    assert not report.kept[report.base_failed].any()
