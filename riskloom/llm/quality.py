"""Quality filtering with cutoffs calibrated to bound the false rejection rate, using only DataFrame functions.

All rule cutoffs tighten together over a sequence of strictness levels that is fixed before any labels are seen. Within
each stratum, an exact binomial test on the documents labelled good certifies the levels with an acceptable false
rejection rate. A stricter level rejects everything a looser one does, so this is fixed-sequence testing and needs no
multiple-testing correction. Across strata, the significance level is Bonferroni-corrected. The guarantee therefore
holds for all certified levels simultaneously, and the same labels can be used to select among them.
See Angelopoulos et al., "Learn then Test" (2021).
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from math import ceil, log

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    array_min,
    array_remove,
    broadcast,
    coalesce,
    col,
    concat_ws,
    count_if,
    exp,
    explode,
    flatten,
    get,
    greatest,
    inline,
    length,
    lit,
    log1p,
    percentile_approx,
    rank,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    to_json,
    transform,
    try_divide,
    when,
)

from riskloom.functions.columns import column, named
from riskloom.llm.skew import salted_lookup, with_bloom_filter_flag
from riskloom.runtime import SMALL_TABLE_ROWS, checkpoint

SPACE = r"\x20\x09-\x0D"
SYMBOLS = "#*$%&|<>"
REPEAT_WINDOW = 3

BISECTION_STEPS = 40

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
POOLED = "pooled"


# Word and line statistics


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row, however often ``body`` uses it and wherever the optimizer moves it."""
    return transform(array(value), lambda bound: body(bound))[0]


def _count_characters(text: Column, character_class: str) -> Column:
    return length(regexp_replace(text, f"[^{character_class}]+", ""))


def _count_repeated_lines(text: Column) -> Column:
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(f"[^{SPACE}]"))
    return let(
        lines, lambda bound_lines: size(bound_lines) - size(array_distinct(bound_lines))
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by duplicate n-grams, sorting the n-grams so that duplicates are adjacent."""
    offsets = range(REPEAT_WINDOW)

    def build_ngram(start: Column) -> Column:
        return struct(
            concat_ws(" ", *[words[start + i] for i in offsets]).alias("text"),
            start.alias("start"),
        )

    def count_covered_words(ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, index: Column) -> Column:
            return (ngram.text == get(ngrams, index - 1).text) | (
                ngram.text == get(ngrams, index + 1).text
            )

        positions = transform(
            F.filter(ngrams, is_duplicate),
            lambda dup: array(*[dup.start + i for i in offsets]),
        )
        return size(array_distinct(flatten(positions)))

    sorted_ngrams = sort_array(
        transform(sequence(lit(0), size(words) - REPEAT_WINDOW), build_ngram)
    )
    return when(
        size(words) > REPEAT_WINDOW, let(sorted_ngrams, count_covered_words)
    ).otherwise(0)


def text_statistics(text: Column) -> Column:
    """Return a struct of text statistics, all 0 for null text. Words are delimited by ASCII whitespace.

    The fields are ``n_words``, ``word_chars`` (code points in words), ``n_symbols`` (characters in ``#*$%&|<>``),
    ``n_dup_lines`` (non-blank lines that duplicate an earlier line), ``n_repeat_words`` (words in trigrams that occur
    more than once), ``n_capitals`` and ``n_digits``.
    """
    text = coalesce(text, lit(""))

    def compute_counts(words: Column) -> Column:
        counts = {
            "n_words": size(words),
            "word_chars": length(array_join(words, "")),
            "n_symbols": _count_characters(text, SYMBOLS),
            "n_dup_lines": _count_repeated_lines(text),
            "n_repeat_words": _count_repeated_words(words),
            "n_capitals": _count_characters(text, r"\p{Lu}"),
            "n_digits": _count_characters(text, "0-9"),
        }
        return struct(
            *[value.cast("long").alias(name) for name, value in counts.items()]
        )

    return let(array_remove(split(text, f"[{SPACE}]+"), ""), compute_counts)


# Exact binomial tail probabilities and confidence bounds


def binomial_cdf(events: Column, trials: Column, rate: Column) -> Column:
    """Return the probability of at most ``events`` in ``trials``, for a ``rate`` strictly between 0 and 1.

    Terms are summed in log space to avoid underflow with millions of trials.
    """

    def make_state(log_term: Column, log_total: Column) -> Column:
        return struct(log_term.alias("term"), log_total.alias("total"))

    def add_term(acc: Column, count: Column) -> Column:
        log_term = acc.term + F.log((trials - count + 1) / count * rate / (1 - rate))
        return make_state(
            log_term,
            greatest(log_term, acc.total) + log1p(exp(-F.abs(log_term - acc.total))),
        )

    log_p_zero = trials * log1p(-rate)
    log_cdf = aggregate(
        sequence(lit(1), events), make_state(log_p_zero, log_p_zero), add_term
    ).total
    return exp(when(events > 0, log_cdf).otherwise(log_p_zero))


def clopper_pearson_upper_bound(
    events: Column, trials: Column, alpha: Column
) -> Column:
    """Return the one-sided Clopper-Pearson upper bound: the rate at which the binomial CDF equals ``alpha``."""

    def tighten_bound(bound: Column, step: Column) -> Column:
        candidate = bound - F.pow(lit(0.5), step)
        return when(
            binomial_cdf(events, trials, candidate) <= alpha, candidate
        ).otherwise(bound)

    return aggregate(sequence(lit(1), lit(BISECTION_STEPS)), lit(1.0), tighten_bound)


# Quality rules, calibration and filtering


@dataclass(frozen=True)
class Rule:
    """A rule that rejects a document if the ratio of two text statistics, ``count`` / ``per``, violates a cutoff.

    Cutoffs are spaced geometrically from ``loosest`` to ``strictest``. Decreasing cutoffs are upper limits; otherwise
    they are lower limits.
    """

    name: str
    count: str
    per: str
    loosest: float
    strictest: float

    def cutoffs(self, levels: int) -> Column:
        """Return the cutoffs for levels 1 to ``levels``."""
        scale_factor = self.strictest / self.loosest
        return lit(
            [
                self.loosest * scale_factor ** (step / (levels - 1))
                for step in range(levels)
            ]
        )

    def levels_passed(self, levels: int) -> Column:
        """Return the strictest level a document passes. An undefined ratio passes every level."""
        ratio = try_divide(self.count, self.per)
        is_maximum = self.strictest < self.loosest
        failed = F.filter(
            self.cutoffs(levels),
            lambda cutoff: ratio > cutoff if is_maximum else ratio < cutoff,
        )
        return levels - size(failed)


RULES = (
    Rule("max_symbols_per_word", "n_symbols", "n_words", 1.0, 0.05),
    Rule("max_word_length", "word_chars", "n_words", 25.0, 9.0),
    Rule("min_word_length", "word_chars", "n_words", 1.5, 3.2),
    Rule("max_repeated_lines_per_word", "n_dup_lines", "n_words", 0.5, 0.05),
    Rule("max_capital_share", "n_capitals", "word_chars", 0.9, 0.3),
    Rule("max_digit_share", "n_digits", "word_chars", 0.9, 0.25),
)


@dataclass(frozen=True)
class RiskPolicy:
    """Settings that limit every stratum's false rejection rate to ``max_false_rejection`` at the given ``confidence``.

    The rate is defined over good documents that pass the base rules, and the labelled ones must be a random sample of
    those. Strata with too few labels use only the base rules. With ``pool_small_strata``, they are certified together
    instead, and the guarantee holds only for the pool as a whole. Strata with no labels are never pooled.
    """

    strata: Sequence[str] = ("lang",)
    max_false_rejection: float = 0.05
    confidence: float = 0.95
    rules: Sequence[Rule] = RULES
    levels: int = 24
    pool_small_strata: bool = False

    def __post_init__(self) -> None:
        if not (
            0 < self.max_false_rejection < 1
            and 0.5 < self.confidence < 1
            and self.levels > 1
            and self.rules
        ):
            raise ValueError(
                "A policy needs a rate in (0, 1), a confidence in (0.5, 1), two levels and a rule"
            )


def compute_quality_metrics(
    documents: DataFrame, policy: RiskPolicy = RiskPolicy()
) -> DataFrame:
    """Compute each ``row``'s text statistics, whether it fails the base rules, and the strictest level it passes."""
    stratum = to_json(
        array(*[column(name).cast("string") for name in policy.strata]).cast(
            "array<string>"
        )
    )
    columns = {"doc_id": col("doc_id"), "stratum": stratum, "row": struct("*")}
    stats = documents.select(*named(columns)).select(
        "*", inline(array(text_statistics(col("row.text"))))
    )
    n_words = col("n_words")
    return stats.withColumns(
        {
            "base_failed": (n_words < MIN_WORDS)
            | (100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words),
            "levels_passed": array_min(
                array(*[rule.levels_passed(policy.levels) for rule in policy.rules])
            ),
        }
    )


def _holdout_counts(metrics: DataFrame, labels: DataFrame) -> DataFrame:
    """Count good and bad labels by stratum and level passed, once per ID. Conflicting labels resolve to good."""
    valid_labels = (
        labels.where(col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max("quality").alias("quality"))
    )
    min_level_row = F.min(struct("levels_passed", "stratum")).alias("row")
    eligible = (
        metrics.where(~col("base_failed"))
        .groupBy("doc_id")
        .agg(min_level_row)
        .select("doc_id", "row.*")
    )
    return (
        eligible.join(valid_labels, "doc_id")
        .groupBy("stratum", "levels_passed")
        .agg(
            count_if(col("quality") == 1).alias("good"),
            count_if(col("quality") == 0).alias("bad"),
        )
    )


def _choose_levels(counts: DataFrame, policy: RiskPolicy, alpha: float) -> DataFrame:
    """Select the certified level with the fewest misclassifications per stratum or pool, taking the median of ties."""
    level = col("level")
    false_rejections = col("false_rejections")
    n_good = col("n_good")
    is_rejected = col("levels_passed") < level
    level_counts = (
        counts.withColumn("level", explode(sequence(lit(0), lit(policy.levels))))
        .groupBy("bound_for", "level")
        .agg(
            F.sum("good").alias("n_good"),
            F.sum("bad").alias("n_bad"),
            F.sum(when(is_rejected, col("good")).otherwise(0)).alias(
                "false_rejections"
            ),
            F.sum(when(is_rejected, 0).otherwise(col("bad"))).alias("bad_kept"),
        )
    )
    # The CDF is at least 0.5 at or above the expected count, so only smaller counts can be significant.
    max_rate = lit(policy.max_false_rejection)
    p_value = when(
        false_rejections < max_rate * n_good,
        binomial_cdf(false_rejections, n_good, max_rate),
    )
    certified = level_counts.where((level == 0) | (p_value <= alpha))
    window_spec = Window.partitionBy("bound_for")
    ranked = certified.withColumn(
        "rank", rank().over(window_spec.orderBy(false_rejections + col("bad_kept")))
    )
    best = ranked.where(col("rank") == 1).withColumn(
        "middle", percentile_approx("level", 0.5).over(window_spec)
    )
    return best.where(level == col("middle")).drop("rank", "middle")


def calibrate_cutoffs(
    metrics: DataFrame, labels: DataFrame, policy: RiskPolicy = RiskPolicy()
) -> DataFrame:
    """Return the ``level``, ``cutoffs`` and ``false_rejection_bound`` for each labelled stratum.

    ``bound_for`` identifies the stratum or pool the bound applies to. ``labels`` must have ``doc_id`` and ``quality``
    (1 for good, 0 for bad; other values are ignored). Level 0 rejects nothing and is the fallback when no other level
    can be certified.
    """
    counts = checkpoint(_holdout_counts(metrics, labels))
    alpha = (1 - policy.confidence) / max(
        1, counts.select("stratum").distinct().count()
    )
    min_good_labels = (
        ceil(log(alpha) / log(1 - policy.max_false_rejection))
        if policy.pool_small_strata
        else 0
    )
    bound_for = when(F.sum("good") >= min_good_labels, col("stratum")).otherwise(POOLED)
    strata = counts.groupBy("stratum").agg(bound_for.alias("bound_for"))
    selected_levels = _choose_levels(counts.join(strata, "stratum"), policy, alpha)

    level = col("level")
    cutoffs = struct(
        *[
            get(rule.cutoffs(policy.levels), level - 1).alias(rule.name)
            for rule in policy.rules
        ]
    )
    bound = clopper_pearson_upper_bound(
        col("false_rejections"), col("n_good"), lit(alpha)
    )
    report_columns = {
        "cutoffs": cutoffs,
        "false_rejection_bound": when(level > 0, bound).otherwise(0.0),
    }
    return checkpoint(
        strata.join(selected_levels, "bound_for").withColumns(report_columns)
    )


def apply_cutoffs(metrics: DataFrame, calibration: DataFrame) -> DataFrame:
    """Add ``level``, ``false_rejection_bound`` and ``kept``. Strata missing from ``calibration`` default to level 0."""
    levels = calibration.where(col("level") > 0).select(
        "stratum", "level", "false_rejection_bound"
    )
    if levels.count() <= SMALL_TABLE_ROWS:
        joined = metrics.join(broadcast(levels), "stratum", "left")
    else:
        joined = salted_lookup(metrics, levels, "stratum", "doc_id")
    joined = joined.fillna(0, ["level", "false_rejection_bound"])
    return joined.withColumn(
        "kept", ~col("base_failed") & (col("levels_passed") >= col("level"))
    )


def evaluate_quality(
    documents: DataFrame, labels: DataFrame, policy: RiskPolicy = RiskPolicy()
) -> DataFrame:
    """Return the text statistics, ``base_failed``, the stratum's level and bound, and ``kept`` for each input row.

    Text is read once and never shuffled. Null or empty text fails the base rules. Each text is evaluated in full by one
    task, which sorts its trigrams using about 200 bytes per word. A ratio equal to a cutoff passes. Null is a valid
    stratum value, duplicate rows get the same result, and rows with a null ID are treated as unlabelled. Without usable
    labels, only the base rules apply. Other columns are ignored, and empty input returns no rows.
    """
    metrics = checkpoint(compute_quality_metrics(documents, policy).drop("row"))
    return apply_cutoffs(metrics, calibrate_cutoffs(metrics, labels, policy))


def keep_good_documents(
    documents: DataFrame, labels: DataFrame, policy: RiskPolicy = RiskPolicy()
) -> DataFrame:
    """Return the rows that pass :func:`evaluate_quality`, with all their columns and without shuffling any text.

    Calibration computes metrics only for rows that match a Bloom filter of the labelled IDs. The full input is then
    filtered in a single pass.
    """
    flagged = with_bloom_filter_flag(
        documents.select("doc_id", struct("*").alias("row")),
        labels,
        "doc_id",
        "has_label",
    )
    labelled = compute_quality_metrics(
        flagged.where(col("has_label")).select("row.*"), policy
    )
    evaluated = apply_cutoffs(
        compute_quality_metrics(documents, policy),
        calibrate_cutoffs(labelled, labels, policy),
    )
    return evaluated.where(col("kept")).select("row.*")


def build_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's text statistics and whether it passes the base rules and its language's cutoffs."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    evaluated = evaluate_quality(documents, labels)
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return evaluated.select(
        "doc_id",
        *count_columns,
        "base_failed",
        "kept",
        "level",
        "false_rejection_bound",
    )
