"""Preprocess raw features into model inputs, using rules fitted on the training set only.

Numeric features are imputed with the median and scaled by the interquartile range. Categorical features are
imputed with the mode and one-hot encoded. MLlib's built-in stages behave differently: they do not interpolate
quantiles, they zero out columns with no spread, and they sort category codes as strings.
"""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from typing import Any, NamedTuple

from pyspark.ml import Estimator, Model
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.ml.param import Param, Params
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_position,
    array_repeat,
    coalesce,
    col,
    concat,
    get,
    lit,
    pmod,
    when,
)

from riskloom.functions.columns import (
    array_literal,
    unpivot_features,
    named,
    nan_as_null,
    numbers,
    require_columns,
)
from riskloom.operators.quantiles import Position, values_at_ranks
from riskloom.runtime import cached, run_concurrently, create_local_table
from riskloom.spec import TableSpec

# Category codes are embedded in every query plan and saved model. A total cardinality above this limit means that a
# column declared as categorical is really a key or a continuous value.
MAX_INDICATORS = 250_000
# Use a linear scan for up to this many category codes, and binary search for more.
SCANNED_CODES = 256
# Above this vector size, the cost of materializing zeros outweighs the faster lookups of a dense vector.
MAX_DENSE_FEATURES = 256


class NumericRule(NamedTuple):
    """Imputation and scaling parameters for a numeric feature."""

    median: float
    divisor: float

    def fill(self, value: Column) -> Column:
        return coalesce(value.cast("double"), lit(self.median))

    def scale(self, value: Column) -> Column:
        return (self.fill(value) - self.median) / self.divisor


class CategoricalRule(NamedTuple):
    """Imputation and encoding parameters for a categorical feature. ``codes`` holds the sorted training categories."""

    mode: int
    codes: Sequence[int]

    def fill(self, value: Column) -> Column:
        return coalesce(value, lit(self.mode))

    def position(self, value: Column) -> Column:
        """Return the 1-based index of the imputed value in ``codes``, or 0 for an unseen category."""
        codes = array_literal(self.codes)
        code = self.fill(value)
        if len(self.codes) <= SCANNED_CODES:
            return array_position(codes, code).cast("int")
        return aggregate(
            lit([2**power for power in reversed(range(len(self.codes).bit_length()))]),
            lit(0),
            lambda index, step: when(
                get(codes, index + step) <= code, index + step
            ).otherwise(index),
            lambda index: when(get(codes, index) == code, index + 1).otherwise(0),
        )

    def indicators(self, value: Column) -> Column:
        """One-hot encode by slicing ``0 ... 0 1 0 ... 0``, which keeps the expression small at any cardinality."""
        size, zero = len(self.codes), lit(0.0)
        padded = concat(
            array_repeat(zero, size - 1), array(lit(1.0)), array_repeat(zero, size)
        )
        return F.slice(padded, size + 1 - self.position(value), size)


def fit_numeric_rules(
    train: DataFrame, columns: Sequence[str]
) -> dict[str, NumericRule]:
    """Compute each column's median and post-imputation interquartile range, skipping all-null columns.

    Imputation inserts a run of medians in the middle of the sorted values, so the quartiles of the imputed
    column can be derived from the original values in the same passes as the median.
    """
    n = col("n")
    n_rows = lit(train.count()).cast("bigint")
    median_pos = Position.of(0.5, n)
    n_imputed = n_rows - n
    ranks = {"middle_below": median_pos.below, "middle_above": median_pos.above}
    median = median_pos.interpolate(col("middle_below"), col("middle_above"))

    def build_imputed_quantile(name: str, quantile: float) -> Column:
        position = Position.of(quantile, n_rows)
        bounds = []
        for rank_name, rank in (
            (f"{name}_below", position.below),
            (f"{name}_above", position.above),
        ):
            before_imputed = rank < median_pos.above
            after_imputed = rank >= median_pos.above + n_imputed
            ranks[rank_name] = when(before_imputed, rank).when(
                after_imputed, rank - n_imputed
            )
            bounds.append(coalesce(rank_name, median))
        return position.interpolate(*bounds)

    iqr_col = build_imputed_quantile("q3", 0.75) - build_imputed_quantile("q1", 0.25)
    stats = values_at_ranks(
        unpivot_features(train, numbers(train, columns)), ["feature"], ranks
    )
    rules = {
        name: NumericRule(q2, iqr or 1.0)
        for name, q2, iqr in stats.select("feature", median, iqr_col).collect()
    }
    return {name: rules[name] for name in columns if name in rules}


def count_categories(train: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the ``count`` of each non-null ``value`` per ``feature``."""
    return (
        unpivot_features(train, columns)
        .where(col("value").isNotNull())
        .groupBy("feature", "value")
        .count()
    )


def fit_categorical_rules(
    train: DataFrame, columns: Sequence[str]
) -> dict[str, CategoricalRule]:
    """Compute each column's distinct categories and mode, skipping all-null columns."""
    count_rows = count_categories(train, columns).take(MAX_INDICATORS + 1)
    if len(count_rows) > MAX_INDICATORS:
        raise ValueError(
            f"The code features have more than {MAX_INDICATORS} distinct values in all"
        )
    frequencies: dict[str, dict[int, int]] = defaultdict(dict)
    for name, code, count in sorted(count_rows):
        frequencies[name][code] = count
    rules = {
        name: CategoricalRule(max(counts, key=counts.get), list(counts))
        for name, counts in frequencies.items()
    }
    return {name: rules[name] for name in columns if name in rules}


class Preparation(Model, DefaultParamsReadable, DefaultParamsWritable):
    """Fitted preprocessor. ``transform`` adds ``features``, an array of doubles, to a batch or streaming DataFrame.

    Scaled numeric features come first, followed by the one-hot indicators. Columns that were all null in training
    have no rule and are omitted. The rules are literals in the query plan, so applying them requires no shuffle.
    """

    rules = Param(
        Params._dummy(), "rules", "the number rules and code rules, by column"
    )

    @classmethod
    def from_document(cls, document: Mapping[str, Any]) -> "Preparation":
        return cls()._set(rules=dict(document))

    def to_document(self) -> dict[str, Any]:
        return self.getOrDefault(self.rules)

    def inputs(self) -> list[str]:
        return self.to_document()["inputs"]

    def number_rules(self) -> dict[str, NumericRule]:
        return {
            name: NumericRule(**rule)
            for name, rule in self.to_document()["numbers"].items()
        }

    def code_rules(self) -> dict[str, CategoricalRule]:
        return {
            name: CategoricalRule(**rule)
            for name, rule in self.to_document()["codes"].items()
        }

    def typical_values(self) -> dict[str, float]:
        """Return the training median of each numeric feature and the mode of each categorical feature."""
        medians = {name: rule.median for name, rule in self.number_rules().items()}
        return medians | {name: rule.mode for name, rule in self.code_rules().items()}

    def feature_names(self) -> list[str]:
        return [feature["feature_name"] for feature in self._features()]

    def catalogue(self, spark: SparkSession) -> DataFrame:
        """Return one row per element of ``features``, with the fitted statistics of its source column."""
        rows = (
            {"feature_no": index, **feature}
            for index, feature in enumerate(self._features())
        )
        schema = "feature_no int, feature_name string, source_column string, fill_value double, divisor double"
        return create_local_table(spark, rows, schema)

    def _features(self) -> list[dict[str, Any]]:
        scaled = [
            {
                "feature_name": name,
                "source_column": name,
                "fill_value": rule.median,
                "divisor": rule.divisor,
            }
            for name, rule in self.number_rules().items()
        ]
        indicators = [
            {
                "feature_name": f"{name}_{code}",
                "source_column": name,
                "fill_value": float(rule.mode),
            }
            for name, rule in self.code_rules().items()
            for code in rule.codes
        ]
        return scaled + indicators

    def _transform(self, dataset: DataFrame) -> DataFrame:
        require_columns(dataset, self.inputs(), "The table to prepare")
        scaled = [
            rule.scale(nan_as_null(dataset, name))
            for name, rule in self.number_rules().items()
        ]
        encoded = [
            rule.indicators(nan_as_null(dataset, name))
            for name, rule in self.code_rules().items()
        ]
        return dataset.withColumn(
            "features", concat(array(*scaled).cast("array<double>"), *encoded)
        )

    def vectorize(self, dataset: DataFrame) -> DataFrame:
        """Add the same ``features`` as a sparse MLlib vector, with no dense intermediate at any cardinality."""
        require_columns(dataset, self.inputs(), "The table to prepare")
        numeric_rules = enumerate(self.number_rules().items())
        categorical_rules = enumerate(self.code_rules().items())
        scaled = {
            f"_number_{i}": rule.scale(nan_as_null(dataset, name))
            for i, (name, rule) in numeric_rules
        }
        categories, encoded = [], {}
        for i, (name, rule) in categorical_rules:
            # Unseen codes map to the last category, which the encoder drops. Setting num_vals avoids a scan in fit().
            n_categories = len(rule.codes) + 1
            category = pmod(
                rule.position(nan_as_null(dataset, name)) - 1, lit(n_categories)
            )
            metadata = {"ml_attr": {"type": "nominal", "num_vals": n_categories}}
            categories.append(category.alias(f"_code_{i}", metadata=metadata))
            encoded[f"_code_{i}"] = f"_indicators_{i}"
        df = dataset.select("*", *named(scaled), *categories)
        if encoded:
            df = (
                OneHotEncoder(inputCols=[*encoded], outputCols=[*encoded.values()])
                .fit(df)
                .transform(df)
            )
        assembler = VectorAssembler(
            inputCols=[*scaled, *encoded.values()],
            outputCol="_vector",
            handleInvalid="keep",
        )
        vector = col("_vector").alias("features", metadata={})
        assembled = assembler.transform(df).drop(
            "features", *scaled, *encoded, *encoded.values()
        )
        return assembled.select("*", vector).drop("_vector")

    def vectorize_densely(self, dataset: DataFrame) -> DataFrame:
        """Add dense ``features`` for immediate use rather than storage. Wide vectors fall back to :meth:`vectorize`."""
        if len(self.feature_names()) > MAX_DENSE_FEATURES:
            return self.vectorize(dataset)
        return self.transform(dataset).withColumn(
            "features", array_to_vector(col("features"))
        )


class PreparationEstimator(Estimator):
    """Estimator that fits a :class:`Preparation` on training data. Usable as a ``pyspark.ml.Pipeline`` stage."""

    def __init__(self, spec: TableSpec) -> None:
        super().__init__()
        self.spec = spec

    def _fit(self, dataset: DataFrame) -> Preparation:
        require_columns(dataset, self.spec.features, "The training table")
        with cached(dataset) as train:
            numeric_rules, categorical_rules = run_concurrently(
                train.sparkSession,
                lambda: fit_numeric_rules(train, self.spec.numeric),
                lambda: fit_categorical_rules(train, self.spec.codes),
            )
        return Preparation.from_document(
            {
                "inputs": list(self.spec.features),
                "numbers": {
                    name: rule._asdict() for name, rule in numeric_rules.items()
                },
                "codes": {
                    name: rule._asdict() for name, rule in categorical_rules.items()
                },
            }
        )
