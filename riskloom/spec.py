"""Column role definitions for a labelled table."""

from collections import Counter
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, when

from riskloom.functions.columns import column, require_columns


@dataclass(frozen=True)
class Bands:
    """Labelled bins for one column. Bin ``i`` covers the interval ``(edges[i], edges[i + 1]]``."""

    column: str
    edges: tuple[float, ...]
    labels: tuple[str, ...]

    def __post_init__(self) -> None:
        if len(self.edges) != len(self.labels) + 1 or list(self.edges) != sorted(
            set(self.edges)
        ):
            raise ValueError(
                f"Bands of {self.column} need rising edges, one more than labels"
            )

    @property
    def name(self) -> str:
        """The name of the bin label column."""
        return f"{self.column}_bin"


@dataclass(frozen=True)
class KeyFeature:
    """A numeric feature whose distribution is reported by class.

    Histograms use log-transformed values if ``log_scale`` is set. Box plot statistics first clip values to the
    ``floor`` and ``cap`` quantiles; 0 and 1 disable clipping.
    """

    column: str
    log_scale: bool = False
    floor: float = 0.0
    cap: float = 0.99


@dataclass(frozen=True)
class TableSpec:
    """Defines a table's primary key, binary label, features and reporting columns.

    Attributes:
        id: Unique row key. Never used as a feature.
        label: The 0/1 target to predict.
        numeric: Numeric features, which are median-imputed and scaled.
        codes: Categorical features, which are mode-imputed and one-hot encoded.
        documented_codes: The expected category codes for each feature.
        status_columns: One status code column per period, latest first.
        key_features: Features reported with histograms and box plot statistics.
        bands: Binned features, for label rates and error rates.
        attributes: Columns included with each score in error reports.
        segments: Categorical columns to break error rates down by, most informative first.
    """

    id: str
    label: str
    numeric: tuple[str, ...]
    codes: tuple[str, ...]
    documented_codes: Mapping[str, tuple[int, ...]] = field(default_factory=dict)
    status_columns: tuple[str, ...] = ()
    key_features: tuple[KeyFeature, ...] = ()
    bands: tuple[Bands, ...] = ()
    attributes: tuple[str, ...] = ()
    segments: tuple[str, ...] = ()

    def __post_init__(self) -> None:
        role_counts = Counter([self.id, self.label, *self.features])
        overlapping = sorted(name for name, count in role_counts.items() if count > 1)
        if overlapping:
            raise ValueError(
                f"Columns with more than one role: {', '.join(overlapping)}"
            )
        if not self.features:
            raise ValueError("A table needs at least one feature")

    @property
    def features(self) -> tuple[str, ...]:
        """The feature names, in preprocessing order."""
        return (*self.numeric, *self.codes)

    def features_of(self, df: DataFrame) -> list[str]:
        """Return the feature names in the DataFrame's column order. Raise if any is missing."""
        require_columns(df, self.features, "The table")
        return [name for name in df.columns if name in self.features]

    def check(self, df: DataFrame) -> None:
        """Raise if the DataFrame is missing the key, the label or any feature column."""
        require_columns(df, [self.id, self.label, *self.features], "The labelled table")


def band_label(value: Column, bands: Bands) -> Column:
    """Return the bin label for ``value``, or null if it is missing or out of range."""
    label = when(value <= bands.edges[0], lit(None).cast("string"))
    for upper, name in zip(bands.edges[1:], bands.labels):
        label = label.when(value <= upper, name)
    return label
