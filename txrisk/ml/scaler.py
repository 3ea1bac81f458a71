"""Feature standardisation using the mean and population standard deviation.

MLlib's `StandardScaler` uses the sample standard deviation and zeroes constant features, so it would
not reproduce the scaler that is saved with a forest.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txrisk.functions.moments import Moments
from txrisk.functions.numbers import zero_if_null
from txrisk.operators.features import zero_filled_features
from txrisk.schema import FEATURES

SCALER_TYPE = "array<struct<feature: string, mean: double, scale: double>>"


def standardize_feature(
    feature: str, mean: Column | float, scale: Column | float
) -> Column:
    """Return the feature's z-score, filling nulls with 0 before scaling."""
    return (zero_if_null(feature).cast("double") - mean) / scale


@dataclass(frozen=True)
class Scaler:
    """The mean and scale of each feature."""

    features: tuple[str, ...]
    means: tuple[float, ...]
    scales: tuple[float, ...]

    @classmethod
    def from_entries(cls, entries: Sequence) -> "Scaler":
        """Build a scaler from a value of `SCALER_TYPE`."""
        fields = ("feature", "mean", "scale")
        return cls(*(tuple(entry[field] for entry in entries) for field in fields))

    def entries(self) -> list[dict]:
        return [
            {"feature": feature, "mean": mean, "scale": scale}
            for feature, mean, scale in zip(self.features, self.means, self.scales)
        ]

    def columns(self) -> dict[str, Column]:
        """Return the standardised column for each feature, keyed by name."""
        return {
            entry["feature"]: standardize_feature(**entry) for entry in self.entries()
        }


def fit_scalers(
    df: DataFrame, features: Sequence[str] = FEATURES, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return the `row_count` and fitted `scaler` of each non-empty group. Constant features get scale 1."""
    moments = {name: Moments(f"_{name}") for name in features}
    aggregates = [
        column for name in features for column in moments[name].aggregates(name)
    ]
    entries = [
        F.struct(
            F.lit(name).alias("feature"),
            stats.mean.alias("mean"),
            F.when(stats.population_std > 0, stats.population_std)
            .otherwise(1.0)
            .alias("scale"),
        )
        for name, stats in moments.items()
    ]
    return (
        df.select(*group_cols, *zero_filled_features(features))
        .groupBy(*group_cols)
        .agg(F.count("*").alias("row_count"), *aggregates)
        .filter(F.col("row_count") > 0)
        .select(*group_cols, "row_count", F.array(*entries).alias("scaler"))
    )


def fit_scaler(df: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    """Fit one scaler on all rows and return `feature`, 1-based `position`, `mean` and `scale`."""
    entries = fit_scalers(df, features).select(F.posexplode("scaler"))
    position = (F.col("pos") + 1).alias("position")
    return entries.select("col.feature", position, "col.mean", "col.scale")


def scale_features(df: DataFrame, scaler: Scaler) -> DataFrame:
    """Replace each feature with its standardised value."""
    return df.withColumns(scaler.columns())
