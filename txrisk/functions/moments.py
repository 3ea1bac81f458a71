"""Summary statistics (count, mean, standard deviation) that can be persisted and merged."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from txrisk.functions.numbers import zero_if_null

_STAT_NAMES = ("count", "avg", "variance", "min", "max")


@dataclass(frozen=True)
class Moments:
    """Summary statistics stored in the columns `<prefix>_count`, `_avg`, `_variance`, `_min` and `_max`.

    Min and max are tracked because merging partial aggregates introduces floating-point error. Without
    them, a sender who always pays the same amount would get a standard deviation near 1e-17, and
    therefore z-scores near 1.
    """

    prefix: str

    @property
    def names(self) -> list[str]:
        return [f"{self.prefix}_{stat}" for stat in _STAT_NAMES]

    def part(self, stat: str) -> Column:
        return F.col(f"{self.prefix}_{stat}")

    def of(self, value: Column | str) -> dict[str, Column]:
        """Return the aggregate expressions by column name, for use with `groupBy` or a window."""
        agg_functions = (F.count, F.avg, F.var_pop, F.min, F.max)
        return {
            name: agg_function(value)
            for name, agg_function in zip(self.names, agg_functions)
        }

    def aggregates(self, value: Column | str) -> list[Column]:
        """Return the aliased aggregate expressions to pass to `agg`."""
        return [column.alias(name) for name, column in self.of(value).items()]

    def merged_with(self, other: "Moments") -> dict[str, Column]:
        """Return expressions that merge `other` into these statistics. Either side may be all null."""
        count = self.count + other.count
        other_weight = F.try_divide(other.count, count)
        delta = zero_if_null(other.part("avg") - self.part("avg"))
        merged = (
            count,
            F.coalesce(self.part("avg") + other_weight * delta, other.part("avg")),
            (1 - other_weight)
            * (zero_if_null(self.part("variance")) + other_weight * delta * delta)
            + other_weight * zero_if_null(other.part("variance")),
            F.least(self.part("min"), other.part("min")),
            F.greatest(self.part("max"), other.part("max")),
        )
        return dict(zip(self.names, merged))

    @property
    def count(self) -> Column:
        return zero_if_null(self.part("count"))

    @property
    def is_constant(self) -> Column:
        return self.part("min") == self.part("max")

    @property
    def mean(self) -> Column:
        return F.when(self.is_constant, self.part("min")).otherwise(self.part("avg"))

    @property
    def population_std(self) -> Column:
        return F.when(self.is_constant, 0.0).otherwise(F.sqrt(self.part("variance")))

    @property
    def sample_std(self) -> Column:
        """Sample standard deviation: null for fewer than two values, and exactly 0 if all are equal."""
        return F.when(
            self.count > 1, self.population_std * F.sqrt(self.count / (self.count - 1))
        )


def z_score(value: Column, mean: Column, std: Column) -> Column:
    """Return the z-score of a value, or 0 where it is undefined."""
    return zero_if_null(F.nanvl(F.try_divide(value - mean, std), F.lit(0.0)))
