"""Mean, standard deviation and outlier tests from a count, sum and sum of squares, using exact integer arithmetic."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


def to_exact_decimal(value: Column) -> Column:
    return value.cast("decimal(38,0)")


@dataclass(frozen=True)
class Moments:
    count: Column
    total: Column
    squares: Column

    @property
    def mean(self) -> Column:
        return self.total.cast("double") / self.count

    @property
    def deviation(self) -> Column:
        """The population standard deviation."""
        return F.sqrt(self._scaled_variance.cast("double")) / self.count

    @property
    def varies(self) -> Column:
        return self._scaled_variance > 0

    def z_score(self, value: Column) -> Column:
        return self._scaled_distance(value).cast("double") / F.sqrt(
            self._scaled_variance.cast("double")
        )

    def is_outlier(self, value: Column, z_threshold: int) -> Column:
        """Return whether ``value`` is strictly more than ``z_threshold`` standard deviations from the mean.

        Both sides of the comparison are squared and scaled to avoid rounding.
        """
        distance = self._scaled_distance(value)
        return distance * distance > self._scaled_variance * z_threshold**2

    @property
    def _scaled_variance(self) -> Column:
        return to_exact_decimal(self.count) * to_exact_decimal(
            self.squares
        ) - to_exact_decimal(self.total) * to_exact_decimal(self.total)

    def _scaled_distance(self, value: Column) -> Column:
        return to_exact_decimal(self.count) * to_exact_decimal(
            value
        ) - to_exact_decimal(self.total)
