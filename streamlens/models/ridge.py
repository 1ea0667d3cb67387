"""Per-group ridge regression, fitted from additive sufficient statistics."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, zip_with


@dataclass(frozen=True)
class RidgeRegression:
    """Minimises the squared errors plus ``penalty`` times the squared weights. The intercept is not penalised."""

    features: Sequence[str]
    target: str
    penalty: float = 1.0

    def __post_init__(self) -> None:
        if self.penalty <= 0:
            raise ValueError(
                "the penalty must be positive; it is what makes every group solvable"
            )

    @property
    def weights(self) -> list[str]:
        """The weight column names of a fitted model."""
        return [f"weight_{feature}" for feature in self.features]

    def moments(self) -> dict[str, Column]:
        """Return the aggregates needed for fitting, keyed by name. They can be summed across batches of rows."""
        columns = {
            name: col(name).cast("double")
            for name in sorted([*self.features, self.target])
        }
        pairs = combinations_with_replacement(columns, 2)
        return {
            "n": count("*"),
            **{f"sum_{name}": F.sum(column) for name, column in columns.items()},
            **{
                f"sum_{left}_by_{right}": F.sum(columns[left] * columns[right])
                for left, right in pairs
            },
        }

    def summarise(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Compute the ``moments`` of each group. Supports batch and streaming DataFrames."""
        return df.groupBy(*keys).agg(
            *(moment.alias(name) for name, moment in self.moments().items())
        )

    def solve(self, moments: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Solve the normal equations for each row of ``moments``, returning ``n``, ``intercept`` and ``weights``."""
        n_features = len(self.features)
        system = moments.withColumns(
            {f"_row_{i}": self._equation(i) for i in range(n_features)}
        )
        # Gauss-Jordan elimination. The penalty makes the matrix positive definite, so no pivot is zero.
        for pivot in range(n_features):
            system = system.withColumns(
                {
                    f"_row_{row}": _eliminate(row, pivot)
                    for row in range(n_features)
                    if row != pivot
                }
            )
        reduced_rows = [col(f"_row_{i}") for i in range(n_features)]
        weights = {
            name: reduced_rows[i][n_features] / reduced_rows[i][i]
            for i, name in enumerate(self.weights)
        }
        weighted_sum = sum(
            col(weight) * col(f"sum_{name}")
            for weight, name in zip(self.weights, self.features)
        )
        intercept = (col(f"sum_{self.target}") - weighted_sum) / col("n")
        return system.withColumns(weights).select(
            *keys, "n", intercept.alias("intercept"), *self.weights
        )

    def prediction(self) -> Column:
        """Return the predicted value for rows that contain both the features and the fitted coefficients."""
        terms = (
            col(weight) * col(name) for weight, name in zip(self.weights, self.features)
        )
        return sum(terms, start=col("intercept"))

    def _equation(self, feature_index: int) -> Column:
        """Build one normal equation of the centred problem: its coefficients, then its right-hand side."""
        feature = self.features[feature_index]

        def matrix_entry(other: str) -> Column:
            product_sum = col("sum_{}_by_{}".format(*sorted([feature, other])))
            scatter = product_sum - col(f"sum_{feature}") * col(f"sum_{other}") / col(
                "n"
            )
            return scatter + self.penalty if other == feature else scatter

        return array(*map(matrix_entry, [*self.features, self.target]))


def _eliminate(row_index: int, pivot_index: int) -> Column:
    row = col(f"_row_{row_index}")
    pivot_row = col(f"_row_{pivot_index}")
    return zip_with(
        row, pivot_row, lambda x, y: x - y * row[pivot_index] / pivot_row[pivot_index]
    )
