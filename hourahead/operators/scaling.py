"""Feature standardisation using statistics from the training set only."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def feature_array(features: Sequence[str]) -> Column:
    """Assemble the feature columns into an array of doubles named `unscaled`."""
    return F.expr(
        f"array({', '.join(f'double(`{name}`)' for name in features)}) as unscaled"
    )


def fit_scaler(train: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute the count, mean and scale of each feature (numbered from 1) across all series.

    The scale is the population standard deviation, or 1 for a constant feature. The mean and
    scale are null for a feature with no values.
    """
    return fit_scaler_on_arrays(train.select(feature_array(features)), features)


def fit_scaler_on_arrays(train: DataFrame, features: Sequence[str]) -> DataFrame:
    """Like `fit_scaler`, for rows that already have the `feature_array` column."""
    # An all-null row ensures every feature appears in the output even if the training set is empty.
    null_row = train.sparkSession.sql(
        f"select array_repeat(double(null), {len(features)})"
    )
    arrays = train.select("unscaled").union(null_row)
    exploded = arrays.selectExpr("posexplode(unscaled) as (position, x)")
    stats = exploded.groupBy("position").agg(
        F.lit(list(features))[F.col("position")].alias("feature"),
        F.expr("position + 1 as feature_no"),
        F.expr("count(x) as n_values"),
        F.expr("if(min(x) = max(x), min(x), avg(x)) as mean_value"),
        F.expr("if(min(x) = max(x), 1, stddev_pop(x)) as scale"),
    )
    return stats.drop("position")


@dataclass(frozen=True)
class Scaler:
    """The features in model order, with the mean and scale of each; both None if unknown."""

    features: list[str]
    means: list[float | None]
    scales: list[float | None]

    @classmethod
    def from_table(cls, stats: DataFrame) -> "Scaler":
        """Build a `Scaler` by collecting the result of `fit_scaler` (one row per feature)."""
        rows = sorted(stats.collect(), key=lambda row: row.feature_no)
        return cls(
            *(
                [row[name] for row in rows]
                for name in ("feature", "mean_value", "scale")
            )
        )

    def standardise(self, feature_exprs: Iterable[str]) -> list[str]:
        """Return SQL for `(expr - mean) / scale` for each feature expression; nulls stay null."""
        return [
            f"({expr} - {_double_literal(mean)}) / {_double_literal(scale)}"
            for expr, mean, scale in zip(
                feature_exprs, self.means, self.scales, strict=True
            )
        ]


def apply_scaler(df: DataFrame, scaler: Scaler) -> DataFrame:
    """Standardise the feature columns, leaving other columns, such as the target, unchanged."""
    scaled_exprs = scaler.standardise(f"`{name}`" for name in scaler.features)
    return df.withColumns(dict(zip(scaler.features, map(F.expr, scaled_exprs))))


def _double_literal(value: float | None) -> str:
    """Format the value as a SQL double literal without losing precision."""
    return "double(null)" if value is None else f"{value!r}d"
