"""Linear models that handle nulls, outliers and unseen categories, plus evaluation metrics."""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import islice
from typing import Literal

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starkiln.functions.columns import as_column, quoted
from starkiln.functions.numbers import double_sql
from starkiln.operators.joins import lookup_join
from starkiln.operators.numbering import add_running_total
from starkiln.operators.outliers import fences, find_quartiles
from starkiln.operators.sketches import frequent_values
from starkiln.session import run_concurrently
from starkiln.sources.scratch import materialize, scratch_scope

Family = Literal["gaussian", "binomial"]

# Clip numeric features at this many IQRs beyond the quartiles to limit the impact of sentinel values such as 9999.
_CLIP_FACTOR = 3
_RANK_ERROR = 0.01
_RIDGE_PENALTY = 1e-4
# Logistic regression converges quadratically and reaches Spark's tolerance well before this iteration limit.
_MAX_SCANS = 100
# Shrink each group effect as if the group had this many extra rows with zero effect.
_PRIOR_ROWS = 25


@dataclass(frozen=True)
class _FeatureEncoding:
    """Feature vector layout: a SQL expression per numeric feature, followed by one-hot encoded categorical features."""

    numbers: list[str]
    levels: dict[str, list[str]]

    def examples(self, rows: DataFrame, label: Column) -> DataFrame:
        index_cols = {
            f"_level_{i}": self._level(name) for i, name in enumerate(self.levels)
        }
        one_hot_exprs = [
            f"if({index_col} = {level + 1}, 1D, 0D)"
            for index_col, levels in zip(index_cols, self.levels.values(), strict=True)
            for level in range(len(levels))
        ]
        features = array_to_vector(
            F.expr(f"array({', '.join(self.numbers + one_hot_exprs)})")
        )
        return rows.withColumns(index_cols).select(
            features.alias("features"), label.alias("label")
        )

    def margin(self, intercept: float, coefficients: Sequence[float]) -> Column:
        """Build the linear predictor as a column expression, so scoring does not need feature vectors."""
        weights = iter(coefficients)
        margin = F.expr(
            " + ".join(
                [
                    f"{intercept!r}D",
                    *(f"({next(weights)!r}D) * ({sql})" for sql in self.numbers),
                ]
            )
        )
        for name, levels in self.levels.items():
            margin += F.lit([0.0, *islice(weights, len(levels))])[self._level(name)]
        return margin

    def _level(self, name: str) -> Column:
        """Return the value's 1-based level index, or 0 for null, rare and unseen values."""
        index = F.array_position(
            F.lit(self.levels[name]), as_column(name).cast("string")
        )
        return F.coalesce(index, F.lit(0)).cast("int")


@dataclass(frozen=True)
class LinearModel:
    """A generalised linear model with per-group effects, held in a DataFrame because cardinality may be high."""

    family: Family
    margin: Column
    group: str
    effects: DataFrame
    label_range: tuple[float, float]

    def predict(self, rows: DataFrame, output_col: str) -> DataFrame:
        """Add a non-null prediction, clipped to the training label range. Unseen groups get a zero effect."""
        with_effect_df = lookup_join(rows, self.effects, [self.group])
        prediction = _inverse_link(
            self.family, self.margin + F.coalesce("_effect", F.lit(0.0))
        )
        min_label, max_label = map(F.lit, self.label_range)
        return with_effect_df.withColumn(
            output_col, F.greatest(min_label, F.least(max_label, prediction))
        ).drop("_effect")


def fit_linear_model(
    train_df: DataFrame,
    label: str,
    family: Family,
    numeric_cols: Sequence[str],
    categorical_cols: Sequence[str],
    group_col: str,
    min_level_frequency: float = 0.01,
) -> LinearModel:
    """Fit the model and its imputation values on ``train_df``, which should be materialized and have no null labels.

    Levels with a relative frequency below roughly ``min_level_frequency`` get no coefficient, which bounds model size.
    """
    target = as_column(label).cast("double")
    (min_label, mean_label, max_label), *feature_specs = run_concurrently(
        train_df.sparkSession,
        lambda: train_df.agg(F.min(target), F.avg(target), F.max(target)).first(),
        lambda: _numeric_features_sql(train_df, numeric_cols),
        lambda: _category_levels(train_df, categorical_cols, min_level_frequency),
    )
    if min_label == max_label or not any(feature_specs):
        margin = F.lit(_baseline_margin(family, mean_label))
    else:
        encoding = _FeatureEncoding(*feature_specs)
        regression = GeneralizedLinearRegression(
            family=family, regParam=_RIDGE_PENALTY, maxIter=_MAX_SCANS
        )
        model = regression.fit(encoding.examples(train_df, target))
        margin = encoding.margin(model.intercept, model.coefficients.toArray().tolist())

    # Estimate each group effect with one Newton step on the residuals of the shared model.
    predictions_df = train_df.select(
        group_col,
        target.alias("label"),
        _inverse_link(family, margin).alias("expected"),
    )
    weight, prior = (
        ("expected * (1 - expected)", _PRIOR_ROWS / 4)
        if family == "binomial"
        else ("1", _PRIOR_ROWS)
    )
    effects_df = predictions_df.groupBy(group_col).agg(
        F.expr(f"sum(label - expected) / (sum({weight}) + {prior}D) AS _effect")
    )
    return LinearModel(
        family,
        margin,
        group_col,
        materialize(effects_df),
        (min_label or 0.0, max_label or 0.0),
    )


@scratch_scope()
def area_under_roc(rows: DataFrame, label: str, probability: str) -> float | None:
    """Compute the exact ROC AUC, counting ties as half. Return ``None`` unless both classes are present."""
    counts_df = rows.groupBy(as_column(probability).alias("score")).agg(
        F.count_if(as_column(label)).cast("double").alias("trues"),
        F.count_if(~as_column(label)).alias("falses"),
    )
    cumulative_df = add_running_total(counts_df, ["score"], "falses", "falses_below")
    concordant_pairs = "sum(trues * (falses_below + falses / 2))"
    total_pairs = "sum(trues) * sum(falses)"
    return cumulative_df.selectExpr(
        f"try_divide({concordant_pairs}, {total_pairs})"
    ).first()[0]


def _numeric_features_sql(
    train_df: DataFrame, numeric_cols: Sequence[str]
) -> list[str]:
    """Build SQL to clip and median-centre each column. Nulls become 0, and columns with zero IQR are skipped."""
    feature_exprs = []
    for name, quartiles in find_quartiles(train_df, numeric_cols, _RANK_ERROR).items():
        if quartiles.q1 != quartiles.q3:
            low, high = map(
                double_sql, fences(quartiles.q1, quartiles.q3, _CLIP_FACTOR)
            )
            median = double_sql(quartiles.median)
            feature_exprs.append(
                f"greatest({low}, least({high}, coalesce({quoted(name)}, {median}))) - {median}"
            )
    return feature_exprs


def _category_levels(
    train_df: DataFrame, categorical_cols: Sequence[str], min_frequency: float
) -> dict[str, list[str]]:
    levels = {}
    for name, value, _ in (
        sorted(frequent_values(train_df, categorical_cols, min_frequency).collect())
        if categorical_cols
        else ()
    ):
        levels.setdefault(name, []).append(value)
    return levels


def _baseline_margin(family: Family, mean: float | None) -> float:
    if mean is None:
        return 0.0
    if family == "gaussian":
        return mean
    positive_rate = min(max(mean, 0.001), 0.999)
    return math.log(positive_rate / (1 - positive_rate))


def _inverse_link(family: Family, margin: Column) -> Column:
    return margin if family == "gaussian" else 1 / (1 + F.exp(-margin))
