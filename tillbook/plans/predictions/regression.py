"""Generalized linear models, fitted on the cluster and applied as plain column expressions."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.sources.scratch import cached

Features = Mapping[str, Column]

# Clip the linear predictor so exp() cannot overflow for rows far outside the training range.
_LINK_LIMIT = 30.0


@dataclass(frozen=True)
class Model:
    """A fitted GLM that predicts a probability (`binomial`) or a non-negative amount (`poisson`).

    Falls back to `constant` if the training data had no variance in the label or no varying features.
    """

    family: str
    intercept: float = 0.0
    coefficients: Mapping[str, float] | None = None
    constant: float = 0.0

    def predict(self, features: Features) -> Column:
        if self.coefficients is None:
            return F.lit(self.constant)
        link = (
            sum(
                features[name].cast("double") * value
                for name, value in self.coefficients.items()
            )
            + self.intercept
        )
        link = F.greatest(F.least(link, F.lit(_LINK_LIMIT)), F.lit(-_LINK_LIMIT))
        return 1 / (1 + F.exp(-link)) if self.family == "binomial" else F.exp(link)


def fit(
    df: DataFrame,
    features: Features,
    label: Column,
    family: str,
    weight: Column | None = None,
) -> Model:
    """Fit a GLM by iteratively reweighted least squares, which takes only a few passes over `df`.

    Features should be roughly unit scale. The ridge penalty then acts as a standard normal prior, which stabilizes
    the fit on small or separable samples and has less influence as the data grows.
    """
    columns = {
        "label": label,
        "weight": F.lit(1) if weight is None else weight,
        **features,
    }
    with cached(
        df.select([value.cast("double").alias(name) for name, value in columns.items()])
    ) as training_df:
        variance_checks = [f"min({name}) < max({name}) AS {name}" for name in columns]
        summary = training_df.selectExpr(
            "sum(label * weight)",
            "sum(weight)",
            f"struct({', '.join(variance_checks)})",
        )
        label_sum, weight_sum, has_variance = summary.first()
        # Drop constant features, which would make the normal equations singular.
        feature_names = [name for name in features if has_variance[name]]
        if not (has_variance["label"] and feature_names):
            return _fit_constant_model(family, label_sum or 0.0, weight_sum or 0.0)
        estimator = GeneralizedLinearRegression(
            family=family, weightCol="weight", regParam=1 / label_sum, tol=1e-3
        )
        fitted = estimator.fit(
            training_df.withColumn("features", array_to_vector(F.array(feature_names)))
        )
    return Model(
        family, fitted.intercept, dict(zip(feature_names, fitted.coefficients.tolist()))
    )


def _fit_constant_model(family: str, label_sum: float, weight_sum: float) -> Model:
    """Return a model that predicts the mean label. Probabilities are smoothed so small samples never give 0 or 1."""
    if family == "binomial":
        return Model(family, constant=(label_sum + 0.5) / (weight_sum + 1))
    return Model(family, constant=label_sum / weight_sum if weight_sum else 0.0)
