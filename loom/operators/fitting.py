"""Training classifiers on array features with Spark MLlib.

MLlib's multinomial logistic regression runs L-BFGS with each iteration a
distributed pass over the rows (gradients are aggregated across tasks), so the
training table never has to fit on one machine. Features arrive as
``array<double>`` and become ML vectors inside the JVM.
"""

from __future__ import annotations

import os

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel, MultilayerPerceptronClassifier
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def fit_logistic(
    train: DataFrame,
    features: str,
    label: str,
    weight: str | None = None,
    max_iter: int = 100,
    reg: float = 1e-3,
    standardize: bool = False,
) -> LogisticRegressionModel:
    """Multinomial logistic regression on an ``array<double>`` feature column."""
    data = train.select(array_to_vector(F.col(features)).alias("features"), F.col(label).cast("double").alias("label"), *([weight] if weight else []))
    lr = LogisticRegression(
        featuresCol="features", labelCol="label", family="multinomial", maxIter=max_iter, regParam=reg, elasticNetParam=0.0, standardization=standardize
    )
    if weight:
        lr.setWeightCol(weight)
    return lr.fit(data)


def fit_multilayer(
    train: DataFrame, features: str, label: str, hidden: list[int], classes: int, max_iter: int = 200, seed: int = 17
) -> PipelineModel:
    """A multi-layer perceptron head (sigmoid hidden layers, softmax output) trained with
    L-BFGS on standardized features; the model scales the features it is given itself."""
    data = train.select(array_to_vector(F.col(features)).alias("features"), F.col(label).cast("double").alias("label"))
    width = data.first()["features"].size
    scaler = StandardScaler(inputCol="features", outputCol="scaled", withMean=True)
    mlp = MultilayerPerceptronClassifier(featuresCol="scaled", labelCol="label", layers=[width, *hidden, classes], maxIter=max_iter, seed=seed)
    return Pipeline(stages=[scaler, mlp]).fit(data)


def predict_classes(model: LogisticRegressionModel | PipelineModel, df: DataFrame, features: str, keep: list[str]) -> DataFrame:
    """``keep + [prediction int]`` for each row."""
    data = df.select(*keep, array_to_vector(F.col(features)).alias("features"))
    return model.transform(data).select(*keep, F.col("prediction").cast("int").alias("prediction"))


def save_weights(model: LogisticRegressionModel | PipelineModel, path: str) -> None:
    """The fitted model in MLlib's own format (readable with the ``load`` of the model's class)."""
    model.write().save(os.path.join(path, "model"))
