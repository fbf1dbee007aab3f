"""MLlib building blocks: category indexes, feature vectors, logistic regression,
and saving or reloading fitted pipelines."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StringIndexer, VectorAssembler
from pyspark.sql import DataFrame


def category_indexer(col: str, out: str, keep_unseen: bool = True) -> StringIndexer:
    """Strings to 0.0, 1.0, ... by descending frequency, ties alphabetical.

    With ``keep_unseen`` unseen and null values get the extra index
    ``len(labels)``; without it they raise.
    """
    return StringIndexer(inputCol=col, outputCol=out, stringOrderType="frequencyDesc",
                         handleInvalid="keep" if keep_unseen else "error")


def index_categories(df: DataFrame, col: str, out: str | None = None,
                     train: DataFrame | None = None, keep_unseen: bool = False) -> DataFrame:
    """Add the index of ``col``, learnt on ``train`` (default: ``df`` itself)."""
    indexer = category_indexer(col, out or f"{col}_index", keep_unseen)
    return indexer.fit(train if train is not None else df).transform(df)


def feature_assembler(cols: Sequence[str], out: str = "features") -> VectorAssembler:
    """Pack numeric columns into one vector column; a null input raises."""
    return VectorAssembler(inputCols=list(cols), outputCol=out)


def assemble_features(df: DataFrame, cols: Sequence[str], out: str = "features") -> DataFrame:
    return feature_assembler(cols, out).transform(df)


def logistic(label: str = "label", features: str = "features", max_iter: int = 10) -> LogisticRegression:
    """Binary logistic regression on Spark's defaults (intercept, no regularisation,
    standardised features, threshold 0.5)."""
    return LogisticRegression(featuresCol=features, labelCol=label, maxIter=max_iter)


def fit_logistic(df: DataFrame, label: str = "label", features: str = "features", max_iter: int = 10):
    return logistic(label, features, max_iter).fit(df)


def fit_stages(df: DataFrame, stages: Sequence[Estimator]) -> PipelineModel:
    """Fit the stages in order on all rows of ``df``."""
    return Pipeline(stages=list(stages)).fit(df)


def save_model(model: PipelineModel, path: str) -> None:
    """Persist a fitted pipeline, replacing an older one at ``path``."""
    model.write().overwrite().save(path)


def load_and_score(df: DataFrame, path: str) -> DataFrame:
    """Reload a saved pipeline and add its ``prediction`` (batch or stream)."""
    return PipelineModel.load(path).transform(df)
