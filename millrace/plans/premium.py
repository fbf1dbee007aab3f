"""The premium-sale classifier: trained in batch, applied to batches and streams.

A sale is premium when its amount is above 150. The model indexes seller
names by frequency (unseen and null names share the extra index K), packs
(seller_index, amount) into a vector and fits a binary logistic regression
with Spark's defaults: an intercept, no regularisation, standardised
features, threshold 0.5, here with at most 10 iterations.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import DataFrame, SparkSession, functions as F

from millrace.operators.filters import label_above
from millrace.operators.ml import feature_assembler, fit_stages, logistic, save_model
from millrace.plans.sales import PREMIUM_THRESHOLD, name_index, readable_sales
from millrace.session import work_path
from millrace.sinks.versions import current_version, new_version
from millrace.sources.files import from_rows

FEATURES = ["seller_index", "amount"]


def training_rows(sales: DataFrame, threshold: float = PREMIUM_THRESHOLD) -> DataFrame:
    """Sales with a readable amount and their label: transaction_id, seller_name, amount, label."""
    return readable_sales(sales, threshold)


def with_seller_index(rows: DataFrame, index: DataFrame, n_names: int | None = None) -> DataFrame:
    """Attach ``seller_index`` from an index table; unlisted or null names get K.

    K is ``n_names``, the number of listed names, or by default a scalar
    subquery that counts them. The join lets adaptive execution broadcast the
    index when it is small and split hot sellers when it is not.
    """
    k = index.agg(F.count(F.lit(1)).cast("double")).scalar() if n_names is None else F.lit(float(n_names))
    return (rows.join(index, "seller_name", "left")
            .withColumn("seller_index", F.coalesce(F.col("seller_index"), k)))


def premium_training_rows(sales: DataFrame) -> DataFrame:
    """The labelled feature rows: transaction_id, seller_name, amount, label, seller_index."""
    rows = training_rows(sales)
    return with_seller_index(rows, name_index(rows)).select(
        "transaction_id", "seller_name", "amount", "label", "seller_index")


@dataclass(frozen=True)
class PremiumModel:
    """A fitted classifier and the table of seller indexes it was fitted with.

    The sellers stay a table that is joined, in training and in scoring, so
    their number is not bounded by the memory of any machine.
    """

    sellers: DataFrame
    n_sellers: int
    classifier: PipelineModel

    @property
    def regression(self) -> LogisticRegressionModel:
        return self.classifier.stages[-1]

    def with_index(self, rows: DataFrame) -> DataFrame:
        """Rows with the ``seller_index`` of the training sales. Works on streams."""
        return with_seller_index(rows, self.sellers, self.n_sellers)

    def transform(self, rows: DataFrame) -> DataFrame:
        """Rows with ``seller_index`` and ``prediction``. Works on streams."""
        return self.classifier.transform(self.with_index(rows))


def train_premium_model(sales: DataFrame, model_path: str | None = None,
                        max_iter: int = 10) -> tuple[PremiumModel, DataFrame]:
    """Fit on the sales with a readable amount and save to ``model_path``.

    Sellers and classifier are published together as one new version that
    replaces any older model; if training fails, the older one stays whole.
    Returns the model and its predictions on the training rows: transaction_id,
    seller_name, amount, label, seller_index, prediction.
    """
    spark = sales.sparkSession
    path = model_path or work_path(spark, "premium-model")
    rows = training_rows(sales)
    with new_version(spark, path) as version:
        name_index(rows).write.parquet(f"{version}/sellers")
        sellers = spark.read.parquet(f"{version}/sellers")
        n_sellers = sellers.count()
        classifier = fit_stages(with_seller_index(rows, sellers, n_sellers),
                                [feature_assembler(FEATURES), logistic("label", "features", max_iter)])
        save_model(classifier, f"{version}/classifier")
    model = PremiumModel(sellers, n_sellers, classifier)
    return model, labelled_scores(model, sales)


def load_premium_model(model_path: str) -> PremiumModel:
    """The newest saved version of a premium model."""
    spark = SparkSession.active()
    version = current_version(spark, model_path)
    if version is None:
        raise FileNotFoundError(f"no model has been saved to {model_path}")
    sellers = spark.read.parquet(f"{version}/sellers")
    return PremiumModel(sellers, sellers.count(), PipelineModel.load(f"{version}/classifier"))


def labelled_scores(model: PremiumModel, sales: DataFrame) -> DataFrame:
    """Scores beside what they should be, for sales with a readable amount:
    transaction_id, seller_name, amount, label, seller_index, prediction."""
    return model.transform(training_rows(sales)).select("transaction_id", "seller_name", "amount", "label",
                                                        "seller_index", "prediction")


def hit_rate(scored: DataFrame) -> DataFrame:
    """How often predictions equal labels: n_sales, n_right, hit_rate (null without sales)."""
    right = F.count_if(F.col("label") == F.col("prediction"))
    return scored.agg(F.count(F.lit(1)).alias("n_sales"), right.alias("n_right"),
                      F.try_divide(right, F.count(F.lit(1))).alias("hit_rate"))


def evaluate_on_later_sales(earlier: DataFrame, later: DataFrame, model_path: str,
                            max_iter: int = 10) -> tuple[DataFrame, DataFrame]:
    """Train on ``earlier`` sales alone, save and reload the model, and score the ``later`` ones.

    Returns the labelled scores and their hit rate.
    """
    train_premium_model(earlier, model_path, max_iter)
    scored = labelled_scores(load_premium_model(model_path), later)
    return scored, hit_rate(scored)


def score_sales(model: PremiumModel, sales: DataFrame) -> DataFrame:
    """Batch scores of sales with a readable amount: transaction_id, seller_name, amount, prediction."""
    rows = training_rows(sales)
    return model.transform(rows).select("transaction_id", "seller_name", "amount", "prediction")


def score_records(model: PremiumModel, records: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Scores of parsed (seller_name, amount) records, batch or stream."""
    return model.transform(records).select(*keep, "seller_name", "amount", "prediction")


def premium_model_coefficients(spark: SparkSession, model: PremiumModel) -> DataFrame:
    """The fitted intercept and weights: intercept, seller_index_weight,
    amount_weight, n_seller_labels (one row)."""
    weights = model.regression.coefficients.toArray().tolist()
    return from_rows(
        spark, [(float(model.regression.intercept), float(weights[0]), float(weights[1]), model.n_sellers)],
        "intercept double, seller_index_weight double, amount_weight double, n_seller_labels long")


def decision_check(model: PremiumModel, scored: DataFrame) -> DataFrame:
    """Rows whose prediction disagrees with intercept + w . (seller_index, amount) > 0."""
    lr = model.regression
    w = lr.coefficients.toArray().tolist()
    margin = F.lit(lr.intercept) + F.lit(w[0]) * F.col("seller_index") + F.lit(w[1]) * F.col("amount")
    return scored.filter(label_above(margin, 0).cast("double") != F.col("prediction"))
