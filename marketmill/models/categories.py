"""Predict categories for uncategorised products."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import IndexToString, StringIndexer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, lit, log1p, right, when

from marketmill.datasets import PRODUCTS, STRING
from marketmill.functions.numbers import is_finite
from marketmill.marketplace import CATEGORY, Marketplace
from marketmill.models.linear import assemble_features
from marketmill.workspace import materialize

# Products with these id suffixes are held out from training to measure accuracy.
HOLDOUT_ID_SUFFIXES = ("0", "1", "2")

_PRODUCT_FEATURES = [
    name for name, dtype in PRODUCTS.columns.items() if dtype != STRING
]
_SALES_FEATURES = ["price", "freight_value"]
_FEATURES = _PRODUCT_FEATURES + _SALES_FEATURES


def product_category_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the category of every uncategorised or held-out product.

    Trains a multinomial logistic regression on the other products' log-transformed sizes, text
    lengths, prices and freight. Returns no rows if the training set is empty.
    """
    marketplace = Marketplace(spark, data_dir)
    sales = marketplace.items().groupBy("product_id")
    sales = sales.agg(*(avg(log1p(name)).alias(name) for name in _SALES_FEATURES))
    catalog = marketplace.raw(PRODUCTS).withColumns(
        {name: log1p(name) for name in _PRODUCT_FEATURES}
    )
    is_held_out = right("product_id", lit(1)).isin(*HOLDOUT_ID_SUFFIXES)
    products = materialize(
        catalog.join(sales, "product_id", "left").select(
            "product_id",
            col(CATEGORY).alias("known_category"),
            (col(CATEGORY).isNotNull() & ~is_held_out).alias("is_training"),
            *(when(is_finite(col(name)), col(name)).alias(name) for name in _FEATURES),
        )
    )
    return _predict(products).select(
        "product_id", "known_category", "predicted_category"
    )


def _predict(products: DataFrame) -> DataFrame:
    aggregates = (count("*"), *(avg(name) for name in _FEATURES))
    training_count, *means = products.filter("is_training").agg(*aggregates).first()
    if training_count == 0:
        return products.withColumn("predicted_category", lit("")).filter(lit(False))

    fill_values = {
        name: mean or 0.0 for name, mean in zip(_FEATURES, means, strict=True)
    }
    examples = assemble_features(products.fillna(fill_values), _FEATURES)
    training = examples.filter("is_training")
    indexer = StringIndexer(inputCol="known_category", outputCol="label").fit(training)
    estimator = LogisticRegression(
        family="multinomial", regParam=1e-3, maxIter=40, tol=1e-4
    )
    model = estimator.fit(indexer.transform(training))
    predictions = model.transform(examples.filter("NOT is_training"))
    label_decoder = IndexToString(inputCol="prediction", outputCol="predicted_category")
    return label_decoder.setLabels(indexer.labels).transform(predictions)
