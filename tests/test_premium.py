"""The premium model: laws of its predictions, save/load, and stream scoring."""

import os

import pytest
from pyspark.sql import functions as F

from millrace.plans import premium, sale_messages
from millrace.sources.files import read_table
from millrace.streaming import jobs
from millrace.streaming.sinks import SinkSpec, run_bounded

from tests.helpers import rows_of, same_rows


@pytest.mark.parametrize("folder", ["sf0.01", "odd", "sf0.1"])
def test_model_laws_and_reload(spark, data_root, scratch, folder):
    tables = os.path.join(data_root, folder)
    sales = read_table(spark, tables, "sale_records")
    path = os.path.join(scratch, "model")
    model, scored = premium.train_premium_model(sales, path)
    scored = scored.cache()
    n = scored.count()
    assert n == premium.training_rows(sales).count()
    assert premium.decision_check(model, scored).count() == 0
    agree = scored.filter(F.col("label").cast("double") == F.col("prediction")).count()
    assert agree >= 0.9 * n
    rows = premium.premium_training_rows(sales)
    assert same_rows(rows_of(scored.drop("prediction")), rows_of(rows))
    loaded = premium.load_premium_model(path)
    again = premium.score_sales(loaded, sales)
    assert same_rows(rows_of(again), rows_of(scored.select("transaction_id", "seller_name",
                                                           "amount", "prediction")))
    coef = premium.premium_model_coefficients(spark, loaded).first()
    assert coef.amount_weight > 0


def test_stream_scores_equal_batch(spark, data_root, scratch):
    tables = os.path.join(data_root, "odd")
    sales = read_table(spark, tables, "sale_records")
    path = os.path.join(scratch, "model")
    premium.train_premium_model(sales, path)
    model = premium.load_premium_model(path)
    feed = read_table(spark, tables, "sale_feed")
    schema = feed.schema
    stream = (spark.readStream.schema(schema).option("pathGlobFilter", "sale_feed.parquet")
              .parquet(tables))
    sink = SinkSpec(checkpoint=os.path.join(scratch, "c"), path=os.path.join(scratch, "scores"))
    run_bounded([jobs.stream_premium_scores(stream, model, sink, {"availableNow": True})])
    streamed = spark.read.parquet(sink.path)
    batch = premium.score_records(model, sale_messages.sale_messages_parsed(feed),
                                  keep=("partition", "offset"))
    assert same_rows(rows_of(streamed), rows_of(batch))
    # Seller indexes used by the model match the feed index for every message.
    index = sale_messages.feed_seller_index(sales, feed)
    model_index = model.with_index(sale_messages.sale_messages_parsed(feed))
    assert same_rows(rows_of(index), rows_of(model_index.select("partition", "offset", "seller_name",
                                                                "seller_index")))
