"""Live sale messages: parsing, quarantine and per-seller running figures.

A payload is ``seller name, amount`` in UTF-8, split at every ``', '``
(comma then one space, no trimming). Two pieces are needed and more are
ignored; the amount must be plain decimal text, read as a 32-bit float.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from millrace.functions.numbers import DECIMAL_TEXT, parse_decimal_exact
from millrace.functions.records import decode_payload
from millrace.functions.text import lower_case, space_pieces, strip_whitespace
from millrace.functions.times import utc_day
from millrace.operators.parsing import keep_parsed, parse_records, rejected_parsed
from millrace.plans.premium import training_rows, with_seller_index
from millrace.plans.sales import name_index

MESSAGE_SEP = ", "
# Payload pieces by position, with their types.
MESSAGE_FIELDS = [("seller_name", "string"), ("amount", "float")]
_KEYS = ("partition", "offset")


def parse_sale_feed(feed: DataFrame) -> DataFrame:
    """Every message with its pieces as text: partition, offset, payload, n_fields, seller_name, amount."""
    return parse_records(feed, MESSAGE_SEP, MESSAGE_FIELDS, keep=_KEYS)


def sale_messages_parsed(feed: DataFrame) -> DataFrame:
    """Kept messages: partition, offset, seller_name, amount (float). Works on streams."""
    return keep_parsed(parse_sale_feed(feed), MESSAGE_FIELDS, keep=_KEYS)


def sale_messages_rejected(feed: DataFrame) -> DataFrame:
    """Dropped messages with the reason ('short' or 'amount'): partition, offset, payload, reason."""
    return rejected_parsed(parse_sale_feed(feed), MESSAGE_FIELDS, keep=_KEYS, bad="amount")


def seller_amounts(messages: DataFrame) -> DataFrame:
    """Messages and mean amount per seller name: seller_name, n, mean_amount. Works on streams."""
    return messages.groupBy("seller_name").agg(F.count(F.lit(1)).alias("n"),
                                               F.avg("amount").alias("mean_amount"))


def seller_revenue_running(feed: DataFrame) -> DataFrame:
    """Messages and exact revenue per seller name: seller_name, n_sales, revenue.

    Each amount is rounded half away from zero to cents before summing.
    Works on streams; ``with_seller_index`` adds the training index.
    """
    kept = parse_sale_feed(feed).filter((F.col("n_fields") >= 2) & F.col("amount").rlike(DECIMAL_TEXT))
    return kept.groupBy("seller_name").agg(F.count(F.lit(1)).alias("n_sales"),
                                           F.sum(parse_decimal_exact("amount")).cast("double").alias("revenue"))


def readable_messages(feed: DataFrame) -> DataFrame:
    """Sales with a readable amount: day (UTC), seller_name, amount as text. Works on streams."""
    parsed = parse_records(feed, MESSAGE_SEP, MESSAGE_FIELDS, keep=("timestamp",))
    return (parsed.filter((F.col("n_fields") >= 2) & F.col("amount").rlike(DECIMAL_TEXT))
            .select(utc_day("timestamp").alias("day"), "seller_name", "amount"))


def sales_feed_reconciliation(feed: DataFrame, sales: DataFrame) -> DataFrame:
    """Live against landed sales per seller and day: seller_name, day, n_live, n_landed, n_matched,
    live_revenue, landed_revenue.

    Sales match one to one when seller, day and amount agree; names are compared
    in lower case without outer white space. Resent messages count again, while
    equal landed rows are one sale. Days that only one side has are reported too,
    and missing names or days form groups of their own.
    """
    landed = (sales.filter(F.col("amount").rlike(DECIMAL_TEXT))
              .select("transaction_id", "seller_id", "seller_name", "amount", "sale_date").distinct()
              .select(F.col("sale_date").alias("day"), "seller_name", "amount"))
    both = (readable_messages(feed).withColumn("live", F.lit(1)).unionByName(landed.withColumn("live", F.lit(0)))
            .select(strip_whitespace(lower_case("seller_name")).alias("seller_name"), "day",
                    F.col("amount").try_cast("decimal(38,2)").alias("amount"), "live"))
    # Equal sales are counted first, so a busy seller's rows collapse before they are shuffled.
    equal = (both.groupBy("seller_name", "day", "amount")
             .agg(F.sum("live").alias("n_live"), F.sum(1 - F.col("live")).alias("n_landed"),
                  F.sum(F.when(F.col("live") == 1, F.col("amount"))).alias("live_revenue"),
                  F.sum(F.when(F.col("live") == 0, F.col("amount"))).alias("landed_revenue")))
    return equal.groupBy("seller_name", "day").agg(
        F.sum("n_live").alias("n_live"), F.sum("n_landed").alias("n_landed"),
        F.sum(F.least("n_live", "n_landed")).alias("n_matched"),
        *[F.coalesce(F.sum(side).cast("double"), F.lit(0.0)).alias(side) for side in ("live_revenue", "landed_revenue")])


def feed_seller_index(sales: DataFrame, feed: DataFrame) -> DataFrame:
    """Seller names of kept messages mapped to the training index (K when unseen):
    partition, offset, seller_name, seller_index."""
    index = name_index(training_rows(sales))
    return with_seller_index(sale_messages_parsed(feed), index).select(
        "partition", "offset", "seller_name", "seller_index")


def message_tokens(feed: DataFrame) -> DataFrame:
    """Space-separated pieces of each decoded payload, as written: word. Works on streams."""
    return feed.select(F.explode(space_pieces(decode_payload("value"))).alias("word"))


def message_word_counts(feed: DataFrame) -> DataFrame:
    """Occurrences of each piece: word, count. Works on streams."""
    return message_tokens(feed).groupBy("word").agg(F.count(F.lit(1)).alias("count"))


# DuckDB statements over a view ``sale_feed``.
_DUCK_MESSAGES = """
parsed AS (
  SELECT partition, "offset", decode(value) AS payload,
         coalesce(len(string_split(decode(value), ', ')), 0) AS n_pieces,
         string_split(decode(value), ', ') AS p
  FROM sale_feed
),
typed AS (
  SELECT partition, "offset", payload, n_pieces, p[1] AS seller_name,
         CASE WHEN regexp_full_match(p[2], '-?[0-9]+(\\.[0-9]+)?') THEN TRY_CAST(p[2] AS FLOAT) END
           AS amount
  FROM parsed
)"""

SALE_MESSAGES_PARSED_SQL = f"""
WITH {_DUCK_MESSAGES}
SELECT partition, "offset", seller_name, amount FROM typed
WHERE n_pieces >= 2 AND amount IS NOT NULL
"""

SALE_MESSAGES_REJECTED_SQL = f"""
WITH {_DUCK_MESSAGES}
SELECT partition, "offset", payload, CASE WHEN n_pieces < 2 THEN 'short' ELSE 'amount' END AS reason
FROM typed WHERE n_pieces < 2 OR amount IS NULL
"""

STREAM_SELLER_AMOUNTS_SQL = f"""
WITH {_DUCK_MESSAGES}
SELECT seller_name, count(*)::BIGINT AS n, avg(amount::DOUBLE) AS mean_amount FROM typed
WHERE n_pieces >= 2 AND amount IS NOT NULL GROUP BY seller_name
"""

STREAM_WORD_COUNTS_SQL = """
SELECT word, count(*)::BIGINT AS count
FROM (SELECT unnest(string_split(decode(value), ' ')) AS word FROM sale_feed WHERE value IS NOT NULL)
GROUP BY word
"""

# Also reads a view ``sale_records``.
SELLER_REVENUE_RUNNING_SQL = """
WITH listed AS (
  SELECT seller_name, (row_number() OVER (ORDER BY count(*) DESC, seller_name) - 1)::DOUBLE AS i
  FROM sale_records
  WHERE seller_name IS NOT NULL AND regexp_full_match(amount, '-?[0-9]+(\\.[0-9]+)?') GROUP BY seller_name
),
totals AS (
  SELECT p[1] AS seller_name, count(*)::BIGINT AS n_sales,
         sum(round(CAST(p[2] AS DECIMAL(38,18)), 2))::DOUBLE AS revenue
  FROM (SELECT string_split(decode(value), ', ') AS p FROM sale_feed)
  WHERE regexp_full_match(p[2], '-?[0-9]+(\\.[0-9]+)?') GROUP BY 1
)
SELECT t.seller_name, coalesce(i, (SELECT count(*) FROM listed)::DOUBLE) AS seller_index, n_sales, revenue
FROM totals t LEFT JOIN listed ON t.seller_name = listed.seller_name
"""

# Also reads a view ``sale_records``.
SALES_FEED_RECONCILIATION_SQL = """
WITH messages AS (SELECT string_split(decode(value), ', ') AS p, "timestamp" AS t FROM sale_feed),
sales AS (
  SELECT p[1] AS name, DATE '1970-01-01' + floor(epoch(t) / 86400)::INTEGER AS day, p[2] AS amount, 1 AS live FROM messages
  UNION ALL
  SELECT seller_name, sale_date, amount, 0
  FROM (SELECT DISTINCT transaction_id, seller_id, seller_name, amount, sale_date FROM sale_records)
),
equal AS (
  SELECT regexp_replace(lower(name), '^[\\s\\x{85}\\x{a0}\\x{3000}]+|[\\s\\x{85}\\x{a0}\\x{3000}]+$', '', 'g') AS seller_name, day,
         round(CAST(amount AS DECIMAL(38,18)), 2) AS cents, sum(live) AS n_live, sum(1 - live) AS n_landed
  FROM sales WHERE regexp_full_match(amount, '-?[0-9]+(\\.[0-9]+)?') GROUP BY ALL
)
SELECT seller_name, day, sum(n_live)::BIGINT AS n_live, sum(n_landed)::BIGINT AS n_landed,
       sum(least(n_live, n_landed))::BIGINT AS n_matched, sum(cents::DECIMAL(20,2) * n_live::INTEGER)::DOUBLE AS live_revenue,
       sum(cents::DECIMAL(20,2) * n_landed::INTEGER)::DOUBLE AS landed_revenue
FROM equal GROUP BY seller_name, day
"""
