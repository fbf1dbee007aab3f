"""How far live sales have moved from those the premium-sale model was trained on.

Training amounts are cut at their deciles. Each day's live amounts fall into the
same ten bins, and the population stability index compares both distributions:
near 0 while they agree, above about 0.2 when the model should be trained again.
"""

from __future__ import annotations

import operator
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, functions as F

from millrace.operators.joins import frequent_keys, join_lookup
from millrace.operators.ordering import values_at
from millrace.plans.premium import training_rows
from millrace.plans.sale_messages import readable_messages
from millrace.session import stored

BINS = 10


@dataclass(frozen=True)
class TrainingProfile:
    """What live sales are compared with: bin limits, sales per bin, and the sellers with their sales."""

    limits: Sequence[float]
    bin_sales: Sequence[int]
    sellers: DataFrame


def _bin(amount: Column, limits: Sequence[float]) -> Column:
    """The number of limits below ``amount``."""
    return reduce(operator.add, [(amount > F.lit(limit)).cast("int") for limit in limits], F.lit(0))


def training_profile(sales: DataFrame, bins: int = BINS) -> TrainingProfile:
    """Deciles, bin sizes and sellers of the sales with a readable amount."""
    rows = training_rows(sales)
    amounts = stored(rows.groupBy("amount").agg(F.count(F.lit(1)).alias("n")), "amount-counts")
    total = amounts.agg(F.sum("n")).first()[0] or 0
    # Place ceil(k * total / bins), in whole numbers.
    limits = values_at(amounts, "amount", "n", [-(-k * total // bins) for k in range(1, bins)] if total else [])
    sizes = dict(amounts.groupBy(_bin(F.col("amount"), limits).alias("bin")).agg(F.sum("n")).collect())
    sellers = stored(rows.filter("seller_name IS NOT NULL").groupBy("seller_name").agg(F.count(F.lit(1)).alias("n_trained")),
                     "trained-sellers")
    return TrainingProfile(limits, [sizes.get(i, 0) for i in range(bins)], sellers)


def premium_feed_drift(feed: DataFrame, profile: TrainingProfile) -> DataFrame:
    """Daily distance of live sales from the training sales: day, n_sales, unseen_share, amount_drift.

    ``unseen_share`` is the share of sales by sellers without a training sale.
    Bins are smoothed by one sale each, so an empty one stays finite. Works on
    streams; the state is one row per day.
    """
    # The busiest sellers of the past keep their live sales where they are.
    live = join_lookup(readable_messages(feed), profile.sellers, "seller_name",
                       frequent_keys(profile.sellers, "seller_name", "n_trained"))
    bins = range(len(profile.bin_sales))
    at = _bin(F.col("amount").try_cast("double"), profile.limits)
    days = live.groupBy("day").agg(F.count(F.lit(1)).alias("n_sales"), F.count_if(F.col("n_trained").isNull()).alias("unseen"),
                                   *[F.count_if(at == i).alias(f"bin{i}") for i in bins])
    trained = sum(profile.bin_sales) + len(bins)
    parts = []
    for i in bins:
        now, then = (F.col(f"bin{i}") + 1) / (F.col("n_sales") + len(bins)), (profile.bin_sales[i] + 1) / trained
        parts.append((now - then) * F.log(now / then))
    return days.select("day", "n_sales", (F.col("unseen") / F.col("n_sales")).alias("unseen_share"),
                       reduce(operator.add, parts).alias("amount_drift"))


# DuckDB statement over views ``sale_feed`` and ``sale_records``.
PREMIUM_FEED_DRIFT_SQL = r"""
WITH trained AS (
  SELECT seller_name, amount::DOUBLE AS amount, row_number() OVER (ORDER BY amount::DOUBLE) AS place, count(*) OVER () AS total
  FROM sale_records WHERE regexp_full_match(amount, '-?[0-9]+(\.[0-9]+)?')
),
limits AS (SELECT k, amount AS cut FROM trained, range(1, 10) r(k) WHERE place = (k * total + 9) // 10),
live AS (
  SELECT p[1] AS seller_name, p[2]::DOUBLE AS amount, DATE '1970-01-01' + floor(epoch(t) / 86400)::INTEGER AS day
  FROM (SELECT string_split(decode(value), ', ') AS p, "timestamp" AS t FROM sale_feed)
  WHERE regexp_full_match(p[2], '-?[0-9]+(\.[0-9]+)?')
),
q AS (
  SELECT bin, (count(b) + 1) / ((SELECT count(*) FROM trained) + 10) AS q
  FROM range(10) r(bin) LEFT JOIN (SELECT (SELECT count(*) FROM limits WHERE cut < amount) AS b FROM trained) ON b = bin GROUP BY bin
),
binned AS (SELECT day, (SELECT count(*) FROM limits WHERE cut < amount) AS b, count(*) AS n FROM live GROUP BY ALL),
days AS (
  SELECT day, count(*) AS n_sales, avg((seller_name NOT IN (SELECT seller_name FROM trained WHERE seller_name IS NOT NULL))::INTEGER) AS unseen_share
  FROM live GROUP BY day
),
p AS (
  SELECT days.day, q.bin, q, (coalesce(n, 0) + 1) / (n_sales + 10) AS p
  FROM days CROSS JOIN q LEFT JOIN binned ON binned.day = days.day AND b = bin
)
SELECT days.day, n_sales::BIGINT AS n_sales, unseen_share, sum((p - q) * ln(p / q)) AS amount_drift
FROM days JOIN p ON p.day = days.day GROUP BY ALL
"""
