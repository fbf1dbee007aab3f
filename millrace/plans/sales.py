"""Sales reports over the landed sales export.

Sales arrive with the amount as raw text: plain decimal text (optional minus,
digits, optional point and digits) is read as a number, anything else
(``12,50``, ``oops``, empty) becomes null instead of failing the job.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, functions as F

from millrace.functions.numbers import DECIMAL_TEXT, parse_decimal_double, parse_decimal_exact
from millrace.operators.aggregates import row_count
from millrace.operators.filters import label_above
from millrace.operators.joins import frequent_keys, join_lookup
from millrace.operators.ordering import consecutive_index
from millrace.session import stored

PREMIUM_THRESHOLD = 150


def revenue_order() -> list:
    """Amount descending (nulls last), then seller id and name ascending."""
    return [F.col("amount").desc_nulls_last(), F.col("seller_id").asc_nulls_first(),
            F.col("seller_name").asc_nulls_first()]


def sale_records_typed(sales: DataFrame) -> DataFrame:
    """Sales with a fixed schema and a double amount; no row is dropped."""
    return sales.select(F.col("transaction_id").cast("long"), F.col("seller_id").cast("long"),
                        F.col("seller_name").cast("string"),
                        parse_decimal_double("amount").alias("amount"),
                        F.col("sale_date").cast("date"))


def seller_revenue(sales: DataFrame, scale: int = 2) -> DataFrame:
    """Revenue per (seller_id, seller_name), largest first: seller_id, seller_name, amount.

    Each amount is rounded half away from zero to ``scale`` places and
    summed as a decimal, so the total does not depend on row order.
    """
    cents = parse_decimal_exact("amount", scale)
    return (sales.groupBy("seller_id", "seller_name")
            .agg(F.sum(cents).cast("double").alias("amount"))
            .orderBy(*revenue_order()))


def seller_daily_revenue(sales: DataFrame, scale: int = 2) -> DataFrame:
    """Sales and exact revenue per seller id and sale date:
    seller_id, sale_date, n_sales, amount (null if no readable amount)."""
    cents = parse_decimal_exact("amount", scale)
    return (sales.groupBy("seller_id", "sale_date")
            .agg(F.count(F.lit(1)).alias("n_sales"), F.sum(cents).cast("double").alias("amount")))


def premium_labels(sales: DataFrame, threshold: float = PREMIUM_THRESHOLD) -> DataFrame:
    """Every sale with label 1 when its amount is above ``threshold``, else 0."""
    amount = parse_decimal_double("amount")
    return sales.select("transaction_id", "seller_name", amount.alias("amount"),
                        label_above(amount, threshold).alias("label"))


def name_index(names: DataFrame, col: str = "seller_name", out: str = "seller_index") -> DataFrame:
    """Number distinct non-null names 0.0, 1.0, ... by descending row count,
    ties by name: col, out. The numbering runs distributed."""
    counts = (names.filter(F.col(col).isNotNull())
              .groupBy(col).agg(F.count(F.lit(1)).alias("_rows")))
    indexed = consecutive_index(counts, [F.col("_rows").desc(), F.col(col).asc()], out="_idx")
    return indexed.select(col, F.col("_idx").cast("double").alias(out))


def seller_name_index(sales: DataFrame) -> DataFrame:
    """The seller-name category index over all sales: seller_name, seller_index."""
    return name_index(sales)


def seller_name_variants(sales: DataFrame) -> DataFrame:
    """Seller ids recorded under two or more names: seller_id, names, n_names."""
    names = (sales.filter(F.col("seller_id").isNotNull() & F.col("seller_name").isNotNull())
             .groupBy("seller_id").agg(F.array_sort(F.collect_set("seller_name")).alias("names")))
    return (names.select("seller_id", "names", F.size("names").alias("n_names"))
            .filter(F.col("n_names") >= 2))


def duplicate_transactions(sales: DataFrame) -> DataFrame:
    """Transaction ids on two or more rows: transaction_id, n_rows, n_versions.

    Identical rows are counted first, then versions per id, so two partial
    aggregations replace a distinct count.
    """
    cols = ["transaction_id", "seller_id", "seller_name", "amount", "sale_date"]
    versions = (sales.filter(F.col("transaction_id").isNotNull())
                .groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies")))
    return (versions.groupBy("transaction_id")
            .agg(F.sum("_copies").alias("n_rows"), F.count(F.lit(1)).alias("n_versions"))
            .filter(F.col("n_rows") >= 2))


def sales_ledger(sales: DataFrame) -> DataFrame:
    """One row per distinct sale: transaction_id, seller_id, seller_name, amount, sale_date,
    n_copies, problem.

    Sellers get the name that most of their distinct rows hold, ties to the
    smallest; rows without a seller id keep their own. ``problem`` is 'amount' when
    the amount cannot be read, 'transaction' when the id is missing or stands
    on several distinct rows, else null.
    """
    rows = stored(sales.groupBy("transaction_id", "seller_id", "seller_name", "amount", "sale_date")
                  .agg(F.count(F.lit(1)).alias("n_copies")), "distinct-sales")
    names = (rows.filter("seller_id IS NOT NULL AND seller_name IS NOT NULL")
             .groupBy("seller_id", "seller_name").agg(F.count(F.lit(1)).alias("n"))
             .groupBy("seller_id").agg(F.min_by("seller_name", F.struct(-F.col("n"), "seller_name")).alias("usual_name")))
    reused = (rows.filter("transaction_id IS NOT NULL").groupBy("transaction_id")
              .agg(F.count(F.lit(1)).alias("n")).filter("n > 1"))
    amount = parse_decimal_double("amount")
    problem = (F.when(amount.isNull(), "amount")
               .when(F.col("transaction_id").isNull() | F.col("n").isNotNull(), "transaction"))
    name = F.when(F.col("seller_id").isNull(), F.col("seller_name")).otherwise(F.col("usual_name"))
    # A few sellers hold much of the sales, and many rows may lack an id.
    return join_lookup(join_lookup(rows, names, "seller_id"), reused, "transaction_id",
                       frequent_keys(reused, "transaction_id", "n")).select(
        "transaction_id", "seller_id", name.alias("seller_name"), amount.alias("amount"), "sale_date",
        "n_copies", problem.alias("problem"))


def split_by_date(sales: DataFrame, first_day: str | datetime.date) -> tuple[DataFrame, DataFrame]:
    """Sales before ``first_day``, undated ones included, and sales from that day on."""
    later = F.coalesce(F.col("sale_date") >= F.lit(first_day).cast("date"), F.lit(False))
    return sales.filter(~later), sales.filter(later)


def sale_row_count(sales: DataFrame) -> DataFrame:
    """Number of sales rows, nulls and repeats included: n_rows."""
    return row_count(sales, "n_rows")


def readable_sales(sales: DataFrame, threshold: float = PREMIUM_THRESHOLD) -> DataFrame:
    """Sales whose amount is plain decimal text, labelled: transaction_id,
    seller_name, amount, label.

    The text is tested in the filter and cast in the projection, so each
    runs once per row.
    """
    amount = F.col("amount").try_cast("double")
    return (sales.filter(F.col("amount").rlike(DECIMAL_TEXT))
            .select("transaction_id", "seller_name", amount.alias("amount"),
                    label_above(amount, threshold).alias("label")))


def seller_premium_rates(sales: DataFrame, threshold: float = PREMIUM_THRESHOLD) -> DataFrame:
    """Share of each seller's readable sales above ``threshold``: seller_name, n, n_premium, rate."""
    labelled = readable_sales(sales, threshold)
    rates = labelled.groupBy("seller_name").agg(F.count(F.lit(1)).alias("n"),
                                                F.sum("label").cast("long").alias("n_premium"))
    return rates.select("seller_name", "n", "n_premium",
                        (F.col("n_premium") / F.col("n")).alias("rate"))


# DuckDB statements over a view ``sale_records``.
_DUCK_AMOUNT = ("CASE WHEN regexp_full_match(amount, '-?[0-9]+(\\.[0-9]+)?') "
                "THEN TRY_CAST(amount AS DOUBLE) END")
_DUCK_CENTS = ("CASE WHEN regexp_full_match(amount, '-?[0-9]+(\\.[0-9]+)?') "
               "THEN round(TRY_CAST(amount AS DECIMAL(38,18)), 2) END")

SALE_RECORDS_TYPED_SQL = f"""
SELECT transaction_id, seller_id, seller_name, {_DUCK_AMOUNT} AS amount, sale_date
FROM sale_records
"""

SELLER_REVENUE_SQL = f"""
SELECT seller_id, seller_name, sum({_DUCK_CENTS})::DOUBLE AS amount FROM sale_records
GROUP BY seller_id, seller_name
ORDER BY amount DESC NULLS LAST, seller_id ASC NULLS FIRST, seller_name ASC NULLS FIRST
"""

PREMIUM_LABELS_SQL = f"""
SELECT transaction_id, seller_name, {_DUCK_AMOUNT} AS amount,
       CASE WHEN {_DUCK_AMOUNT} > 150 THEN 1 ELSE 0 END::INTEGER AS label
FROM sale_records
"""

SELLER_NAME_INDEX_SQL = """
SELECT seller_name, (row_number() OVER (ORDER BY count(*) DESC, seller_name) - 1)::DOUBLE
       AS seller_index
FROM sale_records WHERE seller_name IS NOT NULL GROUP BY seller_name
"""

SELLER_NAME_VARIANTS_SQL = """
SELECT seller_id, list_sort(list(DISTINCT seller_name)) AS names,
       count(DISTINCT seller_name)::INTEGER AS n_names
FROM sale_records WHERE seller_id IS NOT NULL AND seller_name IS NOT NULL
GROUP BY seller_id HAVING count(DISTINCT seller_name) >= 2
"""

DUPLICATE_TRANSACTIONS_SQL = """
SELECT transaction_id, sum(c)::BIGINT AS n_rows, count(*)::BIGINT AS n_versions
FROM (SELECT transaction_id, seller_id, seller_name, amount, sale_date, count(*) AS c
      FROM sale_records WHERE transaction_id IS NOT NULL
      GROUP BY ALL)
GROUP BY transaction_id HAVING sum(c) >= 2
"""

SALE_ROW_COUNT_SQL = """
SELECT count(*)::BIGINT AS n_rows FROM sale_records
"""

SELLER_PREMIUM_RATES_SQL = f"""
SELECT seller_name, count(*)::BIGINT AS n,
       sum(CASE WHEN a > 150 THEN 1 ELSE 0 END)::BIGINT AS n_premium,
       sum(CASE WHEN a > 150 THEN 1 ELSE 0 END)::DOUBLE / count(*) AS rate
FROM (SELECT seller_name, {_DUCK_AMOUNT} AS a FROM sale_records) WHERE a IS NOT NULL
GROUP BY seller_name
"""

PREMIUM_TRAINING_ROWS_SQL = f"""
WITH rows AS (
  SELECT transaction_id, seller_name, {_DUCK_AMOUNT} AS amount FROM sale_records
), train AS (SELECT * FROM rows WHERE amount IS NOT NULL),
idx AS (
  SELECT seller_name, (row_number() OVER (ORDER BY count(*) DESC, seller_name) - 1)::DOUBLE AS i
  FROM train WHERE seller_name IS NOT NULL GROUP BY seller_name
)
SELECT t.transaction_id, t.seller_name, t.amount,
       CASE WHEN t.amount > 150 THEN 1 ELSE 0 END::INTEGER AS label,
       coalesce(idx.i, (SELECT count(*) FROM idx)::DOUBLE) AS seller_index
FROM train t LEFT JOIN idx ON t.seller_name = idx.seller_name
"""

SELLER_DAILY_REVENUE_SQL = f"""
SELECT seller_id, sale_date, count(*)::BIGINT AS n_sales, sum({_DUCK_CENTS})::DOUBLE AS amount
FROM sale_records GROUP BY seller_id, sale_date
"""

SALES_LEDGER_SQL = f"""
WITH rows AS (SELECT *, count(*)::BIGINT AS n_copies FROM
              (SELECT transaction_id, seller_id, seller_name, amount, sale_date FROM sale_records) GROUP BY ALL),
names AS (
  SELECT seller_id, seller_name FROM rows WHERE seller_id IS NOT NULL AND seller_name IS NOT NULL
  GROUP BY seller_id, seller_name
  QUALIFY row_number() OVER (PARTITION BY seller_id ORDER BY count(*) DESC, seller_name) = 1
)
SELECT transaction_id, rows.seller_id,
       CASE WHEN rows.seller_id IS NULL THEN rows.seller_name ELSE names.seller_name END AS seller_name,
       {_DUCK_AMOUNT} AS amount, sale_date, n_copies,
       CASE WHEN {_DUCK_AMOUNT} IS NULL THEN 'amount'
            WHEN transaction_id IS NULL OR count(*) OVER (PARTITION BY transaction_id) > 1 THEN 'transaction'
       END AS problem
FROM rows LEFT JOIN names ON rows.seller_id = names.seller_id
"""
