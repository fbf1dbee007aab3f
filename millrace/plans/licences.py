"""Sports licence reports from a ``;``-separated export read as raw lines.

The first line (smallest ``line_id``) is the header and every copy of it is
dropped, since concatenated exports repeat it. Each other line loses one
trailing carriage return and is split at ``;`` outside double quotes.
Fields used: commune 1, departement 2, region 3, code 7, federation 8 (text,
so ``007`` keeps its zeros) and total 17 (digits only, else null).
"""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F, types as T

from millrace.functions.numbers import DECIMAL_TEXT, parse_digits_long
from millrace.functions.records import count_fields, parse_delimited, split_quoted, strip_trailing_cr
from millrace.operators.aggregates import sql_over_views, sum_with_label
from millrace.operators.filters import drop_header, first_line
from millrace.operators.ordering import top_k
from millrace.sources.files import read_positional

HEADER_WIDTH = 18
# Zero-based positions of the fields the reports use.
FIELDS = {"commune": 1, "departement": 2, "region": 3, "code": 7, "federation": 8, "total": 17}

def totals_order() -> list:
    """Total descending (nulls last), then code and federation ascending."""
    return [F.col("total").desc_nulls_last(), F.col("code").asc_nulls_first(),
            F.col("federation").asc_nulls_first()]


def parse_licences(lines: DataFrame, order: str = "line_id") -> DataFrame:
    """Every non-header line with its fields: line_id, value, n_fields, commune,
    departement, region, code, federation, total (long)."""
    body = drop_header(lines, "value", order)
    parsed = read_positional(body, FIELDS, ";", keep=("line_id", "value"))
    return parsed.withColumn("total", parse_digits_long("total"))


def licence_records(lines: DataFrame) -> DataFrame:
    """Typed records: line_id, commune, departement, code, federation, total."""
    return parse_licences(lines).select("line_id", "commune", "departement", "code",
                                        "federation", "total")


def licence_rejected_lines(lines: DataFrame) -> DataFrame:
    """Lines without a usable total: line_id, value (unchanged), reason."""
    reason = F.when(F.col("n_fields") < HEADER_WIDTH, "missing_fields").otherwise("bad_total")
    return (parse_licences(lines).filter(F.col("total").isNull())
            .select("line_id", "value", reason.alias("reason")))


def federation_totals_by_code(records: DataFrame) -> DataFrame:
    """Totals per code, keeping the smallest name: code, federation, total.

    Ordered by total descending (nulls last), then code (null first).
    """
    totals = sum_with_label(records, "code", "federation", "total")
    return totals.select("code", "federation", "total").orderBy(
        F.col("total").desc_nulls_last(), F.col("code").asc_nulls_first())


def federation_totals(records: DataFrame) -> DataFrame:
    """Totals per (code, federation): a code under two names gives two rows."""
    return (records.groupBy("code", "federation").agg(F.sum("total").alias("total"))
            .orderBy(*totals_order()))


def federation_totals_top(records: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` federations with the most licences: rank, code, federation, total."""
    totals = records.groupBy("code", "federation").agg(F.sum("total").alias("total"))
    return top_k(totals, totals_order(), k)


def licence_distribution(records: DataFrame, federation: str = "Football") -> DataFrame:
    """One federation's licences per department: departement, n_rows, total, pct.

    ``pct`` is the department's share of the federation's summed total. The
    overall sum is a window over the per-department rows, one per department.
    """
    # Conditional aggregates instead of a row filter: a filter would be pushed
    # below the parse and make every line be parsed twice.
    chosen = F.col("federation") == federation
    per_dept = (records.groupBy("departement")
                .agg(F.count(F.when(chosen, F.lit(1))).alias("n_rows"),
                     F.sum(F.when(chosen, F.col("total"))).alias("total"))
                .filter(F.col("n_rows") > 0))
    overall = F.sum("total").over(Window.partitionBy())
    pct = F.try_divide(F.lit(100.0) * F.col("total"), overall.cast("double"))
    return (per_dept.select("departement", "n_rows", "total", pct.alias("pct"))
            .orderBy(F.col("pct").desc_nulls_last(), F.col("departement").asc_nulls_first()))


def federation_department_shares(records: DataFrame) -> DataFrame:
    """Each department's share of each federation: federation, departement, total, pct."""
    pairs = records.groupBy("federation", "departement").agg(F.sum("total").alias("total"))
    fed_total = F.sum("total").over(Window.partitionBy("federation"))
    pct = F.try_divide(F.lit(100.0) * F.col("total"), fed_total.cast("double"))
    return pairs.select("federation", "departement", "total", pct.alias("pct"))


def federation_code_name_conflicts(records: DataFrame) -> DataFrame:
    """Codes appearing under two or more names: code, names (sorted), n_names.

    Null names drop out of ``collect_set``; the null code group is removed
    after aggregation by a condition that also reads the aggregate, so it is
    not pushed below the parse (which would then run twice per line).
    """
    names = records.groupBy("code").agg(F.array_sort(F.collect_set("federation")).alias("names"))
    keep = F.when(F.col("code").isNotNull(), F.size("names") >= 2).otherwise(F.lit(False))
    return names.filter(keep).select("code", "names", F.size("names").alias("n_names"))


def region_licence_totals(lines: DataFrame) -> DataFrame:
    """Records and totals per (region, federation): region, federation, n_rows, total."""
    return (parse_licences(lines).groupBy("region", "federation")
            .agg(F.count(F.lit(1)).alias("n_rows"), F.sum("total").alias("total")))


# Zero-based positions of the eight age and sex band counts.
BAND_FIELDS = range(9, 17)


def licence_register(lines: DataFrame, order: str = "line_id") -> DataFrame:
    """One row per distinct licence line: line_id (its first), n_copies, commune_code, departement,
    code, federation, total, problem.

    A missing total is recovered from the eight age and sex bands if all hold a
    count. ``problem`` is 'fields' for a truncated line, 'total' without any total,
    'bands' if the bands add up to another total, else null. Counts have at most 18 digits.
    """
    rows = (drop_header(lines, "value", order).groupBy(strip_trailing_cr("value").alias("line"))
            .agg(F.min(order).alias("line_id"), F.count(F.lit(1)).alias("n_copies")))
    record = F.col("record")
    counts = [F.when(record[f"f{i}"].rlike("^[0-9]{1,18}\\z"), record[f"f{i}"].try_cast("long")) for i in (*BAND_FIELDS, FIELDS["total"])]
    texts = {"commune_code": 0, **{name: FIELDS[name] for name in ("departement", "code", "federation")}}
    parsed = (rows.select("line_id", "n_copies", count_fields("line").alias("n_fields"), parse_delimited("line", HEADER_WIDTH).alias("record"))
              .select("line_id", "n_copies", "n_fields", *[F.nullif(record[f"f{i}"], F.lit("")).alias(name) for name, i in texts.items()],
                      # Null as soon as one band is.
                      reduce(operator.add, counts[:-1]).alias("bands"), counts[-1].alias("stated")))
    total = F.coalesce("stated", "bands")
    problem = (F.when(F.col("n_fields") < HEADER_WIDTH, "fields").when(total.isNull(), "total")
               .when(F.col("bands") != total, "bands"))
    return parsed.select("line_id", "n_copies", *texts, total.alias("total"), problem.alias("problem"))


def federation_age_band_totals(lines: DataFrame, order: str = "line_id") -> DataFrame:
    """Licences per federation and age/sex band: federation, band, total.

    Band names are read from the header line; each band count is digits
    only, else null, and sums skip nulls (null when a pair has none). One
    row per federation present and band.
    """
    width = max(BAND_FIELDS) + 1
    header = (first_line(lines, "value", order)
              .select(parse_delimited(strip_trailing_cr("value"), width).alias("h"))
              .select(F.array(*[F.col("h")[f"f{i}"] for i in BAND_FIELDS])).scalar())
    records = drop_header(lines, "value", order).select(
        parse_delimited(strip_trailing_cr("value"), width).alias("r"))
    # One aggregate over all bands; only its few rows are turned into one row per band.
    totals = records.groupBy(F.nullif(F.col("r")["f8"], F.lit("")).alias("federation")).agg(
        *[F.sum(parse_digits_long(F.col("r")[f"f{i}"])).alias(f"band{i}") for i in BAND_FIELDS])
    return totals.select("federation", F.inline(F.array(*[
        F.struct(header[j].alias("band"), F.col(f"band{i}").alias("total")) for j, i in enumerate(BAND_FIELDS)])))


def fitting_counts() -> list[Column]:
    """For every type but string, how many values in ``text``, standing for ``n`` each, fit it."""
    whole, text = F.col("text").rlike("^-?[0-9]+\\z"), F.col("text")
    fits = {"integer": whole & text.try_cast("int").isNotNull(), "long": whole & text.try_cast("long").isNotNull(),
            "double": text.rlike(DECIMAL_TEXT)}
    return [F.sum(F.when(test, F.col("n")).otherwise(0)).alias(f"n_{name}") for name, test in fits.items()]


def narrowest_type() -> Column:
    """The first type that all ``n`` values fit, by their ``fitting_counts``; string without values."""
    return F.coalesce(*(F.when(F.col(f"n_{name}") == F.col("n"), name) for name in ("integer", "long", "double")), F.lit("string"))


def licence_export_drift(lines: DataFrame, order: str = "line_id", slice_lines: int = 1 << 16) -> DataFrame:
    """Column types of every export in a landed file, against those first seen:
    export, position, column_name, data_type, expected_type, n_misfits.

    Each copy of the first line begins an export, named by its line number. A
    column's expected type is that of the earliest export with values in it, and
    ``n_misfits`` counts the values that do not fit. Empty fields and those beyond the
    header's are ignored. Lines find their export within slices of the file.
    """
    header = first_line(lines, "value", order)
    marked = lines.withColumn("starts", F.when(F.col("value") == header.select("value").scalar(), F.col(order)))
    marked = marked.withColumn("slice", F.floor(F.col(order) / slice_lines))
    inside = Window.partitionBy("slice").orderBy(order)
    # One row per slice.
    before = marked.groupBy("slice").agg(F.max("starts").alias("last")).select(
        "slice", F.max("last").over(Window.orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)).alias("before"))
    fields = F.posexplode(split_quoted(strip_trailing_cr("value")))
    columns = marked.filter("starts IS NOT NULL").select(F.col("starts").alias("export"), fields.alias("position", "column_name"))
    values = (marked.withColumn("inside", F.max("starts").over(inside)).filter("starts IS NULL").join(before, "slice")
              .select(F.coalesce("inside", "before").alias("export"), fields.alias("position", "text"))
              .filter(F.col("text").isNotNull()).groupBy("export", "position", "text").agg(F.count(F.lit(1)).alias("n")))
    found = (values.groupBy("export", "position").agg(*fitting_counts(), F.sum("n").alias("n"))
             .withColumn("data_type", narrowest_type()))
    expected = found.groupBy("position").agg(F.min_by("data_type", "export").alias("expected_type"))
    fitting = F.coalesce(*(F.when(F.col("expected_type") == name, F.col(f"n_{name}")) for name in ("integer", "long", "double")),
                         F.col("n"))
    return (columns.join(found, ["export", "position"], "left").join(expected, "position", "left")
            .select("export", "position", "column_name", "data_type", "expected_type",
                    F.coalesce(F.col("n") - fitting, F.lit(0)).alias("n_misfits")))


def expected_schema(drift: DataFrame) -> T.StructType:
    """The columns of an export with their expected types, for later loads; columns without values are text."""
    kinds = {"integer": T.IntegerType(), "long": T.LongType(), "double": T.DoubleType()}
    # One row per column.
    rows = drift.groupBy("position").agg(F.first("column_name").alias("name"), F.first("expected_type").alias("kind"))
    return T.StructType([T.StructField(row.name, kinds.get(row.kind, T.StringType())) for row in rows.orderBy("position").collect()])


def licence_column_types(lines: DataFrame, order: str = "line_id") -> DataFrame:
    """What each column of the export holds: position, column_name, data_type, n_missing, n_distinct.

    data_type is the narrowest of integer, long, double and string that fits
    all values, read from all lines. Fields beyond the header's are ignored,
    absent and empty ones are missing. Values are counted per column first,
    so each distinct one is tested once.
    """
    header = first_line(lines, "value", order).select(
        F.posexplode(split_quoted(strip_trailing_cr("value"))).alias("position", "column_name"))
    records = drop_header(lines, "value", order)
    values = (records.select(F.posexplode(split_quoted(strip_trailing_cr("value"))).alias("position", "text"))
              .filter(F.col("text").isNotNull()).groupBy("position", "text").agg(F.count(F.lit(1)).alias("n")))
    columns = values.groupBy("position").agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("n_distinct"), *fitting_counts())
    n_records = records.agg(F.count(F.lit(1))).scalar()
    return header.join(columns, "position", "left").select(
        "position", "column_name", narrowest_type().alias("data_type"),
        (n_records - F.coalesce("n", F.lit(0))).alias("n_missing"),
        F.coalesce("n_distinct", F.lit(0)).cast("long").alias("n_distinct"))


DEPARTMENT_ROW_COUNTS_QUERY = """
SELECT departement, COUNT(*) AS n_rows FROM {view} GROUP BY departement
"""


def department_row_counts(spark: SparkSession, records: DataFrame,
                          view: str = "licences") -> DataFrame:
    """Records per department, through a named view queried in SQL."""
    return sql_over_views(spark, {view: records}, DEPARTMENT_ROW_COUNTS_QUERY.format(view=view))


# DuckDB statements over a view ``licence_lines``. Fields are matched one by
# one: a quoted field (doubled quotes inside) or a bare run without ';'.
_DUCK_RECORDS = """
records AS (
  SELECT line_id, value, len(f) AS n_fields,
         f[2] AS commune, f[3] AS departement, f[4] AS region, f[8] AS code, f[9] AS federation,
         CASE WHEN regexp_full_match(f[18], '[0-9]+') THEN TRY_CAST(f[18] AS BIGINT) END AS total
  FROM (
    SELECT line_id, value, list_transform(
             regexp_extract_all(regexp_replace(value, '\\r$', ''),
                                '(?:^|;)("(?:[^"]|"")*"|[^;]*)', 1),
             lambda x: nullif(CASE WHEN starts_with(x, '"') THEN replace(x[2:-2], '""', '"')
                                   ELSE x END, '')) AS f
    FROM licence_lines
    WHERE value <> (SELECT arg_min(value, line_id) FROM licence_lines)
  )
)"""

LICENCE_RECORDS_SQL = f"""
WITH {_DUCK_RECORDS}
SELECT line_id, commune, departement, code, federation, total FROM records
"""

LICENCE_REJECTED_LINES_SQL = f"""
WITH {_DUCK_RECORDS}
SELECT line_id, value,
       CASE WHEN n_fields < 18 THEN 'missing_fields' ELSE 'bad_total' END AS reason
FROM records WHERE total IS NULL
"""

FEDERATION_TOTALS_BY_CODE_SQL = f"""
WITH {_DUCK_RECORDS}
SELECT code, min(federation) AS federation, sum(total)::BIGINT AS total FROM records
GROUP BY code ORDER BY total DESC NULLS LAST, code ASC NULLS FIRST
"""

FEDERATION_TOTALS_SQL = f"""
WITH {_DUCK_RECORDS}
SELECT code, federation, sum(total)::BIGINT AS total FROM records GROUP BY code, federation
ORDER BY total DESC NULLS LAST, code ASC NULLS FIRST, federation ASC NULLS FIRST
"""

FEDERATION_TOTALS_TOP10_SQL = f"""
WITH {_DUCK_RECORDS}
SELECT CAST(row_number() OVER (ORDER BY total DESC NULLS LAST, code ASC NULLS FIRST,
                                        federation ASC NULLS FIRST) AS INTEGER) AS rank,
       code, federation, total
FROM (SELECT code, federation, sum(total)::BIGINT AS total FROM records GROUP BY code, federation)
ORDER BY rank LIMIT 10
"""

LICENCE_DISTRIBUTION_SQL = f"""
WITH {_DUCK_RECORDS},
per_dept AS (
  SELECT departement, count(*)::BIGINT AS n_rows, sum(total)::BIGINT AS total FROM records
  WHERE federation = 'Football' GROUP BY departement
)
SELECT departement, n_rows, total,
       CASE WHEN sum(total) OVER () = 0 THEN NULL
            ELSE 100.0::DOUBLE * total / (sum(total) OVER ())::DOUBLE END AS pct
FROM per_dept ORDER BY pct DESC NULLS LAST, departement ASC NULLS FIRST
"""

DEPARTMENT_ROW_COUNTS_SQL = f"""
WITH {_DUCK_RECORDS}
SELECT departement, count(*)::BIGINT AS n_rows FROM records GROUP BY departement
"""

FEDERATION_DEPARTMENT_SHARES_SQL = f"""
WITH {_DUCK_RECORDS},
pairs AS (
  SELECT federation, departement, sum(total)::BIGINT AS total FROM records
  GROUP BY federation, departement
)
SELECT federation, departement, total,
       CASE WHEN sum(total) OVER (PARTITION BY federation) = 0 THEN NULL
            ELSE 100.0::DOUBLE * total / (sum(total) OVER (PARTITION BY federation))::DOUBLE
       END AS pct
FROM pairs
"""

FEDERATION_CODE_NAME_CONFLICTS_SQL = f"""
WITH {_DUCK_RECORDS}
SELECT code, list_sort(list(DISTINCT federation)) AS names,
       count(DISTINCT federation)::INTEGER AS n_names
FROM records WHERE code IS NOT NULL AND federation IS NOT NULL
GROUP BY code HAVING count(DISTINCT federation) >= 2
"""

REGION_LICENCE_TOTALS_SQL = f"""
WITH {_DUCK_RECORDS}
SELECT region, federation, count(*)::BIGINT AS n_rows, sum(total)::BIGINT AS total
FROM records GROUP BY region, federation
"""

FEDERATION_AGE_BAND_TOTALS_SQL = """
WITH parsed AS (
  SELECT line_id, list_transform(
           regexp_extract_all(regexp_replace(value, '\\r$', ''), '(?:^|;)("(?:[^"]|"")*"|[^;]*)', 1),
           lambda x: nullif(CASE WHEN starts_with(x, '"') THEN replace(x[2:-2], '""', '"')
                                 ELSE x END, '')) AS f,
         value
  FROM licence_lines
), head AS (
  SELECT f FROM parsed WHERE line_id = (SELECT min(line_id) FROM licence_lines)
), body AS (
  SELECT f FROM parsed WHERE value <> (SELECT arg_min(value, line_id) FROM licence_lines)
)
SELECT b.f[9] AS federation, h.f[i + 1] AS band,
       sum(CASE WHEN regexp_full_match(b.f[i + 1], '[0-9]+') THEN TRY_CAST(b.f[i + 1] AS BIGINT) END)::BIGINT
         AS total
FROM body b, head h, range(9, 17) r(i)
GROUP BY 1, 2
"""

LICENCE_EXPORT_DRIFT_SQL = r"""
WITH marked AS (
  SELECT line_id, value, value = (SELECT arg_min(value, line_id) FROM licence_lines) AS starts FROM licence_lines
),
exports AS (SELECT *, max(line_id) FILTER (starts) OVER (ORDER BY line_id) AS export FROM marked),
split AS (
  SELECT export, starts, regexp_extract_all(regexp_replace(value, '\r$', '') || ';', '("(?:[^"]|"")*"|[^;]*);', 1) AS f FROM exports
),
cells AS (
  SELECT export, starts, unnest(range(len(f))) AS position,
         unnest(list_transform(f, lambda x: CASE WHEN x LIKE '"%"' THEN replace(x[2:-2], '""', '"') ELSE x END)) AS text FROM split
),
header AS (SELECT export, position, text AS column_name FROM cells WHERE starts),
typed AS (
  SELECT *, regexp_full_match(text, '-?[0-9]+') AND TRY_CAST(text AS INTEGER) IS NOT NULL AS i,
         regexp_full_match(text, '-?[0-9]+') AND TRY_CAST(text AS BIGINT) IS NOT NULL AS l,
         regexp_full_match(text, '-?[0-9]+(\.[0-9]+)?') AS d
  FROM cells WHERE NOT starts AND text <> ''
),
found AS (
  SELECT export, position, CASE WHEN bool_and(i) THEN 'integer' WHEN bool_and(l) THEN 'long' WHEN bool_and(d) THEN 'double'
         ELSE 'string' END AS data_type, count(*) AS n, count(*) FILTER (i) AS integer, count(*) FILTER (l) AS long,
         count(*) FILTER (d) AS double
  FROM typed GROUP BY export, position
),
expected AS (SELECT position, arg_min(data_type, export) AS expected_type FROM found GROUP BY position)
SELECT export, position::INTEGER AS position, column_name, data_type, expected_type,
       coalesce(n - CASE expected_type WHEN 'integer' THEN integer WHEN 'long' THEN long WHEN 'double' THEN double ELSE n END, 0)::BIGINT AS n_misfits
FROM header LEFT JOIN found USING (export, position) LEFT JOIN expected USING (position)
"""

LICENCE_REGISTER_SQL = r"""
WITH lines AS (
  SELECT regexp_replace(value, '\r$', '') AS line, min(line_id) AS line_id, count(*)::BIGINT AS n_copies FROM licence_lines
  WHERE value <> (SELECT arg_min(value, line_id) FROM licence_lines) GROUP BY 1
),
records AS (
  SELECT line_id, n_copies, list_transform(regexp_extract_all(line || ';', '("(?:[^"]|"")*"|[^;]*);', 1),
           lambda x: nullif(CASE WHEN x LIKE '"%"' THEN replace(x[2:-2], '""', '"') ELSE x END, '')) AS f
  FROM lines
),
counted AS (
  SELECT *, list_transform(f[10:18], lambda x: CASE WHEN regexp_full_match(x, '[0-9]{1,18}') THEN x::BIGINT END) AS c FROM records
),
totals AS (
  SELECT *, CASE WHEN len(list_filter(c[:8], lambda x: x IS NOT NULL)) = 8 THEN list_sum(c[:8])::BIGINT END AS bands, c[9] AS stated
  FROM counted
)
SELECT line_id, n_copies, f[1] AS commune_code, f[3] AS departement, f[8] AS code, f[9] AS federation, coalesce(stated, bands) AS total,
       CASE WHEN len(f) < 18 THEN 'fields' WHEN coalesce(stated, bands) IS NULL THEN 'total' WHEN bands <> stated THEN 'bands' END AS problem
FROM totals
"""
