"""Counters kept in each browser's local storage, and their import.

The stored table has one row per ``(store_id, key)``; values are strings as the
browser stored them.  Grouping is by ``store_id``, which spreads evenly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandlens.functions import expressions as X


def read_counters(counters: DataFrame) -> DataFrame:
    """One row per store with both counters as integers; missing, NULL or '' is 0.

    Each stored value is parsed on its own row first, so the aggregate per store
    only combines numbers and flags (a hash aggregate with a map-side combine);
    a present value that does not parse makes that counter NULL.
    """
    number = X.stored_count("value")
    cols = []
    for key, name in ((X.BUY_COUNTER_KEY, "buy_clicks"), (X.EMAIL_COUNTER_KEY, "email_submissions")):
        mine = F.col("key") == key
        cols += [F.max(F.when(mine, number)).alias(f"_{name}"),
                 F.max(mine & number.isNull()).alias(f"_{name}_bad")]
    per_store = counters.groupBy("store_id").agg(*cols)
    zero = F.lit(0).cast("long")
    return per_store.select("store_id", *[
        F.when(F.coalesce(F.col(f"_{n}_bad"), F.lit(False)), F.lit(None).cast("long"))
         .otherwise(F.coalesce(F.col(f"_{n}"), zero)).alias(n)
        for n in ("buy_clicks", "email_submissions")])


def init_counters(stores: DataFrame, counters: DataFrame) -> DataFrame:
    """Every store's counters after setting missing or empty ones to '0'.

    Stores are those in ``stores`` or in ``counters``.  Other values and other
    keys pass through; applying it to its own output changes nothing.  One
    shuffle: stored rows and the two required keys of every store are grouped
    by ``(store_id, key)``, where a stored row wins over a required placeholder.
    """
    keys = F.array(*[F.lit(k) for k in X.COUNTER_KEYS])
    stored = counters.select("store_id", "key", "value", F.lit(1).alias("_stored"))
    required = (stores.select("store_id").unionByName(counters.select("store_id"))
                .select("store_id", F.explode(keys).alias("key"),
                        F.lit(None).cast("string").alias("value"), F.lit(0).alias("_stored")))
    merged = stored.unionByName(required).groupBy("store_id", "key").agg(
        F.max_by("value", "_stored").alias("value"))
    fill = F.col("key").isin(*X.COUNTER_KEYS) & (F.col("value").isNull() | (F.col("value") == ""))
    return merged.select("store_id", "key", F.when(fill, F.lit("0")).otherwise(F.col("value")).alias("value"))


def counter_parse_failures(counters: DataFrame) -> DataFrame:
    """Stored click and submission counters that are present but not a number."""
    v = F.col("value")
    bad = (F.col("key").isin(*X.COUNTER_KEYS) & v.isNotNull() & (v != "")
           & X.parse_leading_integer(v).isNull())
    return counters.where(bad).select("store_id", "key", "value")


def counter_totals(counters: DataFrame) -> DataFrame:
    """One overall tile: stores, summed clicks and submissions, and unreadable values."""
    per_store = read_counters(counters)
    return per_store.agg(
        F.count(F.lit(1)).alias("stores"),
        F.sum(F.col("buy_clicks").cast("decimal(38,0)")).alias("buy_clicks"),
        F.sum(F.col("email_submissions").cast("decimal(38,0)")).alias("email_submissions"),
        (X.count_where(F.col("buy_clicks").isNull())
         + X.count_where(F.col("email_submissions").isNull())).alias("unreadable"))


def orphan_counter_stores(stores: DataFrame, counters: DataFrame) -> DataFrame:
    """Stores that have counters but are missing from ``stores``, with their number of rows.

    Counters are first reduced to one row per store, so the anti join compares
    two tables of store ids partitioned the same way.
    """
    per_store = counters.groupBy("store_id").agg(F.count(F.lit(1)).alias("keys"))
    return per_store.join(stores.select("store_id"), "store_id", "left_anti")


# Expected results as SQL (DuckDB, over views named after the feeds): what the
# queries above return; the tests compare the operators with them.

def leading_integer_sql(column: str) -> str:
    """DuckDB expression for the leading integer of a stored value (NULL when none or out of range)."""
    ws = "[\\t\\n\\v\\f\\r ]*"
    sign = f"CASE WHEN regexp_extract({column}, '^{ws}([+-]?)', 1) = '-' THEN -1 ELSE 1 END"
    hexd = f"regexp_extract({column}, '^{ws}[+-]?0[xX]([0-9a-fA-F]*)', 1)"
    decd = f"regexp_extract({column}, '^{ws}[+-]?([0-9]*)', 1)"
    hexv = (f"CASE WHEN length(ltrim({hexd}, '0')) > 16 THEN NULL WHEN {hexd} = '' THEN NULL "
            f"WHEN ltrim({hexd}, '0') = '' THEN 0::HUGEINT "
            f"ELSE TRY_CAST(('0x' || ltrim({hexd}, '0')) AS UBIGINT)::HUGEINT END")
    decv = f"CASE WHEN {decd} = '' THEN NULL ELSE TRY_CAST(ltrim({decd}, '0') || '0' AS HUGEINT) // 10 END"
    raw = (f"(CASE WHEN regexp_matches({column}, '^{ws}[+-]?0[xX]') THEN {hexv} ELSE {decv} END) * {sign}")
    return (f"CASE WHEN {raw} BETWEEN -9223372036854775808 AND 9223372036854775807 "
            f"THEN ({raw})::BIGINT END")


def _stored_count_sql(column: str) -> str:
    return f"CASE WHEN {column} IS NULL OR {column} = '' THEN 0 ELSE {leading_integer_sql(column)} END"


READ_COUNTERS_SQL = f"""
WITH s AS (
  SELECT store_id,
         max(value) FILTER (WHERE key = 'buyClicksCount') AS b,
         max(value) FILTER (WHERE key = 'emailSubmissionsCount') AS e
  FROM counters GROUP BY store_id)
SELECT store_id, {_stored_count_sql('b')} AS buy_clicks, {_stored_count_sql('e')} AS email_submissions FROM s
"""

INIT_COUNTERS_SQL = """
WITH st AS (SELECT store_id FROM stores UNION SELECT store_id FROM counters),
req AS (SELECT store_id, unnest(['buyClicksCount', 'emailSubmissionsCount']) AS key FROM st),
filled AS (
  SELECT req.store_id, req.key, CASE WHEN c.value IS NULL OR c.value = '' THEN '0' ELSE c.value END AS value
  FROM req LEFT JOIN counters c ON c.store_id = req.store_id AND c.key = req.key)
SELECT * FROM filled
UNION ALL
SELECT store_id, key, value FROM counters WHERE key NOT IN ('buyClicksCount', 'emailSubmissionsCount')
"""

COUNTER_PARSE_FAILURES_SQL = f"""
SELECT store_id, key, value FROM counters
WHERE key IN ('buyClicksCount', 'emailSubmissionsCount') AND value IS NOT NULL AND value <> ''
  AND ({leading_integer_sql('value')}) IS NULL
"""

COUNTER_TOTALS_SQL = f"""
WITH r AS ({READ_COUNTERS_SQL})
SELECT count(*) AS stores, CAST(sum(buy_clicks) AS DECIMAL(38, 0)) AS buy_clicks,
       CAST(sum(email_submissions) AS DECIMAL(38, 0)) AS email_submissions,
       count(*) FILTER (WHERE buy_clicks IS NULL) + count(*) FILTER (WHERE email_submissions IS NULL) AS unreadable
FROM r
"""

ORPHAN_COUNTER_STORES_SQL = """
SELECT store_id, count(*) AS keys FROM counters
WHERE store_id NOT IN (SELECT store_id FROM stores) GROUP BY store_id
"""
