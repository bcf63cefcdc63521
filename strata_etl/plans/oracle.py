"""Reference SQL for the named jobs, for cross-checking results in DuckDB.

Each statement reads the input tables registered as views under their names
(``order_feed``, ``order_landing``, ``customer_feed``, ``run_events``,
``orders``, ``customer``) and states, independently of the DataFrame code and
by brute force (window ranking, correlated subqueries), what a job returns.
Jobs whose output carries a processing-time column are stated without that
column in :data:`ORACLE_SQL_WITHOUT_CLOCK`.
"""

from __future__ import annotations

IMAGE = "c_name, c_address, c_nationkey, c_phone, c_acctbal, c_mktsegment, c_comment"
IMAGE_DESC = ", ".join(f"{c} DESC NULLS LAST" for c in IMAGE.split(", "))
ORDER_COLS = (
    "o_orderkey, o_custkey, o_orderstatus, o_totalprice, o_orderdate, o_orderpriority, "
    "o_clerk, o_shippriority, o_comment"
)
STATUS_OK = "coalesce(o_orderstatus IN ('O','F','P'), false)"
PRICE_OK = "coalesce(o_totalprice > 0, false)"

# Accepted versions of the type 2 dimension (no delete predicate), ties collapsed.
SCD2_CTE = f"""
scd2_acc AS (
  SELECT * FROM customer_feed WHERE c_custkey IS NOT NULL AND _src_insert_dt IS NOT NULL
),
scd2_v AS (
  SELECT *, row_number() OVER (PARTITION BY c_custkey, _src_insert_dt ORDER BY {IMAGE_DESC}) AS rn
  FROM scd2_acc
),
scd2 AS (
  SELECT c_custkey, {IMAGE}, _src_insert_dt AS __START_AT,
         lead(_src_insert_dt) OVER (PARTITION BY c_custkey ORDER BY _src_insert_dt) AS __END_AT
  FROM scd2_v WHERE rn = 1
)"""

CUSTOMER_SCD1_SQL = f"""
WITH acc AS (
  SELECT * FROM customer_feed
  WHERE _src_insert_dt IS NOT NULL AND c_custkey IS NOT NULL AND _src_action IS DISTINCT FROM 'T'
),
mark AS (
  SELECT max(_src_insert_dt) AS t FROM customer_feed
  WHERE _src_action = 'T' AND _src_insert_dt IS NOT NULL
),
ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY c_custkey
    ORDER BY _src_insert_dt DESC, coalesce(_src_action = 'D', false) DESC, {IMAGE_DESC},
             _src_action DESC NULLS LAST) AS rn
  FROM acc
)
SELECT c_custkey, {IMAGE}, _src_action, _src_insert_dt
FROM ranked, mark
WHERE rn = 1 AND NOT coalesce(_src_action = 'D', false) AND (mark.t IS NULL OR _src_insert_dt > mark.t)
"""

CUSTOMER_SCD1_UPSERTS_ONLY_SQL = f"""
WITH ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY c_custkey ORDER BY _src_insert_dt DESC, {IMAGE_DESC}, _src_action DESC NULLS LAST) AS rn
  FROM customer_feed WHERE c_custkey IS NOT NULL AND _src_insert_dt IS NOT NULL
)
SELECT c_custkey, {IMAGE}, _src_action, _src_insert_dt FROM ranked WHERE rn = 1
"""

CUSTOMER_SCD2_SQL = f"WITH {SCD2_CTE} SELECT * FROM scd2"

CUSTOMER_SCD2_WITH_DELETES_SQL = f"""
WITH v AS (
  SELECT *, coalesce(_src_action = 'D', false) AS is_del,
         row_number() OVER (PARTITION BY c_custkey, _src_insert_dt
                            ORDER BY coalesce(_src_action = 'D', false) DESC, {IMAGE_DESC},
                                     _src_action DESC NULLS LAST) AS rn
  FROM customer_feed WHERE c_custkey IS NOT NULL AND _src_insert_dt IS NOT NULL
),
h AS (
  SELECT *, lead(_src_insert_dt) OVER (PARTITION BY c_custkey ORDER BY _src_insert_dt) AS nxt
  FROM v WHERE rn = 1
)
SELECT c_custkey, {IMAGE}, _src_insert_dt AS __START_AT, nxt AS __END_AT FROM h WHERE NOT is_del
"""

SCD2_CURRENT_VERSIONS_SQL = f"WITH {SCD2_CTE} SELECT * FROM scd2 WHERE __END_AT IS NULL"

SCD2_KEY_HISTORY_SQL = f"WITH {SCD2_CTE} SELECT * FROM scd2 WHERE c_custkey = 7 ORDER BY __START_AT"

SCD2_AS_OF_SNAPSHOT_SQL = f"""
WITH {SCD2_CTE}
SELECT * FROM scd2
WHERE __START_AT <= TIMESTAMPTZ '2024-03-08 12:00:00+00'
  AND (__END_AT IS NULL OR TIMESTAMPTZ '2024-03-08 12:00:00+00' < __END_AT)
"""

CDC_REJECTED_CHANGES_SQL = """
SELECT *, CASE WHEN c_custkey IS NULL AND _src_action IS DISTINCT FROM 'T' THEN 'null_key'
               ELSE 'null_sequence' END AS reason
FROM customer_feed
WHERE (c_custkey IS NULL AND _src_action IS DISTINCT FROM 'T') OR _src_insert_dt IS NULL
"""

CDC_SEQUENCE_TIES_SQL = f"""
SELECT c_custkey, _src_insert_dt, count(*) AS n_rows,
       count(DISTINCT row({IMAGE}, _src_action)) AS n_images,
       bool_or(coalesce(_src_action = 'D', false)) AS has_delete
FROM customer_feed
WHERE c_custkey IS NOT NULL AND _src_insert_dt IS NOT NULL
GROUP BY c_custkey, _src_insert_dt
HAVING count(*) >= 2
"""

LATE_CHANGES_SQL = """
WITH acc AS (
  SELECT * FROM customer_feed WHERE c_custkey IS NOT NULL AND _src_insert_dt IS NOT NULL
),
seen AS (
  SELECT r.c_custkey, r._src_action, r._src_insert_dt, r._ingested_at,
         (SELECT max(o._src_insert_dt) FROM acc o
          WHERE o.c_custkey = r.c_custkey AND o._ingested_at < r._ingested_at) AS newest_seen
  FROM acc r
)
SELECT * FROM seen WHERE newest_seen > _src_insert_dt
"""

CUSTOMER_RULE_COUNTS_SQL = """
SELECT 'customer_bronze_vw' AS dataset, 'Valid Market Segment' AS expectation,
       count(*) FILTER (WHERE c_mktsegment IS NOT NULL) AS passed_records,
       count(*) FILTER (WHERE c_mktsegment IS NULL) AS failed_records
FROM customer_feed
"""

SCD_CONSISTENCY_CHECK_SQL = f"""
WITH scd1 AS ({CUSTOMER_SCD1_SQL}),
{SCD2_CTE},
cur AS (SELECT * FROM scd2 WHERE __END_AT IS NULL)
SELECT coalesce(a.c_custkey, b.c_custkey) AS c_custkey,
       CASE WHEN b.c_custkey IS NULL THEN 'only_scd1'
            WHEN a.c_custkey IS NULL THEN 'only_scd2_open'
            ELSE 'different_image' END AS reason
FROM scd1 a FULL OUTER JOIN cur b ON a.c_custkey = b.c_custkey
WHERE a.c_custkey IS NULL OR b.c_custkey IS NULL
   OR row(a.c_name, a.c_address, a.c_nationkey, a.c_phone, a.c_acctbal, a.c_mktsegment, a.c_comment)
      IS DISTINCT FROM
      row(b.c_name, b.c_address, b.c_nationkey, b.c_phone, b.c_acctbal, b.c_mktsegment, b.c_comment)
"""

CUSTOMER_KEY_TRACE_SQL = f"""
WITH scd1 AS ({CUSTOMER_SCD1_SQL}),
{SCD2_CTE}
SELECT 'customer_feed' AS layer, (SELECT count(*) FROM customer_feed WHERE c_custkey = 7) AS rows
UNION ALL SELECT 'customer_scd1', (SELECT count(*) FROM scd1 WHERE c_custkey = 7)
UNION ALL SELECT 'customer_scd2', (SELECT count(*) FROM scd2 WHERE c_custkey = 7)
UNION ALL SELECT 'customer_scd2_open', (SELECT count(*) FROM scd2 WHERE c_custkey = 7 AND __END_AT IS NULL)
"""

DIMENSION_COUNTS_PER_LOAD_SQL = f"""
WITH days AS (
  SELECT DISTINCT CAST(timezone('UTC', _ingested_at) AS DATE) AS load_date FROM customer_feed
),
f AS (
  SELECT d.load_date, c.* FROM days d JOIN customer_feed c
    ON CAST(timezone('UTC', c._ingested_at) AS DATE) <= d.load_date
),
acc2 AS (SELECT * FROM f WHERE c_custkey IS NOT NULL AND _src_insert_dt IS NOT NULL),
pairs AS (
  SELECT load_date, c_custkey, _src_insert_dt, bool_or(coalesce(_src_action = 'D', false)) AS has_del
  FROM acc2 GROUP BY load_date, c_custkey, _src_insert_dt
),
pairs_ranked AS (
  SELECT *, lead(_src_insert_dt) OVER (PARTITION BY load_date, c_custkey ORDER BY _src_insert_dt) AS nxt
  FROM pairs
),
mark AS (
  SELECT d.load_date, max(f._src_insert_dt) AS t FROM days d LEFT JOIN f
    ON f.load_date = d.load_date AND f._src_action = 'T' AND f._src_insert_dt IS NOT NULL
  GROUP BY d.load_date
),
s1_pairs AS (
  SELECT load_date, c_custkey, _src_insert_dt, bool_or(coalesce(_src_action = 'D', false)) AS has_del
  FROM acc2 WHERE _src_action IS DISTINCT FROM 'T' GROUP BY load_date, c_custkey, _src_insert_dt
),
s1 AS (
  SELECT *, row_number() OVER (PARTITION BY load_date, c_custkey ORDER BY _src_insert_dt DESC) AS rn
  FROM s1_pairs
),
scd1 AS (
  SELECT s1.load_date, count(*) AS n FROM s1 JOIN mark USING (load_date)
  WHERE rn = 1 AND NOT has_del AND (mark.t IS NULL OR s1._src_insert_dt > mark.t)
  GROUP BY s1.load_date
),
scd2 AS (
  SELECT load_date, count(*) AS rows_, count(*) FILTER (WHERE nxt IS NULL) AS open_,
         count(*) FILTER (WHERE NOT has_del) AS del_rows,
         count(*) FILTER (WHERE nxt IS NULL AND NOT has_del) AS del_open
  FROM pairs_ranked GROUP BY load_date
)
SELECT d.load_date, coalesce(scd1.n, 0) AS scd1_rows, coalesce(rows_, 0) AS scd2_rows,
       coalesce(open_, 0) AS scd2_open_rows, coalesce(del_rows, 0) AS scd2_delete_rows,
       coalesce(del_open, 0) AS scd2_delete_open_rows
FROM days d LEFT JOIN scd1 USING (load_date) LEFT JOIN scd2 USING (load_date)
ORDER BY d.load_date
"""

# ---------------------------------------------------------------- landing files

LANDING_CTE = f"""
csv_files AS (
  SELECT file_path, arrived_at, body,
         list_transform(string_split(regexp_replace(split_part(body, chr(10), 1), '\\r$', ''), ','),
                        lambda x: trim(x)) AS header
  FROM order_landing WHERE file_path LIKE '%.csv'
),
exploded AS (
  SELECT file_path, arrived_at, header,
         unnest(string_split(body, chr(10))) AS text,
         unnest(range(1, len(string_split(body, chr(10))) + 1)) AS line_number
  FROM csv_files
),
data_lines AS (
  SELECT file_path, arrived_at, header, CAST(line_number AS INTEGER) AS line_number,
         regexp_replace(text, '\\r$', '') AS raw_line
  FROM exploded WHERE line_number > 1 AND regexp_replace(text, '\\r$', '') <> ''
),
split_lines AS (
  SELECT *, list_transform(regexp_extract_all(raw_line || ',', '("[^"]*"|[^,]*),', 1),
              lambda f: CASE WHEN length(f) >= 2 AND starts_with(f, '"') AND ends_with(f, '"')
                        THEN substring(f, 2, length(f) - 2) ELSE f END) AS fields
  FROM data_lines
),
texts AS (
  SELECT *,
    {', '.join(
        f"nullif(CASE WHEN coalesce(list_position(header, '{c}'), 0) > 0 "
        f"THEN fields[list_position(header, '{c}')] END, '') AS t_{c}"
        for c in ORDER_COLS.split(', ')
    )}
  FROM split_lines
),
files_bronze AS (
  SELECT
    CASE WHEN regexp_full_match(t_o_orderkey, '[+-]?[0-9]+') THEN TRY_CAST(t_o_orderkey AS BIGINT) END AS o_orderkey,
    CASE WHEN regexp_full_match(t_o_custkey, '[+-]?[0-9]+') THEN TRY_CAST(t_o_custkey AS BIGINT) END AS o_custkey,
    t_o_orderstatus AS o_orderstatus,
    CASE WHEN regexp_full_match(t_o_totalprice, '[+-]?[0-9]+(\\.[0-9]{{1,2}})?')
         THEN TRY_CAST(t_o_totalprice AS DECIMAL(18,2)) END AS o_totalprice,
    CASE WHEN regexp_full_match(t_o_orderdate, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
         THEN TRY_CAST(t_o_orderdate AS DATE) END AS o_orderdate,
    t_o_orderpriority AS o_orderpriority,
    t_o_clerk AS o_clerk,
    CASE WHEN regexp_full_match(t_o_shippriority, '[+-]?[0-9]+') THEN TRY_CAST(t_o_shippriority AS INTEGER) END AS o_shippriority,
    t_o_comment AS o_comment,
    arrived_at AS _ingested_at,
    file_path AS _source_file
  FROM texts
)"""

ORDERS_FILES_BRONZE_SQL = f"WITH {LANDING_CTE} SELECT * FROM files_bronze"

LANDING_BAD_RECORDS_SQL = f"""
WITH {LANDING_CTE},
checked AS (
  SELECT file_path, line_number, raw_line, len(fields) AS nf, len(header) AS nh,
    (t_o_orderkey IS NOT NULL AND NOT coalesce(regexp_full_match(t_o_orderkey, '[+-]?[0-9]+') AND TRY_CAST(t_o_orderkey AS BIGINT) IS NOT NULL, false))
    OR (t_o_custkey IS NOT NULL AND NOT coalesce(regexp_full_match(t_o_custkey, '[+-]?[0-9]+') AND TRY_CAST(t_o_custkey AS BIGINT) IS NOT NULL, false))
    OR (t_o_totalprice IS NOT NULL AND NOT coalesce(regexp_full_match(t_o_totalprice, '[+-]?[0-9]+(\\.[0-9]{{1,2}})?') AND TRY_CAST(t_o_totalprice AS DECIMAL(18,2)) IS NOT NULL, false))
    OR (t_o_orderdate IS NOT NULL AND NOT coalesce(regexp_full_match(t_o_orderdate, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND TRY_CAST(t_o_orderdate AS DATE) IS NOT NULL, false))
    OR (t_o_shippriority IS NOT NULL AND NOT coalesce(regexp_full_match(t_o_shippriority, '[+-]?[0-9]+') AND TRY_CAST(t_o_shippriority AS INTEGER) IS NOT NULL, false))
    AS bad_value
  FROM texts
),
probs AS (
  SELECT file_path AS _source_file, line_number,
         list_filter([CASE WHEN nf > nh THEN 'extra_fields' END,
                      CASE WHEN nf < nh THEN 'missing_fields' END,
                      CASE WHEN bad_value THEN 'unparsable_value' END], lambda x: x IS NOT NULL) AS problems,
         raw_line
  FROM checked
)
SELECT * FROM probs WHERE len(problems) > 0
"""

EXPECTED_HEADER_LIST = (
    "['o_orderkey','o_custkey','o_orderstatus','o_totalprice','o_orderdate',"
    "'o_orderpriority','o_clerk','o_shippriority','o_comment']"
)

LANDING_HEADER_DRIFT_SQL = f"""
WITH {LANDING_CTE}
SELECT file_path, arrived_at,
       list_filter(header, lambda x: NOT list_contains({EXPECTED_HEADER_LIST}, x)) AS extra_columns,
       list_filter({EXPECTED_HEADER_LIST}, lambda x: NOT list_contains(header, x)) AS missing_columns,
       list_filter(header, lambda x: list_contains({EXPECTED_HEADER_LIST}, x))
         <> list_filter({EXPECTED_HEADER_LIST}, lambda x: list_contains(header, x)) AS reordered
FROM csv_files
WHERE header <> {EXPECTED_HEADER_LIST}
"""

LANDING_FILE_REPORT_SQL = f"""
WITH lines AS (
  SELECT file_path, arrived_at, body, file_path LIKE '%.csv' AS is_read,
         string_split(body, chr(10)) AS ls
  FROM order_landing
)
SELECT file_path, arrived_at, is_read AS read,
       CASE WHEN is_read THEN CAST(len(list_filter(ls[2:], lambda x: regexp_replace(x, '\\r$', '') <> '')) AS BIGINT)
            ELSE 0 END AS data_lines,
       CASE WHEN is_read THEN
         list_transform(string_split(regexp_replace(ls[1], '\\r$', ''), ','), lambda x: trim(x)) = {EXPECTED_HEADER_LIST}
       END AS header_ok
FROM lines
"""

# ---------------------------------------------------------------- orders layers


def layers_cte(arrived: str | None = None) -> str:
    """CTEs of every order layer, over the inputs whose arrival ``{at}`` fits a condition."""
    if arrived is None:
        feed, landing, cust = "order_feed", "order_landing", "customer_feed"
        pre = ""
    else:
        pre = f"""
feed_c AS (SELECT * FROM order_feed WHERE {arrived.format(at='_ingested_at')}),
landing_c AS (SELECT * FROM order_landing WHERE {arrived.format(at='arrived_at')}),
cust_c AS (SELECT * FROM customer_feed WHERE {arrived.format(at='_ingested_at')}),"""
        feed, landing, cust = "feed_c", "landing_c", "cust_c"
    landing_cte = LANDING_CTE.replace("FROM order_landing", f"FROM {landing}")
    scd2_cte = SCD2_CTE.replace("FROM customer_feed", f"FROM {cust}")
    return f"""{pre}
{landing_cte},
{scd2_cte},
bronze AS (SELECT * FROM {feed} WHERE {STATUS_OK} AND {PRICE_OK}),
union_bronze AS (
  SELECT {ORDER_COLS}, _ingested_at, CAST(NULL AS VARCHAR) AS _source_file FROM bronze
  UNION ALL SELECT {ORDER_COLS}, _ingested_at, _source_file FROM files_bronze
),
flagged AS (SELECT *, NOT ({STATUS_OK} AND {PRICE_OK}) AS _is_quarantined FROM union_bronze),
valid AS (SELECT * FROM flagged WHERE NOT _is_quarantined),
quarantined AS (SELECT * FROM flagged WHERE _is_quarantined),
cur AS (SELECT * FROM scd2 WHERE __END_AT IS NULL),
silver AS (SELECT v.*, c.* FROM valid v LEFT JOIN cur c ON v.o_custkey = c.c_custkey),
gold AS (
  SELECT c_mktsegment, count(o_orderkey) AS orders_count, CAST(sum(o_totalprice) AS DECIMAL(28,2)) AS sales_sum
  FROM silver GROUP BY c_mktsegment
)"""


ORDERS_BRONZE_SQL = f"SELECT * FROM order_feed WHERE {STATUS_OK} AND {PRICE_OK}"

DROPPED_ORDERS_WITH_REASONS_SQL = f"""
SELECT *, list_filter([CASE WHEN NOT {STATUS_OK} THEN 'Valid Order Status' END,
                       CASE WHEN NOT {PRICE_OK} THEN 'Valid Order Price' END], lambda x: x IS NOT NULL)
          AS _failed_rules
FROM order_feed WHERE NOT ({STATUS_OK} AND {PRICE_OK})
"""

ORDER_RULE_COUNTS_SQL = f"""
SELECT 'orders_bronze' AS dataset, 'Valid Order Status' AS expectation,
       count(*) FILTER (WHERE {STATUS_OK}) AS passed_records,
       count(*) FILTER (WHERE NOT {STATUS_OK}) AS failed_records FROM order_feed
UNION ALL
SELECT 'orders_bronze', 'Valid Order Price', count(*) FILTER (WHERE {PRICE_OK}),
       count(*) FILTER (WHERE NOT {PRICE_OK}) FROM order_feed
"""

ORDERS_UNION_BRONZE_SQL = f"WITH {layers_cte()} SELECT * FROM union_bronze"
ORDERS_FLAGGED_SQL = f"WITH {layers_cte()} SELECT * FROM flagged"
VALID_ORDERS_SQL = f"WITH {layers_cte()} SELECT * FROM valid"
QUARANTINED_ORDERS_SQL = f"WITH {layers_cte()} SELECT * FROM quarantined"

QUARANTINE_RULE_BREAKDOWN_SQL = f"""
WITH {layers_cte()}
SELECT _source_file,
       list_filter([CASE WHEN NOT {STATUS_OK} THEN 'Valid Order Status' END,
                    CASE WHEN NOT {PRICE_OK} THEN 'Valid Order Price' END], lambda x: x IS NOT NULL) AS failed_rules,
       count(*) AS rows
FROM quarantined GROUP BY ALL
"""

ORPHAN_ORDERS_SQL = f"""
WITH {layers_cte()}
SELECT {ORDER_COLS}, _ingested_at, _source_file FROM valid v
WHERE v.o_custkey IS NULL OR NOT EXISTS (SELECT 1 FROM cur c WHERE c.c_custkey = v.o_custkey)
"""

GOLD_BY_STATUS_AND_SEGMENT_SQL = f"""
WITH {layers_cte()}
SELECT o_orderstatus, c_mktsegment, count(o_orderkey) AS orders_count,
       CAST(sum(o_totalprice) AS DECIMAL(28,2)) AS sales_sum
FROM silver GROUP BY o_orderstatus, c_mktsegment
"""

LAYER_RECONCILIATION_SQL = f"""
WITH {layers_cte()},
s AS (SELECT o_orderstatus, count(*) AS silver_rows FROM silver GROUP BY 1),
g AS (SELECT o_orderstatus, sum(n) AS gold_orders FROM
        (SELECT o_orderstatus, c_mktsegment, count(o_orderkey) AS n FROM silver GROUP BY 1, 2) GROUP BY 1)
SELECT coalesce(s.o_orderstatus, g.o_orderstatus) AS o_orderstatus,
       CAST(coalesce(silver_rows, 0) AS BIGINT) AS silver_rows,
       CAST(coalesce(gold_orders, 0) AS BIGINT) AS gold_orders,
       CAST(coalesce(silver_rows, 0) - coalesce(gold_orders, 0) AS BIGINT) AS difference
FROM s FULL OUTER JOIN g ON s.o_orderstatus IS NOT DISTINCT FROM g.o_orderstatus
"""

ORDER_KEY_TRACE_SQL = f"""
WITH {layers_cte()},
k AS (
  SELECT o_orderkey AS k FROM order_feed WHERE o_orderkey IS NOT NULL
  GROUP BY o_orderkey ORDER BY count(*) DESC, o_orderkey ASC LIMIT 1
)
SELECT 'order_feed' AS layer, (SELECT count(*) FROM order_feed, k WHERE o_orderkey = k.k) AS rows
UNION ALL SELECT 'orders_bronze', (SELECT count(*) FROM bronze, k WHERE o_orderkey = k.k)
UNION ALL SELECT 'orders_files_bronze', (SELECT count(*) FROM files_bronze, k WHERE o_orderkey = k.k)
UNION ALL SELECT 'orders_union_bronze', (SELECT count(*) FROM union_bronze, k WHERE o_orderkey = k.k)
UNION ALL SELECT 'quarantined_orders', (SELECT count(*) FROM quarantined, k WHERE o_orderkey = k.k)
UNION ALL SELECT 'orders_silver', (SELECT count(*) FROM silver, k WHERE o_orderkey = k.k)
"""

LAYER_ROW_COUNTS_SQL = f"""
WITH {layers_cte()},
scd1 AS ({CUSTOMER_SCD1_SQL})
SELECT 'order_feed' AS layer, (SELECT count(*) FROM order_feed) AS rows
UNION ALL SELECT 'orders_bronze', (SELECT count(*) FROM bronze)
UNION ALL SELECT 'orders_files_bronze', (SELECT count(*) FROM files_bronze)
UNION ALL SELECT 'orders_union_bronze', (SELECT count(*) FROM union_bronze)
UNION ALL SELECT 'orders_flagged', (SELECT count(*) FROM flagged)
UNION ALL SELECT 'quarantined_orders', (SELECT count(*) FROM quarantined)
UNION ALL SELECT 'orders_silver', (SELECT count(*) FROM silver)
UNION ALL SELECT 'gold_by_segment', (SELECT count(*) FROM gold)
UNION ALL SELECT 'customer_feed', (SELECT count(*) FROM customer_feed)
UNION ALL SELECT 'customer_scd1', (SELECT count(*) FROM scd1)
UNION ALL SELECT 'customer_scd2', (SELECT count(*) FROM scd2)
UNION ALL SELECT 'customer_scd2_open', (SELECT count(*) FROM scd2 WHERE __END_AT IS NULL)
"""


def _gold_snapshot_sql(arrived: str | None, name: str) -> str:
    body = layers_cte(arrived)
    renamed = body
    for cte in [
        "feed_c", "landing_c", "cust_c", "csv_files", "exploded", "data_lines", "split_lines",
        "texts", "files_bronze", "scd2_acc", "scd2_v", "scd2", "bronze", "union_bronze",
        "flagged", "valid", "quarantined", "cur", "silver", "gold",
    ]:
        import re

        renamed = re.sub(rf"\b{cte}\b(?=\s+AS\s*\(|\s|,|\)|$)", f"{name}_{cte}", renamed)
    return renamed


INCREMENTAL_LOAD_CHECK_SQL = f"""
WITH {_gold_snapshot_sql("{at} <= TIMESTAMPTZ '2024-03-08 00:00:00+00'", 'b')},
{_gold_snapshot_sql(None, 'a')}
SELECT coalesce(a.c_mktsegment, b.c_mktsegment) AS c_mktsegment,
       CAST(coalesce(b.orders_count, 0) AS BIGINT) AS orders_before,
       CAST(coalesce(a.orders_count, 0) AS BIGINT) AS orders_after,
       CAST(coalesce(a.orders_count, 0) - coalesce(b.orders_count, 0) AS BIGINT) AS orders_delta,
       CAST(coalesce(b.sales_sum, 0) AS DECIMAL(28,2)) AS sales_before,
       CAST(coalesce(a.sales_sum, 0) AS DECIMAL(28,2)) AS sales_after,
       CAST(coalesce(a.sales_sum, 0) - coalesce(b.sales_sum, 0) AS DECIMAL(29,2)) AS sales_delta
FROM b_gold b FULL OUTER JOIN a_gold a ON a.c_mktsegment IS NOT DISTINCT FROM b.c_mktsegment
"""

WITHDRAW_BAD_INPUT_SQL = f"""
WITH {_gold_snapshot_sql(None, 'b')},
{_gold_snapshot_sql("({at} < TIMESTAMPTZ '2024-03-10 00:00:00+00' OR {at} >= TIMESTAMPTZ '2024-03-12 00:00:00+00')", 'a')}
SELECT coalesce(a.c_mktsegment, b.c_mktsegment) AS c_mktsegment,
       CAST(coalesce(b.orders_count, 0) AS BIGINT) AS orders_before,
       CAST(coalesce(a.orders_count, 0) AS BIGINT) AS orders_after,
       CAST(coalesce(b.sales_sum, 0) AS DECIMAL(28,2)) AS sales_before,
       CAST(coalesce(a.sales_sum, 0) AS DECIMAL(28,2)) AS sales_after
FROM b_gold b FULL OUTER JOIN a_gold a ON a.c_mktsegment IS NOT DISTINCT FROM b.c_mktsegment
"""

ORDERS_SILVER_NO_CLOCK_SQL = f"WITH {layers_cte()} SELECT * FROM silver"
GOLD_BY_SEGMENT_NO_CLOCK_SQL = f"WITH {layers_cte()} SELECT * FROM gold"
GOLD_PER_STATUS_NO_CLOCK_SQL = f"""
WITH {layers_cte()}
SELECT o_orderstatus, c_mktsegment, count(o_orderkey) AS orders_count,
       CAST(sum(o_totalprice) AS DECIMAL(28,2)) AS sales_sum
FROM silver WHERE o_orderstatus IN ('F', 'O', 'NA') GROUP BY o_orderstatus, c_mktsegment
"""

SEGMENT_RESTATEMENT_SQL = f"""
WITH {layers_cte()},
orders AS (SELECT row_number() OVER () AS id, * FROM valid),
known AS (
  SELECT o.id, c.c_mktsegment,
         row_number() OVER (PARTITION BY o.id ORDER BY c._src_insert_dt DESC, {IMAGE_DESC}) AS rn
  FROM orders o JOIN customer_feed c
    ON c.c_custkey = o.o_custkey AND c._src_insert_dt IS NOT NULL AND c._ingested_at <= o._ingested_at
),
today AS (
  SELECT c_custkey, c_mktsegment, row_number() OVER (PARTITION BY c_custkey ORDER BY _src_insert_dt DESC, {IMAGE_DESC}) AS rn
  FROM customer_feed WHERE _src_insert_dt IS NOT NULL
)
SELECT k.c_mktsegment AS reported_segment, t.c_mktsegment AS current_segment,
       count(o_orderkey) AS orders_count, CAST(sum(o_totalprice) AS DECIMAL(28,2)) AS sales_sum
FROM orders o LEFT JOIN known k ON k.id = o.id AND k.rn = 1 LEFT JOIN today t ON t.c_custkey = o.o_custkey AND t.rn = 1
GROUP BY ALL
"""

LATEST_CTE = f"""{layers_cte()},
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY o_orderkey ORDER BY _ingested_at DESC,
    {", ".join(f"{c} DESC NULLS LAST" for c in ORDER_COLS.split(", ")[1:])}, _source_file DESC NULLS LAST) AS rn
  FROM silver WHERE o_orderkey IS NOT NULL
),
latest AS (SELECT {ORDER_COLS}, _ingested_at, _source_file, c_mktsegment FROM ranked WHERE rn = 1)"""
LATEST_ORDERS_SQL = f"WITH {LATEST_CTE} SELECT * FROM latest"
LATEST_SALES_BY_SEGMENT_SQL = f"""
WITH {LATEST_CTE}
SELECT c_mktsegment, count(*) AS orders_count, CAST(sum(o_totalprice) AS DECIMAL(28,2)) AS sales_sum FROM latest GROUP BY ALL
"""

REPEATED_ORDERS_BY_LOAD_SQL = f"""
WITH {layers_cte()},
numbered AS (
  SELECT *, o_orderkey IS NOT NULL AND row_number() OVER (
    PARTITION BY {ORDER_COLS} ORDER BY _ingested_at, _source_file NULLS FIRST) > 1 AS is_repeat
  FROM valid
)
SELECT _ingested_at, _source_file, count(o_orderkey) AS orders_count, count(*) FILTER (is_repeat) AS repeated_count,
       CAST(sum(o_totalprice) AS DECIMAL(28,2)) AS sales_sum,
       CAST(coalesce(sum(o_totalprice) FILTER (is_repeat), 0) AS DECIMAL(28,2)) AS repeated_sales
FROM numbered GROUP BY ALL
"""

DIMENSION_CHANGE_VOLUME_SQL = """
WITH counted AS (
  SELECT CAST(timezone('UTC', _ingested_at) AS DATE) AS load_date, c_custkey, count(*) AS changes
  FROM customer_feed WHERE c_custkey IS NOT NULL AND _src_insert_dt IS NOT NULL GROUP BY ALL
)
SELECT *, CAST(sum(changes) OVER (PARTITION BY load_date) AS BIGINT) AS day_changes,
       changes / sum(changes) OVER (PARTITION BY load_date) AS share,
       sum(changes) OVER (PARTITION BY load_date ORDER BY changes DESC)
         / sum(changes) OVER (PARTITION BY load_date) AS busiest_share
FROM counted
"""

CHANGES_FROM_SNAPSHOTS_SQL = f"""
WITH new AS (SELECT c_custkey, {IMAGE} FROM ({CUSTOMER_SCD1_SQL})),
old AS (
  SELECT c_custkey, {IMAGE}
  FROM ({CUSTOMER_SCD1_SQL.replace("FROM customer_feed", "FROM (SELECT * FROM customer_feed WHERE _ingested_at <= TIMESTAMPTZ '2024-03-08 00:00:00+00')")})
)
SELECT *, 'I' AS _src_action FROM (SELECT * FROM new EXCEPT SELECT * FROM old)
UNION ALL
SELECT *, 'D' FROM old WHERE c_custkey NOT IN (SELECT c_custkey FROM new)
"""

# ---------------------------------------------------------------- event log

RULE_OUTCOMES_CTE = """
outcomes AS (
  SELECT pipeline_id, origin.update_id AS update_id, unnest(
    from_json(json_extract(details, '$.flow_progress.data_quality.expectations'),
              '[{"name":"VARCHAR","dataset":"VARCHAR","passed_records":"BIGINT","failed_records":"BIGINT"}]')
  ) AS e
  FROM run_events WHERE event_type = 'flow_progress'
)"""

LATEST_UPDATE_SQL = """
WITH r AS (
  SELECT pipeline_id, origin.update_id AS update_id, timestamp AS created_at,
         row_number() OVER (PARTITION BY pipeline_id ORDER BY timestamp DESC, origin.update_id DESC) AS rn
  FROM run_events WHERE event_type = 'create_update'
)
SELECT pipeline_id, update_id, created_at FROM r WHERE rn = 1
"""

QUALITY_REPORT_SQL = f"""
WITH latest AS ({LATEST_UPDATE_SQL}), {RULE_OUTCOMES_CTE}
SELECT o.pipeline_id, e.dataset AS dataset, e.name AS expectation,
       CAST(sum(e.passed_records) AS BIGINT) AS passing_records,
       CAST(sum(e.failed_records) AS BIGINT) AS failing_records
FROM outcomes o JOIN latest l ON o.pipeline_id = l.pipeline_id AND o.update_id = l.update_id
GROUP BY ALL
"""

QUALITY_HISTORY_SQL = f"""
WITH updates AS (
  SELECT origin.update_id AS update_id, arg_min(pipeline_id, timestamp) AS pipeline_id,
         min(timestamp) AS started_at
  FROM run_events WHERE event_type = 'create_update' GROUP BY 1
), {RULE_OUTCOMES_CTE}
SELECT u.pipeline_id, u.update_id, u.started_at, e.dataset AS dataset, e.name AS expectation,
       CAST(sum(e.passed_records) AS BIGINT) AS passing_records,
       CAST(sum(e.failed_records) AS BIGINT) AS failing_records
FROM outcomes o JOIN updates u ON o.update_id = u.update_id
GROUP BY ALL
"""

# ---------------------------------------------------------------- snapshots

UPDATE_OUTCOMES_SQL = """
WITH e AS (SELECT *, origin.update_id AS update_id FROM run_events WHERE origin.update_id IS NOT NULL),
states AS (
  SELECT pipeline_id, update_id, json_extract_string(details, '$.update_progress.state') AS state,
         row_number() OVER (PARTITION BY pipeline_id, update_id ORDER BY timestamp DESC, id DESC) AS rn
  FROM e WHERE event_type = 'update_progress' AND json_extract_string(details, '$.update_progress.state') IS NOT NULL
)
SELECT c.pipeline_id, c.update_id, min(c.timestamp) AS created_at,
       (SELECT max(timestamp) FROM e WHERE e.update_id = c.update_id AND e.pipeline_id IS NOT DISTINCT FROM c.pipeline_id) AS ended_at,
       (SELECT max(state) FROM states s WHERE rn = 1 AND s.update_id = c.update_id AND s.pipeline_id IS NOT DISTINCT FROM c.pipeline_id) AS state,
       (SELECT coalesce(list(DISTINCT origin.flow_name ORDER BY origin.flow_name), []) FROM e
        WHERE e.update_id = c.update_id AND e.pipeline_id IS NOT DISTINCT FROM c.pipeline_id AND event_type = 'flow_progress'
          AND origin.flow_name IS NOT NULL AND json_extract_string(details, '$.flow_progress.status') = 'FAILED') AS failed_flows
FROM e c WHERE event_type = 'create_update' GROUP BY c.pipeline_id, c.update_id
"""

FLOW_RUN_TIMES_SQL = """
WITH e AS (
  SELECT pipeline_id, origin.update_id AS update_id, origin.flow_name AS flow_name, timestamp,
         json_extract_string(details, '$.flow_progress.status') AS status,
         TRY_CAST(json_extract_string(details, '$.flow_progress.metrics.num_output_rows') AS BIGINT) AS n
  FROM run_events
  WHERE event_type = 'flow_progress' AND pipeline_id IS NOT NULL AND origin.update_id IS NOT NULL AND origin.flow_name IS NOT NULL
),
r AS (
  SELECT pipeline_id, update_id, flow_name, min(timestamp) FILTER (status = 'QUEUED') AS queued_at,
         max(timestamp) FILTER (status = 'COMPLETED') AS completed_at, CAST(coalesce(sum(n), 0) AS BIGINT) AS output_rows
  FROM e GROUP BY ALL
),
t AS (
  SELECT *, date_diff('microsecond', queued_at, completed_at) / 1e6 AS run_seconds
  FROM r WHERE queued_at IS NOT NULL AND completed_at IS NOT NULL
)
SELECT pipeline_id, update_id, flow_name, queued_at, completed_at, run_seconds, output_rows,
       median(run_seconds) OVER (PARTITION BY pipeline_id, flow_name) AS usual_seconds
FROM t
"""

SNAPSHOT_ORDERS_CTE = """
snap_orders AS (
  SELECT o_orderkey, o_custkey, o_orderstatus, CAST(round(o_totalprice, 2) AS DECIMAL(18,2)) AS o_totalprice,
         CAST(o_orderdate AS DATE) AS o_orderdate, o_orderpriority,
         CAST(NULL AS VARCHAR) AS o_clerk, CAST(NULL AS INTEGER) AS o_shippriority,
         CAST(NULL AS VARCHAR) AS o_comment
  FROM orders
)"""

SEED_ORDER_SOURCE_SQL = f"WITH {SNAPSHOT_ORDERS_CTE} SELECT * FROM snap_orders"

SEGMENT_SALES_FROM_SNAPSHOT_SQL = f"""
WITH {SNAPSHOT_ORDERS_CTE}
SELECT c.c_mktsegment, count(o.o_orderkey) AS orders_count, CAST(sum(o.o_totalprice) AS DECIMAL(28,2)) AS sales_sum
FROM snap_orders o LEFT JOIN customer c ON o.o_custkey = c.c_custkey
WHERE {STATUS_OK.replace('o_orderstatus', 'o.o_orderstatus')} AND {PRICE_OK.replace('o_totalprice', 'o.o_totalprice')}
GROUP BY c.c_mktsegment
"""

TOP_CUSTOMERS_BY_SALES_SQL = f"""
WITH {layers_cte()},
per AS (
  SELECT c_custkey, max(c_mktsegment) AS c_mktsegment, count(o_orderkey) AS orders_count,
         CAST(sum(o_totalprice) AS DECIMAL(28,2)) AS sales_sum
  FROM silver WHERE c_custkey IS NOT NULL GROUP BY c_custkey
),
tot AS (SELECT CAST(sum(o_totalprice) AS DECIMAL(28,2)) AS t FROM silver)
SELECT c_custkey, c_mktsegment, orders_count, sales_sum,
       CAST(round(CAST(sales_sum AS DOUBLE) / CAST(t AS DOUBLE), 6) AS DOUBLE) AS sales_share
FROM per, tot ORDER BY sales_sum DESC, c_custkey ASC LIMIT 10
"""

QUARANTINE_BY_ARRIVAL_DAY_SQL = f"""
WITH {layers_cte()}
SELECT CAST(timezone('UTC', _ingested_at) AS DATE) AS arrival_date,
       list_filter([CASE WHEN NOT {STATUS_OK} THEN 'Valid Order Status' END,
                    CASE WHEN NOT {PRICE_OK} THEN 'Valid Order Price' END], lambda x: x IS NOT NULL) AS failed_rules,
       count(*) AS rows, count(DISTINCT _source_file) AS files
FROM quarantined GROUP BY ALL
"""

ORACLE_SQL: dict[str, str] = {
    "customer_scd1": CUSTOMER_SCD1_SQL,
    "customer_scd1_upserts_only": CUSTOMER_SCD1_UPSERTS_ONLY_SQL,
    "customer_scd2": CUSTOMER_SCD2_SQL,
    "customer_scd2_with_deletes": CUSTOMER_SCD2_WITH_DELETES_SQL,
    "scd2_current_versions": SCD2_CURRENT_VERSIONS_SQL,
    "scd2_key_history": SCD2_KEY_HISTORY_SQL,
    "scd2_as_of_snapshot": SCD2_AS_OF_SNAPSHOT_SQL,
    "cdc_rejected_changes": CDC_REJECTED_CHANGES_SQL,
    "cdc_sequence_ties": CDC_SEQUENCE_TIES_SQL,
    "late_changes": LATE_CHANGES_SQL,
    "customer_rule_counts": CUSTOMER_RULE_COUNTS_SQL,
    "scd_consistency_check": SCD_CONSISTENCY_CHECK_SQL,
    "customer_key_trace": CUSTOMER_KEY_TRACE_SQL,
    "dimension_counts_per_load": DIMENSION_COUNTS_PER_LOAD_SQL,
    "orders_files_bronze": ORDERS_FILES_BRONZE_SQL,
    "landing_bad_records": LANDING_BAD_RECORDS_SQL,
    "landing_header_drift": LANDING_HEADER_DRIFT_SQL,
    "landing_file_report": LANDING_FILE_REPORT_SQL,
    "orders_bronze": ORDERS_BRONZE_SQL,
    "dropped_orders_with_reasons": DROPPED_ORDERS_WITH_REASONS_SQL,
    "order_rule_counts": ORDER_RULE_COUNTS_SQL,
    "orders_union_bronze": ORDERS_UNION_BRONZE_SQL,
    "orders_flagged": ORDERS_FLAGGED_SQL,
    "valid_orders": VALID_ORDERS_SQL,
    "quarantined_orders": QUARANTINED_ORDERS_SQL,
    "quarantine_rule_breakdown": QUARANTINE_RULE_BREAKDOWN_SQL,
    "orphan_orders": ORPHAN_ORDERS_SQL,
    "gold_by_status_and_segment": GOLD_BY_STATUS_AND_SEGMENT_SQL,
    "segment_restatement": SEGMENT_RESTATEMENT_SQL,
    "latest_orders": LATEST_ORDERS_SQL,
    "withdraw_bad_input": WITHDRAW_BAD_INPUT_SQL,
    "latest_sales_by_segment": LATEST_SALES_BY_SEGMENT_SQL,
    "repeated_orders_by_load": REPEATED_ORDERS_BY_LOAD_SQL,
    "dimension_change_volume": DIMENSION_CHANGE_VOLUME_SQL,
    "layer_reconciliation": LAYER_RECONCILIATION_SQL,
    "order_key_trace": ORDER_KEY_TRACE_SQL,
    "layer_row_counts": LAYER_ROW_COUNTS_SQL,
    "incremental_load_check": INCREMENTAL_LOAD_CHECK_SQL,
    "latest_update": LATEST_UPDATE_SQL,
    "quality_report": QUALITY_REPORT_SQL,
    "quality_history": QUALITY_HISTORY_SQL,
    "update_outcomes": UPDATE_OUTCOMES_SQL,
    "flow_run_times": FLOW_RUN_TIMES_SQL,
    "seed_order_source": SEED_ORDER_SOURCE_SQL,
    "segment_sales_from_snapshot": SEGMENT_SALES_FROM_SNAPSHOT_SQL,
    "top_customers_by_sales": TOP_CUSTOMERS_BY_SALES_SQL,
    "quarantine_by_arrival_day": QUARANTINE_BY_ARRIVAL_DAY_SQL,
}

# Jobs with a processing-time column, stated without it.
ORACLE_SQL_WITHOUT_CLOCK: dict[str, str] = {
    "changes_from_snapshots": CHANGES_FROM_SNAPSHOTS_SQL,
    "orders_silver": ORDERS_SILVER_NO_CLOCK_SQL,
    "gold_by_segment": GOLD_BY_SEGMENT_NO_CLOCK_SQL,
    "gold_per_status": GOLD_PER_STATUS_NO_CLOCK_SQL,
}
