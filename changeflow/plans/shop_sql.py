"""Reference SQL (DuckDB dialect) for the shop feed jobs, used to test them.

Each constant states, in plain SQL over the stored tables, what one job returns. The SQL is
written independently of the Spark plans: it replays the feed with window functions and
JSON path lookups instead of typed decoding and aggregation.
"""

from __future__ import annotations


def _valid(where: str = "TRUE", by: str = "log_seq") -> str:
    """CTE ``valid``: distinct change records (copies, equal in ``by``, collapsed), with parsed JSON ``e``."""
    return f"""
valid_all AS (
  SELECT log_seq, src_db, src_table, landed_at, envelope, envelope::JSON AS e
  FROM change_log
  WHERE envelope IS NOT NULL AND json_valid(envelope) AND json_type(envelope::JSON) = 'OBJECT'
    AND json_extract_string(envelope, '$.ddl') IS NULL
    AND json_extract_string(envelope, '$.op') IN ('r', 'c', 'u', 'd')
    AND ({where})
),
valid AS (
  SELECT * FROM valid_all QUALIFY row_number() OVER (PARTITION BY {by} ORDER BY landed_at, sha256(envelope)) = 1
)"""


def _images(key_expr: str) -> str:
    """CTE ``images``: one row per change (UPSERT after image / DELETE before image)."""
    before_key = key_expr.format(img="e->'before'")
    after_key = key_expr.format(img="e->'after'")
    return f"""
images AS (
  SELECT log_seq, src_db, src_table, e->>'op' AS src_op, 'UPSERT' AS op, e->'after' AS img, e, envelope
  FROM valid WHERE e->>'op' IN ('r', 'c', 'u')
  UNION ALL
  SELECT log_seq, src_db, src_table, e->>'op', 'DELETE', e->'before', e, envelope
  FROM valid
  WHERE e->>'op' = 'd'
     OR (e->>'op' = 'u' AND json_type(e->'before') = 'OBJECT' AND ({before_key}) IS DISTINCT FROM ({after_key}))
)"""


_CUSTOMER_COLUMNS = """
  CAST(img->>'id' AS BIGINT) AS id, img->>'first_name' AS first_name, img->>'last_name' AS last_name,
  img->>'email' AS email, img->>'tier' AS tier,
  CAST(DATE '1970-01-01' + CAST(img->>'signup_date' AS INTEGER) AS DATE) AS signup_date,
  CAST(strptime(img->>'updated_at', '%Y-%m-%dT%H:%M:%SZ') AS TIMESTAMP) AS updated_at,
  img->>'phone' AS phone"""

_CUSTOMERS_LAST = (
    "WITH" + _valid("src_db = 'shop' AND src_table = 'customers'") + "," + _images("{img}->>'id'") + """,
last AS (
  SELECT * FROM images WHERE json_type(img) = 'OBJECT'
  QUALIFY row_number() OVER (PARTITION BY CAST(img->>'id' AS BIGINT) ORDER BY log_seq DESC) = 1
)"""
)

# The customers table after every snapshot read and logged change of the feed.
CUSTOMERS_AFTER_FEED_SQL = _CUSTOMERS_LAST + "\nSELECT" + _CUSTOMER_COLUMNS + "\nFROM last WHERE op = 'UPSERT'"

# Every decoded customer change row.
CUSTOMER_CHANGE_ROWS_SQL = (
    "WITH" + _valid("src_db = 'shop' AND src_table = 'customers'") + "," + _images("{img}->>'id'")
    + "\nSELECT" + _CUSTOMER_COLUMNS + ", op AS _op, log_seq AS _seq FROM images WHERE json_type(img) = 'OBJECT'"
)

# Last change per (table, key) of the whole feed, with keyless rows kept.
_KEY_TEXT = """CASE
    WHEN src_table = 'inventory' THEN ({img}->>'sku') || '|' || ({img}->>'warehouse_id')
    WHEN src_table = 'products' OR src_table = 'customers' THEN {img}->>'id'
    WHEN src_table LIKE 'orders_%' THEN {img}->>'order_id'
    WHEN src_table = 'order_audit_tmp' THEN {img}->>'audit_id'
  END"""

LAST_CHANGE_PER_KEY_SQL = (
    "WITH" + _valid() + "," + _images(_KEY_TEXT) + """,
keyed AS (SELECT *, """ + _KEY_TEXT.format(img="img") + """ AS pk FROM images WHERE json_type(img) = 'OBJECT')
SELECT src_db, src_table, pk, op AS last_op, log_seq FROM keyed
WHERE pk IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY src_db, src_table, pk ORDER BY log_seq DESC) = 1
UNION ALL
SELECT src_db, src_table, NULL, op, log_seq FROM keyed WHERE src_table = 'visit_log'
"""
)

# Merged orders after all changes of all shards.
MERGED_ORDERS_SQL = (
    "WITH" + _valid("regexp_full_match(src_db, 'shop_[0-9]+') AND regexp_full_match(src_table, 'orders_[0-9]+')",
                    by="src_db, src_table, log_seq")
    + "," + _images("{img}->>'order_id'") + """,
last AS (
  SELECT * FROM images WHERE json_type(img) = 'OBJECT'
  QUALIFY row_number() OVER (PARTITION BY CAST(img->>'order_id' AS BIGINT) ORDER BY log_seq DESC) = 1
)
SELECT CAST(img->>'order_id' AS BIGINT) AS order_id, CAST(img->>'customer_id' AS BIGINT) AS customer_id,
       img->>'status' AS status, CAST(img->>'amount' AS DECIMAL(12,2)) AS amount,
       make_timestamp(CAST(img->>'created_at' AS BIGINT) * 1000) AS created_at,
       img->>'note' AS note, img->>'tags' AS tags
FROM last WHERE op = 'UPSERT'"""
)

# Records that cannot be applied, with the reason.
BAD_RECORDS_SQL = """
SELECT log_seq, src_db, src_table, landed_at,
  CASE
    WHEN envelope IS NULL THEN 'null_envelope'
    WHEN NOT json_valid(envelope) OR json_type(envelope::JSON) <> 'OBJECT' THEN 'bad_json'
    ELSE 'unknown_op'
  END AS reason
FROM change_log
WHERE envelope IS NULL OR NOT json_valid(envelope) OR json_type(envelope::JSON) <> 'OBJECT'
   OR (json_extract_string(envelope, '$.ddl') IS NULL
       AND coalesce(json_extract_string(envelope, '$.op'), '') NOT IN ('r', 'c', 'u', 'd'))
"""

# Change counts per source table, commit hour and op (log records only).
CHANGES_BY_HOUR_SQL = "WITH" + _valid() + """
SELECT src_db, src_table,
       date_trunc('hour', make_timestamp(CAST(e->'source'->>'ts_ms' AS BIGINT) * 1000)) AS hour,
       e->>'op' AS op, count(*) AS changes
FROM valid WHERE e->>'op' IN ('c', 'u', 'd')
GROUP BY ALL
"""


def _customers_state(as_of_filter: str) -> str:
    return (
        "WITH" + _valid("src_db = 'shop' AND src_table = 'customers'") + "," + _images("{img}->>'id'") + f""",
last AS (
  SELECT * FROM images WHERE json_type(img) = 'OBJECT' AND ({as_of_filter})
  QUALIFY row_number() OVER (PARTITION BY CAST(img->>'id' AS BIGINT) ORDER BY log_seq DESC) = 1
)
SELECT""" + _CUSTOMER_COLUMNS + "\nFROM last WHERE op = 'UPSERT'"
    )


# The customers table as of 2024-03-08 00:00 UTC commit time.
CUSTOMERS_AS_OF_SQL = _customers_state(
    "src_op = 'r' OR CAST(e->'source'->>'ts_ms' AS BIGINT) <= 1709856000000")

# Net change of each customer between 2024-03-05 and 2024-03-10 commit times.
CUSTOMERS_NET_CHANGES_SQL = f"""
WITH s1 AS ({_customers_state("src_op = 'r' OR CAST(e->'source'->>'ts_ms' AS BIGINT) <= 1709596800000")}),
     s2 AS ({_customers_state("src_op = 'r' OR CAST(e->'source'->>'ts_ms' AS BIGINT) <= 1710028800000")})
SELECT coalesce(s1.id, s2.id) AS id,
  CASE WHEN s1.id IS NULL THEN 'inserted' WHEN s2.id IS NULL THEN 'deleted' ELSE 'updated' END AS change_type
FROM s1 FULL OUTER JOIN s2 ON s1.id = s2.id
WHERE s1.id IS NULL OR s2.id IS NULL
   OR (s1.first_name, s1.last_name, s1.email, s1.tier, s1.signup_date, s1.updated_at, s1.phone)
      IS DISTINCT FROM (s2.first_name, s2.last_name, s2.email, s2.tier, s2.signup_date, s2.updated_at, s2.phone)
"""

# Customers built while ignoring deletes: last r/c/u after image per id.
CUSTOMERS_IGNORING_DELETES_SQL = (
    "WITH" + _valid("src_db = 'shop' AND src_table = 'customers'") + """,
last AS (
  SELECT e->'after' AS img, log_seq FROM valid WHERE e->>'op' IN ('r', 'c', 'u') AND json_type(e->'after') = 'OBJECT'
  QUALIFY row_number() OVER (PARTITION BY CAST(img->>'id' AS BIGINT) ORDER BY log_seq DESC) = 1
)
SELECT""" + _CUSTOMER_COLUMNS + "\nFROM last"
)

# Customers snapshot minus every id deleted in the log.
CUSTOMERS_MINUS_DELETES_SQL = (
    "WITH" + _valid("src_db = 'shop' AND src_table = 'customers'") + """,
snap AS (SELECT DISTINCT ON (CAST(e->'after'->>'id' AS BIGINT)) e->'after' AS img FROM valid WHERE e->>'op' = 'r'),
gone AS (SELECT DISTINCT CAST(e->'before'->>'id' AS BIGINT) AS id FROM valid WHERE e->>'op' = 'd')
SELECT""" + _CUSTOMER_COLUMNS + """
FROM snap WHERE CAST(img->>'id' AS BIGINT) NOT IN (SELECT id FROM gone WHERE id IS NOT NULL)"""
)

# The ten most changed keys.
HOT_KEYS_SQL = "WITH" + _valid() + "," + _images(_KEY_TEXT) + """,
keyed AS (
  SELECT src_db, src_table, """ + _KEY_TEXT.format(img="img") + """ AS pk, log_seq FROM images
  WHERE json_type(img) = 'OBJECT' AND (src_op <> 'u' OR op = 'UPSERT')
), counted AS (
  SELECT src_db, src_table, pk, count(*) AS changes FROM keyed WHERE pk IS NOT NULL GROUP BY ALL
)
SELECT CAST(row_number() OVER (ORDER BY changes DESC, src_db, src_table, pk) AS INTEGER) AS rank,
       src_db, src_table, pk, changes
FROM counted ORDER BY changes DESC, src_db, src_table, pk LIMIT 10
"""

# One row per position among non-null envelopes, with the first landing and the copies.
REDELIVERIES_SQL = """
SELECT log_seq, arg_min(src_db, (landed_at, sha256(envelope))) AS src_db,
       arg_min(src_table, (landed_at, sha256(envelope))) AS src_table,
       min(landed_at) AS first_landed,
       CAST(count(*) AS INTEGER) AS copies
FROM change_log WHERE envelope IS NOT NULL GROUP BY log_seq
"""

# Selected tables with their distinct positions.
SELECTED_TABLES_SQL = """
SELECT src_db, src_table, count(DISTINCT log_seq) AS records FROM change_log
WHERE regexp_full_match(src_db, 'shop(_[0-9]+)?')
  AND regexp_full_match(src_table, 'orders_[0-9]+|customers|inventory')
  AND NOT regexp_full_match(src_table, 'orders_0[0-3]')
GROUP BY ALL
"""

RENAMED_TABLES_SQL = """
SELECT DISTINCT src_db, src_table, src_db AS target_db, 'ods_' || src_table || '_v1' AS target_table FROM change_log
"""

MERGED_SHARD_TARGETS_SQL = """
SELECT src_db, src_table,
  CASE WHEN regexp_full_match(src_table, 'orders_0[0-3]') THEN 'orders_low'
       WHEN regexp_full_match(src_table, 'orders_[0-9]+') THEN 'orders_all' ELSE src_table END AS target_table,
  count(DISTINCT log_seq) AS records
FROM change_log GROUP BY ALL
"""

_REPLAY = "WITH" + _valid() + "\nSELECT log_seq, src_db, src_table, e->>'op' AS op FROM valid WHERE "
REPLAY_INITIAL_SQL = _REPLAY + "TRUE"
REPLAY_SNAPSHOT_SQL = _REPLAY + "e->>'op' = 'r'"
REPLAY_EARLIEST_SQL = _REPLAY + "e->>'op' IN ('c', 'u', 'd')"
REPLAY_TIMESTAMP_SQL = _REPLAY + "e->>'op' IN ('c', 'u', 'd') AND CAST(e->'source'->>'ts_ms' AS BIGINT) >= 1709856000000"
REPLAY_OFFSET_SQL = "WITH" + _valid() + """,
logged AS (SELECT * FROM valid WHERE e->>'op' IN ('c', 'u', 'd') AND log_seq >= 218850000000000000)
SELECT log_seq, src_db, src_table, e->>'op' AS op FROM logged
QUALIFY row_number() OVER (ORDER BY log_seq) > 3
"""
REPLAY_LATEST_SQL = "WITH" + _valid() + """
SELECT log_seq, src_db, src_table, e->>'op' AS op FROM valid
WHERE e->>'op' IN ('c', 'u', 'd')
  AND log_seq > (SELECT max(log_seq) FROM change_log WHERE landed_at < TIMESTAMP '2024-03-12 00:00:00')
"""

# Per table: distinct change records, rows left by compaction, live rows.
AUDIT_WRITE_SQL = f"""
WITH{_valid()},
recs AS (SELECT src_db, src_table, count(*) AS records_in FROM valid GROUP BY ALL),
kept AS ({LAST_CHANGE_PER_KEY_SQL})
SELECT r.src_db, r.src_table, r.records_in, count(k.log_seq) AS records_out,
       count(k.log_seq) FILTER (WHERE k.last_op = 'UPSERT') AS target_rows
FROM recs r LEFT JOIN kept k ON r.src_db = k.src_db AND r.src_table = k.src_table
GROUP BY ALL
"""

_INVENTORY_COLUMNS = """CAST(img->>'sku' AS VARCHAR) AS sku, CAST(img->>'warehouse_id' AS INTEGER) AS warehouse_id,
  CAST(img->>'qty' AS INTEGER) AS qty, CAST(img->>'reserved' AS INTEGER) AS reserved,
  CAST(img->>'version' AS BIGINT) AS version"""

# Inventory snapshot upserted with the after images of its inserts and updates.
INVENTORY_UPSERTED_SQL = "WITH" + _valid("src_db = 'shop' AND src_table = 'inventory'") + """,
rows AS (
  SELECT e->'after' AS img, log_seq, CASE WHEN e->>'op' = 'r' THEN 0 ELSE 1 END AS is_log FROM valid
  WHERE e->>'op' IN ('r', 'c', 'u') AND json_type(e->'after') = 'OBJECT'
), last AS (
  SELECT * FROM rows
  QUALIFY row_number() OVER (PARTITION BY img->>'sku', CAST(img->>'warehouse_id' AS INTEGER)
                             ORDER BY is_log DESC, log_seq DESC) = 1
)
SELECT """ + _INVENTORY_COLUMNS + " FROM last"

# The keyless visit log after appending every insert once.
VISITS_APPENDED_SQL = "WITH" + _valid("src_db = 'crm' AND src_table = 'visit_log'") + """
SELECT CAST(e->'after'->>'visitor_id' AS BIGINT) AS visitor_id, e->'after'->>'page' AS page,
       make_timestamp(CAST(e->'after'->>'visited_at' AS BIGINT) * 1000) AS visited_at,
       e->'after'->>'referrer' AS referrer
FROM valid WHERE e->>'op' IN ('r', 'c')
"""

# The audit scratch table after its changes and its TRUNCATE.
AUDIT_AFTER_TRUNCATE_SQL = "WITH" + _valid("src_db = 'shop' AND src_table = 'order_audit_tmp'") + "," \
    + _images("{img}->>'audit_id'") + """,
reset AS (
  SELECT coalesce(max(log_seq), -1) AS reset_seq FROM change_log
  WHERE src_db = 'shop' AND src_table = 'order_audit_tmp' AND json_valid(envelope)
    AND starts_with(upper(json_extract_string(envelope, '$.ddl')), 'TRUNCATE')
), last AS (
  SELECT * FROM images WHERE json_type(img) = 'OBJECT'
  QUALIFY row_number() OVER (PARTITION BY CAST(img->>'audit_id' AS BIGINT) ORDER BY log_seq DESC) = 1
)
SELECT CAST(img->>'audit_id' AS BIGINT) AS audit_id, CAST(img->>'order_id' AS BIGINT) AS order_id,
       img->>'action' AS action, CAST(img->>'at_ms' AS BIGINT) AS at_ms
FROM last WHERE op = 'UPSERT' AND log_seq > (SELECT reset_seq FROM reset)
"""

# Products after its changes; the final schema has no legacy_code. Weights are read from the
# JSON text, since DuckDB's JSON numbers pass through a double and lose digits past 17.
PRODUCTS_AFTER_SCHEMA_SQL = "WITH" + _valid("src_db = 'shop' AND src_table = 'products'") + "," \
    + _images("{img}->>'id'") + """,
last AS (
  SELECT * FROM images WHERE json_type(img) = 'OBJECT'
  QUALIFY row_number() OVER (PARTITION BY CAST(img->>'id' AS INTEGER) ORDER BY log_seq DESC) = 1
)
SELECT CAST(img->>'id' AS INTEGER) AS id, img->>'name' AS name, img->>'description' AS description,
       CAST(regexp_extract(envelope, '"after":[{][^{}]*"weight":(-?[0-9.]+)', 1) AS DECIMAL(20,10)) AS weight,
       CAST(img->>'price' AS DECIMAL(12,2)) AS price
FROM last WHERE op = 'UPSERT'
"""
