"""Reference SQL (DuckDB dialect) for the bulk-load jobs, used to test them.

Validation is restated with explicit text patterns and ranges rather than casts, so the
SQL does not depend on either engine's cast leniency.
"""

from __future__ import annotations

# Lines parsed and judged: typed values plus the first failing field, or null.
_PARSED = r"""
WITH raw AS (SELECT DISTINCT ON (load_id, line_no) * FROM shipment_loads),
t AS (
  SELECT load_id, line_no,
    nullif(trim(shipment_id), '') AS sid, nullif(trim(sku), '') AS sku, nullif(trim(warehouse_id), '') AS wid,
    nullif(trim(qty), '') AS q, nullif(trim(weight_kg), '') AS w, nullif(trim(shipped_at), '') AS sa,
    nullif(trim(carrier), '') AS carrier, nullif(trim(labels), '') AS lab
  FROM raw
),
v AS (
  SELECT *,
    CASE WHEN regexp_full_match(sid, '[+-]?[0-9]{1,19}') AND TRY_CAST(sid AS HUGEINT) BETWEEN -9223372036854775808 AND 9223372036854775807
         THEN CAST(sid AS BIGINT) END AS shipment_id,
    CASE WHEN regexp_full_match(wid, '[+-]?[0-9]{1,10}') AND TRY_CAST(wid AS BIGINT) BETWEEN -2147483648 AND 2147483647
         THEN CAST(wid AS INTEGER) END AS warehouse_id,
    CASE WHEN regexp_full_match(q, '[+-]?[0-9]{1,10}') AND TRY_CAST(q AS BIGINT) BETWEEN -2147483648 AND 2147483647
         THEN CAST(q AS INTEGER) END AS qty,
    CASE WHEN regexp_full_match(w, '[+-]?[0-9]*[.]?[0-9]+|[+-]?[0-9]+[.]') AND abs(round(TRY_CAST(w AS DOUBLE), 3)) < 10000000
         THEN CAST(w AS DECIMAL(10,3)) END AS weight_kg,
    CASE WHEN regexp_full_match(sa, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
         THEN try_strptime(sa, '%Y-%m-%d %H:%M:%S') END AS shipped_at,
    CASE WHEN lab IS NULL THEN []::VARCHAR[] ELSE string_split(lab, ',') END AS labels
  FROM t
),
parsed AS (
  SELECT load_id, line_no, shipment_id, sku, warehouse_id, qty, weight_kg, shipped_at, carrier, labels,
    CASE WHEN shipment_id IS NULL THEN 'shipment_id'
         WHEN sku IS NULL THEN 'sku'
         WHEN warehouse_id IS NULL THEN 'warehouse_id'
         WHEN q IS NOT NULL AND qty IS NULL THEN 'qty'
         WHEN w IS NOT NULL AND weight_kg IS NULL THEN 'weight_kg'
         WHEN sa IS NOT NULL AND shipped_at IS NULL THEN 'shipped_at'
         WHEN length(carrier) > 32 THEN 'carrier' END AS reason
  FROM v
),
good AS (SELECT * FROM parsed WHERE reason IS NULL)"""

_COLUMNS = "shipment_id, sku, warehouse_id, qty, weight_kg, shipped_at, carrier, labels"

# Every distinct bad line with its first failing field.
REJECTED_LINES_SQL = _PARSED + "\nSELECT load_id, line_no, reason FROM parsed WHERE reason IS NOT NULL"

# Per load: distinct lines, bad lines, and whether it commits with no bad line allowed.
LOAD_AUDIT_SQL = _PARSED + """
SELECT load_id, count(*) AS lines, count(reason) AS bad_lines, count(reason) <= 0 AS committed
FROM parsed GROUP BY load_id"""

# REPLACE: the last good line per id replaces the existing shipment.
SHIPMENTS_REPLACED_SQL = _PARSED + f""",
last AS (SELECT * FROM good QUALIFY row_number() OVER (PARTITION BY shipment_id ORDER BY load_id DESC, line_no DESC) = 1)
SELECT {_COLUMNS} FROM shipments WHERE shipment_id NOT IN (SELECT shipment_id FROM last)
UNION ALL SELECT {_COLUMNS} FROM last"""

# IGNORE: existing shipments stay; the first good line per new id is added.
SHIPMENTS_IGNORED_SQL = _PARSED + f""",
first AS (
  SELECT * FROM good WHERE shipment_id NOT IN (SELECT shipment_id FROM shipments)
  QUALIFY row_number() OVER (PARTITION BY shipment_id ORDER BY load_id, line_no) = 1
)
SELECT {_COLUMNS} FROM shipments UNION ALL SELECT {_COLUMNS} FROM first"""

# STOP_ON_DUP: ids carried by two good lines, or by a good line and an existing shipment.
SHIPMENT_CONFLICTS_SQL = _PARSED + """,
counts AS (SELECT shipment_id, count(*) AS n_lines FROM good GROUP BY shipment_id)
SELECT c.shipment_id, c.n_lines, s.shipment_id IS NOT NULL AS in_target
FROM counts c LEFT JOIN (SELECT DISTINCT shipment_id FROM shipments) s USING (shipment_id)
WHERE c.n_lines > 1 OR s.shipment_id IS NOT NULL"""

# Loads within a budget of 500 bad lines, applied with REPLACE.
BULK_LOAD_SQL = _PARSED + f""",
ok AS (SELECT load_id FROM parsed GROUP BY load_id HAVING count(reason) <= 500),
last AS (
  SELECT * FROM good WHERE load_id IN (SELECT load_id FROM ok)
  QUALIFY row_number() OVER (PARTITION BY shipment_id ORDER BY load_id DESC, line_no DESC) = 1
)
SELECT {_COLUMNS} FROM shipments WHERE shipment_id NOT IN (SELECT shipment_id FROM last)
UNION ALL SELECT {_COLUMNS} FROM last"""

# Stock slots: distinct (sku, warehouse) of shipments plus the pairs named by load lines.
STOCK_SLOTS_SQL = r"""
SELECT DISTINCT sku, warehouse_id FROM shipments
UNION
SELECT sku, CAST(trim(warehouse_id) AS INTEGER) FROM shipment_loads
WHERE sku IS NOT NULL AND sku <> '' AND regexp_full_match(trim(warehouse_id), '[+-]?[0-9]{1,10}')
  AND TRY_CAST(trim(warehouse_id) AS BIGINT) BETWEEN -2147483648 AND 2147483647
"""
