"""Each job against its reference SQL (DuckDB over the same stored tables).

Run on the sf0.01 tables and on the odd tables, which add nulls, repeated rows and
positions shared by different records.
"""

from __future__ import annotations

import os

import pytest

from changeflow.plans import bulk_jobs, bulk_sql, conversions, feed_jobs, shop, shop_sql, sync
from tests.helpers import assert_same, duck

CASES = [
    (shop.customers_after_feed, shop_sql.CUSTOMERS_AFTER_FEED_SQL),
    (shop.customers_changes, shop_sql.CUSTOMER_CHANGE_ROWS_SQL),
    (shop.merged_orders, shop_sql.MERGED_ORDERS_SQL),
    (shop.customers_ignoring_deletes, shop_sql.CUSTOMERS_IGNORING_DELETES_SQL),
    (shop.customers_minus_deletes, shop_sql.CUSTOMERS_MINUS_DELETES_SQL),
    (shop.inventory_upserted, shop_sql.INVENTORY_UPSERTED_SQL),
    (shop.visits_appended, shop_sql.VISITS_APPENDED_SQL),
    (feed_jobs.compacted_feed, shop_sql.LAST_CHANGE_PER_KEY_SQL),
    (feed_jobs.bad_records, shop_sql.BAD_RECORDS_SQL),
    (feed_jobs.redelivery_report, shop_sql.REDELIVERIES_SQL),
    (feed_jobs.hourly_change_counts, shop_sql.CHANGES_BY_HOUR_SQL),
    (feed_jobs.hottest_keys, shop_sql.HOT_KEYS_SQL),
    (feed_jobs.audit_write, shop_sql.AUDIT_WRITE_SQL),
    (feed_jobs.customers_as_of, shop_sql.CUSTOMERS_AS_OF_SQL),
    (feed_jobs.customers_net_changes, shop_sql.CUSTOMERS_NET_CHANGES_SQL),
    (feed_jobs.replay_initial, shop_sql.REPLAY_INITIAL_SQL),
    (feed_jobs.replay_snapshot_only, shop_sql.REPLAY_SNAPSHOT_SQL),
    (feed_jobs.replay_earliest_offset, shop_sql.REPLAY_EARLIEST_SQL),
    (feed_jobs.replay_from_offset, shop_sql.REPLAY_OFFSET_SQL),
    (feed_jobs.replay_from_timestamp, shop_sql.REPLAY_TIMESTAMP_SQL),
    (feed_jobs.replay_latest_offset, shop_sql.REPLAY_LATEST_SQL),
    (feed_jobs.selected_tables, shop_sql.SELECTED_TABLES_SQL),
    (feed_jobs.renamed_tables, shop_sql.RENAMED_TABLES_SQL),
    (feed_jobs.merged_shard_targets, shop_sql.MERGED_SHARD_TARGETS_SQL),
    (sync.audit_after_truncate, shop_sql.AUDIT_AFTER_TRUNCATE_SQL),
    (sync.products_after_schema_changes, shop_sql.PRODUCTS_AFTER_SCHEMA_SQL),
    (bulk_jobs.rejected_shipment_lines, bulk_sql.REJECTED_LINES_SQL),
    (bulk_jobs.load_audit, bulk_sql.LOAD_AUDIT_SQL),
    (bulk_jobs.shipments_replaced, bulk_sql.SHIPMENTS_REPLACED_SQL),
    (bulk_jobs.shipments_ignored, bulk_sql.SHIPMENTS_IGNORED_SQL),
    (bulk_jobs.shipments_incremental, bulk_sql.SHIPMENTS_IGNORED_SQL),
    (bulk_jobs.shipment_conflicts, bulk_sql.SHIPMENT_CONFLICTS_SQL),
    (bulk_jobs.bulk_load, bulk_sql.BULK_LOAD_SQL),
    (bulk_jobs.stock_slots, bulk_sql.STOCK_SLOTS_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, data_root, scale, job, sql):
    folder = os.path.join(data_root, scale)
    assert_same(job(spark, folder), duck(folder), sql)


def test_conversions_keep_row_counts(spark, sf):
    """Conversion jobs emit one row per upsert record of their tables."""
    con = duck(sf)
    n_products = con.execute(
        "SELECT count(DISTINCT log_seq) FROM change_log WHERE src_table = 'products' AND json_valid(envelope) "
        "AND json_extract_string(envelope, '$.op') IN ('r','c','u')").fetchone()[0]
    assert conversions.products_with_defaults(spark, sf).count() == n_products
