"""Every query with expected-result SQL returns the same rows as DuckDB running that SQL."""

from __future__ import annotations

import pytest

from conftest import as_multiset, duck_views
from stockfeed.plans import audits, audits_sql, feed_sql, jobs, parts
from stockfeed.plans import feed as fp
from stockfeed.settings import FeedSettings
from stockfeed.sources.tables import Tables


def _lazy_feed(spark, d):
    return fp.stock_feed(Tables(spark, d), FeedSettings())


def _lazy_corrected(spark, d):
    return fp.stock_feed(Tables(spark, d), FeedSettings().corrected())


CASES = [
    ("stock_feed", _lazy_feed, feed_sql.STOCK_FEED_SQL),
    ("stock_feed_corrected", _lazy_corrected, feed_sql.STOCK_FEED_CORRECTED_SQL),
    ("published_feed", jobs.stock_feed, feed_sql.STOCK_FEED_SQL),
    ("published_corrected_feed", jobs.stock_feed_corrected, feed_sql.STOCK_FEED_CORRECTED_SQL),
    ("feed_roundtrip", jobs.feed_roundtrip, feed_sql.FEED_ROUNDTRIP_SQL),
    ("expand_feed_rows", parts.expand_feed_rows, feed_sql.EXPAND_FEED_ROWS_SQL),
    ("feed_order", parts.feed_order, feed_sql.FEED_ORDER_SQL),
    ("parent_rows", parts.parent_rows, feed_sql.PARENT_ROWS_SQL),
    ("sellable_sizes", parts.sellable_sizes, feed_sql.SELLABLE_SIZES_SQL),
    ("feed_lines", jobs.feed_lines, feed_sql.FEED_LINES_SQL),
    ("feed_lines_escaped", jobs.feed_lines_escaped, feed_sql.FEED_LINES_ESCAPED_SQL),
    ("stock_rollup", parts.stock_rollup, feed_sql.STOCK_ROLLUP_SQL),
    ("stock_rollup_corrected", parts.stock_rollup_corrected, feed_sql.STOCK_ROLLUP_CORRECTED_SQL),
    ("feed_price_changes", audits.feed_price_changes, audits_sql.FEED_PRICE_CHANGES_SQL),
    ("feed_rejects", jobs.feed_rejects, feed_sql.FEED_REJECTS_SQL),
    ("parent_in_stock", parts.parent_in_stock, feed_sql.PARENT_IN_STOCK_SQL),
    ("size_unpivot", parts.size_unpivot, feed_sql.SIZE_UNPIVOT_SQL),
    ("sku_keys", parts.sku_keys, feed_sql.SKU_KEYS_SQL),
    ("net_quantity", parts.net_quantity, feed_sql.NET_QUANTITY_SQL),
    ("size_in_stock", parts.size_in_stock, feed_sql.SIZE_IN_STOCK_SQL),
    ("overreserved_sizes", parts.overreserved_sizes, feed_sql.OVERRESERVED_SIZES_SQL),
    ("web_style_codes", parts.web_style_codes, feed_sql.WEB_STYLE_CODES_SQL),
    ("web_style_codes_corrected", parts.web_style_codes_corrected, feed_sql.WEB_STYLE_CODES_CORRECTED_SQL),
    ("distinct_web_styles", parts.distinct_web_styles, feed_sql.DISTINCT_WEB_STYLES_SQL),
    ("new_styles", parts.new_styles, feed_sql.NEW_STYLES_SQL),
    ("whitelist_sync", jobs.whitelist_sync, feed_sql.WHITELIST_SYNC_SQL),
    ("whitelist_sync_corrected", jobs.whitelist_sync_corrected, feed_sql.WHITELIST_SYNC_CORRECTED_SQL),
    ("whitelist_rebuild", jobs.whitelist_rebuild, feed_sql.WHITELIST_REBUILD_SQL),
    ("delisted_styles", audits.delisted_styles, audits_sql.DELISTED_STYLES_SQL),
    ("unlisted_stock", audits.unlisted_stock, audits_sql.UNLISTED_STOCK_SQL),
    ("unknown_colour_stock", audits.unknown_colour_stock, audits_sql.UNKNOWN_COLOUR_STOCK_SQL),
    ("missing_barcodes", audits.missing_barcodes, audits_sql.MISSING_BARCODES_SQL),
    ("shared_barcodes", audits.shared_barcodes, audits_sql.SHARED_BARCODES_SQL),
    ("duplicate_dimension_keys", audits.duplicate_dimension_keys, audits_sql.DUPLICATE_DIMENSION_KEYS_SQL),
    ("dirty_stock_keys", audits.dirty_stock_keys, audits_sql.DIRTY_STOCK_KEYS_SQL),
    ("style_first_seen", audits.style_first_seen, audits_sql.STYLE_FIRST_SEEN_SQL),
    ("season_stock_summary", audits.season_stock_summary, audits_sql.SEASON_STOCK_SUMMARY_SQL),
    ("colour_merge_audit", audits.colour_merge_audit, audits_sql.COLOUR_MERGE_AUDIT_SQL),
    ("top_exported_styles", audits.top_exported_styles, audits_sql.TOP_EXPORTED_STYLES_SQL),
    ("product_copy_coverage", audits.product_copy_coverage, audits_sql.PRODUCT_COPY_COVERAGE_SQL),
    ("listed_without_stock", audits.listed_without_stock, audits_sql.LISTED_WITHOUT_STOCK_SQL),
    ("export_style_churn", audits.export_style_churn, audits_sql.EXPORT_STYLE_CHURN_SQL),
    ("branch_filter", parts.branch_filter, feed_sql.BRANCH_FILTER_SQL),
    ("colour_dimension", parts.colour_dimension, feed_sql.COLOUR_DIMENSION_SQL),
    ("valid_barcodes", parts.valid_barcodes, feed_sql.VALID_BARCODES_SQL),
    ("remark_family", parts.remark_family, feed_sql.REMARK_FAMILY_SQL),
    ("first_remark_per_id", parts.first_remark_per_id, feed_sql.FIRST_REMARK_PER_ID_SQL),
    ("barcode_lookup", parts.barcode_lookup, feed_sql.BARCODE_LOOKUP_SQL),
    ("remark_lookup", parts.remark_lookup, feed_sql.REMARK_LOOKUP_SQL),
    ("remark2_lookup", parts.remark2_lookup, feed_sql.REMARK2_LOOKUP_SQL),
    ("season_sort_date", parts.season_sort_date_job, feed_sql.SEASON_SORT_DATE_SQL),
    ("strip_line_endings", parts.strip_line_endings, feed_sql.STRIP_LINE_ENDINGS_SQL),
    ("price_text", parts.price_text, feed_sql.PRICE_TEXT_SQL),
    ("stock_style_join", parts.stock_style_join, feed_sql.STOCK_STYLE_JOIN_SQL),
    ("stock_colour_join", parts.stock_colour_join, feed_sql.STOCK_COLOUR_JOIN_SQL),
    ("listed_stock", parts.listed_stock, feed_sql.LISTED_STOCK_SQL),
    ("web_export_rejects", jobs.web_export_rejects, feed_sql.WEB_EXPORT_REJECTS_SQL),
    ("lenient_key_match", parts.lenient_key_match, feed_sql.LENIENT_KEY_MATCH_SQL),
]


@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
def test_query_matches_expected_sql(spark, tables_dir, name, query, sql):
    got = query(spark, tables_dir)
    want = duck_views(tables_dir).sql(sql)
    assert [c.lower() for c in got.columns] == [c.lower() for c in want.columns]
    assert as_multiset(got.collect()) == as_multiset(want.fetchall())


@pytest.mark.parametrize("name,query,sql", [c for c in CASES if c[0] in {
    "stock_feed", "stock_feed_corrected", "stock_rollup", "web_style_codes", "new_styles",
    "unknown_colour_stock", "shared_barcodes", "duplicate_dimension_keys", "lenient_key_match",
    "barcode_lookup", "first_remark_per_id", "web_export_rejects"}])
def test_dirty_tables_match_expected_sql(spark, odd_dir, name, query, sql):
    """The same on the small copy with NULLs, repeated rows and repeated keys."""
    got = query(spark, odd_dir)
    want = duck_views(odd_dir).sql(sql)
    assert as_multiset(got.collect()) == as_multiset(want.fetchall())
