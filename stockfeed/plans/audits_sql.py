"""Expected-result SQL (DuckDB dialect) for the audits and reports, over the shop tables
registered as views under their own names."""

from __future__ import annotations

from stockfeed.plans.feed_sql import (BARCODE_FIRST, BODY_TOKENS, COLOUR, CORRECTED_CODES,
                                      FEED_COLUMNS, LATEST_EXPORT, LEGACY_CODES, LINES,
                                      NEW_STYLES, ROLLUP, WHITELIST, _feed, _remark_names,
                                      _with)

_GROSS_UNITS = " + ".join(f"coalesce(CAST(Q{10 + i} AS BIGINT), 0)" for i in range(1, 14))

_LEGACY_FEED = (LINES, BODY_TOKENS, LEGACY_CODES, NEW_STYLES, WHITELIST, COLOUR, ROLLUP,
                _remark_names("rem1", "REM1"), _remark_names("rem2", "REM2"), BARCODE_FIRST,
                _feed(True))

SYNCED_STYLES = """synced AS (
  SELECT DISTINCT rtrim(SKU) AS SKU FROM listed_styles WHERE SKU IS NOT NULL
  UNION SELECT SKU FROM new_styles)"""

DELISTED_STYLES_SQL = _with(*_LEGACY_FEED, SYNCED_STYLES, LATEST_EXPORT, select="""
SELECT s.SKU, CAST((SELECT count(*) FROM feed f WHERE f.REF = s.SKU) AS BIGINT) AS feed_rows
FROM synced s
WHERE s.SKU NOT IN (SELECT SKU FROM codes WHERE export_id = (SELECT export_id FROM latest))""")

UNLISTED_STOCK_SQL = _with(LINES, BODY_TOKENS, LEGACY_CODES, NEW_STYLES, WHITELIST, select=f"""
SELECT rtrim(REF) AS REF, CAST(count(*) AS BIGINT) AS stock_rows,
       CAST(sum({_GROSS_UNITS}) AS BIGINT) AS gross_units
FROM branch_stock b
WHERE rtrim(BRANCH) IN ('A', 'G')
  AND EXISTS (SELECT 1 FROM styles s WHERE rtrim(s.REF) = rtrim(b.REF))
  AND NOT EXISTS (SELECT 1 FROM whitelist w WHERE rtrim(w.SKU) = rtrim(b.REF))
GROUP BY rtrim(REF)""")

UNKNOWN_COLOUR_STOCK_SQL = _with(COLOUR, select=f"""
SELECT rtrim(COLOUR) AS COLOUR, CAST(count(*) AS BIGINT) AS stock_rows,
       CAST(count(DISTINCT rtrim(REF)) AS BIGINT) AS styles,
       CAST(sum({_GROSS_UNITS}) AS BIGINT) AS gross_units
FROM branch_stock b
WHERE rtrim(BRANCH) IN ('A', 'G')
  AND NOT EXISTS (SELECT 1 FROM colour c WHERE c.code = rtrim(b.COLOUR))
GROUP BY rtrim(COLOUR)""")

MISSING_BARCODES_SQL = _with(*_LEGACY_FEED, select="""
SELECT sku, CAST(count(*) AS BIGINT) AS feed_rows,
       CAST(count(*) FILTER (WHERE is_in_stock = 1) AS BIGINT) AS in_stock_rows
FROM feed WHERE slot <> 14 AND ean = '' GROUP BY sku""")

SHARED_BARCODES_SQL = """
SELECT ean, CAST(count(*) AS BIGINT) AS sku_count, list_sort(list(sku)) AS skus
FROM (SELECT DISTINCT replace(replace(replace(replace(EAN_CODE, chr(13), ''), chr(10), ''), chr(8232), ''),
                              chr(8233), '') AS ean, rtrim(T2T_CODE) AS sku
      FROM barcodes WHERE EAN_CODE IS NOT NULL AND T2T_CODE IS NOT NULL)
GROUP BY ean HAVING count(*) >= 2"""

DUPLICATE_DIMENSION_KEYS_SQL = """
SELECT 'styles' AS table_name, k AS key_value, CAST(count(*) AS BIGINT) AS copies,
       CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM styles s2 WHERE rtrim(s2.REF) = k)) AS BIGINT) AS variants
FROM (SELECT rtrim(REF) AS k FROM styles WHERE REF IS NOT NULL) GROUP BY k HAVING count(*) >= 2
UNION ALL
SELECT 'lookups', k, CAST(count(*) AS BIGINT),
       CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM lookups l2 WHERE rtrim(l2.KEY) = k)) AS BIGINT)
FROM (SELECT rtrim(KEY) AS k FROM lookups WHERE starts_with(rtrim(KEY), 'COL')) GROUP BY k HAVING count(*) >= 2
UNION ALL
SELECT 'listed_styles', k, CAST(count(*) AS BIGINT),
       CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM listed_styles l3 WHERE rtrim(l3.SKU) = k)) AS BIGINT)
FROM (SELECT rtrim(SKU) AS k FROM listed_styles WHERE SKU IS NOT NULL) GROUP BY k HAVING count(*) >= 2"""

_DIRTY = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, '{p}' AS problem, CAST(count(*) FILTER (WHERE {cond}) AS BIGINT) AS rows "
    f"FROM branch_stock"
    for c in ["REF", "COLOUR", "BRANCH"]
    for p, cond in [("null", f"{c} IS NULL"), ("trailing_blank", f"suffix({c}, ' ')"),
                    ("lower_case", f"regexp_matches({c}, '\\p{{Ll}}')")])

DIRTY_STOCK_KEYS_SQL = f"SELECT * FROM ({_DIRTY}) WHERE rows > 0"

STYLE_FIRST_SEEN_SQL = _with(LINES, BODY_TOKENS, LEGACY_CODES, select="""
SELECT SKU, arg_min(export_id, (fetched_at, export_id)) AS first_export_id, min(fetched_at) AS first_seen_at,
       CAST(count(*) AS BIGINT) AS exports
FROM (SELECT DISTINCT c.export_id, c.SKU, e.fetched_at
      FROM codes c JOIN (SELECT DISTINCT export_id, fetched_at FROM web_export) e USING (export_id))
GROUP BY SKU""")

SEASON_STOCK_SUMMARY_SQL = _with(*_LEGACY_FEED, select="""
SELECT season, CAST(count(*) AS BIGINT) AS size_rows,
       CAST(count(*) FILTER (WHERE is_in_stock = 1) AS BIGINT) AS in_stock,
       CAST(sum(qty) AS BIGINT) AS net_units
FROM feed WHERE slot <> 14 GROUP BY season""")

COLOUR_MERGE_AUDIT_SQL = _with(COLOUR, select="""
SELECT F7, CAST(count(DISTINCT code) AS BIGINT) AS codes,
       list_sort(list(DISTINCT colour_name) FILTER (WHERE colour_name IS NOT NULL)) AS colour_names
FROM colour WHERE F7 IS NOT NULL GROUP BY F7 HAVING count(DISTINCT code) >= 2""")

TOP_EXPORTED_STYLES_SQL = _with(LINES, CORRECTED_CODES, select="""
SELECT CAST(row_number() OVER (ORDER BY lines DESC, SKU) AS INTEGER) AS rank, SKU, lines
FROM (SELECT SKU, CAST(count(*) AS BIGINT) AS lines FROM codes GROUP BY SKU)
ORDER BY lines DESC, SKU LIMIT 20""")

PRODUCT_COPY_COVERAGE_SQL = _with(*_LEGACY_FEED, select="""
SELECT rtrim(REF) AS REF, CAST(count(*) AS BIGINT) AS feed_rows FROM feed
WHERE rtrim(REF) NOT IN (SELECT trim(T2TREF) FROM product_copy WHERE T2TREF IS NOT NULL)
GROUP BY rtrim(REF)""")

LISTED_WITHOUT_STOCK_SQL = _with(*_LEGACY_FEED, SYNCED_STYLES, select="""
SELECT SKU, CASE WHEN SKU IN (SELECT rtrim(REF) FROM styles WHERE REF IS NOT NULL) THEN 1 ELSE 0 END AS has_header
FROM synced WHERE SKU NOT IN (SELECT REF FROM feed WHERE REF IS NOT NULL)""")

EXPORT_STYLE_CHURN_SQL = _with(
    LINES, CORRECTED_CODES,
    "exports AS (SELECT export_id, max(fetched_at) AS fetched_at FROM web_export GROUP BY export_id)",
    """chain AS (
  SELECT export_id, fetched_at, lag(export_id) OVER (ORDER BY fetched_at, export_id) AS prev_id FROM exports)""",
    "held AS (SELECT DISTINCT export_id, SKU FROM codes)",
    select="""
SELECT c.export_id, c.fetched_at,
  CAST((SELECT count(*) FROM held h WHERE h.export_id = c.export_id) AS BIGINT) AS styles,
  CAST((SELECT count(*) FROM held h WHERE h.export_id = c.export_id
          AND h.SKU NOT IN (SELECT SKU FROM held p WHERE p.export_id IS NOT DISTINCT FROM c.prev_id))
       AS BIGINT) AS added,
  CAST((SELECT count(*) FROM held p WHERE p.export_id = c.prev_id
          AND p.SKU NOT IN (SELECT SKU FROM held h WHERE h.export_id = c.export_id)) AS BIGINT) AS removed
FROM chain c""")

FEED_PRICE_CHANGES_SQL = """
WITH priced AS (
    SELECT substr(sku, 1, 6) AS style, published_at, list_sort(list(DISTINCT price)) AS new_prices
    FROM publish_log WHERE length(sku) >= 9 AND price IS NOT NULL GROUP BY ALL),
compared AS (
    SELECT style, published_at, lag(published_at) OVER v AS previous_at, lag(new_prices) OVER v AS old_prices, new_prices
    FROM priced WINDOW v AS (PARTITION BY style ORDER BY published_at))
SELECT * FROM compared WHERE old_prices <> new_prices
"""
