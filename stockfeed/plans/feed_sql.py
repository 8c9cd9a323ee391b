"""Expected-result SQL (DuckDB dialect) for the feed and its parts, over the shop tables
registered as views under their own names.

The statements follow the definitions literally (an export's body is built as one
string and split at tabs, dimensions are inner-joined row by row), so comparing them with
the Spark plans, which compute the same results another way, is a real test.
"""

from __future__ import annotations

SLOTS = range(1, 14)

_QTY_SUMS = ",\n    ".join(
    [f"CAST(sum(b.Q{10 + i}) AS BIGINT) AS qty{i}" for i in SLOTS]
    + [f"CAST(sum(b.LY{10 + i}) AS BIGINT) AS ly{i}" for i in SLOTS])

_ANY_SLOT = " OR ".join(f"qty{i} IS NOT NULL" for i in SLOTS)
_ANY_GROSS = " OR ".join(f"qty{i} > 0" for i in SLOTS)
_ANY_NET = " OR ".join(f"(qty{i} > 0 AND qty{i} - coalesce(ly{i}, 0) > 0)" for i in SLOTS)
_SLOT_COUNT = " + ".join(f"CASE WHEN qty{i} IS NOT NULL THEN 1 ELSE 0 END" for i in SLOTS)
_GROSS_OF = "CASE s.slot " + " ".join(f"WHEN {i} THEN g.qty{i}" for i in SLOTS) + " END"
_RESERVED_OF = "CASE s.slot " + " ".join(f"WHEN {i} THEN g.ly{i}" for i in SLOTS) + " END"

GROUP_KEY = "new_style, REF, LASTDELV, SELL, REM, REM2, USER1"


def _with(*ctes: str, select: str) -> str:
    return "WITH " + ",\n".join(ctes) + "\n" + select


LINES = "lines AS (SELECT DISTINCT export_id, line_no, fetched_at, line FROM web_export)"

BODY_TOKENS = """bodies AS (
  SELECT export_id, string_agg(line, chr(10) ORDER BY line_no) AS body FROM lines GROUP BY export_id),
token_lists AS (SELECT export_id, string_split(body, chr(9)) AS parts FROM bodies),
tokens AS (
  SELECT export_id, CAST(generate_subscripts(parts, 1) AS BIGINT) AS token_no, unnest(parts) AS token
  FROM token_lists)"""

LEGACY_CODES = """codes AS (
  SELECT export_id, token_no, substr(split_part(token, chr(10), 1), 1, 6) AS SKU
  FROM tokens
  WHERE token <> '' AND strpos(token, chr(10)) > 0 AND length(split_part(token, chr(10), 1)) > 6)"""

CORRECTED_CODES = """codes AS (
  SELECT export_id, line_no, substr(last_field, 1, 6) AS SKU
  FROM (SELECT export_id, line_no, text,
               CASE WHEN strpos(text, chr(9)) > 0 THEN string_split(text, chr(9))[-1] END AS last_field
        FROM (SELECT export_id, line_no,
                     CASE WHEN suffix(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END AS text
              FROM lines WHERE line_no > 0))
  WHERE last_field IS NOT NULL AND length(rtrim(last_field)) >= 6)"""

NEW_STYLES = """new_styles AS (
  SELECT DISTINCT c.SKU FROM codes c
  WHERE NOT EXISTS (SELECT 1 FROM listed_styles l WHERE rtrim(l.SKU) = rtrim(c.SKU)))"""

WHITELIST = """whitelist AS (
  SELECT SKU FROM listed_styles UNION ALL SELECT SKU FROM new_styles)"""

COLOUR = """colour AS (
  SELECT right(rtrim(KEY), 3) AS code, F1 AS colour_name, F7 FROM lookups
  WHERE starts_with(rtrim(KEY), 'COL'))"""

ROLLUP = f"""rollup AS (
  SELECT rtrim(b.REF) || c.F7 AS new_style, s.REF, s.LASTDELV, s.SELL, s.REM, s.REM2, s.USER1,
    {_QTY_SUMS}
  FROM branch_stock b
  JOIN styles s ON rtrim(b.REF) = rtrim(s.REF)
  JOIN colour c ON rtrim(b.COLOUR) = c.code
  JOIN whitelist w ON rtrim(b.REF) = rtrim(w.SKU)
  WHERE rtrim(b.BRANCH) IN ('A', 'G')
  GROUP BY rtrim(b.REF) || c.F7, s.REF, s.LASTDELV, s.SELL, s.REM, s.REM2, s.USER1)"""

CORRECTED_ROLLUP = f"""rollup AS (
  SELECT rtrim(b.REF) || c.F7 AS new_style, s.REF, s.LASTDELV, s.SELL, s.REM, s.REM2, s.USER1,
    {_QTY_SUMS}
  FROM branch_stock b
  JOIN (SELECT DISTINCT * FROM styles) s ON rtrim(b.REF) = rtrim(s.REF)
  JOIN (SELECT DISTINCT code, F7 FROM colour) c ON rtrim(b.COLOUR) = c.code
  WHERE rtrim(b.BRANCH) IN ('A', 'G')
    AND rtrim(b.REF) IN (SELECT rtrim(SKU) FROM whitelist WHERE SKU IS NOT NULL)
  GROUP BY rtrim(b.REF) || c.F7, s.REF, s.LASTDELV, s.SELL, s.REM, s.REM2, s.USER1)"""


def _remark_names(name: str, family: str) -> str:
    return f"""{name} AS (
  SELECT id, name FROM (
    SELECT coalesce(Id, '') AS id, coalesce(Name, '') AS name,
           row_number() OVER (PARTITION BY coalesce(Id, '') ORDER BY row_no) AS rn
    FROM remarks WHERE REM = '{family}')
  WHERE rn = 1)"""


BARCODE_FIRST = """barcode_first AS (
  SELECT sku, replace(replace(replace(replace(EAN_CODE, chr(13), ''), chr(10), ''), chr(8232), ''),
                      chr(8233), '') AS ean
  FROM (SELECT rtrim(T2T_CODE) AS sku, EAN_CODE,
               row_number() OVER (PARTITION BY rtrim(T2T_CODE) ORDER BY row_no) AS rn
        FROM barcodes WHERE EAN_CODE IS NOT NULL)
  WHERE rn = 1)"""


def _feed(legacy: bool) -> str:
    dated = "LASTDELV IS NOT NULL" + ("" if legacy else " AND coalesce(new_style, '') <> ''")
    qty = ("CASE WHEN gross > 0 THEN gross - coalesce(reserved, 0) ELSE 0 END" if legacy else
           "CASE WHEN gross > 0 THEN greatest(gross - coalesce(reserved, 0), 0) ELSE 0 END")
    size_flag = ("CASE WHEN gross > 0 AND qty <> 0 THEN 1 ELSE 0 END" if legacy else
                 "CASE WHEN qty > 0 THEN 1 ELSE 0 END")
    parent_sku = f"CASE WHEN {_ANY_SLOT} THEN new_style ELSE '' END" if legacy else "new_style"
    parent_flag = f"CASE WHEN {_ANY_GROSS if legacy else _ANY_NET} THEN 1 ELSE 0 END"
    parent_where = "coalesce(new_style, '') <> ''"
    rem2 = "rem1" if legacy else "rem2"
    return f"""dated AS (
  SELECT g.*, strftime(CASE WHEN lower(USER1) = 's19' THEN LASTDELV + INTERVAL 1 YEAR ELSE LASTDELV END,
                       '%Y/%m/%d') AS sort_date,
         coalesce(r1.name, '') AS rem_name, coalesce(r2.name, '') AS rem2_name
  FROM rollup g
  LEFT JOIN rem1 r1 ON coalesce(g.REM, '') = r1.id
  LEFT JOIN {rem2} r2 ON coalesce(g.REM2, '') = r2.id
  WHERE {dated}),
sizes AS (
  SELECT coalesce(g.new_style, '') || lpad(CAST(s.slot AS VARCHAR), 3, '0') AS sku,
         {_GROSS_OF} AS gross, {_RESERVED_OF} AS reserved, g.*, s.slot
  FROM dated g CROSS JOIN range(1, 14) s(slot)),
size_rows AS (
  SELECT sku, CAST({qty} AS BIGINT) AS qty, gross, sort_date, coalesce(bc.ean, '') AS ean,
         SELL, rem_name, rem2_name, USER1, REF, slot, new_style, LASTDELV, REM AS rem_id, REM2 AS rem2_id
  FROM sizes LEFT JOIN barcode_first bc USING (sku)
  WHERE gross IS NOT NULL),
feed AS (
  SELECT sku, qty, CAST({size_flag} AS INTEGER) AS is_in_stock, sort_date, ean, SELL AS price,
         rem_name AS REM, rem2_name AS REM2, USER1 AS season, REF, slot, new_style,
         LASTDELV, rem_id, rem2_id, USER1
  FROM size_rows
  UNION ALL
  SELECT {parent_sku} AS sku, CAST(0 AS BIGINT) AS qty, CAST({parent_flag} AS INTEGER) AS is_in_stock,
         sort_date, '' AS ean, SELL AS price, rem_name AS REM, rem2_name AS REM2, USER1 AS season,
         REF, 14 AS slot, new_style, LASTDELV, REM AS rem_id, REM2 AS rem2_id, USER1
  FROM dated WHERE {parent_where})"""


FEED_COLUMNS = "sku, qty, is_in_stock, sort_date, ean, price, REM, REM2, season"

_LEGACY_INPUTS = (LINES, BODY_TOKENS, LEGACY_CODES, NEW_STYLES, WHITELIST, COLOUR, ROLLUP)
_FEED_PARTS = (_remark_names("rem1", "REM1"), _remark_names("rem2", "REM2"), BARCODE_FIRST)

STOCK_ROLLUP_SQL = _with(*_LEGACY_INPUTS, select="SELECT * FROM rollup")

STOCK_ROLLUP_CORRECTED_SQL = _with(LINES, CORRECTED_CODES, NEW_STYLES, WHITELIST, COLOUR,
                                   CORRECTED_ROLLUP, select="SELECT * FROM rollup")

STOCK_FEED_SQL = _with(*_LEGACY_INPUTS, *_FEED_PARTS, _feed(True),
                       select=f"SELECT {FEED_COLUMNS} FROM feed")

STOCK_FEED_CORRECTED_SQL = _with(LINES, CORRECTED_CODES, NEW_STYLES, WHITELIST, COLOUR,
                                 CORRECTED_ROLLUP, *_FEED_PARTS, _feed(False),
                                 select=f"SELECT {FEED_COLUMNS} FROM feed")

EXPAND_FEED_ROWS_SQL = _with(
    "whitelist AS (SELECT SKU FROM listed_styles)", COLOUR, ROLLUP, *_FEED_PARTS, _feed(True),
    select=f"SELECT {FEED_COLUMNS} FROM feed")

FEED_ORDER_SQL = _with(
    *_LEGACY_INPUTS, *_FEED_PARTS, _feed(True),
    select=f"""SELECT {FEED_COLUMNS},
  CAST(CASE WHEN slot = 14 THEN count(*) OVER w ELSE row_number() OVER (w ORDER BY slot) END AS INTEGER)
    AS line_in_group
FROM feed
WINDOW w AS (PARTITION BY new_style, REF, LASTDELV, price, rem_id, rem2_id, USER1)""")

WEB_STYLE_CODES_SQL = _with(LINES, BODY_TOKENS, LEGACY_CODES, select="SELECT * FROM codes")

WEB_STYLE_CODES_CORRECTED_SQL = _with(LINES, CORRECTED_CODES, select="SELECT * FROM codes")

DISTINCT_WEB_STYLES_SQL = _with(LINES, BODY_TOKENS, LEGACY_CODES,
                                select="SELECT DISTINCT SKU FROM codes")

NEW_STYLES_SQL = _with(LINES, BODY_TOKENS, LEGACY_CODES, NEW_STYLES, select="SELECT SKU FROM new_styles")

WHITELIST_SYNC_SQL = _with(LINES, BODY_TOKENS, LEGACY_CODES, select="""
SELECT DISTINCT rtrim(SKU) AS SKU FROM listed_styles WHERE SKU IS NOT NULL
UNION SELECT DISTINCT rtrim(SKU) FROM codes""")

WHITELIST_SYNC_CORRECTED_SQL = _with(LINES, CORRECTED_CODES, select="""
SELECT DISTINCT rtrim(SKU) AS SKU FROM listed_styles WHERE SKU IS NOT NULL
UNION SELECT DISTINCT rtrim(SKU) FROM codes""")

LATEST_EXPORT = """latest AS (
  SELECT export_id FROM (SELECT DISTINCT export_id, fetched_at FROM web_export)
  ORDER BY fetched_at DESC, export_id DESC LIMIT 1)"""

WHITELIST_REBUILD_SQL = _with(LINES, BODY_TOKENS, LEGACY_CODES, LATEST_EXPORT, select="""
SELECT DISTINCT SKU FROM codes WHERE export_id = (SELECT export_id FROM latest)""")

FEED_REJECTS_SQL = _with(*_LEGACY_INPUTS, select=f"""
SELECT new_style, REF, SELL, USER1,
       CAST({_SLOT_COUNT} + CASE WHEN coalesce(new_style, '') <> '' THEN 1 ELSE 0 END AS INTEGER) AS lost_rows,
       'no_delivery_date' AS reason
FROM rollup
WHERE LASTDELV IS NULL AND ({_ANY_SLOT} OR coalesce(new_style, '') <> '')""")

PARENT_IN_STOCK_SQL = _with(*_LEGACY_INPUTS, select=f"""
SELECT {GROUP_KEY}, CAST(CASE WHEN {_ANY_GROSS} THEN 1 ELSE 0 END AS INTEGER) AS in_stock FROM rollup""")

SIZE_UNPIVOT = f"""unpivoted AS (
  SELECT g.new_style, g.REF, g.LASTDELV, g.SELL, g.REM, g.REM2, g.USER1, CAST(s.slot AS INTEGER) AS slot,
         {_GROSS_OF} AS gross, {_RESERVED_OF} AS reserved
  FROM rollup g CROSS JOIN range(1, 14) s(slot)),
size_unpivot AS (SELECT * FROM unpivoted WHERE gross IS NOT NULL)"""

SIZE_UNPIVOT_SQL = _with(*_LEGACY_INPUTS, SIZE_UNPIVOT, select="SELECT * FROM size_unpivot")

SKU_KEYS_SQL = _with(*_LEGACY_INPUTS, SIZE_UNPIVOT, select="""
SELECT new_style, REF, slot, coalesce(new_style, '') || lpad(CAST(slot AS VARCHAR), 3, '0') AS size_sku
FROM size_unpivot""")

NET_QUANTITY_SQL = _with(*_LEGACY_INPUTS, SIZE_UNPIVOT, select="""
SELECT new_style, REF, slot, gross, reserved,
       CAST(CASE WHEN gross > 0 THEN gross - coalesce(reserved, 0) ELSE 0 END AS BIGINT) AS net
FROM size_unpivot""")

SIZE_IN_STOCK_SQL = _with(*_LEGACY_INPUTS, SIZE_UNPIVOT, select="""
SELECT new_style, REF, slot, net, CAST(CASE WHEN gross > 0 AND net <> 0 THEN 1 ELSE 0 END AS INTEGER) AS in_stock
FROM (SELECT *, CAST(CASE WHEN gross > 0 THEN gross - coalesce(reserved, 0) ELSE 0 END AS BIGINT) AS net
      FROM size_unpivot)""")

OVERRESERVED_SIZES_SQL = _with(*_LEGACY_INPUTS, SIZE_UNPIVOT, select="""
SELECT coalesce(new_style, '') || lpad(CAST(slot AS VARCHAR), 3, '0') AS sku, REF, gross, reserved,
       gross - reserved AS net
FROM size_unpivot WHERE gross > 0 AND reserved > gross""")

PARENT_ROWS_SQL = _with(*_LEGACY_INPUTS, *_FEED_PARTS, _feed(True),
                        select=f"SELECT {FEED_COLUMNS} FROM feed WHERE slot = 14")

SELLABLE_SIZES_SQL = _with(
    "whitelist AS (SELECT SKU FROM listed_styles)", COLOUR, ROLLUP, SIZE_UNPIVOT, select="""
SELECT coalesce(new_style, '') || lpad(CAST(slot AS VARCHAR), 3, '0') AS sku,
       CAST(CASE WHEN gross > 0 THEN gross - coalesce(reserved, 0) ELSE 0 END AS BIGINT) AS qty,
       CAST(CASE WHEN gross > 0 AND gross - coalesce(reserved, 0) <> 0 THEN 1 ELSE 0 END AS INTEGER)
         AS is_in_stock
FROM size_unpivot""")

FEED_LINES_SQL = _with(*_LEGACY_INPUTS, *_FEED_PARTS, _feed(True), select="""
SELECT '"' || sku || '","' || CAST(qty AS VARCHAR) || '","' || CAST(is_in_stock AS VARCHAR) || '","'
       || sort_date || '","' || ean || '","'
       || coalesce(regexp_replace(regexp_replace(CAST(price AS VARCHAR), '(\\.[0-9]*?)0+$', '\\1'), '\\.$', ''), '')
       || '","' || REM || '","' || REM2 || '","' || coalesce(season, '') || '"' AS line
FROM feed""")

FEED_LINES_ESCAPED_SQL = _with(*_LEGACY_INPUTS, *_FEED_PARTS, _feed(True), select="""
SELECT '"' || replace(sku, '"', '""') || '","' || CAST(qty AS VARCHAR) || '","' || CAST(is_in_stock AS VARCHAR)
       || '","' || sort_date || '","' || replace(ean, '"', '""') || '","'
       || coalesce(regexp_replace(regexp_replace(CAST(price AS VARCHAR), '(\\.[0-9]*?)0+$', '\\1'), '\\.$', ''), '')
       || '","' || replace(REM, '"', '""') || '","' || replace(REM2, '"', '""') || '","'
       || replace(coalesce(season, ''), '"', '""') || '"' AS line
FROM feed""")

FEED_ROUNDTRIP_SQL = _with(*_LEGACY_INPUTS, *_FEED_PARTS, _feed(True), select="""
SELECT coalesce(sku, '') AS sku, qty, is_in_stock, coalesce(sort_date, '') AS sort_date,
       coalesce(ean, '') AS ean, price, coalesce(REM, '') AS REM, coalesce(REM2, '') AS REM2,
       coalesce(season, '') AS season
FROM feed""")

_STOCK_QTY = ", ".join([f"b.Q{10 + i}" for i in SLOTS] + [f"b.LY{10 + i}" for i in SLOTS])

BRANCH_FILTER_SQL = "SELECT * FROM branch_stock WHERE rtrim(BRANCH) IN ('A', 'G')"

COLOUR_DIMENSION_SQL = _with(COLOUR, select="SELECT code, colour_name, F7 FROM colour")

VALID_BARCODES_SQL = "SELECT * FROM barcodes WHERE EAN_CODE IS NOT NULL"

REMARK_FAMILY_SQL = """
SELECT row_no, coalesce(Name, '') AS name, coalesce(Id, '') AS id, coalesce(Property, '') AS property,
       'REM1' AS family
FROM remarks WHERE REM = 'REM1'"""

FIRST_REMARK_PER_ID_SQL = """
SELECT family, id, name, row_no FROM (
  SELECT REM AS family, coalesce(Id, '') AS id, Name AS name, row_no,
         row_number() OVER (PARTITION BY REM, coalesce(Id, '') ORDER BY row_no) AS rn
  FROM remarks)
WHERE rn = 1"""

BARCODE_LOOKUP_SQL = _with(BARCODE_FIRST, select="SELECT sku, ean FROM barcode_first")

REMARK_LOOKUP_SQL = _with(_remark_names("rem1", "REM1"), select="""
SELECT i.rem_id, coalesce(r.name, '') AS name
FROM (SELECT DISTINCT coalesce(REM, '') AS rem_id FROM styles) i LEFT JOIN rem1 r ON r.id = i.rem_id""")

REMARK2_LOOKUP_SQL = _with(_remark_names("rem1", "REM1"), select="""
SELECT i.rem2_id, coalesce(r.name, '') AS name
FROM (SELECT DISTINCT coalesce(REM2, '') AS rem2_id FROM styles) i LEFT JOIN rem1 r ON r.id = i.rem2_id""")

SEASON_SORT_DATE_SQL = """
SELECT REF, LASTDELV, USER1,
       strftime(CASE WHEN lower(USER1) = 's19' THEN LASTDELV + INTERVAL 1 YEAR ELSE LASTDELV END, '%Y/%m/%d')
         AS sort_date
FROM styles WHERE LASTDELV IS NOT NULL"""

STRIP_LINE_ENDINGS_SQL = """
SELECT row_no, replace(replace(replace(replace(EAN_CODE, chr(13), ''), chr(10), ''), chr(8232), ''),
                       chr(8233), '') AS ean_clean
FROM barcodes"""

PRICE_TEXT_SQL = """
SELECT REF, SELL,
       coalesce(regexp_replace(regexp_replace(CAST(SELL AS VARCHAR), '(\\.[0-9]*?)0+$', '\\1'), '\\.$', ''), '')
         AS price_text
FROM styles"""

STOCK_STYLE_JOIN_SQL = f"""
SELECT rtrim(b.REF) AS REF, b.COLOUR, b.BRANCH, b.landed_at, s.LASTDELV, s.SELL, s.REM, s.REM2, s.USER1,
       {_STOCK_QTY}
FROM branch_stock b JOIN styles s ON rtrim(b.REF) = rtrim(s.REF)"""

STOCK_COLOUR_JOIN_SQL = _with(COLOUR, select=f"""
SELECT b.REF, b.COLOUR, b.BRANCH, b.landed_at, c.F7, c.colour_name, {_STOCK_QTY}
FROM branch_stock b JOIN colour c ON rtrim(b.COLOUR) = c.code""")

LISTED_STOCK_SQL = f"""
SELECT b.REF, b.COLOUR, b.BRANCH, b.landed_at, {_STOCK_QTY}
FROM branch_stock b JOIN listed_styles l ON rtrim(b.REF) = rtrim(l.SKU)"""

WEB_EXPORT_REJECTS_SQL = _with(LINES, select="""
SELECT export_id, line_no, reason, line FROM (
  SELECT export_id, line_no, line,
         CASE WHEN line_no = 0 THEN 'header'
              WHEN strpos(text, chr(9)) = 0 THEN 'no_tab'
              WHEN length(rtrim(string_split(text, chr(9))[-1])) < 6 THEN 'short_sku' END AS reason
  FROM (SELECT *, CASE WHEN suffix(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END AS text
        FROM lines))
WHERE reason IS NOT NULL""")

LENIENT_KEY_MATCH_SQL = _with(LINES, BODY_TOKENS, LEGACY_CODES, """new_styles AS (
  SELECT DISTINCT upper(rtrim(c.SKU)) AS SKU FROM codes c
  WHERE NOT EXISTS (SELECT 1 FROM listed_styles l WHERE upper(rtrim(l.SKU)) = upper(rtrim(c.SKU))))""",
                              WHITELIST, f"""rollup AS (
  SELECT upper(rtrim(s.REF)) || c.F7 AS new_style, upper(rtrim(s.REF)) AS REF, s.LASTDELV, s.SELL, s.REM, s.REM2, s.USER1,
    {_QTY_SUMS}
  FROM branch_stock b
  JOIN styles s ON upper(rtrim(b.REF)) = upper(rtrim(s.REF))
  JOIN (SELECT right(rtrim(KEY), 3) AS code, F7 FROM lookups WHERE starts_with(upper(rtrim(KEY)), 'COL')) c
    ON upper(rtrim(b.COLOUR)) = upper(c.code)
  JOIN whitelist w ON upper(rtrim(b.REF)) = upper(rtrim(w.SKU))
  WHERE upper(rtrim(b.BRANCH)) IN ('A', 'G')
  GROUP BY upper(rtrim(s.REF)), c.F7, s.LASTDELV, s.SELL, s.REM, s.REM2, s.USER1)""",
                              select="SELECT * FROM rollup")
