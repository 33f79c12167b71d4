"""Reference SQL (DuckDB dialect) stating what the jobs in ``jobs`` return.

Each constant is a complete query over the input tables registered as views
under their own names (raw_listings, listing_state, listing_registry,
storage_objects, search_settings, fetched_pages, scraped_items). The tests run
them in DuckDB and compare with the Spark jobs. Replays are stated the slow,
obvious way: a recursive query that merges one run at a time.
"""

from __future__ import annotations

# DuckDB spellings of the cleaning rules: trim U+0020 only, literal brand
# removal, separators dropped, integers only when the text is an integer.
_PRICE_TEXT = "trim(replace(replace(price, '.', ''), ',', ''), ' ')"
_OBS_TEXT = "trim(observed_at, ' ')"

BRONZE_ROWS = f"""
SELECT
  trim(listing_id, ' ') AS listing_id,
  trim(title, ' ') AS title,
  CASE WHEN regexp_full_match({_PRICE_TEXT}, '[+-]?[0-9]+') THEN TRY_CAST({_PRICE_TEXT} AS INTEGER) END AS price,
  trim(brand, ' ') AS brand,
  trim(replace(product_line, brand, ''), ' ') AS product_line,
  trim(replace(model, brand, ''), ' ') AS model,
  trim(storage, ' ') AS storage,
  trim(ram, ' ') AS ram,
  trim(condition, ' ') AS condition,
  CASE WHEN shipping IS NULL OR shipping IN ('Envío gratis', 'Llega gratis', 'Llega gratis mañana')
       THEN 'free' ELSE 'paid' END AS shipping,
  trim(fingerprint, ' ') AS fingerprint,
  trim(url, ' ') AS url,
  CASE WHEN regexp_full_match({_OBS_TEXT}, '[+-]?[0-9]+') THEN to_timestamp(TRY_CAST({_OBS_TEXT} AS BIGINT)) END AS observed_at,
  trim(source, ' ') AS source,
  snapshot_at
FROM raw_listings
"""

SILVER_ROWS = f"""
SELECT * FROM ({BRONZE_ROWS}) b
WHERE listing_id IS NOT NULL AND title IS NOT NULL AND price IS NOT NULL
"""

NEWEST_RAW = """
SELECT r.* FROM raw_listings r
JOIN (SELECT source, max(snapshot_at) AS snapshot_at FROM raw_listings GROUP BY source) m
  USING (source, snapshot_at)
"""

RUN_BATCHES = f"""
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (
    PARTITION BY snapshot_at, listing_id
    ORDER BY observed_at DESC NULLS LAST, fingerprint DESC NULLS LAST, url DESC NULLS LAST, source DESC NULLS LAST,
             title DESC NULLS LAST, price DESC NULLS LAST, brand DESC NULLS LAST, product_line DESC NULLS LAST, model DESC NULLS LAST, storage DESC NULLS LAST, ram DESC NULLS LAST, condition DESC NULLS LAST, shipping DESC NULLS LAST) AS rn
  FROM ({SILVER_ROWS}) s
) WHERE rn = 1
"""

_STATE_COLS = "listing_id, previous_price, price, brand, product_line, model, storage, ram, condition, shipping, url, observed_at"
_TRACKED = ["price", "brand", "product_line", "model", "storage", "ram", "condition", "shipping", "url", "observed_at"]


def _change_pct(price: str, previous: str) -> str:
    raw = f"(CAST({price} AS DOUBLE) - CAST({previous} AS DOUBLE)) / CAST(nullif({previous}, 0) AS DOUBLE) * 100.0"
    return f"CAST(round(CAST(CAST({raw} AS VARCHAR) AS DECIMAL(38, 20)), 2) AS DOUBLE)"


def _replay(batches: str, with_state: bool, final: str = "") -> str:
    """State after merging each run of ``batches`` in order, one run per step
    of a recursive query. Every id that will ever exist is carried from step 0
    with a ``present`` flag, so each step is a single left join. ``final`` is a
    query over all steps ``st`` to return instead of the last state."""
    state_ids = "SELECT listing_id FROM listing_state UNION " if with_state else ""
    start_state = (
        f"LEFT JOIN listing_state s USING (listing_id)" if with_state
        else "LEFT JOIN (SELECT NULL::VARCHAR AS listing_id, NULL::INTEGER AS previous_price, "
        + ", ".join(f"NULL::{'INTEGER' if c == 'price' else 'TIMESTAMPTZ' if c == 'observed_at' else 'VARCHAR'} AS {c}" for c in _TRACKED)
        + " WHERE false) s USING (listing_id)"
    )
    take = "(NOT st.present OR b.observed_at > st.observed_at)"
    step_cols = ", ".join(
        f"CASE WHEN b.listing_id IS NOT NULL AND {take} THEN b.{c} ELSE st.{c} END" for c in _TRACKED
    )
    return f"""
WITH RECURSIVE
batches AS ({batches}),
runs AS (SELECT snapshot_at, row_number() OVER (ORDER BY snapshot_at) AS k FROM (SELECT DISTINCT snapshot_at FROM batches)),
b AS (SELECT batches.*, runs.k FROM batches JOIN runs USING (snapshot_at)),
ids AS ({state_ids}SELECT DISTINCT listing_id FROM batches),
st(k, present, listing_id, previous_price, {', '.join(_TRACKED)}) AS (
  SELECT 0, s.listing_id IS NOT NULL, ids.listing_id, s.previous_price, {', '.join('s.' + c for c in _TRACKED)}
  FROM ids {start_state}
  UNION ALL
  SELECT st.k + 1,
         st.present OR b.listing_id IS NOT NULL,
         st.listing_id,
         CASE WHEN b.listing_id IS NOT NULL AND {take}
              THEN (CASE WHEN st.present THEN st.price END) ELSE st.previous_price END,
         {step_cols}
  FROM st LEFT JOIN b ON b.listing_id = st.listing_id AND b.k = st.k + 1
  WHERE st.k < (SELECT coalesce(max(k), 0) FROM runs)
)
{final or f"SELECT {_STATE_COLS} FROM st WHERE present AND k = (SELECT coalesce(max(k), 0) FROM runs)"}
"""


def _report(state: str) -> str:
    return f"""
SELECT listing_id, previous_price, price, {_change_pct('price', 'previous_price')} AS change_pct,
       brand, product_line, model,
       CASE WHEN previous_price IS NULL THEN 'new' ELSE 'changed' END AS status,
       observed_at AS entered_at
FROM ({state}) st
WHERE previous_price IS NULL OR previous_price <> price
ORDER BY status, listing_id
"""


REPLAY_ALL_RUNS = _replay(RUN_BATCHES, with_state=True)
REBUILD_STATE_FROM_HISTORY = _replay(RUN_BATCHES, with_state=False)
STATE_AS_OF = _replay(
    f"SELECT * FROM ({RUN_BATCHES}) x WHERE snapshot_at <= TIMESTAMPTZ '2024-05-14 23:59:59+00'", with_state=True
)
REPORT_AFTER_REPLAY = _report(REPLAY_ALL_RUNS)
PRICE_UPDATE_REPORT = _report("SELECT * FROM listing_state")

LAST_RUN = "(SELECT max(snapshot_at) FROM raw_listings)"

STALE_REPORT_ROWS = f"""
SELECT listing_id, status, price, previous_price, entered_at FROM ({REPORT_AFTER_REPLAY}) r
WHERE listing_id NOT IN (SELECT listing_id FROM ({SILVER_ROWS}) s WHERE snapshot_at = {LAST_RUN})
"""

FRESH_REPORT_ROWS = f"""
SELECT r.* FROM ({REPORT_AFTER_REPLAY}) r
WHERE EXISTS (SELECT 1 FROM ({RUN_BATCHES}) b
              WHERE b.snapshot_at = {LAST_RUN} AND b.listing_id = r.listing_id AND b.observed_at = r.entered_at)
ORDER BY status, listing_id
"""

TOP_PRICE_DROPS = f"""
SELECT brand, CAST(rnk AS INTEGER) AS rank, listing_id, model, previous_price, price, change_pct FROM (
  SELECT *, row_number() OVER (PARTITION BY brand ORDER BY change_pct, listing_id) AS rnk
  FROM ({REPORT_AFTER_REPLAY}) r WHERE status = 'changed' AND change_pct < 0
) WHERE rnk <= 10
"""

_MERGE_BATCH = f"""
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (
    PARTITION BY listing_id
    ORDER BY observed_at DESC NULLS LAST, fingerprint DESC NULLS LAST, url DESC NULLS LAST, source DESC NULLS LAST,
             title DESC NULLS LAST, price DESC NULLS LAST, brand DESC NULLS LAST, product_line DESC NULLS LAST, model DESC NULLS LAST, storage DESC NULLS LAST, ram DESC NULLS LAST, condition DESC NULLS LAST, shipping DESC NULLS LAST, snapshot_at DESC NULLS LAST) AS rn
  FROM ({SILVER_ROWS}) s
  WHERE (source, snapshot_at) IN (SELECT (source, max(snapshot_at)) FROM raw_listings GROUP BY source)
) WHERE rn = 1
"""


def _merge(only_newer: bool) -> str:
    later = "b.observed_at > s.observed_at" if only_newer else "true"
    take = f"(b.listing_id IS NOT NULL AND (s.listing_id IS NULL OR coalesce({later}, false)))"
    cols = ", ".join(f"CASE WHEN {take} THEN b.{c} ELSE s.{c} END AS {c}" for c in _TRACKED)
    return f"""
SELECT coalesce(s.listing_id, b.listing_id) AS listing_id,
       CASE WHEN {take} THEN (CASE WHEN s.listing_id IS NOT NULL THEN s.price END) ELSE s.previous_price END AS previous_price,
       {cols}
FROM listing_state s FULL OUTER JOIN ({_MERGE_BATCH}) b ON s.listing_id = b.listing_id
"""


MERGE_RUN_INTO_STATE = _merge(True)
MERGE_RUN_UNCONDITIONAL = _merge(False)
DAILY_RUN = _report(MERGE_RUN_INTO_STATE)

REGISTRY_UPSERT = """
SELECT listing_id, url FROM listing_state
UNION ALL
SELECT listing_id, url FROM listing_registry WHERE listing_id NOT IN (SELECT listing_id FROM listing_state)
"""

REGISTRY_LINK_CHANGES = """
SELECT r.listing_id, r.url AS registry_url, s.url AS state_url
FROM listing_registry r JOIN listing_state s USING (listing_id) WHERE r.url <> s.url
"""

CHECK_GOLD_NOT_NULL = """
SELECT 'listing_state' AS table_name, 'listing_id' AS column_name, count(*) FILTER (WHERE listing_id IS NULL) AS null_rows FROM listing_state
UNION ALL SELECT 'listing_state', 'price', count(*) FILTER (WHERE price IS NULL) FROM listing_state
UNION ALL SELECT 'listing_state', 'observed_at', count(*) FILTER (WHERE observed_at IS NULL) FROM listing_state
UNION ALL SELECT 'listing_registry', 'listing_id', count(*) FILTER (WHERE listing_id IS NULL) FROM listing_registry
UNION ALL SELECT 'listing_registry', 'url', count(*) FILTER (WHERE url IS NULL) FROM listing_registry
"""

LISTING_PRICE_TRENDS = """
SELECT listing_id, previous_price, price,
       CASE WHEN previous_price IS NULL THEN 'new' WHEN price > previous_price THEN 'up'
            WHEN price < previous_price THEN 'down' ELSE 'same' END AS trend
FROM listing_state
"""

RAW_TO_BRONZE = f"SELECT * FROM ({BRONZE_ROWS}) b WHERE (source, snapshot_at) IN (SELECT (source, max(snapshot_at)) FROM raw_listings GROUP BY source)"
BRONZE_TO_SILVER = f"SELECT * FROM ({SILVER_ROWS}) s WHERE (source, snapshot_at) IN (SELECT (source, max(snapshot_at)) FROM raw_listings GROUP BY source)"
SILVER_HISTORY = SILVER_ROWS
COMPACT_SILVER = SILVER_ROWS
UNION_LATEST_SNAPSHOTS = NEWEST_RAW

WRITE_RAW_SNAPSHOTS = """
SELECT *, strftime(snapshot_at AT TIME ZONE 'UTC', '%Y-%m-%d_%H-%M-%S') AS snapshot FROM raw_listings
"""

RETAIN_RECENT_SNAPSHOTS = """
SELECT r.* FROM raw_listings r
WHERE r.snapshot_at >= (SELECT max(snapshot_at) FROM raw_listings) - INTERVAL 7 DAY
   OR r.snapshot_at = (SELECT max(snapshot_at) FROM raw_listings x WHERE x.source = r.source)
"""

REJECTED_RAW_ROWS = f"""
SELECT b.listing_id, b.source, b.snapshot_at, b.fingerprint, r.price AS raw_price,
       CASE WHEN b.title IS NULL THEN 'no_title' WHEN b.price IS NULL THEN 'no_price' ELSE 'no_id' END AS reason
FROM (SELECT *, row_number() OVER () AS rid FROM raw_listings) r
JOIN (SELECT *, row_number() OVER () AS rid FROM ({BRONZE_ROWS}) x) b USING (rid)
WHERE b.listing_id IS NULL OR b.title IS NULL OR b.price IS NULL
"""

PRICE_HISTORY = f"""
SELECT listing_id, snapshot_at, price, observed_at,
       lag(snapshot_at) OVER w AS previous_snapshot_at, lag(price) OVER w AS previous_price
FROM ({RUN_BATCHES}) b
WINDOW w AS (PARTITION BY listing_id ORDER BY snapshot_at)
"""

PRICE_CHANGE_EVENTS = f"""
SELECT listing_id, snapshot_at, previous_snapshot_at, previous_price, price,
       {_change_pct('price', 'previous_price')} AS change_pct,
       CASE WHEN price > previous_price THEN 'up' ELSE 'down' END AS direction
FROM ({PRICE_HISTORY}) h WHERE previous_price IS NOT NULL AND previous_price <> price
"""

LISTING_PRESENCE_SPANS = f"""
SELECT listing_id, min(snapshot_at) AS first_seen, max(snapshot_at) AS last_seen, count(*) AS runs_seen,
       min(price) AS min_price, max(price) AS max_price,
       max(snapshot_at) = {LAST_RUN} AS in_last_run
FROM ({PRICE_HISTORY}) h GROUP BY listing_id
"""

_SOURCE_SNAPS = """
SELECT source,
       max(snapshot_at) FILTER (WHERE rnk = 1) AS newest_snapshot_at,
       max(snapshot_at) FILTER (WHERE rnk = 2) AS previous_snapshot_at
FROM (SELECT source, snapshot_at, dense_rank() OVER (PARTITION BY source ORDER BY snapshot_at DESC) AS rnk
      FROM (SELECT DISTINCT source, snapshot_at FROM raw_listings))
GROUP BY source
"""


def _at(which: str) -> str:
    return f"""
SELECT source, listing_id, snapshot_at, price FROM (
  SELECT s.*, row_number() OVER (PARTITION BY s.source, s.listing_id
                                 ORDER BY observed_at DESC NULLS LAST, fingerprint DESC NULLS LAST, url DESC NULLS LAST,
                                          price DESC NULLS LAST) AS rn
  FROM ({SILVER_ROWS}) s JOIN ({_SOURCE_SNAPS}) p ON p.source = s.source AND p.{which} = s.snapshot_at
) WHERE rn = 1
"""


DELISTED_SINCE_LAST_RUN = f"""
SELECT p.source, p.listing_id, p.snapshot_at AS previous_snapshot_at, p.price AS last_price
FROM ({_at('previous_snapshot_at')}) p
WHERE NOT EXISTS (SELECT 1 FROM ({_at('newest_snapshot_at')}) n WHERE n.source = p.source AND n.listing_id = p.listing_id)
"""

NEW_SINCE_LAST_RUN = f"""
SELECT n.source, n.listing_id, n.snapshot_at, n.price
FROM ({_at('newest_snapshot_at')}) n
WHERE NOT EXISTS (SELECT 1 FROM ({_at('previous_snapshot_at')}) p WHERE n.source = p.source AND n.listing_id = p.listing_id)
"""

SNAPSHOT_DIFF_COUNTS = f"""
SELECT ss.source, ss.previous_snapshot_at, ss.newest_snapshot_at,
  (SELECT count(*) FROM ({_at('newest_snapshot_at')}) n WHERE n.source = ss.source
     AND NOT EXISTS (SELECT 1 FROM ({_at('previous_snapshot_at')}) p WHERE p.source = n.source AND p.listing_id = n.listing_id)) AS added,
  (SELECT count(*) FROM ({_at('previous_snapshot_at')}) p WHERE p.source = ss.source
     AND NOT EXISTS (SELECT 1 FROM ({_at('newest_snapshot_at')}) n WHERE p.source = n.source AND p.listing_id = n.listing_id)) AS removed,
  (SELECT count(*) FROM ({_at('previous_snapshot_at')}) p JOIN ({_at('newest_snapshot_at')}) n USING (source, listing_id)
     WHERE p.source = ss.source AND p.price <> n.price) AS repriced,
  (SELECT count(*) FROM ({_at('previous_snapshot_at')}) p JOIN ({_at('newest_snapshot_at')}) n USING (source, listing_id)
     WHERE p.source = ss.source AND p.price = n.price) AS unchanged
FROM ({_SOURCE_SNAPS}) ss WHERE ss.previous_snapshot_at IS NOT NULL
"""

DAILY_CHANGE_COUNTS = f"""
SELECT snapshot_at,
  count(*) FILTER (WHERE ref IS NULL) AS new_count,
  count(*) FILTER (WHERE price > ref) AS up_count,
  count(*) FILTER (WHERE price < ref) AS down_count,
  count(*) FILTER (WHERE price = ref) AS same_count
FROM (SELECT h.*, coalesce(h.previous_price, s.price) AS ref
      FROM ({PRICE_HISTORY}) h LEFT JOIN listing_state s USING (listing_id))
GROUP BY snapshot_at
"""

MISSED_RUNS = """
WITH pairs AS (SELECT DISTINCT source, snapshot_at FROM raw_listings)
SELECT s.source, r.snapshot_at,
       (SELECT count(*) FROM pairs p WHERE p.source = s.source AND p.snapshot_at > r.snapshot_at) AS runs_behind
FROM (SELECT DISTINCT source FROM pairs) s, (SELECT DISTINCT snapshot_at FROM pairs) r
WHERE NOT EXISTS (SELECT 1 FROM pairs p WHERE p.source = s.source AND p.snapshot_at = r.snapshot_at)
"""

DUPLICATE_LISTING_ROWS = f"""
SELECT listing_id, snapshot_at, count(*) AS row_count, count(DISTINCT price) AS distinct_prices,
       count(DISTINCT source) AS source_count
FROM ({SILVER_ROWS}) s GROUP BY listing_id, snapshot_at HAVING count(*) >= 2
"""

HYPHEN_VARIANT_IDS = """
SELECT regexp_extract(listing_id, '^MLA-?([0-9]+)$', 1) AS digits,
       count(*) FILTER (WHERE listing_id LIKE 'MLA-%') AS hyphen_rows,
       count(*) FILTER (WHERE listing_id NOT LIKE 'MLA-%') AS plain_rows
FROM raw_listings WHERE regexp_full_match(listing_id, 'MLA-?[0-9]+')
GROUP BY 1 HAVING hyphen_rows > 0 AND plain_rows > 0
"""

BRAND_MODEL_PRICE_STATS = f"""
SELECT snapshot_at, brand, model, count(*) AS listings, min(price) AS min_price, max(price) AS max_price,
       avg(CAST(price AS DOUBLE)) AS avg_price
FROM ({RUN_BATCHES}) b GROUP BY snapshot_at, brand, model
"""

SHIPPING_MIX_BY_SOURCE = f"""
SELECT snapshot_at, source, count(*) FILTER (WHERE shipping = 'free') AS free_rows,
       count(*) FILTER (WHERE shipping = 'paid') AS paid_rows
FROM ({SILVER_ROWS}) s GROUP BY snapshot_at, source
"""

RUN_AUDIT_COUNTS = f"""
SELECT snapshot_at, stage, source, 'INFO' AS level, row_count FROM (
  SELECT snapshot_at, source, count(*) AS n_raw, count(*) AS n_bronze,
         count(*) FILTER (WHERE listing_id IS NOT NULL AND title IS NOT NULL AND price IS NOT NULL) AS n_silver
  FROM ({BRONZE_ROWS}) b GROUP BY snapshot_at, source
) UNPIVOT (row_count FOR stage IN (n_raw AS 'raw', n_bronze AS 'bronze', n_silver AS 'silver'))
"""

_SNAPSHOT_KEYS = """
SELECT split_part(object_key, '/', 1) AS layer, split_part(object_key, '/', 2) AS source,
       split_part(object_key, '/', 3) AS folder, size_bytes, len(string_split(object_key, '/')) AS nseg
FROM storage_objects
"""

LIST_SNAPSHOTS = f"""
SELECT layer, source, ts AS snapshot_at, count(*) AS object_count, sum(size_bytes) AS total_bytes FROM (
  SELECT layer, source, size_bytes,
         try_strptime(substr(folder, length(source) + 2), '%Y-%m-%d_%H-%M-%S') AS ts
  FROM ({_SNAPSHOT_KEYS}) k
  WHERE nseg >= 4 AND starts_with(folder, source || '_')
    AND regexp_full_match(substr(folder, length(source) + 2), '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}_[0-9]{{2}}-[0-9]{{2}}-[0-9]{{2}}')
) WHERE ts IS NOT NULL
GROUP BY layer, source, ts
"""

LATEST_SNAPSHOT_PER_SOURCE = f"""
SELECT layer, source, max(snapshot_at) AS snapshot_at, strftime(max(snapshot_at), '%Y-%m-%d_%H-%M-%S') AS snapshot
FROM ({LIST_SNAPSHOTS}) s GROUP BY layer, source
"""

LIST_STORED_SOURCES = f"SELECT DISTINCT layer, source FROM ({LIST_SNAPSHOTS}) s"

SEED_SEARCH_URLS = """
SELECT source, condition,
  replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(url_template,
    '{brand}', chr(1)), '{condition}', chr(2)), '{page_number}', chr(3)), '{memory}', chr(4)), '{ram}', chr(5)),
    chr(1), source), chr(2), condition), chr(3), CAST(page_offset AS VARCHAR)),
    chr(4), coalesce(storage_facet, '')), chr(5), coalesce(ram_facet, '')) AS url
FROM search_settings
"""

PAGES_WITH_LISTING_ID = """
SELECT page_id, url, regexp_extract(url, 'MLA-?[0-9]+') AS listing_id FROM fetched_pages
WHERE regexp_matches(url, 'MLA-?[0-9]+')
"""

STAMP_PAGE_PROVENANCE = """
SELECT page_id, url, CAST(CAST(floor(epoch_us(fetched_at) / 1000000) AS BIGINT) AS VARCHAR) AS observed_at FROM fetched_pages
"""

# Python's str.strip() whitespace, in RE2 syntax.
_WS = r"[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"

_ITEM_ROWS = f"""
SELECT regexp_extract(url, 'MLA-?[0-9]+') AS listing_id, url,
  regexp_replace(regexp_replace(replace(replace(title[1], chr(13), ' '), chr(10), ' '), '^{_WS}+', ''), '{_WS}+$', '') AS title,
  shipping[1] AS shipping,
  regexp_replace(regexp_replace(split_part(condition[1], '|', 1), '^{_WS}+', ''), '{_WS}+$', '') AS condition,
  price[1] AS price, storage[1] AS storage, brand[1] AS brand, product_line[1] AS product_line,
  model[1] AS model, ram[1] AS ram,
  CAST(fetched_epoch AS VARCHAR) AS observed_at, source, snapshot_at, fetched_epoch
FROM scraped_items
WHERE regexp_matches(url, 'MLA-?[0-9]+') AND len(price) > 0
"""

ITEMS_TO_RAW_ROWS = f"""
SELECT listing_id, url, title, shipping, condition, price, storage, brand, product_line, model, ram,
       fingerprint, observed_at, source, snapshot_at FROM (
  SELECT *, row_number() OVER (PARTITION BY snapshot_at, fingerprint
                             ORDER BY fetched_epoch, source, url, listing_id NULLS FIRST, title NULLS FIRST, shipping NULLS FIRST, condition NULLS FIRST, price NULLS FIRST, storage NULLS FIRST, brand NULLS FIRST, product_line NULLS FIRST, model NULLS FIRST, ram NULLS FIRST, observed_at NULLS FIRST) AS rn
  FROM (SELECT *, sha256(coalesce(title, '') || '|' || coalesce(price, '') || '|' || listing_id) AS fingerprint
        FROM ({_ITEM_ROWS}) i)
) WHERE rn = 1
"""

REDEDUPE_RAW_HISTORY = """
SELECT listing_id, url, title, shipping, condition, price, storage, brand, product_line, model, ram,
       fingerprint, observed_at, source, snapshot_at FROM (
  SELECT * EXCLUDE (fingerprint), nf AS fingerprint,
         row_number() OVER (PARTITION BY snapshot_at, nf
                            ORDER BY TRY_CAST(observed_at AS BIGINT) NULLS FIRST, source NULLS FIRST, url NULLS FIRST,
                                     listing_id NULLS FIRST, title NULLS FIRST, shipping NULLS FIRST, condition NULLS FIRST, price NULLS FIRST, storage NULLS FIRST, brand NULLS FIRST, product_line NULLS FIRST, model NULLS FIRST, ram NULLS FIRST, observed_at NULLS FIRST) AS rn
  FROM (SELECT *, sha256(coalesce(title, '') || '|' || coalesce(price, '') || '|' || coalesce(listing_id, '')) AS nf
        FROM raw_listings)
) WHERE rn = 1
"""

_RUN_NO = "(SELECT snapshot_at, row_number() OVER (ORDER BY snapshot_at) AS run_no FROM (SELECT DISTINCT snapshot_at FROM raw_listings))"

LISTING_REAPPEARANCES = f"""
SELECT h.listing_id, h.snapshot_at, h.previous_snapshot_at, a.run_no - b.run_no - 1 AS missed_runs,
       h.previous_price, h.price, {_change_pct('h.price', 'h.previous_price')} AS change_pct
FROM ({PRICE_HISTORY}) h
JOIN {_RUN_NO} a ON a.snapshot_at = h.snapshot_at
JOIN {_RUN_NO} b ON b.snapshot_at = h.previous_snapshot_at
WHERE a.run_no - b.run_no > 1
"""

PRICE_DROP_ALERTS = f"""
SELECT listing_id, snapshot_at, previous_snapshot_at, previous_price, price, change_pct
FROM ({PRICE_CHANGE_EVENTS}) e
WHERE snapshot_at = {LAST_RUN} AND direction = 'down' AND change_pct <= -10.0
"""

SOURCE_OVERLAP = """
SELECT snapshot_at, count(*) AS listings,
       count(*) FILTER (WHERE n_sources > 1) AS multi_source_listings,
       coalesce(sum(n_rows) FILTER (WHERE n_sources > 1), 0) AS multi_source_rows
FROM (SELECT snapshot_at, listing_id, count(DISTINCT source) AS n_sources, count(*) AS n_rows
      FROM raw_listings GROUP BY snapshot_at, listing_id)
GROUP BY snapshot_at
"""

LISTING_PRICE_VOLATILITY = f"""
SELECT listing_id, count(*) AS runs_seen,
       count(*) FILTER (WHERE previous_price IS NOT NULL AND previous_price <> price) AS price_changes,
       min(price) AS min_price, max(price) AS max_price,
       {_change_pct('max(price)', 'min(price)')} AS spread_pct
FROM ({PRICE_HISTORY}) h GROUP BY listing_id
"""

# A version is told apart from the one before by its values' text.
_VERSION = "price, brand, product_line, model, storage, ram, condition, shipping"
LISTING_VERSION_HISTORY = _replay(RUN_BATCHES, True, final=f"""
SELECT listing_id, valid_from, lead(valid_from) OVER (PARTITION BY listing_id ORDER BY k) AS valid_to, {_VERSION}
FROM (SELECT *, observed_at AS valid_from,
             lag(CAST(row({_VERSION}) AS VARCHAR)) OVER (PARTITION BY listing_id ORDER BY k) AS before
      FROM st WHERE present)
WHERE before IS DISTINCT FROM CAST(row({_VERSION}) AS VARCHAR)
""")

DAILY_RUNS_ON_STANDING_LAKE = _replay(RUN_BATCHES, True, final="""
SELECT snapshot_at,
       count(*) FILTER (WHERE present AND NOT was_present) AS inserted,
       count(*) FILTER (WHERE was_present AND observed_at > was_observed_at) AS updated,
       count(*) FILTER (WHERE present) AS state_rows,
       count(*) FILTER (WHERE present) + (SELECT count(*) FROM listing_registry r WHERE NOT EXISTS (
           SELECT 1 FROM st s WHERE s.k = q.k AND s.present AND s.listing_id = r.listing_id)) AS registry_rows,
       count(*) FILTER (WHERE present AND previous_price IS NULL) AS new_rows,
       count(*) FILTER (WHERE present AND previous_price <> price) AS changed_rows
FROM (SELECT *, lag(present) OVER w AS was_present, lag(observed_at) OVER w AS was_observed_at
      FROM st WINDOW w AS (PARTITION BY listing_id ORDER BY k)) q JOIN runs USING (k)
GROUP BY snapshot_at, k
""")

_SPACES = "'[\\s\\x{1C}-\\x{1F}\\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200A}\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}\\x{0B}]+'"
_SPELLED = ", ".join(f"lower(regexp_replace({c}, {_SPACES}, '', 'g')) AS {c}" for c in ("brand", "model", "storage", "condition"))
BEST_OFFER_PER_PHONE = f"""
SELECT brand, model, storage, condition, count(*) AS listings,
       list_sort(list(price))[CAST(ceil(count(*) / 2.0) AS BIGINT)] AS median_price,
       min(price) AS lowest_price, arg_min(listing_id, (price, listing_id)) AS listing_id, arg_min(url, (price, listing_id)) AS url
FROM (SELECT * REPLACE (CASE WHEN starts_with(model, brand) THEN substr(model, length(brand) + 1) ELSE model END AS model)
      FROM (SELECT listing_id, url, price, {_SPELLED} FROM ({_MERGE_BATCH}) b))
WHERE brand <> '' AND model <> '' AND storage <> '' AND condition <> '' AND price > 0
GROUP BY brand, model, storage, condition
"""

_QUERY = "string_split(regexp_extract(url, '^[^?#]*[?]([^#]*)', 1), '&')"
SELLER_OFFERS_ON_CATALOG_PAGES = f"""
SELECT snapshot_at, catalog_id, offer_id, seller, price,
       min(price) OVER (PARTITION BY snapshot_at, catalog_id) AS min_price, max(price) OVER (PARTITION BY snapshot_at, catalog_id) AS max_price
FROM (SELECT *, row_number() OVER (PARTITION BY snapshot_at, catalog_id, offer_id
             ORDER BY observed_at DESC NULLS LAST, fingerprint DESC NULLS LAST, url DESC, source DESC NULLS LAST, title DESC, price DESC) AS rn
      FROM (SELECT *, regexp_extract(url, '/p/(MLA-?[0-9]+)', 1) AS catalog_id,
                   substr(list_filter({_QUERY}, lambda p: starts_with(p, 'item='))[1], 6) AS offer_id,
                   nullif(regexp_extract(list_filter({_QUERY}, lambda p: starts_with(p, 'pdp_filters='))[1], 'seller_([0-9]+)', 1), '') AS seller
            FROM ({SILVER_ROWS}) s)
      WHERE catalog_id <> '' AND offer_id <> '')
WHERE rn = 1
"""

_GB = "CAST(regexp_extract({0}, '^[0-9]+') AS INTEGER) * CASE WHEN ends_with({0}, 'tb') THEN 1024 ELSE 1 END"
BEST_VALUE_OFFERS = f"""
WITH offers AS (
  SELECT s.listing_id, s.condition, b.brand, b.model, {_GB.format("s.storage")} AS storage_gb, {_GB.format("s.ram")} AS ram_gb, b.price, b.url
  FROM ({_MERGE_BATCH}) b JOIN (
    SELECT listing_id, {", ".join(f"lower(regexp_replace({c}, {_SPACES}, '', 'g')) AS {c}" for c in ("condition", "storage", "ram"))}
    FROM ({_MERGE_BATCH}) m) s USING (listing_id)
  WHERE s.condition <> '' AND b.price > 0 AND regexp_full_match(s.storage, '[0-9]{{1,6}}(gb|tb)') AND regexp_full_match(s.ram, '[0-9]{{1,6}}(gb|tb)'))
SELECT * FROM offers o WHERE NOT EXISTS (
  SELECT 1 FROM offers x WHERE x.condition = o.condition AND x.price <= o.price AND x.storage_gb >= o.storage_gb AND x.ram_gb >= o.ram_gb
    AND (x.price < o.price OR x.storage_gb > o.storage_gb OR x.ram_gb > o.ram_gb))
"""



def _words(text: str) -> str:
    return f"list_filter(string_split_regex(lower({text}), {_SPACES}), lambda w: w <> '')"


def _padded(words: str) -> str:
    return f"(' ' || array_to_string({words}, ' ') || ' ')"


PHONES_FROM_TITLES = f"""
WITH spelled AS (SELECT DISTINCT {_words("brand")} AS b, {_words("model")} AS m FROM ({SILVER_ROWS}) s),
phones AS (
  SELECT DISTINCT list_concat(b, CASE WHEN m[1:len(b)] = b THEN m[len(b) + 1:] ELSE m END) AS p
  FROM spelled WHERE len(b) > 0 AND len(m) > 0 AND m <> b),
unnamed AS (
  SELECT listing_id, snapshot_at, title, {_padded(_words("title"))} AS t FROM ({RUN_BATCHES}) r
  WHERE coalesce(len({_words("brand")}), 0) = 0 OR coalesce(len({_words("model")}), 0) = 0)
SELECT listing_id, snapshot_at, any_value(title) AS title, arg_max(array_to_string(p, ' '), (len(p), -strpos(t, {_padded("p")}))) AS phone
FROM unnamed LEFT JOIN phones ON contains(t, {_padded("p")})
GROUP BY listing_id, snapshot_at
"""

_NO_HYPHEN = "regexp_replace(trim(listing_id, ' '), '^MLA-([0-9]+)$', 'MLA\\1')"
CORRECT_FALSE_REPORT_ENTRIES = f"""
WITH mended_listings AS (
  SELECT * REPLACE ({_NO_HYPHEN} AS listing_id, regexp_replace(trim(price, ' '), '[.,][0-9]{{1,2}}$', '') AS price) FROM raw_listings),
mended_start AS (
  SELECT * REPLACE ({_NO_HYPHEN} AS listing_id) FROM listing_state
  QUALIFY row_number() OVER (PARTITION BY {_NO_HYPHEN} ORDER BY observed_at DESC, starts_with(listing_id, 'MLA-')) = 1),
mended AS (SELECT * FROM ({REPLAY_ALL_RUNS.replace("raw_listings", "mended_listings").replace("listing_state", "mended_start")}) m),
entries AS (
  SELECT listing_id, previous_price, price, {_NO_HYPHEN} AS mended_id FROM ({REPLAY_ALL_RUNS}) f WHERE previous_price IS DISTINCT FROM price)
SELECT e.*, m.previous_price AS mended_previous_price, m.price AS mended_price
FROM entries e LEFT JOIN mended m ON m.listing_id = e.mended_id
WHERE NOT EXISTS (
  SELECT 1 FROM mended r WHERE r.listing_id = e.mended_id AND r.previous_price IS DISTINCT FROM r.price
    AND r.previous_price IS NOT DISTINCT FROM e.previous_price AND r.price = e.price)
"""

# Query name -> reference SQL, for every job whose result SQL can state.
QUERIES = {
    "raw_to_bronze": RAW_TO_BRONZE,
    "bronze_to_silver": BRONZE_TO_SILVER,
    "silver_history": SILVER_HISTORY,
    "compact_silver": COMPACT_SILVER,
    "union_latest_snapshots": UNION_LATEST_SNAPSHOTS,
    "write_raw_snapshots": WRITE_RAW_SNAPSHOTS,
    "retain_recent_snapshots": RETAIN_RECENT_SNAPSHOTS,
    "rejected_raw_rows": REJECTED_RAW_ROWS,
    "merge_run_into_state": MERGE_RUN_INTO_STATE,
    "merge_run_unconditional": MERGE_RUN_UNCONDITIONAL,
    "daily_run": DAILY_RUN,
    "registry_upsert": REGISTRY_UPSERT,
    "registry_link_changes": REGISTRY_LINK_CHANGES,
    "check_gold_not_null": CHECK_GOLD_NOT_NULL,
    "price_update_report": PRICE_UPDATE_REPORT,
    "listing_price_trends": LISTING_PRICE_TRENDS,
    "replay_all_runs": REPLAY_ALL_RUNS,
    "incremental_refresh": REPLAY_ALL_RUNS,
    "rebuild_state_from_history": REBUILD_STATE_FROM_HISTORY,
    "state_as_of": STATE_AS_OF,
    "report_after_replay": REPORT_AFTER_REPLAY,
    "stale_report_rows": STALE_REPORT_ROWS,
    "fresh_report_rows": FRESH_REPORT_ROWS,
    "top_price_drops": TOP_PRICE_DROPS,
    "price_history": PRICE_HISTORY,
    "price_change_events": PRICE_CHANGE_EVENTS,
    "listing_presence_spans": LISTING_PRESENCE_SPANS,
    "delisted_since_last_run": DELISTED_SINCE_LAST_RUN,
    "new_since_last_run": NEW_SINCE_LAST_RUN,
    "snapshot_diff_counts": SNAPSHOT_DIFF_COUNTS,
    "daily_change_counts": DAILY_CHANGE_COUNTS,
    "missed_runs": MISSED_RUNS,
    "duplicate_listing_rows": DUPLICATE_LISTING_ROWS,
    "hyphen_variant_ids": HYPHEN_VARIANT_IDS,
    "brand_model_price_stats": BRAND_MODEL_PRICE_STATS,
    "shipping_mix_by_source": SHIPPING_MIX_BY_SOURCE,
    "list_snapshots": LIST_SNAPSHOTS,
    "latest_snapshot_per_source": LATEST_SNAPSHOT_PER_SOURCE,
    "list_stored_sources": LIST_STORED_SOURCES,
    "seed_search_urls": SEED_SEARCH_URLS,
    "pages_with_listing_id": PAGES_WITH_LISTING_ID,
    "stamp_page_provenance": STAMP_PAGE_PROVENANCE,
    "items_to_raw_rows": ITEMS_TO_RAW_ROWS,
    "rededupe_raw_history": REDEDUPE_RAW_HISTORY,
    "listing_reappearances": LISTING_REAPPEARANCES,
    "price_drop_alerts": PRICE_DROP_ALERTS,
    "source_overlap": SOURCE_OVERLAP,
    "listing_price_volatility": LISTING_PRICE_VOLATILITY,
    "listing_version_history": LISTING_VERSION_HISTORY,
    "daily_runs_on_standing_lake": DAILY_RUNS_ON_STANDING_LAKE,
    "phones_from_titles": PHONES_FROM_TITLES,
    "correct_false_report_entries": CORRECT_FALSE_REPORT_ENTRIES,
    "best_value_offers": BEST_VALUE_OFFERS,
    "best_offer_per_phone": BEST_OFFER_PER_PHONE,
    "seller_offers_on_catalog_pages": SELLER_OFFERS_ON_CATALOG_PAGES,
}
