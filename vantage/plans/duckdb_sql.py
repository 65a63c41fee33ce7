"""DuckDB SQL that states the result of many queries independently of Spark.

Each constant is one SELECT over the input tables registered as views under
their own names. They are written from the rules of each query, not from the
Spark plans, and the tests compare each query's Spark result with them.
"""

from __future__ import annotations

# Definition folders to complete bundles (name, config, query, ddl).
_BUNDLES = """
WITH f AS (
  SELECT path, length, content, regexp_extract(path, '^.*?/input/(.*)$', 1) AS rel FROM definition_files
), p AS (
  SELECT string_split(rel, '/') AS parts, length, content FROM f WHERE rel <> ''
), d2 AS (
  SELECT parts[1] AS folder, parts[2] AS file, length, content FROM p WHERE len(parts) = 2
), bundles AS (
  SELECT folder AS name,
         max(CASE WHEN file = 'config.json' AND length > 0 THEN content END) AS config,
         max(CASE WHEN file = folder || '.hql' AND length > 0 THEN content END) AS query,
         max(CASE WHEN file = folder || '.ddl' AND length > 0 THEN content END) AS ddl
  FROM d2 WHERE NOT starts_with(folder, '_') GROUP BY folder
), complete AS (
  SELECT * FROM bundles WHERE config IS NOT NULL AND query IS NOT NULL AND ddl IS NOT NULL
), parsed AS (
  SELECT *, CASE WHEN NOT starts_with(hex(config), 'EFBBBF') AND json_valid(try(decode(config)))
                  AND json_type(try(decode(config))) = 'OBJECT'
                  -- strict JSON: no comma before a closing bracket outside strings
                  AND NOT regexp_matches(regexp_replace(try(decode(config)), '"([^"\\\\]|\\\\.)*"', '""', 'g'),
                                         ',\\s*[}\\]]')
             THEN try(decode(config)) END AS cfg
  FROM complete
), active AS (
  SELECT * FROM parsed
  WHERE cfg IS NOT NULL AND json_exists(cfg, '$.run_code')
    AND (cfg->>'$.run_code' IS NULL OR cfg->>'$.run_code' <> 'PARK')
), fingerprints AS (
  SELECT name AS insight_name, cfg->>'$.version' AS version, md5(config || query || ddl) AS csum
  FROM active WHERE json_type(cfg, '$.version') = 'VARCHAR'
)
"""

DEFINITION_BUNDLES = _BUNDLES + "SELECT name, config, query, ddl FROM complete"

ACTIVE_DEFINITIONS = _BUNDLES + "SELECT name, cfg->>'$.run_code' AS run_code FROM active"

DEFINITION_FINGERPRINTS = _BUNDLES + "SELECT * FROM fingerprints"

CHANGED_DEFINITIONS = _BUNDLES + """
SELECT f.* FROM fingerprints f
WHERE NOT EXISTS (SELECT 1 FROM vault_fingerprints v
                  WHERE v.insight_name = f.insight_name AND v.version = f.version AND v.csum = f.csum)
"""

UNCHANGED_DEFINITIONS = _BUNDLES + """
SELECT DISTINCT f.insight_name FROM fingerprints f
JOIN vault_fingerprints v ON v.insight_name = f.insight_name AND v.version = f.version AND v.csum = f.csum
"""

DELETED_DEFINITIONS = _BUNDLES + """
SELECT insight_name, count(*) AS vault_rows FROM vault_fingerprints
WHERE insight_name NOT IN (SELECT insight_name FROM fingerprints)
GROUP BY insight_name
"""

ADVANCE_VAULT = DEFINITION_FINGERPRINTS

APPEND_FINGERPRINT_SNAPSHOT = _BUNDLES + """
SELECT insight_name, version, csum FROM vault_fingerprints
UNION ALL SELECT insight_name, version, csum FROM fingerprints
"""

COMPACT_VAULT = "SELECT DISTINCT insight_name, version, csum FROM vault_fingerprints"

INCOMPLETE_BUNDLES = """
WITH f AS (
  SELECT length, regexp_extract(path, '^.*?/input/(.*)$', 1) AS rel FROM definition_files
), p AS (
  SELECT string_split(rel, '/') AS parts, length FROM f WHERE rel <> ''
), folders AS (
  SELECT DISTINCT parts[1] AS name FROM p WHERE len(parts) >= 2 AND NOT starts_with(parts[1], '_')
), files AS (
  SELECT parts[1] AS name, parts[2] AS file, length FROM p WHERE len(parts) = 2
), per AS (
  SELECT n.name,
    (SELECT max(length) FROM files x WHERE x.name = n.name AND x.file = 'config.json') AS c,
    (SELECT max(length) FROM files x WHERE x.name = n.name AND x.file = n.name || '.hql') AS q,
    (SELECT max(length) FROM files x WHERE x.name = n.name AND x.file = n.name || '.ddl') AS d
  FROM folders n
), out AS (
  SELECT name,
    list_filter([CASE WHEN c IS NULL THEN 'config.json' END, CASE WHEN q IS NULL THEN name || '.hql' END,
                 CASE WHEN d IS NULL THEN name || '.ddl' END], lambda x: x IS NOT NULL) AS missing,
    list_filter([CASE WHEN c = 0 THEN 'config.json' END, CASE WHEN q = 0 THEN name || '.hql' END,
                 CASE WHEN d = 0 THEN name || '.ddl' END], lambda x: x IS NOT NULL) AS empty
  FROM per
)
SELECT * FROM out WHERE len(missing) > 0 OR len(empty) > 0
"""

# Ledger text to typed state, with run ids kept in first-occurrence order.
_TYPED = """
WITH tok AS (
  SELECT insight, status,
         list_filter(string_split(coalesce(status, ''), ','),
                     lambda t: length(t) > 1 AND NOT contains(t, 'PENDING') AND NOT contains(t, 'PROCESSING')) AS runs
  FROM status_ledger
), typed AS (
  SELECT insight,
         coalesce(contains(status, 'PENDING'), false) AS pending,
         coalesce(contains(status, 'PROCESSING'), false) AS processing,
         list_filter(runs, lambda x, i: list_position(runs, x) = i) AS run_ids
  FROM tok
)
"""

TYPED_LEDGER = _TYPED + "SELECT * FROM typed"

PENDING_INSIGHTS = "SELECT insight FROM status_ledger WHERE contains(status, 'PENDING')"

SUPERSEDED_RUNS = _TYPED + "SELECT insight, unnest(run_ids) AS run_id FROM typed"

CLEAN_LEDGER_TEXT = _TYPED + """
SELECT insight,
       array_to_string(list_concat(
         list_filter([CASE WHEN pending THEN 'PENDING' END, CASE WHEN processing THEN 'PROCESSING' END],
                     lambda x: x IS NOT NULL), run_ids), ',') AS status
FROM typed
"""

# Ledger after events: the last flag-setting event per insight decides each flag.
_AFTER = _TYPED + """
, ev AS (
  SELECT DISTINCT event_id, insight, lower(action) AS act, run_id, event_time
  FROM status_events WHERE lower(action) IN ('changed', 'started', 'done')
), p AS (
  SELECT insight, act = 'changed' AS v FROM (
    SELECT *, row_number() OVER (PARTITION BY insight ORDER BY event_time DESC, event_id DESC) AS rn
    FROM ev WHERE act IN ('changed', 'started')) WHERE rn = 1
), q AS (
  SELECT insight, act = 'started' AS v FROM (
    SELECT *, row_number() OVER (PARTITION BY insight ORDER BY event_time DESC, event_id DESC) AS rn
    FROM ev WHERE act IN ('started', 'done')) WHERE rn = 1
), lastev AS (
  SELECT insight, act, event_time FROM (
    SELECT *, row_number() OVER (PARTITION BY insight ORDER BY event_time DESC, event_id DESC) AS rn
    FROM ev) WHERE rn = 1
), r AS (
  SELECT insight, list(run_id ORDER BY event_time, event_id) AS runs FROM (
    SELECT *, row_number() OVER (PARTITION BY insight, run_id ORDER BY event_time, event_id) AS rn
    FROM ev WHERE act = 'started' AND run_id IS NOT NULL) WHERE rn = 1 GROUP BY insight
), keys AS (
  SELECT insight FROM typed UNION SELECT insight FROM ev
), state AS (
  SELECT k.insight,
         coalesce(p.v, t.pending, false) AS pending,
         coalesce(q.v, t.processing, false) AS processing,
         list_concat(coalesce(t.run_ids, []::VARCHAR[]), coalesce(r.runs, []::VARCHAR[])) AS all_runs
  FROM keys k LEFT JOIN typed t USING (insight) LEFT JOIN p USING (insight)
  LEFT JOIN q USING (insight) LEFT JOIN r USING (insight)
), final AS (
  SELECT insight, pending, processing,
         list_filter(all_runs, lambda x, i: list_position(all_runs, x) = i) AS run_ids
  FROM state
)
"""

LEDGER_AFTER_EVENTS = _AFTER + "SELECT * FROM final"

FINISH_INSIGHT_RUNS = _AFTER + """
, root AS (
  SELECT min(regexp_extract(path, '^(.*/)notifications/[^/]+/_SUCCESS$', 1)) AS root
  FROM completion_markers WHERE regexp_matches(path, '^(.*/)notifications/[^/]+/_SUCCESS$')
)
SELECT l.insight, (SELECT root FROM root) || 'notifications/' || l.insight || '/_SUCCESS' AS marker,
       l.event_time AS finished_at, false AS processing, f.run_ids
FROM lastev l JOIN final f USING (insight) WHERE l.act = 'done'
"""

STUCK_PROCESSING_RUNS = """
WITH ev AS (
  SELECT DISTINCT event_id, insight, lower(action) AS act, run_id, event_time
  FROM status_events WHERE lower(action) IN ('changed', 'started', 'done')
), s AS (
  SELECT insight, run_id, event_time, event_id FROM (
    SELECT *, row_number() OVER (PARTITION BY insight ORDER BY event_time DESC, event_id DESC) AS rn
    FROM ev WHERE act = 'started') WHERE rn = 1
), latest AS (SELECT max(event_time) AS t FROM status_events)
SELECT s.insight, s.run_id, s.event_time AS started_at FROM s
WHERE NOT EXISTS (SELECT 1 FROM ev d WHERE d.insight = s.insight AND d.act = 'done'
                  AND (d.event_time > s.event_time OR (d.event_time = s.event_time AND d.event_id > s.event_id)))
  AND s.event_time < (SELECT t FROM latest) - INTERVAL 24 HOUR
"""

# Results of the saved definitions.
REVENUE_BY_NATION = """
SELECT n.n_name AS nation, count(*) AS orders,
       CAST(sum(CAST(CAST(o.o_totalprice AS VARCHAR) AS DECIMAL(18,2))) AS DECIMAL(18,2)) AS revenue
FROM orders o JOIN customer c ON o.o_custkey = c.c_custkey JOIN nation n ON c.c_nationkey = n.n_nationkey
GROUP BY n.n_name
"""

REPLACE_RESULT_TABLE = REVENUE_BY_NATION
SCAN_RESULT_TABLE = REVENUE_BY_NATION

NATION_REVENUE_ROLLUP = """
WITH j AS (
  SELECT r.r_name, n.n_name, CAST(CAST(o.o_totalprice AS VARCHAR) AS DECIMAL(18,2)) AS price
  FROM orders o JOIN customer c ON o.o_custkey = c.c_custkey JOIN nation n ON c.c_nationkey = n.n_nationkey
  JOIN region r ON n.n_regionkey = r.r_regionkey
)
SELECT r_name, n_name, 0 AS level, count(*) AS orders, CAST(sum(price) AS DECIMAL(18,2)) AS revenue FROM j GROUP BY r_name, n_name
UNION ALL
SELECT r_name, NULL, 1, count(*), CAST(sum(price) AS DECIMAL(18,2)) FROM j GROUP BY r_name
UNION ALL
SELECT NULL, NULL, 2, count(*), CAST(sum(price) AS DECIMAL(18,2)) FROM j
"""

TOP_CUSTOMERS_PER_SEGMENT = """
SELECT segment, rank, c_custkey, c_acctbal FROM (
  SELECT c_mktsegment AS segment, c_custkey, c_acctbal,
         row_number() OVER (PARTITION BY c_mktsegment ORDER BY c_acctbal DESC NULLS LAST, c_custkey) AS rank
  FROM customer) WHERE rank <= 3
"""

LATE_SHIPMENT_SHARE = """
SELECT o.o_orderpriority, count(*) AS lines,
       count(*) FILTER (WHERE l.l_shipdate > o.o_orderdate + INTERVAL 90 DAY) AS late_lines,
       (count(*) FILTER (WHERE l.l_shipdate > o.o_orderdate + INTERVAL 90 DAY))::DOUBLE / count(*) AS late_share
FROM lineitem l JOIN orders o ON l.l_orderkey = o.o_orderkey
GROUP BY o.o_orderpriority
"""

CUSTOMER_MOVING_SPEND = """
SELECT o_orderkey, o_custkey,
       row_number() OVER w AS order_seq,
       avg(o_totalprice) OVER (PARTITION BY o_custkey ORDER BY o_orderdate NULLS LAST, o_orderkey
                               ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS moving_avg
FROM orders
WINDOW w AS (PARTITION BY o_custkey ORDER BY o_orderdate NULLS LAST, o_orderkey)
"""

LAPSED_CUSTOMERS = """
SELECT a.k AS c_custkey, c.c_name FROM (
  SELECT DISTINCT o_custkey AS k FROM orders WHERE year(o_orderdate) = 1999 AND o_custkey IS NOT NULL
  AND o_custkey NOT IN (SELECT o_custkey FROM orders WHERE year(o_orderdate) = 2000 AND o_custkey IS NOT NULL)
) a LEFT JOIN customer c ON a.k = c.c_custkey
"""

CONFORM_ORDERS_TO_DDL = """
SELECT o_orderkey AS order_id, CAST(o_custkey AS VARCHAR) AS customer,
       CAST(CAST(o_totalprice AS VARCHAR) AS DECIMAL(18,2)) AS amount, CAST(o_orderdate AS DATE) AS day
FROM orders
"""

# Result-table serving and exports.
EXPORT_BUCKET_PLAN = "SELECT count(*) AS row_count, CAST(count(*) // 50000 + 1 AS INTEGER) AS buckets FROM insight_rows"

EXPORT_FILE_BALANCE = """
WITH per AS (
  SELECT input_file, regexp_extract(input_file, '([^/]*)_json/', 1) AS insight_name, count(*) AS n
  FROM export_lines GROUP BY input_file
)
SELECT insight_name, count(*) AS files, sum(n) AS lines, min(n) AS min_lines, max(n) AS max_lines
FROM per GROUP BY insight_name
"""

EXPORT_FILE_MANIFEST = """
WITH f AS (SELECT input_file AS file, count(*) AS lines FROM export_lines GROUP BY input_file),
e AS (SELECT 's3a://' || s3_bucket || '/' || input_file AS file, count(*) AS events,
             list_sort(list_distinct(list(dynamo_key))) AS key_names
      FROM load_events GROUP BY 1)
SELECT coalesce(f.file, e.file) AS file, coalesce(f.lines, 0) AS lines, coalesce(e.events, 0) AS events,
       coalesce(e.key_names, []::VARCHAR[]) AS key_names
FROM f FULL OUTER JOIN e ON f.file = e.file
"""

SERVING_TYPED_ROWS = """
SELECT k, CAST(s AS INTEGER) AS s, i, l, CAST(f AS DOUBLE) AS f, d, CAST(CAST(m AS VARCHAR) AS DOUBLE) AS m,
       b, a, scores, k IS NULL AS null_key,
       coalesce(l < -2147483648 OR l > 2147483647, false) AS int_overflow
FROM insight_rows
"""

APPROX_RESULT_QUANTILES = """
WITH v AS (SELECT d FROM insight_rows WHERE d IS NOT NULL AND NOT isnan(d) AND NOT isinf(d))
SELECT p, quantile_disc(d, p) AS value FROM v, (VALUES (0.5), (0.9), (0.99)) t(p) GROUP BY p
"""

# Lookups against the key-value table.
_REQUESTS = """
WITH req AS (
  SELECT request_id,
         CASE WHEN starts_with(method, 'get_') THEN substr(method, 5) END AS insight_name,
         coalesce(map_contains(arguments, key), false) AS has_key,
         CASE WHEN coalesce(map_contains(arguments, key), false) THEN map_extract_value(arguments, key) END AS value
  FROM lookup_requests
), store AS (
  SELECT insight_name, item_key, any_value(item) AS item FROM served_items GROUP BY insight_name, item_key
), served AS (SELECT DISTINCT insight_name FROM served_items
), answers AS (
  SELECT r.request_id, r.insight_name,
         CASE WHEN r.insight_name IS NULL OR sv.insight_name IS NULL OR NOT r.has_key THEN 400
              WHEN s.item IS NULL THEN 404 ELSE 200 END AS status,
         s.item, r.value, r.has_key
  FROM req r LEFT JOIN served sv ON sv.insight_name = r.insight_name
  LEFT JOIN store s ON s.insight_name = r.insight_name AND s.item_key = r.value
)
"""

LOOKUP_MANY_KEYS = _REQUESTS + """
SELECT request_id, insight_name, value, item IS NOT NULL AS found, item
FROM answers WHERE insight_name IS NOT NULL AND has_key
"""

SERVE_LOOKUP_REQUESTS = _REQUESTS + """
SELECT request_id, status, CASE WHEN status = 200 THEN item END AS item FROM answers
"""

STREAM_LOOKUPS = SERVE_LOOKUP_REQUESTS

LOOKUP_HIT_RATE = _REQUESTS + """
SELECT insight_name, count(*) AS requests, count(*) FILTER (WHERE status = 200) AS found,
       count(*) FILTER (WHERE status = 400) AS bad,
       (count(*) FILTER (WHERE status = 200))::DOUBLE / count(*) AS hit_rate
FROM answers WHERE insight_name IS NOT NULL GROUP BY insight_name
"""


# Configs of complete bundles, and the dependency graph of active ones.
_CONFIGS = _BUNDLES + """
, configs AS (
  SELECT name, cfg,
         coalesce(CAST(json_extract_string(cfg, '$.depends_on[*]') AS VARCHAR[]), []::VARCHAR[]) AS depends_on,
         coalesce(lower(cfg->>'$.regenerate') = 'all' AND json_exists(cfg, '$.depends_on'), false) AS regenerate_all
  FROM parsed WHERE cfg IS NOT NULL
), edges AS (
  SELECT DISTINCT c.name, u.upstream
  FROM configs c JOIN active a ON a.name = c.name, unnest(c.depends_on) AS u(upstream)
  WHERE u.upstream IS NOT NULL
), done AS (
  SELECT DISTINCT regexp_extract(path, '^(.*/)notifications/([^/]+)/_SUCCESS$', 2) AS name
  FROM completion_markers WHERE regexp_matches(path, '^(.*/)notifications/([^/]+)/_SUCCESS$')
), pending AS (
  SELECT insight FROM status_ledger WHERE contains(status, 'PENDING')
), additions AS (
  SELECT DISTINCT u.upstream AS insight
  FROM configs c JOIN pending p ON p.insight = c.name, unnest(c.depends_on) AS u(upstream)
  WHERE c.regenerate_all AND u.upstream IS NOT NULL AND u.upstream NOT IN (SELECT insight FROM pending)
), listed AS (
  SELECT insight, 'pending' AS reason FROM pending UNION ALL SELECT insight, 'regenerate' FROM additions
)
"""

DEPENDENCY_EDGES = _CONFIGS + """
SELECT e.name, e.upstream, e.upstream IN (SELECT name FROM active) AS upstream_defined FROM edges e
"""

MISSING_UPSTREAMS = _CONFIGS + """
SELECT upstream, count(DISTINCT name) AS dependants FROM edges
WHERE upstream NOT IN (SELECT name FROM active) GROUP BY upstream
"""

UPSTREAM_READINESS = _CONFIGS + """
, miss AS (
  SELECT e.name, list_sort(list(e.upstream)) AS missing FROM edges e
  WHERE e.upstream NOT IN (SELECT name FROM done) GROUP BY e.name
)
SELECT a.name, m.missing IS NULL AS ready, coalesce(m.missing, []::VARCHAR[]) AS missing
FROM active a LEFT JOIN miss m USING (name)
"""

REGENERATION_ADDITIONS = _CONFIGS + "SELECT insight FROM additions"

BUILD_EXECUTION_LIST = _CONFIGS + """
SELECT insight, reason, insight IN (SELECT name FROM done) AS had_marker FROM listed
"""

CLEAR_COMPLETION_MARKERS = _CONFIGS + """
SELECT path, written_at, size FROM completion_markers
WHERE NOT (regexp_matches(path, '^(.*/)notifications/([^/]+)/_SUCCESS$')
           AND regexp_extract(path, '^(.*/)notifications/([^/]+)/_SUCCESS$', 2) IN (SELECT insight FROM listed))
"""

ORPHAN_LEDGER_ENTRIES = """
WITH folders AS (
  SELECT DISTINCT string_split(regexp_extract(path, '^.*?/input/(.*)$', 1), '/')[1] AS name
  FROM definition_files WHERE len(string_split(regexp_extract(path, '^.*?/input/(.*)$', 1), '/')) >= 2
)
SELECT insight, status FROM status_ledger WHERE insight IN (SELECT name FROM folders)
"""

CHANGE_DETECTION_PASS = _BUNDLES + _TYPED.replace("WITH tok AS", ", tok AS", 1) + """
, changed AS (
  SELECT f.insight_name FROM fingerprints f
  WHERE NOT EXISTS (SELECT 1 FROM vault_fingerprints v
                    WHERE v.insight_name = f.insight_name AND v.version = f.version AND v.csum = f.csum)
)
SELECT coalesce(t.insight, c.insight_name) AS insight,
       c.insight_name IS NOT NULL OR coalesce(t.pending, false) AS pending,
       coalesce(t.processing, false) AS processing,
       coalesce(t.run_ids, []::VARCHAR[]) AS run_ids
FROM typed t FULL OUTER JOIN changed c ON t.insight = c.insight_name
"""


NORMALIZED_CONFIGS = _BUNDLES + """
SELECT name,
       cfg->>'$.run_code' AS run_code,
       cfg->>'$.version' AS version,
       CASE WHEN lower(cfg->>'$.type') IN ('athena', 'emr') THEN lower(cfg->>'$.type') ELSE 'athena' END AS type,
       CASE WHEN cfg->>'$.frequency' IN ('None', 'once', 'hourly', 'daily', 'weekly') THEN cfg->>'$.frequency'
            ELSE 'None' END AS frequency,
       CASE WHEN cfg->>'$.storage' IN ('s3', 'dynamo') THEN cfg->>'$.storage' ELSE 's3' END AS storage,
       CASE WHEN ends_with(cfg->>'$.email', '@corp.example') THEN cfg->>'$.email' ELSE 'insights@corp.example' END AS email,
       cfg->>'$.insight_key' AS insight_key,
       coalesce(CAST(json_extract_string(cfg, '$.depends_on[*]') AS VARCHAR[]), []::VARCHAR[]) AS depends_on,
       coalesce(lower(cfg->>'$.regenerate') = 'all' AND json_exists(cfg, '$.depends_on'), false) AS regenerate_all
FROM parsed WHERE cfg IS NOT NULL
"""

CONFIG_FALLBACK_REPORT = _BUNDLES + """
, checks AS (
  SELECT name, CASE WHEN cfg IS NULL THEN ['unreadable'] ELSE list_filter([
      CASE WHEN NOT json_exists(cfg, '$.run_code') THEN 'no_run_code' END,
      CASE WHEN NOT json_exists(cfg, '$.version') THEN 'no_version' END,
      CASE WHEN coalesce(lower(cfg->>'$.type') IN ('athena', 'emr'), false) THEN NULL ELSE 'type_default' END,
      CASE WHEN coalesce(cfg->>'$.frequency' IN ('None', 'once', 'hourly', 'daily', 'weekly'), false) THEN NULL
           ELSE 'frequency_default' END,
      CASE WHEN coalesce(cfg->>'$.storage' IN ('s3', 'dynamo'), false) THEN NULL ELSE 'storage_default' END,
      CASE WHEN coalesce(ends_with(cfg->>'$.email', '@corp.example'), false) THEN NULL ELSE 'email_default' END,
      CASE WHEN cfg->>'$.storage' = 'dynamo' AND cfg->>'$.insight_key' IS NULL THEN 'key_missing' END,
      CASE WHEN json_exists(cfg, '$.regenerate') AND NOT json_exists(cfg, '$.depends_on') THEN 'regenerate_ignored' END
    ], lambda x: x IS NOT NULL) END AS problems
  FROM parsed
)
SELECT name, problems FROM checks WHERE len(problems) > 0
"""

_COLUMNS = _BUNDLES + r"""
, lines AS (
  SELECT name, list_filter(
           list_transform(string_split(replace(decode(ddl), chr(13) || chr(10), chr(10)), chr(10)),
                          lambda x: regexp_replace(x, '^[\s\x1c-\x1f]+|[\s\x1c-\x1f]+$', '', 'g')),
           lambda x: x <> '') AS kept
  FROM complete
), cols AS (
  SELECT name, generate_subscripts(kept, 1) AS position, unnest(kept) AS line FROM lines
), typed AS (
  SELECT name, CAST(position AS INTEGER) AS position, regexp_extract(line, '^(\S+)', 1) AS column_name,
         lower(regexp_replace(regexp_replace(trim(regexp_extract(line, '^\S+(.*)$', 1)), ',$', ''), '\s+$', ''))
           AS column_type
  FROM cols
), keys AS (
  SELECT name, cfg->>'$.insight_key' AS insight_key FROM parsed WHERE cfg IS NOT NULL
), served AS (
  SELECT t.*, k.insight_key,
    CASE
      WHEN regexp_matches(column_type, '^array\s*<\s*(.+?)\s*>$') THEN
        CASE regexp_extract(column_type, '^array\s*<\s*(.+?)\s*>$', 1)
          WHEN 'string' THEN '[String]' WHEN 'smallint' THEN '[Int]' WHEN 'int' THEN '[Int]'
          WHEN 'bigint' THEN '[Int]' WHEN 'float' THEN '[Float]' WHEN 'double' THEN '[Float]'
          WHEN 'boolean' THEN '[Boolean]'
          ELSE CASE WHEN regexp_matches(regexp_extract(column_type, '^array\s*<\s*(.+?)\s*>$', 1),
                                        '^decimal(\(\s*\d+\s*(,\s*\d+\s*)?\))?$') THEN '[Float]' END
        END
      WHEN column_type = 'string' THEN 'String'
      WHEN column_type IN ('smallint', 'int', 'bigint') THEN 'Int'
      WHEN column_type IN ('float', 'double') THEN 'Float'
      WHEN regexp_matches(column_type, '^decimal(\(\s*\d+\s*(,\s*\d+\s*)?\))?$') THEN 'Float'
      WHEN column_type = 'boolean' THEN 'Boolean'
    END AS base_type
  FROM typed t LEFT JOIN keys k USING (name)
)
"""

DDL_COLUMNS = _COLUMNS + "SELECT name, position, column_name, column_type FROM typed"

SERVING_TYPE_MAP = _COLUMNS + """
SELECT name, position, column_name,
       CASE WHEN column_name = insight_key THEN base_type || '!' ELSE base_type END AS served_type
FROM served
"""

SERVING_SCHEMA_ERRORS = _COLUMNS + """
SELECT name, 'unservable_type' AS problem, arg_min(column_name, position) AS detail
FROM served WHERE base_type IS NULL GROUP BY name
UNION ALL
SELECT p.name, 'key_not_declared', p.cfg->>'$.insight_key'
FROM parsed p
WHERE p.cfg IS NOT NULL AND p.cfg->>'$.storage' = 'dynamo'
  AND NOT EXISTS (SELECT 1 FROM typed t WHERE t.name = p.name AND t.column_name = p.cfg->>'$.insight_key')
"""

DUPLICATE_QUERIES = _BUNDLES + """
SELECT list_sort(list(name)) AS names, CAST(count(*) AS INTEGER) AS group_size
FROM active GROUP BY query, ddl HAVING count(*) >= 2
"""

# Reachability over the dependency edges, bounded by the number of edges.
_REACH = _CONFIGS.replace("WITH f AS", "WITH RECURSIVE f AS", 1) + """
, defined_edges AS (
  SELECT name, upstream FROM edges WHERE upstream IN (SELECT name FROM active)
), reach(name, upstream, hops) AS (
  SELECT name, upstream, 1 FROM edges
  UNION
  SELECT r.name, e.upstream, r.hops + 1 FROM reach r JOIN edges e ON e.name = r.upstream
  WHERE r.hops < (SELECT count(*) FROM edges)
), dreach(name, upstream, hops) AS (
  SELECT name, upstream, 1 FROM defined_edges
  UNION
  SELECT r.name, e.upstream, r.hops + 1 FROM dreach r JOIN defined_edges e ON e.name = r.upstream
  WHERE r.hops < (SELECT count(*) FROM defined_edges) + 1
), on_cycle AS (
  SELECT DISTINCT name FROM dreach WHERE name = upstream
), blocked AS (
  SELECT name FROM on_cycle
  UNION SELECT r.name FROM dreach r JOIN on_cycle c ON r.upstream = c.name
)
"""

TRANSITIVE_UPSTREAMS = _REACH + """
SELECT name, upstream, CAST(min(hops) AS INTEGER) AS hops FROM reach GROUP BY name, upstream
"""

DEPENDENCY_CYCLES = _REACH + """
, mutual AS (
  SELECT DISTINCT a.name, a.upstream AS other FROM dreach a JOIN dreach b ON a.name = b.upstream AND a.upstream = b.name
)
SELECT name, min(other) AS cycle_id, CAST(count(DISTINCT other) AS INTEGER) AS size
FROM mutual WHERE name IN (SELECT name FROM on_cycle) GROUP BY name
"""

DEPENDENCY_LEVELS = _REACH + """
SELECT a.name,
       CASE WHEN a.name IN (SELECT name FROM blocked) THEN NULL
            ELSE CAST(coalesce((SELECT max(hops) FROM dreach r WHERE r.name = a.name), 0) AS INTEGER) END AS level
FROM active a
"""


RUN_DURATIONS = """
WITH ev AS (
  SELECT DISTINCT event_id, insight, lower(action) AS act, run_id, event_time
  FROM status_events WHERE lower(action) IN ('started', 'done') AND run_id IS NOT NULL
), s AS (
  SELECT insight, run_id, event_time, event_id FROM (
    SELECT *, row_number() OVER (PARTITION BY insight, run_id ORDER BY event_time, event_id) AS rn
    FROM ev WHERE act = 'started') WHERE rn = 1
), d AS (
  SELECT s.insight, s.run_id, min(e.event_time) AS finished_at FROM s JOIN ev e
    ON e.insight = s.insight AND e.run_id = s.run_id AND e.act = 'done'
   AND (e.event_time > s.event_time OR (e.event_time = s.event_time AND e.event_id >= s.event_id))
  GROUP BY s.insight, s.run_id
)
SELECT s.insight, s.run_id, s.event_time AS started_at, d.finished_at,
       (epoch_us(d.finished_at) - epoch_us(s.event_time)) / 1e6 AS seconds
FROM s LEFT JOIN d USING (insight, run_id)
"""


def all_check_sql() -> dict[str, str]:
    """Query name to its DuckDB SQL."""
    return {
        "definition_bundles": DEFINITION_BUNDLES,
        "active_definitions": ACTIVE_DEFINITIONS,
        "definition_fingerprints": DEFINITION_FINGERPRINTS,
        "changed_definitions": CHANGED_DEFINITIONS,
        "unchanged_definitions": UNCHANGED_DEFINITIONS,
        "deleted_definitions": DELETED_DEFINITIONS,
        "advance_vault": ADVANCE_VAULT,
        "append_fingerprint_snapshot": APPEND_FINGERPRINT_SNAPSHOT,
        "compact_vault": COMPACT_VAULT,
        "stream_definition_changes": CHANGED_DEFINITIONS,
        "incomplete_bundles": INCOMPLETE_BUNDLES,
        "typed_ledger": TYPED_LEDGER,
        "pending_insights": PENDING_INSIGHTS,
        "superseded_runs": SUPERSEDED_RUNS,
        "clean_ledger_text": CLEAN_LEDGER_TEXT,
        "ledger_after_events": LEDGER_AFTER_EVENTS,
        "stream_ledger_events": LEDGER_AFTER_EVENTS,
        "finish_insight_runs": FINISH_INSIGHT_RUNS,
        "stuck_processing_runs": STUCK_PROCESSING_RUNS,
        "revenue_by_nation": REVENUE_BY_NATION,
        "replace_result_table": REPLACE_RESULT_TABLE,
        "scan_result_table": SCAN_RESULT_TABLE,
        "nation_revenue_rollup": NATION_REVENUE_ROLLUP,
        "top_customers_per_segment": TOP_CUSTOMERS_PER_SEGMENT,
        "late_shipment_share": LATE_SHIPMENT_SHARE,
        "customer_moving_spend": CUSTOMER_MOVING_SPEND,
        "lapsed_customers": LAPSED_CUSTOMERS,
        "conform_orders_to_ddl": CONFORM_ORDERS_TO_DDL,
        "export_bucket_plan": EXPORT_BUCKET_PLAN,
        "export_file_balance": EXPORT_FILE_BALANCE,
        "export_file_manifest": EXPORT_FILE_MANIFEST,
        "serving_typed_rows": SERVING_TYPED_ROWS,
        "lookup_many_keys": LOOKUP_MANY_KEYS,
        "serve_lookup_requests": SERVE_LOOKUP_REQUESTS,
        "stream_lookups": STREAM_LOOKUPS,
        "lookup_hit_rate": LOOKUP_HIT_RATE,
        "dependency_edges": DEPENDENCY_EDGES,
        "missing_upstreams": MISSING_UPSTREAMS,
        "upstream_readiness": UPSTREAM_READINESS,
        "regeneration_additions": REGENERATION_ADDITIONS,
        "build_execution_list": BUILD_EXECUTION_LIST,
        "clear_completion_markers": CLEAR_COMPLETION_MARKERS,
        "orphan_ledger_entries": ORPHAN_LEDGER_ENTRIES,
        "change_detection_pass": CHANGE_DETECTION_PASS,
        "normalized_configs": NORMALIZED_CONFIGS,
        "config_fallback_report": CONFIG_FALLBACK_REPORT,
        "ddl_columns": DDL_COLUMNS,
        "serving_type_map": SERVING_TYPE_MAP,
        "serving_schema_errors": SERVING_SCHEMA_ERRORS,
        "duplicate_queries": DUPLICATE_QUERIES,
        "transitive_upstreams": TRANSITIVE_UPSTREAMS,
        "dependency_cycles": DEPENDENCY_CYCLES,
        "dependency_levels": DEPENDENCY_LEVELS,
        "run_durations": RUN_DURATIONS,
    }
