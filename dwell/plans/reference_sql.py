"""Reference SQL for the jobs, written for DuckDB over views named like the tables.

Each constant states what one job returns in plain window-function SQL, on a
single machine; the tests run it on small tables and compare it with the Spark
job. Whole seconds are ``floor(epoch(ts))``; sums and ranks are cast to the
Spark types.
"""

# Inactivity sessions: one row per session, null-time rows each a session alone.
_SESSIONS = """
WITH ev AS (
  SELECT *, CAST(floor(epoch(eventTime)) AS BIGINT) AS sec FROM shop_events
),
marked AS (
  SELECT *, CASE WHEN lag(sec) OVER w IS NULL OR sec - lag(sec) OVER w >= 300 THEN 1 ELSE 0 END AS brk
  FROM ev WHERE sec IS NOT NULL
  WINDOW w AS (PARTITION BY category, userId ORDER BY sec)
),
numbered AS (
  SELECT *, sum(brk) OVER (PARTITION BY category, userId ORDER BY sec
                           RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS ord
  FROM marked
),
sessions AS (
  SELECT category, userId, min(eventTime) AS sessionStartTime, max(eventTime) AS sessionEndTime,
         max(sec) - min(sec) AS sessionDurationSec, count(*) AS events
  FROM numbered GROUP BY category, userId, ord
  UNION ALL
  SELECT category, userId, NULL, NULL, NULL, 1 FROM shop_events WHERE eventTime IS NULL
)
"""

# Product runs: a user's rows in order (time, then product, category and event type; unknown values
# first) fall into islands of one product. Within an island the row's place among all rows and its
# place among the product's rows grow alike, so their difference names the island. A row without a
# product is an island of its own. Islands that open in one second end together.
_RUNS = """
WITH placed AS (
  SELECT *, CAST(floor(epoch(eventTime)) AS BIGINT) AS sec,
         row_number() OVER (PARTITION BY userId ORDER BY eventTime NULLS FIRST, product NULLS FIRST,
                            category NULLS FIRST, eventType NULLS FIRST) AS pos
  FROM shop_events
),
named AS (
  SELECT *, lag(product) OVER (PARTITION BY userId ORDER BY pos) AS prevProduct,
         CASE WHEN product IS NULL THEN pos
              ELSE pos - row_number() OVER (PARTITION BY userId, product ORDER BY pos) END AS island
  FROM placed
),
islands AS (
  SELECT userId, product, island, min(pos) AS opens, max(sec) AS lastSec,
         CASE WHEN count(sec) = count(*) THEN min(sec) END AS sessionStart
  FROM named GROUP BY userId, product, island
),
closed AS (
  SELECT *, row_number() OVER (PARTITION BY userId ORDER BY opens) AS runNo,
         max(lastSec) OVER (PARTITION BY userId, sessionStart) AS sessionEnd
  FROM islands
),
runs AS (
  SELECT n.*, c.sessionStart, c.sessionEnd, c.runNo, CASE WHEN n.pos = c.opens THEN 1 ELSE 0 END AS isStart
  FROM named n JOIN closed c ON n.userId IS NOT DISTINCT FROM c.userId
    AND n.product IS NOT DISTINCT FROM c.product AND n.island = c.island
),
durations AS (
  SELECT DISTINCT category, product, userId, sessionEnd - sessionStart AS sessionDurationSec FROM runs
),
totals AS (
  SELECT category, product, CAST(sum(sessionDurationSec) AS BIGINT) AS totalTimeSpent
  FROM durations GROUP BY category, product
)
"""

CATEGORY_SESSION_DURATION_SQL = _SESSIONS + """
SELECT category, CAST(avg(sessionDurationSec) AS DECIMAL(32,0)) AS medianDurationSec
FROM sessions GROUP BY category
"""

CATEGORY_MEDIAN_SESSION_DURATION_SQL = _SESSIONS + """
SELECT category, CAST(median(sessionDurationSec) AS DECIMAL(32,0)) AS medianDurationSec
FROM sessions GROUP BY category
"""

USER_TIME_SPENT_SQL = _SESSIONS + """
SELECT category, userId, CAST(sum(sessionDurationSec) / 60.0 AS DECIMAL(32,2)) AS userSpentMin
FROM sessions GROUP BY category, userId
"""

USER_TIME_BUCKETS_SQL = _SESSIONS + """
, usage AS (
  SELECT category, userId, CAST(sum(sessionDurationSec) / 60.0 AS DECIMAL(32,2)) AS m
  FROM sessions GROUP BY category, userId
)
SELECT category, userId, m AS userSpentMin,
       CAST(CASE WHEN m < 1 THEN 1 WHEN m <= 5 THEN 2 WHEN m > 5 THEN 3 END AS INTEGER) AS bucket
FROM usage
"""

USER_BUCKET_COUNTS_SQL = _SESSIONS + """
, usage AS (
  SELECT category, userId, CAST(sum(sessionDurationSec) / 60.0 AS DECIMAL(32,2)) AS m
  FROM sessions GROUP BY category, userId
)
SELECT category,
       count(CASE WHEN m < 1 THEN userId END) AS less_than_1,
       count(CASE WHEN m >= 1 AND m <= 5 THEN userId END) AS from_1_to_5,
       count(CASE WHEN m > 5 THEN userId END) AS more_than_5
FROM usage GROUP BY category
"""

SESSION_TABLE_NO_ID_SQL = _SESSIONS + """
SELECT category, userId, sessionStartTime, sessionEndTime, CAST(sessionDurationSec AS BIGINT) AS sessionDurationSec,
       CAST(events AS BIGINT) AS events, CAST(timezone('UTC', sessionStartTime) AS DATE) AS startDate
FROM sessions
"""

PRODUCT_RUNS_SQL = _RUNS + """
SELECT category, product, userId, eventTime, eventType, ingestTime, sessionStart, sessionEnd FROM runs
"""

PRODUCT_RUN_DURATIONS_SQL = _RUNS + """
SELECT category, product, userId, sessionDurationSec FROM durations
"""

PRODUCT_RUN_DURATIONS_REPEATS_SQL = _RUNS + """
SELECT DISTINCT category, product, userId, sessionStart, sessionEnd - sessionStart AS sessionDurationSec FROM runs
"""

PRODUCT_TIME_SPENT_SQL = _RUNS + """
SELECT category, product, totalTimeSpent FROM totals
"""

PRODUCT_TIME_RANK_SQL = _RUNS + """
SELECT category, product, totalTimeSpent,
       CAST(rank() OVER (PARTITION BY category ORDER BY totalTimeSpent DESC NULLS LAST) AS INTEGER) AS rank
FROM totals
"""

TOP_PRODUCTS_SQL = _RUNS + """
SELECT category, product, rank FROM (
  SELECT category, product,
         CAST(rank() OVER (PARTITION BY category ORDER BY totalTimeSpent DESC NULLS LAST) AS INTEGER) AS rank
  FROM totals) WHERE rank <= 10
"""

TOP_PRODUCTS_REPEATS_SQL = _RUNS + """
, rep AS (
  SELECT DISTINCT category, product, userId, sessionStart, sessionEnd - sessionStart AS d FROM runs
), rep_totals AS (
  SELECT category, product, CAST(sum(d) AS BIGINT) AS t FROM rep GROUP BY category, product
)
SELECT category, product, rank FROM (
  SELECT category, product,
         CAST(rank() OVER (PARTITION BY category ORDER BY t DESC NULLS LAST) AS INTEGER) AS rank
  FROM rep_totals) WHERE rank <= 10
"""

# --- wider reports ------------------------------------------------------------

# Session rows with the extra per-session facts some reports need.
_SESSIONS_FULL = """
WITH ev AS (
  SELECT *, CAST(floor(epoch(eventTime)) AS BIGINT) AS sec FROM shop_events
),
marked AS (
  SELECT *, CASE WHEN lag(sec) OVER w IS NULL OR sec - lag(sec) OVER w >= 300 THEN 1 ELSE 0 END AS brk
  FROM ev WHERE sec IS NOT NULL
  WINDOW w AS (PARTITION BY category, userId ORDER BY sec)
),
numbered AS (
  SELECT *, sum(brk) OVER (PARTITION BY category, userId ORDER BY sec
                           RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS ord
  FROM marked
),
edged AS (
  SELECT *,
    first_value(product) OVER (PARTITION BY category, userId, ord ORDER BY eventTime, product NULLS FIRST
                               ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS entryProduct,
    last_value(product) OVER (PARTITION BY category, userId, ord ORDER BY eventTime, product NULLS FIRST
                              ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS exitProduct
  FROM numbered
),
sessions AS (
  SELECT category, userId, min(eventTime) AS sessionStartTime, max(eventTime) AS sessionEndTime,
         max(sec) - min(sec) AS sessionDurationSec, count(*) AS events,
         CAST(timezone('UTC', min(eventTime)) AS DATE) AS startDate,
         count(*) FILTER (WHERE eventType = 'purchase') AS purchases,
         any_value(entryProduct) AS entryProduct, any_value(exitProduct) AS exitProduct
  FROM edged GROUP BY category, userId, ord
  UNION ALL
  SELECT category, userId, NULL, NULL, NULL, 1, NULL,
         CASE WHEN eventType = 'purchase' THEN 1 ELSE 0 END, product, product
  FROM shop_events WHERE eventTime IS NULL
)
"""

DEDUPE_SHOP_EVENTS_SQL = "SELECT DISTINCT * FROM shop_events"

EVENT_NULL_AUDIT_SQL = """
SELECT 'category' AS columnName, count(*) AS totalRows, count(*) FILTER (WHERE category IS NULL) AS nullRows,
       count(*) FILTER (WHERE length(category) = 0) AS emptyRows FROM shop_events
UNION ALL SELECT 'product', count(*), count(*) FILTER (WHERE product IS NULL),
       count(*) FILTER (WHERE length(product) = 0) FROM shop_events
UNION ALL SELECT 'userId', count(*), count(*) FILTER (WHERE userId IS NULL),
       count(*) FILTER (WHERE length(userId) = 0) FROM shop_events
UNION ALL SELECT 'eventTime', count(*), count(*) FILTER (WHERE eventTime IS NULL), 0 FROM shop_events
UNION ALL SELECT 'eventType', count(*), count(*) FILTER (WHERE eventType IS NULL),
       count(*) FILTER (WHERE length(eventType) = 0) FROM shop_events
UNION ALL SELECT 'ingestTime', count(*), count(*) FILTER (WHERE ingestTime IS NULL), 0 FROM shop_events
"""

CATALOG_MISMATCH_EVENTS_SQL = """
SELECT e.*, CASE WHEN e.product IS NULL OR e.category IS NULL THEN 'missing_value'
                 WHEN NOT EXISTS (SELECT 1 FROM product_catalog c WHERE c.product = e.product) THEN 'unknown_product'
                 ELSE 'category_mismatch' END AS reason
FROM shop_events e
WHERE NOT EXISTS (SELECT 1 FROM product_catalog c WHERE c.product = e.product AND c.category = e.category)
"""

UNVIEWED_CATALOG_PRODUCTS_SQL = """
SELECT productId, product, category, listedOn FROM product_catalog c
WHERE NOT EXISTS (SELECT 1 FROM shop_events e WHERE e.product = c.product AND e.category = c.category)
"""

LATE_EVENT_AUDIT_SQL = """
SELECT CAST(timezone('UTC', ingestTime) AS DATE) AS ingestDate, category, count(*) AS rows,
       count(*) FILTER (WHERE eventTime IS NULL) AS noTimeRows,
       count(*) FILTER (WHERE epoch_us(ingestTime) - epoch_us(eventTime) > 7200000000) AS lateRows,
       CAST(floor(max(epoch_us(ingestTime) - epoch_us(eventTime)) / 1000000) AS BIGINT) AS maxDelaySec
FROM shop_events GROUP BY 1, 2
"""

HOURLY_ACTIVE_USERS_SQL = """
SELECT date_trunc('hour', eventTime) AS hour, count(*) AS events, count(DISTINCT userId) AS users
FROM shop_events WHERE eventTime IS NOT NULL GROUP BY 1
"""

USER_ACTIVITY_SPAN_SQL = """
SELECT userId, count(*) AS events, min(eventTime) AS firstEvent, max(eventTime) AS lastEvent,
       count(DISTINCT CAST(timezone('UTC', eventTime) AS DATE)) AS activeDays,
       count(DISTINCT category) AS categories
FROM shop_events WHERE userId IS NOT NULL GROUP BY userId
"""

HEAVY_USER_DETECTION_SQL = """
WITH t AS (SELECT count(*) AS n FROM shop_events)
SELECT userId, count(*) AS events, count(*) / any_value(t.n) AS share, count(DISTINCT category) AS categories
FROM shop_events, t WHERE userId IS NOT NULL GROUP BY userId HAVING count(*) >= 0.01 * any_value(t.n)
"""

CATEGORY_CROSS_VISITS_SQL = """
WITH uc AS (SELECT DISTINCT userId, category FROM shop_events
            WHERE userId IS NOT NULL AND category IS NOT NULL)
SELECT a.category AS categoryA, b.category AS categoryB, count(*) AS users
FROM uc a JOIN uc b ON a.userId = b.userId AND a.category < b.category
GROUP BY 1, 2
"""

RETURNING_USERS_BY_CATEGORY_SQL = _SESSIONS_FULL + """
, pu AS (SELECT category, userId, count(DISTINCT startDate) AS days FROM sessions
         WHERE userId IS NOT NULL AND startDate IS NOT NULL GROUP BY 1, 2)
SELECT category, count(*) AS users, count(*) FILTER (WHERE days >= 2) AS returningUsers,
       count(*) FILTER (WHERE days >= 2) / count(*) AS returningRate
FROM pu GROUP BY category
"""

SESSIONS_PER_USER_SQL = _SESSIONS_FULL + """
SELECT category, userId, count(*) AS sessions, CAST(sum(events) AS BIGINT) AS events,
       CAST(sum(sessionDurationSec) AS BIGINT) AS totalSec,
       min(sessionStartTime) AS firstStart, max(sessionEndTime) AS lastEnd
FROM sessions GROUP BY 1, 2
"""

TOP_USERS_BY_TIME_SQL = _SESSIONS + """
, usage AS (
  SELECT category, userId, CAST(sum(sessionDurationSec) / 60.0 AS DECIMAL(32,2)) AS userSpentMin
  FROM sessions GROUP BY category, userId
)
SELECT * FROM (
  SELECT category, userId, userSpentMin,
         CAST(rank() OVER (PARTITION BY category ORDER BY userSpentMin DESC) AS INTEGER) AS rank
  FROM usage WHERE userId IS NOT NULL AND userSpentMin IS NOT NULL) WHERE rank <= 10
"""

SESSION_DURATION_PERCENTILES_SQL = _SESSIONS + """
SELECT category, count(*) AS sessions,
       quantile_cont(sessionDurationSec, 0.5) AS p50, quantile_cont(sessionDurationSec, 0.9) AS p90,
       quantile_cont(sessionDurationSec, 0.99) AS p99
FROM sessions WHERE sessionDurationSec IS NOT NULL GROUP BY category
"""

SESSION_LENGTH_HISTOGRAM_SQL = _SESSIONS + """
SELECT category, CAST(least(floor(sessionDurationSec / 60), 60) AS INTEGER) AS bin, count(*) AS sessions
FROM sessions WHERE sessionDurationSec IS NOT NULL GROUP BY 1, 2
"""

INTER_EVENT_GAP_PERCENTILES_SQL = """
WITH ev AS (SELECT category, userId, CAST(floor(epoch(eventTime)) AS BIGINT) AS sec
            FROM shop_events WHERE eventTime IS NOT NULL),
g AS (SELECT category, sec - lag(sec) OVER (PARTITION BY category, userId ORDER BY sec) AS gap FROM ev)
SELECT category, count(*) AS gaps, count(*) FILTER (WHERE gap < 300) AS underGap,
       quantile_cont(gap, 0.5) AS p50, quantile_cont(gap, 0.9) AS p90, quantile_cont(gap, 0.99) AS p99
FROM g WHERE gap IS NOT NULL GROUP BY category
"""

GAP_SENSITIVITY_SQL = """
WITH gaps(g) AS (VALUES (60), (300), (900), (1800), (3600)),
ev AS (SELECT category, userId, CAST(floor(epoch(eventTime)) AS BIGINT) AS sec FROM shop_events),
marked AS (
  SELECT g, category, userId, sec,
         CASE WHEN lag(sec) OVER w IS NULL OR sec - lag(sec) OVER w >= g THEN 1 ELSE 0 END AS brk
  FROM ev, gaps WHERE sec IS NOT NULL
  WINDOW w AS (PARTITION BY g, category, userId ORDER BY sec)
),
numbered AS (
  SELECT *, sum(brk) OVER (PARTITION BY g, category, userId ORDER BY sec
                           RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS ord FROM marked
),
s AS (
  SELECT g, category, max(sec) - min(sec) AS d FROM numbered GROUP BY g, category, userId, ord
  UNION ALL
  SELECT g, category, NULL FROM shop_events, gaps WHERE eventTime IS NULL
)
SELECT CAST(g AS INTEGER) AS gapSec, category, count(*) AS sessions, avg(d) AS meanDurationSec
FROM s GROUP BY 1, 2
"""

BOUNCE_RATE_BY_CATEGORY_SQL = _SESSIONS + """
SELECT category, count(*) AS sessions, count(*) FILTER (WHERE sessionDurationSec = 0) AS bounces,
       count(*) FILTER (WHERE sessionDurationSec = 0) / count(*) AS bounceRate
FROM sessions WHERE sessionDurationSec IS NOT NULL GROUP BY category
"""

PURCHASE_SESSIONS_BY_CATEGORY_SQL = _SESSIONS_FULL + """
SELECT category, count(*) AS sessions, count(*) FILTER (WHERE purchases > 0) AS purchaseSessions,
       count(*) FILTER (WHERE purchases > 0) / count(*) AS purchaseRate
FROM sessions GROUP BY category
"""

SESSION_ENTRY_PRODUCTS_SQL = _SESSIONS_FULL + """
, ends AS (SELECT category, entryProduct AS product, 1 AS en, 0 AS ex FROM sessions
           UNION ALL SELECT category, exitProduct, 0, 1 FROM sessions)
SELECT category, product, CAST(sum(en) AS BIGINT) AS entries, CAST(sum(ex) AS BIGINT) AS exits
FROM ends GROUP BY 1, 2
"""

DAILY_CATEGORY_DURATION_SQL = _SESSIONS_FULL + """
SELECT startDate, category, CAST(avg(sessionDurationSec) AS DECIMAL(32,0)) AS medianDurationSec
FROM sessions WHERE startDate IS NOT NULL GROUP BY 1, 2
"""

DAILY_CATEGORY_ROLLUP_SQL = _SESSIONS_FULL + """
SELECT startDate, category, count(*) AS sessions, count(DISTINCT userId) AS users,
       CAST(sum(sessionDurationSec) AS BIGINT) AS totalDurationSec,
       CAST(avg(sessionDurationSec) AS DECIMAL(32,0)) AS meanDurationSec
FROM sessions WHERE startDate IS NOT NULL GROUP BY 1, 2
"""

WEEKLY_USER_BUCKET_COUNTS_SQL = _SESSIONS_FULL + """
, usage AS (
  SELECT CAST(date_trunc('week', startDate) AS DATE) AS weekStart, category, userId,
         CAST(sum(sessionDurationSec) / 60.0 AS DECIMAL(32,2)) AS m
  FROM sessions WHERE startDate IS NOT NULL GROUP BY 1, 2, 3
)
SELECT weekStart, category,
       count(CASE WHEN m < 1 THEN userId END) AS less_than_1,
       count(CASE WHEN m >= 1 AND m <= 5 THEN userId END) AS from_1_to_5,
       count(CASE WHEN m > 5 THEN userId END) AS more_than_5
FROM usage GROUP BY 1, 2
"""

PRODUCT_TRANSITIONS_SQL = _RUNS + """
SELECT prevProduct AS fromProduct, product AS toProduct, count(*) AS transitions,
       count(DISTINCT userId) AS users
FROM runs WHERE userId IS NOT NULL AND isStart = 1 AND product IS NOT NULL AND prevProduct IS NOT NULL
GROUP BY 1, 2
"""

NEXT_PRODUCT_TOP_SQL = _RUNS + """
, t AS (
  SELECT prevProduct AS fromProduct, product AS toProduct, count(*) AS transitions
  FROM runs WHERE userId IS NOT NULL AND isStart = 1 AND product IS NOT NULL AND prevProduct IS NOT NULL
  GROUP BY 1, 2
)
SELECT * FROM (
  SELECT fromProduct, toProduct, transitions,
         CAST(rank() OVER (PARTITION BY fromProduct ORDER BY transitions DESC) AS INTEGER) AS rank
  FROM t) WHERE rank <= 3
"""

PRODUCT_RUN_SEQUENCES_SQL = _RUNS + """
SELECT userId, CAST(to_timestamp(sessionStart) AT TIME ZONE 'UTC' AS DATE) AS runDate,
       list(product ORDER BY pos) AS products, count(*) AS runs
FROM runs WHERE isStart = 1 AND sessionStart IS NOT NULL AND userId IS NOT NULL
GROUP BY 1, 2
"""

CROSS_CATEGORY_RUNS_SQL = _RUNS + """
, per_run AS (
  SELECT userId, runNo, any_value(product) AS product, count(DISTINCT category) AS ncat
  FROM runs WHERE product IS NOT NULL GROUP BY userId, runNo
), mixed AS (SELECT * FROM per_run WHERE ncat >= 2)
SELECT m.product, count(DISTINCT m.userId || '/' || m.runNo) + count(DISTINCT CASE WHEN m.userId IS NULL THEN m.runNo END) AS runs,
       count(DISTINCT coalesce(m.userId, chr(0))) AS users,
       (SELECT count(DISTINCT r.category) FROM runs r JOIN mixed x
          ON r.userId IS NOT DISTINCT FROM x.userId AND r.runNo = x.runNo
        WHERE x.product = m.product) AS categories
FROM mixed m GROUP BY m.product
"""

PRODUCT_TIME_BY_BRAND_SQL = _RUNS + """
SELECT t.category, c.brand, count(*) AS products, CAST(sum(t.totalTimeSpent) AS BIGINT) AS totalTimeSpent,
       count(*) FILTER (WHERE c.product IS NULL) AS unmatched
FROM totals t LEFT JOIN product_catalog c ON c.product = t.product AND c.category = t.category
GROUP BY 1, 2
"""

TOP_PRODUCTS_PER_DAY_SQL = _RUNS + """
, d AS (
  SELECT DISTINCT CAST(to_timestamp(sessionStart) AT TIME ZONE 'UTC' AS DATE) AS runDate, category, product,
         userId, sessionEnd - sessionStart AS dur
  FROM runs WHERE sessionStart IS NOT NULL
), t AS (
  SELECT runDate, category, product, CAST(sum(dur) AS BIGINT) AS totalTimeSpent FROM d GROUP BY 1, 2, 3
)
SELECT * FROM (
  SELECT runDate, category, product, totalTimeSpent,
         CAST(rank() OVER (PARTITION BY runDate, category ORDER BY totalTimeSpent DESC NULLS LAST) AS INTEGER) AS rank
  FROM t) WHERE rank <= 10
"""

# --- landed lines ---------------------------------------------------------------

_CLASSIFIED_LINES = r"""
WITH d AS (
  SELECT path, lineNo, line, string_split(line, chr(9)) AS f FROM event_lines WHERE lineNo > 1
),
t AS (
  SELECT *, f[4] AS tf,
         CASE WHEN len(f) = 5 AND regexp_full_match(f[4], '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?')
              THEN try_strptime(substr(f[4], 1, 19), '%Y-%m-%d %H:%M:%S') END AS base
  FROM d
),
c AS (
  SELECT *, CASE WHEN base IS NULL THEN NULL
                 ELSE timezone('UTC', base) + to_microseconds(
                        CAST(rpad(coalesce(nullif(regexp_extract(tf, '\.([0-9]+)$', 1), ''), '0'), 6, '0') AS BIGINT))
            END AS ts,
         CASE WHEN line = '' THEN 'empty_line'
              WHEN len(f) <> 5 THEN 'field_count'
              WHEN f[1] = '' OR f[2] = '' OR f[3] = '' THEN 'missing_key'
              WHEN base IS NULL THEN 'bad_time' END AS reason
  FROM t
)
"""

INGEST_EVENT_LINES_SQL = _CLASSIFIED_LINES + """
SELECT path, lineNo, f[1] AS category, f[2] AS product, f[3] AS userId, ts AS eventTime,
       nullif(f[5], '') AS eventType
FROM c WHERE reason IS NULL
"""

QUARANTINE_EVENT_LINES_SQL = _CLASSIFIED_LINES + """
SELECT path, lineNo, line, reason FROM c WHERE reason IS NOT NULL
"""

EVENT_FILE_AUDIT_SQL = _CLASSIFIED_LINES + """
, per AS (
  SELECT path, count(*) AS dataLines, count(*) FILTER (WHERE reason IS NULL) AS validRows,
         count(*) FILTER (WHERE reason IS NOT NULL) AS rejectedRows,
         min(ts) FILTER (WHERE reason IS NULL) AS firstEventTime,
         max(ts) FILTER (WHERE reason IS NULL) AS lastEventTime
  FROM c GROUP BY path
)
SELECT l.path, count(*) AS lines,
       coalesce(bool_or(l.lineNo = 1 AND l.line = 'category' || chr(9) || 'product' || chr(9) || 'userId'
                        || chr(9) || 'eventTime' || chr(9) || 'eventType'), false) AS headerExact,
       coalesce(any_value(p.dataLines), 0) AS dataLines, coalesce(any_value(p.validRows), 0) AS validRows,
       coalesce(any_value(p.rejectedRows), 0) AS rejectedRows,
       any_value(p.firstEventTime) AS firstEventTime, any_value(p.lastEventTime) AS lastEventTime
FROM event_lines l LEFT JOIN per p ON p.path = l.path GROUP BY l.path
"""

CATEGORY_FUNNEL_SQL = """
WITH ev AS (
  SELECT *, CAST(floor(epoch(eventTime)) AS BIGINT) AS sec FROM shop_events
),
marked AS (
  SELECT *, CASE WHEN lag(sec) OVER w IS NULL OR sec - lag(sec) OVER w >= 300 THEN 1 ELSE 0 END AS brk
  FROM ev WHERE sec IS NOT NULL
  WINDOW w AS (PARTITION BY category, userId ORDER BY sec)
),
numbered AS (
  SELECT *, sum(brk) OVER (PARTITION BY category, userId ORDER BY sec
                           RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS ord
  FROM marked
),
s AS (
  SELECT category, bool_or(eventType = 'view') AS v, bool_or(eventType = 'click') AS c,
         bool_or(eventType = 'add_to_cart') AS a, bool_or(eventType = 'purchase') AS p
  FROM numbered GROUP BY category, userId, ord
  UNION ALL
  SELECT category, eventType = 'view', eventType = 'click', eventType = 'add_to_cart', eventType = 'purchase'
  FROM shop_events WHERE eventTime IS NULL
)
SELECT category, count(*) AS sessions, count(*) FILTER (WHERE v) AS withView,
       count(*) FILTER (WHERE c) AS withClick, count(*) FILTER (WHERE a) AS withCart,
       count(*) FILTER (WHERE p) AS withPurchase
FROM s GROUP BY category
"""

BUCKETING_IN_SQL_SQL = _SESSIONS + """
SELECT category, userId, sessionDurationSec, sessionDurationSec / 60.0::DOUBLE AS minutes,
       CASE WHEN sessionDurationSec < 60 THEN 1 WHEN sessionDurationSec <= 300 THEN 2 WHEN sessionDurationSec > 300 THEN 3 END AS bucket
FROM sessions
"""

# Each step's earliest time at or after the step before it, session by session.
SESSION_FUNNEL_SQL = _SESSIONS + """
, walk AS (
  SELECT n.category, n.userId, n.ord, n.eventTime AS t, n.eventType AS kind FROM numbered n
),
s1 AS (SELECT category, userId, ord, min(t) FILTER (kind = 'view') AS t1 FROM walk GROUP BY ALL),
s2 AS (SELECT s.*, (SELECT min(t) FROM walk w WHERE w.category IS NOT DISTINCT FROM s.category AND w.userId IS NOT DISTINCT FROM s.userId
                    AND w.ord = s.ord AND kind = 'click' AND t >= t1) AS t2 FROM s1 s),
s3 AS (SELECT s.*, (SELECT min(t) FROM walk w WHERE w.category IS NOT DISTINCT FROM s.category AND w.userId IS NOT DISTINCT FROM s.userId
                    AND w.ord = s.ord AND kind = 'add_to_cart' AND t >= t2) AS t3 FROM s2 s),
s4 AS (SELECT s.*, (SELECT min(t) FROM walk w WHERE w.category IS NOT DISTINCT FROM s.category AND w.userId IS NOT DISTINCT FROM s.userId
                    AND w.ord = s.ord AND kind = 'purchase' AND t >= t3) AS t4 FROM s3 s),
reached AS (
  SELECT category, t1 IS NOT NULL AS a, t2 IS NOT NULL AS b, t3 IS NOT NULL AS c, t4 IS NOT NULL AS d FROM s4
  UNION ALL SELECT category, coalesce(eventType = 'view', false), false, false, false FROM shop_events WHERE eventTime IS NULL
)
SELECT category, count(*) AS sessions, count(*) FILTER (a) AS viewSessions, count(*) FILTER (b) AS clickSessions,
       count(*) FILTER (c) AS cartSessions, count(*) FILTER (d) AS purchaseSessions
FROM reached GROUP BY category
"""

ABANDONED_CARTS_SQL = """
SELECT a.userId, a.category, a.product, max(a.eventTime) AS addedTime
FROM shop_events a
WHERE a.eventType = 'add_to_cart' AND a.userId IS NOT NULL AND a.product IS NOT NULL AND a.eventTime IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM shop_events b WHERE b.userId = a.userId AND b.product = a.product
                  AND b.category IS NOT DISTINCT FROM a.category AND b.eventTime >= a.eventTime
                  AND b.eventType IN ('remove_from_cart', 'purchase'))
GROUP BY a.userId, a.category, a.product
"""

COHORT_RETENTION_SQL = """
WITH active AS (
  SELECT DISTINCT userId, CAST(timezone('UTC', eventTime) AS DATE) AS day FROM shop_events WHERE userId IS NOT NULL AND eventTime IS NOT NULL
),
first_day AS (SELECT userId, min(day) AS cohortDate FROM active GROUP BY userId),
sizes AS (SELECT cohortDate, count(*) AS cohortUsers FROM first_day GROUP BY cohortDate)
SELECT cohortDate, CAST(day - cohortDate AS INTEGER) AS dayNumber, any_value(cohortUsers) AS cohortUsers, count(*) AS activeUsers,
       count(*) / any_value(cohortUsers)::DOUBLE AS retentionRate
FROM active JOIN first_day USING (userId) JOIN sizes USING (cohortDate)
GROUP BY cohortDate, dayNumber
"""

PRODUCT_DWELL_PERCENTILES_SQL = _RUNS + """
, each AS (SELECT DISTINCT category, product, userId, sessionStart, sessionEnd - sessionStart AS d FROM runs)
SELECT category, product, count(*) AS runs, CAST(quantile_cont(d, 0.5) AS DOUBLE) AS p50, CAST(quantile_cont(d, 0.9) AS DOUBLE) AS p90,
       CAST(quantile_cont(d, 0.99) AS DOUBLE) AS p99
FROM each WHERE d IS NOT NULL GROUP BY category, product
"""

PRODUCT_TIME_AND_SALES_SQL = _RUNS + """
, sold AS (
  SELECT category, product, count(*) AS n FROM (SELECT DISTINCT * FROM shop_events WHERE eventType = 'purchase') GROUP BY category, product
),
prices AS (SELECT product, category, arg_min_null(listPrice, productId) AS listPrice FROM product_catalog GROUP BY product, category)
SELECT t.category, t.product, t.totalTimeSpent, coalesce(s.n, 0) AS purchases, coalesce(s.n, 0) * p.listPrice AS listValue
FROM totals t
LEFT JOIN sold s ON s.category IS NOT DISTINCT FROM t.category AND s.product IS NOT DISTINCT FROM t.product
LEFT JOIN prices p ON p.category = t.category AND p.product = t.product
"""

CONFORM_EVENTS_SQL = """
WITH names AS (
  SELECT 'category' AS part, category AS name FROM product_catalog UNION SELECT 'product', product FROM product_catalog
),
matching AS (SELECT part, lower(trim(nfc_normalize(name), ' ')) AS key, min(name) AS name FROM names GROUP BY ALL),
repaired AS (
  SELECT coalesce(c.name, cm.name, e.category) AS category, coalesce(p.name, pm.name, e.product) AS product,
         e.userId, e.eventTime, e.eventType, e.ingestTime
  FROM shop_events e
  LEFT JOIN names c ON c.part = 'category' AND c.name = e.category
  LEFT JOIN names p ON p.part = 'product' AND p.name = e.product
  LEFT JOIN matching cm ON cm.part = 'category' AND cm.key = lower(trim(nfc_normalize(e.category), ' '))
  LEFT JOIN matching pm ON pm.part = 'product' AND pm.key = lower(trim(nfc_normalize(e.product), ' '))
)
SELECT r.*, i.productId
FROM repaired r LEFT JOIN (SELECT product, category, min(productId) AS productId FROM product_catalog GROUP BY ALL) i
  ON i.product = r.product AND i.category = r.category
"""

# A visit counts when the session holds an event on the product up to the first purchase.
PURCHASE_JOURNEYS_SQL = _SESSIONS + """
, known AS (SELECT * FROM numbered WHERE userId IS NOT NULL AND product IS NOT NULL),
bought AS (
  SELECT userId, category, product, min(eventTime) AS purchaseTime FROM known WHERE eventType = 'purchase' GROUP BY ALL
)
SELECT b.userId, b.category, b.product, min(k.eventTime) AS firstSeenTime, b.purchaseTime,
       CAST(floor(epoch(b.purchaseTime)) AS BIGINT) - min(k.sec) AS decisionSec, count(DISTINCT k.ord) AS visits
FROM bought b JOIN known k ON k.userId = b.userId AND k.product = b.product AND k.category IS NOT DISTINCT FROM b.category
  AND k.eventTime <= b.purchaseTime
GROUP BY b.userId, b.category, b.product, b.purchaseTime
"""

# An app event without a user belongs to the next login of its client session, or else to the last one before.
_RESOLVED = """
WITH once AS (SELECT DISTINCT * FROM app_events),
resolved AS (
  SELECT e.*, CASE WHEN userId IS NOT NULL THEN userId ELSE coalesce(
    (SELECT arg_min(k.userId, (k.eventTime, k.userId)) FROM once k
     WHERE k.clientSessionId = e.clientSessionId AND k.userId IS NOT NULL AND k.eventTime >= e.eventTime),
    (SELECT min(k.userId) FROM once k WHERE k.clientSessionId = e.clientSessionId AND k.eventTime =
      (SELECT max(l.eventTime) FROM once l WHERE l.clientSessionId = e.clientSessionId AND l.userId IS NOT NULL AND l.eventTime < e.eventTime))) END AS resolvedUserId
  FROM once e
)
"""

IDENTIFY_ANONYMOUS_EVENTS_SQL = _RESOLVED + """
SELECT eventId, clientSessionId, userId, resolvedUserId FROM resolved
"""

CROSS_CHANNEL_SESSIONS_SQL = _RESOLVED + """
, ev AS (
  SELECT category, userId, eventTime, 1 AS web FROM (SELECT DISTINCT * FROM shop_events)
  UNION ALL SELECT category, resolvedUserId, eventTime, 0 FROM resolved
),
marked AS (
  SELECT *, CAST(floor(epoch(eventTime)) AS BIGINT) AS sec,
         CASE WHEN floor(epoch(eventTime)) - floor(epoch(lag(eventTime) OVER w)) < 300 THEN 0 ELSE 1 END AS brk
  FROM ev WHERE eventTime IS NOT NULL WINDOW w AS (PARTITION BY category, userId ORDER BY eventTime)
),
numbered AS (SELECT *, sum(brk) OVER (PARTITION BY category, userId ORDER BY sec) AS ord FROM marked)
SELECT category, userId, min(eventTime) AS sessionStartTime, max(eventTime) AS sessionEndTime, max(sec) - min(sec) AS sessionDurationSec,
       sum(web) AS webEvents, sum(1 - web) AS appEvents, CAST(timezone('UTC', min(eventTime)) AS DATE) AS startDate
FROM numbered GROUP BY category, userId, ord
UNION ALL SELECT category, userId, NULL, NULL, NULL, web, 1 - web, NULL FROM ev WHERE eventTime IS NULL
"""

SESSION_RULE_CHECK_SQL = """
WITH marked AS (
  SELECT *, CASE WHEN floor(epoch(eventTime)) - floor(epoch(lag(eventTime) OVER w)) < 300 THEN 0 ELSE 1 END AS brk
  FROM app_events WHERE userId IS NOT NULL AND eventTime IS NOT NULL WINDOW w AS (PARTITION BY category, userId ORDER BY eventTime)
),
numbered AS (SELECT *, sum(brk) OVER (PARTITION BY category, userId ORDER BY floor(epoch(eventTime))) AS ord FROM marked),
rules AS (SELECT category, userId, ord, count(DISTINCT clientSessionId) AS n, any_value(clientSessionId) AS client FROM numbered GROUP BY ALL),
clients AS (SELECT category, userId, clientSessionId AS client, count(DISTINCT ord) AS n FROM numbered GROUP BY ALL),
a AS (
  SELECT r.category, count(*) AS ruleSessions, count(*) FILTER (r.n > 1) AS mergedSessions, count(*) FILTER (r.n = 1 AND c.n = 1) AS equalSessions
  FROM rules r JOIN clients c ON r.category IS NOT DISTINCT FROM c.category AND r.userId = c.userId AND r.client = c.client GROUP BY r.category
),
b AS (SELECT category, count(*) AS trackerSessions, count(*) FILTER (n > 1) AS splitSessions FROM clients GROUP BY category)
SELECT a.*, b.trackerSessions, b.splitSessions FROM a JOIN b ON a.category IS NOT DISTINCT FROM b.category
"""

PRODUCTS_VIEWED_TOGETHER_SQL = _SESSIONS + """
, held AS (
  SELECT DISTINCT category, userId, ord, product FROM numbered WHERE userId IS NOT NULL AND product IS NOT NULL
  UNION ALL SELECT category, userId, -row_number() OVER (), product FROM shop_events
  WHERE eventTime IS NULL AND userId IS NOT NULL AND product IS NOT NULL
),
totals AS (SELECT category, count(DISTINCT (userId, ord)) AS n FROM held GROUP BY category),
single AS (SELECT category, product, count(*) AS n FROM held GROUP BY category, product),
pairs AS (
  SELECT a.category, a.product AS productA, b.product AS productB, count(*) AS sessionsTogether
  FROM held a JOIN held b ON a.category IS NOT DISTINCT FROM b.category AND a.userId = b.userId AND a.ord = b.ord AND a.product < b.product
  GROUP BY ALL
)
SELECT p.*, x.n AS sessionsA, y.n AS sessionsB, sessionsTogether * t.n / (x.n * y.n)::DOUBLE AS lift
FROM pairs p JOIN totals t ON t.category IS NOT DISTINCT FROM p.category
JOIN single x ON x.category IS NOT DISTINCT FROM p.category AND x.product = productA
JOIN single y ON y.category IS NOT DISTINCT FROM p.category AND y.product = productB
"""

ACCOUNT_GROUPS_SQL = """
WITH RECURSIVE seen AS (SELECT DISTINCT userId, deviceId FROM app_events WHERE userId IS NOT NULL),
links AS (SELECT DISTINCT a.userId AS a, b.userId AS b FROM seen a JOIN seen b ON a.deviceId = b.deviceId),
reach AS (
  SELECT DISTINCT userId, userId AS other FROM seen
  UNION SELECT reach.userId, links.b FROM reach JOIN links ON reach.other = links.a
)
SELECT reach.userId, min(other) AS groupId, count(DISTINCT other) AS users, count(DISTINCT deviceId) AS devices
FROM reach JOIN seen ON seen.userId = other GROUP BY reach.userId
"""
