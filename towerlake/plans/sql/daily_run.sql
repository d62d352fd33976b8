-- needs: accepted_calls, subscriber_changes, tower_changes
-- Replays daily runs from ${first_run_date} to ${run_date}: run R promotes calls that landed
-- before R + 1 day (the first run takes everything landed until then) and rebuilds day R
-- plus every earlier day it gave calls.  Day d keeps the result of its last rebuild rd,
-- computed from calls and changes landed before rd + 1 day.
WITH promoted AS (
  SELECT *, CAST(call_start AS DATE) AS d,
         greatest(CAST(broker_ts AS DATE), DATE '${first_run_date}') AS pr
  FROM accepted_calls
  WHERE broker_ts < CAST(DATE '${run_date}' + INTERVAL 1 DAY AS TIMESTAMP)),
runs AS (
  SELECT CAST(r AS DATE) AS r
  FROM generate_series(DATE '${first_run_date}', DATE '${run_date}', INTERVAL 1 DAY) t(r)),
last_rebuild AS (
  SELECT d, max(r) AS rd FROM (
    SELECT d, pr AS r FROM promoted WHERE d IS NOT NULL AND d < pr
    UNION ALL SELECT r AS d, r FROM runs)
  GROUP BY d),
cutoffs AS (SELECT DISTINCT rd FROM last_rebuild),
subs AS (
  SELECT c.rd, s.* FROM cutoffs c JOIN subscriber_changes s
    ON s.broker_ts < CAST(c.rd + INTERVAL 1 DAY AS TIMESTAMP)
  QUALIFY row_number() OVER (PARTITION BY c.rd, s.subscriber_id
                             ORDER BY s.ts_ms DESC, s.msg_offset DESC, s.partition_id DESC) = 1),
towers AS (
  SELECT c.rd, t.* FROM cutoffs c JOIN tower_changes t
    ON t.broker_ts < CAST(c.rd + INTERVAL 1 DAY AS TIMESTAMP)
  QUALIFY row_number() OVER (PARTITION BY c.rd, t.tower_id
                             ORDER BY t.ts_ms DESC, t.msg_offset DESC, t.partition_id DESC) = 1),
silver AS (
  SELECT p.*, l.rd, s.name AS subscriber_name, s.plan_type, t.location AS tower_location,
         t.region AS tower_region
  FROM promoted p
  JOIN last_rebuild l ON p.d = l.d AND p.broker_ts < CAST(l.rd + INTERVAL 1 DAY AS TIMESTAMP)
  JOIN subs s ON s.rd = l.rd AND s.subscriber_id = p.subscribers_id
  JOIN towers t ON t.rd = l.rd AND t.tower_id = p.tower_id
  WHERE regexp_full_match(p.call_id, '[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}'))
SELECT tower_region, tower_id, date_trunc('hour', call_start) AS call_hour,
  CAST(count(*) AS INTEGER) AS total_calls,
  CAST(avg(duration_sec) AS FLOAT) AS avg_duration,
  max(duration_sec) AS max_duration, min(duration_sec) AS min_duration,
  CAST(count(DISTINCT subscribers_id) AS INTEGER) AS unique_subscribers,
  CAST(count(*) FILTER (WHERE call_type = 'voice') AS INTEGER) AS voice_calls,
  CAST(count(*) FILTER (WHERE call_type = 'video') AS INTEGER) AS video_calls,
  CAST(count(*) FILTER (WHERE call_type = 'sms') AS INTEGER) AS sms_calls,
  d AS call_date
FROM silver
GROUP BY tower_region, tower_id, date_trunc('hour', call_start), d
