-- needs: gold_all
WITH span AS (
  SELECT min(CAST(call_hour AS DATE)) AS first_day,
         date_diff('day', CAST(min(call_hour) AS DATE), CAST(max(call_hour) AS DATE)) + 1 AS days
  FROM gold_all),
expected AS (
  SELECT tower_id, hour(call_hour) AS hour_of_day, sum(total_calls) / (SELECT days FROM span) AS expected
  FROM gold_all GROUP BY 1, 2
  HAVING sum(total_calls) / (SELECT days FROM span) >= ${min_expected}),
silent AS (
  SELECT e.tower_id, e.expected,
         CAST((SELECT first_day FROM span) + CAST(d.n AS INTEGER) AS TIMESTAMP)
           + to_hours(CAST(e.hour_of_day AS BIGINT)) AS call_hour
  FROM expected e CROSS JOIN range((SELECT days FROM span)) d(n)
  WHERE NOT EXISTS (
    SELECT 1 FROM gold_all g
    WHERE g.tower_id = e.tower_id
      AND g.call_hour = CAST((SELECT first_day FROM span) + CAST(d.n AS INTEGER) AS TIMESTAMP)
                        + to_hours(CAST(e.hour_of_day AS BIGINT)))),
runs AS (
  SELECT *, CAST(floor(epoch(call_hour) / 3600) AS BIGINT)
            - row_number() OVER (PARTITION BY tower_id ORDER BY call_hour) AS run_no
  FROM silent)
SELECT r.tower_id, g.tower_region, min(r.call_hour) AS outage_start,
       min(r.call_hour) + to_hours(count(*)) AS outage_end, CAST(count(*) AS INTEGER) AS hours,
       sum(r.expected) AS expected_calls
FROM runs r JOIN (SELECT tower_id, max(tower_region) AS tower_region FROM gold_all GROUP BY 1) g
  ON r.tower_id = g.tower_id
GROUP BY r.tower_id, g.tower_region, r.run_no
