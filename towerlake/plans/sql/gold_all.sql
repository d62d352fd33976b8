-- needs: silver_all
SELECT tower_region, tower_id, date_trunc('hour', call_start) AS call_hour,
  CAST(count(*) AS INTEGER) AS total_calls,
  CAST(avg(duration_sec) AS FLOAT) AS avg_duration,
  max(duration_sec) AS max_duration, min(duration_sec) AS min_duration,
  CAST(count(DISTINCT subscribers_id) AS INTEGER) AS unique_subscribers,
  CAST(count(*) FILTER (WHERE call_type = 'voice') AS INTEGER) AS voice_calls,
  CAST(count(*) FILTER (WHERE call_type = 'video') AS INTEGER) AS video_calls,
  CAST(count(*) FILTER (WHERE call_type = 'sms') AS INTEGER) AS sms_calls,
  call_date
FROM silver_all
GROUP BY tower_region, tower_id, date_trunc('hour', call_start), call_date
