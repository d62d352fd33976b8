-- needs: gold_all
SELECT tower_region, tower_id, call_hour, total_calls, avg_duration, max_duration, min_duration,
       unique_subscribers, voice_calls, video_calls, sms_calls
FROM gold_all WHERE call_date = DATE '${run_date}'
