-- needs: subscriber_history
SELECT CAST(valid_from AS DATE) AS switch_date, prev_plan AS from_plan, plan_type AS to_plan,
       count(*) AS switches
FROM (SELECT *, lag(plan_type) OVER w AS prev_plan, lag(version_offset) OVER w AS prev_version
      FROM subscriber_history WINDOW w AS (PARTITION BY subscriber_id ORDER BY valid_from, version_offset))
WHERE prev_version IS NOT NULL AND prev_plan IS DISTINCT FROM plan_type
GROUP BY 1, 2, 3
