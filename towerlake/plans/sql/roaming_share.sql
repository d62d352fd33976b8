-- needs: silver_all, current_subscribers
SELECT c.subscribers_id, s.region AS home_region, count(*) AS calls,
       CAST(count(*) FILTER (WHERE c.tower_region <> s.region) AS BIGINT) AS away_calls,
       count(*) FILTER (WHERE c.tower_region <> s.region) / count(*) AS away_share
FROM silver_all c JOIN current_subscribers s ON c.subscribers_id = s.subscriber_id
GROUP BY 1, 2
