-- needs: silver_all
SELECT subscribers_id, tower_id AS home_tower, n AS home_calls, calls, n / calls AS home_share
FROM (SELECT subscribers_id, tower_id, n, CAST(sum(n) OVER (PARTITION BY subscribers_id) AS BIGINT) AS calls
      FROM (SELECT subscribers_id, tower_id, count(*) AS n FROM silver_all GROUP BY 1, 2)
      QUALIFY row_number() OVER (PARTITION BY subscribers_id ORDER BY n DESC, tower_id) = 1)
