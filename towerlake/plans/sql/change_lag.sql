-- needs: change_decoded
SELECT topic, commit_hour, count(*) AS messages,
       min(lag_ms) FILTER (WHERE rn >= ceil(0.5 * n)) AS p50_lag_ms, max(lag_ms) AS max_lag_ms
FROM (
  SELECT topic, commit_hour, lag_ms,
         row_number() OVER (PARTITION BY topic, commit_hour ORDER BY lag_ms) AS rn,
         count(*) OVER (PARTITION BY topic, commit_hour) AS n
  FROM (
    SELECT topic, date_trunc('hour', epoch_ms(try_cast(j->>'$.source.ts_ms' AS BIGINT))) AS commit_hour,
           try_cast(j->>'$.ts_ms' AS BIGINT) - try_cast(j->>'$.source.ts_ms' AS BIGINT) AS lag_ms
    FROM change_decoded
    WHERE j IS NOT NULL AND json_type(j, '$.ts_ms') IN ('UBIGINT', 'BIGINT')
      AND json_type(j, '$.source.ts_ms') IN ('UBIGINT', 'BIGINT') AND op <> 'r'))
GROUP BY 1, 2
