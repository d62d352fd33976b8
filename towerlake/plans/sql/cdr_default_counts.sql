-- needs: cdr_decoded
SELECT f.field,
  count(*) FILTER (WHERE json_type(j, '$.' || f.field) IS NULL) AS absent,
  count(*) FILTER (WHERE json_type(j, '$.' || f.field) = 'NULL') AS json_null,
  count(*) FILTER (WHERE f.field NOT IN ('subscribers_id', 'duration_sec', 'tower_id')
                   AND j->>('$.' || f.field) = '') AS empty_text,
  count(*) FILTER (WHERE f.field IN ('call_start', 'call_end')
                   AND j->>('$.' || f.field) <> ''
                   AND try_cast(j->>('$.' || f.field) AS TIMESTAMP) IS NULL) AS unparseable
FROM (SELECT payload::JSON AS j FROM cdr_decoded WHERE reject_reason IS NULL) m
CROSS JOIN (VALUES ('call_id'), ('subscribers_id'), ('call_start'), ('call_end'),
                   ('duration_sec'), ('call_type'), ('tower_id')) f(field)
GROUP BY f.field
