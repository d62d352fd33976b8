-- needs: cdr_decoded, change_decoded
SELECT topic, outcome, count(*) AS messages FROM (
  SELECT 'telecom.cdr' AS topic,
         CASE WHEN reject_reason IS NULL THEN 'accepted' ELSE 'rejected' END AS outcome
  FROM cdr_decoded
  UNION ALL
  SELECT topic, CASE WHEN reject_reason IS NOT NULL THEN 'rejected'
                     WHEN is_delete THEN 'deleted' ELSE 'accepted' END
  FROM change_decoded
  UNION ALL
  SELECT topic, 'ignored'
  FROM (SELECT DISTINCT topic, partition_id, msg_offset
        FROM (SELECT * FROM change_feed UNION ALL SELECT * FROM tower_feed))
  WHERE topic NOT IN ('telecom.public.subscribers', 'telecom.public.cell_towers',
                      'telecom.public.billing_events')
)
GROUP BY topic, outcome
