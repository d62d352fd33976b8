-- needs: live_subscribers
SELECT subscriber_id, phone_number, name FROM live_subscribers
WHERE NOT coalesce(regexp_full_match(phone_number, '\+[0-9]{8,15}'), false)
