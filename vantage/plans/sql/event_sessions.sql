-- Events of a user that share a slot as long as the pause belong to one session, so they travel as one row.
SELECT *
FROM sessions(
  {pause},
  TABLE(
    SELECT user_id, min(ts) AS first, max(ts) AS last, count(*) AS events
    FROM (SELECT user_id, CAST(ts AS TIMESTAMP_NTZ) AS ts FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL)
    GROUP BY user_id, floor((datediff(ts, DATE'1970-01-01') * 86400 + hour(ts) * 3600 + minute(ts) * 60 + floor(second(ts))) / {pause})
  ) PARTITION BY user_id ORDER BY first
)
