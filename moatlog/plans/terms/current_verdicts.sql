-- The latest verdict on each host and day.
SELECT * FROM analyst_verdicts
QUALIFY row_number() OVER (PARTITION BY srcip, activity_date ORDER BY decided_at DESC, verdict_id DESC) = 1
