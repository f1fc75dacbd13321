WITH denied AS (
  SELECT session_id, requested_at,
         lag(requested_at) OVER (PARTITION BY session_id ORDER BY requested_at) AS previous
  FROM (${save_requests})
  WHERE NOT allowed AND session_id IS NOT NULL
), in_bursts AS (
  SELECT *, count(*) FILTER (requested_at >= previous + INTERVAL 10 MINUTE)
              OVER (PARTITION BY session_id ORDER BY requested_at) AS burst
  FROM denied
)
SELECT session_id, min(requested_at) AS first_at, max(requested_at) AS last_at,
       count(*) AS denied_count
FROM in_bursts
GROUP BY session_id, burst
HAVING count(*) > 1
