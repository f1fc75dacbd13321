WITH monthly AS (
  SELECT *, unnest(range(TIMESTAMP '2024-01-01', TIMESTAMP '2025-01-01', INTERVAL 1 MONTH)) AS opens
  FROM (${dues})
), states AS (
  SELECT opens::DATE AS month_start,
         least(count(*) FILTER (due_at < opens AND (paid_at IS NULL OR paid_at >= opens)), 4)
           ::INTEGER AS from_state,
         least(count(*) FILTER (due_at < closes AND (paid_at IS NULL OR paid_at >= closes)), 4)
           ::INTEGER AS to_state
  FROM (SELECT *, opens + INTERVAL 1 MONTH AS closes FROM monthly)
  GROUP BY holder_id, opens
  HAVING bool_or(due_at >= opens AND due_at < closes)
)
SELECT month_start, from_state, to_state, count(*) AS holder_count,
       count(*) / sum(count(*)) OVER (PARTITION BY month_start, from_state) AS roll_rate
FROM states
GROUP BY month_start, from_state, to_state
