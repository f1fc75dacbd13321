SELECT *, rank() OVER (PARTITION BY month_start ORDER BY on_time_rate DESC) AS month_rank
FROM (
  SELECT m.fcno, date_trunc('month', due_at)::DATE AS month_start, count(*) AS due_count,
         count(*) FILTER (paid_at <= due_at + INTERVAL 720 HOUR) AS on_time_count,
         coalesce(sum(share), 0)::DECIMAL(30, 6) AS amount_due,
         on_time_count / due_count AS on_time_rate
  FROM (${dues}) d
  JOIN members m ON m.id = d.member_id AND m.fcno IS NOT NULL
  GROUP BY 1, 2
)
