SELECT *, sum(bad_count) OVER so_far / sum(due_count) OVER so_far AS cumulative_bad_rate
FROM (
  SELECT cohort_start, installno, count(*) AS due_count,
         count(*) FILTER (paid_at IS NULL OR paid_at > due_at + INTERVAL 2160 HOUR) AS bad_count
  FROM (${dues})
  JOIN (SELECT groupid, date_trunc('quarter', min(auctiondate))::DATE AS cohort_start
        FROM auctions
        WHERE is_active = 1
        GROUP BY ALL) USING (groupid)
  WHERE due_at < TIMESTAMP '2024-10-01'
  GROUP BY ALL
)
WINDOW so_far AS (PARTITION BY cohort_start ORDER BY installno)
