SELECT border::DATE - 1 AS month_end, groupid, count(*) AS open_dues,
       count(DISTINCT holder_id) AS holders_behind,
       coalesce(sum(share), 0)::DECIMAL(30, 6) AS open_amount
FROM (SELECT *, unnest(generate_series(TIMESTAMP '2023-02-01', TIMESTAMP '2025-01-01',
                                       INTERVAL 1 MONTH)) AS border
      FROM (${dues}))
WHERE due_at < border AND (paid_at IS NULL OR paid_at >= border)
GROUP BY ALL
