WITH funds AS (
  SELECT member_id, sum(net)::DECIMAL(30, 6) AS funds
  FROM (${active_entries})
  WHERE group_id = -1 AND transaction_date <= TIMESTAMP '2024-06-30'
  GROUP BY ALL
), queue AS (
  SELECT member_id, holder_id, installno, share,
         funds + share
           - sum(share) OVER (PARTITION BY member_id ORDER BY due_at, holder_id, installno)
           AS available
  FROM (${open_dues})
  JOIN funds USING (member_id)
  WHERE share > 0
)
SELECT member_id, holder_id, installno, least(share, available)::DECIMAL(30, 6) AS allocated,
       (share - allocated)::DECIMAL(30, 6) AS still_owed,
       (available - allocated)::DECIMAL(30, 6) AS funds_left
FROM queue
WHERE available > 0
