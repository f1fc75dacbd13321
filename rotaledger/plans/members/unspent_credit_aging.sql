WITH daily AS (
  SELECT member_id, transaction_date::DATE AS deposit_day, sum(net) AS net
  FROM (${active_entries})
  WHERE member_id IS NOT NULL AND transaction_date <= TIMESTAMP '2024-06-30'
  GROUP BY ALL
)
SELECT d.member_id, d.deposit_day, d.net::DECIMAL(30, 2) AS deposited,
       least(d.net, sum(other.net))::DECIMAL(30, 2) AS remaining,
       (DATE '2024-06-30' - d.deposit_day)::INTEGER AS age_days
FROM daily d
JOIN daily other
  ON other.member_id = d.member_id AND (other.net < 0 OR other.deposit_day <= d.deposit_day)
GROUP BY d.member_id, d.deposit_day, d.net
HAVING remaining > 0
