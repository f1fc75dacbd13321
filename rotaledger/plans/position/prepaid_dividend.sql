WITH ahead AS (
  SELECT holder_id, groupid, share,
         coalesce(paid_through, 0)::BIGINT - coalesce(auctioned_through, 0) AS installments_ahead,
         coalesce(
           (SELECT sum(a.dividend)
            FROM auctions a
            WHERE a.groupid = p.groupid AND a.is_active = 1
              AND a.dividend_for > p.auctioned_through AND a.dividend_for <= p.paid_through)
           * (SELECT count(*) * first(h.pct ORDER BY h.id)
              FROM (${holder_rows}) h
              WHERE h.is_active = 1 AND h.groupid = p.groupid AND h.tktno = p.tktno
                AND h.tkt_suffix = p.tkt_suffix),
           0)::DECIMAL(30, 6) AS prepaid_dividend
  FROM (${holder_progress}) p
)
SELECT * EXCLUDE (share),
       (installments_ahead * share - prepaid_dividend)::DECIMAL(30, 6) AS advance_value
FROM ahead
WHERE installments_ahead > 0
