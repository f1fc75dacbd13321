-- The auctioned installments of known groups, with their cost net of dividends.
SELECT a.*,
       g.emdue - (SELECT coalesce(sum(d.dividend), 0)
                  FROM auctions d
                  WHERE d.groupid = a.groupid AND d.dividend_for = a.installno
                    AND d.is_active = 1) AS net_cost
FROM (SELECT groupid, installno, min(auctiondate) AS held_at
      FROM auctions
      WHERE is_active = 1 AND installno IS NOT NULL
      GROUP BY ALL) a
JOIN chit_groups g ON g.id = a.groupid
