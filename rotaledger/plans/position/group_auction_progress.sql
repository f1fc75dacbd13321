WITH held AS (
  SELECT * FROM auctions WHERE is_active = 1 AND auctiondate <= TIMESTAMP '2024-06-30'
)
SELECT g.id AS group_id,
       EXISTS (SELECT 1 FROM estimates WHERE groupid = g.id AND auctiondate <= DATE '2024-06-30')
         AS started,
       (SELECT count(*) FROM held WHERE groupid = g.id) AS auctions_held,
       (SELECT max(dividend_for) FROM held WHERE groupid = g.id) AS dividend_through,
       (SELECT sum(d.dividend)
        FROM held a
        JOIN auctions d ON d.groupid = a.groupid AND d.dividend_for = a.installno
        WHERE a.groupid = g.id AND d.is_active = 1)::DECIMAL(30, 2) AS dividend_to_date,
       (SELECT min(a.id) FROM auctions a WHERE groupid = g.id) AS first_auction_id,
       (SELECT max(a.id) FROM auctions a WHERE groupid = g.id) AS last_auction_id,
       coalesce((SELECT last(installno ORDER BY a.id) FROM auctions a WHERE groupid = g.id)
                = g.duration, false) AS is_complete
FROM chit_groups g
