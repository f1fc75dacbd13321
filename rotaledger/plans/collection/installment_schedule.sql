SELECT h.id AS holder_id, a.id AS auction_id, d.id AS dividend_auction_id, a.installno,
       a.auctiondate,
       (coalesce(h.emdue, 0) * h.pct)::DECIMAL(30, 6) AS gross_due,
       (coalesce(d.dividend, 0) * h.pct)::DECIMAL(30, 6) AS dividend,
       ((coalesce(h.emdue, 0) - coalesce(d.dividend, 0)) * h.pct)::DECIMAL(30, 6) AS net_due
FROM (${holder_rows}) h
JOIN auctions a ON a.groupid = h.groupid AND a.is_active = 1
LEFT JOIN auctions d ON d.groupid = a.groupid AND d.dividend_for = a.installno AND d.is_active = 1
WHERE h.active_tkt = 1
