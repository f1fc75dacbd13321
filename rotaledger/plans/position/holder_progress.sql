-- Active holder rows of known members and active groups, with how far they are paid and auctioned.
SELECT h.id AS holder_id, h.groupid, h.tktno, h.tkt_suffix, h.active_tkt, g.duration,
       (g.emdue * h.pct)::DECIMAL(21, 6) AS share,
       (SELECT max(r.installto)
        FROM (${receipts_by_cutoff}) r
        WHERE r.groupid = h.groupid AND r.tktno = h.tktno AND r.tkt_suffix = h.tkt_suffix)
         AS paid_through,
       (SELECT max(a.dividend_for)
        FROM auctions a
        WHERE a.groupid = h.groupid AND a.is_active = 1
          AND a.auctiondate <= TIMESTAMP '2024-06-30') AS auctioned_through
FROM (${holder_rows}) h
JOIN chit_groups g ON g.id = h.groupid AND g.is_active = 1
WHERE h.is_active = 1 AND h.memberid IN (SELECT id FROM members)
