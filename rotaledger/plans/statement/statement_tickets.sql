-- Current holders with their known group and member.
SELECT h.id AS holder_id, h.* EXCLUDE (id, emdue, is_active), m.* EXCLUDE (id, is_active),
       g.* EXCLUDE (id, is_active), (g.emdue * h.pct)::DECIMAL(21, 6) AS share,
       if(h.groupid = -1, h.tktno::VARCHAR,
          h.tktno || ' - ' || h.tkt_suffix || ' / ' || h.tkt_percentage || '%') AS ticket_label
FROM (${current_holders}) h
JOIN members m ON m.id = h.memberid
JOIN (${group_sort_numbers}) g ON g.id = h.groupid
