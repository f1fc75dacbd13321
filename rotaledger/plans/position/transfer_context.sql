WITH joinings AS (
  SELECT id, joining.joining_date AS joined
  FROM (SELECT id, unnest(joinings) AS joining FROM holders)
  WHERE joining.is_active = 1
), facts AS (
  SELECT h.id AS holder_id, h.groupid, h.memberid, h.tktno, h.tkt_suffix, h.active_tkt,
         (SELECT first(t.newmem_joiningdate ORDER BY t.id)
          FROM transfers t
          WHERE t.is_active = 1 AND t.groupid = h.groupid AND t.old_tktno = h.tktno
            AND t.tkt_suffix = h.tkt_suffix) AS recorded,
         EXISTS (SELECT 1
                 FROM transfers t
                 JOIN holders f ON f.id = t.group_member_id AND f.active_tkt = 0
                 WHERE t.is_active = 1 AND t.newmem_joiningdate >= DATE '2024-06-30'
                   AND f.groupid = h.groupid AND f.tktno = h.tktno
                   AND f.tkt_suffix = h.tkt_suffix) AS pending,
         j.joined
  FROM holders h
  LEFT JOIN joinings j USING (id)
  WHERE h.is_active = 1
)
SELECT *,
       CASE WHEN recorded IS NULL AND pending THEN coalesce(active_tkt = 0, false)
            WHEN active_tkt = 0
                 AND (recorded <= DATE '2024-06-30' OR coalesce(recorded, joined) IS NULL)
              THEN false
            WHEN active_tkt IN (0, 1) AND joined > DATE '2024-06-30' THEN false
            ELSE true END AS counts
FROM facts
