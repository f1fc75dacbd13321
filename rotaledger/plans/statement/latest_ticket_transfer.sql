SELECT t.groupid, t.old_tktno AS tktno, t.tkt_suffix,
       count(*) OVER (PARTITION BY t.groupid, t.old_tktno, t.tkt_suffix) AS transfer_count,
       t.id AS transfer_id, t.newmember_id, t.newmem_joiningdate AS joining_date,
       (SELECT min(h.id)
        FROM (${current_holders}) h
        WHERE h.groupid = t.groupid AND h.tktno = t.old_tktno AND h.tkt_suffix = t.tkt_suffix
          AND h.memberid = t.newmember_id) AS holder_id
FROM transfers t
WHERE t.groupid IS NOT NULL AND t.old_tktno IS NOT NULL AND t.tkt_suffix IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY t.groupid, t.old_tktno, t.tkt_suffix
                           ORDER BY t.newmem_joiningdate DESC NULLS LAST, t.id DESC) = 1
