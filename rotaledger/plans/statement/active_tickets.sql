SELECT holder_id, groupid, groupno, ticket_label, memberid AS member_id, member_name, area_id,
       share::DECIMAL(30, 6) AS share
FROM (${statement_tickets})
