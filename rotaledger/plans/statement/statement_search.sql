WITH tickets AS (${statement_tickets}),
found AS (
  SELECT 1 AS search_no, * FROM tickets
  UNION ALL SELECT 2, * FROM tickets WHERE lower(member_name) LIKE '%or_e%'
  UNION ALL SELECT 3, * FROM tickets WHERE lower(replace(groupno, '/', '')) LIKE '%1%a%'
  UNION ALL SELECT 4, * FROM tickets WHERE lower(replace(groupno, '/', '')) LIKE '%/a%'
  UNION ALL SELECT 5, * FROM tickets WHERE branchid = 1 AND area_id IN (1, 2, 3)
)
SELECT search_no, holder_id, member_name, groupno,
       if(search_no = 1, tktno::VARCHAR, ticket_label) AS ticket_label,
       row_number() OVER (PARTITION BY search_no
                          ORDER BY sort_number NULLS FIRST, groupno NULLS FIRST, holder_id)
         AS row_no
FROM found
