SELECT report, 'written' AS status, row_count
FROM (VALUES ('area_outstanding_report', (SELECT count(*) FROM (${area_outstanding_report}))),
             ('area_collection_report', (SELECT count(*) FROM (${area_collection_report}))),
             ('group_position_report', (SELECT count(*) FROM (${group_position_report}))),
             ('ticket_statement_report', (SELECT count(*) FROM (${ticket_statement_report}))))
       reports (report, row_count)
