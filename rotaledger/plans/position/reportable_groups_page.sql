SELECT * EXCLUDE (row_no, page_no) FROM (${reportable_groups_paged}) WHERE page_no = 1
