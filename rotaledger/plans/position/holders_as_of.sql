SELECT * EXCLUDE (counts) FROM (${transfer_context}) WHERE counts
