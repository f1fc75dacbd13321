"""Join keys and filter predicates shared across the ledger."""

# The ticket key is not unique in holder rows: former holders and soft-deleted duplicates share it.
TICKET_KEY = ["groupid", "tktno", "tkt_suffix"]
ACCOUNT_KEY = [*TICKET_KEY, "member_id"]

IS_ACTIVE = "is_active = 1"
IS_CURRENT = "is_active = 1 AND active_tkt = 1"

# A ticket key containing a null never matches in a join.
HAS_TICKET_KEY = "groupid IS NOT NULL AND tktno IS NOT NULL AND tkt_suffix IS NOT NULL"

# Group ID -1 is a sentinel for member funds that are not allocated to any group.
IS_UNALLOCATED = "groupid = -1"
IS_ALLOCATED = "groupid != -1"
