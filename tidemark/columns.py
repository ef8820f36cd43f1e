"""Names shared by every change row and change log."""

# The two columns every change log and change row carries, named as change
# tracking databases name them.
VERSION = "SYS_CHANGE_VERSION"
OP = "SYS_CHANGE_OPERATION"

# Operation codes as stored in a change log.
INSERT = "I"
UPDATE = "U"
DELETE = "D"

# Soft cap on changes per batch when a table declares none.
DEFAULT_MAX_CHANGES = 1000
