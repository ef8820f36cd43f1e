"""A small hand-worked tracked table and change log, made up for the tests.

Seven accounts cover every netting case: inserted then updated (1), deleted
and inserted again (2), changed again after a range (3), inserted then
deleted (4), a live row whose values are all NULL (5), a row older than
tracking that was updated (6) and one never changed (7).
"""

from __future__ import annotations

from decimal import Decimal

ACCOUNTS_SCHEMA = "id INT, owner STRING, balance DECIMAL(12,2)"
ACCOUNTS = [
    (1, "ann", Decimal("15.00")),
    (2, "bea", Decimal("99.00")),
    (3, "cy", None),
    (5, None, None),
    (6, "flo", Decimal("61.00")),
    (7, "gus", Decimal("70.00")),
]

LOG_SCHEMA = "SYS_CHANGE_VERSION BIGINT, SYS_CHANGE_OPERATION STRING, id INT"
LOG = [
    (1, "I", 1),
    (1, "I", 2),
    (1, "I", 3),
    (2, "U", 1),
    (3, "I", 4),
    (3, "I", 5),
    (4, "D", 2),
    (5, "U", 3),
    (5, "D", 4),
    (5, "U", 6),
    (7, "I", 2),
]


def frames(spark):
    return spark.createDataFrame(LOG, LOG_SCHEMA), spark.createDataFrame(ACCOUNTS, ACCOUNTS_SCHEMA)
