"""The JDBC statements and options, checked as text: no database runs in the tests."""

from __future__ import annotations

import pytest

from tidemark.sources import jdbc


def test_names_are_quoted_part_by_part():
    assert jdbc.quote_name("dbo.My]Table") == "[dbo].[My]]Table]"
    with pytest.raises(ValueError):
        jdbc.quote_name("a..b")


def test_changes_query_joins_on_every_key_and_bounds_the_end():
    sql = jdbc.changes_query("dbo.accounts", ["journal_id", "line_no"], ["amount"], 50, 350)
    assert "CHANGETABLE(CHANGES [dbo].[accounts], 50) AS ct" in sql
    assert "ct.[journal_id] = t.[journal_id] AND ct.[line_no] = t.[line_no]" in sql
    assert sql.endswith("WHERE ct.SYS_CHANGE_VERSION <= 350")
    assert "ORDER BY" not in sql
    assert sql.index("ct.[journal_id]") < sql.index("t.[amount]")


def test_negative_start_asks_for_everything():
    assert "CHANGES [t], NULL)" in jdbc.changes_query("t", ["id"], [], -1)
    assert "WHERE" not in jdbc.changes_query("t", ["id"], [], None)


def test_options_split_by_version_range():
    opts = jdbc.jdbc_options("t", ["id"], ["v"], 10, 110, num_partitions=4)
    assert opts["partitionColumn"] == "SYS_CHANGE_VERSION"
    assert (opts["lowerBound"], opts["upperBound"], opts["numPartitions"]) == ("11", "111", "4")
    assert opts["dbtable"].startswith("(SELECT ") and opts["dbtable"].endswith(") AS changes")
    assert "partitionColumn" not in jdbc.jdbc_options("t", ["id"], ["v"], 10, None, num_partitions=4)


def test_version_lookups_escape_the_table_name():
    assert jdbc.min_valid_version_query("o'brien") == (
        "SELECT CHANGE_TRACKING_MIN_VALID_VERSION(OBJECT_ID('o''brien')) AS min_valid_version"
    )
    assert jdbc.current_version_query() == "SELECT CHANGE_TRACKING_CURRENT_VERSION() AS current_version"
