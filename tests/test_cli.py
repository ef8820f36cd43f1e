from __future__ import annotations

import pytest

from tidemark.__main__ import main


def test_listing_and_refusing_unknown_jobs(capsys):
    assert main(["--list"]) == 0
    assert "read_changes_range" in capsys.readouterr().out
    with pytest.raises(SystemExit):
        main(["no_such_job", "/nowhere"])
