"""Denormalized tables that repeat product values for every month must stay compact on disk."""

from __future__ import annotations

import gzip

import pytest
from shelfcast.sources.csv_files import read_csv_text
from tests.support import month, collect_column


@pytest.mark.usefixtures("uncoalesced")
def test_line_numbering_uses_broadcast_join(spark, tmp_path, capsys):
    (tmp_path / "table.csv").write_text("name\nb\na")
    numbered_df = read_csv_text(spark, tmp_path / "table.csv", "line_no")
    numbered_df.explain()
    assert "BroadcastHashJoin" in capsys.readouterr().out
    assert collect_column(numbered_df, "name", "line_no") == ["b", "a"]
