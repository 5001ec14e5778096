"""Check that the operator example in the README runs."""

from __future__ import annotations

import re
from pathlib import Path
from shelfcast.session import create_small_dataframe
from tests.support import month

README = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")


def test_operator_example_runs(spark, capsys):
    rows = [(n, 1, "syrup", month(n).replace(day=9), 10 + n % 12) for n in range(36)]
    schema = "booking_id int, site int, item string, booked_on date, units int"
    *_, example = re.findall(r"```python\n(.*?)```", README, re.DOTALL)
    exec(example, {"bookings": create_small_dataframe(spark, rows, schema)})
    assert capsys.readouterr().out.count("Holt-Winters") == 6
