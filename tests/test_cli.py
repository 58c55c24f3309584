"""The command-line warehouse run: repeatable, and a failing step gives exit status 1."""

from __future__ import annotations

from sparkledger import cli
from sparkledger.operators import maintain
from sparkledger.plans import cards


def test_run_twice_then_fail(spark, small, scratch, capsys):
    root = f"{scratch}/warehouse"
    assert cli.main(["--input", small, "--warehouse", root]) == 0
    first = sorted(map(tuple, maintain.read_table(spark, cards.warehouse_paths(root)["customer"], cards.CUSTOMER).collect()))
    assert cli.main(["--input", small, "--warehouse", root]) == 0
    again = sorted(map(tuple, maintain.read_table(spark, cards.warehouse_paths(root)["customer"], cards.CUSTOMER).collect()))
    assert first == again
    assert cli.main(["--input", f"{scratch}/missing", "--warehouse", f"{scratch}/other"]) == 1
    assert "step 'load card feeds' failed" in capsys.readouterr().err
