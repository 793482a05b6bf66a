"""Trade between nations against its reference SQL; revenue is a sum of doubles, whose last digits depend on the order."""

import pytest

from tests.oracle import duckdb_rows
from tributary.plans import trade


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_trade_volume(spark, data_root, tables):
    folder = f"{data_root}/{tables}"
    names, rows = duckdb_rows(folder, trade.NATION_TRADE_VOLUME_SQL)
    expected = {row[:3]: row[3:] for row in rows}
    found = {tuple(r)[:3]: tuple(r)[3:] for r in trade.nation_trade_volume(spark, folder).select(*names).collect()}
    assert found.keys() == expected.keys()
    assert all(found[k] == pytest.approx(expected[k]) for k in expected)
