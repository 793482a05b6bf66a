"""Cell-store puts, gets and scans; price documents, alerts and the price tables."""

import datetime as dt
import random

from tributary.operators import cells as C
from tributary.operators import prices as P
from tributary.operators.history import as_of
from tributary.plans import cells as CP
from tributary.sources.cell_store import CellStore
from tributary.sources.parquet import PRICE_QUOTES, PROFILE_CELLS


def cells(spark, rows):
    return spark.createDataFrame(rows, PROFILE_CELLS)


def test_put_get_scan(spark):
    state = C.put_cells(cells(spark, []), cells(spark, [("r1", "cf", "a", "1", 10), ("r1", "cf", "b", "2", 11)]))
    state = C.put_cells(state, cells(spark, [("r1", "cf", "a", "9", 20), ("r1", "cf", "a", "9", 20)]))
    keys = spark.createDataFrame([("r1",), ("never",)], "row_key string")
    only_a = C.get_cells(state, keys, "cf", "a").collect()
    assert [(r.qualifier, r.value) for r in only_a] == [("a", "9")]
    scanned = C.scan_rows(state).collect()
    assert scanned[0].cells == {"cf:a": "9", "cf:b": "2"} and scanned[0].position == 1


def test_same_version_takes_greatest_value(spark):
    state = C.put_cells(cells(spark, []), cells(spark, [("r", "f", "q", "b", 5), ("r", "f", "q", "a", 5),
                                                        ("r", "f", "q", "z", 4)]))
    assert [(r.value, r.version) for r in state.collect()] == [("b", 5)]


def quotes(spark, bodies):
    t0 = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
    return spark.createDataFrame([(i, t0 + dt.timedelta(minutes=i), b) for i, b in enumerate(bodies)], PRICE_QUOTES)


def doc(iso, usd='{"rate_float":17999.99}'):
    return '{"time":{"updatedISO":"%s"},"bpi":{"USD":%s,"EUR":{"rate_float":1.0}}}' % (iso, usd)


def test_extraction_reasons_and_offsets(spark):
    # Landed documents made up for the test, several deliberately broken.
    bodies = [doc("2025-01-01T09:00+09:00"), doc("2025-01-01T00:00:00Z", '{"rate_float":18000.0}'),
              '{"time":{"updatedISO":"2025-01-01T00:00:00+00:00"},"bpi":{"USD":{"rate_float":1',
              doc("2025-01-01 00:00"), '{"time":{"updatedISO":"2025-01-01T00:00:00+00:00"},"bpi":{"EUR":{}}}',
              doc("2025-01-01T00:00:00+00:00", '{"rate_float":null}'), doc("2025-01-01T00:00:00+00:00", "{}")]
    df = quotes(spark, bodies)
    prices = {r.fetch_id: r for r in P.flag_below(P.extract_prices(df)).collect()}
    assert set(prices) == {0, 1}
    assert prices[0].ts == prices[1].ts
    assert (prices[0].alert, prices[1].alert) == (True, False)
    reasons = {r.fetch_id: r.reason for r in P.quarantine_prices(df).collect()}
    assert reasons == {2: "malformed_json", 3: "bad_time", 4: "missing_usd", 5: "null_rate", 6: "null_rate"}


def test_later_puts_rewrite_only_their_part_of_the_store(spark, tmp_path):
    store = CellStore(spark, str(tmp_path))
    store.put(cells(spark, [(f"r{k}", "cf", "a", "old", 1) for k in range(40)]))
    before = set(tmp_path.glob("of=16/part=*/*.parquet"))
    report = CP.merge_report(store, cells(spark, [("r3", "cf", "a", "new", 2), ("r3", "cf", "a", "new", 2)]))
    assert [tuple(r) for r in report.collect()] == [("r3", "cf", "a", "old", 1, "new", 2)]
    after = set(tmp_path.glob("of=16/part=*/*.parquet"))
    assert len(before - after) == len(after - before) == 1
    assert store.read().count() == 40


def test_a_get_opens_only_the_parts_of_its_rows(spark, tmp_path, monkeypatch):
    store = CellStore(spark, str(tmp_path))
    store.put(cells(spark, [(f"r{k}", "cf", q, f"{k}", 1) for k in range(60) for q in "ab"]))
    asked = cells(spark, [("r7", "", "", "", 0), ("r7", "", "", "", 0), ("none", "", "", "", 0)])
    parts = {r.part for r in asked.select(CellStore._part(16).alias("part")).collect()}
    for file in tmp_path.glob("of=16/part=*/*.parquet"):
        if int(file.parent.name[5:]) not in parts:
            file.write_bytes(b"not readable")
            (file.parent / f".{file.name}.crc").unlink()
    assert sorted(tuple(r) for r in store.get(asked).collect()) == [("r7", "cf", "a", "7", 1), ("r7", "cf", "b", "7", 1)]
    assert [tuple(r) for r in store.get(asked, "cf", "b").collect()] == [("r7", "cf", "b", "7", 1)]


def test_many_keys_are_joined(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("tributary.sources.cell_store.FEW_KEYS", 3)
    store = CellStore(spark, str(tmp_path))
    rows = [(f"r{k}", "cf", "a", f"{k}", 1) for k in range(30)]
    store.put(cells(spark, rows))
    assert sorted(tuple(r) for r in store.get(cells(spark, rows[:9])).collect()) == sorted(rows[:9])


def test_values_as_they_were(spark):
    rng = random.Random(5)
    keys = ["hot"] * 8 + ["a", "b", None]
    rows = [(rng.choice(keys), rng.randrange(-50, 300), k) for k in range(400)]
    values = [(rng.choice(keys), rng.randrange(-50, 300), rng.choice(["", "x", "y", "é"])) for _ in range(60)]
    found = as_of(spark.createDataFrame(rows, "key string, at long, n int"), spark.createDataFrame(values, "key string, at long, value string"),
                  "key", "at", "value", width=20)
    got = {r.n: (r.value, r.value_at) for r in found.collect()}
    for key, at, n in rows:
        if key is None:
            assert n not in got  # like any join, it leaves rows without a key out
            continue
        known = [(t, v) for k, t, v in values if k == key and t <= at]
        assert got[n] == (max(known)[::-1] if known else (None, None))
