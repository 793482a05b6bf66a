"""Near-duplicates, repeated passages, archives and scores against brute-force versions."""

import hashlib
import math
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.rows import documents, frame
from tributary.llm import gated, links, near_text, near_vectors, repeats, scores, warc
from tributary.llm.batches import whole_groups

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))


def reach(nodes, linked):
    """The smallest node that each one reaches."""
    found = {}
    for node in sorted(nodes):
        todo = [node] if node not in found else []
        while todo:
            one = todo.pop()
            if one not in found:
                found[one] = node
                todo += [x for x in nodes if x not in found and linked(one, x)]
    return found


def test_near_texts_equal_brute_force(spark, monkeypatch):
    rows, sets = documents(), {}
    for doc, text in rows:
        w = words(text)
        sets[doc] = {tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    expected = reach(sets, lambda a, b: sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]))
    assert len(set(expected.values())) < len(rows) - 20
    for block in (4_096, 5):  # 5: groups are compared in blocks, and long texts count several times
        monkeypatch.setattr(near_text, "BUCKET_ROWS", block)
        monkeypatch.setattr(near_text, "FAMILY_TEXTS", block)
        monkeypatch.setattr(near_text, "TEXT_BYTES", 100 * block)
        found = near_text.near_duplicates(frame(spark, rows)).collect()
        assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in found} == {
            d: (len(s), expected[d], expected[d] == d) for d, s in sets.items()}
    assert near_text.near_duplicates(frame(spark, rows).limit(0)).count() == 0


def test_groups_stay_whole_however_batches_are_cut():
    rng = np.random.default_rng(5)
    keys = np.sort(rng.integers(0, 12, (200, 2)).view("i8,i8"), axis=0).view(np.int64).reshape(-1, 2)
    keys[40:130] = keys[40]  # a group over many batches
    for size in (1, 3, 7, 200):
        batches = [pa.RecordBatch.from_arrays([pa.array(c) for c in keys[k:k + size].T], ["a", "b"]) for k in range(0, 200, size)]
        tables = [np.stack([t["a"].to_numpy(), t["b"].to_numpy()], axis=1) for t in whole_groups([batches[0].slice(0, 0), *batches], ["a", "b"])]
        assert np.array_equal(np.concatenate(tables), keys)
        assert all(len(t) and (t[-1] != after[0]).any() for t, after in zip(tables, tables[1:], strict=False))
    assert not list(whole_groups([], ["a"]))


def test_table_links_join_what_all_pairs_join():
    rng = np.random.default_rng(6)
    hashes = 2 * near_text.HALVES * near_text.HASHES
    for changed in (0.05, 0.3, 0.5):
        centres = rng.integers(0, 256, (6, hashes), np.uint8)
        sketches = centres[rng.integers(0, 6, 150)]
        sketches = np.where(rng.random(sketches.shape) < changed * rng.random((150, 1)), rng.integers(0, 256, sketches.shape, np.uint8), sketches)
        bucket = np.sort(rng.integers(0, 3, 150))
        second = sketches[:, hashes // 2:].reshape(150, near_text.HALVES, near_text.HASHES)

        def linked(a, b, bucket=bucket, second=second, sketches=sketches):
            return bucket[a] == bucket[b] and (second[a] == second[b]).all(axis=1).any() and (sketches[a] == sketches[b]).sum() >= 37

        expected = reach(range(150), linked)
        found = links.roots(150, *near_text.table_links(bucket, sketches, 37))
        assert found.tolist() == [expected[k] for k in range(150)]


def test_repeats_in_many_buckets(spark, monkeypatch):
    rows = documents()
    whole = {tuple(r) for r in repeats.remove_repeats(frame(spark, rows)).collect()}
    monkeypatch.setattr(repeats, "BUCKET_BYTES", 4_000)
    assert {tuple(r) for r in repeats.remove_repeats(frame(spark, rows)).collect()} == whole


@pytest.mark.parametrize("most", [20_000, 5])  # 5: runs with the same gram are compared in blocks
def test_repeats_equal_brute_force(spark, monkeypatch, most):
    monkeypatch.setattr(repeats, "GRAM_RUNS", most)
    rows, seen = documents(), set()
    found = {r.doc_id: r for r in repeats.remove_repeats(frame(spark, rows)).collect()}
    for doc, text in rows:
        data = (text or "").encode()
        gone = np.zeros(len(data) + 1, bool)
        for start in range(len(data) - 99):
            window = data[start:start + 100]
            if window in seen:
                gone[start:start + 100] = True
            seen.add(window)
        left = bytes(np.frombuffer(data, np.uint8)[~gone[:-1]])
        spans = int((np.diff(np.concatenate([[0], gone.astype(int)])) == 1).sum())
        r = found[doc]
        assert (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) == (len(data), gone.sum(), spans, hashlib.sha256(left).hexdigest())
    assert repeats.remove_repeats(frame(spark, rows).limit(0)).count() == 0


def test_near_vectors_equal_brute_force(spark, monkeypatch):
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(12, 16))
    points = [(centres[k % 12] + rng.normal(scale=0.09 * (k % 5), size=16)).tolist() for k in range(150)]
    rows = [(7 * k, p, k % 2) for k, p in enumerate(points)]
    rows += [(2000, None, 1), (2001, [0.0] * 16, 1), (2002, [float("nan")] * 16, 1), (2003, [None] * 16, 1), (2004, points[0], None),
             (2005, points[0][:8], 0), (2006, [], 0), (2007, points[0], 0)]
    usable = {i: (np.array(v) / np.linalg.norm(v), g, len(v)) for i, v, g in rows
              if v and g is not None and None not in v and np.isfinite(v).all() and any(v)}

    def linked(a, b):
        return a in usable and b in usable and a != b and usable[a][1:] == usable[b][1:] and usable[a][0] @ usable[b][0] >= 0.93

    ids = [r[0] for r in rows]
    expected = reach(ids, linked)
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    for cell, block in ((4_000, 8_000), (20, 9)):
        monkeypatch.setattr(near_vectors, "CELL_VECTORS", cell)
        monkeypatch.setattr(near_vectors, "BLOCK_VECTORS", block)
        found = {r.vec_id: (r.n_links, r.component_id) for r in near_vectors.near_vectors(df).collect()}
        assert found == {i: (sum(linked(i, x) for x in ids), expected[i]) for i in ids}
    assert near_vectors.near_vectors(df.limit(0)).count() == 0


def test_cells_only_where_they_save_comparisons(spark, monkeypatch):
    monkeypatch.setattr(near_vectors, "CELL_VECTORS", 20)
    rng = np.random.default_rng(5)
    scattered = rng.normal(size=(600, 64))
    gathered = np.repeat(rng.normal(size=(6, 64)), 100, axis=0) + rng.normal(scale=0.01, size=(600, 64))
    rows = [(k, space, p.tolist()) for space, points in enumerate((scattered, gathered)) for k, p in enumerate(points)]
    heads = spark.createDataFrame(rows, "head long, space long, vector array<double>")
    assert set(near_vectors._pivots(heads, 0.375)) == {1}


def test_components_of_long_paths_and_stars(spark):
    pairs = [(k, k + 1) for k in range(40)] + [(100, k) for k in range(101, 140)] + [(7, 7), (None, 3), (139, 200)]
    found = {r.node: r.component for r in links.components(spark.createDataFrame(pairs, "a long, b long")).collect()}
    assert found == {k: 0 for k in range(41)} | {k: 100 for k in [*range(100, 140), 200]}


def test_archives_round_trip(spark, tmp_path):
    page = "<p>é</p>\r\n\r\n" * 20
    rows = [(5, "http://b", page), (-3, "http://a", page), (9, None, page), (6, "u", "short"), (7, "u", "short"), (8, "n", None), (10, "http://d/\r\n\r\nx: %0A\t", "a")]
    rows += [(100 + k, f"http://c/{k}", f"<html>{k}" + "text " * k) for k in range(60)]
    path = str(tmp_path / "archives")
    warc.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), path)
    found = {r.page_id: r for r in warc.read_archives(spark, path).collect()}
    assert len(found) == len(rows)
    for key, url, html in rows:
        data, r = (html or "").encode(), found[key]
        first = -3 if html == page and key != -3 else None
        assert (r.url, r.record_type, r.refers_to) == (url or "", "revisit" if first else "response", first)
        assert (r.payload_bytes, r.payload_digest) == (len(data), hashlib.sha256(data).hexdigest())
        assert r.payload is None if first else bytes(r.payload) == data


def test_archives_are_bounded_and_may_be_empty(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(warc, "ARCHIVE_BYTES", 10_000)
    pages = spark.range(400).selectExpr("id AS page_id", "'u' AS url", "repeat(sha1(string(id)), 5) AS html")
    for name, rows in (("full", pages), ("none", pages.limit(0))):
        warc.write_archives(rows, str(tmp_path / name))
        assert warc.read_archives(spark, str(tmp_path / name)).count() == rows.count()
    assert len(list((tmp_path / "full").glob("part-*"))) == 9


def test_scores_by_counts_and_by_network(spark, monkeypatch):
    monkeypatch.setattr(scores, "FREQUENT", 60)
    rows = documents(240)
    training = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 != 2
    taught = {d for d, _ in rows if zlib.crc32(str(d).encode()) % 7 != 2}
    texts = {d: [*words(t), None] for d, t in rows}
    counts = Counter(w for d in taught for w in texts[d])
    total, types = sum(counts.values()), len(counts)
    found = {r.doc_id: r for r in scores.score_documents(frame(spark, rows), training).collect()}
    for doc, tokens in texts.items():
        r = found[doc]
        assert (r.held_out, r.n_tokens, r.train_tokens) == (doc not in taught, len(tokens), total)
        assert r.n_known == sum(counts[w] > 0 for w in tokens)
        assert math.isclose(r.base_score, sum(math.log10((counts[w] + 1) / (total + types + 1)) for w in tokens), rel_tol=1e-9)
    unseen = [r for r in found.values() if r.held_out]
    assert sum(r.score for r in unseen) > sum(r.base_score for r in unseen)


def test_gradients_of_the_network():
    rng = np.random.default_rng(0)
    model = gated.GatedModel(rng.integers(1, 50, 70))
    model.parts = {k: p.astype(float) + rng.normal(0, 0.3, p.shape) for k, p in model.parts.items()}
    symbols, starts, lengths = rng.integers(0, 70, 60), np.array([0, 25, 45]), np.array([25, 20, 15])
    slopes = model.gradients(next(model._windows(symbols, starts, lengths)))
    for name, part in model.parts.items():
        at = np.unravel_index(np.abs(slopes[name]).argmax(), part.shape)
        held = []
        for step in (1e-4, -1e-4):
            part[at] += step
            held.append(model.score(symbols, starts, lengths).sum())
            part[at] -= step
        assert math.isclose((held[0] - held[1]) / 2e-4, slopes[name][at], rel_tol=2e-2)
