"""Fill-in-the-middle texts against a plain version on strings."""

import hashlib
import re

import numpy as np

from tests.llm.rows import documents, frame
from tributary.llm import infilling


def plain_version(doc, text):
    text = text or ""
    units = re.findall("[A-Za-z]+|[^A-Za-z]", text)
    digest = hashlib.sha256(f"1:{doc}".encode()).hexdigest()
    h = [int(digest[8 * k:8 * k + 8], 16) for k in range(4)]
    a, b = sorted(x % (len(units) + 1) for x in h[:2])
    prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
        return len(units), "plain", None, None, text
    if h[3] % 100 < 20:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_texts_are_cut_between_units_and_restored(spark):
    # made-up texts: marks in parts and whole, characters of two to four bytes, letters at both ends of neighbours
    odd = ["a<P>b", "<M", "P>x<S", "é😀日本a", "<", "ab", "cd", "ﬀ\x00\n\r\n", "😀" * 3000 + "end", "<S>"]
    rows = documents(60) + [(1000 + k, text) for k, text in enumerate(odd * 4)]
    found = infilling.fill_in_middle(frame(spark, rows)).withColumn("restored", infilling.restored()).collect()
    texts = dict(rows)
    assert len(found) == len(rows) and {r.form for r in found} == {"plain", "psm", "spm"}
    for r in found:
        assert (r.n, r.form, r.prefix_chars, r.middle_chars, r.output) == plain_version(r.doc_id, texts[r.doc_id])
        assert r.restored == (texts[r.doc_id] or "")


def test_index_converts_both_ways():
    text = "añb😀日 x" * 5 + "plain"
    data = np.frombuffer(text.encode(), np.uint8)
    index = infilling.SparseIndex(data)
    characters = np.arange(len(text) + 1)
    offsets = np.array([len(text[:k].encode()) for k in characters])
    assert (index.bytes(characters) == offsets).all() and (index.characters(offsets) == characters).all()


def test_nulls_copies_and_empty_tables(spark):
    docs = frame(spark, [(None, "some text"), (4, "one two"), (4, "one two"), (5, None)])
    found = infilling.fill_in_middle(docs).collect()
    assert len(found) == 4 and len({r.output for r in found if r.doc_id == 4}) == 1
    assert infilling.fill_in_middle(docs.limit(0)).count() == 0
