"""Token, packing, secret, fingerprint and language operators against plain computations and other libraries."""

import base64
import hashlib
import random
import re
import zlib

import numpy as np
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.llm.rows import documents, frame
from tributary.llm import chunks, credentials, fingerprints, languages, packing, prefix_bpe


def sha(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


def test_tokens_equal_those_of_the_tokenizer_library(spark):
    vocabulary = prefix_bpe.codec(prefix_bpe.rank_path()).vocabulary
    other = tiktoken.Encoding("own", pat_str=chunks.SPLIT, mergeable_ranks=vocabulary.rank, special_tokens={})
    rng = random.Random(1)
    rows = documents() + [(1000 + k, "".join(rng.choices(" \n\t\x0b\x1f!1aé'sx", k=k % 15))) for k in range(400)]
    found = {r.doc_id: r for r in prefix_bpe.token_digests(frame(spark, rows), prefix_bpe.rank_path()).collect()}
    for doc, text in rows:
        ids = other.encode_ordinary(text or "")
        assert (found[doc].n_tokens, found[doc].ids_sha256) == (len(ids), sha(np.array(ids, "<u4").tobytes()))
        assert found[doc].decoded_sha256 == sha((text or "").encode())
    encoded = prefix_bpe.encode_texts(frame(spark, rows), prefix_bpe.rank_path())
    assert {r.doc_id: bytes(r.data).decode() for r in prefix_bpe.decode_ids(encoded, prefix_bpe.rank_path()).collect()} == {
        doc: text or "" for doc, text in rows}


def test_prefixes_can_grow_and_be_edited():
    vocabulary = prefix_bpe.codec(prefix_bpe.rank_path()).vocabulary
    text = b"theinternationalisationofthe" * 20
    prefixes = prefix_bpe.Prefixes(vocabulary, text[:100])
    prefixes.append(text[100:])
    assert prefixes.ids() == prefix_bpe.Prefixes(vocabulary, text).ids()
    for start, stop, data in ((5, 9, b"xyz"), (0, 0, b"q"), (300, 350, b""), (len(text) - 60, len(text) - 50, b"end")):
        before = len(prefixes.data)
        again = prefixes.replace(start, stop, data)
        assert prefixes.ids() == prefix_bpe.Prefixes(vocabulary, prefixes.data).ids()
        assert again <= before
    assert prefixes.replace(5, 6, b"t") < 200


def test_packing_is_complete_gapless_and_close_to_the_bound(spark):
    tokenizer = Tokenizer.from_file(packing.tokenizer_path())
    tokenizer.encode_special_tokens = True
    rows = documents()
    found = packing.pack_documents(frame(spark, rows), packing.tokenizer_path(), 64, 2).collect()
    by_doc, bins = {}, {}
    for r in found:
        by_doc.setdefault(r.doc_id, []).append(r)
        bins.setdefault(r.sequence_id, []).append(r)
    for doc, text in rows:
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        pieces = sorted(by_doc[doc], key=lambda r: r.piece)
        assert [r.piece for r in pieces] == list(range(len(pieces))) and all(r.length == 64 for r in pieces[1:])
        assert sum(r.length for r in pieces) == len(ids) and (len(pieces) == 1) == (len(ids) <= 64)
        assert all(r.ids_crc32 == zlib.crc32(ids[r.start:r.start + r.length].tobytes()) for r in pieces)
    for parts in bins.values():
        ends = np.cumsum([0, *(r.length for r in sorted(parts, key=lambda r: r.offset))])
        assert sorted(r.offset for r in parts) == ends[:-1].tolist() and ends[-1] <= 64
    assert len(bins) <= 1.02 * sum(r.length for r in found) / 64 + 1


def test_exchanges_empty_a_bin():
    # best fit opens three bins; one for one, 6 + 4 and 5 + 5 fill two
    lengths = np.array([60, 50, 40, 50])
    assert len(set(packing.pack(lengths, 100)[0])) == 2
    packer = packing.Packer(np.array([5, 4, 3, 3, 3, 2]), 10)
    packer.improve()
    assert (packer.free < 10).sum() == 2


def test_secrets_need_structure(spark):
    # all credentials here are made up
    key = bytes([0x30, 60, 2, 1, 0, 4, 55]) + b"k" * 55
    header = base64.urlsafe_b64encode(b'{"alg":"HS256"}').decode().rstrip("=")
    lines = base64.b64encode(key).decode()
    texts = {1: "Password = 'abcdef' secret: abc token: token: abcdefg", 2: "AKIA" + "B" * 16 + " AKIASHORT", 3: "x" + "0a" * 12,
             4: f"see {header}.e30.c2ln now", 5: f"-- {lines[:50]}\n{lines[50:]} --", 6: key.hex(), 7: "word" * 20,
             8: "eyJub3QiOjF9.e30.c2ln", 9: None, 10: ""}
    found = {r.doc_id: r for r in credentials.span_report(credentials.secret_spans(frame(spark, list(texts.items())))).collect()}
    assert found[1].spans == "assign:0:18" and found[1].n_assign == 1
    assert (found[2].spans, found[3].spans) == ("access:0:20", "hex:1:25")
    assert found[4].spans == f"token:4:{4 + len(header) + 9}"
    assert found[5].spans.startswith("key:3:") and found[6].spans == f"hex:0:{2 * len(key)},key:0:{2 * len(key)}"
    assert all(found[k].spans == "" and found[k].base_sha256 == sha(b"") for k in (7, 8, 9, 10))
    assert found[1].base_sha256 == sha(b"assign:0:18")
    clean = {r.doc_id: r.text for r in credentials.redact(frame(spark, list(texts.items()))).collect()}
    assert clean[2] == "[secret] AKIASHORT" and clean[6] == "[secret]" and clean[7] == texts[7] and clean[9] is None


def test_keys_are_found_however_their_lines_are_broken():
    # all keys here are made up
    def field(data):
        return len(data).to_bytes(4, "big") + data

    tagged = bytes([0x30, 0x81, 200, 2, 1, 0, 4, 0x81, 194]) + bytes(range(194))
    fields = b"openssh-key-v1\0" + field(b"none") * 2 + field(b"") + bytes([0, 0, 0, 1]) + field(b"public" * 9) + field(b"private" * 30)
    for key in (tagged, fields):
        letters = base64.b64encode(key).decode().rstrip("=")
        lines = [letters[k:k + 64] for k in range(0, len(letters), 64)]
        for line_break in ("\n", "\r\n", "\\n", "\\r\\n", "\\\\n", "\n    ", "\n\t", " \n  "):
            # a long encoded line right before the key isn't part of it
            for before in ("-----BEGIN PRIVATE KEY-----", "x" * 50):
                begin, body = before + line_break, line_break.join(lines)
                text = begin + body + line_break + "-----END PRIVATE KEY-----"
                assert credentials.find_spans(text) == [(len(begin), len(begin + body), "key")], (line_break, before)


def test_public_keys_and_certificates_are_no_secrets():
    # all keys and certificates here are made up
    def part(tag, *data):
        data = b"".join(data)
        return bytes([tag, 0x81, len(data)]) + data if len(data) > 127 else bytes([tag, len(data)]) + data

    method, number = part(0x30, part(6, b"\x2a\x86\x48"), part(5)), part(2, b"\x00" + b"n" * 60)
    public = [part(0x30, method, part(3, b"\0" + b"k" * 90)), part(0x30, number, part(2, b"\1\0\1")),
              part(0x30, part(0x30, part(0xA0, part(2, b"\2")), number, method), method, part(3, b"s" * 40))]
    private = [part(0x30, method, part(4, b"e" * 80)), part(0x30, part(2, b"\0"), method, part(4, b"k" * 60)), part(0x30, part(2, b"\1"), part(4, b"k" * 32))]
    for keys, found in ((public, []), (private, ["key"])):
        for key in keys:
            text = f"-- {base64.b64encode(key).decode()} --"
            assert [kind for _, _, kind in credentials.find_spans(text)] == found
            assert [kind for _, _, kind in credentials.find_spans(key.hex())] == ["hex", *found]
    assert credentials.find_spans("ssh-rsa AAAAB3NzaC1yc2EAAAADAQABAAABgQ" + "C7" * 100 + " me@here") == []


def test_plain_secrets_equal_the_plain_patterns(spark):
    kinds = {"assign": (r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
             "access": ("AKIA[A-Z0-9]+", 0, 20), "hex": ("[0-9a-f]+", 0, 24)}
    rng = random.Random(4)
    parts = ["Password", "toKen", "api_key", "APIKEY", "secret", "ſecret", ":", "=", " ", "'", '"', "\n", "\t", "é", "AKIA", "AKIAAKIA", "Z9" * 8, "0af" * 8,
             "abc", "a.b-c_", "AbCdEf", "passwd=", "f" * 23, "😀"]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randrange(1, 25))) for _ in range(1500)]
    found = {r.doc_id: r for r in credentials.span_report(credentials.secret_spans(frame(spark, list(enumerate(texts))))).collect()}
    for doc, text in enumerate(texts):
        spans = []
        for order, (kind, (pattern, group, least)) in enumerate(kinds.items()):
            # only the name may be in either case
            pattern = re.compile(pattern.replace("(pass", "(?i:pass", 1) if kind == "assign" else pattern, re.ASCII)
            spans += [(m.start(), order, f"{kind}:{m.start()}:{m.end()}") for m in pattern.finditer(text)
                      if len(m[group and pattern.groups]) >= least]
        listed = ",".join(s for _, _, s in sorted(spans))
        assert found[doc].base_sha256 == sha(listed.encode()), (text, listed, found[doc].spans)


def test_ranges_are_found_among_thousands(spark):
    firsts = [3 * k for k in range(fingerprints.MOST_RANGES)]
    found = spark.range(-1, 3 * len(firsts) + 5).select("id", fingerprints._range_of(F.col("id"), firsts).alias("range")).collect()
    assert all(r.range == min(max(r.id // 3, 0), len(firsts) - 1) for r in found)


def test_fingerprints_follow_the_text(spark, monkeypatch):
    monkeypatch.setattr(fingerprints, "RANGE_DOCUMENTS", 20)
    rows = documents()
    found = {r.doc_id: r for r in fingerprints.compare_with_edits(frame(spark, rows)).collect()}
    for (doc, text), (_, after) in zip(rows, rows[1:] + rows[:1], strict=True):
        text, after = text or "", after or ""
        half = len(text) // 2
        assert (found[doc].n_chars, found[doc].edited_sha256) == (len(text), sha((text[:len(text) - half] + after[:half]).encode()))
    prints = {}
    for doc, text in rows:
        assert prints.setdefault(text or "", found[doc].fingerprint) == found[doc].fingerprint
    anchors = fingerprints.syncmers(F.col("t"))
    a, b = (set(r[0]) for r in spark.createDataFrame([("a b c d e f g h i j",), ("q r a b c d e f g h i j z",)], "t string")
            .select(F.transform(anchors, lambda s: s.hash)).collect())
    assert a and a <= b


def test_likeness_counts_all_anchors_with_their_distances(spark):
    def prose(name, n):
        return " ".join(f"{name}{k}" for k in range(n))

    passage = prose("shared", 30)
    rows = [*documents(), (9000, f"{prose('a', 4000)} {passage} {prose('b', 90)}"), (9001, f"{prose('c', 50)} {passage} {prose('d', 4000)}")]
    after = [text or "" for _, text in rows[1:] + rows[:1]]
    edited = [t[:len(t) - len(t) // 2] + a[:len(t) // 2] for t, a in zip([text or "" for _, text in rows], after, strict=True)]
    texts = [(doc, text or "", a, e) for (doc, text), a, e in zip(rows, after, edited, strict=True)]
    anchors = spark.createDataFrame(texts, "doc_id long, own string, after string, edited string").select(
        "doc_id", *(fingerprints.syncmers(F.col(c)).alias(c) for c in ("own", "after", "edited"))).collect()

    def steps(found):
        return {(a.hash, b and b.hash, b and b.position - a.position) for a, b in zip(found, [*found[1:], None], strict=True)}

    found = {r.doc_id: r for r in fingerprints.compare_with_edits(frame(spark, rows)).collect()}
    for r in anchors:
        own, after, edited = steps(r.own), steps(r.after), steps(r.edited)
        assert found[r.doc_id].near_next == len(own & after) / len(own | after)
        assert found[r.doc_id].near_edited == len(own & edited) / len(own | edited)
    assert found[9000].near_next > 0


def test_languages_are_told_apart_on_unseen_text(spark):
    rng = random.Random(3)
    stems = {"one": ["lor", "em", "ip", "sum"], "two": ["kra", "vož", "ný", "ček"], "three": ["ta", "mi", "no", "ke"]}
    rows = [(k, " ".join("".join(rng.choices(stems[lang], k=3)) for _ in range(30)), lang)
            for k, lang in enumerate(rng.choices(list(stems), k=300))]
    docs = spark.createDataFrame([*rows, (900, None, "one"), (901, "12 34 !", None), (902, "", "two")], "doc_id long, text string, lang string")
    known = languages.learn(docs.filter("doc_id % 3 != 1"))
    found = {r.doc_id: r for r in languages.identify(docs, known).collect()}
    assert np.mean([found[k].lang_pred == lang for k, _, lang in rows if k % 3 == 1]) > 0.98
    assert all((found[k].lang_pred, found[k].score) == ("und", 0.0) for k in (900, 901, 902))
    assert all(0 <= r.score <= 1 for r in found.values())
    few = languages.learn(docs.filter("lang != 'one' OR doc_id < 30"))  # a language with few documents has as much text
    found = {r.doc_id: r for r in languages.identify(docs, few).collect()}
    assert np.mean([found[k].lang_pred == lang for k, _, lang in rows]) > 0.98
    automaton = languages.SuffixAutomaton(np.array([1, 2, 1, 1, 2]), 3)
    # phrases of 1 1 2 1 2 2: 1 1 2, then 1 2, then 2
    assert automaton.phrases(np.array([[1], [1], [2], [1], [2], [2]]), np.array([6])).tolist() == [3]


def test_phrases_are_the_longest_matches_in_any_alphabet():
    rng = np.random.default_rng(8)
    for alphabet, size in ((3, 300), (40, 2_000), (3_000, 20_000)):
        sample = rng.zipf(1.3, size) % alphabet
        automaton = languages.SuffixAutomaton(sample, alphabet)
        assert automaton.owner.nbytes + automaton.target.nbytes + automaton.base.nbytes < 40 * size + 20 * alphabet
        held = "".join(map(chr, sample + 1_000))
        text = np.concatenate([sample[50:90], rng.choice(sample, 200)])
        letters, at, phrases = "".join(map(chr, text + 1_000)), 0, 0
        while at < len(letters):
            size = 1
            while at + size < len(letters) and letters[at:at + size + 1] in held:
                size += 1
            at, phrases = at + size, phrases + 1
        assert automaton.phrases(text[:, None], np.array([len(text)])).tolist() == [phrases]


def test_texts_without_spaces_are_compared_by_letters(spark):
    rng = random.Random(9)
    text = "".join(chr(rng.randrange(0x4E00, 0x9000)) for _ in range(300))
    a, b = (fingerprints.steps(fingerprints.syncmers(F.col(c))) for c in ("a", "b"))
    near = spark.createDataFrame([(text, text[:150] + "語" + text[151:])], "a string, b string").select(fingerprints.likeness(a, b)).first()[0]
    assert 0.9 < near < 1


def test_empty_tables_give_no_rows(spark):
    empty = frame(spark, documents()[:1]).filter("doc_id IS NULL")
    assert packing.pack_documents(empty, packing.tokenizer_path()).count() == 0
    assert prefix_bpe.token_digests(empty, prefix_bpe.rank_path()).count() == 0
    assert credentials.secret_spans(empty).count() == 0 and fingerprints.compare_with_edits(empty).count() == 0
    assert languages.identify(empty, languages.learn(empty.withColumn("lang", F.lit("x")))).count() == 0
