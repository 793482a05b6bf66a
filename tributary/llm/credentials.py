"""Finding credentials in text, with structural confirmation of encoded keys and signed tokens.

Plain patterns find assignments, access key ids and long hexadecimal runs. Encoded candidates are reported only if
their decoded bytes have the structure of a secret: a private key's encoding whose nested lengths
add up, a private key file's length-prefixed fields, or a signed token whose header names an algorithm.
Public keys, certificates and signatures are encoded alike but are no secrets, and aren't reported.
"""

from __future__ import annotations

import base64
import binascii
import json
import re
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tributary.llm.batches import map_batches, texts_of

#: Kinds of spans, in the order in which spans that start together are listed.
KINDS = ("assign", "access", "hex", "token", "key")

_ASSIGN = re.compile(r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{24,}")
_SIGNED = re.compile(r"(?<![A-Za-z0-9_-])(eyJ[A-Za-z0-9_-]+)\.([A-Za-z0-9_-]+)\.([A-Za-z0-9_-]+)")
#: Where an encoded key can begin, by the first letter of a sequence or of a key file's magic; also after an escaped line break or tab.
_ENCODED = re.compile(r"[Mb](?:(?<![A-Za-z0-9+/_-].)|(?<=\\[nrt].))(?=[A-Za-z0-9+/_-]{39})")
#: A line of an encoded key, with the break after it, as it is or escaped, and the indentation of the next line.
_LINE = re.compile(r"([A-Za-z0-9+/_-]+)([\x20\t]*(?:\r?\n|(?:\\+r)?\\+n)(?:[\x20\t]|\\+t)*)?")
_HEX_PAIRS = re.compile(r"(?<![0-9A-Za-z])(?:[0-9a-f]{2}|[0-9A-F]{2}){24,}(?![0-9A-Za-z])")
#: Texts without a match hold no secret. Matching this takes a small part of the time of the patterns above.
_ANY = r"""(?i)(?:password|passwd|secret|token|api_?key)["']? *[:=]|AKIA|[0-9a-f]{24}|eyJ[a-z0-9_-]+\.|[a-z0-9+/_-]{40}"""

#: What private key files of length-prefixed fields begin with.
_MAGIC = b"openssh-key-v1\0"


def _length(data: bytes, at: int) -> tuple[int, int] | None:
    """Where the contents of the tagged value at ``at`` begin and end, if its length is well formed."""
    if at + 2 > len(data):
        return None
    first, at = data[at + 1], at + 2
    if first < 128:
        return at, at + first
    size = first - 128
    if not 1 <= size <= 4 or at + size > len(data):
        return None
    return at + size, at + size + int.from_bytes(data[at:at + size], "big")


def _tagged_key(data: bytes) -> int:
    """The bytes that a private key's encoding takes: a sequence whose parts fill it; else 0.

    It starts with a version number of one byte or, if the key is encrypted, with the method and then the encrypted bytes.
    """
    bounds = _length(data, 0) if data[:1] == b"\x30" else None
    if not bounds or bounds[1] > len(data):
        return 0
    at, end = bounds
    tags, version = b"", data[at + 1:at + 2] == b"\1" and data[at + 2:at + 3] <= b"\3"
    while at < end:
        inner = _length(data, at)
        if not inner or inner[1] > end:
            return 0
        tags += data[at:at + 1]
        at = inner[1]
    private = (tags[:1] == b"\x02" and version and len(tags) >= 2) or tags == b"\x30\x04"
    return end if private and end >= 24 else 0


def _field_key(data: bytes) -> int:
    """The bytes that a private key file of length-prefixed fields takes; else 0."""
    if not data.startswith(_MAGIC):
        return 0
    at, fields, most = len(_MAGIC), 0, 3
    while at + 4 <= len(data) and fields < most:
        size = int.from_bytes(data[at:at + 4], "big")
        if at + 4 + size > len(data):
            break
        fields += 1
        at += 4 + size
        if fields == 3 and at + 4 <= len(data):  # a count of public keys, these, and the private part
            most += int.from_bytes(data[at:at + 4], "big") + 1
            at += 4
    return at if fields >= 2 else 0


def _decoded(text: str) -> bytes:
    """What base64 of either alphabet stands for, as far as whole groups of four go."""
    text = text.replace("-", "+").replace("_", "/")
    text = text[:len(text) - len(text) % 4] if len(text) % 4 == 1 else text + "=" * (-len(text) % 4)
    try:
        return base64.b64decode(text)
    except binascii.Error:
        return b""


def _lines(text: str, at: int, size: int) -> list[tuple[int, int]]:
    """Where the lines of encoded text begin and end, from ``at`` on and as far as they are needed for ``size`` bytes."""
    lines, letters = [], -(-size * 4 // 3)
    while letters > 0 and (line := _LINE.match(text, at)):
        lines.append((at, min(line.end(1), at + letters)))
        letters -= lines[-1][1] - at
        if not line[2]:
            break
        at = line.end()
    return lines


def _key_end(text: str, at: int) -> int:
    """Where the encoded key that begins at ``at`` ends; 0 if there is none.

    The first bytes tell how much must be read, so a long encoded file isn't decoded again from each of its lines.
    """
    def read(size: int) -> bytes:
        return _decoded("".join(text[a:b] for a, b in _lines(text, at, size)))

    head = read(27)
    bounds = _length(head, 0) if head[:1] == b"\x30" else None
    size = _tagged_key(read(bounds[1])) if bounds else 0
    if head.startswith(_MAGIC):
        most = 1 << 12
        while len(data := read(most)) >= most:  # the file's length stands nowhere
            most *= 4
        size = _field_key(data)
    return _lines(text, at, size)[-1][1] if size else 0


def _confirmed(text: str) -> Iterator[tuple[int, int, str]]:
    """Spans of signed tokens and encoded keys."""
    for found in _SIGNED.finditer(text):
        try:
            header = json.loads(_decoded(found[1]))
        except ValueError:
            continue
        if isinstance(header, dict) and isinstance(header.get("alg"), str):
            yield found.start(), found.end(), "token"
    end = 0
    for found in _ENCODED.finditer(text):
        if found.start() >= end and (stop := _key_end(text, found.start())):
            end = stop
            yield found.start(), end, "key"
    for found in _HEX_PAIRS.finditer(text):
        data = bytes.fromhex(found[0])
        size = _tagged_key(data) or _field_key(data)
        if size:
            yield found.start(), found.start() + 2 * size, "key"


def find_spans(text: str) -> list[tuple[int, int, str]]:
    """(start, end, kind) of every secret in a text, in code points, by start and then kind."""
    spans = [(m.start(), m.end(), "assign") for m in _ASSIGN.finditer(text) if len(m[2]) >= 6]
    spans += [(m.start(), m.end(), "access") for m in _ACCESS.finditer(text) if m.end() - m.start() >= 20]
    spans += [(m.start(), m.end(), "hex") for m in _HEX.finditer(text)]
    spans += set(_confirmed(text))
    return sorted(spans, key=lambda s: (s[0], KINDS.index(s[2]), s[1]))


def secret_spans(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The secrets of every whole text: doc_id, spans array<struct<start, stop, kind>>.

    Texts without any have an empty array, as have null and empty ones. A row per row of ``docs``.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64()), ("kind", pa.string())]))
        for batch in batches:
            found: list[list[dict]] = [[] for _ in range(batch.num_rows)]
            for row in pc.indices_nonzero(pc.match_substring_regex(batch["text"], _ANY)).to_pylist():
                found[row] = [{"start": a, "stop": b, "kind": k} for a, b, k in find_spans(batch["text"][row].as_py())]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(found, kind)], ["doc_id", "spans"])

    return map_batches(texts_of(docs, key, text), run,
                       "doc_id long, spans array<struct<start: long, stop: long, kind: string>>")


def span_report(found: DataFrame) -> DataFrame:
    """Counts per kind and the listing of the spans of :func:`secret_spans`, with a digest of the plain patterns' ones."""
    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.stop)), ",")

    def of(*kinds):
        return F.filter("spans", lambda s: s.kind.isin(*kinds))

    plain = of(*KINDS[:3])
    counts = [F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in KINDS[:3]]
    return found.select("doc_id", *counts, F.sha2(listed(plain), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def redact(docs: DataFrame, text: str = "text", mark: str = "[secret]") -> DataFrame:
    """``docs`` with every secret replaced by ``mark``; overlapping spans become one. Null texts stay null."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch[text]
            hits = pc.indices_nonzero(pc.fill_null(pc.match_substring_regex(texts, _ANY), False)).to_pylist()
            if hits:
                changed = texts.to_pylist()
                for row in hits:
                    changed[row] = replace_spans(changed[row], find_spans(changed[row]), mark)
                batch = batch.set_column(batch.schema.get_field_index(text), text, pa.array(changed, texts.type))
            yield batch

    return map_batches(docs, run, docs.schema)


def replace_spans(text: str, spans: list[tuple[int, int, str]], mark: str) -> str:
    """``text`` with ``mark`` in place of each run of overlapping spans."""
    parts, at = [], 0
    for start, end, _ in spans:
        if start >= at:
            parts += [text[at:start], mark]
        at = max(at, end)
    return "".join([*parts, text[at:]])

