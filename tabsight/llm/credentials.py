"""Secrets in texts: certain ones by their form, doubtful ones only where parts of one credential stand together.

A credential has up to three parts: an identifier, a secret and the endpoint they open. Some forms are
certain enough alone (``assign``, ``access``, ``hex``). User names, random-looking strings and addresses are not;
they count when an identifier and a secret stand in one scope. Scopes are intervals around the secrets, joined
with the sorted intervals of the other parts by binary search, so crowded texts cost no pairs.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

#: Kinds of spans, in the order of equal starts. The last three are reported only together.
KINDS = ["assign", "access", "hex", "identifier", "secret", "endpoint"]
CERTAIN = KINDS[:3]
#: Characters around a secret that its scope covers, blank lines permitting.
REACH = 300

_VALUE = r"""["']?\x20*[:=]\x20*["']?"""
_ASSIGN = re.compile(rf"(?i:password|passwd|secret|token|api_?key){_VALUE}([A-Za-z0-9+/_.=-]+)", re.ASCII)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
_HEX = re.compile(r"[0-9a-f]{32,}")
_IDENTIFIER = re.compile(rf"\b(?i:user(?:_?name)?|login|account|client_?id|access_?key(?:_?id)?){_VALUE}([A-Za-z0-9._@+-]{{3,}})", re.ASCII)
_SECRET = re.compile(r"[A-Za-z0-9+/_-]{20,}={0,2}")
_ENDPOINT = re.compile(rf"""\b[a-z][a-z0-9+.-]{{1,20}}://[^\s"'<>]+|\b(?i:host|server|endpoint|region|database){_VALUE}[A-Za-z0-9.:_-]{{3,}}""", re.ASCII)
_BLANK_LINE = re.compile(r"\n[ \t\r]*\n")
#: Every text with a certain form or an identifier matches this; the others need no closer look.
_ANY = (r"(?i)(password|passwd|secret|token|api_?key|user_?name|user|login|account|client_?id|access_?key|access_?key_?id)"
        r"""["']? *[:=]|akia[a-z0-9]{12}|[0-9a-f]{32}""")

Span = tuple[int, int]
SPANS = ArrayType(StructType([StructField("kind", StringType()), StructField("start", IntegerType()), StructField("end", IntegerType())]))


def _random_looking(word: str) -> bool:
    return any(c.isdigit() for c in word) and any(c.isupper() for c in word) and any(c.islower() for c in word)


def _apart(spans: list[Span], others: list[Span]) -> list[Span]:
    """Spans that overlap none of the others; both sorted and without overlaps of their own."""
    starts, ends = [a for a, _ in others], [b for _, b in others]
    return [(a, b) for a, b in spans if bisect_right(ends, a) == bisect_left(starts, b)]


def _merged(spans: list[Span]) -> list[Span]:
    """Sorted spans, overlapping ones made one."""
    out: list[Span] = []
    for a, b in sorted(spans):
        if out and a < out[-1][1]:
            out[-1] = (out[-1][0], max(b, out[-1][1]))
        else:
            out.append((a, b))
    return out


def _inside(scopes: list[Span], spans: list[Span]) -> list[Span]:
    """(first, end) places of the spans that lie within each scope."""
    starts, ends = [a for a, _ in spans], [b for _, b in spans]
    return [(bisect_left(starts, a), bisect_right(ends, b)) for a, b in scopes]


def _covered(ranges: list[Span], spans: list[Span]) -> list[Span]:
    """The spans whose place lies in any of the ranges."""
    depth = [0] * (len(spans) + 1)
    for a, b in ranges:
        if a < b:
            depth[a] += 1
            depth[b] -= 1
    return [span for span, d in zip(spans, accumulate(depth)) if d]


def find_spans(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of all credentials' parts, by start; positions are characters, the end is exclusive."""
    found = {"assign": [m.span() for m in _ASSIGN.finditer(text) if len(m[1]) >= 8],
             "access": [m.span() for m in _ACCESS.finditer(text)], "hex": [m.span() for m in _HEX.finditer(text)]}
    certain = _merged([s for spans in found.values() for s in spans])
    names = _apart([m.span() for m in _IDENTIFIER.finditer(text)], certain)
    identifiers = sorted(found["access"] + names)
    if identifiers:
        endpoints = _apart([m.span() for m in _ENDPOINT.finditer(text)], _merged(certain + names))
        taken = _merged(certain + names + endpoints)
        doubtful = _apart([m.span() for m in _SECRET.finditer(text) if _random_looking(m[0])], taken)
        secrets = _merged(found["assign"] + found["hex"] + doubtful)
        gaps = [m.span() for m in _BLANK_LINE.finditer(text)]
        begins, stops = [0, *(b for _, b in gaps)], [*(a for a, _ in gaps), len(text)]
        scopes = [(max(a - REACH, begins[bisect_right(begins, a) - 1]), min(b + REACH, stops[bisect_left(stops, b)]))
                  for a, b in secrets]
        whole = [scope for scope, (a, b) in zip(scopes, _inside(scopes, identifiers), strict=True) if a < b]
        found["identifier"] = _covered(_inside(whole, names), names)
        found["secret"] = _covered(_inside(whole, doubtful), doubtful)
        found["endpoint"] = _covered(_inside(whole, endpoints), endpoints)
    return sorted(((kind, a, b) for kind, spans in found.items() for a, b in spans), key=lambda s: (s[1], KINDS.index(s[0])))


def scan_credentials(docs: DataFrame) -> DataFrame:
    """The documents' rows without their text, but with ``spans``: kind, start and end of each part of a credential.

    A null text counts as empty and has no spans. Rows with equal or null ids each stand for themselves.
    """
    kept = [c for c in docs.columns if c not in ("text", "spans")]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
        for batch in batches:
            texts = batch.column("text")
            spans = [find_spans(text.as_py()) if hit else [] for text, hit in
                     zip(texts, pc.fill_null(pc.match_substring_regex(texts, _ANY), False).to_pylist(), strict=True)]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), pa.array(spans, kind)], [*kept, "spans"])

    return docs.select(*kept, "text").mapInArrow(scan, StructType([*docs.select(*kept).schema, StructField("spans", SPANS)]))


def credential_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document the number of certain secrets of each kind, a digest of their places, and all spans as text."""
    found = scan_credentials(spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text"))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    certain = F.filter("spans", lambda s: s["kind"].isin(CERTAIN))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, CERTAIN), F.sha2(listed(certain), 256).alias("base_sha256"), listed("spans").alias("spans"))
