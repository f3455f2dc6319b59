"""Secrets in texts: known shapes, and strings near a telling word that nothing around them explains."""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right

import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotelake.llm.tokens import small_parts

KINDS = ("assign", "access", "hex", "novel")
SPANS = "array<struct<kind: string, start: int, end: int>>"

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
HEX = re.compile(r"[0-9a-f]{32,}")

# A word that says a secret may be within a few characters.
SENSITIVE = re.compile(r"(pass(word|wd|phrase)|secret|token|api_?key|private|credential|auth|bearer|signature)", re.I | re.A)
# Characters that secrets are made of, up to the last digit and to the end; candidates start before that digit.
STRETCH = re.compile(r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z0-9+/_=-]{16})([A-Za-z0-9+/_=-]*[0-9])[A-Za-z0-9+/_=-]*")
CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{16,}={0,2}")
# The last line of a private key can be short.
LAST_LINE = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/]++={0,2}+(?=(?:\\[nr]|\s)++-----END [A-Z0-9 ]*PRIVATE KEY)")
REACH = 64
AROUND = 2048
MIN_NOVELTY = 0.8
PART = 128  # long random text compresses by its alphabet alone, so novelty is measured on parts

# Names and fragments that code is full of; strings made of these are no secrets.
IDENTIFIERS = (
    "access_token refresh_token authorization authentication application/json configuration environment "
    "connection_string username password client_secret client_id private_key public_key certificate signature "
    "https://www. http://localhost:8080/api/v1/ index.html default_value example test_token placeholder "
    "0123456789 1234567890 abcdefghijklmnopqrstuvwxyz ABCDEFGHIJKLMNOPQRSTUVWXYZ 00000000 xxxxxxxx version "
    "import return function class public static void string integer boolean null true false")


def is_novel(candidate: str, around: str) -> bool:
    """Whether some part of the candidate adds nearly all its bytes to a text which the compressor knows already."""
    known = zstandard.ZstdCompressionDict((IDENTIFIERS + around).encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    compressor = zstandard.ZstdCompressor(level=3, dict_data=known, write_content_size=False, write_dict_id=False)
    empty, data = len(compressor.compress(b"")), candidate.encode()
    size = -(-len(data) // -(-len(data) // PART))
    parts = (data[i:i + size] for i in range(0, len(data), size))
    return any(len(compressor.compress(part)) - empty >= MIN_NOVELTY * len(part) for part in parts)


def surroundings(text: str, start: int, end: int) -> str:
    """The text around a candidate. Copies of it, whole or of a string within it, are blanked, since a
    secret that is repeated is still one; copies that the border cuts are too."""
    own, size = text[start:end], end - start

    def without_copies(part: str) -> str:
        part = part.replace(own, " " * size)
        return CANDIDATE.sub(lambda m: " " * len(m.group()) if m.group() in own else m.group(), part)

    return (without_copies(text[max(0, start - AROUND - size):start])[-AROUND:]
            + without_copies(text[end:end + AROUND + size])[:AROUND])


def separate(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The stretches that the spans cover, by place; none overlap."""
    out: list[tuple[int, int]] = []
    for a, b in sorted(spans):
        if out and a < out[-1][1]:
            out[-1] = out[-1][0], max(out[-1][1], b)
        else:
            out.append((a, b))
    return out


def candidates(text: str) -> set[tuple[int, int]]:
    """Whole strings that may be secrets."""
    found = {m.span() for s in STRETCH.finditer(text) for m in CANDIDATE.finditer(text, *s.span()) if m.start() < s.end(1)}
    return found | {m.span() for m in LAST_LINE.finditer(text)} if "-----END " in text else found


def novel_strings(text: str, known: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Novel strings outside the known spans that are near a sensitive word, or near a secret that is
    so itself: the lines of a key and the parts of a token follow each other."""
    near = [m.span() for m in SENSITIVE.finditer(text)]
    if not near:
        return []
    known = separate(known)
    ends = [b for _, b in known]
    free = {(a, b) for a, b in candidates(text) if (i := bisect_right(ends, a)) == len(known) or known[i][0] >= b}
    strings = sorted(free.union(known))
    starts, ends = [a for a, _ in strings], [b for _, b in strings]
    found, seen = [], set()
    while near:
        start, end = near.pop()
        for i in range(bisect_left(ends, start - REACH), bisect_right(starts, end + REACH)):
            if i in seen:
                continue
            seen.add(i)
            a, b = strings[i]
            if (a, b) not in free:
                near.append((a, b))
            elif is_novel(text[a:b], surroundings(text, a, b)):
                near.append((a, b))
                found.append((a, b))
    return found


def find_secrets(text: str) -> list[tuple[int, str, int]]:
    """(start, kind, end) in code points, by start and then kind.

    The three known shapes are found each for itself and may overlap. A ``novel`` span lies within ``REACH``
    characters of a sensitive word, or of another secret for which that holds, and overlaps none of them.
    """
    spans = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if m.end(2) - m.start(2) >= 8]
    spans += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)]
    spans += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    spans += [(a, 3, b) for a, b in novel_strings(text, [(a, b) for a, _, b in spans])]
    return [(a, KINDS[k], b) for a, k, b in sorted(spans)]


def redacted(text: str, mark: str = "[secret]") -> str:
    """The text with every stretch that spans cover replaced by the mark."""
    parts, at = [], 0
    for start, _, end in find_secrets(text):
        if start >= at:
            parts += [text[at:start], mark]
        at = max(at, end)
    return "".join([*parts, text[at:]])


def secret_spans(text: Column) -> Column:
    def spans(texts: pd.Series) -> pd.Series:
        return pd.Series([[{"kind": k, "start": a, "end": b} for a, k, b in find_secrets(t)] for t in texts])

    return F.pandas_udf(spans, SPANS)(text)


def changed_texts(texts: pa.Array) -> pa.Array:
    """The redacted text where there are secrets, else null: few texts change, and only these are held and sent back."""
    found: list[str | None] = []
    for part in small_parts([texts]):
        found += [None if t is None or (clean := redacted(t)) == t else clean for t in part.to_pylist()]
    return pa.array(found, pa.string())


def without_secrets(text: Column) -> Column:
    return F.coalesce(F.arrow_udf(changed_texts, "string")(text), text)


def scan_secrets(docs: DataFrame) -> DataFrame:
    """doc_id and ``spans`` (kind, start, end in code points, end exclusive) for every row of ``docs``.

    A null or empty text has no spans; repeated rows are scanned each; other columns are not read.
    """
    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"),
                       secret_spans(F.coalesce("text", F.lit(""))).alias("spans"))


def span_digests(scanned: DataFrame) -> DataFrame:
    """Counts of the known shapes, the hash of their spans, and all spans as text."""

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    known = F.filter("spans", lambda s: s["kind"] != "novel")
    return scanned.select("doc_id", *map(count, KINDS[:3]), F.sha2(listed(known).cast("binary"), 256).alias("base_sha256"),
                          listed(F.col("spans")).alias("spans"), count("novel"))


def redact_secrets(docs: DataFrame) -> DataFrame:
    """``docs`` with all its columns and rows, secrets in ``text`` replaced by a mark. A column n_chars is
    brought in line with the text; texts without secrets and null texts stay as they are."""
    out = docs.withColumn("text", without_secrets(F.col("text")))
    return out.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else out
