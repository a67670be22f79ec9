"""Personal data in texts: e-mail and IP addresses, card and phone numbers, disguised ones included.

Plain identifiers are found in the text as it is. Disguised ones are found in a normalised
copy, made by transducers that turn look-alike letters, spelled digits and written-out "at" and
"dot" into the characters they stand for. Each keeps note of the source characters it
replaced, so a match is reported, and can be masked, at its place in the source.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_right
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridweave.llm.common import chunks, map_texts

KINDS = ("email", "ip", "card", "phone")
Span = tuple[int, int, str]

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NO_DIGIT = re.compile(r"[^0-9]")
_DIGIT = re.compile(r"[0-9]")

#: Letters and signs of other scripts that look like ASCII ones.
LOOKALIKES = {
    **dict(zip("АВЕКМНОРСТХаеорсухіјѕԁӏ", "ABEKMHOPCTXaeopcyxijsdl", strict=True)),  # Cyrillic
    **dict(zip("ΑΒΕΖΗΙΚΜΝΟΡΤΥΧον", "ABEZHIKMNOPTYXov", strict=True)),  # Greek
    **{chr(i + 0xFEE0): chr(i) for i in range(0x21, 0x7F)},  # full width
    **{chr(zero + i): str(i) for zero in (0x660, 0x6F0, 0x966) for i in range(10)},  # Arabic, Persian and Devanagari digits
    "․": ".", "。": ".", "﹒": ".", "﹫": "@",  # dots and at signs
    **dict.fromkeys("‐‑–−", "-"), **dict.fromkeys("\u00a0\u2009", " "),  # dashes and blanks
}
#: Digits as words in English, German, French and Spanish.
DIGIT_WORDS = {
    "zero": "0", "one": "1", "two": "2", "three": "3", "four": "4", "five": "5", "six": "6", "seven": "7", "eight": "8", "nine": "9",
    "null": "0", "eins": "1", "zwei": "2", "drei": "3", "vier": "4", "fünf": "5", "sechs": "6", "sieben": "7", "acht": "8", "neun": "9",
    "zéro": "0", "un": "1", "deux": "2", "trois": "3", "quatre": "4", "cinq": "5", "sept": "7", "huit": "8", "neuf": "9",
    "cero": "0", "uno": "1", "dos": "2", "tres": "3", "cuatro": "4", "cinco": "5", "seis": "6", "siete": "7", "ocho": "8", "nueve": "9",
}
_LOOKALIKE = re.compile(f"[{re.escape(''.join(LOOKALIKES))}]")
_TO_ASCII = str.maketrans(LOOKALIKES)
#: Written-out signs. Blanks before a bracket are looked at once, from where they begin. A bare "at" counts only before a name with a written-out dot.
_SIGNS = re.compile(
    r"(?P<at>(?<!\s)\s*[\[({<]\s*(?:at|ät|arroba|arobase)\s*[\])}>]\s*| (?:at|arroba|arobase) (?=[a-z0-9-]+(?: (?:dot|punkt|point|punto) [a-z0-9-]+)+))"
    r"|(?P<dot>(?<!\s)\s*[\[({<]\s*(?:dot|punkt|point|punto)\s*[\])}>]\s*|(?<=[a-z0-9]) (?:dot|punkt|point|punto) (?=[a-z0-9]))"
    r"|(?P<plus>\bplus (?=(?:[0-9]|" + "|".join(DIGIT_WORDS) + r")\b))"
    r"|\b(?P<digit>" + "|".join(DIGIT_WORDS) + r")\b", re.IGNORECASE)


def _luhn(digits: str) -> bool:
    total = sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def plain_spans(text: str) -> list[Span]:
    """(start, end, kind) of the identifiers in a text as it is; of each kind leftmost first, none overlapping."""
    found: list[Span] = []
    last, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > last and text[start - 1] in _LOCAL:
            start -= 1
        if start < at and (m := _DOMAIN.match(text, at + 1)):
            found.append((start, m.end(), "email"))
            last = m.end()
        at = text.find("@", max(at + 1, last))
    if _DIGIT.search(text):
        found += ((*m.span(), "ip") for m in _IP.finditer(text) if all(len(p := part.lstrip("0")) <= 3 and int(p or 0) <= 255 for part in m[0].split(".")))
        for m in _CARD.finditer(text):
            if m.end() - m.start() >= 14 and 14 <= len(digits := _NO_DIGIT.sub("", m[0])) <= 19 and _luhn(digits):
                found.append((*m.span(), "card"))
        if "+" in text:
            found += ((*m.span(), "phone") for m in _PHONE.finditer(text) if 10 <= len(_NO_DIGIT.sub("", m[0])) <= 15)
    return found


def normalised(text: str) -> tuple[str, list[tuple[int, int, int, int]]]:
    """The text without disguises, and its replaced parts as (start, end, source start, source end)."""
    source = text.translate(_TO_ASCII)  # one character for one, so places stay
    out, changed, done, length = [], [], 0, 0
    for m in _SIGNS.finditer(source):
        new = {"at": "@", "dot": ".", "plus": "+"}.get(m.lastgroup) or DIGIT_WORDS[m["digit"].lower()]
        out += (source[done: m.start()], new)
        length += m.start() - done
        changed.append((length, length + 1, m.start(), m.end()))
        length, done = length + 1, m.end()
    return "".join([*out, source[done:]]), changed


def disguised_spans(text: str, known: list[Span]) -> list[Span]:
    """Identifiers that only the normalised text shows, at their places in the source.

    One that lies within a known identifier of its kind is left out. One that goes on where a known one ends is
    kept beside it, so that masking leaves no part behind.
    """
    foreign = not text.isascii() and _LOOKALIKE.search(text)
    if not foreign and not _SIGNS.search(text):
        return []
    clean, changed = normalised(text)
    starts = [c[0] for c in changed]

    def source(at: int, last: bool) -> int:
        i = bisect_right(starts, at) - 1
        if i < 0:
            return at
        start, end, source_start, source_end = changed[i]
        return (source_end - 1 if last else source_start) if at < end else at - end + source_end

    taken = {kind: [(a, b) for a, b, k in known if k == kind] for kind in KINDS}
    found = []
    for a, b, kind in plain_spans(clean):
        start, end = source(a, False), source(b - 1, True) + 1
        if not any(x <= start and end <= y for x, y in taken[kind]):
            found.append((start, end, kind))
    return found


def written(spans: list[Span]) -> str:
    """Spans as kind:start:end by start, then kind, comma-joined."""
    return ",".join(f"{kind}:{start}:{end}" for start, end, kind in sorted(spans, key=lambda s: (s[0], KINDS.index(s[2]), s[1])))


def masked(text: str, spans: list[Span]) -> str:
    """The text with each identifier replaced by its kind in brackets; overlapping ones become one."""
    out, done = [], 0
    for start, end, kind in sorted(spans, key=lambda s: (s[0], -s[1])):
        if start >= done:
            out += (text[done:start], f"[{kind.upper()}]")
        done = max(done, end)
    return "".join([*out, text[done:]])


def find_personal_data(docs: DataFrame) -> DataFrame:
    """(doc_id, n_email, n_ip, n_card, n_phone, base_sha256, spans) of every document.

    The counts and the SHA-256 are of the plain identifiers; ``spans`` lists the disguised
    ones too. Places count code points, ends are exclusive. Null and empty texts have none.
    """
    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            counts, hashes, spans = [], [], []
            for text in batch.column(1).to_pylist():
                plain = plain_spans(text or "")
                kinds = [kind for _, _, kind in plain]
                counts.append([kinds.count(kind) for kind in KINDS])
                hashes.append(hashlib.sha256(written(plain).encode()).hexdigest())
                spans.append(written(plain + disguised_spans(text or "", plain)))
            yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array([c[i] for c in counts], pa.int64()) for i in range(4)), pa.array(hashes, pa.string()), pa.array(spans, pa.string())],
                                             ["doc_id", *(f"n_{k}" for k in KINDS), "base_sha256", "spans"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return map_texts(docs.select("doc_id", "text"), step,
                     f"doc_id {kind}, n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, spans string")


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with every identifier in ``text`` replaced by its kind, as in ``[EMAIL]``; null texts stay null.

    A column ``n_chars`` is set to the new length where the text changed.
    """
    place = docs.columns.index("text")

    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            texts = []
            for text in batch.column(place).to_pylist():
                plain = plain_spans(text or "")
                spans = plain + disguised_spans(text or "", plain)
                texts.append(masked(text, spans) if spans else text)
            yield pa.RecordBatch.from_arrays([*batch.columns[:place], pa.array(texts, pa.string()), *batch.columns[place + 1:]], batch.schema.names)

    rows = docs.withColumn("n_chars", docs["n_chars"] - F.length("text")) if "n_chars" in docs.columns else docs
    done = map_texts(rows, step, ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema))
    return done.withColumn("n_chars", (F.col("n_chars") + F.length("text")).cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else done
