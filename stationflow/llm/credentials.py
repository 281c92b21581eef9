"""Secrets in texts: fixed patterns, and strings that surrounding code cannot explain."""

from __future__ import annotations

import math
import random
import re
import string
from bisect import bisect_right
from collections import Counter
from collections.abc import Callable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationflow.llm.batches import map_texts

# Kinds of findings, in the order in which findings at one place are listed.
KINDS = ("assign", "access", "hex", "novel")

# Assignments to sensitive names; the value is group 2 and counts from 6 characters on.
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ASSIGN_WORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")
VALUE_LENGTH = 6
# Access key ids and long hexadecimal runs.
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")

# Words that make their surroundings sensitive.
CONTEXT_WORDS = ("auth", "bearer", "credential", "cookie", "key", "passphrase", "password", "passwd", "private",
                 "pwd", "secret", "session", "signature", "token")
CONTEXT = re.compile("|".join(CONTEXT_WORDS), re.I | re.A)
# A candidate follows a sensitive word within this many characters.
REACH = 40
RUN = re.compile(r"[A-Za-z0-9+/_=~-]{16,}")
# Paths and names are short words between these signs; a key has a longer part.
SEPARATORS = re.compile(r"[/_=~-]")
KEY_PART = 12
# Signs that a candidate may start with although the key begins behind them.
LEADING = "=_~-"
# What stands between the lines of one key: white space, quotes, escapes, comment signs.
GAP = r"""(?:\\r|[\s"'\\,;#*>|]|\+(?=\s)){1,80}"""
NEXT_LINE = re.compile(GAP + r"([A-Za-z0-9+/_=~-]+)")
LINE_END = re.compile(r"""["'+\\,;)}\x20]*(?:[\r\n]|(?<=\\)[rn]|-----END|\Z)""")
# Widths from which equal lines are one key, and from which a shorter last line belongs to it.
LINE_WIDTH, LAST_LINE_WIDTH = 32, 48
# Text on either side of a candidate that primes the compressor.
SURROUNDINGS = 1000

# A candidate is reported when it adds this share of the compressed bytes that
# random strings of its length and alphabet add.  Ordinary names add about two thirds.
NOVELTY = 0.85
ALPHABETS = (string.digits + "abcdef", string.digits + "ABCDEF", string.ascii_lowercase, string.ascii_uppercase,
             string.digits + string.ascii_lowercase, string.digits + string.ascii_uppercase, string.ascii_letters,
             string.digits + string.ascii_letters + "+/")

# Names that code often holds; the compressor knows them before it sees a candidate.
IDENTIFIERS = """
access_token account address application authorization background boolean buffer callback certificate channel
charset client_id collection column component configuration connection constructor container content_length
context controller cookie created_at credentials database datetime default definition description destination
development dictionary directory document element environment exception expires_in expression filename function
gateway generator getattribute handler hostname identifier implementation import initialize instance integer
interface iterator javascript keyboard language library listener localhost location manager message metadata
middleware namespace notification number object operation options organization package parameter parent password
permission position prefix private_key process production property protocol provider public_key publisher query
reference refresh_token registry repository request resource response return schema secret_key selector sequence
server service session_id settings signature singleton snapshot specification string subscription template
temporary timestamp transaction transport undefined updated_at username validation value variable version window
"""
# Words of technical English that join the names, and those whose letters set the compressor's statistics.
DICTIONARY_WORDS, SAMPLE_WORDS = 1000, 200

Span = tuple[int, int, str]


def _folded(text: str) -> bytes:
    """Lower case, with the words of joined names apart."""
    return re.sub(r"(?<=[a-z0-9])(?=[A-Z])", "_", text).lower().encode()


@lru_cache(maxsize=1)
def _known_words() -> tuple[bytes, bytes]:
    """Words that explain a string, and a text with ordinary letters.

    The words are the most frequent ones of Python's own language guide,
    which every installation carries, so that no list has to be kept here.
    """
    from pydoc_data.topics import topics

    counts = Counter(word for text in topics.values() for word in re.findall("[a-z]{3,}", text.lower()))
    words = [word for word, _ in counts.most_common(3 * DICTIONARY_WORDS)]
    # What is frequent comes last, where references to it are short.
    frequent = [word for word in words if len(word) > 3][DICTIONARY_WORDS - 1::-1]
    sample = random.Random(0).sample(words[:len(words) // 2], SAMPLE_WORDS)
    # Names stand there alone and as parts of longer ones.
    names = IDENTIFIERS.split()
    return " ".join(["_".join([*frequent, *names]), *names]).encode(), "_".join([*sample, string.digits, "/"]).encode()


def novelty(candidate: str, before: str, after: str) -> float:
    """Compressed bytes per character that ``candidate`` adds to its surroundings.

    The surrounding text and common words prime the compressor as a
    dictionary, so that names used nearby or common in code cost little.  A
    text of ordinary words goes ahead of the candidate: it makes frequent
    letters cheap, which a short string alone could not.
    """
    import zstandard

    words, sample = _known_words()
    primed = zstandard.ZstdCompressionDict(b"\n".join([_folded(after), _folded(before), words]), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    primed.precompute_compress(level=19)
    size = zstandard.ZstdCompressor(level=19, dict_data=primed, write_content_size=False).compress
    return (len(size(sample + _folded(candidate))) - len(size(sample))) / len(candidate)


def _patterns(text: str) -> list[Span]:
    lower = text.lower()
    found = []
    if any(word in lower for word in ASSIGN_WORDS):
        found += [(m.start(), m.end(), "assign") for m in ASSIGN.finditer(text) if len(m[2]) >= VALUE_LENGTH]
    if "AKIA" in text:
        found += [(m.start(), m.end(), "access") for m in ACCESS.finditer(text)]
    return found + [(m.start(), m.end(), "hex") for m in HEX.finditer(text)]


@lru_cache(maxsize=4096)
def _random_novelty(alphabet: str, length: int) -> float:
    digits = random.Random(length)
    return sum(novelty("".join(digits.choices(alphabet, k=length)), "", "") for _ in range(8)) / 8


def _least_novelty(candidate: str) -> float:
    """Novelty from which ``candidate`` counts as random; long strings and small alphabets compress better."""
    used = {c for c in candidate if c.isalnum()}
    alphabet = next((a for a in ALPHABETS if used <= set(a)), ALPHABETS[-1])
    # Costs change slowly with the length, so that few lengths need a trial.
    step = 1 << max(0, len(candidate).bit_length() - 5)
    return NOVELTY * _random_novelty(alphabet, min(len(candidate) // step * step, 1 << 14))


def _lines(text: str, start: int, end: int) -> list[tuple[int, int]]:
    """The string at a place and the lines by which it goes on, all of one width but the last."""
    lines, width = [(start, end)], end - start
    while width >= LINE_WIDTH and (m := NEXT_LINE.match(text, lines[-1][1])):
        size = m.end(1) - m.start(1)
        last = size < width and width >= LAST_LINE_WIDTH and LINE_END.match(text, m.end(1))
        if size != width and not (last and (len(lines) > 1 or m[1].endswith("=") or "-----END" in last[0])):
            break
        lines.append(m.span(1))
        if size < width:
            break
    return lines


def _is_random(text: str, lines: list[tuple[int, int]]) -> bool:
    """Whether neither the surroundings nor common names explain a string; its own copies nearby do not count."""
    parts = [text[a:b] for a, b in lines]
    start, end = lines[0][0], lines[-1][1]
    reach = SURROUNDINGS + max(map(len, parts))
    before, after = text[max(0, start - reach):start], text[end:end + reach]
    for part in set(parts):
        if len(part) >= VALUE_LENGTH:
            before, after = before.replace(part, " " * len(part)), after.replace(part, " " * len(part))
    whole = "".join(part for part in parts if len(part) == len(parts[0]))
    return novelty(whole, before[-SURROUNDINGS:], after[:SURROUNDINGS]) >= _least_novelty(whole)


def _places(text: str, part: str) -> Iterator[int]:
    at = text.find(part)
    while at >= 0:
        yield at
        at = text.find(part, at + len(part))


def _novel(text: str, known: list[Span]) -> list[Span]:
    """Incompressible strings after sensitive words that no pattern covers, and all their copies.

    What directly follows a finding is as sensitive as the finding.
    """
    words = [m.end() for m in CONTEXT.finditer(text)]
    if not words:
        return []
    runs = [m.span() for m in RUN.finditer(text)]
    ends = [end for _, end in runs]
    taken, found, judged = bytearray(len(text)), [], {}

    def take(start: int, end: int) -> None:
        taken[start:end] = b"\1" * (end - start)
    for start, end, _ in known:
        take(start, end)
    # Places to look behind, and whether a candidate must follow directly.
    places = [(end, True) for _, end, kind in known if kind != "hex"] + [(end, False) for end in reversed(words)]
    while places:
        at, directly = places.pop()
        for run in range(bisect_right(ends, at), len(runs)):
            start, end = max(runs[run][0], at), ends[run]
            if start > at + REACH or directly and start > at and not re.fullmatch(GAP, text[at:start]):
                break
            # Within a long string, a few characters less make no difference.
            last = judged.get(end, math.inf)
            if end - start < 16 or end - start >= last or SURROUNDINGS < end - start > 0.9 * last or 1 in taken[start:end]:
                continue
            judged[end] = end - start
            key = end - len(text[start:end].lstrip(LEADING))
            if text[key:end].isdigit() or max(map(len, SEPARATORS.split(text[key:end]))) < KEY_PART:
                continue
            lines = _lines(text, key, end)
            if _is_random(text, lines):
                found += [(start, end), *lines[1:]]
                for a, b in [(start, end), *lines[1:]]:
                    take(a, b)
                places.append((lines[-1][1], True))
    for part in {text[a:b].lstrip(LEADING) for a, b in found}:
        if len(part) >= 12:
            for at in _places(text, part):
                if 0 in taken[at:at + len(part)]:
                    take(at, at + len(part))
                    found.append((at, at + len(part)))
    return [(a, b, "novel") for a, b in found]


def find_secrets(text: str) -> list[Span]:
    """``(start, end, kind)`` of every finding, in code points, in order of place and kind."""
    found = _patterns(text)
    return sorted(found + _novel(text, found), key=lambda s: (s[0], KINDS.index(s[2])))


def redact(text: str, spans: list[Span], mark: str = "[SECRET]") -> str:
    """``text`` with every found span, or run of overlapping spans, replaced by ``mark``."""
    parts, at = [], 0
    for start, end, _ in spans:
        if start >= at:
            parts += [text[at:start], mark]
        at = max(at, end)
    return "".join([*parts, text[at:]])


def scan_secrets(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """All findings of every whole text, and the text without them.

    Fixed patterns find assignments to sensitive names, access key ids and
    long hexadecimal strings.  Strings near other sensitive words are judged
    by novelty: the bytes they add when a zstandard compressor already knows
    the code around them and common words, held against those of random
    strings.  Numbers, paths and names made of short words are no findings.  A key over many lines has one finding a line, and every copy of
    a key in the text is a finding.

    One row per input row: the id, ``spans`` (start, end, kind; code points,
    end exclusive) and ``redacted``; other columns are ignored.  A null text
    has no spans and stays null, a null id stays null, repeated rows are
    scanned each, and an empty table gives an empty result.
    """
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    spans_type = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("kind", pa.string())]))

    def make() -> Callable[[pa.RecordBatch], pa.RecordBatch]:
        def apply(batch: pa.RecordBatch) -> pa.RecordBatch:
            spans, clean = [], []
            for text in batch.column("text").to_pylist():
                found = find_secrets(text) if text else []
                spans.append([{"start": a, "end": b, "kind": k} for a, b, k in found])
                clean.append(redact(text, found) if found else text)
            return pa.record_batch([batch.column("id"), pa.array(spans, spans_type), pa.array(clean, pa.string())],
                                   names=["id", "spans", "redacted"])
        return apply

    schema = f"id {texts.schema['id'].dataType.simpleString()}, spans array<struct<start:bigint,end:bigint,kind:string>>, redacted string"
    return map_texts(texts, make, schema).withColumnRenamed("id", id_column)


def redact_secrets(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """The same rows and columns, with every secret in the texts replaced by a mark."""
    def make() -> Callable[[pa.RecordBatch], pa.RecordBatch]:
        def apply(batch: pa.RecordBatch) -> pa.RecordBatch:
            clean = [redact(text, find_secrets(text)) if text else text for text in batch.column(text_column).to_pylist()]
            return batch.set_column(batch.schema.get_field_index(text_column), text_column, pa.array(clean, pa.string()))
        return apply
    return map_texts(docs, make, docs.schema, column=text_column)


def listed(spans: Column) -> Column:
    """Spans written as ``kind:start:end``, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
