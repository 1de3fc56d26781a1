"""Finding secrets in text: known formats, and strings that compress badly next to sensitive words.

Three formats are matched by pattern (assigned credentials, access key ids, long
hex strings). A second test catches other secrets: an opaque string shortly after
a sensitive word is compressed with zstandard together with the text before it,
using a dictionary of the corpus's identifiers. Ordinary names add few bytes; a
random string adds nearly its own length and is reported as ``novel``. Long keys and
tokens come in several strings: the sensitive word counts for all that adjoin.
"""

from __future__ import annotations

import math
import re

import numpy as np
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparsemat.llm.texts import TextFunction, annotate

KINDS = ("assign", "access", "hex", "novel")
# Compressed bytes that a string must add, as a share of its length.
MIN_NOVELTY = 0.6
DICTIONARY_WORDS = 2000
CONTEXT_BYTES = 512
# A string starts at most so far after a sensitive word, or adjoins one that does.
REACH_BYTES = 96
# Long words and names have no digits, and the compressor cannot shorten new ones. A string without digits must also take
# so many bits per letter, coded by the letters' frequencies in this sample: names take about 5, random letters of both
# cases about 7.
MIN_LETTER_BITS = 6
LETTER_SAMPLE = b"""The committee agreed that each member may keep private notes for as long as the archive exists, and that
nobody but the owner reads them. When a request arrives, the gateway checks the caller and hands it to a worker. getUserAccount
setDefaultValue AbstractConnectionFactory HttpRequestHandler readConfigurationFile isAvailable MessageListener StringBuilder
createInstance application_directory max_buffer_size update_session_state src/main/resources/templates user-interface-settings
DataSourceProvider parseExpression NetworkServiceException TestCaseRunner onButtonClick internationalization characteristics"""
_LETTER_BITS = [math.log2((len(LETTER_SAMPLE) + 32) / (LETTER_SAMPLE.count(b) + 0.5)) for b in range(256)]

_ASSIGN = re.compile(
    rb"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE
)
_ACCESS = re.compile(rb"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(rb"[0-9a-f]{24,}")
_HEX_CLASS = bytes(0x68 if b in b"0123456789abcdef" else 0x20 for b in range(256))
_ASSIGN_HINTS = (b"passw", b"secret", b"token", b"api")
_CONTEXT_HINTS = (*_ASSIGN_HINTS, b"credential", b"bearer", b"private", b"auth", b"pwd")
_CONTEXT = re.compile(rb"passw|secret|token|api_?key|credential|bearer|private|auth|pwd")
MIN_OPAQUE = 16
_OPAQUE = re.compile(rb"[A-Za-z0-9+/_=-]{%d,}" % MIN_OPAQUE)
_DIGIT, _LETTER = re.compile(rb"[0-9]"), re.compile(rb"[A-Za-z]")
# What may stand between the parts of one key or token: white space (also escaped), dots, quotes, signs that join lines.
_JOINT = re.compile(rb"""(?:\\[nrt]|[\s.,"'+\\>|#*])*+""")
_KEY_BLOCK = re.compile(rb"-----BEGIN [A-Z0-9 ]*PRIVATE KEY[A-Z ]*-----([^-]*+(?:-[^-]++)*+)-----END")
# The short last line of a key: it is padded as base64, or the closing line follows.
_KEY_END = re.compile(
    rb"""(?:\\[nr]|\s)++((?:[A-Za-z0-9+/]{4})*[A-Za-z0-9+/]{2}[A-Za-z0-9+/=]=(?![A-Za-z0-9+/=_-])"""
    rb"""|[A-Za-z0-9+/=]+(?=(?:\\[nr]|\s)*+-----END))"""
)


def known_secrets(text: bytes, lowered: bytes) -> list[tuple[int, int, int]]:
    """Byte ranges of the known formats as (start, kind index, end)."""
    found = []
    if any(hint in lowered for hint in _ASSIGN_HINTS):
        found += [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if m.end(2) - m.start(2) >= 6]
    if b"AKIA" in text:
        found += [(m.start(), 1, m.end()) for m in _ACCESS.finditer(text)]
    if b"h" * 24 in text.translate(_HEX_CLASS):
        found += [(m.start(), 2, m.end()) for m in _HEX.finditer(text)]
    return sorted(found)


def added_bytes(compressor: zstandard.ZstdCompressor, context: bytes, candidate: bytes) -> int:
    """Compressed bytes that a string adds to the text before it."""
    return len(compressor.compress(context + candidate)) - len(compressor.compress(context))


def is_novel(compressor: zstandard.ZstdCompressor, context: bytes, candidate: bytes) -> bool:
    """Whether neither context nor dictionary explains a string, nor, without digits, the letters of common names."""
    if added_bytes(compressor, context, candidate) < MIN_NOVELTY * len(candidate):
        return False
    if _DIGIT.search(candidate):
        return True
    letters = candidate.lower() if candidate.isupper() else candidate
    return sum(_LETTER_BITS[b] for b in letters) >= MIN_LETTER_BITS * len(letters)


def novel_secrets(
    text: bytes, lowered: bytes, known: list[tuple[int, int, int]], compressor: zstandard.ZstdCompressor
) -> list[tuple[int, int, int]]:
    """Opaque strings near sensitive words that neither context nor dictionary explains, and all lines of private keys."""
    if not any(hint in lowered for hint in _CONTEXT_HINTS):
        return []
    covered = np.zeros(len(text), dtype=bool)
    for start, _, end in known:
        covered[start:end] = True
    found = []
    words = [m.end() for m in _CONTEXT.finditer(lowered)]
    blocks = [m.span(1) for m in _KEY_BLOCK.finditer(text)] if b"PRIVATE KEY" in text else []
    at = block = 0  # the first sensitive word that may still stand before a run, and the first block not yet passed
    reached = None  # end of the last run that a sensitive word counts for
    for run in _OPAQUE.finditer(text):
        while at < len(words) and words[at] + REACH_BYTES <= run.start():
            at += 1
        while block < len(blocks) and blocks[block][1] <= run.start():
            block += 1
        in_key = block < len(blocks) and blocks[block][0] <= run.start()
        if in_key or reached is not None and _JOINT.fullmatch(text, reached, run.start()):
            start = run.start()
        elif at < len(words):
            # A run that holds a sensitive word itself counts from the end of that word.
            start = max(run.start(), words[at])
        elif block == len(blocks):
            break
        else:
            continue
        end = run.end()
        if end - start < MIN_OPAQUE or not _LETTER.search(text, start, end):
            continue
        reached = end
        if covered[start:end].any():
            continue
        if in_key or is_novel(compressor, text[max(0, start - CONTEXT_BYTES) : start], text[start:end]):
            found.append((start, 3, end))
            last = _KEY_END.match(text, end)
            if last and last.end(1) - last.start(1) < MIN_OPAQUE and not covered[last.start(1) : last.end(1)].any():
                found.append((last.start(1), 3, last.end(1)))
    return found


def masked(text: bytes, found: list[tuple[int, int, int]], mask: bytes) -> bytes:
    """The text with every finding replaced; overlapping findings become one mask."""
    parts, at = [], 0
    for start, _, end in found:
        if start >= at:
            parts += [text[at:start], mask]
        at = max(at, end)
    return b"".join([*parts, text[at:]])


def identifier_dictionary(docs: DataFrame, text: str) -> bytes:
    """The corpus's most frequent long names, the commonest last, as a zstandard dictionary."""
    names = docs.select(F.explode(F.regexp_extract_all(text, F.lit("[A-Za-z_]{10,64}"), F.lit(0))).alias("name"))
    top = names.groupBy("name").count().orderBy(F.desc("count"), "name").limit(DICTIONARY_WORDS).collect()
    return "\n".join(row.name for row in reversed(top)).encode()


def scan_secrets(
    docs: DataFrame, text: str = "text", keep: list[str] | None = None, mask: str | None = None
) -> DataFrame:
    """Add ``secrets``: kind, start and end (code points, end exclusive) of each finding, by start, then kind.

    Kinds: ``assign`` (a credential name with a value of 6 or more characters),
    ``access`` (an access key id of 20 or more), ``hex`` (24 or more hex digits)
    and ``novel``. Matches of one kind never overlap. NULL text has none. With
    ``mask``, every secret in ``text`` is replaced by it; places still refer to the
    text as it came.
    """
    shared = docs.sparkSession.sparkContext.broadcast(identifier_dictionary(docs, text))

    def start() -> TextFunction:
        words = shared.value
        primer = zstandard.ZstdCompressionDict(words, dict_type=zstandard.DICT_TYPE_RAWCONTENT) if words else None
        compressor = zstandard.ZstdCompressor(level=3, dict_data=primer)

        def scan(texts: list[bytes | None]) -> dict[str, list]:
            secrets, clean = [], []
            for given in texts:
                body = given or b""
                lowered = body.lower()
                found = known_secrets(body, lowered)
                found = sorted(found + novel_secrets(body, lowered, found, compressor))
                if mask is not None:
                    clean.append(masked(body, found, mask.encode()).decode() if found else given)
                if found:
                    firsts = (np.frombuffer(body, dtype=np.uint8) & 0xC0) != 0x80
                    point = np.concatenate(([0], np.cumsum(firsts)))
                    found = [{"kind": KINDS[k], "start": int(point[a]), "end": int(point[b])} for a, k, b in found]
                secrets.append(found)
            return {"secrets": secrets, text: clean}

        return scan

    fields = "secrets array<struct<kind: string, start: long, end: long>>"
    return annotate(docs, text, fields if mask is None else f"{fields}, `{text}` string", start, keep)
