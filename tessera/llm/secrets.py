"""Secrets in text: known forms, and strings near sensitive words that nothing around them explains.

A candidate beside a word such as ``key`` or ``auth`` is compressed together with
the text around it, by zstandard primed with a dictionary of common identifiers.
The bytes it adds measure how new it is: an identifier or a word used before
costs little, a random key costs nearly its length.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_left
from typing import NamedTuple

import zstandard
from pyspark.sql import DataFrame, functions as F

from tessera.llm.rows import free_name, with_result

ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.A | re.I
)
ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
HEX = re.compile(r"[0-9a-f]{32,}")
ASSIGN_WORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")
KINDS = ("assign", "access", "hex", "novel")

#: Words beside which an unexplained string is worth reporting.
SENSITIVE = re.compile(
    r"(?:password|passwd|passphrase|pwd|secret|token|(?:api|access|private|auth|account|signing|encryption).?key|bearer"
    r"|authorization|credential|client.?id|signature|session.?id)",
    re.A | re.I,
)
#: Every match of ``SENSITIVE`` holds one of these, lower-cased; a quick first test.
SENSITIVE_PARTS = ("pass", "pwd", "secret", "token", "key", "bearer", "authoriz", "credential", "client", "signature", "session")
#: Characters after a sensitive word in which a candidate may start.
REACH = 48
#: Characters on each side of a candidate that it is compressed with.
CONTEXT = 512
MIN_CANDIDATE = 16
#: Characters from which a copy of a secret found elsewhere in the text is reported.
MIN_COPY = 8
#: An equals sign parts a name from its value, or pads the value's end. Dots join the parts of a token.
CANDIDATE_START = re.compile(rf"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{{{MIN_COPY}}}")
CANDIDATE = re.compile(r"[A-Za-z0-9+/_-]+(?:\.[A-Za-z0-9+/_-]+)*={0,2}")
#: Letters and digits mixed in one run; words and numbers joined by signs, as in a link, are no key.
MIXED = re.compile(r"(?=[A-Za-z]*[0-9])(?=[0-9]*[A-Za-z])[A-Za-z0-9]{8}")
#: Where the kind of character changes within a run. A random key with signs in it changes often, names seldom.
CHANGE = re.compile(r"[a-z](?=[A-Z0-9])|[A-Z](?=[0-9])|[0-9](?=[A-Za-z])")
CHARS_PER_CHANGE = 6
#: A private key's lines up to the closing mark, or as far as they go.
KEY_BLOCK = re.compile(
    r"-----BEGIN [A-Z0-9 ]*PRIVATE KEY[A-Z ]*-----\s*+"
    r"(?:((?>(?:[^-]|-(?!----))*))-----END|([A-Za-z0-9+/=]+(?:[ \t\r]*\n[ \t]*[A-Za-z0-9+/=]+)*))"
)
#: Added bytes per character from which a candidate is reported. Base64 text of a
#: random key needs 0.75, hexadecimal 0.5; names made of known parts need less.
MIN_NOVELTY = 0.7

#: Common parts of names in source code and configuration, the dictionary's text.
IDENTIFIERS = """
access account action address admin application argument array async attribute auth authenticate authentication
authorization background backup base64 bearer body boolean bucket buffer build bytes cache callback certificate
channel character class client cluster column command comment commit component config configuration connection
constant container content context controller convert cookie count create credential current customer data database
datetime default define delete description destination device dictionary directory disable document domain download
element email enable encoding encrypt endpoint engine entity environment error event example exception execute export
extension factory false feature field file filter folder format function generate global group handler hash header
height history host hostname identifier image implementation import index information initialize input instance
integer interface internal invalid iterator json key label language length level library license list listener
localhost location logger login manager mapping master memory message metadata method middleware model module monitor
name namespace network node notification null number object option order organization output package parameter parent
parse password path pattern payload permission placeholder platform plugin pointer policy port position prefix primary
private process processor production profile program project property protected protocol provider proxy public query
queue random range readonly record redirect reference region register registry release remote render repository request
required resource response result return role root router sample schedule schema scope script search secret section
secure security select sequence serializer server service session setting signature size source stack standard start
state static status storage stream string struct subscription suffix summary switch system table target task template
test text thread timeout timestamp title token tracker transaction transform true type undefined unique update upload
url user username utils validate value variable vector verify version view virtual visible volume warning web widget
width window worker wrapper write your_api_key_here your-secret-key changeme xxxxxxxxxxxxxxxx 0123456789 1234567890
abcdefghijklmnopqrstuvwxyz ABCDEFGHIJKLMNOPQRSTUVWXYZ
"""


class Span(NamedTuple):
    """A secret at ``text[start:end]``; its value begins at ``value``."""

    start: int
    end: int
    kind: str
    value: int


class Novelty:
    """Marginal compressed bytes of a string in its surroundings."""

    def __init__(self, identifiers: str = IDENTIFIERS) -> None:
        primed = zstandard.ZstdCompressionDict(identifiers.encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        self.squeeze = zstandard.ZstdCompressor(level=9, dict_data=primed, write_content_size=False).compress

    def per_char(self, text: str, start: int, end: int) -> float:
        """Bytes that ``text[start:end]`` adds to the text on both sides, compressed, per character.

        Later copies explain nothing: they may be the same secret.
        """
        own = text[start:end]
        around = text[end : end + CONTEXT].replace(own, "") + text[max(0, start - CONTEXT) : start]
        return (len(self.squeeze((around + own).encode())) - len(self.squeeze(around.encode()))) / len(own)


class Covered:
    """Places that spans already cover, for quick tests of overlap."""

    def __init__(self, spans: list[Span]) -> None:
        self.starts: list[int] = []
        self.ends: list[int] = []
        for s in sorted(spans):
            if self.ends and s.start <= self.ends[-1]:
                self.ends[-1] = max(self.ends[-1], s.end)
            else:
                self.starts.append(s.start)
                self.ends.append(s.end)

    def meets(self, start: int, end: int) -> bool:
        at = bisect_left(self.starts, end)  # the last that begins before ``end`` reaches furthest
        return at > 0 and self.ends[at - 1] > start


def known_spans(text: str, lower: str) -> list[Span]:
    """Secrets of known form; leftmost, not overlapping within a kind."""
    spans = [Span(m.start(), m.end(), "hex", m.start()) for m in HEX.finditer(text)]
    spans += [Span(m.start(), m.end(), "access", m.start()) for m in ACCESS.finditer(text)]
    if any(word in lower for word in ASSIGN_WORDS):
        spans += [Span(m.start(), m.end(), "assign", m.start(2)) for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
    return spans


def looks_random(word: str) -> bool:
    return bool(MIXED.search(word)) or len(CHANGE.findall(word)) * CHARS_PER_CHANGE >= len(word)


def novel_spans(text: str, known: list[Span], novelty: Novelty) -> list[Span]:
    """Candidates near sensitive words, outside ``known``, that compression can't explain.

    A copy of a secret costs little to compress, so copies of known and earlier ones are looked up.
    """
    found: list[Span] = []
    for m in KEY_BLOCK.finditer(text):
        body = m[1] or m[2] or ""
        start = m.start(1 if m[1] is not None else 2)
        end = start + len(body.rstrip())
        if end - start >= MIN_CANDIDATE and novelty.per_char(text, start, end) >= MIN_NOVELTY:
            found.append(Span(start, end, "novel", start))
    covered = Covered(known + found)
    values = {m[0] for s in known for m in CANDIDATE.finditer(text, s.value, s.end)}
    seen = 0  # up to here candidates have been looked at
    for word in SENSITIVE.finditer(text):
        for begin in CANDIDATE_START.finditer(text, max(seen, word.end()), word.end() + REACH + MIN_COPY):
            if begin.start() < seen:
                continue
            m = CANDIDATE.match(text, begin.start())
            start, seen = m.span()
            if covered.meets(start, seen) or not looks_random(m[0]):
                continue
            if m[0] in values or seen - start >= MIN_CANDIDATE and novelty.per_char(text, start, seen) >= MIN_NOVELTY:
                values.add(m[0])
                found.append(Span(start, seen, "novel", start))
    return found


def find_spans(text: str, novelty: Novelty) -> list[Span]:
    """All secrets of ``text``, by start, then by kind in the order of ``KINDS``."""
    lower = text.lower()
    spans = known_spans(text, lower)
    if any(part in lower for part in SENSITIVE_PARTS):
        spans += novel_spans(text, spans, novelty)
    return sorted(spans, key=lambda s: (s.start, KINDS.index(s.kind)))


def listed(spans: list[Span]) -> str:
    return ",".join(f"{s.kind}:{s.start}:{s.end}" for s in spans)


def redact(text: str, spans: list[Span], mark: str = "[secret]") -> str:
    """``text`` with the value of every span replaced by ``mark``, overlapping values by one."""
    out, at = [], 0
    for start, end in sorted((s.value, s.end) for s in spans):
        if start >= at:
            out += [text[at:start], mark]
        at = max(at, end)
    return "".join([*out, text[at:]])


def scan_secrets(df: DataFrame, text: str = "text", result: str = "secrets", keep_text: bool = True) -> DataFrame:
    """``df`` with a struct column ``result``: counts by kind and the spans found in each text.

    Offsets count code points, ends are exclusive. A null or empty text has no
    spans, and ``base_sha256`` is then the hash of the empty string.
    """

    def compute(texts: list[str]) -> list[list]:
        novelty = Novelty()
        out: list[list] = [[], [], [], [], [], []]
        for t in texts:
            spans = find_spans(t, novelty)
            known = [s for s in spans if s.kind != "novel"]
            kinds = [s.kind for s in spans]
            for column, value in zip(
                out,
                (
                    *(kinds.count(k) for k in KINDS[:3]),
                    hashlib.sha256(listed(known).encode()).hexdigest(),
                    listed(spans),
                    kinds.count("novel"),
                ),
            ):
                column.append(value)
        return out

    fields = "n_assign long, n_access long, n_hex long, base_sha256 string, spans string, n_novel long"
    return with_result(df, text, result, fields, compute, keep_text)


def redact_secrets(df: DataFrame, text: str = "text") -> DataFrame:
    """``df`` with the secrets in ``text`` replaced by a mark; all rows and other columns stay.

    A null text stays null.
    """
    name = free_name(df, "redacted")

    def compute(texts: list[str]) -> list[list]:
        novelty = Novelty()
        spans = [find_spans(t, novelty) for t in texts]
        return [[redact(t, s) if s else None for t, s in zip(texts, spans)]]

    found = with_result(df, text, name, "text string", compute)
    return found.withColumn(text, F.coalesce(F.col(name)["text"], F.col(text))).select(*df.columns)
