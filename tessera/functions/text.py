"""Rich-text cleaning as Spark column expressions.

Every public function maps a string ``Column`` to a string ``Column`` with
built-in ``regexp_replace`` calls, so the work stays inside the JVM and inside
whole-stage code generation. Null input gives null output.

The rules reproduce a fixed, order-dependent cleaning recipe for CMS rich text:

1. ``strip_tags``: delete a fixed list of HTML tags, one pattern at a time.
2. ``strip_block_keys``: delete ``data-block-key="..."`` attributes.
3. ``squash_whitespace``: collapse white space runs to one space and trim.
4. ``semicolon_bullets``: turn each semicolon into a new bulleted line.
5. ``normalize_bullets``: rewrite a line-leading bullet as bullet and space.

``clean_text`` applies all five in that order. The recipe is not idempotent:
a second pass flattens the newlines that the first pass created.

The same patterns are rendered for three regex dialects from one definition:
Java (Spark columns), Python (``clean_string``, used where strings sit inside
JSON trees that a task rewrites) and RE2 (DuckDB SQL used in tests).
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space of the recipe: the 29 characters that Python's ``\s`` matches,
# as inclusive code point ranges.
WHITESPACE_RANGES: tuple[tuple[int, int], ...] = (
    (0x09, 0x0D),
    (0x1C, 0x20),
    (0x85, 0x85),
    (0xA0, 0xA0),
    (0x1680, 0x1680),
    (0x2000, 0x200A),
    (0x2028, 0x2029),
    (0x202F, 0x202F),
    (0x205F, 0x205F),
    (0x3000, 0x3000),
)

BULLET = "•"

# Tags deleted by strip_tags, in order. A name stands for two patterns: its
# opening tag, matched by prefix up to the next '>', then its exact closing
# tag. 'br' is one pattern (optional white space and slash); 'h' stands for
# the headings h1 to h6.
TAG_ORDER: tuple[str, ...] = (
    "p", "ul", "li", "div", "span", "br", "strong", "em", "h", "a",
)


def _char(cp: int, dialect: str) -> str:
    if dialect == "python":
        return f"\\u{cp:04x}" if cp > 0xFF else f"\\x{cp:02x}"
    return f"\\x{{{cp:04X}}}" if cp > 0xFF else f"\\x{cp:02X}"


def whitespace_class(dialect: str = "java") -> str:
    """The white space character class for ``java``, ``python`` or ``re2``."""
    parts = []
    for lo, hi in WHITESPACE_RANGES:
        parts.append(_char(lo, dialect) if lo == hi else f"{_char(lo, dialect)}-{_char(hi, dialect)}")
    return "[" + "".join(parts) + "]"


def tag_patterns(dialect: str = "java") -> tuple[str, ...]:
    """The ordered, case-insensitive deletion patterns of ``strip_tags``."""
    flag = {"java": "(?iu)", "python": "(?i)", "re2": "(?i)"}[dialect]
    ws = whitespace_class(dialect)
    out: list[str] = []
    for name in TAG_ORDER:
        if name == "br":
            out.append(f"{flag}<br{ws}*/?>")
        elif name == "h":
            out += [f"{flag}<h[1-6][^>]*>", f"{flag}</h[1-6]>"]
        else:
            out += [f"{flag}<{name}[^>]*>", f"{flag}</{name}>"]
    return tuple(out)


def block_key_pattern(dialect: str = "java") -> str:
    """The pattern of a ``data-block-key="..."`` attribute."""
    flag = "(?iu)" if dialect == "java" else "(?i)"
    return f'{flag}data-block-key="[^"]*"'


def semicolon_pattern(dialect: str = "java") -> str:
    """A semicolon with the white space runs around it."""
    ws = whitespace_class(dialect)
    return f"{ws}*;{ws}*"


def leading_bullet_pattern(dialect: str = "java") -> str:
    # '^' must match at the string start and after each '\n' only: Java needs
    # '(?md)' for that, Python and RE2 treat only '\n' as a line break.
    """A bullet at a line start, with the white space around it."""
    flag = "(?md)" if dialect == "java" else "(?m)"
    ws = whitespace_class(dialect)
    return f"{flag}^{ws}*{BULLET}{ws}*"


SPLIT_REPLACEMENT = f"\n{BULLET} "
BULLET_REPLACEMENT = f"{BULLET} "


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_tags(c: Column | str) -> Column:
    """Delete the listed HTML tags, pattern by pattern in a fixed order.

    Each pattern runs once over the whole current string, so a deletion may
    create a match for a later pattern (``'<<a>p>x'`` gives ``'<p>x'``).
    Unlisted tags, entities and text stay.
    """
    out = _col(c)
    for pattern in tag_patterns("java"):
        out = F.regexp_replace(out, pattern, "")
    return out


def strip_block_keys(c: Column | str) -> Column:
    """Delete every ``data-block-key="..."`` attribute; the space before stays."""
    return F.regexp_replace(_col(c), block_key_pattern("java"), "")


def squash_whitespace(c: Column | str) -> Column:
    """Replace each white space run by one space, then trim both ends.

    After the replacement every run is a single ASCII space, so trimming
    spaces is enough to trim all white space.
    """
    return F.trim(F.regexp_replace(_col(c), whitespace_class("java") + "+", " "))


def semicolon_bullets(c: Column | str) -> Column:
    """Replace each ';' with the white space around it by newline, bullet, space."""
    return F.regexp_replace(_col(c), semicolon_pattern("java"), SPLIT_REPLACEMENT)


def normalize_bullets(c: Column | str) -> Column:
    """Rewrite a bullet at a line start, with surrounding white space, as '• '."""
    return F.regexp_replace(_col(c), leading_bullet_pattern("java"), BULLET_REPLACEMENT)


def clean_text(c: Column | str) -> Column:
    """Clean rich text: all five steps of the recipe, in order."""
    out = strip_tags(c)
    out = strip_block_keys(out)
    out = squash_whitespace(out)
    out = semicolon_bullets(out)
    return normalize_bullets(out)


# --- the same recipe for strings inside JSON trees rewritten by a task -------

_PY_TAGS = tuple(re.compile(p) for p in tag_patterns("python"))
_PY_BLOCK_KEY = re.compile(block_key_pattern("python"))
_PY_WS_RUN = re.compile(whitespace_class("python") + "+")
_PY_SEMICOLON = re.compile(semicolon_pattern("python"))
_PY_BULLET = re.compile(leading_bullet_pattern("python"))


def clean_string(text: str) -> str:
    """``clean_text`` for one Python string (same patterns, same order)."""
    if "<" in text:
        for pattern in _PY_TAGS:
            text = pattern.sub("", text)
    text = _PY_BLOCK_KEY.sub("", text)
    text = _PY_WS_RUN.sub(" ", text).strip(" ")
    text = _PY_SEMICOLON.sub(SPLIT_REPLACEMENT, text)
    return _PY_BULLET.sub(BULLET_REPLACEMENT, text)


# --- DuckDB SQL of the recipe, for tests ------------------------------------

TEXT_STEPS = (
    "strip_tags",
    "strip_block_keys",
    "squash_whitespace",
    "semicolon_bullets",
    "normalize_bullets",
)


def text_sql(expr: str, steps: tuple[str, ...] = TEXT_STEPS) -> str:
    """DuckDB SQL applying the named cleaning steps to the SQL expression ``expr``."""
    ws = whitespace_class("re2")
    out = expr
    for step in steps:
        if step == "strip_tags":
            for pattern in tag_patterns("re2"):
                out = f"regexp_replace({out}, '{pattern}', '', 'g')"
        elif step == "strip_block_keys":
            out = f"regexp_replace({out}, '{block_key_pattern('re2')}', '', 'g')"
        elif step == "squash_whitespace":
            out = f"trim(regexp_replace({out}, '{ws}+', ' ', 'g'), ' ')"
        elif step == "semicolon_bullets":
            out = f"regexp_replace({out}, '{semicolon_pattern('re2')}', chr(10) || '{BULLET} ', 'g')"
        elif step == "normalize_bullets":
            out = f"regexp_replace({out}, '{leading_bullet_pattern('re2')}', '{BULLET} ', 'g')"
        else:
            raise ValueError(f"unknown cleaning step: {step}")
    return out
