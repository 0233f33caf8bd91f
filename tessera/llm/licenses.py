"""License notices found by template: the fixed wording must match, marked regions may vary.

A template is license text with markup: ``<<opt>> ... <</opt>>`` encloses words
that may be missing, ``<<any N>>`` stands for zero to N words of any kind (a name,
a year, a version). It compiles to an automaton over words, run from each place
where the template's first fixed words stand.
"""

from __future__ import annotations

import re
from typing import NamedTuple

from pyspark.sql import DataFrame

from tessera.llm.rows import with_result

#: Phrases whose places are counted, with their labels.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

#: The parts of the BSD licenses; clauses may be numbered.
BSD_START = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that
the following conditions are met: <<any 2>> Redistributions of source code must retain the above copyright notice, this
list of conditions and the following disclaimer. <<any 2>> Redistributions in binary form must reproduce the above
copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials
provided with the distribution."""
BSD_ADVERTISING = """<<any 2>> All advertising materials mentioning features or use of this software must display the
following <<opt>>acknowledgement<</opt>> <<opt>>acknowledgment<</opt>>: This product includes software developed by
<<any 30>>"""
BSD_NAMES = """<<any 2>> <<opt>>Neither the <<opt>>name<</opt>> <<opt>>names<</opt>> of <<any 20>> nor the names of <<any 20>> may be used<</opt>>
<<opt>>The <<opt>>name<</opt>> <<opt>>names<</opt>> of <<any 20>> may not be used<</opt>> to endorse or promote products derived from this
software without specific prior written permission."""
BSD_END = """THIS SOFTWARE IS PROVIDED BY <<any 20>> "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED
TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL
<<any 20>> BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT
LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER
CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE)
ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""

#: The six Creative Commons licenses: parts of the short name and of the one written out.
CREATIVE_COMMONS = {
    "cc-by": ("", ""),
    "cc-by-sa": ("SA", "ShareAlike"),
    "cc-by-nc": ("NC", "NonCommercial"),
    "cc-by-nc-sa": ("NC SA", "NonCommercial ShareAlike"),
    "cc-by-nd": ("ND", "NoDerivatives"),
    "cc-by-nc-nd": ("NC ND", "NonCommercial NoDerivatives"),
}
#: A version may be named or not; only versions of one or two numbers follow.
CC_VERSION = "".join(f"<<opt>>{version}<</opt>>" for version in ("1.0", "2.0", "2.5", "3.0", "4.0"))


def gnu_forms(name: str, short: str, version: str) -> tuple[str, ...]:
    """Notices of a version of a GNU license, and the short names."""
    notice = f"""under the <<opt>>terms of the<</opt>> {name} <<opt>>as published by the Free Software Foundation<</opt>>
    <<opt>>either<</opt>> version {version}"""
    return notice, f"{name} <<opt>>version<</opt>> <<opt>>v<</opt>> {version}", f"{short} <<opt>>v<</opt>> {version}", f"{short}v{version}"


#: By label one or more forms of its wording.
TEMPLATES = {
    "apache-2.0": "Apache License <<opt>>Version<</opt>> 2.0",
    "mpl-2.0": "Mozilla Public License <<opt>>version<</opt>> <<opt>>v<</opt>> 2.0",
    "gpl-2.0": gnu_forms("GNU General Public License", "GPL", "2"),
    "gpl-3.0": gnu_forms("GNU General Public License", "GPL", "3"),
    "lgpl-2.1": gnu_forms("GNU Lesser General Public License", "LGPL", "2.1"),
    "lgpl-3.0": gnu_forms("GNU Lesser General Public License", "LGPL", "3"),
    "gpl-notice": "under the <<opt>>terms of the<</opt>> GNU General Public License",
    "lgpl-notice": "under the <<opt>>terms of the<</opt>> GNU Lesser General Public License",
    "mit-notice": "under the <<opt>>terms of the<</opt>> MIT License",
    **{
        label: (f"CC BY {short} {CC_VERSION}", f"Creative Commons Attribution {written} {CC_VERSION}")
        for label, (short, written) in CREATIVE_COMMONS.items()
    },
    "unlicense": """This is free and unencumbered software released into the public domain. Anyone is free to copy, modify,
publish, use, compile, sell, or distribute this software, either in source code form or as a compiled binary, for any
purpose, commercial or non-commercial, and by any means. In jurisdictions that recognize copyright laws, the author or
authors of this software dedicate any and all copyright interest in the software to the public domain. We make this
dedication for the benefit of the public at large and to the detriment of our heirs and successors. We intend this
dedication to be an overt act of relinquishment in perpetuity of all present and future rights to this software under
copyright law. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT
LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL
THE AUTHORS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE,
ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.""",
    "mit": """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright notice and
this permission notice <<opt>>(including the next paragraph)<</opt>> shall be included in all copies or substantial
portions of the Software. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING
BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND <<opt>>NONINFRINGEMENT<</opt>>
<<opt>>NON-INFRINGEMENT<</opt>>. IN NO EVENT SHALL <<any 20>> BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER
IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER
DEALINGS IN THE SOFTWARE.""",
    "isc": """Permission to use, copy, modify, and<<opt>>/or<</opt>> distribute this software for any purpose with or
without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all
copies. THE SOFTWARE IS PROVIDED "AS IS" AND <<any 20>> <<opt>>DISCLAIMS<</opt>> <<opt>>DISCLAIM<</opt>> ALL WARRANTIES
WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL
<<any 20>> BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM
LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN
CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE.""",
    "bsd-2-clause": f"{BSD_START} {BSD_END}",
    "bsd-3-clause": f"{BSD_START} {BSD_NAMES} {BSD_END}",
    "bsd-4-clause": f"{BSD_START} {BSD_ADVERTISING} {BSD_NAMES} {BSD_END}",
}

#: A line that names the license by its identifier, or several joined by AND, OR and WITH.
IDENTIFIER_LINE = re.compile(r"SPDX-License-Identifier:[ \t]*\(?([A-Za-z0-9.+-]+(?:[ \t()]+(?:AND|OR|WITH)[ \t(]+[A-Za-z0-9.+-]+)*)")

#: Bytes of a word become themselves, lower-cased; all others become spaces.
WORD_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256)
)


def split_words(text: str) -> list[bytes]:
    """Runs of ASCII letters (lower-cased), digits and non-ASCII characters."""
    return text.encode().translate(WORD_BYTES).split()


class Automaton(NamedTuple):
    """States are numbered; state ``len(words)`` accepts.

    ``words[s]`` leads from ``s`` to ``s + 1``, where None stands for any word;
    ``skips[s]`` are the states reached from ``s`` without a word.
    """

    words: list[bytes | None]
    skips: list[list[int]]
    opening: bytes  # the longest run of fixed words at the start of a match, joined by spaces
    lead: int  # the state before ``opening``

    def closure(self, states: set[int]) -> set[int]:
        todo = list(states)
        while todo:
            for s in self.skips[todo.pop()]:
                if s not in states:
                    states.add(s)
                    todo.append(s)
        return states

    def match(self, text: list[bytes], at: int) -> int | None:
        """The end of the longest match of the wording from ``opening``, which stands at ``at``."""
        states, end = self.closure({self.lead}), None
        while True:
            if len(self.words) in states:
                end = at
            if at == len(text):
                return end
            word = text[at]
            states = self.closure({s + 1 for s in states if s < len(self.words) and self.words[s] in (None, word)})
            if not states:
                return end
            at += 1


def compile_template(template: str) -> Automaton:
    """The automaton of a template. Raises ValueError when its markup is not closed or it has no fixed word."""
    words: list[bytes | None] = []
    jumps: list[tuple[int, int]] = []
    fixed: list[int] = []
    opened: list[int] = []
    for mark, plain in re.findall(r"<<(.*?)>>|((?:(?!<<).)+)", template, re.S):
        if mark == "opt":
            opened.append(len(words))
        elif mark == "/opt":
            jumps.append((opened.pop(), len(words)))
        elif mark:
            most = int(mark.removeprefix("any "))
            end = len(words) + most
            jumps += [(s, end) for s in range(len(words), end)]
            words += [None] * most
        else:
            new = split_words(plain)
            fixed += range(len(words), len(words) + len(new)) if not opened else []
            words += new
    if opened or not fixed:
        raise ValueError(f"template needs closed regions and fixed words: {template!r}")
    skips: list[list[int]] = [[] for _ in range(len(words) + 1)]
    for start, end in jumps:
        skips[start].append(end)
    last = fixed[0]
    while last + 1 in fixed and not skips[last + 1]:
        last += 1
    return Automaton(words, skips, b" ".join(words[fixed[0] : last + 1]), fixed[0])


def places(joined: bytes, phrase: bytes) -> list[int]:
    """Word positions at which ``phrase`` stands in ``joined``, words with one space around each."""
    found, at, word, seen = [], joined.find(b" " + phrase + b" "), 0, 0
    while at >= 0:
        word += joined.count(b" ", seen, at)
        seen = at
        found.append(word)
        at = joined.find(b" " + phrase + b" ", at + 1)
    return found


def longest(matches: list[tuple[str, int, int]]) -> list[tuple[str, int, int]]:
    """Of the matches that start at one word the longest: ``CC BY-NC-SA`` is another license than ``CC BY-NC``."""
    ends: dict[int, int] = {}
    for _, at, end in matches:
        ends[at] = max(end, ends.get(at, 0))
    return sorted({m for m in matches if m[2] == ends[m[1]]}, key=lambda m: (m[1], m[0]))


def scan_licenses(
    df: DataFrame,
    text: str = "text",
    result: str = "license",
    phrases: dict[str, str] = PHRASES,
    templates: dict[str, str | tuple[str, ...]] = TEMPLATES,
    keep_text: bool = True,
) -> DataFrame:
    """``df`` with a struct column ``result``: phrase places, labels and score of each text.

    ``labels`` joins the labels of phrases and of templates whose wording matches.
    Identifiers in a line for them are labels too, in lower case. ``score`` is 1 when a template matches or a
    license is identified, 0.5 when only a phrase is found, else 0. ``matches`` lists each template match as
    ``label:first_word:end_word``; of those that start together the longest counts.
    A null or empty text has no words, no labels and score 0.
    """
    plain = {p.encode(): label for p, label in phrases.items()}

    def compute(texts: list[str]) -> list[list]:
        forms = [(label, f) for label, own in templates.items() for f in ((own,) if isinstance(own, str) else own)]
        automata = [(label, compile_template(f)) for label, f in forms]
        out: list[list] = [[] for _ in range(8)]
        for t in texts:
            words = split_words(t)
            joined = b" " + b" ".join(words) + b" "
            base = {p: places(joined, p) for p in plain if p in joined}
            starts = [at for found in base.values() for at in found]
            named = IDENTIFIER_LINE.findall(t) if "SPDX-" in t else []
            matches = [
                (label, at, end)
                for label, automaton in automata
                if automaton.opening in joined
                for at in places(joined, automaton.opening)
                if (end := automaton.match(words, at)) is not None
            ]
            matches = longest(matches)
            base_labels = {plain[p] for p, found in base.items() if found}
            labels = base_labels | {label for label, *_ in matches}
            labels |= {n.lower() for line in named for n in re.split(r"[ \t()]+(?:AND|OR|WITH)[ \t(]+", line)}
            row = (
                len(words),
                len(starts),
                min(starts, default=None),
                max(starts, default=None),
                ",".join(sorted(base_labels)),
                ",".join(sorted(labels)),
                1.0 if matches or named else 0.5 if starts else 0.0,
                [f"{label}:{at}:{end}" for label, at, end in matches],
            )
            for column, value in zip(out, row):
                column.append(value)
        return out

    fields = """n_words long, n_base long, first_word long, last_word long, base_labels string, labels string,
        score double, matches array<string>"""
    return with_result(df, text, result, fields, compute, keep_text)
