"""Licence scan: notices and identifier tags in texts, and what the licence expressions allow.

One Aho-Corasick automaton finds every notice phrase and every identifier tag
in a single pass over a document's words.  The expression behind a tag, such as
``(MIT OR Apache-2.0) AND GPL-2.0-only WITH Classpath-exception-2.0``, is put in
postfix order by a shunting-yard parser and evaluated to an openness score.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

import ahocorasick
from pyspark.sql import DataFrame, SparkSession

from airgrid.llm.texts import map_texts, read_table

# Notice phrases that every scan looks for, with their labels.
BASE_PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
# Further notices, with their labels.
MORE_PHRASES = {
    "affero general public license": "agpl",
    "all rights reserved": "all-rights-reserved",
    "bsd license": "bsd",
    "cc by": "cc-by",
    "cc by nc": "cc-by-nc",
    "cc by nd": "cc-by-nd",
    "cc by sa": "cc-by-sa",
    "eclipse public license": "epl",
    "isc license": "isc",
    "lesser general public license": "lgpl",
    "mozilla public license": "mpl",
    "public domain": "public-domain",
}
TAG = "spdx license identifier"
# How freely a text under a licence may be used: 1 with attribution at most, 0 not at all.
OPENNESS = {
    "mit": 1.0, "apache": 1.0, "bsd": 1.0, "isc": 1.0, "cc-by": 1.0, "public-domain": 1.0, "unlicense": 1.0, "cc0": 1.0,
    "mpl": 0.7, "epl": 0.7, "lgpl": 0.6, "cc-by-sa": 0.6, "gpl": 0.4, "agpl": 0.3,
    "cc-by-nd": 0.2, "cc-by-nc": 0.2, "all-rights-reserved": 0.0,
}
UNKNOWN = 0.5

_TAG_LINE = re.compile(rb"SPDX-License-Identifier[ \t]*:[ \t]*([^\r\n]*)", re.IGNORECASE)
_TOKEN = re.compile(r"[()]|[A-Za-z0-9][A-Za-z0-9.+:-]*")
_NEXT_TOKEN = re.compile(rf"\s*({_TOKEN.pattern})")
_PRECEDENCE = {"or": 1, "and": 2, "with": 3}
# Letters and digits stay (A-Z as a-z), every other ASCII byte becomes a space; bytes of other characters stay.
_WORD_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256)
)


def to_postfix(expression: str) -> list[str]:
    """A licence expression in postfix order, lower-cased; ValueError when it is malformed."""
    output: list[str] = []
    waiting: list[str] = []
    operand_next = True
    for token in (t.lower() for t in _TOKEN.findall(expression)):
        if token in _PRECEDENCE:
            if operand_next:
                raise ValueError(f"operator without a left side in {expression!r}")
            while waiting and _PRECEDENCE.get(waiting[-1], 0) >= _PRECEDENCE[token]:
                output.append(waiting.pop())
            waiting.append(token)
            operand_next = True
        elif token == ")":
            if operand_next:
                raise ValueError(f"nothing before ) in {expression!r}")
            while waiting and waiting[-1] != "(":
                output.append(waiting.pop())
            if not waiting:
                raise ValueError(f"unopened ) in {expression!r}")
            waiting.pop()
        elif not operand_next:
            raise ValueError(f"two terms without an operator in {expression!r}")
        elif token == "(":
            waiting.append(token)
        else:
            output.append(token)
            operand_next = False
    if operand_next or "(" in waiting:
        raise ValueError(f"unfinished expression {expression!r}")
    return output + waiting[::-1]


def leading_expression(line: str) -> str:
    """The longest valid licence expression that ``line`` starts with; what follows it is a remark.

    The whole line if it starts with none, or if an operator behind the
    expression lacks its right side: such tags are malformed.
    """
    depth, operand_next, at, valid = 0, True, 0, 0
    while token := _NEXT_TOKEN.match(line, at):
        word = token[1].lower()
        if word in _PRECEDENCE or word == ")":
            if operand_next or word == ")" and not depth:
                break
            depth, operand_next = depth - (word == ")"), word != ")"
        elif not operand_next:
            break
        else:
            depth, operand_next = depth + (word == "("), word == "("
        at = token.end()
        if not depth and not operand_next:
            valid = at
    return line if operand_next or not valid else line[:valid].strip()


def openness(licence: str) -> float:
    """The openness of an identifier by its longest known family name: ``gpl-2.0-only`` counts as ``gpl``."""
    family = max((k for k in OPENNESS if licence == k or licence.startswith((f"{k}-", f"{k}0"))), key=len, default=None)
    return OPENNESS[family] if family else UNKNOWN


def evaluate(expression: str) -> tuple[set[str], float]:
    """The licences an expression names, and its openness.

    A choice (or) is as open as its most open side, a combination (and) as its
    least open one; an exception (with) lifts its licence half way to fully open.
    """
    names: set[str] = set()
    stack: list[tuple[str, float]] = []
    for token in to_postfix(expression):
        if token in _PRECEDENCE:
            (right, b), (left, a) = stack.pop(), stack.pop()
            if token == "with":
                names.discard(right)
                stack.append((left, (1 + a) / 2))
            else:
                stack.append((left, max(a, b) if token == "or" else min(a, b)))
        else:
            names.add(token)
            stack.append((token, openness(token)))
    return names, stack[0][1]


@dataclass
class Findings:
    """What one text holds; word positions count from 0."""

    n_words: int
    base: list[tuple[int, str]] = field(default_factory=list)
    labels: set[str] = field(default_factory=set)
    expressions: list[str] = field(default_factory=list)
    score: float = UNKNOWN


def automaton() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for phrase, label in [*BASE_PHRASES.items(), *MORE_PHRASES.items(), (TAG, None)]:
        found.add_word(f" {phrase} ", (len(phrase) + 2, phrase, label))
    found.make_automaton()
    return found


def scan(text: bytes, phrases: ahocorasick.Automaton) -> Findings:
    """All notices and expressions of one text.  Malformed expressions are kept as text and add no label."""
    words = text.translate(_WORD_BYTES).split()
    line = b" " + b" ".join(words) + b" "
    found, scores, tagged, at, before = Findings(len(words)), [], False, 0, 0
    places = [(end - size + 1, phrase, label) for end, (size, phrase, label) in phrases.iter(line.decode("latin-1"))]
    for start, phrase, label in sorted(places, key=lambda p: p[0]):
        before, at = before + line.count(b" ", at, start), start
        if label is None:
            tagged = True
            continue
        if phrase in BASE_PHRASES:
            found.base.append((before, label))
        found.labels.add(label)
        scores.append(OPENNESS[label])
    if tagged:
        for match in _TAG_LINE.finditer(text):
            expression = leading_expression(match[1].decode("utf-8", "replace").strip())
            found.expressions.append(expression)
            try:
                names, score = evaluate(expression)
            except ValueError:
                continue
            found.labels |= names
            scores.append(score)
    if scores:
        found.score = min(scores)
    return found


def scan_licenses(docs: DataFrame, text: str = "text", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Scan whole texts for licence notices; one row per input row.

    ``n_base`` counts the places of the base phrases, ``first_word`` and
    ``last_word`` are their first and last start (null without any).  ``score``
    is the openness of the strictest notice, 0.5 where a text has none.  Null
    and empty texts have no words and no labels; repeated rows are repeated.
    """

    def function():
        phrases = automaton()

        def compute(texts: list) -> dict:
            found = [scan(t or b"", phrases) for t in texts]
            return {
                "n_words": [f.n_words for f in found],
                "n_base": [len(f.base) for f in found],
                "first_word": [f.base[0][0] if f.base else None for f in found],
                "last_word": [f.base[-1][0] if f.base else None for f in found],
                "base_labels": [",".join(sorted({x for _, x in f.base})) for f in found],
                "labels": [",".join(sorted(f.labels)) for f in found],
                "expressions": [f.expressions for f in found],
                "score": [f.score for f in found],
            }

        return compute

    return map_texts(
        docs, [*keep], text, function,
        "n_words long, n_base long, first_word long, last_word long, base_labels string, labels string,"
        " expressions array<string>, score double",
    )


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices of every document."""
    return scan_licenses(read_table(spark, data_dir, "documents"))
