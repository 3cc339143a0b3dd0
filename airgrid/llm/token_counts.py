"""Token counts per section, from one encoding of the whole document.

Encoding sections one by one gives other tokens than encoding the document, and
costs more.  Here each document is encoded once; the character span of every token
is matched with the sections' spans, and a token that crosses a border is given to
sections by a stated rule.
"""

from __future__ import annotations

import base64
import functools
import os

import numpy as np
import tiktoken
from pyspark.sql import DataFrame, SparkSession

from airgrid.llm.texts import map_texts, read_table

# How the vocabulary's authors split text before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RULES = ("start", "most", "share")


@functools.lru_cache(maxsize=2)
def _encoding(ranks: bytes) -> tuple[tiktoken.Encoding, np.ndarray]:
    """The encoder of a rank file, and the number of bytes of each token."""
    table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    sizes = np.zeros(max(table.values()) + 1, np.int64)
    for token, rank in table.items():
        sizes[rank] = len(token)
    return tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=table, special_tokens={}), sizes


def token_spans(text: str, ranks: bytes) -> tuple[np.ndarray, np.ndarray]:
    """First and past-the-last character of each token; tokens that split a character both hold it."""
    encoding, sizes = _encoding(ranks)
    raw = np.frombuffer(text.encode(), np.uint8)
    ends = np.cumsum(sizes[np.array(encoding.encode_ordinary(text), np.int64)]) if text else np.empty(0, np.int64)
    starts = np.concatenate(([0], ends[:-1])) if len(ends) else ends
    # Characters begun before each byte.
    begun = np.concatenate(([0], np.cumsum((raw & 0xC0) != 0x80)))
    return begun[np.minimum(starts + 1, len(raw))] - 1, begun[ends]


def attribute(first: np.ndarray, end: np.ndarray, borders: np.ndarray, rule: str = "start") -> np.ndarray:
    """Tokens per section; sections lie between consecutive ``borders`` and cover the text.

    ``start`` gives a crossing token to the section it starts in, ``most`` to the
    one that holds most of its characters (the earlier one of equals), and
    ``share`` divides it in proportion to its characters.
    """
    n = len(borders) - 1
    low = np.searchsorted(borders, first, "right") - 1
    if rule == "start":
        return np.bincount(low, minlength=n).astype(float)[:n]
    high = np.searchsorted(borders, end, "left") - 1
    inside = low == high
    counts = np.bincount(low[inside], minlength=n).astype(float)[:n]
    for a, b, i, j in zip(first[~inside], end[~inside], low[~inside], high[~inside]):
        held = np.minimum(borders[i + 1 : j + 2], b) - np.maximum(borders[i : j + 1], a)
        if rule == "share":
            counts[i : j + 1] += held / (b - a)
        else:
            counts[i + int(np.argmax(held))] += 1
    return counts


def line_borders(text: str) -> np.ndarray:
    """Sections are lines; the line feed belongs to the line that it ends."""
    codes = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    borders = np.concatenate(([0], np.flatnonzero(codes == 10) + 1, [len(codes)]))
    return np.unique(borders) if len(codes) else np.zeros(1, np.int64)


def count_section_tokens(
    docs: DataFrame, vocabulary: str, text: str = "text", keep: tuple[str, ...] = ("doc_id",), rule: str = "start", borders=line_borders
) -> DataFrame:
    """Tokens of each row's whole text and of each of its sections; one row per input row.

    ``vocabulary`` is the path of a rank file that the calling process can read.
    ``borders`` turns a text into the character offsets of its sections.  Section
    counts add up to ``n_tokens``.  Null and empty texts have no tokens and no
    sections.  ``n_crossing`` counts the tokens that lie in more than one section.
    """
    if rule not in RULES:
        raise ValueError(f"rule must be one of {RULES}")
    with open(vocabulary, "rb") as file:
        ranks = docs.sparkSession.sparkContext.broadcast(file.read())

    def function():
        def compute(texts: list) -> dict:
            out = {"n_tokens": [], "n_crossing": [], "section_ends": [], "section_tokens": []}
            for content in texts:
                decoded = (content or b"").decode("utf-8", "replace")
                edges = borders(decoded)
                first, end = token_spans(decoded, ranks.value)
                crossing = np.searchsorted(edges, first, "right") != np.searchsorted(edges, end, "left")
                row = len(first), int(crossing.sum()), edges[1:], attribute(first, end, edges, rule) if len(edges) > 1 else np.empty(0)
                for column, value in zip(out.values(), row):
                    column.append(value)
            return out

        return compute

    return map_texts(docs, [*keep], text, function, "n_tokens long, n_crossing long, section_ends array<long>, section_tokens array<double>")


def section_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every document and of each of its lines, in the vocabulary for many languages that TOKENIZER_DIR holds."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    return count_section_tokens(read_table(spark, data_dir, "documents"), vocabulary)
