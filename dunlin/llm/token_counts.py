"""Token counts of the sections of documents.

A document is encoded once, as a whole, since tokens of its parts encoded
alone would differ at every boundary.  Each token's span is then joined to the
sections by position, and a token that crosses a boundary is given out by a
stated rule.
"""

from __future__ import annotations

import base64
import os
import re

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dunlin.llm.words import slices
from dunlin.session import read_table

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RULES = ("first", "last", "share")
#: White space as the pattern above means it, in runs that are too long for the tokenizer's own search.
LONG_BLANK = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{100000,}")
#: Blanks of such a run that are encoded together.
BLANKS = 50_000


def read_ranks(path: str | None = None) -> dict[bytes, int]:
    """Tokens and ranks of a byte-pair vocabulary, one base64 token and its rank a line."""
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}


def encoded(text: str, encoding) -> list[int]:
    """Tokens of ``text``, of which a very long run of blanks is encoded in pieces.

    The pattern makes one piece of such a run but for its last blank, which
    goes to what follows.  Here that piece is cut every few thousand blanks.
    """
    tokens, at = [], 0
    for run in LONG_BLANK.finditer(text):
        tokens += encoding.encode_ordinary(text[at : run.start()])
        at = run.end() - (run.end() < len(text))
        for cut in range(run.start(), at, BLANKS):
            tokens += encoding.encode_ordinary(text[cut : min(cut + BLANKS, at)])
    return tokens + encoding.encode_ordinary(text[at:])


def section_counts(text: str, starts: np.ndarray, ends: np.ndarray, encoding, widths: np.ndarray, rule: str) -> np.ndarray:
    """Tokens of ``text`` that fall to each span of characters.

    The rule places a token that crosses a boundary: with ``first`` where its
    first byte lies, with ``last`` where its last byte lies, and with
    ``share`` in proportion to its bytes on each side.
    """
    tokens = np.array(encoded(text, encoding), np.int64)
    edges = np.concatenate(([0], np.cumsum(widths[tokens])))
    raw = np.frombuffer(text.encode("utf-8", "replace"), np.uint8)
    at_char = np.append(np.flatnonzero((raw & 0xC0) != 0x80), len(raw))
    begin, end = (at_char[np.clip(x, 0, len(at_char) - 1)] for x in (starts, ends))
    if rule == "share":
        place = np.arange(len(edges))
        return np.interp(end, edges, place) - np.interp(begin, edges, place)
    marks = edges[:-1] if rule == "first" else edges[1:] - 1
    return (np.searchsorted(marks, end) - np.searchsorted(marks, begin)).astype(float)


def count_section_tokens(
    docs: DataFrame, ranks: dict[bytes, int], rule: str = "first", text: str = "text", doc: str = "doc_id", sections: str | None = None
) -> DataFrame:
    """Tokens of each section of each document.

    ``sections`` names a column with an array of ``start`` and ``end``, in
    characters, end exclusive; sections may leave gaps or overlap, and what
    lies outside the text counts for nothing.  Without it, the lines of the
    text are its sections, each with its line feed, and their counts add up to
    the document's.  Returns ``doc_id``, ``section`` (from 0), ``start``,
    ``end``, ``n_tokens`` and ``doc_tokens``.

    An empty or null text has one section without tokens, or those listed; a
    null list has none.  Repeated rows are each counted.
    """
    if rule not in RULES:
        raise ValueError(f"rule must be one of {RULES}, not {rule!r}")
    known = docs.sparkSession.sparkContext.broadcast(ranks)
    kind = docs.schema[doc].dataType.simpleString()
    spans = F.col(sections) if sections else F.lit(None)
    spans = F.transform(spans.cast("array<struct<start:int,end:int>>"), lambda x: F.array(x["start"], x["end"]))

    def count(batches):
        import tiktoken

        encoding = tiktoken.Encoding("sections", pat_str=SPLIT, mergeable_ranks=known.value, special_tokens={})
        widths = np.zeros(max(known.value.values()) + 1, np.int64)
        for token, rank in known.value.items():
            widths[rank] = len(token)
        for rows in (part for batch in batches for part in slices(batch, "text")):
            found = []
            for doc_id, t, listed in zip(rows["doc_id"], rows["text"], rows["spans"]):
                t = t or ""
                if sections is None:
                    ends = np.cumsum([len(line) + 1 for line in t.split("\n")])
                    starts, ends = np.concatenate(([0], ends[:-1])), np.minimum(ends, len(t))
                else:
                    pairs = np.array([list(x) for x in listed] if listed is not None else [], np.int64).reshape(-1, 2)
                    starts, ends = pairs[:, 0], np.maximum(pairs[:, 0], pairs[:, 1])
                whole = (np.array([0]), np.array([len(t)]))
                both = section_counts(t, np.concatenate((starts, whole[0])), np.concatenate((ends, whole[1])), encoding, widths, rule)
                found.append(pd.DataFrame({
                    "doc_id": [doc_id] * len(starts), "section": np.arange(len(starts)), "start": starts, "end": ends,
                    "n_tokens": both[:-1], "doc_tokens": int(round(both[-1])),
                }))
            yield pd.concat(found)

    slim = docs.select(F.col(doc).alias("doc_id"), F.col(text).alias("text"), spans.alias("spans"))
    return slim.mapInPandas(count, f"doc_id {kind}, section long, start long, end long, n_tokens double, doc_tokens long")


def document_line_tokens(spark, data_dir: str) -> DataFrame:
    """Tokens of every line of every document."""
    return count_section_tokens(read_table(spark, data_dir, "documents"), read_ranks())
