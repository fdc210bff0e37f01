"""Stretches of text in which a sequence of words repeats itself.

A run is a stretch with a smallest period that no neighbouring word extends.
Its start is found at Lyndon words: for each place, the longest Lyndon word
that begins there, in the order of words and in the reverse order, is a root
of the run around it, if there is one.  Suffix trees of the text and of its
reversal tell how far two places agree to the right and to the left, and so
how far a root repeats.

Trees are built only for stretches covered by passages of ``PASSAGE`` words
that occur twice in the text.  A run of ``LEAST`` words or more lies in such a
stretch as a whole, so none is lost, and most texts need no tree.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dunlin.llm.words import slices

#: Words of the shortest run, and half as many for the passages that every such run repeats.
LEAST = 12
PASSAGE = LEAST // 2

RUNS = "array<struct<start:long,length:long,period:long>>"
_draw = np.random.default_rng(13)
_FACTORS = _draw.integers(0, 2**63, PASSAGE, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


class SuffixTree:
    """Ukkonen's suffix tree of a list of codes from 0, with an end that comes before all codes."""

    def __init__(self, codes: list[int]):
        self.codes = codes = [*codes, -1]
        self.begin, self.stop, self.edges = begin, stop, edges = [0], [0], [{}]
        link = [0]
        size, node, edge, along, waiting = len(codes), 0, 0, 0, 0
        for at, code in enumerate(codes):
            waiting += 1
            unlinked = 0
            while waiting:
                if not along:
                    edge = at
                child = edges[node].get(codes[edge])
                if child is None:
                    edges[node][codes[edge]] = len(begin)
                    inner = node
                else:
                    width = min(stop[child], at + 1) - begin[child]
                    if along >= width:
                        node, edge, along = child, edge + width, along - width
                        continue
                    if codes[begin[child] + along] == code:
                        along += 1
                        if unlinked:
                            link[unlinked] = node
                        break
                    inner = len(begin)
                    edges[node][codes[edge]] = inner
                    begin.append(begin[child])
                    stop.append(begin[child] + along)
                    link.append(0)
                    begin[child] += along
                    edges.append({codes[begin[child]]: child, code: inner + 1})
                begin.append(at)
                stop.append(size)
                link.append(0)
                edges.append(None)
                if unlinked:
                    link[unlinked] = inner
                unlinked = inner
                waiting -= 1
                if node:
                    node = link[node]
                elif along:
                    along -= 1
                    edge = at - waiting + 1

    def tour(self, downwards: bool = False) -> tuple[np.ndarray, np.ndarray]:
        """Places of the suffixes in order, or in that of reversed codes, and the depth passed on the way to each.

        This is the Euler tour without the nodes that no question needs: between
        two neighbouring leaves the tour turns at their lowest common ancestor.
        """
        places, turns = [], []
        begin, stop, edges = self.begin, self.stop, self.edges
        ahead = [(0, 0, 0)]
        while ahead:
            node, depth, turn = ahead.pop()
            out = edges[node]
            if out is None:
                places.append(begin[node] - depth)
                turns.append(turn)
                continue
            depth += stop[node] - begin[node]
            codes = sorted(out, reverse=not downwards)
            if downwards and codes[0] < 0:
                codes.append(codes.pop(0))  # the end comes first in both orders
            first = codes.pop()
            ahead += [(out[c], depth, depth) for c in codes]
            ahead.append((out[first], depth, turn))
        return np.array(places), np.array(turns, np.int32)


class Agreement:
    """How far two suffixes agree, each answer in constant time: the least depth of the tour between them."""

    def __init__(self, places: np.ndarray, turns: np.ndarray):
        self.rank = np.empty(len(places), np.int64)
        self.rank[places] = np.arange(len(places))
        self.least = [turns]
        while 2 ** len(self.least) <= len(turns):
            half = 2 ** (len(self.least) - 1)
            self.least.append(np.minimum(self.least[-1][:-half], self.least[-1][half:]))

    def __call__(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        low = np.minimum(self.rank[a], self.rank[b]) + 1
        high = np.maximum(self.rank[a], self.rank[b]) + 1
        level = np.frexp(high - low)[1] - 1
        found = np.empty(len(a), np.int64)
        for k in np.unique(level):
            some = level == k
            found[some] = np.minimum(self.least[k][low[some]], self.least[k][high[some] - 2**k])
        return found


def _next_smaller(rank: list[int]) -> np.ndarray:
    """For each place but the last the next one whose suffix comes before; the last, the end, comes before all."""
    after, found = [len(rank) - 1], np.empty(len(rank) - 1, np.int64)
    for at in range(len(rank) - 2, -1, -1):
        while rank[after[-1]] > rank[at]:
            after.pop()
        found[at] = after[-1]
        after.append(at)
    return found


def runs_of(codes: np.ndarray, least: int = LEAST) -> np.ndarray:
    """Rows ``start``, ``length`` and ``period`` of all runs of ``least`` codes or more, in order."""
    n = len(codes)
    tree = SuffixTree(codes.tolist())
    right = Agreement(*tree.tour())
    left = Agreement(*SuffixTree(codes[::-1].tolist()).tour())
    found = []
    for rank in (right.rank, np.argsort(tree.tour(downwards=True)[0])):
        start = np.arange(n)
        again = _next_smaller(rank.tolist())
        period = again - start
        # A root that runs into the end of the text can't repeat after it.
        end = again + right(start, again)
        begin = start - left(n - start, n - again)
        whole = end - begin >= np.maximum(2 * period, least)
        found.append(np.stack((begin, end - begin, period), axis=1)[whole])
    return np.unique(np.concatenate(found)[:, [0, 2, 1]], axis=0)[:, [0, 2, 1]]


def _repeated_stretches(codes: np.ndarray) -> list[tuple[int, int]]:
    """Stretches, as start and end, covered by passages that occur more than once."""
    n = len(codes) - PASSAGE + 1
    if n < 2:
        return []
    keys = sum(codes[k : k + n].astype(np.uint64) * _FACTORS[k] for k in range(PASSAGE))
    _, which, times = np.unique(keys, return_inverse=True, return_counts=True)
    at = np.flatnonzero(times[which] > 1)
    if not len(at):
        return []
    cut = np.flatnonzero(np.diff(at) > PASSAGE) + 1
    return [(int(some[0]), int(some[-1]) + PASSAGE) for some in np.split(at, cut)]


def runs_of_words(words: list[bytes]) -> np.ndarray:
    """Runs of ``LEAST`` words or more, as ``runs_of`` returns them."""
    seen: dict[bytes, int] = {}
    codes = np.array([seen.setdefault(w, len(seen)) for w in words], np.int64)
    found = [np.empty((0, 3), np.int64)]
    for start, end in _repeated_stretches(codes):
        if end - start >= LEAST:
            found.append(runs_of(codes[start:end]) + np.array([start, 0, 0]))
    return np.concatenate(found)


def once_only(words: list[bytes], runs: np.ndarray) -> list[bytes]:
    """``words`` without those that repeat the first period of a run."""
    change = np.zeros(len(words) + 1, np.int64)
    np.add.at(change, runs[:, 0] + runs[:, 2], 1)
    np.add.at(change, runs[:, 0] + runs[:, 1], -1)
    return [words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0)]


def find_runs(docs: DataFrame, text: str = "text", doc: str = "doc_id") -> DataFrame:
    """Runs of words in every text, and the text with each repetition taken once.

    A word is a run of characters other than blanks from tab to carriage
    return and space; case matters.  Returns ``doc_id``, ``runs``, an array of
    ``start`` (number of the first word, from 0), ``length`` and ``period`` in
    words, ordered by start and period, and ``collapsed``, the kept words
    joined by one space.  Null texts and texts without words have no runs and
    collapse to an empty text.  Each row is judged by its text alone, so
    repeated rows and null ids come back alike.
    """

    def judge(batches):
        for rows in (part for batch in batches for part in slices(batch, "text")):
            runs, kept = [], []
            for t in rows["text"]:
                words = (t or "").encode("utf-8", "surrogatepass").split()
                found = runs_of_words(words)
                runs.append([{"start": s, "length": n, "period": p} for s, n, p in found.tolist()])
                kept.append(b" ".join(once_only(words, found) if len(found) else words).decode("utf-8", "replace"))
            yield pd.DataFrame({"doc_id": rows["doc_id"], "runs": runs, "collapsed": kept})

    kind = docs.schema[doc].dataType.simpleString()
    slim = docs.select(F.col(doc).alias("doc_id"), F.col(text).alias("text"))
    return slim.mapInPandas(judge, f"doc_id {kind}, runs {RUNS}, collapsed string")


def summarise_runs(found: DataFrame) -> DataFrame:
    """One row per text of ``find_runs``: how many runs, the longest of them, and digests of all runs and of the collapsed text.

    Of runs of equal length the one that starts first counts, then the one
    with the smallest period; a text without runs has nulls there.
    """
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"].cast("string"), r["length"].cast("string"), r["period"].cast("string")), F.lit("\n")))
    length, period = longest["length"], -longest["period"]
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-longest["start"]).alias("start"), length.alias("length"), period.alias("period"),
        (length * 1000).alias("_milli"), F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"),
    ).select("doc_id", "n_runs", "start", "length", "period", F.expr("_milli div period").alias("exponent_milli"), "runs_sha256", "collapsed_sha256")
