"""Language identification by cross-parsing.

A suffix automaton of sample text per language accepts exactly the strings
that occur in that text.  A document is parsed against each automaton into
the longest matches found one after another; the fewer phrases a language
needs, the closer its text is to the document's.
"""

from __future__ import annotations

from collections import Counter
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dunlin.session import cut_lineage, read_table

#: Bound of the labelled sample: rows a language gives about, and characters taken of each.
SAMPLE_ROWS = 200
SAMPLE_CHARS = 250
#: Letters with a code of their own: the most frequent of the sample.
LETTERS = 60
#: Characters of a document parsed in one lane; a phrase ends where its lane does.
LANE = 256
LANES_AT_ONCE = 16384
#: A text is in no known language if it needs so many times the phrases per letter that are usual for its language, and some more.
FAR, MORE = 1.75, 4

GAP, OTHER, PAD = 0, LETTERS + 1, LETTERS + 2
CODES = LETTERS + 3


def language_samples(labelled: DataFrame, text: str = "text", lang: str = "lang", doc: str = "doc_id", seed: int = 5) -> list[tuple[str, str]]:
    """A bounded sample of text for each label, as ``(language, text)`` in order of language.

    Rows are chosen by a hash of the id at a rate that gives each language
    about ``SAMPLE_ROWS`` of them, and each gives a run of ``SAMPLE_CHARS``
    characters from a place that the hash picks.
    """
    rows = labelled.where(F.col(text).isNotNull() & F.col(lang).isNotNull()).withColumn("h", F.xxhash64(F.col(doc), F.lit(seed)))
    start = 1 + F.pmod(F.col("h"), F.greatest(F.length(text) - SAMPLE_CHARS, F.lit(1)))
    rows = rows.select(F.col(lang).alias("lang"), "h", F.substr(F.col(text), start.cast("int"), F.lit(SAMPLE_CHARS)).alias("run"))
    rate = F.lit(float(SAMPLE_ROWS)) / F.col("count")
    counts = rows.groupBy("lang").count()
    runs = rows.join(counts, "lang").where(F.shiftrightunsigned("h", 11) / F.lit(float(2**53)) < rate).collect()
    samples: dict[str, list] = {}
    for r in sorted(runs, key=lambda r: (r["lang"], r["h"], r["run"])):
        samples.setdefault(r["lang"], []).append(r["run"])
    return [(name, " ".join(runs)) for name, runs in samples.items()]


def _suffix_automaton(codes: list[int]) -> np.ndarray:
    """Transitions of the suffix automaton of ``codes``, state by code; -1 where no transition is."""
    steps: list[dict[int, int]] = [{}]
    link, length, last = [-1], [0], 0
    for c in codes:
        new, p = len(steps), last
        steps.append({})
        length.append(length[last] + 1)
        link.append(0)
        while p >= 0 and c not in steps[p]:
            steps[p][c] = new
            p = link[p]
        if p >= 0:
            q = steps[p][c]
            if length[q] == length[p] + 1:
                link[new] = q
            else:
                copy = len(steps)
                steps.append(dict(steps[q]))
                length.append(length[p] + 1)
                link.append(link[q])
                while p >= 0 and steps[p].get(c) == q:
                    steps[p][c] = copy
                    p = link[p]
                link[q] = link[new] = copy
        last = new
    table = np.full((len(steps), CODES), -1, np.int32)
    for state, out in enumerate(steps):
        table[state, list(out)] = list(out.values())
    table[:, PAD] = 0
    return table


class CrossParser:
    """Automata of all languages, and the parse of texts against them."""

    def __init__(self, samples: tuple[tuple[str, str], ...]):
        seen = Counter(c for _, text in samples for c in text.lower() if c.isalpha() and c < "￿")
        self.code = np.full(0x10000, GAP, np.uint8)
        self.code[[i for i in range(0x10000) if chr(i).isalpha()]] = OTHER
        for k, (c, _) in enumerate(sorted(seen.items(), key=lambda x: (-x[1], x[0]))[:LETTERS], 1):
            self.code[ord(c)] = k
        self.languages = [name for name, _ in samples]
        coded = [self.coded(text) for _, text in samples]
        self.tables = [_suffix_automaton(c.tolist()) for c in coded]
        # A phrase names a place in the sample or a letter; that takes more bits the longer the sample is.
        bits = np.log2([len(c) + CODES for c in coded])
        self.weights = bits / bits.max(initial=1)

    def coded(self, text: str) -> np.ndarray:
        """Letter codes of a text, with one gap for each run of other characters."""
        points = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), np.uint32)
        codes = self.code[np.minimum(points, 0xFFFF)]
        return codes[(codes != GAP) | (np.concatenate(([OTHER], codes[:-1])) != GAP)]

    def phrases(self, lanes: np.ndarray) -> np.ndarray:
        """Phrases that each lane of codes needs, by language."""
        columns = np.ascontiguousarray(lanes.T).astype(np.intp)
        found = np.empty((len(self.tables), lanes.shape[0]))
        for k, table in enumerate(self.tables):
            flat, root = table.ravel(), np.maximum(table[0], 0)
            state = np.zeros(lanes.shape[0], np.intp)
            started = np.zeros(lanes.shape[0], np.int64)
            for c in columns:
                step = flat[state * CODES + c]
                miss = step < 0
                # A letter that no sample text holds leads back to the start, and is a phrase by itself.
                started += (miss | (state == 0)) & (c != PAD)
                state = np.where(miss, root[c], step).astype(np.intp)
            found[k] = started
        return found

    def parse(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Phrases that each text needs, by language, and the count of its letter codes."""
        coded = [self.coded(t) for t in texts]
        counts = np.array([-(-len(c) // LANE) for c in coded])
        total = np.zeros((len(self.tables), len(texts)))
        at = 0
        while at < len(texts):
            upto = max(at + 1, int(np.searchsorted(np.cumsum(counts[at:]), LANES_AT_ONCE, "right")) + at)
            lanes = np.full((int(counts[at:upto].sum()), LANE), PAD, np.uint8)
            owner = np.repeat(np.arange(at, upto), counts[at:upto])
            flat, first = lanes.ravel(), 0
            for c, n in zip(coded[at:upto], counts[at:upto]):
                flat[first * LANE : first * LANE + len(c)] = c
                first += int(n)
            for part in range(0, len(lanes), LANES_AT_ONCE):
                some = slice(part, part + LANES_AT_ONCE)
                found = self.phrases(lanes[some])
                for k in range(len(self.tables)):
                    total[k] += np.bincount(owner[some], found[k], len(texts))
            at = upto
        return total, np.array([len(c) for c in coded])


@lru_cache(maxsize=1)
def _parser(samples: tuple[tuple[str, str], ...]) -> CrossParser:
    """Built once in a Python worker and used for all of its tasks."""
    return CrossParser(samples)


def identify_languages(docs: DataFrame, samples: list[tuple[str, str]], text: str = "text", doc: str = "doc_id") -> DataFrame:
    """Language of every text: ``doc_id``, ``lang_pred``, ``score``, ``phrases``, the count of the winner, and ``letters``, with gaps.

    The language that needs the fewest phrases wins, the first in code-point
    order among equals.  Phrases are weighted by the bits that one takes, so that
    a language with a short sample is judged like the others.  ``score`` is its weight among all languages when each
    phrase more than the fewest divides a language's weight by e.  Null texts,
    texts without a letter, and all texts if nothing was learned, get ``und``
    with score 0.  Each row is judged by its text alone, so repeated rows and
    null ids come back alike.
    """
    known = docs.sparkSession.sparkContext.broadcast(tuple(samples))

    def judge(batches):
        for rows in batches:
            lettered = [bool(t) and any(map(str.isalpha, t)) for t in rows["text"]]
            name, score, fewest = np.full(len(rows), "und", object), np.zeros(len(rows)), np.full(len(rows), None, object)
            letters = np.zeros(len(rows), np.int64)
            at = np.flatnonzero(lettered)
            if len(at) and known.value:
                parser = _parser(known.value)
                counted, letters[at] = parser.parse(rows["text"].iloc[at].tolist())
                needed = counted * parser.weights[:, None]
                best = needed.argmin(axis=0)
                least = needed.min(axis=0)
                name[at] = np.array(parser.languages, object)[best]
                score[at] = 1 / np.exp(least - needed).sum(axis=0)
                fewest[at] = counted[best, np.arange(len(at))].astype(int)
            yield pd.DataFrame({"doc_id": rows["doc_id"], "lang_pred": name, "score": score, "phrases": pd.array(fewest, "Int64"), "letters": letters})

    kind = docs.schema[doc].dataType.simpleString()
    return docs.select(F.col(doc).alias("doc_id"), F.col(text).alias("text")).mapInPandas(
        judge, f"doc_id {kind}, lang_pred string, score double, phrases long, letters long"
    )


def fold(doc_id: Column, folds: int) -> Column:
    """Fold of a row by the CRC-32 of its id as text."""
    return F.pmod(F.crc32(doc_id.cast("string").cast("binary")), F.lit(folds))


def texts_in_no_language(docs: DataFrame) -> DataFrame:
    """Ids of documents without a letter, and of those far from every language in the column ``lang``.

    One fold of five of the labelled documents, from which nothing is learned,
    shows how many phrases per letter are usual for a language.  Languages
    without such documents reject nothing.
    """
    held_out = fold(F.col("doc_id"), 5) == 0
    found = cut_lineage(identify_languages(docs, language_samples(docs.where(~held_out))))
    labels = docs.where(held_out & F.col("lang").isNotNull()).select("doc_id", F.col("lang").alias("lang_pred")).distinct()
    rate = F.percentile_approx(F.col("phrases") / F.col("letters"), 0.5)
    usual = found.where(held_out & (F.col("letters") > 0)).join(labels, ["doc_id", "lang_pred"]).groupBy("lang_pred").agg(rate.alias("usual"))
    far = F.col("phrases") > FAR * F.col("usual") * F.col("letters") + MORE
    return found.join(F.broadcast(usual), "lang_pred", "left").where((F.col("lang_pred") == "und") | far).select("doc_id")


def document_languages(spark, data_dir: str) -> DataFrame:
    """Predicted language of every document, learned from four folds of five of the labelled ones."""
    docs = read_table(spark, data_dir, "documents")
    samples = language_samples(docs.where(fold(F.col("doc_id"), 5) != 0))
    held_out = F.coalesce(fold(F.col("doc_id"), 5) == 0, F.lit(False))
    return identify_languages(docs, samples).select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "phrases")
