"""Search of a training corpus for the test items of a benchmark.

The test items are indexed, not the corpus: every passage of the corpus is a
BM25 query against the inverted index of items.  As in WAND, an item can only
reach the threshold if the passage holds some of its weighty terms, so
frequent words alone never start a search; as in its block-max form, blocks of
items whose best possible score stays under the threshold are skipped.  Items
found are then checked for overlap of their question and their answer.
"""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dunlin.llm.words import slices
from dunlin.session import read_table

TERM = re.compile(r"\w+")
K1, B = 1.2, 0.75
#: Items in a block of the index.
BLOCK = 8
#: Items of one broadcast index; larger benchmarks are searched index after index.
ITEMS_PER_INDEX = 20_000
#: Share of an item's score that its least weighty terms may hold without starting a search.
LIGHT = 0.35


def terms(text: str | None) -> list[str]:
    return TERM.findall((text or "").lower())


def question_and_answer(text: str | None) -> tuple[list[str], list[str]]:
    """Terms of an item's question and answer.

    The question ends at the last question mark that has text after it; in an
    item without one, the first half of the terms is the question.
    """
    head, mark, tail = (text or "").rpartition("?")
    if mark and terms(head) and terms(tail):
        return terms(head), terms(tail)
    all_terms = terms(text)
    middle = (len(all_terms) + 1) // 2
    return all_terms[:middle], all_terms[middle:]


def _runs(words: list[str], n: int = 5) -> set[tuple[str, ...]]:
    n = min(n, len(words))
    return {tuple(words[i : i + n]) for i in range(len(words) - n + 1)} if n else set()


def _segments(owner: np.ndarray, first: np.ndarray, count: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand runs ``first[i] : first[i] + count[i]``: the owner of each entry, and its place."""
    inside = np.arange(int(count.sum())) - np.repeat(np.cumsum(count) - count, count)
    return np.repeat(owner, count), np.repeat(first, count) + inside


class ItemIndex:
    """Inverted index of test items with impacts as shares of the item's own full score."""

    def __init__(self, items: list[tuple]):
        self.items = [(key, text) for key, text in items if terms(text)]
        bags = [Counter(terms(text)) for _, text in self.items]
        lengths = np.array([sum(bag.values()) for bag in bags], float)
        self.longest = int(lengths.max(initial=1))
        held = Counter(t for bag in bags for t in bag)
        self.term = {t: i for i, t in enumerate(sorted(held))}
        rarity = {t: np.log1p((len(bags) - n + 0.5) / (n + 0.5)) for t, n in held.items()}
        postings, light = [], []
        for item, bag in enumerate(bags):
            norm = K1 * (1 - B + B * lengths[item] / lengths.mean())
            scores = {t: rarity[t] * n * (K1 + 1) / (n + norm) for t, n in bag.items()}
            full, below = sum(scores.values()), 0.0
            for t, x in sorted(scores.items(), key=lambda y: (y[1], y[0])):
                heavy = below + x / full > LIGHT
                below += 0 if heavy else x / full
                postings.append((self.term[t], item, x / full, heavy))
            light.append(below)
        postings.sort()
        self.item = np.array([p[1] for p in postings], np.int64)
        self.impact = np.array([p[2] for p in postings])
        term = np.array([p[0] for p in postings], np.int64)
        heavy = np.array([p[3] for p in postings], bool)
        self.first = np.searchsorted(term, np.arange(len(self.term) + 1))
        # Blocks of a term's heavy postings, each with the largest impact in it.
        blocks = pd.DataFrame({"term": term[heavy], "block": self.item[heavy] // BLOCK, "top": self.impact[heavy]})
        blocks = blocks.groupby(["term", "block"], sort=True)["top"].max().reset_index()
        self.block, self.top = blocks["block"].to_numpy(np.int64), blocks["top"].to_numpy()
        self.block_first = np.searchsorted(blocks["term"], np.arange(len(self.term) + 1))
        self.n_blocks = len(self.items) // BLOCK + 1
        self.light = np.zeros(self.n_blocks)
        np.maximum.at(self.light, np.arange(len(light)) // BLOCK, light)
        self.parts = [tuple(_runs(part) for part in question_and_answer(text)) for _, text in self.items]

    def search(self, passages: np.ndarray, term: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Passages, items and scores at the threshold or over it.

        ``passages`` and ``term`` list the terms of each passage.
        """
        none = np.empty(0, np.int64)
        starts = (self.block_first[term + 1] > self.block_first[term])
        pairs = np.unique(passages[starts] * len(self.term) + term[starts])
        p, t = np.divmod(pairs, max(len(self.term), 1))
        p, at = _segments(p, self.block_first[t], self.block_first[t + 1] - self.block_first[t])
        keys, which = np.unique(p * self.n_blocks + self.block[at], return_inverse=True)
        bound = np.bincount(which, self.top[at], len(keys)) + self.light[keys % self.n_blocks]
        opened = keys[bound >= threshold - 1e-9]
        if not len(opened):
            return none, none, np.empty(0)
        alive = np.isin(passages, opened // self.n_blocks)
        pairs = np.unique(passages[alive] * len(self.term) + term[alive])
        p, t = np.divmod(pairs, len(self.term))
        p, at = _segments(p, self.first[t], self.first[t + 1] - self.first[t])
        item, impact = self.item[at], self.impact[at]
        inside = np.isin(p * self.n_blocks + item // BLOCK, opened)
        keys, which = np.unique(p[inside] * len(self.items) + item[inside], return_inverse=True)
        score = np.bincount(which, impact[inside], len(keys))
        hit = score >= threshold - 1e-9
        return *np.divmod(keys[hit], len(self.items)), score[hit]

    def overlaps(self, item: int, passage: list[str]) -> tuple[float, float, float]:
        """Shares of the item's, the question's and the answer's five-word runs that the passage holds."""
        found = [0, 0]
        for k, part in enumerate(self.parts[item]):
            by_length = {len(run) for run in part}
            held = set().union(*(_runs(passage, n) for n in by_length))
            found[k] = len(part & held)
        sizes = [len(part) for part in self.parts[item]]
        share = [f / n if n else 1.0 for f, n in zip(found, sizes)]
        return sum(found) / sum(sizes), share[0], share[1]


def find_items(
    docs: DataFrame, items: DataFrame, threshold: float = 0.5, overlap: float = 0.8, part_overlap: float = 0.5,
    text: str = "text", doc: str = "doc_id", item: str = "item_id", item_text: str = "text",
) -> DataFrame:
    """Documents that hold test items, one row per document row and item.

    A passage is a run of words twice as long as the longest item, and each
    starts half a passage after the last, so every item lies whole in one.
    Passages that reach ``threshold`` of an item's own BM25 score are checked:
    they must hold ``overlap`` of the item's five-word runs, and
    ``part_overlap`` of its question's and of its answer's.  Returns
    ``doc_id``, ``item_id``, ``score`` (of the best passage), ``overlap``,
    ``question_overlap`` and ``answer_overlap``.

    Case and punctuation don't matter.  Items without words, and null texts on
    either side, are never found.  Repeated items and repeated documents are
    each reported.  Without items the result is empty.
    """
    spark = docs.sparkSession
    kinds = f"doc_id {docs.schema[doc].dataType.simpleString()}, item_id {items.schema[item].dataType.simpleString()}"
    schema = f"{kinds}, score double, overlap double, question_overlap double, answer_overlap double"
    names = [part.split()[0] for part in schema.split(", ")]
    listed = items.select(F.col(item), F.col(item_text)).where(F.col(item_text).isNotNull())
    parts = max(1, -(-listed.count() // ITEMS_PER_INDEX))
    slim = docs.select(F.col(doc).alias("doc_id"), F.col(text).alias("text"))

    def searched(index) -> DataFrame:
        def search(batches):
            known: ItemIndex = index.value
            step = known.longest
            for rows in (part for batch in batches for part in slices(batch, "text")):
                split = [terms(t) for t in rows["text"]]
                # Passages are numbered through the batch; a word lies in the one that starts at its step and the one before.
                spans = np.array([max(1, -(-len(words) // step)) for words in split], np.int64)
                base = np.cumsum(spans) - spans
                get = known.term.get
                ids = np.fromiter((get(w, -1) for words in split for w in words), np.int64)
                lengths = np.array([len(words) for words in split], np.int64)
                place, at = _segments(np.arange(len(split)), np.zeros(len(split), np.int64), lengths)
                own = base[place] + at // step
                second = (ids >= 0) & (at >= step)
                first = ids >= 0
                p, i, score = known.search(np.concatenate((own[first], own[second] - 1)), np.concatenate((ids[first], ids[second])), threshold)
                found = {}
                for passage, which, s in zip(p.tolist(), i.tolist(), score.tolist()):
                    row = int(np.searchsorted(base, passage, "right")) - 1
                    start = (passage - int(base[row])) * step
                    whole, question, answer = known.overlaps(which, split[row][start : start + 2 * step])
                    if whole >= overlap and min(question, answer) >= part_overlap:
                        found[row, which] = max(found.get((row, which), ()), (s, whole, question, answer))
                doc_ids = rows["doc_id"].tolist()
                yield pd.DataFrame([(doc_ids[r], known.items[w][0], *x) for (r, w), x in sorted(found.items())], columns=names)

        return slim.mapInPandas(search, schema)

    result = None
    for part in range(parts):
        some = listed.where(F.pmod(F.xxhash64(item, item_text), F.lit(parts)) == part)
        index = spark.sparkContext.broadcast(ItemIndex([tuple(r) for r in some.sort(item, item_text).collect()]))
        result = searched(index) if result is None else result.unionByName(searched(index))
    return result


def benchmark_leaks(spark, data_dir: str) -> DataFrame:
    """Every benchmark item found in a document."""
    return find_items(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
