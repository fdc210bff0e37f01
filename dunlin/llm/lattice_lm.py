"""Log probability of texts under subword lattices, summed over all segmentations.

A word's probability is the sum over every way to build it of pieces.  The
pieces are those of a fixed subword vocabulary, whose order gives their first
scores, and the words of the training text as pieces of their own.  A forward
recursion in log space sums the subword ways; words start with a mark that
pieces hold only at their start, so a text's lattice falls apart into those of
its words, and each distinct word needs one recursion however often it occurs.

Scores differ by class of text, such as its language.  A text's probability is
summed over the classes too, so no class has to be known to score it.
"""

from __future__ import annotations

import os
from collections import Counter

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dunlin.llm.cross_parsing import fold
from dunlin.llm.words import slices
from dunlin.session import cut_lineage, read_table

START = "▁".encode()
#: Stands for the mark in lattices, where it takes one place; no word holds it.
MARK = b" "
#: Share of probability kept for single bytes, so that every word can be built.
BYTE_SHARE = 1e-3
REFITS = 2
#: Classes with scores of their own: the most frequent; all others share one more.
CLASSES = 7
#: Most of the frequent words whose figures every task holds; figures of the others come by a join.
FREQUENT_WORDS = 150_000
#: Entries of a lattice worked on at once.
CELLS = 1_000_000

_BASE = np.uint64(0x9E3779B97F4A7C15)
_NO_PIECE = -1


def read_pieces(path: str | None = None) -> list[bytes]:
    """Pieces of a subword vocabulary in its order, the frequent first, that can be part of one word."""
    import sentencepiece

    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    ordinary = [i for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
    pieces = [model.id_to_piece(i).encode() for i in sorted(ordinary, key=lambda i: (-model.get_score(i), i))]
    return [p.replace(START, MARK) for p in pieces if START not in p[1:] and p.lower() == p]


class Lattice:
    """Segmentations of words into pieces, scored for each class (``log_share``: piece by class)."""

    def __init__(self, pieces: list[bytes], log_share: np.ndarray):
        self.longest = max(map(len, pieces), default=1)
        self.powers = np.cumprod(np.full(self.longest, _BASE, np.uint64))
        keys = np.array([self._key(p) for p in pieces], np.uint64)
        self.order = np.argsort(keys)
        self.keys = keys[self.order]
        # One more than the pieces: the score of a byte by itself, where no piece is.
        self.scores = np.vstack((log_share, np.full(log_share.shape[1], np.log(BYTE_SHARE / 256))))

    def _key(self, piece: bytes) -> int:
        key = 0
        for b in piece:
            key = (key * int(_BASE) + b + 1) % 2**64
        return key

    def _pieces_at(self, codes: np.ndarray) -> np.ndarray:
        """Piece that ends at each byte of each word with each length; lengths run along the last axis."""
        n, width = codes.shape
        found = np.full((n, width, min(self.longest, width)), _NO_PIECE, np.int32)
        key = np.zeros((n, width), np.uint64)
        for k in range(min(self.longest, width)):
            # The key of a run of k + 1 bytes, from that of its last k and its first byte.
            first = codes[:, : width - k].astype(np.uint64) + np.uint64(1)
            key = key[:, 1:] + first * self.powers[k - 1] if k else first
            at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
            found[:, k:, k] = np.where(self.keys[at] == key, self.order[at], _NO_PIECE)
        single = found[:, :, 0]
        single[single == _NO_PIECE] = len(self.keys)
        return found

    def _groups(self, words: list[bytes]):
        """Groups of words of one length, with the pieces in them."""
        by_length: dict[int, list[int]] = {}
        for i, word in enumerate(words):
            by_length.setdefault(len(word), []).append(i)
        for length, which in by_length.items():
            size = max(1, CELLS // (length * min(length, self.longest)))
            for at in range(0, len(which), size):
                some = np.array(which[at : at + size])
                codes = np.frombuffer(b"".join(words[i] for i in some), np.uint8).reshape(len(some), length)
                yield some, length, self._pieces_at(codes)

    def _score(self, found: np.ndarray, k: int) -> np.ndarray:
        return np.append(self.scores[:, k], -np.inf)[found]  # no piece: the last entry

    @staticmethod
    def _sum(x: np.ndarray) -> np.ndarray:
        top = x.max(axis=1)
        return top + np.log(np.exp(x - top[:, None]).sum(axis=1))

    def _forward(self, length: int, score: np.ndarray) -> np.ndarray:
        """Log probability of reaching each place of each word by any pieces."""
        reach = np.full((len(score), length + 1), -np.inf)
        reach[:, 0] = 0
        for end in range(1, length + 1):
            k = min(end, self.longest)
            reach[:, end] = self._sum(reach[:, end - k : end][:, ::-1] + score[:, end - 1, :k])
        return reach

    def log_probabilities(self, words: list[bytes]) -> np.ndarray:
        """Natural log of each word's probability in each class, summed over its segmentations."""
        total = np.zeros((len(words), self.scores.shape[1]))
        for some, length, found in self._groups(words):
            for k in range(total.shape[1]):
                total[some, k] = self._forward(length, self._score(found, k))[:, length]
        return total

    def expected_pieces(self, words: list[bytes], weights: np.ndarray) -> np.ndarray:
        """How often each piece is expected in the words of each class, by the scores of the first class."""
        expected = np.zeros((len(self.scores), weights.shape[1]))
        for some, length, found in self._groups(words):
            score = self._score(found, 0)
            reach = self._forward(length, score)
            rest = np.full((len(some), length + 1), -np.inf)
            rest[:, length] = 0
            for start in range(length - 1, -1, -1):
                k = np.arange(min(self.longest, length - start))
                rest[:, start] = self._sum(score[:, start + k, k] + rest[:, start + 1 + k])
            for k in range(found.shape[2]):
                row, at = np.nonzero(found[:, k:, k] != _NO_PIECE)
                share = np.exp(reach[row, at] + score[row, at + k, k] + rest[row, at + k + 1] - reach[row, length])
                for c in range(weights.shape[1]):
                    expected[:, c] += np.bincount(found[row, at + k, k], share * weights[some[row], c], len(expected))
        return expected


def split_words(text: str | None) -> list[bytes]:
    """Words of a text in UTF-8, letters A-Z taken as a-z."""
    return (text or "").encode("utf-8", "surrogatepass").lower().split()


def count_words(docs: DataFrame, classes: int) -> DataFrame:
    """``word`` and its counts ``n0``, ``n1``, ... in the texts of each class.

    Rows of ``docs`` have ``text`` and ``class``; words found only in texts
    without a class have zeros.
    """
    names = [f"n{k}" for k in range(classes)]

    def count(batches):
        for rows in (part for batch in batches for part in slices(batch, "text", 16_000_000)):
            seen = [Counter() for _ in range(classes + 1)]
            for text, k in zip(rows["text"], rows["class"]):
                seen[int(k)].update(split_words(text))
            for k, held in enumerate(seen):
                if held:
                    yield pd.DataFrame({"word": list(held)} | {n: list(held.values()) if i == k else 0 for i, n in enumerate(names)})

    slim = docs.select("text", F.coalesce("class", F.lit(classes)).alias("class"))
    counted = slim.mapInPandas(count, "word binary, " + ", ".join(f"{n} long" for n in names))
    return counted.groupBy("word").agg(*[F.sum(n).alias(n) for n in names])


def fit_pieces(words: DataFrame, classes: int, pieces: list[bytes], refits: int = REFITS) -> np.ndarray:
    """Log share of each piece in each class, fitted to the distinct words of its texts.

    Distinct words, not running ones: the subword ways matter for words that
    training texts lack, and frequent words have pieces of their own.
    """
    guess = 1 / (np.arange(len(pieces)) + 10.0)
    share = np.repeat((guess / guess.sum())[:, None], classes + 1, axis=1)
    for _ in range(refits):
        lattice = words.sparkSession.sparkContext.broadcast(Lattice(pieces, np.log(share[:, :1] * (1 - BYTE_SHARE))))

        def expect(batches):
            total = np.zeros((len(pieces) + 1, classes))
            for rows in batches:
                counts = rows.drop(columns="word").to_numpy()
                total += lattice.value.expected_pieces([MARK + w for w in rows["word"]], (counts > 0).astype(float))
            yield pd.DataFrame({"piece": np.arange(len(total))} | {f"n{k}": total[:, k] for k in range(classes)})

        schema = "piece long, " + ", ".join(f"n{k} double" for k in range(classes))
        learnt = words.where(sum([F.col(f"n{k}") for k in range(1, classes)], F.col("n0")) > 0)
        sums = learnt.mapInPandas(expect, schema).groupBy("piece").agg(*[F.sum(f"n{k}").alias(f"n{k}") for k in range(classes)])
        found = sums.where(F.col("piece") < len(pieces)).toPandas()
        n = np.zeros((len(pieces), classes))
        n[found["piece"].to_numpy(np.int64)] = found.drop(columns="piece").to_numpy()
        whole = n.sum(axis=1, keepdims=True) + 0.01
        whole /= whole.sum()
        # The first column is for all classes together; each class leans on it by one piece in a thousand.
        own = n + whole * (1 + n.sum(axis=0) / 1000)
        share = np.hstack((whole, own / own.sum(axis=0)))
    return np.log(share[:, 1:] * (1 - BYTE_SHARE))


def score_texts(docs: DataFrame, learn, pieces: list[bytes], text: str = "text", doc: str = "doc_id", kind: str = "lang") -> DataFrame:
    """Score every text with a model learned from the rows that ``learn``, a condition on the id, holds for.

    ``kind`` is the column that classes the training texts; it is never used
    to score one.  Returns ``doc_id``, ``held_out``, ``n_tokens`` (words and
    one end), ``n_known`` (tokens seen in training), ``train_tokens``,
    ``base_score`` (log10 probability under word counts with one added to
    each) and ``score`` (log10 probability under the lattices).

    A null text counts as empty and has its end only.  Null classes are one
    class.  Rows that repeat both id and text come back once.  A row with a
    null id is held out.  With nothing to learn from, scores are those of the
    vocabulary alone.
    """
    context = docs.sparkSession.sparkContext
    learns = F.coalesce(learn(F.col(doc)), F.lit(False))
    texts = docs.groupBy(F.col(kind).cast("string").alias("kind")).agg(F.count_if(learns).alias("n")).sort(F.desc("n"), "kind")
    named = [r["kind"] for r in texts.limit(CLASSES + 1).collect() if r["kind"] is not None and r["n"]][:CLASSES]
    classes = len(named) + 1
    place = F.coalesce(*[F.when(F.col(kind).cast("string") == name, F.lit(k)) for k, name in enumerate(named)], F.lit(len(named)))
    marked = docs.select(F.col(doc).alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"), F.when(learns, place).alias("class"))

    words = cut_lineage(count_words(marked, classes))
    n = [F.col(f"n{k}") for k in range(classes)]
    known = sum(n[1:], n[0])
    sizes = words.agg(
        F.count_if(known > 0).alias("kinds"), *[F.coalesce(F.sum(x), F.lit(0)).alias(f"n{k}") for k, x in enumerate(n)],
        *[F.count_if(x == 1).alias(f"once{k}") for k, x in enumerate(n)],
    ).first()
    ends = np.zeros(classes)
    for r in marked.where(F.col("class").isNotNull()).groupBy("class").count().collect():
        ends[r["class"]] = r["count"]
    sums = np.array([sizes[f"n{k}"] for k in range(classes)], float) + ends
    total, spread = int(sums.sum()), int(sums.sum()) + sizes["kinds"] + int(ends.sum() > 0) + 1
    # Words new to a class are about as frequent as those that it has once.
    new = (np.array([sizes[f"once{k}"] for k in range(classes)]) + 1) / (sums + 2)
    whole = (1 - new) / np.maximum(sums, 1)
    lattice = context.broadcast(Lattice(pieces, fit_pieces(words, classes, pieces)))
    figures = ["known", "base_score", *(f"s{k}" for k in range(classes))]

    def judge(batches):
        for rows in batches:
            counts = rows.drop(columns="word").to_numpy(float)
            held = counts.sum(axis=1)
            with np.errstate(divide="ignore"):
                score = np.logaddexp(np.log(counts * whole), np.log(new) + lattice.value.log_probabilities([MARK + w for w in rows["word"]]))
            columns = [held, np.log10((held + 1) / spread), *(score / np.log(10)).T]
            yield pd.DataFrame({"word": rows["word"]} | dict(zip(figures, columns)))

    judged = cut_lineage(words.mapInPandas(judge, "word binary, " + ", ".join(f"{c} double" for c in figures)))
    # Quarter octaves of the counts, from the top, until the next would hold too many words.
    octaves = judged.where("known > 0").groupBy(F.floor(4 * F.log2("known")).alias("octave")).count().sort(F.desc("octave")).collect()
    held = np.cumsum([r["count"] for r in octaves])
    least = min((r["octave"] for r, n in zip(octaves, held) if n <= FREQUENT_WORDS), default=2**62)
    top = judged.where(F.col("known") > 0).where(F.floor(4 * F.log2("known")) >= least).toPandas()
    table = top[figures].to_numpy(float).reshape(len(top), len(figures))
    table[:, 0] = table[:, 0] > 0
    frequent = context.broadcast(({bytes(w): i for i, w in enumerate(top["word"])}, table))
    end = np.array([ends.sum() > 0, np.log10((ends.sum() + 1) / spread), *np.log10(np.maximum(ends, 0.5) * whole)])

    def gather(batches):
        places, table = frequent.value
        for rows in (part for batch in batches for part in slices(batch, "text")):
            done, rare_docs, rare_words, rare_times = [], [], [], []
            for doc_id, text, key in zip(rows["doc_id"], rows["text"], rows["key"]):
                bag = Counter(split_words(text))
                at = np.fromiter((places.get(w, -1) for w in bag), np.int64, len(bag))
                times = np.fromiter(bag.values(), np.int64, len(bag))
                held = at >= 0
                done.append((doc_id, key, None, 1, int(times.sum()) + 1, *(times[held] @ table[at[held]] + end)))
                if not held.all():
                    rare_docs.append((doc_id, key, len(bag) - int(held.sum())))
                    rare_words += [w for w, i in zip(bag, at.tolist()) if i < 0]
                    rare_times.append(times[~held])
            yield pd.DataFrame(done, columns=["doc_id", "key", "word", "n", "n_tokens", *figures])
            if rare_docs:
                docs_of, keys_of, each = zip(*rare_docs)
                rare = {"doc_id": pd.Series(docs_of).repeat(each).to_numpy(), "key": np.repeat(keys_of, each), "word": rare_words}
                yield pd.DataFrame(rare | {"n": np.concatenate(rare_times), "n_tokens": 0} | dict.fromkeys(figures, 0.0))

    id_kind = docs.schema[doc].dataType.simpleString()
    parts = cut_lineage(
        marked.select("doc_id", "text", F.xxhash64("text").alias("key")).mapInPandas(
            gather, f"doc_id {id_kind}, key long, word binary, n long, n_tokens long, " + ", ".join(f"{c} double" for c in figures)
        )
    )
    found = parts.select("doc_id", "key", "word", "n").where("word is not null").join(judged, "word")
    found = found.withColumn("known", (F.col("known") > 0).cast("double")).select(
        "doc_id", "key", F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("n_tokens"), *[(F.col(c) * F.col("n")).alias(c) for c in figures]
    )
    summed = parts.where("word is null").drop("word").unionByName(found).groupBy("doc_id", "key").agg(*[F.sum(c).alias(c) for c in ("n", "n_tokens", *figures)])
    each = {c: F.col(c) / F.col("n") for c in ("n_tokens", *figures)}
    prior = np.log10((ends + 0.5) / (ends + 0.5).sum())
    scores = F.array(*[each[f"s{k}"] + F.lit(float(prior[k])) for k in range(classes)])
    best = F.array_max(scores)
    return summed.select(
        "doc_id", (~F.coalesce(learn(F.col("doc_id")), F.lit(False))).alias("held_out"),
        each["n_tokens"].cast("long").alias("n_tokens"), F.round(each["known"]).cast("long").alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"), each["base_score"].alias("base_score"),
        (best + F.log10(F.aggregate(scores, F.lit(0.0), lambda s, x: s + F.pow(F.lit(10.0), x - best)))).alias("score"),
    )


def document_scores(spark, data_dir: str) -> DataFrame:
    """Log10 probability of every document, learned from six folds of seven."""
    return score_texts(read_table(spark, data_dir, "documents"), lambda i: fold(i, 7) != 2, read_pieces())
