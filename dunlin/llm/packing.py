"""Packing documents into training sequences by Karmarkar-Karp differencing.

Token streams go into blocks of about ``WINDOWS`` sequences, inside the task
that encodes them, so packing needs no shuffle.  In a block each piece starts
as a partial partition of its own.  Again and again the two partial partitions
with the greatest differences are merged, the fullest windows of one with the
emptiest of the other, until one partition with nearly equal windows is left.
"""

from __future__ import annotations

import heapq
import os
import struct
from unicodedata import is_normalized

import numpy as np
import pandas as pd
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dunlin.llm.words import slices
from dunlin.session import read_table

CAPACITY = 4096
END = 2
#: Sequences of a block, and the tokens that each leaves free on average, for windows to differ by.
WINDOWS, SLACK = 128, 48
#: Distinct words whose ids a Python worker keeps.
WORDS = 600_000

#: How the vocabulary splits normalised text before it joins letters to tokens.
_PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+")
#: Byte-level vocabularies spell bytes that are no visible Latin-1 character with those from 256 on, in order.
_HIDDEN = [b for b in range(256) if not (33 <= b < 127 or 161 <= b and b != 173)]
_SPELT = {b: 256 + i for i, b in enumerate(_HIDDEN)}


class _PieceIds(dict):
    """Ids of each piece of normalised text, as little-endian 32-bit numbers."""

    def __init__(self, model):
        super().__init__()
        self.model = model

    def __missing__(self, piece: str) -> bytes:
        spelt = piece if piece.isascii() and piece.isprintable() else piece.encode().decode("latin-1").translate(_SPELT)
        ids = [token.id for token in self.model.tokenize(spelt)]
        found = self[piece] = struct.pack(f"<{len(ids)}I", *ids)
        return found


class WordIds(dict):
    """Ids of each text between two blanks, as little-endian 32-bit numbers.

    The vocabulary drops white space and never joins what it parts, so a
    text's ids are those of such parts in turn, and most parts occur often.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        super().__init__()
        self.whole = Tokenizer.from_file(path)
        self.pieces = _PieceIds(self.whole.model)

    def __missing__(self, part: str) -> bytes:
        # Special tokens hold a bar; a sigma's small letter depends on its place.
        if "|" in part or not part.isascii() and ("Σ" in part or not is_normalized("NFC", part)):
            ids = self.whole.encode(part, add_special_tokens=False).ids
            found = struct.pack(f"<{len(ids)}I", *ids)
        else:
            found = b"".join(map(self.pieces.__getitem__, _PIECES.findall(part.lower())))
        self[part] = found
        return found

    def encode(self, text: str) -> bytes:
        for held in (self, self.pieces):
            if len(held) > WORDS:
                held.clear()
        return b"".join(map(self.__getitem__, text.replace("\n", " ").split(" ")))


_known: dict[str, WordIds] = {}


def word_ids(path: str) -> WordIds:
    """Built once in a Python worker and used for all of its tasks."""
    if path not in _known:
        _known[path] = WordIds(path)
    return _known[path]


def partition_evenly(sizes: list[int], windows: int) -> np.ndarray:
    """Window of each piece, so that the sums of the windows differ little."""
    n = len(sizes)
    # Pieces are nodes from 1, and a pair of nodes put in one window is a node too; 0 is an empty window.
    pairs: list[tuple[int, int]] = []
    partial = []
    for i, size in enumerate(sizes):
        sums, nodes = np.zeros(windows, np.int64), np.zeros(windows, np.int64)
        sums[-1], nodes[-1] = size, i + 1
        partial.append((-size, i, sums, nodes))
    heapq.heapify(partial)
    for turn in range(n, 2 * n - 1):
        _, _, a, x = heapq.heappop(partial)
        _, _, b, y = heapq.heappop(partial)
        sums, y = a + b[::-1], y[::-1]
        nodes = np.where(x == 0, y, x)
        both = np.flatnonzero((x > 0) & (y > 0))
        nodes[both] = np.arange(len(both)) + n + 1 + len(pairs)
        pairs += zip(x[both].tolist(), y[both].tolist())
        order = np.argsort(sums, kind="stable")
        sums = sums[order]
        sums -= sums[0]
        heapq.heappush(partial, (-int(sums[-1]), turn, sums, nodes[order]))
    place = np.zeros(n, np.int64)
    for window, root in enumerate(partial[0][3].tolist() if partial else []):
        ahead = [root] if root else []
        while ahead:
            node = ahead.pop()
            if node <= n:
                place[node - 1] = window
            else:
                ahead += pairs[node - n - 1]
    return place


class Packer:
    """Takes token streams and gives rows (document, start, ids, tokens of the document, sequence, offset)."""

    def __init__(self, first_sequence: int, capacity: int = CAPACITY, windows: int = WINDOWS, slack: int = SLACK):
        self.capacity, self.fill, self.windows = capacity, capacity - slack, windows
        self.next = first_sequence
        self.block, self.held = [], 0

    def add(self, doc, ids: bytes):
        """Rows that are complete once the stream ``ids`` of ``doc`` is added."""
        tokens, at = len(ids) // 4, 0
        while tokens - at >= self.capacity:
            yield doc, at, ids[4 * at : 4 * (at + self.capacity)], tokens, self.next, 0
            self.next += 1
            at += self.capacity
        while at < tokens:
            part = min(tokens - at, self.windows * self.fill - self.held)
            self.block.append((doc, at, ids[4 * at : 4 * (at + part)], tokens))
            self.held += part
            at += part
            if self.held == self.windows * self.fill:
                yield from self._even_windows(self.windows)

    def finish(self):
        """Rows of the last block.

        What does not fill a window is laid out in sequences whose lengths are
        powers of two, which need no padding.
        """
        windows = self.held // self.fill
        rest, tail = self.held - windows * self.fill, []
        while rest:
            doc, at, ids, tokens = self.block.pop()
            cut = max(0, len(ids) // 4 - rest)
            tail.append((doc, at + cut, ids[4 * cut :], tokens))
            rest -= len(ids) // 4 - cut
            self.held -= len(ids) // 4 - cut
            if cut:
                self.block.append((doc, at, ids[: 4 * cut], tokens))
        if windows:
            yield from self._even_windows(windows)
        left = sum(len(x[2]) for x in tail) // 4
        free = length = 0
        for doc, at, ids, tokens in tail:
            while ids:
                if not free:
                    self.next += length > 0
                    free = length = 1 << (left.bit_length() - 1)
                    left -= length
                part = ids[: 4 * free]
                yield doc, at, part, tokens, self.next, length - free
                ids, at, free = ids[4 * free :], at + len(part) // 4, free - len(part) // 4
        self.next += length > 0

    def _even_windows(self, windows: int):
        """Rows of the block; it takes a window more as long as one is over capacity.

        Where long pieces would leave many windows half empty, they are halved.
        """
        pieces, most = self.block, windows + max(1, windows // 50)
        while True:
            sizes = [len(x[2]) // 4 for x in pieces]
            place = partition_evenly(sizes, windows)
            if np.bincount(place, sizes).max() <= self.capacity:
                break
            windows += 1
            if windows > most and max(sizes) > 64:
                windows, pieces = most - max(1, (most - 1) // 51), [half for x in pieces for half in _halves(x, max(sizes) // 2)]
        filled = np.zeros(windows, np.int64)
        for (doc, at, ids, tokens), window in zip(pieces, place.tolist()):
            yield doc, at, ids, tokens, self.next + window, int(filled[window])
            filled[window] += len(ids) // 4
        self.next += windows
        self.block, self.held = [], 0


def _halves(piece, longest: int):
    """The piece, or its two halves if it has more than ``longest`` tokens."""
    doc, at, ids, tokens = piece
    if len(ids) // 4 <= longest:
        return [piece]
    half = len(ids) // 8
    return [(doc, at, ids[: 4 * half], tokens), (doc, at + half, ids[4 * half :], tokens)]


def pack_documents(docs: DataFrame, vocabulary: str, capacity: int = CAPACITY, text: str = "text", doc: str = "doc_id") -> DataFrame:
    """Pieces of documents laid out in sequences of at most ``capacity`` tokens.

    ``vocabulary`` is the path of a tokenizer file that all executors can
    read, one that drops white space.  A document is its ids and one end; a
    null or empty text is the end alone.  Documents of ``capacity`` tokens or
    more fill sequences by themselves, their rest is packed with others.

    Returns ``doc_id``, ``start`` (tokens of the document before the piece),
    ``length``, ``ids`` (little-endian 32-bit numbers), ``doc_tokens``,
    ``sequence_id`` and ``offset``.  Sequences are numbered within each
    partition of the input, so they do not depend on which executor works on it.
    Repeated rows are packed each; rows with a null id too.
    """

    def pack(batches):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        known = word_ids(vocabulary)
        packer = Packer(TaskContext.get().partitionId() << 40, capacity)
        end = struct.pack("<I", END)
        names = ["doc_id", "start", "ids", "doc_tokens", "sequence_id", "offset"]
        for rows in (part for batch in batches for part in slices(batch, "text")):
            streams = zip(rows["doc_id"], rows["text"])
            yield pd.DataFrame([row for i, t in streams for row in packer.add(i, known.encode(t) + end)], columns=names)
        yield pd.DataFrame(list(packer.finish()), columns=names)

    kind = docs.schema[doc].dataType.simpleString()
    slim = docs.select(F.col(doc).alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    packed = slim.mapInPandas(pack, f"doc_id {kind}, start long, ids binary, doc_tokens long, sequence_id long, offset long")
    length = (F.octet_length("ids") / 4).cast("long")
    return packed.select("doc_id", "start", length.alias("length"), "ids", "doc_tokens", "sequence_id", "offset")


def packed_pieces(spark, data_dir: str) -> DataFrame:
    """Where each piece of every document lies, with a checksum of its ids."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    packed = pack_documents(read_table(spark, data_dir, "documents"), vocabulary)
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
