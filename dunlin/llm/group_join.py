"""Similarity join of documents on word shingles through groups of documents.

Comparing each set with each other set is out of reach, so sets that look
alike are put in groups first.  Fingerprints, each mixing a few shingles that
random orders rank first in a set, name the groups: similar sets share many of
them, sets with one passage in common few or none.  A group is a matrix of the
sets at its head and keeps the union of their shingles.  What a set has in
common with that union bounds its likeness to every head, and only a group over
the bound is opened, that is searched for the heads that are similar.

At first each group has one head, its leader, the set closest to what the group
has in common.  A leader can be unlike two sets that are like each other.  Sets
that share fingerprints across components are therefore looked at again by
their rarest shingles.  Similar sets have one of these in common, while a crowd
of sets that are only half alike has not.  Where such a shingle is held in
several components, the sets outside its largest one head groups of their own,
and all that share such shingles with them are held against these.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dunlin.llm.components import connected_components
from dunlin.llm.id_marks import rows_with_ids
from dunlin.llm.words import shingle_set
from dunlin.session import cut_lineage, read_table

#: Similar sets agree in a fingerprint with probability 0.8^4 = 0.41 at least, so of 52 fewer than MIN_SHARED agree once in 10^10 pairs.
FINGERPRINTS, RANKS = 52, 4
MIN_SHARED = 2
#: Documents compared with one copy of a group's heads; larger groups are split.
SLICE = 500
#: Shingles of the heads of one group, about; where more sets are heads, there are more groups.
HEAD_SHINGLES = 500_000
#: How common shingles are is estimated from one document in so many, in 128 bitmaps of 4 KiB for each power of two.
COMMON_SAMPLE, BITMAPS, BITS = 16, 128, 32768

_draw = np.random.default_rng(11)
_TIMES = _draw.integers(0, 2**32, FINGERPRINTS * RANKS, dtype=np.uint32) | np.uint32(1)
_PLUS = _draw.integers(0, 2**32, FINGERPRINTS * RANKS, dtype=np.uint32)
_FOLD = _draw.integers(0, 2**63, (FINGERPRINTS, RANKS), dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def fingerprints(shingles: np.ndarray) -> np.ndarray:
    """``FINGERPRINTS`` numbers that each mix ``RANKS`` shingles of the set."""
    x = (shingles >> np.uint64(32)).astype(np.uint32)[:, None]
    least = np.full(FINGERPRINTS * RANKS, 2**32 - 1, np.uint32)
    for at in range(0, len(x), 2048):
        np.minimum(least, (x[at : at + 2048] * _TIMES + _PLUS).min(axis=0), out=least)
    mixed = ((least.reshape(FINGERPRINTS, RANKS).astype(np.uint64) + np.uint64(1)) * _FOLD).sum(axis=1, dtype=np.uint64)
    return ((mixed ^ (mixed >> np.uint64(29))) * _FOLD[:, 0]).view(np.int64)


class Group:
    """Shingle sets at the head of a group, their union, and the heads that hold each shingle of it."""

    def __init__(self, sets: list[np.ndarray]):
        self.sizes = np.array([len(s) for s in sets])
        shingles = np.concatenate(sets)
        order = np.argsort(shingles, kind="stable")
        self.holders = np.repeat(np.arange(len(sets)), self.sizes)[order]
        self.union, self.first, self.held = np.unique(shingles[order], return_index=True, return_counts=True)

    def similar(self, s: np.ndarray, percent: int) -> np.ndarray:
        """Places of the heads that have at least ``percent`` of their union with ``s`` in common with it."""
        at = np.minimum(np.searchsorted(self.union, s), len(self.union) - 1)
        at = at[self.union[at] == s]
        if 100 * len(at) < percent * len(s):
            return np.empty(0, np.int64)
        held = self.held[at]
        inside = np.arange(held.sum()) - np.repeat(np.cumsum(held) - held, held)
        common = np.bincount(self.holders[np.repeat(self.first[at], held) + inside], minlength=len(self.sizes))
        return np.flatnonzero(100 * common >= percent * (self.sizes + len(s) - common))


def _described(batches):
    for rows in batches:
        sets = [shingle_set(text) for text in rows["text"]]
        yield pd.DataFrame({
            "doc_id": rows["doc_id"],
            "n_shingles": [len(s) for s in sets],
            "set_key": [hashlib.blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None for s in sets],
            "prints": [fingerprints(s) if len(s) else None for s in sets],
        })


def _group_links(heads: DataFrame, members: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """Links ``a``, ``b`` that join the components of similar heads and members of a group.

    Both tables have ``home`` and ``block``, which name a group, ``doc_id`` and
    ``component``.  Slices of a group stream past one copy of its heads, so
    neither a large group nor a long text repeated in it fills a task.  What a
    slice has joined is not linked again: it gives fewer links than it has rows.
    """
    parts = members.groupBy("home", "block").agg(F.ceil(F.count("*") / SLICE).alias("parts"))
    sliced = members.join(parts, ["home", "block"]).withColumn("part", F.pmod(F.xxhash64("doc_id"), "parts")).withColumn("role", F.lit(1))
    copies = heads.join(parts, ["home", "block"]).withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
    needed = cut_lineage(sliced.drop("parts").unionByName(copies.drop("parts").withColumn("role", F.lit(0))))
    cell = ["home", "block", "part"]
    together = needed.join(rows_with_ids(texts, needed), "doc_id").select(*cell, "role", "doc_id", "component", "text")

    def compare(batches):
        here, ids, sets, labels, group, joined = None, [], [], [], None, {}
        for rows in batches:
            found = []
            for home, block, part, role, doc, component, text in rows.itertuples(index=False):
                if (home, block, part) != here:
                    here, ids, sets, labels, group, joined = (home, block, part), [], [], [], None, {}
                s = shingle_set(text)
                if not len(s):
                    continue
                if role == 0:
                    ids.append(doc)
                    sets.append(s)
                    labels.append(component)
                    continue
                if group is None:
                    group, sets, labels = Group(sets), [], np.array(labels)
                while component in joined:
                    component = joined[component]
                for head in group.similar(s, percent):
                    other = labels[head]
                    if other != component:
                        found.append((doc, ids[head]))
                        joined[other] = component
                        labels[labels == other] = component
            yield pd.DataFrame(found, columns=["a", "b"], dtype="int64")

    return together.repartition(*cell).sortWithinPartitions(*cell, "role").mapInPandas(compare, "a long, b long")


def _places(shingles: np.ndarray) -> np.ndarray:
    """Places of shingles in the table of how common they are."""
    return (shingles % np.uint64(BITMAPS * BITS)).astype(np.int64)


def _commonness(texts: DataFrame) -> np.ndarray:
    """For each place, the power of two that the number of sampled texts with a shingle there reaches."""

    def count(batches):
        for rows in batches:
            place, n = np.unique(np.concatenate([_places(shingle_set(text)) for text in rows["text"]] or [[]]), return_counts=True)
            yield pd.DataFrame({"place": place.astype(np.int64), "n": n})

    sample = texts.where(F.pmod(F.xxhash64("doc_id", F.lit(5)), F.lit(COMMON_SAMPLE)) == 0).select("text")
    counts = sample.mapInPandas(count, "place long, n long").groupBy("place").agg(F.sum("n").alias("n")).where("n > 1")
    marks = counts.groupBy(F.floor(F.log2("n")).alias("level"), F.floor(F.col("place") / BITS).alias("bitmap")).agg(
        F.bitmap_construct_agg(F.col("place") % BITS).alias("marks")
    )
    levels = np.zeros((BITMAPS, BITS), np.uint8)
    for r in marks.collect():
        levels[r["bitmap"]][np.unpackbits(np.frombuffer(r["marks"], np.uint8), bitorder="little").astype(bool)] = r["level"]
    return levels.ravel()


def _rarest_shingles(texts: DataFrame, percent: int) -> DataFrame:
    """``doc_id`` and each ``shingle`` of its text that comes first in an order from rare to common.

    A set has at least ``percent`` of its shingles in common with a similar one.
    So if all shingles have one order, the first shingle that two similar sets
    share is among the first ``100 - percent`` of a hundred, and one more, of
    both.  This holds for any order; an estimate of what is rare will do.
    """
    known = texts.sparkSession.sparkContext.broadcast(_commonness(texts))

    def first(batches):
        for rows in batches:
            docs, found = [np.empty(0, np.int64)], [np.empty(0, np.uint64)]
            for doc, text in zip(rows["doc_id"], rows["text"]):
                s = shingle_set(text)
                if len(s):
                    order = np.argsort(known.value[_places(s)], kind="stable")
                    found.append(s[order[: len(s) * (100 - percent) // 100 + 1]])
                    docs.append(np.full(len(found[-1]), doc))
            yield pd.DataFrame({"doc_id": np.concatenate(docs), "shingle": np.concatenate(found).view(np.int64)})

    return texts.select("doc_id", "text").mapInPandas(first, "doc_id long, shingle long")


def _links_between_components(matrix: DataFrame, groups: DataFrame, components: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """Links between similar sets that share fingerprints, but are in different components.

    Of each of their rarest shingles' holders, those outside its largest
    component become heads.  A head's home is the most central leader that it
    shares a fingerprint with, so heads that are alike meet in few groups, and
    a set is held against a group once, however many heads it resembles.
    """
    held = matrix.join(components, matrix["doc_id"] == components["node"], "left").select(
        "print", "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component")
    )
    mixed = held.groupBy("print").agg(F.min("component").alias("least"), F.max("component").alias("most")).where("least < most")
    homes = cut_lineage(
        held.join(mixed.select("print"), "print").join(groups, "print").groupBy("doc_id").agg(
            F.first("component").alias("component"), F.first("n_shingles").alias("n_shingles"),
            F.min(F.struct("order", "leader"))["leader"].alias("home"), F.count("*").alias("shared"),
        ).where(F.col("shared") >= MIN_SHARED).drop("shared")
    )
    looked_at = cut_lineage(rows_with_ids(texts, homes).join(homes.select("doc_id"), "doc_id"))
    rare = cut_lineage(_rarest_shingles(looked_at, percent))
    rare = rare.join(homes.select("doc_id", "component"), "doc_id")
    counts = rare.groupBy("shingle", "component").count()
    mixed = counts.groupBy("shingle").agg(F.max(F.struct("count", "component"))["component"].alias("main"), F.count("*").alias("components"))
    rows = cut_lineage(rare.join(mixed.where("components > 1").select("shingle", "main"), "shingle"))
    heads = homes.join(rows.where("component <> main").select("doc_id").distinct(), "doc_id")
    blocks = heads.groupBy("home").agg(F.ceil(F.sum("n_shingles") / HEAD_SHINGLES).alias("blocks"))
    heads = cut_lineage(heads.join(blocks, "home").select("home", F.pmod(F.xxhash64("doc_id"), "blocks").alias("block"), "doc_id", "component"))
    met = rows.select("shingle", "doc_id").join(heads, "doc_id").groupBy("shingle", "home", "block").agg(
        F.min("component").alias("least"), F.max("component").alias("most")
    )
    members = rows.select("shingle", "doc_id", "component").join(met, "shingle").where("component <> least or component <> most")
    return _group_links(heads, cut_lineage(members.select("home", "block", "doc_id", "component").distinct()), looked_at, percent)


def similar_documents(docs: DataFrame, percent: int = 80, text: str = "text", doc: str = "doc_id") -> DataFrame:
    """Classes of documents linked by similar shingle sets.

    Two documents link when ``100 * common >= percent * union`` over their
    distinct five-word shingles; ``percent`` is 80 or more.  Returns for each
    row ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id
    reachable by links.  Documents with equal sets are compared once, however
    many there are.  Null texts and texts without words have size 0 and are
    components of their own.  Rows that repeat an id are one document, similar
    to whatever any of their texts is similar to; a row with a null id takes no
    part and has a null component.
    """
    slim = docs.select(F.col(doc).cast("long").alias("doc_id"), F.col(text).alias("text"))
    sets = cut_lineage(slim.mapInPandas(_described, "doc_id long, n_shingles long, set_key binary, prints array<long>"))
    distinct = sets.where("set_key is not null and doc_id is not null").groupBy("set_key").agg(
        F.min("doc_id").alias("first"), F.min("n_shingles").alias("n_shingles"), F.min_by("prints", "doc_id").alias("prints")
    )
    prints = distinct.select(F.explode("prints").alias("print"), F.col("first").alias("doc_id"), "n_shingles")
    shared = prints.groupBy("print").agg(F.count("*").alias("held")).where("held > 1")
    matrix = cut_lineage(prints.join(shared, "print"))
    central = matrix.groupBy("doc_id").agg(F.sum("held").alias("weight"))
    first = F.min(F.struct((-F.col("weight")).alias("order"), F.col("doc_id").alias("id")))
    groups = cut_lineage(matrix.join(central, "doc_id").groupBy("print").agg(first.alias("first")).select("print", "first.order", F.col("first.id").alias("leader")))
    members = matrix.join(groups, "print").where("doc_id <> leader").groupBy("doc_id", F.col("leader").alias("home")).count().where(F.col("count") >= MIN_SHARED)
    members = cut_lineage(members.select("home", F.lit(0).cast("long").alias("block"), "doc_id", F.col("doc_id").alias("component")))
    leaders = members.select("home", "block", F.col("home").alias("doc_id"), F.col("home").alias("component")).distinct()
    links = _group_links(leaders, members, slim, percent)
    repeated = sets.where("set_key is not null").join(distinct.select("set_key", "first"), "set_key").where("doc_id <> first")
    components = connected_components(links.unionByName(repeated.select(F.col("doc_id").alias("a"), F.col("first").alias("b"))))

    joined = _links_between_components(matrix, groups, components, slim, percent)
    for end in ("a", "b"):
        joined = joined.join(components, joined[end] == components["node"], "left").withColumn(end, F.coalesce("component", end)).select("a", "b")
    merged = connected_components(joined).select(F.col("node").alias("old"), F.col("component").alias("new"))
    nodes = components.select("node").union(merged.select("old")).distinct()
    components = nodes.join(components, "node", "left").select("node", F.coalesce("component", "node").alias("old"))
    components = components.join(merged, "old", "left").select("node", F.coalesce("new", "old").alias("component"))

    rows = sets.join(components, sets["doc_id"] == components["node"], "left")
    return rows.select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))


def document_groups(spark, data_dir: str) -> DataFrame:
    """Each document with its number of shingles and its class of near copies."""
    return similar_documents(read_table(spark, data_dir, "documents"))
