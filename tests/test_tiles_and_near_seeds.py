"""Tiles do not depend on how a genome is cut into lines; near seeds equal a plain comparison. The sequences are made up."""

import random

from dunlin.operators import index, scoring, seeding
from dunlin.session import cut_lineage
from dunlin.sources.genome import tile_reference_contigs


def test_tiles_of_a_contig_on_one_line(spark):
    rng = random.Random(3)
    text = "".join(rng.choices("ACGTNacgt", k=9371))
    whole = [("g.fa", 0, ">one"), ("g.fa", 1, text[:5] + " " + text[5:])]
    cut = [("g.fa", 0, ">one")] + [("g.fa", i // 61 + 1, text[i:i + 61]) for i in range(0, len(text), 61)]
    want = {(0, i // 1000, i, text[i:i + 1600].upper()) for i in range(0, len(text), 1000)}
    for rows in (whole, cut):
        got = tile_reference_contigs(spark.createDataFrame(rows, "file_name string, line_no long, line string"))
        assert {tuple(r) for r in got.collect()} == want


def test_near_seeds_equal_a_plain_comparison(spark):
    rng = random.Random(5)
    index = ["".join(rng.choices("ACGT", k=6)) for _ in range(900)]
    reads = ["".join(rng.choices("ACGT", k=6)) for _ in range(60)] + ["AAAAAA", "AAAAAA"]
    seeds = spark.createDataFrame([("r", i, 1, False, 0, s) for i, s in enumerate(reads)], "r1_file string, pair_id long, mate int, reverse boolean, offset int, seed string")
    table = spark.createDataFrame([(s, 0, i) for i, s in enumerate(index)], "seed string, contig_id long, start long")
    apart = {(i, j): sum(a != b for a, b in zip(x, y)) for i, x in enumerate(reads) for j, y in enumerate(index)}
    got = seeding.match_seeds_one_mismatch(seeds, table, 1, 6).select("pair_id", "start", "mismatches").collect()
    assert sorted(map(tuple, got)) == sorted((*key, n) for key, n in apart.items() if n < 2)


def test_seed_counts_are_not_gathered_for_a_broadcast(spark):
    tiles = cut_lineage(spark.createDataFrame([(0, 0, 0, "ACGTACGTAC")], "contig_id long, tile long, start long, seq string"))
    counted = index.counted_seeds(index.build_seed_index(tiles, 4))
    assert "Broadcast" not in counted._jdf.queryExecution().executedPlan().toString()
    got = {(r["start"], r["seed"], r["occurrences"]) for r in counted.collect()}
    assert got == {(i, "ACGTACGTAC"[i:i + 4], 2 if i < 3 or i > 3 else 1) for i in range(7)}


def seeds_and_index(spark):
    """Seeds of one made-up read and an index with an equal seed and one a base apart, both written as tables."""
    mates = cut_lineage(spark.createDataFrame([("r", 0, 1, "q", "ACGTA", "IIIII")], "r1_file string, pair_id long, mate int, qname string, seq string, qual string"))
    table = cut_lineage(spark.createDataFrame([("ACGT", 0, 4), ("CCGT", 0, 9)], "seed string, contig_id long, start long"))
    return seeding.extract_read_seeds(mates, 4), table


def test_read_seeds_are_not_gathered_for_a_broadcast(spark):
    exact = seeding.match_seeds_exact(*seeds_and_index(spark))
    assert "Broadcast" not in exact._jdf.queryExecution().executedPlan().toString()
    assert [(r["reverse"], r["offset"], r["start"]) for r in exact.collect()] == [(False, 0, 4)]


def test_neighbours_of_seeds_are_not_gathered_for_a_broadcast(spark):
    near = seeding.match_seeds_one_mismatch(*seeds_and_index(spark), 1, 4)
    assert "Broadcast" not in near._jdf.queryExecution().executedPlan().toString()
    assert {(r["reverse"], r["offset"], r["start"], r["mismatches"]) for r in near.collect()} == {(False, 0, 4, 0), (False, 0, 9, 1)}


def test_reads_are_not_gathered_for_their_candidates(spark):
    mates = cut_lineage(spark.createDataFrame([("r", 0, 1, "q", "ACGTA", "IIIII")], "r1_file string, pair_id long, mate int, qname string, seq string, qual string"))
    candidates = cut_lineage(spark.createDataFrame([("r", 0, 1, False, 0, 2)], "r1_file string, pair_id long, mate int, reverse boolean, contig_id long, diagonal long"))
    rows = scoring._candidate_reads(candidates, mates)
    assert "Broadcast" not in rows._jdf.queryExecution().executedPlan().toString()
    assert [(r["diagonal"], r["oseq"]) for r in rows.collect()] == [(2, "ACGTA")]
