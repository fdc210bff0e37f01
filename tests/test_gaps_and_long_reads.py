"""Gapped scores against a plain dynamic programme, and reads of any length."""

import random

import pytest

from dunlin.functions.align_kernel import score_gapped
from dunlin.operators import index as idx
from dunlin.operators import placement as pl
from dunlin.operators import reads
from dunlin.options import AlignOptions
from dunlin.plans import align as al
from dunlin.session import cut_lineage

COMP = str.maketrans("ACGT", "TGCA")
LANE = "runs/FC9/smp_t/smp_t_S1_L001_R1_00001.fastq"
LOW = -(10**9)


def plain_score(read, genome, starts, first_end=0):
    """Best score of ``read`` (all qualities 40) from one of ``starts``, cell by cell; None if none fits."""
    width = len(genome) + 1
    match = [0 if j in starts else LOW for j in range(width)]
    ins = dele = [LOW] * width
    for i, base in enumerate(read):
        m, n = [LOW] * width, [LOW] * width
        for j in range(width):
            if j:
                m[j] = max(match[j - 1], ins[j - 1], dele[j - 1]) - (0 if base == genome[j - 1] else 6)
            if i:
                n[j] = max(match[j] - 8, ins[j] - 3)
        d = [LOW] * width
        for j in range(1, width):
            d[j] = max(m[j - 1] - 8, d[j - 1] - 3)
        match, ins, dele = m, n, d
    best = max(match[first_end:], default=LOW)
    return best if best > LOW // 2 else None


def test_gapped_scores_equal_plain_programme():
    rnd = random.Random(3)
    for turn in range(60):
        genome = "".join(rnd.choice("ACGT") for _ in range(130))
        at, length, gap = rnd.randint(40, 50), rnd.randint(20, 36), rnd.choice([0, 1, 3, 12])
        half = length // 2
        read = genome[at:at + half] + genome[at + half + gap:at + gap + length]
        if turn % 3 == 1:
            read = read[:half] + "".join(rnd.choice("ACGT") for _ in range(gap)) + read[half:length - gap]
        if turn % 3 == 2:
            read = "".join(rnd.choice("ACGT") if rnd.random() < 0.2 else x for x in read)
        band, drift = rnd.randint(0, 6), 2 * len(read)
        base = at - band - drift
        last, end = (at + rnd.randint(-band, band), at + rnd.randint(0, 40)) if turn % 2 else (at + band, 0)
        got = score_gapped(
            [read], ["I" * len(read)], [genome], [base], [band], [LOW], drift=[drift], start_max=[last - base], end_min=[end - base]
        )
        assert got[0][0] == plain_score(read, genome, range(at - band, last + 1), end), turn
        if got[1][0] is not None:
            start = base + got[1][0]
            assert at - band <= start <= last and start + got[2][0] >= end


@pytest.fixture(scope="module")
def long_run(spark):
    rnd = random.Random(8)
    seq = "".join(rnd.choice("ACGT") for _ in range(9000))
    lines = [("t.fa", 0, ">chr1")] + [("t.fa", i + 1, seq[i * 100:i * 100 + 100]) for i in range(90)]
    genome = idx.build_genome_index(spark.createDataFrame(lines, "file_name string, line_no long, line string"))
    rows = []
    for i, (at, length) in enumerate([(950, 400), (2100, 700), (3900, 1900), (7000, 100), (7000, 100)]):
        m1, m2 = seq[at:at + length], seq[at + 50:at + 50 + length]
        m1 = m1[:length // 2] + m1[length // 2 + 2:]
        rows.append((LANE, i, (f"@{at}/1", m1, "+", "I" * len(m1)), (f"@{at}/2", m2.translate(COMP)[::-1], "+", "I" * length)))
    record = "struct<name:string,seq:string,plus:string,qual:string>"
    pairs = spark.createDataFrame(rows, f"r1_file string, pair_id long, r1 {record}, r2 {record}")
    lanes = spark.createDataFrame([(LANE, "phred33", 0, 0)], "r1_file string, quality_encoding string, trim5 int, trim3 int")
    return genome, reads.prepare_pairs(pairs, lanes)


def test_reads_longer_than_a_tile_overlap_align(long_run):
    genome, prepared = long_run
    got = {(r.qname, r.mate): (r.pos, r.score) for r in al.records_of(al.align_prepared(prepared, genome), genome).collect()}
    assert got == {(str(at), mate): (at + 1 + 50 * (mate - 1), -11 * (2 - mate)) for at in (950, 2100, 3900, 7000) for mate in (1, 2)}


def test_ungapped_scores_of_long_reads(long_run):
    genome, prepared = long_run
    hits = al.score_hits(reads.mates_of(prepared), genome, AlignOptions(gapped=False))
    assert {(r.pair_id, r.cigar) for r in hits.where("mate = 2").collect()} == {(0, "400M"), (1, "700M"), (2, "1900M"), (3, "100M"), (4, "100M")}


def test_rescued_mates_are_concordant_with_their_anchor(long_run):
    genome, prepared = long_run
    opts = AlignOptions(max_frag=150, min_frag=120)
    mates = reads.mates_of(prepared)
    kept = cut_lineage(al.score_hits(mates, genome, opts).where("pair_id = mate + 2"))
    rescued = cut_lineage(pl.rescued_hits(pl.rescue_unaligned_mates(cut_lineage(pl.resolve_mate_pairs(kept)), kept, mates, genome.tiles, opts)))
    assert {(r.pair_id, r.start) for r in rescued.collect()} == {(3, 7050), (4, 7000)}
    pairs = pl.resolve_mate_pairs(kept.unionByName(rescued), 120, 150).collect()
    assert [(r.pair_class, r.span) for r in pairs] == [("CP", 150)] * 2
