"""Read quality control: per-cycle quality and base composition, over-represented seeds.

Per-cycle tables explode each read into its positions and aggregate by
``(lane, mate, cycle)``.  The partial aggregate runs map-side, so only one
small row per key and task crosses the shuffle however skewed the lanes are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CYCLE_KEYS = ("r1_file", "mate", "cycle")


def base_composition_sql(validated_records_sql: str, resolved_sheet_sql: str) -> str:
    """DuckDB SQL of ``base_composition_by_cycle`` over the landed tables.

    Built from the SQL statements of record validation and of the resolved
    sheet: positional pairs of valid records, mates of lanes with a known
    encoding, bases counted per cycle with case ignored.
    """
    return f"""
WITH ok AS (SELECT * FROM ({validated_records_sql}) WHERE error IS NULL),
lanes AS (SELECT * FROM ({resolved_sheet_sql}) WHERE quality_encoding IN ('phred33', 'phred64', 'solexa')),
pairs AS (
  SELECT a.file_name AS r1_file, a.seq AS s1, b.seq AS s2
  FROM ok a JOIN ok b ON b.file_name = regexp_replace(a.file_name, '_R1_', '_R2_') AND b.record_no = a.record_no
  WHERE strpos(a.file_name, '_R1_') > 0
),
m AS (
  SELECT r1_file, 1 AS mate, s1 AS seq FROM pairs JOIN lanes USING (r1_file)
  UNION ALL
  SELECT r1_file, 2 AS mate, s2 AS seq FROM pairs JOIN lanes USING (r1_file)
),
c AS (
  SELECT r1_file, mate, i + 1 AS cycle, upper(substr(seq, i + 1, 1)) AS ch
  FROM (SELECT r1_file, mate, seq, unnest(range(length(seq))) AS i FROM m)
)
SELECT r1_file, CAST(mate AS INTEGER) AS mate, CAST(cycle AS INTEGER) AS cycle,
       count(*) FILTER (WHERE ch = 'A') AS a, count(*) FILTER (WHERE ch = 'C') AS c,
       count(*) FILTER (WHERE ch = 'G') AS g, count(*) FILTER (WHERE ch = 'T') AS t,
       count(*) FILTER (WHERE ch NOT IN ('A', 'C', 'G', 'T')) AS n
FROM c GROUP BY 1, 2, 3
"""


def _cycles(mates: DataFrame, text: str) -> DataFrame:
    """One row per character of ``text``: lane, mate, 1-based cycle and the character."""
    return mates.filter(F.length(text) > 0).select(
        "r1_file", "mate", F.posexplode(F.split(F.col(text), "")).alias("pos", "ch")
    ).select("r1_file", "mate", (F.col("pos") + 1).cast("int").alias("cycle"), "ch")


def cycle_quality_profile(normalized: DataFrame) -> DataFrame:
    """Mean decoded quality at each cycle per lane and mate, over mates that decoded cleanly."""
    ok = normalized.filter(F.col("error").isNull() & F.col("qual").isNotNull())
    return _cycles(ok, "qual").groupBy(*CYCLE_KEYS).agg(
        F.count(F.lit(1)).alias("reads"), F.avg(F.ascii("ch") - 33).cast("double").alias("mean_quality")
    )


def base_composition_by_cycle(normalized: DataFrame) -> DataFrame:
    """Counts of A, C, G, T and N at each cycle per lane and mate, whatever the quality error."""
    ch = F.upper(F.col("ch"))
    return _cycles(normalized.filter(F.col("seq").isNotNull()), "seq").groupBy(*CYCLE_KEYS).agg(
        *[F.count(F.when(ch == b, 1)).alias(b.lower()) for b in "ACGT"],
        F.count(F.when(~ch.isin("A", "C", "G", "T"), 1)).alias("n"),
    )


def approx_frequent_read_seeds(seeds: DataFrame, report: float = 0.001, floor: float = 0.0005) -> DataFrame:
    """Seeds making up at least ``report`` of all read seeds, never one below ``floor``.

    A single pass of Spark's frequent-items aggregate (a bounded counter map
    per task, merged) yields every seed above ``floor`` -- at most
    ``1/floor`` candidates, a proven bound, so they are broadcast.  A second
    pass counts just those candidates exactly; seeds are reported from the
    midpoint of the two fractions, inside the allowed band.
    """
    if not 1e-4 <= floor < report <= 1:
        raise ValueError("need 1e-4 <= floor < report <= 1")
    total = seeds.count()
    if total == 0:
        return seeds.sparkSession.createDataFrame([], "seed string, est_count bigint, total bigint")
    items = seeds.select("seed").freqItems(["seed"], floor).collect()[0][0]
    spark = seeds.sparkSession
    candidates = spark.createDataFrame([(s,) for s in items], "seed string")
    counts = seeds.join(F.broadcast(candidates), "seed", "left_semi").groupBy("seed").agg(
        F.count(F.lit(1)).alias("est_count")
    )
    cut = (report + floor) / 2 * total
    return counts.filter(F.col("est_count") >= F.lit(cut)).select(
        "seed", "est_count", F.lit(total).cast("long").alias("total")
    )
