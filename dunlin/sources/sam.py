"""SAM shard lines to typed records, headers and run-level views.

A run writes one shard per partition, ``out/<run>/<run>-<shard>.sam``; every
shard starts with the run's header.  Retried tasks may have written record
lines twice, which is real output and is kept, while repeated landings of
the same ``(file_name, line_no)`` are one line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dunlin.functions.text import path_element

SAM_FIELDS = ("qname", "flag", "rname", "pos", "mapq", "cigar", "rnext", "pnext", "tlen", "seq", "qual")


def distinct_sam_lines(sam_lines: DataFrame) -> DataFrame:
    """Lines with repeated ``(file_name, line_no)`` landings counted once, plus their run."""
    return (
        sam_lines.select("file_name", "line_no", "line")
        .dropDuplicates(["file_name", "line_no"])
        .withColumn("run", path_element(F.col("file_name"), 2))
    )


def _star_null(c: F.Column) -> F.Column:
    return F.when(c == "*", F.lit(None)).otherwise(c)


def _zero_null(c: F.Column) -> F.Column:
    v = c.cast("long")
    return F.when(v == 0, F.lit(None)).otherwise(v)


def parse_sam_lines(sam_lines: DataFrame) -> DataFrame:
    """One typed row per record line, with the optional tags as a map."""
    return parse_record_lines(distinct_sam_lines(sam_lines).filter(~F.col("line").startswith("@")))


def parse_record_lines(lines: DataFrame) -> DataFrame:
    """Parse ``file_name, line_no, run, line`` record lines into SAM fields and tags."""
    f = F.split("line", "\t")
    tags = F.slice(f, 12, 1 << 20)
    entries = F.transform(
        tags,
        lambda t: F.struct(
            F.concat_ws(":", F.get(F.split(t, ":", 3), 0), F.get(F.split(t, ":", 3), 1)).alias("k"),
            F.get(F.split(t, ":", 3), 2).alias("v"),
        ),
    )
    # The first of a repeated key wins: keep entries whose key has not been seen before.
    firsts = F.filter(
        entries,
        lambda e, i: ~F.array_contains(F.transform(F.slice(entries, 1, i), lambda x: x["k"]), e["k"])
        | (i == 0),
    )
    return lines.select(
        "file_name",
        "line_no",
        "run",
        F.get(f, 0).alias("qname"),
        F.get(f, 1).cast("int").alias("flag"),
        _star_null(F.get(f, 2)).alias("rname"),
        _zero_null(F.get(f, 3)).alias("pos"),
        F.get(f, 4).cast("int").alias("mapq"),
        _star_null(F.get(f, 5)).alias("cigar"),
        _star_null(F.get(f, 6)).alias("rnext"),
        _zero_null(F.get(f, 7)).alias("pnext"),
        F.get(f, 8).cast("long").alias("tlen"),
        _star_null(F.get(f, 9)).alias("seq"),
        _star_null(F.get(f, 10)).alias("qual"),
        F.map_from_entries(firsts).alias("tags"),
    )


def run_records(sam_lines: DataFrame) -> DataFrame:
    """Parsed records with identical record text repeated within a run counted once.

    Keeps the copy at the smallest ``(file_name, line_no)``.
    """
    # Identical landings of one line have the same text, so grouping by
    # (run, text) also drops them without a separate de-duplication.
    lines = sam_lines.select("file_name", "line_no", "line", path_element(F.col("file_name"), 2).alias("run"))
    once = lines.filter(~F.col("line").startswith("@")).groupBy("run", "line").agg(F.min(F.struct("file_name", "line_no")).alias("_at"))
    return parse_record_lines(once.select("_at.file_name", "_at.line_no", "run", "line"))


def first_shard_header(sam_lines: DataFrame) -> DataFrame:
    """Header lines (``@``) of each run's lowest-numbered shard, in order."""
    lines = distinct_sam_lines(sam_lines)
    first = lines.groupBy("run").agg(F.min("file_name").alias("file_name"))
    return lines.join(first, ["run", "file_name"]).filter(F.col("line").startswith("@"))
