"""FASTQ sources: landed text lines to clean lines and four-line records.

A FASTQ file is the rows of one ``file_name`` ordered by ``line_no``.  Lines
may be delivered twice (identical rows) and may end in a carriage return.
Records are found by position only -- record ``n`` is lines ``4n..4n+3`` --
because a quality line may itself start with ``@`` or ``+``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dunlin.functions.text import mate_of_file, partner_file, strip_one_cr
from dunlin.session import parts_for

# DuckDB SQL over the landed ``fastq_lines`` table: every four-line record with
# its first broken rule, what ``validate_fastq_records`` returns in mode keep.
VALIDATED_RECORDS_SQL = """
WITH clean AS (
  SELECT DISTINCT file_name, line_no, regexp_replace(line, '\r$', '') AS line FROM fastq_lines
), rec AS (
  SELECT file_name, line_no // 4 AS record_no,
         max(CASE WHEN line_no % 4 = 0 THEN line END) AS name,
         max(CASE WHEN line_no % 4 = 1 THEN line END) AS seq,
         max(CASE WHEN line_no % 4 = 2 THEN line END) AS plus,
         max(CASE WHEN line_no % 4 = 3 THEN line END) AS qual
  FROM clean GROUP BY 1, 2
)
SELECT file_name, record_no, name, seq, plus, qual,
       CASE WHEN name IS NULL OR seq IS NULL OR plus IS NULL OR qual IS NULL THEN 'incomplete'
            WHEN NOT starts_with(name, '@') THEN 'bad_name'
            WHEN NOT starts_with(plus, '+') THEN 'bad_separator'
            WHEN length(seq) <> length(qual) THEN 'length_mismatch' END AS error
FROM rec
"""

# DuckDB SQL: read-length histogram per file over valid records.
READ_LENGTH_HISTOGRAM_SQL = (
    "SELECT file_name, CAST(length(seq) AS INTEGER) AS length, count(*) AS records FROM ("
    + VALIDATED_RECORDS_SQL
    + ") WHERE error IS NULL GROUP BY 1, 2"
)

LINE_SCHEMA = {"file_name": "string", "line_no": "bigint", "line": "string", "landed_at": "timestamp_ntz"}
RECORD_FIELDS = ("name", "seq", "plus", "qual")


def require_columns(df: DataFrame, expected: dict[str, str]) -> None:
    """Fail early when a landed table lacks a column or has another type."""
    have = dict(df.dtypes)
    for col, typ in expected.items():
        if col not in have:
            raise ValueError(f"missing column {col}")
        if have[col] != typ:
            raise ValueError(f"column {col} has type {have[col]}, expected {typ}")


def load_fastq_lines(raw: DataFrame) -> DataFrame:
    """One clean row per (file_name, line_no): copies dropped, one trailing CR removed."""
    require_columns(raw, LINE_SCHEMA)
    return (
        raw.select("file_name", "line_no", "line", "landed_at")
        .repartition(parts_for(raw), "file_name", "line_no")
        .dropDuplicates(["file_name", "line_no"])
        .withColumn("line", strip_one_cr(F.col("line")))
    )


def assemble_fastq_records(lines: DataFrame, parts: int | None = None) -> DataFrame:
    """Group landed lines into records by ``line_no div 4``; a missing line gives null.

    Takes the landed rows directly: repeated deliveries are identical rows,
    so the maximum per slot collapses them, and one trailing carriage return is
    removed as in ``load_fastq_lines``.  Lines are dealt out by record before they
    are grouped, into ``parts`` parts or as many as the table's size asks for.
    """
    slot = F.col("line_no") % 4
    clean = strip_one_cr(F.col("line"))
    return (
        lines.select(
            "file_name",
            F.expr("line_no div 4").alias("record_no"),
            slot.alias("slot"),
            clean.alias("line"),
        )
        .repartition(parts or parts_for(lines), "file_name", "record_no")
        .groupBy("file_name", "record_no")
        .agg(*[F.max(F.when(F.col("slot") == i, F.col("line"))).alias(f) for i, f in enumerate(RECORD_FIELDS)])
    )


def record_error(name="name", seq="seq", plus="plus", qual="qual"):
    """The first broken FASTQ rule of a record, or null for a valid record."""
    n, s, p, q = (F.col(c) for c in (name, seq, plus, qual))
    return (
        F.when(n.isNull() | s.isNull() | p.isNull() | q.isNull(), F.lit("incomplete"))
        .when(~n.startswith("@"), F.lit("bad_name"))
        .when(~p.startswith("+"), F.lit("bad_separator"))
        .when(F.length(s) != F.length(q), F.lit("length_mismatch"))
    )


def validate_fastq_records(records: DataFrame, mode: str = "keep") -> DataFrame:
    """Label each record with its first broken rule.

    ``keep`` returns every record with ``error``; ``drop`` only valid ones;
    ``fail`` returns the valid ones but makes the job fail, naming a bad
    record, as soon as one is evaluated.
    """
    checked = records.withColumn("error", record_error())
    if mode == "keep":
        return checked
    if mode == "drop":
        return checked.filter(F.col("error").isNull())
    if mode == "fail":
        msg = F.concat(
            F.lit("bad FASTQ record "), F.col("file_name"), F.lit(" #"),
            F.col("record_no").cast("string"), F.lit(": "), F.col("error"),
        )
        return checked.filter(
            F.when(F.col("error").isNull(), F.lit(True)).otherwise(F.raise_error(msg).cast("boolean"))
        )
    raise ValueError(f"unknown mode {mode!r}")


def quarantined_records(records: DataFrame) -> DataFrame:
    """Bad records with their error, for the quarantine table of mode drop."""
    return validate_fastq_records(records, "keep").filter(F.col("error").isNotNull())


def check_fastq_file_integrity(raw: DataFrame) -> DataFrame:
    """Per-file report of gaps, copies, trailing lines, line ends and mate balance."""
    lines = raw.select("file_name", F.expr("line_no div 4").alias("record_no"), "line_no", "line")
    dealt = lines.repartition(parts_for(raw), "file_name", "record_no")
    per_line = dealt.groupBy("file_name", "record_no", "line_no").agg(
        F.count(F.lit(1)).alias("copies"),
        F.max(F.col("line").endswith("\r").cast("int")).alias("cr"),
    )
    per_record = per_line.groupBy("file_name", "record_no").agg(
        F.sum("copies").alias("rows"),
        F.count(F.lit(1)).alias("lines"),
        F.max("line_no").alias("max_line"),
        F.max("cr").alias("cr"),
    )
    per_file = per_record.groupBy("file_name").agg(
        (F.sum("rows") - F.sum("lines")).alias("duplicate_rows"),
        F.sum("lines").alias("lines"),
        F.max("max_line").alias("max_line"),
        F.count(F.when(F.col("lines") == 4, 1)).alias("records"),
        (F.max("cr") == 1).alias("crlf"),
    )
    files = per_file.select(
        "file_name",
        "lines",
        "duplicate_rows",
        (F.col("max_line") + 1 - F.col("lines")).alias("missing_lines"),
        "records",
        ((F.col("max_line") + 1) % 4).cast("int").alias("trailing_lines"),
        "crlf",
        mate_of_file(F.col("file_name")).alias("mate"),
        partner_file(F.col("file_name")).alias("partner"),
    )
    partners = files.select(F.col("file_name").alias("partner"), F.col("records").alias("partner_records"))
    return files.join(partners, "partner", "left").select(
        "file_name", "lines", "duplicate_rows", "missing_lines", "records", "trailing_lines", "crlf",
        "mate", "partner",
        F.col("partner_records").isNotNull().alias("partner_present"),
        (F.col("records") - F.col("partner_records")).alias("record_diff"),
    )


def read_length_distribution(valid_records: DataFrame) -> DataFrame:
    """Histogram of read lengths per file over valid records."""
    return (
        valid_records.groupBy("file_name", F.length("seq").alias("length"))
        .agg(F.count(F.lit(1)).alias("records"))
    )
