"""The sample sheet: one row per submitted alignment request for a lane.

A lane can be submitted several times; the latest submission wins.  The
sheet is tiny next to the reads (tens of rows per hundreds of thousands of
pairs), so its per-lane window is cheap, and joins against it are planned
by adaptive execution from its measured size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dunlin.functions.text import replace_first

ENCODINGS = ("phred33", "phred64", "solexa")

RESOLVED_COLUMNS = (
    "r1_file", "entry_id", "r2_file", "sample", "library", "read_group_id", "rg_fields",
    "quality_encoding", "trim5", "trim3",
)


# DuckDB SQL over ``sample_sheet``: the effective settings of every lane.
RESOLVED_SHEET_SQL = """
SELECT r1_file, entry_id, r2_file, lower(trim(sample)) AS sample, library, read_group_id, rg_fields,
       coalesce(lower(trim(quality_encoding)), 'phred33') AS quality_encoding,
       CAST(coalesce(trim5, 0) AS INTEGER) AS trim5, CAST(coalesce(trim3, 0) AS INTEGER) AS trim3
FROM (SELECT *, row_number() OVER (PARTITION BY r1_file ORDER BY submitted_at DESC, entry_id DESC) AS rk
      FROM sample_sheet)
WHERE rk = 1
"""


def _latest_first() -> Window:
    return Window.partitionBy("r1_file").orderBy(F.col("submitted_at").desc(), F.col("entry_id").desc())


def resolve_sample_sheet(sheet: DataFrame) -> DataFrame:
    """Effective settings per lane: latest row, normalised spellings, defaults filled."""
    latest = sheet.withColumn("_rk", F.row_number().over(_latest_first())).filter("_rk = 1")
    return latest.select(
        "r1_file",
        "entry_id",
        "r2_file",
        F.lower(F.trim("sample")).alias("sample"),
        "library",
        "read_group_id",
        "rg_fields",
        F.coalesce(F.lower(F.trim("quality_encoding")), F.lit("phred33")).alias("quality_encoding"),
        F.coalesce("trim5", F.lit(0)).cast("int").alias("trim5"),
        F.coalesce("trim3", F.lit(0)).cast("int").alias("trim3"),
    )


def validate_sample_sheet(sheet: DataFrame, landed_files: DataFrame) -> DataFrame:
    """Every problem of every sheet row, as sorted distinct codes, and whether it can run.

    ``landed_files`` is a one-column DataFrame of distinct ``file_name``.
    """
    files = landed_files.select(F.col("file_name").alias("_f")).distinct()
    enc = F.lower(F.trim("quality_encoding"))
    rg_bad = F.exists(F.coalesce("rg_fields", F.array()), lambda x: ~x.rlike(r"^([A-Za-z][A-Za-z]|[A-Za-z][0-9]):"))
    newer = Window.partitionBy("r1_file").orderBy(F.col("submitted_at").desc(), F.col("entry_id").desc())
    rows = (
        sheet.withColumn("_rk", F.row_number().over(newer))
        .join(files.select(F.col("_f").alias("r1_file"), F.lit(True).alias("_r1_seen")), "r1_file", "left")
        .join(files.select(F.col("_f").alias("r2_file"), F.lit(True).alias("_r2_seen")), "r2_file", "left")
    )
    codes = F.array(
        F.when(F.col("r2_file").isNull(), F.lit("missing_r2")),
        F.when(
            F.col("r2_file").isNotNull()
            & ~F.coalesce(F.col("r2_file") == replace_first(F.col("r1_file"), "_R1_", "_R2_"), F.lit(False)),
            F.lit("r2_mismatch"),
        ),
        F.when(F.col("_r1_seen").isNull(), F.lit("r1_absent")),
        F.when(F.col("r2_file").isNotNull() & F.col("_r2_seen").isNull(), F.lit("r2_absent")),
        F.when(enc.isNotNull() & ~enc.isin(*ENCODINGS), F.lit("bad_encoding")),
        F.when((F.col("trim5") < 0) | (F.col("trim3") < 0), F.lit("bad_trim")),
        F.when(rg_bad, F.lit("bad_rg_field")),
        F.when((F.size(F.coalesce("rg_fields", F.array())) > 0) & F.col("read_group_id").isNull(),
               F.lit("rg_without_id")),
        F.when(F.col("_rk") > 1, F.lit("superseded")),
    )
    errors = F.array_sort(F.array_distinct(F.filter(codes, lambda x: x.isNotNull())))
    return rows.select(
        "entry_id",
        "r1_file",
        errors.alias("errors"),
    ).withColumn("usable", F.size(F.array_remove("errors", "superseded")) == 0)


def usable_lanes(sheet: DataFrame, landed_files: DataFrame) -> DataFrame:
    """Resolved lanes whose chosen sheet row has no problem but being superseded."""
    ok = validate_sample_sheet(sheet, landed_files).filter("usable").select("entry_id")
    return resolve_sample_sheet(sheet).join(ok, "entry_id", "left_semi").select(*RESOLVED_COLUMNS)


def quarantined_sheet_rows(sheet: DataFrame, landed_files: DataFrame) -> DataFrame:
    """Chosen sheet rows that cannot run, with their reasons."""
    v = validate_sample_sheet(sheet, landed_files)
    chosen = resolve_sample_sheet(sheet).select("entry_id")
    return v.join(chosen, "entry_id", "left_semi").filter(~F.col("usable"))
