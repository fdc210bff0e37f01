"""Helpers of the tests: a local session, tables in DuckDB and comparison of frames."""

import os
import tempfile

import duckdb
import pandas as pd
from pyspark.sql import SparkSession

TABLES = ("fastq_lines", "sample_sheet", "reference_lines", "sam_lines")


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def local_session() -> SparkSession:
    scratch = tempfile.mkdtemp(prefix="dunlin-test-")
    s = (
        SparkSession.builder.master("local[8]")
        .appName("dunlin-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "8g")
        .config("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
        .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
        .getOrCreate()
    )
    s.sparkContext.setLogLevel("ERROR")
    return s


def duck(sql: str, data_dir: str) -> pd.DataFrame:
    """Run DuckDB SQL with the landed tables of ``data_dir`` as views."""
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(data_dir, t + '.parquet')}')")
    return con.execute(sql).df()


def frame(df, keys) -> pd.DataFrame:
    """A Spark DataFrame as pandas, sorted by ``keys`` with a fresh index."""
    return df.toPandas().sort_values(list(keys)).reset_index(drop=True)


def assert_frames_equal(got: pd.DataFrame, want: pd.DataFrame, keys) -> None:
    cols = list(got.columns)
    want = want[cols].sort_values(list(keys)).reset_index(drop=True)
    got = got.sort_values(list(keys)).reset_index(drop=True)
    assert len(got) == len(want)
    for c in cols:
        a, b = got[c], want[c]
        if pd.api.types.is_numeric_dtype(a) and pd.api.types.is_numeric_dtype(b):
            assert ((a.fillna(-1).astype(float) - b.fillna(-1).astype(float)).abs() < 1e-9).all(), c
        elif pd.api.types.is_datetime64_any_dtype(a) or pd.api.types.is_datetime64_any_dtype(b):
            assert (pd.to_datetime(a).values == pd.to_datetime(b).values).all(), c
        else:
            assert [_plain(x) for x in a] == [_plain(x) for x in b], c


def _plain(x):
    """A cell as a comparable Python value: arrays as tuples, missing values as None."""
    if x is None:
        return None
    if hasattr(x, "tolist") and not isinstance(x, str):
        return tuple(x.tolist())
    if isinstance(x, (list, tuple)):
        return tuple(x)
    try:
        if pd.isna(x):
            return None
    except (TypeError, ValueError):
        pass
    return x
