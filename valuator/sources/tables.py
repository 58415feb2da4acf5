"""Reading the source tables and locating the shared working folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Scan one Parquet table `<source_dir>/<name>.parquet` (file or folder)."""
    return spark.read.parquet(os.path.join(source_dir, f"{name}.parquet"))


def from_records(spark: SparkSession, records: list[dict], schema: str) -> DataFrame:
    """Make a table from records keyed by column name, typed by `schema`."""
    return spark.createDataFrame(records, schema)


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by `spark.checkpoint.dir`.

    Jobs write their durable outputs, streaming checkpoints and lineage cuts
    below it, so that a lost executor never takes state with it.  On a cluster
    the folder must be configured.  A local session (one machine, as in tests
    and trials) without one gets a fresh folder of its own.
    """
    sc = spark.sparkContext
    d = sc.getCheckpointDir() or sc.getConf().get("spark.checkpoint.dir", None)
    if d and not sc.getCheckpointDir():
        sc.setCheckpointDir(d)
    if not d:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; jobs need a shared folder")
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="run-"))
        d = sc.getCheckpointDir()
    return d


def new_output_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of `job` under the shared folder."""
    return os.path.join(shared_dir(spark), "valuator", job, uuid.uuid4().hex)


def written_once(df: DataFrame, job: str) -> DataFrame:
    """`df` written to a fresh folder and read back, so that later steps don't compute it again."""
    path = new_output_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def written_before(spark: SparkSession, path: str, schema: StructType, **options: str) -> DataFrame:
    """What earlier runs appended at `path`; an empty table if there was none."""
    try:
        return spark.read.schema(schema).options(**options).parquet(path)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def claimed_number(spark: SparkSession, folder: str, first: int, step: int = 1) -> int:
    """The first of `first`, `first + step`, ... that nobody has claimed in `folder`, claimed for the caller.

    A claim is a file that its file system creates for one caller only.
    """
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    files.mkdirs(path)
    number = first
    while True:
        claim = jvm.org.apache.hadoop.fs.Path(path, str(number))
        try:
            files.create(claim, False).close()
            return number
        except Exception:
            if not files.exists(claim):
                raise
        number += step
