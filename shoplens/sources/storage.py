"""Where jobs put the tables, checkpoints and stream progress they write.

On a cluster every executor must see the same folder, so written state goes
under the shared folder the cluster names in ``spark.checkpoint.dir``. Only
when that setting is absent and Spark runs in local mode (one machine, so a
local folder is shared by every task) does the library make a folder of its
own and register it as the context's checkpoint folder, for later calls to
reuse.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def shared_root(spark: SparkSession) -> str:
    """The shared folder for written state, from the session's settings.

    ``spark.checkpoint.dir`` wins; otherwise a checkpoint folder already set
    on the SparkContext is used. In local mode with neither, a new temporary
    folder is registered as the context's checkpoint folder, so later calls
    find it; on a cluster the setting is required.
    """
    root = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    if root:
        return root.rstrip("/")
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        if not sc.master.startswith("local"):
            raise ValueError(
                f"set {CHECKPOINT_DIR_KEY} to a folder every executor can reach "
                "(for example on HDFS or object storage)"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="shoplens-"))
    return sc.getCheckpointDir().rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint`` write under the shared folder."""
    root = shared_root(spark)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(f"{root}/checkpoints")
    return root


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder under the shared root for one run of a job."""
    return f"{shared_root(spark)}/shoplens/{job}/{uuid.uuid4().hex}"


def saved(df: DataFrame, job: str) -> DataFrame:
    """Save ``df`` as Parquet in a new folder of ``job`` and read it back.

    Takes a fraction of the space of a checkpoint, and later plans know the
    size and read only the columns they use.
    """
    path = run_folder(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def checkpointed(df: DataFrame) -> DataFrame:
    """Materialise ``df`` with a reliable checkpoint under the shared folder.

    The result no longer carries its lineage: later plans start from the
    saved data, and a lost executor's part is re-read, not recomputed.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
