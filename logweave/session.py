"""Session settings, shared storage folders and lineage cuts.

Intermediate results that must not be recomputed differently (numbered rows,
mined templates) are checkpointed to the folder the cluster names in
``spark.checkpoint.dir``. Only when that setting is absent, as in a local test
session, does the library pick a folder of its own.
"""

import sys
import tempfile
import uuid
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark import StorageLevel, cloudpickle
from pyspark.sql import DataFrame, SparkSession

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(app: str = "logweave", master: str = None, conf: dict = None) -> SparkSession:
    """A session with the settings the jobs are tuned for."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder, set from the session's configuration.

    Reads ``spark.checkpoint.dir``; only when it is unset is a fresh folder
    created and registered (local sessions).
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise ValueError("spark.checkpoint.dir must name a folder that all executors share")
        configured = tempfile.mkdtemp(prefix="logweave-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh output folder, unique per call, under the shared checkpoint folder."""
    return f"{checkpoint_root(spark).rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


def stable(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in reliable storage and cut its lineage."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


_kept: ContextVar[list | None] = ContextVar("kept", default=None)


def keep(df: DataFrame) -> DataFrame:
    """Keep ``df`` in memory, then on disk, until the surrounding ``releasing()`` block ends."""
    df = df.persist(StorageLevel.MEMORY_AND_DISK)
    if _kept.get() is not None:
        _kept.get().append(df)
    return df


@contextmanager
def releasing():
    """Release what jobs inside the block keep. Write their results before it ends."""
    token = _kept.set([])
    try:
        yield
    finally:
        for df in _kept.get():
            df.unpersist()
        _kept.reset(token)


def ship_by_value(module_name: str) -> None:
    """Send a module's functions to Python workers by value.

    Functions run inside ``applyInPandas`` or ``mapInPandas`` are pickled by
    reference to their module; pickling the module's functions by value lets
    workers run them even where the package is not installed.
    """
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
