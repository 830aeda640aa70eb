"""Session helpers: a local session for tests and command-line runs, and the
shared work folder used to cut lineage between stages."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

_LOCAL_WORK: dict[str, str] = {}

METHOD_LIMIT = "spark.sql.codegen.hugeMethodLimit"
#: The JVM never compiles a larger method; it interprets its bytecode, row by row.
COMPILED_BYTES = 8000


def fit_generated_methods(spark: SparkSession) -> None:
    """Let the session generate no method for a whole stage that the JVM would not compile.

    The cleaning projection is one. Spark then runs its expressions in smaller
    methods. A lower limit of the session stays.
    """
    if int(spark.conf.get(METHOD_LIMIT)) > COMPILED_BYTES:
        spark.conf.set(METHOD_LIMIT, str(COMPILED_BYTES))


def local_session(app_name: str = "roadmart", cores: str = "*", shuffle_partitions: int = 8) -> SparkSession:
    """A local session configured the way the jobs expect (UTC, AQE, no UI)."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config(METHOD_LIMIT, str(COMPILED_BYTES))
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", os.environ.get("ROADMART_DRIVER_MEMORY", "8g"))
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    return builder.getOrCreate()


def work_dir(spark: SparkSession) -> str:
    """The shared folder for intermediate tables.

    It is the session's ``spark.checkpoint.dir``. Only a local session without
    one gets a fresh folder of its own, which is then also set as the
    checkpoint folder. A cluster session without the setting is an error,
    because executors cannot share a machine-local folder.
    """
    sc = spark.sparkContext
    configured = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    app = sc.applicationId
    if app not in _LOCAL_WORK:
        _LOCAL_WORK[app] = tempfile.mkdtemp(prefix="roadmart-work-")
        sc.setCheckpointDir(_LOCAL_WORK[app])
    return _LOCAL_WORK[app]


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique path under the work folder for one stage's output."""
    return f"{work_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"
