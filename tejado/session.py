"""Spark session helpers."""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

# Characters of plan text Spark builds per execution (explain, listener events).
PLAN_STRING_LIMIT = 100_000


def build_session(
    master: str = "local[*]",
    shuffle_partitions: int = 8,
    app: str = "tejado",
    checkpoint: str | None = None,
    driver_memory: str | None = None,
) -> SparkSession:
    """A session with the settings the jobs assume: UTC time, AQE on, UI off.

    ``checkpoint`` names the shared folder for checkpoints and stream state
    (``spark.checkpoint.dir``); it is a start-up setting and cannot be changed
    on a running session. ``driver_memory`` sizes the driver JVM, which in
    local mode also runs every task; like the checkpoint folder it only
    takes effect when the session starts the JVM.
    """
    builder = (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        # Geometry expressions are large trees; Spark renders the plan text of
        # every execution for its listeners, so cap that text.
        .config("spark.sql.maxPlanStringLength", str(PLAN_STRING_LIMIT))
    )
    if checkpoint:
        builder = builder.config("spark.checkpoint.dir", checkpoint)
    if driver_memory:
        builder = builder.config("spark.driver.memory", driver_memory)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    It is the folder named by ``spark.checkpoint.dir`` (or one already given
    to ``setCheckpointDir``). On a cluster that setting must name a shared
    folder; only in local mode (tests, a single machine) is a private
    temporary folder created when it is missing.
    """
    sc = spark.sparkContext
    base = sc.getConf().get("spark.checkpoint.dir", None)
    if base:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(base)
        return base
    current = sc.getCheckpointDir()
    if current:
        return current
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tejado-ckpt-"))
    return sc.getCheckpointDir()
