"""Session helpers: a tuned local session for tests and tools, and shared folders.

Jobs never invent machine-local scratch space. Folders that must survive the loss
of an executor (checkpoints, written tables) come from the session: the
``spark.checkpoint.dir`` setting and the SQL warehouse folder.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession

WAREHOUSE_CONF = "periodmart.warehouse.dir"


def local_session(app_name: str = "periodmart", cores: int | str = "*", shuffle_partitions: int = 8,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """A local session with adaptive execution on and the web UI off."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.driver.memory", "8g")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def ensure_checkpoint_dir(spark: SparkSession, fallback=None) -> str:
    """The session's checkpoint folder; where none is set (tests, tools), set one.

    ``fallback`` is a folder or a function returning one; by default a
    ``_checkpoints`` folder under the warehouse root, which is shared storage on a
    cluster.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if fallback is None:
            root = join_path(warehouse_root(spark), "_checkpoints")
        else:
            root = fallback() if callable(fallback) else fallback
        spark.conf.set("spark.checkpoint.dir", root)
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def warehouse_root(spark: SparkSession) -> str:
    """Folder under which published tables live: ``periodmart.warehouse.dir`` or the SQL warehouse."""
    root = spark.conf.get(WAREHOUSE_CONF, None) or spark.conf.get("spark.sql.warehouse.dir")
    return root.rstrip("/")


def new_run_id() -> str:
    """A unique token for folders a single run creates for itself."""
    return uuid.uuid4().hex[:12]


def join_path(*parts: str) -> str:
    """Join path pieces with '/', keeping URI schemes intact."""
    head, *rest = parts
    return "/".join([head.rstrip("/")] + [p.strip("/") for p in rest])


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so plain Python can open a local path."""
    if path.startswith("file://"):
        return path[len("file://"):]
    if path.startswith("file:"):
        return path[len("file:"):]
    return os.fspath(path)


def ship_package(spark: SparkSession) -> None:
    """Make ``periodmart`` importable in the Python workers of this session.

    Zips the installed package once and adds it with ``addPyFile`` (the programmatic
    form of ``--py-files``); a no-op when already shipped in this session.
    """
    import shutil
    import tempfile

    sc = spark.sparkContext
    if getattr(sc, "_periodmart_shipped", False):
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    staging = tempfile.mkdtemp(prefix="periodmart-pkg-")
    archive = shutil.make_archive(os.path.join(staging, "periodmart"), "zip",
                                  root_dir=os.path.dirname(package_dir), base_dir="periodmart")
    sc.addPyFile(archive)
    sc._periodmart_shipped = True
