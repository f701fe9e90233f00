"""Tables derived from input tables, written once for each state of their files.

A session that runs many queries over one folder stages its lines once and reads the
written table from then on. Before each use the input files are listed anew: as soon as
one lands, changes or goes, the table is built again.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from periodmart.session import ensure_checkpoint_dir, join_path, new_run_id
from periodmart.sources.versions import hadoop_path

# By session, name and inputs: the state of the inputs, and the folder written for it.
_written: dict[tuple, tuple[int, str]] = {}


def files_state(spark: SparkSession, paths: Sequence[str]) -> int:
    """A hash of the names, sizes and times of the files under ``paths``; their contents aren't read."""
    found = []
    for path in paths:
        hpath, fs, _ = hadoop_path(spark, path)
        listed = fs.listFiles(hpath, True)
        while listed.hasNext():
            status = listed.next()
            found.append((status.getPath().toString(), status.getModificationTime(), status.getLen()))
    return hash(tuple(sorted(found)))


def written_once(spark: SparkSession, name: str, inputs: Sequence[str], build: Callable[[], DataFrame]) -> DataFrame:
    """The table that ``build`` makes of ``inputs``, read from where this session wrote it.

    ``build`` must list the inputs itself, after this call begins; a file that lands
    meanwhile then leads to another build, never to a table without it. Each build goes to
    a new folder beside the session's checkpoints, so readers of an older one go on.
    """
    key = (spark.sparkContext.applicationId, name, *inputs)
    state = files_state(spark, inputs)
    known = _written.get(key)
    if known is None or known[0] != state:
        path = join_path(ensure_checkpoint_dir(spark), f"{name}-{new_run_id()}")
        build().write.parquet(path)
        known = _written[key] = (state, path)
    return spark.read.parquet(known[1])
