"""Where jobs keep their state: models, written tables, checkpoints, reports.

Everything a job persists lives under one *workspace* folder.  The folder is
taken from the session, never from a machine-local default:

1. ``spark.labelcraft.workspace`` when set;
2. otherwise ``<spark.checkpoint.dir>/labelcraft``, the shared folder the
   cluster already names for checkpoints;
3. only on a ``local`` master with neither set, a fresh temporary folder,
   which is also installed as the checkpoint directory.

On a cluster without either setting the job stops with a clear error rather
than writing to a folder that only one machine can see.
"""

from __future__ import annotations

import hashlib
import json
import logging
import os
import tempfile
import time
import uuid

from pyspark.sql import SparkSession

log = logging.getLogger("labelcraft")

WORKSPACE_CONF = "spark.labelcraft.workspace"
CHECKPOINT_CONF = "spark.checkpoint.dir"

# Results of the latest run of each job in this process, by job name.
LAST_REPORTS: dict[str, dict] = {}


def _conf(spark: SparkSession, key: str) -> str | None:
    value = spark.conf.get(key, None)
    if value:
        return value
    value = spark.sparkContext.getConf().get(key, None)
    return value or None


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint folder, installing the configured one if needed."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = _conf(spark, CHECKPOINT_CONF)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"Set {CHECKPOINT_CONF} to a folder every executor can reach; "
            "a machine-local temporary folder is not safe on a cluster."
        )
    folder = tempfile.mkdtemp(prefix="labelcraft-checkpoints-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir()


def workspace_root(spark: SparkSession) -> str:
    """The shared folder under which jobs keep models, tables and reports."""
    explicit = _conf(spark, WORKSPACE_CONF)
    if explicit:
        return explicit.rstrip("/")
    configured = _conf(spark, CHECKPOINT_CONF)
    if configured:
        ensure_checkpoint_dir(spark)
        return configured.rstrip("/") + "/labelcraft"
    checkpoint = ensure_checkpoint_dir(spark)
    return checkpoint.rstrip("/") + "/labelcraft"


def dataset_home(spark: SparkSession, data_dir: str) -> str:
    """Workspace folder for one input dataset, so datasets never share models."""
    norm = os.path.abspath(data_dir) if "://" not in data_dir else data_dir
    digest = hashlib.sha1(norm.encode("utf-8")).hexdigest()[:10]
    base = os.path.basename(norm.rstrip("/")) or "data"
    return f"{workspace_root(spark)}/{base}-{digest}"


def fresh_dir(spark: SparkSession, data_dir: str, purpose: str) -> str:
    """A new, unused folder for one run of a job (never reused, never deleted)."""
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime())
    return f"{dataset_home(spark, data_dir)}/runs/{purpose}/{stamp}-{uuid.uuid4().hex[:8]}"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str):
    """Read one input table stored as ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(table_path(data_dir, name))


def report(job: str, **values) -> dict:
    """Record what a job measured (AUC, skipped rows, timings).

    The entry is logged, kept in :data:`LAST_REPORTS`, and written as a small
    JSON file under ``<workspace>/reports/<job>/`` of the active session.
    """
    entry = {**LAST_REPORTS.get(job, {}), "job": job, **values}
    LAST_REPORTS[job] = entry
    text = json.dumps(entry, default=str, sort_keys=True)
    log.info("%s", text)
    spark = SparkSession.getActiveSession()
    if spark is not None:
        from labelcraft.sources import files

        stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime())
        files.write_text(spark, f"{workspace_root(spark)}/reports/{job}/{stamp}-{uuid.uuid4().hex[:8]}.json", text)
    return entry


def cluster_settings(input_bytes: int, total_cores: int, partition_bytes: int = 128 * 1024 * 1024) -> dict[str, str]:
    """Spark settings sized for a run over ``input_bytes`` of input on
    ``total_cores`` executor cores; pass them to the session builder.

    * Shuffles start with about one partition per ``partition_bytes`` of input
      (at least two per core) and adaptive execution merges small ones and
      splits partitions of very frequent keys in joins.
    * Scans read splits of ``partition_bytes``, which also bounds the
      per-split tables used for line numbers.
    * Tables up to 64 MB may be broadcast by the planner on its own; the
      library broadcasts its lookup tables only after checking their size.
    """
    shuffle_partitions = max(2 * total_cores, -(-input_bytes // partition_bytes))
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(partition_bytes),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.shuffle.partitions": str(shuffle_partitions),
        "spark.sql.files.maxPartitionBytes": str(partition_bytes),
        "spark.sql.autoBroadcastJoinThreshold": str(64 * 1024 * 1024),
    }
