"""What Python workers of a session need: this package, and batches and memory that stay small."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import SparkSession

_ROOT = str(Path(__file__).resolve().parents[2])
#: Bytes of rows sent to a worker at once. Executors and workers hold a batch several times over.
BATCH_BYTES = 8 << 20
#: One heap per worker, for Arrow too, returns more of its memory after a task than several do.
_MEMORY = {"ARROW_DEFAULT_MEMORY_POOL": "system", "MALLOC_ARENA_MAX": "1"}


def prepare_workers(spark: SparkSession) -> None:
    """Have the session's Python workers find this package, and bound the memory that batches of texts take.

    Workers look for the package where this process found it, which is enough where
    executors see the same folder. Elsewhere install the package on every node or
    submit it with ``--py-files``. Batches are bounded by bytes, since texts vary in length.
    """
    environment = spark.sparkContext.environment
    known = environment.get("PYTHONPATH", "").split(os.pathsep)
    if _ROOT not in known:
        environment["PYTHONPATH"] = os.pathsep.join([_ROOT, *filter(None, known)])
    for name, value in _MEMORY.items():
        environment.setdefault(name, value)
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))
