"""Session configuration for Python workers, and distribution of large arrays as shared memory-mapped files."""

import hashlib
import io
import os
from collections.abc import Mapping
from functools import cache
from pathlib import Path
from zipfile import ZipFile

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import SparkSession

from tablemend.llm.batches import SLICE_BYTES
from tablemend.sources import folders
from tablemend.sources.scratch import new_scratch_path

ARROW_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

_PACKAGE = Path(__file__).resolve().parents[1]


@cache
def _get_shipped_files(application: str) -> set[str]:
    return set()


def _ship_file(spark: SparkSession, name: str, data: bytes | memoryview) -> None:
    """Distribute a file to all executors once. It remains in shared storage for executors that start later."""
    sc = spark.sparkContext
    if name not in _get_shipped_files(sc.applicationId):
        path = f"{new_scratch_path(spark, 'shipped')}/{name}"
        folders.create_file(spark, path, data)
        add_file = sc.addPyFile if name.endswith(".zip") else sc.addFile
        add_file(
            folders.get_fs_and_path(spark, folders.qualify_path(spark, path))[1]
            .toUri()
            .toString()
        )
        _get_shipped_files(sc.applicationId).add(name)


def _zip_package() -> bytes:
    buffer = io.BytesIO()
    with ZipFile(buffer, "w") as archive:
        for module in _PACKAGE.rglob("*.py"):
            archive.writestr(
                module.relative_to(_PACKAGE.parent).as_posix(), module.read_bytes()
            )
    return buffer.getvalue()


def prepare_session(spark: SparkSession) -> SparkSession:
    """Configure a session for the corpus operators, which never modify it themselves. User settings are preserved.

    Workers receive small Arrow batches and release freed memory to the OS. This package is also made available in case
    it is not installed: through ``PYTHONPATH`` in local mode, and as a zip archive otherwise.
    """
    spark.conf.set(
        ARROW_BATCH_BYTES_SETTING,
        spark.conf.get(ARROW_BATCH_BYTES_SETTING, str(SLICE_BYTES * 9 // 10)),
    )
    environment = spark.sparkContext.environment
    # Arrow's default allocator would retain the peak memory of every operator that a reused worker has run.
    environment.setdefault("ARROW_DEFAULT_MEMORY_POOL", "system")
    if spark.sparkContext.master.startswith("local"):
        paths = [
            *environment.get("PYTHONPATH", "").split(os.pathsep),
            str(_PACKAGE.parent),
        ]
        environment["PYTHONPATH"] = os.pathsep.join(dict.fromkeys(filter(None, paths)))
    elif _PACKAGE.is_dir():
        _ship_file(spark, f"{_PACKAGE.name}-library.zip", _zip_package())
    return spark


class SharedArrays:
    """Named arrays in a single Arrow file, memory-mapped and shared by all workers on an executor.

    A broadcast variable would create a separate copy in each worker.
    """

    def __init__(
        self, spark: SparkSession, arrays: Mapping[str, np.ndarray | pa.Array]
    ):
        columns = {
            name: pa.LargeListArray.from_arrays([0, len(values)], values)
            for name, values in arrays.items()
        }
        batch = pa.record_batch(columns)
        sink = pa.BufferOutputStream()
        with pa.ipc.new_file(sink, batch.schema) as writer:
            writer.write_batch(batch)
        data = memoryview(sink.getvalue())
        self.size_bytes = len(data)
        self._name = f"{hashlib.sha256(data).hexdigest()}.arrow"
        _ship_file(spark, self._name, data)

    def open(self) -> dict[str, pa.Array]:
        """Return zero-copy views of the arrays. Call this from within a task."""
        batch = pa.ipc.open_file(pa.memory_map(SparkFiles.get(self._name))).get_batch(0)
        return {name: batch[name].values for name in batch.schema.names}
