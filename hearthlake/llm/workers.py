"""Ship this package to the Python workers and release their memory between jobs."""

import ctypes
import io
import sys
import threading
import zipfile
from pathlib import Path
from weakref import WeakSet

from pyspark.sql import SparkSession

from hearthlake.runtime.filesystem import FileSystem
from hearthlake.runtime.scratch import new_persistent_path

# A worker clears its cache after this many seconds without a call to `mark_worker_active`.
IDLE_SECONDS = 5

# State shared across tasks that run on the same worker.
worker_cache: dict = {}

_expiry: threading.Timer | None = None
_PACKAGE = Path(__file__).resolve().parents[1]
_shipped_applications = WeakSet()
_lock = threading.Lock()


def ship_library_to_executors(spark: SparkSession) -> None:
    """Send the library source to the executors once per application, so that it need not be installed on them."""
    with _lock:
        if spark.sparkContext in _shipped_applications or not _PACKAGE.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for module in sorted(_PACKAGE.rglob("*.py")):
                archive.writestr(
                    module.relative_to(_PACKAGE.parent).as_posix(), module.read_bytes()
                )
        path = f"{new_persistent_path(spark, _PACKAGE.name)}.zip"
        fs = FileSystem(spark, path)
        fs.create(path, buffer.getvalue())
        spark.sparkContext.addPyFile(fs.qualified(path))
        _shipped_applications.add(spark.sparkContext)


def mark_worker_active() -> None:
    """Reset the idle timer that releases this worker's memory. Tasks call this while they run.

    Spark keeps idle workers alive, and their memory counts against the executor's.
    """
    global _expiry
    if _expiry is not None:
        _expiry.cancel()
    _expiry = threading.Timer(IDLE_SECONDS, _release_memory)
    _expiry.daemon = True
    _expiry.start()


def _release_memory() -> None:
    worker_cache.clear()
    # glibc retains freed memory until malloc_trim returns it to the OS.
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(0)
