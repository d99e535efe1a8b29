"""Distribute this package to executors so that only the submitting machine needs it installed."""

import io
import threading
import zipfile
from pathlib import Path
from weakref import WeakSet

from pyspark import SparkContext
from pyspark.sql import SparkSession

from termhouse.sources.folders import HadoopFolder
from termhouse.sources.scratch import new_folder

_PACKAGE_DIR = Path(__file__).resolve().parents[1]
_SHIP_LOCK = threading.Lock()
_SHIPPED_CONTEXTS: WeakSet[SparkContext] = WeakSet()


def ship_package(spark: SparkSession) -> None:
    """Ship the package's modules to all current and future executors, once per application."""
    with _SHIP_LOCK:
        if spark.sparkContext not in _SHIPPED_CONTEXTS:
            folder = HadoopFolder(spark, new_folder(spark, "code"))
            name = f"{_PACKAGE_DIR.name}.zip"
            folder.create(name, _zip_modules())
            spark.sparkContext.addPyFile(folder.uri(name))
            _SHIPPED_CONTEXTS.add(spark.sparkContext)


def _zip_modules() -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as archive:
        for module_path in sorted(_PACKAGE_DIR.rglob("*.py")):
            archive.write(module_path, module_path.relative_to(_PACKAGE_DIR.parent))
    return buffer.getvalue()
