"""Make the library importable on Python workers, wherever the application was launched from."""

import io
import uuid
import zipfile
from pathlib import Path
from threading import Lock

from pyspark.sql import SparkSession

from ledgerloom.storage import files
from ledgerloom.storage.scratch import get_shared_folder

_PACKAGE_DIR = Path(__file__).parent
_shipped_app_ids: set[str] = set()
_lock = Lock()


def ship_library(spark: SparkSession) -> None:
    """Zip the package's modules and distribute them to the executors, once per application.

    This is a no-op if the package was submitted as an archive, since the executors already have it.
    """
    sc = spark.sparkContext
    with _lock:
        if sc.applicationId in _shipped_app_ids or not _PACKAGE_DIR.is_dir():
            return
        zip_buffer = io.BytesIO()
        with zipfile.ZipFile(zip_buffer, "w") as archive:
            for module in _PACKAGE_DIR.rglob("*.py"):
                archive.writestr(
                    str(module.relative_to(_PACKAGE_DIR.parent)), module.read_bytes()
                )
        path = f"{get_shared_folder(spark)}/ledgerloom/modules-{uuid.uuid4().hex}.zip"
        files.write_bytes(spark, path, zip_buffer.getvalue())
        sc.addPyFile(files.qualify_path(spark, path))
        _shipped_app_ids.add(sc.applicationId)
