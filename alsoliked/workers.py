"""Distribute this package to executors so their Python workers can import it."""

import io
import zipfile
from pathlib import Path
from threading import Lock

from pyspark.sql import SparkSession

from alsoliked.sources import files
from alsoliked.sources.scratch import get_application_dir

_PACKAGE = Path(__file__).parent

_shipped_application_ids: set[str] = set()
_ship_lock = Lock()


def ship_package(spark: SparkSession) -> None:
    """Ship the package sources to current and future executors, once per application.

    Does nothing if the package was imported from an archive, as ``--py-files`` already shipped it.
    """
    sc = spark.sparkContext
    with _ship_lock:
        if sc.applicationId in _shipped_application_ids or not _PACKAGE.is_dir():
            return
        zip_path = f"{get_application_dir(spark)}/{_PACKAGE.name}-sources.zip"
        files.write_bytes(spark, zip_path, _zip_sources())
        fs, hadoop_path = files.resolve_hadoop_path(spark, zip_path)
        sc.addPyFile(fs.makeQualified(hadoop_path).toString())
        _shipped_application_ids.add(sc.applicationId)


def _zip_sources() -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for source in sorted(_PACKAGE.rglob("*.py")):
            archive.writestr(
                source.relative_to(_PACKAGE.parent).as_posix(), source.read_bytes()
            )
    return buffer.getvalue()
