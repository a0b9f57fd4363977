"""Making the Python functions that run inside Spark tasks available there."""

from __future__ import annotations

import tempfile
import zipfile
from pathlib import Path
from types import ModuleType

from pyspark import cloudpickle
from pyspark.sql import SparkSession

PACKAGE = Path(__file__).resolve().parent
_sent_to: set[str] = set()


def ship_by_value(module: ModuleType) -> None:
    """Pickle functions of ``module`` by value when they are sent to executors.

    By default they are pickled by reference, which requires the package there.
    """
    try:
        cloudpickle.register_pickle_by_value(module)
    except ValueError:
        pass


def send_package(spark: SparkSession) -> None:
    """Send this package to the executors, once per application.

    Spark's own file distribution hands it to every executor, later ones
    included.  Modules imported there live as long as the Python worker, so what
    they remember serves all its tasks.
    """
    context = spark.sparkContext
    if context.applicationId in _sent_to:
        return
    archive = Path(tempfile.mkdtemp(prefix=f"{PACKAGE.name}-")) / f"{PACKAGE.name}-package.zip"
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as target:
        for source in sorted(PACKAGE.rglob("*.py")):
            target.write(source, source.relative_to(PACKAGE.parent))
    context.addPyFile(str(archive))
    _sent_to.add(context.applicationId)
