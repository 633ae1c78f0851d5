"""Making this package importable on executors.

The few stages that run Python on executors (the per-material ledger fold, the
chunked stock admission, the streaming ledger) pickle functions of this package by
reference, so executors must be able to import it. When the package is not
installed where the executors run, it is zipped once per SparkContext and shipped
with ``SparkContext.addPyFile``.
"""

from __future__ import annotations

import os
import tempfile
import zipfile

from pyspark.sql import SparkSession

_shipped: set[int] = set()


def ship_package(spark: SparkSession) -> None:
    sc = spark.sparkContext
    key = id(sc._jsc)
    if key in _shipped:
        return
    package = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    root = os.path.dirname(package)
    archive = os.path.join(tempfile.mkdtemp(prefix="roastline-code-"), "roastline.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(package):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, root))
    sc.addPyFile(archive)
    _shipped.add(key)
