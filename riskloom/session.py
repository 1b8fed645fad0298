"""Spark session setup and distribution of this package to executors."""

from __future__ import annotations

import io
import os
import threading
import zipfile
from collections.abc import Mapping
from pathlib import Path

from pyspark.sql import SparkSession

from riskloom.runtime import new_shared_path
from riskloom.sources.files import Location

RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording a Python call site for each expression slows down plans with hundreds of columns.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Streams keep one state row per applicant, so store the state on disk rather than on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}
# Boosting runs many short Python tasks, which have lower latency over Unix sockets than over TCP.
# Local mode only: on a cluster, a container's temp directory can exceed the socket path limit.
LOCAL_SETTINGS = {
    "spark.python.unix.domain.socket.enabled": str(os.name == "posix").lower()
}

_ship_lock = threading.Lock()
_shipped_app_ids: set[str] = set()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Build a session with the recommended config, extended or overridden by ``settings``."""
    builder = SparkSession.builder.appName("riskloom")
    if master:
        builder = builder.master(master)
        if master.partition("[")[0] == "local":
            builder = builder.config(map=LOCAL_SETTINGS)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()


def ship_package(spark: SparkSession) -> None:
    """Distribute this package to the Python workers, once per Spark application.

    Skipped if the package was imported from an archive, since that means ``--py-files`` has
    already distributed it.
    """
    package_dir = Path(__file__).parent
    app_id = spark.sparkContext.applicationId
    with _ship_lock:
        if app_id in _shipped_app_ids or not package_dir.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as archive:
            for module in sorted(package_dir.rglob("*.py")):
                archive.write(module, module.relative_to(package_dir.parent))
        target = Location(
            spark, f"{new_shared_path(spark, 'code')}/{package_dir.name}.zip"
        )
        target.write_bytes(buffer.getvalue())
        spark.sparkContext.addPyFile(target.uri)
        _shipped_app_ids.add(app_id)
