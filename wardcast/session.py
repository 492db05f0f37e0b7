"""Spark session helpers: session creation, temporary config overrides and shipping this package to executors."""

import io
import zipfile
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from pathlib import Path
from weakref import WeakSet

from pyspark import SparkContext
from pyspark.sql import SparkSession

from wardcast.sources import folders

# These settings do not affect job results. Disabling DataFrame debugging saves JVM calls while building plans,
# and Unix domain sockets reduce latency in every task that runs Python.
SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.python.unix.domain.socket.enabled": "true",
    "spark.ui.enabled": "false",
}

_SMALL_TASK_BYTES = 8 << 20
SMALL_TASK_ROWS = 1_000_000

_SUPPLIED: WeakSet[SparkContext] = WeakSet()


def get_session(name: str = "wardcast") -> SparkSession:
    """Return the active session, or create one. The master and resource settings are left to ``spark-submit``."""
    return SparkSession.builder.appName(name).config(map=SESSION_SETTINGS).getOrCreate()


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str | int]) -> Iterator[None]:
    """Override Spark config values inside a ``with`` block, and restore the previous values on exit."""
    previous_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@contextmanager
def small_tasks(spark: SparkSession, n_rows: int) -> Iterator[None]:
    """Temporarily cap partition size and scale the partition count for about ``n_rows`` narrow rows.

    Spark sizes partitions by compressed bytes, but rows of a few small numbers are tens of times larger in memory.
    """
    conf = spark._jsparkSession.sessionState().conf()
    advisory_size_key = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    advisory_bytes = (
        spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(
            spark.conf.get(advisory_size_key)
        )
    )
    n_partitions = max(conf.numShufflePartitions(), n_rows // SMALL_TASK_ROWS)
    overrides = {
        advisory_size_key: min(advisory_bytes, _SMALL_TASK_BYTES),
        "spark.sql.files.maxPartitionBytes": min(
            conf.filesMaxPartitionBytes(), _SMALL_TASK_BYTES
        ),
        "spark.sql.shuffle.partitions": n_partitions,
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": n_partitions,
    }
    with settings(spark, overrides if n_rows > SMALL_TASK_ROWS else {}):
        yield


def distribute_package(spark: SparkSession) -> None:
    """Ship this package to the executors, once per SparkContext, so tasks can import it without installing it."""
    if spark.sparkContext in _SUPPLIED:
        return
    package_dir = Path(__file__).parent
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as zip_file:
        for module in package_dir.rglob("*.py"):
            zip_file.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    path = f"{folders.resolve_output_dir(spark, 'library')}.zip"
    folders.write_bytes_atomically(spark, path, buffer.getvalue())
    spark.sparkContext.addPyFile(folders.get_qualified_uri(spark, path))
    _SUPPLIED.add(spark.sparkContext)
