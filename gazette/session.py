"""SparkSession setup with the recommended configuration for these jobs.

Results never depend on these settings, so every job also runs in an externally created session.
"""

import threading
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import SparkSession

# A single topic or delivery can skew a join; splitting the skewed partition is worth an extra shuffle.
FORCE_SKEW_JOIN_CONF = "spark.sql.adaptive.forceOptimizeSkewedJoin"

ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"

RECOMMENDED_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # HotSpot does not JIT-compile larger methods, so Spark should skip whole-stage codegen above this limit.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Streaming state is never evicted, so it must be stored off-heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # A publication run uses hundreds of generated classes, many of them more than once.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Rule sets have thousands of expressions, and recording a call site for each slows planning.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, conf: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. Leave ``master`` unset under ``spark-submit``."""
    builder = SparkSession.builder.appName("gazette").config(
        map=RECOMMENDED_CONF | (conf or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


@dataclass
class _SettingsScope:
    """Reference count of a session's open ``scoped_settings`` blocks, and the defaults set since the first opened."""

    n_open: int = 0
    settings: dict[str, str] = field(default_factory=dict)


_scopes: dict[SparkSession, _SettingsScope] = {}
_scopes_lock = threading.Lock()


def set_default_conf(spark: SparkSession, key: str, value: str) -> None:
    """Set a Spark config value unless it is already set on the session.

    Jobs return lazily evaluated DataFrames that need the setting at execution time. It therefore stays in effect
    until the enclosing ``scoped_settings`` block exits, or for the rest of the session if there is no such block.
    """
    with _scopes_lock:
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
            if spark in _scopes:
                _scopes[spark].settings[key] = value


@contextmanager
def scoped_settings(spark: SparkSession) -> Iterator[None]:
    """Revert ``set_default_conf`` changes on exit. With nested or concurrent blocks, the last to exit reverts them."""
    with _scopes_lock:
        scope = _scopes.setdefault(spark, _SettingsScope())
        scope.n_open += 1
    try:
        yield
    finally:
        with _scopes_lock:
            scope.n_open -= 1
            if not scope.n_open:
                for key, value in _scopes.pop(spark).settings.items():
                    if spark.conf.get(key, None) == value:
                        spark.conf.unset(key)


def enable_skew_join(spark: SparkSession) -> None:
    """Force adaptive skew join handling, which splits hot keys across tasks, unless already configured."""
    set_default_conf(spark, FORCE_SKEW_JOIN_CONF, "true")


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit the Arrow batches sent to Python workers to 2 MB, unless a limit is already configured.

    The default batch size is 10,000 rows, so task memory would otherwise grow with the length of string values.
    """
    set_default_conf(spark, ARROW_BATCH_BYTES_CONF, "2m")
