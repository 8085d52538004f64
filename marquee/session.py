"""SparkSession creation and session-level helpers."""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Lock

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# These settings never affect results. The jobs run unattended, so the Spark UI is disabled by default.
DEFAULT_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}
_CONCURRENT_JOBS = 8

# Maps (session ID, config key) to the original value followed by each active override, in the order applied.
_overrides: dict[tuple[object, str], dict[object, str | None]] = {}
_overrides_lock = Lock()


def build_session(
    app_name: str, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. Master and resources come from ``spark-submit`` or ``settings``."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**DEFAULT_SETTINGS, **(settings or {})})
        .getOrCreate()
    )


@contextmanager
def using_settings(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override SQL settings and restore them on exit.

    Contexts may overlap in any order, as when stages share a session; the most recent active one takes precedence.
    """
    token = object()
    session_id = spark._jsparkSession.sessionUUID()
    try:
        with _overrides_lock:
            for key, value in settings.items():
                _overrides.setdefault(
                    (session_id, key), {"original": spark.conf.get(key, None)}
                )[token] = value
                spark.conf.set(key, value)
        yield
    finally:
        with _overrides_lock:
            for key in settings:
                _restore_setting(spark, session_id, key, token)


def _restore_setting(
    spark: SparkSession, session_id: object, key: str, token: object
) -> None:
    values = _overrides.get((session_id, key), {})
    if values.pop(token, None) is None:
        return
    if (value := next(reversed(values.values()))) is None:
        spark.conf.unset(key)
    else:
        spark.conf.set(key, value)
    if len(values) == 1:
        del _overrides[session_id, key]


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` and unpersist on exit. Lineage is preserved, so blocks on a lost executor are recomputed."""
    # Without this setting, AQE cannot coalesce a cached plan's shuffle partitions, however small they are.
    with using_settings(
        rows.sparkSession,
        {"spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"},
    ):
        rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def run_concurrently(spark: SparkSession, job: Callable, items: Iterable) -> list:
    """Call ``job`` on each item in a thread pool, so that jobs too small to saturate the cluster can share it."""
    with ThreadPoolExecutor(_CONCURRENT_JOBS) as pool:
        # Wrap the job separately for each call so that threads do not share Spark local properties.
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
        return [future.result() for future in futures]


def create_local_df(
    spark: SparkSession, schema: StructType, rows: Sequence[tuple] = ()
) -> DataFrame:
    """Create a small or empty DataFrame from literal rows as a local relation, which needs no Python worker."""
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
