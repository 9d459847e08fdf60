"""SparkSession helpers with defaults tuned for these jobs. The library also works with any existing session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Enlarge the codegen cache: a rebuild runs a hundred or so distinct stages, and streaming jobs repeat them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Start or reuse a session. Master, memory and ``spark.checkpoint.dir`` come from ``settings`` or spark-submit."""
    return (
        SparkSession.builder.appName("freightmart")
        .config(map={**_SETTINGS, **(settings or {})})
        .getOrCreate()
    )


def clone_session(
    spark: SparkSession, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Create a session in the same application with the SQL config of ``spark`` but not its temp views or functions."""
    session = spark.newSession()
    inherited = dict(spark.conf.getAll.items() - session.conf.getAll.items())
    for name, value in {**inherited, **(settings or {})}.items():
        if session.conf.isModifiable(name):
            session.conf.set(name, value)
    return session
