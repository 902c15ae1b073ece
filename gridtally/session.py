"""Create Spark sessions with the configuration the jobs are tuned for."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

# Results do not depend on these settings, so the jobs can run on any session.
DEFAULT_SPARK_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Recording the Python call site of every column expression takes longer than planning the query.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A single run of all analyses generates more classes than the default cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "5000",
    "spark.ui.enabled": "false",
}


def build_session(
    app_name: str = "gridtally", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session on the master specified by ``spark-submit``."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**DEFAULT_SPARK_CONF, **(settings or {})})
        .getOrCreate()
    )


def create_local_session(
    cores: int, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Create a local-mode session with file splits and shuffle partitions sized for small inputs."""
    local_conf = {
        "spark.master": f"local[{cores}]",
        "spark.sql.shuffle.partitions": str(cores),
        "spark.sql.files.openCostInBytes": "512k",
        # A single process needs no session isolation, and it would make every stream recompile its generated code.
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    return build_session(settings={**local_conf, **(settings or {})})
