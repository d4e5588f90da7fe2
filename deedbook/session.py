"""SparkSession setup for the CLI."""

from pyspark.sql import SparkSession


def job_session(job_name: str) -> SparkSession:
    """Get or create a SparkSession. The master, resources and scratch directory come from ``spark-submit``."""
    return (
        SparkSession.builder.appName(f"deedbook {job_name}")
        .config("spark.ui.enabled", "false")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        # Recording the Python call site of every column expression costs more than planning the query.
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .getOrCreate()
    )
