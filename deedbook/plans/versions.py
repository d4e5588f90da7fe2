"""Persist the version history of each sale (SCD Type 2) so that past results can be reproduced."""

import logging

from pyspark.sql import DataFrame

from deedbook.quality.batches import sale_versions
from deedbook.sources.tables import Table

log = logging.getLogger(__name__)


def store_versions(history: DataFrame, updates: DataFrame, path: str) -> Table:
    """Overwrite the table at ``path`` with every version of each sale and its validity interval."""
    versions = sale_versions(history, updates)
    table = Table(history.sparkSession, path, versions.schema)
    log.info("wrote %d versions to %s", table.replace(versions), path)
    return table
