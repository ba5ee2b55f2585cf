"""Jobs: each reads the tables under a base folder and returns its result DataFrame.

Every job takes ``(spark, base_dir)``. What a job reports beside its result (audits, counts, previews, refused
lines) is written as small tables to a fresh folder under the session's checkpoint root; the ``txnguard``
logger names each one.
"""

import logging

from pyspark.sql import DataFrame

log = logging.getLogger("txnguard")


def report(rows: DataFrame, folder: str, name: str) -> None:
    """Write a report as ``folder/name``, and log where at a level that shows without any set-up."""
    rows.write.parquet(f"{folder}/{name}")
    log.warning("%s: see %s/%s", name, folder, name)
