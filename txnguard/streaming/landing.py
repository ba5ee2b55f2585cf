"""Land the topic's accepted records into a transaction table, batch by batch.

Each micro-batch appends its accepted records to the table folder and its
rejects to a reject folder, both keyed by batch id so a retried batch replaces
its own rows; the checkpoint makes a restart continue where it stopped.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

from txnguard.layout import FEATURES, ID, LABEL
from txnguard.operators import messages
from txnguard.streaming.batches import write_batch

TABLE, REJECTS = "table", "rejects"
TABLE_COLUMNS = ["partition", "offset", ID, *FEATURES, LABEL]


@dataclass
class Lander:
    out_dir: str

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        validated = (messages.validate_records(batch).drop("value")
                     .withColumn("raw_text", F.when(F.col("reason").isNotNull(), F.col("raw_text")))
                     .persist(StorageLevel.MEMORY_AND_DISK))
        try:
            ok = F.col("reason").isNull()
            write_batch(validated.where(ok).select(*TABLE_COLUMNS), self.out_dir, TABLE, batch_id)
            write_batch(validated.where(~ok).select("partition", "offset", "raw_text", "reason"),
                        self.out_dir, REJECTS, batch_id)
        finally:
            validated.unpersist()


def land_stream(records: DataFrame, out_dir: str):
    """A stream writer landing accepted records under ``out_dir/table``; start it with a checkpoint."""
    return records.writeStream.foreachBatch(Lander(out_dir))
