"""First-seen deduplication of a comment stream.

Every micro-batch keeps, per comment id, the record that came first in the log
(earliest broker time, then lowest partition, then lowest offset), then drops
ids already stored by earlier batches. Each batch is written to its own folder
and the "already stored" check reads only earlier batches, so a replayed batch
recomputes exactly the same rows. The stored dataset is the dedup state: a
resend of any age is dropped.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from threadlens.operators.dedup import ARRIVAL_ORDER, first_per_id
from threadlens.schemas import COMMENT_FIELDS, COMMENT_SCHEMA
from threadlens.streaming.sinks import BATCH_COLUMN, UNTIL_DONE, for_each_batch, open_batches, write_batch


def dedup_comment_stream(
    spark: SparkSession,
    comments: DataFrame,
    out_dir: str,
    checkpoint: str,
    trigger: Mapping[str, object] = UNTIL_DONE,
) -> StreamingQuery:
    """Append first-seen comments to ``out_dir``; ``comments`` carries the arrival columns."""

    open_batches(spark, out_dir, COMMENT_SCHEMA)

    def handle(batch: DataFrame, batch_id: int) -> None:
        firsts = first_per_id(batch, COMMENT_FIELDS, ARRIVAL_ORDER)
        stored = batch.sparkSession.read.parquet(out_dir).where(F.col(BATCH_COLUMN) < batch_id)
        write_batch(firsts.join(stored.select("id"), "id", "left_anti"), out_dir, batch_id)

    return for_each_batch(comments, handle, checkpoint, "comment_dedup", trigger)
