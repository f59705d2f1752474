"""Session helpers: where jobs keep checkpoints and the tables they write.

Jobs never invent a machine-local folder on a cluster. They read the shared
folder the cluster names in ``spark.checkpoint.dir``. Only a local-mode session
with no such setting (a laptop or a test run) gets a fresh temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder of this session.

    Reads ``spark.checkpoint.dir``. In local mode with the setting absent, a
    new temporary folder is made and recorded in the session; on a cluster the
    setting is required.
    """
    root = spark.conf.get(_CHECKPOINT_KEY, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master or ""
        if not master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder every executor can reach"
            )
        root = tempfile.mkdtemp(prefix="threadlens-")
        spark.conf.set(_CHECKPOINT_KEY, root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the shared checkpoint folder for one run."""
    return f"{checkpoint_root(spark)}/threadlens/{name}-{uuid.uuid4().hex[:12]}"


def ensure_reliable_checkpoints(spark: SparkSession) -> None:
    """Make sure ``DataFrame.checkpoint()`` writes to the shared folder."""
    checkpoint_root(spark)


def cut_lineage(frame: DataFrame) -> DataFrame:
    """Checkpoint ``frame`` to the shared folder, computing it only once.

    An eager reliable checkpoint runs one job to materialise the rows and then
    writes them out, which recomputes the plan unless the rows are cached.
    Caching for the duration of the checkpoint makes the write read the cached
    blocks; the cache is dropped once the files are written, and the result
    reads from the checkpoint files, so a lost executor never forces a replay
    of earlier rounds.
    """
    ensure_reliable_checkpoints(frame.sparkSession)
    frame.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return frame.checkpoint()
    finally:
        frame.unpersist()


# Rounds between reliable checkpoints in iterative jobs. Rounds in between are
# cached, so a lost executor replays at most this many rounds of lineage.
CHECKPOINT_EVERY = 3


class RoundKeeper:
    """Materialises the frames of an iterative job, one per round.

    Every round's frame is cached and computed once, by one job. Every
    ``every``-th round is also checkpointed to the shared folder, which cuts
    the lineage there; the cached frames before it are then released. Between
    checkpoints only the newest cached frame is kept, so memory holds one or
    two rounds at a time. This is the usual checkpoint-interval pattern of
    iterative graph algorithms: it writes a third as much as checkpointing
    every round while bounding what a lost executor has to recompute.
    """

    def __init__(self, spark: SparkSession, every: int = CHECKPOINT_EVERY):
        ensure_reliable_checkpoints(spark)
        self.every = max(1, int(every))
        self._round = 0
        self._held: list[DataFrame] = []

    def keep(self, frame: DataFrame, probe=None, final: bool = False) -> tuple[DataFrame, int | None]:
        """Materialise one round's ``frame``.

        Returns the kept frame and, when ``probe`` is given, the row count of
        ``probe(kept)``: a loop condition such as "rows still pending" is then
        answered by the job that computes the round. ``final`` forces a
        checkpoint, so the result handed to later jobs reads from the shared
        folder and holds no cache.
        """
        self._round += 1
        if final or self._round % self.every == 0:
            kept = cut_lineage(frame)
            self._release()
            return kept, (probe(kept).count() if probe is not None else None)
        frame.persist(StorageLevel.MEMORY_AND_DISK)
        n = (probe(frame) if probe is not None else frame).count()
        # The newest round is computed; the one before it is no longer read.
        self._release()
        self._held.append(frame)
        return frame, (n if probe is not None else None)

    def _release(self) -> None:
        for held in self._held:
            held.unpersist()
        self._held = []


    def finish(self, frame: DataFrame) -> DataFrame:
        """Checkpoint the last kept ``frame`` unless it already is a checkpoint."""
        if not self._held:
            return frame
        kept = cut_lineage(frame)
        self._release()
        return kept
