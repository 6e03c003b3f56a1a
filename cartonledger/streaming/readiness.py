"""Track workbook uploads: when a folder has all five inputs, and how many report reruns it has needed since."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr
from pyspark.sql.streaming import DataStreamWriter

from cartonledger.operators.intake import FILE_KINDS
from cartonledger.scaling.joins import splittable_join
from cartonledger.scaling.running import running_maxima
from cartonledger.sinks.stored_table import StoredTable, keep_latest_by_key
from cartonledger.streaming.runner import foreach_batch_idempotent

UPLOADS_SCHEMA = (
    "file_id BIGINT, folder STRING, kind STRING, version INT, uploaded_at TIMESTAMP_NTZ"
)
STATUS_SCHEMA = (
    "folder STRING, uploads BIGINT, kinds INT, ready_at TIMESTAMP_NTZ, reruns BIGINT"
)

_BUCKET_EXPR = "pmod(hash(folder), 32)"


def compute_folder_readiness(uploads: DataFrame) -> DataFrame:
    """Return each folder's ``uploads`` and ``kinds`` counts, its ``ready_at`` time and its number of ``reruns``.

    A rerun is counted for each upload after ``ready_at`` that supersedes all earlier uploads of its kind, ranked by
    version and file ID.
    """
    folder_stats = (
        uploads.groupBy("folder", "kind")
        .agg(expr("count(*) AS uploads"), expr("min(uploaded_at) AS first_upload"))
        .groupBy("folder")
        .agg(
            expr("sum(uploads) AS uploads"),
            expr("int(count(*)) AS kinds"),
            expr(
                f"IF(count(*) = {len(FILE_KINDS)}, max(first_upload), NULL) AS ready_at"
            ),
        )
    )
    # Break timestamp ties by ascending rank, so that simultaneous uploads do not mask each other.
    ranked_uploads = uploads.selectExpr(
        "folder", "kind", "uploaded_at", "struct(version, file_id) AS rank"
    )
    superseding_uploads = running_maxima(
        ranked_uploads, ["folder", "kind"], ["uploaded_at", "rank"], "rank"
    ).filter("rank > rank_before")
    rerun_counts = (
        splittable_join(superseding_uploads, folder_stats, ["folder"])
        .groupBy("folder")
        .agg(expr("count_if(uploaded_at > ready_at) AS reruns"))
    )
    return folder_stats.join(rerun_counts, "folder", "left").fillna(0, ["reruns"])


class FolderReadinessTracker:
    """Maintains a status per folder and a log of upload metadata.

    An out-of-order upload can change how later uploads are counted, so each folder in a micro-batch is recomputed from
    its bucket of the log. Only those folders' statuses are upserted.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path
        self.uploads = StoredTable(
            spark, f"{path}/uploads", UPLOADS_SCHEMA, _BUCKET_EXPR
        )
        self.status = StoredTable(
            spark, f"{path}/status", STATUS_SCHEMA, fold=keep_latest_by_key("folder")
        )

    def follow(self, workbooks: DataFrame) -> DataStreamWriter:
        """Return a stream writer that keeps the status table up to date."""
        inputs = workbooks.filter(col("kind").isin(*FILE_KINDS))
        uploads = inputs.select("file_id", "folder", "kind", "version", "uploaded_at")
        return foreach_batch_idempotent(
            uploads, self.status, f"{self.path}/checkpoint", self._update
        )

    def _update(self, batch_df: DataFrame, label: str) -> None:
        self.uploads.append(batch_df, label)
        history = self.uploads.read(
            self.uploads.partitions_of(batch_df), only=batch_df.select("folder")
        )
        self.status.append(compute_folder_readiness(history), label)
