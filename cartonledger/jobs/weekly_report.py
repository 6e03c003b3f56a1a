"""Weekly report job: read five input workbooks per folder and write one workbook per folder and leader."""

import hashlib
import logging
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, size, when

from cartonledger.functions.text import string_array
from cartonledger.operators.balance import movements
from cartonledger.operators.grants import get_credited_grants
from cartonledger.operators.intake import FILE_KINDS, Intake, get_current_files
from cartonledger.operators.sales import credited_lines
from cartonledger.rules import DEFAULT_RULES, Rules
from cartonledger.runtime import run_concurrently, materialize
from cartonledger.sinks.stored_table import StoredTable, keep_latest_by_key
from cartonledger.sinks.workbooks import WorkbookStore
from cartonledger.sources.tables import require_columns

log = logging.getLogger(__name__)

# One row per folder and kind. The status is "started" until the folder is finished, then the file's validation result.
# For a finished folder, path is the location of its workbooks relative to the output folder.
LEDGER_SCHEMA = (
    "folder STRING, kind STRING, file_id BIGINT, settings STRING, status STRING, file_name STRING, reason STRING, "
    "path STRING"
)


class WeeklyReport:
    """Manage an output folder with the leaders' workbooks and a ledger that tracks their input files."""

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        leaders: Sequence[str],
        rules: Rules = DEFAULT_RULES,
    ) -> None:
        self.spark = spark
        self.leaders = list(leaders)
        self.rules = rules
        self.shelf = WorkbookStore(spark, output, ["folder"])
        self.ledger = StoredTable(
            spark,
            f"{output}/ledger",
            LEDGER_SCHEMA,
            fold=keep_latest_by_key("folder", "kind"),
        )
        # Fingerprint the leaders and rules, since changing either changes the output for the same input files.
        self._settings = hashlib.sha256(
            repr((sorted(leaders), rules)).encode()
        ).hexdigest()[:16]

    def update(self, workbooks: DataFrame, resume: bool = False) -> int:
        """Update the reports for the folders in ``workbooks`` and return the number of folders processed.

        With ``resume``, finished folders whose current files are unchanged are skipped without decoding any file.
        The run is safe to interrupt: folders are marked as started before any of their workbooks is modified.
        """
        require_columns(
            workbooks,
            "workbooks",
            ["file_id", "folder", "kind", "version", "file_name", "content"],
        )
        files = get_current_files(workbooks)
        files = materialize(self._outdated(files) if resume else files)
        folder_count = files.count() // len(FILE_KINDS)
        if not folder_count:
            return 0

        intake, _ = run_concurrently(
            self.spark,
            lambda: Intake.of(workbooks, files, self.rules),
            lambda: self._record(files.withColumn("status", lit("started")), "started"),
        )
        run_concurrently(
            self.spark,
            lambda: self._publish(intake.complete_folders()),
            lambda: self._withdraw_stale(intake),
        )
        self._record(
            intake.statuses.select(
                *files.columns, "status", "reason", self.shelf.path()
            ),
            "finished",
        )
        return folder_count

    def rows(self, uploads: DataFrame | None = None) -> DataFrame:
        """Read the SKU rows back from the report workbooks for the folders in ``uploads`` (default: all)."""
        return self.shelf.read_rows(self.ledger.read() if uploads is None else uploads)

    def workbooks(self, uploads: DataFrame | None = None) -> DataFrame:
        """Summarize each workbook for the selected folders: five input file IDs, sheet and row counts, and totals."""
        entries = self._entries(uploads)
        file_id_exprs = {
            f"{kind}_file_id": F.max(when(col("kind") == kind, col("file_id")))
            for kind in FILE_KINDS
        }
        input_files = entries.groupBy("folder").agg(
            *(expr.alias(name) for name, expr in file_id_exprs.items())
        )
        sum_columns = ["data_rows", "ca_total", "tx_total"]
        return (
            self.shelf.read_sheets(entries)
            .groupBy("folder", "leader")
            .agg(
                F.expr("int(count(*)) AS sheets"),
                *(F.sum(name).alias(name) for name in sum_columns),
            )
            .join(input_files, "folder")
            .select("folder", "leader", *file_id_exprs, "sheets", *sum_columns)
        )

    def refusals(self, uploads: DataFrame | None = None) -> DataFrame:
        """Return the invalid or missing files that block a selected folder, with the offending sheet or column."""
        rejected_files = self._entries(uploads).filter(
            "status NOT IN ('ok', 'started')"
        )
        return rejected_files.select(
            "folder", "kind", "file_id", "file_name", "status", "reason"
        )

    def _entries(self, uploads: DataFrame | None) -> DataFrame:
        return self.ledger.read(
            only=None if uploads is None else uploads.select("folder")
        )

    def _outdated(self, files: DataFrame) -> DataFrame:
        finished_entries = self._entries(files).filter(
            (col("status") != "started") & (col("settings") == self._settings)
        )
        changed_expr = "bool_or(status IS NULL OR NOT file_id <=> used_id) OVER (PARTITION BY folder) AS changed"
        processed_files = finished_entries.selectExpr(
            "folder", "kind", "status", "file_id AS used_id"
        )
        return (
            files.join(processed_files, ["folder", "kind"], "left")
            .selectExpr(*files.columns, changed_expr)
            .filter("changed")
            .drop("changed")
        )

    def _publish(self, intake: Intake) -> None:
        sheets = intake.product_sheets(self.leaders)
        orders = intake.table("sales")
        roster = intake.table("roster")
        tabs, credited_sales = run_concurrently(
            self.spark,
            sheets.tabs,
            lambda: credited_lines(
                orders, roster, self.leaders, self.rules, ["folder"]
            ),
        )
        folder_movements = movements(
            get_credited_grants(intake.table("additional"), self.leaders),
            credited_sales,
            "folder",
        )
        written_count = self.shelf.publish(
            tabs, sheets.report(folder_movements, "folder"), self.leaders
        )
        log.info("Wrote %d workbook(s)", written_count)

    def _withdraw_stale(self, intake: Intake) -> None:
        """Remove workbooks that earlier runs wrote for these folders and that this run does not overwrite."""
        has_report = col("complete") & (size("tabs") > self.rules.first_sheet)
        leaders_to_keep = when(has_report, string_array(self.leaders)).otherwise(
            string_array([])
        )
        removed_count = self.shelf.withdraw(
            intake.statuses.filter("kind = 'sat'").withColumn("keep", leaders_to_keep)
        )
        log.info("Withdrew %d workbook(s)", removed_count)

    def _record(self, files: DataFrame, label: str) -> None:
        entries = files.drop("name_fault").withColumn("settings", lit(self._settings))
        self.ledger.append(entries, f"{label}-{uuid.uuid4().hex}")


def run_weekly_report(
    workbooks: DataFrame,
    leaders: Sequence[str],
    output: str,
    resume: bool = False,
    rules: Rules = DEFAULT_RULES,
) -> WeeklyReport:
    """Validate each folder's five current files and write one ``<leader>Sum.xlsx`` per valid folder and leader.

    Args:
        workbooks: The ``workbooks`` table, or the result of :func:`~cartonledger.sources.uploads.read_workbook_folder`.
        leaders: Lowercase names of the leaders to generate reports for.
        output: Output folder, which must be accessible from all executors.
        resume: Skip folders that an earlier run already processed with the same input files.
    """
    report = WeeklyReport(workbooks.sparkSession, output, leaders, rules)
    report.update(workbooks, resume)
    return report
