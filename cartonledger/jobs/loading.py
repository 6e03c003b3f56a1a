"""Load uploaded workbooks into stored tables and quarantine invalid files.

``workbooks`` is the ``workbooks`` table or the result of :func:`~cartonledger.sources.uploads.read_workbook_folder`.
"""

from pyspark.sql import DataFrame

from cartonledger.operators.intake import Intake, get_current_files
from cartonledger.runtime import run_concurrently, materialize
from cartonledger.sinks.stored_table import publish
from cartonledger.sources.workbooks import decode, select_no_sheets, read_valid_cells


def load_cells(workbooks: DataFrame, output: str) -> DataFrame:
    """Write and return the ``cells`` table for all files, and record unreadable files in ``quarantine``."""
    cells = publish(read_valid_cells(workbooks), f"{output}/cells")
    # Reopen only the files that produced no cells, to get their error reason.
    file_metadata = workbooks.select("file_id", "folder", "file_name")
    files_without_cells = materialize(
        file_metadata.join(cells.select("file_id").distinct(), "file_id", "left_anti")
    )
    errors = decode(
        workbooks,
        files_without_cells.select("file_id", select_no_sheets().alias("wanted")),
    ).filter("fault IS NOT NULL")
    publish(
        files_without_cells.join(
            errors.selectExpr("file_id", "fault AS reason"), "file_id"
        ),
        f"{output}/quarantine",
    )
    return cells


def load_table(workbooks: DataFrame, kind: str, output: str) -> DataFrame:
    """Write and return the rows of each folder's current ``kind`` file, and record rejected files in ``refused``."""
    intake = Intake.of(workbooks, materialize(get_current_files(workbooks, [kind])))
    loaded_rows, _ = run_concurrently(
        workbooks.sparkSession,
        lambda: publish(intake.table(kind), f"{output}/{kind}"),
        lambda: publish(intake.refusals(), f"{output}/refused"),
    )
    return loaded_rows
