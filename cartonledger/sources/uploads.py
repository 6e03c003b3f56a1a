"""Load XLSX files as the ``workbooks`` table. Folder listing and file reads run on the executors."""

import posixpath
from collections.abc import Iterator, Mapping
from functools import partial, reduce

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    array_position,
    array_size,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    concat,
    expr,
    get,
    lit,
    regexp_extract,
    regexp_substr,
    substring_index,
    when,
    xxhash64,
    zeroifnull,
)

from cartonledger.runtime import flat_map, materialize, spread
from cartonledger.sources.tables import read_table
from cartonledger.storage import TaskFolder, find

# Case-insensitive patterns that infer a file's kind from its name. A name must match exactly one of them.
KIND_PATTERNS = {
    "sat": r"周六|周末|(?<![a-z])sat(urday)?(?![a-z])",
    "wed": r"周三|(?<![a-z])wed(nesday)?(?![a-z])",
    "additional": r"additional|额外|extras?(?![a-z])",
    "roster": r"roster|staff|list of",
    "sales": r"^(?!.*(roster|staff|list of)).*sales|order",
}
VERSION_PATTERN = r"(?i)(?<![a-z])v([0-9]+)"

# Placeholder folder name for files located directly under the root.
ROOT_FOLDER = "(root)"

_DIR_ENTRY_SCHEMA = pa.schema(
    {
        "relative": pa.string(),
        "is_folder": pa.bool_(),
        "length": pa.int64(),
        "saved_ns": pa.int64(),
    }
)


def read_workbooks(spark: SparkSession, folder: str) -> DataFrame:
    """Read the ``workbooks`` table in ``folder``, falling back to the XLSX files under it if there is no table."""
    has_table = find(spark, folder, "workbooks.parquet")
    return (
        read_table(spark, folder, "workbooks")
        if has_table
        else read_workbook_folder(spark, folder)
    )


def read_workbook_folder(
    spark: SparkSession, root: str, kind_patterns: Mapping[str, str] = KIND_PATTERNS
) -> DataFrame:
    """Return one row per XLSX file under ``root``, including hidden and empty files.

    Metadata columns come from :func:`extract_file_metadata`. ``content`` is read lazily, only by queries that use it.
    """
    folder = TaskFolder(spark, root)
    files_df = materialize(
        spread(
            extract_file_metadata(
                _list_files_recursively(spark, folder), kind_patterns
            ),
            "file_id",
        )
    )
    paths_by_id_df = files_df.groupBy("file_id").agg(
        collect_list("relative").alias("paths")
    )
    if collision := paths_by_id_df.filter("size(paths) > 1").first():
        raise ValueError(
            f"{' and '.join(collision.paths)} have the same id; save one of them again"
        )
    return files_df.withColumn(
        "content", _read_file_content([folder], lit(0), col("relative"))
    ).drop("relative")


def read_named_workbooks(
    spark: SparkSession, paths_by_kind: Mapping[str, str]
) -> DataFrame:
    """Read one week's files as a single folder, using explicit kinds instead of inferring them from file names."""
    folders, rows = [], []
    for kind, path in paths_by_kind.items():
        folders.append(TaskFolder(spark, posixpath.dirname(path) or "."))
        filesystem, parent = folders[-1].open()
        file_info = filesystem.get_file_info(f"{parent}/{posixpath.basename(path)}")
        if not file_info.is_file:
            raise FileNotFoundError(f"The {kind} file {path} does not exist")
        rows.append(
            (f"{kind}/{file_info.base_name}", file_info.size, file_info.mtime_ns)
        )
    files_df = extract_file_metadata(
        spark.createDataFrame(rows, "relative STRING, length BIGINT, saved_ns BIGINT")
    )
    folder_idx = array_position(lit(list(paths_by_kind)), col("folder")) - 1
    overrides = {
        "kind": col("folder"),
        "folder": lit(ROOT_FOLDER),
        "name_fault": lit(None).cast("string"),
    }
    return files_df.withColumns(
        {
            **overrides,
            "content": _read_file_content(folders, folder_idx, col("file_name")),
        }
    ).drop("relative")


def extract_file_metadata(
    files_df: DataFrame, kind_patterns: Mapping[str, str] = KIND_PATTERNS
) -> DataFrame:
    """Derive the ``workbooks`` columns except ``content`` from each ``relative`` path, ``length`` and ``saved_ns``.

    Each directory is one weekly ``folder``. Kind and version (``v3``) are parsed from the file name; lock files
    (``~$...``) and resource forks (``._...``) get a null kind. Re-saving a file changes its ``file_id``. Two extra
    columns are included: ``saved_ns`` breaks ties between files of the same version, and ``name_fault`` holds the
    validation error for an ambiguous or invalid file name.
    """
    name = substring_index("relative", "/", -1)
    matched_kinds = array_compact(
        array(
            *(
                when(name.rlike(f"(?i){pattern}"), kind)
                for kind, pattern in kind_patterns.items()
            )
        )
    )
    matched_kinds = when(~name.rlike(r"^(~\$|\._)"), matched_kinds)
    version_digits = regexp_extract(name, VERSION_PATTERN, 1)
    version = when(version_digits == "", lit(1)).otherwise(
        version_digits.try_cast("bigint")
    )
    name_error = when(
        array_size(matched_kinds) > 1,
        concat(lit("its name fits "), array_join(matched_kinds, " and ")),
    )
    return files_df.select(
        xxhash64("relative", "length", "saved_ns").alias("file_id"),
        coalesce(
            regexp_substr("relative", lit("(?s)^.+(?=/)")), lit(ROOT_FOLDER)
        ).alias("folder"),
        get(matched_kinds, 0).alias("kind"),
        zeroifnull(version).alias("version"),
        name.alias("file_name"),
        expr(
            "CAST(timestamp_micros(saved_ns DIV 1000) AS TIMESTAMP_NTZ) AS uploaded_at"
        ),
        "saved_ns",
        name_error.when(version.isNull(), "its version has too many digits").alias(
            "name_fault"
        ),
        "relative",
    )


def _list_files_recursively(spark: SparkSession, root: TaskFolder) -> DataFrame:
    """List files breadth-first, one level per job. Spark's built-in file sources would skip hidden and empty files."""
    level_dfs = []
    folders_df = spark.range(1, numPartitions=1).selectExpr("'' AS relative")
    while not folders_df.isEmpty():
        level_dfs.append(
            materialize(
                flat_map(
                    spread(folders_df, "relative"),
                    partial(_list_folder, root),
                    _DIR_ENTRY_SCHEMA,
                )
            )
        )
        folders_df = level_dfs[-1].filter("is_folder").select("relative")
    return reduce(DataFrame.union, level_dfs).filter("NOT is_folder")


def _list_folder(root: TaskFolder, relative: str) -> Iterator[tuple]:
    filesystem, path = root.open()
    for entry in filesystem.get_file_info(
        fs.FileSelector(posixpath.join(path, relative))
    ):
        is_folder = entry.type == fs.FileType.Directory
        if is_folder or entry.base_name.lower().endswith(".xlsx"):
            yield posixpath.join(
                relative, entry.base_name
            ), is_folder, entry.size, entry.mtime_ns


def _read_file_content(
    folders: list[TaskFolder], folder_idx: Column, relative: Column
) -> Column:
    @arrow_udf("BINARY")
    def read_bytes(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for folder_indices, relative_paths in batches:
            for idx, relative_path in zip(
                folder_indices.to_pylist(), relative_paths.to_pylist()
            ):
                filesystem, path = folders[idx].open()
                with filesystem.open_input_file(f"{path}/{relative_path}") as file:
                    yield pa.array([file.read()], pa.binary())

    return read_bytes(folder_idx, relative)
