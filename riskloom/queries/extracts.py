"""Load, audit and merge source extracts: CSV files with a banner line followed by a header.

Extracts are represented as a DataFrame of lines with ``file_id``, ``line_no`` (1-based) and ``line_text``. Each file
has its own header, so column order may vary between files, and no file has to fit in a single task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    array_position,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    explode,
    get,
    lit,
    lower,
    max_by,
    monotonically_increasing_id,
    regexp_substr,
    size,
    split,
    struct,
    transform,
    translate,
    trim,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from riskloom.cards import ACCOUNT_SCHEMA, ACCOUNTS
from riskloom.functions.columns import column, named, require_columns
from riskloom.runtime import (
    join_group_statistics,
    cached,
    run_concurrently,
    materialize_statistics,
    with_fixed_partitions,
)
from riskloom.sources.folders import Folder, Published
from riskloom.spec import TableSpec

HEADER_LINE = 2
_COLUMNS = ACCOUNT_SCHEMA.names

# A valid cell is empty or NaN (both parsed as null), or an integer short enough to fit in a bigint.
NULL_CELLS = ("", "NaN")
CELL_PATTERN = "(?:-?[0-9]{1,18}+|NaN|)"

# Rejection reasons.
BAD_HEADER, BAD_SHAPE = "bad_header", "bad_shape"
BAD_CELL, MISSING_ID, BAD_LABEL = BAD_VALUES = ("bad_cell", "missing_id", "bad_label")

# Ordering columns for deduplication: the line that sorts last is the latest for its key.
DELIVERY_ORDER = ("sent_at", "file_id", "line_no")


# Reading files


def read_sheet_files(spark: SparkSession, path: str) -> DataFrame:
    """Read the files in a directory as lines, with ``file_path`` and the modification time as ``sent_at``.

    ``file_id`` is the file name's stem if numeric, otherwise a hash of the path. Large files are read
    in blocks, so a line number is the position within the block plus the line count of earlier blocks.
    """
    file_number = regexp_substr(
        "_metadata.file_name", lit(r"^(0|[1-9][0-9]{0,17})(?=\.csv$)")
    )
    lines_df = spark.read.text(path).select(
        coalesce(file_number.cast("bigint"), xxhash64("_metadata.file_path")).alias(
            "file_id"
        ),
        col("_metadata.file_path").alias("file_path"),
        col("_metadata.file_modification_time").alias("sent_at"),
        col("_metadata.file_block_start").alias("block"),
        monotonically_increasing_id().alias("place"),
        col("value").alias("line_text"),
    )
    # The generated IDs depend on how files are partitioned, so both uses below must see the same partitioning.
    lines_df = with_fixed_partitions(lines_df)
    block_aggs = count("*").alias("size"), F.max("place").alias("last")
    block_stats_df = materialize_statistics(
        lines_df.groupBy("file_id", "file_path", "block").agg(*block_aggs)
    )
    id_collision = (
        block_stats_df.where(col("block") == 0)
        .groupBy("file_id")
        .count()
        .where(col("count") > 1)
        .first()
    )
    if id_collision:
        raise ValueError(
            f"Several files below {path} have the number {id_collision.file_id}"
        )
    cumulative_lines = F.sum("size").over(
        Window.partitionBy("file_id").orderBy("block")
    )
    offsets_df = block_stats_df.select(
        "file_id", "block", (cumulative_lines - col("last")).alias("shift")
    )
    line_no = (col("place") + col("shift")).alias("line_no")
    return join_group_statistics(lines_df, offsets_df, ["file_id", "block"]).select(
        "file_id", line_no, "sent_at", "line_text", "file_path"
    )


def read_csv_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read well-formed CSV files with a common header, such as a processed copy of an extract.

    Header names are normalized the same way as for extracts, and an unparseable cell fails the job. For
    files with a banner, differing headers or malformed lines, use :func:`read_sheet_files`.
    """
    raw_df = spark.read.csv(
        path,
        header=True,
        enforceSchema=False,
        nullValue="NaN",
        escape='"',
        mode="FAILFAST",
    )
    normalized_cols = [
        column(name).alias(name.strip(" ").lower().replace(" ", "_"))
        for name in raw_df.columns
    ]
    normalized_df = raw_df.select(*normalized_cols)
    require_columns(normalized_df, schema.names, "The table")
    return normalized_df.select(
        *[column(field.name).cast(field.dataType).alias(field.name) for field in schema]
    )


# Parsing and quarantining lines


def _prevent_inlining(expr: Column) -> Column:
    """Prevent Catalyst from inlining an expensive expression into every filter that references it."""
    return explode(array(expr))


def _parse_headers(lines_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each header's cell count, required column positions, and whether each appears exactly once."""
    required_names = lit(list(columns))
    header_names = col("names")
    normalized_names = transform(
        split("line_text", ","), lambda cell: translate(lower(trim(cell)), " ", "_")
    )
    n_missing = size(array_except(required_names, header_names))
    n_matches = size(
        F.filter(header_names, lambda name: array_contains(required_names, name))
    )
    return (
        lines_df.where((col("line_no") == HEADER_LINE) & col("line_text").isNotNull())
        .select("file_id", _prevent_inlining(normalized_names).alias("names"))
        .select(
            "file_id",
            ((n_missing == 0) & (n_matches == len(columns))).alias("header_ok"),
            n_missing.alias("n_missing_columns"),
            size(header_names).alias("n_cells"),
            transform(
                required_names,
                lambda name: (array_position(header_names, name) - 1).cast("int"),
            ).alias("places"),
        )
        .distinct()
    )


def _parse_lines(
    lines_df: DataFrame, columns: Sequence[str], spec: TableSpec
) -> DataFrame:
    """Add header validation results, parsed values and a ``reason`` to every line, including banners and headers."""
    require_columns(lines_df, ["file_id", "line_no", "line_text"], "The table of lines")
    cells = col("cells")
    required_cells = col("wanted")
    is_well_formed = concat_ws(",", required_cells).rlike(
        rf"\A{CELL_PATTERN}(?:,{CELL_PATTERN})*+\z"
    )
    parse_error = (
        when(~col("header_ok"), BAD_HEADER)
        .when(cells.isNull() | (size(cells) != col("n_cells")), BAD_SHAPE)
        .when(~is_well_formed, BAD_CELL)
    )
    selected_cells = array(
        *[trim(get(cells, get("places", index))) for index in range(len(columns))]
    )
    is_parseable = col("fault").isNull()
    # Cast in a single transform: a cast per column would generate a method too large for the JVM to compile.
    numeric_cells = transform(
        required_cells, lambda cell: when(~cell.isin(*NULL_CELLS), cell.cast("bigint"))
    )
    values = {name: get("numbers", index) for index, name in enumerate(columns)}
    reason = (
        when(~is_parseable, col("fault"))
        .when(values[spec.id].isNull(), MISSING_ID)
        .when(values[spec.label].isNull() | ~values[spec.label].isin(0, 1), BAD_LABEL)
    )
    return (
        join_group_statistics(
            lines_df, _parse_headers(lines_df, columns), ["file_id"], "left"
        )
        .fillna({"header_ok": False, "n_missing_columns": len(columns)})
        .withColumn("cells", _prevent_inlining(split("line_text", ",")))
        .withColumn("wanted", _prevent_inlining(selected_cells))
        .withColumn("fault", _prevent_inlining(parse_error))
        .withColumn("numbers", _prevent_inlining(when(is_parseable, numeric_cells)))
        .select(
            *lines_df.columns,
            "header_ok",
            "n_missing_columns",
            *named(values),
            reason.alias("reason"),
        )
    )


def audit_sheets(
    lines_df: DataFrame, columns: Sequence[str], spec: TableSpec
) -> DataFrame:
    """Report each file's header validity and its counts of valid lines, malformed lines and lines with invalid values."""
    is_data = col("line_no") > HEADER_LINE
    reason = col("reason")
    group_cols = ["file_id", "header_ok", "n_missing_columns"]
    line_status_df = (
        _parse_lines(lines_df, columns, spec)
        .select(*group_cols, "line_no", reason)
        .distinct()
    )
    return line_status_df.groupBy(*group_cols).agg(
        count_if(is_data).alias("n_lines"),
        count_if(is_data & reason.isNull()).alias("n_good"),
        count_if(is_data & (reason == BAD_SHAPE)).alias("n_bad_shape"),
        count_if(is_data & reason.isin(*BAD_VALUES)).alias("n_bad_value"),
    )


def audit_account_sheets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report header validity and valid and invalid line counts for each account extract."""
    lines_df = spark.read.parquet(f"{data_dir}/account_sheets.parquet")
    return audit_sheets(lines_df, _COLUMNS, ACCOUNTS)


def parse_sheets(
    lines_df: DataFrame, columns: Sequence[str], spec: TableSpec
) -> DataFrame:
    """Parse data lines into one bigint per required column and a rejection ``reason``, null for valid lines.

    If a header does not contain each required column exactly once, all lines in that file are rejected.
    Only rejected lines retain their raw text.
    """
    parsed_df = (
        _parse_lines(lines_df, columns, spec)
        .where(col("line_no") > HEADER_LINE)
        .drop("header_ok", "n_missing_columns")
    )
    return parsed_df.withColumn(
        "line_text", when(col("reason").isNotNull(), col("line_text"))
    )


def select_valid_rows(
    parsed_df: DataFrame,
    columns: Sequence[str],
    keep: Sequence[str] = ("file_id", "line_no"),
) -> DataFrame:
    """Return the valid, typed rows from the output of :func:`parse_sheets`."""
    return parsed_df.where(col("reason").isNull()).select(*keep, *map(column, columns))


def select_rejected_lines(parsed_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the raw lines rejected by :func:`parse_sheets`, with their rejection reasons."""
    return parsed_df.where(col("reason").isNotNull()).drop(*columns)


def quarantined_sheet_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rejected lines and their rejection reasons, for reporting back to the data provider."""
    lines_df = spark.read.parquet(f"{data_dir}/account_sheets.parquet")
    parsed_df = parse_sheets(lines_df, _COLUMNS, ACCOUNTS)
    return (
        select_rejected_lines(parsed_df, _COLUMNS)
        .select("file_id", "line_no", "reason", "line_text")
        .distinct()
    )


def load_sheets(
    lines_df: DataFrame, columns: Sequence[str], spec: TableSpec, out: Folder
) -> Published:
    """Publish valid lines as the typed ``accounts`` table and rejected lines as ``quarantine``.

    ``lines_df`` is a stored table of lines or the output of ``read_sheet_files``. Both outputs are deduplicated.
    """
    with out.new_version() as version_folder, cached(
        parse_sheets(lines_df, columns, spec)
    ) as parsed_df:
        run_concurrently(
            out.spark,
            lambda: select_valid_rows(parsed_df, columns)
            .distinct()
            .write.parquet(f"{version_folder.path}/accounts"),
            lambda: select_rejected_lines(parsed_df, columns)
            .distinct()
            .write.parquet(f"{version_folder.path}/quarantine"),
        )
    return Published(
        version_folder, out.spark.read.parquet(f"{version_folder.path}/accounts")
    )


def load_account_sheets(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Load valid extract lines as typed account records and quarantine the rest."""
    lines_df = spark.read.parquet(f"{data_dir}/account_sheets.parquet")
    return load_sheets(lines_df, _COLUMNS, ACCOUNTS, Folder.at(spark, out)).table


# Merging corrections


def get_latest_per_key(df: DataFrame, key: str, order_cols: Sequence[str]) -> DataFrame:
    """Return the latest row per key by ``order_cols``. Partial aggregation reduces hot keys before the shuffle."""
    payload = struct(*[column(name) for name in df.columns if name != key])
    latest_df = df.groupBy(column(key)).agg(
        max_by(payload, struct(*order_cols)).alias("latest")
    )
    return latest_df.select(column(key), "latest.*")


def upsert_corrections(
    target_df: DataFrame, corrections_df: DataFrame, key: str
) -> DataFrame:
    """Upsert full rows from ``corrections_df``, which must have one row per key.

    ``merge_result`` marks each row as ``inserted``, ``updated`` or ``unchanged``.
    """
    payload = struct(*[column(name) for name in target_df.columns if name != key])
    old_row, new_row = col("old"), col("new")
    joined_df = target_df.select(column(key), payload.alias("old")).join(
        corrections_df.select(column(key), payload.alias("new")), key, "full"
    )
    merge_result = when(old_row.isNull(), "inserted").when(
        new_row.isNull() | old_row.eqNullSafe(new_row), "unchanged"
    )
    merged_df = joined_df.withColumns(
        {
            "row": coalesce(new_row, old_row),
            "merge_result": merge_result.otherwise("updated"),
        }
    )
    return merged_df.select(column(key), "row.*", "merge_result")


def build_merged_table(
    target_df: DataFrame, lines_df: DataFrame, spec: TableSpec
) -> DataFrame:
    """Upsert the latest valid line per key into ``target_df``, which may be the output of an earlier merge."""
    spec.check(target_df)
    target_df = target_df.drop("merge_result")
    valid_df = select_valid_rows(
        parse_sheets(lines_df, target_df.columns, spec),
        target_df.columns,
        keep=DELIVERY_ORDER,
    )
    return upsert_corrections(
        target_df, get_latest_per_key(valid_df, spec.id, DELIVERY_ORDER), spec.id
    )


def merge_sheets(
    target_df: DataFrame, lines_df: DataFrame, spec: TableSpec, out: Folder
) -> Published:
    """Publish the result of :func:`build_merged_table` as ``accounts``."""
    with out.new_version() as version_folder:
        build_merged_table(target_df, lines_df, spec).write.parquet(
            f"{version_folder.path}/accounts"
        )
    return Published(
        version_folder, out.spark.read.parquet(f"{version_folder.path}/accounts")
    )


def merge_sheets_into_accounts(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Upsert the latest corrections and new accounts, then publish and return the merged table."""
    accounts_df = spark.read.parquet(f"{data_dir}/accounts.parquet")
    lines_df = spark.read.parquet(f"{data_dir}/account_sheets.parquet")
    return merge_sheets(accounts_df, lines_df, ACCOUNTS, Folder.at(spark, out)).table
