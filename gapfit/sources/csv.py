"""Read and write CSV files with headers, doubled-quote escaping and literal backslashes."""

from functools import reduce
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from gapfit.functions.parsing import (
    TYPE_PATTERNS,
    closes_quotes,
    ends_inside_quotes,
    parse_as,
)
from gapfit.functions.sql import quote

CSV_OPTIONS = {
    "header": True,
    "quote": '"',
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "encoding": "UTF-8",
    "maxColumns": 1 << 20,
}

_PRESERVE_WHITESPACE_OPTIONS = {
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_WIDENING_CASTS = {("int", "bigint"), ("int", "double"), ("bigint", "double")}
# Spark treats a line containing only tabs or other control characters as blank.
_CONTROL_CHAR_LINE_SQL = r"value RLIKE '\\A[\\x00-\\x20]++\\z' AND trim(value) != ''"
# Parser states at a line boundary: outside quotes, inside quotes, or unrecoverable.
_OUTSIDE, _IN_QUOTES, _LOST = range(3)


class _LineScan(NamedTuple):
    """Pre-scan result: files with multiline records, and whether control-character lines exist.

    If the scan was allowed to skip files, `is_trusted` is the predicate that selects them.
    """

    multiline_files: list[str]
    has_control_lines: bool
    is_trusted: Column | None


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    *,
    infer_types: bool = True,
    strict: bool = False,
    trusted_bytes: int = 0,
    **options: Any,
) -> DataFrame:
    """Read a CSV file or a directory of CSV files.

    A given `schema` is applied by position. Otherwise names come from the header and types are
    inferred, or left as strings if `infer_types` is false. Empty fields and values that cannot be
    parsed become null; `strict` also rejects lenient number formats that Spark accepts, such as
    ``1.5d``. Short lines are padded, extra fields are ignored and lines containing only spaces
    are skipped. Other `options` are passed to Spark.

    Files are split across tasks unless they contain multiline records. An unclosed quote corrupts
    only its own line. If the same file also has multiline records, record boundaries are ambiguous
    and a ValueError naming the file is raised.

    Detecting multiline records takes an extra pass. Files up to `trusted_bytes` skip it and are
    read unsplit; the caller must ensure they have no unclosed quotes or blank lines.
    """
    options = CSV_OPTIONS | options
    scan = _scan_lines(spark, path, options, trusted_bytes)
    if schema is None:
        use_multiline = bool(scan.multiline_files or trusted_bytes)
        reader = spark.read.options(**options, multiLine=use_multiline)
        schema = reader.csv(path, inferSchema=infer_types and not use_multiline).schema
        if infer_types and use_multiline:
            schema = _infer_csv_schema(
                _read_csv_files(spark, path, schema, scan, options)
            )
    elif isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    if not strict:
        return _read_csv_files(spark, path, schema, scan, options)

    dtypes = {field.name: field.dataType.simpleString() for field in schema}
    raw_fields = [
        (
            StructField(field.name, StringType())
            if dtypes[field.name] in TYPE_PATTERNS
            else field
        )
        for field in schema
    ]
    cast_exprs = (
        f"{parse_as(quote(name), dtype) if dtype in TYPE_PATTERNS else quote(name)} AS {quote(name)}"
        for name, dtype in dtypes.items()
    )
    return _read_csv_files(
        spark, path, StructType(raw_fields), scan, options
    ).selectExpr(*cast_exprs)


def read_csv_with_layout(
    spark: SparkSession, path: str, schema_ddl: str, **options: Any
) -> DataFrame:
    """Read CSV in strict mode with inferred types and conform it to `schema_ddl` by position.

    Inferred numeric types are widened as needed. If the column count differs or a type cannot be
    widened, the files are reread with the target schema, so only malformed values become null.
    """
    inferred_df = read_csv(spark, path, strict=True, **options)
    target_schema = StructType.fromDDL(schema_ddl)
    target_types = [field.dataType.simpleString() for field in target_schema]
    casts = {
        (source, target)
        for (_, source), target in zip(inferred_df.dtypes, target_types)
        if source != target
    }
    if len(inferred_df.columns) != len(target_schema) or not casts <= _WIDENING_CASTS:
        return read_csv(spark, path, target_schema, strict=True, **options)
    return inferred_df.toDF(*target_schema.names).to(target_schema)


def save_csv(
    df: DataFrame,
    path: str,
    *,
    single_file: bool = False,
    rows_per_file: int | None = None,
) -> None:
    """Write `df` to a new directory of CSV files.

    Leading and trailing spaces, quotes, line breaks, NaN and numeric precision are preserved;
    empty strings are read back as null. Each task writes its own file and rolls over after
    `rows_per_file` rows. With `single_file`, one task writes all rows, which is only suitable for
    small results; upstream stages still run in parallel.
    """
    writer = (df.repartition(1) if single_file else df).write
    if rows_per_file:
        writer = writer.option("maxRecordsPerFile", rows_per_file)
    writer.options(**CSV_OPTIONS, **_PRESERVE_WHITESPACE_OPTIONS).csv(
        path, lineSep="\n"
    )


def write_csv(df: DataFrame, path: str, *, single_file: bool = False) -> DataFrame:
    """Write `df` with `save_csv` and read it back with the same schema.

    Files are sized to fit one input split, so they can skip multiline detection. Larger files,
    caused by long strings or `single_file`, are scanned and split as usual.
    """
    spark = df.sparkSession
    rows_per_file = None if single_file else _rows_per_file(df)
    save_csv(df, path, single_file=single_file, rows_per_file=rows_per_file)
    # A single-column row has no delimiter, so it may be written as a blank line.
    trusted_bytes = _max_partition_bytes(spark) if len(df.columns) > 1 else 0
    # The parser allocates a new buffer of `maxColumns` fields for every file.
    options = {"lineSep": "\n", "maxColumns": len(df.columns)}
    return read_csv(spark, path, df.schema, trusted_bytes=trusted_bytes, **options)


def _max_partition_bytes(spark: SparkSession) -> int:
    return spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()


def _rows_per_file(df: DataFrame) -> int:
    """Estimate rows per split, assuming CSV doubles the row size, capped by the session limit."""
    line_bytes = 2 * df._jdf.schema().defaultSize() + len("\n")
    rows_per_split = max(1, _max_partition_bytes(df.sparkSession) // line_bytes)
    limit = int(df.sparkSession.conf.get("spark.sql.files.maxRecordsPerFile"))
    return min(rows_per_split, limit) if limit > 0 else rows_per_split


def _read_lines(spark: SparkSession, path: str, options: dict[str, Any]) -> DataFrame:
    return spark.read.options(**options).text(path)


def _scan_lines(
    spark: SparkSession, path: str, options: dict[str, Any], trusted_bytes: int
) -> _LineScan:
    """Track the quote state of every file larger than `trusted_bytes` in one parallel scan.

    Each line that opens or closes a quote defines a state transition, stored in ``step`` as an
    array that maps the current state to the next. Transitions are composed in order, first within
    each split and then across the splits of each file.
    """
    lines = _read_lines(spark, path, options)
    is_trusted = None
    if trusted_bytes:
        is_trusted = F.col("_metadata.file_size") <= trusted_bytes
        lines = lines.where(~is_trusted)
        if lines.rdd.getNumPartitions() == 0:
            return _LineScan([], has_control_lines=False, is_trusted=F.lit(True))

    still_in_quotes = ends_inside_quotes("""('"' || value)""")
    line_transitions = (
        lines.selectExpr(
            "_metadata.file_path AS file",
            "_metadata.file_block_start AS split",
            "monotonically_increasing_id() AS line",
            "value",
            f"{ends_inside_quotes('value')} AS opens",
            f"{closes_quotes('value')} AS closes",
            f"{_CONTROL_CHAR_LINE_SQL} AS control",
        )
        .where("opens OR closes OR control")
        .selectExpr(
            "*",
            f"""array(
                IF(opens, {_IN_QUOTES}, {_OUTSIDE}),
                CASE WHEN opens AND NOT closes THEN {_LOST}
                     WHEN {still_in_quotes} THEN {_IN_QUOTES} ELSE {_OUTSIDE} END,
                {_LOST}) AS step""",
        )
    )

    def compose_transitions(order_by: str) -> list[Column]:
        sorted_sql = f"sort_array(collect_list(struct({order_by}, step))).step"
        composed_sql = f"aggregate({sorted_sql}, sequence(0, {_LOST}), (s, t) -> transform(s, i -> t[i]))"
        flags = [F.max(flag).alias(flag) for flag in ("opens", "closes", "control")]
        return [F.expr(f"{composed_sql} AS step"), *flags]

    split_summaries = line_transitions.groupBy("file", "split").agg(
        *compose_transitions("line")
    )
    file_summaries = (
        split_summaries.groupBy("file").agg(*compose_transitions("split")).collect()
    )
    multiline_summaries = [row for row in file_summaries if row.opens and row.closes]
    if malformed_files := sorted(
        row.file for row in multiline_summaries if row.step[_OUTSIDE] != _OUTSIDE
    ):
        raise ValueError(
            f"a quote is not closed, among values that span lines, in {malformed_files[:10]}"
        )
    return _LineScan(
        [row.file for row in multiline_summaries],
        any(row.control for row in file_summaries),
        is_trusted,
    )


def _read_csv_files(
    spark: SparkSession,
    path: str,
    schema: StructType,
    scan: _LineScan,
    options: dict[str, Any],
) -> DataFrame:
    """Read each file in the mode `scan` requires, pruning other files with metadata filters."""
    is_multiline = F.col("_metadata.file_path").isin(scan.multiline_files)
    is_splittable = (
        ~is_multiline if scan.is_trusted is None else ~is_multiline & ~scan.is_trusted
    )
    dfs = [spark.read.options(**options).csv(path, schema).where(is_splittable)]
    if scan.is_trusted is not None:
        unsplit_df = spark.read.options(**options).csv(path, schema, multiLine=True)
        dfs.append(unsplit_df.where(scan.is_trusted))
    if scan.multiline_files:
        # In multiline mode, Spark keeps a line of spaces as a corrupt record with missing fields.
        read_schema = StructType([*schema, StructField("_malformed", StringType())])
        reader = spark.read.options(**options, columnNameOfCorruptRecord="_malformed")
        multiline_df = reader.csv(path, read_schema, multiLine=True).where(is_multiline)
        is_blank_line = r"_malformed RLIKE '\\A[ \\r\\n]*+\\z'"
        is_first_field_empty = (
            f"nullif(trim(STRING({quote(schema[0].name)})), '') IS NULL"
        )
        dfs.append(
            multiline_df.where(
                f"({is_blank_line} AND {is_first_field_empty}) IS NOT TRUE"
            ).drop("_malformed")
        )
    if scan.has_control_lines:
        control_lines = (
            _read_lines(spark, path, options)
            .where(is_splittable)
            .where(_CONTROL_CHAR_LINE_SQL)
        )
        first_column = F.col("value").try_cast(schema[0].dataType).alias(schema[0].name)
        dfs.append(control_lines.select(first_column))
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def _infer_csv_schema(raw_df: DataFrame) -> StructType:
    """Run Spark's CSV schema inference on a DataFrame of string columns."""
    spark = raw_df.sparkSession
    options = CSV_OPTIONS | {"header": False}
    # A placeholder first line sets the column count, even if there are no rows.
    placeholder_df = spark.range(1).select(
        F.lit(",".join(['""'] * len(raw_df.columns)))
    )
    lines = placeholder_df.union(
        raw_df.select(F.to_csv(F.struct("*"), options | _PRESERVE_WHITESPACE_OPTIONS))
    )
    java_dataset = getattr(lines._jdf, "as")(
        spark._jvm.org.apache.spark.sql.Encoders.STRING()
    )
    inferred_jdf = spark.read.options(**options, inferSchema=True)._jreader.csv(
        java_dataset
    )
    return DataFrame(inferred_jdf, spark).toDF(*raw_df.columns).schema
