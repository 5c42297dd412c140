"""Reading raw feed files.

Feeds arrive as CSV files below a landing root: ``raw/`` for the first full load and
``partitions/YYYY-MM-DD/`` for daily drops. They can be read straight from storage
(:func:`read_feed_files`) or from a table holding one row per physical line
(``file_path``, ``line_no``, ``line``), which is how the landing zone is mirrored for
audits. Parsing stays in Spark's own CSV code (``from_csv``), so lines are split in
parallel with no Python per row.
"""

from __future__ import annotations

import csv
import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerwatch.operators.cleaning import normalize_column_name, source_columns
from ledgerwatch.schemas import FEED_SCHEMA, VALUE_COLUMNS
from ledgerwatch.sources.tables import staged

BYTE_ORDER_MARK = "\ufeff"

# CSV dialect of the feeds: comma separated, double quotes, a doubled quote escapes one.
CSV_OPTIONS = {"sep": ",", "quote": '"', "escape": '"', "mode": "PERMISSIVE"}


class NoFeedFilesError(FileNotFoundError):
    """Raised when a landing folder holds no transaction feed file."""


def file_name(path: Column | str) -> Column:
    p = F.col(path) if isinstance(path, str) else path
    return F.regexp_extract(p, r"([^/]*)$", 1)


def transaction_file_filter(prefix: str) -> Column:
    """Files below ``prefix`` ending in ``.csv`` (case-sensitive) whose name contains
    ``Trans``."""
    return (
        F.col("file_path").startswith(prefix)
        & F.col("file_path").endswith(".csv")
        & file_name("file_path").contains("Trans")
    )


def landing_prefix(mode: str, folder_date: str | dt.date | None = None) -> str:
    """Folder of a full load (``raw/``) or of one daily drop."""
    if mode == "full":
        return "raw/"
    if mode == "daily":
        if folder_date is None:
            raise ValueError("daily mode needs a folder date")
        return f"partitions/{folder_date}/"
    raise ValueError(f"unknown mode {mode!r}; use 'full' or 'daily'")


def strip_line_end(line: Column | str) -> Column:
    """A carriage return before the newline is not data."""
    c = F.col(line) if isinstance(line, str) else line
    return F.regexp_replace(c, "\r$", "")


def parse_fields(line: Column | str, width: int) -> Column:
    """Split a CSV line into a struct: ``fields``, an array of ``width`` strings with NULL
    for empty ones, and ``whole``, false if the line has another number of fields. Both
    come from one pass of Spark's CSV parser, so quotes count the same for both."""
    schema = ", ".join([*(f"f{i} string" for i in range(width)), "misfit string"])
    parsed = F.from_csv(line, schema, {**CSV_OPTIONS, "columnNameOfCorruptRecord": "misfit"})
    return F.struct(F.array(*[parsed[f"f{i}"] for i in range(width)]).alias("fields"), parsed["misfit"].isNull().alias("whole"))


def _check_files(files: DataFrame, what: str) -> None:
    if files.limit(1).count() == 0:
        raise NoFeedFilesError(f"no transaction feed file found for {what}")


def land_bronze(
    lines: DataFrame, mode: str, folder_date: str | dt.date | None = None
) -> tuple[DataFrame, DataFrame]:
    """Parse transaction feed lines by position into bronze rows.

    Returns ``(rows, quarantine)``. ``rows`` has the eleven value columns typed as in
    the bronze table plus ``source_file``; ``quarantine`` keeps each unreadable line
    with its file, line number and the reason. Line 1 of every file is a header and is
    skipped whatever its text, blank lines are skipped, repeats are kept.
    """
    prefix = landing_prefix(mode, folder_date)
    selected = lines.filter(transaction_file_filter(prefix))
    _check_files(selected.select("file_path"), prefix)
    return parse_feed_lines(selected)


def parse_feed_lines(selected: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(rows, quarantine)`` of transaction feed lines; see :func:`land_bronze`."""
    data = selected.filter(F.col("line_no") > 1).withColumn("_text", strip_line_end("line"))
    data = data.filter(F.trim(F.col("_text")) != "")
    width = len(FEED_SCHEMA.fields)
    parsed = data.withColumn("_line", parse_fields("_text", width))
    typed = []
    problems = []
    for i, field in enumerate(FEED_SCHEMA.fields):
        text = F.col("_line.fields")[i]
        if field.dataType.simpleString() == "string":
            typed.append(text.alias(field.name))
        else:
            value = text.try_cast(field.dataType)
            typed.append(value.alias(field.name))
            problems.append(F.when(text.isNotNull() & value.isNull(), F.lit(f"unreadable {field.name}")))
    reason = F.coalesce(
        F.when(~F.col("_line.whole"), F.lit(f"not {width} fields")),
        *problems,
    )
    checked = parsed.withColumn("_reason", reason)
    rows = checked.filter(F.col("_reason").isNull()).select(
        *typed, F.col("file_path").alias("source_file")
    )
    quarantine = checked.filter(F.col("_reason").isNotNull()).select(
        "file_path", "line_no", "line", F.col("_reason").alias("reason")
    )
    return rows, quarantine


def _split_header(text: str) -> list[str]:
    text = text.rstrip("\r")
    if text.startswith(BYTE_ORDER_MARK):
        text = text[len(BYTE_ORDER_MARK):]
    return next(csv.reader([text]), [])


def header_names(fields: list[str]) -> list[str]:
    """Normalized header names; a repeated name takes its 0-based position as suffix."""
    names = [normalize_column_name(f) for f in fields]
    repeated = {n for n in names if names.count(n) > 1}
    return [f"{n}{i}" if n in repeated else n for i, n in enumerate(names)]


def _file_headers(lines: DataFrame, files: Column) -> list[tuple[str, str]]:
    """(file, header line) of every selected file. One short row per file reaches the
    driver; the number of feed files is small next to their lines."""
    heads = lines.filter(files & (F.col("line_no") == 1)).select("file_path", "line")
    return [(r.file_path, r.line) for r in heads.collect()]


def read_feeds_by_header(lines: DataFrame, prefix: str = "raw/") -> tuple[DataFrame, DataFrame, DataFrame]:
    """Read feed files by their own headers into canonical text columns.

    Returns ``(rows, skipped_files, quarantine)``. Header names are normalized and
    role aliases resolved per file; files without a sender or receiver are skipped
    with the reason. Data lines whose field count differs from their header's go to
    the quarantine. Values stay text exactly as written; empty fields and absent
    columns are NULL.
    """
    spark = lines.sparkSession
    files = F.col("file_path").startswith(prefix) & F.col("file_path").endswith(".csv")
    layout, skipped = [], []
    for path, header in _file_headers(lines, files):
        names = header_names(_split_header(header))
        sources = source_columns(names)
        positions = [names.index(sources[c]) + 1 if c in sources else 0 for c in VALUE_COLUMNS]
        missing = [c for c, p in zip(VALUE_COLUMNS, positions) if c in ("from_id", "to_id") and p == 0]
        if missing:
            skipped.append((path, "no " + " or ".join("sender" if m == "from_id" else "receiver" for m in missing) + " column"))
        else:
            layout.append((path, len(names), positions))
    layout_df = spark.createDataFrame(
        [(p, w, pos) for p, w, pos in layout] or [("", 0, [0] * len(VALUE_COLUMNS))],
        "file_path string, _width int, _pos array<int>",
    ).filter(F.col("_width") > 0)
    skipped_df = spark.createDataFrame(skipped, "file_path string, reason string")
    data = lines.filter(files & (F.col("line_no") > 1)).withColumn("_text", strip_line_end("line"))
    data = data.filter(F.trim(F.col("_text")) != "")
    joined = data.join(layout_df, "file_path")
    # Feeds come in a few layouts; each line is parsed by the width of its own file.
    line = F.lit(None)
    for width in sorted({w for _, w, _ in layout}):
        line = F.when(F.col("_width") == width, parse_fields("_text", width)).otherwise(line)
    parsed = joined.withColumn("_line", line if layout else parse_fields("_text", 1))
    values = [
        F.when(F.col("_pos")[i] > 0, F.get("_line.fields", F.col("_pos")[i] - 1)).alias(c)
        for i, c in enumerate(VALUE_COLUMNS)
    ]
    rows = parsed.filter("_line.whole").select("file_path", *values)
    quarantine = parsed.filter("not _line.whole").select(
        "file_path", "line_no", "line", F.concat(F.lit("not "), F.col("_width").cast("string"), F.lit(" fields")).alias("reason")
    )
    return rows, skipped_df, quarantine


def csv_column_profile(lines: DataFrame, column: str) -> DataFrame:
    """Per CSV file holding ``column`` in its header: data rows, non-blank values and
    distinct non-blank values of that column."""
    spark = lines.sparkSession
    files = F.col("file_path").endswith(".csv")
    layout = []
    for path, header in _file_headers(lines, files):
        fields = [f.strip(" ") for f in _split_header(header)]
        if column in fields:
            layout.append((path, fields.index(column) + 1))
    width = max([p for _, p in layout], default=1)
    layout_df = spark.createDataFrame(
        layout or [("", 0)], "file_path string, _pos int"
    ).filter(F.col("_pos") > 0)
    data = lines.filter(files & (F.col("line_no") > 1)).withColumn("_text", strip_line_end("line"))
    data = data.filter(F.trim(F.col("_text")) != "")
    joined = data.join(layout_df, "file_path")
    value = F.element_at(parse_fields("_text", width)["fields"], F.col("_pos"))
    blank = F.coalesce(F.regexp_replace(value, r"^\s+|\s+$", "") == "", F.lit(True))
    cells = joined.select("file_path", value.alias("_v"), blank.alias("_blank"))
    return cells.groupBy("file_path").agg(
        F.lit(column).alias("column_name"),
        F.count(F.lit(1)).cast("long").alias("data_rows"),
        F.count_if(~F.col("_blank")).cast("long").alias("non_blank"),
        F.count_distinct(F.when(~F.col("_blank"), F.col("_v"))).cast("long").alias("distinct_values"),
    )


# Data lines per written chunk of a feed file.
CHUNK_LINES = 1_000_000


def write_feed_files(lines: DataFrame, folder: str, prefix: str = "", chunk_lines: int = CHUNK_LINES) -> str:
    """Write the selected files' lines back out as CSV text files, lines in order.

    Each source file is cut into chunks of ``chunk_lines`` data lines, every chunk a
    file of its own that starts with the source file's header line, so no task has to
    hold a whole large file and a header-aware CSV reader sees the same records.
    Returns ``folder``.
    """
    chosen = lines.filter(F.col("file_path").startswith(prefix)) if prefix else lines
    text = strip_line_end("line")
    data = chosen.filter(F.col("line_no") > 1).select(
        "file_path", "line_no", text.alias("value"),
        F.floor((F.col("line_no") - 2) / F.lit(chunk_lines)).cast("long").alias("chunk"),
    )
    chunks = data.select("file_path", "chunk").distinct()
    headers = chosen.filter(F.col("line_no") == 1).select("file_path", text.alias("value"), F.col("line_no"))
    heads = headers.join(chunks, "file_path").select("file_path", "line_no", "value", "chunk")
    safe = F.regexp_replace("file_path", "[^A-Za-z0-9_.-]", "_")
    out = data.unionByName(heads).withColumn("file", F.concat(safe, F.lit("-"), F.col("chunk").cast("string")))
    (
        out.repartition("file")
        .sortWithinPartitions("file", "line_no")
        .select("file", "value")
        .write.mode("overwrite")
        .partitionBy("file")
        .text(folder)
    )
    return folder


def read_csv_inferred(spark: SparkSession, folder: str) -> DataFrame:
    """Read every CSV file below ``folder`` with a header and types guessed from the
    data. Inference costs an extra pass and turns codes such as ``0070`` into numbers;
    the typed readers avoid both."""
    return (
        spark.read.option("header", True)
        .option("inferSchema", True)
        .option("recursiveFileLookup", True)
        .options(**{k: v for k, v in CSV_OPTIONS.items() if k != "mode"})
        .csv(folder)
    )


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def _landing_paths(spark: SparkSession, root: str, mode: str, folder_dates: list[str | dt.date] | str | dt.date | None) -> list[str]:
    base = root.rstrip("/")
    if mode == "full":
        paths = [f"{base}/raw/"]
    elif mode == "daily":
        if folder_dates is None:
            folder_dates = [dt.datetime.now(dt.timezone.utc).date() - dt.timedelta(days=1)]
        elif isinstance(folder_dates, (str, dt.date)):
            folder_dates = [folder_dates]
        paths = [f"{base}/partitions/{d}/" for d in folder_dates]
    else:
        raise ValueError(f"unknown mode {mode!r}; use 'full' or 'daily'")
    paths = [p for p in paths if _exists(spark, p)]
    if not paths:
        raise NoFeedFilesError(f"no landing folder found below {base} for {mode} mode")
    return paths


def landed_dates(spark: SparkSession, root: str) -> list[str]:
    """Dates of the daily folders below a landing root, from their names alone."""
    jvm = spark.sparkContext._jvm
    folder = jvm.org.apache.hadoop.fs.Path(f"{root.rstrip('/')}/partitions")
    fs = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = fs.listStatus(folder) if fs.exists(folder) else []
    return sorted(s.getPath().getName() for s in found if s.isDirectory())


def read_feed_lines(
    spark: SparkSession, root: str, mode: str, folder_dates: list[str | dt.date] | str | dt.date | None = None
) -> DataFrame:
    """The physical lines of transaction feed files with their numbers: (file_path,
    line_no, line), the table that :func:`land_bronze` takes. Folders are chosen as in
    :func:`read_feed_files`.

    Large files are read in blocks by many tasks. Lines are counted per block, and a
    line's number is its place in the block after the lines of the blocks before it.
    """
    reader = spark.read.option("lineSep", "\n").option("pathGlobFilter", "*Trans*.csv").option("recursiveFileLookup", True)
    text = reader.text(_landing_paths(spark, root, mode, folder_dates))
    if not text.inputFiles():
        raise NoFeedFilesError(f"no transaction feed file found below {root} for {mode} mode")
    folder = "raw" if mode == "full" else "partitions"
    path = F.regexp_extract("_metadata.file_path", f"^.*/({folder}/.*)$", 1).alias("file_path")
    return numbered_lines(text.select(path, F.col("_metadata.file_block_start").alias("block"), F.col("value").alias("line")))


def numbered_lines(lines: DataFrame) -> DataFrame:
    """(file_path, line_no, line) from lines as they are read, with their file and the start
    of their ``block`` in it."""
    lines, _ = staged(lines.select("file_path", "block", F.monotonically_increasing_id().alias("place"), "line"), "feed-lines")
    blocks = lines.groupBy("file_path", "block").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("n"))
    before = F.sum("n").over(Window.partitionBy("file_path").orderBy("block")) - F.col("n")
    blocks = blocks.select("file_path", "block", (before - F.col("first") + 1).alias("shift"))
    return lines.join(blocks, ["file_path", "block"]).select("file_path", (F.col("place") + F.col("shift")).alias("line_no"), "line")


def read_feed_files(
    spark: SparkSession,
    root: str,
    mode: str,
    folder_dates: list[str | dt.date] | str | dt.date | None = None,
) -> DataFrame:
    """Read transaction feed files straight from a landing root, by position.

    Full mode reads every ``*Trans*.csv`` file below ``raw/``; daily mode reads only
    the listed date folders (default: yesterday, UTC), so no other folder is listed.
    The explicit schema keeps bank codes as text with their leading zeros and skips
    the inference pass. Fails when no matching file exists. Each row carries its
    ``source_file`` below the root.
    """
    paths = _landing_paths(spark, root, mode, folder_dates)
    reader = (
        spark.read.schema(FEED_SCHEMA)
        .option("header", True)
        .option("pathGlobFilter", "*Trans*.csv")
        .option("recursiveFileLookup", True)
        .options(**CSV_OPTIONS)
    )
    df = reader.csv(paths)
    if not df.inputFiles():
        raise NoFeedFilesError(f"no transaction feed file found below {root} for {mode} mode")
    folder = "raw" if mode == "full" else "partitions"
    return df.withColumn("source_file", F.regexp_extract(F.input_file_name(), f"^.*/({folder}/.*)$", 1))
