"""Read downloaded files: registry CSV files with differing headers, key files and saved pages.

Spark's CSV reader applies one schema to all files, matches columns by position and silently repairs
invalid quoting. Here each file has its own header and malformed lines must be detected, so files
are read as text and parsed with column expressions. Each file type may also be packed into a
Parquet table in the same directory, which avoids the small files problem. A standalone file takes
precedence over a packed file with the same name.
"""

import hashlib
import re
import shutil
import uuid
from collections.abc import Collection, Sequence
from decimal import Decimal
from typing import NamedTuple

import pyarrow as pa
from pyarrow.fs import FileSystem, FileType
from pyspark.sql import Column, DataFrame, DataFrameReader, Row, SparkSession, Window
from pyspark.sql import functions as F

from almoner.functions.skew import (
    N_SALTS,
    fits_broadcast,
    split_by_bloom_filter,
    with_neighbours,
)
from almoner.schemas import KEY_HEADER
from almoner.workspace import ensure_checkpoint_dir, get_shared_dir

# Names of the Parquet tables that hold a directory's packed files.
PACKED_REGISTRY = "registry_lines.parquet"
PACKED_PAGES = "saved_pages.parquet"

CSV_SUFFIX = ".csv"
PAGE_SUFFIX = "_html.txt"
LEADING_BYTE_ORDER_MARK = r"\A\x{FEFF}"

# Spark's file sources skip file names with these prefixes.
HIDDEN_PREFIXES = ("_", ".")
HIDDEN_PATTERN = "[_.]*"

# File name prefix that makes the copy of a hidden file visible to Spark.
COPY_PREFIX = "v"

# NUL never occurs in a path, so a list of paths can be passed to or from the JVM as one string.
PATH_SEPARATOR = "\0"

# Options for a lossless round trip through standard CSV. Quoting every cell preserves rows with a
# single null or blank value, which would otherwise be written as empty lines.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "quoteAll": True,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "lineSep": "\n",
    "multiLine": True,
}

# A quoted cell ends at its closing quote, with embedded quotes escaped by doubling.
# An unquoted cell is literal text up to the next comma.
QUOTED_TEXT = r'(?:[^"]++|"")*+'
CELL = rf'(?:"{QUOTED_TEXT}"|(?!")[^,]*+)'


class CsvScan(NamedTuple):
    """File-level and record-level results of scanning a directory of CSV files."""

    # One row per file: file_name, status, header, n_rows, n_malformed.
    files: DataFrame
    # One row per data line: file_name, line_no, line_text, status, header, cells.
    records: DataFrame


class ListedFile(NamedTuple):
    """A directory entry with its fully qualified path."""

    name: str
    path: str
    n_bytes: int
    modified_ms: int

    @property
    def version(self) -> str:
        """A hash of the file's metadata that changes when the file is replaced."""
        return hashlib.sha256(repr(tuple(self)).encode()).hexdigest()[:32]


def read_registry(
    spark: SparkSession, folder: str, numbered: bool = False, multiline: bool = False
) -> CsvScan:
    """Scan the CSV files in ``folder``, including those in its packed table if present.

    For ``numbered``, see `read_lines`. With ``multiline``, quoted cells may contain line breaks.
    """
    separator = "\n" if multiline else None
    if not list_files(spark, folder, pattern=PACKED_REGISTRY):
        lines = read_lines(spark, folder, None, numbered, separator)
    else:
        lines = spark.read.parquet(f"{folder}/{PACKED_REGISTRY}")
        if files := list_files(spark, folder, pattern=f"*{CSV_SUFFIX}"):
            lines = lines.join(
                _create_file_names_df(spark, files), "file_name", "left_anti"
            )
            lines = lines.unionByName(
                read_listed_lines(spark, files, numbered, separator)
            )
    return scan_csv_lines(merge_multiline_records(lines) if multiline else lines)


def merge_multiline_records(lines: DataFrame) -> DataFrame:
    """Merge LF-delimited lines into CSV records, preserving line breaks inside quotes.

    A line's ending quote state depends on its starting state, and therefore on all preceding lines.
    To parse large files in parallel, each line is evaluated independently for both starting states.
    It either preserves, toggles or unconditionally sets the state, and running counts of these
    transitions give the state at every line. An unclosed quote produces one malformed record.
    """
    text = F.col("line_text")
    opens_quote = F.col("opens")
    closes_quote = F.col("closes")
    cell_pattern = rf'(?:"{QUOTED_TEXT}"|(?!")[^,\r]*+)'
    lines = lines.withColumns(
        {
            "opens": text.rlike(rf'\A(?:{cell_pattern}[,\r])*+"{QUOTED_TEXT}\z'),
            "closes": text.rlike(rf'\A{QUOTED_TEXT}"(?:[,\r]{cell_pattern})*+\z'),
        }
    )

    is_toggle = opens_quote & closes_quote
    events = lines.filter(opens_quote | closes_quote).drop("line_text")
    events = with_neighbours(
        events, "file_name", ["line_no"], weight=is_toggle.cast("int")
    ).select(*events.columns, F.col("running_total").alias("n_swaps"))
    n_toggles_since_set = F.col("n_swaps") - F.coalesce("previous.n_swaps", F.lit(0))
    starts_in_quotes = F.coalesce("previous.opens", F.lit(False)) != (
        n_toggles_since_set % 2 == 1
    )
    transitions = (
        with_neighbours(
            events.filter(~is_toggle), "file_name", ["line_no"], ["opens", "n_swaps"]
        )
        .filter(starts_in_quotes != opens_quote)
        .select("file_name", "line_no")
        .union(events.filter(is_toggle).select("file_name", "line_no"))
        .withColumn("change", F.lit(1))
        .checkpoint()
    )

    # Files that never leave a quote open need no merging, so their lines skip the shuffle.
    multiline_files = transitions.select("file_name").distinct().checkpoint()
    lines = lines.select("file_name", "line_no", "line_text")
    lines, single_line_records = split_by_bloom_filter(
        lines, multiline_files, "file_name"
    )

    # A multiline record spans from an odd-numbered state transition to the next even-numbered one.
    n_transitions = F.col("running_total")
    change = F.col("change")
    is_multiline = (n_transitions % 2 == 1) | (change == 1)
    is_unclosed = (n_transitions % 2 == 1) & (n_transitions == F.col("key_total"))
    flagged = lines.join(transitions, ["file_name", "line_no"], "left")
    flagged = with_neighbours(
        flagged.fillna({"change": 0}), "file_name", ["line_no"], (), change
    )
    sorted_lines = F.sort_array(F.collect_list(F.struct("line_no", "line_text")))[
        "line_text"
    ]
    merged = (
        flagged.filter(is_multiline & (~is_unclosed | (change == 1)))
        .groupBy("file_name", F.ceil(n_transitions / 2))
        .agg(
            F.min("line_no").alias("line_no"),
            F.array_join(sorted_lines, "\n").alias("line_text"),
        )
        .select("file_name", "line_no", "line_text")
        .union(
            flagged.filter(~is_multiline).select("file_name", "line_no", "line_text")
        )
        .union(single_line_records)
    )

    # A carriage return outside quotes also terminates a record.
    lenient_cell = rf'(?:"{QUOTED_TEXT}")?+[^,\r]*+'
    records = F.regexp_extract_all(
        text, F.lit(f"{lenient_cell}(?:,{lenient_cell})*+"), 0
    )
    exploded = F.posexplode(
        F.when(text.contains("\r"), records).otherwise(F.array(text))
    )
    return merged.select(
        "file_name", "line_no", exploded.alias("piece", "line_text")
    ).select("file_name", F.struct("line_no", "piece").alias("line_no"), "line_text")


def scan_csv_lines(lines: DataFrame) -> CsvScan:
    """Parse ``(file_name, line_no, line_text)`` rows as CSV, using each file's own header.

    Only top-level ``.csv`` files are parsed, and blank lines are skipped. A line is malformed, and
    its ``cells`` are null, if it or its header has invalid quoting or if it has more cells than the
    header. A file's ``status`` is ``ignored`` (by name), ``empty``, ``unreadable`` (a malformed
    header or line) or ``read``. Duplicate column names after the first occurrence are replaced
    with empty strings.

    A single pass aggregates the lines to one row per file, which is joined back to the lines. The
    plan size is thus independent of the number of files and headers, and large files are processed
    in parallel.
    """
    ensure_checkpoint_dir(lines.sparkSession)
    file_name = F.col("file_name")
    text = F.col("line_text")
    is_csv_file = file_name.endswith(CSV_SUFFIX) & ~file_name.contains("/")
    is_csv_line = is_csv_file & (text != "")

    # A line's cell count can only be validated once the header is known. Pre-aggregating by cell
    # count leaves just a few rows per file to validate.
    header_text = F.regexp_replace("top.line_text", LEADING_BYTE_ORDER_MARK, "")
    width_counts = (
        lines.withColumn("line_text", F.when(is_csv_line, text))
        .groupBy("file_name", F.array_size(split_cells(text)).alias("width"))
        .agg(
            F.count(text).alias("n_lines"),
            F.min(F.when(text.isNotNull(), F.struct("line_no", "line_text"))).alias(
                "first"
            ),
        )
        .withColumn("top", F.min("first").over(Window.partitionBy("file_name")))
        .withColumn("header", split_cells(header_text))
    )
    n_rows = F.col("n_lines") - F.when(F.col("first") == F.col("top"), 1).otherwise(0)
    n_malformed = F.when(F.col("width") <= F.array_size("header"), 0).otherwise(n_rows)
    status = (
        F.when(~is_csv_file, "ignored")
        .when(F.col("header_line_no").isNull(), "empty")
        .when(F.col("header").isNull() | (F.col("n_malformed") > 0), "unreadable")
        .otherwise("read")
    )
    deduplicated_header = F.transform(
        "header",
        lambda cell, i: F.when(
            F.array_position("header", cell) == i + 1, cell
        ).otherwise(""),
    )
    files = (
        width_counts.groupBy(
            "file_name", F.col("top.line_no").alias("header_line_no"), "header"
        )
        .agg(F.sum(n_rows).alias("n_rows"), F.sum(n_malformed).alias("n_malformed"))
        .withColumns({"status": status, "header": deduplicated_header})
        .checkpoint()
    )

    headers = files.select("file_name", "header_line_no", "status", "header")
    if fits_broadcast(headers):
        joined = lines.filter(is_csv_line).join(F.broadcast(headers), "file_name")
    else:
        salted = lines.filter(is_csv_line).withColumn(
            "salt", F.pmod(F.hash("line_no"), N_SALTS)
        )
        salted_headers = (
            salted.select("file_name", "salt").distinct().join(headers, "file_name")
        )
        joined = salted.join(salted_headers, ["file_name", "salt"])

    valid_cells = F.when(
        F.array_size("cells") <= F.array_size("header"), F.col("cells")
    )
    records = (
        joined.filter(F.col("line_no") > F.col("header_line_no"))
        # Using a generator stops Spark from inlining the split into every filter on a cell.
        .withColumn("cells", F.explode(F.array(split_cells(text)))).select(
            "file_name",
            "line_no",
            "line_text",
            "status",
            "header",
            valid_cells.alias("cells"),
        )
    )
    return CsvScan(files.drop("header_line_no"), records)


def get_cell_by_header(
    header_name: str | Column, null_tokens: Collection[str] = ()
) -> Column:
    """Return the untrimmed cell for ``header_name``, or null if missing, empty or a null token."""
    cell = F.get("cells", F.array_position("header", header_name).cast("int") - 1)
    for token in ("", *null_tokens):
        cell = F.nullif(cell, F.lit(token))
    return cell


def split_cells(line: Column) -> Column:
    """Split a one-line CSV record into unquoted cells, or return null if its quoting is invalid."""

    def unquote(cell: Column) -> Column:
        unquoted = F.replace(
            F.substr(cell, F.lit(2), F.length(cell) - 2), F.lit('""'), F.lit('"')
        )
        return F.when(cell.startswith('"'), unquoted).otherwise(cell)

    raw_cells = F.regexp_extract_all(F.concat(line, F.lit(",")), F.lit(f"({CELL}),"))
    return F.when(~line.contains('"'), F.split(line, ",")).when(
        line.rlike(rf"\A{CELL}(?:,{CELL})*+\z"), F.transform(raw_cells, unquote)
    )


def read_key_file(
    spark: SparkSession, key_file: str, numbered: bool = False
) -> DataFrame:
    """Read a key file as ``line_text`` rows and parse each line's key into ``ein``.

    ``key_file`` is a CSV file, a CSV dataset, or a ``.parquet`` table of ``(line_no, line_text)``.
    For CSV, ``line_no`` requires an extra pass and is added only if ``numbered`` is set.

    A line's key is its untrimmed cells joined by a comma and a space. ``ein`` is null for blank
    lines, header lines at any position, and lines with invalid quoting (flagged as ``broken``).
    """
    if key_file.rstrip("/").endswith(".parquet"):
        lines = spark.read.parquet(key_file)
    elif numbered:
        lines = read_lines(spark, key_file)
    else:
        lines = spark.read.text(key_file).select(
            F.make_valid_utf8("value").alias("line_text")
        )
    text = F.col("line_text")
    is_malformed = text.isNotNull() & _join_cells(text).isNull()
    return lines.withColumns({"ein": parse_key_line(text), "broken": is_malformed})


def parse_key_line(text: Column) -> Column:
    """Parse the key from a line of a key file, following the rules in `read_key_file`."""
    key = _join_cells(text)
    return F.when(~key.isin("", KEY_HEADER), key)


def read_saved_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Read the page files in ``folder`` and its packed table as ``(file_name, content)`` rows.

    Only the names of hidden files, which are rare, pass through Python on the driver.
    """
    file_name, jvm = F.col("file_name"), spark._jvm
    root = jvm.org.apache.hadoop.fs.Path(folder)
    file_system = root.getFileSystem(spark._jsc.hadoopConfiguration())
    if not file_system.exists(root):
        raise FileNotFoundError(folder)

    pages = spark.createDataFrame([], "file_name string, content binary").limit(0)
    if file_system.exists(root.suffix(f"/{PACKED_PAGES}")):
        pages = spark.read.parquet(f"{folder}/{PACKED_PAGES}")
    pattern = jvm.org.apache.hadoop.fs.Path(f"{glob_literal(folder)}/*{PAGE_SUFFIX}")
    if not file_system.globStatus(pattern):
        return pages

    # Spark's reader returns no row for a zero-byte file but still lists it in inputFiles().
    # Convert that list to a DataFrame without leaving the JVM.
    scan = spark.read.load(
        folder, format="binaryFile", pathGlobFilter=f"*{PAGE_SUFFIX}"
    )
    paths = spark._jsparkSession.createDataset(
        jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(scan._jdf.inputFiles()),
        jvm.org.apache.spark.sql.Encoders.STRING(),
    )
    encoded_name = F.replace(
        F.substring_index("value", "/", -1), F.lit("+"), F.lit("%2B")
    )
    names = DataFrame(paths.toDF(), spark).select(
        F.url_decode(encoded_name).alias("file_name")
    )
    names = names.filter(file_name.endswith(PAGE_SUFFIX))
    non_empty = scan.select(
        F.substring_index("path", "/", -1).alias("file_name"), "content"
    )
    empty = names.join(non_empty, "file_name", "left_anti").withColumn(
        "content", F.lit(b"")
    )
    pages = (
        pages.join(names, "file_name", "left_anti")
        .unionByName(non_empty)
        .unionByName(empty)
    )

    hidden = list_files(spark, folder, pattern=HIDDEN_PATTERN + PAGE_SUFFIX)
    if hidden := [file for file in hidden if file.name.endswith(PAGE_SUFFIX)]:
        hidden_names = _create_file_names_df(spark, hidden)
        copy_name = F.substring_index("path", "/", -1)
        copies = _load(
            spark.read.format("binaryFile"), _copy_hidden_files(spark, hidden)
        ).select(
            F.substr(copy_name, F.lit(len(COPY_PREFIX) + 1)).alias("file_name"),
            "content",
        )
        empty = _create_file_names_df(
            spark, [file for file in hidden if file.n_bytes == 0]
        )
        pages = (
            pages.join(hidden_names, "file_name", "left_anti")
            .unionByName(copies)
            .unionByName(empty.withColumn("content", F.lit(b"")))
        )
    return pages


def list_files(
    spark: SparkSession,
    path: str,
    pattern: str | None = None,
    only: Collection[str] | None = None,
) -> list[ListedFile]:
    """List the file or directory at ``path`` non-recursively. Subdirectory names end in a slash.

    A glob ``pattern`` filters entries by name and matches nothing if the directory is missing.
    Names in ``only`` are looked up individually, without listing the rest of the directory. Any
    other listing makes a constant number of JVM calls, regardless of the number of files.
    """
    jvm = spark._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path
    commons = jvm.org.apache.commons
    root = hadoop_path(f"{glob_literal(path)}/{pattern}" if pattern else path)
    file_system = root.getFileSystem(spark._jsc.hadoopConfiguration())
    if not pattern and not file_system.exists(root):
        raise FileNotFoundError(path)
    if only is None:
        listing = (
            file_system.globStatus(root) if pattern else file_system.listStatus(root)
        )
        iterator_utils = commons.collections4.IteratorUtils
        statuses = iterator_utils.toList(iterator_utils.getIterator(listing))
    else:
        paths = (hadoop_path(f"{path}/{name}") for name in sorted(only))
        statuses = [
            file_system.getFileStatus(file)
            for file in paths
            if file_system.exists(file)
        ]
    if not statuses:
        return []

    def get_values(getter: str) -> list[str]:
        transformer = commons.collections4.TransformerUtils.invokerTransformer(getter)
        values = commons.collections4.CollectionUtils.collect(statuses, transformer)
        return commons.lang3.StringUtils.join(values, PATH_SEPARATOR).split(
            PATH_SEPARATOR
        )

    columns = map(
        get_values, ["getPath", "isDirectory", "getLen", "getModificationTime"]
    )
    return [
        ListedFile(
            uri.rsplit("/", 1)[-1] + "/" * (is_dir == "true"),
            uri,
            int(size),
            int(mtime),
        )
        for uri, is_dir, size, mtime in zip(*columns)
    ]


def read_lines(
    spark: SparkSession,
    path: str,
    only: Collection[str] | None = None,
    numbered: bool = True,
    separator: str | None = None,
) -> DataFrame:
    """Read a file, or a directory's CSV files, as ``(file_name, line_no, line_text)`` rows.

    With ``numbered``, which requires an extra pass, lines are numbered from 1. Otherwise
    ``line_no`` is only monotonically increasing within a file. Lines are split on ``separator``,
    or on any line break by default. Empty files and other directory entries each produce one row
    with null text so that they can be reported. ``only`` restricts the read to the named files.
    """
    files = list_files(spark, path, only=only)
    is_file = [file.name for file in files] == [path.rsplit("/", 1)[-1]]
    return read_listed_lines(
        spark, files, numbered, separator, "" if is_file else CSV_SUFFIX
    )


def read_listed_lines(
    spark: SparkSession,
    files: Sequence[ListedFile],
    numbered: bool = True,
    separator: str | None = None,
    suffix: str = CSV_SUFFIX,
) -> DataFrame:
    """Return `read_lines` output for ``files``, reading only those that end in ``suffix``."""
    ensure_checkpoint_dir(spark)
    visible, hidden, skipped = [], [], []
    for file in files:
        if not file.name.endswith(suffix) or file.n_bytes == 0:
            skipped.append(file)
        else:
            (hidden if file.name.startswith(HIDDEN_PREFIXES) else visible).append(file)

    def scan_text_files(paths: list[str], prefix: str) -> DataFrame:
        encoded_name = F.replace("_metadata.file_name", F.lit("+"), F.lit("%2B"))
        options = {"lineSep": separator} if separator else {}
        df = _load(spark.read.format("text").options(**options), paths).select(
            F.substr(F.url_decode(encoded_name), F.lit(len(prefix) + 1)).alias(
                "file_name"
            ),
            F.col("_metadata.file_block_start").alias("block"),
            F.monotonically_increasing_id().alias("row"),
            F.col("value").cast("binary").alias("content"),
        )
        # Row IDs depend on the input splits, which Spark recomputes per query from the available
        # cores. Going through the scan's RDD pins the splits without materializing the data.
        pinned_jdf = spark._jsparkSession.createDataFrame(
            df._jdf.rdd(), df._jdf.schema()
        )
        return DataFrame(pinned_jdf, spark)

    lines = _create_file_names_df(spark, skipped).withColumns(
        {"block": F.lit(0), "row": F.lit(0), "content": F.lit(None).cast("binary")}
    )
    if visible:
        lines = lines.unionByName(scan_text_files([file.path for file in visible], ""))
    if hidden:
        lines = lines.unionByName(
            scan_text_files(_copy_hidden_files(spark, hidden), COPY_PREFIX)
        )

    line_no = F.col("block").cast("decimal(16)") * F.lit(Decimal(2**63)) + F.col("row")
    if numbered:
        # Row IDs are consecutive within a block, so one offset per block maps them to line numbers.
        running_sum = F.sum("n_lines").over(
            Window.partitionBy("file_name").orderBy("block")
        )
        offsets = (
            lines.groupBy("file_name", "block")
            .agg(F.max("row").alias("last_row"), F.count("*").alias("n_lines"))
            .select(
                "file_name", "block", (running_sum - F.col("last_row")).alias("offset")
            )
            .checkpoint()
        )
        offsets = F.broadcast(offsets) if fits_broadcast(offsets) else offsets
        lines = lines.join(offsets, ["file_name", "block"])
        line_no = F.col("row") + F.col("offset")
    line_text = F.make_valid_utf8(F.col("content").cast("string"))
    return lines.select(
        "file_name", line_no.alias("line_no"), line_text.alias("line_text")
    )


def glob_literal(path: str) -> str:
    """Escape glob metacharacters so that ``path`` matches literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def _join_cells(text: Column) -> Column:
    return F.when(
        ~text.contains('"'), F.replace(text, F.lit(","), F.lit(", "))
    ).otherwise(F.array_join(split_cells(text), ", "))


def _create_file_names_df(
    spark: SparkSession, files: Sequence[ListedFile]
) -> DataFrame:
    names = pa.array([file.name for file in files], pa.string())
    return spark.createDataFrame(pa.table({"file_name": names}))


def _load(reader: DataFrameReader, paths: Sequence[str]) -> DataFrame:
    """Load ``paths``, passing them to the JVM in bulk to avoid one Py4J call per path."""
    jvm = reader._spark._jvm
    joined_paths = PATH_SEPARATOR.join(map(glob_literal, paths))
    patterns = jvm.org.apache.commons.lang3.StringUtils.split(
        joined_paths, PATH_SEPARATOR
    )
    return DataFrame(reader._jreader.load(patterns), reader._spark)


def _copy_hidden_files(spark: SparkSession, files: Sequence[ListedFile]) -> list[str]:
    """Copy hidden files to names that Spark can read and return the new paths.

    Copies are made on the executors and cached in the shared directory by file version, so each
    version is copied only once across all reads and applications.
    """
    cache_dir = f"{get_shared_dir(spark)}/visible-copies"
    copy_paths = [
        f"{cache_dir}/{file.version}/{COPY_PREFIX}{file.name}" for file in files
    ]

    def resolve_path(path: str) -> tuple[FileSystem, str]:
        base_uri, fs_path = re.fullmatch(r"(?s)(\w+:(?://[^/]*)?)(.*)", path).groups()
        file_system, root = FileSystem.from_uri(
            re.sub(r"^s3[an]:", "s3:", base_uri) + "/"
        )
        return file_system, root.rstrip("/") + fs_path

    def copy_file(file: Row) -> None:
        (source_fs, source), (target_fs, target) = resolve_path(
            file.path
        ), resolve_path(file.copy)
        if target_fs.get_file_info(target).type == FileType.File:
            return
        parent = target.rpartition("/")[0]
        target_fs.create_dir(parent)
        # Write to a hidden temp file, then rename it, so that failed or retried tasks are safe.
        temp_path = f"{parent}/_{uuid.uuid4().hex}"
        with (
            source_fs.open_input_file(source) as reader,
            target_fs.open_output_stream(temp_path, compression=None) as writer,
        ):
            shutil.copyfileobj(reader, writer, 2**23)
        target_fs.move(temp_path, target)

    path_pairs = [(file.path, copy_path) for file, copy_path in zip(files, copy_paths)]
    spark.createDataFrame(path_pairs, "path string, copy string").foreach(copy_file)
    return copy_paths
