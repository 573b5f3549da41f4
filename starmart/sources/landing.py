"""Read and write the landing folder, where tills upload their invoice files."""

import re
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from typing import NamedTuple
from urllib.parse import quote
from uuid import uuid4

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.convert import DATE_FORMATS, TIME_FORMATS
from starmart.operators.sizing import repartition_small_scan
from starmart.schema import CSV_FILES_TABLE
from starmart.sources.filesystem import Folder
from starmart.sources.scratch import Scratch
from starmart.sources.store import read_table

# Recursive lookup disables partition discovery for subfolders with names like ``day=1``.
_LINE_OPTIONS = {
    "pathGlobFilter": "*.csv",
    "recursiveFileLookup": "true",
    "lineSep": "\n",
}
# Names that Spark's readers skip as hidden, can't open, or would interpret as a glob pattern.
_UNSUPPORTED_NAME_PATTERN = r"^[._]|[:\\*?\[\]{}]"
_FIELD_PATTERN = r'(?:"[^"]*+")*+[^,\n]*+'
_BYTES_PER_TASK = 64 << 20
_BYTES_PER_BATCH = 1 << 20
# Above this many paths, Spark launches one listing task per path. Opening each small file is also slow.
_FILE_COUNT_THRESHOLD = 32
_SMALL_FILE_BYTES = 1 << 20


@dataclass(frozen=True)
class Dialect:
    """A folder's date and time formats (see ``functions.convert``), and whether quoted fields may span lines."""

    date_formats: Sequence[str] = DATE_FORMATS
    time_formats: Sequence[str] = TIME_FORMATS
    multi_line: bool = False


class LandingFile(NamedTuple):
    file_path: str
    size_bytes: int
    arrival_micros: int

    @property
    def has_odd_name(self) -> bool:
        return re.search(_UNSUPPORTED_NAME_PATTERN, self.file_path) is not None

    @property
    def holds_invoices(self) -> bool:
        return "/" not in self.file_path and self.file_path.endswith(".csv")


def is_invoice_file(path: Column) -> Column:
    """Check for a top-level file with a lowercase ``.csv`` extension. Only these files are loaded."""
    return ~path.contains("/") & path.endswith(".csv")


class Landing:
    """A landing folder. Files must appear atomically, so tills should upload with another extension and then rename.

    Spark reads the files in blocks. Files with unsupported names or potentially multiline records are each read whole
    by a single task. Small files are also read whole when there are many of them, with thousands per task.
    """

    def __init__(
        self, spark: SparkSession, location: str, dialect: Dialect = Dialect()
    ):
        self.spark = spark
        self.location = Folder(spark, location).location
        self.dialect = dialect

    def listing(self) -> list[LandingFile]:
        """Recursively list all files currently in the folder, regardless of name."""
        filesystem, root = fs.FileSystem.from_uri(_arrow_uri(self.location))
        file_infos = filesystem.get_file_info(fs.FileSelector(root, recursive=True))
        return [
            LandingFile(f.path[len(root) + 1 :], f.size, f.mtime_ns // 1_000)
            for f in file_infos
            if f.is_file
        ]

    def table(self, files: Sequence[LandingFile]) -> DataFrame:
        """Convert a file listing to a DataFrame with one column per ``LandingFile`` field."""
        schema = pa.schema(
            zip(LandingFile._fields, (pa.string(), pa.int64(), pa.int64()))
        )
        return self.spark.createDataFrame(
            pa.Table.from_pylist([file._asdict() for file in files], schema)
        )

    def files(self, subset: Sequence[LandingFile] | None = None) -> DataFrame:
        """Return ``file_path``, ``arrived_at``, ``size_bytes`` and ``file_text`` for all files, or for ``subset``."""
        files = self.listing() if subset is None else subset
        uri = _arrow_uri(self.location)

        def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            filesystem, root = fs.FileSystem.from_uri(uri)
            for batch in batches:
                contents, size = [], 0
                for end, path in enumerate(batch["file_path"].to_pylist(), 1):
                    with filesystem.open_input_stream(
                        f"{root}/{path}", compression=None
                    ) as stream:
                        contents.append(stream.read())
                    size += len(contents[-1])
                    if size >= _BYTES_PER_BATCH or end == len(batch):
                        yield batch[end - len(contents) : end].append_column(
                            "content", pa.array(contents, pa.binary())
                        )
                        contents, size = [], 0

        listing_df = self.table(files)
        num_tasks = max(
            self.spark.sparkContext.defaultParallelism,
            sum(f.size_bytes for f in files) // _BYTES_PER_TASK,
        )
        repartitioned_df = listing_df.repartition(
            min(num_tasks, len(files) or 1), "file_path"
        )
        return repartitioned_df.mapInArrow(
            read_files, f"{listing_df.schema.toDDL()}, content binary"
        ).select(
            "file_path",
            F.timestamp_micros("arrival_micros")
            .cast("timestamp_ntz")
            .alias("arrived_at"),
            "size_bytes",
            F.col("content").cast("string").alias("file_text"),
        )

    def lines(self, subset: Iterable[LandingFile] | None = None) -> DataFrame:
        """Read the non-empty records of all invoice files in file order, as ``file_path``, ``block_start``, ``line``.

        ``block_start`` is the offset of the line's file block. If ``subset`` is given, no other files are opened.
        """
        files = [
            file
            for file in (self.listing() if subset is None else subset)
            if file.holds_invoices
        ]
        many_files = len(files) > _FILE_COUNT_THRESHOLD

        def should_read_whole(file: LandingFile) -> bool:
            return (
                self.dialect.multi_line
                or many_files
                and file.size_bytes <= _SMALL_FILE_BYTES
                or file.has_odd_name
            )

        whole_files = list(filter(should_read_whole, files))
        paths = [
            f"{self.location}/{file.file_path}"
            for file in files
            if not should_read_whole(file)
        ]
        if not paths:
            return self._split_whole(whole_files)
        reader = self.spark.read.options(**_LINE_OPTIONS)
        lines_df = self._to_lines(
            reader.text(self.location if subset is None and not whole_files else paths)
        )
        return (
            lines_df.union(self._split_whole(whole_files)) if whole_files else lines_df
        )

    def stream_lines(self, files_per_batch: int | None = None) -> DataFrame:
        """Like ``lines``, but stream each file once on arrival, skipping unsupported names. No file spans batches."""
        reader = self.spark.readStream.options(
            **_LINE_OPTIONS, maxFileAge="36500d", wholetext=self.dialect.multi_line
        )
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        lines_df = self._to_lines(reader.text(self.location))
        return (
            self._split(lines_df.withColumnRenamed("line", "file_text"))
            if self.dialect.multi_line
            else lines_df
        )

    def _to_lines(self, text_df: DataFrame) -> DataFrame:
        uri = F.col("_metadata.file_path")
        encoded_name = F.col("_metadata.file_name")
        value = F.col("value")
        is_top_level = F.substring_index(uri, "/", self.location.count("/") + 2) == uri
        decoded_name = F.url_decode(F.replace(encoded_name, F.lit("+"), F.lit("%2B")))
        name = F.when(encoded_name.contains("%"), decoded_name).otherwise(encoded_name)
        return text_df.filter(
            is_top_level
            & ~name.rlike(_UNSUPPORTED_NAME_PATTERN)
            & ~value.isin("", "\r")
        ).select(
            name.alias("file_path"),
            F.col("_metadata.file_block_start").alias("block_start"),
            _strip_carriage_return(value).alias("line"),
        )

    def _split_whole(self, files: Sequence[LandingFile]) -> DataFrame:
        return self._split(self.files(files))

    def _split(self, df: DataFrame) -> DataFrame:
        record_pattern = (
            f"{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+"
            if self.dialect.multi_line
            else r"[^\n]++"
        )
        records = F.regexp_extract_all(
            F.regexp_replace("file_text", r"\A\x{FEFF}", ""), F.lit(record_pattern), 0
        )
        lines_df = df.select(
            "file_path",
            F.lit(0).cast("long").alias("block_start"),
            F.explode(records).alias("line"),
        )
        return lines_df.filter(~F.col("line").isin("", "\r")).withColumn(
            "line", _strip_carriage_return(F.col("line"))
        )


def _strip_carriage_return(line: Column) -> Column:
    return F.when(line.endswith("\r"), F.left(line, F.length(line) - 1)).otherwise(line)


def _arrow_uri(location: str) -> str:
    return quote(location.replace("s3a://", "s3://", 1), safe=":/@")


def write_landing_files(
    files_df: DataFrame, location: str, dialect: Dialect = Dialect()
) -> Landing:
    """Write each row of ``file_path`` and ``file_text`` as a file in a landing folder. Writes run on the executors."""
    spark = files_df.sparkSession
    folder = Folder(spark, location)
    folder.create()
    uri = _arrow_uri(folder.location)

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = fs.FileSystem.from_uri(uri)
        # Write to a temporary path so that a retried or speculative task never exposes a partial file.
        temp_path = f"{root}/.{uuid4().hex}"
        for batch in batches:
            for path, text in zip(
                map(_validate_relative_path, batch["file_path"].to_pylist()),
                batch["file_text"],
            ):
                if "/" in path:
                    filesystem.create_dir(f"{root}/{path.rpartition('/')[0]}")
                with filesystem.open_output_stream(
                    temp_path, compression=None
                ) as output:
                    output.write(text.as_buffer())
                filesystem.move(temp_path, f"{root}/{path}")
        yield from ()

    contents_df = repartition_small_scan(
        files_df.select("file_path", "file_text"), "file_path"
    )
    contents_df.mapInArrow(write_files, "file_path string").write.format("noop").mode(
        "append"
    ).save()
    return Landing(spark, folder.location, dialect)


@contextmanager
def unpacked(spark: SparkSession, location: str) -> Iterator[Landing]:
    """Extract the ``csv_files`` table under ``location`` to a scratch landing folder that is deleted on exit."""
    with Scratch(spark, "landing") as folder:
        yield write_landing_files(
            read_table(spark, location, CSV_FILES_TABLE), folder.location
        )


def _validate_relative_path(path: str) -> str:
    """Prefix empty, ``.`` and ``..`` segments with ``%`` to prevent invalid file names and path traversal."""
    return "/".join(
        f"%{segment}" if segment in ("", ".", "..") else segment
        for segment in path.split("/")
    )
