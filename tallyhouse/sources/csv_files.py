"""Read and write CSV files with headers: source system feeds, and exports for other departments.

Fields are read as strings, because type inference turns the code ``036`` into 36 and the name ``NA``
into null. Only empty fields are read as null, and whitespace is preserved.
"""

from __future__ import annotations

import csv
from collections import defaultdict
from collections.abc import Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import closing
from dataclasses import dataclass
from functools import reduce
from itertools import islice, tee

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.sql import to_ddl, identifier, literal, aliased_columns
from tallyhouse.functions.text import decode_single_byte, encode_single_byte
from tallyhouse.sources.files import HadoopFileSystem
from tallyhouse.sources.publish import Publisher

HEADER_READER_THREADS = 16
RECORDS_PER_FILE = 250_000
OTHER_FIELDS = "other_fields"
SOURCE_FILE = "source_file"

_Header = tuple[tuple[str, ...], str]


@dataclass(frozen=True)
class Dialect:
    """CSV format options. The encoding can be UTF-8 or any single-byte encoding that Python supports.

    With ``multi_line``, quoted fields may contain line breaks, and each file is read by a single task.
    Otherwise each line is one record, and files are splittable across tasks.
    """

    separator: str = ","
    encoding: str = "utf-8"
    multi_line: bool = True

    @property
    def is_single_byte(self) -> bool:
        return self.encoding != "utf-8"

    @property
    def spark_charset(self) -> str:
        """The charset passed to Spark. Single-byte encodings use Latin-1, which preserves the raw bytes."""
        return "ISO-8859-1" if self.is_single_byte else "UTF-8"

    @property
    def options(self) -> dict[str, str | bool]:
        return {
            "header": True,
            "sep": self.separator,
            "encoding": self.spark_charset,
            "escape": '"',
            # By default this is the NUL character, which the parser would then drop from quoted fields.
            "charToEscapeQuoteEscaping": '"',
            "ignoreLeadingWhiteSpace": False,
            "ignoreTrailingWhiteSpace": False,
        }


EXCHANGE_DIALECT = Dialect(",", "utf-8")


class FeedLayoutError(ValueError):
    """Raised when a feed is missing required files or columns."""


def read_by_name(
    spark: SparkSession, path: str, columns: Iterable[str], dialect: Dialect
) -> DataFrame:
    """Read the named columns from a CSV file or directory as strings.

    Header matching is case-insensitive, column order may vary between files, and extra columns are
    dropped. A missing column, or a record with the wrong number of fields, fails the read.
    """
    return read_files(spark, _list_data_files(spark, path), columns, dialect).drop(
        OTHER_FIELDS, SOURCE_FILE
    )


def read_files(
    spark: SparkSession, paths: Sequence[str], columns: Iterable[str], dialect: Dialect
) -> DataFrame:
    """Read one or more files like :func:`read_by_name`, with one scan per distinct header.

    Adds ``source_file`` and ``other_fields``. The latter holds the unrequested columns as JSON, to
    distinguish records that differ only in those columns.
    """
    requested_columns = {column.lower(): column for column in columns}
    dfs = []
    for (header, line_sep), group_paths in _group_files_by_header(
        spark, paths, dialect
    ).items():
        if missing_columns := [
            column for name, column in requested_columns.items() if name not in header
        ]:
            raise FeedLayoutError(
                f"{group_paths[0]} lacks the columns {missing_columns}"
            )
        columns_by_index = {
            header.index(name): column for name, column in requested_columns.items()
        }
        extra_columns = sorted(
            (name, index)
            for index, name in enumerate(header)
            if index not in columns_by_index
        )
        struct_args = ", ".join(
            f"{literal(name)}, _c{index}" for name, index in extra_columns
        )
        column_exprs = {
            column: _build_field_expr(index, dialect)
            for index, column in columns_by_index.items()
        }
        column_exprs[OTHER_FIELDS] = (
            f"to_json(named_struct({struct_args}))" if extra_columns else "'{}'"
        )
        column_exprs[SOURCE_FILE] = "_metadata.file_path"
        dfs.append(
            _scan_csv(spark, group_paths, len(header), dialect, line_sep).select(
                *aliased_columns(**column_exprs)
            )
        )
    return reduce(DataFrame.union, dfs)


def read_by_position(
    spark: SparkSession,
    path: str,
    columns: Sequence[str],
    dialect: Dialect = EXCHANGE_DIALECT,
) -> DataFrame:
    """Read a CSV file or directory as strings, mapping fields to ``columns`` by position and skipping the header."""
    file_groups = _group_files_by_header(
        spark, _list_data_files(spark, path), dialect
    ).items()
    raw_df = reduce(
        DataFrame.union,
        (
            _scan_csv(spark, paths, len(columns), dialect, line_sep)
            for (_, line_sep), paths in file_groups
        ),
    )
    return raw_df.select(
        *aliased_columns(
            **{
                column: _build_field_expr(index, dialect)
                for index, column in enumerate(columns)
            }
        )
    )


def write_csv(
    df: DataFrame,
    path: str,
    dialect: Dialect = EXCHANGE_DIALECT,
    partition_by: str | None = None,
) -> None:
    """Write CSV files with headers to a new directory, in column order. Nulls and empty strings become empty fields.

    Multiline CSV is not splittable, so each file must be read by a single task. Files are therefore capped
    at ``RECORDS_PER_FILE`` records, so larger tables produce more files rather than larger ones.
    """
    if dialect.is_single_byte:
        column_exprs = {
            name: (
                encode_single_byte(identifier(name), dialect.encoding)
                if dtype == "string"
                else identifier(name)
            )
            for name, dtype in df.dtypes
        }
        df = df.select(*aliased_columns(**column_exprs))
    writer = df.write.option("maxRecordsPerFile", RECORDS_PER_FILE)
    writer = writer.partitionBy(partition_by) if partition_by else writer
    writer.options(
        **dialect.options,
        emptyValue="",
        timestampFormat="yyyy-MM-dd HH:mm:ss.SSSSSSXXX",
    ).csv(path)


def export_csv(df: DataFrame, output_dir: str) -> str:
    """Export ``df`` to ``<output_dir>/current`` and return that path.

    The previous export is replaced only after the write completes, so readers never see partial output.
    It is archived in the hidden ``_replaced`` directory, which Spark and Hadoop readers skip.
    """
    current_dir = f"{output_dir}/current"
    with Publisher(
        HadoopFileSystem(df.sparkSession, output_dir),
        current_dir,
        f"{output_dir}/_replaced",
    ).change() as staging_dir:
        write_csv(df, staging_dir)
    return current_dir


def _list_data_files(spark: SparkSession, path: str) -> list[str]:
    paths = [
        entry.path
        for entry in HadoopFileSystem(spark, path).entries(path)
        if entry.size
    ]
    if not paths:
        raise FeedLayoutError(f"there are no CSV files at {path}")
    return paths


def _group_files_by_header(
    spark: SparkSession, paths: Sequence[str], dialect: Dialect
) -> dict[_Header, list[str]]:
    fs = HadoopFileSystem(spark, paths[0])
    paths_by_header = defaultdict(list)
    with ThreadPoolExecutor(HEADER_READER_THREADS) as pool:
        for path, header in zip(
            paths, pool.map(lambda path: _read_header(fs, path, dialect), paths)
        ):
            paths_by_header[header].append(path)
    return paths_by_header


def _read_header(fs: HadoopFileSystem, path: str, dialect: Dialect) -> _Header:
    """Return the column names and line separator from a file's header, which may span multiple lines."""
    with closing(fs.lines(path)) as lines:
        parser_lines, buffered_lines = tee(
            line.decode(dialect.encoding, "replace").lstrip("\N{BYTE ORDER MARK}")
            for line in lines
        )
        reader = csv.reader(parser_lines, delimiter=dialect.separator)
        column_names = tuple(name.strip().lower() for name in next(reader))
        last_line = next(islice(buffered_lines, reader.line_num - 1, None))
    return column_names, last_line[len(last_line.rstrip("\r\n")) :] or "\n"


def _build_field_expr(index: int, dialect: Dialect) -> str:
    return (
        decode_single_byte(f"_c{index}", dialect.encoding)
        if dialect.is_single_byte
        else f"_c{index}"
    )


def _scan_csv(
    spark: SparkSession,
    paths: list[str],
    num_columns: int,
    dialect: Dialect,
    line_sep: str,
) -> DataFrame:
    """Read CSV files into string columns named ``_c0``, ``_c1`` and so on."""
    reader = spark.read.options(**dialect.options, mode="FAILFAST", columnPruning=False)
    if dialect.multi_line:
        # Without an explicit lineSep, Spark would also normalize line endings inside quoted fields.
        reader = reader.options(multiLine=True, lineSep=line_sep)
    return reader.csv(
        paths, to_ddl({f"_c{index}": "string" for index in range(num_columns)})
    )
