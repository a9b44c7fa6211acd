"""Tests for reading and writing CSV. All file contents, including malformed records, are synthetic."""

import csv
import gzip
from dataclasses import replace
from pathlib import Path

import pytest
from hypothesis import example, given
from hypothesis import strategies as st

from tallyhouse.plans.loading.feeds import read_typed_csv
from tallyhouse.sources import csv_files
from tallyhouse.sources.csv_files import (
    EXCHANGE_DIALECT,
    Dialect,
    FeedLayoutError,
    read_by_name,
    read_by_position,
    write_csv,
)
from tests.awkward import TEXTS
from tests.support import bag, make_df, jan, session_settings, write_file

CP1251 = Dialect(",", "cp1251")
FIELDS = st.one_of(
    st.none(), st.text(' ,;"\\\r\n\t#a\0'), st.text(st.characters(codec="utf-8"))
)


def read_csv_records(directory, encoding="utf-8"):
    """Read each file's header and records with the standard library parser, independently of Spark."""
    files = []
    for path in sorted(Path(directory).glob("*.csv")):
        with path.open(encoding=encoding, newline="") as file:
            files.append(list(csv.reader(file)))
    return files


def test_columns_are_resolved_by_name_in_each_file(spark, tmp_path):
    write_file(
        tmp_path / "one.csv",
        "\N{BYTE ORDER MARK}CODE;NAME;EXTRA\r\n036;NA;x\r\n; padded ;x\r\n",
    )
    write_file(tmp_path / "two.csv", '"Name";Code\n"a;""b""";\n"";840\n')
    df = read_by_name(spark, str(tmp_path), ["code", "name"], Dialect(";"))
    assert bag(df) == bag(
        [("036", "NA"), (None, " padded "), (None, 'a;"b"'), ("840", None)]
    )


@pytest.mark.parametrize("encoding", ["latin-1", "cp1251"])
def test_decodes_all_non_ascii_characters_of_single_byte_encoding(
    spark, tmp_path, encoding
):
    characters = bytes(range(0x80, 0x100)).decode(encoding, "ignore")
    path = write_file(tmp_path / "feed.csv", f'id,name\n1,"{characters}\n"\n', encoding)
    assert bag(read_by_name(spark, path, ["name"], Dialect(",", encoding))) == bag(
        [(characters + "\n",)]
    )


def test_reads_gzip_compressed_feeds(spark, tmp_path):
    (tmp_path / "feed.csv.gz").write_bytes(
        gzip.compress('id,name\n1,"ё\nж"\n'.encode("cp1251"))
    )
    assert bag(read_by_name(spark, str(tmp_path), ["name"], CP1251)) == bag([("ё\nж",)])


def test_writes_windows_1251_encoded_files(spark, tmp_path):
    write_csv(
        make_df(spark, "id int, name string", [(1, "Заём «№1» é😀")]),
        str(tmp_path / "out"),
        CP1251,
    )
    assert read_csv_records(tmp_path / "out", "cp1251") == [
        [["id", "name"], ["1", "Заём «№1» ??"]]
    ]


def test_read_fails_on_missing_column_or_feed(spark, tmp_path):
    with pytest.raises(FeedLayoutError, match="lacks the columns"):
        read_by_name(
            spark,
            write_file(tmp_path / "feed.csv", "id\n1\n"),
            ["id", "name"],
            EXCHANGE_DIALECT,
        )
    with pytest.raises(FeedLayoutError, match="no CSV files"):
        read_by_name(spark, str(tmp_path / "nothing"), ["id"], EXCHANGE_DIALECT)


@pytest.mark.parametrize(
    "record",
    ["x,2018-01-09,a", "1.5,2018-01-09,a", "1,9.1.2018,a", "1,2018-01-09", "1,,a,b"],
)
def test_typed_read_fails_on_invalid_value_or_field_count(spark, tmp_path, record):
    path = write_file(tmp_path / "feed.csv", f"id,day,extra\n{record}\n")
    with pytest.raises(Exception, match="is not a valid|FAILED_READ_FILE"):
        read_typed_csv(spark, path, {"id": "bigint", "day": "date"}, CP1251).collect()


def test_typed_read_casts_declared_columns(spark, tmp_path):
    path = write_file(tmp_path / "feed.csv", "extra,day,id\na,09.01.2018,643.0\nb,,\n")
    assert bag(
        read_typed_csv(spark, path, {"id": "bigint", "day": "date"}, CP1251)
    ) == bag([(643, jan(9)), (None, None)])


@pytest.mark.parametrize("dialect", [CP1251, Dialect(";")], ids=["cp1251", "utf-8"])
@pytest.mark.parametrize(
    "line_breaks", [False, True], ids=["single_lines", "line_breaks"]
)
def test_records_are_independent_of_input_split_size(
    spark, tmp_path, dialect, line_breaks
):
    texts = [
        text.encode(dialect.encoding, "replace").decode(dialect.encoding)
        for text in TEXTS
    ]
    texts += ['я"', '"\n"', "\n\n", '\n"";,\n', "x\ry", "я\n" * 1000]
    texts = [
        text for text in texts if line_breaks or text == "".join(text.splitlines())
    ]
    records = [(first, second) for first in texts for second in texts[:-1]]
    with (tmp_path / "feed.csv").open(
        "w", encoding=dialect.encoding, newline=""
    ) as file:
        csv.writer(file, delimiter=dialect.separator).writerows([("a", "b"), *records])
        file.write(f'1{dialect.separator}5" disk\r\n')
    for split_bytes in (1500, 1 << 30):
        with session_settings(
            spark, {"spark.sql.files.maxPartitionBytes": str(split_bytes)}
        ):
            df = read_by_name(
                spark,
                str(tmp_path),
                ["a", "b"],
                replace(dialect, multi_line=line_breaks),
            )
            assert bag(df) == bag(
                (a or None, b or None) for a, b in [*records, ("1", '5" disk')]
            )
            assert (df.rdd.getNumPartitions() > 1) == (
                split_bytes == 1500 and not line_breaks
            )


def test_large_partition_is_split_into_files_for_parallel_reads(spark, tmp_path):
    output_dir = str(tmp_path / "out")
    write_csv(
        spark.range(600_000, numPartitions=1).selectExpr("id", "'a\nb' AS text"),
        output_dir,
    )
    df = read_by_name(spark, output_dir, ["id", "text"], EXCHANGE_DIALECT)
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "1m"}):
        partition_counts_df = (
            df.selectExpr("text", "spark_partition_id() AS task")
            .groupBy("text", "task")
            .count()
        )
        assert bag(partition_counts_df.drop("task")) == bag(
            ("a\nb", count) for count in (250_000, 250_000, 100_000)
        )


def test_long_header_is_not_truncated(spark, tmp_path):
    columns = [
        '"two\nlines"',
        *(f"a_rather_long_column_name_{i}" for i in range(1, 1000)),
    ]
    path = write_file(
        tmp_path / "wide.csv",
        f"{','.join(columns)}\n{','.join(map(str, range(1000)))}\n",
    )
    assert bag(read_by_name(spark, path, columns[-1:], EXCHANGE_DIALECT)) == bag(
        [("999",)]
    )


@given(st.lists(st.tuples(FIELDS, FIELDS), min_size=40, max_size=200))
@example(
    [
        (first, second)
        for first in TEXTS
        for second in [*TEXTS, '""', '"a"', '\\"', "\r", "\N{BYTE ORDER MARK}", None]
    ]
)
def test_csv_round_trip_preserves_arbitrary_text(spark, tmp_path_factory, rows):
    export_dir = csv_files.export_csv(
        make_df(spark, "a string, b string", rows),
        str(tmp_path_factory.mktemp("export")),
    )
    assert bag(read_by_position(spark, export_dir, ["x", "y"])) == bag(
        (a or None, b or None) for a, b in rows
    )
    files = read_csv_records(export_dir)
    assert all(header == ["a", "b"] for header, *_ in files)
    assert bag(record for _, *records in files for record in records) == bag(
        (a or "", b or "") for a, b in rows
    )


@pytest.mark.parametrize(
    "text", ["a\0b", "a\0\nb", 'a\0"b'], ids=["alone", "with_line_break", "with_quote"]
)
def test_csv_round_trip_preserves_nul_character(spark, tmp_path, text):
    export_dir = csv_files.export_csv(
        make_df(spark, "id string, text string", [("1", text)]), str(tmp_path)
    )
    assert bag(read_by_position(spark, export_dir, ["id", "text"])) == bag(
        [("1", text)]
    )
