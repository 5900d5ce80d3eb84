"""Test the CSV reader against Python's `csv` module. The malformed files are synthetic."""

from __future__ import annotations

import csv
import gzip
import io
import random
from itertools import permutations
from unittest import mock

import pytest

from spendwatch.functions.parsing import NULL_TOKENS
from spendwatch.operators.cleaning import valid_actions
from spendwatch.schema import AWARD_FIELDS
from spendwatch.sources import award_csv, csv_records
from spendwatch.sources.csv_files import UnreadableFileError, find_files
from tests.support import physical_plan, rows_of, settings, write_csv

BOM = "\N{ZERO WIDTH NO-BREAK SPACE}"
FIELDS = [
    *(
        "",
        "plain",
        "007",
        " padded ",
        "NA",
        '"N/A"',
        '""',
        '""""',
        "back\\",
        'inch 3/4" size',
    ),
    *(
        '"a,b"',
        '"say ""hi"", twice"',
        '"two\nlines"',
        '"\n\n"',
        '"a""\n""b"',
        '"x\r\n,\ny,"',
    ),
    "工房𠮷",
]


def expected_rows(name: str, text: str) -> list[tuple]:
    header, *records = csv.reader(io.StringIO(text.lstrip(BOM), ""))
    rows = []
    for row_number, record in enumerate(filter(None, records), 1):
        values = dict(reversed(list(zip(header, record + [""] * len(header)))))
        cells = (values.get(column, "") for column in AWARD_FIELDS)
        rows.append(
            (
                name,
                row_number,
                *(None if cell in NULL_TOKENS else cell for cell in cells),
            )
        )
    return rows


def generate_random_csv(seed: int, header: list[str], line_ending: str = "\n") -> str:
    rng = random.Random(seed)
    field_counts = (
        rng.choice([0, 2, *[len(header)] * 6, len(header) + 2]) for _ in range(150)
    )
    records = [
        ",".join(header),
        *(",".join(rng.choices(FIELDS, k=count)) for count in field_counts),
    ]
    return line_ending.join(records) + rng.choice(["", line_ending])


def read_record_texts(spark, paths):
    records_df = csv_records.read_records(spark, find_files(spark, paths))
    return [row[1:] for row in rows_of(records_df, "line_no", "file_name", "line_text")]


@pytest.mark.parametrize("split_bytes", [2**27, 4000, 157])
def test_files_with_different_headers_match_csv_module(spark, tmp_path, split_bytes):
    partial_header = [
        "naics_code",
        "spare",
        "recipient_name",
        "naics_code",
        "Award_Type",
        " action_date",
    ]
    files = {
        "1 plain+.csv": generate_random_csv(1, list(AWARD_FIELDS)),
        "2 [reversed] 100%.csv": generate_random_csv(
            2, list(AWARD_FIELDS[::-1]), "\r\n"
        ),
        "3 é#.csv": BOM
        + generate_random_csv(3, [f'"{name}"' for name in partial_header]),
        "4 long.csv": 'recipient_name,naics_code\n"' + "line\n" * 300 + '",1\nlast,2\n',
        "5 header only.csv": ",".join(AWARD_FIELDS),
        "6 like the first.csv": generate_random_csv(6, list(AWARD_FIELDS))
        + '\n \n""\n#,x\n',
        "7 odd names.csv": generate_random_csv(
            7, ["NAICS_CODE", "", "a.b`", "naics_code", "file_name"]
        ),
        "8 carriage returns.csv": generate_random_csv(8, partial_header, "\r"),
    }
    for name, text in files.items():
        (tmp_path / name).write_bytes(text.encode())
    with settings(spark, {"spark.sql.files.maxPartitionBytes": str(split_bytes)}):
        rows = rows_of(award_csv.read_award_files(spark, [tmp_path]))
    assert rows == [
        row for name, text in files.items() for row in expected_rows(name, text)
    ]


def test_round_trip_preserves_special_characters(spark, tmp_path):
    rng, characters = random.Random(0), 'a "",,\n\r\\#\t\0\x85' + BOM
    rows = [
        {
            name: "".join(rng.choices(characters, k=rng.randint(1, 5)))
            for name in AWARD_FIELDS
        }
        for _ in range(2000)
    ]
    actual_df = award_csv.read_award_files(spark, [write_csv(tmp_path / "a.csv", rows)])
    assert [row[2:] for row in rows_of(actual_df)] == [
        tuple(row.values()) for row in rows
    ]


def test_reads_mixed_line_endings(spark, tmp_path):
    endings_by_file = {
        "a": ("\r\n", "\n", "\r\n"),
        "b": ("\n", "\r\n", "\n"),
        "c": ("\r",) * 3,
    }
    endings_by_file["d"] = ("\n", "\n", "\r\n")
    for name, endings in endings_by_file.items():
        (tmp_path / name).write_bytes("naics_code{}1{}2{}".format(*endings).encode())
    actual_df = award_csv.read_award_files(spark, [tmp_path])
    assert rows_of(actual_df, "file_name", "naics_code") == [
        (name, n) for name in endings_by_file for n in "12"
    ]


def test_handles_line_ending_change_late_in_file(spark, tmp_path):
    files = {}
    for i, (old_ending, new_ending) in enumerate(permutations(["\r\n", "\n", "\r"], 2)):
        records = (
            f"vendor number {n},{n}{old_ending if n < 4000 else new_ending}"
            for n in range(5000)
        )
        files[f"{i}.csv"] = f"recipient_name,naics_code{old_ending}{''.join(records)}"
        (tmp_path / f"{i}.csv").write_bytes(files[f"{i}.csv"].encode())
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "50000"}):
        rows = rows_of(award_csv.read_award_files(spark, [tmp_path]))
    assert rows == [
        row for name, text in files.items() for row in expected_rows(name, text)
    ]


def test_long_records_and_headers_are_not_truncated(spark, tmp_path):
    header = "recipient_name," + "spare," * 20_000 + "naics_code\n"
    text = header + '"' + "line\n" * 10_500 + '",' + "," * 20_000 + "1\nlast\n"
    (tmp_path / "a.csv").write_text(text)
    assert find_files(spark, [tmp_path])[0].lacks(["naics_code"]) == []
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "20000"}):
        rows = rows_of(award_csv.read_award_files(spark, [tmp_path]))
    assert rows == expected_rows("a.csv", text)


def test_preserves_file_order_and_skips_missing_files(spark, tmp_path, caplog):
    (tmp_path / "a.csv").write_text("h\n1\n")
    (tmp_path / "b.csv.gz").write_bytes(gzip.compress(b"h\n2\n"))
    paths = [tmp_path / name for name in ("b.csv.gz", "absent.csv", "a.csv")]
    expected = [("b.csv.gz", "h"), ("b.csv.gz", "2"), ("a.csv", "h"), ("a.csv", "1")]
    assert read_record_texts(spark, paths) == expected
    assert "absent.csv" in caplog.text
    actions_df = award_csv.read_actions(spark, find_files(spark, paths))
    assert rows_of(actions_df, "row_seq", "source_file") == [
        (1, "b.csv.gz"),
        (2, "a.csv"),
    ]


def test_reads_subdirectory_of_part_files_as_one_file(spark, tmp_path):
    (tmp_path / "a.csv").mkdir()
    for name, text in {
        "part-1": 'h\n"1\n',
        "part-2": '2"\n3\n',
        "_SUCCESS": "x",
    }.items():
        (tmp_path / "a.csv" / name).write_text(text)
    assert read_record_texts(spark, [tmp_path]) == [
        ("a.csv", text) for text in ("h", '"1\n2"', "3")
    ]


def test_unclosed_quote_raises_error_with_file_name(spark, tmp_path):
    (tmp_path / "a.csv").write_text('h\n"never closed\n' + "x\n" * 25_000)
    (tmp_path / "b.csv").write_text('h\n"1"\n')
    with pytest.raises(
        UnreadableFileError, match=r"\['a.csv'\]: a quote is never closed"
    ):
        read_record_texts(spark, [tmp_path])


def test_field_filters_do_not_reparse_records(spark, tmp_path):
    (tmp_path / "a.csv").write_text(generate_random_csv(1, list(AWARD_FIELDS)))
    actions_df = award_csv.read_actions(spark, find_files(spark, [tmp_path]))
    assert physical_plan(valid_actions(actions_df)).count("regexp_extract_all") <= 1


def test_rejects_input_with_no_files_or_duplicate_file_names(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        award_csv.read_award_files(spark, [tmp_path / "absent.csv"])
    (tmp_path / "a.csv").write_text("h\n")
    with pytest.raises(ValueError, match="different names"):
        award_csv.read_award_files(spark, [tmp_path, tmp_path / "a.csv"])


def test_unreadable_file_raises_error(spark, tmp_path):
    (tmp_path / "a.csv.gz").write_text("not compressed")
    with pytest.raises(ValueError, match="cannot read"):
        award_csv.read_award_files(spark, [tmp_path])


def test_sparse_multiline_records_do_not_reassemble_all_lines(spark, tmp_path):
    records = [
        f'"two\nlines",{n}' if n % 100 == 0 else f'"a,b",{n}' for n in range(5000)
    ]
    (tmp_path / "a.csv").write_text("\n".join(records))
    with mock.patch.object(
        csv_records, "_join_lines", wraps=csv_records._join_lines
    ) as join_lines_spy:
        assert read_record_texts(spark, [tmp_path]) == [
            ("a.csv", record) for record in records
        ]
    assert 100 <= join_lines_spy.call_args.args[0].count() < 300
