"""Tests for the landing and JSON readers. All malformed input lines are synthetic."""

import gzip
import json
import random
from datetime import date

import pytest
from starsift.schema import SchemaError
from starsift.session import session_settings
from starsift.sources.inference import compare_types, read_tsv_inferred
from starsift.sources.json_lines import read_json_lines
from starsift.sources.landing import (
    file_names,
    read_lines,
    read_tsv,
    read_tsv_lenient,
)
from tests.made_up import HEADER, SWAPPED_HEADER, make_review, make_tsv_line, write_tsv


def test_pads_or_truncates_records_and_skips_blank_and_header_lines(spark, tmp_path):
    lines = [
        make_tsv_line(),
        "",
        " \t",
        HEADER,
        "2\tUK",
        make_tsv_line(review_id=3) + "\tsurplus",
    ]
    rows = read_tsv(spark, write_tsv(tmp_path / "a.tsv", lines)).collect()
    padded = dict.fromkeys(make_review()) | {"review_id": 2, "marketplace": "UK"}
    expected = [
        {"file_name": "a.tsv", **row}
        for row in (make_review(), padded, make_review(review_id=3))
    ]
    assert [row.asDict() for row in rows] == expected


def test_quotes_are_literal_unless_quoting_is_enabled(spark, tmp_path):
    path = write_tsv(tmp_path / "a.tsv", [make_tsv_line(review_headline='"so\tso"')])
    text_cols = ["review_headline", "review_body"]
    assert read_tsv(spark, path).select(text_cols).first() == ('"so', 'so"')
    assert read_tsv(spark, path, quoted=True).select(text_cols).first() == (
        "so\tso",
        "great fit",
    )


def test_accepts_directory_glob_or_path_list(spark, tmp_path):
    paths = [
        write_tsv(tmp_path / name, [make_tsv_line()])
        for name in ("a1.tsv", "a2.tsv", "b é+%.tsv")
    ]

    def read_file_names(source):
        return sorted(row.file_name for row in read_tsv(spark, source).collect())

    assert read_file_names(str(tmp_path)) == ["a1.tsv", "a2.tsv", "b é+%.tsv"]
    assert read_file_names(str(tmp_path)) == file_names(
        read_lines(spark, str(tmp_path))
    )
    assert read_file_names(str(tmp_path / "a*.tsv")) == ["a1.tsv", "a2.tsv"]
    assert read_file_names(paths[1:]) == ["a2.tsv", "b é+%.tsv"]


def test_reads_multipart_and_compressed_files(spark, tmp_path):
    for i in range(2):
        write_tsv(tmp_path / "big.tsv" / f"part-{i}", [make_tsv_line(review_id=i)])
    (tmp_path / "small.tsv.gz").write_bytes(
        gzip.compress(make_tsv_line(review_id=2).encode())
    )
    rows = read_tsv(spark, str(tmp_path)).select("file_name", "review_id").collect()
    assert sorted(rows) == [("big.tsv", 0), ("big.tsv", 1), ("small.tsv.gz", 2)]


def test_rejects_duplicate_file_names(spark, tmp_path):
    for subdir in ("monday", "tuesday"):
        write_tsv(tmp_path / subdir / "a.tsv", [])
    with pytest.raises(ValueError, match="several landing files are named a.tsv"):
        file_names(read_lines(spark, str(tmp_path)))


@pytest.mark.parametrize("name", ["_b.tsv", "monday/.c.tsv"])
def test_schema_error_reports_hidden_file_ignored_by_spark(spark, tmp_path, name):
    for file_name in ("a.tsv", name):
        write_tsv(tmp_path / file_name, [make_tsv_line()])
    with pytest.raises(SchemaError, match=name):
        read_tsv(spark, str(tmp_path))


def test_landing_directory_with_tsv_suffix_preserves_file_names(spark, tmp_path):
    for name in ("a.tsv", "b.tsv"):
        write_tsv(tmp_path / "x.tsv" / name, [make_tsv_line()])
    lines_df = read_lines(spark, str(tmp_path / "x.tsv"))
    assert file_names(lines_df) == sorted({row.file_name for row in lines_df.collect()})
    assert file_names(lines_df) == ["a.tsv", "b.tsv"]


@pytest.mark.parametrize("job", [read_tsv_inferred])
def test_rejects_header_mismatch_in_later_file(spark, tmp_path, job):
    write_tsv(tmp_path / "a.tsv", [make_tsv_line()] * 9)
    (tmp_path / "b.tsv").write_text(f"{SWAPPED_HEADER}\n{make_tsv_line()}\n")
    with pytest.raises(SchemaError, match="b.tsv has the columns"):
        job(spark, str(tmp_path))


def test_large_file_is_split_across_partitions(spark, tmp_path):
    path = write_tsv(
        tmp_path / "a.tsv", [make_tsv_line(review_id=n, vine='"Y') for n in range(300)]
    )
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "4096"}):
        df = read_tsv(spark, path, quoted=True)
        rows = df.selectExpr("review_id", "spark_partition_id() AS task").collect()
    assert sorted(row.review_id for row in rows) == list(range(300))
    assert len({row.task for row in rows}) > 3


def test_lenient_reader_quarantines_lines_with_extra_fields_and_parses_null_markers(
    spark, tmp_path
):
    extra_field_line = make_tsv_line(review_body="a\tb")
    lines = [
        extra_field_line,
        "\t" * 20,
        make_tsv_line(review_headline="N/A", review_body="none"),
    ]
    quarantine_path = str(tmp_path / "quarantine")
    df = read_tsv_lenient(spark, write_tsv(tmp_path / "a.tsv", lines), quarantine_path)
    assert df.select("review_headline", "review_body").collect() == [(None, "none")]
    assert spark.read.parquet(quarantine_path).collect() == [
        ("a.tsv", extra_field_line)
    ]


def test_types_are_inferred_per_file_from_all_values(spark, tmp_path):
    wider_types_line = make_tsv_line(
        star_rating="4.5", helpful_votes=2**31, total_votes="N/A", review_id=None
    )
    write_tsv(tmp_path / "a.tsv", [make_tsv_line(), wider_types_line])
    write_tsv(tmp_path / "empty.tsv", [])
    rows = compare_types(read_lines(spark, str(tmp_path))).collect()
    mismatches = [row for row in rows if row.file_name == "a.tsv" and row.differs]
    assert {row.column_name: row.inferred_type for row in mismatches} == {
        "review_id": "int",
        "star_rating": "double",
        "helpful_votes": "bigint",
        "total_votes": "string",
        "review_date": "date",
    }
    assert [row.inferred_type for row in rows if row.file_name == "empty.tsv"] == [
        "string"
    ] * 15


def test_infers_unknown_schema_from_header_and_values(spark, tmp_path):
    (tmp_path / "0.tsv").write_text("")
    (tmp_path / "a.tsv").write_text("id\tprice.usd\tday\tnote\n1\t2\t2020-01-31\t\n")
    (tmp_path / "b.tsv").write_text("id\tprice.usd\tday\tnote\n2\t2.5\t\tok\n")
    df = read_tsv_inferred(spark, str(tmp_path))
    expected_dtypes = [
        ("id", "int"),
        ("price.usd", "double"),
        ("day", "date"),
        ("note", "string"),
    ]
    assert df.dtypes[1:] == expected_dtypes
    expected = [
        ("a.tsv", 1, 2.0, date(2020, 1, 31), None),
        ("b.tsv", 2, 2.5, None, "ok"),
    ]
    assert sorted(df.collect()) == expected


def read_json(spark, tmp_path, lines):
    path = tmp_path / "export.jsonl"
    quarantine_path = str(tmp_path / "quarantine")
    path.write_text("\n".join(lines), encoding="utf-8")
    rows = read_json_lines(spark, str(path), quarantine_path).collect()
    return rows, [row.line for row in spark.read.parquet(quarantine_path).collect()]


def test_json_records_round_trip(spark, tmp_path):
    review = make_review(review_headline="", review_body=' tab\t"é" 😀\n', vine=None)
    rows, quarantined = read_json(
        spark, tmp_path, [json.dumps({"photos": [{}]} | review)]
    )
    assert ([row.asDict() for row in rows], quarantined) == ([review], [])


def test_json_allows_braces_in_strings_and_surrounding_whitespace(spark, tmp_path):
    lines = ['{"vine": "}"}', ' {"vine": "]"} ', '{"vine": "}", "star_rating": "x"}']
    truncated_lines = ['{"vine": "}', '{"photos": {}']
    rows, quarantined = read_json(spark, tmp_path, lines + truncated_lines)
    assert ([row.vine for row in rows], quarantined) == (
        ["}", "]", "}"],
        truncated_lines,
    )


def test_json_type_mismatch_nulls_only_affected_column(spark, tmp_path):
    ratings = [
        '"5"',
        "5.0",
        "5e0",
        "true",
        "[5]",
        "2147483648",
        '5, "star_rating": "x"',
    ]
    lines = [f'{{"star_rating": {rating}, "vine": [1, null]}}' for rating in ratings]
    rows, _ = read_json(
        spark, tmp_path, [*lines, '{"star_rating": 1, "star_rating": 2}']
    )
    expected = [(None, "[1,null]")] * len(ratings) + [(2, None)]
    assert [(row.star_rating, row.vine) for row in rows] == expected


def test_json_numbers_in_string_column_are_preserved_verbatim(spark, tmp_path):
    values = [
        "1.50",
        "1e999",
        "12345678901234567890.5",
        "-0",
        "7",
        '[1.50,{"a":"2.0"}]',
        "true",
    ]
    other_fields = '"review_body": "x\\": 1.0", "total_votes": 3'
    lines = [f'{{{other_fields}, "vine": {value}}}' for value in values]
    duplicate_keys_line = '{"star_rating":4,"star_rating":{"a":1,"a":2}}'
    *rows, last_row = read_json(spark, tmp_path, [*lines, duplicate_keys_line])[0]
    actual = [(row.review_body, row.vine, row.total_votes) for row in rows]
    assert (
        actual == [('x": 1.0', value, 3) for value in values]
        and last_row.star_rating is None
    )


def test_quarantines_lines_that_are_not_a_single_json_object(spark, tmp_path):
    invalid_lines = [
        '{"vine": "Y"',
        "[{}]",
        "{}{}",
        "{},",
        "{}]",
        "{},{}]",
        "{} x",
        "null",
        "{'a': 1}",
        "x",
    ]
    assert read_json(spark, tmp_path, ["", " ", *invalid_lines]) == ([], invalid_lines)


def test_json_reader_matches_python_parser_on_fuzzed_input(spark, tmp_path):
    rng = random.Random(5)
    valid_line = '{"star_rating": -40, "tags": [{"a": null}, "\\u00e9}"], "total_votes": 1234567890}'
    lines = []
    for _ in range(4_000):
        line = rng.choice([valid_line, '{"total_votes":7,"star_rating":5}'])
        for _ in range(rng.randint(1, 3)):
            pos = rng.randrange(len(line) + 1)
            inserted = rng.choice(["", *'{}[]",:\\ .e0-9'])
            line = line[:pos] + inserted + line[pos + rng.randint(0, 1) :]
        lines.append(line)

    def as_int32(value):
        return value if type(value) is int and -(2**31) <= value < 2**31 else None

    expected, rejected = [], []
    for line in lines:
        try:
            parsed = json.loads(line)
            expected.append(
                (
                    as_int32(parsed.get("star_rating")),
                    as_int32(parsed.get("total_votes")),
                )
            )
        except (json.JSONDecodeError, AttributeError):
            rejected.append(line)
    rows, quarantined = read_json(spark, tmp_path, lines)
    assert quarantined == rejected
    assert [(row.star_rating, row.total_votes) for row in rows] == expected
