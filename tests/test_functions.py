import hashlib
from datetime import date

import pytest
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from starsift.functions import dates, draws, labels, text, vectors
from starsift.session import session_settings
from starsift.sources.tables import create_local_dataframe


@pytest.fixture(params=["true", "false"], ids=["ansi", "legacy"])
def check(spark, request):
    """Assert that a column function returns the expected outputs, with ANSI mode on and off."""

    def check_cases(column_fn, cases, input_type="string"):
        df = create_local_dataframe(
            spark, [(value,) for value in cases], f"x {input_type}"
        )
        with session_settings(spark, {"spark.sql.ansi.enabled": request.param}):
            assert dict(df.select("x", column_fn(F.col("x"))).collect()) == cases

    return check_cases


def test_strip_non_ascii_distinguishes_empty_from_fully_stripped_input(check):
    cases = {
        "café 😀 ok": "caf  ok",
        "日本語": "",
        "": None,
        None: None,
        " A\t\x7f": " A\t\x7f",
    }
    check(text.strip_non_ascii, cases)


def test_strip_non_ascii_removes_invalid_utf8_bytes(check):
    cases = {"café".encode("latin-1").hex(): "caf", "£5".encode("latin-1").hex(): "5"}
    check(lambda hex_col: text.strip_non_ascii(F.unhex(hex_col).cast("string")), cases)


def test_word_count_counts_spaces_only(check):
    check(text.word_count, {"a  b ": 4, "": 1, "a\nb\tc\xa0d": 1, "é è": 2, None: None})


def test_parse_date_accepts_only_valid_iso_dates(check):
    invalid = [
        "2015-02-30",
        "2015-8-3",
        "2015-08-29 ",
        "2015-08-29\n",
        "0000-01-01",
        "abc",
        None,
    ]
    check(dates.parse_date, {"2016-02-29": date(2016, 2, 29)} | dict.fromkeys(invalid))
    check(dates.parse_date, {date(2015, 8, 29): date(2015, 8, 29)}, "date")


def test_weekend_is_saturday_and_sunday(check):
    friday_to_monday = {
        date(2015, 8, 28 + n): flag for n, flag in enumerate([0.0, 1.0, 1.0, 0.0])
    }
    check(dates.weekend_flag, friday_to_monday | {None: 0.0}, "date")


def test_utc_date_ignores_session_time_zone(check):
    cases = {
        -1: date(1969, 12, 31),
        0: date(1970, 1, 1),
        86_399_999_999: date(1970, 1, 1),
    }
    check(lambda micros: dates.utc_date(F.timestamp_micros(micros)), cases, "long")


def test_binary_label_is_positive_for_four_or_more_stars(check):
    check(labels.binary_label, {3: 0.0, 4: 1.0, 10: 1.0, None: 0.0}, "int")


def test_logistic_saturates(check):
    check(labels.logistic, {-1e9: 0.0, 0.0: 0.5, 1e9: 1.0}, "double")


def test_hash_uniform_matches_hashlib_md5(check):
    def compute_expected(key):
        return int(hashlib.md5(f"7:salt:{key}".encode()).hexdigest()[:8], 16) / 2**32

    cases = {key: compute_expected(key) for key in (0, -5, 2**63 - 1)} | {
        None: compute_expected("")
    }
    check(lambda key: draws.hash_uniform(key, "salt", seed=7), cases, "long")


def test_vector_functions_support_sparse_and_dense_vectors(spark):
    inputs = [
        Vectors.sparse(9, {2: 1.5, 7: 2.0}),
        Vectors.dense([0.0, 3.0]),
        Vectors.sparse(4, {}),
    ]
    df = spark.createDataFrame([(vector,) for vector in inputs], ["v"])
    actual = df.select(
        vectors.active_entries(F.col("v")), vectors.vector_sum(F.col("v"))
    ).collect()
    assert actual == [
        ([(2, 1.5), (7, 2.0)], 3.5),
        ([(0, 0.0), (1, 3.0)], 3.0),
        ([], 0.0),
    ]
