"""Tests for reading and writing WARC archives. All pages and URLs are synthetic."""

from collections import Counter
from hashlib import sha1
from random import Random

import pytest
import zstandard

from starsift.llm.warc import ArchiveConfig, read_warc, write_warc
from starsift.llm.warc_frames import EMPTY_FRAME, read_archive, split_dictionary
from tests.llm.made_up import random_text, table

PAGES_SCHEMA = "page_id long, url string, html string"


@pytest.fixture(scope="module")
def archives(spark, tmp_path_factory):
    rng = Random(0)
    output_dir = tmp_path_factory.mktemp("warc") / "site"
    menu = random_text(rng, 150)
    pages = [
        (
            page_id,
            f"http://example.org/{page_id}",
            f"<nav>{menu}</nav><p>{random_text(rng, 30)}</p>",
        )
        for page_id in range(300)
    ]
    write_warc(
        table(spark, pages, PAGES_SCHEMA),
        str(output_dir),
        ArchiveConfig(archive_bytes=4_000),
    )
    return [path.read_bytes() for path in output_dir.glob("*.warc.zst")]


def test_archive_contains_dictionary_then_one_frame_per_record(archives):
    n_records = bytes_with_dict = bytes_without_dict = 0
    for archive in archives:
        assert archive[:4] == b"\x5d\x2a\x4d\x18"
        decompressor, frames = split_dictionary(archive)
        bytes_with_dict += len(frames)
        while frames != EMPTY_FRAME:
            frame_params = zstandard.get_frame_parameters(frames)
            frame_decompressor = decompressor.decompressobj()
            record = frame_decompressor.decompress(frames)
            frames = frame_decompressor.unused_data
            assert frame_params.dict_id and frame_params.has_checksum
            assert record.startswith(b"WARC/1.1\r\n") and record.endswith(
                b"</p>\r\n\r\n"
            )
            n_records = n_records + 1
            bytes_without_dict = bytes_without_dict + len(zstandard.compress(record))
    assert (
        n_records == 300
        and len(archives) > 3
        and bytes_with_dict < bytes_without_dict / 2
    )


def test_truncated_archive_raises(archives):
    with pytest.raises(ValueError):
        list(read_archive(archives[0][:-20]))


def test_edge_case_pages_round_trip(spark, tmp_path):
    duplicate_html = "é" * 500
    small_html = "x" * 999
    same_id_html = "y" * 1000
    cases = [
        *(
            (page_id, "http://example.org/", duplicate_html, 9)
            for page_id in (None, 3, 3, 4)
        ),
        (9, None, duplicate_html, None),
        *(
            (page_id, "a b\r\nWARC-Type: revisit", small_html, None)
            for page_id in (10, 11)
        ),
        *[(12, "", same_id_html, None)] * 2,
        (13, "u", None, None),
        (14, "u", "", None),
        (15, "u", "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n\0", None),
        (None, "u", random_text(Random(1), 300_000), None),
    ]
    output_dir = str(tmp_path / "odd")
    write_warc(table(spark, [case[:3] for case in cases], PAGES_SCHEMA), output_dir)
    records_df = read_warc(spark, output_dir)
    expected = Counter()
    for page_id, _, html, refers_to in cases:
        payload = (html or "").encode()
        record_fields = (
            ("revisit", refers_to, None) if refers_to else ("response", None, payload)
        )
        expected[
            (page_id, len(payload), sha1(payload).hexdigest(), *record_fields)
        ] += 1
    columns = (
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "payload",
    )
    assert Counter(map(tuple, records_df.select(*columns).collect())) == expected
    with pytest.raises(FileExistsError):
        write_warc(table(spark, [], PAGES_SCHEMA), output_dir)


@pytest.mark.parametrize("pages", [[], [(None, None, None)]])
def test_handles_too_few_pages_to_train_dictionary(spark, tmp_path, pages):
    write_warc(table(spark, pages, PAGES_SCHEMA), str(tmp_path / "few"))
    assert read_warc(spark, str(tmp_path / "few")).count() == len(pages)
