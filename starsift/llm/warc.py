"""Read and write dictionary-compressed WARC files (``.warc.zst``).

Records are serialized and parsed with Spark expressions; tasks only compress and decompress.
Output goes through Spark's own writer and commit protocol, so any Hadoop file system works and a
lost executor leaves no partially written archive.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from datetime import datetime, timezone
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift.llm.frames import (
    content_hash,
    join_lookup_table,
    text_or_empty,
    workspace,
)
from starsift.llm.warc_frames import (
    EMPTY_FRAME,
    read_archive,
    train_dictionary,
    write_archives,
)
from starsift.session import run_concurrently
from starsift.sources.filesystem import (
    FileSystem,
    escape_glob,
    join,
    require_path_absent,
)

SUFFIX = ".warc.zst"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_BATCH_BYTES = 8 << 20


@dataclass(frozen=True)
class ArchiveConfig:
    """WARC writer settings. Payloads of at least ``min_revisit_bytes`` are deduplicated.

    The dictionary is trained on the first ``sample_bytes`` of at most ``sample_records`` records.
    Files roll over after the record that reaches ``archive_bytes``. Each task buffers one file in
    memory.
    """

    min_revisit_bytes: int = 1000
    level: int = 3
    dictionary_bytes: int = 112_640
    sample_records: int = 2_000
    sample_bytes: int = 16 << 10
    archive_bytes: int = 32 << 20


def write_warc(
    pages_df: DataFrame,
    output_dir: str,
    archiving: ArchiveConfig = ArchiveConfig(),
    captured_at: datetime | None = None,
) -> None:
    """Write one WARC record per ``(page_id, url, html)`` row to a new directory.

    For duplicate payloads, the page with the largest id becomes the ``response`` record and the
    rest become ``revisit`` records that refer to it. Each file starts with the dictionary in a
    skippable frame, followed by one frame per record. Records are timestamped with ``captured_at``,
    which defaults to the current time. Other columns are ignored.

    Null html is written as an empty payload and a null url as ``about:blank``. Spaces and line
    breaks in urls are percent-encoded. Null ids rank below all other ids. Rows that tie for the
    largest id all become responses, and duplicate rows produce duplicate records. Empty input
    produces a directory with no archives.
    """
    spark = pages_df.sparkSession
    require_path_absent(spark, output_dir)
    timestamp = (captured_at or datetime.now()).astimezone(timezone.utc)
    warc_date = timestamp.strftime("%Y-%m-%dT%H:%M:%SZ")
    captures_df = pages_df.select("page_id", _target_uri(), text_or_empty("html"))
    captures_df = captures_df.toDF("page_id", "url", "html")
    with workspace(spark) as materialize:
        targets_df = materialize(
            _find_revisit_targets(captures_df, archiving.min_revisit_bytes)
        )
        joined_df, match_col = join_lookup_table(
            captures_df, content_hash(F.col("html")), targets_df
        )
        target = F.when(
            ~F.col(match_col)["page_id"].eqNullSafe(F.col("page_id")), F.col(match_col)
        )
        compress = partial(
            _compress,
            dictionary=_build_dictionary(captures_df, warc_date, archiving),
            archiving=archiving,
        )
        archives_df = joined_df.select(_build_record(target, warc_date)).mapInArrow(
            compress, "archive binary"
        )
        # The text writer passes bytes through unchanged, and the line separator is an empty frame.
        archives_df.select(F.col("archive").cast("string")).write.option(
            "maxRecordsPerFile", 1
        ).text(output_dir, compression="none", lineSep=EMPTY_FRAME.decode())
    _rename_archives(spark, output_dir)


def read_warc(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read a directory of ``.warc.zst`` files, with or without a dictionary, as one row per record.

    Returns ``page_id``, ``url``, ``record_type``, ``record_id``, ``refers_to`` (a page id),
    ``payload``, ``payload_bytes`` and ``payload_digest`` (hexadecimal SHA-1). For responses, the
    last two are computed from the payload. Revisits have no payload, so header values are used.
    """
    files_df = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", f"*{SUFFIX}")
        .load(input_dir)
    )
    records_df = files_df.select("content").mapInArrow(
        _decompress, "warc string, http string, payload binary"
    )

    def extract_field(name: str, header_col: str = "warc") -> Column:
        return F.nullif(
            F.regexp_extract(header_col, rf"(?i)\n{name}:[ \t]*([^\r\n]*)", 1),
            F.lit(""),
        )

    is_revisit = extract_field("WARC-Type") == "revisit"
    declared_length = extract_field("Content-Length", "http").try_cast("long")
    declared_digest = F.substring_index(extract_field("WARC-Payload-Digest"), ":", -1)
    return records_df.select(
        extract_field("Page-ID").try_cast("long").alias("page_id"),
        extract_field("WARC-Target-URI").alias("url"),
        extract_field("WARC-Type").alias("record_type"),
        extract_field("WARC-Record-ID").alias("record_id"),
        extract_field("Refers-To-Page-ID").try_cast("long").alias("refers_to"),
        F.when(~is_revisit, F.col("payload")).alias("payload"),
        F.when(is_revisit, declared_length)
        .otherwise(F.length("payload"))
        .alias("payload_bytes"),
        F.when(is_revisit, declared_digest)
        .otherwise(F.sha1("payload"))
        .alias("payload_digest"),
    )


def _target_uri() -> Column:
    url = F.coalesce("url", F.lit("about:blank"))
    for char in " \t\r\n":
        url = F.replace(url, F.lit(char), F.lit(f"%{ord(char):02X}"))
    return url


def _find_revisit_targets(captures_df: DataFrame, min_bytes: int) -> DataFrame:
    """Return the canonical page for each duplicated payload of at least ``min_bytes``."""
    large_pages_df = captures_df.filter(F.octet_length("html") >= min_bytes)
    grouped = large_pages_df.groupBy(content_hash(F.col("html")).alias("key"))
    counts_df = grouped.agg(
        F.max(F.struct("page_id", "url")).alias("page"), F.count("*").alias("n")
    )
    return counts_df.filter("n > 1").select("key", "page.*")


def _build_record(target: Column, warc_date: str) -> Column:
    """Build a revisit record for the ``target`` page, or a response record if it is null."""
    is_revisit = target.isNotNull()
    digest = F.sha1("html")

    def build_header(start_line: str, fields: dict[str, Column | str]) -> Column:
        """Build a header block, omitting null fields."""
        lines = [
            F.concat(F.lit(f"{name}: "), F.lit(value)) for name, value in fields.items()
        ]
        return F.concat_ws("\r\n", F.lit(start_line), *lines, F.lit("\r\n"))

    def build_record_id(page_id: Column, url: Column) -> Column:
        record_hash = F.md5(F.concat_ws(" ", page_id, url, digest))
        uuid_template = "<urn:uuid:$1-$2-3$3-8$4-$5>"
        return F.regexp_replace(
            record_hash, "(.{8})(.{4}).(.{3}).(.{3})(.+)", uuid_template
        )

    http_header = build_header(
        "HTTP/1.1 200 OK",
        {
            "Content-Type": "text/html; charset=utf-8",
            "Content-Length": F.octet_length("html"),
        },
    )
    block = F.concat(http_header, F.when(is_revisit, "").otherwise(F.col("html")))
    fields = {
        "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": build_record_id(F.col("page_id"), F.col("url")),
        "WARC-Date": warc_date,
        "WARC-Target-URI": F.col("url"),
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), digest),
        "WARC-Profile": F.when(is_revisit, REVISIT_PROFILE),
        "WARC-Refers-To": F.when(
            is_revisit, build_record_id(target["page_id"], target["url"])
        ),
        "WARC-Refers-To-Target-URI": target["url"],
        "WARC-Refers-To-Date": F.when(is_revisit, warc_date),
        "Page-ID": F.col("page_id"),
        "Refers-To-Page-ID": target["page_id"],
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": F.octet_length(block),
    }
    record = F.concat(build_header("WARC/1.1", fields), block, F.lit("\r\n\r\n"))
    return record.cast("binary").alias("record")


def _build_dictionary(
    captures_df: DataFrame, warc_date: str, archiving: ArchiveConfig
) -> bytes:
    n_rows = captures_df.count()
    row_hash = F.xxhash64("page_id", "url")
    record = _build_record(
        F.lit(None).cast("struct<page_id long, url string>"), warc_date
    )
    sampled_df = captures_df.filter(
        F.pmod(row_hash, F.lit(max(n_rows, 1))) < archiving.sample_records
    )
    # The hash sample can be empty if nearly all rows are the same page, so fall back to one row.
    for candidates_df in (sampled_df, captures_df.limit(1)):
        selected_df = candidates_df.orderBy(row_hash).limit(archiving.sample_records)
        samples = selected_df.select(
            F.substring(record, 1, archiving.sample_bytes)
        ).toArrow()[0]
        if len(samples):
            dict_size = archiving.dictionary_bytes
            level = archiving.level
            return train_dictionary(samples.to_pylist(), dict_size, level)
    return b""


def _compress(
    batches: Iterator[pa.RecordBatch], dictionary: bytes, archiving: ArchiveConfig
) -> Iterator[pa.RecordBatch]:
    records = (record.as_py() for batch in batches for record in batch["record"])
    for archive in write_archives(
        records, dictionary, archiving.level, archiving.archive_bytes
    ):
        yield pa.record_batch({"archive": [archive]})


def _decompress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for archive in (
        content.as_py() for batch in batches for content in batch["content"]
    ):
        for header, block in read_archive(archive):
            is_http = b"application/http" in header and b"\r\n\r\n" in block
            http_header, payload = (
                block.split(b"\r\n\r\n", 1) if is_http else (b"", block)
            )
            warc_header, http_header = (
                raw.decode(errors="replace") for raw in (header, http_header)
            )
            rows.append({"warc": warc_header, "http": http_header, "payload": payload})
            buffered_bytes += len(header) + len(block)
            if buffered_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows)
                rows, buffered_bytes = [], 0
    if rows:
        yield pa.RecordBatch.from_pylist(rows)


def _rename_archives(spark: SparkSession, output_dir: str) -> None:
    fs = FileSystem(spark, output_dir)

    def rename_if_nonempty(path: str) -> None:
        if fs.size(path):
            fs.rename(path, path.removesuffix(".txt") + SUFFIX)

    part_files = fs.glob(join(escape_glob(output_dir), "part-*.txt"))
    run_concurrently(
        spark,
        [partial(rename_if_nonempty, path) for path in part_files],
        parallelism=32,
    )
