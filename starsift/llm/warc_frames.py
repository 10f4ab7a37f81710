"""Zstandard framing for WARC files, following the IIPC specification."""

import re
from collections.abc import Iterable, Iterator, Sequence

import zstandard

# The magic number of the skippable dictionary frame, and an empty skippable frame, which readers
# ignore.
DICTIONARY_MAGIC = (0x184D2A5D).to_bytes(4, "little")
EMPTY_FRAME = (0x184D2A50).to_bytes(4, "little") + bytes(4)

_CONTENT_LENGTH_PATTERN = re.compile(rb"\nContent-Length:[ \t]*(\d+)", re.IGNORECASE)
_BLANK_LINE = b"\r\n\r\n"
_MIN_SAMPLES = 16
_READ_BYTES = 16 << 10


def train_dictionary(records: Sequence[bytes], dict_size: int, level: int) -> bytes:
    """Train a compression dictionary of at most ``dict_size`` bytes.

    Records are repeated if there are too few for the trainer.
    """
    samples = list(records) * -(-_MIN_SAMPLES // len(records))
    return zstandard.train_dictionary(
        dict_size, samples, k=1024, d=8, level=level
    ).as_bytes()


def write_archives(
    records: Iterable[bytes], dictionary: bytes, level: int, archive_bytes: int
) -> Iterator[bytes]:
    """Yield complete archives, rolling over once the record frames reach ``archive_bytes``.

    Each archive contains the dictionary frame followed by one frame per record.
    """
    compressed_dict = zstandard.compress(dictionary)
    dict_frame = (
        DICTIONARY_MAGIC + len(compressed_dict).to_bytes(4, "little") + compressed_dict
    )
    compressor = zstandard.ZstdCompressor(
        level, zstandard.ZstdCompressionDict(dictionary), write_checksum=True
    )
    frames = bytearray()
    for record in records:
        frames += compressor.compress(record)
        if len(frames) >= archive_bytes:
            yield dict_frame + frames
            frames.clear()
    if frames:
        yield dict_frame + frames


def split_dictionary(archive: bytes) -> tuple[zstandard.ZstdDecompressor, memoryview]:
    """Return a decompressor using the archive's dictionary, if any, and the remaining frames."""
    if not archive.startswith(DICTIONARY_MAGIC):
        return zstandard.ZstdDecompressor(), memoryview(archive)
    dict_end = 8 + int.from_bytes(archive[4:8], "little")
    dictionary = archive[8:dict_end]
    if dictionary.startswith(zstandard.FRAME_HEADER):
        dictionary = zstandard.decompress(dictionary)
    decompressor = zstandard.ZstdDecompressor(zstandard.ZstdCompressionDict(dictionary))
    return decompressor, memoryview(archive)[dict_end:]


def read_archive(archive: bytes) -> Iterator[tuple[bytes, bytes]]:
    """Yield each record's header and content block. Raise on a corrupt or truncated record."""
    record = b""
    for content in read_frames(archive):
        # A record may span several frames, but a frame never spans two records.
        record += content
        header, separator, rest = record.partition(_BLANK_LINE)
        length_match = _CONTENT_LENGTH_PATTERN.search(header) if separator else None
        if length_match and len(rest) >= int(length_match[1]) + len(_BLANK_LINE):
            if rest[int(length_match[1]) :] != _BLANK_LINE:
                break
            yield header, rest[: int(length_match[1])]
            record = b""
    if record:
        raise ValueError(f"a WARC record is damaged or cut off: {record[:200]!r}")


def read_frames(archive: bytes) -> Iterator[bytes]:
    """Yield each decompressed frame after the dictionary. Skippable frames yield empty bytes."""
    (decompressor, frames), offset = split_dictionary(archive), 0
    while offset < len(frames):
        frame_decoder = decompressor.decompressobj()
        parts = []
        while not frame_decoder.eof:
            chunk = frames[offset : offset + _READ_BYTES]
            if not chunk:
                raise ValueError("a WARC file is cut off inside a frame")
            parts.append(frame_decoder.decompress(chunk))
            offset += len(chunk)
        offset -= len(frame_decoder.unused_data)
        yield b"".join(parts)
