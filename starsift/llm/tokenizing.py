"""Cutting documents into pieces of token ids."""

import codecs
import json
import os
import re
import zlib
from collections.abc import Iterator
from functools import partial
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from starsift.llm.batches import (
    as_bytes,
    sizes_to_offsets,
    from_bytes,
    parent_indices,
    concat_ranges,
    slice_by_text_bytes,
)

ID_TYPE = np.dtype("<u4")
SHORT_ID_TYPE = np.dtype("<u2")

_CHUNK_SCHEMA = "piece int, start long, length long, ids_crc32 long, ids binary"
_SLICE_BYTES = 4 << 20
_WORDS_PER_CALL = 256
_CACHE_BYTES = 32 << 20

# In UTF-8: bytes that begin no white space, that are a letter, and that end one after byte 0xC3.
_IS_VISIBLE = np.array(
    [byte > 0x20 and byte not in (0xC2, 0xE1, 0xE2, 0xE3) for byte in range(256)]
)
_IS_ASCII_LETTER = np.array([bytes([byte]).isalpha() for byte in range(256)])
_IS_ACCENTED_LETTER = np.array([chr(byte + 64).isalpha() for byte in range(256)])
# A word that a byte-level pre-tokenizer leaves whole, and the character that it writes per byte.
_PLAIN_WORD_PATTERN = " ?[A-Za-zÀ-ÖØ-öø-ÿ]+"
_UNPRINTABLE_BYTES = [*range(33), *range(127, 161), 173]
_BYTE_TO_UNICODE = "".join(map(chr, range(256))).translate(
    dict(zip(_UNPRINTABLE_BYTES, range(256, 512)))
)


def tokenize_and_chunk(
    docs: DataFrame,
    tokenizer_file: str,
    capacity: int,
    end_id: int,
    id_type: np.dtype = ID_TYPE,
) -> DataFrame:
    """Tokenize each text, append ``end_id``, and cut what is longer than ``capacity``.

    Takes ``(doc_id, text)``; other columns are ignored. Returns ``doc_id``, ``piece`` (from 0),
    ``start`` (the document's ids before it), ``length``, ``ids_crc32`` (of the ids as little-endian
    32-bit integers) and ``ids`` (as bytes of ``id_type``; an id that doesn't fit is an error). Only
    a document's first piece may be shorter than the capacity. The tokenizer file is read here and
    sent with the tasks.

    A null or empty text is one piece that holds just ``end_id``. Every row is a document of its
    own, even if its id is null or repeated. No rows give no pieces.
    """
    definition = Path(tokenizer_file).read_text("utf-8")
    schema = StructType([docs.schema["doc_id"], *StructType.fromDDL(_CHUNK_SCHEMA)])
    cut = partial(
        _tokenize_batches,
        definition=definition,
        capacity=capacity,
        end_id=end_id,
        id_type=id_type,
    )
    return docs.select("doc_id", "text").mapInArrow(cut, schema)


class CachedTokenizer:
    """Gives the ids of a ``tokenizers`` model, asking it once per distinct word where that is safe.

    A byte-level pre-tokenizer always cuts before a space that precedes a visible character, between
    a letter and a comma or full stop, and where a line starts visibly after a full stop. A word of
    Latin letters needs no more cutting, and goes straight to the model. Any other kind of tokenizer
    sees whole texts.
    """

    def __init__(self, definition: str):
        # A task has one core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._bare_model = Tokenizer(self._tokenizer.model)
        self._by_word = _supports_word_caching(json.loads(definition))
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, concatenated, and each text's bounds in them."""
        data, bounds = as_bytes(texts)
        is_cut = (
            _find_word_boundaries(data)
            if self._by_word
            else np.zeros(len(data) + 1, bool)
        )
        is_cut[bounds] = True
        cuts = np.flatnonzero(is_cut)
        words = from_bytes(data, cuts).dictionary_encode()
        ids = self._ids_of(words.dictionary).take(words.indices)
        return (
            ids.flatten().to_numpy(),
            ids.offsets.to_numpy()[np.searchsorted(cuts, bounds)],
        )

    def _ids_of(self, distinct: pa.Array) -> pa.Array:
        if self._words.nbytes + self._ids.nbytes > _CACHE_BYTES:
            self._forget()
        # Looking the known words up among the slice's builds the smaller of the two hash tables.
        found = pc.index_in(self._words, distinct).fill_null(-1).to_numpy()
        places = np.full(len(distinct), -1)
        places[found[found >= 0]] = np.flatnonzero(found >= 0)
        new = np.flatnonzero(places < 0)
        texts = distinct.take(new).cast(pa.large_string())
        is_plain = pc.match_substring_regex(texts, f"^{_PLAIN_WORD_PATTERN}$").to_numpy(
            False
        )
        is_plain &= self._by_word
        for chosen, ask in ((new[is_plain], self._merge), (new[~is_plain], self._ask)):
            places[chosen] = len(self._words) + np.arange(len(chosen))
            self._words = pa.concat_arrays([self._words, distinct.take(chosen)])
            self._ids = pa.concat_arrays(
                [self._ids, ask(distinct.take(chosen).to_numpy(False))]
            )
        return self._ids.take(places)

    def _ask(self, words: np.ndarray) -> pa.Array:
        texts = [word.decode() for word in words]
        encoded = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return pa.array([each.ids for each in encoded], self._ids.type)

    def _merge(self, words: np.ndarray) -> pa.Array:
        """Many plain words go to the model as one, each ended by a byte that merges with none."""
        ids = []
        for start in range(0, len(words), _WORDS_PER_CALL):
            joined = b"\0".join([*words[start : start + _WORDS_PER_CALL], b""])
            spelled, _ = codecs.charmap_decode(joined, "strict", _BYTE_TO_UNICODE)
            ids += self._bare_model.encode_batch_fast([spelled])[0].ids
        ids = np.array(ids, np.uint32)
        ends = np.flatnonzero(ids == self._bare_model.token_to_id(_BYTE_TO_UNICODE[0]))
        bounds = np.append(0, ends - np.arange(len(ends)))
        return pa.LargeListArray.from_arrays(bounds, np.delete(ids, ends))

    def _forget(self) -> None:
        self._words = pa.array([], pa.large_binary())
        self._ids = pa.array([], pa.large_list(pa.uint32()))


def _find_word_boundaries(data: np.ndarray) -> np.ndarray:
    is_cut = np.zeros(len(data) + 1, bool)
    visible = _IS_VISIBLE[data]
    is_cut[:-2] = (data[:-1] == ord(" ")) & visible[1:]
    before_stops = np.flatnonzero((data[1:] == ord(".")) | (data[1:] == ord(",")))
    last = data[before_stops]
    lead = data.take(before_stops - 1, mode="clip")
    is_cut[before_stops + 1] = (
        _IS_ASCII_LETTER[last] | (lead == 0xC3) & _IS_ACCENTED_LETTER[last]
    )
    is_cut[2:-1] |= (data[:-2] == ord(".")) & (data[1:-1] == ord("\n")) & visible[2:]
    return is_cut


def _supports_word_caching(config: dict) -> bool:
    def is_self_contained(token: dict) -> bool:
        cut = _find_word_boundaries(
            np.frombuffer(token["content"].encode(), np.uint8)
        ).any()
        looks_around = token["lstrip"] or token["rstrip"] or token["single_word"]
        return not (
            cut or looks_around or re.fullmatch(_PLAIN_WORD_PATTERN, token["content"])
        )

    splitter = config.get("pre_tokenizer") or {}
    model = config["model"]
    sees_word_ends = (
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    return (
        model.get("type") == "BPE"
        and not any(map(model.get, sees_word_ends))
        and [token for token in model["vocab"] if _BYTE_TO_UNICODE[0] in token]
        == [_BYTE_TO_UNICODE[0]]
        and config.get("normalizer") is None
        and splitter.get("type") == "ByteLevel"
        and splitter.get("use_regex", True)
        and not splitter.get("add_prefix_space")
        and all(map(is_self_contained, config["added_tokens"]))
    )


def _tokenize_batches(
    batches: Iterator[pa.RecordBatch],
    definition: str,
    capacity: int,
    end_id: int,
    id_type: np.dtype,
) -> Iterator[pa.RecordBatch]:
    tokenizer = None
    for batch in batches:
        tokenizer = tokenizer or CachedTokenizer(definition)
        for part in slice_by_text_bytes(batch["text"], _SLICE_BYTES):
            ids, bounds = tokenizer.encode(batch["text"][part])
            ids, sizes = (
                np.insert(ids.astype(ID_TYPE), bounds[1:], end_id),
                np.diff(bounds) + 1,
            )
            n_pieces = (sizes - 1) // capacity + 1
            doc = parent_indices(n_pieces)
            piece = concat_ranges(np.zeros_like(n_pieces), n_pieces)
            end = sizes[doc] - (n_pieces[doc] - 1 - piece) * capacity
            start = np.maximum(end - capacity, 0)
            if ids.max() > np.iinfo(id_type).max:
                raise ValueError(f"the token id {ids.max()} doesn't fit {id_type}")
            edges = sizes_to_offsets(end - start)
            piece_ids = from_bytes(ids.astype(id_type), edges * id_type.itemsize)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"][part].take(doc),
                    "piece": piece.astype(np.int32),
                    "start": start,
                    "length": end - start,
                    "ids_crc32": [zlib.crc32(ids[a:b]) for a, b in pairwise(edges)],
                    "ids": piece_ids.cast(pa.binary()),
                }
            )
