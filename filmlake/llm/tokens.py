"""Token counting and encoding, with a fast path for single-token words.

Before any text is read, each vocabulary entry is run through the tokenizer's merges to check
whether it encodes to a single token. Pre-tokens that match such an entry are looked up directly, and
merges are applied only to the rest, once per distinct pre-token. The output is identical to that of
the ``tokenizers`` library without added special tokens, truncation or padding.
"""

from __future__ import annotations

import json
import os
import re
import unicodedata
from array import array
from collections.abc import Iterable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer, decoders, pre_tokenizers

from filmlake.llm.arrays import start_offsets
from filmlake.llm.batches import iter_slices
from filmlake.llm.documents import text_bytes

_MAX_CACHE_BYTES = 24 << 20
_ID_BYTES = 4

# Config of a tokenizer that lowercases, drops whitespace and splits between letters, digits and symbols.
_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]
_BLANK, _LETTER, _DIGIT, _SIGN, _IRREGULAR = range(5)
# Covers Latin, Greek and Cyrillic.
_CHAR_TABLE_SIZE = 0x0530


class Vocabulary:
    """A ``tokenizers`` JSON file and its verified single-token entries, broadcast to the executors once.

    A relative ``path`` is resolved against the directory in the ``TOKENIZER_DIR`` environment variable.
    """

    def __init__(self, spark: SparkSession, path: str):
        tokenizer = Tokenizer.from_file(
            os.path.join(os.environ.get("TOKENIZER_DIR", ""), path)
        )
        tokenizer.no_truncation()
        tokenizer.no_padding()
        whole_tokens = find_whole_tokens(tokenizer)
        self._shared = spark.sparkContext.broadcast(
            {"definition": tokenizer.to_str(), "whole_tokens": whole_tokens}
        )

    def encoder(self) -> Encoder:
        """Return this process's encoder. It is cached on the broadcast value so later tasks reuse its merge cache."""
        state = self._shared.value
        if "encoder" not in state:
            state["encoder"] = Encoder(state["definition"], state["whole_tokens"])
        return state["encoder"]

    def count(self, column: str = "text") -> Column:
        """Return the token count of the full text, or 0 if it is null or empty."""

        @F.arrow_udf("long")
        def token_count(texts: pa.Array) -> pa.Array:
            counts = [
                count
                for batch in iter_slices(texts)
                for count in self.encoder().count(batch.to_pylist())
            ]
            return pa.array(counts, pa.int64())

        return token_count(text_bytes(column))


def find_whole_tokens(tokenizer: Tokenizer) -> dict[str, int]:
    """Map each pre-token that the model encodes as a single token to its token id.

    Vocabulary membership is not sufficient, because the merge order may never produce the entry.
    """
    model = tokenizer.model
    suffix = getattr(model, "end_of_word_suffix", None) or ""
    entries = {
        entry.removesuffix(suffix)
        for entry in tokenizer.get_vocab(with_added_tokens=False)
    }
    encoded = ((entry, model.tokenize(entry)) for entry in sorted(entries))
    return {entry: tokens[0].id for entry, tokens in encoded if len(tokens) == 1}


class Encoder:
    """Encodes batches of UTF-8 texts."""

    def __init__(self, definition: str, whole_tokens: dict[str, int]):
        tokenizer = Tokenizer.from_str(definition)
        config = json.loads(definition)
        self._cutter = (
            _TablePreTokenizer(tokenizer)
            if _TablePreTokenizer.suits(config)
            else _LibraryPreTokenizer(tokenizer)
        )
        units = pa.array(map(self._cutter.unit, whole_tokens), pa.binary())
        self._whole = pa.table(
            {
                "unit": units,
                "ids": _pack_token_ids(
                    [token_id] for token_id in whole_tokens.values()
                ),
            }
        )
        self._merged = self._whole.slice(0, 0)

    def count(self, texts: Sequence[bytes]) -> list[int]:
        """Return the number of tokens in each text."""
        distinct_ids, indices, text_offsets = self._look_up(texts)
        lengths = pc.binary_length(distinct_ids).to_numpy() // _ID_BYTES
        return np.diff(
            np.concatenate([[0], np.cumsum(lengths[indices])])[text_offsets]
        ).tolist()

    def encode(self, texts: Sequence[bytes]) -> list[np.ndarray]:
        """Return the token ids of each text."""
        distinct_ids, indices, text_offsets = self._look_up(texts)
        _, byte_offsets, ids = (
            distinct_ids.cast(pa.large_binary()).take(indices).buffers()
        )
        ends = (
            np.frombuffer(byte_offsets, np.int64, len(indices) + 1)[text_offsets[1:]]
            // _ID_BYTES
        )
        return np.split(np.frombuffer(ids, np.uint32, ends[-1]), ends[:-1])

    def _look_up(
        self, texts: Sequence[bytes]
    ) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        """Return the token ids per distinct unit, each unit's index into that array, and each text's unit offset."""
        units, counts = self._cutter.cut(
            [text.decode(errors="replace") for text in texts]
        )
        dict_encoded = units.dictionary_encode()
        distinct = dict_encoded.dictionary.cast(pa.binary())
        cache = pa.concat_tables([self._whole, self._merged])
        matches = pc.index_in(cache["unit"], distinct)
        hits = matches.drop_null().to_numpy()
        misses = np.flatnonzero(np.bincount(hits, minlength=len(distinct)) == 0)
        ids = pa.concat_arrays(
            [
                *cache["ids"].filter(matches.is_valid()).chunks,
                self._merge(distinct.take(misses)),
            ]
        )
        position_in_ids = np.empty(len(distinct), np.int32)
        position_in_ids[np.concatenate([hits, misses])] = np.arange(len(ids))
        return (
            ids,
            position_in_ids[dict_encoded.indices.to_numpy()],
            np.concatenate([[0], np.cumsum(counts)]),
        )

    def _merge(self, units: pa.Array) -> pa.Array:
        """Apply the tokenizer's merges to ``units`` and cache the results.

        When the cache is full, the newer half is evicted, because common words tend to be seen first.
        """
        ids = _pack_token_ids(map(self._cutter.merge, units.to_pylist()))
        cache = pa.concat_tables([self._merged, pa.table({"unit": units, "ids": ids})])
        while cache.nbytes > _MAX_CACHE_BYTES:
            cache = cache.slice(0, len(cache) // 2)
        self._merged = cache if len(units) else self._merged
        return ids


class _LibraryPreTokenizer:
    """Splits texts into *units* using the tokenizer's own normalizer and pre-tokenizer.

    A unit is either a pre-token or, prefixed with a marker byte, an entire text that contains a special token.
    """

    _MARK = b"\xff"

    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer
        self._special = [
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        ]

    def unit(self, pre_token: str) -> bytes:
        return pre_token.encode()

    def cut(self, texts: Sequence[str]) -> tuple[pa.Array, np.ndarray]:
        units = pa.array(
            [self._units(text) for text in texts], pa.list_(pa.large_binary())
        )
        return units.flatten(), units.value_lengths().to_numpy()

    def merge(self, unit: bytes) -> list[int]:
        if unit.startswith(self._MARK):
            return self._tokenizer.encode(
                unit.removeprefix(self._MARK).decode(), add_special_tokens=False
            ).ids
        return [token.id for token in self._tokenizer.model.tokenize(unit.decode())]

    def _units(self, text: str) -> list[bytes]:
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        normalized = text if normalizer is None else normalizer.normalize_str(text)
        if pre_tokenizer is None or any(
            special in text or special in normalized for special in self._special
        ):
            return [self._MARK + text.encode()]
        return [
            pre_token.encode()
            for pre_token, _ in pre_tokenizer.pre_tokenize_str(normalized)
        ]


class _TablePreTokenizer:
    """Splits texts into UTF-16 *units* using lookup tables of each character's class and normalized form.

    This is many times faster than the library. The tables are built by probing the tokenizer. A unit
    is either a pre-token or a whole word that contains an irregular (context-dependent) character: a
    combining mark, an apostrophe, the first character of a special token, or anything not in the tables.
    """

    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer
        self._model = tokenizer.model
        self._to_symbols = pre_tokenizers.ByteLevel(
            add_prefix_space=False, use_regex=False
        )
        self._from_symbols = decoders.ByteLevel()
        self._kinds = np.full(1 << 16, _IRREGULAR, np.uint8)
        self._folded = np.arange(1 << 16, dtype="<u2")
        special_prefixes = {
            "'",
            *(
                token.content[0]
                for token in tokenizer.get_added_tokens_decoder().values()
            ),
        }
        for character in map(chr, range(_CHAR_TABLE_SIZE)):
            folded = tokenizer.normalizer.normalize_str(character)
            if (
                len(folded) == 1
                and unicodedata.category(character)[0] != "M"
                and not special_prefixes & {character, folded}
            ):
                self._kinds[ord(character)], self._folded[ord(character)] = self._kind(
                    folded
                ), ord(folded)
        self._regular = frozenset(map(chr, np.flatnonzero(self._kinds != _IRREGULAR)))

    @staticmethod
    def suits(config: dict) -> bool:
        return (
            (config["normalizer"] or {}).get("normalizers") == _NORMALIZERS
            and (config["pre_tokenizer"] or {}).get("pretokenizers") == _PRE_TOKENIZERS
            and not any(
                token["normalized"] or re.search(r"\s", token["content"])
                for token in config["added_tokens"]
            )
        )

    def unit(self, pre_token: str) -> bytes | None:
        text = self._from_symbols.decode([pre_token])
        return text.encode("utf-16-le") if self._regular.issuperset(text) else None

    def cut(self, texts: Sequence[str]) -> tuple[pa.Array, np.ndarray]:
        encoded = [f"{text} ".encode("utf-16-le") for text in texts]
        characters = np.frombuffer(b"".join(encoded), "<u2")
        classes = self._kinds[characters]
        folded = self._folded[characters]
        non_blank = classes != _BLANK
        is_irregular = classes == _IRREGULAR
        if is_irregular.any():
            word_ids = np.cumsum(~non_blank, dtype=np.int32)
            is_irregular = (
                np.isin(word_ids, word_ids[is_irregular], kind="table") & non_blank
            )
            classes[is_irregular], folded[is_irregular] = (
                _IRREGULAR,
                characters[is_irregular],
            )
        is_unit_start = non_blank & (
            (classes != np.roll(classes, 1)) | (classes == _DIGIT)
        )

        offsets = np.flatnonzero(np.append(is_unit_start[non_blank], True)) * 2
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(folded[non_blank])]
        text_starts = start_offsets(np.array([len(text) // 2 for text in encoded]))
        counts = np.array(
            [
                np.count_nonzero(mask)
                for mask in np.split(is_unit_start, text_starts[1:])
            ]
        )
        return (
            pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers),
            counts,
        )

    def merge(self, unit: bytes) -> list[int]:
        text = unit.decode("utf-16-le")
        if not self._regular.issuperset(text):
            return self._tokenizer.encode(text, add_special_tokens=False).ids
        if not (text.isascii() and text.isprintable()):
            text = self._to_symbols.pre_tokenize_str(text)[0][0]
        return [token.id for token in self._model.tokenize(text)]

    def _kind(self, folded: str) -> int:
        pre_tokenize = self._tokenizer.pre_tokenizer.pre_tokenize_str
        return {0: _BLANK, 2: _DIGIT}.get(
            len(pre_tokenize(folded * 2)),
            _LETTER if len(pre_tokenize(f"a{folded}")) == 1 else _SIGN,
        )


def _pack_token_ids(id_lists: Iterable[list[int]]) -> pa.Array:
    return pa.array([array("I", ids).tobytes() for ids in id_lists], pa.binary())
