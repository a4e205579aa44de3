"""Map-side byte-pair encoding and decoding of whole documents.

Token ids are stored in the format trainers read: packed little-endian unsigned 32-bit integers.
"""

import json
import re
from collections.abc import Callable, Collection
from functools import lru_cache
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from erario.llm.bpe_merges import MergeTable
from erario.llm.expressions import text_or_empty, with_struct_fields
from erario.llm.workers import map_slices

_TOKEN_ID_DTYPE = np.dtype("<u4")
_REMEMBERED_BYTES = 64 << 20
_BYTES_PER_ENTRY = 120
_LATIN_END = 0x250


def encode_documents(
    docs: DataFrame,
    tokenizer_path: str,
    *,
    text_column: str = "text",
    decode: bool = False,
) -> DataFrame:
    """Add ``token_ids`` and ``n_tokens`` columns, plus ``decoded`` text if ``decode`` is set.

    The ids match the tokenizers library's output for the byte-level BPE file at
    ``tokenizer_path``, without added special tokens, truncation or padding. A special token that
    appears literally in the text is encoded as its id.

    Null text is treated as empty and produces no tokens. There is no limit on text or word length.
    Rows are encoded independently, so duplicates are preserved and empty input gives empty output.
    """

    def encode_batch(codec: Codec, texts: pa.Array) -> pa.Array:
        packed = codec.encode(texts.cast(pa.large_binary()).to_pylist())
        columns = {
            "token_ids": pa.array(packed, pa.binary()),
            "n_tokens": pa.array(
                [len(ids) // _TOKEN_ID_DTYPE.itemsize for ids in packed], pa.int64()
            ),
        }
        if decode:
            columns["decoded"] = codec.decode(packed)
        return pa.StructArray.from_arrays(list(columns.values()), list(columns))

    fields = "token_ids binary, n_tokens long" + (", decoded string" if decode else "")
    texts = text_or_empty(text_column)
    return with_struct_fields(
        docs,
        _apply_codec(docs, tokenizer_path, texts, encode_batch, f"struct<{fields}>"),
    )


def decode_documents(
    encoded_df: DataFrame, tokenizer_path: str, *, ids_column: str = "token_ids"
) -> DataFrame:
    """Decode packed ids into a ``decoded`` column, matching the tokenizers library.

    Special tokens are kept, null decodes to an empty string, and out-of-vocabulary ids are skipped.
    """

    def decode_batch(codec: Codec, packed: pa.Array) -> pa.Array:
        return codec.decode(packed.fill_null(b"").to_pylist())

    decoded = _apply_codec(
        encoded_df, tokenizer_path, col(ids_column), decode_batch, "string"
    )
    return encoded_df.withColumn("decoded", decoded)


def _apply_codec(
    df: DataFrame,
    tokenizer_path: str,
    values: Column,
    batch_fn: Callable[["Codec", pa.Array], pa.Array],
    return_type: str,
) -> Column:
    """Apply ``batch_fn`` with a tokenizer read on the driver and loaded once per Python worker."""
    spark = df.sparkSession
    definition = spark.sparkContext.broadcast(Path(tokenizer_path).read_text("utf-8"))
    return map_slices(
        spark,
        values,
        lambda batch: batch_fn(_load_codec(definition.value), batch),
        return_type,
    )


@lru_cache(maxsize=1)
def _load_codec(definition: str) -> "Codec":
    return Codec(definition)


class Codec:
    """BPE encoder and decoder built from a tokenizer's JSON definition.

    Text is split on whitespace into chunks, and only uncached chunks are encoded. No token crosses
    a chunk boundary. The definition's normalizer and pre-tokenizer split chunks into words, so
    Unicode handling matches the library exactly. ``MergeTable`` then tokenizes the words.
    """

    def __init__(self, definition: str):
        spec = json.loads(definition)
        model = spec["model"]
        vocabulary = spec["model"]["vocab"]
        _validate_tokenizer_spec(spec)
        added = {token["content"]: token["id"] for token in spec["added_tokens"]}
        id_to_token = {
            token_id: token for token, token_id in (vocabulary | added).items()
        }
        self._names = pa.array(
            [id_to_token.get(i) for i in range(max(id_to_token) + 1)], pa.string()
        )

        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        merges = [(vocabulary[a], vocabulary[b], vocabulary[a + b]) for a, b in pairs]
        self._merges = MergeTable(
            np.array(merges, np.int64).reshape(-1, 3), len(self._names)
        )
        self._inner_byte, self._final_byte = (
            np.array(
                [
                    vocabulary.get(chr(code_point) + suffix, -1)
                    for code_point in range(512)
                ]
            )
            for suffix in ("", model.get("end_of_word_suffix") or "")
        )

        minimal_spec = {
            **spec,
            "added_tokens": [],
            "model": {**model, "vocab": {}, "merges": []},
        }
        tokenizer = Tokenizer.from_str(json.dumps(minimal_spec))
        self._normalize = (
            tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
        )
        self._split = tokenizer.pre_tokenizer.pre_tokenize_str
        self._decoder = tokenizer.decoder
        keeps_spaces = bool(self._split(" "))
        self._cut = (
            re.compile(rb"(?<=[!-~])(?= )").split if keeps_spaces else bytes.split
        )
        self._find_plain_characters()

        self._special = {
            token.encode(): _TOKEN_ID_DTYPE.type(i).tobytes()
            for token, i in added.items()
        }
        longest_first = sorted(map(re.escape, self._special), key=len, reverse=True)
        self._around_special = re.compile(
            b"(%s)" % (b"|".join(longest_first) or b"(?!)")
        ).split
        self._known = dict(self._special)
        self._known_bytes = 0

    def encode(self, texts: list[bytes]) -> list[bytes]:
        """Encode each UTF-8 text as packed token ids."""
        if self._known_bytes > _REMEMBERED_BYTES:
            self._known, self._known_bytes = dict(self._special), 0
        chunked = [self._chunks(text) for text in texts]
        self._learn(set(chain.from_iterable(chunked)).difference(self._known))
        return [b"".join(map(self._known.__getitem__, chunks)) for chunks in chunked]

    def decode(self, packed: list[bytes]) -> pa.Array:
        """Decode each sequence of packed token ids to text."""
        ids = np.frombuffer(b"".join(packed), _TOKEN_ID_DTYPE)
        offsets = np.cumsum([0, *map(len, packed)]) // _TOKEN_ID_DTYPE.itemsize
        if len(unknown := np.flatnonzero(ids >= len(self._names))):
            ids = np.delete(ids, unknown)
            offsets = offsets - np.searchsorted(unknown, offsets)
        tokens = pa.ListArray.from_arrays(offsets, self._names.take(ids))
        if self._decoder is None:
            return pc.binary_join(tokens, " ")
        return pa.array(
            [self._decoder.decode(row) for row in tokens.to_pylist()], pa.string()
        )

    def _chunks(self, text: bytes) -> list[bytes]:
        first, *rest = self._around_special(text)
        chunks = self._cut(first)
        for special_token, segment in zip(rest[::2], rest[1::2]):
            chunks += [special_token, *self._cut(segment)]
        return chunks

    def _words(self, text: str) -> list[str]:
        return [word for word, _ in self._split(self._normalize(text))]

    def _find_plain_characters(self) -> None:
        """Precompute a fast path for chunks of Latin letters with optional trailing punctuation.

        Most chunks have this form. These characters do not affect their neighbours, so the library
        is called once per character instead of once per chunk.
        """
        probes = {
            c: self._words(f"a{c}a") for c in map(chr, range(_LATIN_END)) if c.isalpha()
        }
        letters = {c: words[0][1:-1] for c, words in probes.items() if len(words) == 1}
        punctuation = [
            re.escape(c) for c in ".,;:!?" if self._words(f"a{c}") == ["a", c]
        ]
        self._plain_letters = str.maketrans(letters)
        self._plain_chunk = re.compile(
            f"([{''.join(letters)}]+)({'|'.join(punctuation)}|)"
        ).fullmatch

    def _learn(self, chunks: Collection[bytes]) -> None:
        """Encode the words of all new chunks in one batch and cache the ids per chunk."""
        words, word_offsets = [], [0]
        for chunk in chunks:
            text = chunk.decode(errors="replace")
            if plain_match := self._plain_chunk(text):
                words += (
                    plain_match[1].translate(self._plain_letters),
                    *plain_match[2],
                )
            else:
                words += self._words(text)
            word_offsets.append(len(words))

        lengths = np.fromiter(map(len, words), np.int64, len(words))
        code_points = np.frombuffer("".join(words).encode("utf-16-le"), "<u2")
        tokens = self._inner_byte[code_points]
        word_ends = np.cumsum(lengths) - 1
        tokens[word_ends] = self._final_byte[code_points[word_ends]]
        if (tokens < 0).any():
            raise ValueError("the vocabulary must have a token for every byte")
        tokens, word_ids = self._merges.encode(
            tokens, np.repeat(np.arange(len(words)), lengths)
        )

        packed = tokens.astype(_TOKEN_ID_DTYPE).tobytes()
        bounds = (
            np.searchsorted(word_ids, word_offsets) * _TOKEN_ID_DTYPE.itemsize
        ).tolist()
        self._known.update(
            zip(chunks, (packed[start:end] for start, end in pairwise(bounds)))
        )
        self._known_bytes += (
            len(packed) + sum(map(len, chunks)) + _BYTES_PER_ENTRY * len(chunks)
        )


def _validate_tokenizer_spec(spec: dict) -> None:
    """Reject options that make chunks interdependent or merging non-deterministic."""
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    last_step = pre_tokenizer.get("pretokenizers", [pre_tokenizer])[-1]
    unsupported_options = [
        model.get(name)
        for name in ("dropout", "continuing_subword_prefix", "ignore_merges")
    ]
    for token in spec["added_tokens"]:
        unsupported_options += [
            token[name] for name in ("single_word", "lstrip", "rstrip")
        ]
        unsupported_options.append(token["normalized"] and spec["normalizer"])
    unsupported_options.append(last_step.get("add_prefix_space"))
    if (
        model["type"] != "BPE"
        or last_step.get("type") != "ByteLevel"
        or any(unsupported_options)
    ):
        raise ValueError("only plain byte-level BPE tokenizers are supported")
