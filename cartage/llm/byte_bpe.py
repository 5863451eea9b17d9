"""Byte-level BPE with the tokenizers library, over Arrow batches and without a shuffle.

The library operates on characters, so each byte is mapped to a printable character and a rank
file is converted to a vocabulary and merge list. The resulting token ids match tiktoken's.
Decoding inverts the byte mapping and decodes UTF-8 only after concatenating all bytes, because a
token may end in the middle of a character.
"""

import base64
import os
from collections.abc import Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, make_valid_utf8, struct
from tokenizers import Regex, Tokenizer, models, pre_tokenizers

from cartage.functions.columns import named
from cartage.llm.batches import (
    StringMemoizer,
    select_id_and_fields,
    list_offsets,
    to_list_array,
    sizes_to_offsets,
    pack,
    make_chunked_udf,
    iter_chunks,
    unpack,
    to_valid_utf8,
)

# Pre-tokenization regex used by the public 50k vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_CHUNK_BYTES = 4 << 20
_BYTES_PER_CALL = 8 << 10

# Lookup table of the UTF-8 leading bytes that may start a Unicode whitespace character.
_MAY_BE_SPACE = np.isin(np.arange(256), [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3])

_TOKEN_IDS_SCHEMA = "token_ids array<int>"
_OFFSETS_SCHEMA = "starts array<int>, ends array<int>"


def bytes_to_unicode() -> list[str]:
    """Map each byte to its Latin-1 character if visible, else to the next unused from U+0100."""
    unused = map(chr, range(0x100, 0x200))
    return [
        chr(b) if chr(b).isprintable() and b != 0x20 else next(unused)
        for b in range(256)
    ]


class ByteBpe:
    """A BPE tokenizer built from ranked byte strings, which must include all 256 single bytes."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        if any(bytes([b]) not in ranks for b in range(256)):
            raise ValueError("a byte-level vocabulary needs a token for every byte")
        byte_encoder = bytes_to_unicode()
        vocabulary = {
            token.decode("latin-1").translate(byte_encoder): rank
            for token, rank in ranks.items()
        }
        merges = [
            (token[:split_pos], token[split_pos:])
            for token in sorted(vocabulary, key=vocabulary.get)
            for split_pos in range(1, len(token))
            if token[:split_pos] in vocabulary and token[split_pos:] in vocabulary
        ]
        self.tokenizer = Tokenizer(models.BPE(vocabulary, merges, ignore_merges=True))
        self.tokenizer.pre_tokenizer = pre_tokenizers.Sequence(
            [
                pre_tokenizers.Split(Regex(pattern), "isolated"),
                pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False),
            ]
        )
        self._splits_before_words = pattern == SPLIT_PATTERN

        # Map ids to bytes. The last entry and any gaps represent unknown ids.
        byte_decoder = {
            ord(character): byte for byte, character in enumerate(byte_encoder)
        }
        tokens = ["\N{REPLACEMENT CHARACTER}".encode()] * (max(ranks.values()) + 2)
        for token, rank in vocabulary.items():
            tokens[rank] = token.translate(byte_decoder).encode("latin-1")
        self._tokens = pa.array(tokens, pa.binary())
        data, offsets = unpack(self._tokens)
        is_char_start = (data & 0xC0) != 0x80
        self._bytes_in = np.diff(offsets)
        self._characters_opened = np.diff(sizes_to_offsets(is_char_start)[offsets])
        self._opens_inside = ~is_char_start[offsets[:-1]]

    @classmethod
    def from_rank_file(
        cls, path: str | Path, pattern: str = SPLIT_PATTERN
    ) -> "ByteBpe":
        """Load a file with one base64 token and rank per line. Only the driver needs the file."""
        lines = map(bytes.split, Path(path).read_bytes().splitlines())
        ranks = {base64.b64decode(line[0]): int(line[1]) for line in lines if line}
        return cls({token: rank for token, rank in ranks.items() if token}, pattern)

    def encoder(self):
        """Return a per-task function that encodes an array of UTF-8 texts as lists of token ids."""
        return partial(self._encode, StringMemoizer(self._encode_pieces))

    def _encode(self, encode_pieces: StringMemoizer, texts: pa.Array) -> pa.Array:
        """Encode texts as token ids.

        The default pattern always splits before a word's leading space, so words can be encoded
        separately and cached.
        """
        data, offsets = unpack(texts)
        is_split = np.zeros(len(data) + 1, bool)
        if self._splits_before_words:
            is_split[:-2] = (data[:-1] == 0x20) & ~_MAY_BE_SPACE[data[1:]]
        is_split[offsets] = True
        splits = np.flatnonzero(is_split)
        ids = encode_pieces(pack(data, splits))
        return to_list_array(
            ids.flatten(), list_offsets(ids)[np.searchsorted(splits, offsets)]
        )

    def _encode_pieces(self, pieces: pa.Array) -> pa.Array:
        # Disable tokenizer parallelism by default, since Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        offsets = unpack(pieces)[1]
        strings = pieces.cast(pa.string()).to_numpy(zero_copy_only=False)
        ids = [np.zeros(0, np.int32)]
        for chunk in iter_chunks(offsets, _BYTES_PER_CALL):
            (encoding,) = self.tokenizer.encode_batch_fast(
                [strings[chunk].tolist()],
                is_pretokenized=True,
                add_special_tokens=False,
            )
            ids.append(np.array(encoding.ids, np.int32))
        ids = np.concatenate(ids)
        return to_list_array(
            ids, np.searchsorted(sizes_to_offsets(self._bytes_in[ids]), offsets)
        )

    def character_offsets(self, ids: pa.Array) -> tuple[pa.Array, pa.Array]:
        """Return each token's start and end offsets in code points.

        A character that is split across tokens is included in the span of each.
        """
        flat_ids = ids.flatten().to_numpy()
        offsets = list_offsets(ids)
        char_pos = sizes_to_offsets(self._characters_opened[flat_ids])
        base = np.repeat(char_pos[offsets[:-1]], np.diff(offsets))
        starts = char_pos[:-1] - base - self._opens_inside[flat_ids]
        ends = char_pos[1:] - base
        return to_list_array(starts.astype(np.int32), offsets), to_list_array(
            ends.astype(np.int32), offsets
        )

    def decode(self, ids: pa.Array) -> pa.Array:
        """Decode each list of token ids to bytes."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        unk_id = len(self._tokens) - 1
        data, offsets = unpack(
            self._tokens.take(
                np.where((flat_ids < 0) | (flat_ids > unk_id), unk_id, flat_ids)
            )
        )
        return pack(data, offsets[list_offsets(ids)])


def encode(
    docs: DataFrame,
    bpe: ByteBpe,
    *,
    with_offsets: bool = False,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's id and ``token_ids``, plus ``starts`` and ``ends`` if ``with_offsets``.

    There are no special tokens. Null texts are treated as empty and produce no tokens, and
    invalid UTF-8 is replaced with U+FFFD. Texts are never truncated. Duplicate rows and null ids
    are preserved, other columns are dropped, and empty input produces empty output.
    """
    encoder = bpe.encoder()

    def encode_chunk(texts: pa.Array) -> pa.Array:
        columns = {"token_ids": encoder(texts)}
        if with_offsets:
            columns["starts"], columns["ends"] = bpe.character_offsets(
                columns["token_ids"]
            )
        return pa.StructArray.from_arrays(list(columns.values()), list(columns))

    schema = (
        f"{_TOKEN_IDS_SCHEMA}, {_OFFSETS_SCHEMA}" if with_offsets else _TOKEN_IDS_SCHEMA
    )
    result = make_chunked_udf(encode_chunk, schema, _CHUNK_BYTES)(
        to_valid_utf8(named(text_column))
    )
    return select_id_and_fields(docs, id_column, result)


def decode(
    tokens: DataFrame,
    bpe: ByteBpe,
    *,
    id_column: str = "doc_id",
    ids_column: str = "token_ids",
) -> DataFrame:
    """Return each row's id, ``decoded_bytes`` and ``decoded_text``.

    Incomplete UTF-8 sequences become U+FFFD in ``decoded_text``. Null and unknown token ids
    become U+FFFD in both columns. A null list is treated as empty.
    """

    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for ids in batches:
            for chunk in iter_chunks(list_offsets(ids), _CHUNK_BYTES // 4):
                yield bpe.decode(ids[chunk])

    data = arrow_udf(decode_batches, "binary")(named(ids_column).cast("array<long>"))
    text = make_valid_utf8(data.cast("string"))
    decoded = struct(data.alias("decoded_bytes"), text.alias("decoded_text"))
    return select_id_and_fields(tokens, id_column, decoded)


def round_trip(
    docs: DataFrame,
    bpe: ByteBpe,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Run :func:`encode` and :func:`decode` in one pass, packing ids for trainers to memory-map.

    Return each row's id, ``n_tokens``, ``packed_ids`` (little-endian unsigned 32-bit integers)
    and the ``decoded_bytes`` of those ids. Edge cases are handled as in :func:`encode`.
    """
    encoder = bpe.encoder()

    def round_trip_chunk(texts: pa.Array) -> pa.Array:
        ids = encoder(texts)
        offsets = list_offsets(ids)
        packed_ids = pack(ids.flatten().to_numpy().astype("<u4"), 4 * offsets)
        return pa.StructArray.from_arrays(
            [pa.array(np.diff(offsets)), packed_ids, bpe.decode(ids)],
            ["n_tokens", "packed_ids", "decoded_bytes"],
        )

    schema = "n_tokens long, packed_ids binary, decoded_bytes binary"
    result = make_chunked_udf(round_trip_chunk, schema, _CHUNK_BYTES)(
        to_valid_utf8(named(text_column))
    )
    return select_id_and_fields(docs, id_column, result)
