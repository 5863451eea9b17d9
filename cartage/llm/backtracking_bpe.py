"""Exact BPE using longest matches, pairwise checks and backtracking instead of applying merges.

A token sequence is the BPE encoding of its text if and only if every adjacent pair is
*compatible*, meaning that BPE encodes the pair's text as that same pair. At each position, the
encoder takes the longest token found by an Aho-Corasick automaton, falls back to shorter ones
until one is compatible with the previous token, and backtracks if none is. Each position is
abandoned at most once, so the running time is linear in the word length.

Documents are encoded map-side, without a shuffle, and each worker caches the encodings of
frequent words. Decoding looks up token bytes in an offset table.
"""

import json
import re
from collections.abc import Callable, Iterator
from functools import cached_property, lru_cache, partial
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, struct
from tokenizers import Tokenizer, normalizers

from cartage.functions.columns import named
from cartage.llm.batches import (
    CHUNK_BYTES,
    IS_SPACE,
    StringMemoizer,
    select_id_and_fields,
    find_words,
    list_offsets,
    to_list_array,
    sizes_to_offsets,
    pack,
    make_chunked_udf,
    iter_chunks,
    unpack,
    to_valid_utf8,
)

# Added to the code point of a word's last symbol, making it a distinct symbol in the alphabet.
_END_OF_WORD_OFFSET = 0x10000
_NO_TOKEN = -1
# Prefix that marks a piece as a special token. No other piece contains a space.
_SPECIAL = " "

_PAIR_TABLE_SIZE = 1 << 18
_CHUNK_BYTES = 4 << 20
_SPACE = re.compile(rb"\s")


class MergeTable:
    """The tokens reachable through a list of merges, indexed in merge order."""

    def __init__(self, alphabet: list[str], merges: list[tuple[str, str]]):
        self.tokens = list(alphabet)
        self._parts: list[tuple[int, int] | None] = [None] * len(alphabet)
        self._merged: dict[tuple[int, int], int] = {}
        ranks = {symbol: rank for rank, symbol in enumerate(alphabet)}
        seen_tokens = set(alphabet)
        for left, right in merges:
            if left not in seen_tokens or right not in seen_tokens:
                raise ValueError(
                    f"the merge of {left!r} and {right!r} precedes one of its parts"
                )
            seen_tokens.add(left + right)
            pair = ranks.get(left), ranks.get(right)
            # Skip unreachable merges, whose text is always split differently by earlier merges.
            if None not in pair and self.are_compatible(*pair):
                ranks[left + right] = self._merged[pair] = len(self.tokens)
                self.tokens.append(left + right)
                self._parts.append(pair)

        self._lengths = list(map(len, self.tokens))
        self._automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        self._next_shorter = []
        for rank, token in enumerate(self.tokens):
            self._automaton.add_word(token, rank)
            prefixes = (token[:end] for end in range(len(token) - 1, 0, -1))
            prefix_ranks = (ranks[prefix] for prefix in prefixes if prefix in ranks)
            self._next_shorter.append(next(prefix_ranks, _NO_TOKEN))
        self._automaton.make_automaton()

    def are_compatible(self, left: int, right: int) -> bool:
        """Return whether no merge would apply across the boundary between two tokens.

        The tokens' merges are undone in reverse order. Two parts adjacent at the boundary would
        be merged if their merge precedes the one that consumed either part. Ties go to the
        leftmost merge.
        """
        rank_limit = len(self.tokens)
        while self._merged.get((left, right), rank_limit) >= rank_limit:
            if self._parts[max(left, right)] is None:
                return True
            if left > right:
                rank_limit, left = left, self._parts[left][1]
            else:
                rank_limit = right + 1
                right = self._parts[right][0]
        return False

    def word_encoder(self) -> Callable[[str], list[int]]:
        """Return a function that maps a word to token ranks, with an LRU cache of pair checks."""
        return partial(self._encode, lru_cache(_PAIR_TABLE_SIZE)(self.are_compatible))

    def _encode(
        self, are_compatible: Callable[[int, int], bool], word: str
    ) -> list[int]:
        lengths = self._lengths
        longest_match = [_NO_TOKEN] * (len(word) + 1)
        for last_pos, token in self._automaton.iter(word):
            longest_match[last_pos + 1 - lengths[token]] = token

        is_dead_end = bytearray(len(word) + 1)
        tokens, pos, token = [], 0, longest_match[0]
        while pos < len(word):
            if token == _NO_TOKEN:
                is_dead_end[pos] = True
                token = tokens.pop()
                pos -= lengths[token]
            end = pos + lengths[token]
            if not is_dead_end[end] and (
                not tokens or are_compatible(tokens[-1], token)
            ):
                tokens.append(token)
                pos, token = end, longest_match[end]
            else:
                token = self._next_shorter[token]
        return tokens


class WordBpe:
    """A byte-level BPE tokenizer with end-of-word suffixes, whose pre-tokenizer drops whitespace.

    Loads a file in the tokenizers library's format, which only the driver needs. That library
    handles normalization and pre-tokenization, so its Unicode tables apply, but not merging.
    """

    def __init__(self, path: str | Path):
        config_json = Path(path).read_text(encoding="utf-8")
        config = json.loads(config_json)
        tokenizer = Tokenizer.from_str(config_json)
        _check_supported(config, tokenizer)
        self._normalizer = tokenizer.normalizer or normalizers.Sequence([])
        self._pre_tokenizer = tokenizer.pre_tokenizer
        model = config["model"]

        def to_symbols(token: str) -> str:
            stem = token.removesuffix(model["end_of_word_suffix"])
            return token if stem == token else _mark_end_of_word(stem)

        ids = {
            to_symbols(token): token_id for token, token_id in model["vocab"].items()
        }
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        self._merges = MergeTable(
            [token for token in ids if len(token) == 1],
            [(to_symbols(left), to_symbols(right)) for left, right in pairs],
        )
        self._ids = [ids[token] for token in self._merges.tokens]

        self._special_ids = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        longest_first = sorted(self._special_ids, key=len, reverse=True)
        self._special = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )

        id_to_token = {
            idx: token for token, idx in (model["vocab"] | self._special_ids).items()
        }
        token_bytes = [
            id_to_token.get(idx, "").encode() for idx in range(max(id_to_token) + 1)
        ]
        self._bytes = np.frombuffer(b"".join(token_bytes), np.uint8)
        self._offsets = sizes_to_offsets(np.fromiter(map(len, token_bytes), np.int64))

    def __getstate__(self) -> dict:
        """Exclude :attr:`encode` from pickling so that its caches stay process-local."""
        return {name: value for name, value in vars(self).items() if name != "encode"}

    @cached_property
    def encode(self) -> Callable[[pa.Array], pa.Array]:
        """A function that encodes an array of UTF-8 texts as lists of token ids.

        It keeps bounded caches of encoded words and of their pre-tokenized pieces.
        """
        encode_pieces = StringMemoizer(
            partial(self._encode_pieces, self._merges.word_encoder())
        )
        return partial(
            _encode_texts, StringMemoizer(partial(self._encode_words, encode_pieces))
        )

    def _encode_words(self, encode_pieces: StringMemoizer, words: pa.Array) -> pa.Array:
        pieces, offsets = [], [0]
        for word in words.cast(pa.string()).to_numpy(zero_copy_only=False):
            for part in self._special.split(word):
                if part in self._special_ids:
                    pieces.append(_SPECIAL + part)
                else:
                    normalized = self._normalizer.normalize_str(part)
                    pieces += [
                        piece
                        for piece, _ in self._pre_tokenizer.pre_tokenize_str(normalized)
                    ]
            offsets.append(len(pieces))
        ids = encode_pieces(pa.array(pieces, pa.string()).cast(pa.binary()))
        return to_list_array(ids.flatten(), list_offsets(ids)[offsets])

    def _encode_pieces(
        self, encode_word: Callable[[str], list[int]], pieces: pa.Array
    ) -> pa.Array:
        ids, offsets = [], [0]
        for piece in pieces.cast(pa.string()).to_numpy(zero_copy_only=False):
            if piece[0] == _SPECIAL:
                ids.append(self._special_ids[piece[1:]])
            else:
                ids += map(self._ids.__getitem__, encode_word(_mark_end_of_word(piece)))
            offsets.append(len(ids))
        return to_list_array(np.array(ids, np.int32), np.array(offsets))

    def decode(self, ids: pa.Array) -> pa.Array:
        """Decode each id list to its space-separated vocabulary tokens, as UTF-8 bytes."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        sizes = np.diff(self._offsets)
        is_known = (
            (flat_ids >= 0)
            & (flat_ids < len(sizes))
            & (sizes.take(flat_ids, mode="clip") > 0)
        )
        tokens = pack(self._bytes, self._offsets).take(flat_ids[is_known])
        offsets = list_offsets(ids)
        offsets -= np.searchsorted(np.flatnonzero(~is_known), offsets)
        return pc.binary_join(to_list_array(tokens, offsets), pa.scalar(b" "))


def _mark_end_of_word(symbols: str) -> str:
    return symbols[:-1] + chr(ord(symbols[-1]) + _END_OF_WORD_OFFSET)


def _check_supported(config: dict, tokenizer: Tokenizer) -> None:
    model = config["model"]
    splitter = tokenizer.pre_tokenizer
    unsupported_options = ("dropout", "continuing_subword_prefix", "ignore_merges")
    is_plain_bpe = model.get("end_of_word_suffix") and not any(
        map(model.get, unsupported_options)
    )
    pieces = (
        [piece for piece, _ in splitter.pre_tokenize_str("a \n\xe9")]
        if splitter
        else []
    )
    match_flags = ("single_word", "normalized")
    has_plain_specials = not any(
        t[key] for t in config["added_tokens"] for key in match_flags
    )
    if not (is_plain_bpe and has_plain_specials and pieces == ["a", "\xc3\xa9"]):
        raise ValueError(
            "expected byte-level BPE with word ends that drops white space"
        )
    if config["decoder"] is not None:
        raise ValueError("a tokenizer with a decoder of its own is not supported")


def _encode_texts(encode_words: StringMemoizer, texts: pa.Array) -> pa.Array:
    """Encode texts as token ids, processing long texts in windows that end at whitespace."""
    data, offsets = unpack(texts)
    ids = [np.zeros(0, np.int32)]
    counts = np.zeros(len(texts), np.int64)
    start = 0
    while start < len(data):
        space_match = _SPACE.search(data.data, start + _CHUNK_BYTES)
        end = space_match.end() if space_match else len(data)
        window = data[start:end]
        in_word = ~IS_SPACE[window]
        words = find_words(in_word, offsets.clip(start, end) - start)
        encoded = encode_words(
            pack(window[in_word], sizes_to_offsets(words.ends - words.starts))
        )
        ids.append(encoded.flatten().to_numpy())
        counts += np.diff(list_offsets(encoded)[words.offsets])
        start = end
    return to_list_array(np.concatenate(ids), sizes_to_offsets(counts))


def _encode_documents(
    docs: DataFrame, bpe: WordBpe, id_column: str, text_column: str, decodes: bool
):
    # Broadcast the vocabulary: its size is fixed at a few MB, and workers reuse it across tasks.
    bpe_bc = docs.sparkSession.sparkContext.broadcast(bpe)

    def encode_chunk(texts: pa.Array) -> pa.Array:
        columns = {"token_ids": bpe_bc.value.encode(texts)}
        if decodes:
            columns["decoded_text"] = bpe_bc.value.decode(columns["token_ids"]).view(
                pa.string()
            )
        return pa.StructArray.from_arrays(list(columns.values()), list(columns))

    schema = "token_ids array<int>" + ", decoded_text string" * decodes
    result = make_chunked_udf(encode_chunk, schema, _CHUNK_BYTES)(
        to_valid_utf8(named(text_column))
    )
    return select_id_and_fields(docs, id_column, result)


def encode(
    docs: DataFrame,
    bpe: WordBpe,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's id and ``token_ids``, matching the tokenizers library's output.

    No special tokens are added, but any that appear in the text are mapped to their ids. Null,
    empty and blank texts produce no tokens, and invalid UTF-8 is replaced with U+FFFD. Texts are
    never truncated; beyond the text and its ids, memory use scales with the longest run of
    non-whitespace. Duplicate rows and null ids are preserved, other columns are dropped, and
    empty input produces empty output.
    """
    return _encode_documents(docs, bpe, id_column, text_column, decodes=False)


def decode(
    tokens: DataFrame,
    bpe: WordBpe,
    *,
    id_column: str = "doc_id",
    ids_column: str = "token_ids",
) -> DataFrame:
    """Return each row's id and ``decoded_text``, its token strings joined by spaces.

    Special tokens are kept. Null and unknown ids are skipped, and a null list is treated as empty.
    """
    bpe_bc = tokens.sparkSession.sparkContext.broadcast(bpe)

    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for ids in batches:
            for chunk in iter_chunks(list_offsets(ids), CHUNK_BYTES):
                yield bpe_bc.value.decode(ids[chunk]).view(pa.string())

    text = arrow_udf(decode_batches, "string")(named(ids_column).cast("array<long>"))
    return select_id_and_fields(tokens, id_column, struct(text.alias("decoded_text")))


def round_trip(
    docs: DataFrame,
    bpe: WordBpe,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Run :func:`encode` and :func:`decode` in one pass.

    Return each row's id, ``token_ids`` and ``decoded_text``.
    """
    return _encode_documents(docs, bpe, id_column, text_column, decodes=True)
