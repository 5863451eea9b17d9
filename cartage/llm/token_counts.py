"""Count tokens under a unigram model using Viterbi decoding over a trie.

A pre-token is a run of bytes other than ASCII whitespace, prefixed with the word boundary marker.
Its token count is the length of its most likely segmentation. The best score at each position
depends only on the preceding bytes, so each task builds a trie of its distinct pre-tokens, computes
the forward score once per node, and stores the count at each terminal node. A document's count is
the sum over its pre-tokens. No shuffle is required.
"""

import math
from collections.abc import Mapping
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame

from cartage.functions.columns import named
from cartage.llm.batches import (
    IS_SPACE,
    StringMemoizer,
    select_id_and_fields,
    run_start_mask,
    find_words,
    sizes_to_offsets,
    pack,
    make_chunked_udf,
    unpack,
    to_utf8,
)

WORD_BOUNDARY_MARKER = "\N{LOWER ONE EIGHTH BLOCK}"

# Fixed-point scale for scores, so that sums are exact in any order.
SCORE_SCALE = 256

_CHUNK_BYTES = 4 << 20
# A cost packs the negated score into its high bits and the token count into the low _COUNT_BITS.
# It fits in 64 bits up to depth _MAX_LEVEL; deeper nodes use arbitrary-precision Python integers.
_COUNT_BITS, _MAX_LEVEL = 24, 1 << 20
_WIDE_COUNT_BITS = 64
_UNREACHABLE_COST = 1 << 61
_DEAD, _ROOT = 0, 1
# Past this depth, with this few branches left, traversal is faster per branch than per level.
_DEEP_LEVEL, _FEW_BRANCHES = 64, 16


def load_sentencepiece_scores(path: str | Path) -> dict[str, float]:
    """Load the scores of a SentencePiece model's normal pieces. Only the driver needs the file.

    BPE models score pieces by integer rank rather than probability, so their ranks are converted
    to log-probabilities using Zipf's law.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=str(path))
    special_checks = (
        model.is_control,
        model.is_unknown,
        model.is_byte,
        model.is_unused,
    )
    ids = [
        i
        for i in range(model.get_piece_size())
        if not any(check(i) for check in special_checks)
    ]
    scores = {model.id_to_piece(i): model.get_score(i) for i in ids}
    if not all(score.is_integer() for score in scores.values()):
        return scores
    ranked = sorted(scores, key=scores.get, reverse=True)
    harmonic = sum(1 / rank for rank in range(1, len(ranked) + 1))
    return {piece: -math.log(rank * harmonic) for rank, piece in enumerate(ranked, 1)}


class UnigramModel:
    """Unigram model over piece log-probabilities. Unknown bytes fall back to one token each."""

    def __init__(self, scores: Mapping[str, float]):
        costs = {
            piece.encode(): _score_to_cost(score)
            for piece, score in scores.items()
            if piece
        }
        self._byte_cost = _score_to_cost(min(scores.values(), default=0) - 10)

        # Build an automaton with one state per piece prefix. Sort edge keys for binary search.
        prefixes = sorted(
            {piece[:end] for piece in costs for end in range(1, len(piece) + 1)}
        )
        state_ids = {b"": _ROOT} | {
            prefix: i for i, prefix in enumerate(prefixes, _ROOT + 1)
        }
        edges = sorted(
            (state_ids[prefix[:-1]] << 8 | prefix[-1], state_ids[prefix])
            for prefix in prefixes
        )
        self._edges, self._targets = np.array(
            [*edges, (_UNREACHABLE_COST, _DEAD)]
        ).T.copy()
        self._piece_cost = np.array(
            [costs.get(prefix, _UNREACHABLE_COST) for prefix in [None, b"", *prefixes]]
        )

    def count_words(self, words: pa.Array) -> pa.Array:
        """Count the tokens in each distinct word, breaking score ties by fewest tokens.

        The trie is built and scored one level at a time. Each node tracks its forward ``cost``
        and, for each partially matched piece, the automaton ``state`` and the ``cost_before`` it.
        """
        order = pc.sort_indices(words).to_numpy()
        marker = pa.scalar(WORD_BOUNDARY_MARKER.encode())
        separator = pa.scalar(b"")
        data, offsets = unpack(
            pc.binary_join_element_wise(marker, words.take(order), separator)
        )
        counts = np.zeros(len(words), np.int64)

        word_ids = np.arange(len(words))
        positions = offsets[:-1]
        node_ids = np.zeros(len(words), np.int64)
        depth, cost = 0, np.zeros(1, np.int64)
        state = cost_before = np.zeros((1, 0), np.int64)
        while depth < _MAX_LEVEL and len(word_ids) > (
            _FEW_BRANCHES if depth >= _DEEP_LEVEL else 0
        ):
            depth += 1
            is_new_node = run_start_mask(node_ids << 8 | data[positions])
            parent = node_ids[is_new_node]
            byte = data[positions[is_new_node]]
            node_ids = np.cumsum(is_new_node) - 1

            state = self._step(
                np.column_stack([np.full(len(parent), _ROOT), state[parent]]), byte
            )
            cost_before = np.column_stack([cost[parent], cost_before[parent]])
            best_match_cost = (cost_before + self._piece_cost[state]).min(axis=1)
            cost = np.minimum(best_match_cost, cost_before[:, 0] + self._byte_cost)
            max_match_length = np.flatnonzero(state.any(axis=0)).max(initial=-1) + 1
            state = state[:, :max_match_length]
            cost_before = cost_before[:, :max_match_length]

            has_next = positions + 1 < offsets[word_ids + 1]
            counts[order[word_ids[~has_next]]] = _unpack_token_count(
                cost[node_ids[~has_next]]
            )
            word_ids = word_ids[has_next]
            positions = positions[has_next] + 1
            node_ids = node_ids[has_next]

        for word_id, start, node_id in zip(word_ids, positions, node_ids):
            active_matches = list(
                zip(
                    state[node_id].tolist(),
                    map(_widen_cost, cost_before[node_id].tolist()),
                )
            )
            branch = data[start : offsets[word_id + 1]].tobytes()
            final_cost = self._follow(
                branch, _widen_cost(int(cost[node_id])), active_matches
            )
            counts[order[word_id]] = final_cost % (1 << _WIDE_COUNT_BITS)
        return pa.array(counts)

    def _follow(
        self, branch: bytes, cost: int, active_matches: list[tuple[int, int]]
    ) -> int:
        """Return a branch's final wide cost, resuming from its node's cost and active matches."""
        (targets, piece_cost), byte_cost = self._as_python, _widen_cost(self._byte_cost)
        for byte in branch:
            previous_matches = [(_ROOT, cost), *active_matches]
            active_matches = []
            cost += byte_cost
            for state, cost_before in previous_matches:
                if state := targets.get(state << 8 | byte):
                    active_matches.append((state, cost_before))
                    cost = min(cost, cost_before + piece_cost[state])
        return cost

    @cached_property
    def _as_python(self) -> tuple[dict[int, int], list[int]]:
        targets = dict(zip(self._edges.tolist(), self._targets.tolist()))
        return targets, list(map(_widen_cost, self._piece_cost.tolist()))

    def _step(self, state: np.ndarray, byte: np.ndarray) -> np.ndarray:
        row, column = np.nonzero(state)
        edge = state[row, column] << 8 | byte[row]
        index = np.searchsorted(self._edges, edge)
        state[row, column] = np.where(
            self._edges[index] == edge, self._targets[index], _DEAD
        )
        return state


def count_tokens(
    docs: DataFrame,
    model: UnigramModel,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the id, ``n_pretokens`` and ``n_tokens`` for each row.

    Both counts are zero for null, empty or blank text. Texts and pre-tokens are never truncated.
    Duplicate rows and null ids are preserved, other columns are dropped, and empty input produces
    empty output.
    """
    count_words = StringMemoizer(model.count_words)

    def count_chunk_tokens(texts: pa.Array) -> pa.Array:
        data, offsets = unpack(texts)
        in_word = ~IS_SPACE[data]
        words = find_words(in_word, offsets)
        counts = count_words(
            pack(data[in_word], sizes_to_offsets(words.ends - words.starts))
        )
        n_tokens = np.diff(sizes_to_offsets(counts.to_numpy())[words.offsets])
        return pa.StructArray.from_arrays(
            [pa.array(np.diff(words.offsets)), pa.array(n_tokens)],
            ["n_pretokens", "n_tokens"],
        )

    count_udf = make_chunked_udf(
        count_chunk_tokens, "n_pretokens long, n_tokens long", _CHUNK_BYTES
    )
    return select_id_and_fields(docs, id_column, count_udf(to_utf8(named(text_column))))


def _score_to_cost(score: float) -> int:
    return (round(-score * SCORE_SCALE) << _COUNT_BITS) + 1


def _widen_cost(cost: int) -> int:
    if cost == _UNREACHABLE_COST:
        return _UNREACHABLE_COST << _WIDE_COUNT_BITS
    return (cost >> _COUNT_BITS << _WIDE_COUNT_BITS) + _unpack_token_count(cost)


def _unpack_token_count(cost: np.ndarray | int) -> np.ndarray | int:
    return cost & ((1 << _COUNT_BITS) - 1)
