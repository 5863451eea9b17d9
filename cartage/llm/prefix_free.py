"""Suffix sorting by prefix-free parsing (Boucher et al., 2019), for one task's share of text.

A rolling hash marks trigger strings, and a phrase runs from one trigger through the next. No
phrase suffix longer than a trigger is a proper prefix of another, so two suffixes of the text
compare as their phrase suffixes do, and where those are equal, as the phrase sequences that
follow. Only the distinct phrases and the short parse need suffix arrays, and for repetitive
text both are far smaller than the text.
"""

import numpy as np

from cartage.llm.batches import (
    SubstringHashes,
    run_start_mask,
    sizes_to_offsets,
    parent_indices,
    pack,
    concat_ranges,
    unpack,
)

TRIGGER_BYTES = 4
MEAN_PHRASE_BYTES = 16


def argsort_suffixes(
    data: np.ndarray, offsets: np.ndarray, positions: np.ndarray
) -> np.ndarray:
    """The order of the suffixes at ``positions``, each of which ends with its own string."""
    if not len(positions):
        return np.zeros(0, np.int64)
    starts, ends, is_last = _parse_phrases(data, offsets)
    sizes = ends - starts
    phrases = pack(
        data[concat_ranges(starts, sizes)], sizes_to_offsets(sizes)
    ).dictionary_encode()
    dictionary, dictionary_offsets = unpack(phrases.dictionary)
    in_dictionary = dictionary_offsets[phrases.indices.to_numpy()]

    dictionary_ranks = suffix_ranks(dictionary, dictionary_offsets)
    parse = dictionary_ranks[in_dictionary]
    parse_ranks = suffix_ranks(parse, np.searchsorted(starts, offsets))
    following = np.where(is_last, 0, np.roll(parse_ranks, -1) + 1)

    phrase = np.searchsorted(starts, positions, "right") - 1
    within = dictionary_ranks[in_dictionary[phrase] + positions - starts[phrase]]
    return np.argsort(within * (len(parse) + 1) + following[phrase])


def _parse_phrases(
    data: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each phrase's start and end, and whether it ends its string."""
    hashes = SubstringHashes(data).rolling(TRIGGER_BYTES)
    triggers = np.flatnonzero(hashes < np.uint64(2**64 // MEAN_PHRASE_BYTES))
    is_inside = (
        triggers + TRIGGER_BYTES <= offsets[np.searchsorted(offsets, triggers, "right")]
    )
    starts = np.union1d(triggers[is_inside], offsets[offsets < len(data)])
    string_ends = offsets[np.searchsorted(offsets, starts, "right")]
    next_starts = np.append(starts[1:], len(data))
    is_last = next_starts == string_ends
    return starts, np.where(is_last, string_ends, next_starts + TRIGGER_BYTES), is_last


def suffix_ranks(symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The inverse suffix array of some strings, by prefix doubling; equal suffixes tie."""
    count = len(symbols)
    pending = np.arange(count)
    left = offsets[1:][parent_indices(offsets)] - pending

    # The first key packs as many symbols as fit, with 0 for those past a string's end.
    bits = (int(symbols.max(initial=0)) + 1).bit_length()
    depth = 63 // bits
    padded = np.concatenate([symbols.astype(np.int64) + 1, np.zeros(depth, np.int64)])
    keys = np.zeros(count, np.int64)
    for ahead in range(depth):
        keys <<= bits
        keys |= padded[ahead : ahead + count]
    past_end = np.maximum(depth - left, 0) * bits
    keys = keys >> past_end << past_end

    ranks = np.zeros(count, np.int64)
    while len(pending):
        order = np.argsort(keys)
        pending = pending[order]
        is_new = run_start_mask(keys[order])
        ranks[pending] += _run_starts(is_new) - _run_starts(
            run_start_mask(ranks[pending])
        )
        is_tied = ~(is_new & np.append(is_new[1:], True))
        pending = pending[is_tied & (left[pending] >= depth)]
        rest = ranks[np.minimum(pending + depth, count - 1)] + 1
        keys = ranks[pending] * (count + 1) + np.where(left[pending] > depth, rest, 0)
        depth *= 2
    return ranks


def _run_starts(is_first: np.ndarray) -> np.ndarray:
    return np.maximum.accumulate(np.arange(len(is_first)) * is_first)
