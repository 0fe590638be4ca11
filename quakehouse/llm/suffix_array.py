"""Vectorised suffix array construction by induced sorting (SA-IS; Nong, Zhang and Chan, 2009)."""

import numpy as np

from quakehouse.llm.batches import lengths_to_offsets

_PENDING = -1


def suffix_array(data: np.ndarray) -> np.ndarray:
    """Return the start offset of every suffix of a byte array, in lexicographic suffix order."""
    text = np.zeros(len(data) + 1, np.int16)
    text[:-1] = data.astype(np.int16) + 1
    return _sort_suffixes(text)[1:]


def permuted_lcp_array(data: np.ndarray, sa: np.ndarray) -> np.ndarray:
    """Return each suffix's longest common prefix (LCP) length with its predecessor in ``sa``.

    The result is indexed by text position. If both suffixes are preceded by the same byte, the
    value is the previous position's minus one. Only the remaining, irreducible values are computed
    by direct comparison (Kärkkäinen, Manzini and Puglisi, 2009).
    """
    size = len(data)
    prev_bytes = np.append(np.int16(-1), data)[sa]
    ranks = np.flatnonzero(prev_bytes[1:] != prev_bytes[:-1]) + 1
    active = left = sa[ranks]
    right = sa[ranks - 1]

    # Build a 64-bit word at every position to compare eight bytes at a time.
    words = np.ndarray(
        size + 1, "<u8", np.append(data, np.zeros(8, np.uint8)), strides=1
    ).copy()
    match_ends = np.arange(size)
    while len(active):
        diff_bits = words[left] ^ words[right]
        equal_bytes = np.bitwise_count(~diff_bits & (diff_bits - np.uint64(1))) >> 3
        equal_bytes = np.minimum(equal_bytes, size - np.maximum(left, right))
        match_ends[active] = left + equal_bytes
        full_matches = np.flatnonzero(equal_bytes == 8)
        active = active[full_matches]
        left = left[full_matches] + 8
        right = right[full_matches] + 8
    return np.maximum.accumulate(match_ends) - np.arange(size)


def _sort_suffixes(text: np.ndarray) -> np.ndarray:
    """Build the suffix array of a text that ends with a unique zero sentinel."""
    if len(text) == 1:
        return np.zeros(1, np.int64)
    is_s_type = _classify_suffixes(text)
    lms_positions = np.flatnonzero(is_s_type[1:] & ~is_s_type[:-1]) + 1

    induce = _InducedSorter(text, is_s_type)
    substring_order = induce(lms_positions[_stable_argsort(text[lms_positions])])
    lms_idx = np.full(len(text), -1, np.int32)
    lms_idx[lms_positions] = np.arange(len(lms_positions))
    lms_order = lms_idx[substring_order]
    lms_order = lms_order[np.flatnonzero(lms_order >= 0)].astype(np.int64)
    names = _name_lms_substrings(text, lms_positions, lms_order)
    if names.max() + 1 < len(names):
        lms_order = _sort_suffixes(names)
    return induce(lms_positions[lms_order])


def _classify_suffixes(text: np.ndarray) -> np.ndarray:
    """Return a mask of S-type suffixes. A run of equal symbols takes the type of its last one."""
    run_ends = np.flatnonzero(text[:-1] != text[1:])
    is_s_run = text[run_ends] < text[run_ends + 1]
    return np.append(np.repeat(is_s_run, np.diff(run_ends, prepend=-1)), True)


def _name_lms_substrings(
    text: np.ndarray, lms_positions: np.ndarray, lms_order: np.ndarray
) -> np.ndarray:
    """Assign dense ranks to the leftmost S-type (LMS) substrings, given their sorted order."""
    starts = lms_positions[lms_order]
    lengths = np.diff(lms_positions, append=lms_positions[-1])[lms_order] + 1
    differs = np.append(False, lengths[1:] != lengths[:-1])
    active, depth = np.flatnonzero(~differs)[1:], 0
    while len(active):
        mismatch = text[starts[active] + depth] != text[starts[active - 1] + depth]
        differs[active[mismatch]] = True
        depth += 1
        active = active[~mismatch & (lengths[active] > depth)]
    names = np.empty(len(lms_order), np.int32)
    names[lms_order] = np.cumsum(differs)
    return names


class _InducedSorter:
    """Induces the order of all suffixes of a text from its sorted LMS suffixes."""

    def __init__(self, text: np.ndarray, is_s_type: np.ndarray):
        # Each symbol's bucket has two sub-buckets: L-type suffixes, then S-type suffixes.
        sub_bucket = 2 * text.astype(np.int64) + is_s_type
        sizes = np.bincount(sub_bucket, minlength=2 * int(text.max()) + 2)
        self._text = text
        self._bounds = lengths_to_offsets(sizes)
        self._holds_smaller = np.repeat(np.tile([False, True], len(sizes) // 2), sizes)
        # Fill singleton sub-buckets up front, so each induction pass can use larger batches.
        singletons = np.flatnonzero((sizes == 1)[sub_bucket])
        self._placed = np.full(len(text), _PENDING)
        self._placed[self._bounds[sub_bucket[singletons]]] = singletons
        # Per suffix: the preceding suffix's bucket if it is L-type (S-type, respectively), else -1.
        no_bucket = text.dtype.type(-1)
        self._larger_before = np.append(
            no_bucket, (text[:-1] + 1) * ~is_s_type[:-1] - 1
        )
        self._smaller_before = np.append(
            no_bucket, (text[:-1] + 1) * is_s_type[:-1] - 1
        )

    def __call__(self, lms_suffixes: np.ndarray) -> np.ndarray:
        # Suffix 0 has no predecessor and induces nothing, so 0 can also mark an empty slot.
        sa = self._placed * ~self._holds_smaller
        _append_to_buckets(
            sa, self._bounds[1::2].copy(), self._text[lms_suffixes], lms_suffixes
        )
        _induce_pass(sa, self._bounds[:-1:2].copy(), self._larger_before)

        reversed_sa = np.where(self._holds_smaller, self._placed, sa)[::-1].copy()
        _induce_pass(reversed_sa, len(sa) - self._bounds[2::2], self._smaller_before)
        return reversed_sa[::-1]


def _induce_pass(sa: np.ndarray, heads: np.ndarray, prev_buckets: np.ndarray) -> None:
    """Scan ``sa`` and insert each suffix's predecessor at its bucket head, skipping bucket -1.

    Entries before the next pending slot are already final, so they are processed as one batch.
    """
    pos, lookahead = 0, 64
    while pos < len(sa):
        batch = sa[pos : pos + lookahead]
        min_idx = batch.argmin()
        if batch[min_idx] == _PENDING:
            batch = batch[:min_idx]
        pos = pos + len(batch)
        lookahead = 4 * len(batch) + 512
        buckets = prev_buckets[batch]
        inducing_idx = (buckets >= 0).nonzero()[0]
        if len(inducing_idx):
            inducing_idx = inducing_idx[_stable_argsort(buckets[inducing_idx])]
            _append_to_buckets(
                sa, heads, buckets[inducing_idx], batch[inducing_idx] - 1
            )


def _append_to_buckets(
    sa: np.ndarray, heads: np.ndarray, buckets: np.ndarray, suffixes
) -> None:
    """Write suffixes at their bucket heads and advance the heads. Input must be in bucket order."""
    is_boundary = np.empty(len(buckets) + 1, bool)
    is_boundary[0] = is_boundary[-1] = True
    np.not_equal(buckets[1:], buckets[:-1], out=is_boundary[1:-1])
    boundaries = is_boundary.nonzero()[0]
    starts = boundaries[:-1]
    counts = boundaries[1:] - boundaries[:-1]
    unique_buckets = buckets[starts].astype(np.int64)
    slots = heads[unique_buckets]
    heads[unique_buckets] = slots + counts
    sa[(slots - starts).repeat(counts) + np.arange(len(buckets))] = suffixes


def _stable_argsort(symbols: np.ndarray) -> np.ndarray:
    """Return the indices that stably sort ``symbols``.

    Symbols of up to 16 bits are radix-sorted. Wider ones are packed with their indices, so that the
    faster default sort can be used.
    """
    if symbols.itemsize <= 2:
        return symbols.argsort(kind="stable")
    packed = symbols.astype(np.int64) << 32 | np.arange(len(symbols))
    packed.sort()
    return packed & 0xFFFFFFFF
