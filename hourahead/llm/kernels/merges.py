"""Vectorized byte-pair encoding (BPE) using speculation and verification.

A token sequence is a valid BPE encoding if and only if each token is the encoding of its own
symbols and each adjacent pair is the encoding of their combined symbols. A candidate can therefore
be verified pairwise, without running the merges. Candidates come from greedy longest matching.
"""

import heapq
from collections.abc import Sequence
from functools import cached_property

import numpy as np

from hourahead.llm.kernels.arrays import lengths_to_offsets, positions_within_runs

_NO_MERGE_RANK = np.iinfo(np.int32).max
# Greedy matching restarts after this many symbols, so one very long word cannot stall the batch.
_SPECULATION_SYMBOLS = 64


class _PairTable:
    """A map from integer pairs to integers with vectorized lookup."""

    def __init__(self, entries: dict[tuple[int, int], int], missing: int):
        keys = np.array([*(a << 32 | b for a, b in entries), np.iinfo(np.int64).max])
        order = np.argsort(keys)
        self._keys = keys[order]
        self._values = np.array([*entries.values(), missing], np.int32)[order]
        self._missing = missing

    def get(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        keys = first.astype(np.int64) << 32 | second
        indices = np.searchsorted(self._keys, keys)
        return np.where(
            self._keys[indices] == keys, self._values[indices], self._missing
        )


class Merges:
    """A vocabulary's merge rules (left, right, result), in priority order.

    As in any trained vocabulary, each token must be produced by at most one rule, which must come
    after the rules that produce its parts.
    """

    def __init__(self, rules: Sequence[tuple[int, int, int]], n_tokens: int):
        self._rules = np.array(rules, np.int32).reshape(-1, 3)
        left, right, result = self._rules.T
        ranks = np.arange(len(rules), dtype=np.int32)
        self._rank = np.full(n_tokens, -1, np.int32)
        self._rank[result] = ranks
        max_input_rank = np.maximum(self._rank[left], self._rank[right])
        if (self._rank[result] != ranks).any() or (max_input_rank >= ranks).any():
            raise ValueError(
                "each token must come from a single merge of earlier tokens"
            )
        self._pair_ranks = _PairTable(
            {(a, b): i for i, (a, b, _) in enumerate(rules)}, _NO_MERGE_RANK
        )
        self._build_trie(rules, self.compatible(left, right, until=ranks))

    def encode(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode the words delimited by `offsets`, returning the tokens and per-word offsets."""
        tokens, word_ids = self.propose(symbols, offsets)
        pairs = np.flatnonzero(word_ids[:-1] == word_ids[1:])
        failed = np.zeros(len(offsets) - 1, bool)
        failed[word_ids[pairs[~self.compatible(tokens[pairs], tokens[pairs + 1])]]] = (
            True
        )

        failed_ids = np.flatnonzero(failed)
        spans = zip(offsets[failed_ids].tolist(), offsets[failed_ids + 1].tolist())
        merged = [self.merge(symbols[start:end].tolist()) for start, end in spans]
        fallback_tokens = np.array(
            [token for word in merged for token in word], np.int32
        )
        fallback_word_ids = np.repeat(
            failed_ids, np.array([len(word) for word in merged], np.intp)
        )

        verified = ~failed[word_ids]
        tokens = np.concatenate([tokens[verified], fallback_tokens])
        word_ids = np.concatenate([word_ids[verified], fallback_word_ids])
        lengths = np.bincount(word_ids, minlength=len(failed))
        return tokens[np.argsort(word_ids, kind="stable")], lengths_to_offsets(lengths)

    def propose(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the greedy longest-match tokens, in order, and the word index of each."""
        n_chunks = -(-np.diff(offsets) // _SPECULATION_SYMBOLS)
        starts = np.repeat(
            offsets[:-1], n_chunks
        ) + _SPECULATION_SYMBOLS * positions_within_runs(n_chunks)
        ends = np.minimum(
            starts + _SPECULATION_SYMBOLS, np.repeat(offsets[1:], n_chunks)
        )
        token_at = np.full(len(symbols), -1, np.int32)
        while len(starts):
            token_at[starts], match_ends = self._longest_matches(symbols, starts, ends)
            starts = match_ends[match_ends < ends]
            ends = ends[match_ends < ends]
        positions = np.flatnonzero(token_at >= 0)
        return (
            token_at[positions],
            np.searchsorted(offsets, positions, side="right") - 1,
        )

    def compatible(
        self, left: np.ndarray, right: np.ndarray, until=_NO_MERGE_RANK
    ) -> np.ndarray:
        """Return a mask of the pairs where no rule ranked before `until` merges across the boundary.

        The merges that built the two tokens are undone in reverse order. At each step, the tokens
        on either side of the boundary must have no rule ranked before the merge just undone.
        """
        is_compatible = np.ones(len(left), bool)
        active = np.arange(len(left))
        while len(active):
            crosses_boundary = self._pair_ranks.get(left, right) < until
            is_compatible[active[crosses_boundary]] = False
            max_rank = np.maximum(self._rank[left], self._rank[right])
            still_active = ~crosses_boundary & (max_rank >= 0)
            active, left, right, max_rank = (
                a[still_active] for a in (active, left, right, max_rank)
            )
            # Equal ranks apply left to right, so a cross-boundary merge precedes the right token's.
            undo_right = self._rank[right] == max_rank
            until = max_rank + undo_right
            left = np.where(undo_right, left, self._rules[max_rank, 1])
            right = np.where(undo_right, self._rules[max_rank, 0], right)
        return is_compatible

    def merge(self, symbols: list[int]) -> list[int]:
        """Encode one word with standard BPE: repeatedly apply the lowest-rank, leftmost merge."""
        get_rule = self._rule_by_pair.get
        end = len(symbols)
        tokens = [*symbols, None]
        next_pos = list(range(1, end + 2))
        prev_pos = list(range(-1, end))
        pairs = enumerate(map(get_rule, zip(symbols, symbols[1:])))
        heap = [(rule[0], pos, rule) for pos, rule in pairs if rule]
        heapq.heapify(heap)
        while heap:
            _, pos, (_, left, right, result) = heapq.heappop(heap)
            right_pos = next_pos[pos]
            if tokens[pos] != left or tokens[right_pos] != right:
                continue
            before, after = prev_pos[pos], next_pos[right_pos]
            tokens[pos], tokens[right_pos] = result, None
            next_pos[pos], prev_pos[after] = after, pos
            if rule := get_rule((tokens[before], result)):
                heapq.heappush(heap, (rule[0], before, rule))
            if rule := get_rule((result, tokens[after])):
                heapq.heappush(heap, (rule[0], pos, rule))
        return [token for token in tokens if token is not None]

    @cached_property
    def _rule_by_pair(self) -> dict[tuple[int, int], tuple[int, ...]]:
        return {
            (a, b): (i, a, b, result)
            for i, (a, b, result) in enumerate(self._rules.tolist())
        }

    def _build_trie(
        self, rules: Sequence[tuple[int, int, int]], applies: np.ndarray
    ) -> None:
        """Build the token trie, omitting tokens that BPE can never produce. Node i is symbol i."""
        token_symbols = {
            symbol: (symbol,) for symbol in np.flatnonzero(self._rank < 0).tolist()
        }
        children = {}
        token_by_node = list(range(len(self._rank)))
        for (left, right, result), rule_applies in zip(rules, applies):
            if rule_applies and left in token_symbols and right in token_symbols:
                node, *suffix = token_symbols[result] = (
                    token_symbols[left] + token_symbols[right]
                )
                for symbol in suffix:
                    node = children.setdefault((node, symbol), len(token_by_node))
                    if node == len(token_by_node):
                        token_by_node.append(-1)
                token_by_node[node] = result
        self._children, self._token_of = _PairTable(children, -1), np.array(
            token_by_node, np.int32
        )

    def _longest_matches(
        self, symbols: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the longest matching token at each start, and its exclusive end position."""
        nodes, positions = symbols[starts], starts + 1
        tokens = nodes.copy()
        match_ends = positions.copy()
        active = np.arange(len(starts))
        while len(active):
            nodes = self._children.get(nodes, symbols.take(positions, mode="clip"))
            still_active = (positions < ends[active]) & (nodes >= 0)
            active = active[still_active]
            nodes = nodes[still_active]
            positions = positions[still_active] + 1
            is_token = self._token_of[nodes] >= 0
            tokens[active[is_token]] = self._token_of[nodes[is_token]]
            match_ends[active[is_token]] = positions[is_token]
        return tokens, match_ends
