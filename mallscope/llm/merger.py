"""Count BPE tokens with a deterministic byte-level transducer whose transitions store the number of tokens emitted.

A token sequence is a valid BPE encoding if and only if every adjacent pair is (Berglund and van der Merwe,
"Formalizing BPE tokenization", 2023). A state therefore only tracks the partial tokens that can still be extended,
storing each one's byte prefix, previous token and count of preceding tokens not yet emitted. The state space is
finite but too large to enumerate, so states are compiled lazily.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

NO_TOKEN = -1
# Clear the transition cache at this size to bound memory usage.
TABLE_LIMIT = 500_000


class MergeTransducer:
    """BPE token counter. Token IDs are assigned to the 256 bytes first, then to merges in rank order."""

    def __init__(self, merges: Sequence[tuple[bytes, bytes]]):
        self._tokens = {bytes([byte]): byte for byte in range(256)}
        self._parts: list[tuple[int, int]] = [(byte, byte) for byte in range(256)]
        self._merged: dict[tuple[int, int], int] = {}
        for left, right in merges:
            pair = self._tokens.get(left), self._tokens.get(right)
            # Skip unreachable merges, where an earlier merge always crosses the boundary between the two tokens.
            if None not in pair and self._stay_apart(*pair):
                self._tokens[left + right] = self._merged[pair] = len(self._parts)
                self._parts.append(pair)
        self._stems = {
            prefix: prefix
            for token in self._tokens
            for prefix in (token[:end] for end in range(1, len(token)))
        }
        # A state is encoded as its ID times 256, and a transition as the next state plus the emitted token count.
        self._states = [(b"", NO_TOKEN, 0)]
        self._numbers: dict[tuple, int] = {}
        self._table: dict[int, int] = {}

    def counts(self, pieces: Iterable[bytes]) -> list[int]:
        """Return the token count of each piece."""
        token_counts = []
        transitions = self._table
        for piece in pieces:
            state = count = 0
            for byte in piece:
                transition = transitions.get(state | byte) or self._compile(state, byte)
                n_emitted = transition & 255
                state = transition - n_emitted
                count = count + n_emitted
            token_counts.append(count + self._states[state >> 8][-1])
        return token_counts

    def _compile(self, state: int, byte: int) -> int:
        candidates = self._states[state >> 8]
        suffix = bytes([byte])
        next_candidates = []
        for prefix, prev_token, n_pending in zip(
            candidates[::3], candidates[1::3], candidates[2::3]
        ):
            prefix += suffix
            if prefix in self._stems:
                next_candidates += self._stems[prefix], prev_token, n_pending
            token = self._tokens.get(prefix)
            if token is not None and (
                prev_token == NO_TOKEN or self._stay_apart(prev_token, token)
            ):
                boundary_candidate = b"", token, n_pending + 1
        next_candidates += boundary_candidate
        n_emitted = min(next_candidates[2::3])
        next_candidates[2::3] = [
            n_pending - n_emitted for n_pending in next_candidates[2::3]
        ]

        is_cache_full = len(self._table) >= TABLE_LIMIT
        if is_cache_full:
            del self._states[1:]
            self._numbers.clear()
            self._table.clear()
        next_state = tuple(next_candidates)
        next_state_id = self._numbers.setdefault(next_state, len(self._states))
        if next_state_id == len(self._states):
            self._states.append(next_state)
        if not is_cache_full:
            self._table[state | byte] = next_state_id << 8 | n_emitted
        return next_state_id << 8 | n_emitted

    def _stay_apart(self, left: int, right: int) -> bool:
        """Check that no merge crosses the boundary between two tokens by undoing their merges in reverse order."""
        rank_limit = len(self._parts)
        while self._merged.get((left, right), rank_limit) >= rank_limit:
            if left < 256 and right < 256:
                return True
            if left > right:
                rank_limit, left = left, self._parts[left][1]
            else:
                rank_limit = right + 1
                right = self._parts[right][0]
        return False
