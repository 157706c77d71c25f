"""Prefix filtering with k-wise token signatures (based on Wang et al., SIGMOD 2016).

Tokens are ordered by ascending frequency. A rare token is a signature by itself. The next
frequency class uses pairs of tokens and the one after that uses triples, since a single frequent
token is not selective. To limit the number of combinations, each class is hash-partitioned into
groups (more for larger sets), and tokens are combined only within their group.

Two sets without a common signature share fewer than k tokens of a group with k-combinations. So
each token from the k-th of its group onward adds one to the lower bound on tokens missing from the
other set. The prefix is extended until that bound exceeds what the threshold allows, which
guarantees that two similar sets have a signature in common.
"""

from dataclasses import dataclass
from functools import cache
from itertools import combinations

import numpy as np

from txrisk.llm.batches import run_bounds
from txrisk.llm.words import HASH_MULTIPLIER


@dataclass(frozen=True)
class PrefixScheme:
    """Signature scheme for finding sets with a Jaccard similarity of at least ``percent`` / 100.

    Tokens whose frequency exceeds the first of ``class_limits`` are indexed in pairs, those above
    the second in triples, and so on. The limits affect performance only, never the result.
    """

    percent: int = 75
    class_limits: tuple[int, ...] = (64, 16_384)

    def __post_init__(self):
        if not 0 < self.percent <= 100:
            raise ValueError("percent must be above 0 and at most 100")

    def least_overlap(self, size):
        """Return the minimum overlap with a similar set, which is also that set's minimum size."""
        return -(-self.percent * size // 100)

    def signatures(
        self, tokens: np.ndarray, frequencies: np.ndarray, size: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return a set's signatures, each with the maximum match size if it is the first shared.

        ``tokens`` holds the tokens that also occur in other sets, sorted by frequency, then value.
        """
        arities = 1 + np.searchsorted(self.class_limits, frequencies)
        signatures, max_match_sizes = [], []
        # Both sets of a pair must use the same token grouping, so base it on the smaller size.
        for level in range(
            self.least_overlap(size).bit_length(), size.bit_length() + 1
        ):
            level_signatures, missing = self._at_level(
                tokens, arities, size, 1 << (level - 1)
            )
            signatures.append(level_signatures * HASH_MULTIPLIER + level)
            max_match_sizes.append(
                (size - missing) * (100 + self.percent) // self.percent - size
            )
            if level < size.bit_length():
                max_match_sizes[-1] = np.minimum(max_match_sizes[-1], (1 << level) - 1)
        return np.concatenate(signatures), np.concatenate(max_match_sizes)

    def _at_level(
        self, tokens: np.ndarray, arities: np.ndarray, size: int, min_size: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the signatures for pairs whose smaller set has a size in [min_size, 2 * min_size),
        each with a lower bound on the number of missing tokens if no earlier one is shared.
        """
        # A group's first k - 1 tokens do not raise the bound. Keep these under half of any overlap.
        slack_tokens = sum(range(len(self.class_limits) + 1))
        n_groups = self.least_overlap(min_size) // max(2 * slack_tokens, 1)
        if n_groups == 0:
            arities, n_groups = np.ones_like(arities), 1
        min_match_size = max(min_size, self.least_overlap(size))
        max_missing = size + self.percent * (size + min_match_size) // -(
            100 + self.percent
        )
        n_private = size - len(tokens)
        max_prefix_length = max(
            max_missing - n_private + 1 + n_groups * slack_tokens, 0
        )
        tokens = tokens[:max_prefix_length]
        arities = arities[:max_prefix_length]

        order = np.argsort(
            group := arities * n_groups + (tokens >> 8) % n_groups, kind="stable"
        )
        bounds = run_bounds(group[order])
        ranks = np.arange(len(tokens)) - np.repeat(bounds[:-1], np.diff(bounds))
        raises_bound = np.empty(len(tokens), bool)
        raises_bound[order] = ranks >= arities[order] - 1
        missing = (n_private + np.cumsum(raises_bound) - raises_bound)[order]
        in_prefix = raises_bound[order] & (missing <= max_missing)
        tokens, arities = tokens[order], arities[order]

        is_single = in_prefix & (arities == 1)
        signatures = [tokens[is_single]]
        missing_counts = [missing[is_single]]
        is_combined = in_prefix & ~is_single
        for arity, earlier in set(
            zip(arities[is_combined].tolist(), ranks[is_combined].tolist())
        ):
            last_indices = np.flatnonzero(
                is_combined & (arities == arity) & (ranks == earlier)
            )
            members = tokens[
                last_indices[:, None, None] - _combination_offsets(arity, earlier)
            ]
            signatures.append(np.bitwise_xor.reduce(members, axis=2).ravel())
            missing_counts.append(np.repeat(missing[last_indices], members.shape[1]))
        return np.concatenate(signatures), np.concatenate(missing_counts)


@cache
def _combination_offsets(arity: int, earlier: int) -> np.ndarray:
    """Return the combinations ending at a token, as backward offsets from it within its group."""
    return np.array(
        [(0, *steps) for steps in combinations(range(1, earlier + 1), arity - 1)]
    )
