"""Exact set containment join between many token sets and a few templates.

With tokens sorted globally by ascending frequency, a set that contains ``min_overlap`` of a
template's ``size`` tokens must contain one of its first ``size - min_overlap + 1``. Only this
prefix is indexed. The filters follow Xiao, Wang, Lin and Yu (2008) and produce no false negatives.
"""

from collections.abc import Sequence

import numpy as np

from kerbside.llm.batches import enumerate_runs, lengths_to_offsets, is_run_start


class TemplateIndex:
    """Inverted index over templates of zero-based token IDs, ordered by corpus ``frequencies``."""

    def __init__(
        self,
        templates: Sequence[np.ndarray],
        frequencies: np.ndarray,
        min_containment_pct: int,
    ) -> None:
        self._rank = np.argsort(np.argsort(frequencies, kind="stable"))
        template_ranks = [np.unique(self._rank[tokens]) for tokens in templates]
        self._sizes = np.array([len(ranks) for ranks in template_ranks], np.int64)
        self._needed = -(-self._sizes * min_containment_pct // 100)
        self._ranks = np.concatenate([np.empty(0, np.int64), *template_ranks])
        self._template, self._place = enumerate_runs(self._sizes)
        prefix_indices = np.flatnonzero(
            self._place <= (self._sizes - self._needed)[self._template]
        )
        self._postings = prefix_indices[
            np.argsort(self._ranks[prefix_indices], kind="stable")
        ]
        self._n_postings = np.bincount(
            self._ranks[prefix_indices], minlength=len(frequencies)
        )

    def join(self, set_ids: np.ndarray, tokens: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return each match's set ID, template ID and containment, given (set ID, token) pairs."""
        vocab_size = max(len(self._rank), 1)
        member_keys = np.unique(set_ids * vocab_size + self._rank[tokens])
        candidate_ids, template_ids = self._candidates(
            *np.divmod(member_keys, vocab_size)
        )

        pair_idx, positions = enumerate_runs(self._sizes[template_ids])
        probe_keys = (
            candidate_ids[pair_idx] * vocab_size
            + self._ranks[
                lengths_to_offsets(self._sizes)[template_ids[pair_idx]] + positions
            ]
        )
        overlap = np.bincount(
            pair_idx, np.isin(probe_keys, member_keys), len(candidate_ids)
        )
        is_match = overlap >= self._needed[template_ids]
        return (
            candidate_ids[is_match],
            template_ids[is_match],
            (overlap / self._sizes[template_ids])[is_match],
        )

    def _candidates(
        self, set_ids: np.ndarray, ranks: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        set_starts = np.searchsorted(set_ids, set_ids)
        set_ends = np.searchsorted(set_ids, set_ids, "right")

        # Prefix filter: pair a set only with templates that have one of its tokens in their prefix.
        member_idx, posting_idx = enumerate_runs(self._n_postings[ranks])
        postings = self._postings[
            lengths_to_offsets(self._n_postings)[ranks[member_idx]] + posting_idx
        ]

        # Length filter: the set must be at least as large as the required overlap.
        is_long_enough = (set_ends - set_starts)[member_idx] >= self._needed[
            self._template[postings]
        ]
        member_idx = member_idx[is_long_enough]
        postings = postings[is_long_enough]

        # Positional filter: the prefix overlap, plus the shorter of the two suffixes after the
        # last shared prefix token, must reach the required overlap.
        order = np.lexsort((-member_idx, self._template[postings], set_ids[member_idx]))
        member_idx = member_idx[order]
        postings = postings[order]
        last_match_idx = np.flatnonzero(
            is_run_start(set_ids[member_idx], self._template[postings])
        )
        prefix_overlap = np.diff(last_match_idx, append=len(member_idx))
        member_idx = member_idx[last_match_idx]
        postings = postings[last_match_idx]
        template_ids = self._template[postings]
        max_suffix_overlap = (
            np.minimum(
                set_ends[member_idx] - member_idx,
                self._sizes[template_ids] - self._place[postings],
            )
            - 1
        )
        is_candidate = prefix_overlap + max_suffix_overlap >= self._needed[template_ids]
        return set_ids[member_idx[is_candidate]], template_ids[is_candidate]
