"""Non-recursive suffix array construction by Lyndon-prefix grouping (Baier 2016; Bertram, Ellert and Fischer 2021).

A group is a range of suffix array slots whose suffixes share a Lyndon prefix. Its id is the index of its first slot.
Phase one processes groups in descending order and appends each group's prefix to that of its members' previous
smaller suffixes, which splits lower groups. Phase two processes groups in ascending order and sorts each by the
suffixes that follow its prefix, which are smaller and therefore already sorted.

To benefit from NumPy vectorisation, each iteration batches adjacent groups that do not depend on each other, across
many independent collections at once.
"""

import numpy as np

from tillhouse.llm.arrays import counts_to_offsets, concat_ranges, find_runs

_LOOK_AHEAD = 32


def build_suffix_arrays(
    data: np.ndarray, offsets: np.ndarray, collection_offsets: np.ndarray
) -> np.ndarray:
    """Return the positions in ``data`` sorted by suffix within each collection of strings.

    String ``i`` is ``data[offsets[i]:offsets[i + 1]]``, and collection ``j`` contains the strings from
    ``collection_offsets[j]`` up to ``collection_offsets[j + 1]``. Suffixes end at string boundaries, and ties are
    broken by string order.
    """
    string_ids = np.arange(len(offsets) - 1).repeat(np.diff(offsets))
    positions = np.arange(len(data)) + string_ids + 1
    groups = _SuffixGroups(
        data,
        positions,
        offsets + np.arange(len(offsets)),
        np.unique(offsets[collection_offsets]),
    )
    groups.split_by_lyndon_prefix()
    original_positions = np.empty(len(data) + len(offsets), np.int64)
    original_positions[positions] = np.arange(len(data))
    return original_positions[groups.emit_order()[len(offsets) :]]


class _SuffixGroups:
    """Suffix groups for a text with a sentinel before and after each string. Sentinels occupy the lowest slots."""

    def __init__(
        self,
        data: np.ndarray,
        positions: np.ndarray,
        sentinels: np.ndarray,
        bounds: np.ndarray,
    ):
        self.size = len(data) + len(sentinels)
        self.bounds = bounds + len(sentinels)
        sorted_by_byte = [
            start + data[start:stop].argsort(kind="stable")
            for start, stop in zip(bounds, bounds[1:])
        ]
        counts = np.concatenate(
            [
                np.ones_like(sentinels),
                *(find_runs(data[indices])[1] for indices in sorted_by_byte),
            ]
        )
        group_offsets = counts_to_offsets(counts)
        self.order = np.concatenate(
            [sentinels, *(positions[indices] for indices in sorted_by_byte)]
        )
        self.slot, self.group, self.end, self.after, self.repeats = np.zeros(
            (5, self.size), np.int64
        )
        self.slot[self.order] = np.arange(self.size)
        self.group[self.order] = group_offsets[:-1].repeat(counts)
        self.end[group_offsets[:-1]] = group_offsets[1:]
        # Unprocessed positions form a doubly linked list. Each node's Lyndon prefix extends up to the next node.
        self.left, self.right = np.arange(-1, self.size - 1), np.arange(
            1, self.size + 1
        )

    def split_by_lyndon_prefix(self) -> None:
        """Run phase one. Groups can be batched as long as none has a member adjacent to a member of a higher group."""
        bottom, top = self.bounds[:-1], self.bounds[1:]
        batch_sizes = np.zeros_like(top)
        while len(top):
            probe = np.maximum(top - 2 * batch_sizes - _LOOK_AHEAD, bottom)
            low = np.minimum(
                self.end[self.group[self.order[probe]]], self.group[self.order[top - 1]]
            )
            members = self.order[concat_ranges(low, top - low)]
            group_ids = self.group[members]
            is_blocked = (
                np.maximum(
                    self.group[self.left[members]], self.group[self.right[members]]
                )
                > group_ids
            )
            highest_blocked = np.maximum.reduceat(
                group_ids * is_blocked, counts_to_offsets(top - low)[:-1]
            )
            cutoff = np.maximum(low, self.end[highest_blocked])
            self._append_to_previous_smaller(
                np.sort(members[group_ids >= cutoff.repeat(top - low)])
            )
            unfinished = cutoff > bottom
            bottom, top, batch_sizes = (
                bottom[unfinished],
                cutoff[unfinished],
                (top - cutoff)[unfinished],
            )

    def _append_to_previous_smaller(self, members: np.ndarray) -> None:
        """Append each run of equal Lyndon prefixes to the prefix of its previous smaller suffix.

        All higher groups are already unlinked, so that suffix is the run's predecessor in the linked list.
        """
        is_run_start = np.ones(len(members), bool)
        is_run_start[1:] = self.right[members[:-1]] != members[1:]
        run_starts, counts = find_runs(is_run_start.cumsum())
        first = members[run_starts]
        successors = self.right[members[run_starts + counts - 1]]
        self.after[members] = successors.repeat(counts)
        self.repeats[members] = (run_starts + counts - 1).repeat(counts) - np.arange(
            len(members)
        )
        predecessors = self.left[first]
        self.right[predecessors], self.left[successors] = successors, predecessors
        # A run is no longer than its group, so this sum sorts by prefix first and by repeat count second.
        self._move_up(predecessors, self.group[first] + counts - 1)

    def _move_up(self, suffixes: np.ndarray, appended_ranks: np.ndarray) -> None:
        """Move ``suffixes`` into new groups at the top of their current groups, ordered by ``appended_ranks``."""
        old_groups = self.group[suffixes]
        keys = old_groups * self.size + appended_ranks
        sort_order = keys.argsort()
        suffixes = suffixes[sort_order]
        old_groups = old_groups[sort_order]
        keys = keys[sort_order]
        run_starts, counts = find_runs(old_groups)
        new_ends = self.end[old_groups[run_starts]] - counts
        self.end[old_groups[run_starts]] = new_ends
        target_slots = concat_ranges(new_ends, counts)
        vacated_slots = self.slot[suffixes]
        vacated_slots = vacated_slots[vacated_slots < new_ends.repeat(counts)]
        run_starts, counts = find_runs(keys)
        self.group[suffixes] = target_slots[run_starts].repeat(counts)
        self.end[target_slots[run_starts]] = target_slots[run_starts] + counts
        displaced = self.order[target_slots]
        displaced = displaced[
            self.group[displaced] < new_ends.repeat(find_runs(old_groups)[1])
        ]
        self.order[vacated_slots], self.slot[displaced] = displaced, vacated_slots
        self.order[target_slots], self.slot[suffixes] = suffixes, target_slots

    def emit_order(self) -> np.ndarray:
        """Run phase two and return the suffix array. Sort groups by prefix repeat count, then by successor suffix."""
        cursor, top = self.bounds[:-1], self.bounds[1:]
        batch_sizes = np.zeros_like(top)
        group_ids = self.group[self.order]
        successors = self.after[self.order]
        dependencies = self.group[successors]
        major_keys = (group_ids + self.repeats[self.order]) * self.size
        result = self.order.copy()
        while len(top):
            probe = np.minimum(cursor + 2 * batch_sizes + _LOOK_AHEAD, top - 1)
            high = np.maximum(group_ids[probe], self.end[cursor])
            slots = concat_ranges(cursor, high - cursor)
            blocked_groups = np.where(
                dependencies[slots] >= cursor.repeat(high - cursor),
                group_ids[slots],
                self.size,
            )
            cutoff = np.minimum(
                high,
                np.minimum.reduceat(
                    blocked_groups, counts_to_offsets(high - cursor)[:-1]
                ),
            )
            slots = concat_ranges(cursor, cutoff - cursor)
            sorted_suffixes = self.order[
                slots[(major_keys[slots] + self.slot[successors[slots]]).argsort()]
            ]
            result[slots], self.slot[sorted_suffixes] = sorted_suffixes, slots
            unfinished = cutoff < top
            cursor, top, batch_sizes = (
                cutoff[unfinished],
                top[unfinished],
                (cutoff - cursor)[unfinished],
            )
        return result
