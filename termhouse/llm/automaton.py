"""Array-backed suffix automata for vectorised parsing of many texts."""

from dataclasses import dataclass

import numpy as np

NO_CODE = 0


@dataclass(frozen=True)
class SuffixAutomaton:
    """Accepts exactly the substrings of a reference text of ``length`` positive character codes.

    A state is an array offset, and the initial state is 0. The transition on a code is stored at
    ``state + code`` and is valid if ``labels`` holds that code there. Transitions of all states are
    interleaved (row displacement), so the size scales with the text rather than the alphabet. The
    last offset is a dead state with no transitions.
    """

    length: int
    labels: np.ndarray
    targets: np.ndarray

    @classmethod
    def of(cls, codes: np.ndarray) -> "SuffixAutomaton":
        """Build the automaton in time linear in the length of the reference text."""
        transitions = _build_transitions(codes.tolist())
        offsets = _assign_state_offsets(transitions)
        size = offsets[-1] + int(codes.max(initial=0)) + 2
        labels = np.full(size, -1, np.int32)
        targets = np.full(size, size - 1, np.int32)
        for offset, edges in zip(offsets, transitions):
            for code, state in edges.items():
                labels[offset + code], targets[offset + code] = code, offsets[state]
        return cls(len(codes), labels, targets)

    def count_phrases(self, code_matrix: np.ndarray) -> np.ndarray:
        """Count the phrases in the greedy longest-match parse of each column of codes.

        Each ``NO_CODE``, and each code missing from the reference text, counts as one phrase.
        """
        dead_state = np.int32(len(self.labels) - 1)
        root_targets = np.where(
            self.labels == np.arange(len(self.labels)), self.targets, dead_state
        )
        states = np.full(code_matrix.shape[1], dead_state)
        phrase_counts = np.zeros(code_matrix.shape[1], np.int32)
        for codes in code_matrix:
            slots = np.add(states, codes, dtype=np.intp)
            mismatch = self.labels.take(slots, mode="clip") != codes
            next_states = self.targets.take(slots, mode="clip")
            states = next_states + mismatch * (
                root_targets.take(codes, mode="clip") - next_states
            )
            phrase_counts += mismatch
        return phrase_counts


def _build_transitions(codes: list[int]) -> list[dict[int, int]]:
    """Build the transition table using the online construction of Blumer et al. (1985)."""
    transitions: list[dict[int, int]] = [{}]
    links, depths, last = [-1], [0], 0

    def add_state(edges: dict[int, int], link: int, depth: int) -> int:
        transitions.append(edges)
        links.append(link)
        depths.append(depth)
        return len(transitions) - 1

    for code in codes:
        suffix = last
        last = add_state({}, 0, depths[last] + 1)
        while suffix >= 0 and code not in transitions[suffix]:
            transitions[suffix][code] = last
            suffix = links[suffix]
        if suffix < 0:
            continue
        target = links[last] = transitions[suffix][code]
        if depths[target] > depths[suffix] + 1:
            clone = add_state(
                dict(transitions[target]), links[target], depths[suffix] + 1
            )
            links[target] = links[last] = clone
            while suffix >= 0 and transitions[suffix][code] == target:
                transitions[suffix][code] = clone
                suffix = links[suffix]
    return transitions


def _assign_state_offsets(transitions: list[dict[int, int]]) -> list[int]:
    """Assign each state the next offset at which all its transitions map to free slots."""
    offsets, occupied, offset = [], set(), 0
    for edges in transitions:
        while any(offset + code in occupied for code in edges):
            offset += 1
        occupied.update(offset + code for code in edges)
        offsets.append(offset)
        offset += 1
    return offsets
