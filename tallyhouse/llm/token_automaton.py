"""Compile template markup into a nondeterministic finite automaton (NFA) over words.

Matching ignores case, punctuation and whitespace: a word is a run of ASCII letters, digits and
non-ASCII characters, with A-Z lowercased.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

WORD_BYTES = rb"[0-9a-z\x80-\xFF]"
MARKUP_PATTERN = re.compile(
    r'<<(beginOptional|endOptional|var)((?:;\s*\w+="[^"]*")*)\s*>>'
)
WILDCARD_PATTERN = re.compile(r"\.(?:\{(\d+),(\d+)\}|([*+]))")
# Maximum number of characters matched by ``.*`` and ``.+``, the same limit the SPDX templates use.
MAX_REPLACEMENT_LENGTH = 5000


@dataclass
class _State:
    """An NFA state with word transitions (``on_word``) and epsilon transitions (``skips``).

    For a wildcard state, ``gap`` holds the minimum and maximum number of characters to consume.
    """

    on_word: dict[bytes, list[int]] = field(default_factory=lambda: defaultdict(list))
    skips: list[int] = field(default_factory=list)
    gap: tuple[int, int] | None = None
    accepts: int | None = None


# Maps (state ID, characters consumed if it is a wildcard) to the most literal words matched on any path to it.
_Threads = dict[tuple[int, int], int]


class TokenAutomaton:
    """A single NFA for all templates. Optional regions can be skipped; variables are wildcards or alternations."""

    def __init__(self, templates: Iterable[str]) -> None:
        self._states = [_State()]
        for template_id, markup in enumerate(templates):
            self._states[self._then(self._compile(markup))].accepts = template_id
        self._start = self._closure({(0, 0): 0})
        if any(
            self._states[state_id].gap or self._states[state_id].accepts is not None
            for state_id, _ in self._start
        ):
            raise ValueError(
                "a template must have mandatory wording, and cannot open with free text"
            )

    def openings(self) -> set[tuple[bytes, bytes | None]]:
        """Return the two-word prefixes of all possible matches. A second word of ``None`` means any word or no word."""
        prefixes = set()
        for first in self._expected(self._start):
            threads = self._step(self._start, first)
            allows_any = any(
                self._states[state_id].gap or self._states[state_id].accepts is not None
                for state_id, _ in threads
            )
            prefixes.update(
                (first, second)
                for second in ([None] if allows_any else self._expected(threads))
            )
        return prefixes

    def match(self, words: Iterator[bytes]) -> dict[int, tuple[int, int]]:
        """Map each template that matches a prefix of ``words`` to (words consumed, literal words matched).

        For each template, the match with the most literal words is returned, with ties going to the shortest.
        """
        threads, matches = self._start, {}
        for num_consumed, word in enumerate(words, 1):
            if not (threads := self._step(threads, word)):
                break
            for (state_id, _), num_literals in threads.items():
                template_id = self._states[state_id].accepts
                if (
                    template_id is not None
                    and num_literals > matches.get(template_id, (0, 0))[1]
                ):
                    matches[template_id] = (num_consumed, num_literals)
        return matches

    def _expected(self, threads: _Threads) -> set[bytes]:
        return {
            word for state_id, _ in threads for word in self._states[state_id].on_word
        }

    def _step(self, threads: _Threads, word: bytes) -> _Threads:
        next_threads: _Threads = defaultdict(int)
        for (state_id, gap_length), num_literals in threads.items():
            state = self._states[state_id]
            for target in state.on_word.get(word, ()):
                next_threads[target, 0] = max(next_threads[target, 0], num_literals + 1)
            if (
                state.gap
                and (
                    new_gap_length := gap_length + bool(gap_length) + len(word.decode())
                )
                <= state.gap[1]
            ):
                next_threads[state_id, new_gap_length] = max(
                    next_threads[state_id, new_gap_length], num_literals
                )
        return self._closure(next_threads)

    def _closure(self, threads: _Threads) -> _Threads:
        reachable = dict(threads)
        stack = list(threads.items())
        while stack:
            (state_id, gap_length), num_literals = stack.pop()
            state = self._states[state_id]
            for target in (
                state.skips if not state.gap or gap_length >= state.gap[0] else ()
            ):
                if reachable.get((target, 0), -1) < num_literals:
                    reachable[target, 0] = num_literals
                    stack.append(((target, 0), num_literals))
        return reachable

    def _compile(self, markup: str) -> int:
        """Add a template's states after the start state and return the ID of its last state."""
        parts = MARKUP_PATTERN.split(markup)
        optional_starts = []
        state_id = self._read(self._then(0), parts[0])
        for tag, attributes, text in zip(parts[1::3], parts[2::3], parts[3::3]):
            if tag == "var":
                state_id = self._replaceable(
                    state_id,
                    dict(re.findall(r'(\w+)="([^"]*)"', attributes)).get("match", ".+"),
                )
            elif tag == "beginOptional":
                optional_starts.append(state_id)
            elif optional_starts:
                state_id = self._then(state_id, optional_starts.pop())
            else:
                raise ValueError("an optional region ends that never began")
            state_id = self._read(state_id, text)
        if optional_starts:
            raise ValueError("an optional region never ends")
        return state_id

    def _replaceable(self, state_id: int, pattern: str) -> int:
        if wildcard := WILDCARD_PATTERN.fullmatch(pattern):
            gap_id = self._then(state_id)
            min_len, max_len, quantifier = wildcard.groups()
            self._states[gap_id].gap = (
                (int(quantifier == "+"), MAX_REPLACEMENT_LENGTH)
                if quantifier
                else (int(min_len), int(max_len))
            )
            return self._then(gap_id)
        if re.search(r"[][(){}*+?\\]", pattern):
            raise ValueError(f"{pattern!r} is neither free text nor a list of wordings")
        return self._then(
            *[self._read(state_id, alternative) for alternative in pattern.split("|")]
        )

    def _read(self, state_id: int, text: str) -> int:
        if "<<" in text:
            raise ValueError(f"unknown markup in {text!r}")
        for word in re.findall(WORD_BYTES + b"+", text.encode().lower()):
            self._states[state_id].on_word[word].append(state_id := self._then())
        return state_id

    def _then(self, *source_ids: int) -> int:
        """Add a state with an epsilon transition from each source state and return its ID."""
        for source_id in source_ids:
            self._states[source_id].skips.append(len(self._states))
        self._states.append(_State())
        return len(self._states) - 1
