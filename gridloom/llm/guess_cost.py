"""Estimate the guesses needed to crack a password from its minimum-cost segmentation into patterns.

Based on Wheeler, "Low-Budget Password Strength Estimation" (2016). Costs are log10 guess counts, so
segment costs are additive.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from math import comb, inf, log10
from typing import NamedTuple

# Common passwords, placeholders and their fragments, in roughly descending order of likelihood.
COMMON_WORDS = tuple(
    """password secret admin test example changeme qwerty letmein welcome default token key api pass user
    root login your my the here none null true false empty dummy sample placeholder redacted hidden todo
    insert enter replace change me this value string required optional unknown undefined guest demo temp
    new old access private master dragon monkey football baseball iloveyou love sunshine princess shadow
    superman hunter trustno hello world summer winter spring autumn foo bar baz config env environ get
    settings self input name passwort geheim hallo motdepasse bonjour contraseña clave hola""".split()
)
# Leetspeak characters and the letters they replace.
LEET_SUBSTITUTIONS = ("@4310!$57", "aaeioisst")
# US keyboard rows as (unshifted keys, shifted keys, indent in key widths).
KEYBOARD = (
    ("`1234567890-=", "~!@#$%^&*()_+", 0.0),
    ("qwertyuiop[]\\", "QWERTYUIOP{}|", 1.5),
    ("asdfghjkl;'", 'ASDFGHJKL:"', 1.75),
    ("zxcvbnm,./", "ZXCVBNM<>?", 2.25),
)
KEY_POSITIONS = {
    key: (row, indent + column)
    for row, (plain, shifted, indent) in enumerate(KEYBOARD)
    for keys in (plain, shifted)
    for column, key in enumerate(keys)
}

_DAY = "(?:[12][0-9]|3[01]|0?[1-9])"
_MONTH = "(?:1[0-2]|0?[1-9])"
_YEAR = "(?:19|20)[0-9]{2}"
_GAP = "[-/._]?"
_ANY_YEAR = f"(?:{_YEAR}|[0-9]{{2}})"
# Date patterns and the guess count for each. The lookahead allows overlapping matches.
DATE_PATTERNS = tuple(
    (re.compile(f"(?=({_GAP.join(parts)}))"), guesses)
    for parts, guesses in (
        ((_YEAR,), 100),
        ((_ANY_YEAR, _MONTH, _DAY), 36_500),
        ((_DAY, _MONTH, _ANY_YEAR), 36_500),
        ((_MONTH, _DAY, _ANY_YEAR), 36_500),
    )
)
# Match the shortest (lazy) and the longest (greedy) repeating unit at a position.
REPEAT_PATTERNS = (re.compile(r"(.{1,32}?)\1+"), re.compile(r"(.{1,32})\1+"))

BRUTE_FORCE = "brute_force"
CHARACTER_COST = 1.0
# An attacker must also guess which kind of segment comes next.
SEGMENT_BOUNDARY_COST = log10(5)


class Segment(NamedTuple):
    pattern: str
    start: int
    end: int
    cost: float


class GuessModel:
    """Estimates guess costs for an attacker who tries ``words`` in order."""

    def __init__(self, words: Iterable[str] = COMMON_WORDS) -> None:
        self.ranks = {
            word: rank
            for rank, word in enumerate(dict.fromkeys(map(str.lower, words)), 1)
        }
        self.lengths = sorted({len(word) for word in self.ranks} - {0})
        self.lookalikes = str.maketrans(*LEET_SUBSTITUTIONS)

    def cheapest(self, value: str) -> tuple[float, list[Segment]]:
        """Return a value's minimum total cost and its segmentation, in time linear in its length."""
        matches_by_end = defaultdict(list)
        for segment in self.matches(value):
            matches_by_end[segment.end].append(segment)

        costs = [-SEGMENT_BOUNDARY_COST]
        backpointers = [None]
        # Brute force has a constant cost per character, so only the best start so far needs tracking.
        brute_force_start, brute_force_cost = 0, inf
        for end in range(1, len(value) + 1):
            if costs[end - 1] < brute_force_cost:
                brute_force_start = end - 1
                brute_force_cost = costs[end - 1]
            brute_force_cost += CHARACTER_COST
            brute_force = Segment(
                BRUTE_FORCE,
                brute_force_start,
                end,
                (end - brute_force_start) * CHARACTER_COST,
            )
            best = min(
                [*matches_by_end[end], brute_force],
                key=lambda segment: costs[segment.start] + segment.cost,
            )
            costs.append(costs[best.start] + SEGMENT_BOUNDARY_COST + best.cost)
            backpointers.append(best)

        segments, end = [], len(value)
        while end:
            segments.append(backpointers[end])
            end = backpointers[end].start
        return max(costs[-1], 0.0), segments[::-1]

    def matches(self, value: str) -> Iterator[Segment]:
        """Yield the segments of a value that match a known pattern."""
        yield from self._words(value)
        yield from self._repeats(value)
        yield from _find_walks(
            value,
            "keyboard",
            _keyboard_step,
            starts=len(KEY_POSITIONS) // 2,
            directions=6,
        )
        yield from _find_walks(
            value, "sequence", _alphabet_step, starts=36, directions=2
        )
        for pattern, guesses in DATE_PATTERNS:
            for match in pattern.finditer(value):
                yield Segment("date", *match.span(1), log10(guesses))

    def _words(self, value: str) -> Iterator[Segment]:
        for length in self.lengths:
            for start in range(len(value) - length + 1):
                substring = value[start : start + length]
                word = substring.lower()
                guesses = self.ranks.get(word) or 4 * self.ranks.get(
                    word.translate(self.lookalikes), 0
                )
                if guesses:
                    yield Segment(
                        "word",
                        start,
                        start + length,
                        log10(guesses * _count_case_variants(substring)),
                    )

    def _repeats(self, value: str) -> Iterator[Segment]:
        for pattern in REPEAT_PATTERNS:
            for match in pattern.finditer(value):
                unit_cost, _ = self.cheapest(match[1])
                yield Segment(
                    "repeat",
                    *match.span(),
                    unit_cost + log10(len(match[0]) / len(match[1])),
                )


def _count_case_variants(word: str) -> int:
    """Count the case variants of a word that an attacker tries, up to and including this one."""
    num_upper = sum(map(str.isupper, word))
    if num_upper and (word.isupper() or word[1:].islower()):
        return 2
    return sum(comb(len(word), count) for count in range(num_upper + 1))


def _keyboard_step(first: str, second: str) -> tuple[int, bool] | None:
    """Return the direction from one key to another, or None if they are not adjacent."""
    if first not in KEY_POSITIONS or second not in KEY_POSITIONS:
        return None
    (row, column), (next_row, next_column) = KEY_POSITIONS[first], KEY_POSITIONS[second]
    is_adjacent = abs(next_row - row) <= 1 and 0 < abs(next_column - column) <= 1
    return (next_row - row, next_column > column) if is_adjacent else None


def _alphabet_step(first: str, second: str) -> int | None:
    step = ord(second) - ord(first)
    return step if abs(step) == 1 else None


def _find_walks(
    value: str,
    pattern: str,
    get_step,
    starts: int,
    directions: int,
    max_steps: int = 32,
) -> Iterator[Segment]:
    """Yield segments of three or more characters in which each is one step from the previous.

    The cost accounts for the first character, the length, and the position and direction of every turn.
    """
    steps = [get_step(first, second) for first, second in zip(value, value[1:])]
    for start in range(len(steps)):
        turns = 0
        for i in range(start, min(start + max_steps, len(steps))):
            if steps[i] is None:
                break
            if i > start:
                turns += steps[i] != steps[i - 1]
                length = i - start + 2
                guesses = (
                    starts
                    * length
                    * comb(length - 2, turns)
                    * directions ** (turns + 1)
                )
                yield Segment(pattern, start, start + length, log10(guesses))
