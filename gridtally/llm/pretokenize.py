r"""Split texts into pre-tokens, the spans within which byte-pair encoding merges, without a regular expression.

Pre-tokens are the matches of ``'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+``. Encoding
the lookahead in each code point's class reduces the pattern to a small finite automaton. Each code point is then a
state transition function, and because function composition is associative, a parallel prefix scan over the whole
array computes the state at every position.
"""

from enum import IntEnum

import numpy as np

from gridtally.llm import characters
from gridtally.llm.arrays import Ragged

# Suffixes that form a separate pre-token together with a preceding apostrophe.
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")


class SplitterState(IntEnum):
    """Automaton state: the type of the current pre-token, or the number of letters remaining in a contraction."""

    CLOSED, LETTERS, NUMBERS, SYMBOLS, BLANKS, LEADING_SPACE, ONE_TO_GO, TWO_TO_GO = (
        range(8)
    )


class CharEvent(IntEnum):
    """Character class of a code point. ``LAST_*`` marks whitespace directly before a non-whitespace character."""

    (
        SYMBOL,
        LETTER,
        NUMBER,
        BLANK,
        LAST_BLANK,
        LAST_SPACE,
        SHORT_CONTRACTION,
        LONG_CONTRACTION,
    ) = range(8)


class Splitter:
    """Splits texts into pre-tokens.

    ``attach_space`` attaches a leading space to the next pre-token. ``number_runs`` groups consecutive digits instead
    of splitting them individually.
    """

    def __init__(self, attach_space: bool = True, number_runs: bool = True):
        self._attach_space = attach_space
        self._number_runs = number_runs
        self._classes_of = characters.CodePointTable()
        transitions = [
            [self._step(state, event) for state in SplitterState] for event in CharEvent
        ]
        # Add a second set of events for the start of a text, where the previous state is ignored.
        transitions += [
            [(row[SplitterState.CLOSED][0], True)] * len(SplitterState)
            for row in transitions
        ]
        self._opens = np.array(
            [[is_boundary for _, is_boundary in row] for row in transitions]
        ).ravel()
        self._functions, self._composed = _close_under_composition(
            [tuple(next_state for next_state, _ in row) for row in transitions]
        )

    def _step(
        self, state: SplitterState, event: CharEvent
    ) -> tuple[SplitterState, bool]:
        """Return the next state and whether the code point starts a new pre-token."""
        if event in (CharEvent.SHORT_CONTRACTION, CharEvent.LONG_CONTRACTION):
            if state in (SplitterState.SYMBOLS, SplitterState.LEADING_SPACE):
                return SplitterState.SYMBOLS, False
            return (
                SplitterState.ONE_TO_GO
                if event == CharEvent.SHORT_CONTRACTION
                else SplitterState.TWO_TO_GO
            ), True
        if event == CharEvent.LETTER and state in (
            SplitterState.ONE_TO_GO,
            SplitterState.TWO_TO_GO,
        ):
            return (
                SplitterState.CLOSED
                if state == SplitterState.ONE_TO_GO
                else SplitterState.ONE_TO_GO
            ), False
        if event in (CharEvent.LAST_SPACE, CharEvent.LAST_BLANK):
            return (
                SplitterState.LEADING_SPACE
                if event == CharEvent.LAST_SPACE and self._attach_space
                else SplitterState.CLOSED
            ), True
        if event == CharEvent.BLANK:
            return SplitterState.BLANKS, state != SplitterState.BLANKS
        if event == CharEvent.NUMBER and not self._number_runs:
            return SplitterState.CLOSED, state != SplitterState.LEADING_SPACE
        run_state = {
            CharEvent.SYMBOL: SplitterState.SYMBOLS,
            CharEvent.LETTER: SplitterState.LETTERS,
            CharEvent.NUMBER: SplitterState.NUMBERS,
        }[event]
        return run_state, state not in (run_state, SplitterState.LEADING_SPACE)

    def split(self, texts: Ragged) -> Ragged:
        """Return the same bytes with one row per pre-token. Pre-tokens never cross text boundaries."""
        if not len(texts.values):
            return Ragged(texts.values, texts.bounds[:1])
        code_points, offsets = characters.decode(texts)
        events = self._events(code_points)
        is_boundary = np.ones(len(events) + 1, bool)
        is_boundary[1:-1] = self._opens.take(
            events[1:] * np.uint8(len(SplitterState)) + self._states_after(events)[:-1]
        )
        return Ragged(texts.values, offsets[np.flatnonzero(is_boundary)])

    def _events(self, code_points: Ragged) -> np.ndarray:
        char_classes = self._classes_of(code_points.values)
        is_whitespace = char_classes == characters.SPACE
        text_starts = code_points.bounds[:-1][code_points.lengths > 0]
        is_last_whitespace = is_whitespace & np.append(~is_whitespace[1:], False)
        is_last_whitespace[text_starts - 1] = False
        # The first four events have the same values as the character classes; Unicode marks are treated as symbols.
        events = (
            char_classes % np.uint8(characters.MARK)
            + is_last_whitespace
            + (is_last_whitespace & (code_points.values == ord(" ")))
        )

        apostrophes = np.flatnonzero(code_points.values == ord("'"))
        remaining_chars = (
            code_points.bounds[
                np.searchsorted(code_points.bounds, apostrophes, "right")
            ]
            - apostrophes
            - 1
        )
        for suffix in CONTRACTIONS:
            matches = apostrophes[remaining_chars >= len(suffix)]
            for offset, letter in enumerate(suffix, 1):
                matches = matches[code_points.values[matches + offset] == ord(letter)]
            events[matches] = (
                CharEvent.SHORT_CONTRACTION
                if len(suffix) == 1
                else CharEvent.LONG_CONTRACTION
            )
        events[text_starts] += len(CharEvent)
        return events

    def _states_after(self, events: np.ndarray) -> np.ndarray:
        """Compute the state after each event with a Hillis-Steele scan, stopping once every prefix is constant."""
        prefixes, stride = self._functions.take(events), 1
        while prefixes.max() >= len(SplitterState):
            prefixes[stride:] = self._composed.take(
                prefixes[:-stride] * len(self._composed) + prefixes[stride:]
            )
            stride *= 2
        return prefixes


def _close_under_composition(
    generators: list[tuple[int, ...]],
) -> tuple[np.ndarray, np.ndarray]:
    """Assign ids to all compositions of the transition functions. Return the generator ids and ``table[first, second]``.

    Constant functions are numbered first, so a constant function's id equals its target state.
    """
    functions = list(
        dict.fromkeys(
            [(state,) * len(SplitterState) for state in SplitterState] + generators
        )
    )
    function_ids = {
        function: function_id for function_id, function in enumerate(functions)
    }
    for first in functions:
        for second in generators:
            if (
                composed := tuple(second[state] for state in first)
            ) not in function_ids:
                function_ids[composed] = len(functions)
                functions.append(composed)
    table = [
        [function_ids[tuple(second[state] for state in first)] for second in functions]
        for first in functions
    ]
    return np.array(
        [function_ids[function] for function in generators], np.uint16
    ), np.array(table, np.uint16)
