"""Normalise texts to templates that ignore case and punctuation and use typed slots for names, numbers and units.

"Then Mia walked 3.5 km" and "Then Omar walked twelve miles" both become "then NAME walked NUMBER UNIT".
"""

import functools
import unicodedata
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from fleetgauge.llm.arrays import hash_rows, hash_spans, sliding_windows
from fleetgauge.llm.texts import CharacterTable, to_byte_buffer, from_byte_buffer

LITERAL, NUMBER, NAME, UNIT = range(4)

# Spelled-out English numbers.
NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen seventeen
    eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million billion dozen
""".split()
# Units of length, weight, volume, time, money and proportion. Matched only after a number, in singular or plural.
UNIT_WORDS = """
    mm cm m km millimeter millimetre centimeter centimetre meter metre kilometer kilometre inch inches foot feet ft
    yard mile mph mg g kg milligram gram kilogram ounce oz pound lb ton tonne ml l milliliter millilitre liter litre
    cup pint quart gallon second sec minute min hour hr day week month year cent dollar euro rupee percent degree
""".split()
# Common English words that start a sentence or question. These are not treated as names when capitalised.
OPENING_WORDS = """
    a an the this that these those each every all some no i you he she it we they his her its our their my your there
    what which who whose when where why how if then so and but or after before because while as at by for from in of
    on to with is are was were do does did can could will would should has have had find given let suppose
""".split()

_GAP, _SEPARATOR, _DIGIT, _SMALL, _CAPITAL = range(1, 6)


def _classify_char(character: str) -> int:
    if unicodedata.category(character)[0] in "LM":
        return _CAPITAL if character.istitle() else _SMALL
    return (
        _DIGIT if character.isdecimal() else _SEPARATOR if character in ".," else _GAP
    )


_CHAR_CLASSES = CharacterTable(_classify_char)


class Template(NamedTuple):
    """The words of a batch of texts, flattened into arrays with per-text offsets."""

    words: np.ndarray
    """Case-insensitive hash of each word."""
    slots: np.ndarray
    """Slot type of each word: `LITERAL`, `NUMBER`, `NAME` or `UNIT`."""
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Template":
        data, offsets = to_byte_buffer(
            pc.binary_join_element_wise(" ", texts.cast(pa.string()), " ", "")
        )
        classes = _CHAR_CLASSES.of_bytes(data)
        classes[1:-1][
            (classes[:-2] == _DIGIT)
            & (classes[1:-1] == _SEPARATOR)
            & (classes[2:] == _DIGIT)
        ] = _DIGIT
        # A word is a run of letters or a run of digits.
        run_classes = classes.clip(_SEPARATOR, _SMALL)
        bounds = np.append(
            np.flatnonzero(run_classes[:-1] != run_classes[1:]) + 1, len(data)
        )
        is_word = run_classes[bounds[:-1]] >= _DIGIT
        starts = bounds[:-1][is_word]
        word_hashes = _case_insensitive_hashes(
            from_byte_buffer(data, bounds).filter(is_word)
        )

        numbers, units, opening_words = _word_list_hashes()
        slots = np.full(len(word_hashes), LITERAL, np.uint8)
        capitalised = np.flatnonzero(classes[starts] == _CAPITAL)
        slots[capitalised[~_is_in(word_hashes[capitalised], opening_words)]] = NAME
        slots[(classes[starts] == _DIGIT) | _is_in(word_hashes, numbers)] = NUMBER
        word_offsets = np.searchsorted(starts, offsets)
        after_number = np.setdiff1d(np.flatnonzero(slots == NUMBER) + 1, word_offsets)
        slots[after_number[_is_in(word_hashes[after_number], units)]] = UNIT
        return cls(word_hashes, slots, word_offsets)

    def window_hashes(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start indices and hashes of `width`-word windows. The caller must drop those that span texts.

        Every window is hashed using its literal words, which detects duplicates regardless of case. A window with
        slots, however many, is hashed once more with placeholders substituted.
        """
        literal = hash_rows(sliding_windows(self.words, width))
        templated = hash_rows(
            sliding_windows(np.where(self.slots, self.slots, self.words), width)
        )
        with_slots = np.flatnonzero(templated != literal)
        return np.concatenate([np.arange(len(literal)), with_slots]), np.concatenate(
            [literal, templated[with_slots]]
        )


def _case_insensitive_hashes(words: pa.Array) -> np.ndarray:
    data, offsets = to_byte_buffer(
        pc.replace_substring(pc.utf8_upper(words), "ẞ", "SS")
    )
    return hash_spans(data, offsets[:-1], offsets[1:])


@functools.cache
def _word_list_hashes() -> list[pa.Array]:
    units = [unit + suffix for unit in UNIT_WORDS for suffix in ("", "s")]
    return [
        pa.array(_case_insensitive_hashes(pa.array(words)))
        for words in (NUMBER_WORDS, units, OPENING_WORDS)
    ]


def _is_in(word_hashes: np.ndarray, value_set: pa.Array) -> np.ndarray:
    return pc.is_in(word_hashes, value_set).to_numpy(zero_copy_only=False)
