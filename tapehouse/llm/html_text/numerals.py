"""Format ordered list item numbers as letters or Roman numerals."""

from __future__ import annotations

from string import ascii_uppercase

_ROMAN_VALUES = (1000, 900, 500, 400, 100, 90, 50, 40, 10, 9, 5, 4, 1)
_ROMAN_SYMBOLS = ("M", "CM", "D", "CD", "C", "XC", "L", "XL", "X", "IX", "V", "IV", "I")


def format_numeral(number: int, style: str) -> str:
    """Format `number` in list style a, A, i or I.

    Falls back to decimal digits for any other style, or if the number is out of the style's range.
    """
    numeral = ""
    if style in ("a", "A"):
        while number > 0:
            number, letter_idx = divmod(number - 1, len(ascii_uppercase))
            numeral = ascii_uppercase[letter_idx] + numeral
    elif style in ("i", "I") and 0 < number < 4_000:
        for value, symbol in zip(_ROMAN_VALUES, _ROMAN_SYMBOLS):
            count, number = divmod(number, value)
            numeral += symbol * count
    return (numeral.lower() if style.islower() else numeral) or str(number)
