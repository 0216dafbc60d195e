"""Parsers that expand an anchor, such as an at-sign, into the surrounding PII value.

Each parser takes text normalized to lowercase ASCII, the anchor's bounds, and `floor`, the offset
up to which earlier matches of the same kind have consumed the text. It returns a `Match`, or None
if the surrounding text does not have the expected format.
"""

import string
from typing import NamedTuple

DIGITS = frozenset(string.digits)
_LETTERS = frozenset(string.ascii_lowercase)
_ALPHANUMERIC = DIGITS | _LETTERS
_MAILBOX_CHARS = _ALPHANUMERIC | set("._%+-")
_DOMAIN_LABEL_CHARS = _ALPHANUMERIC | set("-")
_PHONE_CHARS = DIGITS | set(" ().-")
_LOGIN_CHARS = _ALPHANUMERIC | set("-._~%!$&*+;=:")
_CUE_SEPARATORS = frozenset(" :#=.")
_GROUP_SEPARATORS = frozenset(" -")

_PHONE_DIGIT_COUNTS = range(8, 16)
_MAX_PHONE_LENGTH = 32
_IBAN_LENGTHS = range(15, 35)


class Match(NamedTuple):
    """A span with the format of a PII kind. It is consumed even if its content is not `valid`."""

    start: int
    end: int
    valid: bool


def _skip(text: str, pos: int, allowed: frozenset[str]) -> int:
    """Return the end of the run of allowed characters that starts at `pos`."""
    while pos < len(text) and text[pos] in allowed:
        pos += 1
    return pos


def _skip_back(text: str, pos: int, allowed: frozenset[str], floor: int) -> int:
    """Return the start of the run of allowed characters that ends at `pos`."""
    while pos > floor and text[pos - 1] in allowed:
        pos -= 1
    return pos


def _skip_groups(
    text: str, pos: int, allowed: frozenset[str], separators: frozenset[str]
) -> int:
    """Return the end of the groups of allowed characters joined by single separators."""
    end = _skip(text, pos, allowed)
    while (
        end > pos
        and text[end : end + 1] in separators
        and text[end + 1 : end + 2] in allowed
    ):
        end = _skip(text, end + 1, allowed)
    return end


def _extract_digits(text: str) -> str:
    return "".join(filter(DIGITS.__contains__, text))


def _find_value_after_cue(text: str, start: int, end: int) -> int | None:
    """Return the start of the value after a cue, or None if the cue is part of a longer word."""
    if (
        text[max(start - 1, 0) : start] in _ALPHANUMERIC
        or text[end : end + 1] in _LETTERS
    ):
        return None
    return _skip(text, end, _CUE_SEPARATORS)


def passes_luhn(digits: str) -> bool:
    """Return whether the digits pass the Luhn checksum used by payment cards."""
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def _is_card(text: str) -> bool:
    return (
        len(text) >= 16
        and 16 <= len(digits := _extract_digits(text)) <= 19
        and passes_luhn(digits)
    )


def email(text: str, start: int, end: int, floor: int) -> Match | None:
    """Parse an email address around an at-sign: a mailbox and a domain of at least two labels."""
    span_start = _skip_back(text, start, _MAILBOX_CHARS, floor)
    span_end = _skip_groups(text, end, _DOMAIN_LABEL_CHARS, frozenset("."))
    return (
        Match(span_start, span_end, True)
        if span_start < start and "." in text[end:span_end]
        else None
    )


def ip_address(text: str, start: int, end: int, floor: int) -> Match | None:
    """Parse an IPv4 address from a dot between digits. Valid if no octet exceeds 255."""
    span_start, span_end = _skip_back(text, start, DIGITS, floor), start + 1
    for _ in range(3):
        if (
            text[span_end : span_end + 1] != "."
            or text[span_end + 1 : span_end + 2] not in DIGITS
        ):
            return None
        span_end = _skip(text, span_end + 1, DIGITS)
    octets = [octet.lstrip("0") for octet in text[span_start:span_end].split(".")]
    return Match(
        span_start,
        span_end,
        all(len(octet) <= 3 and octet.zfill(3) <= "255" for octet in octets),
    )


def card(text: str, start: int, end: int, floor: int) -> Match:
    """Parse all digit groups starting at a digit pair. Valid if they form a card number."""
    span_end = _skip_groups(text, start, DIGITS, _GROUP_SEPARATORS)
    return Match(start, span_end, _is_card(text[start:span_end]))


def adjacent_card(text: str, start: int, end: int, floor: int) -> Match:
    """Parse an ungrouped card number that `card` misses because of an adjacent number."""
    span_end = _skip(text, start, DIGITS)
    has_number_before = (
        start >= 2
        and text[start - 1] in _GROUP_SEPARATORS
        and text[start - 2] in DIGITS
    )
    has_number_after = (
        text[span_end : span_end + 1] in _GROUP_SEPARATORS
        and text[span_end + 1 : span_end + 2] in DIGITS
    )
    return Match(
        start,
        span_end,
        (has_number_before or has_number_after) and _is_card(text[start:span_end]),
    )


def _find_phone_end(text: str, pos: int) -> int:
    return _skip_back(text, _skip(text, pos, _PHONE_CHARS), _PHONE_CHARS - DIGITS, pos)


def phone(text: str, start: int, end: int, floor: int) -> Match | None:
    """Parse an international phone number from a plus and a digit. Valid with 8 to 15 digits."""
    span_end = _find_phone_end(text, end)
    if span_end < end + 2:
        return None
    return Match(
        start,
        span_end,
        len(_extract_digits(text[start:span_end])) in _PHONE_DIGIT_COUNTS,
    )


def adjacent_phone(text: str, start: int, end: int, floor: int) -> Match | None:
    """Parse an international number that `phone` misses because another number follows it.

    The match is the longest valid prefix that is followed by a space.
    """
    candidate = text[start : _find_phone_end(text, end)]
    if len(_extract_digits(candidate)) <= _PHONE_DIGIT_COUNTS[-1]:
        return None
    prefixes = (
        candidate[:pos]
        for pos in range(_MAX_PHONE_LENGTH, 0, -1)
        if candidate[pos : pos + 1] == " "
    )
    number = next(
        (
            prefix
            for prefix in prefixes
            if len(_extract_digits(prefix)) in _PHONE_DIGIT_COUNTS
        ),
        None,
    )
    return Match(start, start + _find_phone_end(number, 1), True) if number else None


def local_phone(text: str, start: int, end: int, floor: int) -> Match | None:
    """Parse a number with no country code after a cue like `tel:`. Valid with 7 to 15 digits."""
    if (span_start := _find_value_after_cue(text, start, end)) is None:
        return None
    span_end = _find_phone_end(text, span_start)
    return Match(
        span_start, span_end, 7 <= len(_extract_digits(text[span_start:span_end])) <= 15
    )


def url_login(text: str, start: int, end: int, floor: int) -> Match | None:
    """Parse the username and optional password between the `://` of any scheme and the host."""
    span_end = _skip(text, end, _LOGIN_CHARS)
    return (
        Match(end, span_end, True)
        if span_end > end and text[span_end : span_end + 1] == "@"
        else None
    )


def iban(text: str, start: int, end: int, floor: int) -> Match | None:
    """Parse the shortest sequence of groups after the cue `IBAN` that passes the mod-97 check."""
    if (span_start := _find_value_after_cue(text, start, end)) is None:
        return None
    number, pos = "", span_start
    while (
        len(number) < _IBAN_LENGTHS[-1]
        and (span_end := _skip(text, pos, _ALPHANUMERIC)) > pos
    ):
        number += text[pos:span_end]
        if (
            len(number) in _IBAN_LENGTHS
            and number[:2].isalpha()
            and number[2:4].isdigit()
        ):
            rotated = number[4:] + number[:4]
            if int("".join(str(int(char, 36)) for char in rotated)) % 97 == 1:
                return Match(span_start, span_end, True)
        pos = span_end + (text[span_end : span_end + 1] == " ")
    return None


def identifier(text: str, start: int, end: int, floor: int) -> Match | None:
    """Parse the identifier after a cue like `account number`. Valid with 6 to 20 digits."""
    if (span_start := _find_value_after_cue(text, start, end)) is None:
        return None
    digit_groups_end = _skip_groups(text, span_start, DIGITS, _GROUP_SEPARATORS)
    span_end = max(
        digit_groups_end, _skip_groups(text, span_start, _ALPHANUMERIC, frozenset("-"))
    )
    return Match(
        span_start, span_end, 6 <= len(_extract_digits(text[span_start:span_end])) <= 20
    )
