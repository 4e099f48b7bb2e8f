"""Find direct identifiers in a text: e-mail addresses, IP addresses, card numbers and phone numbers."""

import re
from collections.abc import Iterator
from typing import NamedTuple

KINDS = ("email", "ip", "card", "phone")

_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_LOCAL_PART = re.compile(r"[A-Za-z0-9._%+-]*")
_IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGIT = re.compile(r"[0-9]")

# Each digit's contribution to the Luhn checksum when it is in a doubled position.
_LUHN_DOUBLED = (0, 2, 4, 6, 8, 1, 3, 5, 7, 9)


class Mention(NamedTuple):
    """The span of an identifier in a text, with its normalised value in ``entity``."""

    kind: str
    start: int
    end: int
    entity: str


def find_identifiers(text: str) -> list[Mention]:
    """Return each kind's valid, leftmost non-overlapping matches, ordered by kind and then start, in linear time."""
    mentions = list(_find_emails(text)) if "@" in text else []
    if first_digit := _DIGIT.search(text):
        for kind, pattern, normalise in (
            ("ip", _IP, _normalise_ip),
            ("card", _CARD, _normalise_card),
            ("phone", _PHONE, _normalise_phone),
        ):
            for match in pattern.finditer(text, max(first_digit.start() - 1, 0)):
                if entity := normalise(match[0]):
                    mentions.append(Mention(kind, *match.span(), entity))
    return mentions


def _find_emails(text: str) -> Iterator[Mention]:
    """Match each domain first and scan backwards for its local part, since almost any word could start an address."""
    min_start = 0
    for domain in _DOMAIN.finditer(text):
        start = (
            domain.start()
            - _LOCAL_PART.match(text[min_start : domain.start()][::-1]).end()
        )
        if start < domain.start():
            yield Mention(
                "email", start, domain.end(), text[start : domain.end()].lower()
            )
        min_start = domain.end() if start < domain.start() else domain.start()


def _normalise_ip(written: str) -> str | None:
    octets = [octet.lstrip("0") or "0" for octet in written.split(".")]
    return (
        ".".join(octets)
        if all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)
        else None
    )


def _normalise_card(written: str) -> str | None:
    digits = "".join(_DIGIT.findall(written))
    if not 13 <= len(digits) <= 19:
        return None
    luhn_sum = sum(map(int, digits[::-2])) + sum(
        _LUHN_DOUBLED[int(digit)] for digit in digits[-2::-2]
    )
    return None if luhn_sum % 10 else digits


def _normalise_phone(written: str) -> str | None:
    digits = "".join(_DIGIT.findall(written))
    return f"+{digits}" if 9 <= len(digits) <= 15 else None
