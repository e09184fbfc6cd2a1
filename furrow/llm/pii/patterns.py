"""Regex patterns and validators for structured PII. The model uses the matched spans as features."""

from __future__ import annotations

import regex

from furrow.llm.spans import Span


def extract_digits(text: str) -> list[int]:
    """Return the ASCII digits in a text as integers."""
    return [int(char) for char in text if "0" <= char <= "9"]


def luhn_remainder(digits: list[int]) -> int:
    """Return the Luhn checksum modulo 10, which is zero if the check digit is valid."""
    doubled = (sum(divmod(2 * digit, 10)) for digit in digits[-2::-2])
    return (sum(digits[::-2]) + sum(doubled)) % 10


def _is_ip_address(found: str) -> bool:
    octets = (octet.lstrip("0") for octet in found.split("."))
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_card(found: str) -> bool:
    digits = extract_digits(found)
    return 16 <= len(digits) <= 19 and luhn_remainder(digits) == 0


def _is_phone(found: str) -> bool:
    return 8 <= len(extract_digits(found)) <= 15


# A match that fails at the start of a run also fails anywhere inside it. (*SKIP) avoids those
# retries, which keeps the search linear on very long words and numbers.
_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]++(*SKIP)@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", bool),
    "ip": (r"[0-9]++(*SKIP)(?:\.[0-9]++){3}", _is_ip_address),
    "card": (r"[0-9](?:[ -]?[0-9])++", _is_card),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", _is_phone),
}
VALIDATED_KINDS = tuple(_PATTERNS)


def find_validated_spans(text: str) -> list[Span]:
    """Return the leftmost non-overlapping matches of each PII kind that pass validation."""
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in _PATTERNS.items()
        if kind != "email" or "@" in text
        for match in regex.finditer(pattern, text)
        if is_valid(match[0])
    ]
