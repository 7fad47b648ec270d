"""Rule-based PII detection for email addresses, IP addresses, card numbers and phone numbers.

Each rule finds the leftmost non-overlapping regex matches and drops those that fail validation. All searches run in
linear time, even on long runs of letters or digits.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterator

# (start, end, kind), end exclusive.
Span = tuple[int, int, str]

RULE_KINDS = ("email", "ip", "card", "phone")

_MAILBOX_CHARACTERS = string.ascii_letters + string.digits + "._%+-"
_MAIL_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"[0-9](?<![0-9][0-9])[0-9]*(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")


def find_rule_spans(text: str) -> list[Span]:
    spans = list(_find_emails(text))
    for kind, pattern, is_valid in (
        ("ip", _IP, _is_ip),
        ("card", _CARD, _is_card),
        ("phone", _PHONE, _is_phone),
    ):
        spans += [
            (*match.span(), kind)
            for match in pattern.finditer(text)
            if is_valid(match[0])
        ]
    return spans


def rule_kind(text: str) -> str | None:
    """Return the kind of rule that matches all of ``text``, or None. Surrounding context is not considered."""
    return next(
        (
            kind
            for start, end, kind in find_rule_spans(text)
            if end - start == len(text)
        ),
        None,
    )


def luhn_sum(digits: str) -> int:
    """Return the Luhn checksum, which is 0 for a valid card number."""
    return (
        sum(map(int, digits[-1::-2]))
        + sum(sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    ) % 10


def _find_emails(text: str) -> Iterator[Span]:
    """Match each domain, then scan backward over the local part without overlapping the previous address."""
    min_start = 0
    for domain in _MAIL_DOMAIN.finditer(text):
        start = min_start + len(
            text[min_start : domain.start()].rstrip(_MAILBOX_CHARACTERS)
        )
        if start < domain.start():
            yield start, domain.end(), "email"
        min_start = domain.end() if start < domain.start() else domain.start()


def _digits(match: str) -> str:
    return "".join(filter(str.isdigit, match))


def _is_ip(match: str) -> bool:
    octets = [octet.lstrip("0") for octet in match.split(".")]
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_card(match: str) -> bool:
    digits = _digits(match)
    return 12 <= len(digits) <= 19 and luhn_sum(digits) == 0


def _is_phone(match: str) -> bool:
    return 9 <= len(_digits(match)) <= 15
