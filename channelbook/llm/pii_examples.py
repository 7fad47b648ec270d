"""Labelled training sentences for the PII model, generated from templates. All values are synthetic.

In a template, ``<...>`` marks the entity and ``{name}`` is a placeholder that `_fill_template` replaces with a random
value. ``{9:3}`` or ``{x:16-40}`` expands to that many characters from an alphabet in `_ALPHABETS`, and ``{a|b}`` picks
one of the alternatives.
"""

from __future__ import annotations

import random
import re
import string

from channelbook.llm.pii_rules import Span, luhn_sum

_ALPHABETS = {
    "9": string.digits,
    "1": "123456789",
    "x": "0123456789abcdef",
    "A": string.ascii_uppercase,
    "K": string.ascii_uppercase + "234567",
    "z": string.ascii_letters + string.digits,
}

_MONTH = "{January|February|March|April|May|June|July|August|September|October|November|December}"
_BIRTH_DATE_CUE = "{born|born on|Born|DOB:|date of birth:|birthday|geboren am}"
_SECRET_CUE = (
    "{password|Password|passwd|pwd|token|secret|api_key|apikey|access_token|API_KEY}"
)
_TITLE = "{Mr.|Mrs.|Ms.|Dr.|Prof.|Mr|Mrs|Dr|Herr|Frau|Mme|Monsieur|Madame|Sr.|Sra.}"

ENTITY_TEMPLATES = {
    "email": (
        "<{word}.{9:2}@{word}{9:0-1}.example.{com|org|net}>",
        "<{word}{|_|+|.}{word}@example.{com|org}>",
        "<{word} [at] {word} [dot] {com|org|net}>",
        "<{word}(at){word}.{com|org|net}>",
    ),
    "ip": (
        "<{byte}.{byte}.{byte}.{byte}>",
        "<2001:db8:{x:1-4}:{x:1-4}:{x:4}:{x:4}:{x:1-4}:{x:4}>",
        "<fe80::{x:4}:{x:1-4}>",
    ),
    "card": (
        "<{card}>",
        "{card|Visa|card number:} <{card}>",
        "{9:5-11} <{card}>",
        "<{card}> {9:5-11}",
    ),
    "phone": (
        "<+1 ({9:3}) {9:3}-{9:4}>",
        "<+{1:1-2} {9:2-3} {9:3-4} {9:4}>",
        "<({9:3}) {9:3}-{9:4}>",
        "<{9:3}-{9:3}-{9:4}>",
        "{call|Call|phone:|Tel.|tel:|fax|mobile} <{9:3}{ |.}{9:3}{ |.}{9:4}>",
        "{call|Phone:|Tel.|Telefon|mobile:} <0{9:2-4} {9:6-7}>",
    ),
    "national_id": (
        "<{9:3}-{9:2}-{9:4}>",
        "{SSN|SSN:|ssn is} <{9:3}-{9:2}-{9:4}>",
        "{SSN|passport|Passport:} <{A:0-1}{9:9}>",
    ),
    "bank_account": (
        "{IBAN |IBAN: |}<{DE|ES|AT}{9:18-22}>",
        "{IBAN |}<{DE|ES}{9:2} {9:4} {9:4} {9:4} {9:4} {9:2-4}>",
    ),
    "secret": (
        "<AKIA{K:16}>",
        "<{ghp_|sk-|xoxb-|sk_live_}{z:24-40}>",
        _SECRET_CUE + "{=|: | = }<{x:12-40}>",
        _SECRET_CUE + "{=|: | = | is }<{z:4-12}{9:1}{z:2-8}>",
        _SECRET_CUE + '{=|: | = }"<{x:16-48}>"',
        "Bearer <{z:24-48}>",
    ),
    "name": (
        _TITLE + " <{Word}>",
        _TITLE + " <{Word} {Word}>",
        "{My name is|my name is|Name:} <{Word} {Word}>",
    ),
    "address": (
        "<{1:1}{9:0-3} {Word} {Street|Avenue|Road|Lane|Drive|Boulevard}>",
        "{lives at|Address:|ship to} <{1:1}{9:0-3} {Word} {Word} {Street|Avenue|Road}>",
    ),
    "birth_date": (
        _BIRTH_DATE_CUE + " <{year}-{9:2}-{9:2}>",
        _BIRTH_DATE_CUE + " <{9:1-2}{/|.}{9:1-2}{/|.}{year}>",
        _BIRTH_DATE_CUE + " <" + _MONTH + " {1:1-2}, {year}>",
        _BIRTH_DATE_CUE + " <{1:1-2} " + _MONTH + " {year}>",
    ),
}

# Hard negatives: numbers, codes and cue words that are not PII.
NEGATIVE_TEMPLATES = (
    "{version|Version|v|release|section|{Word},} {9:1-2}{|.0|.1|.2.3}",
    "{A:2-4} {A:2}-{A:2} {1:1}.{9:1}",
    "{in|since|Copyright|(c)} {year}{|-2024} {Word}",
    "{on|updated|posted|until} {year}-{9:2}-{9:2}",
    "{on|from|published} " + _MONTH + " {1:1-2}, {year}",
    "{on|due} {9:1-2}/{9:1-2}/{year}",
    "{at|until} {9:1-2}:{9:2}{|:00}",
    "{$|€|}{1:1-3}{,|.}{9:2-3}{|%| million}",
    "{9:1-11}",
    "{1:1}{9:0-3} {Word} {Word}",
    "{9:1-4} {9:1-4} {9:1-3}",
    "{pages|pp.|score} {9:1-3}-{9:1-4}",
    "{order|invoice|ticket|item|No.} {#|}{9:4-11}",
    "{order |tracking |}{not_card}",
    "{build |}{byte}.{3|4|9}{9:2}.{byte}.{byte}",
    "ISBN 978-{9:1}-{9:3}-{9:5}-{9:1}",
    "{commit |sha256: |checksum |md5 |id=|}{x:7-40}",
    "{A:4-24}{|!!}",
    "{word}{9:1-3}",
    "{word}={word}",
    "{the|a|your} {password|token|secret|phone|passport|name|call|birthday} {is |}{word}",
    "{born|call|Bearer} {in |}{word}",
    "@{word}",
)


def generate_labelled_examples(
    count: int, seed: int = 0
) -> list[tuple[str, list[Span]]]:
    """Generate short texts and their entity spans. Each has one or two filled templates surrounded by random filler."""
    rng = random.Random(seed)
    entity_templates = [
        (kind, template)
        for kind, templates in ENTITY_TEMPLATES.items()
        for template in templates
    ]
    templates = entity_templates + [("", template) for template in NEGATIVE_TEMPLATES]
    examples = []
    for _ in range(count):
        text, spans = _random_filler(rng), []
        for kind, template in rng.choices(templates, k=rng.choice((1, 1, 2))):
            prefix, entity, suffix = (
                *re.split("[<>]", _fill_template(template, rng)),
                "",
                "",
            )[:3]
            if entity:
                spans.append((len(text + prefix), len(text + prefix + entity), kind))
            # Never follow a name with just a space: the boundary is ambiguous if the next word is capitalized.
            separator = rng.choice(
                (
                    ". ",
                    ", ",
                    "\n",
                    f" {_random_word(rng)} ",
                    *[" "] * 3 * (kind != "name"),
                )
            )
            text += prefix + entity + suffix + separator + _random_filler(rng)
        examples.append((text.rstrip(" "), spans))
    return examples


def _fill_template(template: str, rng: random.Random) -> str:
    def expand_placeholder(match: re.Match) -> str:
        spec = match[1]
        if "|" in spec:
            return rng.choice(spec.split("|"))
        if ":" in spec:
            bounds = [int(bound) for bound in spec[2:].split("-")]
            return "".join(
                rng.choices(_ALPHABETS[spec[0]], k=rng.randint(bounds[0], bounds[-1]))
            )
        if spec in ("word", "Word"):
            return (
                _random_word(rng) if spec == "word" else _random_word(rng).capitalize()
            )
        if spec in ("card", "not_card"):
            return _random_card_number(rng, valid=spec == "card")
        return str(rng.randint(*{"byte": (0, 255), "year": (1930, 2030)}[spec]))

    while "{" in template:
        template = re.sub(r"\{([^{}]*)\}", expand_placeholder, template)
    return template


def _random_card_number(rng: random.Random, valid: bool) -> str:
    payload = rng.choice("3456") + "".join(rng.choices(string.digits, k=14))
    digits = payload + str((int(not valid) - luhn_sum(payload + "0")) % 10)
    return rng.choice(("", "", " ", "-")).join(
        digits[i : i + 4] for i in range(0, 16, 4)
    )


def _random_word(rng: random.Random) -> str:
    n_syllables = rng.choice((1, 1, 2, 2, 3, 3, 4, 6, 9))
    return "".join(
        rng.choice("bcdfghklmnprstvw") + rng.choice("aaeeiioouéü")
        for _ in range(n_syllables)
    )


def _random_filler(rng: random.Random) -> str:
    words = [_random_word(rng) for _ in range(rng.randint(0, 3))]
    case_fns = rng.choices(
        (str.lower, str.capitalize, str.upper), (14, 5, 1), k=len(words)
    )
    separators = rng.choices(
        (" ", ", ", ". ", ".\n", " | ", "## "), (24, 3, 3, 2, 1, 1), k=len(words)
    )
    return "".join(
        case_fn(word) + sep
        for word, case_fn, sep in zip(words, case_fns, separators, strict=True)
    )
