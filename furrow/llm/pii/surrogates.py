"""Generate synthetic PII training examples by inserting surrogate values into unlabelled passages.

All values are randomly generated. Surnames and street names are sampled from the passage so that
the model learns shape and context instead of memorising names. Hard negatives, which only resemble
PII, teach it to avoid false positives.
"""

from __future__ import annotations

import random
import re
import string
from collections.abc import Callable, Sequence

from furrow.llm.pii.patterns import find_validated_spans, extract_digits, luhn_remainder
from furrow.llm.pii.segments import GIVEN_NAMES, MONTHS, STREET_WORDS, TITLES
from furrow.llm.spans import Span

# <kind:value> is a placeholder for an entity of that kind; <:value> is a hard negative.
_PHRASE_TEMPLATES = (
    *(
        "<email:email>",
        "write to <email:email>",
        "<email:veiled>",
        "mail <email:veiled>",
    ),
    *("<ip:ip>", "from host <ip:ip>", "<card:card>", "paid with <card:card>"),
    *(
        "<phone:phone>",
        "call <phone:local>",
        "Tel: <phone:local>",
        "phone <phone:local>",
    ),
    *(
        "<name:person>",
        "signed by <name:person>",
        "my name is <name:pair>",
        "Name: <name:pair>",
    ),
    *("<:title>. <name:word>", "<:title> <name:pair>", "<:title>. <name:person>"),
    *("<address:street>", "lives at <address:street>", "Address: <address:street>"),
    *(
        "born on <birth_date:date>",
        "born <birth_date:date>",
        "date of birth: <birth_date:date>",
    ),
    *("<national_id:social>", "SSN <national_id:social>"),
    *(
        "<:date>",
        "released on <:date>",
        "Updated: <:date>",
        "<:pair>",
        "<:pair> <:word>",
    ),
    *(
        "in <:pair>",
        "this is <:pair>",
        "<:number>",
        "order <:number>",
        "<:number> <:pair>",
    ),
    *(
        "<:numbers>",
        "<:numbers> <:numbers>",
        "Version <:version>",
        "<:code>",
        "<:wrong_card>",
    ),
)
_CODE_ALPHABETS = (string.hexdigits[:16], string.ascii_uppercase + "234567")
_FIELD = re.compile(r"<(\w*):(\w+)>")
_PASSAGE_WORDS = 12


def generate_annotated_passage(
    words: Sequence[str], rng: random.Random
) -> tuple[str, list[Span]]:
    """Insert a synthetic phrase into a random slice of `words`; return the text and its spans."""
    start = rng.randrange(max(len(words) - _PASSAGE_WORDS, 0) + 1)
    passage = words[start : start + _PASSAGE_WORDS]
    generators = _make_value_generators(passage, rng)
    insert_at = rng.randint(0, len(passage))
    template = rng.choice(_PHRASE_TEMPLATES) + rng.choice(("", "", ".", ","))
    text = "".join(f"{word} " for word in passage[:insert_at])
    spans = []
    cursor = 0
    for match in _FIELD.finditer(template):
        text = text + template[cursor : match.start()]
        value = generators[match[2]]()
        if match[1]:
            spans.append((match[1], len(text), len(text) + len(value)))
        text, cursor = text + value, match.end()
    text = " ".join([text + template[cursor:], *passage[insert_at:]])
    return text, spans + find_validated_spans(text)


def _make_value_generators(
    passage: Sequence[str], rng: random.Random
) -> dict[str, Callable[[], str]]:
    stems = [word.lower() for word in passage if word.isalpha() and len(word) > 2] or [
        "miller"
    ]

    def fill_digits(*templates: str) -> str:
        return re.sub("#", lambda _: str(rng.randrange(10)), rng.choice(templates))

    def random_word() -> str:
        return rng.choice(stems).capitalize()

    def random_email(at: str, dot: str) -> str:
        user = rng.choice(stems) + fill_digits("", "##", ".##", f".{rng.choice(stems)}")
        return f"{user}{at}{rng.choice(stems)}{dot}{rng.choice(('com', 'org', 'net', 'de'))}"

    def random_card(check_digit_offset: int) -> str:
        prefix = fill_digits("4### #### #### ###", "5###-####-####-###", "4" + "#" * 14)
        return f"{prefix}{(check_digit_offset - luhn_remainder([*extract_digits(prefix), 0])) % 10}"

    def random_address() -> str:
        return f"{fill_digits('#', '1#', '2##', '1###')} {random_word()} {rng.choice(STREET_WORDS)}"

    def random_date() -> str:
        day = rng.randint(1, 28)
        month = rng.randint(1, 12)
        year = rng.randint(1930, 2025)
        textual = (
            f"{day} {MONTHS[month - 1]} {year}",
            f"{MONTHS[month - 1]} {day}, {year}",
        )
        return rng.choice(
            (*textual, f"{year}-{month:02}-{day:02}", f"{day:02}/{month:02}/{year}")
        )

    return {
        "email": lambda: random_email("@", "."),
        "veiled": lambda: random_email(
            *rng.choice(((" [at] ", " [dot] "), (" (at) ", ".")))
        ),
        "ip": lambda: ".".join(str(rng.randrange(256)) for _ in range(4)),
        "card": lambda: random_card(0),
        "wrong_card": lambda: random_card(rng.randint(1, 9)),
        "phone": lambda: fill_digits(
            "+1 (###) ###-####", "+44 ## #### ####", "(###) ###-####"
        ),
        "local": lambda: fill_digits(
            "(###) ###-####", "###-###-####", "0## #### ####", "0### ######"
        ),
        "title": lambda: rng.choice(TITLES),
        "word": random_word,
        "pair": lambda: f"{random_word()} {random_word()}",
        "person": lambda: f"{rng.choice(GIVEN_NAMES)} {random_word()}",
        "street": random_address,
        "date": random_date,
        "social": lambda: fill_digits("###-##-####"),
        "number": lambda: fill_digits("#" * rng.randint(1, 12)),
        "numbers": lambda: " ".join(
            fill_digits("#" * rng.randint(1, 6)) for _ in range(3)
        ),
        "version": lambda: fill_digits("#.#", "#.#.#", "#.##.#"),
        "code": lambda: "".join(
            rng.choices(rng.choice(_CODE_ALPHABETS), k=rng.randint(8, 40))
        ),
    }
