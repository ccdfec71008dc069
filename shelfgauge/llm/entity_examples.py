"""Synthetic labelled passages for the PII model, generated from each entity type's public formats.

Corpora rarely include entity annotations, and real PII should not be used as training data, so all
values are random. Dates, prices, versions and other hard negatives are mixed in without labels.
"""

import string
from random import Random

from shelfgauge.llm.semi_crf import Span, passes_luhn

# Format placeholders: # is a digit, % a digit from 2 to 9, & a lowercase word, ^ a capitalised
# word, ! an uppercase letter, * a hexadecimal group and ~ an integer from 0 to 255.
ENTITY_FORMATS = {
    "email": [
        *(
            "&@&.&",
            "&.&@&.&",
            "&.##@&#.&.&",
            "&##@&.&",
            "&_&@&-&.&",
            "&+&@&.&.&",
            "^.^@&.&",
        ),
        *(
            "&[at]&[dot]&",
            "&(at)&.&",
            "& [at] & [dot] &",
            "&.& (at) & (dot) &",
            "&.& [at] &.&",
        ),
    ],
    "ip": ["~.~.~.~", "~.~.~.~", "~.~.~.~", "*:*:*:*:*:*:*:*", "*:*::*:*:*"],
    "phone": [
        *("+# (%##) %##-####", "+## ## #### ####", "+### ### ######", "+###########"),
        *(
            "+#-%##-%##-####",
            "(%##) %##-####",
            "(%##)%##-####",
            "%##-%##-####",
            "%##.%##.####",
        ),
        *(
            "1-%##-%##-####",
            "%## %## ####",
            "0### ### ###",
            "0# ## ## ## ##",
            "0## #### ####",
        ),
    ],
    "ssn": ["###-##-####"],
    "iban": ["!!## #### #### #### #### ##", "!!## !!!! #### #### #### ##"],
    "name": ["^ ^", "^ ^", "^ !. ^", "^ ^-^"],
    "address": [
        f"{number} {name} {street_type}"
        for number in ("%", "%#", "%##", "%###")
        for name in ("^", "^ ^")
        for street_type in ("Street", "Road", "Avenue", "Lane", "Drive", "Boulevard")
    ],
}

CONTEXT_PREFIXES = {
    "email": ["", "", "email: ", "write to ", "mailto:", "<"],
    "ip": ["", "", "from ", "IP: ", "host="],
    "phone": ["", "", "", "call ", "Tel: ", "phone ", "Fax: "],
    "ssn": ["", "SSN ", "SSN: "],
    "iban": ["", "IBAN ", "IBAN: ", "account "],
    "name": [
        "Mr. ",
        "Mrs. ",
        "Ms. ",
        "Dr. ",
        "Prof. ",
        "Mr ",
        "Dr ",
        "my name is ",
        "Name: ",
    ],
    "address": ["", "at ", "Address: "],
    "card": ["", "", "card ", "Visa: "],
}

SECRET_NAMES = [
    "password",
    "passwd",
    "pwd",
    "secret",
    "token",
    "api_key",
    "apikey",
    "access_key",
]
ASSIGNMENTS = [
    ("=", ""),
    (" = ", ""),
    (": ", ""),
    ('="', '"'),
    (' = "', '"'),
    (": '", "'"),
]
KEY_PREFIXES = ["ghp_", "sk-", "sk_live_", "xoxb-"]

HARD_NEGATIVE_FORMATS = [
    *(
        "#",
        "##",
        "###",
        "####",
        "#####",
        "########",
        "19##",
        "20##",
        "#.#",
        "##.##",
        "#,###",
    ),
    *(
        "$##.##",
        "#,###,###.##",
        "##:##",
        "##:##:##",
        "20##-0#-##",
        "##/##/20##",
        "##.##.20##",
    ),
    *(
        "v#.#.#",
        "#.##.#",
        "version #.",
        "Version #.#",
        "!! !!-!! #.#.",
        "^ ^, version #.",
        "^ #",
    ),
    *(
        "19##-20##",
        "pp. ###-###",
        "ISBN 978-#-###-#####-#",
        "[##]",
        "(20##)",
        "#th",
        "## &",
        "&#",
    ),
    *(
        "!##",
        "!!-####",
        "&=#",
        "& = &",
        "&: &",
        "commit **",
        "9##.~.~.9##",
        "#.#.#.#.#",
        "@&",
    ),
    *(
        "Copyright 20## ^ ^",
        "(c) 20## ^",
        "## ^ 20##",
        "^ ##, 20##",
        "^ ^",
        "^ ^ ^",
        "## ^ ^",
    ),
    *(
        "the password &",
        "a secret &",
        "token &",
        "password, &",
        "secret. ^",
        "the name is &",
    ),
    *(
        "http://&.&/&/####",
        "&.&",
        "# # #",
        "## ## ##",
        "### ###",
        "#### ####",
        "!!!! !!!",
    ),
]

FUNCTION_WORDS = [
    "the",
    "of",
    "and",
    "to",
    "a",
    "in",
    "is",
    "at",
    "for",
    "de",
    "la",
    "der",
    "en",
]


def generate_synthetic_examples(
    count: int, seed: int = 0
) -> list[tuple[str, list[Span]]]:
    """Generate `count` short passages with up to two entities each, deterministically per seed."""
    generator = _ExampleGenerator(seed)
    return [generator.passage() for _ in range(count)]


class _ExampleGenerator(Random):
    def passage(self) -> tuple[str, list[Span]]:
        text, spans = self._filler(self.randint(0, 3)), []
        for _ in range(2):
            kind = self.choice(
                [*CONTEXT_PREFIXES, "phone", "email", "secret", "secret", *[None] * 12]
            )
            prefix, value, suffix = self._mention(kind)
            if kind:
                spans.append(Span(kind, len(text + prefix), len(text + prefix + value)))
            text += (
                prefix
                + value
                + suffix
                + self._pause()
                + self._filler(self.randint(0, 2))
            )
        return text, spans

    def _mention(self, kind: str | None) -> tuple[str, str, str]:
        if kind == "secret":
            return self._secret()
        if kind == "card":
            return self.choice(CONTEXT_PREFIXES[kind]), self._card(valid=True), ""
        if kind:
            return (
                self.choice(CONTEXT_PREFIXES[kind]),
                self._fill(self.choice(ENTITY_FORMATS[kind])),
                "",
            )
        if self.random() < 0.08:
            return "", self._card(valid=False), ""
        return "", self._fill(self.choice(HARD_NEGATIVE_FORMATS)), ""

    def _secret(self) -> tuple[str, str, str]:
        alphanumeric = string.ascii_letters + string.digits
        style_draw = self.random()
        if style_draw < 0.2:
            return "", "AKIA" + self._run(string.ascii_uppercase + "234567", 16, 16), ""
        if style_draw < 0.35:
            return "", self.choice(KEY_PREFIXES) + self._run(alphanumeric, 24, 40), ""
        if style_draw < 0.42:
            return "Bearer ", self._run(alphanumeric, 24, 40), ""
        separator, closing_quote = self.choice(ASSIGNMENTS)
        value = self._run(self.choice([alphanumeric, "0123456789abcdef"]), 8, 44)
        return self.choice(SECRET_NAMES) + separator, value, closing_quote

    def _card(self, valid: bool) -> str:
        payload = self.choice("345") + self._run(string.digits, 14, 14)
        digits = payload + self.choice(
            [d for d in string.digits if passes_luhn(payload + d) == valid]
        )
        return self.choice(["", " ", "-", "."]).join(
            digits[i : i + 4] for i in range(0, 16, 4)
        )

    def _fill(self, template: str) -> str:
        generators = {
            "#": lambda: self.choice(string.digits),
            "%": lambda: self.choice(string.digits[2:]),
            "&": self._word,
            "^": lambda: self._word().title(),
            "!": lambda: self.choice(string.ascii_uppercase),
            "*": lambda: self._run("0123456789abcdef", 4, 4),
            "~": lambda: str(self.randrange(self.choice([10, 256, 256]))),
        }
        return "".join(
            generators[char]() if char in generators else char for char in template
        )

    def _filler(self, n_words: int) -> str:
        words = (
            self.choice([self._word(), self.choice(FUNCTION_WORDS)])
            for _ in range(n_words)
        )
        case_fns = self.choices(
            [str.lower, str.title, str.upper], [16, 3, 1], k=n_words
        )
        return "".join(
            case_fn(word) + self._pause() for case_fn, word in zip(case_fns, words)
        )

    def _pause(self) -> str:
        return self.choices(
            [" ", ", ", ". ", ".\n", "! ", "; ", ") "], [30, 4, 4, 2, 1, 1, 1]
        )[0]

    def _word(self) -> str:
        return self._run(string.ascii_lowercase, 2, 12)

    def _run(self, alphabet: str, min_length: int, max_length: int) -> str:
        return "".join(self.choices(alphabet, k=self.randint(min_length, max_length)))
