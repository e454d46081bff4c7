"""Synthetic training sentences for the default span classifier, used in place of annotated text.

All names and numbers are randomly generated; none come from real people.
"""

import random
import string
from collections.abc import Iterator

# Placeholders: # is a digit, N a digit from 2 to 9, H a hex digit, O an octet, Y a year, M a month
# or day and W a word. Each kind maps to its templates and the cue phrases that may precede them.
_PII_TEMPLATES = {
    "email": (
        [
            "W [at] W [dot] com",
            "W.W(at)W.org",
            "W at W dot net",
            "W @ W.com",
            "W##[at]W.W.de",
        ],
        ["e-mail", "write to", "contact:", "you can reach me:"],
    ),
    "ip": (
        [
            "O.O.O.O",
            "O[.]O[.]O[.]O",
            "2HHH:HHH::HHH:H",
            "2HHH:HHHH:HH:HHHH:H:HHHH:HHH:HHHH",
        ],
        ["IP", "client", "login from", "host:"],
    ),
    "card": (
        [
            "N###############",
            "N### #### #### ####",
            "N###.####.####.####",
            "3### ###### #####",
        ],
        ["card number", "Visa", "Karte", "tarjeta:"],
    ),
    "phone": (
        [
            "(N##) N##-####",
            "N##-N##-####",
            "N##.N##.####",
            "0N ## ## ## ##",
            "0N## #######",
        ]
        + ["+N# N## ### ####", "+1 (###) ###-####", "(N#) 9####-####", "0N#/#######"],
        ["phone", "Tel.", "call me on", "mobile:", "fax", "téléphone"],
    ),
    "national_id": (
        ["###-##-####", "###.###.###-##"],
        ["SSN", "CPF", "tax number", "passport"],
    ),
    "iban": (
        [
            "DE00##################",
            "ES00 #### #### #### #### ####",
            "BE00 #### #### ####",
        ],
        ["IBAN", "account", "transfer to"],
    ),
}

# Templates that count as PII only when preceded by a cue phrase for their kind.
_CONTEXTUAL_PII_TEMPLATES = {
    "email": ["W at W.com"],
    "card": ["#### #### #### ####"],
    "phone": ["N#########", "N##-####", "N## ### ###"],
    "national_id": ["#########", "###########"],
}

_NON_PII_TEMPLATES = (
    [
        "Y-M-M",
        "M.M.Y",
        "M/M/Y",
        "Y-Y",
        "M:M:M",
        "Y-M-M M",
        "N.###.###",
        "N## ### ###",
        "N#####.##",
    ]
    + [
        "N.########",
        "978-#-####-####-#",
        "N###-N###",
        "N# N# N# N#",
        "N.N.N##.N##",
        "W at W.org",
    ]
    + ["#" * length for length in range(7, 20)]
    + [
        "################",
        "#### #### #### ####",
        "AB## #### ####",
        "XK##########",
        "## ## ###",
    ]
)
_CONTEXTUAL_NON_PII_TEMPLATES = ["N##-N##-####", "###-##-####", "0N## #######"]
_NON_PII_CUES = [
    "order",
    "invoice no.",
    "ISBN",
    "serial",
    "tracking number",
    "total:",
    "version",
]
_UNITS = ["EUR", "km", "bytes", "people"]


def generate_examples(count: int = 6000) -> Iterator[dict]:
    """Yield deterministic rows of `text` and `spans`, about half of which contain one PII span."""
    rng = random.Random(0)
    for _ in range(count):
        kind = rng.choice(list(_PII_TEMPLATES))
        has_cue = rng.random() < 0.5
        unit = ""
        if rng.random() < 0.5:
            templates, cues = _PII_TEMPLATES[kind]
            contextual_templates = (
                _CONTEXTUAL_PII_TEMPLATES.get(kind, []) if has_cue else []
            )
            template = rng.choice(templates + contextual_templates)
            value = _fill_template(template, rng)
            value = (
                value
                if template in contextual_templates
                else _with_check_digits(kind, value)
            )
        else:
            kind, cues = None, _NON_PII_CUES
            value = _fill_template(
                rng.choice(
                    _NON_PII_TEMPLATES + _CONTEXTUAL_NON_PII_TEMPLATES * has_cue
                ),
                rng,
            )
            unit = f" {rng.choice(_UNITS)}" if rng.random() < 0.1 else ""
        prefix = _fill_template("W W ", rng) + (
            f"{rng.choice(cues)} " if has_cue else ""
        )
        span = {"kind": kind, "start": len(prefix), "end": len(prefix + value)}
        suffix = unit + _fill_template(rng.choice([" W W.", ". W W", ", W"]), rng)
        yield {"text": prefix + value + suffix, "spans": [span] if kind else []}


def _fill_template(template: str, rng: random.Random) -> str:
    samplers = {
        "#": lambda: rng.randrange(10),
        "N": lambda: rng.randrange(2, 10),
        "H": lambda: f"{rng.randrange(16):x}",
        "O": lambda: rng.randrange(256),
        "Y": lambda: rng.randrange(1950, 2040),
        "M": lambda: f"{rng.randrange(1, 13):02d}",
        "W": lambda: "".join(
            rng.choices(string.ascii_lowercase, k=rng.randrange(3, 9))
        ),
    }
    return "".join(
        str(samplers[char]()) if char in samplers else char for char in template
    )


def _with_check_digits(kind: str, value: str) -> str:
    if kind == "card":
        digits = [int(char) for char in reversed(value[:-1]) if char.isdigit()]
        total = sum(
            sum(divmod(digit * (2 - i % 2), 10)) for i, digit in enumerate(digits)
        )
        return f"{value[:-1]}{-total % 10}"
    if kind == "iban":
        number = "".join(
            str(int(char, 36)) for char in value[4:].replace(" ", "") + value[:4]
        )
        return f"{value[:2]}{98 - int(number) % 97:02d}{value[4:]}"
    return value
