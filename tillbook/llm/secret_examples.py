"""Synthetic training texts, with and without secrets, covering formats that the regexes miss.

All values are randomly generated. None is, or ever was, a real credential.
"""

import string
from collections.abc import Iterator
from random import Random

LETTERS_AND_DIGITS = string.ascii_letters + string.digits
BASE64 = LETTERS_AND_DIGITS + "+/"
URL_SAFE = LETTERS_AND_DIGITS + "_-"
HEX = string.digits + "abcdef"
WORD_SUFFIXES = ("", "", ",", ".")

# Templates for values that are recognizable as secrets only from their context.
PASSWORD_TEMPLATES = (
    'password = "{}"',
    "pwd={}",
    "db_pwd: {}",
    "passphrase: '{}'",
    '"credentials": "{}",',
    "PRIVATE_KEY={}",
    "access_key='{}'",
    "the password is {}",
    "postgres://admin:{}@db.example.com/shop",
)
# Templates for values that are recognizable as secrets from their format.
KEY_TEMPLATES = (
    *PASSWORD_TEMPLATES,
    "{}",
    "{}",
    "{},",
    "({})",
    '"{}"',
    "key {}.",
    "Authorization: Bearer {}",
    "Authorization: Basic {}",
    "https://api.example.com/v1/items?sig={}&page=2",
)
# Placeholders: `#` is a digit, `~` is a word and `^` is a capitalized word.
NON_SECRET_TEMPLATES = (
    "~.##@mail#.example.com",
    "###.##.###.##",
    "+1 (###) 555-####",
    "################",
    "####-##-##T##:##:##Z",
    "version #.##.#",
    "timeout = ###",
    '~ = "~"',
    "~: ~",
    '"~": "~",',
    "~=~#",
    "https://www.example.com/~/~-~/####",
    "/usr/lib/~#/~_~/~.py",
    "/~/~/~/~#/~",
    "~^^^(~_~_~)",
    "^^^#",
    "~~~~",
    "~-~-~-####",
    "the password is ~",
    "a secret ~",
    "token ~ key ~",
    "basic ~",
    "~*** ~!! | ~###",
)


def generate_synthetic_texts(
    count: int, seed: int
) -> Iterator[tuple[str, list[tuple[int, int]]]]:
    """Yield ASCII texts, each with the (start, end) span of its secret, if any."""
    rng = Random(seed)
    for _ in range(count):
        prefix = _random_prose(rng)
        suffix = _random_prose(rng)
        draw = rng.random()
        if draw < 0.45:
            yield f"{prefix} {_random_non_secret(rng)} {suffix}", []
            continue
        if draw < 0.6:
            template = rng.choice(PASSWORD_TEMPLATES)
            secret = _random_password(rng)
        elif draw < 0.95:
            template = rng.choice(KEY_TEMPLATES)
            secret = _random_key(rng)
        else:
            template = "-----BEGIN PRIVATE KEY-----\n{}\n-----END PRIVATE KEY-----"
            secret = "\n".join(
                _random_string(rng, BASE64, 64, 64) for _ in range(rng.randint(2, 6))
            )
        start = len(prefix) + 1 + template.index("{}")
        yield f"{prefix} {template.format(secret)} {suffix}", [
            (start, start + len(secret))
        ]


def _random_string(rng: Random, alphabet: str, min_length: int, max_length: int) -> str:
    return "".join(rng.choices(alphabet, k=rng.randint(min_length, max_length)))


def _random_word(rng: Random) -> str:
    return _random_string(rng, string.ascii_lowercase, 2, 9)


def _random_prose(rng: Random) -> str:
    parts = (
        (
            _random_non_secret(rng)
            if rng.random() < 0.1
            else _random_word(rng) + rng.choice(WORD_SUFFIXES)
        )
        for _ in range(rng.choice((0, 1, 4, 12, 40)))
    )
    return rng.choice((str.capitalize, str.capitalize, str.title, str.upper))(
        " ".join(parts)
    )


def _random_non_secret(rng: Random) -> str:
    generators = {
        "#": lambda: rng.choice(string.digits),
        "~": lambda: _random_word(rng),
        "^": lambda: _random_word(rng).title(),
    }
    return "".join(
        generators[char]() if char in generators else char
        for char in rng.choice(NON_SECRET_TEMPLATES)
    )


def _random_password(rng: Random) -> str:
    letters = rng.choice((str.lower, str.title, str))(
        _random_string(rng, string.ascii_letters, 5, 9)
    )
    return (
        letters
        + _random_string(rng, string.digits, 1, 4)
        + rng.choice(("", "", _random_word(rng)))
    )


def _random_key(rng: Random) -> str:
    candidates = (
        _random_string(rng, HEX, 24, 64),
        _random_string(rng, HEX, 24, 64).upper(),
        _random_string(rng, LETTERS_AND_DIGITS, 20, 48),
        _random_string(rng, LETTERS_AND_DIGITS, 20, 32).upper(),
        _random_string(rng, BASE64, 24, 64) + rng.choice(("", "", "==")),
        _random_word(rng)[:4]
        + rng.choice("_-")
        + _random_string(rng, URL_SAFE, 24, 48),
        ".".join(_random_string(rng, URL_SAFE, 24, 60) for _ in range(3)),
    )
    return rng.choice(candidates)
