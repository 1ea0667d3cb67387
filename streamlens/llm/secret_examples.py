"""Synthetic credentials and hard negatives for training the tagger on secrets that no pattern covers."""

import string
import uuid
from random import Random

_ALPHANUMERIC = string.ascii_letters + string.digits

# Prefix, alphabet, and minimum and maximum length of the random part.
_KEY_FORMS = (
    ("", _ALPHANUMERIC, 20, 48),
    ("", _ALPHANUMERIC + "+/", 32, 64),
    ("", _ALPHANUMERIC + "_-", 24, 64),
    ("", "0123456789abcdef", 32, 64),
    ("AIza", _ALPHANUMERIC + "_-", 35, 35),
    ("ghp_", _ALPHANUMERIC, 36, 36),
    ("glpat-", _ALPHANUMERIC, 20, 20),
    ("sk-", _ALPHANUMERIC, 32, 48),
    ("sk_live_", _ALPHANUMERIC, 24, 32),
    ("xoxb-", _ALPHANUMERIC + "-", 30, 50),
)
_KEY_CONTEXTS = (
    "{}",
    "{}",
    "Authorization: Bearer {}",
    "key {}",
    'auth = "{}"',
    "ACCESS_KEY={}",
    "the token is {}.",
)
_PASSWORD_CONTEXTS = (
    "the password is {}",
    "password {}",
    "pwd={}",
    "passphrase: {}",
    'pass = "{}"',
    "secret {}.",
)
_NEGATIVE_CONTEXTS = (
    "{}",
    "{}",
    "id={}",
    "see {}.",
    'name = "{}"',
    "version: {}",
    "order {}",
)
_NEGATIVE_PHRASES = (
    "the password is required",
    "a secret agreement",
    "key considerations",
    "token = None",
    "Authorization: pending",
    "getElementsByTagName",
    "XMLHttpRequest",
    "MAX_RETRY_COUNT",
    "x86_64-linux-gnu",
    "base64Encode",
    "SHA256withRSA",
    "Windows10",
    "Donaudampfschifffahrtsgesellschaft",
)


def generate_synthetic_secret(rng: Random) -> tuple[str, str, str]:
    """Generate a synthetic credential as (left context, secret, right context)."""
    if rng.random() < 0.25:
        context = rng.choice(_PASSWORD_CONTEXTS)
        secret = _random_string(rng, _ALPHANUMERIC + string.digits, 9, 18)
    else:
        prefix, alphabet, min_length, max_length = rng.choice(_KEY_FORMS)
        context = rng.choice(_KEY_CONTEXTS)
        secret = prefix + _random_string(rng, alphabet, min_length, max_length)
    before, after = context.split("{}")
    return before, secret, after


def generate_hard_negative(rng: Random) -> str:
    """Generate a non-secret string that resembles a credential in its digits, length or keywords."""
    word = _random_string(rng, string.ascii_lowercase, 3, 10)
    number = rng.randrange(10 ** rng.randint(1, 9))
    values = (
        str(uuid.UUID(int=rng.getrandbits(128))),
        f"https://www.{word}.example.org/{word[::-1]}/{number}.html?page=2",
        f"{word}.{word[::-1]}{number % 1000}@example.com",
        ".".join(str(rng.randrange(256)) for _ in range(rng.randint(3, 4))),
        f"20{number % 30:02}-0{number % 9 + 1}-1{number % 10}T08:{number % 60:02}:00Z",
        f"+1-555-{number % 1000:03}-{number % 9973:04}",
        f"{word.capitalize()}_{word[::-1]}_v{number % 20}.tar.gz",
    )
    if rng.random() < 0.3:
        return rng.choice(_NEGATIVE_PHRASES)
    return rng.choice(_NEGATIVE_CONTEXTS).format(rng.choice(values))


def _random_string(rng: Random, alphabet: str, min_length: int, max_length: int) -> str:
    return "".join(rng.choices(alphabet, k=rng.randint(min_length, max_length)))
