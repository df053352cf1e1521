"""Keyed PII surrogates that preserve type, script, gender and format.

Each entity has an unbounded sequence of candidates, indexed by attempt and reproducible only with
the key. Early candidates closely preserve the format; later ones are drawn from increasingly large
value spaces, so every entity can get a unique surrogate regardless of the number of entities.
"""

import hmac
import ipaddress
import random
import string
import unicodedata

from stockflow.llm.personal_data import (
    GIVEN_NAMES,
    HAN_FAMILY_NAMES,
    NUMBER_KINDS,
    iban_remainder,
    luhn_remainder,
)

CLOSE_ATTEMPTS = 12

# Consonants, vowels and gendered suffixes for synthetic names, by script.
_PHONEMES_BY_SCRIPT = {
    "LATIN": ("bdfgklmnprstvz", "aeiou", {"female": "a", "male": "o"}),
    "CYRILLIC": ("бвгдзклмнпрст", "аеиоу", {"female": "ина", "male": "ин"}),
    "GREEK": ("βγδζκλμνπρτφ", "αειου", {"female": "ίδου", "male": "ίδης"}),
}
# In these scripts, a family name ending in one of these letters is treated as female.
_FEMALE_ENDINGS = {"CYRILLIC": "ая", "GREEK": "αάηήυύ"}


def generate_surrogate(key: bytes, kind: str, value: str, attempt: int) -> str:
    """Generate an entity's candidate surrogate for ``attempt``, in the same canonical form as ``value``."""
    rng = _make_keyed_rng(key, kind, value, attempt)
    expansion_level = max(0, (attempt - CLOSE_ATTEMPTS) // 4 + 1)
    if kind.endswith("_name"):
        return _name(kind.removesuffix("_name"), value, rng, expansion_level)
    if kind == "email":
        local_part, domain = value.rsplit("@", 1)
        labels, tld = domain.rsplit(".", 1)
        # Seed by domain so addresses that share a domain also share its surrogate.
        new_domain = _randomize_characters(
            labels, _make_keyed_rng(key, "domain", domain, 0)
        )
        return f"{_randomize_characters(local_part + '0' * expansion_level, rng)}@{new_domain}.{tld}"
    generators = {
        "card": _generate_card,
        "iban": _generate_iban,
        "phone": _generate_phone,
        "ssn": _generate_ssn,
        "ipv4": _generate_ipv4,
        "ipv6": _generate_ipv6,
    }
    return generators[kind](value, rng, expansion_level)


def format_surrogate(kind: str, original: str, surrogate: str) -> str:
    """Format a surrogate to match the layout and letter case of the original mention."""
    if kind in NUMBER_KINDS:
        surrogate_chars = iter(surrogate)
        return "".join(
            [
                next(surrogate_chars) if char.isalnum() or char == "+" else char
                for char in original
            ]
        ) + "".join(surrogate_chars)
    if original.isupper():
        return surrogate.upper()
    if kind == "email":
        return "".join(
            char.upper() if original[i : i + 1].isupper() else char
            for i, char in enumerate(surrogate)
        )
    return surrogate.title() if kind.endswith("_name") else surrogate


def _make_keyed_rng(key: bytes, kind: str, value: str, attempt: int) -> random.Random:
    return random.Random(
        hmac.digest(key, f"{kind}\0{value}\0{attempt}".encode(), "sha256")
    )


def _detect_script(char: str) -> str:
    return unicodedata.name(char, "").partition(" ")[0]


def _randomize_characters(value: str, rng: random.Random) -> str:
    """Randomize digits and letters, preserving script and case. Other characters are unchanged."""

    def get_alphabet(char: str) -> str:
        for charset in (string.digits, string.ascii_lowercase, string.ascii_uppercase):
            if char in charset:
                return charset
        if not char.isalnum():
            return char
        script_and_category = _detect_script(char), unicodedata.category(char)
        block = map(chr, range(ord(char) & ~127, (ord(char) | 127) + 1))
        return "".join(
            other
            for other in block
            if (_detect_script(other), unicodedata.category(other))
            == script_and_category
        )

    return "".join(rng.choice(get_alphabet(char)) for char in value)


def _name(name_type: str, value: str, rng: random.Random, expansion_level: int) -> str:
    script = _detect_script(value[0])
    if not expansion_level and (script, name_type) in GIVEN_NAMES:
        return "-".join(
            rng.choice(GIVEN_NAMES[script, name_type].split()) for _ in value.split("-")
        )
    if not expansion_level and name_type == "family" and value in HAN_FAMILY_NAMES:
        return rng.choice(HAN_FAMILY_NAMES)
    if script not in _PHONEMES_BY_SCRIPT:
        return _randomize_characters(
            value + value[0] * max(0, expansion_level - 1), rng
        )
    consonants, vowels, endings = _PHONEMES_BY_SCRIPT[script]
    if name_type == "family" and script in _FEMALE_ENDINGS:
        name_type = "female" if value[-1] in _FEMALE_ENDINGS[script] else "male"

    def synthesize_name() -> str:
        syllables = (
            rng.choice(consonants) + rng.choice(vowels)
            for _ in range(max(2, 1 + expansion_level))
        )
        return "".join(syllables) + rng.choice(consonants) + endings.get(name_type, "")

    return "-".join(synthesize_name() for _ in value.split("-"))


def _generate_card(value: str, rng: random.Random, expansion_level: int) -> str:
    """Generate a card number with the same network digit that passes the Luhn check only if the original does."""
    payload = value[0] + _randomize_characters(value[1:-1] + "0" * expansion_level, rng)
    return (
        f"{payload}{(bool(luhn_remainder(value)) - luhn_remainder(payload + '0')) % 10}"
    )


def _generate_iban(value: str, rng: random.Random, expansion_level: int) -> str:
    account = _randomize_characters(value[4:] + "0" * expansion_level, rng)
    return f"{value[:2]}{98 - iban_remainder(f'{value[:2]}00{account}'):02}{account}"


def _generate_phone(value: str, rng: random.Random, expansion_level: int) -> str:
    """Generate a phone number, preserving a trunk zero or country code prefix (one digit for zones 1 and 7, else two)."""
    prefix_length = (
        (2 if value[1] in "17" else 3) if value[0] == "+" else int(value[0] == "0")
    )
    return (
        value[:prefix_length]
        + rng.choice("23456789")
        + _randomize_characters(value[prefix_length + 1 :] + "0" * expansion_level, rng)
    )


def _generate_ssn(value: str, rng: random.Random, expansion_level: int) -> str:
    number = f"{rng.randint(1, 665):03}{rng.randint(1, 99):02}{rng.randint(1, 9999):04}"
    return number + _randomize_characters("0" * expansion_level, rng)


def _generate_ipv4(value: str, rng: random.Random, expansion_level: int) -> str:
    """Generate an address, preserving octet lengths on early attempts. Fall back to IPv6 if IPv4 is nearly exhausted."""
    if expansion_level > 16:
        return _generate_ipv6(value, rng, expansion_level)
    octet_lengths = [len(octet) for octet in value.split(".")]
    octet_bounds = [
        (1, 254) if expansion_level else (10 ** (digits - 1), min(254, 10**digits - 1))
        for digits in octet_lengths
    ]
    return ".".join(str(rng.randint(*bounds)) for bounds in octet_bounds)


def _generate_ipv6(value: str, rng: random.Random, expansion_level: int) -> str:
    if expansion_level:
        return str(ipaddress.IPv6Address(rng.getrandbits(128)))
    parts = value.split(":")
    return ":".join(
        part and f"{rng.randrange(16 ** (len(part) - 1), 16 ** len(part)):x}"
        for part in parts
    )
