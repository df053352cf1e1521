"""Detect personally identifiable information (PII) in text and normalise each entity to a canonical value."""

import ipaddress
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import regex

# Common given names by script and gender.
GIVEN_NAMES = {
    (
        "LATIN",
        "female",
    ): "alice anna barbara carmen charlotte claire elizabeth emily emma hannah isabel jane "
    "jennifer julia laura linda lucia maria marie mary monika olivia patricia sabine sarah sophie susan ursula",
    (
        "LATIN",
        "male",
    ): "andreas antonio carlos charles daniel david george hans jacques james javier john joseph "
    "juan klaus luis michael miguel paul pedro peter philippe pierre richard robert stefan thomas william",
    ("CYRILLIC", "female"): "анна елена ирина мария наталья ольга светлана татьяна",
    (
        "CYRILLIC",
        "male",
    ): "александр алексей андрей владимир дмитрий иван михаил сергей",
    ("GREEK", "female"): "αικατερίνη βασιλική δήμητρα ελένη μαρία σοφία",
    ("GREEK", "male"): "γεώργιος δημήτριος ιωάννης κωνσταντίνος νικόλαος παναγιώτης",
}
# Honorifics by implied gender. Chinese honorifics follow the name.
TITLES = {
    "male": "Mr Herr Monsieur Señor Господин",
    "female": "Mrs Ms Miss Frau Madame Señora Госпожа",
    "neutral": "Dr Prof",
}
HAN_TITLES = {"先生": "male", "女士": "female", "小姐": "female"}
HAN_FAMILY_NAMES = "王李张刘陈杨黄赵吴周徐孙马朱胡郭何林高罗"
# Particles that may appear between a given name or title and a family name.
PARTICLES = "al bin da de del della den der di dos du la le van von zu"

NUMBER_KINDS = ("card", "iban", "phone", "ssn")

_SHORTEST_IBAN = 15
_GENDER_OF_NAME = {
    name: gender for (_, gender), names in GIVEN_NAMES.items() for name in names.split()
}
_GENDER_OF_TITLE = {
    title: gender for gender, titles in TITLES.items() for title in titles.split()
}
_TITLE = "|".join(
    case(title) for title in _GENDER_OF_TITLE for case in (str.title, str.upper)
)
_GIVEN = "|".join(
    case(name) for name in _GENDER_OF_NAME for case in (str.title, str.upper)
)
_TITLE_CASE_WORD = r"(?:\p{Lu}['’])?\p{Lu}\p{Ll}++(?:-?\p{Lu}\p{Ll}++)*+"
_UPPER_CASE_WORD = r"(?:\p{Lu}['’])?\p{Lu}{2,}+(?:-\p{Lu}{2,}+)*+"

# Cheap prefilters: a text can only contain an identifier or a name if the corresponding pattern matches.
IDENTIFIER_HINT = r"[0-9@]"
NAME_HINT = rf"(?:{_TITLE})\.? |{_GIVEN}|{'|'.join(HAN_TITLES)}"

_EMAIL = regex.compile(r"(?<=(?P<local>\w[\w.%+-]{0,63}))@(?:[\w-]++\.)+\p{L}{2,}")
_NUMBERS = regex.compile(
    r"""(?=[0-9+(:]|[A-Z]{2}[0-9]|[a-fA-F]{1,4}[0-9:])(?<![A-Za-z0-9_]|[0-9]\.)(?:
      (?P<iban>[A-Z]{2}[0-9]{2}(?:\ ?[A-Z0-9]{4}){2,7}(?:\ ?[A-Z0-9]{1,3})?)
    | (?P<ssn>[0-9]{3}-[0-9]{2}-[0-9]{4})
    | (?P<card>[0-9]{13,19} | [0-9]{4}(?:[ -][0-9]{4}){3} | [0-9]{4}[ -][0-9]{6}[ -][0-9]{4,5})
    | (?P<ipv4>[0-9]{1,3}(?:\.[0-9]{1,3}){3})
    | (?P<ipv6>(?:[0-9a-fA-F]{1,4}::?){2,7}[0-9a-fA-F]{1,4})
    | (?P<phone>(?:\+[0-9]{1,3}[ .-]?)?(?:\([0-9]{3}\)[ .-]?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}
               | \+[0-9](?:[ .()-]{0,2}[0-9]){7,14}
               | (?<![0-9][/-])(?:\(0[1-9][0-9]{0,3}\)\ ?|0[1-9][0-9]{0,3}[ /-])[0-9]{3,4}[ -]?[0-9]{3,4}
               | 0[1-9](?:(?:\ [0-9]{2}){4}|(?:\.[0-9]{2}){4}))
    )(?![A-Za-z0-9_]|\.[0-9])""",
    regex.VERBOSE,
)
# After any initials and particles, match up to two title-case words, but only one in all caps (its end is ambiguous).
_REST_OF_NAME = (
    rf"(?: (?:\p{{Lu}}\.-?){{1,3}}| (?:{'|'.join(PARTICLES.split())})\b){{0,3}}"
    rf"(?:(?: (?P<name>{_TITLE_CASE_WORD})){{1,2}}| (?P<name>{_UPPER_CASE_WORD}))"
)
_PERSON = regex.compile(
    rf"\b(?=\p{{Lu}})(?:(?:(?P<title>{_TITLE})\.? ){{0,2}}(?P<title>{_TITLE})\.?{_REST_OF_NAME}"
    rf"|(?P<name>(?:\p{{L}}++-)?(?:{_GIVEN})(?:-\p{{Lu}}\p{{L}}++)?)(?:{_REST_OF_NAME})?)\b"
)
_HAN_PERSON = regex.compile(
    rf"([{HAN_FAMILY_NAMES}])(\p{{Han}}{{0,2}}?)({'|'.join(HAN_TITLES)})"
)
_CAPITALISED = regex.compile(rf"\b(?:{_TITLE_CASE_WORD}|{_UPPER_CASE_WORD})\b")


class Mention(NamedTuple):
    """An entity's span in a text. Mentions with the same kind and value refer to the same entity."""

    start: int
    end: int
    kind: str
    value: str


def luhn_remainder(digits: str) -> int:
    """Return the Luhn checksum, which is 0 for a card number with a valid check digit."""
    return (
        sum(
            sum(divmod(int(digit) * (1 + index % 2), 10))
            for index, digit in enumerate(reversed(digits))
        )
        % 10
    )


def iban_remainder(iban: str) -> int:
    """Return the mod-97 checksum, which is 1 for an IBAN with valid check digits."""
    return int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97


def find_identifiers(text: str) -> Iterator[Mention]:
    """Yield mentions of email addresses, IP addresses, phone numbers, card numbers, IBANs and SSNs."""
    for match in _EMAIL.finditer(text):
        yield Mention(
            match.start("local"),
            match.end(),
            "email",
            (match["local"] + match[0]).lower(),
        )
    # Allow overlapping matches, since one that fails validation may overlap a valid one.
    numbers = (
        _parse_number_mention(match.lastgroup, match.start(), match[0])
        for match in _NUMBERS.finditer(text, overlapped=True)
    )
    yield from drop_overlapping_mentions(filter(None, numbers))


def find_names(text: str) -> Iterator[Mention]:
    """Yield a mention for each part of a person name identified by a title or a known given name.

    Standalone occurrences of those parts are included, except for Chinese names. Initials and particles are skipped.
    """
    kind_by_part: dict[str, str] = {}
    for match in _PERSON.finditer(text):
        parts = [part.lower() for part in match.captures("name")]
        implied_gender = (
            _lookup_gender(parts[0])
            or _GENDER_OF_TITLE[match.captures("title")[0].title()]
        )
        for part in parts:
            name_type = _lookup_gender(part) or (
                "family" if part == parts[-1] else implied_gender
            )
            kind_by_part.setdefault(part, f"{name_type}_name")
    for word in _CAPITALISED.finditer(text) if kind_by_part else ():
        if (part := word[0].lower()) in kind_by_part:
            yield Mention(*word.span(), kind_by_part[part], part)
    for match in _HAN_PERSON.finditer(text):
        yield Mention(*match.span(1), "family_name", match[1])
        if match[2]:
            yield Mention(*match.span(2), f"{HAN_TITLES[match[3]]}_name", match[2])


def drop_overlapping_mentions(mentions: Iterable[Mention]) -> list[Mention]:
    """Sort mentions by start offset and resolve overlaps by keeping the earliest, then the longest."""
    non_overlapping: list[Mention] = []
    for mention in sorted(mentions, key=lambda m: (m.start, -m.end)):
        if not non_overlapping or mention.start >= non_overlapping[-1].end:
            non_overlapping.append(mention)
    return non_overlapping


def _lookup_gender(name: str) -> str | None:
    """Return the gender of a given name, or None if unknown. Hyphenated names use their first known part."""
    return next(filter(None, map(_GENDER_OF_NAME.get, name.split("-"))), None)


def _parse_number_mention(kind: str, start: int, raw_value: str) -> Mention | None:
    """Parse a match, or return None if invalid. IBANs are trimmed until the checksum passes, as codes may follow."""
    while not (value := _canonicalize(kind, raw_value)):
        raw_value = raw_value.rpartition(" ")[0]
        if kind != "iban" or len(raw_value) < _SHORTEST_IBAN:
            return None
    return Mention(start, start + len(raw_value), kind, value)


def _canonicalize(kind: str, raw_value: str) -> str | None:
    """Return the canonical, unformatted value, or None if it is not valid for ``kind``."""
    if kind not in NUMBER_KINDS:
        try:
            return str(ipaddress.ip_address(raw_value))
        except ValueError:
            return None
    value = "".join(char for char in raw_value if char.isalnum() or char == "+")
    # Accept 16-digit card numbers even if the Luhn check fails: a mistyped number is still sensitive.
    if (
        kind == "card"
        and len(value) != 16
        and (luhn_remainder(value) or value[0] not in "23456")
    ):
        return None
    return None if kind == "iban" and iban_remainder(value) != 1 else value
