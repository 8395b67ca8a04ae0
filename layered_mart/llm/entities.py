"""PII detection in text, with normalization so that mentions of the same entity share one value."""

from __future__ import annotations

import ipaddress
import re
from collections.abc import Iterator
from typing import NamedTuple

import regex

# Common given names by kind and script. A listed name followed by a capitalized word is detected as a person.
GIVEN_NAMES = {
    (
        "female_name",
        "LATIN",
    ): "alice anna barbara camille carmen claire elizabeth emily emma isabel jane jennifer "
    "julia laura linda lucía margaret maria marie mary maría monika patricia sabine sarah sophie susan ursula",
    (
        "male_name",
        "LATIN",
    ): "antonio bob carlos charles daniel david françois hans james javier jean john joseph josé "
    "juan jürgen klaus luis michael michel paul peter pierre richard robert thomas william wolfgang",
    (
        "female_name",
        "CYRILLIC",
    ): "анна екатерина елена ирина мария наталья ольга светлана татьяна юлия",
    (
        "male_name",
        "CYRILLIC",
    ): "александр алексей андрей владимир дмитрий иван михаил николай павел сергей",
    ("female_name", "GREEK"): "αικατερίνη βασιλική γεωργία δήμητρα ελένη μαρία σοφία",
    ("male_name", "GREEK"): "βασίλης γιάννης γιώργος δημήτρης κώστας νίκος χρήστος",
}
GIVEN_NAME_TO_KIND = {
    name: kind for (kind, _), names in GIVEN_NAMES.items() for name in names.split()
}
# Honorifics, mapped to the kind of given name that follows them.
TITLES = {
    **dict.fromkeys(
        [
            "Mrs",
            "Ms",
            "Miss",
            "Frau",
            "Mme",
            "Madame",
            "Sra",
            "Señora",
            "госпожа",
            "κυρία",
        ],
        "female_name",
    ),
    **dict.fromkeys(
        ["Mr", "Herr", "Monsieur", "Sr", "Señor", "господин", "κύριος"], "male_name"
    ),
    **dict.fromkeys(["Dr", "Prof"], "given_name"),
}
# Gendered suffixes of Russian and Greek family names are preserved; only the stem is replaced.
_STEM = regex.compile(r"(.{2,}?)(?:ова?|[её]ва?|ина?|ский|ская|ος|ου|ης?|ας?)?")

_CAPITALISED = r"\p{Lu}(?:\p{Ll}*['’-]?\p{Lu})?\p{Ll}+(?:-\p{Lu}\p{Ll}+)?\b"
_TITLE = "|".join(TITLES)
_LISTED = "|".join(name.title() for name in GIVEN_NAME_TO_KIND)
_PERSON = regex.compile(
    r"\b(?=\w++\.? \p{Lu})"
    rf"(?:(?P<title>{_TITLE})\.? (?:(?:Dr|Prof)\.? ){{0,3}}(?:(?P<given>{_CAPITALISED}) )?|(?P<given>{_LISTED}) )"
    rf"(?:(?P<given>{_LISTED}) |\p{{Lu}}\. ){{0,4}}(?P<family>{_CAPITALISED})"
)
_SECRET_NAME = (
    r"""(?i:token|secret|password|passwd|(?:api|access)[_-]?key)["']? ?[:=] ?["']?"""
)
_SECRET_PREFIX = r"AKIA|gh[pousr]_|xox[abpr]-|sk[-_]|Bearer "
_OCTET = r"(?:25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])"
# Each capture group is named after its entity kind and excludes non-identifying parts, such as a country code.
_PATTERNS = [
    r"(?<![\w.%+-])(?P<email>[\w.%+-]++@[\w-]++(?:\.[\w-]++){0,126}\.\p{L}{2,})",
    rf"{_SECRET_NAME}(?P<secret>\w[\w+/.-]{{6,}}\w)",
    rf"\b(?:{_SECRET_PREFIX})(?P<secret>\w[\w.-]{{14,}}\w)",
    r"""(?<=["'])(?P<secret>[0-9A-Fa-f]{32,})(?=["'])""",
    r"\b(?P<iban>[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[0-9]{1,3})?)\b",
    rf"(?<!\w|[0-9]\.)(?P<ipv4>{_OCTET}(?:\.{_OCTET}){{3}})(?!\w|\.[0-9])",
    r"(?<![\w:])(?P<ipv6>[0-9A-Fa-f]{4}(?:::?[0-9A-Fa-f]{1,4}){1,7})(?![\w:])",
    r"(?<![\w-])(?P<ssn>\d{3}-\d{2}-\d{4})(?![\w-])",
    r"(?<![\w+]|\d[.,])(?P<card>\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5})(?!\w)",
    r"(?<!\w)(?:\+1[ .-]?)?(?P<phone>(?:\(\d{3}\)[ |]{0,3}|\d{3}[ .-])\d{3}[.-]\d{4})(?!\w)",
    r"(?<!\w)\+(?:[17]|\d{2,3}(?=\D)|\d{2})[ .-]?(?P<phone>(?:\(\d{1,4}\)[ .-]?)?\d(?:[ .-]?\d){5,11})(?!\w)",
    r"(?<![\w.-])(?P<phone>[2-9]\d{2}-(?!\d\d00)\d{4})(?![\w-])",
]
_ENTITY_PATTERN = regex.compile(f"[^ ]*?(?:{'|'.join(_PATTERNS)})")
# The full patterns are slow, so they only run on words where this prefilter matches. Every entity starts in such a word.
_ENTITY_PREFILTER = re.compile(
    rf"[@\d]|[A-Fa-f]{{4}}(?::|[A-Fa-f]{{28}})|{_SECRET_NAME}|{_SECRET_PREFIX}"
)
# Any text with a mention matches this pattern. It uses RE2 syntax, so texts can be filtered in one fast scan.
MENTION_PREFILTER = (
    rf"\p{{Nd}}|{_ENTITY_PREFILTER.pattern}|(?:{_TITLE}|{_LISTED})\.? \p{{Lu}}"
)


class Mention(NamedTuple):
    """An entity mention at characters ``start:end`` of a text. ``value`` is normalized to be independent of formatting."""

    start: int
    end: int
    kind: str
    value: str


def find_mentions(text: str) -> list[Mention]:
    """Return the non-overlapping mentions in ``text``, sorted by position."""
    mentions, last_end = [], 0
    for mention in sorted(
        [*_find_pattern_mentions(text), *_find_name_mentions(text)],
        key=lambda m: (m.start, -m.end),
    ):
        if mention.start >= last_end:
            mentions.append(mention)
            last_end = mention.end
    return mentions


def luhn_remainder(digits: str) -> int:
    """Return the Luhn checksum, which is 0 for a card number with a valid check digit."""
    return (
        sum(
            sum(divmod(int(digit) << i % 2, 10))
            for i, digit in enumerate(reversed(digits))
        )
        % 10
    )


def iban_remainder(iban: str) -> int:
    """Return the mod-97 checksum, which is 1 for an IBAN with valid check digits."""
    return int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97


def _find_pattern_mentions(text: str) -> Iterator[Mention]:
    position = 0
    while candidate := _ENTITY_PREFILTER.search(text, position):
        match = _ENTITY_PATTERN.match(
            text, max(text.rfind(" ", position, candidate.start()) + 1, position)
        )
        if not match:
            position = text.find(" ", candidate.start()) + 1 or len(text)
            continue
        kind, position = match.lastgroup, match.end()
        value = _normalize_value(kind, match[kind])
        if _is_plausible(kind, value):
            yield Mention(*match.span(kind), kind, value)


def _normalize_value(kind: str, raw_value: str) -> str:
    if kind in ("phone", "card", "ssn"):
        return "".join(str(int(char)) for char in raw_value if char.isdecimal())
    if kind == "ipv4":
        return ".".join(str(int(octet)) for octet in raw_value.split("."))
    return raw_value if kind == "secret" else raw_value.replace(" ", "").lower()


def _is_plausible(kind: str, value: str) -> bool:
    """Validate a matched value. 16-digit cards skip the Luhn check, since a mistyped number still identifies the card."""
    if kind == "card":
        return len(value) == 16 or luhn_remainder(value) == 0
    if kind == "ipv6":
        try:
            ipaddress.IPv6Address(value)
        except ValueError:
            return False
    return kind != "iban" or iban_remainder(value) == 1


def _find_name_mentions(text: str) -> Iterator[Mention]:
    """Yield every occurrence of the given and family names of people the text identifies by title or full name."""
    kind_by_name = {}
    for person in _PERSON.finditer(text):
        for given_name in person.captures("given"):
            kind_by_name[given_name] = TITLES.get(person["title"], "given_name")
        kind_by_name.setdefault(person["family"], "family_name")
    for word in regex.finditer(rf"\b{_CAPITALISED}", text) if kind_by_name else ():
        if kind := kind_by_name.get(word[0]):
            kind = GIVEN_NAME_TO_KIND.get(word[0].lower(), kind)
            raw_value = (
                _STEM.fullmatch(word[0])[1] if kind == "family_name" else word[0]
            )
            yield Mention(
                word.start(), word.start() + len(raw_value), kind, raw_value.lower()
            )
