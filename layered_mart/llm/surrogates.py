"""Deterministic surrogate values for entities, derived only from a secret key, the entity and the attempt number."""

from __future__ import annotations

import hmac
import string
import unicodedata
from itertools import cycle, islice

from layered_mart.llm.entities import (
    GIVEN_NAMES,
    GIVEN_NAME_TO_KIND,
    iban_remainder,
    luhn_remainder,
)

# Lengthen the surrogate after this many collisions so that a format's value space cannot be exhausted.
ATTEMPTS_PER_SIZE = 16
# Consonants, vowels and synthetic given-name endings by script. Other scripts fall back to nearby code points.
_ALPHABETS = {
    "LATIN": ("bcdfghjklmnprstvz", "aeiou"),
    "CYRILLIC": ("бвгдзклмнпрстфх", "аеиоу"),
    "GREEK": ("βγδζθκλμνπρτφχ", "αειοη"),
}
_NAME_ENDINGS = {
    "female_name": {"LATIN": "a", "CYRILLIC": "а", "GREEK": "α"},
    "male_name": {"LATIN": "o", "CYRILLIC": "ей", "GREEK": "ος"},
}


def is_listed_name(kind: str, value: str) -> bool:
    """Check for a listed given name of this kind. Listed names map one-to-one to each other, so they cannot collide."""
    return GIVEN_NAME_TO_KIND.get(value) == kind


def entity_digest(key: bytes, kind: str, value: str) -> bytes:
    """Return a keyed hash that identifies an entity without revealing its value."""
    return hmac.digest(key, f"{kind}:{value}".encode(), "sha256")[:16]


def surrogate(key: bytes, kind: str, value: str, attempt: int = 0) -> str:
    """Generate a value of the same kind, gender, script and format. Check digits are valid if the original's are."""
    if is_listed_name(kind, value):
        shuffled_names = sorted(
            GIVEN_NAMES[kind, _get_script(value[0])].split(),
            key=lambda name: entity_digest(key, kind, name),
        )
        return shuffled_names[shuffled_names.index(value) - 1]
    rng = _HmacRandom(entity_digest(key, kind, value), attempt)
    extra_length = attempt // ATTEMPTS_PER_SIZE
    if kind.endswith("_name"):
        return _name(rng, kind, value, extra_length)
    if kind == "email":
        # Pseudonymize the domain separately so that addresses with the same domain get the same surrogate domain.
        local_part, _, domain = value.rpartition("@")
        domain_name, _, tld = domain.rpartition(".")
        domain_name = _HmacRandom(entity_digest(key, "domain", domain), 0).like(
            domain_name
        )
        return f"{rng.like(local_part + '0' * extra_length)}@{domain_name}.{tld}"
    if kind == "ipv4":
        return ".".join(
            str(rng.choice(_octet_range(len(octet), extra_length)))
            for octet in value.split(".")
        )
    if kind == "card":
        payload = value[0] + rng.like(value[1:-1] + "0" * extra_length)
        return payload + str(
            (luhn_remainder(value) - luhn_remainder(payload + "0")) % 10
        )
    if kind == "iban":
        account = rng.like(value[4:] + "0" * extra_length)
        return (
            f"{value[:2]}{98 - iban_remainder(f'{value[:2]}00{account}'):02d}{account}"
        )
    if not value.isdecimal() and set(value) <= set(string.hexdigits + ":"):
        hex_digits = string.digits + ("ABCDEF" if value.isupper() else "abcdef")
        return "".join(
            char if char == ":" else rng.choice(hex_digits)
            for char in value + "0" * extra_length
        )
    return rng.like(value + "0" * extra_length)


def match_format(replacement: str, kind: str, original: str) -> str:
    """Format a surrogate to match the separators, case and digit script of the original mention."""
    if kind.endswith("_name"):
        return replacement.title()
    if kind not in ("phone", "card", "ssn", "iban"):
        return (
            replacement.upper()
            if kind != "secret" and original.isupper()
            else replacement
        )
    positions = [position for position, char in enumerate(original) if char.isalnum()]
    formatted = list(original)
    for position, char in zip(positions, replacement.upper()):
        old_char = original[position]
        formatted[position] = (
            chr(ord(old_char) - int(old_char) + int(char))
            if old_char.isdecimal()
            else char
        )
    return "".join(formatted) + replacement[len(positions) :]


class _HmacRandom:
    """A deterministic pseudorandom generator based on HMAC-SHA-256 in counter mode."""

    def __init__(self, seed: bytes, attempt: int):
        self._seed = seed
        self._attempt = attempt
        self._drawn = 0

    def choice(self, options):
        self._drawn += 1
        digest = hmac.digest(
            self._seed, f"{self._attempt}:{self._drawn}".encode(), "sha256"
        )
        return options[int.from_bytes(digest, "big") % len(options)]

    def like(self, template: str) -> str:
        """Randomize the digits and letters of ``template``, keeping each letter's script, case and vowel/consonant class."""

        def randomize_char(char: str) -> str:
            if not char.isalpha():
                return self.choice(string.digits) if char.isdecimal() else char
            consonants, vowels = _get_alphabet(char)
            is_vowel = unicodedata.normalize("NFD", char.lower())[0] in vowels
            letter = self.choice(vowels if is_vowel else consonants)
            return letter.upper() if char.isupper() else letter

        return "".join(map(randomize_char, template))


def _name(rng: _HmacRandom, kind: str, value: str, extra_length: int) -> str:
    """Generate a name of similar length from alternating consonants and vowels, excluding listed names."""
    ending = _NAME_ENDINGS.get(kind, {}).get(_get_script(value[0]), "")
    stem_length = (max(len(value) - len(ending), 4) + 2 * extra_length) | 1
    while True:
        name = (
            "".join(
                map(rng.choice, islice(cycle(_get_alphabet(value[0])), stem_length))
            )
            + ending
        )
        if name not in GIVEN_NAME_TO_KIND:
            return name


def _octet_range(n_digits: int, expansion: int) -> range:
    """Return octets of the same width, widening to all octets and then beyond 255 as addresses are exhausted."""
    return (
        range(256 * expansion)
        if expansion
        else (range(1, 10), range(10, 100), range(100, 255))[n_digits - 1]
    )


def _get_script(letter: str) -> str:
    return unicodedata.name(letter, "").partition(" ")[0]


def _get_alphabet(letter: str) -> tuple[str, str]:
    if alphabet := _ALPHABETS.get(_get_script(letter)):
        return alphabet
    block = map(chr, range(ord(letter) & ~0x7F, (ord(letter) | 0x7F) + 1))
    nearby_letters = "".join(
        char.lower()
        for char in block
        if char.isalpha() and _get_script(char) == _get_script(letter)
    )
    return nearby_letters, nearby_letters
