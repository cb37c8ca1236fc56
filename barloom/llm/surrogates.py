"""Generate keyed PII surrogates that preserve type, script, gender and format.

All values of a given format form a cycle whose order is determined by the key, and a value's
surrogate is its successor in that cycle. No value maps to itself and no two values share a
surrogate, regardless of corpus size and without a lookup table. A name's format is its pattern of
vowels, consonants and common letter pairs. A name's surrogate also gets a suffix that indicates its
kind and gender and distinguishes it from real names.
"""

import hashlib
import math
import re
import string
import unicodedata
from collections.abc import Sequence
from typing import NamedTuple

from barloom.llm.entities import STREET_WORDS_REGEX, iban_checksum, luhn_checksum

# Vowels and consonants by script.
_LETTERS = {
    "latin": ("aeiou", "bcdfghjklmnpqrstvwxyz"),
    "cyrillic": ("аеиоуыэюя", "бвгджзклмнпрстфхцчшщ"),
    "greek": ("αεηιουω", "βγδζθκλμνξπρστφχψ"),
}
# Phonemes within a class can be substituted for each other while keeping a name pronounceable.
_PHONEME_CLASSES = [
    *(vowels for vowels, _ in _LETTERS.values()),
    *"bdfgklmnprstv chjwyz qx áéíóú àèìòù äöü бвгдзклмнпрстф жхцчшщ й ьъ άέήίόύώ ς".split(),
    "ai au ea ee ei ia ie io oo ou".split(),
    "br ch cl cr dr fr gr kh kl kr ph pr sh sm st th tr zh".split(),
    "ck hn ld ll lt mm nd ng nn ns nt rd rg rk rl rn rs rt ss tt".split(),
]
# Suffixes for synthetic names by script and style: the first two follow a consonant, the last two
# a vowel. All have three letters, so different stems never produce the same name.
_NAME_SUFFIXES = {
    "latin": {
        "female": "ina ela lia tte",
        "male": "ard ius mir rik",
        "unisex": "ary ain lyn den",
        "family": "ell ers son ner",
    },
    "cyrillic": {
        "female": "ина ела лия ния",
        "male": "иан еон мир дим",
        "unisex": "ель ари лли нни",
        "family": "ард ишк мар дол",
    },
    "greek": {
        "female": "ίνα έλα λία νία",
        "male": "ιος έας λος νης",
        "unisex": "ιελ εον λιν ρεν",
        "family": "αντ ακρ λαρ νιδ",
    },
}
# Family name suffixes that indicate gender and are therefore preserved.
_GENDERED_SUFFIXES = (
    "ová ska ski ova ov ская ский ова ева ина ов ев ин ος ης ας ου".split()
)
# Inclusive code point ranges for accented Latin letters and the letters of other scripts.
_LETTER_RANGES = ("àö", "øÿ", "את", "ءغ", "في", "ぁゖ", "ァヺ", "一龥", "가힣")

_ALPHABETS = [
    string.digits,
    *(letters for pair in _LETTERS.values() for letters in pair),
    *(
        "".join(map(chr, range(ord(first), ord(last) + 1)))
        for first, last in _LETTER_RANGES
    ),
]
_NAME_ALPHABETS = [*map(list, _PHONEME_CLASSES), *_ALPHABETS]
_PHONEME_PATTERN = re.compile(
    "|".join(x for phonemes in _PHONEME_CLASSES for x in phonemes if len(x) == 2) + "|."
)
_HEX_DIGITS = "0123456789abcdef"
_NUMERIC_KINDS = ("phone", "card", "national_id", "iban")
_ROUNDS = 8
_BLOCK_CHARS = 64
_NAME_BLOCK_CHARS = 12


class Entity(NamedTuple):
    """The normalized form shared by all mentions of an entity."""

    kind: str
    value: str
    gender: str | None = None


def normalize_entity(kind: str, mention: str, gender: str | None = None) -> Entity:
    """Lowercase a mention, convert its digits to ASCII, and strip separators from numeric kinds."""
    chars = filter(str.isalnum, mention) if kind in _NUMERIC_KINDS else mention
    value = "".join(
        str(int(char)) if char.isdecimal() else char.lower()[0] for char in chars
    )
    return Entity(kind, value, gender)


def match_format(mention: str, kind: str, surrogate: str) -> str:
    """Apply the case, digit script and separators of the original mention to its surrogate."""
    all_upper = mention.isupper()
    if kind.endswith("_name"):
        return surrogate.upper() if all_upper else surrogate.title()
    new_chars, result = iter(surrogate), []
    for old in mention:
        new = old if kind in _NUMERIC_KINDS and not old.isalnum() else next(new_chars)
        if old.isdecimal() and new.isdecimal():
            new = chr(ord(old) - int(old) + int(new))
        result.append(new.upper()[0] if all_upper or old.isupper() else new)
    return "".join(result)


class Surrogates:
    """Surrogate generator for one secret key. Anyone with the key can reverse the mapping."""

    def __init__(self, key: str | bytes) -> None:
        if not key:
            raise ValueError("Surrogates need a key")
        self._key = hashlib.sha256(
            key.encode() if isinstance(key, str) else key
        ).digest()

    def propose(self, entity: Entity, attempt: int = 1) -> str:
        """Return a surrogate value. Increment ``attempt`` to get another after a collision."""
        kind, value, gender = entity
        if kind == "given_name":
            return self._name(value, gender or "unisex", attempt)
        if kind == "family_name":
            return "-".join(
                self._name(part, "family", attempt) for part in value.split("-")
            )
        if kind == "email":
            mailbox, domain = value.split("@")
            host, tld = domain.rsplit(".", 1)
            new_mailbox = self._next_string(mailbox, domain, attempt)
            return f"{new_mailbox}@{self._next_string(host, 'host', 1)}.{tld}"
        if kind == "ipv4":
            return self._address(value, attempt)
        if kind == "street":
            return self._street(value, attempt)
        if kind == "card":
            # Preserve the card network digit and the Luhn checksum, whether valid or invalid.
            body = value[0] + self._next_string(value[1:-1], kind, attempt)
            return body + str((luhn_checksum(value) - luhn_checksum(body + "0")) % 10)
        if kind == "iban":
            country = value[:2]
            account = self._next_string(value[4:], kind, attempt)
            return (
                f"{country}{98 - iban_checksum(f'{country}00{account}'):02d}{account}"
            )
        if kind == "phone" and value.startswith("0"):
            return "0" + self._next_string(value[1:], kind, attempt)
        if kind == "phone":
            choices = [string.digits[1:], *[string.digits] * (len(value) - 1)]
            return "".join(self._next(value, choices, kind, attempt))
        is_hex = kind in ("ipv6", "mac") or (
            kind == "secret" and set(value) <= set(_HEX_DIGITS + "-")
        )
        return self._next_string(
            value, kind, attempt, [_HEX_DIGITS] if is_hex else _ALPHABETS
        )

    def _name(self, name: str, style: str, attempt: int) -> str:
        """Generate a name in the given style. Each retry is longer, so candidates never run out."""
        script = _get_script(name[0])
        if style == "family":
            preserved_suffix = next(filter(name[1:].endswith, _GENDERED_SUFFIXES), "")
        else:
            preserved_suffix = (
                name[1:][-1:]
                if script not in _NAME_SUFFIXES and style != "unisex"
                else ""
            )
        stem = name.removesuffix(preserved_suffix)
        stem += stem[-2:] * (attempt - 1)
        starts = range(0, len(stem), _NAME_BLOCK_CHARS)
        stem = "".join(
            self._next_stem(stem[i : i + _NAME_BLOCK_CHARS], i) for i in starts
        )
        if script not in _NAME_SUFFIXES:
            return stem + preserved_suffix
        ends_in_vowel = unicodedata.normalize("NFD", stem[-1])[0] in _LETTERS[script][0]
        suffix = _NAME_SUFFIXES[script][style].split()[
            2 * ends_in_vowel + self._draw(2, "ending", name)
        ]
        return stem + suffix + preserved_suffix

    def _next_stem(self, stem: str, start: int) -> str:
        """Return the next stem, skipping any where two single letters merge into a common pair."""
        phonemes = _PHONEME_PATTERN.findall(stem)
        choices = _get_candidate_symbols(phonemes, _NAME_ALPHABETS)
        while True:
            phonemes = self._next(phonemes, choices, f"name {start}", 1)
            if _PHONEME_PATTERN.findall("".join(phonemes)) == phonemes:
                return "".join(phonemes)

    def _address(self, address: str, attempt: int) -> str:
        ranges_by_length = {1: range(10), 2: range(10, 100), 3: range(100, 256)}
        octets = address.split(".")
        choices = [ranges_by_length[len(octet)] for octet in octets]
        return ".".join(
            map(str, self._next(list(map(int, octets)), choices, "ipv4", attempt))
        )

    def _street(self, address: str, attempt: int) -> str:
        """Replace the street name and house number, preserving the street type."""
        choices = _get_candidate_symbols(address, _ALPHABETS)
        for match in STREET_WORDS_REGEX.finditer(address):
            choices[match.start() : match.end()] = match[0]
        choices[choices.index(string.digits)] = string.digits[1:]
        return "".join(self._next(address, choices, "street", attempt))

    def _next_string(
        self, value: str, context: str, step: int, alphabets=_ALPHABETS
    ) -> str:
        """Substitute letters and digits within their alphabets, preserving other characters."""
        result = []
        for start in range(0, len(value), _BLOCK_CHARS):
            block = value[start : start + _BLOCK_CHARS]
            result += self._next(
                block,
                _get_candidate_symbols(block, alphabets),
                f"{context} {start}",
                step,
            )
        return "".join(result)

    def _next(
        self, symbols: Sequence, choices: list[Sequence], context: str, step: int
    ) -> list:
        """Return the combination of ``choices`` that is ``step`` positions ahead in the cycle."""
        size, number = math.prod(map(len, choices)), 0
        for symbol, options in zip(symbols, choices):
            number = number * len(options) + options.index(symbol)
        position = self._permute(number, size, context, range(_ROUNDS))
        number = self._permute(
            (position + step) % size, size, context, range(_ROUNDS)[::-1]
        )
        result = []
        for options in reversed(choices):
            number, index = divmod(number, len(options))
            result.append(options[index])
        return result[::-1]

    def _permute(self, number: int, size: int, context: str, rounds: range) -> int:
        """Apply a Feistel network with cycle walking. Reversing ``rounds`` gives the inverse."""
        half_bits = ((size - 1).bit_length() + 1) // 2
        while True:
            left, right = divmod(number, 2**half_bits)
            for round_idx in rounds:
                left, right = right, left ^ self._draw(
                    2**half_bits, context, size, round_idx, right
                )
            number = right << half_bits | left
            if number < size:
                return number

    def _draw(self, size: int, *message) -> int:
        hasher = hashlib.shake_256(self._key + ascii(message).encode())
        return int.from_bytes(hasher.digest(size.bit_length() // 8 + 8)) % size


def _get_candidate_symbols(
    symbols: Sequence[str], alphabets: list[Sequence[str]]
) -> list[Sequence[str]]:
    return [
        next((x for x in alphabets if symbol in x), None)
        or _get_similar_letters(symbol, alphabets)
        for symbol in symbols
    ]


def _get_similar_letters(char: str, alphabets: list[Sequence[str]]) -> str:
    """Return the same-script letters in ``char``'s 128-code-point block that no alphabet covers.

    Only lowercase and uncased letters are eligible. An ineligible ``char`` is returned unchanged.
    """

    def is_eligible(candidate: str) -> bool:
        case_round_trips = candidate == candidate.lower() == candidate.upper().lower()
        is_letter = unicodedata.category(candidate) in ("Ll", "Lo")
        return (
            is_letter
            and case_round_trips
            and not any(candidate in x for x in alphabets)
        )

    if not is_eligible(char):
        return char
    block = map(chr, range(ord(char) & ~127, (ord(char) | 127) + 1))
    return "".join(
        x for x in block if _get_script(x) == _get_script(char) and is_eligible(x)
    )


def _get_script(char: str) -> str:
    return unicodedata.name(char, "").partition(" ")[0].lower()
