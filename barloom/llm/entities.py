"""Detect personally identifiable information (PII) and credentials in text."""

import regex

from barloom.llm.people import NAME_PATTERN, Mention, find_people

# Street types in four languages, and the particles that may precede a street name.
_ENGLISH_STREET = "Avenue|Ave|Boulevard|Blvd|Drive|Lane|Road|Rd|Street|St"
_FRENCH_STREET = "avenue|boulevard|chemin|impasse|rue"
_GERMAN_STREET = "allee|gasse|strasse|straße"
_SPANISH_STREET = "Avenida|Calle|Paseo"
_STREET_PARTICLES = "de|del|des|du|la|las|los"
# Config keys that hold credentials. "token" and "secret" also occur in ordinary prose.
_PASSWORD_NAMES = "pass(?:word|wd|phrase)|(?:api|access|secret|private)[_-]?key"
_SECRET_NAMES = f"{_PASSWORD_NAMES}|token|secret"
# API key prefixes of well-known services.
_SECRET_PREFIXES = "AKIA|ghp_|glpat-|sk-|sk_live_|xox[abp]-"

# Generic parts of a street address that do not identify a location.
STREET_WORDS_REGEX = regex.compile(
    rf"(?i)(?:\b(?:{_ENGLISH_STREET}|{_FRENCH_STREET}|{_SPANISH_STREET}|{_STREET_PARTICLES})"
    rf"|{_GERMAN_STREET}|(?<=[0-9])[a-d])\b"
)

_STREET_NAME = rf"(?: (?:{_STREET_PARTICLES})){{0,2}}(?: {NAME_PATTERN}){{1,3}}"
_HOUSE_NUMBER = "[1-9][0-9]{0,4}[A-Da-d]?"
_OCTET = r"(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
_HEXTET = "[0-9A-Fa-f]{1,4}"
# Exclude the placeholders and expressions that code and templates use instead of a credential.
_NON_SECRET_LOOKAHEAD = r"""(?![="'$<{*]+(?:\s|$)|\$\{|\{\{|<\w+>|[\w.]++[(\[]|(?i:none|null|true|false)\b)"""
# An unquoted value extends to the next whitespace, excluding trailing punctuation.
_UNQUOTED_VALUE = rf"""{_NON_SECRET_LOOKAHEAD}\K\S*[^\s.,;)\]}}"']"""
_SECRET_PATTERNS = (
    r"-----BEGIN [A-Z ]*PRIVATE KEY[A-Z ]*-----\s*+\K"
    r"(?:(?:[^-]++|-(?!----))++(?=-----END)|(?:[A-Za-z0-9+/=]{16,}+\s*+)++)",
    rf"""(?i:{_SECRET_NAMES})["']? ?[=:] ?(?P<quote>["'])\K"""
    r"(?:\\.|(?!(?P=quote)).)++(?=(?P=quote))",
    rf"""(?i:{_SECRET_NAMES})["']? ?=(?![=>]) ?{_UNQUOTED_VALUE}""",
    # After a colon, a plain word in the middle of a sentence is not treated as a value.
    rf"""(?:(?i:{_PASSWORD_NAMES})["']? ?: ?|(?i:{_SECRET_NAMES})["']? ?: ?"""
    rf"(?!:|\p{{L}}++(?:[.,;!?]*+ |[.!?]++(?:\s|$)))){_UNQUOTED_VALUE}(?<![!?])",
    rf"(?:(?i:authorization: ?(?:bearer|basic)) |\bBearer (?=\S*\d)){_UNQUOTED_VALUE}",
    r"://[^\s:/@]++:\K[^\s/]+(?=@)",
    r"(?<![\w-])eyJ\K[\w-]{8,}+\.[\w-]++\.[\w-]*+",
    rf"\b(?:{_SECRET_PREFIXES})\K[A-Za-z0-9_-]{{16,}}+",
)
# Patterns by identifier kind. When matches overlap, the kind listed first takes precedence.
_IDENTIFIER_PATTERNS = {
    "secret": "|".join(_SECRET_PATTERNS),
    "email": r"(?<![\w.%+-])[.%+-]*+\K\w[\w.%+-]*+@(?:[\p{L}\d-]++\.)+\p{L}{2,}+\b",
    "iban": r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[0-9][A-Z0-9]{0,2})?\b",
    "ipv4": rf"(?<!\w|\d\.){_OCTET}(?:\.{_OCTET}){{3}}(?!\w|\.\d)",
    "ipv6": (
        rf"(?<![\w:])(?:{_HEXTET}(?::{_HEXTET}){{7}}"
        rf"|(?=[A-Fa-f]{{0,3}}\d)[0-9A-Fa-f]{{4}}(?::{_HEXTET}){{0,5}}:(?::{_HEXTET}){{1,6}})"
        r"(?!:?\w)"
    ),
    "mac": r"(?<![\w:])[0-9A-Fa-f]{2}(?::[0-9A-Fa-f]{2}){5}(?!:?\w)",
    "phone": (
        r"(?<![\w+]|\d[.-])(?:(?:\+1[ .-]?|1[.-])?\K(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[ .-]\d{4}"
        r"|\+1[ .-]?\K\d{3}[ .-]?\d{3}[ .-]?\d{4}"
        r"|\+(?:7|[2-689]\d)[ .-]?\K\(?\d(?:\)?[ .-]?\(?\d){6,11}"
        r"|(?<!\d )(?:0[1-9]\d{0,3} \d{3,4} \d{3,4}|0[1-9](?: \d\d){4})(?! \d)"
        r"|0\d{1,3}-\d{3,4}-\d{4})(?!\w|[.-]\d)"
    ),
    "card": (
        r"(?<![\w+]|\d[.-])(?:\d{4}([ -])\d{4}\1\d{4}\1\d{4}|\d{4}([ -])\d{6}\2\d{5}|\d{14,19})"
        r"(?!\w|[.-]\d)"
    ),
    "national_id": r"(?<![\w-])\d{3}-\d{2}-\d{4}(?!\w|-\d)",
    "street": (
        rf"\b(?:{_HOUSE_NUMBER}{_STREET_NAME} (?:{_ENGLISH_STREET})"
        rf"|{_HOUSE_NUMBER},? (?:{_FRENCH_STREET}){_STREET_NAME}"
        rf"|\p{{Lu}}\p{{Ll}}{{2,30}}(?:{_GERMAN_STREET}) {_HOUSE_NUMBER}"
        rf"|(?:{_SPANISH_STREET}){_STREET_NAME},? {_HOUSE_NUMBER})\b"
    ),
}
_IDENTIFIER_REGEXES = {
    kind: regex.compile(pattern) for kind, pattern in _IDENTIFIER_PATTERNS.items()
}
# The slowest patterns run only if the case-folded text contains one of their keywords.
_PREFILTER_KEYWORDS = {
    "secret": "pass key token secret authorization bearer :// eyj akia ghp_ glpat- sk- sk_ xox",
    "email": "@",
    "ipv6": ":",
    "mac": ":",
}

# Cheap prefilter in RE2 syntax. A text that does not match contains no identifiers.
IDENTIFIER_PREFILTER = rf"\p{{Nd}}|@|:[A-Fa-f]+:|PRIVATE KEY|eyJ|{_SECRET_PREFIXES}|(?i:{_SECRET_NAMES}|authorization)"


def find_mentions(
    text: str, include_identifiers: bool = True, include_people: bool = True
) -> list[Mention]:
    """Return sorted, non-overlapping mentions. Spans exclude country codes and key prefixes."""
    candidates = [
        *(_find_identifiers(text) if include_identifiers else ()),
        *(find_people(text) if include_people else ()),
    ]
    mentions, covered_mask = [], bytearray(len(text))
    for mention in candidates:
        if 1 not in covered_mask[mention.start : mention.stop]:
            covered_mask[mention.start : mention.stop] = b"\1" * (
                mention.stop - mention.start
            )
            mentions.append(mention)
    return sorted(mentions)


def luhn_checksum(digits: str) -> int:
    """Return the Luhn checksum, which is 0 for a valid card number."""
    values = [int(digit) for digit in reversed(digits)]
    return (
        sum(values[::2]) + sum(sum(divmod(2 * value, 10)) for value in values[1::2])
    ) % 10


def iban_checksum(iban: str) -> int:
    """Return the mod-97 checksum, which is 1 for a valid IBAN."""
    return int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97


def _find_identifiers(text: str) -> list[Mention]:
    casefolded = text.casefold()
    return [
        Mention(*match.span(), kind)
        for kind, pattern in _IDENTIFIER_REGEXES.items()
        if kind not in _PREFILTER_KEYWORDS
        or any(keyword in casefolded for keyword in _PREFILTER_KEYWORDS[kind].split())
        for match in pattern.finditer(text)
        if _is_plausible_identifier(kind, "".join(filter(str.isalnum, match[0])))
    ]


def _is_plausible_identifier(kind: str, normalized: str) -> bool:
    """Validate card and IBAN checksums. Any 16-digit card is accepted, to allow for typos."""
    if kind == "card":
        return len(normalized) == 16 or luhn_checksum(normalized) == 0
    return iban_checksum(normalized) == 1 if kind == "iban" else bool(normalized)
