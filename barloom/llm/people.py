"""Rule-based detection of person names from word shape and context.

A candidate is a run of capitalised words, optionally separated by initials or name particles, and
ends at a stopword. It is accepted if it scores highly enough on these cues: a title, a verb that
takes a person as subject or object, membership in a list of people, a common name or a typical
suffix. In caseless scripts, a name is detected by the honorific that follows it. Once a name is
detected, every occurrence of it in the same text counts as a mention.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby
from typing import NamedTuple

import regex

from barloom.llm.names import (
    FAMILY_SUFFIX_REGEX,
    FAMILY_NAMES,
    infer_gender,
    is_common_given_name,
)

# Titles, keyed by the gender they imply.
_TITLES = {
    "female": "mrs ms miss dame frau madame mme señora sra signora госпожа κυρία",
    "male": "mr sir herr herrn monsieur señor sr signor господин κύριος",
    None: "dr prof professor rev senator",
}
# Salutations that open a letter.
_GREETINGS = "dear hi hello liebe lieber cher chère estimado estimada"
# Context words around a name. Strong cues are nearly conclusive; weak cues only raise the score.
_STRONG_CUES_BEFORE = (
    "asked attn author cc contact greeted hired interviewed invited married met name phoned "
    "regards said says signed sincerely thanked thanks told wrote yours"
)
_STRONG_CUE_PHRASES = (
    "according to|name is|(?:written|edited|posted|reviewed|signed|photo|led) by"
)
_STRONG_CUES_AFTER = (
    "added agreed asked believes died explained met married recalled replied said says smiled "
    "spoke thanked thinks told who whose writes wrote dijo escribió sagte schrieb сказал сказала"
)
_WEAK_CUES_BEFORE = "by for from to with avec con mit par por"
_WEAK_CUES_AFTER = "had has is was will"
# Words that typically precede the name of a thing or a place.
_NEGATIVE_CUES_BEFORE = "a an at in near the this das der die el la le les"
# Lowercase particles in family names.
_NAME_PARTICLES = "al bin da de del della den der di dos du el la le ter van von zu"
# Words that are never treated as part of a name, even when capitalised.
_STOPWORDS = (
    "about after all also and are as because before both but every he her here his how however if "
    "it its later my no not now of on once or our please she since so some that their then there "
    "these they those today tomorrow until we what when where which while why yes yesterday you "
    "your best colleagues customer everyone friends madam team monday tuesday wednesday thursday "
    "friday saturday sunday ein eine er es ich sie und wir elle et il je nous un une los las una"
)
# Words that mark a candidate as an organisation, place or other non-person entity.
_NON_PERSON_WORDS = frozenset(
    "academy act agency airlines airport appendix association avenue bank bay bridge center centre "
    "city club college commission committee company corp corporation council county court "
    "department east foundation gmbh group hospital hotel inc institute international island "
    "journal lake library licence license ltd ministry mount museum national new news north office "
    "party republic river road san school section society south square states station street "
    "systems times union united university valley west".split()
)
# Japanese, Chinese and Korean honorifics, and the final characters of common nouns that take them.
_HONORIFICS = "さん|くん|ちゃん|様(?![々子式])|氏(?!名)|先生|女士|小姐| ?[씨님]"
_NOT_BEFORE_HONORIFIC = "客皆仕模同多異神王奥母父兄姉屋者员員師的位"

_SURE, _LIKELY = 2, 1
_MAX_NAME_WORDS = 4

NAME_PATTERN = r"\p{Lu}(?:['’]\p{Lu})?[\p{Ll}\p{M}]++(?:-?\p{Lu}[\p{Ll}\p{M}]++)*+\b"
_CAPITALIZED_WORD_REGEX = regex.compile(
    rf"\b(?:{NAME_PATTERN}|\p{{Lu}}(?:['’](?=\p{{Lu}}{{2}}))?(?:-?\p{{Lu}})++\b)"
)
_GENDER_BY_TITLE = {
    x: gender for gender, titles in _TITLES.items() for x in titles.split()
}


def _build_alternation(*word_lists: str) -> str:
    return "(?:" + "|".join(" ".join(word_lists).split()) + ")"


_TITLE = _build_alternation(*_TITLES.values())
_PARTICLE = _build_alternation(_NAME_PARTICLES)
_NON_NAME_REGEX = regex.compile(
    "(?i)"
    + _build_alternation(
        *_TITLES.values(),
        _GREETINGS,
        _STOPWORDS,
        _STRONG_CUES_BEFORE,
        _STRONG_CUES_AFTER,
        _WEAK_CUES_BEFORE,
    )
    + "|an|at|in|near|the|this|das|der|die|had|has|is|was"
)
_NAME_SEPARATOR_REGEX = regex.compile(
    rf" (?:(?P<initial>\p{{Lu}}\. ?){{1,3}}|(?:{_PARTICLE}[ -]){{1,2}})?"
)
_LIST_SEPARATOR_REGEX = regex.compile(",? (?:and|or|&|et|und|y|и) |, ")
# These patterns inspect the surrounding context, so they are matched at a candidate's start or end.
_AFTER_TITLE_REGEX = regex.compile(
    rf"(?<=\b(?:(?![a-z])(?P<title>(?i:{_TITLE}))\.? ){{1,3}}(?:\p{{Lu}}\. ?){{0,3}})"
)
_AFTER_GREETING_REGEX = regex.compile(
    rf"(?<=(?m:^|[.!?] )(?![a-z])(?i:{_build_alternation(_GREETINGS)}) )"
)
_CUES_BEFORE = {
    regex.compile(
        rf"(?i)(?<=\b(?:{_build_alternation(_STRONG_CUES_BEFORE)}|{_STRONG_CUE_PHRASES})[:,]?\s)"
    ): _SURE,
    regex.compile(r"(?m)(?<=^(?:By|From:|To:) )"): _SURE,
    regex.compile(rf"(?i)(?<=\b{_build_alternation(_WEAK_CUES_BEFORE)} )"): _LIKELY,
    regex.compile(rf"(?i)(?<=\b{_build_alternation(_NEGATIVE_CUES_BEFORE)} )"): -_SURE,
    _AFTER_GREETING_REGEX: _SURE,
}
_CUES_AFTER = {
    regex.compile(
        rf",? (?:{_build_alternation(_STRONG_CUES_AFTER)}|was born|a dit)\b|, \d\d,| <\S+@"
    ): _SURE,
    regex.compile(rf"(?: {_build_alternation(_WEAK_CUES_AFTER)}|['’]s)\b"): _LIKELY,
}
_HONORIFIC_NAME_REGEX = regex.compile(
    r"(?:(?<!\p{Han})(?:(?P<family>\p{Han}{2})(?P<given>\p{Han}{2,3}?)|(?P<family>\p{Han}{2,3}?))"
    r"|(?P<family>[ァ-ヺー]{2,12}+|\b\p{Hangul}{3}))"
    rf"(?<![{_NOT_BEFORE_HONORIFIC}])(?={_HONORIFICS})"
)

# A cheap prefilter in RE2 syntax. Texts that do not match it contain no person names.
PERSON_PREFILTER = (
    rf"\p{{Lu}}[\pL\pM]* (?:{_PARTICLE}[ -])*\p{{Lu}}|(?i:{_TITLE})\.? \p{{Lu}}"
    "|[んン様氏生士姐씨님]"
)


class Mention(NamedTuple):
    """An entity mention covering the character range ``[start, stop)`` of a text."""

    start: int
    stop: int
    kind: str
    gender: str | None = None


def find_people(text: str) -> list[Mention]:
    """Return all given and family name mentions. On overlap, the earlier entry takes precedence."""
    words = [
        word
        for word in _CAPITALIZED_WORD_REGEX.finditer(text)
        if not _NON_NAME_REGEX.fullmatch(word[0])
    ]
    mentions = [
        name
        for person in _select_person_names(text, words)
        for name in _split_name_parts(text, person)
    ]
    honorific_mentions = list(_find_honorific_names(text))
    labels = {
        text[x.start : x.stop].lower(): x[2:]
        for x in reversed(mentions + honorific_mentions)
    }
    if honorific_mentions:
        words += regex.finditer(
            r"\L<name>", text, name={text[x.start : x.stop] for x in honorific_mentions}
        )
    propagated = [
        Mention(*x.span(), *labels[x[0].lower()])
        for x in words
        if x[0].lower() in labels
    ]
    return mentions + honorific_mentions + propagated


def _select_person_names(
    text: str, words: list[regex.Match]
) -> list[list[regex.Match]]:
    """Return the candidates accepted as person names. In a list of full names, all are accepted
    if any one of them is."""
    people, list_items, is_person = [], [], False
    for candidate in _iter_name_candidates(text, words):
        is_next_item = list_items and _LIST_SEPARATOR_REGEX.fullmatch(
            text, list_items[-1][-1].end(), candidate[0].start()
        )
        if not is_next_item or len(candidate) == 1:
            list_items, is_person = [], False
        if is_person:
            people.append(candidate)
        elif is_person := _score_candidate(text, candidate) >= _SURE:
            people += [item for item in list_items if len(item) > 1] + [candidate]
        list_items.append(candidate)
    return people


def _iter_name_candidates(
    text: str, words: list[regex.Match]
) -> Iterator[list[regex.Match]]:
    runs = []
    for word in words:
        if not runs or not _NAME_SEPARATOR_REGEX.fullmatch(
            text, runs[-1][-1].end(), word.start()
        ):
            runs.append([])
        runs[-1].append(word)
    for run in runs:
        distinct_words = {word[0].lower() for word in run}
        if (
            len(distinct_words) == len(run) <= _MAX_NAME_WORDS
            and not distinct_words & _NON_PERSON_WORDS
        ):
            yield run
        elif _AFTER_TITLE_REGEX.match(text, run[0].start()):
            yield [
                word
                for word in run[:_MAX_NAME_WORDS]
                if word[0].lower() not in _NON_PERSON_WORDS
            ] or run[:1]
        else:
            yield from _find_headline_names(run)


def _find_headline_names(headline: list[regex.Match]) -> Iterator[list[regex.Match]]:
    """Yield only common given names plus the following word, since capitalisation is a weak
    signal in a long run."""
    given_names = []
    for is_given, words in groupby(
        headline, lambda word: is_common_given_name(word[0])
    ):
        if is_given:
            given_names = list(words)
        elif (
            given_names
            and (family_name := next(words))[0].lower() not in _NON_PERSON_WORDS
        ):
            yield [*given_names, family_name]


def _score_candidate(text: str, candidate: list[regex.Match]) -> int:
    first = candidate[0][0]
    last = candidate[-1][0]
    start = candidate[0].start()
    if _AFTER_TITLE_REGEX.match(text, start):
        return _SURE
    if len(candidate) == 1:
        is_addressee = is_common_given_name(first) or text.startswith(
            ",", candidate[0].end()
        )
        return _SURE * bool(is_addressee and _AFTER_GREETING_REGEX.match(text, start))
    if any(is_common_given_name(word[0]) for word in candidate[:-1]):
        return _SURE
    separator = _NAME_SEPARATOR_REGEX.fullmatch(
        text, candidate[-2].end(), candidate[-1].start()
    )
    return (
        sum(weight for cue, weight in _CUES_BEFORE.items() if cue.match(text, start))
        + sum(
            weight
            for cue, weight in _CUES_AFTER.items()
            if cue.match(text, candidate[-1].end())
        )
        + _SURE
        * bool({first.lower(), last.lower()} & FAMILY_NAMES or separator["initial"])
        + _LIKELY * bool(FAMILY_SUFFIX_REGEX.search(last))
        - _LIKELY * last.isupper()
    )


def _split_name_parts(text: str, person: list[regex.Match]) -> Iterator[Mention]:
    """Label each word of a person's name as a given name or a family name.

    The last word is a family name, as is every word from a particle or common family name onward.
    A given name's gender is inferred from its spelling, unless a title contradicts it.
    """
    title_match = _AFTER_TITLE_REGEX.match(text, person[0].start())
    titles = title_match.captures("title") if title_match else ()
    title_gender = next(
        filter(None, (_GENDER_BY_TITLE.get(x.lower()) for x in titles)), None
    )
    is_family = False
    for previous, word in zip([None, *person], person):
        has_particle = previous and text[previous.end() : word.start()].islower()
        is_family |= bool(
            has_particle or word is person[-1] or word[0].lower() in FAMILY_NAMES
        )
        if is_family:
            yield Mention(*word.span(), "family_name")
        else:
            inferred_gender = infer_gender(word[0])
            yield Mention(
                *word.span(),
                "given_name",
                inferred_gender and (title_gender or inferred_gender),
            )


def _find_honorific_names(text: str) -> Iterator[Mention]:
    for match in () if text.isascii() else _HONORIFIC_NAME_REGEX.finditer(text):
        yield Mention(*match.span("family"), "family_name")
        if match["given"]:
            yield Mention(
                *match.span("given"), "given_name", infer_gender(match["given"])
            )
