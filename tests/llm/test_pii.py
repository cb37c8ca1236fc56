"""Tests that PII surrogates preserve type, format, uniqueness and coreference.

All names, addresses, numbers and credentials in this file are synthetic test data.
"""

import ipaddress
import re
import unicodedata

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from barloom.llm import pii, queries
from barloom.llm.entities import find_mentions, iban_checksum, luhn_checksum
from barloom.llm.names import (
    FAMILY_NAMES,
    GIVEN_NAMES,
    infer_gender,
    is_common_given_name,
)
from barloom.llm.surrogates import Entity, Surrogates
from tests.llm import corpus
from tests.llm.corpus import collect_by_id, make_document, create_documents_df
from tests.support import get_physical_plan, collect_sorted_rows, session_settings

SURROGATES = Surrogates("a key for the tests")
IDENTIFIERS = [
    ("email", "Jo.Doe-77@mail6.example.com"),
    ("email", "иван@почта.example"),
    ("phone", "+1 (428) 555-5743"),
    ("phone", "+14285555743"),
    ("phone", "+49 30 5550 1234"),
    ("phone", "03-5550-1234"),
    ("ipv4", "198.51.100.7"),
    ("card", "4111 1111 1111 1111"),
    ("card", "４１１１１１１１１１１１１１１２"),
    ("national_id", "900-12-3456"),
    ("iban", "DE89 3704 0044 0532 0130 00"),
    ("secret", "password: Tr0ub4dor-and-3"),
    ("street", "907B Old Quill Street"),
    ("street", "12, rue de la Plumière"),
    ("street", "Federkielstraße 48a"),
    ("street", "Calle del Plumero, 5"),
]
CLEAN_TEXTS = [
    "Licensed under CC BY-NC 4.0. Version 1.2.3.4.5 came out on 2025-03-28 at 10:30:15.",
    "Order 123456789012345 cost $1,234,567.89, or 3.1415926535897932 in std::vector.",
    "The token is passed on. A secret: nobody knows. Anna went home. 300.1.2.3 @home",
    "In 1929 the Street fell. Die Straße 12 Stunden sperren. 3 rues plus loin. 12 Angry Strangers.",
    "token = next_token(stream); password = None; if token == end: Bearer bonds. The secret: love.",
    "Under the Apache License in New York. Or Or Or was. 皆さん、お客様の製品仕様。 Dear Customer,",
]
# Guillemets mark the spans that must be replaced.
ANNOTATED_TEXTS = [
    "«Kevin» «Smith» met «Rachel» «Green» and «Mohammed» «Khan» and «Wei» «Zhang».",
    "«JOHN» «SMITH», «John» van der «Berg», Dr. «Maria» de la «Cruz» and «Mary» «Ann» «Jones»",
    "Dear «Anna» The meeting is off. The room is shut.",
    "«山田»«太郎»さんが来た。«山田»は先生だ。 «김민준» 씨",
    "«Łucja» «Żółć» wrote to Prof. «Արամ» «Գրիգորյան».",
    "Big Crowd Cheers «Peter» «Lunt» Down Main Avenue",
    "Ring «020 7946 0958» or «06 39 98 12 34».",
    "password=«hunter2abc!Secret99» passwd=«abc» password=«correcthorsebattery».",
    """secret: «swordfish»\napi_key = '«two words»' {"token": "«first\\"second»"}""",
    "token=«eyJhbGciOiJIUzI1NiJ9.eyJzdWIiOiJ4In0.c2lnbmVk» or eyJ«hbGciOiJub25lIn0.e30x.YWJj»",
    "Authorization: Bearer «abcdefghijklmnop» via https://jo:«open@sesame»@host.example/",
    "-----BEGIN RSA PRIVATE KEY-----\n«MIIEowIB+madeup\nQUJDRA==\n»-----END RSA PRIVATE KEY-----",
    f"To «{'long.' * 60}mailbox@mail.io».",
]
UNLISTED_PERSON_NAMES = [
    "Oluwaseun Adeyemi",
    "Ingrid Halvorsen",
    "Tariq al-Mansouri",
    "Siobhán O'Rourke",
    "Jean-Luc Moreau",
    "Xiomara Quispe Mamani",
    "Pieter van den Heuvel",
    "Глеб Воронцов",
]
PERSON_TEMPLATES = [
    "{} said that prices would rise.",
    '"We are ready," said {}.',
    "The report was written by {} last spring.",
    "According to {}, nothing was lost.",
    "Yesterday we met {} for lunch.",
    "{}, 47, was taken to hospital.",
    "Kind regards,\n{}",
    "From: {}\nSubject: dinner",
    "The prize went to {}, who lives abroad.",
    "Present were Dr Lunt, {} and others.",
    "Please contact {} about the keys.",
    "{} was born in a small town.",
    "The letter from {} has not come.",
    "{} painted the kitchen.",
]
NON_PERSON_NAMES = [
    "Buenos Aires",
    "Machine Learning",
    "Acme Widgets Ltd",
    "Pacific Ocean",
    "Open Data Act",
]
NON_PERSON_TEMPLATES = [
    "{} is often in the news.",
    "We read about {} today.",
    "Interest in {} has grown.",
    "A guide to {}.",
    "The {} was named in the report.",
    "See also: {}, Quantum Optics and Deep Space.",
]


def pseudonymize(text: str, surrogates: Surrogates = SURROGATES) -> str:
    return pii.replace_mentions(text, find_mentions(text), surrogates)[0]


def get_character_classes(text: str) -> list:
    """Return each character's script and Unicode category, leaving separators as they are."""
    return [
        (
            (unicodedata.name(char).split()[0], unicodedata.category(char))
            if char.isalnum()
            else char
        )
        for char in text
    ]


@pytest.mark.parametrize(("kind", "value"), IDENTIFIERS)
def test_identifier_surrogate_preserves_kind_and_format(kind, value):
    text = f"Write {value}!! Thanks."
    result = pseudonymize(text)
    assert (
        value not in result
        and result.startswith("Write ")
        and result.endswith("!! Thanks.")
    )
    assert get_character_classes(result) == get_character_classes(text)
    assert (
        [x.kind for x in find_mentions(text)]
        == [x.kind for x in find_mentions(result)]
        == [kind]
    )
    assert pseudonymize(text, Surrogates(b"another key")) != result


def test_surrogates_have_valid_checksums_ranges_and_alphabets():
    assert luhn_checksum(pseudonymize("4111111111111111")) == 0
    assert iban_checksum(pseudonymize("GB82WEST12345698765432")) == 1
    for address in ("255.0.19.200", "2001:db8::8a2e:370:7334"):
        assert ipaddress.ip_address(pseudonymize(address)) != ipaddress.ip_address(
            address
        )
    secret = "0123ABCDEF" * 20
    assert re.fullmatch(
        f'TOKEN = "(?!{secret})[0-9A-F]{{200}}"', pseudonymize(f'TOKEN = "{secret}"')
    )
    assert re.fullmatch(r"AKIA(?!Q{16})[A-Z]{16}", pseudonymize("AKIA" + "Q" * 16))


def test_preserves_generic_street_words_and_mac_address_format():
    assert re.fullmatch(
        r"[1-9]\d rue de la (?!Plume)\w{5}", pseudonymize("10 rue de la Plume")
    )
    addresses = {pseudonymize(f"Kielgasse {number}") for number in range(1, 100)}
    assert len(addresses) == 99 and all(
        re.fullmatch(r"\w{4}gasse [1-9]\d?", x) for x in addresses
    )
    mac_address = "00:00:5e:00:53:af"
    assert re.fullmatch(
        rf"(?!{mac_address})[0-9a-f]{{2}}(:[0-9a-f]{{2}}){{5}}",
        pseudonymize(mac_address),
    )


@pytest.mark.parametrize("text", CLEAN_TEXTS)
def test_clean_text_has_no_false_positives(text):
    assert not find_mentions(text)


def test_detects_adjacent_identifiers():
    values = [
        "4668350087416800",
        "+1 (428) 555-5743",
        "9914969043960559",
        "10.1.2.3",
        "a@b.test",
    ]
    for text in (" ".join(values), " ".join(values[::-1]), ".\n".join(values)):
        assert not any(value in pseudonymize(text) for value in values)


def test_name_surrogates_preserve_gender_script_and_coreference():
    text = "Dr. Maria Keller met Mr. Quill and John T. Keller. KELLER thanked Maria, Quill John."
    pattern = (
        r"Dr\. (\w+) (\w+) met Mr\. (\w+) and (\w+) T\. \2\. (\w+) thanked \1, \3 \4\."
    )
    female_name, family, other_family, male_name, upper_family = re.fullmatch(
        pattern, pseudonymize(text)
    ).groups()
    assert re.fullmatch(
        "[A-Z][a-z]+(a|tte) [A-Z][a-z]+(ard|ius|mir|rik)", f"{female_name} {male_name}"
    )
    assert upper_family == family.upper() and other_family != family
    assert not {female_name, family, other_family, male_name} & {
        "Maria",
        "Keller",
        "Quill",
        "John",
    }

    given, family = pseudonymize("Ольга Петрова").split()
    assert re.fullmatch("[А-Я][а-я]+[ая]", given) and re.fullmatch(
        "[А-Я][а-я]+ова", family
    )
    assert infer_gender(pseudonymize("Frau Wiebke Lunt").split()[1]) == "female"
    assert infer_gender(pseudonymize("Mr Andrea Lunt").split()[1]) == "male"


@pytest.mark.parametrize(("script", "gender"), GIVEN_NAMES)
def test_preserves_script_and_gender_for_many_given_names_in_one_text(script, gender):
    names = GIVEN_NAMES[script, gender]
    new_names = pseudonymize(", ".join(f"{name} Lunt" for name in names)).split()[::2]
    assert len({*new_names, *names}) == 2 * len(names)
    assert {infer_gender(name) for name in new_names} == {gender}
    assert {x[0] for name in new_names for x in get_character_classes(name)} == {
        script.upper()
    }


def test_replaces_exactly_the_annotated_spans(spark):
    texts = [re.sub("[«»]", "", annotated) for annotated in ANNOTATED_TEXTS]
    docs = create_documents_df(spark, [make_document(*row) for row in enumerate(texts)])
    actual = collect_by_id(pii.replace_personal_data(docs, "key"))
    for doc_id, annotated in enumerate(ANNOTATED_TEXTS):
        parts, new_text = re.split("[«»]", annotated), actual[doc_id]["text"]
        offsets = [
            0,
            *(
                x[field]
                for x in actual[doc_id]["replacements"]
                for field in ("start", "stop")
            ),
        ]
        assert [
            new_text[a:b] for a, b in zip(offsets[::2], [*offsets[1::2], None])
        ] == parts[::2]
        assert not set(re.findall(r"\w{4,}", " ".join(parts[1::2]))) & set(
            re.findall(r"\w+", new_text)
        )


def test_detects_unlisted_names_from_context_with_few_false_positives():
    words = " ".join(UNLISTED_PERSON_NAMES).split()
    assert not any(is_common_given_name(x) or x.lower() in FAMILY_NAMES for x in words)
    is_missed = [
        any(
            word in pseudonymize(template.format(person))
            for word in person.split()
            if word.istitle()
        )
        for person in UNLISTED_PERSON_NAMES
        for template in PERSON_TEMPLATES
    ]
    is_false_positive = [
        bool(find_mentions(x.format(name)))
        for name in NON_PERSON_NAMES
        for x in NON_PERSON_TEMPLATES
    ]
    assert (
        sum(is_missed) / len(is_missed) < 0.2
        and sum(is_false_positive) / len(is_false_positive) < 0.03
    )


def test_name_surrogates_are_unique_and_consistent_across_documents():
    stems = dict.fromkeys(corpus.generate_text(1, 30_000).title().split())
    people = [f"John {stem}lund{vowel}" for stem in stems for vowel in "aeio"][:10_000]
    surrogates = [pseudonymize(person) for person in people]
    assert len(set(surrogates)) == 10_000
    assert pseudonymize("; ".join(people)).split("; ") == surrogates
    text = ", ".join(f"{name} Keller" for name in GIVEN_NAMES["latin", "male"])
    assert pseudonymize("John Keller") in pseudonymize(text).split(", ")


def test_surrogate_avoids_collision_with_undetected_name():
    colliding_name = pseudonymize("Mr Keller").split()[1]
    result = pseudonymize(f"Mr Keller waved. {colliding_name} left.")
    assert result.count(colliding_name) == 1 and "Keller" not in result


def test_entity_variants_share_a_surrogate_across_documents():
    variants = ["+1 (428) 555-5743", "428.555.5743", "call 1-428-555-5743"]
    assert len({re.sub(r"\D", "", pseudonymize(text))[-10:] for text in variants}) == 1
    assert pseudonymize("JO@MAIL.EXAMPLE") == pseudonymize("jo@mail.example").upper()


def test_surrogate_mapping_is_bijective_without_fixed_points():
    values = [".".join(f"{number:04d}") for number in range(10_000)]
    surrogates = [SURROGATES.propose(Entity("ipv4", value)) for value in values]
    assert sorted(surrogates) == values
    assert all(new != old for new, old in zip(surrogates, values))


def test_surrogates_do_not_collide_with_values_in_the_same_document():
    address = "10.20.30.40"
    text = f"{address} {pseudonymize(address)} {address}"
    new_text, n_entities, n_collisions, _ = pii.replace_mentions(
        text, find_mentions(text), SURROGATES
    )
    assert (n_entities, n_collisions) == (2, 1)
    assert len({*text.split(), *new_text.split()}) == 4

    names_text = ", ".join(f"{name} Lunt" for name in GIVEN_NAMES["latin", "male"])
    new_names = set(re.findall(r"\w+", pseudonymize(names_text)))
    assert len(new_names) == 37 and not new_names & set(re.findall(r"\w+", names_text))


@settings(max_examples=150, deadline=None, derandomize=True, database=None)
@given(
    inner=st.text(max_size=12),
    digits=st.text(st.characters(categories=["Nd"]), min_size=16),
)
def test_replacement_spans_are_valid_for_arbitrary_unicode(inner, digits):
    text = f'a{inner}@b.example token="12345678{inner}" {digits[:16]} +44 {digits[:9]} Mr A{inner}'
    text += f" 12 A{inner} Road"
    new_text, _, _, replacements = pii.replace_mentions(
        text, find_mentions(text), SURROGATES
    )
    assert all(0 <= start < stop <= len(new_text) for _, start, stop in replacements)


def test_modifies_only_documents_containing_pii(spark, corpus_dir):
    result = queries.pseudonymized_texts(spark, corpus_dir)
    assert "Exchange" not in get_physical_plan(result)
    actual = collect_by_id(result)
    rows = corpus.read_rows(corpus_dir)
    pii_pattern = (
        r"[\w.]{1,40}@[\w.]+|\(\d{3}\) \d{3}-\d{4}|\d+\.\d+\.\d+\.\d+|\b\d{16}\b"
        r'|"\w{40}"|AKIA\w{16}|(?i:password)=\w+'
    )
    assert len(actual) == len(rows)
    for row in rows:
        new_row, values = actual[row["doc_id"]], re.findall(
            pii_pattern, row["text"] or ""
        )
        assert (new_row["text"] != row["text"]) == bool(values)
        assert len(new_row["replacements"]) == len(values)
        assert not any(value in new_row["text"] for value in values)


def test_handles_null_ids_duplicate_rows_and_conflicting_columns(spark):
    long_doc = make_document(None, f"{corpus.generate_text(0, 50_000)} Yours, Mary Li")
    docs = corpus.add_conflicting_columns(
        create_documents_df(
            spark, [*corpus.make_invalid_id_documents(), long_doc, long_doc]
        )
    )
    with session_settings(
        spark, {queries.SURROGATE_SECRET_CONF: "a key for the tests"}
    ):
        result = pii.pseudonymize(docs, queries.get_surrogate_key(spark))
    assert result.dtypes == docs.dtypes
    expected = [
        *corpus.make_invalid_id_documents(),
        *[make_document(None, pseudonymize(long_doc[1]))] * 2,
    ]
    assert collect_sorted_rows(result, *docs.columns[:5]) == collect_sorted_rows(
        create_documents_df(spark, expected)
    )
    corpus.assert_conflicting_columns_preserved(result)
    corpus.assert_conflicting_columns_preserved(
        pii.replace_personal_data(docs, "key"), "n_entities"
    )
