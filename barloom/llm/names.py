"""Spelling-based heuristics for recognising common personal names and inferring gender."""

import regex

# Common given names that are not also everyday words, keyed by script and gender.
GIVEN_NAMES = {
    ("latin", "female"): (
        "Alice Amanda Angela Ann Anna Barbara Camille Carmen Claudia Elizabeth Emily Emma Fatima "
        "Hannah Helen Isabel Jane Jennifer Jessica Julia Karen Laura Linda Lucía Margaret Maria "
        "Marie Mary Monika Nathalie Olivia Patricia Priya Rachel Sabine Sarah Sofia Susan Ursula"
    ).split(),
    ("latin", "male"): (
        "Ahmed Alejandro Andreas Andrew Antonio Carlos Charles Christopher Daniel David François "
        "George Hans Hiroshi Jacques James Javier John José Joseph Juan Jürgen Klaus Luis "
        "Matthew Michael Miguel Nicolas Paul Peter Philippe Richard Robert Stefan Thomas William"
    ).split(),
    (
        "cyrillic",
        "female",
    ): "Анна Екатерина Елена Ирина Мария Наталья Ольга Татьяна Юлия".split(),
    (
        "cyrillic",
        "male",
    ): "Александр Алексей Андрей Дмитрий Иван Михаил Павел Сергей Юрий".split(),
    (
        "greek",
        "female",
    ): "Αγγελική Βασιλική Γεωργία Δήμητρα Ελένη Κατερίνα Μαρία".split(),
    (
        "greek",
        "male",
    ): "Βασίλης Γιάννης Γιώργος Δημήτρης Κώστας Νίκος Παναγιώτης".split(),
}
# Some of the most common family names in large countries, also excluding everyday words.
FAMILY_NAMES = frozenset(
    "ali anderson chen davis dubois fernández garcia garcía gonzález hernández ivanov johnson "
    "jones khan kim kowalski kumar lee li liu lópez martínez miller müller nguyen patel rodríguez "
    "rossi santos sato schmidt schneider sharma silva singh smith suzuki tanaka taylor wang "
    "williams wilson yang yilmaz zhang".split()
)
# Suffixes that are far more common in family names than in other words.
FAMILY_SUFFIX_REGEX = regex.compile(
    r"(?i)..(?:son|sen|mann|berg|stein|sk[aiy]|ová|ova?|enko|escu|ić|oğlu|poulos|moto|ez"
    r"|[ое]ва?|ский|ская|ίδης|άκης|πουλος)$"
)
# Given-name suffixes by likely gender, with exceptions for male names that have a female suffix.
_GENDER_SUFFIX_REGEX = regex.compile(
    r"(?i)(?P<male>^(?:luca|joshua|mustafa|nikita|luke|mike|jake|никита|илья)$"
    r"|(?:o|[ou]s|ard|ert|olf|mir|rik|las|dor|m[ae]d|[бвгдйклмнпрст]|ς|[郎太夫男雄介助也])$)"
    r"|(?P<female>(?:a|tte|elle|ine|ie|ke|een|[аяαάηή]|[子美江恵香奈菜])$)"
)

_GENDER_BY_NAME = {
    name.lower(): gender for (_, gender), names in GIVEN_NAMES.items() for name in names
}


def is_common_given_name(word: str) -> bool:
    return word.lower() in _GENDER_BY_NAME


def infer_gender(given_name: str) -> str | None:
    """Return "female" or "male", or None if the gender can't be inferred from the spelling."""
    suffix_match = _GENDER_SUFFIX_REGEX.search(given_name)
    return _GENDER_BY_NAME.get(given_name.lower()) or (
        suffix_match and suffix_match.lastgroup
    )
