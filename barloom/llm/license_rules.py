"""Signature rules for the licence scanner.

Each pattern is a regular expression over whole lowercase words separated by single spaces, so
"Apache-2.0" is matched as "apache 2 0". Uppercase words are the rule's keywords, used as a
prefilter. A tilde matches up to six arbitrary words, and the other macros are in angle brackets.
Anything before an empty group is context: it must match, but is excluded from the detection span.
Labels follow the SPDX identifiers, without a trailing ".0".
"""

import re
from typing import NamedTuple


class LicenseRule(NamedTuple):
    """A signature rule. With no label, it reports no licence and only suppresses overlaps."""

    label: str | None
    priority: int
    pattern: str


# Rule priorities, which also serve as confidence scores out of 100.
DENIAL = 100
TAG = 98
WORDING = 95
ADDRESS = 90
VERSIONED = 80
NAME = 65
HINT = 35

# SPDX identifiers recognized in tags, manifests and licence expressions.
SPDX_IDS = """
    MIT MIT-0 ISC Zlib X11 NCSA curl PostgreSQL Unlicense WTFPL BSL-1.0 BlueOak-1.0.0 UPL-1.0
    0BSD BSD-2-Clause BSD-3-Clause BSD-4-Clause Apache-1.1 Apache-2.0 ECL-2.0 AFL-3.0 MulanPSL-2.0
    GPL-1.0 GPL-2.0 GPL-3.0 LGPL-2.0 LGPL-2.1 LGPL-3.0 AGPL-3.0 GFDL-1.2 GFDL-1.3
    MPL-1.1 MPL-2.0 EPL-1.0 EPL-2.0 CDDL-1.0 CDDL-1.1 EUPL-1.1 EUPL-1.2 OSL-3.0 MS-PL MS-RL
    Artistic-1.0 Artistic-2.0 CECILL-B CECILL-C OpenSSL OFL-1.1 BUSL-1.1 Elastic-2.0
    CC0-1.0 CC-BY-4.0 CC-BY-SA-4.0 CC-BY-ND-4.0 CC-BY-NC-4.0 CC-BY-NC-SA-4.0 CC-BY-NC-ND-4.0
    ODbL-1.0 ODC-By-1.0 PDDL-1.0
""".split()

# Matches the licences whose label omits the version.
_VERSION_STRIP_REGEX = re.compile(
    r"^(cc0|cc-by[a-z-]*|blueoak|upl|odbl|odc-by|pddl)-[0-9.]+"
)


def label_of(spdx_id: str) -> str:
    """Return the canonical label that all rules use for the given SPDX identifier."""
    return _VERSION_STRIP_REGEX.sub(r"\1", spdx_id.lower()).removesuffix(".0")


_SPDX_LABELS = {
    re.sub("[-.]", " ", spdx_id.upper()): label_of(spdx_id) for spdx_id in SPDX_IDS
}

_PATTERN_MACROS = {
    "~ ": "(?:[^ ]+ ){0,6}?",
    # An optional prefix such as "the terms of the", then the first word of the licence name.
    "<name>": "((the )?(terms|conditions)( and conditions)? of )?(the |an? )?(gnu )?[^ ]+",
    # One term of a licence expression and its operator. The atomic group prevents backtracking.
    "<term>": (
        f"(?>({'|'.join(_SPDX_LABELS).lower()}|licenseref( [^ ]+){{1,4}}?)"
        "( only| or later)?( with( [^ ]+){1,2} (exception|note)( [1-3] [0-9])?)? (or|and))"
    ),
}
_MACRO_REGEX = re.compile("|".join(_PATTERN_MACROS))


def _parse_rules(priority: int, rules_text: str) -> tuple[LicenseRule, ...]:
    """Expand macros and parse one rule per line: a label (``-`` for none), then a pattern."""
    expanded = _MACRO_REGEX.sub(lambda match: _PATTERN_MACROS[match[0]], rules_text)
    lines = (line.split(maxsplit=1) for line in expanded.splitlines() if line.strip())
    return tuple(
        LicenseRule(None if label == "-" else label, priority, pattern)
        for label, pattern in lines
    )


def _build_spdx_rules(priority: int, template: str) -> tuple[LicenseRule, ...]:
    """Build one rule per SPDX identifier by substituting it for ``<id>`` in the template."""
    lines = (
        f"{label} {template.replace('<id>', id_words)}"
        for id_words, label in _SPDX_LABELS.items()
    )
    return _parse_rules(priority, "\n".join(lines))


# Three literal phrases that reports always count, even when suppressed. They come first in RULES.
BASE_RULES = (
    LicenseRule("mit", VERSIONED, "under the MIT LICENSE"),
    LicenseRule("apache-2", VERSIONED, "APACHE LICENSE version 2"),
    LicenseRule("cc-by-nc", VERSIONED, "CC by NC"),
)

# Phrases that mention a licence without granting it, and known false positives.
_NEGATION_RULES = """
-  NOT (be |been )?(licen[sc]ed|released|distributed|available|published) UNDER <name>
-  (is|are|was|were)n( |’)t LICENSED UNDER <name>
-  (is|are|was|were)n( |’)t RELEASED UNDER <name>
-  no LONGER (licen[sc]ed|released|distributed|available) UNDER <name>
-  NEVER (been )?(licen[sc]ed|released|distributed) UNDER <name>
-  not COVERED by <name>
-  NOT SUBJECT to <name>
-  INCOMPATIBLE with <name>
-  COMPATIBLE with <name>
-  not (yet )?in the PUBLIC DOMAIN
-  (information|facts|details) (is |are |was |were )?already in the PUBLIC DOMAIN
-  NICHT UNTER (der|einer) [^ ]+
-  PAS (distribuée? |publiée? )?SOUS (la )?LICENCE [^ ]+
-  MIT licen[sc]e plates?
"""

# Trove classifiers from Python package metadata.
_CLASSIFIER_RULES = """
mit           license OSI approved MIT license
apache        license OSI approved APACHE software license
bsd           license OSI approved BSD license
"""

# Distinctive sentences from licence texts and their standard notices.
_LICENSE_TEXT_RULES = """
mit           PERMISSION is HEREBY granted free of charge to any person obtaining a copy of this
mit           SUBLICENSE and or sell copies of the software and to permit persons to whom
mit           shall be included in all copies or SUBSTANTIAL PORTIONS of the software
x11           the name of the x CONSORTIUM shall not be used in ADVERTISING
isc           DISTRIBUTE this software for any purpose with or without FEE is hereby granted
apache-2      TERMS and conditions for use REPRODUCTION and distribution
apache-2      licensed to the APACHE software foundation ASF under one or more contributor
apache-1.1    must not be used to ~ ~ ~ please contact APACHE apache ORG
bsd           REDISTRIBUTION and use in source and BINARY forms with or without modification
bsd-3-clause  NEITHER the names? of ~ nor the names of ~ may be used to ENDORSE or promote
bsd-4-clause  all ADVERTISING materials MENTIONING features or use of this software must display
zlib          the origin of this software must not be MISREPRESENTED you must not claim
zlib          ALTERED source versions must be PLAINLY marked as such
bsl-1         to any person or ORGANIZATION OBTAINING a copy of the software and accompanying
bsl-1         SOLELY in the form of machine EXECUTABLE object code generated by a source language
ncsa          to DEAL with the SOFTWARE without restriction
postgresql    for any purpose without FEE and without a written AGREEMENT is hereby granted
unlicense     this is free and UNENCUMBERED software released into the public domain
wtfpl         do what the [^ ]+ you WANT to PUBLIC license
beerware      you can buy me a BEER in RETURN
json          the SOFTWARE shall be used for good not EVIL
blessing      the author DISCLAIMS copyright to this source code in place of a legal notice
openssl       includes software developed by the OPENSSL project for use in the openssl toolkit
php           this product includes PHP (software )?FREELY available from
fsfap         COPYING and distribution of this file ~ permitted in any medium without ROYALTY
mpl-2         this source code form is subject to the terms of the MOZILLA public license v 2 0
mpl-1.1       the contents of this file are subject to the MOZILLA public license version 1 1
cddl          the contents of this file are subject to the terms of the COMMON DEVELOPMENT and
ofl           neither the FONT software nor any of its INDIVIDUAL components
artistic      some SEMBLANCE of ARTISTIC control over the development of the package
ms-pl         this license GOVERNS use of the ACCOMPANYING software if you use the software
gfdl          with no INVARIANT sections no front cover texts and no back cover texts
cc0           (has|have) WAIVED all COPYRIGHT and related or neighbou?ring rights
cc0           DEDICATED all COPYRIGHT and related and neighbou?ring rights to ~ public domain
proprietary   UNAUTHORIZED COPYING of this file via any medium is strictly prohibited
proprietary   is the CONFIDENTIAL and PROPRIETARY information of
proprietary   UNPUBLISHED PROPRIETARY source code of
all-rights-reserved  no part of this (book|publication|work|document) may be REPRODUCED
all-rights-reserved  may not be published BROADCAST REWRITTEN or redistributed
"""

# URLs where licences are published.
_URL_RULES = """
apache-2       APACHE org LICENSES license 2 0
mit            OPENSOURCE org licenses? MIT
mit            MIT LICENSE org
bsd-2-clause   OPENSOURCE org licenses? BSD 2 clause
bsd-3-clause   OPENSOURCE org licenses? BSD 3 clause
isc            OPENSOURCE org licenses? ISC
gpl            GNU org (licenses|copyleft) GPL
gpl-2          GNU org licenses (old licenses )?GPL 2 0
gpl-3          GNU org licenses GPL 3 0
lgpl           GNU org licenses LGPL
lgpl-2.1       GNU org licenses (old licenses )?LGPL 2 1
lgpl-3         GNU org licenses LGPL 3 0
agpl-3         GNU org licenses AGPL
gfdl           GNU org (licenses|copyleft) FDL
mpl-2          MOZILLA org (en us )?MPL 2 0
epl-1          ECLIPSE org legal EPL v10
epl-2          ECLIPSE org legal EPL (2 0|v20)
bsl-1          BOOST org LICENSE 1 0
ofl            SIL org OFL
ofl            OPENFONTLICENSE org
unlicense      UNLICENSE org
odbl           OPENDATACOMMONS org licenses ODBL
odc-by         OPENDATACOMMONS org licenses by
pddl           OPENDATACOMMONS org licenses PDDL
ogl            NATIONALARCHIVES gov uk doc open government licence
cc-by          CREATIVECOMMONS org licenses by
cc-by-sa       CREATIVECOMMONS org licenses by sa
cc-by-nd       CREATIVECOMMONS org licenses by nd
cc-by-nc       CREATIVECOMMONS org licenses by nc
cc-by-nc-sa    CREATIVECOMMONS org licenses by nc sa
cc-by-nc-nd    CREATIVECOMMONS org licenses by (nc nd|nd nc)
cc0            CREATIVECOMMONS org PUBLICDOMAIN zero
public-domain  CREATIVECOMMONS org PUBLICDOMAIN mark
"""

# Licence names that identify a specific version or variant.
_VERSIONED_NAME_RULES = """
mit           UNDER (the terms of )?(the |an? )?MIT( expat| x11)? licen[sc]e
mit           (licen[sc]ed|released|distributed|published) UNDER (the )?MIT
mit           UNTER (der )?MIT LIZENZ
mit           SOUS (la )?LICENCE MIT
mit           BAJO (la )?LICENCIA MIT
unlicense     (the|licen[sc]e) UNLICENSE or
mit           (isc|zlib|unlicense|[234] clause|[123] [01]( only| or later)?) or MIT(?! 0 )
apache-2      (mit|isc|zlib|unlicense|[234] clause) or APACHE 2 0
mit-0         MIT no ATTRIBUTION
apache-2      APACHE (software |public )?licen[sc]e (version |ver |v )?v?2( 0)?
apache-2      APACHE v?2( 0)? (licen[sc]ed?|lizenz)
apache-2      (under|licen[sc]e|licencia) (the )?APACHE v?2( 0)?
apache-2      APACHE LIZENZ (version )?2( 0)?
apache-1.1    APACHE (software )?licen[sc]e (version )?v?1 1
bsd-2-clause  BSD (2|two) CLAUSE
bsd-2-clause  (2 clause|two clause|simplified) BSD
bsd-2-clause  FREEBSD licen[sc]e
bsd-3-clause  BSD (3|three) CLAUSE
bsd-3-clause  (3|three) CLAUSE BSD
bsd-3-clause  (new|modified|revised) BSD licen[sc]e
bsd-4-clause  BSD (4|four) CLAUSE
bsd-4-clause  (4 clause|four clause|original) BSD licen[sc]e
0bsd          BSD ZERO clause
0bsd          ZERO clause BSD
gpl-1         GNU general public licen[sc]e (version |v )?v?1
gpl-2         GNU general public licen[sc]e (gpl )?(version |v )?v?2
gpl-2         GNU general public licen[sc]e as published by ~ version 2
gpl-2         (gnu )?GPL (version |v )?v?2
gpl-2         GPLV2
gpl-2         GPL2
gpl-3         GNU general public licen[sc]e (gpl )?(version |v )?v?3
gpl-3         GNU general public licen[sc]e as published by ~ version 3
gpl-3         (gnu )?GPL (version |v )?v?3
gpl-3         GPLV3
gpl-3         GPL3
lgpl-2        LIBRARY GENERAL public licen[sc]e (as published by ~ )?(version |v )?v?2
lgpl-2        LGPL (version |v )?v?2
lgpl-2        LGPLV2
lgpl-2.1      LESSER GENERAL public licen[sc]e (lgpl )?(version |v )?v?2 1
lgpl-2.1      LESSER GENERAL public licen[sc]e as published by ~ version 2 1
lgpl-2.1      LGPL (version |v )?v?2 1
lgpl-2.1      LGPLV2 1
lgpl-3        LESSER GENERAL public licen[sc]e (lgpl )?(version |v )?v?3
lgpl-3        LESSER GENERAL public licen[sc]e as published by ~ version 3
lgpl-3        LGPL (version |v )?v?3
lgpl-3        LGPLV3
agpl-3        AFFERO general public licen[sc]e (agpl )?(version |v )?v?3
agpl-3        AFFERO general public licen[sc]e as published by ~ version 3
agpl-3        AFFERO (gpl (version |v )?v?3|gplv3)
agpl-3        AGPL (version |v )?v?3
agpl-3        AGPLV3
gfdl-1.2      GNU free DOCUMENTATION licen[sc]e (version |v )?v?1 2
gfdl-1.3      GNU free DOCUMENTATION licen[sc]e (version |v )?v?1 3
mpl-1.1       MOZILLA public licen[sc]e (mpl )?(version |v )?v?1 1
mpl-1.1       MPL v?1 1
mpl-2         MOZILLA public licen[sc]e (mpl )?(version |v )?v?2
mpl-2         MPL v?2 0
epl-1         ECLIPSE public licen[sc]e (epl )?(version |v )?v?1
epl-1         EPL v?1 0
epl-2         ECLIPSE public licen[sc]e (epl )?(version |v )?v?2
epl-2         EPL v?2 0
eupl-1.1      EUPL (version |v )?v?1 1
eupl-1.2      EUPL (version |v )?v?1 2
eupl-1.2      EUROPEAN UNION public licen[sc]e (eupl )?(version |v )?v?1 2
cddl-1        CDDL (version |v )?v?1 0
cddl-1.1      CDDL (version |v )?v?1 1
artistic-1    ARTISTIC licen[sc]e (version )?v?1 0
artistic-2    ARTISTIC licen[sc]e (version )?v?2 0
afl-3         ACADEMIC free licen[sc]e (afl )?(version |v )?v?3
osl-3         open SOFTWARE LICENSE (osl )?(version |v )?v?3
ecl-2         EDUCATIONAL COMMUNITY licen[sc]e (version |v )?v?2
ofl-1.1       open FONT licen[sc]e (ofl )?(version |v )?v?1 1
ofl-1.1       OFL 1 1
bsl-1         BOOST SOFTWARE licen[sc]e
busl-1.1      BUSINESS SOURCE licen[sc]e (version )?v?1 1
elastic-2     ELASTIC licen[sc]e (version )?v?2
mulanpsl-2    MULAN (psl|permissive software license) (version )?v?2
cecill-b      CECILL b
cecill-c      CECILL c
cc-by         CC BY ([1-4] [05]|licen[sc]e)
cc-by         (under|licen[sc]e|lizenz|licencia) (an? |the )?CC BY(?! (nc|nd|sa) )
cc-by-sa      CC by SA
cc-by-nd      CC by ND
cc-by-nc-sa   CC by NC SA
cc-by-nc-nd   CC by NC ND
cc0           CC0
cc0           CC ZERO
cc0           CREATIVE COMMONS (zero|public domain dedication)
cc-by         CREATIVE COMMONS (attribution|by)(?! (no|share|pas |partage |nc |nd |sa ))
cc-by         ATTRIBUTION [2-4] [05] (international|unported|generic)
cc-by-sa      ATTRIBUTION share ?alike
cc-by-sa      CREATIVE COMMONS by sa
cc-by-nd      ATTRIBUTION no ?deriv(s|atives?)
cc-by-nd      CREATIVE COMMONS by nd
cc-by-nc      ATTRIBUTION non ?commercial
cc-by-nc      CREATIVE COMMONS by nc
cc-by-nc-sa   ATTRIBUTION non ?commercial share ?alike
cc-by-nc-sa   CREATIVE COMMONS by nc sa
cc-by-nc-nd   ATTRIBUTION non ?commercial no ?deriv(s|atives?)
cc-by-nc-nd   CREATIVE COMMONS by nc nd
cc-by         NAMENSNENNUNG [2-4] [05]
cc-by-sa      NAMENSNENNUNG weitergabe unter gleichen bedingungen
cc-by-nd      NAMENSNENNUNG keine ?bearbeitung(en)?
cc-by-nc      NAMENSNENNUNG nicht ?kommerziell
cc-by-nc-sa   NAMENSNENNUNG nicht ?kommerziell weitergabe unter gleichen bedingungen
cc-by-nc-nd   NAMENSNENNUNG nicht ?kommerziell keine ?bearbeitung(en)?
cc-by-sa      ATTRIBUTION PARTAGE dans les mêmes conditions
cc-by-nd      ATTRIBUTION pas de MODIFICATION
cc-by-nc      ATTRIBUTION pas d( |’)utilisation COMMERCIALE
cc-by-nc-sa   ATTRIBUTION pas d( |’)utilisation COMMERCIALE partage dans les mêmes conditions
cc-by-nc-nd   ATTRIBUTION pas d( |’)utilisation COMMERCIALE pas de modification
cc-by         COMMONS (reconocimiento|atribución) [2-4] [05]
cc-by-sa      (reconocimiento|atribución) COMPARTIRIGUAL
cc-by-nc      (reconocimiento|atribución) NOCOMERCIAL
cc-by-nc-sa   (reconocimiento|atribución) NOCOMERCIAL compartir ?igual
cc-by-nc-nd   (reconocimiento|atribución) NOCOMERCIAL sin ?(obra ?derivada|derivadas)
"""

# Unversioned names of licences and licence families.
_NAME_RULES = """
mit            MIT (style )?licen[sc]ed?
mit            LICENSE MIT
mit            EXPAT licen[sc]e
x11            X11 licen[sc]e
apache         APACHE (software )?licen[sc]ed?
bsd            BSD (style |like )?(licen[sc]ed?|lizenz)
bsd            licen([sc]e|cia) BSD
isc            ISC licen[sc]ed?
isc            LICENSE ISC
zlib           ZLIB (libpng )?licen[sc]e
gpl            GNU (general )?PUBLIC licen[sc]e
gpl            (gnu|under|under the) GPL
gpl            GPL (licen[sc]ed?|lizenz)
gpl            LICENCE publique générale GNU
gpl            LICENCIA pública general (de )?GNU
lgpl           (lesser|library) GENERAL PUBLIC licen[sc]e
lgpl           LESSER (gnu )?GPL
lgpl           LGPL
agpl           AFFERO (general public licen[sc]e|gpl)
agpl           AGPL
gfdl           GNU (free documentation licen[sc]e|fdl)
gfdl           GNU LIZENZ für freie dokumentation
gfdl           GFDL
mpl            MOZILLA public licen[sc]e
npl            NETSCAPE public licen[sc]e
epl            ECLIPSE public licen[sc]e
bsd-3-clause   ECLIPSE DISTRIBUTION licen[sc]e
cpl            COMMON public LICENSE
ipl            IBM public licen[sc]e
cddl           common DEVELOPMENT and DISTRIBUTION licen[sc]e
cpal           common PUBLIC ATTRIBUTION licen[sc]e
eupl           EUROPEAN UNION public licen[sc]e
eupl           under the EUPL
cecill         CECILL
apsl           APPLE public SOURCE licen[sc]e
ms-pl          MICROSOFT public licen[sc]e
ms-rl          MICROSOFT RECIPROCAL licen[sc]e
artistic       (under the|perl) ARTISTIC licen[sc]e
artistic       under the same terms as PERL( 5)? itself
afl            ACADEMIC free licen[sc]e
osl            open SOFTWARE LICENSE
upl            UNIVERSAL PERMISSIVE licen[sc]e
ncsa           university of ILLINOIS (ncsa )?open source licen[sc]e
postgresql     POSTGRESQL licen[sc]e
python         PYTHON software FOUNDATION licen[sc]e
python         PSF licen[sc]e
php            PHP licen[sc]e
ruby           RUBY (s )?licen[sc]e
vim            VIM licen[sc]e
openssl        OPENSSL licen[sc]e
oldap          OPENLDAP public licen[sc]e
zpl            ZOPE public licen[sc]e
qpl            Q public LICENSE
lppl           LATEX project public licen[sc]e
sleepycat      SLEEPYCAT (public )?licen[sc]e
w3c            W3C (software|document) ~ licen[sc]e
unicode        UNICODE (inc )?licen[sc]e
blueoak        blue OAK model licen[sc]e
ofl            open FONT licen[sc]e
ufl            UBUNTU FONT licen[sc]e
unlicense      (the|licen[sc]e) UNLICENSE
wtfpl          WTFPL
beerware       BEER WARE licen[sc]e
sspl           SERVER side PUBLIC licen[sc]e
busl           BUSINESS SOURCE licen[sc]e
elastic        ELASTIC licen[sc]e
fsl            FUNCTIONAL SOURCE licen[sc]e
polyform       POLYFORM (noncommercial|small business|shield|strict|perimeter|free trial)
commons-clause COMMONS CLAUSE licen[sc]e condition
hippocratic    HIPPOCRATIC licen[sc]e
openrail       OPENRAIL
openrail       open RAIL m licen[sc]e
odbl           open DATABASE licen[sc]e
odbl           ODBL
odc-by         open data COMMONS ATTRIBUTION licen[sc]e
pddl           public DOMAIN DEDICATION and licen[sc]e
cdla           COMMUNITY data licen[sc]e AGREEMENT
ogl            open GOVERNMENT LICENCE
etalab         LICENCE OUVERTE
dl-de          DATENLIZENZ deutschland
fal            free ART LICENSE
fal            LICENCE art LIBRE
opl            open PUBLICATION licen[sc]e
public-domain  (released|placed|put|dedicated) ~ (in|into|to) the PUBLIC DOMAIN
public-domain  this (work|file|code|image|text|book|software) is in the PUBLIC DOMAIN
public-domain  PUBLIC DOMAIN mark
public-domain  no known COPYRIGHT RESTRICTIONS
public-domain  (ist|sind) GEMEINFREI
public-domain  (est|placée?) dans le DOMAINE PUBLIC
public-domain  (es de|está en el) DOMINIO público
all-rights-reserved  all RIGHTS RESERVED
all-rights-reserved  alle RECHTE VORBEHALTEN
all-rights-reserved  TOUS DROITS (réservés|reserves)
all-rights-reserved  todos los DERECHOS RESERVADOS
all-rights-reserved  RESERVADOS todos los DERECHOS
all-rights-reserved  todos os DIREITOS RESERVADOS
all-rights-reserved  tutti i DIRITTI (sono )?RISERVATI
all-rights-reserved  alle RECHTEN VOORBEHOUDEN
all-rights-reserved  WSZELKIE PRAWA zastrzeżone
"""

# Terms of use that do not name a specific licence.
_HINT_RULES = """
cc              CREATIVE COMMONS (licen[sc]ed?|lizenz)
cc              licen([sc]e|cia) CREATIVE COMMONS(?! (att?ribu|reconocimiento))
cc              some RIGHTS RESERVED
proprietary     PROPRIETARY and CONFIDENTIAL
proprietary     end USER licen[sc]e AGREEMENT
proprietary     for INTERNAL use only
non-commercial  for (personal (and |or )?)?non COMMERCIAL (use|purposes) only
non-commercial  for (personal (and |or )?)?NONCOMMERCIAL (use|purposes) only
non-commercial  COMMERCIAL use is (strictly )?(prohibited|forbidden|not permitted|not allowed)
non-commercial  for (academic |educational and )?RESEARCH (use|purposes) only
no-ai-training  not be used (to train|for training) ~ (ai|language|machine learning) MODELS
no-ai-training  text and data MINING ~ (reserved|prohibited)
"""

RULES = (
    *BASE_RULES,
    *_parse_rules(DENIAL, _NEGATION_RULES),
    *_build_spdx_rules(TAG, "SPDX license identifier( <term>)*() <id>(?! 0 )"),
    *_build_spdx_rules(TAG, "LICENSE( <term>)+() <id>(?! 0 )"),
    *_parse_rules(TAG, _CLASSIFIER_RULES),
    *_parse_rules(WORDING, _LICENSE_TEXT_RULES),
    *_parse_rules(ADDRESS, _URL_RULES),
    *_parse_rules(VERSIONED, _VERSIONED_NAME_RULES),
    *_build_spdx_rules(VERSIONED, "LICENSE() <id>( only)? (or|and|with)"),
    *_parse_rules(NAME, _NAME_RULES),
    *_parse_rules(HINT, _HINT_RULES),
)
