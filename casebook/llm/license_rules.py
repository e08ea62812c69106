"""Detection rules for software, data and content licenses, and for notices that restrict reuse.

Patterns match whole lowercase words separated by single spaces, so "Apache-2.0" is normalized to
``apache 2 0``. Any text that a pattern matches must contain one of the rule's keywords. Labels
follow the SPDX identifiers where a statement is specific enough to have one.
"""

from __future__ import annotations

from typing import NamedTuple


class Evidence(NamedTuple):
    """The priority (for resolving overlapping matches) and confidence of a type of evidence."""

    priority: int
    confidence: float


NEGATION = Evidence(60, 0.0)
LICENSE_TEXT = Evidence(50, 1.0)
LICENSE_URL = Evidence(40, 0.95)
VERSION = Evidence(30, 0.9)
NAME = Evidence(20, 0.75)
HINT = Evidence(10, 0.4)


class Rule(NamedTuple):
    """A license detection rule. A rule without a ``label`` only suppresses overlapping matches."""

    label: str | None
    keywords: str
    pattern: str
    evidence: Evidence


# Macros expanded in the patterns below.
_PATTERN_MACROS = {
    "<GPL>": "(?<!lesser )(?<!library )(?<!affero )(?:(?:general public <L>|gpl) <FSF><V>|gplv?)",
    "<LGPL>": "(?:(?:(?:lesser|library) (?:general public <L>|gpl)|lgpl) <FSF><V>|lgplv?)",
    "<AGPL>": "(?:(?:affero (?:general public <L>|gpl)|agpl) <FSF><V>|agplv?)",
    "<L>": "licen[cs]e",
    "<V>": "(?:version |ver |v ?)?",
    "<FSF>": "(?:as published by the free software foundation )?(?:either )?",
    "<LATER>": "(?:of the licen[cs]e )?or (?:at your option )?(?:any )?later(?: version)?",
    "<CC>": "creative commons (?:licen[cs]e )?attribution",
    "<NC>": "non ?commercial",
    "<ND>": "no ?deriv(?:s|atives?)(?: works)?",
    "<SA>": "share ?alike",
    "<GAP>": "(?:[^ ]+ ){0,12}?",
}


def _rules(evidence: Evidence, *signatures: tuple[str | None, str, str]) -> list[Rule]:
    rules = []
    for label, keywords, pattern in signatures:
        for macro, expansion in _PATTERN_MACROS.items():
            pattern = pattern.replace(macro, expansion)
        rules.append(Rule(label, keywords, pattern, evidence))
    return rules


# The three most common license families, matched by name. These come first in RULES.
FAMILY_RULES = _rules(
    NAME,
    ("mit", "mit", "mit license"),
    ("apache", "apache", "apache license"),
    ("gpl", "general", "general public license"),
)

_NEGATION_RULES = _rules(
    NEGATION,
    (
        None,
        "under",
        "(?:not|never) (?:licen[cs]ed|released|available) under (?:[^ ]+ ){1,5}?<L>",
    ),
    (
        None,
        "longer",
        "no longer (?:licen[cs]ed|released|available) under (?:[^ ]+ ){1,5}?<L>",
    ),
    (None, "incompatible", "incompatible with the (?:[^ ]+ ){1,4}?<L>"),
    (None, "domain", "not (?:yet )?(?:in|part of) the public domain"),
    (None, "artistic", "(?:takes?|took|taken|taking|some|much|of) artistic <L>"),
    (None, "domain", "public domain (?:names?|registry|controllers?|suffix)"),
)

_LICENSE_TEXT_RULES = _rules(
    LICENSE_TEXT,
    (
        "mit",
        "obtaining",
        "granted free of charge to any person obtaining a copy of this software",
    ),
    (
        "mit",
        "substantial",
        "included in all copies or substantial portions of the software",
    ),
    (
        "x11",
        "consortium",
        "the name of the x consortium shall not be used in advertising",
    ),
    (
        "isc",
        "hereby",
        "for any purpose with or without fee is hereby granted provided that",
    ),
    (
        "0bsd",
        "hereby",
        "with or without fee is hereby granted the software is provided",
    ),
    ("bsd", "redistribution", "redistribution and use in source and binary forms"),
    (
        "bsd-3-clause",
        "endorse",
        "neither the name of <GAP>contributors may be used to endorse",
    ),
    (
        "bsd-4-clause",
        "advertising",
        "all advertising materials mentioning features or use of this",
    ),
    (
        "apache-2.0",
        "asf",
        "licensed to the apache software foundation asf under one or more",
    ),
    (
        "apache-2.0",
        "reproduction",
        "terms and conditions for use reproduction and distribution",
    ),
    ("mpl-2.0", "mpl", "if a copy of the mpl was not distributed with this file"),
    (
        "gpl-3.0",
        "copyleft",
        "general public license is a free copyleft license for software",
    ),
    (
        "gpl-2.0",
        "licenses",
        "licenses for most software are designed to take away your freedom",
    ),
    (
        "agpl-3.0",
        "affero",
        "affero general public license is a free copyleft license for software",
    ),
    ("gfdl", "invariant", "with no invariant sections (?:with )?no front cover texts"),
    (
        "bsl-1.0",
        "obtaining",
        "free of charge to any person or organization obtaining a copy",
    ),
    (
        "zlib",
        "misrepresented",
        "the origin of this software must not be misrepresented",
    ),
    ("zlib", "plainly", "altered source versions must be plainly marked as such"),
    (
        "unlicense",
        "unencumbered",
        "free and unencumbered software released into the public domain",
    ),
    (
        "cc0-1.0",
        "waived",
        "waived all copyright and related (?:or|and) neighbou?ring rights",
    ),
    ("json", "evil", "the software shall be used for good not evil"),
    ("beerware", "beer", "you think this stuff is worth it you can buy me a beer"),
    ("blessing", "blessing", "in place of a legal notice here is a blessing"),
    (
        "postgresql",
        "hereby",
        "without fee and without a written agreement is hereby granted",
    ),
    ("ofl-1.1", "font", "to any person obtaining a copy of the font software"),
    (
        "fsfap",
        "royalty",
        "without modification are permitted in any medium without royalty",
    ),
    (
        "fsful",
        "unlimited",
        "free software foundation gives unlimited permission to copy",
    ),
    (
        "hpnd",
        "supporting",
        "notice and this permission notice appear in supporting documentation",
    ),
    ("ncsa", "restriction", "to deal with the software without restriction"),
    ("unicode", "unicode", "to any person obtaining a copy of the unicode data files"),
    (
        "epl",
        "eclipse",
        "program is provided under the terms of this eclipse public <L>",
    ),
    ("busl-1.1", "licensor", "licensor may make an additional use grant"),
    (
        "elastic-2.0",
        "hosted",
        "not provide the software to third parties as a hosted or managed",
    ),
    (
        "commons-clause",
        "sell",
        "license does not grant to you the right to sell the software",
    ),
    (
        "cc-by",
        "unrestricted",
        "unrestricted use distribution and reproduction in any medium",
    ),
    ("ogl-uk", "sector", "contains public sector information licensed under"),
)

_URL_RULES = _rules(
    LICENSE_URL,
    ("apache-2.0", "apache", "apache org licenses license 2 0"),
    ("apache-1.1", "apache", "apache org licenses license 1 1"),
    ("mit", "opensource", "opensource org licenses? mit"),
    ("mit", "mit", "mit license org"),
    ("isc", "opensource", "opensource org licenses? isc"),
    ("bsd-2-clause", "opensource", "opensource org licenses? bsd 2 clause"),
    ("bsd-3-clause", "opensource", "opensource org licenses? bsd 3 clause"),
    ("gpl", "gnu", "gnu org (?:licenses|copyleft) gpl"),
    ("gpl-2.0", "gnu", "gnu org licenses (?:old licenses )?gpl 2 0"),
    ("gpl-3.0", "gnu", "gnu org licenses gpl 3 0"),
    ("lgpl-2.1", "gnu", "gnu org licenses (?:old licenses )?lgpl 2 1"),
    ("lgpl-3.0", "gnu", "gnu org licenses lgpl 3 0"),
    ("agpl-3.0", "gnu", "gnu org licenses agpl(?: 3 0)?"),
    ("gfdl", "gnu", "gnu org (?:licenses|copyleft) fdl"),
    ("mpl-2.0", "mozilla", "mozilla org (?:en us )?mpl 2 0"),
    ("epl-1.0", "eclipse", "eclipse org legal epl v10"),
    ("epl-2.0", "eclipse", "eclipse org legal epl (?:2 0|v20)"),
    ("bsl-1.0", "boost", "boost org license 1 0 txt"),
    ("unlicense", "unlicense", "unlicense org"),
    ("wtfpl", "wtfpl", "wtfpl net"),
    ("ofl-1.1", "sil openfontlicense", "scripts sil org ofl|openfontlicense org"),
    ("lppl", "lppl", "latex project org lppl"),
    ("php-3.01", "php", "php net license 3 01"),
    ("cc-by", "creativecommons", "creativecommons org licenses by"),
    ("cc-by-sa", "creativecommons", "creativecommons org licenses by sa"),
    ("cc-by-nd", "creativecommons", "creativecommons org licenses by nd"),
    ("cc-by-nc", "creativecommons", "creativecommons org licenses by nc"),
    ("cc-by-nc-sa", "creativecommons", "creativecommons org licenses by nc sa"),
    (
        "cc-by-nc-nd",
        "creativecommons",
        "creativecommons org licenses by (?:nc nd|nd nc)",
    ),
    ("cc0-1.0", "creativecommons", "creativecommons org publicdomain zero"),
    ("public-domain", "creativecommons", "creativecommons org publicdomain mark"),
    ("odbl-1.0", "opendatacommons", "opendatacommons org licenses odbl"),
    ("odc-by-1.0", "opendatacommons", "opendatacommons org licenses by"),
    ("pddl-1.0", "opendatacommons", "opendatacommons org licenses pddl"),
    (
        "ogl-uk",
        "nationalarchives",
        "nationalarchives gov uk doc open government licence",
    ),
)

_VERSION_RULES = _rules(
    VERSION,
    ("apache-1.0", "apache", "apache (?:software )?<L> <V>1 0"),
    ("apache-1.1", "apache", "apache (?:software )?<L> <V>1 1"),
    ("apache-2.0", "apache", "apache (?:software )?<L> <V>2(?: 0)?"),
    (
        "apache-2.0",
        "apache",
        "apache <V>2(?: 0)? <L>d?|(?:<L>|identifier|under) apache <V>2 0",
    ),
    ("gpl-1.0", "general gpl gplv1 gpl1", "<GPL>1(?: 0)?"),
    ("gpl-2.0", "general gpl gplv2 gpl2", "<GPL>2(?: 0)?"),
    ("gpl-3.0", "general gpl gplv3 gpl3", "<GPL>3(?: 0)?"),
    ("gpl-2.0", "general", "version 2 of the gnu general public <L>"),
    ("gpl-3.0", "general", "version 3 of the gnu general public <L>"),
    ("gpl-2.0-or-later", "general gpl gplv2 gpl2", "<GPL>2(?: 0)? <LATER>"),
    ("gpl-3.0-or-later", "general gpl gplv3 gpl3", "<GPL>3(?: 0)? <LATER>"),
    ("lgpl-2.0", "lesser library lgpl lgplv2 lgpl2", "<LGPL>2(?: 0)?"),
    ("lgpl-2.1", "lesser library lgpl lgplv2 lgpl2", "<LGPL>2 1"),
    ("lgpl-3.0", "lesser library lgpl lgplv3 lgpl3", "<LGPL>3(?: 0)?"),
    ("lgpl-2.1-or-later", "lesser library lgpl lgplv2 lgpl2", "<LGPL>2 1 <LATER>"),
    ("lgpl-3.0-or-later", "lesser library lgpl lgplv3 lgpl3", "<LGPL>3(?: 0)? <LATER>"),
    ("agpl-3.0", "affero agpl agplv3 agpl3", "<AGPL>3(?: 0)?"),
    ("agpl-3.0-or-later", "affero agpl agplv3 agpl3", "<AGPL>3(?: 0)? <LATER>"),
    ("gfdl-1.2", "documentation gfdl", "(?:free documentation <L>|gfdl) <V>1 2"),
    ("gfdl-1.3", "documentation gfdl", "(?:free documentation <L>|gfdl) <V>1 3"),
    ("mpl-1.1", "mozilla mpl", "(?:mozilla public <L>|mpl) <V>1 1"),
    ("mpl-2.0", "mozilla mpl", "(?:mozilla public <L>|mpl) <V>2(?: 0)?"),
    ("epl-1.0", "eclipse epl", "(?:eclipse public <L>|epl) <V>1 0"),
    ("epl-2.0", "eclipse epl", "(?:eclipse public <L>|epl) <V>2 0"),
    ("eupl-1.1", "union eupl", "(?:european union public <L>|eupl) <V>1 1"),
    ("eupl-1.2", "union eupl", "(?:european union public <L>|eupl) <V>1 2"),
    (
        "cddl-1.0",
        "distribution cddl",
        "(?:common development and distribution <L>|cddl) <V>1 0",
    ),
    (
        "cddl-1.1",
        "distribution cddl",
        "(?:common development and distribution <L>|cddl) <V>1 1",
    ),
    ("artistic-1.0", "artistic", "artistic (?:<L> )?<V>1 0"),
    ("artistic-2.0", "artistic", "artistic (?:<L> )?<V>2 0"),
    ("afl-2.1", "academic afl", "(?:academic free <L>|afl) <V>2 1"),
    ("afl-3.0", "academic afl", "(?:academic free <L>|afl) <V>3 0"),
    ("osl-3.0", "software osl", "(?:open software <L>|osl) <V>3 0"),
    ("ecl-2.0", "educational ecl", "(?:educational community <L>|ecl) <V>2 0"),
    ("apsl-2.0", "apple apsl", "(?:apple public source <L>|apsl) <V>2 0"),
    (
        "lppl-1.3",
        "latex lppl",
        "(?:latex project public <L>|lppl) (?:either )?<V>1 3[a-c]?",
    ),
    ("php-3.01", "php", "php <L> <V>3 01|version 3 01 of the php <L>"),
    ("psf-2.0", "python psf", "(?:python software foundation <L>|psf) <V>2(?: 0)?"),
    ("zpl-2.1", "zope zpl", "(?:zope public <L>|zpl) <V>2 1"),
    ("cecill-2.1", "cecill", "cecill (?:<L> )?<V>2 1"),
    ("ofl-1.1", "font ofl", "(?:open font <L>|ofl) <V>1 1"),
    ("upl-1.0", "permissive upl", "universal permissive <L>|upl 1 0"),
    ("busl-1.1", "business busl", "business source <L>|busl 1 1"),
    ("elastic-2.0", "elastic", "elastic <L> <V>2(?: 0)?"),
    ("mulanpsl-2.0", "mulan mulanpsl", "mulan ?psl <V>2(?: 0)?"),
    ("mit-0", "mit", "mit no attribution|mit 0 <L>|identifier mit 0"),
    ("mit", "spdx", "spdx license identifier mit(?! 0)"),
    ("isc", "spdx", "spdx license identifier isc"),
    ("zlib", "spdx", "spdx license identifier zlib"),
    ("bsl-1.0", "spdx", "spdx license identifier bsl 1 0"),
    ("0bsd", "bsd 0bsd", "0bsd|bsd zero clause|zero clause bsd"),
    ("bsd-2-clause", "bsd", "bsd (?:2|two) clause|(?:(?:2|two) clause|simplified) bsd"),
    ("bsd-3-clause", "bsd", "bsd (?:3|three) clause|(?:3|three) clause bsd"),
    ("bsd-3-clause", "bsd", "(?:new|revised|modified) bsd <L>"),
    (
        "bsd-4-clause",
        "bsd",
        "bsd (?:4|four) clause|(?:4|four) clause bsd|original bsd <L>",
    ),
    ("cc-by", "cc commons", "cc by(?= [1-4] [05]| <L>)|<CC>"),
    ("cc-by-sa", "cc commons", "cc by sa|<CC> <SA>"),
    ("cc-by-nd", "cc commons", "cc by nd|<CC> <ND>"),
    ("cc-by-nc", "cc commons", "cc by nc|<CC> <NC>"),
    ("cc-by-nc-sa", "cc commons", "cc by nc sa|<CC> <NC> <SA>"),
    ("cc-by-nc-nd", "cc commons", "cc by nc nd|<CC> <NC> <ND>"),
    ("cc0-1.0", "cc0 commons", "cc0(?: 1 0)?|creative commons zero"),
    (
        "cc-by-sa",
        "namensnennung",
        "namensnennung weitergabe unter gleichen bedingungen",
    ),
    ("cc-by-nc", "namensnennung", "namensnennung nicht ?kommerziell"),
    ("cc-by-sa", "partage", "attribution partage dans les mêmes conditions"),
    ("cc-by-nc", "commerciale", "attribution pas d(?: |’)utilisation commerciale"),
    (
        "cc-by-sa",
        "atribución reconocimiento",
        "(?:atribución|reconocimiento) compartir ?igual",
    ),
    (
        "cc-by-nc",
        "atribución reconocimiento",
        "(?:atribución|reconocimiento) no ?comercial",
    ),
    (
        "cdla-permissive",
        "permissive",
        "(?:community data <L> agreement|cdla) permissive",
    ),
    ("cdla-sharing", "sharing", "(?:community data <L> agreement|cdla) sharing"),
    ("polyform-noncommercial", "polyform", "polyform <NC>"),
    ("polyform-small-business", "polyform", "polyform small business"),
    ("dl-de-by-2.0", "datenlizenz", "datenlizenz deutschland namensnennung"),
    ("dl-de-zero-2.0", "datenlizenz", "datenlizenz deutschland zero"),
)

_NAME_RULES = _rules(
    NAME,
    (
        "mit",
        "mit",
        "mit (?:licence|licen[cs]ed|style <L>|lizenz)|licen[cs]ed under mit",
    ),
    ("mit", "expat", "expat <L>"),
    (
        "apache",
        "apache",
        "apache (?:licence|software <L>|lizenz)|licen(?:ce|cia) apache",
    ),
    ("gpl", "gnu general", "general public licence|gnu (?:gpl|public <L>)"),
    ("gpl", "publique pública", "licence publique générale|licencia pública general"),
    (
        "lgpl",
        "lesser library lgpl",
        "(?:lesser|library) (?:general public <L>|gpl)|lgpl",
    ),
    ("agpl", "affero agpl", "affero (?:general public <L>|gpl)|agpl"),
    ("gfdl", "documentation gfdl", "free documentation <L>|gfdl"),
    ("ngpl", "nethack", "nethack general public <L>"),
    ("bsd", "bsd", "bsd (?:style |like )?<L>d?"),
    ("bsd-2-clause", "freebsd", "freebsd <L>"),
    ("bsd-3-clause-clear", "bsd", "clear bsd <L>"),
    ("isc", "isc", "isc <L>"),
    ("x11", "x11", "x11 <L>"),
    ("zlib", "zlib", "zlib (?:libpng )?<L>"),
    ("libpng", "libpng", "libpng <L>"),
    ("bsl-1.0", "boost", "boost software <L>"),
    ("mpl", "mozilla", "mozilla public <L>"),
    ("npl", "netscape", "netscape public <L>"),
    ("epl", "eclipse", "eclipse public <L>"),
    ("edl-1.0", "eclipse", "eclipse distribution <L>"),
    ("cpl-1.0", "common", "common public <L>"),
    ("cpal-1.0", "attribution", "common public attribution <L>"),
    ("ipl-1.0", "ibm", "ibm public <L>"),
    ("cddl", "distribution", "common development and distribution <L>"),
    ("eupl", "union eupl", "european union public <L>|eupl"),
    ("artistic", "artistic", "(?:perl|the|clarified) artistic <L>"),
    ("artistic", "perl", "same terms as perl itself"),
    ("afl", "academic", "academic free <L>"),
    ("osl", "software", "open software <L>"),
    ("ms-pl", "microsoft", "microsoft public <L>"),
    ("ms-rl", "microsoft", "microsoft reciprocal <L>"),
    ("rpl", "reciprocal", "reciprocal public <L>"),
    ("qpl-1.0", "q", "q public <L>"),
    ("spl-1.0", "sun", "sun public <L>"),
    ("sissl", "sun", "sun industry standards source <L>"),
    ("sspl-1.0", "server sspl", "server side public <L>|sspl"),
    ("ncsa", "ncsa", "ncsa open source <L>"),
    ("nasa-1.3", "nasa", "nasa open source agreement"),
    ("psf", "python psf", "(?:python software foundation|psf) <L>"),
    ("ruby", "ruby", "ruby <L>|same terms as ruby"),
    ("php", "php", "php <L>"),
    ("postgresql", "postgresql", "postgresql <L>"),
    ("openssl", "openssl ssleay", "(?:openssl|ssleay) <L>"),
    ("oldap", "openldap", "openldap public <L>"),
    ("sleepycat", "sleepycat", "sleepycat (?:public )?<L>"),
    ("vim", "vim", "vim <L>"),
    ("curl", "curl", "curl <L>"),
    ("icu", "icu", "icu <L>"),
    ("ftl", "freetype", "freetype (?:project )?<L>"),
    ("imagemagick", "imagemagick", "imagemagick <L>"),
    ("w3c", "w3c", "w3c (?:software|document) (?:and document )?(?:notice and )?<L>"),
    ("unicode", "unicode", "unicode (?:inc )?<L>"),
    ("lppl", "latex", "latex project public <L>"),
    ("cecill", "cecill", "cecill"),
    ("cecill-b", "cecill", "cecill b"),
    ("cecill-c", "cecill", "cecill c"),
    ("blueoak-1.0.0", "oak", "blue oak model <L>"),
    ("hippocratic", "hippocratic", "hippocratic <L>"),
    ("unlicense", "unlicense", "(?:the|identifier) unlicense"),
    ("wtfpl", "wtfpl", "wtfpl"),
    ("beerware", "beer beerware", "beer ?ware <L>"),
    ("commons-clause", "commons", "commons clause"),
    ("ofl", "font", "open font <L>"),
    ("ubuntu-font", "ubuntu", "ubuntu font <L>"),
    ("cern-ohl", "cern", "cern (?:open hardware <L>|ohl)"),
    ("solderpad", "solderpad", "solderpad hardware <L>"),
    ("odbl-1.0", "database odbl", "open database <L>|odbl"),
    ("odc-by-1.0", "commons odc", "open data commons attribution <L>|odc by"),
    ("pddl-1.0", "dedication", "public domain dedication and <L>"),
    ("ogl-uk", "government", "open government licence"),
    ("ogl-canada", "canada", "open government <L> canada"),
    ("etalab", "ouverte", "licence ouverte"),
    ("nlod", "norwegian", "norwegian <L> for open government data"),
    ("c-uda", "computational", "computational use of data agreement"),
    ("lal", "art", "free art <L>|licence art libre"),
    ("opl", "publication", "open publication <L>"),
    ("open-game", "game", "open game <L>"),
    (
        "openrail",
        "openrail rail",
        "open ?rail(?: [ms])? <L>|(?:creativeml|bigscience) open ?rail",
    ),
    ("classpath-exception", "classpath", "classpath exception"),
    ("llvm-exception", "llvm", "llvm exceptions?"),
    ("gcc-exception", "gcc", "gcc runtime library exception"),
    (
        "public-domain",
        "domain",
        "(?:released|placed|dedicated) (?:in|into|to) the public domain",
    ),
)

_HINT_RULES = _rules(
    HINT,
    ("all-rights-reserved", "reserved", "all rights reserved"),
    ("all-rights-reserved", "vorbehalten", "alle rechte vorbehalten"),
    ("all-rights-reserved", "droits", "tous droits r(?:é|e)serv(?:é|e)s"),
    ("all-rights-reserved", "derechos", "todos los derechos reservados"),
    ("all-rights-reserved", "direitos", "todos os direitos reservados"),
    ("all-rights-reserved", "diritti", "tutti i diritti (?:sono )?riservati"),
    ("all-rights-reserved", "voorbehouden", "alle rechten voorbehouden"),
    ("creative-commons", "commons", "creative commons"),
    ("creative-commons", "reserved", "some rights reserved"),
    ("public-domain", "domain", "(?:is|are) in the public domain"),
    ("public-domain", "copyright", "no known copyright(?: restrictions)?"),
    (
        "proprietary",
        "proprietary",
        "proprietary and confidential|confidential and proprietary",
    ),
    (
        "proprietary",
        "prohibited",
        "unauthori[sz]ed (?:copying|reproduction|use) <GAP>prohibited",
    ),
    ("proprietary", "reproduced", "no part of this <GAP>may be reproduced"),
    (
        "proprietary",
        "rewritten",
        "may not be published broadcast rewritten or redistributed",
    ),
    ("proprietary", "agreement", "end user <L> agreement"),
    ("non-commercial", "commercial noncommercial", "for <NC> (?:use|purposes) only"),
    ("non-commercial", "commercial", "not for commercial use"),
    ("research-only", "research", "for (?:academic )?research (?:use|purposes) only"),
    (
        "no-model-training",
        "train training",
        "not be used (?:to train|for training) <GAP>models?",
    ),
    (
        "no-model-training",
        "mining",
        "text and data mining <GAP>(?:reserved|prohibited)",
    ),
)

RULES = (
    *FAMILY_RULES,
    *_NEGATION_RULES,
    *_LICENSE_TEXT_RULES,
    *_URL_RULES,
    *_VERSION_RULES,
    *_NAME_RULES,
    *_HINT_RULES,
)
