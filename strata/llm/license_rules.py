"""Signatures of software and content licences, as regular expressions over normalised text.

Normalised text is lower-case words with one space between them and digits apart
from dots: "Apache License, Version 2.0" reads ``apache license version 2 0``.
"""

from __future__ import annotations

import re
from typing import NamedTuple


class Signature(NamedTuple):
    """``pattern`` is tried on texts that hold ``keyword``; of two overlapping finds the lower ``priority`` wins."""

    label: str
    keyword: str
    pattern: str
    priority: int
    confidence: float


_V = "(?: version| v| ver)?(?: |(?<=v))"

#: Licence, keyword, wording of its name or notice, and the address of its text (or None).
LICENCES = (
    ("apache-2.0", "apache", f"(?:apache(?: software)? licen[sc]e|licensed under apache){_V}2(?: 0)?", "apache org licenses license 2 0"),
    ("apache-1.1", "apache", f"apache(?: software)? licen[sc]e{_V}1 1", "apache org licenses license 1 1"),
    ("apache-1.0", "apache", f"apache(?: software)? licen[sc]e{_V}1 0", "apache org licenses license 1 0"),
    ("agpl-3.0", "affero", f"(?:gnu )?affero general public licen[sc]e(?: agpl)?{_V}3(?: 0)?", "gnu org licenses agpl"),
    ("agpl-1.0", "affero", f"affero general public licen[sc]e{_V}1(?: 0)?", "affero org oagpl html"),
    ("lgpl-3.0", "lesser", f"(?:gnu )?lesser general public licen[sc]e(?: lgpl)?{_V}3(?: 0)?", "gnu org licenses lgpl 3 0"),
    ("lgpl-2.1", "lesser", f"(?:gnu )?lesser general public licen[sc]e(?: lgpl)?{_V}2 1", "gnu org licenses old licenses lgpl 2 1"),
    ("lgpl-2.0", "library", f"(?:gnu )?library general public licen[sc]e(?: lgpl)?{_V}2(?: 0)?", "gnu org licenses old licenses lgpl 2 0"),
    ("gpl-3.0", "general public", f"gnu general public licen[sc]e(?: gpl)?(?: as published by the free software foundation(?: either)?)?{_V}3(?: 0)?", "gnu org licenses gpl 3 0"),
    ("gpl-2.0", "general public", f"gnu general public licen[sc]e(?: gpl)?(?: as published by the free software foundation(?: either)?)?{_V}2(?: 0)?", "gnu org licenses old licenses gpl 2 0"),
    ("gpl-1.0", "general public", f"gnu general public licen[sc]e(?: gpl)?{_V}1(?: 0)?", "gnu org licenses old licenses gpl 1 0"),
    ("gfdl-1.3", "free documentation", f"gnu free documentation licen[sc]e{_V}1 3", "gnu org licenses fdl 1 3"),
    ("gfdl-1.2", "free documentation", f"gnu free documentation licen[sc]e{_V}1 2", "gnu org licenses old licenses fdl 1 2"),
    ("gfdl-1.1", "free documentation", f"gnu free documentation licen[sc]e{_V}1 1", "gnu org licenses old licenses fdl 1 1"),
    ("mit", "mit", "(?:the )?mit(?: x11)? licen[sc]e|(?:released|licensed|distributed) under (?:the )?(?:terms of the )?mit", "opensource org licenses mit"),
    ("mit-0", "no attribution", "mit no attribution(?: licen[sc]e)?", "opensource org license mit 0"),
    ("isc", "isc", "(?:the )?isc licen[sc]e", "opensource org licenses isc"),
    ("bsd-4-clause", "bsd", "(?:original|old|4 clause|four clause) bsd licen[sc]e|bsd 4 clause(?: licen[sc]e)?", None),
    ("bsd-3-clause", "bsd", "(?:new|modified|revised|3 clause|three clause) bsd licen[sc]e|bsd 3 clause(?: licen[sc]e)?", "opensource org licenses bsd 3 clause"),
    ("bsd-2-clause", "bsd", "(?:simplified|freebsd|2 clause|two clause) bsd licen[sc]e|bsd 2 clause(?: licen[sc]e)?", "opensource org licenses bsd 2 clause"),
    ("0bsd", "bsd", "(?:zero clause|0 clause|free public) bsd licen[sc]e|bsd zero clause licen[sc]e", "opensource org licenses 0bsd"),
    ("mpl-2.0", "mozilla", f"mozilla public licen[sc]e(?: mpl)?{_V}2(?: 0)?", "mozilla org mpl 2 0"),
    ("mpl-1.1", "mozilla", f"mozilla public licen[sc]e(?: mpl)?{_V}1 1", "mozilla org mpl 1 1"),
    ("mpl-1.0", "mozilla", f"mozilla public licen[sc]e(?: mpl)?{_V}1 0", "mozilla org mpl 1 0"),
    ("epl-2.0", "eclipse", f"eclipse public licen[sc]e(?: epl)?{_V}2(?: 0)?", "eclipse org legal epl 2 0"),
    ("epl-1.0", "eclipse", f"eclipse public licen[sc]e(?: epl)?{_V}1(?: 0)?", "eclipse org legal epl v10"),
    ("cddl-1.1", "common development", f"common development and distribution licen[sc]e(?: cddl)?{_V}1 1", None),
    ("cddl-1.0", "common development", f"common development and distribution licen[sc]e(?: cddl)?{_V}1 0", "opensource org licenses cddl1"),
    ("cpl-1.0", "common public", f"common public licen[sc]e{_V}1(?: 0)?", "opensource org licenses cpl1 0"),
    ("cpal-1.0", "common public attribution", f"common public attribution licen[sc]e{_V}1(?: 0)?", "opensource org licenses cpal 1 0"),
    ("ipl-1.0", "ibm", f"ibm public licen[sc]e{_V}1(?: 0)?", "opensource org licenses ipl 1 0"),
    ("eupl-1.2", "european union", f"european union public licen[sc]e(?: eupl)?{_V}1 2", "opensource org licenses eupl 1 2"),
    ("eupl-1.1", "european union", f"european union public licen[sc]e(?: eupl)?{_V}1 1", None),
    ("osl-3.0", "open software", f"open software licen[sc]e(?: osl)?{_V}3(?: 0)?", "opensource org licenses osl 3 0"),
    ("afl-3.0", "academic free", f"academic free licen[sc]e(?: afl)?{_V}3(?: 0)?", "opensource org licenses afl 3 0"),
    ("artistic-2.0", "artistic", f"artistic licen[sc]e{_V}2(?: 0)?", "opensource org licenses artistic 2 0"),
    ("artistic-1.0", "artistic", f"artistic licen[sc]e{_V}1(?: 0)?", "opensource org licenses artistic 1 0"),
    ("bsl-1.0", "boost", f"boost software licen[sc]e(?:{_V}1(?: 0)?)?", "boost org license 1 0"),
    ("busl-1.1", "business source", f"business source licen[sc]e(?:{_V}1 1)?", "mariadb com bsl11"),
    ("elastic-2.0", "elastic", f"elastic licen[sc]e(?:{_V}2(?: 0)?)?", "elastic co licensing elastic license"),
    ("sspl-1.0", "server side", f"server side public licen[sc]e(?:{_V}1(?: 0)?)?", "mongodb com licensing server side public license"),
    ("zlib", "zlib", "zlib(?: libpng)? licen[sc]e", "opensource org licenses zlib"),
    ("libpng-2.0", "png", f"png reference library licen[sc]e(?:{_V}2)?|libpng licen[sc]e{_V}2", None),
    ("unlicense", "unlicense", "(?:the )?unlicense", "unlicense org"),
    ("wtfpl", "wtfpl", "wtfpl public licen[sc]e|(?:released|licensed) under (?:the )?wtfpl", None),
    ("python-2.0", "python", f"python software foundation licen[sc]e(?:{_V}2)?", "python org psf license"),
    ("ruby", "ruby", "(?:the )?ruby licen[sc]e", "ruby lang org en about license"),
    ("php-3.01", "php", f"php licen[sc]e{_V}3 01", "php net license 3 01"),
    ("openssl", "openssl", "openssl licen[sc]e", "openssl org source license"),
    ("postgresql", "postgresql", "postgresql licen[sc]e", "opensource org licenses postgresql"),
    ("ncsa", "ncsa", "(?:university of illinois )?ncsa(?: open source)? licen[sc]e", "opensource org licenses ncsa"),
    ("ms-pl", "microsoft public", "microsoft public licen[sc]e", "opensource org licenses ms pl"),
    ("ms-rl", "microsoft reciprocal", "microsoft reciprocal licen[sc]e", "opensource org licenses ms rl"),
    ("upl-1.0", "universal permissive", f"universal permissive licen[sc]e(?:{_V}1(?: 0)?)?", "opensource org licenses upl"),
    ("blueoak-1.0.0", "blue oak", "blue oak model licen[sc]e(?: 1 0 0)?", "blueoakcouncil org license 1 0 0"),
    ("mulan-psl-2.0", "mulan", f"mulan permissive software licen[sc]e{_V}2", "license coscl org cn mulanpsl2"),
    ("ofl-1.1", "open font", f"(?:sil )?open font licen[sc]e(?:{_V}1 1)?", "scripts sil org ofl"),
    ("odbl-1.0", "open database", f"open database licen[sc]e(?: odbl)?(?:{_V}1 0)?", "opendatacommons org licenses odbl"),
    ("odc-by-1.0", "open data commons", f"open data commons attribution licen[sc]e(?:{_V}1 0)?", "opendatacommons org licenses by"),
    ("pddl-1.0", "public domain dedication", "public domain dedication and licen[sc]e", "opendatacommons org licenses pddl"),
    ("ogl-uk-3.0", "open government", f"open government licen[sc]e{_V}3(?: 0)?", "nationalarchives gov uk doc open government licence version 3"),
    ("cc0-1.0", "cc0", "cc0(?: 1 0)?(?: universal)?", "creativecommons org publicdomain zero 1 0"),
    ("public-domain", "public domain", "(?:released|placed|dedicated|is) (?:in|into|to) the public domain", "creativecommons org publicdomain mark 1 0"),
    ("openrail-m", "rail", "(?:bigscience|creativeml|bigcode)(?: open)? ?rail(?: m)? licen[sc]e", None),
    ("all-rights-reserved", "licen", "no licen[sc]e (?:is )?granted|unlicensed proprietary|proprietary licen[sc]e", None),
)

#: Further names, which lack the keyword above.
OTHER_NAMES = (
    ("bsd-4-clause", "clause licen", "(?:4|four) clause licen[sc]e"),
    ("python-2.0", "psf", "psf licen[sc]e"),
)

#: Names without a version, found where no longer signature covers them.
FAMILIES = (
    ("apache", "apache", "apache(?: software)? licen[sc]e"),
    ("gpl", "general public", "gnu general public licen[sc]e"),
    ("gpl", "gpl", "gnu gpl|(?:released|licensed|distributed) under (?:the )?gpl"),
    ("lgpl", "lesser", "(?:gnu )?lesser general public licen[sc]e"),
    ("agpl", "affero", "(?:gnu )?affero general public licen[sc]e"),
    ("bsd", "bsd", "bsd(?: style)? licen[sc]e"),
    ("mpl", "mozilla", "mozilla public licen[sc]e"),
    ("epl", "eclipse", "eclipse public licen[sc]e"),
    ("eupl", "european union", "european union public licen[sc]e"),
    ("artistic", "artistic", "artistic licen[sc]e"),
    ("gfdl", "free documentation", "gnu free documentation licen[sc]e"),
    ("cc", "creative commons", "creative commons(?: public)? licen[sc]e"),
)

#: Characteristic clauses of licence texts that may stand without the licence's name.
_GRANT = "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files(?: the software)? to deal"
_USE = "permission to use copy modify and(?: or)? distribute this software for any purpose with or without fee is hereby granted"
CLAUSES = (
    ("mit-0", "permission is hereby granted", f"{_GRANT} in the software (?:[^ ]+ ){{1,40}}?furnished to do so the software is provided"),
    ("mit", "permission is hereby granted", f"{_GRANT} in the software(?! (?:[^ ]+ ){{1,40}}?furnished to do so the software is provided)"),
    ("ncsa", "permission is hereby granted", f"{_GRANT} with the software"),
    ("bsl-1.0", "permission is hereby granted", "permission is hereby granted free of charge to any person or organization obtaining a copy of the software and accompanying documentation"),
    ("0bsd", "with or without fee", f"{_USE} the software is provided"),
    ("isc", "with or without fee", f"{_USE} provided that the above copyright notice and this permission notice appear in all copies"),
    ("bsd-4-clause", "all advertising materials", "all advertising materials mentioning features or use of this software must display the following acknowledge?ment"),
    ("bsd-3-clause", "neither the name", "provided with the distribution (?:3 |c )?neither the name"),
    ("bsd-2-clause", "provided with the distribution", "provided with the distribution this software is provided by"),
    ("bsd", "redistribution and use", "redistribution and use in source and binary forms"),
    ("apache-2.0", "unless required by applicable law", "unless required by applicable law or agreed to in writing software distributed under the licen[sc]e is distributed on an as is basis"),
    ("zlib", "in no event will the authors", "without any express or implied warranty in no event will the authors be held liable for any damages arising from the use of this software"),
    ("postgresql", "without a written agreement", "for any purpose without fee and without a written agreement is hereby granted"),
    ("unlicense", "unencumbered software", "this is free and unencumbered software released into the public domain"),
    ("wtfpl", "do what the fuck", "do what the fuck you want to(?: public licen[sc]e)?"),
)

CC_TERMS = {
    "by": "attribution",
    "by-sa": "attribution share ?alike",
    "by-nd": "attribution no ?deriv(?:ative)?s(?: works)?",
    "by-nc": "attribution non ?commercial",
    "by-nc-sa": "attribution non ?commercial share ?alike",
    "by-nc-nd": "attribution non ?commercial no ?deriv(?:ative)?s(?: works)?",
}
CC_VERSIONS = ("4.0", "3.0", "2.5", "2.0", "1.0")


def _plain(label: str) -> str:
    return re.sub("[^a-z0-9]+", " ", label)


def signatures() -> list[Signature]:
    """All signatures in order of priority: machine-readable tags, addresses, names with a version, names alone, clauses."""
    names = [*LICENCES]
    others = [*OTHER_NAMES]
    for terms, wording in CC_TERMS.items():
        for version in CC_VERSIONS:
            short, v = f"cc {_plain(terms)}", _plain(version)
            names.append((f"cc-{terms}-{version}", f"{short} {v}", f"{short} {v}", f"creativecommons org licenses {_plain(terms)} {v}"))
            others.append((f"cc-{terms}-{version}", "creative commons", f"creative commons {wording}(?: licen[sc]e)?(?: {v}| version {v})"))
    tags = [(x[0], f"identifier {_plain(x[0])}", f"spdx licen[sc]e identifier {_plain(x[0])}(?: only| or later)?", 1.0) for x in names]
    addresses = [(x[0], x[3], x[3], 0.95) for x in names if x[3]]
    wordings = [(x[0], x[1], x[2], 0.9) for x in [*names, *others]]
    bare = []
    for terms, wording in reversed(CC_TERMS.items()):
        bare.append((f"cc-{terms}", f"cc {_plain(terms)}", f"cc {_plain(terms)}", 0.7))
        bare.append((f"cc-{terms}", "creative commons", f"creative commons {wording}", 0.7))
    bare += [(*x, 0.7) for x in FAMILIES]
    clauses = [(*x, 0.6) for x in CLAUSES]
    every = [*tags, *addresses, *wordings, *bare, *clauses]
    return [Signature(label, key, pattern, i, sure) for i, (label, key, pattern, sure) in enumerate(every)]


def _needs_licence(pattern: str) -> bool:
    """Whether "licen" stands in every text that ``pattern`` matches."""
    group = re.compile(r"\((?:\?:|\?<=|\?!)?([^()]*)\)(\?|\{[^}]*\}\??)?")
    while found := group.search(pattern):
        sure = not found[2] and "(?!" not in found[0] and _everywhere(found[1])
        pattern = pattern[: found.start()] + ("licen" if sure else "_") + pattern[found.end() :]
    return _everywhere(pattern)


def _everywhere(alternatives: str) -> bool:
    return all("licen" in x for x in alternatives.split("|"))


def gates(rules: list[Signature]) -> list[str]:
    """Texts of which every find of ``rules`` holds one: "licen", and the keywords of those that do without it."""
    return ["licen", *dict.fromkeys(f" {r.keyword} " for r in rules if not _needs_licence(r.pattern))]
