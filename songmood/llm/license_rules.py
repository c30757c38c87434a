"""The signature rules of the license scan.

A rule is (label, priority, confidence, keyword, regex): the regex is tried
only on texts that contain the keyword in lower case. Each known license has
three rules, for an SPDX tag, for a grant ("licensed under ...") and for its
bare name; some also have sentences of their text.
"""

from __future__ import annotations

from typing import NamedTuple


class Rule(NamedTuple):
    label: str
    priority: int
    confidence: float
    keyword: str
    regex: str


#: (label, keyword, SPDX tag, name). A space in a name stands for any white space.
LICENSES = [
    ("mit", "licen", r"MIT", r"(?:MIT|Expat) licen[cs]e"),
    ("mit-0", "mit", r"MIT-0", r"MIT no attribution(?: licen[cs]e)?"),
    ("apache", "apache", r"Apache-\d\.\d", r"apache (?:software )?licen[cs]e"),
    ("apache-2.0", "apache", r"Apache-2\.0", r"apache (?:software )?licen[cs]e,?(?: version)? (?:v\.? ?)?2(?:\.0)?"),
    ("apache-1.1", "apache", r"Apache-1\.1", r"apache (?:software )?licen[cs]e,?(?: version)? (?:v\.? ?)?1\.1"),
    ("gpl", "public", r"GPL-\d\.\d(?:-only|-or-later|\+)?", r"(?:GNU )?general public licen[cs]e"),
    ("gpl-2.0", "2", r"GPL-2\.0(?:-only|-or-later|\+)?", r"(?:(?:GNU )?general public licen[cs]e,?(?: version)?|(?:GNU )?GPL) ?v? ?2(?:\.0)?"),
    ("gpl-3.0", "3", r"GPL-3\.0(?:-only|-or-later|\+)?", r"(?:(?:GNU )?general public licen[cs]e,?(?: version)?|(?:GNU )?GPL) ?v? ?3(?:\.0)?"),
    ("lgpl", "l", r"LGPL-\d\.\d(?:-only|-or-later|\+)?", r"(?:GNU )?(?:lesser|library) general public licen[cs]e"),
    ("lgpl-2.1", "2.1", r"LGPL-2\.1(?:-only|-or-later|\+)?", r"(?:(?:GNU )?lesser general public licen[cs]e,?(?: version)?|(?:GNU )?LGPL) ?v? ?2\.1"),
    ("lgpl-3.0", "3", r"LGPL-3\.0(?:-only|-or-later|\+)?", r"(?:(?:GNU )?lesser general public licen[cs]e,?(?: version)?|(?:GNU )?LGPL) ?v? ?3(?:\.0)?"),
    ("agpl", "a", r"AGPL-\d\.\d(?:-only|-or-later|\+)?", r"(?:GNU )?affero general public licen[cs]e"),
    ("agpl-3.0", "3", r"AGPL-3\.0(?:-only|-or-later|\+)?", r"(?:(?:GNU )?affero general public licen[cs]e,?(?: version)?|(?:GNU )?AGPL) ?v? ?3(?:\.0)?"),
    ("gfdl", "documentation", r"GFDL-\d\.\d(?:-only|-or-later)?", r"(?:GNU )?free documentation licen[cs]e"),
    ("bsd", "bsd", r"BSD-\d-Clause", r"(?:modified |new |revised |simplified )?BSD(?:-style)? licen[cs]e"),
    ("bsd-2-clause", "bsd", r"BSD-2-Clause", r"(?:2|two)[- ]clause BSD(?: licen[cs]e)?"),
    ("bsd-3-clause", "bsd", r"BSD-3-Clause", r"(?:3|three)[- ]clause BSD(?: licen[cs]e)?"),
    ("bsd-4-clause", "bsd", r"BSD-4-Clause", r"(?:4|four)[- ]clause BSD(?: licen[cs]e)?"),
    ("0bsd", "bsd", r"0BSD", r"zero[- ]clause BSD(?: licen[cs]e)?"),
    ("isc", "isc", r"ISC", r"ISC licen[cs]e"),
    ("mpl", "mozilla", r"MPL-\d\.\d", r"mozilla public licen[cs]e"),
    ("mpl-2.0", "mozilla", r"MPL-2\.0", r"mozilla public licen[cs]e,?(?: version)? ?v? ?2\.0"),
    ("mpl-1.1", "mozilla", r"MPL-1\.1", r"mozilla public licen[cs]e,?(?: version)? ?v? ?1\.1"),
    ("epl", "eclipse", r"EPL-\d\.\d", r"eclipse public licen[cs]e"),
    ("edl-1.0", "eclipse", r"EDL-1\.0", r"eclipse distribution licen[cs]e"),
    ("cddl", "distribution", r"CDDL-\d\.\d", r"common development and distribution licen[cs]e"),
    ("cpl-1.0", "common", r"CPL-1\.0", r"common public licen[cs]e"),
    ("eupl", "european", r"EUPL-\d\.\d", r"european union public licen[cs]e"),
    ("osl-3.0", "open", r"OSL-3\.0", r"open software licen[cs]e"),
    ("afl-3.0", "academic", r"AFL-3\.0", r"academic free licen[cs]e"),
    ("artistic", "artistic", r"Artistic-\d\.\d", r"(?:perl )?artistic licen[cs]e"),
    ("bsl-1.0", "boost", r"BSL-1\.0", r"boost software licen[cs]e"),
    ("busl-1.1", "business", r"BUSL-1\.1", r"business source licen[cs]e"),
    ("zlib", "zlib", r"Zlib", r"zlib(?:/libpng)? licen[cs]e"),
    ("libpng", "libpng", r"Libpng", r"libpng licen[cs]e"),
    ("unlicense", "unlicense", r"Unlicense", r"the unlicense"),
    ("wtfpl", "public", r"WTFPL", r"do what the f\S+ you want to public licen[cs]e"),
    ("cc0-1.0", "cc0", r"CC0-1\.0", r"(?:creative commons )?CC0(?: 1\.0)?(?: universal)?"),
    ("cc-by", "creative", r"CC-BY-\d\.\d", r"creative commons attribution(?: \d\.\d)?(?: international)?(?: licen[cs]e)?"),
    ("cc-by-sa", "creative", r"CC-BY-SA-\d\.\d", r"creative commons attribution[- ]share ?alike(?: \d\.\d)?(?: international)?(?: licen[cs]e)?"),
    ("cc-by-nc", "creative", r"CC-BY-NC-\d\.\d", r"creative commons attribution[- ]non ?commercial(?: \d\.\d)?(?: international)?(?: licen[cs]e)?"),
    ("cc-by-nd", "creative", r"CC-BY-ND-\d\.\d", r"creative commons attribution[- ]no ?deriv(?:ative)?s?(?: \d\.\d)?(?: international)?(?: licen[cs]e)?"),
    ("odbl-1.0", "database", r"ODbL-1\.0", r"open (?:data commons open )?database licen[cs]e"),
    ("odc-by-1.0", "commons", r"ODC-By-1\.0", r"open data commons attribution licen[cs]e"),
    ("pddl-1.0", "dedication", r"PDDL-1\.0", r"public domain dedication (?:and|&) licen[cs]e"),
    ("ofl-1.1", "font", r"OFL-1\.1", r"(?:SIL )?open font licen[cs]e"),
    ("psf-2.0", "python", r"PSF-2\.0|Python-2\.0", r"python software foundation licen[cs]e"),
    ("php-3.01", "php", r"PHP-3\.01?", r"PHP licen[cs]e"),
    ("ruby", "ruby", r"Ruby", r"ruby(?:'s)? licen[cs]e"),
    ("openssl", "openssl", r"OpenSSL", r"openssl licen[cs]e"),
    ("postgresql", "postgresql", r"PostgreSQL", r"postgresql licen[cs]e"),
    ("ncsa", "illinois", r"NCSA", r"university of illinois(?:/NCSA)? open source licen[cs]e"),
    ("ms-pl", "microsoft", r"MS-PL", r"microsoft public licen[cs]e"),
    ("ms-rl", "microsoft", r"MS-RL", r"microsoft reciprocal licen[cs]e"),
    ("apsl-2.0", "apple", r"APSL-2\.0", r"apple public source licen[cs]e"),
    ("ipl-1.0", "ibm", r"IPL-1\.0", r"IBM public licen[cs]e"),
    ("lppl-1.3c", "latex", r"LPPL-1\.3c", r"LaTeX project public licen[cs]e"),
    ("sspl-1.0", "server", r"SSPL-1\.0", r"server side public licen[cs]e"),
    ("elastic-2.0", "elastic", r"Elastic-2\.0", r"elastic licen[cs]e"),
    ("mulanpsl-2.0", "mulan", r"MulanPSL-2\.0", r"mulan permissive software licen[cs]e"),
    ("upl-1.0", "universal", r"UPL-1\.0", r"universal permissive licen[cs]e"),
    ("vim", "vim", r"Vim", r"vim licen[cs]e"),
    ("qpl-1.0", "public", r"QPL-1\.0", r"Q public licen[cs]e"),
    ("sleepycat", "sleepycat", r"Sleepycat", r"sleepycat licen[cs]e"),
    ("zpl-2.1", "zope", r"ZPL-2\.1", r"zope public licen[cs]e"),
    ("curl", "curl", r"curl", r"curl licen[cs]e"),
]

#: (label, keyword, sentence) from the licenses' own texts and from notices.
SENTENCES = [
    ("mit", "permission", r"permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
    ("mit-0", "permission", r"permission is hereby granted, free of charge, to any person obtaining a copy of this software [^.]{0,300} without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the software, and to permit persons to whom the software is furnished to do so\. the software is provided"),
    ("isc", "permission", r"permission to use, copy, modify, and(?:/or)? distribute this software for any purpose with or without fee is hereby granted"),
    ("bsd", "redistribution", r"redistribution and use in source and binary forms, with or without modification, are permitted"),
    ("bsd-3-clause", "endorse", r"neither the name of .{1,80} nor the names of its contributors may be used to endorse or promote products"),
    ("bsd-4-clause", "advertising", r"all advertising materials mentioning features or use of this software must display"),
    ("apache-2.0", "apache", r"https?://www\.apache\.org/licenses/LICENSE-2\.0"),
    ("gpl", "redistribute", r"you can redistribute it and/or modify it under the terms of the GNU general public licen[cs]e"),
    ("lgpl", "redistribute", r"you can redistribute it and/or modify it under the terms of the GNU lesser general public licen[cs]e"),
    ("agpl", "redistribute", r"you can redistribute it and/or modify it under the terms of the GNU affero general public licen[cs]e"),
    ("gpl", "gnu.org", r"https?://www\.gnu\.org/licenses/(?:old-licenses/)?gpl\S*"),
    ("mpl-2.0", "mozilla", r"this source code form is subject to the terms of the mozilla public licen[cs]e,? v\. 2\.0"),
    ("bsl-1.0", "boost", r"distributed under the boost software licen[cs]e, version 1\.0"),
    ("zlib", "arising", r"in no event will the authors be held liable for any damages arising from the use of this software"),
    ("unlicense", "unencumbered", r"this is free and unencumbered software released into the public domain"),
    ("cc0-1.0", "publicdomain", r"https?://creativecommons\.org/publicdomain/zero/1\.0\S*"),
    ("cc-by", "licenses/by/", r"https?://creativecommons\.org/licenses/by/\S*"),
    ("cc-by-sa", "licenses/by-sa/", r"https?://creativecommons\.org/licenses/by-sa/\S*"),
    ("cc-by-nc", "licenses/by-nc/", r"https?://creativecommons\.org/licenses/by-nc/\S*"),
    ("proprietary", "reserved", r"(?:copyright|\(c\)|©).{1,120} all rights reserved"),
    ("proprietary", "proprietary", r"(?:confidential and proprietary|proprietary and confidential)"),
    ("public-domain", "domain", r"(?:released|placed|dedicated) (?:in|into|to) the public domain"),
]

GRANT = r"(?:licensed|released|distributed|available|published|provided|covered)(?: freely)? (?:under|by) (?:the )?(?:terms (?:and conditions )?of (?:the )?)?"


def _whole(pattern: str) -> str:
    """Any case, any white space, and no letter or digit right before or after."""
    return r"(?i)(?<![\p{L}\p{N}])(?:" + pattern.replace(" ", r"\s+").replace(r"\s+?", r"\s*") + r")(?![\p{L}\p{N}])"


def signature_rules() -> list[Rule]:
    """All rules, the most telling kind first."""
    tags = [Rule(label, 4, 1.0, "spdx", _whole(rf"SPDX-License-Identifier: ?(?:{tag})")) for label, _, tag, _ in LICENSES]
    texts = [Rule(label, 3, 0.95, keyword, _whole(text)) for label, keyword, text in SENTENCES]
    grants = [Rule(label, 2, 0.9, keyword, _whole(GRANT + f"(?:{name})")) for label, keyword, _, name in LICENSES]
    names = [Rule(label, 1, 0.6, keyword, _whole(name)) for label, keyword, _, name in LICENSES]
    return tags + texts + grants + names
