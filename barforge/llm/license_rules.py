"""Signatures of licences, in the order in which they take precedence.

A signature is matched against the lower-cased words of a text with one space between them, so
"GPL-3.0+" reads "gpl 3 0".  Each line has a label, a keyword that any match contains, and a regular
expression.  ``LIC`` stands for license or licence, ``V`` for an optional "version" or "v".
"""

from __future__ import annotations

import re
from typing import NamedTuple

# Passages of the licences themselves.
TEXTS = r"""
mit | permission | permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files
mit | permission | the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software
isc | permission | permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted
0bsd | permission | permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted the software
hpnd | permission | permission to use copy modify and distribute this software and its documentation for any purpose (?:and without fee )?is hereby granted
bsd-4-clause | advertising | all advertising materials mentioning features or use of this software must display the following acknowledg?e?ment
bsd-3-clause | endorse | neither the names? of .{1,120}? may be used to endorse or promote products derived from this software
bsd-2-clause | redistribution | redistribution and use in source and binary forms with or without modification are permitted
apache-2.0 | apache | you may obtain a copy of the LIC at https? www apache org LICs LIC 2 0
apache-2.0 | apache | apache LIC V2 0 january 2004
apache-1.1 | apache | this product includes software developed by the apache software foundation
mpl-2.0 | mozilla | this source code form is subject to the terms of the mozilla public LIC V2 0
mpl-1.1 | mozilla | subject to the mozilla public LIC V1 1
epl-2.0 | eclipse | made available under the terms of the eclipse public LIC V?2 0
epl-1.0 | eclipse | made available under the terms of the eclipse public LIC V1 0
cddl-1.0 | cddl | subject to the terms of the common development and distribution LIC
gpl-3.0 | free | gnu general public LIC as published by the free software foundation either V3 of the LIC
gpl-2.0 | free | gnu general public LIC as published by the free software foundation either V2 of the LIC
gpl-3.0 | free | gnu general public LIC V3 29 june 2007
gpl-2.0 | free | gnu general public LIC V2 june 1991
lgpl-3.0 | free | gnu lesser general public LIC as published by the free software foundation either V3 of the LIC
lgpl-2.1 | free | gnu lesser general public LIC as published by the free software foundation either V2 1 of the LIC
lgpl-2.0 | free | gnu library general public LIC as published by the free software foundation either V2 of the LIC
agpl-3.0 | free | gnu affero general public LIC as published by the free software foundation either V3 of the LIC
gfdl-1.3 | free | under the terms of the gnu free documentation LIC V1 3
gfdl-1.2 | free | under the terms of the gnu free documentation LIC V1 2
unlicense | unencumbered | this is free and unencumbered software released into the public domain
wtfpl | fuck | you just do what the fuck you want to
zlib | altered | altered source versions must be plainly marked as such and must not be misrepresented as being the original software
bsl-1.0 | boost | permission is hereby granted free of charge to any person or organization obtaining a copy of the software and accompanying documentation
artistic-2.0 | artistic | this package may be distributed under the terms of the artistic LIC V?2 0
ofl-1.1 | font | this font software is LICd under the sil open font LIC V1 1
cc0-1.0 | waive | the person who associated a work with this deed has dedicated the work to the public domain by waiving all
json | evil | the software shall be used for good not evil
postgresql | written | permission to use copy modify and distribute this software and its documentation for any purpose without fee and without a written agreement is hereby granted
ncsa | ncsa | permission is hereby granted .{0,200}?university of illinois ncsa
beerware | beer | you can buy me a beer in return
"""

# Names of licences with their versions.
NAMES = r"""
cc-by-nc-nd-4.0 | cc | cc by nc nd V4 0
cc-by-nc-nd-3.0 | cc | cc by nc nd V3 0
cc-by-nc-nd-2.5 | cc | cc by nc nd V2 5
cc-by-nc-nd-2.0 | cc | cc by nc nd V2 0
cc-by-nc-sa-4.0 | cc | cc by nc sa V4 0
cc-by-nc-sa-3.0 | cc | cc by nc sa V3 0
cc-by-nc-sa-2.5 | cc | cc by nc sa V2 5
cc-by-nc-sa-2.0 | cc | cc by nc sa V2 0
cc-by-nc-4.0 | cc | cc by nc V4 0
cc-by-nc-3.0 | cc | cc by nc V3 0
cc-by-nc-2.5 | cc | cc by nc V2 5
cc-by-nc-2.0 | cc | cc by nc V2 0
cc-by-nd-4.0 | cc | cc by nd V4 0
cc-by-nd-3.0 | cc | cc by nd V3 0
cc-by-nd-2.5 | cc | cc by nd V2 5
cc-by-nd-2.0 | cc | cc by nd V2 0
cc-by-sa-4.0 | cc | cc by sa V4 0
cc-by-sa-3.0 | cc | cc by sa V3 0
cc-by-sa-2.5 | cc | cc by sa V2 5
cc-by-sa-2.0 | cc | cc by sa V2 0
cc-by-4.0 | cc | cc by V4 0
cc-by-3.0 | cc | cc by V3 0
cc-by-2.5 | cc | cc by V2 5
cc-by-2.0 | cc | cc by V2 0
cc0-1.0 | cc0 | cc0(?: V1 0)?(?: universal)?
cc-by-nc-nd-4.0 | commons | creative commons attribution non ?commercial no ?deriv(?:ative)?s V4 0
cc-by-nc-nd-3.0 | commons | creative commons attribution non ?commercial no ?deriv(?:ative)?s V3 0
cc-by-nc-sa-4.0 | commons | creative commons attribution non ?commercial share ?alike V4 0
cc-by-nc-sa-3.0 | commons | creative commons attribution non ?commercial share ?alike V3 0
cc-by-nc-4.0 | commons | creative commons attribution non ?commercial V4 0
cc-by-nc-3.0 | commons | creative commons attribution non ?commercial V3 0
cc-by-nd-4.0 | commons | creative commons attribution no ?deriv(?:ative)?s V4 0
cc-by-nd-3.0 | commons | creative commons attribution no ?deriv(?:ative)?s V3 0
cc-by-sa-4.0 | commons | creative commons attribution share ?alike V4 0
cc-by-sa-3.0 | commons | creative commons attribution share ?alike V3 0
cc-by-4.0 | commons | creative commons attribution V4 0
cc-by-3.0 | commons | creative commons attribution V3 0
cc-by-nc-nd-4.0 | creativecommons | creativecommons org LICs by nc nd 4 0
cc-by-nc-sa-4.0 | creativecommons | creativecommons org LICs by nc sa 4 0
cc-by-nc-4.0 | creativecommons | creativecommons org LICs by nc 4 0
cc-by-nd-4.0 | creativecommons | creativecommons org LICs by nd 4 0
cc-by-sa-4.0 | creativecommons | creativecommons org LICs by sa 4 0
cc-by-sa-3.0 | creativecommons | creativecommons org LICs by sa 3 0
cc-by-4.0 | creativecommons | creativecommons org LICs by 4 0
cc-by-3.0 | creativecommons | creativecommons org LICs by 3 0
cc0-1.0 | creativecommons | creativecommons org publicdomain zero 1 0
agpl-3.0 | affero | (?:gnu )?affero general public LIC(?: agpl)? V3(?: 0)?
agpl-3.0 | agpl | (?:gnu )?agpl ?V3(?: 0)?
lgpl-3.0 | lesser | (?:gnu )?lesser general public LIC(?: lgpl)? V3(?: 0)?
lgpl-2.1 | lesser | (?:gnu )?lesser general public LIC(?: lgpl)? V2 1
lgpl-2.0 | library | (?:gnu )?library general public LIC(?: lgpl)? V2(?: 0)?
lgpl-3.0 | lgpl | (?:gnu )?lgpl ?V3(?: 0)?
lgpl-2.1 | lgpl | (?:gnu )?lgpl ?V2 1
lgpl-2.0 | lgpl | (?:gnu )?lgpl ?V2(?: 0)?
gpl-3.0 | general | (?:gnu )?general public LIC(?: gpl)? V3(?: 0)?
gpl-2.0 | general | (?:gnu )?general public LIC(?: gpl)? V2(?: 0)?
gpl-1.0 | general | (?:gnu )?general public LIC(?: gpl)? V1(?: 0)?
gpl-3.0 | gpl | (?:gnu )?gpl ?V3(?: 0)?
gpl-2.0 | gpl | (?:gnu )?gpl ?V2(?: 0)?
gfdl-1.3 | documentation | (?:gnu )?free documentation LIC V1 3
gfdl-1.2 | documentation | (?:gnu )?free documentation LIC V1 2
gfdl-1.1 | documentation | (?:gnu )?free documentation LIC V1 1
apache-2.0 | apache | apache(?: software)? LICd? V2(?: 0)?
apache-1.1 | apache | apache(?: software)? LIC V1 1
apache-1.0 | apache | apache(?: software)? LIC V1 0
apache-2.0 | apache | LICd under (?:the )?apache V?2 0
mpl-2.0 | mozilla | mozilla public LIC(?: mpl)? V2(?: 0)?
mpl-1.1 | mozilla | mozilla public LIC(?: mpl)? V1 1
mpl-1.0 | mozilla | mozilla public LIC(?: mpl)? V1 0
mpl-2.0 | mpl | mpl V2 0
epl-2.0 | eclipse | eclipse public LIC(?: epl)? V2 0
epl-1.0 | eclipse | eclipse public LIC(?: epl)? V1 0
cddl-1.1 | common | common development and distribution LIC(?: cddl)? V1 1
cddl-1.0 | common | common development and distribution LIC(?: cddl)?(?: V1 0)?
cpl-1.0 | common | common public LIC V1 0
eupl-1.2 | european | european union public LIC V1 2
eupl-1.1 | european | european union public LIC V1 1
eupl-1.2 | eupl | eupl V1 2
osl-3.0 | open | open software LIC V3 0
afl-3.0 | academic | academic free LIC V3 0
ms-pl | microsoft | microsoft public LIC
ms-rl | microsoft | microsoft reciprocal LIC
lppl-1.3c | latex | latex project public LIC V1 3c?
ofl-1.1 | font | sil open font LIC(?: ofl)?(?: V1 1)?
bsl-1.0 | boost | boost software LIC(?: V1 0)?
artistic-2.0 | artistic | artistic LIC V?2 0
artistic-1.0 | artistic | artistic LIC V?1 0
bsd-4-clause | bsd | (?:4 clause|four clause|original) bsd LIC
bsd-4-clause | bsd | bsd 4 clause
bsd-3-clause | bsd | (?:3 clause|three clause|new|modified|revised) bsd LIC
bsd-3-clause | bsd | bsd 3 clause
bsd-2-clause | bsd | (?:2 clause|two clause|simplified|freebsd) bsd LIC
bsd-2-clause | bsd | bsd 2 clause
0bsd | bsd | (?:zero clause|0 clause|free public) bsd LIC
odbl-1.0 | database | open (?:data commons open )?database LIC(?: odbl)?(?: V1 0)?
odc-by-1.0 | attribution | open data commons attribution LIC(?: V1 0)?
pddl-1.0 | dedication | (?:open data commons )?public domain dedication and LIC(?: V1 0)?
ogl-uk-3.0 | government | open government LIC V3 0
busl-1.1 | business | business source LIC V?1 1
sspl-1.0 | server | server side public LIC(?: V?1(?: 0)?)?
elastic-2.0 | elastic | elastic LIC V?2 0
polyform-noncommercial-1.0.0 | polyform | polyform noncommercial LIC(?: V?1 0 0)?
openrail | openrail | (?:creativeml |bigscience )?open ?rail(?: [ms]{1,2})?(?: LIC)?
llama-2 | llama | llama 2 community LIC(?: agreement)?
llama-3 | llama | llama 3(?: [123])? community LIC(?: agreement)?
"""

# Names without a version, and other signs of who may use a text.
MENTIONS = r"""
mit | licen | mit LIC
mit | licen | LICd under (?:the )?(?:terms of the )?mit
mit | licen | (?:expat|x11|mit x11) LIC
isc | licen | isc LIC
zlib | licen | (?:zlib|libpng|zlib libpng) LIC
python-2.0 | licen | python software foundation LIC
php-3.01 | licen | php LIC(?: V3 01)?
ruby | licen | ruby LIC
vim | licen | vim LIC
openssl | licen | openssl LIC
postgresql | licen | postgresql LIC
ncsa | licen | university of illinois(?: ncsa)? open source LIC
wtfpl | wtfpl | wtfpl
unlicense | unlicen | (?:the )?unLIC
apache | apache | apache(?: software)? LIC
bsd | bsd | bsd(?: style| type)? LIC
agpl | affero | (?:gnu )?affero general public LIC
agpl | agpl | (?:gnu )?agpl
lgpl | lesser | (?:gnu )?lesser general public LIC
lgpl | lgpl | (?:gnu )?lgpl
gpl | general | (?:gnu )?general public LIC
gpl | gpl | (?:gnu )?gpl
gfdl | documentation | (?:gnu )?free documentation LIC
mpl | mozilla | mozilla public LIC
epl | eclipse | eclipse public LIC
eupl | european | european union public LIC
artistic | artistic | artistic LIC
cc-by-nc-nd | cc | cc by nc nd
cc-by-nc-sa | cc | cc by nc sa
cc-by-nc | cc | cc by nc
cc-by-nd | cc | cc by nd
cc-by-sa | cc | cc by sa
cc-by | cc | cc by
creative-commons | commons | creative commons(?: public)? LIC
public-domain | domain | (?:in|into|to) the public domain
public-domain | domain | (?:dedicated|released|placed|belongs) .{0,30}?public domain
gemeinfrei | gemeinfrei | gemeinfrei(?:e[rsn]?)?
reserved | reserved | all rights reserved
reserved | reserved | (?:some|no) rights reserved
reserved | vorbehalten | alle rechte vorbehalten
reserved | droits | tous droits réservés
reserved | derechos | todos los derechos reservados
proprietary | proprietary | proprietary and confidential
proprietary | redistribut | (?:no|without) redistribution (?:is )?permitted
proprietary | permission | may not be (?:reproduced|copied|redistributed|distributed) .{0,60}?without .{0,40}?permission
non-commercial | commercial | for non ?commercial (?:use|purposes) only
copyright | copyright | copyright (?:c )?(?:19|20)\d\d
copyright | © | © ?(?:copyright )?(?:19|20)\d\d
"""


class Rule(NamedTuple):
    label: str
    keyword: str
    pattern: re.Pattern[str]
    confidence: float


def _pattern(signature: str) -> re.Pattern[str]:
    spelled = signature.replace("LIC", "licen[cs]e").replace("V?", "(?:version |v ?)?").replace("V", "(?:version |v ?)?")
    return re.compile(f"(?<![^ ]){spelled}(?![^ ])")


def _rules() -> list[Rule]:
    listed = []
    for table, confidence in ((TEXTS, 1.0), (NAMES, 0.9), (MENTIONS, 0.6)):
        for line in table.strip().splitlines():
            label, keyword, signature = line.split(" | ")
            listed.append(Rule(label, keyword, _pattern(signature), confidence))
    # Every label is the name that a machine-readable tag has for the licence.
    tags = []
    for label in dict.fromkeys(rule.label for rule in listed):
        name = label.replace("-", " ").replace(".", " ")
        tags.append(Rule(label, "spdx", _pattern(f"spdx LIC identifier {name}(?: only| or later)?"), 1.0))
    return tags + listed


RULES = _rules()
