r"""Licence detection rules, in priority order.

Each table row has a label and a regular expression that matches a sequence of whole words. Text is lowercased, each
run of punctuation counts as one space, and ``\S+`` matches any word. The patterns are based on the licences' public
names, notices and URLs.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

_KEYWORDS_PER_RULE = 2


@dataclass(frozen=True)
class Rule:
    label: str
    pattern: str
    confidence: float
    """Confidence, from 0 to 1, that a matching text is under these terms rather than just mentioning them."""
    is_base: bool = False
    """Whether this is a base licence name, which is always reported, even inside a longer match."""

    @property
    def keywords(self) -> list[str]:
        """The longest literal words that every match must contain."""
        skeleton, n_groups = self.pattern, 1
        while n_groups:
            skeleton, n_groups = re.subn(r"\([^()]*\)", _group_placeholder, skeleton)
        skeleton = re.sub(r"(?:^|(?<= ))<(?:\?|\{[\d,]+\})?", "# ", skeleton).replace(
            ">?", " #"
        )
        literals = [
            word for word in re.split(r" (?![?*{])", skeleton) if word.isalnum()
        ]
        if not literals or "|" in skeleton:
            raise ValueError(
                f"A rule needs a plain word outside all groups and choices: {self.pattern!r}."
            )
        return sorted(literals, key=len, reverse=True)[:_KEYWORDS_PER_RULE]


def _group_placeholder(group: re.Match) -> str:
    """Return ``<`` if all of the group's alternatives end with a space, ``>`` if all start with one, else ``#``."""
    alternatives = group[0][1:-1].split("|")
    if all(alternative.endswith(" ") for alternative in alternatives):
        return "<"
    return (
        ">" if all(alternative.startswith(" ") for alternative in alternatives) else "#"
    )


_SPDX_PATTERNS = r"""
0bsd                spdx license identifier 0bsd
agpl-3.0            spdx license identifier agpl 3 0( only| or later)?
apache-2.0          spdx license identifier apache 2 0
artistic-2.0        spdx license identifier artistic 2 0
bsd-2-clause        spdx license identifier bsd 2 clause
bsd-3-clause        spdx license identifier bsd 3 clause
bsd-4-clause        spdx license identifier bsd 4 clause
bsl-1.0             spdx license identifier bsl 1 0
busl-1.1            spdx license identifier busl 1 1
cc0                 spdx license identifier cc0 1 0
cddl                spdx license identifier cddl 1 [01]
epl-1.0             spdx license identifier epl 1 0
epl-2.0             spdx license identifier epl 2 0
eupl                spdx license identifier eupl 1 [012]
gfdl                spdx license identifier gfdl 1 [123]( only| or later)?
gpl-2.0             spdx license identifier gpl 2 0( only| or later)?
gpl-3.0             spdx license identifier gpl 3 0( only| or later)?
isc                 spdx license identifier isc
lgpl-2.1            spdx license identifier lgpl 2 1( only| or later)?
lgpl-3.0            spdx license identifier lgpl 3 0( only| or later)?
mit-0               spdx license identifier mit 0
mit                 spdx license identifier mit
mpl-2.0             spdx license identifier mpl 2 0
ofl                 spdx license identifier ofl 1 [01]
unlicense           spdx license identifier unlicense
zlib                spdx license identifier zlib
"""

_LICENSE_TEXT_PATTERNS = r"""
agpl-3.0            gnu affero general public license as published by the free software foundation (either )?version 3
agpl-3.0            specifically designed to ensure cooperation with the community in the case of network server
apache-1.1          this product includes software developed by the apache software foundation
apache-2.0          licensed to the apache software foundation asf under one or more contributor license agreements
apache-2.0          terms and conditions for use reproduction and distribution
artistic            the intent of this document is to state the conditions under which a package may be copied
beerware            you think this stuff is worth it you can buy me a beer in return
bsd                 redistribution and use in source and binary forms with or without modification are permitted
bsd                 redistributions of source code must retain the above copyright notice
bsd                 redistributions in binary form must reproduce the above copyright notice
bsd-3-clause        neither the names? of (\S+ ){1,12}nor the names of (its|their) contributors may be used to endorse
bsd-4-clause        all advertising materials mentioning features or use of this software must display
bsl-1.0             permission is hereby granted free of charge to any person or organization obtaining a copy
busl-1.1            the licensor hereby grants you the right to (\S+ ){1,8}make non production use of the licensed work
cc0                 has waived all copyright and related or neighbou?ring rights to
cc0                 has dedicated the work to the public domain by waiving all
cddl                subject to the terms of the common development and distribution license
commons-clause      the license does not grant to you the right to sell the software
elastic-2.0         you may not provide the software to third parties as a hosted or managed service
epl                 the accompanying program is provided under the terms of this eclipse public license
fsfap               copying and distribution of this file with or without modification are permitted in any medium
gfdl                permission is granted to copy distribute and or modify this document
gfdl                with no invariant sections (with )?no front cover texts and (with )?no back cover texts
gpl-2.0             gnu general public license as published by the free software foundation (either )?version 2
gpl-3.0             gnu general public license as published by the free software foundation (either )?version 3
hpnd                permission to use copy modify and distribute this software and its documentation for any purpose
isc                 permission to use copy modify and (or )?distribute this software for any purpose with or without fee
json                the software shall be used for good not evil
lgpl-2.0            gnu library general public license as published by the free software foundation
lgpl-2.1            gnu lesser general public license as published by the free software foundation (either )?version 2 1
lgpl-3.0            gnu lesser general public license as published by the free software foundation (either )?version 3
lppl                this work may be distributed and or modified under the conditions of the latex project
mit                 permission is hereby granted free of charge to any person obtaining a copy
mit                 this permission notice shall be included in all copies or substantial portions of the software
mpl-1.1             the contents of this file are subject to the mozilla public license version 1 1
mpl-2.0             if a copy of the mpl was not distributed with this file
ms-pl               this license governs use of the accompanying software if you use the software you accept
ofl                 this font software is licensed under the sil open font license
ogl-uk              contains public sector information licensed under the open government licence
perl                under the same terms as (the )?perl (5 programming language system )?itself
psf                 this license agreement is between the python software foundation
unlicense           this is free and unencumbered software released into the public domain
zlib                the origin of this software must not be misrepresented
zlib                altered source versions must be plainly marked as such
"""

_URL_PATTERNS = r"""
agpl-3.0            gnu org licenses agpl( 3 0)?
apache-2.0          apache org licenses license 2 0
apache-2.0          opensource org licenses? apache 2 0
bsd-2-clause        opensource org licenses? bsd 2 clause
bsd-3-clause        opensource org licenses? bsd 3 clause
bsl-1.0             boost org license 1 0 txt
cc-by-nc-nd         creativecommons org licenses by nc nd
cc-by-nc-sa         creativecommons org licenses by nc sa
cc-by-nc            creativecommons org licenses by nc
cc-by-nd            creativecommons org licenses by nd
cc-by-sa            creativecommons org licenses by sa
cc-by               creativecommons org licenses by
cc0                 creativecommons org publicdomain zero
cecill              cecill info licences
epl-1.0             eclipse org legal epl v10
epl-2.0             eclipse org legal epl (2 0|v20)
gfdl                gnu org (licenses|copyleft) fdl
gpl-2.0             gnu org licenses (old licenses )?gpl 2 0
gpl-3.0             gnu org licenses gpl 3 0
gpl                 gnu org (licenses|copyleft) gpl
isc                 opensource org licenses? isc
lgpl-2.1            gnu org licenses (old licenses )?lgpl 2 1
lgpl-3.0            gnu org licenses lgpl 3 0
mit                 opensource org licenses? mit
mpl-2.0             mozilla org (en us )?mpl 2 0
odbl                opendatacommons org licenses odbl
odc-by              opendatacommons org licenses by
ofl                 scripts sil org ofl
ogl-uk              nationalarchives gov uk doc open government licence
pddl                opendatacommons org licenses pddl
public-domain       creativecommons org publicdomain mark
unlicense           unlicense org
"""

_FULL_NAME_PATTERNS = r"""
0bsd                (zero|0) clause bsd
afl                 academic free license
agpl-3.0            (gnu )?affero general public licen[cs]e (version |v ?)?3
agpl-3.0            agpl (version |v ?)?3
agpl-3.0            agplv3
agpl                (gnu )?affero (general public licen[cs]e|gpl)
apache-1.1          apache (software )?licen[cs]e (version |v ?)?1 1
apache-2.0          apache (software )?licen[cs]e (version |v ?)?2
apache-2.0          apache v?2( 0)? licen[cs]ed?
apache-2.0          (licen[cs]e|licensed under( the)?) apache v?2
apsl                apple public source license
artistic-2.0        artistic license (version |v ?)?2
artistic            (perl|under the) artistic license
blueoak             blue oak model license
bsd-2-clause        bsd (2|two) clause
bsd-2-clause        (2 clause|two clause|simplified) bsd
bsd-2-clause        freebsd licen[cs]e
bsd-3-clause        bsd (3|three) clause
bsd-3-clause        (3 clause|three clause|new|modified|revised) bsd
bsd-4-clause        (4 clause|four clause|original) bsd
bsl-1.0             boost software license
busl-1.1            business source license
cc-by-nc-nd         cc by nc nd
cc-by-nc-nd         creative commons attribution non ?commercial no ?deriv(s|atives|ative works)
cc-by-nc-sa         cc by nc sa
cc-by-nc-sa         creative commons attribution non ?commercial share ?alike
cc-by-nc            cc by nc
cc-by-nc            creative commons attribution non ?commercial
cc-by-nc            creative commons namensnennung nicht ?kommerziell
cc-by-nc            creative commons attribution pas d utilisation commerciale
cc-by-nc            creative commons (atribución|reconocimiento) no ?comercial
cc-by-nd            cc by nd
cc-by-nd            creative commons attribution no ?deriv(s|atives|ative works)
cc-by-nd            creative commons namensnennung keine bearbeitung(en)?
cc-by-sa            cc by sa
cc-by-sa            creative commons attribution share ?alike
cc-by-sa            creative commons namensnennung weitergabe unter gleichen bedingungen
cc-by-sa            creative commons attribution partage dans les mêmes conditions
cc-by-sa            creative commons (atribución|reconocimiento) compartir ?igual
cc-by               cc by [1-4] [05]
cc-by               creative commons (attribution|namensnennung|atribución|reconocimiento)
cc0                 cc0 (1 0|licen[cs]e|public domain|universal)
cc0                 creative commons (zero|cc0)
cddl                common development and distribution license
cdla                community data license agreement
cecill              (licen[cs]e|under the) cecill
cpal                common public attribution license
cpl                 common public license
dl-de               datenlizenz deutschland
ecl                 educational community license
elastic-2.0         elastic license (version |v ?)?2
epl-1.0             eclipse public license (version |v ?)?1
epl-2.0             eclipse public license (version |v ?)?2
epl                 eclipse public license
etalab              licence ouverte (etalab|open licence|(version |v)?[12] 0)
eupl                european union public licen[cs]e
eupl                eupl (version |v ?)?1 [012]
free-art            free art licen[cs]e
free-art            licence art libre
gfdl                gnu free documentation licen[cs]e
gfdl                gnu lizenz für freie dokumentation
gpl-1.0             (gnu )?general public licen[cs]e (gpl )?(version |v ?)1
gpl-2.0             (gnu )?general public licen[cs]e (gpl )?(version |v ?)2
gpl-2.0             (gnu )?gpl (version |v ?)?2
gpl-2.0             gplv2
gpl-3.0             (gnu )?general public licen[cs]e (gpl )?(version |v ?)3
gpl-3.0             (gnu )?gpl (version |v ?)?3
gpl-3.0             gplv3
gpl                 licence publique générale gnu
gpl                 licencia pública general (de )?gnu
hippocratic         hippocratic license
ipl                 ibm public license
isc                 isc licen[cs]ed?
lgpl-2.0            (gnu )?library general public licen[cs]e( version 2| v ?2)?
lgpl-2.1            (gnu )?lesser general public licen[cs]e (lgpl )?(version |v ?)?2( 1)?
lgpl-2.1            lgpl (version |v ?)?2 1
lgpl-2.1            lgplv2 1
lgpl-3.0            (gnu )?lesser general public licen[cs]e (lgpl )?(version |v ?)?3
lgpl-3.0            lgpl (version |v ?)?3
lgpl-3.0            lgplv3
lgpl                (gnu )?lesser (general public licen[cs]e|gpl)
lppl                latex project public license
mit-0               mit no attribution
mit                 (released|licensed|distributed|available) under (the terms of )?(the |an? )?mit licen[cs]e
mpl-1.1             mozilla public licen[cs]e (version |v ?)?1 1
mpl-2.0             mozilla public licen[cs]e (version |v ?)?2
mpl-2.0             mpl (version |v ?)?2 0
mpl                 mozilla public licen[cs]e
ms-pl               microsoft public license
ms-rl               microsoft reciprocal license
mulanpsl            mulan (permissive software license|psl)
ncsa                (university of illinois )?ncsa open source license
odbl                open database licen[cs]e
odc-by              open data commons attribution licen[cs]e
ofl                 (sil )?open font licen[cs]e
ogl-uk              open government licence
openldap            openldap public license
openrail            (creativeml|bigscience|bigcode) openrail
openssl             openssl license
osl                 open software license
pddl                public domain dedication and licen[cs]e
php                 php license (version |v ?)?3
polyform            polyform (noncommercial|small business|shield|strict|perimeter) license
postgresql          postgresql licen[cs]e
psf                 python software foundation license
qpl                 q public license
sspl                server side public license
unicode             unicode (inc )?license (agreement|v3)
upl                 universal permissive license
w3c                 w3c (software (and document )?notice and|document) license
zlib                zlib (libpng )?licen[cs]e
zpl                 zope public license
"""

_RIGHTS_RESERVED_PATTERNS = r"""
all-rights-reserved all rights (are )?reserved
all-rights-reserved alle rechte vorbehalten
all-rights-reserved tous droits réservés
all-rights-reserved todos los derechos reservados
all-rights-reserved tutti i diritti (sono )?riservati
all-rights-reserved todos os direitos reservados
all-rights-reserved alle rechten voorbehouden
no-mining           not be used (to train|for training) (\S+ ){0,3}(ai|machine learning|language models?)
no-mining           rights (\S+ ){0,6}text and data mining
non-commercial      for (personal (and |or )?)?non ?commercial (use|purposes) only
non-commercial      commercial use is (strictly )?(prohibited|forbidden|not permitted|not allowed)
proprietary         proprietary and confidential
proprietary         confidential and proprietary
proprietary         unauthori[sz]ed (copying|reproduction|distribution) (\S+ ){0,8}is (strictly )?prohibited
proprietary         no part of this \S+ may be reproduced
proprietary         may not be published broadcast rewritten or redistributed
"""

_BASE_NAME_PATTERNS = r"""
gpl                 gnu general public license
apache              apache license
cc-by               cc by
mit                 mit license
"""

_MENTION_PATTERNS = r"""
agpl                agpl
apache              apache (software license|licence|licensed)
bsd                 bsd (style )?licen[cs]ed?
cc0                 cc0
creative-commons    creative commons
creative-commons    some rights reserved
gfdl                gfdl
gpl                 (gnu )?general public licen[cs]e
gpl                 (gnu|under the) gpl
gpl                 gpl licen[cs]ed?
lgpl                lgpl
mit                 mit (style )?licensed
mit                 mit (style )?licence
mit                 license mit
odbl                odbl
public-domain       (released|placed|dedicated) (in|into|to) the public domain
public-domain       gemeinfrei
unlicense           the unlicense
"""


def _rules(table: str, confidence: float, is_base: bool = False) -> list[Rule]:
    return [
        Rule(*line.split(maxsplit=1), confidence, is_base)
        for line in table.strip().splitlines()
    ]


RULES = (
    *_rules(_SPDX_PATTERNS, 0.99),
    *_rules(_LICENSE_TEXT_PATTERNS, 0.95),
    *_rules(_URL_PATTERNS, 0.9),
    *_rules(_FULL_NAME_PATTERNS, 0.85),
    *_rules(_RIGHTS_RESERVED_PATTERNS, 0.8),
    *_rules(_BASE_NAME_PATTERNS, 0.6, is_base=True),
    *_rules(_MENTION_PATTERNS, 0.4),
)
