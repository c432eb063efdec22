"""Signatures of software and content licenses.

One line per family: the label, the words without which no signature can
match, the versions it comes in (``-`` for none), and a pattern for its words.
Patterns see words in lower case with one space between them and without
punctuation, so "GPL-3.0" reads ``gpl 3 0``.  In label and pattern, ``@`` stands
for the version.  Earlier lines have priority where two cover the same words.
"""

from __future__ import annotations

from typing import NamedTuple

FAMILIES = """
agpl-@ | affero | 1 2 3 | (?:gnu )?affero general public licen[cs]e (?:as published by the free software foundation )?(?:v|version |v )?@
agpl-@ | agpl | 1 2 3 | agpl ?(?:v|version )?@
agpl | affero | - | (?:gnu )?affero general public licen[cs]e
agpl | agpl | - | agpl
lgpl-@ | lesser | 2 2.1 3 | (?:gnu )?lesser general public licen[cs]e (?:as published by the free software foundation )?(?:either )?(?:v|version |v )?@
lgpl-@ | library | 2 2.1 | (?:gnu )?library general public licen[cs]e (?:v|version |v )?@
lgpl-@ | lgpl | 2 2.1 3 | lgpl ?(?:v|version )?@
lgpl | lesser | - | (?:gnu )?lesser general public licen[cs]e
lgpl | library | - | (?:gnu )?library general public licen[cs]e
lgpl | lgpl | - | lgpl
gpl-@-or-later | later | 1 2 3 | general public licen[cs]e (?:as published by the free software foundation )?(?:either )?(?:v|version |v )?@ (?:of the licen[cs]e )?or (?:at your option )?any later version
gpl-@-or-later | later | 1 2 3 | gpl ?(?:v|version )?@(?: 0)? or later
gpl-@-only | only | 1 2 3 | gpl ?(?:v|version )?@(?: 0)? only
gpl-@ | general | 1 2 3 | (?:gnu )?general public licen[cs]e (?:as published by the free software foundation )?(?:either )?(?:v|version |v )?@
gpl-@ | gpl | 1 2 3 | (?:gnu )?gpl ?(?:v|version )?@
gpl-@ | gplv@ | 1 2 3 | gplv@
gpl | general | - | (?:gnu )?general public licen[cs]e
gpl | gpl | - | (?:gnu )?gpl
gfdl-@ | documentation | 1.1 1.2 1.3 | (?:gnu )?free documentation licen[cs]e (?:v|version )?@
gfdl | documentation | - | (?:gnu )?free documentation licen[cs]e
apache-@ | apache | 1.0 1.1 2.0 2 | apache (?:software )?licen[cs]e (?:v|version )?@
apache-@ | apache | 1.0 1.1 2.0 2 | apache @
apache | apache | - | apache (?:software )?licen[cs]e
cc-by-nc-nd-@ | by nc nd @ | 1.0 2.0 2.5 3.0 4.0 | (?:cc|creative commons) by nc nd @
cc-by-nc-sa-@ | by nc sa @ | 1.0 2.0 2.5 3.0 4.0 | (?:cc|creative commons) by nc sa @
cc-by-nc-@ | by nc @ | 1.0 2.0 2.5 3.0 4.0 | (?:cc|creative commons) by nc @
cc-by-nd-@ | by nd @ | 1.0 2.0 2.5 3.0 4.0 | (?:cc|creative commons) by nd @
cc-by-sa-@ | by sa @ | 1.0 2.0 2.5 3.0 4.0 | (?:cc|creative commons) by sa @
cc-by-@ | by @ | 1.0 2.0 2.5 3.0 4.0 | (?:cc|creative commons) by @
cc-by-nc-nd-@ | attribution | 2.0 2.5 3.0 4.0 | creative commons attribution non ?commercial no ?deriv(?:ative)?s @
cc-by-nc-sa-@ | attribution | 1.0 2.0 2.5 3.0 4.0 | creative commons attribution non ?commercial share ?alike @
cc-by-nc-@ | attribution | 1.0 2.0 2.5 3.0 4.0 | creative commons attribution non ?commercial @
cc-by-nd-@ | attribution | 2.0 2.5 3.0 4.0 | creative commons attribution no ?deriv(?:ative)?s @
cc-by-sa-@ | attribution | 1.0 2.0 2.5 3.0 4.0 | creative commons attribution share ?alike @
cc-by-@ | attribution | 1.0 2.0 2.5 3.0 4.0 | creative commons attribution @
cc-by-nc-nd | by nc nd | - | (?:cc|creative commons) by nc nd
cc-by-nc-sa | by nc sa | - | (?:cc|creative commons) by nc sa
cc-by-nc | by nc | - | (?:cc|creative commons) by nc
cc-by-nd | by nd | - | (?:cc|creative commons) by nd
cc-by-sa | by sa | - | (?:cc|creative commons) by sa
cc-by | cc by | - | cc by
cc-by | commons by | - | creative commons by
cc-by | attribution | - | creative commons attribution
cc0-@ | cc0 | 1.0 | cc0 @
cc0 | cc0 | - | cc0
creative-commons | creative | - | creative commons licen[cs]e
mit-0 | attribution | - | mit no attribution(?: licen[cs]e)?
mit | mit | - | mit licen[cs]e
mit | charge | - | permission is hereby granted free of charge to any person obtaining a copy
x11 | x11 | - | x11 licen[cs]e
isc | isc | - | isc licen[cs]e
isc | fee | - | permission to use copy modify and or distribute this software for any purpose with or without fee
bsd-@-clause | clause | 0 1 2 3 4 | bsd @ clause(?: licen[cs]e)?
bsd-@-clause | clause | 0 1 2 3 4 | @ clause bsd(?: licen[cs]e)?
bsd-3-clause | bsd | - | (?:new|modified|revised) bsd licen[cs]e
bsd-2-clause | bsd | - | (?:simplified|free) bsd licen[cs]e
bsd-2-clause | freebsd | - | freebsd licen[cs]e
bsd-4-clause | bsd | - | original bsd licen[cs]e
bsd | redistribution | - | redistribution and use in source and binary forms with or without modification are permitted
bsd | bsd | - | bsd (?:style )?licen[cs]e
mpl-@ | mozilla | 1.0 1.1 2.0 | mozilla public licen[cs]e (?:v ?|version )?@
mpl-@ | mpl | 1.0 1.1 2.0 | mpl @
mpl | mozilla | - | mozilla public licen[cs]e
epl-@ | eclipse | 1.0 2.0 | eclipse public licen[cs]e (?:v|version )?@
epl-@ | epl | 1.0 2.0 | epl @
epl | eclipse | - | eclipse public licen[cs]e
cddl-@ | distribution | 1.0 1.1 | common development and distribution licen[cs]e (?:v|version )?@
cddl-@ | cddl | 1.0 1.1 | cddl @
cddl | distribution | - | common development and distribution licen[cs]e
cpl-@ | common | 1.0 | common public licen[cs]e (?:v|version )?@
cpl | common | - | common public licen[cs]e
eupl-@ | european | 1.0 1.1 1.2 | european union public licen[cs]e (?:v|version )?@
eupl-@ | eupl | 1.0 1.1 1.2 | eupl ?v?@
eupl | european | - | european union public licen[cs]e
osl-@ | open | 1.0 1.1 2.0 2.1 3.0 | open software licen[cs]e (?:v|version )?@
afl-@ | academic | 1.1 1.2 2.0 2.1 3.0 | academic free licen[cs]e (?:v|version )?@
artistic-@ | artistic | 1.0 2.0 | artistic licen[cs]e (?:v|version )?@
artistic | artistic | - | artistic licen[cs]e
bsl-@ | boost | 1.0 | boost software licen[cs]e (?:v|version )?@
bsl | boost | - | boost software licen[cs]e
ofl-@ | font | 1.0 1.1 | (?:sil )?open font licen[cs]e (?:v|version )?@
ofl | font | - | (?:sil )?open font licen[cs]e
odbl-@ | database | 1.0 | open database licen[cs]e (?:v|version )?@
odbl | database | - | open database licen[cs]e
odc-by-@ | data | 1.0 | open data commons attribution licen[cs]e (?:v|version )?@
pddl-@ | dedication | 1.0 | public domain dedication and licen[cs]e (?:v|version )?@
ms-pl | microsoft | - | microsoft public licen[cs]e
ms-rl | microsoft | - | microsoft reciprocal licen[cs]e
psf-@ | python | 2 | python software foundation licen[cs]e (?:v|version )?@
psf | python | - | python software foundation licen[cs]e
php-@ | php | 3.0 3.01 | php licen[cs]e (?:v|version )?@
zlib | zlib | - | zlib (?:libpng )?licen[cs]e
zpl-@ | zope | 1.1 2.0 2.1 | zope public licen[cs]e (?:v|version )?@
wtfpl | wtfpl | - | wtfpl
unlicense | unlicense | - | (?:the )?unlicense
unlicense | unencumbered | - | free and unencumbered software released into the public domain
busl-@ | business | 1.1 | business source licen[cs]e (?:v|version )?@
sspl-@ | server | 1 | server side public licen[cs]e (?:v|version )?@
elastic-@ | elastic | 1.0 2.0 | elastic licen[cs]e (?:v|version )?@
apache-2.0 | compliance | - | you may not use this file except in compliance with the licen[cs]e
mit | substantial | - | the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software
bsd-3-clause | endorse | - | may (?:not )?be used to endorse or promote products derived from this software without specific prior written permission
bsd-4-clause | advertising | - | all advertising materials mentioning features or use of this software must display the following acknowledge?ment
bsl-1.0 | organization | - | permission is hereby granted free of charge to any person or organization obtaining a copy of the software and accompanying documentation
zlib | altered | - | altered source versions must be plainly marked as such
unlicense | compile | - | anyone is free to copy modify publish use compile sell or distribute this software
cc0 | neighboring | - | waived all copyright and related or neighboring rights
artistic | package | - | the intent of this document is to state the conditions under which a package may be copied
wtfpl | what | - | do what the fuck you want to public licen[cs]e
json | evil | - | the software shall be used for good not evil
json | json | - | json licen[cs]e
beerware | beer | - | buy me a beer in return
beerware | beer | - | beer ?ware licen[cs]e
aal | assurance | - | attribution assurance licen[cs]e
apsl-@ | apple | 1.0 1.1 1.2 2.0 | apple public source licen[cs]e (?:version )?@
apsl | apple | - | apple public source licen[cs]e
bittorrent-@ | bittorrent | 1.0 1.1 | bittorrent open source licen[cs]e (?:version )?@
blueoak-@ | blue | 1.0.0 | blue oak model licen[cs]e (?:version )?@
cal-@ | cryptographic | 1.0 | cryptographic autonomy licen[cs]e (?:version )?@
cecill-@ | cecill | 1.0 1.1 2.0 2.1 b c | cecill @
cecill | cecill | - | cecill(?: licen[cs]e)?
clear-bsd | clear | - | clear bsd licen[cs]e
commons-clause | clause | - | commons clause licen[cs]e condition
cpal-@ | common | 1.0 | common public attribution licen[cs]e (?:version )?@
cpol-@ | project | 1.02 | code project open licen[cs]e (?:version )?@
curl | curl | - | curl licen[cs]e
ecl-@ | educational | 1.0 2.0 | educational community licen[cs]e (?:version )?@
efl-@ | eiffel | 1 2 | eiffel forum licen[cs]e (?:version )?@
entessa | entessa | - | entessa public licen[cs]e
fair | fair | - | fair licen[cs]e
free-art-@ | art | 1.2 1.3 | free art licen[cs]e (?:version )?@
ftl | freetype | - | freetype (?:project )?licen[cs]e
hippocratic-@ | hippocratic | 2.1 3.0 | hippocratic licen[cs]e (?:version )?@
hpnd | historical | - | historical permission notice and disclaimer
icu | icu | - | icu licen[cs]e
ijg | jpeg | - | independent jpeg group licen[cs]e
ipa | ipa | - | ipa font licen[cs]e
ipl-@ | ibm | 1.0 | ibm public licen[cs]e (?:version )?@
lpl-@ | lucent | 1.0 1.02 | lucent public licen[cs]e (?:version )?@
lppl-@ | latex | 1.0 1.1 1.2 1.3 1.3c | latex project public licen[cs]e (?:version )?@
lppl | latex | - | latex project public licen[cs]e
mulan-psl-@ | mulan | 1 2 | mulan (?:permissive software licen[cs]e|psl) ?v?@
nasa-@ | nasa | 1.3 | nasa open source agreement (?:version )?@
ncsa | ncsa | - | (?:university of illinois )?ncsa open source licen[cs]e
nethack | nethack | - | nethack general public licen[cs]e
nokia | nokia | - | nokia open source licen[cs]e
npl-@ | netscape | 1.0 1.1 | netscape public licen[cs]e (?:version )?@
ntp | ntp | - | ntp licen[cs]e
openldap-@ | openldap | 2.7 2.8 | openldap public licen[cs]e (?:version )?@
openssl | openssl | - | openssl licen[cs]e
open-publication | publication | - | open publication licen[cs]e
parity-@ | parity | 6.0.0 7.0.0 | parity public licen[cs]e (?:version )?@
polyform-noncommercial-@ | polyform | 1.0.0 | polyform noncommercial licen[cs]e (?:version )?@
polyform-small-business-@ | polyform | 1.0.0 | polyform small business licen[cs]e (?:version )?@
postgresql | postgresql | - | postgresql licen[cs]e
qpl-@ | public | 1.0 | q public licen[cs]e (?:version )?@
rpl-@ | reciprocal | 1.1 1.5 | reciprocal public licen[cs]e (?:version )?@
rpsl-@ | realnetworks | 1.0 | realnetworks public source licen[cs]e (?:version )?@
ruby | ruby | - | ruby licen[cs]e
sissl | industry | - | sun industry standards source licen[cs]e
sleepycat | sleepycat | - | sleepycat licen[cs]e
unicode | unicode | - | unicode licen[cs]e
upl-@ | universal | 1.0 | universal permissive licen[cs]e (?:version )?@
vim | vim | - | vim licen[cs]e
w3c | w3c | - | w3c software (?:notice and )?licen[cs]e
cdla-permissive-@ | community | 1.0 2.0 | community data licen[cs]e agreement permissive (?:version )?@
cdla-sharing-@ | community | 1.0 | community data licen[cs]e agreement sharing (?:version )?@
dl-de-by-@ | germany | 2.0 | data licen[cs]e germany attribution (?:version )?@
etalab-@ | etalab | 1.0 2.0 | etalab open licen[cs]e (?:version )?@
ogl-uk-@ | government | 1.0 2.0 3.0 | open government licen[cs]e v?@
ogl | government | - | open government licen[cs]e
openrail | responsible | - | (?:open )?responsible ai licen[cs]e
openrail | openrail | - | openrail(?: m)? licen[cs]e
llama-@ | llama | 2 3 3.1 3.2 3.3 | llama @ community licen[cs]e
eula | end | - | end user licen[cs]e agreement
public-domain | domain | - | (?:released|dedicated|placed|is) (?:in|into|to) the public domain
proprietary | proprietary | - | proprietary (?:and confidential|licen[cs]e|software)
all-rights-reserved | reserved | - | all rights reserved
"""


class Rule(NamedTuple):
    label: str
    keyword: str
    pattern: str


def license_rules() -> list[Rule]:
    """Every signature, in order of priority."""
    rules = []
    for line in FAMILIES.strip().splitlines():
        label, keyword, versions, pattern = line.split(" | ")
        for version in versions.split():
            spoken = version.replace(".", " ")
            rules.append(Rule(label.replace("@", version), keyword.replace("@", spoken), f" {pattern.replace('@', spoken)}(?= )"))
    return rules
