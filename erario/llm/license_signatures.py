"""License signatures, listed in priority order.

A signature is a regular expression matched against normalized text (lowercase words separated by
single spaces), so ``CC BY-SA 4.0`` becomes ``cc by sa 4 0``. It matches whole words only.

Each line holds a label, prefilter keywords (every match must contain at least one) and a pattern.
In patterns, LICENSE expands to either spelling of that word, and V to an optional ``version``,
``ver`` or ``v``. To support a new license, add a line.
"""

from dataclasses import dataclass


@dataclass(frozen=True)
class Signature:
    """A pattern that detects the license ``label`` with the given ``confidence``."""

    label: str
    keywords: tuple[str, ...]
    pattern: str
    confidence: float
    evidence: str


# Phrases stating that a license does not apply. They span the license name, suppressing its match.
_NEGATIONS = """
none under not (?:LICENSEd|released|distributed|available) under (?:the |an? )?(?:gnu )?[al]?gpl(?: ?V[23](?: [01])?)?
none under not (?:LICENSEd|released|distributed|available) under (?:the |an? )?(?:mit|bsd|isc|apache)(?: LICENSE)?
none commons not (?:LICENSEd|released|distributed|available) under (?:the |a )?creative commons(?: LICENSE)?
none domain not (?:placed |released |yet )?in(?:to)? the public domain
none compatible,incompatible (?:in)?compatible with (?:the )?(?:gnu )?[al]?gpl(?: ?V[23](?: [01])?)?
none compatible (?:gnu )?[al]?gpl(?: ?V[23](?: [01])?)? compatible
"""

# SPDX identifiers and canonical license URLs.
_SPDX_TAGS = """
mit spdx spdx license identifier mit
mit-0 spdx spdx license identifier mit 0
apache-2.0 spdx spdx license identifier apache 2 0
bsd-2-clause spdx spdx license identifier bsd 2 clause
bsd-3-clause spdx spdx license identifier bsd 3 clause
isc spdx spdx license identifier isc
zlib spdx spdx license identifier zlib
unlicense spdx spdx license identifier unlicense
gpl-2.0 spdx spdx license identifier gpl 2 0(?: only)?
gpl-2.0-or-later spdx spdx license identifier gpl 2 0 or later
gpl-3.0 spdx spdx license identifier gpl 3 0(?: only)?
gpl-3.0-or-later spdx spdx license identifier gpl 3 0 or later
lgpl-2.1 spdx spdx license identifier lgpl 2 1(?: only)?
lgpl-2.1-or-later spdx spdx license identifier lgpl 2 1 or later
lgpl-3.0 spdx spdx license identifier lgpl 3 0(?: only)?
lgpl-3.0-or-later spdx spdx license identifier lgpl 3 0 or later
agpl-3.0 spdx spdx license identifier agpl 3 0(?: only)?
agpl-3.0-or-later spdx spdx license identifier agpl 3 0 or later
mpl-2.0 spdx spdx license identifier mpl 2 0
bsl-1.0 spdx spdx license identifier bsl 1 0
curl spdx spdx license identifier curl
postgresql spdx spdx license identifier postgresql
python-2.0 spdx spdx license identifier (?:python|psf) 2 0
apache-2.0 apache apache org licenses license 2 0
apache-1.1 apache apache org licenses license 1 1
mit opensource opensource org licenses? mit
bsd-2-clause opensource opensource org licenses? bsd 2 clause
bsd-3-clause opensource opensource org licenses? bsd 3 clause
isc opensource opensource org licenses? isc
gpl-2.0 gnu gnu org licenses (?:old licenses )?gpl 2 0
gpl-3.0 gnu gnu org licenses gpl 3 0
lgpl-2.1 gnu gnu org licenses (?:old licenses )?lgpl 2 1
lgpl-3.0 gnu gnu org licenses lgpl 3 0
agpl-3.0 gnu gnu org licenses agpl(?: 3 0)?
gfdl gnu gnu org (?:licenses|copyleft) fdl
mpl-2.0 mozilla mozilla org (?:en us )?mpl 2 0
epl-1.0 eclipse eclipse org legal epl v10
epl-2.0 eclipse eclipse org legal epl (?:2 0|v20)
bsl-1.0 boost boost org license 1 0
unlicense unlicense unlicense org
ofl-1.1 sil scripts sil org ofl
cc-by creativecommons creativecommons org licenses by [1-4] [05]
cc-by-sa creativecommons creativecommons org licenses by sa [1-4] [05]
cc-by-nd creativecommons creativecommons org licenses by nd [1-4] [05]
cc-by-nc creativecommons creativecommons org licenses by nc [1-4] [05]
cc-by-nc-sa creativecommons creativecommons org licenses by nc sa [1-4] [05]
cc-by-nc-nd creativecommons creativecommons org licenses by nc nd [1-4] [05]
cc0-1.0 creativecommons creativecommons org publicdomain zero 1 0
public-domain creativecommons creativecommons org publicdomain mark 1 0
odbl-1.0 opendatacommons opendatacommons org licenses odbl
odc-by-1.0 opendatacommons opendatacommons org licenses by
pddl-1.0 opendatacommons opendatacommons org licenses pddl
"""

# Excerpts from license texts and standard notices.
_LICENSE_TEXTS = """
mit hereby permission is hereby granted free of charge to any person obtaining a copy of this software
mit substantial this permission notice shall be included in all copies or substantial portions of the software
bsl-1.0 hereby permission is hereby granted free of charge to any person or organi[sz]ation obtaining a copy
ofl-1.1 hereby permission is hereby granted free of charge to any person obtaining a copy of the font software
unicode unicode to any person obtaining a copy of (?:the )?unicode data files
x11 consortium the name of the x consortium shall not be used in advertising
isc hereby distribute this software for any purpose with or without fee is hereby granted provided that
0bsd hereby distribute this software for any purpose with or without fee is hereby granted the software is provided
hpnd hereby this software and its documentation for any purpose and without fee is hereby granted
postgresql hereby for any purpose without fee and without a written agreement is hereby granted
bsd redistribution redistribution and use in source and binary forms with or without modification are permitted
bsd-3-clause endorse neither the name of (?:[^ ]+ ){1,12}nor the names of (?:its )?contributors may be used to endorse
bsd-4-clause advertising all advertising materials mentioning features or use of this software must display
bsd-3-clause-clear patent no express or implied LICENSEs to any party s patent rights are granted by this LICENSE
zlib misrepresented the origin of this software must not be misrepresented
apache-2.0 apache LICENSEd under the apache LICENSE V2(?: 0)?
apache-2.0 apache LICENSEd to the apache software foundation asf under one or more contributor LICENSE agreements
apache-1.1 apache this product includes software developed by the apache software foundation
openssl openssl this product includes software developed by the openssl project
php-3.01 php this product includes php software freely available from
gpl-2.0-or-later gnu gnu general public LICENSE as published by the free software foundation either V2 (?:of the LICENSE )?or
gpl-3.0-or-later gnu gnu general public LICENSE as published by the free software foundation either V3 (?:of the LICENSE )?or
gpl-2.0 gnu gnu general public LICENSE as published by the free software foundation V2
gpl-3.0 gnu gnu general public LICENSE as published by the free software foundation V3
lgpl-2.0-or-later gnu gnu library general public LICENSE as published by the free software foundation either V2
lgpl-2.1-or-later gnu gnu lesser general public LICENSE as published by the free software foundation either V2 1
lgpl-3.0-or-later gnu gnu lesser general public LICENSE as published by the free software foundation either V3
agpl-3.0-or-later affero gnu affero general public LICENSE as published by the free software foundation either V3
gfdl invariant with no invariant sections (?:with )?no front cover texts and (?:with )?no back cover texts
fsfap royalty are permitted in any medium without royalty provided the copyright notice and this notice are preserved
mpl-2.0 mozilla this source code form is subject to the terms of the mozilla public LICENSE V2 0
mpl-1.1 mozilla the contents of this file are subject to the mozilla public LICENSE V1 1
unlicense unencumbered this is free and unencumbered software released into the public domain
cc0-1.0 waived has waived all copyright and related or neighbou?ring rights
beerware beer you think this stuff is worth it you can buy me a beer in return
json evil the software shall be used for good not evil
blessing blessing in place of a legal notice here is a blessing
artistic-1.0-perl perl under the same terms as (?:the )?perl(?: 5)?(?: programming language system)? itself
ijg jpeg this software is based in part on the work of the independent jpeg group
commons-clause clause commons clause LICENSE condition V1 0
classpath-exception classpath subject to the classpath exception
llvm-exception llvm with llvm exceptions?
gcc-exception gcc gcc runtime library exception
proprietary copying unauthori[sz]ed copying of this (?:file|software|document)(?: via any medium)? is (?:strictly )?prohibited
proprietary reproduced no part of this (?:publication|book|work|document|website) may be reproduced
"""

# License names that specify a version or variant.
_FULL_NAMES = """
agpl-3.0 affero (?:gnu )?affero general public LICENSE(?: agpl)? V3(?: 0)?
agpl-3.0 agpl,agplv3,agpl3 (?:gnu )?agpl(?: V|v)?3(?: 0)?
lgpl-3.0 lesser (?:gnu )?lesser general public LICENSE(?: lgpl)? V3(?: 0)?
lgpl-3.0 lgpl,lgplv3,lgpl3 (?:gnu )?lgpl(?: V|v)?3(?: 0)?
lgpl-2.1 lesser (?:gnu )?lesser general public LICENSE(?: lgpl)? V2 1
lgpl-2.1 lgpl,lgplv2,lgpl2 (?:gnu )?lgpl(?: V|v)?2 1
lgpl-2.0 library (?:gnu )?library general public LICENSE V2(?: 0)?
gpl-3.0-or-later gpl,gplv3,gpl3 (?:gnu )?gpl(?: V|v)?3(?: 0)? or (?:any )?(?:later|higher|newer)
gpl-2.0-or-later gpl,gplv2,gpl2 (?:gnu )?gpl(?: V|v)?2(?: 0)? or (?:any )?(?:later|higher|newer)
gpl-3.0-or-later license,licence (?:gnu )?general public LICENSE V3(?: 0)? or (?:any )?later
gpl-2.0-or-later license,licence (?:gnu )?general public LICENSE V2(?: 0)? or (?:any )?later
gpl-3.0 license,licence (?:gnu )?general public LICENSE(?: gpl)? V3(?: 0)?
gpl-3.0 gpl,gplv3,gpl3 (?:gnu )?gpl(?: V|v)?3(?: 0)?
gpl-3.0 gnu version 3 of the gnu general public LICENSE
gpl-2.0 license,licence (?:gnu )?general public LICENSE(?: gpl)? V2(?: 0)?
gpl-2.0 gpl,gplv2,gpl2 (?:gnu )?gpl(?: V|v)?2(?: 0)?
gpl-2.0 gnu version 2 of the gnu general public LICENSE
gpl-1.0 gnu gnu general public LICENSE version 1(?: 0)?
gfdl-1.3 gnu,gfdl (?:gnu free documentation LICENSE|gfdl) V1 3
gfdl-1.2 gnu,gfdl (?:gnu free documentation LICENSE|gfdl) V1 2
gfdl-1.1 gnu,gfdl (?:gnu free documentation LICENSE|gfdl) V1 1
apache-2.0 apache apache (?:software |public )?LICENSE V2(?: 0)?
apache-2.0 apache apache V2(?: 0)? LICENSEd?
apache-2.0 apache (?:LICENSE|under(?: the)?) apache V2(?: 0)?
apache-1.1 apache apache (?:software )?LICENSE V1 1
apache-1.0 apache apache (?:software )?LICENSE V1 0
mit-0 attribution mit no attribution(?: LICENSE)?
0bsd 0bsd,bsd 0bsd|(?:bsd zero clause|zero clause bsd)(?: LICENSE)?
bsd-2-clause bsd (?:bsd (?:2|two) clause|(?:2|two) clause bsd)(?: LICENSE)?
bsd-2-clause bsd,freebsd (?:simplified bsd|freebsd) LICENSE
bsd-2-clause-patent bsd bsd (?:2 clause )?(?:plus )?patent(?: LICENSE)?
bsd-3-clause-clear bsd bsd 3 clause clear(?: LICENSE)?|clear bsd LICENSE
bsd-3-clause bsd (?:bsd (?:3|three) clause|(?:3|three) clause bsd)(?: LICENSE)?
bsd-3-clause bsd (?:new|modified|revised) bsd LICENSE
bsd-4-clause bsd (?:bsd (?:4|four) clause|(?:4|four) clause bsd)(?: LICENSE)?
bsd-4-clause bsd (?:original|old) bsd LICENSE
mpl-2.0 mozilla,mpl (?:mozilla public LICENSE|mpl) V2(?: 0)?
mpl-1.1 mozilla,mpl (?:mozilla public LICENSE|mpl) V1 1
mpl-1.0 mozilla,mpl (?:mozilla public LICENSE|mpl) V1 0
epl-2.0 eclipse,epl (?:eclipse public LICENSE|epl) V2 0
epl-1.0 eclipse,epl (?:eclipse public LICENSE|epl) V1 0
cddl-1.1 distribution,cddl (?:common development and distribution LICENSE|cddl) V1 1
cddl-1.0 distribution,cddl (?:common development and distribution LICENSE|cddl) V1 0
eupl-1.2 union,eupl (?:european union public LICENSE|eupl) V1 2
eupl-1.1 union,eupl (?:european union public LICENSE|eupl) V1 1
artistic-2.0 artistic artistic LICENSE V2(?: 0)?
artistic-1.0 artistic artistic LICENSE V1 0
afl-3.0 academic,afl (?:academic free LICENSE|afl) V3 0
afl-2.1 academic,afl (?:academic free LICENSE|afl) V2 1
osl-3.0 software,osl (?:open software LICENSE|osl) V3 0
osl-2.1 software,osl (?:open software LICENSE|osl) V2 1
ecl-2.0 educational educational community LICENSE V2 0
apsl-2.0 apple,apsl (?:apple public source LICENSE|apsl) V2 0
lppl-1.3 latex,lppl (?:latex project public LICENSE|lppl) V1 3[abc]?
zpl-2.1 zope,zpl (?:zope public LICENSE|zpl) V2 1
php-3.01 php php LICENSE V3 01
cecill-2.1 cecill cecill(?: free software LICENSE agreement| LICENSE)? V2 1
cecill-b cecill cecill b
cecill-c cecill cecill c
mulanpsl-2.0 mulan,mulanpsl (?:mulan permissive software LICENSE|mulan ?psl) V2(?: 0)?
busl-1.1 business,busl business source LICENSE(?: V1 1)?|busl 1 1
elastic-2.0 elastic elastic LICENSE V2(?: 0)?
cc-by-nc-sa cc cc by nc sa(?: [1-4] [05])?
cc-by-nc-nd cc cc by nc nd(?: [1-4] [05])?
cc-by-nc cc cc by nc(?: [1-4] [05])?
cc-by-sa cc cc by sa(?: [1-4] [05])?
cc-by-nd cc cc by nd(?: [1-4] [05])?
cc-by cc cc by (?:[1-4] [05]|LICENSEd?)|(?:LICENSE|under(?: a| the)?) cc by
cc-by-nc-sa attribution (?:creative commons )?attribution non ?commercial share ?alike
cc-by-nc-nd attribution (?:creative commons )?attribution non ?commercial no ?deriv(?:s|atives|ative works)
cc-by-nc attribution (?:creative commons )?attribution non ?commercial
cc-by-sa attribution (?:creative commons )?attribution share ?alike
cc-by-nd attribution (?:creative commons )?attribution no ?deriv(?:s|atives|ative works)
cc-by attribution creative commons attribution|attribution [34] 0 (?:international|unported)
cc-by-nc-sa namensnennung namensnennung nicht ?kommerziell weitergabe unter gleichen bedingungen
cc-by-nc-nd namensnennung namensnennung nicht ?kommerziell keine ?bearbeitung(?:en)?
cc-by-nc namensnennung namensnennung nicht ?kommerziell
cc-by-sa namensnennung namensnennung weitergabe unter gleichen bedingungen
cc-by-nd namensnennung namensnennung keine ?bearbeitung(?:en)?
cc-by-nc-sa attribution (?:creative commons )?attribution pas d[ ’]utilisation commerciale partage dans les mêmes conditions
cc-by-nc-nd attribution (?:creative commons )?attribution pas d[ ’]utilisation commerciale pas de modification
cc-by-nc attribution (?:creative commons )?attribution pas d[ ’]utilisation commerciale
cc-by-sa attribution (?:creative commons )?attribution partage dans les mêmes conditions
cc-by-nd attribution (?:creative commons )?attribution pas de modification
cc-by-nc-sa atribución,reconocimiento (?:atribución|reconocimiento) no ?comercial compartir ?igual
cc-by-nc-nd atribución,reconocimiento (?:atribución|reconocimiento) no ?comercial sin ?(?:obra ?)?derivadas?
cc-by-nc atribución,reconocimiento (?:atribución|reconocimiento) no ?comercial
cc-by-sa atribución,reconocimiento (?:atribución|reconocimiento) compartir ?igual
cc-by-nc-sa atribuição atribuição não ?comercial compartilha ?igual
cc-by-nc-nd atribuição atribuição não ?comercial sem ?derivações
cc-by-nc atribuição atribuição não ?comercial
cc-by-sa atribuição atribuição compartilha ?igual
cc0-1.0 cc0,commons cc0(?: 1 0)?(?: universal)?|creative commons zero
cdla-permissive cdla,permissive (?:community data LICENSE agreement|cdla) permissive
cdla-sharing cdla,sharing (?:community data LICENSE agreement|cdla) sharing
polyform-noncommercial polyform polyform non ?commercial
polyform-small-business polyform polyform small business
dl-de-by-2.0 datenlizenz datenlizenz deutschland namensnennung
dl-de-zero-2.0 datenlizenz datenlizenz deutschland zero
"""

# The three most common license names. Their matches are also reported separately.
_CORE_NAMES = """
mit license mit license
apache apache apache license
gpl license general public license
"""

# License names without a version.
_NAMES = """
agpl affero,agpl (?:gnu )?(?:affero (?:general public LICENSE|gpl)|agpl)
lgpl lesser,library,lgpl (?:gnu )?(?:(?:lesser|library) (?:general public LICENSE|gpl)|lgpl)
gpl gnu gnu (?:(?:general )?public LICENSE|gpl)
gpl gpl gpl LICENSEd?|under (?:the )?gpl
gpl gnu licence publique générale gnu|licencia pública general (?:de )?gnu|licença pública geral gnu
gfdl gnu,gfdl gnu free documentation LICENSE|gnu fdl|gfdl
mit licence,licensed,licenced mit (?:licence|LICENSEd)
mit expat expat LICENSE
mit under (?:LICENSEd|released|distributed|available) under (?:the )?mit
mit lizenz unter der mit lizenz
mit licence,licencia,licença (?:sous licence|licencia|licença) mit
apache apache apache (?:licence|software LICENSE)|(?:sous licence|licencia|licença) apache|apache lizenz
bsd bsd bsd (?:style |like )?LICENSEd?|(?:sous licence|licencia|licença) bsd|bsd lizenz
isc isc isc LICENSEd?
zlib zlib zlib(?: libpng)? LICENSE
libpng libpng libpng LICENSE
x11 x11 (?:mit )?x11 LICENSE
ncsa ncsa (?:university of illinois )?ncsa open source LICENSE
bsl-1.0 boost boost software LICENSE
unlicense unlicense (?:the|under|LICENSE) unlicense
wtfpl wtfpl wtfpl
beerware beer,beerware beer ?ware LICENSE
mpl mozilla mozilla public LICENSE
npl netscape netscape public LICENSE
epl eclipse eclipse public LICENSE
edl-1.0 eclipse eclipse distribution LICENSE
cpl-1.0 license,licence common public LICENSE
cpal-1.0 attribution common public attribution LICENSE
cddl distribution,cddl common development and distribution LICENSE|cddl LICENSEd?
eupl union,eupl european union public LICENSE|eupl
ipl-1.0 ibm ibm public LICENSE
spl-1.0 sun sun public LICENSE
qpl-1.0 license,licence q public LICENSE
ms-pl microsoft microsoft public LICENSE
ms-rl microsoft microsoft reciprocal LICENSE
rpl reciprocal reciprocal public LICENSE
upl-1.0 permissive universal permissive LICENSE
blueoak-1.0.0 oak blue oak model LICENSE
sspl-1.0 server,sspl server side public LICENSE|sspl V1(?: 0)?
fsl functional functional source LICENSE
afl academic academic free LICENSE
osl license,licence open software LICENSE
artistic artistic (?:perl|clarified|under the) artistic LICENSE
lppl latex latex project public LICENSE
python-2.0 python,psf (?:python software foundation|psf) LICENSE
ruby ruby ruby LICENSE
postgresql postgresql postgresql LICENSE
openssl openssl openssl LICENSE
oldap openldap openldap public LICENSE
vim vim vim LICENSE
ftl freetype freetype (?:project )?LICENSE
imagemagick imagemagick imagemagick LICENSE
sleepycat sleepycat sleepycat (?:public )?LICENSE
nasa-1.3 nasa nasa open source agreement
w3c w3c w3c (?:software (?:and document )?(?:notice and )?|document )LICENSE
cecill cecill LICENSE cecill|cecill LICENSE
hippocratic hippocratic hippocratic LICENSE
openrail openrail,rail openrail(?: m)?|open rail m
ofl-1.1 font,sil (?:sil )?open font LICENSE|sil ofl
ubuntu-font-1.0 ubuntu ubuntu font LICENSE
cern-ohl cern cern (?:open hardware LICENSE|ohl)
odbl-1.0 database,odbl open database LICENSE|odbl
odc-by-1.0 commons,odc open data commons attribution LICENSE|odc by(?: 1 0| LICENSE)
pddl-1.0 dedication public domain dedication (?:and )?LICENSE
ogl government open government LICENSE
etalab ouverte licence ouverte
free-art art free art LICENSE|licence art libre
open-publication publication open publication LICENSE
creative-commons commons creative commons (?:LICENSEd?|lizenz)|(?:licence|licencia|licença) creative commons
"""

# Rights statements that do not name a license.
_CLAIMS = """
public-domain domain (?:released|placed|dedicated|is|are) (?:in|into|to) the public domain
public-domain gemeinfrei ist gemeinfrei
public-domain domaine (?:dans le|relève du) domaine public
public-domain dominio,domínio (?:en el|de|em) dom[ií]nio público
proprietary proprietary proprietary and confidential|confidential and proprietary
proprietary agreement end user LICENSE agreement
non-commercial commercial,noncommercial for (?:personal (?:and )?)?non ?commercial (?:use|purposes) only
some-rights-reserved reserved some rights reserved
all-rights-reserved reserved all rights (?:are )?reserved
all-rights-reserved vorbehalten alle rechte vorbehalten
all-rights-reserved réservés tous droits réservés
all-rights-reserved reservados todos los derechos reservados|reservados todos los derechos
all-rights-reserved reservados todos os direitos reservados
all-rights-reserved riservati tutti i diritti (?:sono )?riservati
all-rights-reserved voorbehouden alle rechten voorbehouden
"""

NO_LICENSE = "none"
CORE_NAME = "core name"


def _parse_signatures(table: str, evidence: str, confidence: float) -> list[Signature]:
    signatures = []
    for line in table.strip().splitlines():
        label, keywords, pattern = line.split(" ", 2)
        pattern = pattern.replace("LICENSE", "licen[cs]e").replace(
            "V", "(?:version |ver |v ?)?"
        )
        signatures.append(
            Signature(label, tuple(keywords.split(",")), pattern, confidence, evidence)
        )
    return signatures


SIGNATURES = (
    *_parse_signatures(_NEGATIONS, "denial", 0.0),
    *_parse_signatures(_SPDX_TAGS, "tag", 1.0),
    *_parse_signatures(_LICENSE_TEXTS, "wording", 0.95),
    *_parse_signatures(_FULL_NAMES, "full name", 0.85),
    *_parse_signatures(_CORE_NAMES, CORE_NAME, 0.7),
    *_parse_signatures(_NAMES, "name", 0.7),
    *_parse_signatures(_CLAIMS, "claim", 0.5),
)
