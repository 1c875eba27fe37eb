"""License detection signatures, in priority order.

Each rule line contains a label, a keyword and a regex pattern. Patterns match whole words in normalized text
(lowercase, no punctuation, single spaces), so "GPL-2.0" becomes ``gpl 2 0``. Every match must contain the keyword.
Labels use SPDX identifiers where available.
"""

from __future__ import annotations

import re
from dataclasses import dataclass


@dataclass(frozen=True)
class Signature:
    label: str
    keyword: str
    pattern: str
    confidence: float


# Expansions for the uppercase macros used in patterns.
_PATTERN_MACROS = {
    "LICENSE": "licen[cs]e",
    "V": "(version |ver |v ?)?",
    "LATER": "or (at your option )?(any )?(later|newer|higher)( version)?",
    "FSF": "as published by the free software foundation (either )?version",
    "CC": "creative commons attribution",
    "NC": "non ?commercial",
    "ND": "no ?deriv(s|atives|ative works)",
    "SA": "share ?alike",
}


def parse_signatures(rule_table: str, confidence: float) -> tuple[Signature, ...]:
    rows = (line.split(maxsplit=2) for line in rule_table.strip().splitlines())
    return tuple(
        Signature(
            label,
            keyword,
            re.sub("[A-Z]+", lambda match: _PATTERN_MACROS[match[0]], pattern),
            confidence,
        )
        for label, keyword, pattern in rows
    )


# Excerpts from license texts and standard notices.
_LICENSE_TEXT_RULES = r"""
agpl-3.0-or-later  affero        gnu affero general public LICENSE FSF 3 of the LICENSE LATER
lgpl-3.0-or-later  lesser        gnu lesser general public LICENSE FSF 3 of the LICENSE LATER
lgpl-2.1-or-later  lesser        gnu lesser general public LICENSE FSF 2 1 of the LICENSE LATER
lgpl-2.0-or-later  gnu           gnu library general public LICENSE FSF 2 of the LICENSE LATER
gpl-3.0-or-later   gnu           gnu general public LICENSE FSF 3( of the LICENSE)? LATER
gpl-2.0-or-later   gnu           gnu general public LICENSE FSF 2( of the LICENSE)? LATER
gfdl               invariant     with no invariant sections no front cover texts and no back cover texts
apache-2.0         apache        apache LICENSE version 2 0 the LICENSE you may not use this file except in compliance
apache-2.0         asf           licensed to the apache software foundation asf under one or more contributor
mpl-2.0            mpl           if a copy of the mpl was not distributed with this file
mpl-1.1            mozilla       contents of this file are subject to the mozilla public LICENSE version 1 1
bsl-1.0            hereby        permission is hereby granted free of charge to any person or organization obtaining
ofl                hereby        permission is hereby granted free of charge to any person obtaining a copy of the font
mit                hereby        permission is hereby granted free of charge to any person obtaining a copy of this
mit                substantial   this permission notice shall be included in all copies or substantial portions
isc                hereby        distribute this software for any purpose with or without fee is hereby granted provided
0bsd               hereby        for any purpose with or without fee is hereby granted the software is provided
hpnd               hereby        and its documentation for any purpose (and )?without fee is hereby granted
postgresql         hereby        for any purpose without fee and without a written agreement is hereby granted
bsd-4-clause       mentioning    all advertising materials mentioning features or use of this software must display
bsd-3-clause       endorse       neither the name of( \w+){1,12} nor the names of( \w+){1,4} may be used to endorse
bsd                redistribution redistribution and use in source and binary forms with or without modification
zlib               misrepresented the origin of this software must not be misrepresented
unlicense          unencumbered  this is free and unencumbered software released into the public domain
json               evil          the software shall be used for good not evil
beerware           beer          you think this stuff is worth it you can buy me a beer in return
fsfap              royalty       are permitted in any medium without royalty provided the copyright notice
cc0-1.0            waived        has waived all copyright and related or neighbou?ring rights
proprietary        unauthorized  unauthorized copying of this \w+( via any medium)? is strictly prohibited
"""

# URLs where the licenses are published.
_URL_RULES = r"""
cc-by-nc-nd   creativecommons  creativecommons org licenses by (nc nd|nd nc)
cc-by-nc-sa   creativecommons  creativecommons org licenses by nc sa
cc-by-nc      creativecommons  creativecommons org licenses by nc
cc-by-nd      creativecommons  creativecommons org licenses by nd
cc-by-sa      creativecommons  creativecommons org licenses by sa
cc-by         creativecommons  creativecommons org licenses by
cc0-1.0       creativecommons  creativecommons org publicdomain zero
public-domain creativecommons  creativecommons org (publicdomain mark|licenses publicdomain)
apache-2.0    apache           apache org licenses license 2 0
agpl          gnu              gnu org licenses agpl
lgpl          gnu              gnu org (licenses|copyleft)( old licenses)? (lgpl|lesser)
gpl           gnu              gnu org (licenses|copyleft)( old licenses)? gpl
gfdl          gnu              gnu org (licenses|copyleft)( old licenses)? fdl
mpl-2.0       mozilla          mozilla org( en us)? mpl 2 0
epl-2.0       eclipse          eclipse org legal epl (2 0|v20)
epl-1.0       eclipse          eclipse org legal epl v10
mit           opensource       opensource org licenses? mit
isc           opensource       opensource org licenses? isc
bsl-1.0       boost            boost org license 1 0
ofl           sil              scripts sil org ofl
odbl          opendatacommons  opendatacommons org licenses odbl
odc-by        opendatacommons  opendatacommons org licenses by
ogl-uk        nationalarchives nationalarchives gov uk doc open government licence
"""

# License names and identifiers that specify a version or variant.
_VERSION_RULES = r"""
agpl-3.0-or-later  agpl        agpl V3( 0)? LATER
agpl-3.0           affero      (gnu )?affero (general public LICENSE|gpl) V3( 0)?
agpl-3.0           agpl        agpl V3( 0)?( only)?
agpl-3.0           agplv3      agplv3
agpl-1.0           affero      affero general public LICENSE V1( 0)?
lgpl-3.0-or-later  lgpl        lgpl V3( 0)? LATER
lgpl-2.1-or-later  lgpl        lgpl V2 1 LATER
lgpl-3.0           lesser      (gnu )?lesser (general public LICENSE|gpl) V3( 0)?
lgpl-2.1           lesser      (gnu )?lesser (general public LICENSE|gpl) V2 1
lgpl-2.0           gnu         gnu library general public LICENSE V2( 0)?
lgpl-3.0           lgpl        lgpl V3( 0)?( only)?
lgpl-2.1           lgpl        lgpl V2 1( only)?
lgpl-2.0           lgpl        lgpl V2( 0)?( only)?
lgpl-3.0           lgplv3      lgplv3
lgpl-2.1           lgplv2      lgplv2 1
gpl-3.0-or-later   gnu         gnu general public LICENSE V3( 0)? LATER
gpl-2.0-or-later   gnu         gnu general public LICENSE V2( 0)? LATER
gpl-3.0-or-later   gpl         (gnu )?gpl V3( 0)? LATER
gpl-2.0-or-later   gpl         (gnu )?gpl V2( 0)? LATER
gpl-3.0            gnu         gnu general public LICENSE (gpl )?(FSF |V)3( 0)?
gpl-2.0            gnu         gnu general public LICENSE (gpl )?(FSF |V)2( 0)?
gpl-1.0            gnu         gnu general public LICENSE (gpl )?(FSF |V)1( 0)?
gpl-3.0            gnu         version 3 of the gnu general public LICENSE
gpl-2.0            gnu         version 2 of the gnu general public LICENSE
gpl-3.0            gpl         (gnu )?gpl V3( 0)?( only)?
gpl-2.0            gpl         (gnu )?gpl V2( 0)?( only)?
gpl-3.0            gplv3       gplv3
gpl-2.0            gplv2       gplv2
gfdl-1.3           gnu         gnu free documentation LICENSE V1 3
gfdl-1.2           gnu         gnu free documentation LICENSE V1 2
gfdl-1.1           gnu         gnu free documentation LICENSE V1 1
apache-2.0         apache      apache (software )?LICENSE V2( 0)?
apache-2.0         apache      (identifier|LICENSE|under( the)?) apache V2( 0)?|apache V2( 0)? LICENSE
apache-1.1         apache      apache (software )?LICENSE V1 1
apache-1.0         apache      apache (software )?LICENSE V1 0
mit-0              mit         mit no attribution|identifier mit 0
bsd-4-clause       bsd         bsd (4|four) clause|(4|four) clause bsd|original bsd LICENSE
bsd-3-clause-clear bsd         bsd 3 clause clear|clear bsd LICENSE
bsd-3-clause       bsd         bsd (3|three) clause|(3|three) clause bsd|(new|modified|revised) bsd LICENSE
bsd-2-clause-patent bsd        bsd 2 clause (plus )?patent
bsd-2-clause       bsd         bsd (2|two) clause|(2|two) clause bsd|simplified bsd LICENSE
bsd-2-clause       freebsd     freebsd LICENSE
0bsd               bsd         bsd zero clause|zero clause bsd
0bsd               0bsd        0bsd
mpl-2.0            mozilla     mozilla public LICENSE V2( 0)?
mpl-1.1            mozilla     mozilla public LICENSE V1 1
mpl-1.0            mozilla     mozilla public LICENSE V1 0
mpl-2.0            mpl         mpl V2 0
mpl-1.1            mpl         mpl V1 1
epl-2.0            eclipse     eclipse public LICENSE V2( 0)?
epl-1.0            eclipse     eclipse public LICENSE V1( 0)?
epl-2.0            epl         epl V2 0
epl-1.0            epl         epl V1 0
cddl-1.1           cddl        cddl V1 1
cddl-1.0           cddl        cddl V1 0
eupl-1.2           eupl        eupl V1 2
eupl-1.1           eupl        eupl V1 1
artistic-2.0       artistic    artistic (LICENSE )?V2 0
artistic-1.0       artistic    artistic (LICENSE )?V1 0
afl-3.0            afl         afl V3 0
osl-3.0            osl         osl V3 0
lppl-1.3c          lppl        lppl V1 3c
ofl-1.1            ofl         ofl V1 1
ofl-1.1            font        (sil )?open font LICENSE V1 1
bsl-1.0            bsl         bsl 1 0
busl-1.1           busl        busl 1 1
elastic-2.0        elastic     elastic LICENSE V2( 0)?
php-3.01           php         php LICENSE V3 01
zpl-2.1            zpl         zpl V2 1
cecill-b           cecill      cecill b
cecill-c           cecill      cecill c
cecill-2.1         cecill      cecill V2 1
cdla-permissive    cdla        cdla permissive
cdla-sharing       cdla        cdla sharing
polyform-noncommercial  polyform polyform NC
polyform-small-business polyform polyform small business
cc-by-nc-nd        cc          cc by (nc nd|nd nc)
cc-by-nc-sa        cc          cc by nc sa
cc-by-nc           cc          cc by nc
cc-by-nd           cc          cc by nd
cc-by-sa           cc          cc by sa
cc-by              cc          cc by [1-4] [05]
cc-by-nc-nd        commons     CC NC ND
cc-by-nc-sa        commons     CC NC SA
cc-by-nc           commons     CC NC
cc-by-nd           commons     CC ND
cc-by-sa           commons     CC SA
cc-by-nc-nd        commerciale (creative commons )?attribution pas d.? ?utilisation commerciale pas de modification
cc-by-nc-sa        commerciale (creative commons )?attribution pas d.? ?utilisation commerciale partage
cc-by-nc           commerciale (creative commons )?attribution pas d.? ?utilisation commerciale
cc-by-nd           attribution (creative commons )?attribution pas de modification
cc-by-sa           partage     (creative commons )?attribution partage dans les mêmes conditions
cc-by              commons     CC
cc-by-nc-nd        namensnennung namensnennung nicht ?kommerziell keine ?bearbeitung(en)?
cc-by-nc-sa        namensnennung namensnennung nicht ?kommerziell weitergabe unter gleichen bedingungen
cc-by-nc           namensnennung namensnennung nicht ?kommerziell
cc-by-nd           namensnennung namensnennung keine ?bearbeitung(en)?
cc-by-sa           namensnennung namensnennung weitergabe unter gleichen bedingungen
cc-by-nc-nd        nocomercial (atribución|reconocimiento) nocomercial sin(obra)?derivadas?
cc-by-nc-sa        nocomercial (atribución|reconocimiento) nocomercial compartirigual
cc-by-nc           nocomercial (atribución|reconocimiento) nocomercial
cc-by-nd           sinderivadas (atribución|reconocimiento) sinderivadas
cc-by-sa           compartirigual (atribución|reconocimiento) compartirigual
cc-by              commons     creative commons (namensnennung|atribución|reconocimiento|paternité)
cc0-1.0            cc0         cc0( 1 0)?( universal)?
cc0-1.0            commons     creative commons zero
classpath-exception classpath  classpath exception
llvm-exception     llvm        with llvm exceptions?
gcc-exception      gcc         gcc runtime library exception
"""

# License names without a version.
_NAME_RULES = r"""
agpl          affero       (gnu )?affero (general public LICENSE|gpl)
lgpl          lesser       (gnu )?lesser (gnu )?(general public LICENSE|gpl)
lgpl          gnu          gnu library general public LICENSE
gfdl          gnu          gnu (free documentation LICENSE|fdl)
gpl           gnu          gnu (general public licence|public LICENSE|gpl)
gpl           gnu          licence publique générale gnu|licencia pública general (de )?gnu
apache        apache       apache (software LICENSE|licence|lizenz)|licen(ce|cia) apache
mit           mit          mit (licence|licensed|style LICENSE)|(identifier|licencia|sous licence) mit
mit           expat        expat LICENSE
x11           x11          x11 LICENSE
bsd           bsd          bsd (style )?(LICENSE|licensed|lizenz)|licen(ce|cia) bsd
isc           isc          isc LICENSE|identifier isc
mpl           mozilla      mozilla public LICENSE
npl           netscape     netscape public LICENSE
epl           eclipse      eclipse public LICENSE
edl           eclipse      eclipse distribution LICENSE
cpl           license      common public license
cpal          attribution  common public attribution LICENSE
cddl          license      common development and distribution license
ipl           ibm          ibm public LICENSE
eupl          european     european union public LICENSE
afl           academic     academic free LICENSE
osl           license      open software license
ecl           educational  educational community LICENSE
artistic      artistic     (perl )?artistic LICENSE (terms|as published)|under the (perl )?artistic LICENSE
artistic      perl         under the same terms as perl( 5)? itself
bsl-1.0       boost        boost software LICENSE
busl          license      business source license
sspl          license      server side public license
ms-pl         microsoft    microsoft public LICENSE
ms-rl         microsoft    microsoft reciprocal LICENSE
apsl          apple        apple public source LICENSE
spl           license      sun public license
qpl           license      q public license
rpl           reciprocal   reciprocal public LICENSE
upl           permissive   universal permissive LICENSE
ncsa          ncsa         (illinois )?ncsa open source LICENSE
nasa          nasa         nasa open source agreement
psf           python       python software foundation LICENSE
php           php          php LICENSE
ruby          ruby         ruby LICENSE
vim           vim          vim LICENSE
zpl           zope         zope public LICENSE
zlib          zlib         zlib (libpng )?LICENSE|identifier zlib
libpng        libpng       libpng LICENSE
curl          curl         curl LICENSE
openssl       openssl      openssl LICENSE
openldap      openldap     openldap public LICENSE
postgresql    postgresql   postgresql LICENSE
sleepycat     sleepycat    sleepycat (public )?LICENSE
imagemagick   imagemagick  imagemagick LICENSE
ftl           freetype     freetype (project )?LICENSE
icu           icu          icu LICENSE
unicode       unicode      unicode (inc )?LICENSE
w3c           w3c          w3c (software|document)( and document)?( notice and)? LICENSE
lppl          latex        latex project public LICENSE
ofl           font         (sil )?open font LICENSE
ufl           ubuntu       ubuntu font LICENSE
mulanpsl      mulan        mulan (permissive software LICENSE|psl)
blueoak       oak          blue oak model LICENSE
hippocratic   hippocratic  hippocratic LICENSE
cern-ohl      cern         cern (open hardware LICENSE|ohl)
odbl          database     (open data commons )?open database LICENSE
odc-by        commons      open data commons attribution LICENSE
pddl          dedication   public domain dedication (and )?LICENSE
cdla          license      community data license agreement
ogl-canada    canada       open government LICENSE canada
ogl-uk        licence      open government licence
etalab        ouverte      licence ouverte( etalab)?
dl-de         datenlizenz  datenlizenz deutschland
fal           libre        licence art libre
fal           license      free art license
openrail      openrail     (creativeml |bigscience )?openrail( m)?
commons-clause commons     commons clause
unlicense     unlicense    (the )?unlicense
wtfpl         wtfpl        wtfpl
beerware      beerware     beerware
"""

# The best-known license families, matched as exact phrases.
_FAMILY_RULES = """
gpl     gnu     gnu general public license
apache  apache  apache license
cc-by   cc      cc by
mit     license mit license
"""

# Low-confidence hints: abbreviations and generic rights statements.
_HINT_RULES = r"""
agpl                agpl         agpl
lgpl                lgpl         lgpl
gpl                 gpl          gpl
gfdl                gfdl         gfdl
cddl                cddl         cddl
eupl                eupl         eupl
sspl                sspl         sspl
odbl                odbl         odbl
cecill              cecill       cecill
creative-commons    commons      creative commons
public-domain       domain       (released|placed|dedicated|is|are) (in|into|to) the public domain
public-domain       gemeinfrei   gemeinfrei
public-domain       domaine      dans le domaine public
public-domain       dominio      (de|en el) dominio público
proprietary         proprietary  proprietary and confidential|confidential and proprietary
proprietary         agreement    end user LICENSE agreement
non-commercial      commercial   for non commercial (use|purposes) only
all-rights-reserved reserved     all rights reserved
all-rights-reserved vorbehalten  alle rechte vorbehalten
all-rights-reserved réservés     tous droits réservés
all-rights-reserved reservados   todos los derechos reservados
"""

FAMILY_SIGNATURES = parse_signatures(_FAMILY_RULES, 0.7)
SIGNATURES = (
    *parse_signatures(_LICENSE_TEXT_RULES, 1.0),
    *parse_signatures(_VERSION_RULES, 0.9),
    *parse_signatures(_URL_RULES, 0.9),
    *parse_signatures(_NAME_RULES, 0.7),
    *FAMILY_SIGNATURES,
    *parse_signatures(_HINT_RULES, 0.4),
)
