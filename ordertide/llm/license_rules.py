"""Pattern tables for detecting license statements.

Each line has a label, the required keywords (joined by +) and a regular expression that matches
normalized text: lowercase words separated by single spaces, so "GPL-2.0" becomes "gpl 2 0". ``<name>``
expands to an entry of ``PATTERN_FRAGMENTS``. Labels follow SPDX identifiers where available.
"""

PATTERN_FRAGMENTS = {
    "license": "licen[cs]e",
    "v": "version |ver |v |v|",
    "granted": "licen[cs]ed|released|distributed|available|published|provided|offered",
    "under": "under (?:the terms of )?(?:the |an? )?",
    "gpl": "(?:gnu )?(?:general public licen[cs]e(?: gpl)?|gpl)",
    "gpl_in_full": "(?:gnu )?general public licen[cs]e(?: gpl)?",
    "lgpl": "(?:gnu )?(?:lesser|library) general public licen[cs]e(?: lgpl)?",
    "agpl": "(?:gnu )?affero general public licen[cs]e(?: agpl)?",
    "by_fsf": "as published by the free software foundation (?:either )?version",
    "later": "(?:of the licen[cs]e )?or (?:at your option )?(?:any )?later(?: version)?",
    "cc": "creative commons attribution",
    "nc": "non ?commercial",
    "nd": "no ?deriv(?:s|atives|ative works)",
    "sa": "share ?alike",
    "cc_site": "creativecommons org licenses",
    "osi_site": "opensource org licenses?",
    "spdx": "spdx license identifier",
    "year": "(?:19|20)[0-9][0-9]",
}

# False positives: phrases that resemble a license statement but are not one.
_NEGATION_RULES = """
-  not+under    not (?:be )?<granted> <under>(?:<gpl>|<lgpl>|<agpl>|[^ ]+ <license>|cc by)
-  longer+under no longer <granted> <under>(?:<gpl>|<lgpl>|<agpl>|[^ ]+ <license>|cc by)
-  incompatible incompatible with (?:the )?(?:<gpl>|<lgpl>|<agpl>|[^ ]+ <license>)
-  compatible   compatible with (?:the )?(?:<gpl>|<lgpl>|<agpl>|[^ ]+ <license>)
-  not+domain   not (?:yet )?in the public domain
-  domain+name  public domain name
-  domain+names public domain names
"""

_TAG_RULES = """
0bsd               spdx+0bsd      <spdx> 0bsd
agpl-3.0           spdx+agpl      <spdx> agpl 3 0(?: only)?
agpl-3.0-or-later  spdx+agpl      <spdx> agpl 3 0 or later
apache-2.0         spdx+apache    <spdx> apache 2 0
artistic-2.0       spdx+artistic  <spdx> artistic 2 0
bsd-2-clause       spdx+bsd       <spdx> bsd 2 clause
bsd-3-clause       spdx+bsd       <spdx> bsd 3 clause
bsd-4-clause       spdx+bsd       <spdx> bsd 4 clause
bsl-1.0            spdx+bsl       <spdx> bsl 1 0
busl-1.1           spdx+busl      <spdx> busl 1 1
cc0-1.0            spdx+cc0       <spdx> cc0 1 0
cddl-1.0           spdx+cddl      <spdx> cddl 1 0
epl-1.0            spdx+epl       <spdx> epl 1 0
epl-2.0            spdx+epl       <spdx> epl 2 0
eupl-1.2           spdx+eupl      <spdx> eupl 1 2
gpl-2.0            spdx+gpl       <spdx> gpl 2 0(?: only)?
gpl-2.0-or-later   spdx+gpl       <spdx> gpl 2 0 or later
gpl-3.0            spdx+gpl       <spdx> gpl 3 0(?: only)?
gpl-3.0-or-later   spdx+gpl       <spdx> gpl 3 0 or later
isc                spdx+isc       <spdx> isc
lgpl-2.1           spdx+lgpl      <spdx> lgpl 2 1(?: only)?
lgpl-2.1-or-later  spdx+lgpl      <spdx> lgpl 2 1 or later
lgpl-3.0           spdx+lgpl      <spdx> lgpl 3 0(?: only)?
lgpl-3.0-or-later  spdx+lgpl      <spdx> lgpl 3 0 or later
mit                spdx+mit       <spdx> mit
mit-0              spdx+mit       <spdx> mit 0
mpl-2.0            spdx+mpl       <spdx> mpl 2 0
ofl-1.1            spdx+ofl       <spdx> ofl 1 1
unlicense          spdx+unlicense <spdx> unlicense
zlib               spdx+zlib      <spdx> zlib
"""

# Excerpts from license texts and their standard headers.
_TEXT_RULES = """
agpl-3.0           affero+foundation     <agpl> <by_fsf> 3
agpl-3.0-or-later  affero+later          <agpl> <by_fsf> 3 <later>
agpl-3.0           cooperation+network   designed to ensure cooperation with the community in the case of network
apache-2.0         compliance+file       you may not use this file except in compliance with the license
apache-2.0         asf+contributor       licensed to the apache software foundation asf under one or more contributor
apache-1.1         apache+includes       this product includes software developed by the apache software foundation
artistic-1.0       semblance             maintains some semblance of artistic control over the development
beerware           beer+stuff            you think this stuff is worth it you can buy me a beer
blueoak-1.0.0      everyone+permission   gives everyone as much permission to work with this software as possible
bsd                redistribution+binary redistribution and use in source and binary forms with or without modification
bsd-3-clause       neither+endorse       neither the name of (?:[^ ]+ ){1,16}may be used to endorse or promote products
bsd-4-clause       advertising+materials all advertising materials mentioning features or use of this software
bsl-1.0            organization+hereby   permission is hereby granted free of charge to any person or organization
busl-1.1           licensor+grant        the licensor may make an additional use grant above
cc0-1.0            waived+neighboring    has waived all copyright and related or neighboring rights
cddl               cddl+header           cddl header start
commons-clause     sell+grant            the license does not grant to you the right to sell the software
elastic-2.0        hosted+managed        may not provide the software to third parties as a hosted or managed service
epl                eclipse+accompanying  the accompanying program is provided under the terms of this eclipse public
fsfap              royalty+medium        are permitted in any medium without royalty provided the copyright notice
gfdl               invariant+sections    with no invariant sections no front cover texts and no back cover texts
gpl-1.0-or-later   foundation+later      <gpl> <by_fsf> 1 <later>
gpl-2.0            foundation+2          <gpl> <by_fsf> 2
gpl-2.0-or-later   foundation+later      <gpl> <by_fsf> 2 <later>
gpl-3.0            foundation+3          <gpl> <by_fsf> 3
gpl-3.0-or-later   foundation+later      <gpl> <by_fsf> 3 <later>
gpl-3.0            copyleft+kinds        <gpl> is a free copyleft license for software and other kinds of works
hpnd               documentation+fee     distribute this software and its documentation for any purpose and without fee
isc                purpose+fee           distribute this software for any purpose with or without fee is hereby granted
json               good+evil             the software shall be used for good not evil
lgpl-2.0-or-later  foundation+later      <lgpl> <by_fsf> 2 <later>
lgpl-2.1           foundation+2          <lgpl> <by_fsf> 2 1
lgpl-2.1-or-later  foundation+later      <lgpl> <by_fsf> 2 1 <later>
lgpl-3.0           foundation+3          <lgpl> <by_fsf> 3
lgpl-3.0-or-later  foundation+later      <lgpl> <by_fsf> 3 <later>
mit                hereby+obtaining      permission is hereby granted free of charge to any person obtaining a copy
mit                substantial+portions  permission notice shall be included in all copies or substantial portions
mpl-2.0            mpl+distributed       if a copy of the mpl was not distributed with this file
ms-pl              governs+accompanying  this license governs use of the accompanying software
ncsa               deal+restriction      to deal with the software without restriction
ofl-1.1            font+components       neither the font software nor any of its individual components
openssl            openssl+includes      this product includes software developed by the openssl project
postgresql         fee+written           for any purpose without fee and without a written agreement is hereby granted
proprietary        unauthorized+strictly unauthorized copying of this file via any medium is strictly prohibited
reserved           reproduced+part       no part of this (?:publication|book|work|document|website) may be reproduced
sqlite-blessing    blessing+legal        in place of a legal notice here is a blessing
unlicense          unencumbered          this is free and unencumbered software released into the public domain
w3c                obtaining+licensee    by obtaining (?:using )?and or copying this work you the licensee agree
x11                consortium+name       the name of the x consortium shall not be used in advertising
zlib               misrepresented        the origin of this software must not be misrepresented
"""

_LINK_RULES = """
agpl-3.0      gnu+org+agpl           gnu org licenses agpl(?: 3 0)?
apache-1.1    apache+org             apache org licenses license 1 1
apache-2.0    apache+org             apache org licenses license 2 0
apache-2.0    opensource+apache      <osi_site> apache 2 0
artistic-2.0  perlfoundation         perlfoundation org artistic license 2 ?0
bsd-2-clause  opensource+bsd         <osi_site> bsd 2 clause
bsd-3-clause  opensource+bsd         <osi_site> bsd 3 clause
bsl-1.0       boost+org              boost org license 1 0
cc-by         creativecommons        <cc_site> by
cc-by-nc      creativecommons+nc     <cc_site> by nc
cc-by-nc-nd   creativecommons+nd     <cc_site> by (?:nc nd|nd nc)
cc-by-nc-sa   creativecommons+sa     <cc_site> by nc sa
cc-by-nd      creativecommons+nd     <cc_site> by nd
cc-by-sa      creativecommons+sa     <cc_site> by sa
cc0-1.0       creativecommons+zero   creativecommons org publicdomain zero
public-domain creativecommons+mark   creativecommons org publicdomain mark
epl-1.0       eclipse+org            eclipse org legal epl v10
epl-2.0       eclipse+org            eclipse org legal epl (?:2 0|v20)
gfdl          gnu+org+fdl            gnu org (?:licenses|copyleft) fdl
gpl           gnu+org+gpl            gnu org (?:licenses|copyleft) gpl
gpl-2.0       gnu+org+gpl            gnu org licenses (?:old licenses )?gpl 2 0
gpl-3.0       gnu+org+gpl            gnu org licenses gpl 3 0
isc           opensource+isc         <osi_site> isc
lgpl          gnu+org+lgpl           gnu org licenses lgpl
lgpl-2.1      gnu+org+lgpl           gnu org licenses (?:old licenses )?lgpl 2 1
lgpl-3.0      gnu+org+lgpl           gnu org licenses lgpl 3 0
mit           opensource+mit         <osi_site> mit
mit           mit+license+org        mit license org
mpl-2.0       mozilla+org            mozilla org (?:en us )?mpl 2 0
odbl          opendatacommons        opendatacommons org licenses odbl
odc-by        opendatacommons        opendatacommons org licenses by
ofl-1.1       sil+ofl                scripts sil org ofl
ogl-uk        nationalarchives       nationalarchives gov uk doc open government licence
pddl          opendatacommons        opendatacommons org licenses pddl
unlicense     unlicense+org          unlicense org
wtfpl         wtfpl+net              wtfpl net
"""

# License names with an explicit version or variant.
_VERSION_RULES = """
afl-3.0            academic+free   academic free <license> (?:afl )?<v>3 0
agpl-3.0           affero          <agpl> <v>3(?: 0)?
agpl-3.0           agpl            (?:gnu )?agpl <v>3(?: 0)?
agpl-3.0           agplv3          (?:gnu )?agplv3
agpl-3.0-or-later  later           (?:<agpl> <v>3|agpl <v>3|agplv3)(?: 0)? <later>
apache-1.0         apache+0        apache (?:software )?<license> <v>1 0
apache-1.1         apache+1        apache (?:software )?<license> <v>1 1
apache-2.0         apache          apache (?:software )?<license> <v>2(?: 0)?
apache-2.0         apache          apache <v>2(?: 0)? licen[cs]ed?
apache-2.0         apache+under    <granted> <under>apache <v>2(?: 0)?
apsl-2.0           apple+source    apple public source <license> <v>2 0
artistic-1.0       artistic+0      artistic <license> <v>1 0
artistic-2.0       artistic+0      artistic <license> <v>2 0
bsd-2-clause       bsd+clause      (?:bsd (?:2|two) clause|(?:2|two) clause bsd)(?: <license>)?
bsd-2-clause       bsd+simplified  simplified bsd <license>
bsd-2-clause       freebsd         freebsd <license>
bsd-3-clause       bsd+clause      (?:bsd (?:3|three) clause|(?:3|three) clause bsd)(?: <license>)?
bsd-3-clause       bsd             (?:new|modified|revised) bsd <license>
bsd-4-clause       bsd+clause      (?:bsd (?:4|four) clause|(?:4|four) clause bsd)(?: <license>)?
bsd-4-clause       bsd+original    original bsd <license>
0bsd               bsd+zero        (?:bsd zero clause|zero clause bsd)(?: <license>)?
cc-by              commons         <cc>
cc-by              cc+by           cc by [1-4] [05]
cc-by              namensnennung   creative commons namensnennung
cc-by-nc           commons         <cc> <nc>
cc-by-nc           cc+nc           cc by nc
cc-by-nc           namensnennung   (?:creative commons )?namensnennung nicht ?kommerziell
cc-by-nc           commerciale     (?:creative commons )?attribution pas d utilisation commerciale
cc-by-nc-nd        commons         <cc> <nc> <nd>
cc-by-nc-nd        cc+nd           cc by nc nd
cc-by-nc-sa        commons         <cc> <nc> <sa>
cc-by-nc-sa        cc+sa           cc by nc sa
cc-by-nd           commons         <cc> <nd>
cc-by-nd           cc+nd           cc by nd
cc-by-nd           namensnennung   (?:creative commons )?namensnennung keine ?bearbeitung(?:en)?
cc-by-sa           commons         <cc> <sa>
cc-by-sa           cc+sa           cc by sa
cc-by-sa           namensnennung   (?:creative commons )?namensnennung weitergabe unter gleichen bedingungen
cc-by-sa           partage         (?:creative commons )?attribution partage dans les mêmes conditions
cc-by-sa           commons         creative commons (?:atribución|reconocimiento) compartir ?igual
cc0-1.0            cc0             cc0(?: 1 0)?(?: universal)?(?: public domain dedication)?
cc0-1.0            commons+zero    creative commons zero
cddl-1.0           development     common development and distribution <license> (?:cddl )?<v>1 0
cddl-1.1           development     common development and distribution <license> (?:cddl )?<v>1 1
cdla-permissive    permissive      (?:cdla|community data license agreement) permissive
cdla-sharing       sharing         (?:cdla|community data license agreement) sharing
cecill-2.1         cecill          cecill (?:<license> )?<v>2 1
cecill-b           cecill          cecill b
cecill-c           cecill          cecill c
dl-de-by-2.0       datenlizenz     datenlizenz deutschland namensnennung <v>2 0
ecl-2.0            educational     educational community <license> <v>2 0
elastic-2.0        elastic         elastic <license> <v>2(?: 0)?
epl-1.0            eclipse         eclipse public <license> (?:epl )?<v>1 0
epl-2.0            eclipse         eclipse public <license> (?:epl )?<v>2 0
eupl-1.1           eupl            eupl <v>1 1
eupl-1.2           eupl            eupl <v>1 2
gfdl-1.2           documentation   (?:gnu )?free documentation <license> <v>1 2
gfdl-1.3           documentation   (?:gnu )?free documentation <license> <v>1 3
gpl-1.0            general+public  <gpl_in_full> <v>1(?: 0)?
gpl-1.0            gpl             (?:gnu )?gpl <v>1(?: 0)?
gpl-2.0            general+public  <gpl_in_full> <v>2(?: 0)?
gpl-2.0            gpl             (?:gnu )?gpl <v>2(?: 0)?
gpl-2.0            gplv2           (?:gnu )?gplv2
gpl-2.0-or-later   later           (?:<gpl> <v>2|gplv2)(?: 0)? <later>
gpl-3.0            general+public  <gpl_in_full> <v>3(?: 0)?
gpl-3.0            gpl             (?:gnu )?gpl <v>3(?: 0)?
gpl-3.0            gplv3           (?:gnu )?gplv3
gpl-3.0-or-later   later           (?:<gpl> <v>3|gplv3)(?: 0)? <later>
lgpl-2.0           general+public  <lgpl> <v>2(?: 0)?
lgpl-2.1           general+public  <lgpl> <v>2 1
lgpl-2.1           lgpl            (?:gnu )?lgpl <v>2 1
lgpl-2.1           lgplv2          (?:gnu )?lgplv2 1
lgpl-2.1-or-later  later           (?:<lgpl> <v>2|lgpl <v>2|lgplv2) 1 <later>
lgpl-3.0           general+public  <lgpl> <v>3(?: 0)?
lgpl-3.0           lgpl            (?:gnu )?lgpl <v>3(?: 0)?
lgpl-3.0           lgplv3          (?:gnu )?lgplv3
lgpl-3.0-or-later  later           (?:<lgpl> <v>3|lgpl <v>3|lgplv3)(?: 0)? <later>
lppl-1.3           latex           latex project public <license> (?:either )?<v>1 3[abc]?
mit-0              mit+attribution mit no attribution(?: <license>)?
mpl-1.1            mozilla         mozilla public <license> (?:mpl )?<v>1 1
mpl-2.0            mozilla         mozilla public <license> (?:mpl )?<v>2(?: 0)?
mpl-2.0            mpl             mpl <v>2 0
ofl-1.1            font+open       (?:sil )?open font <license> (?:ofl )?<v>1 1
ogl-uk-3.0         government      open government <license> <v>3(?: 0)?
osl-3.0            open+software   open software <license> (?:osl )?<v>3 0
php-3.01           php+01          php <license> <v>3 01
upl-1.0            permissive      universal permissive <license> (?:upl )?<v>1 0
zpl-2.1            zope            zope public <license> (?:zpl )?<v>2 1
"""

# License or license family names without a version.
_NAME_RULES = """
afl            academic+free     academic free <license>
agpl           affero            <agpl>
agpl           agpl              (?:gnu )?agpl
apache         apache            apache (?:software )?<license>
artistic       artistic          (?:perl artistic|<granted> <under>artistic) <license>
beerware       beer+ware         beer ware <license>
bsd            bsd               bsd (?:style )?licen[cs]ed?
bsl-1.0        boost             boost software <license>
busl-1.1       business+source   business source <license>
cc             creative+commons  creative commons (?:<license>|lizenz)|licen(?:ce|cia) creative commons
cddl           development       common development and distribution <license>
cecill         cecill            cecill
commons-clause commons+clause    commons clause
cpal           attribution       common public attribution <license>
cpl            common+public     common public <license>
epl            eclipse           eclipse public <license>
etalab         ouverte           licence ouverte
eula           agreement+end     end user <license> agreement
eupl           european+union    european union public <license>
fal            art               free art <license>|licence art libre
gfdl           documentation     (?:gnu )?free documentation <license>
gfdl           gfdl              gfdl
gpl            gpl               gnu gpl|gpl licen[cs]ed?|<granted> <under>gpl
gpl            générale          licence publique générale
gpl            pública           licencia pública general
isc            isc               isc <license>
lgpl           general+public    <lgpl>
lgpl           lgpl              (?:gnu )?lgpl
lppl           latex             latex project public <license>
mit            mit+license       mit (?:x11 |expat |style )?license
mit            mit+licence       mit licence|licence mit
mit            mit+licensed      mit licensed
mit            mit+under         <granted> <under>mit
mit            mit+licencia      licencia mit
mit            mit+lizenz        unter der mit lizenz
mit            expat             expat <license>
mpl            mozilla           mozilla public <license>
ms-pl          microsoft         microsoft public <license>
ms-rl          microsoft         microsoft reciprocal <license>
mulanpsl       mulan             mulan (?:psl|permissive software <license>)
ncsa           ncsa              ncsa open source <license>
odbl           database+open     open database <license>
odbl           odbl              odbl
odc-by         commons+data      open data commons attribution <license>
ofl            font+open         (?:sil )?open font <license>
ogl-uk         government        open government licence
openrail       bigscience        bigscience open ?rail(?: m)?
openrail       creativeml        creativeml open ?rail(?: m)?
openssl        openssl           openssl <license>
pddl           dedication        public domain dedication and <license>
polyform       polyform          polyform (?:noncommercial|shield|strict|small business)
postgresql     postgresql        postgresql <license>
psf            python+foundation python software foundation <license>
ruby           ruby              (?:same terms as ruby|ruby <license>)
sspl           server+side       server side public <license>
unicode        unicode           unicode (?:inc )?<license>
unlicense      unlicense         the unlicense
w3c            w3c               w3c (?:software|document)(?: notice)?(?: and)?(?: document)? <license>
wtfpl          wtfpl             wtfpl
zlib           zlib              zlib (?:libpng )?<license>
"""

# Three basic phrases that reports can count even when a higher-priority rule suppresses them.
_PHRASE_RULES = """
cc-by    cc+by          cc by
gpl      general+public general public license
reserved reserved       all rights reserved
"""

# Rights notices that do not name a license.
_NOTICE_RULES = """
copyright      copyright       copyright (?:c |© )?<year>
copyright      ©               © <year>
non-commercial commercial+only for non commercial (?:use|purposes) only
non-commercial research+only   for (?:academic )?research (?:use|purposes) only
no-training    mining+reserved text and data mining (?:[^ ]+ ){0,8}reserved
no-training    train           may not be used to train (?:[^ ]+ ){0,3}models?
proprietary    proprietary     proprietary and confidential|confidential and proprietary
public-domain  public+domain   (?:is|are|placed|released|dedicated) (?:in|into|to) the public domain
public-domain  gemeinfrei      ist gemeinfrei
public-domain  domaine+public  dans le domaine public
public-domain  dominio         (?:de|en el) dominio público
reserved       vorbehalten     alle rechte vorbehalten
reserved       droits          tous droits réservés
reserved       derechos        todos los derechos reservados
reserved       diritti         tutti i diritti riservati
reserved       direitos        todos os direitos reservados
reserved       voorbehouden    alle rechten voorbehouden
some-reserved  some+reserved   some rights reserved
"""

PHRASE_KIND = "phrase"
# (kind, confidence, rule table), in descending order of priority.
RULE_KINDS = (
    ("denial", 0.0, _NEGATION_RULES),
    ("tag", 1.0, _TAG_RULES),
    ("text", 0.98, _TEXT_RULES),
    ("link", 0.95, _LINK_RULES),
    ("version", 0.9, _VERSION_RULES),
    ("name", 0.8, _NAME_RULES),
    (PHRASE_KIND, 0.7, _PHRASE_RULES),
    ("notice", 0.6, _NOTICE_RULES),
)
