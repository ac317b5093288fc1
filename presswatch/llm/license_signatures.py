"""Signature rules for licence mentions, in order of priority.

A rule is a label, words of which every match holds at least one, and a pattern
over a text's words: A-Z in lower case, with one space between words and no marks.
"""

RULES = """
agpl-3.0 | affero | gnu affero general public licen[cs]e (as published by the free software foundation )?(either )?v(ersion)? ?3
agpl-3.0 | affero | affero general public licen[cs]e
agpl-3.0 | agpl agpl3 | agpl( v)? ?3( 0)?( only| or later)?
agpl-3.0 | agplv3 | agplv3
agpl | agpl | agpl
lgpl-2.0 | library | gnu library general public licen[cs]e
lgpl-2.1 | lesser | gnu lesser general public licen[cs]e (as published by the free software foundation )?(either )?v(ersion)? ?2 1
lgpl-3.0 | lesser | gnu lesser general public licen[cs]e (as published by the free software foundation )?(either )?v(ersion)? ?3
lgpl | lesser | (gnu )?lesser general public licen[cs]e
lgpl | library | (gnu )?library general public licen[cs]e
lgpl-2.1 | lgpl lgpl2 | lgpl( v)? ?2 1( only| or later)?
lgpl-3.0 | lgpl lgpl3 | lgpl( v)? ?3( 0)?( only| or later)?
lgpl-2.0 | lgpl lgpl2 | lgpl( v)? ?2( 0)?( only| or later)?
lgpl-3.0 | lgplv3 | lgplv3
lgpl-2.1 | lgplv2 | lgplv2 1
lgpl | lgpl | lgpl
gpl-3.0-or-later | general | (gnu )?general public licen[cs]e (as published by the free software foundation )?(either )?v(ersion)? ?3( 0)?( of the licen[cs]e)? or (at your option )?any later version
gpl-2.0-or-later | general | (gnu )?general public licen[cs]e (as published by the free software foundation )?(either )?v(ersion)? ?2( 0)?( of the licen[cs]e)? or (at your option )?any later version
gpl-3.0 | general | (gnu )?general public licen[cs]e (as published by the free software foundation )?(either )?v(ersion)? ?3( 0)?
gpl-2.0 | general | (gnu )?general public licen[cs]e (as published by the free software foundation )?(either )?v(ersion)? ?2( 0)?
gpl-1.0 | general | (gnu )?general public licen[cs]e (as published by the free software foundation )?(either )?v(ersion)? ?1( 0)?
gpl | general | gnu general public licen[cs]e
gpl | general | general public licen[cs]e
gpl-3.0-or-later | gpl later | gpl( v)? ?3( 0)? or later
gpl-2.0-or-later | gpl later | gpl( v)? ?2( 0)? or later
gpl-3.0 | gpl gpl3 | gpl( v)? ?3( 0)?( only)?
gpl-2.0 | gpl gpl2 | gpl( v)? ?2( 0)?( only)?
gpl-3.0 | gplv3 | gplv3
gpl-2.0 | gplv2 | gplv2
gpl | gpl | gnu gpl
gpl | gpl | (under|with) the gpl
gpl | gnu | gnu org licen[cs]es gpl
gpl-exception | classpath | classpath exception
gpl-exception | linking | linking exception
gfdl-1.3 | documentation | gnu free documentation licen[cs]e version 1 3
gfdl-1.2 | documentation | gnu free documentation licen[cs]e version 1 2
gfdl | documentation | (gnu )?free documentation licen[cs]e
gfdl | gfdl | gfdl
apache-2.0 | apache | licensed under the apache licen[cs]e version 2( 0)?
apache-2.0 | apache | apache( software)? licen[cs]e( version| v)? ?2( 0)?
apache-1.1 | apache | apache( software)? licen[cs]e( version| v)? ?1 1
apache-1.0 | apache | apache( software)? licen[cs]e( version| v)? ?1 0
apache-2.0 | apache | apache org licen[cs]es licen[cs]e 2 0
apache-2.0 | apache | apache 2 0
apache | apache | apache( software)? licen[cs]e
mit | mit | (released|licensed|distributed|available) under the( terms of the)? mit licen[cs]e
mit | mit | (the )?mit licen[cs]e
mit | mit | licen[cs]e mit
mit | mit | licen[cs]es mit
mit | mit | mit x11
mit-0 | attribution | mit no attribution
mit | expat | expat licen[cs]e
mit | permission | permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files
x11 | x11 | x11 licen[cs]e
x11 | consortium | x consortium licen[cs]e
isc | isc | isc licen[cs]e
isc | permission | permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted
0bsd | 0bsd | 0bsd
0bsd | zero | zero clause bsd( licen[cs]e)?
bsd-2-clause | bsd clause | (bsd 2|2|two) clause( bsd)? licen[cs]e
bsd-2-clause | simplified | simplified bsd( licen[cs]e)?
bsd-2-clause | freebsd | freebsd licen[cs]e
bsd-3-clause | bsd clause | (bsd 3|3|three) clause( bsd)? licen[cs]e
bsd-3-clause | revised bsd | (modified|new|revised) bsd( licen[cs]e)?
bsd-3-clause | bsd | (new|modified) bsd( licen[cs]e)?
bsd-4-clause | bsd clause | (bsd 4|4|four) clause( bsd)? licen[cs]e
bsd-4-clause | original | original bsd( licen[cs]e)?
bsd-2-clause | bsd | bsd 2 clause
bsd-3-clause | bsd | bsd 3 clause
bsd | bsd | bsd( style| type)? licen[cs]e
bsd | redistribution | redistribution and use in source and binary forms with or without modification are permitted
bsd-3-clause | endorse | may be used to endorse or promote products derived from this software without specific prior written permission
mpl-2.0 | mozilla | mozilla public licen[cs]e( version| v)? ?2( 0)?
mpl-1.1 | mozilla | mozilla public licen[cs]e( version| v)? ?1 1
mpl-1.0 | mozilla | mozilla public licen[cs]e( version| v)? ?1 0
mpl | mozilla | mozilla public licen[cs]e
mpl-2.0 | mpl mpl2 | mpl( v)? ?2( 0)?
mpl-1.1 | mpl mpl1 | mpl( v)? ?1 1
epl-2.0 | eclipse | eclipse public licen[cs]e( version| v)? ?2( 0)?
epl-1.0 | eclipse | eclipse public licen[cs]e( version| v)? ?1( 0)?
epl | eclipse | eclipse public licen[cs]e
edl-1.0 | eclipse | eclipse distribution licen[cs]e
cpl-1.0 | common | common public licen[cs]e
ipl-1.0 | ibm | ibm public licen[cs]e
cddl-1.1 | distribution | common development and distribution licen[cs]e( version)? 1 1
cddl-1.0 | distribution | common development and distribution licen[cs]e( version)? 1 0
cddl | distribution | common development and distribution licen[cs]e
cddl | cddl | cddl
eupl-1.2 | european | european union public licen[cs]e( v| version)? ?1 2
eupl | european | european union public licen[cs]e
eupl | eupl | eupl
cecill | cecill | cecill( b| c)?( licen[cs]e)?
bsl-1.0 | boost | boost software licen[cs]e( version 1 0)?
zlib | zlib | zlib licen[cs]e
zlib | zlib | zlib libpng licen[cs]e
libpng | libpng | libpng licen[cs]e
zlib | express | this software is provided as is without any express or implied warranty in no event will the authors be held liable
unlicense | unlicense | (the )?unlicense
unlicense | unencumbered | free and unencumbered software released into the public domain
wtfpl | wtfpl | wtfpl
wtfpl | want | do what the fuck you want to public licen[cs]e
artistic-2.0 | artistic | artistic licen[cs]e( version)? 2( 0)?
artistic-1.0 | artistic | artistic licen[cs]e( version)? 1( 0)?
artistic | artistic | artistic licen[cs]e
perl | perl | same terms as perl( itself)?
python-2.0 | python | python software foundation licen[cs]e
python-2.0 | psf | psf licen[cs]e
php-3.01 | php | php licen[cs]e( version)? 3 01
php | php | php licen[cs]e
ruby | ruby | ruby licen[cs]e
openssl | openssl | openssl licen[cs]e
ssleay | ssleay | (original )?ssleay licen[cs]e
postgresql | postgresql | postgresql licen[cs]e
sleepycat | sleepycat | sleepycat licen[cs]e
ncsa | ncsa | (university of illinois )?ncsa( open source)? licen[cs]e
w3c | w3c | w3c( software)?( notice and)? licen[cs]e
vim | vim | vim licen[cs]e
curl | curl | curl licen[cs]e
ofl-1.1 | sil | sil open font licen[cs]e( version 1 1)?
ofl-1.1 | ofl | ofl 1 1
ofl | font | open font licen[cs]e
ubuntu-font | ubuntu | ubuntu font licen[cs]e
ms-pl | microsoft | microsoft public licen[cs]e
ms-rl | microsoft | microsoft reciprocal licen[cs]e
apsl-2.0 | apple | apple public source licen[cs]e
osl-3.0 | open | open software licen[cs]e( v| version)? ?3( 0)?
afl-3.0 | academic | academic free licen[cs]e( v| version)? ?3( 0)?
afl | academic | academic free licen[cs]e
ecl-2.0 | educational | educational community licen[cs]e
qpl-1.0 | public | q public licen[cs]e
lppl | latex | latex project public licen[cs]e
lppl | lppl | lppl
json | evil | the software shall be used for good not evil
beerware | beerware | beerware( licen[cs]e)?
beerware | beer | beer ware licen[cs]e
blueoak-1.0.0 | blue | blue oak model licen[cs]e
mulan-2.0 | mulan | mulan (psl|permissive software licen[cs]e)( v| version)? ?2
upl-1.0 | universal | universal permissive licen[cs]e
sspl-1.0 | server | server side public licen[cs]e
sspl-1.0 | sspl | sspl
busl-1.1 | business | business source licen[cs]e( version)?( 1 1)?
elastic-2.0 | elastic | elastic licen[cs]e( version)?( 2 0)?
commons-clause | commons | commons clause
polyform | polyform | polyform (noncommercial|small business|shield|perimeter|strict|free trial) licen[cs]e
cc0-1.0 | cc0 | cc0( 1 0)?( universal)?
cc0-1.0 | zero | creative commons zero
cc0-1.0 | dedication | public domain dedication
cc-by-nc-nd-4.0 | commons | creative commons attribution noncommercial noderiv(ative)?s( works)?( 4 0)?( international)?( public)? licen[cs]e
cc-by-nc-sa-4.0 | commons | creative commons attribution noncommercial sharealike( 4 0)?( international)?( public)? licen[cs]e
cc-by-nc-4.0 | commons | creative commons attribution noncommercial( 4 0)?( international)?( public)? licen[cs]e
cc-by-nd-4.0 | commons | creative commons attribution noderiv(ative)?s( works)?( 4 0)?( international)?( public)? licen[cs]e
cc-by-sa-3.0 | commons | creative commons attribution share ?alike 3 0( unported)?( licen[cs]e)?
cc-by-sa-4.0 | commons | creative commons attribution share ?alike( 4 0)?( international)?( public)? licen[cs]e
cc-by-3.0 | commons | creative commons attribution 3 0( unported)?( licen[cs]e)?
cc-by-4.0 | commons | creative commons attribution( 4 0)?( international)?( public)? licen[cs]e
cc-by-nc-nd | cc | cc by nc nd( [1-4] [05])?
cc-by-nc-sa | cc | cc by nc sa( [1-4] [05])?
cc-by-nc | cc | cc by nc( [1-4] [05])?
cc-by-nd | cc | cc by nd( [1-4] [05])?
cc-by-sa | cc | cc by sa( [1-4] [05])?
cc-by | cc | cc by( [1-4] [05])?
cc-by-nc-nd | creativecommons | creativecommons org licen[cs]es by nc nd
cc-by-nc-sa | creativecommons | creativecommons org licen[cs]es by nc sa
cc-by-nc | creativecommons | creativecommons org licen[cs]es by nc
cc-by-nd | creativecommons | creativecommons org licen[cs]es by nd
cc-by-sa | creativecommons | creativecommons org licen[cs]es by sa
cc-by | creativecommons | creativecommons org licen[cs]es by
cc0-1.0 | creativecommons | creativecommons org publicdomain zero
cc | commons | (under a )?creative commons licen[cs]e
odbl-1.0 | database | open database licen[cs]e
odbl-1.0 | odbl | odbl
odc-by-1.0 | commons | open data commons attribution licen[cs]e
pddl-1.0 | commons dedication | (open data commons )?public domain dedication and licen[cs]e
cdla-permissive | community | community data licen[cs]e agreement permissive
cdla-sharing | community | community data licen[cs]e agreement sharing
ogl-uk-3.0 | government | open government licen[cs]e( v| version)? ?3( 0)?
ogl | government | open government licen[cs]e
openrail | rail responsible | (open rail|rail|responsible ai) licen[cs]e
openrail | openrail | openrail( m)?( licen[cs]e)?
llama | llama community | llama ?[23]?( [0-9])? community licen[cs]e( agreement)?
public-domain | domain | (released|placed|dedicated) (in|into|to) the public domain
public-domain | domain | (is|are) in the public domain
proprietary | proprietary | proprietary and confidential
proprietary | confidential | confidential and proprietary
proprietary | unauthorized | unauthorized (copying|reproduction|distribution) (of this file )?(via any medium )?is (strictly )?prohibited
proprietary | reproduced | may not be reproduced (or transmitted )?in any form( or by any means)? without (the )?(prior )?(written )?permission
all-rights-reserved | reserved | all rights reserved
spdx | spdx | spdx licen[cs]e identifier
commercial | commercial | commercial licen[cs]e (agreement|is required|required)
eula | eula | eula
eula | user | end user licen[cs]e agreement
nasa-1.3 | nasa | nasa open source agreement
ntp | ntp | ntp licen[cs]e
unicode | unicode | unicode licen[cs]e( agreement)?
icu | icu | icu licen[cs]e
intel | intel | intel open source licen[cs]e
zpl-2.1 | zope | zope public licen[cs]e
watcom | watcom | sybase open watcom public licen[cs]e
rpl-1.5 | reciprocal | reciprocal public licen[cs]e
oclc-2.0 | oclc | oclc research public licen[cs]e
lpl-1.02 | lucent | lucent public licen[cs]e
motosoto | motosoto | motosoto open source licen[cs]e
nokia | nokia | nokia open source licen[cs]e
sissl | sun | sun industry standards source licen[cs]e
spl-1.0 | sun | sun public licen[cs]e
npl | netscape | netscape public licen[cs]e
cern-ohl | cern | cern open hardware licen[cs]e
unknown | license licence | (released|licensed|distributed|available|provided) under (the|a|an) ([a-z0-9]+ ){1,3}licen[cs]e
unknown | license licence | see( the)? licen[cs]e( file)? for( the)?( full)?( licen[cs]e)? (terms|details|text|information)
unknown | license licence | subject to the( terms of the| following)? licen[cs]e
"""
