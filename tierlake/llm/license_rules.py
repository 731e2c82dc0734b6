"""Signature rules for license statements, written by hand.

Each line of ``RULES`` holds a priority, the keyword, the label and the
pattern.  Patterns read words in normal form: lower case, one blank between
words and nothing else ("GPL-2.0" is ``gpl 2 0``).  A rule runs only on texts
that contain its keyword as a word; ``a|b`` means either.

Priorities: 5 a tag in a source file or the text of a license itself, 4 a
notice that one license asks for, 3 a grant, 2 a name that leaves no doubt,
1 a name or phrase that may also mean something else.

``<grant>``, ``<license>`` and ``<version>`` stand for the fragments below.
"""

FRAGMENTS = {
    "<grant>": r"(?:licen[cs]ed|released|distributed|available|published|provided|covered|redistributed) (?:under|by|with)"
    r" (?:the )?(?:terms (?:and conditions )?of )?(?:the )?",
    "<license>": r"(?:licen[cs]es?)",
    "<version>": r"(?: version| ver| v)? v?[0-9](?: [0-9]+)?",
}

RULES = r"""
# mit
5 spdx mit spdx license identifier mit(?: 0)?
5 hereby mit permission is hereby granted free of charge to any person obtaining a copy
5 sublicense mit to use copy modify merge publish distribute sublicense and or sell copies of the software
5 substantial mit shall be included in all copies or substantial portions of the software
4 noninfringement mit merchantability fitness for a particular purpose and noninfringement
3 mit mit <grant>(?:mit|x11|expat)(?: x11)?(?: style)? <license>
3 mit mit <grant>mit(?! press| university| lab)
3 expat mit <grant>expat(?: <license>)?
2 mit mit mit(?: x11| expat| style)? <license>
2 expat mit expat <license>
2 x11 mit x11 <license>
2 mit mit license mit(?! <license>)
2 mit mit mit licen[cs]ed
1 mit mit under the mit(?! press| university| lab)
# apache
5 spdx apache spdx license identifier apache(?: [0-9] [0-9])?
5 apache apache licensed under the apache license version 2 0 the license you may not use this file except in compliance
4 apache apache you may obtain a copy of the license at https? www apache org licenses
4 asf apache licensed to the apache software foundation asf under one or more contributor license agreements
4 perpetual apache hereby grants to you a perpetual worldwide non exclusive no charge royalty free irrevocable copyright license
4 limitations apache see the license for the specific language governing permissions and limitations under the license
3 apache apache <grant>apache(?: software)?(?: <license>)?(?:<version>)?
2 apache apache apache(?: software)? <license>(?:<version>)?
2 apache apache apache 2(?: 0)?(?: <license>)?
2 apache apache apache v2(?: 0)?
2 apache apache apache 1 [01]
2 apache apache license apache(?! <license>| software)(?: 2 0)?
2 apache2|asl2 apache (?:apache2|asl2)(?: 0)?
2 asl apache asl 2 0
# gpl
5 spdx gpl spdx license identifier gpl [123] 0(?: only| or later)?
5 copyleft gpl the gnu general public license is a free copyleft license for software and other kinds of works
4 redistribute gpl you can redistribute it and or modify it under the terms of the gnu general public license
4 received gpl you should have received a copy of the gnu general public license
3 general gpl <grant>(?:gnu )?general public <license>(?:<version>)?(?: or(?: any| at your option any)? later)?
3 gpl gpl <grant>(?:gnu )?gpl(?:<version>)?(?: or later)?
3 gplv2|gplv3 gpl <grant>(?:gnu )?gplv[23]
2 general gpl (?:gnu )?general public <license>(?:<version>)?
2 gplv2|gplv3 gpl (?:gnu )?gplv[23](?: 0)?
2 gplv1|gplv2|gplv3 gpl license gplv[123]
2 gpl gpl (?:gnu )?gpl<version>(?: only| or later)?
2 gpl2|gpl3 gpl gpl[23](?: 0)?
2 gpl gpl gpl (?:<license>|compatible|licen[cs]ed)
2 gpl gpl gnu gpl
1 gpl gpl gpl
# lgpl
5 spdx lgpl spdx license identifier lgpl [23] [01](?: only| or later)?
4 redistribute lgpl modify it under the terms of the gnu (?:lesser|library) general public license
4 received lgpl received a copy of the gnu (?:lesser|library) general public license
3 lesser lgpl <grant>(?:gnu )?lesser (?:general )?public <license>(?:<version>)?
3 lgpl lgpl <grant>(?:gnu )?lgpl(?:<version>)?
3 lgplv2|lgplv3 lgpl <grant>(?:gnu )?lgplv[23](?: 1)?
2 lesser lgpl (?:gnu )?lesser general public <license>(?:<version>)?
2 library lgpl (?:gnu )?library general public <license>(?:<version>)?
2 lesser lgpl (?:gnu )?lesser gpl(?:<version>)?
2 lgpl lgpl (?:gnu )?lgpl<version>(?: only| or later)?
2 lgplv2|lgplv3 lgpl lgplv[23](?: 1)?
2 lgpl lgpl (?:gnu )?lgpl(?: <license>)?
# agpl
5 spdx agpl spdx license identifier agpl [13] 0(?: only| or later)?
4 affero agpl (?:modify it under the terms|received a copy) of the gnu affero general public license
3 affero agpl <grant>(?:gnu )?affero (?:general )?public <license>(?:<version>)?
3 agpl agpl <grant>(?:gnu )?agpl(?:<version>)?
3 agplv3 agpl <grant>(?:gnu )?agplv3
2 affero agpl (?:gnu )?affero (?:general public <license>|gpl)(?:<version>)?
2 agpl agpl (?:gnu )?agpl<version>(?: only| or later)?
2 agplv3 agpl agplv3
2 agpl agpl (?:gnu )?agpl(?: <license>)?
# gfdl
5 spdx gfdl spdx license identifier gfdl 1 [123](?: only| or later)?
4 invariant gfdl with no invariant sections no front cover texts and no back cover texts
3 documentation gfdl <grant>(?:gnu )?free documentation <license>(?:<version>)?
2 documentation gfdl (?:gnu )?free documentation <license>(?:<version>)?
2 gfdl gfdl (?:gnu )?gfdl(?:<version>)?
2 fdl gfdl gnu fdl
# bsd
5 spdx bsd spdx license identifier (?:bsd [0-4] clause|0bsd)
5 redistribution bsd redistribution and use in source and binary forms with or without modification are permitted
4 redistributions bsd redistributions (?:of source code|in binary form) must (?:retain|reproduce) the above copyright notice
4 endorse bsd may be used to endorse or promote products derived from this software
4 advertising bsd all advertising materials mentioning features or use of this software must display
3 bsd bsd <grant>(?:new |revised |simplified |modified |original |[234] clause )?bsd(?: [0-4] clause)?(?: style)?(?: <license>)?
2 bsd bsd (?:new |revised |simplified |modified |original |[234] clause )?bsd(?: [0-4] clause)?(?: style)? <license>
2 bsd bsd bsd [0-4] clause
2 bsd bsd [234] clause bsd
2 bsd bsd license bsd(?! <license>| [0-9])
2 freebsd bsd freebsd <license>
2 0bsd bsd 0bsd
# mozilla, eclipse and other file-wise copyleft
5 spdx mpl spdx license identifier mpl [12] [01]
4 mozilla mpl this source code form is subject to the terms of the mozilla public license
4 mpl mpl if a copy of the mpl was not distributed with this file you can obtain one
3 mozilla mpl <grant>mozilla public <license>(?:<version>)?
3 mpl mpl <grant>mpl(?:<version>)?
2 mozilla mpl mozilla public <license>(?:<version>)?
2 mpl mpl mpl<version>
2 mplv2 mpl mplv2(?: 0)?
2 mpl mpl mpl <license>
5 spdx epl spdx license identifier epl [12] 0
4 eclipse epl (?:this program and the accompanying materials are )?made available under the terms of the eclipse public license
3 eclipse epl <grant>eclipse public <license>(?:<version>)?
2 eclipse epl eclipse public <license>(?:<version>)?
2 eclipse edl eclipse distribution <license>(?:<version>)?
2 epl epl epl (?:v ?)?[12] 0
5 spdx cddl spdx license identifier cddl 1 [01]
4 cddl cddl subject to the terms of the common development and distribution license
3 cddl cddl <grant>cddl(?:<version>)?
2 distribution cddl common development and distribution <license>(?:<version>)?
2 cddl cddl cddl(?:<version>| <license>)?
2 common cpl common public <license>(?:<version>)?
2 attribution cpal common public attribution <license>(?:<version>)?
2 ibm ipl ibm public <license>(?:<version>)?
2 netscape npl netscape public <license>(?:<version>)?
2 sun spl sun (?:public|industry standards source) <license>(?:<version>)?
2 reciprocal ms-rl microsoft reciprocal <license>
2 reciprocal rpl reciprocal public <license>(?:<version>)?
2 apple apsl apple public source <license>(?:<version>)?
2 apsl apsl apsl(?:<version>)?
2 nokia nokia nokia open source <license>
2 cecill cecill cecill(?: [abc])?(?: <license>)?(?:<version>)?
# european union
5 spdx eupl spdx license identifier eupl 1 [012]
3 eupl eupl <grant>eupl(?:<version>)?
2 european eupl european union public <license>(?:<version>)?
2 eupl eupl eupl(?:<version>| <license>)?
# isc and other short permissive licenses
5 spdx isc spdx license identifier isc
5 hereby isc permission to use copy modify and (?:or )?distribute this software for any purpose with or without fee is hereby granted
3 isc isc <grant>isc(?: <license>)?
2 isc isc isc <license>
2 openbsd isc openbsd <license>
5 spdx zlib spdx license identifier zlib
5 warranty zlib this software is provided as is without any express or implied warranty in no event will the authors be held liable
4 misrepresented zlib the origin of this software must not be misrepresented
4 misrepresented zlib must not be misrepresented as being the original software
3 zlib zlib <grant>zlib(?: libpng)?(?: <license>)?
2 zlib zlib zlib(?: libpng)? <license>
2 libpng libpng libpng <license>
5 spdx boost spdx license identifier bsl 1 0
3 boost boost <grant>boost(?: software)? <license>(?:<version>)?
2 boost boost boost(?: software)? <license>(?:<version>)?
5 spdx artistic spdx license identifier artistic [12] 0
3 perl artistic <grant>same terms as perl(?: itself)?
2 artistic artistic (?:perl |clarified )?artistic <license>(?:<version>)?
5 spdx unlicense spdx license identifier unlicense
5 unencumbered unlicense this is free and unencumbered software released into the public domain
3 unlicense unlicense <grant>unlicense
2 unlicense unlicense the unlicense
5 spdx wtfpl spdx license identifier wtfpl
2 wtfpl wtfpl wtfpl(?:<version>)?
2 fuck wtfpl do what the fuck you want to public <license>(?:<version>)?
4 beer|beerware beerware beer ?ware license revision 42
2 beerware beerware beerware <license>
2 beer beerware beer ware <license>
2 blueoak blueoak blueoak 1 0 0
2 oak blueoak blue oak model <license>
2 ncsa ncsa (?:university of illinois )?ncsa(?: open source)? <license>
2 postgresql postgresql postgresql <license>
2 academic afl academic free <license>(?:<version>)?
2 educational ecl educational community <license>(?:<version>)?
2 w3c w3c w3c(?: software)?(?: notice and)?(?: document)? <license>
2 curl curl curl <license>
2 openssl openssl openssl(?: ssleay)? <license>
2 openldap openldap openldap public <license>(?:<version>)?
2 sleepycat sleepycat sleepycat(?: public)? <license>
2 mulan mulan mulan (?:psl|permissive software <license>)(?:<version>)?
2 upl upl upl 1 0
2 universal upl universal permissive <license>(?:<version>)?
2 vim vim vim <license>
2 ruby ruby ruby <license>
2 zope zpl zope public <license>(?:<version>)?
2 python psf python(?: software foundation)? <license>(?:<version>)?
2 psf psf psf <license>(?:<version>)?
3 php php <grant>php <license>(?:<version>)?
2 php php php <license>(?:<version>)?
2 qpl qpl qpl 1 0
2 public qpl q public <license>
2 microsoft ms-pl microsoft public <license>
2 ms ms-pl ms pl
2 osl osl osl [123] [01]
2 open osl open software <license>(?:<version>)?
2 lppl lppl lppl(?:<version>| <license>)?
2 latex lppl latex project public <license>(?:<version>)?
2 elastic elastic elastic <license>(?:<version>)?
2 sspl sspl sspl(?:<version>| <license>)?
2 server sspl server side public <license>(?:<version>)?
2 busl busl busl 1 1
2 business busl business source <license>(?:<version>)?
2 commons commons-clause commons clause <license>(?: condition)?
2 polyform polyform polyform (?:noncommercial|small business|strict|shield|perimeter) <license>(?:<version>)?
# fonts, data and models
5 spdx ofl spdx license identifier ofl 1 [01]
4 font ofl this font software is licensed under the sil open font license
3 font ofl <grant>(?:sil )?open font <license>(?:<version>)?
2 font ofl (?:sil )?open font <license>(?:<version>)?
2 ofl ofl (?:sil )?ofl(?:<version>| <license>)
2 ubuntu ubuntu-font ubuntu font licen[cs]e(?:<version>)?
3 odbl odbl <grant>odbl(?:<version>)?
2 database odbl open (?:data commons open )?database <license>(?:<version>)?
2 odbl odbl odbl(?:<version>| <license>)?
2 commons odc-by open data commons attribution <license>(?:<version>)?
2 commons pddl open data commons public domain dedication
2 pddl pddl pddl(?:<version>| <license>)?
2 cdla cdla cdla (?:permissive|sharing)(?:<version>)?
2 community cdla community data license agreement
2 government ogl open government <license>(?:<version>)?
2 rail|openrail rail (?:open)?rail(?: m)? <license>
2 openrail rail (?:creativeml )?openrail(?: m)?
2 llama llama llama(?: [0-9])*(?: community)? <license>(?: agreement)?
# creative commons
5 spdx cc0 spdx license identifier cc0 1 0
4 waived cc0 (?:has|have) waived all copyright and related or neighboring rights
3 cc0 cc0 <grant>(?:creative commons )?cc0(?:<version>)?
2 cc0 cc0 cc0(?:<version>)?
2 creative cc0 creative commons (?:zero|public domain dedication)
5 spdx cc-by spdx license identifier cc by [1-4] [05]
5 spdx cc-by-sa spdx license identifier cc by sa [1-4] [05]
5 spdx cc-by-nd spdx license identifier cc by nd [1-4] [05]
5 spdx cc-by-nc spdx license identifier cc by nc [1-4] [05]
5 spdx cc-by-nc-sa spdx license identifier cc by nc sa [1-4] [05]
5 spdx cc-by-nc-nd spdx license identifier cc by nc nd [1-4] [05]
4 creativecommons cc-by creativecommons org licenses by [1-4] [05]
4 creativecommons cc-by-sa creativecommons org licenses by sa [1-4] [05]
4 creativecommons cc-by-nd creativecommons org licenses by nd [1-4] [05]
4 creativecommons cc-by-nc creativecommons org licenses by nc [1-4] [05]
4 creativecommons cc-by-nc-sa creativecommons org licenses by nc sa [1-4] [05]
4 creativecommons cc-by-nc-nd creativecommons org licenses by nc nd [1-4] [05]
4 creativecommons cc0 creativecommons org publicdomain zero 1 0
3 cc cc-by <grant>(?:creative commons )?cc by(?! sa| nd| nc)(?:<version>)?
3 cc cc-by-sa <grant>(?:creative commons )?cc by sa(?:<version>)?
3 cc cc-by-nd <grant>(?:creative commons )?cc by nd(?:<version>)?
3 cc cc-by-nc <grant>(?:creative commons )?cc by nc(?! sa| nd)(?:<version>)?
3 cc cc-by-nc-sa <grant>(?:creative commons )?cc by nc sa(?:<version>)?
3 cc cc-by-nc-nd <grant>(?:creative commons )?cc by nc nd(?:<version>)?
2 cc cc-by cc by(?! sa| nd| nc)(?:<version>| <license>)
2 cc cc-by-sa cc by sa(?:<version>| <license>)?
2 cc cc-by-nd cc by nd(?:<version>| <license>)?
2 cc cc-by-nc cc by nc(?! sa| nd)(?:<version>| <license>)?
2 cc cc-by-nc-sa cc by nc sa(?:<version>| <license>)?
2 cc cc-by-nc-nd cc by nc nd(?:<version>| <license>)?
2 creative cc-by creative commons attribution(?! share| no| non)(?:<version>)?(?: international| unported| generic)?(?: <license>)?
2 creative cc-by-sa creative commons attribution share ?alike(?:<version>)?(?: international| unported| generic)?(?: <license>)?
2 creative cc-by-nd creative commons attribution no ?deriv(?:ative)?s(?:<version>)?(?: international| unported)?(?: <license>)?
2 creative cc-by-nc creative commons attribution non ?commercial(?! share| no)(?:<version>)?(?: international| unported)?(?: <license>)?
2 creative cc-by-nc-sa creative commons attribution non ?commercial share ?alike(?:<version>)?(?: international| unported)?(?: <license>)?
2 creative cc-by-nc-nd creative commons attribution non ?commercial no ?deriv(?:ative)?s(?:<version>)?(?: international| unported)?(?: <license>)?
1 creative creative-commons creative commons <license>
1 creative creative-commons <grant>(?:a )?creative commons
# public domain
3 domain public-domain (?:released|dedicated|placed|put) (?:in|into|to) the public domain
2 domain public-domain (?:this (?:work|file|code|text)|it) is in the public domain
2 domain public-domain no copyright public domain
2 domain public-domain public domain (?:dedication|mark)
2 uncopyrighted public-domain uncopyrighted
# all rights kept
4 confidential proprietary proprietary and confidential
4 unauthorized proprietary unauthorized (?:copying|use|reproduction|distribution) of this (?:file|software|document|material)
3 redistributed proprietary may not be published broadcast rewritten or redistributed
3 permission proprietary (?:reproduced|copied|distributed|reprinted) without (?:the )?(?:prior |express |written )*permission
3 eula proprietary subject to the (?:terms of the )?eula
2 eula proprietary end user license agreement eula
2 agreement proprietary end user <license> agreement
2 proprietary proprietary proprietary <license>
2 commercial proprietary commercial <license> (?:agreement|required)
2 evaluation proprietary for evaluation (?:purposes )?only
2 reserved proprietary all rights (?:are )?reserved
2 vorbehalten proprietary alle rechte vorbehalten
2 droits proprietary tous droits r[^ ]*serv[^ ]*s
2 derechos proprietary todos los derechos reservados
1 noncommercial noncommercial (?:for )?noncommercial use only
1 commercial noncommercial (?:for )?non commercial (?:use|purposes) only
1 personal noncommercial for personal use only
"""
