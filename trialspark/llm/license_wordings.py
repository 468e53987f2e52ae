"""What licences and their notices say: own sentences, names without a version, and SPDX identifiers.

Sentences are patterns over lower-case words joined by one space, as in ``licenses``.
"""

from __future__ import annotations

SURE, SHARED, FAMILY = 0.95, 0.7, 0.5  # one licence's own words, words of several licences, a name without a version

GRANT = "permission is hereby granted free of charge to any person"
ISC_GRANT = "permission to use copy modify and( or)? distribute this software for any purpose with or without fee is hereby granted"
BSD_GRANT = "redistribution and use in source and binary forms"
ENDORSE = "endorse or promote products derived from"
PUBLISHED = "as published by the free software foundation (either )?version"

# Score, label, a word that must occur, and the sentence.
SENTENCES = [
    # permissive
    (SURE, "mit-0", "permission", f"{GRANT} obtaining a copy of this software and associated documentation files the software to deal in the software without restriction "
     "including without limitation the rights to use copy modify merge publish distribute sublicense and or sell copies of the software and to permit persons to whom "
     "the software is furnished to do so the software is provided"),
    (SURE, "mit", "permission", f"{GRANT} obtaining a copy of this software and associated documentation files"),
    (SURE, "mit", "sublicense", "to use copy modify merge publish distribute sublicense and or sell copies of the software"),
    (SURE, "bsl-1.0", "permission", f"{GRANT} or organization obtaining a copy of the software and accompanying documentation"),
    (SURE, "ofl-1.1", "permission", f"{GRANT} obtaining a copy of the font software"),
    (SURE, "ofl-1.1", "font", "the font software may be modified altered or added to"),
    (SURE, "unicode", "permission", f"{GRANT} obtaining a copy of (the unicode )?data files"),
    (SURE, "isc", "permission", f"{ISC_GRANT} provided that the above copyright notice and this permission notice appear in all copies"),
    (SURE, "0bsd", "permission", f"{ISC_GRANT} the software is provided"),
    (SURE, "hpnd", "permission", "permission to use copy modify and distribute this software and its documentation for any purpose (and )?without fee is hereby granted"),
    (SURE, "postgresql", "permission", "permission to use copy modify and distribute this software and its documentation for any purpose without fee and without a written agreement is hereby granted"),
    (SURE, "bsd-4-clause", "advertising", f"{BSD_GRANT} [^\n]{{0,700}}?all advertising materials mentioning [^\n]{{0,700}}?{ENDORSE}"),
    (SURE, "bsd-4-clause", "advertising", "all advertising materials mentioning features or use of this software must display the following acknowledge?ment"),
    (SURE, "bsd-3-clause", "redistribution", f"{BSD_GRANT} [^\n]{{0,700}}?(neither the names?|the names? of the author) [^\n]{{0,300}}?{ENDORSE}"),
    (SURE, "bsd-3-clause", "endorse", f"nor the names of (its|the) contributors may be used to {ENDORSE}"),
    (SURE, "bsd-2-clause", "redistribution", f"{BSD_GRANT} [^\n]{{0,900}}?materials provided with the distribution this software is provided"),
    (SURE, "zlib", "misrepresented", "the origin of this software must not be misrepresented"),
    (SURE, "zlib", "altered", "altered source versions must be plainly marked as such"),
    (SURE, "apache-2.0", "apache", "apache org licenses license 2 0"),
    (SURE, "apache-2.0", "contributor", "each contributor hereby grants to you a perpetual worldwide non exclusive no charge royalty free irrevocable copyright license"),
    (SURE, "openssl", "openssl", "this product includes software developed by the openssl project"),
    (SURE, "php", "php", "this product includes php software"),
    (SURE, "psf", "psf", "psf hereby grants licensee a nonexclusive royalty free world wide license"),
    (SURE, "artistic-1.0", "package", "the intent of this document is to state the conditions under which a package may be copied"),
    (SURE, "artistic-2.0", "package", "this license establishes the terms under which a given free software package may be copied modified distributed and or redistributed"),
    (SURE, "ms-pl", "microsoft", "microsoft public license( ms pl)?"),
    (SURE, "ncsa", "ncsa", "university of illinois ncsa open source license"),
    (SURE, "beerware", "beer", "you can buy me a beer in return"),
    (SURE, "wtfpl", "fuck", "do what the fuck you want to"),
    (SURE, "unlicense", "unencumbered", "this is free and unencumbered software released into the public domain"),
    # copyleft
    (SURE, "gpl-1.0", "gnu", f"gnu general public license {PUBLISHED} 1"),
    (SURE, "gpl-2.0", "gnu", f"gnu general public license {PUBLISHED} 2"),
    (SURE, "gpl-3.0", "gnu", f"gnu general public license {PUBLISHED} 3"),
    (SURE, "lgpl-2.0", "gnu", f"gnu (library|lesser) general public license {PUBLISHED} 2(?! 1)"),
    (SURE, "lgpl-2.1", "gnu", f"gnu (library|lesser) general public license {PUBLISHED} 2 1"),
    (SURE, "lgpl-3.0", "gnu", f"gnu lesser general public license {PUBLISHED} 3"),
    (SURE, "agpl-3.0", "gnu", f"gnu affero general public license {PUBLISHED} 3"),
    (SURE, "gpl-2.0", "gnu", "version 2 of the gnu general public license"),
    (SURE, "gpl-3.0", "gnu", "version 3 of the gnu general public license"),
    (SURE, "lgpl-2.1", "gnu", "version 2 1 of the gnu lesser general public license"),
    (SURE, "lgpl-3.0", "gnu", "version 3 of the gnu lesser general public license"),
    (SURE, "gpl-2.0", "gnu", "gnu general public license version 2 june 1991"),
    (SURE, "gpl-3.0", "gnu", "gnu general public license version 3 29 june 2007"),
    (SURE, "gpl-3.0", "copyleft", "the gnu general public license is a free copyleft license for software and other kinds of works"),
    (SURE, "agpl-3.0", "affero", "the gnu affero general public license is a free copyleft license"),
    (SURE, "lgpl-3.0", "incorporates", "this version of the gnu lesser general public license incorporates the terms and conditions of version 3"),
    (SURE, "gfdl", "invariant", "with no invariant sections( with)? no front cover texts"),
    (SURE, "mpl-1.1", "mozilla", "the contents of this file are subject to the mozilla public license version 1 1"),
    (SURE, "mpl-2.0", "mozilla", "this source code form is subject to the terms of the mozilla public license v 2 0"),
    (SURE, "epl-1.0", "eclipse", "eclipse org legal epl v10"),
    (SURE, "epl-2.0", "eclipse", "(eclipse org legal epl (2 0|v20)|the accompanying program is provided under the terms of this eclipse public license)"),
    (SURE, "cddl-1.0", "development", "the contents of this file are subject to the terms of the common development and distribution license"),
    (SURE, "eupl", "eupl", "licensed under the eupl"),
    # texts and data
    (SURE, "cc0", "waives", "affirmer hereby overtly fully permanently irrevocably and unconditionally waives"),
    (SURE, "cc0", "creativecommons", "creativecommons org publicdomain zero 1 0"),
    *[(SURE, f"cc-{code}", "creativecommons", f"creativecommons org licenses {code.replace('-', ' ')}( [1-4] [05])?")
      for code in ("by-nc-nd", "by-nc-sa", "by-nc", "by-nd", "by-sa", "by")],
    (SURE, "odbl", "opendatacommons", "opendatacommons org licenses odbl"),
    (SURE, "odc-by", "opendatacommons", "opendatacommons org licenses by"),
    (SURE, "pddl", "opendatacommons", "opendatacommons org licenses pddl"),
    # words that several licences share
    (SHARED, "mit", "permission", "permission is hereby granted free of charge"),
    (SHARED, "isc", "permission", ISC_GRANT),
    (SHARED, "bsd", "redistribution", BSD_GRANT),
    (SHARED, "apache", "apache", "this product includes software developed (by|at) the apache software foundation"),
    # names without a version
    (FAMILY, "lgpl", "gnu", "gnu (library|lesser) general public licen[cs]e"),
    (FAMILY, "gpl", "gnu", "gnu (general public licen[cs]e|gpl)"),
    (FAMILY, "lgpl", "lgpl", "lgpl"),
    (FAMILY, "agpl", "agpl", "agpl"),
    (FAMILY, "gpl", "gpl", "gpl"),
    (FAMILY, "apache", "apache", "apache (software |public )?licen[cs]e"),
    (FAMILY, "mit", "mit", "(mit licensed|(licensed|released|distributed|available) under (the )?mit|mit style licen[cs]e)"),
    (FAMILY, "bsd", "bsd", "(bsd (style )?licen[cs]ed?|(licensed|released|distributed|available) under (the )?bsd)"),
    (FAMILY, "mpl", "mozilla", "mozilla public licen[cs]e"),
    (FAMILY, "epl", "eclipse", "eclipse public licen[cs]e"),
    (FAMILY, "creative-commons", "creative", "creative commons licen[cs]e"),
]

# SPDX identifiers whose label is not the identifier in lower case.
SPDX = {
    **{f"{name}-{version}{end}": f"{name.lower()}-{version}" for name, versions in {"GPL": "1.0 2.0 3.0", "LGPL": "2.0 2.1 3.0", "AGPL": "1.0 3.0"}.items()
       for version in versions.split() for end in ("", "-only", "-or-later")},
    **{f"GFDL-{version}{end}": "gfdl" for version in ("1.1", "1.2", "1.3") for end in ("", "-only", "-or-later")},
    **{f"CC-{code}-{version}": f"cc-{code.lower()}" for code in ("BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND") for version in ("1.0", "2.0", "2.5", "3.0", "4.0")},
    "CC0-1.0": "cc0", "EUPL-1.1": "eupl", "EUPL-1.2": "eupl", "ODbL-1.0": "odbl", "ODC-By-1.0": "odc-by", "PDDL-1.0": "pddl", "PHP-3.0": "php", "PHP-3.01": "php",
    "PSF-2.0": "psf", "Python-2.0": "psf", "Unicode-DFS-2016": "unicode", "Unicode-3.0": "unicode",
}
SPDX |= {name: name.lower() for name in (
    "0BSD AFL-3.0 Apache-1.0 Apache-1.1 Apache-2.0 APSL-2.0 Artistic-1.0 Artistic-2.0 Beerware BlueOak-1.0.0 BSD-1-Clause BSD-2-Clause BSD-2-Clause-Patent BSD-3-Clause "
    "BSD-3-Clause-Clear BSD-4-Clause BSL-1.0 BUSL-1.1 CDDL-1.0 CDDL-1.1 CECILL-2.1 CPL-1.0 curl ECL-2.0 EFL-2.0 EPL-1.0 EPL-2.0 FTL HPND ICU IJG IPL-1.0 ISC "
    "Libpng LPPL-1.3c MIT MIT-0 MPL-1.0 MPL-1.1 MPL-2.0 MS-PL MS-RL MulanPSL-2.0 NCSA OFL-1.1 OpenSSL OSL-3.0 PostgreSQL QPL-1.0 Ruby SSPL-1.0 "
    "Unlicense UPL-1.0 Vim W3C WTFPL X11 Zlib ZPL-2.1").split()}
