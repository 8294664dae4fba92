"""Notices of common licenses as their publishers word them, and the words that name each license.

A version number in a notice stands for any version. Line feeds separate the wordings of a license.
"""

TEMPLATES = {
    "Apache": (
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in"
        " compliance with the License. You may obtain a copy of the License at"
        " http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing,"
        " software distributed under the License is distributed on an \"AS IS\" BASIS, WITHOUT WARRANTIES OR"
        " CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language governing"
        " permissions and limitations under the License."
    ),
    "MIT": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and"
        " associated documentation files (the \"Software\"), to deal in the Software without restriction, including"
        " without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell"
        " copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the"
        " following conditions: The above copyright notice and this permission notice shall be included in all"
        " copies or substantial portions of the Software. THE SOFTWARE IS PROVIDED \"AS IS\", WITHOUT WARRANTY OF"
        " ANY KIND, EXPRESS OR IMPLIED.\nLicensed under the MIT License.\nReleased under the MIT License."
    ),
    "BSD": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided"
        " that the following conditions are met: Redistributions of source code must retain the above copyright"
        " notice, this list of conditions and the following disclaimer. Redistributions in binary form must"
        " reproduce the above copyright notice, this list of conditions and the following disclaimer in the"
        " documentation and/or other materials provided with the distribution. Neither the name of the copyright"
        " holder nor the names of its contributors may be used to endorse or promote products derived from this"
        " software without specific prior written permission."
    ),
    "ISC": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is"
        " hereby granted, provided that the above copyright notice and this permission notice appear in all copies."
    ),
    "GPL": (
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General"
        " Public License as published by the Free Software Foundation, either version 3 of the License, or (at your"
        " option) any later version. This program is distributed in the hope that it will be useful, but WITHOUT ANY"
        " WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See"
        " the GNU General Public License for more details.\nThis work is licensed under the GNU General Public"
        " License, version 3.\nLicensed under the GPL v3.\nLicensed under the GNU GPL v3."
    ),
    "LGPL": (
        "This library is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser"
        " General Public License as published by the Free Software Foundation, either version 3 of the License, or"
        " (at your option) any later version.\nThis work is licensed under the GNU Lesser General Public License,"
        " version 3.\nLicensed under the LGPL v3.\nLicensed under the GNU LGPL v3."
    ),
    "AGPL": (
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero"
        " General Public License as published by the Free Software Foundation, either version 3 of the License, or"
        " (at your option) any later version.\nThis work is licensed under the GNU Affero General Public License,"
        " version 3.\nLicensed under the AGPL v3.\nLicensed under the GNU AGPL v3."
    ),
    "MPL": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL"
        " was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."
    ),
    "EPL": (
        "This program and the accompanying materials are made available under the terms of the Eclipse Public License"
        " v1.0 which accompanies this distribution, and is available at http://www.eclipse.org/legal/epl-v10.html."
        "\nLicensed under the Eclipse Public License, version 2.0.\nLicensed under the EPL 2.0."
    ),
    "zlib": (
        "This software is provided 'as-is', without any express or implied warranty. In no event will the authors be"
        " held liable for any damages arising from the use of this software. Permission is granted to anyone to use"
        " this software for any purpose, including commercial applications, and to alter it and redistribute it"
        " freely, subject to the following restrictions: The origin of this software must not be misrepresented; you"
        " must not claim that you wrote the original software. Altered source versions must be plainly marked as such,"
        " and must not be misrepresented as being the original software. This notice may not be removed or altered"
        " from any source distribution.\nLicensed under the zlib License."
    ),
    "CC0": (
        "To the extent possible under law, the author has waived all copyright and related or neighboring rights to"
        " this work.\nThis work is licensed under CC0 1.0 Universal.\nLicensed under the Creative Commons Zero 1.0"
        " license.\nReleased into the public domain under CC0.\nLicensed under a Creative Commons CC0 license."
    ),
    "Boost": (
        "Distributed under the Boost Software License, Version 1.0. (See accompanying file LICENSE_1_0.txt or copy at"
        " http://www.boost.org/LICENSE_1_0.txt)"
    ),
    "GFDL": (
        "Permission is granted to copy, distribute and/or modify this document under the terms of the GNU Free"
        " Documentation License, Version 1.3 or any later version published by the Free Software Foundation; with no"
        " Invariant Sections, no Front-Cover Texts, and no Back-Cover Texts.\nLicensed under the GFDL."
    ),
    "OFL": "This Font Software is licensed under the SIL Open Font License, Version 1.1.",
    "ODbL": (
        "This database is made available under the Open Database License: http://opendatacommons.org/licenses/odbl/1.0/."
        "\nLicensed under the Open Database License (ODbL) v1.0."
    ),
    "Artistic": "This is free software, licensed under the Artistic License 2.0.",
    "Unlicense": (
        "This is free and unencumbered software released into the public domain. Anyone is free to copy, modify,"
        " publish, use, compile, sell, or distribute this software, either in source code form or as a compiled"
        " binary, for any purpose, commercial or non-commercial, and by any means."
    ),
    "All-rights-reserved": "Copyright. All rights reserved. No part of this work may be reproduced without permission.",
}

#: Terms of the Creative Commons licenses: the short form, then the spellings in long notices.
_TERMS = {
    "BY": ("Attribution",) * 3,
    "NC": ("NonCommercial", "Non-Commercial", "Noncommercial"),
    "SA": ("ShareAlike", "Share Alike", "ShareAlike"),
    "ND": ("NoDerivatives", "No Derivative Works", "NoDerivs"),
}
for _short in ("BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND"):
    _long = ["-".join(spelled) for spelled in zip(*(_TERMS[term] for term in _short.split("-")))]
    TEMPLATES[f"CC-{_short}"] = (
        f"This work is licensed under a Creative Commons {_long[0]} 4.0 International License."
        f" To view a copy of this license, visit http://creativecommons.org/licenses/{_short.lower()}/4.0/."
        f"\nLicensed under CC {_short} 4.0.\nContent is available under CC {_short} 4.0."
        f"\nLicensed under the Creative Commons {_long[1]} 3.0 Unported License."
        f"\nLicensed under the Creative Commons {_long[2]} License."
    )

#: The identifiers that source files state in one line.
SPDX = {
    "Apache": "Apache-2.0", "MIT": "MIT", "BSD": "BSD-3-Clause", "ISC": "ISC", "GPL": "GPL-3.0", "LGPL": "LGPL-3.0",
    "AGPL": "AGPL-3.0", "MPL": "MPL-2.0", "EPL": "EPL-2.0", "zlib": "Zlib", "CC0": "CC0-1.0", "Boost": "BSL-1.0",
    "GFDL": "GFDL-1.3", "OFL": "OFL-1.1", "ODbL": "ODbL-1.0", "Artistic": "Artistic-2.0", "Unlicense": "Unlicense",
} | {name: f"{name}-4.0" for name in TEMPLATES if name.startswith("CC-BY")}
for _name, _identifier in SPDX.items():
    TEMPLATES[_name] += f"\nSPDX-License-Identifier: {_identifier}"

#: How the lower-case words of a notice name its license.
NAMES = {
    "Apache": r"apache license|apache #",
    "MIT": r"mit license|mit licence",
    "BSD": r"bsd license|bsd licence|bsd # clause",
    "ISC": r"isc license",
    "GPL": r"gnu general public|gnu gpl|gpl #|the gpl|under gpl",
    "LGPL": r"lesser general public|library general public|lgpl",
    "AGPL": r"affero general public|agpl",
    "MPL": r"mozilla public|mpl #",
    "EPL": r"eclipse public|epl #",
    "zlib": r"zlib license",
    "CC0": r"cc0|creative commons zero|waived all copyright",
    "Boost": r"boost software",
    "GFDL": r"free documentation|gfdl",
    "OFL": r"open font",
    "ODbL": r"open database|odbl",
    "Artistic": r"artistic license",
    "Unlicense": r"the unlicense|unencumbered software",
    "All-rights-reserved": r"all rights reserved",
} | {name: r"creative commons attribution|cc by|org licenses by" for name in TEMPLATES if name.startswith("CC-BY")}
for _name in ("MIT", "BSD", "ISC", "zlib", "Artistic", "Unlicense", "OFL"):
    NAMES[_name] += f"|identifier {_name.lower()}"
NAMES["Boost"] += "|identifier bsl"
#: Licenses whose wording tells them apart even where the name is missing.
KNOWN_BY_WORDING = {"Apache", "MIT", "BSD", "ISC", "zlib", "Unlicense", "All-rights-reserved"}
#: Licenses of which there is one version only, or whose versions are not told apart.
WITHOUT_VERSION = {"MIT", "BSD", "ISC", "zlib", "Unlicense", "All-rights-reserved"}
#: Words that tell one license from another; a notice never differs in one of them.
TELLING = frozenset(
    "apache mit bsd isc lesser library affero mozilla eclipse zlib boost documentation cc0 zero gpl lgpl agpl mpl epl"
    " sa nc nd sharealike alike noncommercial commercial noderivatives noderivs derivative".split()
)
#: Words that make another license of the name before or after them.
MODIFIERS = frozenset(
    "lesser library affero zero sa nc nd sharealike alike noncommercial noderivatives noderivs derivative".split()
)
#: A notice that differs in one of these words says that a license does not apply.
NEGATIONS = frozenset("not never nor isn aren wasn weren longer".split())
