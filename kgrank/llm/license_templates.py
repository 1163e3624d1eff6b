"""Text templates for detecting common public licenses."""

from __future__ import annotations

from pathlib import Path
from typing import NamedTuple

BASE = "base"
NAME = "name"
TEXT = "text"
OPENING = "opening"
CLOSING = "closing"


class LicenseTemplate(NamedTuple):
    """A text pattern that identifies a license.

    Attributes:
        kind: ``TEXT`` is a full license or a standard notice, and ``NAME`` is a mention by name.
            ``OPENING`` and ``CLOSING`` mark the start and end of a long license. A ``BASE`` phrase
            is always reported, even if it overlaps other matches.
    """

    label: str
    text: str
    kind: str = TEXT


def read_templates(directory: str) -> list[LicenseTemplate]:
    """Read full license texts from a local directory, labelled by file name without ``.txt``."""
    files = sorted(path for path in Path(directory).iterdir() if path.is_file())
    return [
        LicenseTemplate(f.name.lower().removesuffix(".txt"), f.read_text("utf-8"))
        for f in files
    ]


# Phrases that identify the three broad license categories.
BASE_PHRASES = (
    LicenseTemplate("cc-by", "CC BY", BASE),
    LicenseTemplate("gpl", "General Public License", BASE),
    LicenseTemplate("reserved", "All rights reserved", BASE),
)

# License names and aliases by label.
_LICENSE_NAMES = {
    "agpl": ["Affero General Public License"],
    "apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0"],
    "artistic": ["the Artistic License"],
    "bsd": ["BSD 2-Clause", "BSD 3-Clause"],
    "cc-by": ["Creative Commons Attribution"],
    "cc-by-nc": ["CC BY-NC", "Creative Commons Attribution-NonCommercial"],
    "cc-by-nc-nd": [
        "CC BY-NC-ND",
        "Creative Commons Attribution-NonCommercial-NoDerivatives",
        "Creative Commons Attribution-NonCommercial-NoDerivs",
    ],
    "cc-by-nc-sa": [
        "CC BY-NC-SA",
        "Creative Commons Attribution-NonCommercial-ShareAlike",
    ],
    "cc-by-nd": [
        "CC BY-ND",
        "Creative Commons Attribution-NoDerivatives",
        "Creative Commons Attribution-NoDerivs",
    ],
    "cc-by-sa": ["CC BY-SA", "Creative Commons Attribution-ShareAlike"],
    "cc0": ["CC0 1.0"],
    "gfdl": ["GNU Free Documentation License"],
    "isc": ["the ISC License"],
    "lgpl": ["Lesser General Public License", "Library General Public License"],
    "mit": ["the MIT License"],
    "mpl": ["Mozilla Public License"],
}

# SPDX identifier prefixes.
_SPDX_IDENTIFIERS = (
    "agpl apache-2.0 artistic bsd gfdl gpl isc lgpl mit mpl unlicense zlib".split()
)

# Opening sentences of short licenses, and the standard file header notices of long ones.
_NOTICE_TEXTS = {
    "apache-2.0": """you may not use this file except in compliance with the License. You may
        obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0""",
    "bsd": """Redistribution and use in source and binary forms, with or without modification, are
        permitted provided that the following conditions are met""",
    "isc": """Permission to use, copy, modify, and/or distribute this software for any purpose with
        or without fee is hereby granted""",
    "mit": """Permission is hereby granted, free of charge, to any person obtaining a copy of this
        software and associated documentation files (the "Software"), to deal in the Software
        without restriction""",
    "mpl": "This Source Code Form is subject to the terms of the Mozilla Public License",
    "unlicense": "This is free and unencumbered software released into the public domain",
}

# Full texts of short licenses.
_FULL_LICENSE_TEXTS = {
    "bsd": f"""{_NOTICE_TEXTS["bsd"]}: 1. Redistributions of source code must retain the above copyright
        notice, this list of conditions and the following disclaimer. 2. Redistributions in binary
        form must reproduce the above copyright notice, this list of conditions and the following
        disclaimer in the documentation and/or other materials provided with the distribution.
        3. Neither the name of the copyright holder nor the names of its contributors may be used to
        endorse or promote products derived from this software without specific prior written
        permission. THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND
        ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF
        MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE
        COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL,
        EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF
        SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION)
        HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR
        TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE,
        EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.""",
    "isc": f"""{_NOTICE_TEXTS["isc"]}, provided that the above copyright notice and this permission
        notice appear in all copies. THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL
        WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY
        AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR
        CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS,
        WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN
        CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE.""",
    "mit": f"""{_NOTICE_TEXTS["mit"]}, including without limitation the rights to use, copy, modify,
        merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
        persons to whom the Software is furnished to do so, subject to the following conditions:
        The above copyright notice and this permission notice shall be included in all copies or
        substantial portions of the Software. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF
        ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF
        MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE
        AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN
        AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE
        SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.""",
    "zlib": """This software is provided 'as-is', without any express or implied warranty. In no
        event will the authors be held liable for any damages arising from the use of this software.
        Permission is granted to anyone to use this software for any purpose, including commercial
        applications, and to alter it and redistribute it freely, subject to the following
        restrictions: 1. The origin of this software must not be misrepresented; you must not claim
        that you wrote the original software. If you use this software in a product, an
        acknowledgment in the product documentation would be appreciated but is not required.
        2. Altered source versions must be plainly marked as such, and must not be misrepresented as
        being the original software. 3. This notice may not be removed or altered from any source
        distribution.""",
}

# Opening and closing phrases of long licenses.
_LONG_LICENSE_MARKERS = (
    (
        "apache-2.0",
        "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/",
        "by reason of your accepting any such warranty or additional liability",
    ),
    (
        "artistic",
        "The intent of this document is to state the conditions under which a Package",
        "WARRANTIES OF MERCHANTIBILITY AND FITNESS FOR A PARTICULAR PURPOSE. The End",
    ),
    (
        "gpl",
        "GNU GENERAL PUBLIC LICENSE Version 2, June 1991",
        "use the GNU Lesser General Public License instead of this License",
    ),
    (
        "gpl",
        "GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007",
        "use the GNU Lesser General Public License instead of this License. But first, please read",
    ),
    (
        "mpl",
        "Mozilla Public License Version 2.0 1. Definitions 1.1. Contributor",
        "Incompatible With Secondary Licenses, as defined by the Mozilla Public License, v. 2.0",
    ),
)

LICENSE_TEMPLATES = (
    *(
        LicenseTemplate(label, name, NAME)
        for label, names in _LICENSE_NAMES.items()
        for name in names
    ),
    *(
        LicenseTemplate(label, f"SPDX-License-Identifier: {label}")
        for label in _SPDX_IDENTIFIERS
    ),
    *(
        LicenseTemplate(label, text)
        for label, text in (*_NOTICE_TEXTS.items(), *_FULL_LICENSE_TEXTS.items())
    ),
    *(
        LicenseTemplate(label, opening, OPENING)
        for label, opening, _ in _LONG_LICENSE_MARKERS
    ),
    *(
        LicenseTemplate(label, closing, CLOSING)
        for label, _, closing in _LONG_LICENSE_MARKERS
    ),
)
