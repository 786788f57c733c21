"""Reference data for common licenses: full texts, standard file headers and one-line notices."""

from collections.abc import Iterator
from itertools import product

# The public license texts, without their titles and copyright lines.
MIT = """
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction,
including without limitation the rights to use, copy, modify, merge, publish, distribute,
sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or
substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT
NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND
NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES
OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN
CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.
"""

_ISC_TEMPLATE = """
Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee
is hereby granted{condition}.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS
SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE
AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES
WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE
OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS
SOFTWARE.
"""
ZERO_CLAUSE_BSD = _ISC_TEMPLATE.format(condition="")
ISC = _ISC_TEMPLATE.format(
    condition=", provided that the above copyright notice and this permission notice appear in all"
    " copies"
)

_BSD_TEMPLATE = """
Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions
and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions
and the following disclaimer in the documentation and/or other materials provided with the
distribution.
{third_clause}
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR
IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND
FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR
CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL
DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE,
DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER
IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF
THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.
"""
TWO_CLAUSE_BSD = _BSD_TEMPLATE.format(third_clause="")
THREE_CLAUSE_BSD = _BSD_TEMPLATE.format(third_clause="""
3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse
or promote products derived from this software without specific prior written permission.
""")

APACHE_HEADER = """
Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at

    http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software distributed under the License is
distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or
implied. See the License for the specific language governing permissions and limitations under the
License.
"""

MOZILLA_HEADER = """
This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of
the MPL was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.
"""

_GNU_HEADER = """
This program is free software: you can redistribute it and/or modify it under the terms of the GNU
{kind} Public License as published by the Free Software Foundation, either version {version} of the
License, or (at your option) any later version.
"""

# Maps each SPDX identifier to its license text and optional titles.
_LICENSE_TEXTS = {
    "0BSD": (ZERO_CLAUSE_BSD, ["BSD Zero Clause License", "Zero-Clause BSD"]),
    "AGPL-3.0-or-later": (_GNU_HEADER.format(kind="Affero General", version=3), []),
    "Apache-2.0": (APACHE_HEADER, []),
    "BSD-2-Clause": (TWO_CLAUSE_BSD, ["BSD 2-Clause License"]),
    "BSD-3-Clause": (THREE_CLAUSE_BSD, ["BSD 3-Clause License"]),
    "GPL-2.0-or-later": (_GNU_HEADER.format(kind="General", version=2), []),
    "GPL-3.0-or-later": (_GNU_HEADER.format(kind="General", version=3), []),
    "ISC": (ISC, ["ISC License"]),
    "LGPL-3.0-or-later": (_GNU_HEADER.format(kind="Lesser General", version=3), []),
    "MIT": (MIT, ["MIT License", "The MIT License", "The MIT License (MIT)"]),
    "MPL-2.0": (MOZILLA_HEADER, []),
}

# Maps each SPDX identifier to the aliases used in license notices.
_LICENSE_NAMES = {
    "AGPL-3.0-only": [
        "GNU Affero General Public License, version 3",
        "AGPL-3.0",
        "AGPLv3",
    ],
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0"],
    "BSD-2-Clause": ["2-Clause BSD"],
    "BSD-3-Clause": ["3-Clause BSD"],
    "CC0-1.0": ["CC0", "CC0 1.0 Universal"],
    "GPL-2.0-only": ["GNU General Public License, version 2", "GPL-2.0", "GPLv2"],
    "GPL-3.0-only": ["GNU General Public License, version 3", "GPL-3.0", "GPLv3"],
    "LGPL-3.0-only": [
        "GNU Lesser General Public License, version 3",
        "LGPL-3.0",
        "LGPLv3",
    ],
    "MPL-2.0": ["Mozilla Public License, version 2.0", "Mozilla Public License 2.0"],
    "Unlicense": [],
}

# Maps each Creative Commons variant's abbreviation to its full name.
_CREATIVE_COMMONS_VARIANTS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}

# A notice combines one entry from each list, the license name and an optional "license" suffix.
_NOTICE_SUBJECTS = [
    "",
    "This work is",
    "This project is",
    "This software is",
    "Text is",
]
_NOTICE_VERBS = [
    "licensed under",
    "released under",
    "distributed under",
    "available under",
]
_NOTICE_ARTICLES = ["", "a", "the", "the terms of the"]

_ALL_RIGHTS_RESERVED = "All rights reserved."


def iter_license_texts() -> Iterator[tuple[str, str]]:
    """Yield (SPDX identifier, text) for each known license text, header and tag."""
    yield "LicenseRef-All-Rights-Reserved", _ALL_RIGHTS_RESERVED
    for license_id, (text, titles) in _LICENSE_TEXTS.items():
        for title, rights_notice in product(["", *titles], ["", _ALL_RIGHTS_RESERVED]):
            yield license_id, f"{title}\n{rights_notice}\n{text}"
    for license_id, text in (("MIT", MIT), ("Apache-2.0", APACHE_HEADER)):
        yield license_id, text.partition("\n\n")[0]
    for license_id in dict(iter_license_names()):
        yield license_id, f"SPDX-License-Identifier: {license_id}"


def iter_license_names() -> Iterator[tuple[str, str]]:
    """Yield (SPDX identifier, name) for each license name that can appear in a notice."""
    cc_names = {
        f"CC-{abbreviation}-{version}": [
            f"Creative Commons {full_name} {version}",
            f"Creative Commons {full_name} {version} {jurisdiction}",
        ]
        for abbreviation, full_name in _CREATIVE_COMMONS_VARIANTS.items()
        for version, jurisdiction in (("3.0", "Unported"), ("4.0", "International"))
    }
    for license_id, names in (
        dict.fromkeys(_LICENSE_TEXTS, ()) | _LICENSE_NAMES | cc_names
    ).items():
        for name in (license_id, *names):
            yield license_id, name


def build_notice_templates() -> list[str]:
    """Return one-line notice templates with a ``%s`` placeholder for the license name."""
    combinations = product(
        _NOTICE_SUBJECTS, _NOTICE_VERBS, _NOTICE_ARTICLES, ["%s", "%s license"]
    )
    return [" ".join(parts) for parts in combinations]
