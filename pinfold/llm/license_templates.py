"""Reference texts for common licenses and the notices that refer to them.

Licenses are named by their SPDX identifiers. Template matching ignores case and punctuation.
"""

from dataclasses import dataclass


@dataclass(frozen=True)
class LicenseTemplate:
    """A license text or notice, at least three words long, that identifies ``license``."""

    license: str
    text: str


_MIT = """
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

_ISC = """
Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee
is hereby granted, provided that the above copyright notice and this permission notice appear in all
copies.
THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS
SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE
AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES
WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE
OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS
SOFTWARE.
"""

_BSD = """
Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met:
Redistributions of source code must retain the above copyright notice, this list of conditions and
the following disclaimer.
Redistributions in binary form must reproduce the above copyright notice, this list of conditions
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

_BSD_THIRD_CLAUSE = """
Neither the name of the copyright holder nor the names of its contributors may be used to endorse or
promote products derived from this software without specific prior written permission.
"""

_APACHE_HEADER = """
Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at
http://www.apache.org/licenses/LICENSE-2.0
Unless required by applicable law or agreed to in writing, software distributed under the License is
distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or
implied. See the License for the specific language governing permissions and limitations under the
License.
"""

_GNU_HEADER = """
is free software: you can redistribute it and/or modify it under the terms of the {title} as
published by the Free Software Foundation, either version {version} of the License, or (at your
option) any later version.
"""

_MPL_HEADER = """
This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of
the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.
"""

_UNLICENSE_GRANT = """
This is free and unencumbered software released into the public domain. Anyone is free to copy,
modify, publish, use, compile, sell, or distribute this software, either in source code form or as a
compiled binary, for any purpose, commercial or non-commercial, and by any means.
"""

# Abbreviation, title and versions.
_GNU_LICENSES = [
    ("GPL", "GNU General Public License", ["2", "3"]),
    ("LGPL", "GNU Lesser General Public License", ["2.1", "3"]),
    ("AGPL", "GNU Affero General Public License", ["3"]),
]

_CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}


def _build_license_texts() -> dict[str, list[str]]:
    license_texts = {
        "MIT": [_MIT, "under the MIT License", "under the terms of the MIT License"],
        "ISC": [_ISC, "under the ISC License"],
        "BSD-2-Clause": [_BSD.format(third_clause=""), "BSD 2-Clause License"],
        "BSD-3-Clause": [
            _BSD.format(third_clause=_BSD_THIRD_CLAUSE),
            "BSD 3-Clause License",
        ],
        "Apache-2.0": [
            _APACHE_HEADER,
            "Apache License, Version 2.0",
            "Apache License 2.0",
        ],
        "MPL-2.0": [_MPL_HEADER, "Mozilla Public License, Version 2.0"],
        "Unlicense": [_UNLICENSE_GRANT],
        "CC0-1.0": ["CC0 1.0"],
    }
    for abbreviation, title, versions in _GNU_LICENSES:
        for version in versions:
            spdx_id = f"{abbreviation}-{float(version)}"
            license_texts[f"{spdx_id}-only"] = [
                f"{title}, version {version}",
                f"{title} v{version}",
                f"under the {abbreviation}v{version}",
                f"SPDX-License-Identifier: {spdx_id}",
            ]
            license_texts[f"{spdx_id}-or-later"] = [
                _GNU_HEADER.format(title=title, version=version),
                f"{title}, version {version} or later",
            ]
    for terms, title in _CREATIVE_COMMONS.items():
        for version in ("3.0", "4.0"):
            notices = [f"CC {terms} {version}", f"Creative Commons {title} {version}"]
            license_texts[f"CC-{terms}-{version}"] = notices
    return license_texts


STANDARD_TEMPLATES = (
    *(
        LicenseTemplate(spdx_id, text)
        for spdx_id, texts in _build_license_texts().items()
        for text in [*texts, f"SPDX-License-Identifier: {spdx_id}"]
    ),
    LicenseTemplate("LicenseRef-All-Rights-Reserved", "All rights reserved"),
)
