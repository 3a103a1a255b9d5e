"""Templates for common license notices, labeled by SPDX identifier where one exists.

Licenses in the same family can differ by only a word or two, which alignment tolerates. The phrases
that distinguish them are therefore wrapped in braces and must match exactly.
"""

from collections.abc import Iterator
from itertools import product

# Creative Commons license codes, full condition names, and the edition name for each version.
_CC_LICENSES = ("BY", "BY-NC", "BY-NC-ND", "BY-NC-SA", "BY-ND", "BY-SA")
_CC_CONDITIONS = {
    "BY": "Attribution",
    "NC": "NonCommercial",
    "ND": "NoDerivs",
    "SA": "ShareAlike",
}
_CC_VERSIONS = {
    "2.0": "Generic",
    "2.5": "Generic",
    "3.0": "Unported",
    "4.0": "International",
}
# Name and version of each GNU license, as written in its notices.
_GNU_LICENSES = {
    "AGPL-3.0": ("GNU Affero General Public License", "3"),
    "GPL-1.0": ("GNU General Public License", "1"),
    "GPL-2.0": ("GNU General Public License", "2"),
    "GPL-3.0": ("GNU General Public License", "3"),
    "LGPL-2.0": ("GNU Library General Public License", "2"),
    "LGPL-2.1": ("GNU Lesser General Public License", "2.1"),
    "LGPL-3.0": ("GNU Lesser General Public License", "3"),
}
# Name and version (empty if unversioned) of other licenses that notices refer to by name.
_NAMED_LICENSES = {
    "Apache-1.1": ("Apache License", "1.1"),
    "Apache-2.0": ("Apache License", "2.0"),
    "Artistic-2.0": ("Artistic License", "2.0"),
    "BSD-2-Clause": ("BSD 2-Clause License", ""),
    "BSD-3-Clause": ("BSD 3-Clause License", ""),
    "BSL-1.0": ("Boost Software License", "1.0"),
    "CDDL-1.0": ("Common Development and Distribution License", "1.0"),
    "Elastic-2.0": ("Elastic License", "2.0"),
    "EPL-1.0": ("Eclipse Public License", "1.0"),
    "EPL-2.0": ("Eclipse Public License", "2.0"),
    "EUPL-1.2": ("EUPL", "1.2"),
    "GFDL-1.3": ("GNU Free Documentation License", "1.3"),
    "ISC": ("ISC License", ""),
    "MIT": ("MIT License", ""),
    "MPL-1.1": ("Mozilla Public License", "1.1"),
    "MPL-2.0": ("Mozilla Public License", "2.0"),
    "OFL-1.1": ("SIL Open Font License", "1.1"),
    "Zlib": ("zlib License", ""),
}

_APACHE_GRANT = (
    'Licensed under the {Apache License, Version 2.0} (the "License"); you may not use this file '
    "except in compliance with the License. You may obtain a copy of the License at"
)
_APACHE_BODY = (
    "http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in "
    'writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT '
    "WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the "
    "specific language governing permissions and limitations under the License."
)
# BSD variants differ in their clauses, so each requires the phrases at its own clause boundaries.
_BSD_TWO_CLAUSES = (
    "{Redistribution and use in source and binary forms}, with or without modification, are "
    "permitted provided that the following conditions are met: Redistributions of source code must "
    "retain the above copyright notice, this list of conditions and the following disclaimer. "
    "Redistributions in binary form must reproduce the above copyright notice, this list of "
    "conditions and the following disclaimer in the documentation and/or other materials provided "
    "with the"
)
_BSD_ADVERTISING = (
    "{All advertising materials} mentioning features or use of this software must display the "
    "following acknowledgement: This product includes software developed by the copyright holder."
)
_BSD_ENDORSEMENT = (
    "Neither the name of the copyright holder nor the names of its contributors may be used to "
    "{endorse or promote} products derived from this software without specific prior written"
)
_BSD_CLAUSES = {
    "BSD-2-Clause": "{distribution. THIS SOFTWARE}",
    "BSD-3-Clause": f"distribution. {_BSD_ENDORSEMENT} {{permission. THIS SOFTWARE}}",
    "BSD-4-Clause": (
        f"distribution. {_BSD_ADVERTISING} {_BSD_ENDORSEMENT} {{permission. THIS SOFTWARE}}"
    ),
}
_BSD_DISCLAIMER = (
    'IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED '
    "WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND "
    "FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR "
    "CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR "
    "CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR "
    "SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY "
    "THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR "
    "OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE "
    "POSSIBILITY OF SUCH DAMAGE."
)
_ISC_GRANT = (
    "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
    "without fee is hereby"
)
_ISC_CONDITION = (
    "granted, {provided that the above copyright notice} and this permission notice appear in all "
    "copies."
)
_ISC_DISCLAIMER = (
    'IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE '
    "INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR "
    "BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES "
    "WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, "
    "NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR "
    "PERFORMANCE OF THIS SOFTWARE."
)
_MIT_GRANT = (
    "{Permission is hereby granted, free of charge}, to any person obtaining a copy of this "
    'software and associated documentation files (the "Software"), to deal in the Software '
    "{without restriction}, including without limitation the rights to use, copy, modify, merge, "
    "publish, distribute, sublicense, and/or {sell} copies of the Software"
)
_MIT_BODY = (
    "and to permit persons to whom the Software is furnished to do so, subject to the following "
    "conditions: The above copyright notice and this permission notice shall be included in all "
    'copies or substantial portions of the Software. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT '
    "WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF "
    "MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE "
    "AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN "
    "AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE "
    "SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."
)


def _creative_commons_notices() -> Iterator[tuple[str, str]]:
    for code, (version, edition) in product(_CC_LICENSES, _CC_VERSIONS.items()):
        identifier = f"CC-{code}-{version}"
        name = "-".join(_CC_CONDITIONS[condition] for condition in code.split("-"))
        if version == "4.0":
            name = name.replace("NoDerivs", "NoDerivatives")
        yield identifier, f"Licensed under {{CC {code} {version}}}"
        title = f"Creative Commons {name} {version}"
        yield identifier, f"licensed under a {{{title}}} {edition} License"


def _gnu_headers() -> Iterator[tuple[str, str]]:
    for identifier, (name, version) in _GNU_LICENSES.items():
        header = (
            "This program is free software: you can redistribute it and/or modify it under the "
            f"terms of the {{{name}}} as published by the Free Software Foundation, either "
            f"{{version {version}}} of the License, or (at your option) any later version."
        )
        yield identifier, header


def _one_line_notices() -> Iterator[tuple[str, str]]:
    for identifier, (name, version) in (_GNU_LICENSES | _NAMED_LICENSES).items():
        versions = dict.fromkeys(
            [version, identifier.rpartition("-")[2]] if version else []
        )
        suffixes = [
            f"{sep}{number}" for number in versions for sep in (", version ", " v", " ")
        ]
        for suffix in suffixes or [""]:
            yield identifier, f"Licensed under the {{{name}{suffix}}}"


def _spdx_tags() -> Iterator[tuple[str, str]]:
    identifiers = [*dict(_creative_commons_notices()), *_GNU_LICENSES, *_NAMED_LICENSES]
    for identifier in [
        *identifiers,
        "0BSD",
        "BSD-4-Clause",
        "CC0-1.0",
        "MIT-0",
        "Unlicense",
    ]:
        for suffix in (
            ("", "-only", "-or-later") if identifier in _GNU_LICENSES else ("",)
        ):
            yield identifier, f"{{SPDX-License-Identifier: {identifier}{suffix}}}"


TEMPLATES = (
    ("0BSD", f"{_ISC_GRANT} {{granted. THE SOFTWARE}} {_ISC_DISCLAIMER}"),
    ("All-Rights-Reserved", "{All rights reserved}."),
    ("Apache-2.0", _APACHE_GRANT),
    ("Apache-2.0", f"{_APACHE_GRANT} {_APACHE_BODY}"),
    *[
        (name, f"{_BSD_TWO_CLAUSES} {clauses} {_BSD_DISCLAIMER}")
        for name, clauses in _BSD_CLAUSES.items()
    ],
    (
        "BSD-3-Clause",
        f"{_BSD_TWO_CLAUSES} distribution. {_BSD_ENDORSEMENT} permission.",
    ),
    ("CC0-1.0", "{CC0 1.0} Universal"),
    ("ISC", f"{_ISC_GRANT} {_ISC_CONDITION} THE SOFTWARE {_ISC_DISCLAIMER}"),
    ("ISC", f"{_ISC_GRANT} {_ISC_CONDITION}"),
    ("MIT", "Released under the {MIT License}"),
    ("MIT", _MIT_GRANT),
    ("MIT", f"{_MIT_GRANT}, {_MIT_BODY}"),
    (
        "MPL-2.0",
        "This Source Code Form is subject to the terms of the {Mozilla Public License, v. 2.0}.",
    ),
    (
        "Unlicense",
        "This is {free and unencumbered software} released into the {public domain}.",
    ),
    *_creative_commons_notices(),
    *_gnu_headers(),
    *_one_line_notices(),
    *_spdx_tags(),
)
