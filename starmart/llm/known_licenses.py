"""The built-in catalog of license texts and notices."""

from collections.abc import Iterator

ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"

_BSD_TERMS = """Redistribution and use in source and binary forms, with or without modification, are permitted provided
that the following conditions are met:
1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following
disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution.
"""
_BSD_ENDORSEMENT = """3. Neither the name of the copyright holder nor the names of its contributors may be used to
endorse or promote products derived from this software without specific prior written permission.
"""
_BSD_DISCLAIMER = """This software is provided by the copyright holders and contributors "as is" and any express or
implied warranties, including, but not limited to, the implied warranties of merchantability and fitness for a
particular purpose are disclaimed. In no event shall the copyright holder or contributors be liable for any direct,
indirect, incidental, special, exemplary, or consequential damages (including, but not limited to, procurement of
substitute goods or services; loss of use, data, or profits; or business interruption) however caused and on any theory
of liability, whether in contract, strict liability, or tort (including negligence or otherwise) arising in any way out
of the use of this software, even if advised of the possibility of such damage."""
_ISC = """Permission to use, copy, modify, {conjunction} distribute this software for any purpose with or without fee is
hereby granted{condition}.
The software is provided "as is" and the author disclaims all warranties with regard to this software including all
implied warranties of merchantability and fitness. In no event shall the author be liable for any special, direct,
indirect, or consequential damages or any damages whatsoever resulting from loss of use, data or profits, whether in an
action of contract, negligence or other tortious action, arising out of or in connection with the use or performance of
this software."""
_ISC_CONDITION = ", provided that the above copyright notice and this permission notice appear in all copies"
_APACHE_HEADER = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at"""
_APACHE_HEADER_END = """ http://www.apache.org/licenses/LICENSE-2.0
Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an
"as is" basis, without warranties or conditions of any kind, either express or implied. See the License for the specific
language governing permissions and limitations under the License."""
_GNU_HEADER = """This {work} is free software: you can redistribute it and/or modify it under the terms of the GNU
{name} as published by the Free Software Foundation, either version {version} of the License, or (at your option) any
later version."""

# Standard text of short licenses and file headers, keyed by SPDX identifier.
_LICENSE_TEXTS = {
    "MIT": [
        """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
        documentation files (the "Software"), to deal in the Software without restriction, including without limitation
        the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and
        to permit persons to whom the Software is furnished to do so, subject to the following conditions:
        The above copyright notice and this permission notice shall be included in all copies or substantial portions of
        the Software.
        The software is provided "as is", without warranty of any kind, express or implied, including but not limited to
        the warranties of merchantability, fitness for a particular purpose and noninfringement. In no event shall the
        authors or copyright holders be liable for any claim, damages or other liability, whether in an action of
        contract, tort or otherwise, arising from, out of or in connection with the software or the use or other
        dealings in the software."""
    ],
    "BSD-2-Clause": [_BSD_TERMS + _BSD_DISCLAIMER],
    "BSD-3-Clause": [_BSD_TERMS + _BSD_ENDORSEMENT + _BSD_DISCLAIMER],
    "ISC": [
        _ISC.format(conjunction=word, condition=_ISC_CONDITION)
        for word in ("and/or", "and")
    ],
    "0BSD": [_ISC.format(conjunction="and/or", condition="")],
    "Apache-2.0": [_APACHE_HEADER, _APACHE_HEADER + _APACHE_HEADER_END],
    "MPL-2.0": [
        """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was
        not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."""
    ],
    "Unlicense": [
        "This is free and unencumbered software released into the public domain."
    ],
    ALL_RIGHTS_RESERVED: ["All rights reserved."],
}

# Alternative names for each SPDX identifier, without the word "License".
_LICENSE_ALIASES = {
    "MIT": ["Expat"],
    "BSD-2-Clause": ["2-Clause BSD", "Simplified BSD"],
    "BSD-3-Clause": ["3-Clause BSD", "New BSD", "Modified BSD"],
    "ISC": [],
    "0BSD": ["BSD Zero Clause"],
    "Zlib": [],
    "Unlicense": [],
    "CC0-1.0": ["CC0", "CC0 1.0 Universal"],
}
# Versioned licenses: identifier prefix -> (full name, versions).
_LICENSE_FAMILIES = {
    "Apache": ("Apache License", ["1.1", "2.0"]),
    "MPL": ("Mozilla Public License", ["1.1", "2.0"]),
    "EPL": ("Eclipse Public License", ["1.0", "2.0"]),
    "GPL": ("GNU General Public License", ["2.0", "3.0"]),
    "LGPL": ("GNU Lesser General Public License", ["2.1", "3.0"]),
    "AGPL": ("GNU Affero General Public License", ["3.0"]),
}
_CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
# Phrases that precede the license name in a one-line notice.
_NOTICE_PREFIXES = [
    "SPDX-License-Identifier:",
    "License:",
    *(
        f"{subject} {verb} under"
        for subject in ("", "This work is", "This project is", "This software is")
        for verb in ("licensed", "released", "distributed")
    ),
]


def iter_license_texts() -> Iterator[tuple[str, str]]:
    """Yield (SPDX identifier, text) pairs for full license texts, titled variants and notices."""
    names_by_id = {
        spdx_id: [*_iter_unversioned_names(spdx_id, aliases)]
        for spdx_id, aliases in _LICENSE_ALIASES.items()
    } | dict(_iter_versioned_names())
    for spdx_id, texts in _LICENSE_TEXTS.items():
        titles = [
            "",
            *names_by_id.get(spdx_id, []),
            *(f"{name} ({spdx_id})" for name in names_by_id.get(spdx_id, [])[:2]),
        ]
        yield from ((spdx_id, f"{title}\n{text}") for title in titles for text in texts)
    for spdx_id, names in names_by_id.items():
        yield from (
            (spdx_id, f"{prefix} {name}")
            for prefix in _NOTICE_PREFIXES
            for name in names
        )
    for family in ("GPL", "LGPL", "AGPL"):
        name, versions = _LICENSE_FAMILIES[family]
        for version in versions:
            template_args = {
                "name": name.removeprefix("GNU "),
                "version": version.removesuffix(".0"),
            }
            for work in ("program", "library"):
                yield f"{family}-{version}-or-later", _GNU_HEADER.format(
                    work=work, **template_args
                )
            for spdx_id in (f"{family}-{version}-only", f"{family}-{version}-or-later"):
                yield spdx_id, f"SPDX-License-Identifier: {spdx_id}"


def _iter_unversioned_names(primary_name: str, aliases: list[str]) -> Iterator[str]:
    for name in (primary_name, *aliases):
        yield from (name, f"{name} License")


def _iter_versioned_names() -> Iterator[tuple[str, list[str]]]:
    for family, (name, versions) in _LICENSE_FAMILIES.items():
        for version in versions:
            version_variants = dict.fromkeys([version, version.removesuffix(".0")])
            prefixes = [
                f"{base_name} {word}"
                for base_name in (name, family)
                for word in ("", "version")
            ]
            yield f"{family}-{version}", [
                f"{prefix} {variant}"
                for prefix in prefixes
                for variant in version_variants
            ]
    for code, terms in _CREATIVE_COMMONS.items():
        for version, jurisdiction in (("3.0", "Unported"), ("4.0", "International")):
            full_name = f"Creative Commons {terms} {version}"
            yield f"CC-{code}-{version}", [
                *_iter_unversioned_names(
                    f"CC {code} {version}", [full_name, f"{full_name} {jurisdiction}"]
                )
            ]
