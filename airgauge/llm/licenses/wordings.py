"""Built-in templates for the license scan: public license texts, headers and common short notices."""

from collections.abc import Iterator
from typing import NamedTuple

# Ordered from least to most restrictive.
CATEGORIES = (
    "public_domain",
    "permissive",
    "weak_copyleft",
    "copyleft",
    "restricted",
    "proprietary",
)


class Template(NamedTuple):
    """A reference text for a license. ``license`` is the SPDX identifier, if one exists."""

    license: str
    category: str
    text: str


# Maps each license family to (category, versions, names).
_LICENSE_FAMILIES = {
    "MIT": ("permissive", (), ("MIT License",)),
    "ISC": ("permissive", (), ("ISC License",)),
    "Zlib": ("permissive", (), ("zlib License",)),
    "BSD": ("permissive", (), ("BSD License", "BSD-style license")),
    "BSD-2-Clause": (
        "permissive",
        (),
        ("BSD 2-Clause", "2-clause BSD", "Simplified BSD"),
    ),
    "BSD-3-Clause": ("permissive", (), ("BSD 3-Clause", "3-clause BSD", "New BSD")),
    "Apache": ("permissive", ("1.1", "2.0"), ("Apache License", "Apache")),
    "BSL": ("permissive", ("1.0",), ("Boost Software License",)),
    "MPL": ("weak_copyleft", ("1.1", "2.0"), ("Mozilla Public License", "MPL")),
    "EPL": ("weak_copyleft", ("1.0", "2.0"), ("Eclipse Public License",)),
    "LGPL": (
        "weak_copyleft",
        ("2.1", "3.0"),
        ("GNU Lesser General Public License", "GNU LGPL"),
    ),
    "GPL": ("copyleft", ("2.0", "3.0"), ("GNU General Public License", "GNU GPL")),
    "AGPL": ("copyleft", ("3.0",), ("GNU Affero General Public License", "GNU AGPL")),
    "GFDL": ("copyleft", ("1.3",), ("GNU Free Documentation License",)),
    "CC0": ("public_domain", ("1.0",), ("CC0", "Creative Commons Zero")),
    "Unlicense": ("public_domain", (), ("Unlicense",)),
}

_CREATIVE_COMMONS_TERMS = {
    "BY": "Attribution",
    "SA": "ShareAlike",
    "NC": "NonCommercial",
    "ND": "NoDerivatives",
}
_CREATIVE_COMMONS_CATEGORIES = {
    "BY": "permissive",
    "BY-SA": "copyleft",
    "BY-ND": "restricted",
    "BY-NC": "restricted",
    "BY-NC-SA": "restricted",
    "BY-NC-ND": "restricted",
}

_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright notice and
this permission notice shall be included in all copies or substantial portions of the Software."""

_MIT_DISCLAIMER = """The software is provided "as is", without warranty of any kind, express or implied, including but
not limited to the warranties of merchantability, fitness for a particular purpose and noninfringement. In no event
shall the authors or copyright holders be liable for any claim, damages or other liability, whether in an action of
contract, tort or otherwise, arising from, out of or in connection with the software or the use or other dealings in
the software."""

_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted, provided that the above copyright notice and this permission notice appear in all copies."""

_BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that
the following conditions are met: Redistributions of source code must retain the above copyright notice, this list of
conditions and the following disclaimer. Redistributions in binary form must reproduce the above copyright notice, this
list of conditions and the following disclaimer in the documentation and/or other materials provided with the
distribution."""

_BSD_THIRD_CLAUSE = """Neither the name of the copyright holder nor the names of its contributors may be used to endorse
or promote products derived from this software without specific prior written permission."""

_APACHE_HEADER = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless
required by applicable law or agreed to in writing, software distributed under the License is distributed on an "as is"
basis, without warranties or conditions of any kind, either express or implied. See the License for the specific
language governing permissions and limitations under the License."""

_GNU_HEADER = """is free software: you can redistribute it and/or modify it under the terms of the {name} as published
by the Free Software Foundation, either version {version} of the License, or (at your option) any later version."""

_MPL_HEADER = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the
MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."""

_UNLICENSE = """This is free and unencumbered software released into the public domain. Anyone is free to copy, modify,
publish, use, compile, sell, or distribute this software, either in source code form or as a compiled binary, for any
purpose, commercial or non-commercial, and by any means."""


def _generate_notice_templates(
    family: str, category: str, versions: tuple[str, ...], names: tuple[str, ...]
) -> Iterator[Template]:
    for version in ("", *versions):
        identifier = f"{family}-{version}" if version else family
        for name in names:
            if version or name != "Apache":
                yield Template(identifier, category, f"under the {name} {version}")
            if version and name.endswith("General Public License"):
                yield Template(
                    identifier, category, _GNU_HEADER.format(name=name, version=version)
                )
        if version or not versions:
            yield Template(
                identifier, category, f"SPDX-License-Identifier: {identifier}"
            )


def _templates() -> Iterator[Template]:
    for family, spec in _LICENSE_FAMILIES.items():
        yield from _generate_notice_templates(family, *spec)
    for terms, category in _CREATIVE_COMMONS_CATEGORIES.items():
        full_name = "-".join(_CREATIVE_COMMONS_TERMS[term] for term in terms.split("-"))
        yield from _generate_notice_templates(
            f"CC-{terms}",
            category,
            ("3.0", "4.0"),
            (f"CC {terms}", f"Creative Commons {full_name}"),
        )
    yield Template("MIT", "permissive", _MIT)
    yield Template("MIT", "permissive", f"{_MIT} {_MIT_DISCLAIMER}")
    yield Template("ISC", "permissive", _ISC)
    yield Template("BSD-2-Clause", "permissive", _BSD)
    yield Template("BSD-3-Clause", "permissive", f"{_BSD} {_BSD_THIRD_CLAUSE}")
    yield Template("Apache-2.0", "permissive", _APACHE_HEADER)
    yield Template("MPL-2.0", "weak_copyleft", _MPL_HEADER)
    yield Template("Unlicense", "public_domain", _UNLICENSE)
    yield Template("public-domain", "public_domain", "released into the public domain")
    yield Template("public-domain", "public_domain", "dedicated to the public domain")
    yield Template("all-rights-reserved", "proprietary", "All rights reserved")


TEMPLATES = tuple(_templates())
