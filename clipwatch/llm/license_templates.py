"""Default license notice templates for ``scan_licenses``."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """A notice template for a ``license``. ``required`` and ``excluded`` phrases distinguish it from similar notices."""

    license: str
    name: str
    text: str
    required: tuple[str, ...] = ()
    excluded: tuple[str, ...] = ()


# Standard headers that public licenses ask users to include.
_HEADER_TEMPLATES = (
    LicenseTemplate(
        "Apache-2.0",
        "header",
        "Unless required by applicable law or agreed to in writing, software distributed under the License is "
        'distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. '
        "See the License for the specific language governing permissions and limitations under the License.",
    ),
    LicenseTemplate(
        "BSD",
        "header",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met: Redistributions of source code must retain the above copyright notice, "
        "this list of conditions and the following disclaimer.",
    ),
    LicenseTemplate(
        "ISC",
        "header",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ),
    LicenseTemplate(
        "MIT",
        "header",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction, including without '
        "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of "
        "the Software",
    ),
    LicenseTemplate(
        "MPL-2.0",
        "header",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL "
        "was not distributed with this file, You can obtain one",
        required=("Mozilla Public License, v. 2.0",),
    ),
    LicenseTemplate("Proprietary", "notice", "All rights reserved."),
    LicenseTemplate(
        "Unlicense",
        "header",
        "This is free and unencumbered software released into the public domain.",
    ),
)

# Maps SPDX identifiers to the license names used in one-line notices.
_LICENSE_NAMES = {
    "Apache-2.0": [
        "the Apache License, Version 2.0",
        "the Apache License 2.0",
        "the Apache 2.0 License",
    ],
    "BSD-2-Clause": ["the BSD 2-Clause License", "the 2-Clause BSD License"],
    "BSD-3-Clause": ["the BSD 3-Clause License", "the 3-Clause BSD License"],
    "CC0-1.0": ["the CC0 1.0", "CC0 1.0"],
    "ISC": ["the ISC License"],
    "MIT": ["the MIT License"],
    "MPL-2.0": [
        "the Mozilla Public License 2.0",
        "the Mozilla Public License, Version 2.0",
    ],
}
# GNU license families with their versions, followed by the Creative Commons Attribution variants.
_GNU_FAMILIES = {
    "GPL": ("GNU General Public License", ["2", "3"]),
    "LGPL": ("GNU Lesser General Public License", ["2.1", "3"]),
    "AGPL": ("GNU Affero General Public License", ["3"]),
}
_CREATIVE_COMMONS_VARIANTS = {
    "": "",
    "-SA": "-ShareAlike",
    "-ND": "-NoDerivatives",
    "-NC": "-NonCommercial",
    "-NC-SA": "-NonCommercial-ShareAlike",
    "-NC-ND": "-NonCommercial-NoDerivatives",
}


def _build_notice_templates(
    license_id: str, names: list[str]
) -> Iterator[LicenseTemplate]:
    """Yield templates for a license's SPDX tag and one-line notices. These are so short that every word must match."""
    tag = f"SPDX-License-Identifier: {license_id}"
    yield LicenseTemplate(license_id, "tag", tag, (tag,), excluded=(f"{tag}-0",))
    for text in (
        f"under {prefix}{name}" for name in names for prefix in ("", "the terms of ")
    ):
        yield LicenseTemplate(license_id, text, text, (text,))


def _build_gnu_templates(
    family: str, name: str, versions: list[str]
) -> Iterator[LicenseTemplate]:
    grant = "is free software: you can redistribute it and/or modify it under the terms of the"
    publisher_phrase = f"{name} as published by the Free Software Foundation"
    version_phrases = {
        version: f"{publisher_phrase}, either version {version} of"
        for version in versions
    }
    yield LicenseTemplate(
        family,
        "header",
        f"{grant} {publisher_phrase}",
        (f"terms of the {name}",),
        tuple(version_phrases.values()),
    )
    for version, phrase in version_phrases.items():
        license_id = f"{family}-{float(version)}"
        yield LicenseTemplate(
            license_id, "header", f"{grant} {phrase} the License", (phrase,)
        )
        yield from _build_notice_templates(
            license_id, [f"the {name}, version {version}", f"the {name} v{version}"]
        )


def _build_creative_commons_templates(
    id_suffix: str, name_suffix: str
) -> Iterator[LicenseTemplate]:
    full_names = [
        f"{article} Creative Commons Attribution{name_suffix} 4.0"
        for article in ("a", "the")
    ]
    return _build_notice_templates(
        f"CC-BY{id_suffix}-4.0", [f"CC BY{id_suffix} 4.0", *full_names]
    )


TEMPLATES = (
    *_HEADER_TEMPLATES,
    *(
        template
        for license_id, names in _LICENSE_NAMES.items()
        for template in _build_notice_templates(license_id, names)
    ),
    *(
        template
        for family, spec in _GNU_FAMILIES.items()
        for template in _build_gnu_templates(family, *spec)
    ),
    *(
        template
        for variant in _CREATIVE_COMMONS_VARIANTS.items()
        for template in _build_creative_commons_templates(*variant)
    ),
)
