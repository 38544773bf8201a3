"""Notice templates used to train the licence classifier and confirm its predictions."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

# Common phrasings of a licence notice; the placeholder takes a licence title.
NOTICE_TEMPLATES = (
    "Licensed under {}",
    "Released under {}",
    "This work is licensed under {}",
    "Text is available under {}",
    "Distributed under the terms of {}",
    "Use of this source code is governed by {}",
)


@dataclass(frozen=True)
class LicenceFamily:
    """A group of related licences with their terms category, titles, SPDX ids and boilerplate."""

    name: str
    terms: str
    titles: Sequence[str] = ()
    identifiers: Sequence[str] = ()
    wordings: Sequence[str] = ()

    def templates(self) -> list[str]:
        notices = [
            template.format(title)
            for title in self.titles
            for template in NOTICE_TEMPLATES
        ]
        spdx_tags = [
            f"SPDX-License-Identifier: {identifier}" for identifier in self.identifiers
        ]
        return [*notices, *spdx_tags, *self.wordings]


def _build_gnu_family(name: str, title: str, *versions: str) -> LicenceFamily:
    titles = [f"the {title}", f"the GNU {name}", f"the {name}v{versions[-1][0]}"]
    grant_clause = (
        "This program is free software: you can redistribute it and/or modify it under the terms of"
        f" the {title} as published by the Free Software Foundation"
    )
    return LicenceFamily(
        name,
        "copyleft",
        [
            *titles,
            *[
                f"the {title}, version {version.removesuffix('.0')}"
                for version in versions
            ],
        ],
        [
            f"{name}-{version}-{scope}"
            for version in versions
            for scope in ("only", "or-later")
        ],
        [grant_clause],
    )


def _build_creative_commons_family(terms: str, *codes: str) -> LicenceFamily:
    code_names = dict(
        BY="Attribution", NC="NonCommercial", ND="NoDerivatives", SA="ShareAlike"
    )
    full_names = ["-".join(map(code_names.get, code.split("-"))) for code in codes]
    return LicenceFamily(
        f"CC-{codes[0]}",
        terms,
        [f"CC {code} 4.0" for code in codes]
        + [
            f"a Creative Commons {name} 4.0 International License"
            for name in full_names
        ],
        [f"CC-{code}-4.0" for code in codes],
        [f"creativecommons.org/licenses/{code}/4.0" for code in codes],
    )


FAMILIES = (
    LicenceFamily(
        "MIT",
        "permissive",
        ["the MIT License"],
        ["MIT"],
        [
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this"
            " software and associated documentation files"
        ],
    ),
    LicenceFamily(
        "Apache",
        "permissive",
        [
            "the Apache License",
            "the Apache License, Version 2.0",
            "the Apache 2.0 License",
        ],
        ["Apache-2.0"],
        ["www.apache.org/licenses/LICENSE-2.0"],
    ),
    LicenceFamily(
        "BSD",
        "permissive",
        ["the BSD License", "a BSD-style license", "the BSD 3-Clause License"],
        ["BSD-2-Clause", "BSD-3-Clause"],
        [
            "Redistribution and use in source and binary forms, with or without modification, are"
            " permitted provided that the following conditions are met"
        ],
    ),
    LicenceFamily(
        "MPL",
        "copyleft",
        ["the Mozilla Public License", "the MPL 2.0"],
        ["MPL-2.0"],
        [
            "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"
        ],
    ),
    _build_gnu_family("GPL", "GNU General Public License", "2.0", "3.0"),
    _build_gnu_family("LGPL", "GNU Lesser General Public License", "2.1", "3.0"),
    _build_gnu_family("AGPL", "GNU Affero General Public License", "3.0"),
    _build_creative_commons_family("permissive", "BY"),
    _build_creative_commons_family("copyleft", "BY-SA"),
    _build_creative_commons_family("restricted", "BY-ND"),
    _build_creative_commons_family("restricted", "BY-NC", "BY-NC-SA", "BY-NC-ND"),
    LicenceFamily(
        "public-domain",
        "permissive",
        ["CC0 1.0", "the Unlicense"],
        ["CC0-1.0", "Unlicense"],
        [
            "This work is dedicated to the public domain",
            "This is free and unencumbered software released into the public domain",
        ],
    ),
    LicenceFamily(
        "proprietary",
        "restricted",
        wordings=[
            "All rights reserved",
            "Proprietary and confidential",
            "Unauthorized copying of this file is strictly prohibited",
            "No part of this publication may be reproduced without prior written permission",
        ],
    ),
)

# Hard negatives for the unknown class: unsupported licences and text that only resembles a notice.
UNKNOWN_FAMILY = LicenceFamily(
    "unknown",
    "unknown",
    [
        "the License",
        "the ISC License",
        "the Artistic License 2.0",
        "the Eclipse Public License, Version 2.0",
        "the GNU Free Documentation License, version 1.3",
        "the Open Government Licence v3.0",
        "a Creative Commons License",
        "the following conditions",
    ],
    ["ISC", "EPL-2.0", "Zlib"],
    [
        "The prisoner was released under the supervision of the court",
        "A driving license is available to the general public",
        "She studied at MIT and has a license to teach",
        "The Apache web server, version 2.0, runs on BSD and on GNU systems",
        "All seats are reserved, and all rights of way are signposted",
        "Some rights reserved",
        "This work is dedicated to the memory of a friend",
        "The report is in the public interest and free of charge",
        "The garden is open to the public",
        "No part of the building may be used without permission",
        "A copy of this file is available to any person",
    ],
)
