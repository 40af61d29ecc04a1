"""Notice and text templates for licence detection. Licences are named by SPDX identifier where one exists."""

from __future__ import annotations

from pathlib import Path
from typing import NamedTuple


class LicenceTemplate(NamedTuple):
    licence: str
    text: str


# Human-readable names of common licences.
_LICENCE_NAMES = {
    "Apache-2.0": ["the Apache License, Version 2.0", "the Apache 2.0 License"],
    "BSD-2-Clause": ["the BSD 2-Clause License"],
    "BSD-3-Clause": ["the BSD 3-Clause License"],
    "ISC": ["the ISC License"],
    "MIT": ["the MIT License"],
    "MPL-2.0": ["the Mozilla Public License, Version 2.0"],
    "GPL-2.0": ["the GNU General Public License, version 2"],
    "GPL-3.0": ["the GNU General Public License, version 3"],
    "LGPL-2.1": ["the GNU Lesser General Public License, version 2.1"],
    "LGPL-3.0": ["the GNU Lesser General Public License, version 3"],
    "AGPL-3.0": ["the GNU Affero General Public License, version 3"],
    "CC0-1.0": ["CC0 1.0", "CC0 1.0 Universal"],
}

# Creative Commons licence elements, and the combinations and versions in use.
_CC_ELEMENTS = {
    "BY": "Attribution",
    "NC": "NonCommercial",
    "ND": "NoDerivatives",
    "SA": "ShareAlike",
}
_CC_COMBINATIONS = ("BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND")
_CC_VERSIONS = {"3.0": "Unported", "4.0": "International"}

# Phrases that precede the licence name in a one-line notice.
_NOTICE_PREFIXES = (
    "Licensed under",
    "Released under",
    "Distributed under",
    "Available under",
    "This work is licensed under",
)

# Standard notices, and distinctive paragraphs that identify full licence texts.
_NOTICE_TEMPLATES = [
    LicenceTemplate("all-rights-reserved", "All rights reserved."),
    LicenceTemplate(
        "Apache-2.0",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in'
        " compliance with the License. You may obtain a copy of the License at",
    ),
    LicenceTemplate(
        "BSD",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided"
        " that the following conditions are met:",
    ),
    LicenceTemplate(
        "ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is"
        " hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ),
    LicenceTemplate(
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated"
        ' documentation files (the "Software"), to deal in the Software without restriction, including without'
        " limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of"
        " the Software, and to permit persons to whom the Software is furnished to do so, subject to the following"
        " conditions:",
    ),
    LicenceTemplate(
        "MPL-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL"
        " was not distributed with this file, You can obtain one at",
    ),
    LicenceTemplate(
        "Unlicense",
        "This is free and unencumbered software released into the public domain.",
    ),
    *(
        LicenceTemplate(
            licence,
            "This program is free software: you can redistribute it and/or modify it under the terms of the GNU"
            f" {name} Public License as published by the Free Software Foundation, either version {version} of the"
            " License, or (at your option) any later version.",
        )
        for licence, name, version in (
            ("GPL-2.0", "General", "2"),
            ("GPL-3.0", "General", "3"),
            ("LGPL-2.1", "Lesser General", "2.1"),
            ("LGPL-3.0", "Lesser General", "3"),
            ("AGPL-3.0", "Affero General", "3"),
        )
    ),
]


def standard_templates() -> list[LicenceTemplate]:
    """Return one-line notices, SPDX tags and standard paragraphs for common software and content licences."""
    names = dict(_LICENCE_NAMES)
    for combination in _CC_COMBINATIONS:
        elements = "-".join(_CC_ELEMENTS[element] for element in combination.split("-"))
        for version, scope in _CC_VERSIONS.items():
            full_name = f"a Creative Commons {elements} {version} {scope} License"
            names[f"CC-{combination}-{version}"] = [
                f"CC {combination} {version}",
                full_name,
            ]
    short_notices = [
        LicenceTemplate(licence, f"{prefix} {name}.")
        for licence in names
        for name in names[licence]
        for prefix in _NOTICE_PREFIXES
    ]
    return [
        *short_notices,
        *(
            LicenceTemplate(licence, f"SPDX-License-Identifier: {licence}")
            for licence in names
        ),
        *_NOTICE_TEMPLATES,
    ]


def read_templates(directory: str | Path) -> list[LicenceTemplate]:
    """Load full licence texts from `<licence>.txt` files in a local directory (the SPDX licence list layout)."""
    return [
        LicenceTemplate(file.stem, file.read_text(encoding="utf-8"))
        for file in sorted(Path(directory).glob("*.txt"))
    ]
