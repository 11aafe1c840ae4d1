"""Licence names and notice templates for licence detection."""

# Creative Commons licence conditions and commonly used versions.
CC_CONDITIONS = {
    "BY": "Attribution",
    "NC": "NonCommercial",
    "ND": "NoDerivatives",
    "SA": "ShareAlike",
}
CC_VERSIONS = ["2.0", "3.0", "4.0"]


def _creative_commons_names(*codes: str) -> list[str]:
    titles = (
        "-".join(CC_CONDITIONS[part] for part in code.split("-")) for code in codes
    )
    names = [
        *(f"CC {code}" for code in codes),
        *(f"Creative Commons {title}" for title in titles),
    ]
    return [
        f"{name} {suffix}" for name in names for suffix in [*CC_VERSIONS, "License"]
    ]


# Aliases for each licence family: full titles, common abbreviations and SPDX identifiers.
LICENCE_NAMES = {
    "AGPL": ["GNU Affero General Public License", "GNU AGPL", "AGPLv3", "AGPL-3.0"],
    "Apache": [
        "Apache License, Version 2.0",
        "Apache License",
        "Apache Software License",
        "Apache-2.0",
    ],
    "BSD": ["BSD License", "BSD 3-Clause License", "BSD-2-Clause", "BSD-style license"],
    "CC-BY": _creative_commons_names("BY"),
    "CC-BY-NC": _creative_commons_names("BY-NC", "BY-NC-SA", "BY-NC-ND"),
    "CC-BY-ND": _creative_commons_names("BY-ND"),
    "CC-BY-SA": _creative_commons_names("BY-SA"),
    "GPL": [
        "GNU General Public License, version 3",
        "GNU General Public License",
        "GNU GPL",
        "GPLv3",
        "GPL-2.0",
    ],
    "LGPL": [
        "GNU Lesser General Public License",
        "GNU Library General Public License",
        "GNU LGPL",
        "LGPL-2.1",
    ],
    "MIT": ["MIT License", "MIT", "Expat License"],
    "MPL": ["Mozilla Public License, v. 2.0", "Mozilla Public License", "MPL-2.0"],
    "proprietary": ["proprietary license"],
    "public-domain": ["CC0 1.0 Universal", "CC0", "Creative Commons Zero", "Unlicense"],
}

# Notice templates with a placeholder for any of the licence names above.
PHRASES = [
    "Licensed under the {}",
    "Licensed under {}",
    "Released under the {}",
    "Distributed under the {}",
    "Published under a {}",
    "Text is available under the {}",
    "This work is licensed under a {}",
    "under the terms of the {}",
    "Use of this source code is governed by a {}",
    "License: {}",
    "SPDX-License-Identifier: {}",
]

# Boilerplate clauses that identify a licence family without naming it.
CLAUSES = {
    "Apache": [
        "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"
    ],
    "BSD": [
        "Redistribution and use in source and binary forms, with or without modification",
        "Redistributions of source code must retain the above copyright notice",
    ],
    "MIT": [
        "Permission is hereby granted, free of charge, to any person obtaining a copy",
        "The above copyright notice and this permission notice shall be included in all copies",
    ],
    "proprietary": [
        "All rights reserved",
        "No part of this publication may be reproduced without prior written permission",
        "Unauthorized copying of this file is strictly prohibited",
        "Alle Rechte vorbehalten",
        "Tous droits réservés",
        "Todos los derechos reservados",
    ],
    "public-domain": [
        "This is free and unencumbered software released into the public domain",
        "This work is dedicated to the public domain",
        "This work is in the public domain",
    ],
}

# Sentences that share vocabulary with the notices but do not declare any of these licences.
HARD_NEGATIVES = [
    "You need a license to drive a bus",
    "The restaurant is licensed to sell wine",
    "Licensed under the Food Safety Act",
    "The prisoner was released under the terms of the treaty",
    "Grain was distributed under the supervision of the army",
    "The museum is open to the general public",
    "They studied physics at MIT",
    "The site runs on an Apache server under BSD",
    "Mozilla released version 2.0 of the browser",
    "The gnu is a large antelope",
    "All seats are reserved",
    "All human rights are universal",
    "Alle Rechte und Pflichten gehen mit dem Kauf über",
    "This work is creative and free of charge",
    "The domain is in public use",
    "Permission is granted to any person with a ticket",
]


def notice_templates() -> dict[str, list[str]]:
    """Return all known notice texts, keyed by licence family."""
    return {
        family: [phrase.format(name) for name in names for phrase in PHRASES]
        + CLAUSES.get(family, [])
        for family, names in LICENCE_NAMES.items()
    }
