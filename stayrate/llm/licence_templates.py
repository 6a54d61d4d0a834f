"""Text templates for detecting licence statements in documents."""

# Common names for each licence family.
LICENCE_NAMES = {
    "MIT": ["the MIT License", "the Expat License"],
    "Apache": [
        "the Apache License, Version 2.0",
        "the Apache 2.0 License",
        "the Apache License",
    ],
    "BSD": ["the BSD License", "the BSD 3-Clause License", "the BSD 2-Clause License"],
    "GPL": [
        "the GNU General Public License",
        "the GNU General Public License, version 2",
        "the GNU General Public License, version 3",
        "the GNU GPL",
    ],
    "LGPL": ["the GNU Lesser General Public License", "the GNU LGPL"],
    "AGPL": ["the GNU Affero General Public License", "the GNU AGPL"],
    "MPL": ["the Mozilla Public License", "the Mozilla Public License, v. 2.0"],
    "CC-BY": [
        "CC BY 4.0",
        "CC BY 3.0",
        "a Creative Commons Attribution 4.0 International License",
    ],
    "CC-BY-SA": ["CC BY-SA 4.0", "CC BY-SA", "Creative Commons Attribution-ShareAlike"],
    "CC-BY-NC": [
        "CC BY-NC 4.0",
        "CC BY-NC",
        "Creative Commons Attribution-NonCommercial",
    ],
    "CC-BY-ND": [
        "CC BY-ND 4.0",
        "CC BY-ND",
        "Creative Commons Attribution-NoDerivatives",
    ],
    "Public-Domain": ["CC0 1.0", "the Unlicense"],
}

# Licence grant sentences, with a placeholder for the licence name.
GRANT_TEMPLATES = [
    "Licensed under {}.",
    "Released under {}.",
    "This work is licensed under {}.",
    "Available under {}.",
    "Distributed under the terms of {}.",
]

# Standard notices and SPDX tags.
NOTICES = {
    "MIT": [
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        "software and associated documentation files, to deal in the Software without restriction",
        "SPDX-License-Identifier: MIT",
    ],
    "Apache": [
        "Licensed under the Apache License, Version 2.0 (the License); you may not use this file "
        "except in compliance with the License.",
        "SPDX-License-Identifier: Apache-2.0",
    ],
    "BSD": [
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met",
        "SPDX-License-Identifier: BSD",
    ],
    "GPL": [
        "This program is free software: you can redistribute it and/or modify it under the terms "
        "of the GNU General Public License as published by the Free Software Foundation",
        "SPDX-License-Identifier: GPL",
    ],
    "LGPL": [
        "This library is free software; you can redistribute it and/or modify it under the terms "
        "of the GNU Lesser General Public License as published by the Free Software Foundation",
        "SPDX-License-Identifier: LGPL",
    ],
    "AGPL": [
        "This program is free software: you can redistribute it and/or modify it under the terms "
        "of the GNU Affero General Public License as published by the Free Software Foundation",
        "SPDX-License-Identifier: AGPL",
    ],
    "MPL": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "SPDX-License-Identifier: MPL",
    ],
    "Public-Domain": [
        "This is free and unencumbered software released into the public domain.",
        "This work is dedicated to the public domain.",
    ],
    "Proprietary": [
        "All rights reserved.",
        "No part of this publication may be reproduced without the prior written permission",
        "Unauthorized copying is strictly prohibited. Proprietary and confidential.",
    ],
}

# Hard negatives: fictitious licence names and ordinary sentences that resemble a licence notice.
UNKNOWN_NAMES = [
    "the Harbour License",
    "a site license",
    "the General Trading License, version 2",
]
HARD_NEGATIVES = [
    "The driving license expired last year.",
    "The prisoner was released under supervision.",
    "This work is available to the general public.",
    "All seats are reserved.",
    "Human rights apply to all.",
    "They studied at MIT.",
    "The Apache server runs version 2.0 of the program.",
    "A gnu is an antelope.",
    "Permission was granted by the council.",
]


def templates() -> dict[str, list[str]]:
    """Map each licence family to its notices and the grant sentences for each of its names."""
    return {
        family: NOTICES.get(family, []) + _format_grants(LICENCE_NAMES.get(family, []))
        for family in LICENCE_NAMES | NOTICES
    }


def negative_examples() -> list[str]:
    """Return texts that must not match any licence family."""
    return HARD_NEGATIVES + _format_grants(UNKNOWN_NAMES)


def _format_grants(names: list[str]) -> list[str]:
    return [template.format(name) for name in names for template in GRANT_TEMPLATES]
