"""Text templates for detecting common licenses, keyed by SPDX identifier."""

# An "all rights reserved" notice. It often appears alongside a license, which takes precedence.
ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"

# Templates for notices that refer to a license by name.
_NOTICE_TEMPLATES = (
    "{}",
    "Licensed under {}",
    "Released under the {}",
    "Distributed under the terms of the {}",
    "This work is licensed under the {}",
)

# Common names of licenses outside the GNU and Creative Commons families.
_LICENSE_NAMES = {
    "Apache-2.0": ["Apache License, Version 2.0", "Apache 2.0 License"],
    "BSD-2-Clause": ["BSD 2-Clause License", "Simplified BSD License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "New BSD License"],
    "BSL-1.0": ["Boost Software License, Version 1.0"],
    "CC0-1.0": ["CC0 1.0 Universal Public Domain Dedication", "CC0 1.0"],
    "EPL-2.0": ["Eclipse Public License 2.0"],
    "ISC": ["ISC License"],
    "MIT": ["MIT License"],
    "MPL-2.0": ["Mozilla Public License, Version 2.0"],
    "Unlicense": ["Unlicense"],
}

# The GNU licenses: abbreviation, full name and versions.
_GNU_LICENSES = (
    ("GPL", "GNU General Public License", ("2.0", "3.0")),
    ("LGPL", "GNU Lesser General Public License", ("2.1", "3.0")),
    ("AGPL", "GNU Affero General Public License", ("3.0",)),
)
_GNU_HEADER = (
    "This program is free software: you can redistribute it and/or modify it under the terms of "
    "the {} as published by the Free Software Foundation, either version {} of the License, or "
    "(at your option) any later version."
)

# The Creative Commons conditions and their combinations.
_CC_CONDITIONS = {
    "BY": "Attribution",
    "NC": "NonCommercial",
    "ND": "NoDerivatives",
    "SA": "ShareAlike",
}
_CC_VARIANTS = ("BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND")

# Grant clauses and standard headers from the published license texts.
_BSD_GRANT = (
    "Redistribution and use in source and binary forms, with or without modification, are "
    "permitted provided that the following conditions are met: Redistributions of source code "
    "must retain the above copyright notice, this list of conditions and the following "
    "disclaimer. Redistributions in binary form must reproduce the above copyright notice, this "
    "list of conditions and the following disclaimer in the documentation and/or other materials "
    "provided with the distribution."
)
_LICENSE_TEXTS = {
    ALL_RIGHTS_RESERVED: [
        "All rights reserved.",
        "Copyright (c). All rights reserved.",
    ],
    "Apache-2.0": [
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file '
        "except in compliance with the License. You may obtain a copy of the License at"
    ],
    "BSD-2-Clause": [_BSD_GRANT],
    "BSD-3-Clause": [
        f"{_BSD_GRANT} Neither the name of the copyright holder nor the names of its contributors "
        "may be used to endorse or promote products derived from this software without specific "
        "prior written permission."
    ],
    "ISC": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted, provided that the above copyright notice and this "
        "permission notice appear in all copies."
    ],
    "MIT": [
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        'software and associated documentation files (the "Software"), to deal in the Software '
        "without restriction, including without limitation the rights to use, copy, modify, merge, "
        "publish, distribute, sublicense, and/or sell copies of the Software, and to permit "
        "persons to whom the Software is furnished to do so, subject to the following conditions: "
        "The above copyright notice and this permission notice shall be included in all copies or "
        "substantial portions of the Software."
    ],
    "MPL-2.0": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a "
        "copy of the MPL was not distributed with this file, You can obtain one at"
    ],
    "Unlicense": [
        "This is free and unencumbered software released into the public domain."
    ],
}


def built_in_templates() -> list[tuple[str, str]]:
    """Return the built-in (SPDX identifier, template text) pairs."""
    names = dict(_LICENSE_NAMES)
    texts = dict(_LICENSE_TEXTS)
    for abbreviation, name, versions in _GNU_LICENSES:
        for version in versions:
            names[f"{abbreviation}-{version}"] = [
                f"{name} {version}",
                f"{abbreviation} {version}",
            ]
            texts[f"{abbreviation}-{version}"] = [_GNU_HEADER.format(name, version)]
    for variant in _CC_VARIANTS:
        conditions = "-".join(_CC_CONDITIONS[code] for code in variant.split("-"))
        names[f"CC-{variant}-4.0"] = [
            f"CC {variant} 4.0",
            f"Creative Commons {conditions} 4.0 International License",
        ]
    return [
        *((key, f"SPDX-License-Identifier: {key}") for key in names),
        *(
            (key, template.format(name))
            for key in names
            for name in names[key]
            for template in _NOTICE_TEMPLATES
        ),
        *((key, text) for key in texts for text in texts[key]),
    ]
