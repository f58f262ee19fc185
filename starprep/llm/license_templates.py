"""Notice templates for common licenses, with their SPDX identifiers."""

from __future__ import annotations

from typing import NamedTuple

# Ordered from least to most restrictive.
CATEGORIES = ("public_domain", "permissive", "copyleft", "restricted", "reserved")


class Template(NamedTuple):
    """A license notice template. A license may have several."""

    license: str
    category: str
    text: str


_LICENSE_TEXTS = {
    ("CC0-1.0", "public_domain"): ["CC0 1.0 Universal", "Creative Commons CC0"],
    ("Unlicense", "public_domain"): [
        "This is free and unencumbered software released into the public domain."
    ],
    ("MIT", "permissive"): [
        "the MIT License",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        'software and associated documentation files (the "Software"), to deal in the Software '
        "without restriction, including without limitation the rights to use, copy, modify, merge, "
        "publish, distribute, sublicense, and/or sell copies of the Software",
    ],
    ("Apache-2.0", "permissive"): ["Apache License, Version 2.0", "Apache License 2.0"],
    ("ISC", "permissive"): [
        "the ISC License",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted, provided that the above copyright notice and this "
        "permission notice appear in all copies.",
    ],
    ("BSD-2-Clause", "permissive"): [
        "BSD 2-Clause",
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met",
    ],
    ("BSD-3-Clause", "permissive"): [
        "BSD 3-Clause",
        "nor the names of its contributors may be used to endorse or promote products derived "
        "from this software without specific prior written permission.",
    ],
    ("MPL-2.0", "copyleft"): [
        "Mozilla Public License Version 2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ],
}

_GNU_LICENSES = {
    "GPL-2.0": ("General", "2"),
    "GPL-3.0": ("General", "3"),
    "LGPL-2.1": ("Lesser General", "2.1"),
    "LGPL-3.0": ("Lesser General", "3"),
    "AGPL-3.0": ("Affero General", "3"),
}
_LICENSE_TEXTS |= {
    (spdx_id, "copyleft"): [
        f"GNU {variant} Public License, version {version}",
        f"GNU {variant} Public License as published by the Free Software Foundation, either "
        f"version {version} of the License",
    ]
    for spdx_id, (variant, version) in _GNU_LICENSES.items()
}

_CREATIVE_COMMONS = {
    "BY": ("permissive", "Attribution"),
    "BY-SA": ("copyleft", "Attribution-ShareAlike"),
    "BY-ND": ("restricted", "Attribution-NoDerivatives"),
    "BY-NC": ("restricted", "Attribution-NonCommercial"),
    "BY-NC-SA": ("restricted", "Attribution-NonCommercial-ShareAlike"),
    "BY-NC-ND": ("restricted", "Attribution-NonCommercial-NoDerivatives"),
}
_LICENSE_TEXTS |= {
    (f"CC-{terms}-{version}", category): [
        f"CC {terms} {version}",
        f"Commons {full_name} {version}",
    ]
    for terms, (category, full_name) in _CREATIVE_COMMONS.items()
    for version in ("2.0", "3.0", "4.0")
}

TEMPLATES = (
    *(
        Template(spdx_id, category, text)
        for (spdx_id, category), texts in _LICENSE_TEXTS.items()
        for text in (*texts, f"License-Identifier: {spdx_id}")
    ),
    *(
        Template("All-Rights-Reserved", "reserved", text)
        for text in (
            "All rights reserved",
            "Tous droits réservés",
            "Alle Rechte vorbehalten",
            "Todos los derechos reservados",
        )
    ),
)
