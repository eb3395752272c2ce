"""Templates for common license notices."""

from dataclasses import dataclass


@dataclass(frozen=True)
class LicenseTemplate:
    """One variant of a license notice. Phrases in ``[brackets]`` must match word for word.

    A template with no ``license`` describes a passage that mentions licenses without granting them,
    and only suppresses those matches. If ``yields`` is set, a match is ignored when another notice
    closely follows it.
    """

    license: str | None
    text: str
    yields: bool = False


def _gnu_notice_texts(title: str, version: str) -> list[str]:
    name = f"GNU {title} Public License"
    prefix = f"[{name}] as published by the Free Software"
    return [
        f"[{name}, version {version}]",
        f"[{name} v{version}]",
        f"{prefix} [Foundation; either version {version}]",
        f"{prefix} [Foundation; version {version}]",
    ]


def _creative_commons_notice_texts(code: str, *titles: str) -> dict[str, list[str]]:
    return {
        f"CC-{code}-{version}": [
            f"[CC {code} {version}]",
            f"[creativecommons.org/licenses/{code}/{version}]",
            *(f"[Creative Commons {title} {version}]" for title in titles),
        ]
        for version in ("2.0", "2.5", "3.0", "4.0")
    }


# Official license names and standard notices, keyed by SPDX identifier.
_BSD_CLAUSES = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted"
    " provided that the following conditions are met: Redistributions of source code must retain"
    " the above copyright notice, this list of conditions and the following disclaimer."
    " [Redistributions in binary form] must reproduce the above copyright notice, this list of"
    " conditions and the following disclaimer in the documentation and/or other materials provided"
    " with the distribution."
)
_NOTICE_TEXTS = {
    "Apache-2.0": [
        "[Apache License, Version 2.0]",
        "[Apache License 2.0]",
        "[Apache 2.0 License]",
        "[apache.org/licenses/LICENSE-2.0]",
    ],
    "MIT": [
        "[The MIT License]",
        "[under MIT License]",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this"
        ' software and associated documentation files (the "Software"), to deal in the Software'
        " [without restriction], including without limitation the rights to use, copy, modify,"
        " merge, publish, distribute, sublicense, and/or sell copies of the Software",
    ],
    "ISC": [
        "[The ISC License]",
        "Permission to use, copy, modify, and/or distribute this software for any purpose [with or"
        " without fee] is hereby granted, provided that the above copyright notice and this"
        " permission notice appear in all copies.",
    ],
    "BSD-2-Clause": ["[BSD 2-Clause License]", _BSD_CLAUSES],
    "BSD-3-Clause": [
        "[BSD 3-Clause License]",
        f"{_BSD_CLAUSES} Neither the name of the copyright holder nor the names of its contributors"
        " may be used [to endorse or promote products] derived from this software without specific"
        " prior written permission.",
        f"{_BSD_CLAUSES} The name of the author may not be used [to endorse or promote products]",
    ],
    "BSD-4-Clause": [
        f"{_BSD_CLAUSES} [All advertising materials] mentioning features or use of this software"
        " must display the following acknowledgement: This product includes software developed by",
    ],
    "GPL-1.0": _gnu_notice_texts("General", "1"),
    "GPL-2.0": _gnu_notice_texts("General", "2"),
    "GPL-3.0": _gnu_notice_texts("General", "3"),
    "LGPL-2.0": _gnu_notice_texts("Library General", "2")
    + _gnu_notice_texts("Lesser General", "2"),
    "LGPL-2.1": _gnu_notice_texts("Lesser General", "2.1"),
    "LGPL-3.0": _gnu_notice_texts("Lesser General", "3"),
    "AGPL-3.0": _gnu_notice_texts("Affero General", "3"),
    "GFDL-1.1": ["[GNU Free Documentation License, Version 1.1]"],
    "GFDL-1.2": ["[GNU Free Documentation License, Version 1.2]"],
    "GFDL-1.3": ["[GNU Free Documentation License, Version 1.3]"],
    "MPL-1.1": ["[Mozilla Public License Version 1.1]"],
    "MPL-2.0": [
        "[Mozilla Public License, Version 2.0]",
        "[Mozilla Public License, v. 2.0]",
    ],
    "Artistic-1.0": [
        "The intent of this document is to state the conditions under which a Package may be"
        " copied, such that the Copyright Holder maintains some semblance of [artistic control]",
    ],
    "Artistic-2.0": ["[Artistic License 2.0]"],
    **_creative_commons_notice_texts("BY", "Attribution"),
    **_creative_commons_notice_texts(
        "BY-SA", "Attribution-ShareAlike", "Attribution-Share Alike"
    ),
    **_creative_commons_notice_texts(
        "BY-ND", "Attribution-NoDerivatives", "Attribution-NoDerivs"
    ),
    **_creative_commons_notice_texts("BY-NC", "Attribution-NonCommercial"),
    **_creative_commons_notice_texts(
        "BY-NC-SA", "Attribution-NonCommercial-ShareAlike"
    ),
    **_creative_commons_notice_texts(
        "BY-NC-ND",
        "Attribution-NonCommercial-NoDerivatives",
        "Attribution-NonCommercial-NoDerivs",
    ),
    "CC0-1.0": ["[CC0 1.0 Universal]", "[creativecommons.org/publicdomain/zero/1.0]"],
    "Unlicense": [
        "This is [free and unencumbered software] released into the public domain."
    ],
}

# License passages that only mention another license or contain placeholder boilerplate.
_NON_GRANTING_MENTIONS = (
    '["Secondary License" means] either the GNU General Public License, Version 2.0, the GNU Lesser'
    " General Public License, Version 2.1, the GNU Affero General Public License, Version 3.0, or"
    " any later versions of those licenses.",
    "so that they [refer to the ordinary] GNU General Public License, version 2, instead of to this"
    " License.",
    '["CC-BY-SA" means the] Creative Commons Attribution-Share Alike 3.0 license published by',
    "[Portions created by ____ are Copyright (C) ____. All Rights Reserved.]",
)

LICENSE_TEMPLATES = (
    *(
        LicenseTemplate(spdx_id, text)
        for spdx_id, texts in _NOTICE_TEXTS.items()
        for text in (*texts, f"[SPDX-License-Identifier: {spdx_id}]")
    ),
    LicenseTemplate(
        "LicenseRef-All-Rights-Reserved", "[All rights reserved.]", yields=True
    ),
    *(LicenseTemplate(None, text) for text in _NON_GRANTING_MENTIONS),
)
