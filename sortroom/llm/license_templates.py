"""Text templates for detecting common public licenses."""

from __future__ import annotations

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """One text variant of a license notice.

    A match must include every word of ``key_words``, such as the license's name and version. The
    scan searches for the first keyword, so it should be rare in other texts and must occur exactly
    once in ``text``. Long templates need no keywords and are matched on coverage alone.

    On each side of the word the scan finds, a notice may be up to 50% longer than the template, or
    contain ``slack`` inserted words, whichever is greater.
    """

    license: str
    text: str
    key_words: str = ""
    slack: int = 8


# The operative passages of public license texts, as officially published.
_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this
software and associated documentation files (the "Software"), to deal in the Software without
restriction, including without limitation the rights to use, copy, modify, merge, publish,
distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
Software is furnished to do so, subject to the following conditions: The above copyright notice and
this permission notice shall be included in all copies or substantial portions of the Software."""
_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or
without fee is hereby granted, provided that the above copyright notice and this permission notice
appear in all copies."""
_BSD = """Redistribution and use in source and binary forms, with or without modification, are
permitted provided that the following conditions are met: Redistributions of source code must retain
the above copyright notice, this list of conditions and the following disclaimer. Redistributions in
binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution."""
_BSD_THIRD_CLAUSE = """Neither the name of the copyright holder nor the names of its contributors
may be used to endorse or promote products derived from this software without specific prior written
permission."""
_APACHE = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this
file except in compliance with the License."""
_MOZILLA = "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."
_UNLICENSE = (
    """This is free and unencumbered software released into the public domain."""
)
_ZLIB = """Permission is granted to anyone to use this software for any purpose, including
commercial applications, and to alter it and redistribute it freely, subject to the following
restrictions: The origin of this software must not be misrepresented; you must not claim that you
wrote the original software."""
_BOOST = "Distributed under the Boost Software License, Version 1.0."
_ECLIPSE = """This program and the accompanying materials are made available under the terms of the
Eclipse Public License 2.0"""
_CC0 = "has waived all copyright and related or neighboring rights to this work"
_GNU = """is free software: you can redistribute it and/or modify it under the terms of the GNU
{kind} General Public License as published by the Free Software Foundation, either version {version}
of the License"""

# Each GNU license's SPDX identifier, the word before "General" in its title, and its version.
_GNU_LICENSES = (
    ("GPL-2.0", "", "2"),
    ("GPL-3.0", "", "3"),
    ("LGPL-2.1", "Lesser", "2.1"),
    ("LGPL-3.0", "Lesser", "3"),
    ("AGPL-3.0", "Affero", "3"),
)
# Abbreviated and full names of the Creative Commons licenses.
_CREATIVE_COMMONS = (
    ("BY", "Attribution"),
    ("BY-SA", "Attribution-ShareAlike"),
    ("BY-ND", "Attribution-NoDerivatives"),
    ("BY-NC", "Attribution-NonCommercial"),
    ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
    ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
)


def _gnu_templates() -> list[LicenseTemplate]:
    variants = (
        _GNU,
        "licensed under the GNU {kind} General Public License, version {version}",
    )
    return [
        LicenseTemplate(
            name, variant.format(kind=kind, version=version), f"GNU {kind} {version}"
        )
        for name, kind, version in _GNU_LICENSES
        for variant in variants
    ]


def _creative_commons_templates() -> list[LicenseTemplate]:
    return [
        LicenseTemplate(f"CC-{short_name}-{version}", f"licensed under {title}", title)
        for short_name, full_name in _CREATIVE_COMMONS
        for version in ("3.0", "4.0")
        for title in (
            f"CC {short_name} {version}",
            f"Creative Commons {full_name} {version}",
        )
    ]


def _identifier_templates(names: set[str]) -> list[LicenseTemplate]:
    tags = {name: f"SPDX-License-Identifier: {name}" for name in sorted(names)}
    # SPDX tags get no slack: a license name several words later is not the tag's value.
    return [LicenseTemplate(name, tag, tag, slack=0) for name, tag in tags.items()]


_NOTICES = (
    LicenseTemplate("MIT", _MIT),
    LicenseTemplate("MIT", "Released under the MIT License", "MIT under license"),
    LicenseTemplate("ISC", _ISC),
    LicenseTemplate("BSD-2-Clause", _BSD),
    LicenseTemplate("BSD-3-Clause", f"{_BSD} {_BSD_THIRD_CLAUSE}"),
    LicenseTemplate("Apache-2.0", _APACHE, "Apache 2.0"),
    LicenseTemplate(
        "Apache-2.0", "Licensed under the Apache License, Version 2.0", "Apache 2.0"
    ),
    LicenseTemplate("MPL-2.0", _MOZILLA, "Mozilla 2.0"),
    LicenseTemplate("Unlicense", _UNLICENSE, "unencumbered domain"),
    LicenseTemplate("Zlib", _ZLIB),
    LicenseTemplate("BSL-1.0", _BOOST, "Boost license 1.0"),
    LicenseTemplate("EPL-2.0", _ECLIPSE, "Eclipse license 2.0"),
    LicenseTemplate("CC0-1.0", _CC0, "waived copyright neighboring"),
    *_gnu_templates(),
    *_creative_commons_templates(),
)
TEMPLATES = (
    *_NOTICES,
    *_identifier_templates({notice.license for notice in _NOTICES}),
    # Use less slack, since these three common words can co-occur by chance in a longer sentence.
    LicenseTemplate(
        "All-Rights-Reserved", "All rights reserved", "reserved rights all", slack=4
    ),
)
