"""Default templates for the license scanner."""

from collections.abc import Iterator
from itertools import chain, product, starmap
from typing import NamedTuple

# License categories, ordered from least to most restrictive.
TERMS = ("public-domain", "permissive", "copyleft", "restricted", "reserved")


class LicenseTemplate(NamedTuple):
    """One text variant of a license.

    `key_words` holds semicolon-separated key phrases that distinguish it from similar templates.
    Each must match word for word, without gaps. `is_sequel` marks a continuation, such as
    "or the MIT License", which only matches directly after another license grant.
    """

    license: str
    terms: str
    key_words: str
    text: str
    is_sequel: bool = False


# Licenses without a version in their name: SPDX identifier, terms and common names.
_NAMES = [
    ("MIT", "permissive", ["the MIT License", "MIT License"]),
    ("MIT-0", "permissive", ["the MIT No Attribution License", "MIT-0"]),
    ("ISC", "permissive", ["the ISC License"]),
    *(
        (
            f"BSD-{n}-Clause",
            "permissive",
            [f"the BSD {n}-Clause License", f"the {n}-Clause BSD"],
        )
        for n in (2, 3, 4)
    ),
    ("Unlicense", "public-domain", ["the Unlicense"]),
    ("CC0-1.0", "public-domain", ["CC0 1.0", "CC0", "the CC0 1.0", "the CC0 License"]),
]

# Versioned licenses: abbreviation, version, terms, full name and the title text after the version.
_VERSIONS = [
    ("Apache", "2.0", "permissive", "Apache License", "January 2004"),
    ("MPL", "2.0", "copyleft", "Mozilla Public License", "1. Definitions"),
    ("GPL", "2", "copyleft", "GNU General Public License", "June 1991"),
    ("GPL", "3", "copyleft", "GNU General Public License", "29 June 2007"),
    ("LGPL", "2", "copyleft", "GNU Library General Public License", "June 1991"),
    ("LGPL", "2.1", "copyleft", "GNU Lesser General Public License", "February 1999"),
    ("LGPL", "3", "copyleft", "GNU Lesser General Public License", "29 June 2007"),
    ("AGPL", "3", "copyleft", "GNU Affero General Public License", "19 November 2007"),
]

# Prefixes that distinguish a license grant from a simple mention.
_GRANT_PREFIXES = (
    "Licensed under",
    "Released under",
    "under",
    "under the terms of",
    "under either",
)

# Creative Commons licenses: abbreviation, terms and full condition names.
_CREATIVE_COMMONS = [
    ("BY", "permissive", "Attribution"),
    ("BY-SA", "copyleft", "Attribution-ShareAlike"),
    ("BY-ND", "restricted", "Attribution-NoDerivatives"),
    ("BY-NC", "restricted", "Attribution-NonCommercial"),
    ("BY-NC-SA", "restricted", "Attribution-NonCommercial-ShareAlike"),
    ("BY-NC-ND", "restricted", "Attribution-NonCommercial-NoDerivatives"),
]

# License grant clauses and the standard file header notices published by the license stewards.
_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this
software and associated documentation files (the "Software"), to deal in the Software without
restriction, including without limitation the rights to use, copy, modify, merge, publish,
distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
Software is furnished to do so, subject to the following conditions: The above copyright notice and
this permission notice shall be included in all copies or substantial portions of the Software."""

_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or
without fee is hereby granted, provided that the above copyright notice and this permission notice
appear in all copies."""

_BSD_2 = """Redistribution and use in source and binary forms, with or without modification, are
permitted provided that the following conditions are met: Redistributions of source code must retain
the above copyright notice, this list of conditions and the following disclaimer. Redistributions in
binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution."""

_ADVERTISING_CLAUSE = """All advertising materials mentioning features or use of this software must display
the following acknowledgement: This product includes software developed by"""

_ENDORSEMENT_CLAUSE = """Neither the name of the copyright holder nor the names of its contributors may be
used to endorse or promote products derived from this software without specific prior written
permission."""

_APACHE = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this
file except in compliance with the License. You may obtain a copy of the License at"""

_MOZILLA = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.
If a copy of the MPL was not distributed with this file, You can obtain one at"""

_GNU = """is free software: you can redistribute it and/or modify it under the terms of the {} as
published by the Free Software {} of the License"""

_CC0 = """To the greatest extent permitted by, but not in contravention of, applicable law, Affirmer
hereby overtly, fully, permanently, irrevocably and unconditionally waives, abandons, and surrenders
all of Affirmer's Copyright and Related Rights"""

_UNLICENSE = """This is free and unencumbered software released into the public domain. Anyone is
free to copy, modify, publish, use, compile, sell, or distribute this software, either in source
code form or as a compiled binary, for any purpose, commercial or non-commercial, and by any
means."""

_PASSAGES = [
    ("MIT", "permissive", "", _MIT),
    ("ISC", "permissive", "", _ISC),
    ("BSD-2-Clause", "permissive", "", _BSD_2),
    (
        "BSD-3-Clause",
        "permissive",
        "promote products derived",
        f"{_BSD_2} {_ENDORSEMENT_CLAUSE}",
    ),
    (
        "BSD-4-Clause",
        "permissive",
        "All advertising",
        f"{_BSD_2} {_ADVERTISING_CLAUSE} {_ENDORSEMENT_CLAUSE}",
    ),
    ("Apache-2.0", "permissive", "Apache License, Version 2.0", _APACHE),
    ("MPL-2.0", "copyleft", "Mozilla Public License, v. 2.0", _MOZILLA),
    ("Unlicense", "public-domain", "", _UNLICENSE),
    ("CC0-1.0", "public-domain", "Affirmer", _CC0),
    ("MIT", "permissive", "Licensed under MIT", "Licensed under MIT"),
    ("All-Rights-Reserved", "reserved", "All rights reserved", "All rights reserved."),
]

_Rows = Iterator[tuple]


def _grant_templates(identifier: str, terms: str, names: list[str]) -> _Rows:
    """Yield one-line grants. These are mostly the license name, so they must match in full."""
    lines = [f"{prefix} {name}" for name in names for prefix in _GRANT_PREFIXES]
    for line in [*lines, f"SPDX-License-Identifier: {identifier}"]:
        yield identifier, terms, line, line
    for line in map(
        " ".join, product(("or", "and"), dict.fromkeys([*names, identifier]))
    ):
        yield identifier, terms, line, line, True


def _versioned_templates(
    short: str, version: str, terms: str, name: str, after_title: str
) -> _Rows:
    identifier = f"{short}-{float(version)}"
    title = f"{name} Version {version}, {after_title}"
    yield identifier, terms, title, title
    titles = [f"the {name}"]
    if name.startswith("GNU"):
        titles.append(f"the GNU {short}")
        for clause in (
            f"Foundation, either version {version}",
            f"Foundation, version {version}",
        ):
            yield identifier, terms, f"{name}; {clause}", _GNU.format(name, clause)
    names = product(titles, (", version ", " v", " v. ", " "))
    names = chain(names, product((short, f"the {short}"), (" ", "v", " v")))
    yield from _grant_templates(
        identifier, terms, [base + sep + version for base, sep in names]
    )


def _creative_commons_templates(short: str, terms: str, spelled: str) -> _Rows:
    title = f"Creative Commons {spelled} 4.0 International Public License"
    yield f"CC-{short}-4.0", terms, title, title
    v3_conditions = spelled.replace("NoDerivatives", "NoDerivs")
    title = f"Creative Commons Legal Code {v3_conditions} 3.0"
    yield f"CC-{short}-3.0", terms, title, title
    for version, conditions in ("4.0", spelled), ("3.0", v3_conditions):
        bases = f"CC {short}", *(
            f"Creative Commons {conditions}{suffix}" for suffix in ("", " License")
        )
        names = [
            f"{article}{base} {version}"
            for base, article in product(bases, ("", "a ", "the "))
        ]
        yield from _grant_templates(f"CC-{short}-{version}", terms, names)


TEMPLATES = tuple(
    LicenseTemplate(*row)
    for row in chain(
        _PASSAGES,
        *starmap(_grant_templates, _NAMES),
        *starmap(_versioned_templates, _VERSIONS),
        *starmap(_creative_commons_templates, _CREATIVE_COMMONS),
    )
)
