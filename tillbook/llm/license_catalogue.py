"""Default reference sentences and matching rules for licence detection. Licences use their SPDX identifiers."""

from collections.abc import Iterator, Mapping, Sequence
from itertools import product
from typing import NamedTuple

# Ordered from least to most restrictive.
CATEGORIES = (
    "public_domain",
    "permissive",
    "weak_copyleft",
    "copyleft",
    "restricted",
    "proprietary",
)

RIGHTS_RESERVED = "rights_reserved"


class Rule(NamedTuple):
    """A rule that matches a licence when its `sentences` appear in order and close together."""

    license: str
    category: str
    sentences: tuple[str, ...]


class Catalogue(NamedTuple):
    """Text variants keyed by sentence identifier, and matching rules in priority order.

    `cues` are lowercase prefilter keywords: every variant of a known sentence must contain at least one. An empty
    string matches every sentence.
    """

    sentences: Mapping[str, Sequence[str]]
    rules: Sequence[Rule]
    cues: Sequence[str] = ("",)


# Key sentences from common licence texts and file headers, in their official wording.
_SENTENCES = {
    RIGHTS_RESERVED: (
        "All rights reserved",
        "Alle Rechte vorbehalten",
        "Tous droits réservés",
        "Todos los derechos reservados",
    ),
    "mit_grant": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction, including without '
        "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the "
        "Software, and to permit persons to whom the Software is furnished to do so, subject to the following "
        "conditions",
    ),
    "mit_notice": (
        "The above copyright notice and this permission notice shall be included in all copies or substantial "
        "portions of the Software",
    ),
    "bsd_grant": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met",
    ),
    "bsd_source": (
        "Redistributions of source code must retain the above copyright notice, this list of conditions and the "
        "following disclaimer",
    ),
    "bsd_binary": (
        "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the "
        "following disclaimer in the documentation and/or other materials provided with the distribution",
    ),
    "bsd_advertising": (
        "All advertising materials mentioning features or use of this software must display the following "
        "acknowledgement",
    ),
    "bsd_endorsement": (
        "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
        "products derived from this software without specific prior written permission",
    ),
    "isc_grant": tuple(
        f"Permission to use, copy, modify, {conjunction} distribute this software for any purpose with or without fee "
        "is hereby granted, provided that the above copyright notice and this permission notice appear in all copies"
        for conjunction in ("and", "and/or")
    ),
    "zlib_grant": (
        "Permission is granted to anyone to use this software for any purpose, including commercial applications, "
        "and to alter it and redistribute it freely, subject to the following restrictions",
    ),
    "zlib_origin": ("The origin of this software must not be misrepresented",),
    "unlicense_grant": (
        "This is free and unencumbered software released into the public domain",
    ),
    "public_domain": (
        "This work is in the public domain",
        "This work is dedicated to the public domain",
    ),
    "apache_compliance": (
        "You may not use this file except in compliance with the License",
    ),
}

_PREFILTER_KEYWORDS = "licen under subject version permission redistribut endorse advertising misrepresent domain serv vorbehalten"

_BSD_CORE = ("bsd_grant", "bsd_source", "bsd_binary")
_FULL_TEXT_RULES = (
    Rule(
        "BSD-4-Clause", "permissive", (*_BSD_CORE, "bsd_advertising", "bsd_endorsement")
    ),
    Rule("BSD-3-Clause", "permissive", (*_BSD_CORE, "bsd_endorsement")),
    Rule("BSD-2-Clause", "permissive", _BSD_CORE),
    Rule("MIT", "permissive", ("mit_grant", "mit_notice")),
    Rule("ISC", "permissive", ("isc_grant",)),
    Rule("Zlib", "permissive", ("zlib_grant", "zlib_origin")),
    Rule("Unlicense", "public_domain", ("unlicense_grant",)),
    Rule("Apache-2.0", "permissive", ("notice:Apache-2.0", "apache_compliance")),
)
_FALLBACK_RULES = (
    Rule("LicenseRef-Public-Domain", "public_domain", ("public_domain",)),
    Rule("LicenseRef-All-Rights-Reserved", "proprietary", (RIGHTS_RESERVED,)),
)

# Licences detectable from a one-sentence notice, as (identifier, category, *aliases).
_NAMED_LICENSES = (
    ("MIT", "permissive", "Expat"),
    ("ISC", "permissive"),
    ("Zlib", "permissive"),
    ("BSD-2-Clause", "permissive", "2-Clause BSD", "Simplified BSD"),
    ("BSD-3-Clause", "permissive", "3-Clause BSD", "New BSD", "Modified BSD"),
    ("Apache-2.0", "permissive", "Apache Software License 2.0"),
    ("BSL-1.0", "permissive", "Boost Software License 1.0"),
    ("MPL-2.0", "weak_copyleft", "Mozilla Public License 2.0"),
    ("EPL-2.0", "weak_copyleft", "Eclipse Public License 2.0"),
    ("CC0-1.0", "public_domain", "CC0", "CC0 1.0 Universal", "Creative Commons Zero"),
    ("Unlicense", "public_domain"),
)
_GNU_FAMILIES = (
    ("GPL", "copyleft", "GNU General Public License", ("2.0", "3.0")),
    ("LGPL", "weak_copyleft", "GNU Lesser General Public License", ("2.1", "3.0")),
    ("AGPL", "copyleft", "GNU Affero General Public License", ("3.0",)),
)
_CREATIVE_COMMONS = (
    ("BY", "permissive", "Attribution"),
    ("BY-SA", "copyleft", "Attribution-ShareAlike"),
    ("BY-ND", "restricted", "Attribution-NoDerivatives"),
    ("BY-NC", "restricted", "Attribution-NonCommercial"),
    ("BY-NC-SA", "restricted", "Attribution-NonCommercial-ShareAlike"),
    ("BY-NC-ND", "restricted", "Attribution-NonCommercial-NoDerivatives"),
)
_GNU_GRANT = "You can redistribute it and/or modify it under the terms of the {} as published by the Free Software Foundation"


def _iter_named_licenses() -> Iterator[tuple[str, ...]]:
    yield from _NAMED_LICENSES
    for abbrev, category, name, versions in _GNU_FAMILIES:
        for version in versions:
            yield f"{abbrev}-{version}-only", category, f"{abbrev} {version}", f"{name} {version}"
            yield f"{abbrev}-{version}-or-later", category, f"{abbrev} {version}+", f"{name} {version} or later"
    for (abbrev, category, name), version in product(
        _CREATIVE_COMMONS, ("2.0", "2.5", "3.0", "4.0")
    ):
        yield f"CC-{abbrev}-{version}", category, *(
            f"Creative Commons {terms} {version}" for terms in (abbrev, name)
        )


def default_catalogue() -> Catalogue:
    """Build the default licence catalogue.

    Rules are in priority order: full texts (longer before shorter), GNU headers, one-sentence notices, then generic
    public-domain and all-rights-reserved statements.
    """
    sentences = dict(_SENTENCES)
    rules = list(_FULL_TEXT_RULES)
    for abbrev, category, name, versions in _GNU_FAMILIES:
        sentences[f"grant:{abbrev}"] = (_GNU_GRANT.format(name),)
        for version in versions:
            sentences[f"only:{version}"] = (f"version {version} of the License",)
            sentences[f"or-later:{version}"] = (
                f"either version {version} of the License, or (at your option) any later version",
            )
            for scope in ("only", "or-later"):
                rules.append(
                    Rule(
                        f"{abbrev}-{version}-{scope}",
                        category,
                        (f"grant:{abbrev}", f"{scope}:{version}"),
                    )
                )
    for identifier, category, *aliases in _iter_named_licenses():
        sentences[f"notice:{identifier}"] = tuple(
            f"Licensed under {name}" for name in (identifier, *aliases)
        )
        rules.append(Rule(identifier, category, (f"notice:{identifier}",)))
    return Catalogue(sentences, (*rules, *_FALLBACK_RULES), _PREFILTER_KEYWORDS.split())
