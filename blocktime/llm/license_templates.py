"""Default license notice templates for `LicenseScanner`."""

from typing import NamedTuple


class Template(NamedTuple):
    """One variant of a license notice. `license` is the SPDX identifier, if one exists."""

    license: str
    category: str
    text: str


PERMISSIVE = "permissive"
COPYLEFT = "copyleft"
RESTRICTED = "restricted"
PUBLIC_DOMAIN = "public-domain"

# The standard clauses of the BSD licenses.
_BSD_TWO_CLAUSES = """Redistribution and use in source and binary forms, with or without modification, are permitted
    provided that the following conditions are met: 1. Redistributions of source code must retain the above copyright
    notice, this list of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the
    above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other
    materials provided with the distribution."""
_BSD_THIRD_CLAUSE = """3. Neither the name of the copyright holder nor the names of its contributors may be used to
    endorse or promote products derived from this software without specific prior written permission."""

# The GNU licenses: short name, title and version.
_GNU = (
    ("GPL-2.0", "GNU General Public License", "2"),
    ("GPL-3.0", "GNU General Public License", "3"),
    ("LGPL-2.1", "GNU Lesser General Public License", "2.1"),
    ("LGPL-3.0", "GNU Lesser General Public License", "3"),
    ("AGPL-3.0", "GNU Affero General Public License", "3"),
)
_GNU_NOTICES = (
    "Licensed under the {title}, version {version}.",
    """This program is free software: you can redistribute it and/or modify it under the terms of the {title} as
    published by the Free Software Foundation, either version {version} of the License, or (at your option) any later
    version.""",
)

# The Creative Commons licenses: code, title and category.
_CREATIVE_COMMONS = (
    ("BY", "Attribution", PERMISSIVE),
    ("BY-SA", "Attribution-ShareAlike", COPYLEFT),
    ("BY-ND", "Attribution-NoDerivatives", RESTRICTED),
    ("BY-NC", "Attribution-NonCommercial", RESTRICTED),
    ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike", RESTRICTED),
    ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives", RESTRICTED),
)
_CREATIVE_COMMONS_NOTICES = (
    "Licensed under CC {code} 4.0.",
    "Licensed under a Creative Commons {title} 4.0 International License.",
)

# Short license statements, plus the official notices or opening clauses of the licenses.
_NOTICES = (
    Template("MIT", PERMISSIVE, "Released under the MIT License."),
    Template("MIT", PERMISSIVE, "Licensed under the MIT License."),
    Template(
        "MIT",
        PERMISSIVE,
        """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
        documentation files (the "Software"), to deal in the Software without restriction, including without limitation
        the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software""",
    ),
    Template(
        "Apache-2.0", PERMISSIVE, "Licensed under the Apache License, Version 2.0."
    ),
    Template("BSD-2-Clause", PERMISSIVE, _BSD_TWO_CLAUSES),
    Template("BSD-3-Clause", PERMISSIVE, f"{_BSD_TWO_CLAUSES} {_BSD_THIRD_CLAUSE}"),
    Template(
        "ISC",
        PERMISSIVE,
        """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
        hereby granted, provided that the above copyright notice and this permission notice appear in all copies.""",
    ),
    Template(
        "BSL-1.0",
        PERMISSIVE,
        "Distributed under the Boost Software License, Version 1.0.",
    ),
    Template(
        "Zlib",
        PERMISSIVE,
        """Permission is granted to anyone to use this software for any purpose, including commercial applications, and
        to alter it and redistribute it freely, subject to the following restrictions""",
    ),
    Template(
        "MPL-2.0",
        COPYLEFT,
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ),
    *(
        Template(name, COPYLEFT, notice.format(title=title, version=version))
        for name, title, version in _GNU
        for notice in _GNU_NOTICES
    ),
    *(
        Template(f"CC-{code}-4.0", category, notice.format(code=code, title=title))
        for code, title, category in _CREATIVE_COMMONS
        for notice in _CREATIVE_COMMONS_NOTICES
    ),
    Template("CC0-1.0", PUBLIC_DOMAIN, "CC0 1.0 Universal"),
    Template(
        "Unlicense",
        PUBLIC_DOMAIN,
        "This is free and unencumbered software released into the public domain.",
    ),
    Template("All-Rights-Reserved", RESTRICTED, "All rights reserved."),
)

# Source files often contain only an SPDX license identifier tag.
_TAGS = dict.fromkeys(
    Template(name, category, f"SPDX-License-Identifier: {name}")
    for name, category, _ in _NOTICES
    if name != "All-Rights-Reserved"
)

STANDARD_TEMPLATES = (*_NOTICES, *_TAGS)
