"""Text templates for detecting common licences, labelled with their SPDX identifiers."""

from typing import NamedTuple


class Template(NamedTuple):
    """A text variant of a licence. Ambiguous templates set `lag` so that a match in later paragraphs takes priority."""

    license: str
    text: str
    lag: int = 0


# The names that one-line notices use for each licence.
_NAMES = {
    "AGPL-3.0": ("the GNU Affero General Public License, version 3", "AGPL 3.0"),
    "Apache-2.0": ("the Apache License, Version 2.0", "Apache 2.0"),
    "BSD-2-Clause": ("the BSD 2-Clause License",),
    "BSD-3-Clause": ("the BSD 3-Clause License",),
    "CC-BY-4.0": (
        "CC BY 4.0",
        "a Creative Commons Attribution 4.0 International License",
    ),
    "CC-BY-NC-4.0": (
        "CC BY-NC 4.0",
        "a Creative Commons Attribution-NonCommercial 4.0 International License",
    ),
    "CC-BY-ND-4.0": (
        "CC BY-ND 4.0",
        "a Creative Commons Attribution-NoDerivatives 4.0 International License",
    ),
    "CC-BY-SA-4.0": (
        "CC BY-SA 4.0",
        "a Creative Commons Attribution-ShareAlike 4.0 International License",
    ),
    "CC0-1.0": ("CC0 1.0 Universal",),
    "GPL-2.0": ("the GNU General Public License, version 2", "GPL 2.0"),
    "GPL-3.0": ("the GNU General Public License, version 3", "GPL 3.0"),
    "ISC": ("the ISC License",),
    "LGPL-2.1": ("the GNU Lesser General Public License, version 2.1", "LGPL 2.1"),
    "LGPL-3.0": ("the GNU Lesser General Public License, version 3", "LGPL 3.0"),
    "MIT": ("the MIT License",),
    "MPL-2.0": ("the Mozilla Public License, version 2.0",),
}
_PHRASES = (
    "Licensed under {}.",
    "Released under {}.",
    "This work is licensed under {}.",
)

_GNU_HEADER = (
    "This program is free software: you can redistribute it and/or modify it under the terms of the GNU {}General "
    "Public License as published by the Free Software Foundation, either version {} of the License, or (at your "
    "option) any later version."
)
_BSD_GRANT = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
    "the following conditions are met:"
)

# Titles, standard headers and grant clauses, quoted from the licence texts.
_WORDINGS = (
    ("AGPL-3.0", "GNU Affero General Public License Version 3, 19 November 2007"),
    ("AGPL-3.0", _GNU_HEADER.format("Affero ", "3")),
    ("Apache-2.0", "Apache License Version 2.0, January 2004"),
    (
        "Apache-2.0",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License. You may obtain a copy of the License at",
    ),
    ("Artistic-1.0", 'The "Artistic License"'),
    ("Artistic-2.0", "The Artistic License 2.0"),
    (
        "BSD-3-Clause",
        "The name of the author may not be used to endorse or promote products derived from this software without "
        "specific prior written permission.",
    ),
    (
        "BSD-3-Clause",
        "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
        "products derived from this software without specific prior written permission.",
    ),
    # A fragment of the same clause, for cases where a rare name outweighs the rest of it in the match.
    ("BSD-3-Clause", "contributors may be used to endorse or promote products derived"),
    ("BSL-1.0", "Boost Software License - Version 1.0 - August 17th, 2003"),
    ("CDDL-1.0", "Common Development and Distribution License (CDDL) Version 1.0"),
    ("CDDL-1.1", "Common Development and Distribution License (CDDL) Version 1.1"),
    ("EPL-1.0", "Eclipse Public License - v 1.0"),
    ("EPL-2.0", "Eclipse Public License - v 2.0"),
    ("GFDL-1.2", "GNU Free Documentation License Version 1.2, November 2002"),
    ("GFDL-1.3", "GNU Free Documentation License Version 1.3, 3 November 2008"),
    ("GPL-1.0", "GNU General Public License Version 1, February 1989"),
    ("GPL-1.0", _GNU_HEADER.format("", "1")),
    ("GPL-2.0", "GNU General Public License Version 2, June 1991"),
    ("GPL-2.0", _GNU_HEADER.format("", "2")),
    ("GPL-3.0", "GNU General Public License Version 3, 29 June 2007"),
    ("GPL-3.0", _GNU_HEADER.format("", "3")),
    (
        "ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ),
    ("LGPL-2.0", "GNU Library General Public License Version 2, June 1991"),
    ("LGPL-2.0", _GNU_HEADER.format("Library ", "2")),
    ("LGPL-2.1", "GNU Lesser General Public License Version 2.1, February 1999"),
    ("LGPL-2.1", _GNU_HEADER.format("Lesser ", "2.1")),
    ("LGPL-3.0", "GNU Lesser General Public License Version 3, 29 June 2007"),
    ("LGPL-3.0", _GNU_HEADER.format("Lesser ", "3")),
    (
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction, including without '
        "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the "
        "Software, and to permit persons to whom the Software is furnished to do so, subject to the following "
        "conditions:",
    ),
    ("MPL-1.1", "Mozilla Public License Version 1.1"),
    ("MPL-2.0", "Mozilla Public License Version 2.0"),
    (
        "MPL-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was "
        "not distributed with this file, You can obtain one at",
    ),
    ("PSF-2.0", "Python Software Foundation License Version 2"),
    (
        "Unlicense",
        "This is free and unencumbered software released into the public domain.",
    ),
)

TEMPLATES = (
    *(
        Template(key, phrase.format(name))
        for key, names in _NAMES.items()
        for name in names
        for phrase in _PHRASES
    ),
    *(Template(key, f"SPDX-License-Identifier: {key}") for key in _NAMES),
    *(Template(key, text) for key, text in _WORDINGS),
    # Both BSD licences start with this paragraph, so a subsequent match on the third clause takes priority.
    Template("BSD-2-Clause", _BSD_GRANT, lag=5),
    # A licence name alone may be just a mention, so any full-text match takes priority.
    *(Template(key, names[0], lag=2**30) for key, names in _NAMES.items()),
    # Open-source licences often include this line too, so it applies only when nothing else matches.
    Template("LicenseRef-Proprietary", "All rights reserved.", lag=2**31),
)
