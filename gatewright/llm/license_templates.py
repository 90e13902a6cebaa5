"""Text templates for license detection."""

import re
import string
from dataclasses import dataclass
from functools import cached_property

# After lowercasing A-Z, a word is a sequence of digits, lowercase letters and non-ASCII characters.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

# Template kinds: a license family name, a specific license name, or a license's standard file notice.
FAMILY, NAME, NOTICE = "family", "name", "notice"
# A match may drift out of alignment, in either direction, by one word per this many template words.
WORDS_PER_DRIFT = 8


@dataclass(frozen=True)
class Template:
    """License text to match and the label assigned to its matches.

    Key phrases are marked with [brackets] and must match word for word. Text without brackets is a single key phrase.
    """

    label: str
    text: str
    kind: str = NOTICE

    def __post_init__(self) -> None:
        if not all(words for _, words in self.key_phrases):
            raise ValueError(
                f"A key phrase of the template for {self.label} has no word."
            )

    @cached_property
    def words(self) -> list[str]:
        return tokenize_words(self.text)

    @cached_property
    def key_phrases(self) -> list[tuple[int, list[str]]]:
        """Return a (word offset, words) tuple for each key phrase."""
        matches = re.finditer(r"\[(.*?)]", self.text)
        return [
            (len(tokenize_words(self.text[: match.start()])), tokenize_words(match[1]))
            for match in matches
        ] or [(0, self.words)]

    @property
    def drift(self) -> int:
        return len(self.words) // WORDS_PER_DRIFT


def tokenize_words(text: str) -> list[str]:
    return re.findall(WORD_PATTERN, text.translate(_LOWER))


# Phrases that identify a license family.
FAMILIES = {
    "gpl": "GNU General Public License",
    "apache": "Apache License",
    "cc-by": "CC BY",
    "mit": "MIT License",
}

# Common names of specific licenses and terms.
NAMES = {
    "agpl": ["GNU Affero General Public License", "AGPLv3"],
    "all-rights-reserved": ["All rights reserved"],
    "apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0"],
    "bsd-2-clause": ["BSD 2-Clause"],
    "bsd-3-clause": ["BSD 3-Clause"],
    "bsl-1.0": ["Boost Software License"],
    "cc-by-4.0": ["CC BY 4.0", "Creative Commons Attribution 4.0"],
    "cc-by-nc": ["CC BY-NC", "Creative Commons Attribution-NonCommercial"],
    "cc-by-nc-nd": [
        "CC BY-NC-ND",
        "Attribution-NonCommercial-NoDerivatives",
        "Attribution-NonCommercial-NoDerivs",
    ],
    "cc-by-nc-sa": ["CC BY-NC-SA", "Attribution-NonCommercial-ShareAlike"],
    "cc-by-nd": [
        "CC BY-ND",
        "Creative Commons Attribution-NoDerivatives",
        "Creative Commons Attribution-NoDerivs",
    ],
    "cc-by-sa": ["CC BY-SA", "Creative Commons Attribution-ShareAlike"],
    "cc0-1.0": ["CC0 1.0"],
    "epl": ["Eclipse Public License"],
    "eupl": ["European Union Public License"],
    "gfdl": ["GNU Free Documentation License"],
    "gpl-2.0": [
        "GNU General Public License, version 2",
        "GNU General Public License v2",
        "GPLv2",
    ],
    "gpl-3.0": [
        "GNU General Public License, version 3",
        "GNU General Public License v3",
        "GPLv3",
    ],
    "lgpl": [
        "GNU Lesser General Public License",
        "GNU Library General Public License",
        "LGPLv2",
        "LGPLv3",
    ],
    "mpl-2.0": ["Mozilla Public License, v. 2.0", "Mozilla Public License Version 2.0"],
}

# SPDX identifiers, as they follow "SPDX-License-Identifier:" in source files, and their labels.
SPDX_IDENTIFIERS = {
    "AGPL": "agpl",
    "Apache-2.0": "apache-2.0",
    "BSL-1.0": "bsl-1.0",
    "EPL": "epl",
    "EUPL": "eupl",
    "GFDL": "gfdl",
    "GPL-2.0": "gpl-2.0",
    "GPL-3.0": "gpl-3.0",
    "ISC": "isc",
    "LGPL": "lgpl",
    "MIT": "mit",
    "MPL-2.0": "mpl-2.0",
    "Unlicense": "unlicense",
    "Zlib": "zlib",
}

# The opening text of each license's published notice.
NOTICES = {
    "apache-2.0": (
        'Licensed under the [Apache License], Version 2.0 (the "License"); you may not use this file '
        "[except in compliance with the License]. You may obtain a copy of the License at"
    ),
    "bsd": (
        "[Redistribution and use in source and binary forms], with or without modification, [are permitted] provided "
        "that the following conditions are met: Redistributions of source code must retain the above copyright "
        "notice, this list of conditions and the following disclaimer."
    ),
    "bsl-1.0": (
        "[Permission is hereby granted, free of charge], to any [person or organization] obtaining a copy of the "
        'software and accompanying documentation covered by this license (the "Software") to use, reproduce, display, '
        "distribute, execute, and transmit the Software"
    ),
    "gpl-2.0": (
        "This program is free software; you can redistribute it and/or modify it under the terms of the "
        "[GNU General Public License] as published by the Free Software Foundation; either [version 2] of the "
        "License, or (at your option) any later version."
    ),
    "gpl-3.0": (
        "This program is free software: you can redistribute it and/or modify it under the terms of the "
        "[GNU General Public License] as published by the Free Software Foundation, either [version 3] of the "
        "License, or (at your option) any later version."
    ),
    "isc": (
        "[Permission to use, copy, modify], and/or distribute this software for any purpose "
        "[with or without fee is hereby granted], provided that the above copyright notice and this permission "
        "notice appear in all copies."
    ),
    "mit": (
        "[Permission is hereby granted, free of charge], to any person obtaining a copy of this software and "
        'associated documentation files (the "Software"), to deal in the Software [without restriction], including '
        "without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell "
        "copies of the Software"
    ),
    "mpl-2.0": (
        "This [Source Code Form] is subject to the terms of the [Mozilla Public License], v. 2.0. If a copy of the MPL "
        "was not distributed with this file, You can obtain one at"
    ),
    "unlicense": (
        "This is [free and unencumbered software] released into the [public domain]. Anyone is free to copy, modify, "
        "publish, use, compile, sell, or distribute this software"
    ),
    "zlib": (
        "This software is provided 'as-is', without any express or implied warranty. In no event will the authors be "
        "held liable for any damages arising from the use of this software. [Permission is granted to anyone] to use "
        "this software for any purpose, [including commercial applications], and to alter it and redistribute it freely"
    ),
}

_TITLES = (
    *[Template(label, text, FAMILY) for label, text in FAMILIES.items()],
    *[Template(label, text, NAME) for label, texts in NAMES.items() for text in texts],
)
_BRITISH_TITLES = [
    Template(title.label, title.text.replace("License", "Licence"), NAME)
    for title in _TITLES
    if "License" in title.text
]
TEMPLATES = (
    *_TITLES,
    *_BRITISH_TITLES,
    *[
        Template(label, f"SPDX-License-Identifier: {name}", NAME)
        for name, label in SPDX_IDENTIFIERS.items()
    ],
    *[Template(label, text, NOTICE) for label, text in NOTICES.items()],
)
