"""License notice templates used by the license scanner."""

import re
from dataclasses import dataclass
from functools import cached_property

# Matches runs of digits, lowercase letters and non-ASCII characters.
LICENSE_WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


@dataclass(frozen=True)
class LicenseTemplate:
    """Standard text of a license notice. Braces mark key phrases, all of which must match."""

    label: str
    notice: str

    def __post_init__(self) -> None:
        if not self.key_offsets:
            raise ValueError(f"the notice of {self.label} needs a key phrase in braces")

    @cached_property
    def words(self) -> list[str]:
        """The tokenized notice, with ASCII letters lowercased."""
        return _tokenize(self.notice)

    @cached_property
    def key_offsets(self) -> list[int]:
        """The positions of the words that belong to a key phrase."""
        return [
            offset
            for phrase in re.finditer(r"\{[^}]*\}", self.notice)
            for offset in range(
                *(len(_tokenize(self.notice[:end])) for end in phrase.span())
            )
        ]

    @property
    def key_phrase(self) -> str:
        """The mandatory words joined by spaces, used to identify the template in a match."""
        return " ".join(self.words[offset] for offset in self.key_offsets)


def _tokenize(text: str) -> list[str]:
    return re.findall(LICENSE_WORD, text.encode().lower().decode())


# (label, notice) pairs covering each license's public notices, grants and SPDX tags.
NOTICES = (
    ("agpl", "under the terms of the {GNU Affero General Public License}"),
    ("all-rights-reserved", "{All rights reserved}"),
    ("apache", "Licensed under the {Apache License}"),
    ("apache-2.0", "Licensed under the {Apache License, Version 2.0}"),
    ("apache-2.0", "{SPDX-License-Identifier: Apache-2.0}"),
    (
        "bsd",
        "{Redistribution and use in source and binary forms}, with or without modification, "
        "{are permitted} provided that the following conditions are met",
    ),
    ("bsd", "{SPDX-License-Identifier: BSD}"),
    ("bsl-1.0", "Distributed under the {Boost Software License}, Version 1.0"),
    ("cc-by", "Licensed under {CC BY}"),
    ("cc-by", "This work is licensed under a {Creative Commons Attribution}"),
    ("cc-by-nc", "Licensed under {CC BY-NC}"),
    (
        "cc-by-nc",
        "This work is licensed under a {Creative Commons Attribution-NonCommercial}",
    ),
    ("cc-by-nd", "Licensed under {CC BY-ND}"),
    ("cc-by-sa", "Licensed under {CC BY-SA}"),
    (
        "cc-by-sa",
        "This work is licensed under a {Creative Commons Attribution-ShareAlike}",
    ),
    ("cc0", "This work is marked with {CC0 1.0} Universal"),
    ("epl", "made available under the terms of the {Eclipse Public License}"),
    ("gfdl", "under the terms of the {GNU Free Documentation License}"),
    ("gpl", "licensed under the {GNU General Public License}"),
    ("gpl", "{SPDX-License-Identifier: GPL}"),
    ("gpl-2.0", "licensed under the {GNU General Public License, version 2}"),
    (
        "gpl-2.0",
        "under the terms of the {GNU General Public License} as published by the Free Software "
        "Foundation; either {version 2} of the License",
    ),
    ("gpl-3.0", "licensed under the {GNU General Public License, version 3}"),
    (
        "gpl-3.0",
        "under the terms of the {GNU General Public License} as published by the Free Software "
        "Foundation, either {version 3} of the License",
    ),
    (
        "isc",
        "{Permission to use, copy, modify, and/or distribute this software} for any purpose "
        "{with or without fee} is hereby granted",
    ),
    ("lgpl", "under the terms of the {GNU Lesser General Public License}"),
    ("mit", "Released under the {MIT License}"),
    (
        "mit",
        "{Permission is hereby granted, free of charge}, to any person {obtaining a copy} of this "
        "software and associated documentation files",
    ),
    ("mit", "{SPDX-License-Identifier: MIT}"),
    (
        "mpl",
        "This Source Code Form is subject to the terms of the {Mozilla Public License}",
    ),
    (
        "unlicense",
        "This is {free and unencumbered software} released into the {public domain}",
    ),
)

TEMPLATES = tuple(LicenseTemplate(label, notice) for label, notice in NOTICES)
