"""Templates for the licence names and standard notices that the licence scan detects."""

import re
from dataclasses import dataclass

from orderloom.llm.expressions import ALNUM_TOKEN_PATTERN


def _tokenize(text: str) -> list[str]:
    return re.findall(ALNUM_TOKEN_PATTERN, text.encode().lower().decode())


@dataclass(frozen=True)
class Template:
    """A licence notice with one or more mandatory key phrases marked by square brackets."""

    label: str
    text: str

    def __post_init__(self) -> None:
        if not self.key_phrases or not all(self.key_phrases):
            raise ValueError(
                f"the template for {self.label} needs a key phrase in square brackets"
            )

    @property
    def words(self) -> list[str]:
        return _tokenize(self.text)

    @property
    def key_phrases(self) -> list[range]:
        """The word positions of each key phrase."""
        return [
            range(
                len(_tokenize(self.text[: phrase.start()])),
                len(_tokenize(self.text[: phrase.end()])),
            )
            for phrase in re.finditer(r"\[.*?\]", self.text)
        ]


# Unversioned licence family names.
NAME_TEMPLATES = (
    Template("gpl", "[GNU General Public License]"),
    Template("apache", "[Apache License]"),
    Template("cc-by", "[CC BY]"),
    Template("mit", "[MIT License]"),
)

# Opening sentences of standard licence notices, and common rights statements.
NOTICE_TEMPLATES = (
    Template(
        "apache-2.0",
        "Licensed under the [Apache License, Version 2.0] (the License); you may not use this file "
        "except in compliance with the License.",
    ),
    Template("apache-2.0", "Licensed under the [Apache License, Version 2.0]"),
    Template(
        "mit",
        "[Permission is hereby granted, free of charge], to any person obtaining a copy of this software "
        "and associated documentation files (the Software), to deal in the Software [without restriction]",
    ),
    Template(
        "bsd",
        "[Redistribution and use in source and binary forms], with or without modification, "
        "[are permitted] provided that the following conditions are met",
    ),
    Template(
        "isc",
        "[Permission to use, copy, modify], and/or distribute this software for any purpose "
        "[with or without fee] is hereby granted",
    ),
    Template("gpl-2.0", "licensed under the [GNU General Public License, version 2]"),
    Template("gpl-3.0", "licensed under the [GNU General Public License, version 3]"),
    Template(
        "gpl-2.0",
        "under the terms of the [GNU General Public License] as published by the Free Software "
        "Foundation; either [version 2] of the License",
    ),
    Template(
        "gpl-3.0",
        "under the terms of the [GNU General Public License] as published by the Free Software "
        "Foundation, either [version 3] of the License",
    ),
    Template("lgpl", "[GNU Lesser General Public License]"),
    Template("agpl", "[GNU Affero General Public License]"),
    Template(
        "mpl-2.0",
        "This Source Code Form is subject to the terms of the [Mozilla Public License], v. [2.0]",
    ),
    Template(
        "unlicense",
        "This is [free and unencumbered software] released into the [public domain]",
    ),
    Template("cc-by", "[Creative Commons Attribution]"),
    Template("cc-by-sa", "[CC BY-SA]"),
    Template("cc-by-nc", "[CC BY-NC]"),
    Template("cc-by-nd", "[CC BY-ND]"),
    Template("cc0", "[CC0 1.0] Universal"),
    Template("all-rights-reserved", "[All rights reserved]"),
)

TEMPLATES = NAME_TEMPLATES + NOTICE_TEMPLATES
