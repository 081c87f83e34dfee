"""Supported licence families and templates for generating labelled training paragraphs."""

import random
import string
import textwrap
from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

NO_LICENSE = "none"
UNKNOWN = "unknown"


class LicenseFamily(NamedTuple):
    """A licence family's ``names``, as used in notices, and its standard ``wordings``."""

    names: tuple[str, ...]
    wordings: tuple[str, ...] = ()

    @property
    def templates(self) -> tuple[str, ...]:
        """The reference texts that paragraphs are matched against."""
        return self.names + self.wordings


# Common names of public licences, and excerpts from their official notices.
FAMILIES = {
    "mit": LicenseFamily(
        ("MIT License", "MIT Licence", "Expat License", "SPDX-License-Identifier: MIT"),
        (
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
            "software and associated documentation files, to deal in the Software without "
            "restriction",
        ),
    ),
    "apache": LicenseFamily(
        (
            "Apache License",
            "Apache License, Version 2.0",
            "Apache-2.0",
            "Apache Software License",
        ),
        (
            "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
        ),
    ),
    "bsd": LicenseFamily(
        (
            "BSD License",
            "BSD-3-Clause",
            "BSD-2-Clause",
            "BSD-style license",
            "New BSD Licence",
        ),
        (
            "Redistribution and use in source and binary forms, with or without modification, are "
            "permitted provided that the following conditions are met",
        ),
    ),
    "isc": LicenseFamily(
        ("ISC License", "ISC Licence", "SPDX-License-Identifier: ISC"),
        (
            "Permission to use, copy, modify, and/or distribute this software for any purpose with "
            "or without fee is hereby granted",
        ),
    ),
    "gpl": LicenseFamily(
        (
            "GNU General Public License",
            "GNU General Public License, version 3",
            "GNU GPL",
        )
        + ("GPL-2.0", "GPL-3.0", "GPLv2", "GPLv3"),
        (
            "This program is free software: you can redistribute it and/or modify it under the "
            "terms of the GNU General Public License as published by the Free Software Foundation",
        ),
    ),
    "lgpl": LicenseFamily(
        (
            "GNU Lesser General Public License",
            "GNU Library General Public License",
            "GNU LGPL",
        )
        + (
            "GNU Lesser General Public License, version 3",
            "LGPL-2.1",
            "LGPL-3.0",
            "LGPLv3",
        ),
        (
            "This library is free software; you can redistribute it and/or modify it under the "
            "terms of the GNU Lesser General Public License as published by the Free Software "
            "Foundation",
        ),
    ),
    "agpl": LicenseFamily(
        (
            "GNU Affero General Public License",
            "GNU Affero General Public License, version 3",
        )
        + ("GNU AGPL", "AGPL-3.0", "AGPLv3"),
        (
            "This program is free software: you can redistribute it and/or modify it under the "
            "terms of the GNU Affero General Public License as published by the Free Software "
            "Foundation",
        ),
    ),
    "mpl": LicenseFamily(
        (
            "Mozilla Public License",
            "Mozilla Public License, Version 2.0",
            "MPL-2.0",
            "MPL-1.1",
        ),
        (
            "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
        ),
    ),
    "cc-by": LicenseFamily(
        ("CC BY 4.0", "CC BY 3.0", "CC BY license", "Creative Commons Attribution")
    ),
    "cc-by-sa": LicenseFamily(
        (
            "CC BY-SA",
            "CC BY-SA 4.0",
            "CC BY-SA 3.0",
            "Creative Commons Attribution-ShareAlike",
        )
    ),
    "cc-by-nc": LicenseFamily(
        ("CC BY-NC", "CC BY-NC 4.0", "CC BY-NC-SA 3.0", "CC BY-NC-ND 4.0")
        + ("Creative Commons Attribution-NonCommercial",)
    ),
    "cc-by-nd": LicenseFamily(
        (
            "CC BY-ND",
            "CC BY-ND 4.0",
            "CC BY-ND 3.0",
            "Creative Commons Attribution-NoDerivatives",
        )
    ),
    "public-domain": LicenseFamily(
        ("CC0", "CC0 1.0 Universal", "Unlicense", "Public Domain Dedication"),
        (
            "This is free and unencumbered software released into the public domain",
            "This work is in the public domain",
        ),
    ),
    "proprietary": LicenseFamily(
        (),
        (
            "All rights reserved",
            "Alle Rechte vorbehalten",
            "Tous droits réservés",
            "Todos los derechos reservados",
            "Proprietary and confidential",
            "Unauthorized copying of this file, via any medium, is strictly prohibited",
            "No part of this publication may be reproduced without prior written permission",
        ),
    ),
}

# Licence grant statements. The placeholder takes a licence name.
GRANT_TEMPLATES = (
    "Licensed under the {}.",
    "Licensed under {}",
    "This work is licensed under a {} license.",
    "This project is released under the {}; see the LICENSE file for details.",
    "Distributed under the terms of the {}.",
    "Text is available under the {}; additional terms may apply.",
    "Use of this source code is governed by the {}.",
    "Published under {}, or any later version.",
    "Copyright (c) 2020 the authors. Made available under the {}.",
    "License: {}",
    "SPDX-License-Identifier: {}",
)

# Name templates for licences outside the known families. The placeholder takes a random word.
UNKNOWN_NAMES = (
    "{} License",
    "{} Licence",
    "{} Public License",
    "{} Public License, version 3",
    "{} Software License, Version 2.0",
    "{} Free Documentation License",
    "{} Community License Agreement",
    "{}-1.0",
)

# Synthetic sentences that share vocabulary with notices but do not grant a licence.
HARD_NEGATIVES = (
    "She renewed her driving license last week.",
    "The bar lost its licence to sell alcohol.",
    "You need a fishing license under the new rules.",
    "He studied physics at MIT before moving west.",
    "The MIT team published the work in 2020.",
    "The Apache helicopter landed near the river.",
    "We run the Apache web server, version 2.4.",
    "The general public is invited to attend free of charge.",
    "The gnu is a large antelope.",
    "The tool runs on GNU and BSD systems.",
    "Mozilla released version 3.0 of its browser.",
    "All seats are reserved for members.",
    "Human rights apply to all.",
    "The public library is open to any person.",
    "Please cc the authors by mail.",
    "The House of Commons debated creative industries.",
    "The prisoner was released under the terms of the treaty.",
    "This domain is available for public use.",
    "You can modify a copy of this file with any software.",
)


def generate_labelled_paragraphs(
    families: Mapping[str, LicenseFamily],
    negative_lines: Sequence[str],
    examples_per_class: int,
    seed: int,
) -> Iterator[tuple[str, str]]:
    """Yield (label, paragraph) pairs, surrounding some notices with ``negative_lines``."""
    rng = random.Random(seed)

    def add_context(sentence: str) -> str:
        before, after = (
            rng.choice(negative_lines) if negative_lines and rng.random() < 0.3 else ""
            for _ in "ab"
        )
        return f"{before} {sentence} {after}"

    def generate_notice(family: LicenseFamily) -> str:
        template = rng.choice(family.templates)
        if template in family.names:
            return rng.choice(GRANT_TEMPLATES).format(template)
        if rng.random() < 0.5:
            # Simulate the first line of a hard-wrapped notice.
            template = textwrap.wrap(template, rng.randint(60, 160))[0]
        return rng.choice(("", "", "Copyright (c) 2020 the authors. ")) + template

    for _ in range(examples_per_class):
        random_word = "".join(rng.choices(string.ascii_lowercase, k=7))
        unknown_family = LicenseFamily(
            tuple(name.format(random_word) for name in UNKNOWN_NAMES)
        )
        for name, family in {**families, UNKNOWN: unknown_family}.items():
            yield name, add_context(generate_notice(family))
        for n_sentences in (1, 2, 3):
            # Randomly mask words so the model learns from the vocabulary shared with notices.
            words = " ".join(rng.sample(HARD_NEGATIVES, n_sentences)).split()
            yield NO_LICENSE, add_context(
                " ".join(rng.choice((w, w, random_word)) for w in words)
            )
    for paragraph in (*negative_lines, *[""] * examples_per_class):
        yield NO_LICENSE, paragraph
