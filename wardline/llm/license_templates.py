"""Phrase and notice templates for license detection."""

import re
from dataclasses import dataclass

# Matches digits, lowercase letters and all non-ASCII characters. Lowercase A-Z before matching.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


@dataclass(frozen=True)
class Template:
    """A reference text that assigns `label` to spans at least `min_percent` similar to it.

    For `base` templates, scans also report the match count and positions.
    """

    label: str
    text: str
    min_percent: int = 100
    base: bool = False

    def words(self) -> list[str]:
        return re.findall(WORD_PATTERN, self.text.encode().lower().decode())


BASE_PHRASES = (
    Template("cc-by", "cc by", base=True),
    Template("gpl", "general public license", base=True),
    Template("reserved", "all rights reserved", base=True),
)

# License names must match exactly, since changing one word can name a different license.
_LICENSE_NAMES = {
    "agpl": ("Affero General Public License",),
    "apache-2.0": (
        "Apache License, Version 2.0",
        "Apache License 2.0",
        "License: Apache-2.0",
    ),
    "bsd-2-clause": ("BSD-2-Clause", "2-clause BSD"),
    "bsd-3-clause": ("BSD-3-Clause", "3-clause BSD"),
    "cc-by": ("Creative Commons Attribution",),
    "cc-by-nc": ("CC BY-NC", "Creative Commons Attribution-NonCommercial"),
    "cc-by-nd": ("CC BY-ND", "Creative Commons Attribution-NoDerivatives"),
    "cc-by-sa": ("CC BY-SA", "Creative Commons Attribution-ShareAlike"),
    "cc0": ("CC0 1.0", "Creative Commons Zero"),
    "gfdl": ("GNU Free Documentation License",),
    "gpl-2.0": (
        "GNU General Public License, version 2",
        "SPDX-License-Identifier: GPL-2.0",
    ),
    "gpl-3.0": (
        "GNU General Public License, version 3",
        "SPDX-License-Identifier: GPL-3.0",
    ),
    "isc": ("ISC License",),
    "lgpl": ("Lesser General Public License", "Library General Public License"),
    "mit": ("MIT License", "SPDX-License-Identifier: MIT"),
    "mpl": ("Mozilla Public License",),
}

# Standard license notices are fuzzy-matched, since copies get filled in, shortened or reworded.
_LICENSE_NOTICES = {
    "apache-2.0": """Licensed under the Apache License, Version 2.0 (the "License"); you may not use
        this file except in compliance with the License. You may obtain a copy of the License at""",
    "bsd": """Redistribution and use in source and binary forms, with or without modification, are
        permitted provided that the following conditions are met: 1. Redistributions of source code
        must retain the above copyright notice, this list of conditions and the following
        disclaimer.""",
    "gpl": """This program is free software: you can redistribute it and/or modify it under the
        terms of the GNU General Public License as published by the Free Software Foundation""",
    "isc": """Permission to use, copy, modify, and/or distribute this software for any purpose with
        or without fee is hereby granted, provided that the above copyright notice and this
        permission notice appear in all copies.""",
    "mit": """Permission is hereby granted, free of charge, to any person obtaining a copy of this
        software and associated documentation files (the "Software"), to deal in the Software
        without restriction, including without limitation the rights to use, copy, modify, merge,
        publish, distribute, sublicense, and/or sell copies of the Software""",
    "mpl": """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.
        If a copy of the MPL was not distributed with this file, You can obtain one at""",
    "reserved": """No part of this publication may be reproduced, stored in a retrieval system, or
        transmitted in any form or by any means, electronic, mechanical, photocopying, recording or
        otherwise, without the prior written permission of the publisher.""",
    "unlicense": """This is free and unencumbered software released into the public domain. Anyone
        is free to copy, modify, publish, use, compile, sell, or distribute this software""",
    "zlib": """Permission is granted to anyone to use this software for any purpose, including
        commercial applications, and to alter it and redistribute it freely, subject to the
        following restrictions""",
}

TEMPLATES = (
    *BASE_PHRASES,
    *(
        Template(label, name)
        for label, names in _LICENSE_NAMES.items()
        for name in names
    ),
    *(
        Template(label, notice, min_percent=80)
        for label, notice in _LICENSE_NOTICES.items()
    ),
)
