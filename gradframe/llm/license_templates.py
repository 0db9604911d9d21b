"""Default text templates for license detection."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Template:
    """A license notice template. If ``verbatim`` is set, its words must match consecutively."""

    label: str
    text: str
    verbatim: bool = False


# Phrases for which every occurrence is reported.
PHRASES = {
    "cc-by": "CC BY",
    "gpl": "General Public License",
    "reserved": "All rights reserved",
}

# Names, abbreviations and SPDX identifiers of common public licenses.
NAMES = {
    "agpl": ("Affero General Public License", "AGPL-3.0", "AGPLv3"),
    "apache-2.0": ("Apache License, Version 2.0", "Apache License 2.0"),
    "artistic": ("Artistic License 2.0", "Artistic-2.0"),
    "boost": ("Boost Software License", "BSL-1.0"),
    "bsd": ("BSD License", "BSD-2-Clause", "BSD-3-Clause", "BSD-4-Clause", "0BSD"),
    "cc-by": ("Creative Commons Attribution",),
    "cc-by-nc": ("CC BY-NC", "Creative Commons Attribution-NonCommercial"),
    "cc-by-nd": ("CC BY-ND", "Creative Commons Attribution-NoDerivatives"),
    "cc-by-sa": ("CC BY-SA", "Creative Commons Attribution-ShareAlike"),
    "cc0": ("CC0-1.0",),
    "cddl": ("Common Development and Distribution License", "CDDL-1.0", "CDDL-1.1"),
    "epl": ("Eclipse Public License", "EPL-1.0", "EPL-2.0"),
    "eupl": ("European Union Public Licence", "EUPL-1.1", "EUPL-1.2"),
    "gfdl": ("GNU Free Documentation License", "GFDL-1.2", "GFDL-1.3"),
    "gpl": ("GNU GPL", "GPL-2.0", "GPL-3.0", "GPLv2", "GPLv3"),
    "isc": ("ISC License",),
    "lgpl": (
        "Lesser General Public License",
        "LGPL-2.1",
        "LGPL-3.0",
        "LGPLv2",
        "LGPLv3",
    ),
    "mit": ("MIT License",),
    "mpl": ("Mozilla Public License", "MPL-1.1", "MPL-2.0"),
    "odbl": ("Open Database License", "ODbL-1.0"),
    "ofl": ("SIL Open Font License", "OFL-1.1"),
    "zlib": ("zlib License",),
}

# SPDX identifiers that are also common words or product names, so they only match after the SPDX tag.
TAGGED = {
    "apache-2.0": "Apache",
    "isc": "ISC",
    "mit": "MIT",
    "unlicense": "Unlicense",
    "zlib": "Zlib",
}

# Grant and condition clauses of standard notices. Disclaimers are too similar to distinguish licenses.
NOTICES = {
    "apache-2.0": (
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file '
        "except in compliance with the License. You may obtain a copy of the License at",
    ),
    "bsd": (
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met",
        "Redistributions of source code must retain the above copyright notice, this list of "
        "conditions and the following disclaimer. Redistributions in binary form must reproduce "
        "the above copyright notice, this list of conditions and the following disclaimer in the "
        "documentation and/or other materials provided with the distribution.",
    ),
    "gpl": (
        "free software: you can redistribute it and/or modify it under the terms of the GNU "
        "General Public License as published by the Free Software Foundation",
    ),
    "isc": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted",
    ),
    "mit": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        "software and associated documentation files",
        "to deal in the Software without restriction, including without limitation the rights to "
        "use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the "
        "Software, and to permit persons to whom the Software is furnished to do so, subject to "
        "the following conditions: The above copyright notice and this permission notice shall be "
        "included in all copies or substantial portions of the Software.",
    ),
    "mpl": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a "
        "copy of the MPL was not distributed with this file, You can obtain one at",
    ),
    "unlicense": (
        "This is free and unencumbered software released into the public domain",
        "Anyone is free to copy, modify, publish, use, compile, sell, or distribute this software, "
        "either in source code form or as a compiled binary, for any purpose, commercial or "
        "non-commercial, and by any means.",
    ),
    "zlib": (
        "Permission is granted to anyone to use this software for any purpose, including "
        "commercial applications, and to alter it and redistribute it freely, subject to the "
        "following restrictions: The origin of this software must not be misrepresented; you must "
        "not claim that you wrote the original software. If you use this software in a product, "
        "an acknowledgment in the product documentation would be appreciated but is not required.",
    ),
}

TEMPLATES = (
    *(Template(label, phrase, verbatim=True) for label, phrase in PHRASES.items()),
    *(Template(label, name) for label, names in NAMES.items() for name in names),
    *(
        Template(label, f"SPDX-License-Identifier: {name}")
        for label, name in TAGGED.items()
    ),
    *(Template(label, text) for label, texts in NOTICES.items() for text in texts),
)
