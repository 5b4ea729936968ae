"""Templates for detecting common licences by their names and published notices."""

from gistmill.llm.kernels.license_matching import Template

PHRASES = (
    Template("mit", "under the mit license", literal=True),
    Template("apache-2", "apache license version 2", literal=True),
    Template("cc-by-nc", "cc by nc", literal=True),
)

# (label, qualifier before "General Public License", version)
_GNU = (
    ("gpl-2", "", "2"),
    ("gpl-3", "", "3"),
    ("lgpl-2.1", "Lesser", "2.1"),
    ("lgpl-3", "Lesser", "3"),
    ("agpl-3", "Affero", "3"),
)
_GNU_PHRASE_FORMATS = (
    "GNU {kind} General Public License, version {version}",
    "GNU {kind} General Public License v{version}",
    "is free software: you can redistribute it and/or modify it under the terms of the GNU {kind} "
    "General Public License as published by the Free Software Foundation, either version {version} "
    "of the License, or (at your option) any later version.",
)

# Creative Commons licence names, keyed by abbreviation.
_CREATIVE_COMMONS = {
    "cc-by": "Attribution",
    "cc-by-sa": "Attribution-ShareAlike",
    "cc-by-nd": "Attribution-NoDerivatives",
    "cc-by-nc": "Attribution-NonCommercial",
    "cc-by-nc-sa": "Attribution-NonCommercial-ShareAlike",
    "cc-by-nc-nd": "Attribution-NonCommercial-NoDerivatives",
}
_CREATIVE_COMMONS_VERSIONS = ("2.0", "3.0", "4.0")

# The identifiers that follow "SPDX-License-Identifier:" in source files.
_SPDX = {
    "mit": "MIT",
    "apache-2": "Apache-2.0",
    "gpl-2": "GPL-2.0",
    "gpl-3": "GPL-3.0",
    "lgpl-2.1": "LGPL-2.1",
    "lgpl-3": "LGPL-3.0",
    "agpl-3": "AGPL-3.0",
    "bsd-2": "BSD-2-Clause",
    "bsd-3": "BSD-3-Clause",
    "isc": "ISC",
    "mpl-2": "MPL-2.0",
    "unlicense": "Unlicense",
}

_BSD_CONDITIONS = (
    "Redistribution and use in source and binary forms, with or without modification, are "
    "permitted provided that the following conditions are met: Redistributions of source code "
    "must retain the above copyright notice, this list of conditions and the following "
    "disclaimer. Redistributions in binary form must reproduce the above copyright notice, this "
    "list of conditions and the following disclaimer in the documentation and/or other materials "
    "provided with the distribution."
)

NOTICES = (
    Template(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        'software and associated documentation files (the "Software"), to deal in the Software '
        "without restriction, including without limitation the rights to use, copy, modify, "
        "merge, publish, distribute, sublicense, and/or sell copies of the Software, and to "
        "permit persons to whom the Software is furnished to do so, subject to the following "
        "conditions: The above copyright notice and this permission notice shall be included in "
        "all copies or substantial portions of the Software.",
    ),
    Template(
        "apache-2",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this '
        "file except in compliance with the License. You may obtain a copy of the License at "
        "Unless required by applicable law or agreed to in writing, software distributed under "
        'the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY '
        "KIND, either express or implied.",
    ),
    Template("bsd-2", _BSD_CONDITIONS),
    Template(
        "bsd-3",
        f"{_BSD_CONDITIONS} Neither the name of the copyright holder nor the names of its "
        "contributors may be used to endorse or promote products derived from this software "
        "without specific prior written permission.",
    ),
    Template(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted, provided that the above copyright notice and this "
        "permission notice appear in all copies.",
    ),
    Template(
        "mpl-2",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a "
        "copy of the MPL was not distributed with this file, You can obtain one at",
    ),
    Template("mpl-2", "Mozilla Public License Version 2.0"),
    Template(
        "unlicense",
        "This is free and unencumbered software released into the public domain. Anyone is free to "
        "copy, modify, publish, use, compile, sell, or distribute this software, either in source "
        "code form or as a compiled binary, for any purpose, commercial or non-commercial, and by "
        "any means.",
    ),
    Template("cc0", "CC0 1.0"),
    Template("all-rights-reserved", "All rights reserved."),
)

TEMPLATES = (
    *PHRASES,
    *NOTICES,
    *(
        Template(label, phrase_format.format(kind=kind, version=version))
        for label, kind, version in _GNU
        for phrase_format in _GNU_PHRASE_FORMATS
    ),
    *(
        Template(label, f"{name} {version}")
        for label, terms in _CREATIVE_COMMONS.items()
        for name in (label, f"Creative Commons {terms}")
        for version in _CREATIVE_COMMONS_VERSIONS
    ),
    *(
        Template(label, f"SPDX-License-Identifier: {name}")
        for label, name in _SPDX.items()
    ),
)
