"""Names, standard notices and short texts of common public licences, by SPDX identifier.

Long licences are detected by their titles and notices. Use ``load_templates`` to load full texts from a folder.
"""

from __future__ import annotations

from collections.abc import Iterator
from pathlib import Path
from typing import NamedTuple

# Licence terms that are present but unrecognized. They need manual review and block inheritance from parent folders.
UNKNOWN = "unknown"
# "All rights reserved" often appears alongside a licence grant, so any licence takes precedence over it.
RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"

# An SPDX tag takes precedence in a source file; a title only matches in a licence file.
TAG, NOTICE, TITLE = "tag", "notice", "title"


class Template(NamedTuple):
    """A reference text used to detect a licence.

    Short templates may differ by only a word or a version number, so ``marks`` lists the phrases that a
    passage must contain. This lets them use a lower ``min_cosine`` than the scan's default.
    """

    license: str
    text: str
    marks: tuple[str, ...] = ()
    min_cosine: float | None = None
    kind: str = NOTICE


def load_templates(folder: str) -> list[Template]:
    """Load a template from each ``<identifier>.txt`` file in a local folder on the driver."""
    return [
        Template(path.stem, path.read_text("utf-8"))
        for path in sorted(Path(folder).glob("*.txt"))
    ]


# (SPDX identifier, name, version)
_GNU_LICENSES = (
    ("GPL-1.0", "GNU General Public License", "1"),
    ("GPL-2.0", "GNU General Public License", "2"),
    ("GPL-3.0", "GNU General Public License", "3"),
    ("LGPL-2.0", "GNU Library General Public License", "2"),
    ("LGPL-2.1", "GNU Lesser General Public License", "2.1"),
    ("LGPL-3.0", "GNU Lesser General Public License", "3"),
    ("AGPL-3.0", "GNU Affero General Public License", "3"),
)
_LICENSE_NAMES = (
    *_GNU_LICENSES,
    ("GFDL-1.3", "GNU Free Documentation License", "1.3"),
    ("MIT", "MIT License", None),
    ("ISC", "ISC License", None),
    ("BSD-2-Clause", "BSD 2-Clause License", None),
    ("BSD-3-Clause", "BSD 3-Clause License", None),
    ("Apache-2.0", "Apache License", "2.0"),
    ("MPL-1.1", "Mozilla Public License", "1.1"),
    ("MPL-2.0", "Mozilla Public License", "2.0"),
    ("EPL-1.0", "Eclipse Public License", "1.0"),
    ("EPL-2.0", "Eclipse Public License", "2.0"),
    ("BUSL-1.1", "Business Source License", "1.1"),
    ("SSPL-1.0", "Server Side Public License", "1"),
    ("Elastic-2.0", "Elastic License", "2.0"),
    ("Unlicense", "Unlicense", None),
    ("CC0-1.0", "CC0 1.0 Universal", None),
    ("CC-BY-4.0", "Attribution 4.0 International", None),
    ("CC-BY-SA-4.0", "Attribution-ShareAlike 4.0 International", None),
    ("CC-BY-ND-4.0", "Attribution-NoDerivatives 4.0 International", None),
    ("CC-BY-NC-4.0", "Attribution-NonCommercial 4.0 International", None),
    ("CC-BY-NC-SA-4.0", "Attribution-NonCommercial-ShareAlike 4.0 International", None),
    (
        "CC-BY-NC-ND-4.0",
        "Attribution-NonCommercial-NoDerivatives 4.0 International",
        None,
    ),
)

_GNU_NOTICE = (
    "This program is free software: you can redistribute it and/or modify it under the terms of the {name}"
    " as published by the Free Software Foundation, either version {version} of the License, or (at your"
    " option) any later version."
)
_APACHE_NOTICE = (
    'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in'
    " compliance with the License. You may obtain a copy of the License at"
)
_MPL_NOTICE = (
    "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of"
    " the MPL was not distributed with this file, You can obtain one at"
)
_MIT_GRANT = (
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and"
    ' associated documentation files (the "Software"), to deal in the Software without restriction,'
    " including without limitation the rights to use, copy, modify, merge, publish, distribute,"
    " sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is"
    " furnished to do so, subject to the following conditions:"
)
_ISC_GRANT = (
    "Permission to use, copy, modify, and/or distribute this software for any purpose with or without"
    " fee is hereby granted, provided that the above copyright notice and this permission notice appear"
    " in all copies."
)
_BSD_OPENING = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted"
    " provided that the following conditions are met:"
)
_BSD_TERMS = (
    f"{_BSD_OPENING} Redistributions of source code must retain the above copyright notice, this list of"
    " conditions and the following disclaimer. Redistributions in binary form must reproduce the above"
    " copyright notice, this list of conditions and the following disclaimer in the documentation and/or"
    " other materials provided with the distribution."
)
_BSD_ADVERTISING = (
    "All advertising materials mentioning features or use of this software must display the following"
    " acknowledgement: This product includes software developed by"
)
_BSD_ENDORSEMENT = (
    "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or"
    " promote products derived from this software without specific prior written permission."
)
_BSD_DISCLAIMER = (
    'This software is provided by the copyright holders and contributors "as is" and any express or implied'
    " warranties, including, but not limited to, the implied warranties of merchantability and fitness for"
    " a particular purpose are disclaimed. In no event shall the copyright holder or contributors be liable"
    " for any direct, indirect, incidental, special, exemplary, or consequential damages"
)
_PROPRIETARY = (
    "Unauthorized copying of this file, via any medium, is strictly prohibited."
)

# Cosine thresholds for exact matches, matches that allow extra text, and matches on a generic phrase only.
_VERBATIM, _MARKED, _FRAME = 0.99, 0.25, 0.05


def _build_name_templates(
    spdx: str, name: str, version: str | None
) -> Iterator[Template]:
    title, required_phrases = (
        (f"{name}, Version {version}", (name, version)) if version else (name, (name,))
    )
    yield Template(spdx, title, required_phrases, _MARKED)
    yield Template(
        spdx, f"This work is licensed under the {title}", required_phrases, _MARKED
    )
    yield Template(spdx, f"Licensed under {spdx}", (f"under {spdx}",))
    is_gnu = (spdx, name, version) in _GNU_LICENSES
    if is_gnu:
        yield Template(
            spdx,
            _GNU_NOTICE.format(name=name, version=version),
            (name, f"version {version}"),
        )
    for suffix in ("", "-only", "-or-later") if is_gnu else ("",):
        yield Template(
            spdx, f"SPDX-License-Identifier: {spdx}{suffix}", (spdx,), _VERBATIM, TAG
        )


TEMPLATES = (
    *(
        template
        for entry in _LICENSE_NAMES
        for template in _build_name_templates(*entry)
    ),
    Template("Apache-2.0", _APACHE_NOTICE, ("Apache License, Version 2.0",), _MARKED),
    Template("MPL-2.0", _MPL_NOTICE, ("Mozilla Public License, v. 2.0",), _MARKED),
    Template("MIT", _MIT_GRANT),
    Template("ISC", _ISC_GRANT),
    Template("BSD-2-Clause", f"{_BSD_TERMS} {_BSD_DISCLAIMER}"),
    Template("BSD-3-Clause", f"{_BSD_TERMS} {_BSD_ENDORSEMENT} {_BSD_DISCLAIMER}"),
    Template(
        "BSD-4-Clause",
        f"{_BSD_TERMS} {_BSD_ADVERTISING} {_BSD_ENDORSEMENT} {_BSD_DISCLAIMER}",
    ),
    Template(
        "Unlicense",
        "This is free and unencumbered software released into the public domain.",
    ),
    Template(
        "LicenseRef-Proprietary",
        _PROPRIETARY,
        ("unauthorized copying", "prohibited"),
        _MARKED,
    ),
    Template(
        "LicenseRef-Proprietary", "Proprietary and confidential.", min_cosine=_MARKED
    ),
    Template(RIGHTS_RESERVED, "All rights reserved.", min_cosine=_MARKED),
    Template(UNKNOWN, "SPDX-License-Identifier:", min_cosine=_FRAME, kind=TAG),
    Template(UNKNOWN, _BSD_OPENING, min_cosine=_MARKED),
    Template(UNKNOWN, "Licensed under", min_cosine=_FRAME),
    Template(UNKNOWN, "License Agreement", min_cosine=_FRAME, kind=TITLE),
    Template(UNKNOWN, "Public License", min_cosine=_FRAME, kind=TITLE),
    Template(UNKNOWN, "License Version", min_cosine=_FRAME, kind=TITLE),
)
