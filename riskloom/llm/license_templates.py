"""License notice templates. Braces mark the key phrases required for a match."""

from __future__ import annotations

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """A license notice and its label. Base templates are reported even inside a longer match."""

    label: str
    text: str
    is_base: bool = False


_BSD_TERMS = """
    {Redistribution and use in source and binary forms}, with or without modification, are permitted
    provided that the following conditions are met: Redistributions of source code must retain the
    above copyright notice, this list of conditions and the following disclaimer. {Redistributions
    in binary form must reproduce} the above copyright notice, this list of conditions and the
    following disclaimer in the documentation and/or other materials provided with the distribution.
"""
_GNU_LICENSES = (
    ("gpl-2", "GNU General Public License", "2"),
    ("gpl-3", "GNU General Public License", "3"),
    ("lgpl-2.1", "GNU Lesser General Public License", "2.1"),
    ("lgpl-3", "GNU Lesser General Public License", "3"),
    ("agpl-3", "GNU Affero General Public License", "3"),
)
_GNU_NOTICES = (
    "licensed under the {{{name}}}, {{version {version}}}",
    """free software: you can redistribute it and/or modify it under the terms of the {{{name}}} as
    published by the Free Software Foundation, either {{version {version}}} of the License""",
)
_SPDX_IDS = {
    "mit": "MIT",
    "apache-2": "Apache-2.0",
    "bsd-2-clause": "BSD-2-Clause",
    "bsd-3-clause": "BSD-3-Clause",
    "isc": "ISC",
    "mpl-2": "MPL-2.0",
    "gpl-2": "GPL-2.0",
    "gpl-3": "GPL-3.0",
    "lgpl-2.1": "LGPL-2.1",
    "lgpl-3": "LGPL-3.0",
    "agpl-3": "AGPL-3.0",
}

# Standard notices and opening text of common public licenses.
TEMPLATES = (
    LicenseTemplate("mit", "{under the MIT license}", is_base=True),
    LicenseTemplate("apache-2", "{Apache License, Version 2}", is_base=True),
    LicenseTemplate("cc-by-nc", "{CC BY-NC}", is_base=True),
    LicenseTemplate(
        "mit",
        """{Permission is hereby granted, free of charge}, to any person obtaining a copy of this
        software and associated documentation files (the "Software"), to {deal in the Software
        without restriction}, including without limitation the rights to use, copy, modify, merge,
        publish, distribute, sublicense, and/or sell copies of the Software""",
    ),
    LicenseTemplate("bsd-2-clause", _BSD_TERMS),
    LicenseTemplate(
        "bsd-3-clause",
        _BSD_TERMS
        + """Neither the name of the copyright holder nor the names of its contributors may be used
        to {endorse or promote products} derived from this software""",
    ),
    LicenseTemplate(
        "isc",
        """Permission to use, copy, modify, and/or {distribute this software for any purpose with or
        without fee} is hereby granted, provided that the above copyright notice and this permission
        notice appear in all copies""",
    ),
    LicenseTemplate(
        "mpl-2", "subject to the terms of the {Mozilla Public License}, v. {2.0}"
    ),
    LicenseTemplate(
        "unlicense",
        "This is {free and unencumbered software} released into the public domain",
    ),
    LicenseTemplate("cc0", "{CC0 1.0} Universal"),
    LicenseTemplate("cc-by", "{CC BY 4.0}"),
    LicenseTemplate("cc-by", "{Creative Commons Attribution 4.0} International"),
    LicenseTemplate("cc-by-sa", "{CC BY-SA}"),
    LicenseTemplate("cc-by-sa", "{Creative Commons Attribution-ShareAlike}"),
    LicenseTemplate("cc-by-nd", "{CC BY-ND}"),
    LicenseTemplate("cc-by-nc", "{Creative Commons Attribution-NonCommercial}"),
    LicenseTemplate("cc-by-nc-sa", "{CC BY-NC-SA}"),
    LicenseTemplate("cc-by-nc-nd", "{CC BY-NC-ND}"),
    LicenseTemplate("all-rights-reserved", "{All rights reserved}"),
    *(
        LicenseTemplate(label, notice.format(name=name, version=version))
        for label, name, version in _GNU_LICENSES
        for notice in _GNU_NOTICES
    ),
    *(
        LicenseTemplate(label, f"{{SPDX-License-Identifier: {spdx_id}}}")
        for label, spdx_id in _SPDX_IDS.items()
    ),
)
