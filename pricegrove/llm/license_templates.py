"""Text templates for detecting common licenses."""

import re
from importlib.resources import files

_BSD_CONDITIONS = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
    "the following conditions are met: 1. Redistributions of source code must retain the above copyright notice, "
    "this list of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the "
    "above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other "
    "materials provided with the distribution. "
)
_BSD_ENDORSEMENT = (
    "3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or "
    "promote products derived from this software without specific prior written permission. "
)
_BSD_DISCLAIMER = (
    'This software is provided by the copyright holders and contributors "as is" and any express or implied '
    "warranties, including, but not limited to, the implied warranties of merchantability and fitness for a "
    "particular purpose are disclaimed."
)

# SPDX identifier, name and version of the GNU licenses.
_GNU_LICENSES = (
    ("GPL-2.0", "General Public License", "2"),
    ("GPL-3.0", "General Public License", "3"),
    ("LGPL-2.1", "Lesser General Public License", "2.1"),
    ("LGPL-3.0", "Lesser General Public License", "3"),
    ("AGPL-3.0", "Affero General Public License", "3"),
)
# Abbreviation and name of the Creative Commons 4.0 licenses.
_CREATIVE_COMMONS_LICENSES = (
    ("BY", "Attribution"),
    ("BY-SA", "Attribution-ShareAlike"),
    ("BY-ND", "Attribution-NoDerivatives"),
    ("BY-NC", "Attribution-NonCommercial"),
    ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
    ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
)

PROPRIETARY = "LicenseRef-Proprietary"

# SPDX identifiers paired with the standard notices and key clauses of their licenses.
_LICENSE_NOTICES = [
    ("MIT", "Licensed under the MIT License."),
    (
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        'associated documentation files (the "Software"), to deal in the Software without restriction, including '
        "without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell "
        "copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the "
        "following conditions: The above copyright notice and this permission notice shall be included in all "
        'copies or substantial portions of the Software. The software is provided "as is", without warranty of any '
        "kind, express or implied, including but not limited to the warranties of merchantability, fitness for a "
        "particular purpose and noninfringement.",
    ),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    (
        "Apache-2.0",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License. You may obtain a copy of the License at "
        "http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing, "
        'software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR '
        "CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language governing "
        "permissions and limitations under the License.",
    ),
    ("BSD-2-Clause", "Licensed under the BSD 2-Clause License."),
    ("BSD-2-Clause", _BSD_CONDITIONS + _BSD_DISCLAIMER),
    ("BSD-3-Clause", "Licensed under the BSD 3-Clause License."),
    ("BSD-3-Clause", _BSD_CONDITIONS + _BSD_ENDORSEMENT + _BSD_DISCLAIMER),
    ("ISC", "Licensed under the ISC License."),
    (
        "ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ),
    (
        "MPL-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL "
        "was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.",
    ),
    ("MPL-2.0", "Licensed under the Mozilla Public License, Version 2.0"),
    *(
        (spdx_id, f"Licensed under the GNU {name}, version {version}.")
        for spdx_id, name, version in _GNU_LICENSES
    ),
    *(
        (
            spdx_id,
            f"This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
            f"{name} as published by the Free Software Foundation, either version {version} of the License, or (at "
            f"your option) any later version.",
        )
        for spdx_id, name, version in _GNU_LICENSES
    ),
    *(
        (f"CC-{abbrev}-4.0", f"This work is licensed under CC {abbrev} 4.0.")
        for abbrev, _ in _CREATIVE_COMMONS_LICENSES
    ),
    *(
        (
            f"CC-{abbrev}-4.0",
            f"This work is licensed under a Creative Commons {name} 4.0 International License.",
        )
        for abbrev, name in _CREATIVE_COMMONS_LICENSES
    ),
    ("CC0-1.0", "Dedicated to the public domain under CC0 1.0 Universal."),
    (
        "Unlicense",
        "This is free and unencumbered software released into the public domain.",
    ),
]

# Regex replacements that derive a license variant from the text of its closest base license.
# Without these, the full text of a stricter variant would be misclassified as the base license.
_NON_COMMERCIAL_REPLACEMENTS = {
    r"Attribution(?=(-\w+)? 4\.0 International)": "Attribution-NonCommercial",
    r"BY-SA": "BY-NC-SA",
    r"Attribution and ShareAlike": "Attribution, NonCommercial, and ShareAlike",
    r"(?=\b\w\. Share means)": (
        "NonCommercial means not primarily intended for or directed towards commercial advantage or monetary "
        "compensation. For purposes of this Public License, the exchange of the Licensed Material for other material "
        "subject to Copyright and Similar Rights by digital file-sharing or similar means is NonCommercial provided "
        "there is no payment of monetary compensation in connection with the exchange. "
    ),
    r"in whole or in part(?=; and)|reproduce, and Share Adapted Material|contents of the database(?=;)": (
        r"\g<0> for NonCommercial purposes only"
    ),
    r"to collect such royalties": (
        r"\g<0>, including when the Licensed Material is used other than for NonCommercial purposes"
    ),
}
_NO_DERIVATIVES_REPLACEMENTS = {
    r"(?= 4\.0 International)": "-NoDerivatives",
    r"b\. Adapter's License means.*?Public License\. | \(including in modified form\)": "",
    r"produce, reproduce, and Share": "produce and reproduce, but not Share,",
    r"4\. If You Share Adapted Material You produce.*?Public License\.": (
        "For the avoidance of doubt, You do not have permission under this Public License to Share Adapted Material."
    ),
    r"contents of the database[\w ]*(?=;)": r"\g<0>, provided You do not Share Adapted Material",
}
_AFFERO_REPLACEMENTS = {
    r"(?i)GNU (?=General Public License)": "GNU Affero ",
    r"29 June 2007": "19 November 2007",
    r"software and other kinds of works": (
        r"\g<0>, specifically designed to ensure cooperation with the community in the case of network server software"
    ),
    r"To protect your rights.*?(?=The precise terms)": (
        "Developers that use our General Public Licenses protect your rights with two steps: (1) assert copyright on "
        "the software, and (2) offer you this License which gives you legal permission to copy, distribute and/or "
        "modify the software. The GNU Affero General Public License is designed specifically to ensure that, in such "
        "cases, the modified source code becomes available to the community. It requires the operator of a network "
        "server to provide the source code of the modified version running there to the users of that server. "
    ),
    r"13\. Use with the GNU Affero General Public License\.": (
        "13. Remote Network Interaction; Use with the GNU General Public License. Notwithstanding any other "
        "provision of this License, if you modify the Program, your modified version must prominently offer all "
        "users interacting with it remotely through a computer network (if your version supports such interaction) "
        "an opportunity to receive the Corresponding Source of your version by providing access to the Corresponding "
        "Source from a network server at no charge, through some standard or customary means of facilitating copying "
        "of software."
    ),
    r" The GNU Affero General Public License does not permit incorporating.*": "",
}


def _load_full_text(spdx_id: str, *replacement_maps: dict[str, str]) -> str:
    text = (
        files("pricegrove.llm")
        .joinpath("license_texts", f"{spdx_id}.txt")
        .read_text(encoding="utf-8")
    )
    for replacements in replacement_maps:
        for pattern, replacement in replacements.items():
            text = re.sub(pattern, replacement, " ".join(text.split()))
    return text


_BUNDLED_SPDX_IDS = "Apache-2.0 MPL-2.0 GPL-2.0 GPL-3.0 LGPL-2.1 LGPL-3.0 CC-BY-4.0 CC-BY-SA-4.0 CC0-1.0".split()

# Full texts of the long licenses. Those derived from a base license are approximations, for matching only.
FULL_TEXTS = {
    **{spdx_id: _load_full_text(spdx_id) for spdx_id in _BUNDLED_SPDX_IDS},
    "AGPL-3.0": _load_full_text("GPL-3.0", _AFFERO_REPLACEMENTS),
    "CC-BY-ND-4.0": _load_full_text("CC-BY-4.0", _NO_DERIVATIVES_REPLACEMENTS),
    "CC-BY-NC-4.0": _load_full_text("CC-BY-4.0", _NON_COMMERCIAL_REPLACEMENTS),
    "CC-BY-NC-SA-4.0": _load_full_text("CC-BY-SA-4.0", _NON_COMMERCIAL_REPLACEMENTS),
    "CC-BY-NC-ND-4.0": _load_full_text(
        "CC-BY-4.0", _NON_COMMERCIAL_REPLACEMENTS, _NO_DERIVATIVES_REPLACEMENTS
    ),
}

TEMPLATES = (
    *_LICENSE_NOTICES,
    *FULL_TEXTS.items(),
    *(
        (spdx_id, f"SPDX-License-Identifier: {spdx_id}")
        for spdx_id in dict(_LICENSE_NOTICES)
    ),
    (PROPRIETARY, "All rights reserved."),
)
