"""Templates for license matching: the published notices and opening clauses of common licenses, by SPDX identifier."""

_GNU_HEADER = (
    "This program is free software; you can redistribute it and/or modify it under the terms of the {name} as "
    "published by the Free Software Foundation; either version {version} of the License, or (at your option) any "
    "later version. This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without "
    "even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the {name} for more details."
)

_BSD_CONDITIONS = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
    "the following conditions are met: Redistributions of source code must retain the above copyright notice, this "
    "list of conditions and the following disclaimer. Redistributions in binary form must reproduce the above "
    "copyright notice, this list of conditions and the following disclaimer in the documentation and/or other "
    "materials provided with the distribution."
)

_BSD_ENDORSEMENT = (
    "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
    "products derived from this software without specific prior written permission."
)


def _build_notices(*names: str) -> list[str]:
    prefixes = ("Licensed", "Released", "This work is licensed")
    return [f"{prefix} under the {name}" for name in names for prefix in prefixes]


def _gnu_templates(name: str, version: str) -> list[str]:
    return [
        *_build_notices(f"{name}, version {version}"),
        _GNU_HEADER.format(name=name, version=version),
    ]


def _creative_commons_templates(short_name: str, long_name: str) -> list[str]:
    return _build_notices(
        f"CC {short_name} 4.0",
        f"Creative Commons {long_name} 4.0 International License",
    )


_TEMPLATES_BY_LICENSE = {
    "MIT": [
        *_build_notices("MIT License"),
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction, including without '
        "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the "
        "Software, and to permit persons to whom the Software is furnished to do so, subject to the following "
        "conditions: The above copyright notice and this permission notice shall be included in all copies or "
        "substantial portions of the Software.",
    ],
    "Apache-2.0": [
        *_build_notices("Apache License, Version 2.0"),
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License. You may obtain a copy of the License at apache.org/licenses/LICENSE-2.0. Unless "
        "required by applicable law or agreed to in writing, software distributed under the License is distributed on "
        'an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License '
        "for the specific language governing permissions and limitations under the License.",
    ],
    "BSD-2-Clause": [*_build_notices("BSD 2-Clause License"), _BSD_CONDITIONS],
    "BSD-3-Clause": [
        *_build_notices("BSD 3-Clause License"),
        f"{_BSD_CONDITIONS} {_BSD_ENDORSEMENT}",
    ],
    "ISC": [
        *_build_notices("ISC License"),
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ],
    "MPL-2.0": [
        *_build_notices("Mozilla Public License, version 2.0"),
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was "
        "not distributed with this file, You can obtain one at mozilla.org/MPL/2.0.",
    ],
    "GPL-2.0": _gnu_templates("GNU General Public License", "2"),
    "GPL-3.0": _gnu_templates("GNU General Public License", "3"),
    "LGPL-2.1": _gnu_templates("GNU Lesser General Public License", "2.1"),
    "LGPL-3.0": _gnu_templates("GNU Lesser General Public License", "3"),
    "AGPL-3.0": _gnu_templates("GNU Affero General Public License", "3"),
    "CC-BY-4.0": _creative_commons_templates("BY", "Attribution"),
    "CC-BY-SA-4.0": _creative_commons_templates("BY-SA", "Attribution-ShareAlike"),
    "CC-BY-NC-4.0": _creative_commons_templates("BY-NC", "Attribution-NonCommercial"),
    "CC-BY-ND-4.0": _creative_commons_templates("BY-ND", "Attribution-NoDerivatives"),
    "CC0-1.0": _build_notices("CC0 1.0 Universal Public Domain Dedication"),
    "Unlicense": [
        "This is free and unencumbered software released into the public domain."
    ],
}

# (license ID, template text) pairs.
TEMPLATES = (
    *(
        (license_id, template)
        for license_id, templates in _TEMPLATES_BY_LICENSE.items()
        for template in templates
    ),
    *(
        (license_id, f"SPDX-License-Identifier: {license_id}")
        for license_id in _TEMPLATES_BY_LICENSE
    ),
    ("LicenseRef-All-Rights-Reserved", "All rights reserved."),
)
