"""Text templates for common licences, used to train the classifier and confirm its predictions."""

from __future__ import annotations

from dataclasses import dataclass

UNKNOWN = "unknown"


@dataclass(frozen=True)
class LicenseFamily:
    """A licence family, defined by its `names`, `versions` and `clauses` from the licence text.

    `vague_names` also occur in ordinary text, so they match only as part of a notice.
    `reservations` (e.g. "All rights reserved") also occur in the headers of other licences, so
    they count only when no other licence is found.
    """

    name: str
    names: tuple[str, ...] = ()
    versions: tuple[str, ...] = ()
    clauses: tuple[str, ...] = ()
    vague_names: tuple[str, ...] = ()
    reservations: tuple[str, ...] = ()

    def templates(self) -> list[str]:
        """Return the template texts used to confirm a prediction of this family."""
        notice_templates = [
            *_MINIMAL_NOTICE_TEMPLATES,
            *(f"{{}} {version}" for version in self.versions),
        ]
        vague_name_notices = [
            template.format(name)
            for name in self.vague_names
            for template in notice_templates
        ]
        return [*self.names, *self.clauses, *vague_name_notices]


_MINIMAL_NOTICE_TEMPLATES = ("{} License", "License: {}", "Licensed under {}")
_CC_VERSIONS = ("2.0", "2.5", "3.0", "3.0 Unported", "4.0", "4.0 International License")

FAMILIES = (
    LicenseFamily(
        "agpl",
        ("GNU Affero General Public License", "AGPL", "AGPLv3"),
        ("version 3", "3.0"),
    ),
    LicenseFamily(
        "apache",
        ("Apache License", "Apache Software License", "Apache-2.0"),
        ("Version 2.0", "1.1"),
        (
            "You may not use this file except in compliance with the License.",
            "Unless required by applicable law or agreed to in writing, software distributed under "
            'the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF '
            "ANY KIND, either express or implied.",
        ),
    ),
    LicenseFamily(
        "bsd",
        ("BSD License", "BSD-style license", "BSD 2-Clause", "BSD 3-Clause"),
        clauses=(
            "Redistribution and use in source and binary forms, with or without modification, are "
            "permitted provided that the following conditions are met:",
            "Redistributions of source code must retain the above copyright notice, this list of "
            "conditions and the following disclaimer.",
        ),
    ),
    LicenseFamily(
        "cc-by", ("Creative Commons Attribution",), _CC_VERSIONS, vague_names=("CC BY",)
    ),
    LicenseFamily(
        "cc-by-nc",
        (
            "Creative Commons Attribution-NonCommercial",
            "Creative Commons Attribution-NonCommercial-ShareAlike",
            "Creative Commons Attribution-NonCommercial-NoDerivatives",
            "CC BY-NC",
            "CC BY-NC-SA",
            "CC BY-NC-ND",
        ),
        _CC_VERSIONS,
    ),
    LicenseFamily(
        "cc-by-nd",
        ("Creative Commons Attribution-NoDerivatives", "CC BY-ND"),
        _CC_VERSIONS,
    ),
    LicenseFamily(
        "cc-by-sa",
        ("Creative Commons Attribution-ShareAlike", "CC BY-SA"),
        _CC_VERSIONS,
    ),
    LicenseFamily(
        "gpl",
        ("GNU General Public License", "GPL", "GPLv2", "GPLv3"),
        ("version 2", "version 3", "3.0 or later"),
        (
            "This program is free software: you can redistribute it and/or modify it under the "
            "terms of the GNU General Public License as published by the Free Software Foundation.",
        ),
    ),
    LicenseFamily(
        "lgpl",
        (
            "GNU Lesser General Public License",
            "GNU Library General Public License",
            "LGPL",
        ),
        ("version 2.1", "3.0"),
        (
            "This library is free software; you can redistribute it and/or modify it under the "
            "terms of the GNU Lesser General Public License as published by the Free Software "
            "Foundation.",
        ),
    ),
    LicenseFamily(
        "mit",
        ("MIT License", "MIT licensed", "SPDX-License-Identifier: MIT"),
        clauses=(
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
            "software and associated documentation files, to deal in the Software without "
            "restriction.",
            "The above copyright notice and this permission notice shall be included in all copies "
            "or substantial portions of the Software.",
        ),
    ),
    LicenseFamily(
        "mpl",
        ("Mozilla Public License", "MPL-2.0"),
        ("v. 2.0", "Version 1.1"),
        (
            "If a copy of the MPL was not distributed with this file, You can obtain one.",
        ),
    ),
    LicenseFamily(
        "proprietary",
        reservations=(
            "All rights reserved.",
            "Alle Rechte vorbehalten.",
            "Tous droits réservés.",
            "Todos los derechos reservados.",
        ),
        clauses=(
            "Proprietary and confidential.",
            "Unauthorized copying of this file, via any medium, is strictly prohibited.",
            "No part of this publication may be reproduced without prior written permission.",
        ),
    ),
    LicenseFamily(
        "public-domain",
        ("CC0", "Creative Commons Zero", "Public Domain Dedication", "Unlicense"),
        ("1.0 Universal",),
        (
            "This is free and unencumbered software released into the public domain.",
            "This work is dedicated to the public domain.",
        ),
    ),
)

# Generic notice sentences with a placeholder for the licence name.
NOTICE_TEMPLATES = (
    "{}",
    "License: {}",
    "Licensed under {}.",
    "Licensed under the {}.",
    "Released under the {}.",
    "Distributed under the terms of the {}.",
    "This work is licensed under a {}.",
    "This project is published under the {}; see the LICENSE file for details.",
    "Text is available under the {}; additional terms may apply.",
    "Use of this source code is governed by the {}.",
    "This Source Code Form is subject to the terms of the {}.",
    "SPDX-License-Identifier: {}",
    "Copyright (c) the authors. All rights reserved. Licensed under the {}.",
    "All rights reserved. Use is governed by a {} that can be found in the LICENSE file.",
    "This file is not a product, and is no longer maintained. Released under the {}.",
)

# Components of sentences that grant a licence or, when negated, deny it. The model is trained on
# both forms, so that the negated verb is the only feature that distinguishes them.
SUBJECTS = ("This file is", "This work is", "The code was", "These images are", "")
NEGATIONS = ("not", "no longer", "never")
GRANT_PHRASES = (
    "licensed under",
    "released under",
    "distributed under",
    "published under",
    "available under",
    "covered by",
    "under",
)

# Synthetic sentences that share vocabulary with licence notices but do not grant a licence.
HARD_NEGATIVES = (
    "She renewed her driving license at the office.",
    "The restaurant is licensed to serve wine under the new rules.",
    "The prisoner was released under the terms of the amnesty.",
    "The general public is invited to the opening.",
    "He studied at MIT and later earned a pilot's license.",
    "The Apache web server was upgraded to version 2.",
    "The gnu is an antelope of the African plains.",
    "The House of Commons debated the creative industries.",
    "All seats are reserved, and human rights are on the agenda.",
    "Mozilla released a new version of its browser to the public.",
    "The domain name was registered by a public library.",
    "Permission to land was granted free of charge.",
    "Send the report by mail and cc the authors.",
    "Add me in cc by tomorrow, please.",
    "The attribution of the painting is disputed.",
    "Licensed under the terms of a separate agreement.",
    "This work is published under a pen name.",
    "See the LICENSE file for details.",
    "Copyright (c) the authors.",
    "The source code of this program is distributed as a binary file.",
)
