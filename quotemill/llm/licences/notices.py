"""Standard licence notices, used as classifier training data and as reference texts for detected notices."""

UNKNOWN = "unknown"
NO_LICENCE = "none"

# Licence names as they appear in notices, by family. UNKNOWN lists licences outside the supported families.
LICENCE_NAMES = {
    "MIT": ("the MIT License", "the Expat License"),
    "Apache": (
        "the Apache License, Version 2.0",
        "the Apache 2.0 License",
        "Apache-2.0",
    ),
    "BSD": (
        "the BSD License",
        "the BSD 3-Clause License",
        "the BSD 2-Clause License",
        "a BSD-style license",
    ),
    "ISC": ("the ISC License",),
    "GPL": (
        "the GNU General Public License",
        "the GNU General Public License, version 2",
        "the GNU General Public License, version 3",
        "the GNU GPL",
        "GPL-2.0",
        "GPL-3.0",
        "GPLv2",
        "GPLv3",
    ),
    "LGPL": (
        "the GNU Lesser General Public License",
        "the GNU LGPL",
        "LGPL-2.1",
        "LGPL-3.0",
    ),
    "AGPL": ("the GNU Affero General Public License", "the GNU AGPL", "AGPL-3.0"),
    "GFDL": ("the GNU Free Documentation License", "GFDL-1.3"),
    "MPL": (
        "the Mozilla Public License, v. 2.0",
        "the Mozilla Public License",
        "MPL-2.0",
    ),
    "CC-BY": (
        "CC BY 3.0",
        "CC BY 4.0",
        "a Creative Commons Attribution 4.0 International License",
    ),
    "CC-BY-SA": (
        "CC BY-SA 3.0",
        "CC BY-SA 4.0",
        "a Creative Commons Attribution-ShareAlike 4.0 International License",
    ),
    "CC-BY-ND": (
        "CC BY-ND 3.0",
        "CC BY-ND 4.0",
        "a Creative Commons Attribution-NoDerivatives 4.0 International License",
    ),
    "CC-BY-NC": (
        "CC BY-NC 3.0",
        "CC BY-NC 4.0",
        "CC BY-NC-SA 4.0",
        "CC BY-NC-ND 4.0",
        "a Creative Commons Attribution-NonCommercial 4.0 International License",
    ),
    "public-domain": ("CC0 1.0", "CC0", "the Unlicense"),
    UNKNOWN: (
        "the Artistic License",
        "the Boost Software License, Version 1.0",
        "the Common Development and Distribution License",
        "the Eclipse Public License, version 2.0",
        "the European Union Public Licence",
        "the Open Database License",
        "the Open Government Licence, version 3",
        "the SIL Open Font License",
        "the zlib License",
        "a custom license",
        "a separate agreement",
    ),
}

# Notice templates, each formatted with a name from LICENCE_NAMES.
NOTICE_TEMPLATES = (
    "Licensed under {}.",
    "Released under {}.",
    "Distributed under the terms of {}.",
    "This work is licensed under {}.",
    "This software is made available under {}.",
    "Use of this source code is governed by {}.",
    "License: {}",
    "SPDX-License-Identifier: {}",
)

# Excerpts from licence texts and their standard headers.
LICENCE_TEXTS = {
    "MIT": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files, to deal in the Software without restriction.",
        "The above copyright notice and this permission notice shall be included in all copies or substantial portions "
        "of the Software.",
        "SPDX-License-Identifier: MIT",
    ),
    "Apache": (
        "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance "
        "with the License.",
        "Unless required by applicable law or agreed to in writing, software distributed under the License is "
        "distributed on an AS IS BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND.",
    ),
    "BSD": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met.",
        "SPDX-License-Identifier: BSD-3-Clause",
    ),
    "ISC": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted.",
    ),
    "GPL": (
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation.",
    ),
    "LGPL": (
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser "
        "General Public License as published by the Free Software Foundation.",
    ),
    "AGPL": (
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero "
        "General Public License as published by the Free Software Foundation.",
    ),
    "MPL": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ),
    "public-domain": (
        "This is free and unencumbered software released into the public domain.",
        "This work has been dedicated to the public domain.",
        "This work is in the public domain.",
    ),
    "proprietary": (
        "All rights reserved.",
        "Copyright the authors. All rights reserved.",
        "No part of this publication may be reproduced without the prior written permission of the publisher.",
        "Proprietary and confidential. Unauthorized copying of this file is strictly prohibited.",
    ),
    # Hard negatives: ordinary sentences that use licence vocabulary but do not grant or reserve any rights.
    NO_LICENCE: (
        "The prisoner was released under guard.",
        "The album was released under a different name.",
        "Only a licensed electrician may do this work.",
        "Bring your fishing license and a copy of your passport.",
        "The museum is open to the general public, free of charge.",
        "They studied at MIT and wrote software for the Apache web server.",
        "Version 2.0 of this program is faster than version 3.",
        "All seats are reserved, and all members have the same rights.",
        "The source code is in this file, with its documentation.",
        "Food was distributed under the terms of the treaty.",
    ),
}


def standard_notices() -> list[tuple[str, str]]:
    """Return all templated notices, licence excerpts and hard negatives as ``(family, text)`` pairs."""
    templated = [
        (family, template.format(name))
        for family in LICENCE_NAMES
        for name in LICENCE_NAMES[family]
        for template in NOTICE_TEMPLATES
    ]
    return templated + [
        (family, text) for family in LICENCE_TEXTS for text in LICENCE_TEXTS[family]
    ]
