"""Common license notice texts, labelled with their SPDX identifiers."""

# Creative Commons license elements, mapped from abbreviation to full name.
_CREATIVE_COMMONS_TERMS = {
    "BY": "Attribution",
    "NC": "NonCommercial",
    "SA": "ShareAlike",
    "ND": "NoDerivatives",
}
_CREATIVE_COMMONS = ("BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND")

# GNU licenses as (SPDX identifier, full name, version).
_GNU = (
    ("GPL-2.0", "General Public License", "2"),
    ("GPL-3.0", "General Public License", "3"),
    ("LGPL-2.1", "Lesser General Public License", "2.1"),
    ("LGPL-3.0", "Lesser General Public License", "3"),
    ("AGPL-3.0", "Affero General Public License", "3"),
)

# Short declarations and distinctive sentences from the public license texts and standard headers.
_NOTICE_TEMPLATES = (
    ("MIT", "Released under the MIT License"),
    ("MIT", "Licensed under the MIT License"),
    (
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        'associated documentation files (the "Software"), to deal in the Software without restriction',
    ),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    (
        "BSD-2-Clause",
        "Redistribution and use in source and binary forms, with or without modification, are permitted "
        "provided that the following conditions are met",
    ),
    (
        "BSD-3-Clause",
        "nor the names of its contributors may be used to endorse or promote products derived from this "
        "software without specific prior written permission",
    ),
    (
        "ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee "
        "is hereby granted",
    ),
    (
        "MPL-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    ),
    ("EPL-2.0", "made available under the terms of the Eclipse Public License 2.0"),
    ("BSL-1.0", "Distributed under the Boost Software License, Version 1.0"),
    (
        "Unlicense",
        "This is free and unencumbered software released into the public domain",
    ),
    ("CC0-1.0", "CC0 1.0 Universal Public Domain Dedication"),
    ("LicenseRef-All-Rights-Reserved", "All rights reserved"),
)


def common_notices() -> list[tuple[str, str]]:
    """Return (SPDX identifier, notice text) pairs for common licenses."""
    notices = list(_NOTICE_TEMPLATES)
    for spdx_id, name, version in _GNU:
        notices.append((spdx_id, f"licensed under the GNU {name}, version {version}"))
        notices.append(
            (
                spdx_id,
                f"GNU {name} as published by the Free Software Foundation, either version {version}",
            )
        )
    for terms in _CREATIVE_COMMONS:
        full_name = "-".join(_CREATIVE_COMMONS_TERMS[term] for term in terms.split("-"))
        for version in ("3.0", "4.0"):
            notices.append(
                (f"CC-{terms}-{version}", f"Licensed under CC {terms} {version}")
            )
            notices.append(
                (f"CC-{terms}-{version}", f"Creative Commons {full_name} {version}")
            )
    standard_ids = [
        spdx_id for spdx_id in dict(notices) if not spdx_id.startswith("LicenseRef")
    ]
    return notices + [
        (spdx_id, f"SPDX-License-Identifier: {spdx_id}") for spdx_id in standard_ids
    ]
