"""Default templates for matching licence names and notices."""

from muster.llm.kernels.license_index import Template

# Unversioned names of four licence families.
FAMILY_NAMES = (
    Template("gpl", "GNU General Public License"),
    Template("apache", "Apache License"),
    Template("cc-by", "CC BY"),
    Template("mit", "MIT License"),
)

_CREATIVE_COMMONS_TERMS = {
    "by": "Attribution",
    "by-sa": "Attribution ShareAlike",
    "by-nd": "Attribution NoDerivatives",
    "by-nc": "Attribution NonCommercial",
    "by-nc-sa": "Attribution NonCommercial ShareAlike",
    "by-nc-nd": "Attribution NonCommercial NoDerivatives",
}
_SPDX_IDS = (
    """agpl-3.0 apache-2.0 bsd-2-clause bsd-3-clause cc0-1.0 epl-2.0 gpl-2.0 gpl-3.0 isc
    lgpl-2.1 lgpl-3.0 mit mpl-2.0 unlicense""".split()
)

# Names that identify a specific version or set of terms.
PRECISE_NAMES = (
    Template("gpl-2.0", "GNU General Public License, version 2"),
    Template("gpl-3.0", "GNU General Public License, version 3"),
    Template("lgpl", "GNU Lesser General Public License"),
    Template("agpl", "GNU Affero General Public License"),
    Template("gfdl", "GNU Free Documentation License"),
    Template("apache-2.0", "Apache License, Version 2.0"),
    Template("apache-2.0", "Apache License 2.0"),
    Template("mpl", "Mozilla Public License"),
    Template("epl", "Eclipse Public License"),
    Template("cc0-1.0", "CC0 1.0"),
    Template("all-rights-reserved", "All rights reserved"),
    *(
        Template(f"cc-{code}", f"CC {code}")
        for code in _CREATIVE_COMMONS_TERMS
        if code != "by"
    ),
    *(
        Template(f"cc-{code}", f"Creative Commons {name}")
        for code, name in _CREATIVE_COMMONS_TERMS.items()
    ),
    *(
        Template(spdx_id, f"SPDX-License-Identifier: {spdx_id}")
        for spdx_id in _SPDX_IDS
    ),
)

_BSD_TERMS = """Redistribution and use in source and binary forms, with or without modification, are
    permitted provided that the following conditions are met: Redistributions of source code must
    retain the above copyright notice, this list of conditions and the following disclaimer.
    Redistributions in binary form must reproduce the above copyright notice, this list of
    conditions and the following disclaimer in the documentation and/or other materials provided
    with the distribution."""


def _gnu_notice(label: str, name: str, version: str) -> Template:
    return Template(
        label,
        f"""is free software: you can redistribute it and/or modify it under the terms of the {name}
        as published by the Free Software Foundation, either version {version} of the License""",
        (name, f"version {version}"),
    )


# The opening of each licence's standard notice, and the required phrases that distinguish it.
NOTICES = (
    _gnu_notice("gpl-2.0", "GNU General Public License", "2"),
    _gnu_notice("gpl-3.0", "GNU General Public License", "3"),
    _gnu_notice("lgpl-2.1", "GNU Lesser General Public License", "2.1"),
    _gnu_notice("lgpl-3.0", "GNU Lesser General Public License", "3"),
    _gnu_notice("agpl-3.0", "GNU Affero General Public License", "3"),
    Template(
        "apache-2.0",
        """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file
        except in compliance with the License. You may obtain a copy of the License at""",
        ("Apache", "2.0", "except in compliance"),
    ),
    Template(
        "mit",
        """Permission is hereby granted, free of charge, to any person obtaining a copy of this
        software and associated documentation files (the "Software"), to deal in the Software
        without restriction, including without limitation the rights to use, copy, modify, merge,
        publish, distribute, sublicense, and/or sell copies of the Software""",
        ("Permission is hereby granted", "free of charge", "without restriction"),
    ),
    Template(
        "bsd-2-clause", _BSD_TERMS, ("are permitted", "must retain", "must reproduce")
    ),
    Template(
        "bsd-3-clause",
        f"""{_BSD_TERMS} Neither the name of the copyright holder nor the names of its contributors
        may be used to endorse or promote products derived from this software without specific prior
        written permission.""",
        ("are permitted", "must retain", "must reproduce", "endorse or promote"),
    ),
    Template(
        "isc",
        """Permission to use, copy, modify, and/or distribute this software for any purpose with or
        without fee is hereby granted, provided that the above copyright notice and this permission
        notice appear in all copies.""",
        ("with or without fee is hereby granted", "appear in all copies"),
    ),
    Template(
        "mpl-2.0",
        """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a
        copy of the MPL was not distributed with this file, You can obtain one at""",
        ("Mozilla Public License", "2.0"),
    ),
    Template(
        "unlicense",
        """This is free and unencumbered software released into the public domain. Anyone is free to
        copy, modify, publish, use, compile, sell, or distribute this software""",
        ("free and unencumbered", "public domain"),
    ),
)

TEMPLATES = (*FAMILY_NAMES, *PRECISE_NAMES, *NOTICES)
