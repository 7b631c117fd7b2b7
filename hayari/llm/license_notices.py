"""Reference notices for license detection, each paired with its SPDX identifier."""

_CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
_GNU = {
    "GPL-2.0": ("GNU General Public License", "2"),
    "GPL-3.0": ("GNU General Public License", "3"),
    "LGPL-2.1": ("GNU Lesser General Public License", "2.1"),
    "LGPL-3.0": ("GNU Lesser General Public License", "3"),
    "AGPL-3.0": ("GNU Affero General Public License", "3"),
}

# License names as they appear after phrases such as "licensed under" or "released under".
_NAMES = [
    ("MIT", "the MIT License"),
    ("ISC", "the ISC License"),
    ("BSD-2-Clause", "the BSD 2-Clause License"),
    ("BSD-3-Clause", "the BSD 3-Clause License"),
    ("Apache-2.0", "the Apache License, Version 2.0"),
    ("Apache-2.0", "the Apache License 2.0"),
    ("MPL-2.0", "the Mozilla Public License 2.0"),
    ("Unlicense", "the Unlicense"),
    ("CC0-1.0", "CC0 1.0"),
    *(
        (spdx_id, f"the {title}, version {version}")
        for spdx_id, (title, version) in _GNU.items()
    ),
    *((f"CC-{code}-4.0", f"CC {code} 4.0") for code in _CREATIVE_COMMONS),
    *(
        (f"CC-{code}-4.0", f"a Creative Commons {name} 4.0")
        for code, name in _CREATIVE_COMMONS.items()
    ),
]

# Opening passages of the license texts and standard file headers.
_BSD = """
    Redistribution and use in source and binary forms, with or without modification, are permitted
    provided that the following conditions are met: 1. Redistributions of source code must retain
    the above copyright notice, this list of conditions and the following disclaimer.
    2. Redistributions in binary form must reproduce the above copyright notice, this list of
    conditions and the following disclaimer in the documentation and/or other materials provided
    with the distribution."""
_BSD_THIRD_CLAUSE = """
    3. Neither the name of the copyright holder nor the names of its contributors may be used to
    endorse or promote products derived from this software without specific prior written
    permission."""
_GNU_HEADER = """
    is free software: you can redistribute it and/or modify it under the terms of the {} as
    published by the Free Software Foundation, either version {} of the License"""
_TEXTS = {
    "MIT": """
        Permission is hereby granted, free of charge, to any person obtaining a copy of this
        software and associated documentation files (the "Software"), to deal in the Software
        without restriction, including without limitation the rights to use, copy, modify, merge,
        publish, distribute, sublicense, and/or sell copies of the Software""",
    "ISC": """
        Permission to use, copy, modify, and/or distribute this software for any purpose with or
        without fee is hereby granted, provided that the above copyright notice and this permission
        notice appear in all copies.""",
    "BSD-2-Clause": _BSD,
    "BSD-3-Clause": _BSD + _BSD_THIRD_CLAUSE,
    "MPL-2.0": """
        This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.""",
    "Unlicense": "This is free and unencumbered software released into the public domain.",
    **{spdx_id: _GNU_HEADER.format(*fields) for spdx_id, fields in _GNU.items()},
    "LicenseRef-All-Rights-Reserved": "All rights reserved.",
}

NOTICES: tuple[tuple[str, str], ...] = (
    *_TEXTS.items(),
    *((spdx_id, f"under {name}") for spdx_id, name in _NAMES),
    *((spdx_id, f"SPDX-License-Identifier: {spdx_id}") for spdx_id in dict(_NAMES)),
)
