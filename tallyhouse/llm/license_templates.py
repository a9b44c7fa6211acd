"""Standard texts and notices of common licences, in SPDX licence template markup.

``<<beginOptional>>`` and ``<<endOptional>>`` enclose optional text. ``<<var;name="…";match="…">>``
marks replaceable text: ``.{m,n}`` matches any m to n characters, and ``a|b c`` matches one of the alternatives.
"""

from __future__ import annotations

from typing import NamedTuple


class Template(NamedTuple):
    """A licence template. ``form`` is the kind of markup: a licence ``name``, SPDX ``tag``, ``notice`` or full ``text``."""

    label: str
    form: str
    markup: str


NAMES = (
    Template("mit", "name", "MIT License"),
    Template("apache", "name", "Apache License"),
    Template("gpl", "name", "General Public License"),
)

_GRANTED_UNDER = """<<var;name="verb";match="licensed|licenced|released|distributed|published|available">> under
    <<beginOptional>>the terms of<<endOptional>>
    <<beginOptional>><<var;name="article";match="the|a|an">><<endOptional>>"""
_LICENSE = '<<var;name="license";match="license|licence">>'
_VERSION = """<<beginOptional>><<beginOptional>>version<<endOptional>>
    <<var;name="version";match="1.0|2|2.0|2.1|2.5|3|3.0|4.0|v2|v2.0|v3|v3.0">><<endOptional>>"""
_HOLDER = '<<var;name="holder";match=".{1,200}">>'

# Maps each GNU licence label to the qualifier in its name.
_GNU_KINDS = {
    "gpl": "",
    "lgpl": '<<var;name="kind";match="Lesser|Library">>',
    "agpl": "Affero",
}
# Maps Creative Commons licence abbreviations to full names.
_CREATIVE_COMMONS_KINDS = {
    "by": "Attribution",
    "by-sa": "Attribution-ShareAlike",
    "by-nd": "Attribution-NoDerivatives",
    "by-nc": "Attribution-NonCommercial",
    "by-nc-sa": "Attribution-NonCommercial-ShareAlike",
    "by-nc-nd": "Attribution-NonCommercial-NoDerivatives",
}
# Maps labels to SPDX identifiers.
_SPDX_IDENTIFIERS = {
    "mit": "MIT",
    "apache": "Apache-2.0",
    "gpl": "GPL-2.0|GPL-3.0",
    "lgpl": "LGPL-2.1|LGPL-3.0",
    "agpl": "AGPL-3.0",
    "mpl": "MPL-2.0",
    "bsd-2-clause": "BSD-2-Clause",
    "bsd-3-clause": "BSD-3-Clause",
    "isc": "ISC",
    "cc0": "CC0-1.0",
    "unlicense": "Unlicense",
}

_MIT = f"""
    Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
    associated documentation files (the "Software"), to deal in the Software without restriction, including
    without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
    copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the
    following conditions:
    The above copyright notice and this permission notice <<beginOptional>>(including the next
    paragraph)<<endOptional>> shall be included in all copies or substantial portions of the Software.
    THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT
    LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO
    EVENT SHALL {_HOLDER} BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF
    CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER
    DEALINGS IN THE SOFTWARE."""

_ISC = f"""
    Permission to use, copy, modify, and<<beginOptional>>/or<<endOptional>> distribute this software for any
    purpose with or without fee is hereby granted, provided that the above copyright notice and this
    permission notice appear in all copies.
    THE SOFTWARE IS PROVIDED "AS IS" AND {_HOLDER} DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE
    INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL {_HOLDER} BE LIABLE FOR
    ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF
    USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF
    OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE."""

_BULLET = '<<var;name="bullet";match=".{0,3}">>'
_BSD_CONDITIONS = f"""
    Redistribution and use in source and binary forms, with or without modification, are permitted provided
    that the following conditions are met:
    {_BULLET} Redistributions of source code must retain the above copyright notice, this list of conditions
    and the following disclaimer.
    {_BULLET} Redistributions in binary form must reproduce the above copyright notice, this list of conditions
    and the following disclaimer in the documentation and/or other materials provided with the distribution."""
_BSD_ENDORSEMENT = f"""
    {_BULLET} Neither the name of {_HOLDER} nor the names of its contributors may be used to endorse or promote
    products derived from this software without specific prior written permission."""
_BSD_DISCLAIMER = f"""
    THIS SOFTWARE IS PROVIDED BY {_HOLDER} "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT
    LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED.
    IN NO EVENT SHALL {_HOLDER} BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR
    CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF
    USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN
    CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE
    OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""

_APACHE_NOTICE = f"""{_GRANTED_UNDER} Apache <<beginOptional>>Software<<endOptional>> {_VERSION} {_LICENSE} {_VERSION}
    <<beginOptional>>(the "License"); you may not use this file except in compliance with the
    License.<<endOptional>>"""
_GNU_HEADER = """is free software: you can redistribute it and/or modify it under the terms of the GNU {} General
    Public License as published by the Free Software Foundation"""
_MOZILLA_NOTICE = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.
    <<beginOptional>>If a copy of the MPL was not distributed with this file, You can obtain one<<endOptional>>"""

TEMPLATES = (
    *NAMES,
    Template("mit", "text", _MIT),
    Template("isc", "text", _ISC),
    Template("bsd-2-clause", "text", _BSD_CONDITIONS + _BSD_DISCLAIMER),
    Template(
        "bsd-3-clause", "text", _BSD_CONDITIONS + _BSD_ENDORSEMENT + _BSD_DISCLAIMER
    ),
    Template("mit", "notice", f"{_GRANTED_UNDER} MIT {_LICENSE}"),
    Template("apache", "notice", _APACHE_NOTICE),
    Template("mpl", "notice", _MOZILLA_NOTICE),
    Template(
        "cc0",
        "notice",
        f"{_GRANTED_UNDER} <<beginOptional>>Creative Commons<<endOptional>> CC0 {_VERSION}",
    ),
    Template(
        "unlicense",
        "notice",
        "This is free and unencumbered software released into the public domain.",
    ),
    Template("all-rights-reserved", "notice", "All rights reserved."),
    *(
        Template(label, "notice", _GNU_HEADER.format(kind))
        for label, kind in _GNU_KINDS.items()
    ),
    *(
        Template(
            label,
            "notice",
            f"{_GRANTED_UNDER} GNU {kind} General Public {_LICENSE} {_VERSION}",
        )
        for label, kind in _GNU_KINDS.items()
    ),
    *(
        Template(
            f"cc-{abbreviation}",
            "notice",
            f"""{_GRANTED_UNDER} <<var;name="kind";match="CC {abbreviation}|Creative Commons {name}">>
            <<var;name="version";match="1.0|2.0|2.5|3.0|4.0|license|licence">>""",
        )
        for abbreviation, name in _CREATIVE_COMMONS_KINDS.items()
    ),
    *(
        Template(
            label,
            "tag",
            f'SPDX-License-Identifier: <<var;name="id";match="{identifiers}">>',
        )
        for label, identifiers in _SPDX_IDENTIFIERS.items()
    ),
)
