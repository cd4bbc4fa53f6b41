"""Licence texts and the usual one-line notices, by SPDX identifier.

Longer texts are in the folder ``spdx``, one file per identifier.
"""

import re
from importlib.resources import files

PERMISSION = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, including without
limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the
Software, and to permit persons to whom the Software is furnished to do so"""

AS_IS = """THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT
LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL
THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF
CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN
THE SOFTWARE."""

USE_OR_COPY = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee
is hereby granted"""

AUTHOR_AS_IS = """THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE
INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY
SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR
PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH
THE USE OR PERFORMANCE OF THIS SOFTWARE."""

TEXTS = [
    ("MIT", "MIT License\n" + PERMISSION + """, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software.
""" + AS_IS),
    ("MIT-0", "MIT No Attribution\n" + PERMISSION + ".\n" + AS_IS),
    ("ISC", "ISC License\n" + USE_OR_COPY + """, provided that the above copyright notice and this permission notice
appear in all copies.
""" + AUTHOR_AS_IS),
    ("0BSD", "BSD Zero Clause License\n" + USE_OR_COPY + ".\n" + AUTHOR_AS_IS),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("GPL-3.0-only", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-2.0-only", "This work is licensed under the GNU General Public License, version 2."),
    ("MPL-2.0", "Licensed under the Mozilla Public License, version 2.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
]

# Headings that stand above the same text.
TITLES = {
    "MIT": ["The MIT License", "The MIT License (MIT)", "MIT License (MIT)"],
    "ISC": ["The ISC License", "ISC License (ISC)"],
    "0BSD": ["Zero-Clause BSD", "BSD Zero Clause License (0BSD)"],
    "BSD-2-Clause": ["The BSD 2-Clause License", 'BSD 2-Clause "Simplified" License'],
    "BSD-3-Clause": ["The BSD 3-Clause License", 'BSD 3-Clause "New" or "Revised" License'],
}
HEADINGS = {"BSD-2-Clause": 1, "BSD-3-Clause": 1, "Unlicense": 0}
TERMS_END = "END OF TERMS AND CONDITIONS"


def _variants(name: str, text: str, heading: int) -> list[tuple[str, str]]:
    """A text with its heading of up to ``heading`` lines, without, and under other titles; with and without the
    appendix on how to apply it; with numbered and with plain list items."""
    lines = [x for x in text.split("\n") if re.search(r"\w", x)]
    found = ["\n".join(lines[n:]) for n in range(heading + 1)]
    found += [f"{title}\n{found[1]}" for title in TITLES.get(name, [])]
    found += [x[:x.index(TERMS_END) + len(TERMS_END)] for x in found if TERMS_END in x]
    found += [re.sub(r"(?m)^\s*\d\. ", "", x) for x in found if name.startswith("BSD-")]
    return [(name, x) for x in found]


LONGER = [(f.name.removesuffix(".txt"), f.read_text("utf-8")) for f in (files(__package__) / "spdx").iterdir()
          if f.name.endswith(".txt")]
TEXTS += [v for name, text in TEXTS[:4] for v in _variants(name, text, heading=1)]
TEXTS += [v for name, text in LONGER for v in _variants(name, text, heading=HEADINGS.get(name, 3))]

# Spellings that count as the same word.
SPELLINGS = [
    ("licence", "license"), ("sub license", "sublicense"), ("non infringement", "noninfringement"),
    ("organisation", "organization"), ("authoris", "authoriz"), ("favour", "favor"), ("honour", "honor"),
    ("copyright owner", "copyright holder"), ("per cent", "percent"), ("fulfilment", "fulfillment"),
    ("https ", "http "),
]
