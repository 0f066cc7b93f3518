"""Licences in short statements and standard texts, shortened where a text is long."""

from __future__ import annotations

from pathlib import Path

import pytest

from corpus import documents
from farebox.llm.licenses import scan_licenses

AS_IS = 'THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES ARE DISCLAIMED.'
BSD = """Copyright (c) 2020, Someone. All rights reserved.

Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this
   list of conditions and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice,
   this list of conditions and the following disclaimer in the documentation.
"""
ENDORSE = """3. Neither the name of the copyright holder nor the names of its
   contributors may be used to endorse or promote products derived from
   this software without specific prior written permission.
"""
USE = """Permission to use, copy, modify, and/or distribute this software for any
purpose with or without fee is hereby granted{}.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES."""
GNU = """This program is free software: you can redistribute it and/or modify
it under the terms of the GNU {} as published by
the Free Software Foundation, either version {} of the License, or
(at your option) any later version."""

TEXTS = [
    ("This library is distributed under the Apache License, Version 2.0", ["Apache-2.0"]),
    ("Licensed under the GPL v3.", ["GPL-3.0"]),
    ("Licensed under GPL version 2 or later.", ["GPL-2.0-or-later"]),
    ("SPDX-License-Identifier: MIT OR Apache-2.0", ["Apache-2.0", "MIT"]),
    ("SPDX-License-Identifier: BSD-3-Clause", ["BSD-3-Clause"]),
    ("This old photograph is in the public domain.", []),
    ("This is not licensed under the MIT License", []),
    (BSD + ENDORSE + "\n" + AS_IS, ["BSD-3-Clause"]),
    (BSD + "\n" + AS_IS, ["BSD-2-Clause"]),
    (USE.format(", provided that the above\ncopyright notice and this permission notice appear in all copies"), ["ISC"]),
    (USE.format(""), ["0BSD"]),
    ("This software is provided 'as-is', without any express or implied warranty.\n\nPermission is granted to anyone to use this software "
     "for any purpose,\nincluding commercial applications.", ["Zlib"]),
    ("This is free and unencumbered software released into the public domain.", ["Unlicense"]),
    ("Permission is hereby granted, free of charge, to any person or organization\nobtaining a copy of the software.", ["BSL-1.0"]),
    ("DO WHAT THE FUCK YOU WANT TO PUBLIC LICENSE\nVersion 2, December 2004", ["WTFPL"]),
    ("This program is made available under the terms of the Eclipse Public License 2.0", ["EPL-2.0"]),
    ("All content is under the Creative Commons Attribution-ShareAlike 4.0 License.", ["CC-BY-SA"]),
    (GNU.format("Affero General Public License", 3), ["AGPL-3.0"]),
    (GNU.format("Lesser General Public License", 3), ["LGPL-3.0"]),
    (GNU.format("Lesser General Public License", 2.1), ["LGPL-2.1"]),
    ("Copyright 2020 Someone. All rights reserved.", ["proprietary"]),
]


def found(spark, texts):
    got = {r.doc_id: r.licenses for r in scan_licenses(documents(spark, list(enumerate(texts)))).collect()}
    return [got[i] for i in range(len(texts))]


def test_statements_and_standard_texts(spark):
    got = found(spark, [t for t, _ in TEXTS])
    assert [(t[:60], g) for (t, _), g in zip(TEXTS, got)] == [(t[:60], want) for t, want in TEXTS]


def test_whole_texts(spark):
    folder = Path("/usr/share/common-licenses")
    names = {"Apache-2.0": "Apache-2.0", "BSD": "BSD-3-Clause", "CC0-1.0": "CC0", "GFDL-1.3": "GFDL", "GPL-2": "GPL-2.0", "GPL-3": "GPL-3.0",
             "LGPL-2": "LGPL-2.0", "LGPL-2.1": "LGPL-2.1", "LGPL-3": "LGPL-3.0", "MPL-1.1": "MPL-1.1", "MPL-2.0": "MPL-2.0"}
    held = [n for n in names if (folder / n).exists()]
    if not held:
        pytest.skip("no licence texts on this machine")
    assert dict(zip(held, found(spark, [(folder / n).read_text() for n in held]))) == {n: [names[n]] for n in held}
