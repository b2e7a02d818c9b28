"""Licence texts as they stand in files: wrapped, with commas, and naming other licences."""

from __future__ import annotations

from quern.llm.license_scan import scan_licenses

MIT = """MIT License

Copyright (c) 2020 Some Author

Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR
IMPLIED."""
BSD = """Copyright (c) 2020, Some Author. All rights reserved.

Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this
   list of conditions and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice,
   this list of conditions and the following disclaimer in the documentation
   and/or other materials provided with the distribution.
3. Neither the name of the copyright holder nor the names of its
   contributors may be used to endorse or promote products derived from
   this software without specific prior written permission."""
GNU = """ * This program is free software: you can redistribute it and/or modify
 * it under the terms of the GNU {0} as published by
 * the Free Software Foundation, either version {1} of the License, or
 * (at your option) any later version.
 *
 * This program is distributed in the hope that it will be useful,
 * but WITHOUT ANY WARRANTY; without even the implied warranty of
 * MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.  See the
 * GNU {0} for more details."""
LATER = "Under version 2 of the GNU General Public License, or (at your option)\nany later version."
TEXTS = {
    "MIT": MIT, "BSD-3-Clause": BSD,
    "GPL-3.0-or-later": GNU.format("General Public License", 3),
    "GPL-2.0-or-later": GNU.format("General Public License", 2),
    "LGPL-2.1-or-later": GNU.format("Lesser General Public\n * License", 2.1),
    "LGPL-3.0-or-later": GNU.format("Lesser General Public License", 3),
    "AGPL-3.0-or-later": GNU.format("Affero General Public License", 3),
    "LGPL-3.0": "GNU LESSER GENERAL PUBLIC LICENSE\nVersion 3, 29 June 2007\n\nThis version of the GNU Lesser General Public License "
                "incorporates the terms\nand conditions of version 3 of the GNU General Public License.",
    "GPL-3.0": "GNU GENERAL PUBLIC LICENSE\nVersion 3, 29 June 2007\n\nYou have permission to combine any covered work with a work "
               "licensed\nunder version 3 of the GNU Affero General Public License into a single work.",
    "GPL-2.0": "Under the terms of version 2 of the GNU General Public License.",
    "CC-BY-NC-SA-4.0": "Creative Commons Attribution-NonCommercial-ShareAlike 4.0",
}


def test_standard_texts(spark):
    docs = spark.createDataFrame(list(enumerate([*TEXTS.values(), LATER])), "doc_id long, text string")
    assert [r.license for r in scan_licenses(docs).orderBy("doc_id").collect()] == [*TEXTS, "GPL-2.0-or-later"]


def test_titles_tags_and_sentences_that_only_hold_the_word(spark):
    lines = {
        "SPDX-License-Identifier: MIT": "MIT", "MIT License": "MIT", "BSD 3-Clause License": "BSD-3-Clause",
        "Licensed under the Apache License 2.0": "Apache-2.0", "Apache License\nVersion 2.0, January 2004": "Apache-2.0",
        "# SPDX-License-Identifier: Apache-2.0": "Apache-2.0", "SPDX-License-Identifier: GPL-3.0-or-later": "GPL-3.0-or-later",
        "SPDX-License-Identifier: LGPL-2.1": "LGPL-2.1", "Released under the GPLv2.": "GPL-2.0",
        "Permission to use, copy, modify, and/or distribute this software for any\npurpose with or without fee is hereby granted": "ISC",
        "This is free and unencumbered software released into the public domain.": "Unlicense",
        "This file is licensed under the Example Terms.": "unknown-license",
        "You need a license to drive a car.": None, "Her licence expired.": None, "": None,
    }
    docs = spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string")
    assert {list(lines)[r.doc_id]: r.license for r in scan_licenses(docs).collect()} == lines
