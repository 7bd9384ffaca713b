"""Finding licence notices and licence texts inside documents.

A passage, which is a line, a paragraph or a whole text, and a template are
compared by the Dice coefficient of their sets of word pairs: twice the shared pairs over
all pairs of both.  A passage much shorter or longer than a template can't reach the least
coefficient whatever it says, so its number of pairs decides first which templates are candidates.
Pairs meet templates in a join on the pair.

Most passages never get that far.  A close passage has at least ``least / (2 - least)`` of a template's pairs, so
if a template may miss two pairs, a passage with none of three chosen ones is not close to it.
One pattern looks for the chosen pairs of all templates, and only passages in which it finds one are split into words.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Names of licences as one-line notices write them, by SPDX identifier.
NAMES = {
    "AGPL-3.0": "GNU Affero General Public License, version 3",
    "Apache-2.0": "Apache License, Version 2.0",
    "BSD-2-Clause": "BSD 2-Clause License",
    "BSD-3-Clause": "BSD 3-Clause License",
    "BSL-1.0": "Boost Software License, Version 1.0",
    "CC-BY-4.0": "CC BY 4.0",
    "CC-BY-NC-4.0": "CC BY-NC 4.0",
    "CC-BY-NC-SA-4.0": "CC BY-NC-SA 4.0",
    "CC-BY-ND-4.0": "CC BY-ND 4.0",
    "CC-BY-SA-4.0": "CC BY-SA 4.0",
    "EPL-2.0": "Eclipse Public License, Version 2.0",
    "GPL-2.0": "GNU General Public License, version 2",
    "GPL-3.0": "GNU General Public License, version 3",
    "ISC": "ISC License",
    "LGPL-2.1": "GNU Lesser General Public License, version 2.1",
    "LGPL-3.0": "GNU Lesser General Public License, version 3",
    "MIT": "MIT License",
    "MPL-2.0": "Mozilla Public License, version 2.0",
}

#: How one-line notices begin.
NOTICES = (
    "Licensed under {}", "Licensed under the {}", "Released under {}", "Released under the {}",
    "This work is licensed under {}", "This work is licensed under the {}",
    "This software is released under the {}", "Distributed under the {}",
)

#: Standard notices of some length, by SPDX identifier.
TEXTS = {
    "Apache-2.0": """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except
        in compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0
        Unless required by applicable law or agreed to in writing, software distributed under the License is distributed
        on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for
        the specific language governing permissions and limitations under the License.""",
    "BSL-1.0": """Distributed under the Boost Software License, Version 1.0. (See accompanying file LICENSE_1_0.txt or copy at
        http://www.boost.org/LICENSE_1_0.txt)""",
    "EPL-2.0": """This program and the accompanying materials are made available under the terms of the Eclipse Public License
        2.0 which is available at https://www.eclipse.org/legal/epl-2.0/""",
    "ISC": """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
        hereby granted, provided that the above copyright notice and this permission notice appear in all copies.""",
    "MIT": """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
        documentation files (the "Software"), to deal in the Software without restriction, including without limitation
        the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and
        to permit persons to whom the Software is furnished to do so, subject to the following conditions: The above
        copyright notice and this permission notice shall be included in all copies or substantial portions of the
        Software.""",
    "MPL-2.0": """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the
        MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.""",
}

#: The notice of the GNU licences, and what each puts into it; "program" and "library" are both in use.
GNU_NOTICE = """This {work} is free software: you can redistribute it and/or modify it under the terms of the GNU {name} as
    published by the Free Software Foundation, either version {version} of the License, or (at your option) any later version.
    This {work} is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty
    of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {name} for more details."""
GNU = {
    "AGPL-3.0": ("Affero General Public License", "3"),
    "GPL-2.0": ("General Public License", "2"),
    "GPL-3.0": ("General Public License", "3"),
    "LGPL-2.1": ("Lesser General Public License", "2.1"),
    "LGPL-3.0": ("Lesser General Public License", "3"),
}

#: The notices of the Creative Commons licences, and the name and address that each puts into them.
CC_NOTICES = (
    "This work is licensed under a Creative Commons {name} 4.0 International License.",
    """This work is licensed under the Creative Commons {name} 4.0 International License. To view a copy of this license, visit
    http://creativecommons.org/licenses/{address}/4.0/ or send a letter to Creative Commons, PO Box 1866, Mountain View, CA 94042, USA.""",
)
CC = {
    "CC-BY-4.0": ("Attribution", "by"),
    "CC-BY-NC-4.0": ("Attribution-NonCommercial", "by-nc"),
    "CC-BY-NC-SA-4.0": ("Attribution-NonCommercial-ShareAlike", "by-nc-sa"),
    "CC-BY-ND-4.0": ("Attribution-NoDerivatives", "by-nd"),
    "CC-BY-SA-4.0": ("Attribution-ShareAlike", "by-sa"),
}

BSD_CONDITIONS = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that
    the following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of
    conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, this
    list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution. """
BSD_NAMES = """3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote
    products derived from this software without specific prior written permission. """
BSD_DISCLAIMER = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED
    WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
    DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL,
    EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE,
    DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT
    LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF
    THE POSSIBILITY OF SUCH DAMAGE."""

#: Whole texts of the short licences, by SPDX identifier.
WHOLE_TEXTS = {
    "BSD-2-Clause": BSD_CONDITIONS + BSD_DISCLAIMER,
    "BSD-3-Clause": BSD_CONDITIONS + BSD_NAMES + BSD_DISCLAIMER,
    "BSL-1.0": """Boost Software License - Version 1.0 - August 17th, 2003 Permission is hereby granted, free of charge, to any
        person or organization obtaining a copy of the software and accompanying documentation covered by this license (the
        "Software") to use, reproduce, display, distribute, execute, and transmit the Software, and to prepare derivative works of
        the Software, and to permit third-parties to whom the Software is furnished to do so, all subject to the following: The
        copyright notices in the Software and this entire statement, including the above license grant, this restriction and the
        following disclaimer, must be included in all copies of the Software, in whole or in part, and all derivative works of the
        Software, unless such copies or derivative works are solely in the form of machine-executable object code generated by a
        source language processor. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING
        BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE, TITLE AND NON-INFRINGEMENT. IN NO
        EVENT SHALL THE COPYRIGHT HOLDERS OR ANYONE DISTRIBUTING THE SOFTWARE BE LIABLE FOR ANY DAMAGES OR OTHER LIABILITY, WHETHER
        IN CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE
        SOFTWARE.""",
    "ISC": TEXTS["ISC"] + """ THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE
        INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL,
        DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN
        AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
        THIS SOFTWARE.""",
    "MIT": TEXTS["MIT"] + """ THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT
        LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE
        AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
        OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.""",
}

#: Words that say little about licences; pairs of other words are looked for first.
COMMON = frozenset("a an and any as at by for in is it of on or the this to under with you".split())
SEPARATOR = r"[^\p{L}\p{N}]+"


def standard_templates() -> list[tuple[str, str]]:
    """``(license, text)``: every one-line notice with every name, and the longer notices and texts."""
    notices = [(license, notice.format(name)) for license, name in NAMES.items() for notice in NOTICES]
    return notices + longer_templates()


def longer_templates() -> list[tuple[str, str]]:
    """``(license, text)``: the standard notices of every licence, and the whole texts of the short ones."""
    gnu = [(license, GNU_NOTICE.format(work=work, name=name, version=version))
           for license, (name, version) in GNU.items() for work in ("program", "library")]
    cc = [(license, notice.format(name=name, address=address)) for license, (name, address) in CC.items() for notice in CC_NOTICES]
    return [*TEXTS.items(), *gnu, *cc, *WHOLE_TEXTS.items()]


def _pairs(text: Column) -> Column:
    """The distinct pairs of neighbouring words; words are runs of letters and digits in lower case."""
    words = F.filter(F.split(F.lower(text), SEPARATOR), lambda w: w != "")
    return F.array_distinct(F.zip_with(F.slice(words, F.lit(1), F.greatest(F.size(words) - 1, F.lit(0))),
                                       F.slice(words, 2, F.greatest(F.size(words), F.lit(0))),
                                       lambda a, b: F.concat_ws(" ", a, b)))


def telling_pairs(templates: list[list[str]], least: float) -> str:
    """A pattern found in every lower-cased text that comes close to one of the templates, given as lists of word pairs."""

    def telling(pair: str) -> tuple[int, str]:
        return -sum(len(w) for w in pair.split(" ") if w not in COMMON), pair

    chosen = set()
    for pairs in templates:
        may_miss = len(pairs) - math.ceil(len(pairs) * least / (2 - least) - 1e-9)
        chosen.update(sorted(pairs, key=telling)[:may_miss + 1])
    by_letter = groupby(sorted(chosen), key=lambda pair: pair[0])  # so that most words fail on their first letter
    either = "|".join(f"{letter}(?:{'|'.join(pair[1:].replace(' ', SEPARATOR) for pair in pairs)})" for letter, pairs in by_letter)
    return f"(?<![a-z0-9])(?:{either})"


def license_passages(docs: DataFrame, templates: list[tuple[str, str]] | Mapping[str, str] | None = None,
                     least: float = 0.8) -> DataFrame:
    """``(doc_id, license, dice, passage)``: the licences of every row of ``docs(doc_id, text)``.

    A passage close to a template names the closest one's licence, the first by name of equally close ones.  A document
    has a row per licence, with the passage closest to it.  Null and empty texts, and texts of one word, have none.
    """
    rows = list(templates.items()) if isinstance(templates, Mapping) else templates or standard_templates()
    pairs = (docs.sparkSession.createDataFrame([(i, *r) for i, r in enumerate(rows)], "template int, license string, text string")
             .select("template", "license", _pairs(F.col("text")).alias("pairs")).where("size(pairs) > 0"))
    of_templates = [r["pairs"] for r in pairs.select("pairs").collect()]  # the caller's own list, as pairs
    known = pairs.select("template", "license", F.size("pairs").alias("of_template"), F.explode("pairs").alias("pair"))
    # 2 * shared >= least * (a + b) and shared <= min(a, b) keep both sizes within this factor, rounded up a little
    factor = (2 - least) / least + 1e-9
    low, high = min(map(len, of_templates), default=0), max(map(len, of_templates), default=0)
    pattern = telling_pairs(of_templates, least)
    passages = F.array_distinct(F.concat(F.split("text", "\n"), F.split("text", r"\n\s*\n"), F.array("text")))
    sized = (docs.select("doc_id", "text").withColumn("row", F.monotonically_increasing_id())
             .where(F.lower("text").rlike(pattern))
             .select("row", "doc_id", F.explode(passages).alias("passage")).where(F.lower("passage").rlike(pattern))
             .select("row", "doc_id", "passage", _pairs(F.col("passage")).alias("pairs"))
             .where(F.size("pairs").between(low / factor, high * factor))
             .select("row", "doc_id", "passage", F.size("pairs").alias("of_passage"), F.explode("pairs").alias("pair")))
    dice = 2 * F.count("*") / (F.first("of_passage") + F.first("of_template"))
    # the templates are a list in the caller's memory, so they fit into every task's
    closest = (sized.join(F.broadcast(known), "pair")
               .where((F.col("of_passage") <= F.col("of_template") * factor) & (F.col("of_template") <= F.col("of_passage") * factor))
               .groupBy("row", "doc_id", "passage", "template", "license").agg(dice.alias("dice")).where(F.col("dice") >= least)
               .groupBy("row", "doc_id", "passage").agg(F.min(F.struct((-F.col("dice")).alias("off"), "license")).alias("closest")))
    return (closest.groupBy("row", "doc_id", F.col("closest.license").alias("license"))
            .agg(F.min(F.struct(F.col("closest.off").alias("off"), "passage")).alias("best"))
            .select("doc_id", "license", (-F.col("best.off")).alias("dice"), "best.passage"))
