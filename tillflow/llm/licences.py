"""The licence of every file: from a notice in it, or from the nearest directory above that has one."""

from __future__ import annotations

import math
import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillflow.operators.joins import bounded, join_bounded, materialized

def _gnu(name: str, version: str, dated: str, program: str = "program") -> list[str]:
    """The texts that stand for a GNU licence: the title, a one-line notice, and the header in part and whole."""
    grant = (
        f"This {program} is free software: you can redistribute it and/or modify it under the terms of the GNU {name} "
        f"as published by the Free Software Foundation, either version {version} of the License, or (at your option) "
        "any later version."
    )
    rest = (
        f"This {program} is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the "
        f"implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {name} for more details. "
        f"You should have received a copy of the GNU {name} along with this {program}. If not, see "
        "<https://www.gnu.org/licenses/>."
    )
    return [f"GNU {name} Version {version}, {dated}", f"This work is licensed under the GNU {name}, version {version}", grant, f"{grant} {rest}"]


_BSD_GRANT = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
    "following conditions are met"
)
_BSD_TERMS = (
    "1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following "
    "disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and "
    "the following disclaimer in the documentation and/or other materials provided with the distribution."
)
_BSD_NAMES = (
    "3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
    "products derived from this software without specific prior written permission."
)
_BSD_WARRANTY = (
    'THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, '
    "INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE "
    "DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, "
    "SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR "
    "SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, "
    "WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE "
    "OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."
)
_MIT_GRANT = (
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
    'documentation files (the "Software"), to deal in the Software without restriction, including without limitation the '
    "rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit "
    "persons to whom the Software is furnished to do so, subject to the following conditions:"
)
_MIT_REST = (
    "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the "
    'Software. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED '
    "TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE "
    "AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, "
    "TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."
)
_APACHE_GRANT = (
    'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the '
    "License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"
)
_APACHE_REST = (
    "Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an "
    '"AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific '
    "language governing permissions and limitations under the License."
)

#: Texts that files carry, by SPDX identifier: one-line notices, headers in part and whole, titles of long licences.
NOTICES = {
    "AGPL-3.0": _gnu("Affero General Public License", "3", "19 November 2007"),
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0",
        "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/",
        _APACHE_GRANT,
        f"{_APACHE_GRANT} {_APACHE_REST}",
    ],
    "BSD-2-Clause": [f"{_BSD_GRANT} {_BSD_TERMS} {_BSD_WARRANTY}"],
    "BSD-3-Clause": [_BSD_GRANT, f"{_BSD_GRANT} {_BSD_TERMS} {_BSD_NAMES}", f"{_BSD_GRANT} {_BSD_TERMS} {_BSD_NAMES} {_BSD_WARRANTY}"],
    "CC-BY-4.0": [
        "This work is licensed under a Creative Commons Attribution 4.0 International License",
        "Creative Commons Attribution 4.0 International Public License",
    ],
    "CC-BY-NC-4.0": [
        "Licensed under CC BY-NC 4.0",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License",
        "Creative Commons Attribution-NonCommercial 4.0 International Public License",
    ],
    "GPL-2.0": _gnu("General Public License", "2", "June 1991"),
    "GPL-3.0": _gnu("General Public License", "3", "29 June 2007"),
    "LGPL-2.1": _gnu("Lesser General Public License", "2.1", "February 1999", "library"),
    "LGPL-3.0": _gnu("Lesser General Public License", "3", "29 June 2007", "library"),
    "MIT": ["Released under the MIT License", _MIT_GRANT, f"{_MIT_GRANT} {_MIT_REST}"],
    "MPL-2.0": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not "
        "distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.",
        "Mozilla Public License Version 2.0",
    ],
}
#: Names of the files whose licence holds for their directory and all below it.
LICENCE_FILE = r"(?i)^(licen[sc]e|copying|notice)(\.[a-z]+)?$"
#: Least cosine between a part of a file and a notice.
SIMILARITY = 0.7
_NOT_WORD = r"[^a-z0-9]+"
#: Lines that name a holder, who says nothing about the licence.
_HOLDER = r"(?im)^[^a-z0-9\n]*copyright\s*(\(c\)|©|[0-9]).*$"
#: The last line of a run of comment lines, with code right below.
_LAST_COMMENT = r"(?m)^([ \t]*(?:#|//|;|--|%).*)\n(?=[ \t]*[A-Za-z0-9_@])"
_BRACKETS = r"/\*|\*/|\"\"\"|'{3}|<!--|-->"
_EMPTY_LINES = r"\n(?:[ \t\r]*\n)+"
_WORDLESS_LINES = r"\n(?:[^A-Za-z0-9\n]*\n)+"


def _terms(part: Column) -> Column:
    """The distinct words of a part of a text, in lower case; digits count as words."""
    return F.array_distinct(F.array_remove(F.split(F.lower(part), _NOT_WORD), ""))


def _parts(text: Column, governs: Column) -> Column:
    """(rank, words) of everything in a text that may be a notice, larger parts with the higher rank.

    These are a licence file as a whole, header blocks (comments, and runs of lines without an empty
    one), their paragraphs, and single lines. Words of wrapped lines come together in all but the last.
    """
    plain = F.regexp_replace(F.regexp_replace(text, "\r\n?", "\n"), _HOLDER, "")
    plain = F.regexp_replace(plain, _LAST_COMMENT, "$1\n\n")
    ranked = [
        (3, F.when(governs, F.array(plain)).otherwise(F.array().cast("array<string>"))),
        (2, F.concat(F.split(plain, _BRACKETS), F.split(plain, f"{_BRACKETS}|{_EMPTY_LINES}"))),
        (1, F.split(plain, f"{_BRACKETS}|{_WORDLESS_LINES}")),
        (0, F.split(text, "\n")),
    ]
    return F.concat(*(F.transform(parts, lambda p, r=r: F.struct(F.lit(r).alias("rank"), _terms(p).alias("terms"))) for r, parts in ranked))


def _telling(templates: list[tuple[str, list[str]]], weight: dict[str, float]) -> list[str]:
    """Words of which every part that is close enough to a notice holds at least one.

    A part with cosine c to a notice shares at least c² of the notice's squared weight with it, so
    it cannot do without all of the heaviest words that make up more than the rest.
    """
    telling = set()
    for _, terms in templates:
        left = total = sum(weight[t] ** 2 for t in terms)
        for term in sorted(terms, key=lambda t: (-weight[t], t)):
            if left < SIMILARITY**2 * total * (1 - 1e-9):
                break
            telling.add(term)
            left -= weight[term] ** 2
    return sorted(telling)


def _own_licences(files: DataFrame, words: DataFrame, n_lines: int, templates: list[tuple[str, list[str]]]) -> DataFrame:
    """(score, licence) of the notice closest to any part of each file that has one, by `_row`.

    `files` holds `_row` and `_parts`, `words` the number of lines with each word that is in several.
    """

    def square(count: Column) -> Column:
        return F.pow(1 + F.log((1 + n_lines) / (1 + F.coalesce(count, F.lit(1)))), 2)

    weight = _known_weights(words, n_lines, templates)
    within: dict[str, list[int]] = {}
    for i, (_, terms) in enumerate(templates):
        for term in terms:
            within.setdefault(term, []).append(i)
    notices = files.sparkSession.createDataFrame(list(within.items()), "term string, within array<int>")

    parts = files.select("_row", F.posexplode("_parts").alias("_part", "_held"))
    terms = parts.select("_row", "_part", F.col("_held.rank").alias("_rank"), F.explode("_held.terms").alias("term"))
    weighed = join_bounded(terms, words, "term", "left").join(F.broadcast(notices), "term", "left")
    weighed = weighed.withColumn("_square", square(F.col("count")))
    shared = [F.sum(F.when(F.array_contains("within", i), F.col("_square"))).alias(f"_{i}") for i in range(len(templates))]
    sums = weighed.groupBy("_row", "_part", "_rank").agg(F.sum("_square").alias("_norm"), *shared)
    scores = [
        F.struct(
            (F.coalesce(f"_{i}", F.lit(0.0)) / F.sqrt(F.col("_norm") * sum(weight[t] ** 2 for t in terms))).alias("score"),
            F.lit(name).alias("licence"),
        )
        for i, (name, terms) in enumerate(templates)
    ]
    close = sums.select("_row", "_rank", F.array_max(F.array(*scores)).alias("_own")).where(F.col("_own.score") >= SIMILARITY)
    return close.groupBy("_row").agg(F.max(F.struct("_rank", "_own"))["_own"].alias("_own"))


def _notice_terms(notices: dict[str, list[str]]) -> list[tuple[str, list[str]]]:
    return [(name, sorted(set(re.split(_NOT_WORD, n.lower())) - {""})) for name, texts in notices.items() for n in texts]


def _known_weights(words: DataFrame, n_lines: int, templates: list[tuple[str, list[str]]]) -> dict[str, float]:
    """Inverse document frequencies of the notices' words."""
    known = sorted({t for _, terms in templates for t in terms})
    seen = {r["term"]: r["count"] for r in words.where(F.col("term").isin(known)).collect()}
    return {term: 1 + math.log((1 + n_lines) / (1 + seen.get(term, 1))) for term in known}


def scan_licences(files: DataFrame, path: str = "path", text: str = "text", notices: dict[str, list[str]] = NOTICES) -> DataFrame:
    """The licence of every file, with where it was found.

    A file's own licence is the notice closest to a part of it, by the cosine of their TF-IDF
    vectors, if that is at least SIMILARITY. Parts are a licence file as a whole, header blocks,
    paragraphs and single lines; a larger part that is close enough decides before smaller ones.
    Words count once a part, and their frequencies cover all lines of all files. The licence of a
    licence file holds for its directory. A file without one of its own takes that of the nearest
    directory at or above it.

    Returns `path`, licence, score and licence_dir (null for an own licence), one row per file row.
    Null and empty texts have no notice of their own; a null path lies in no directory. Of several
    licence files in a directory, the one with the best score counts, then the last in the alphabet.
    """
    templates = _notice_terms(notices)
    lines = files.select(F.explode(F.split(F.col(text), "\n")).alias("line"))
    counts = lines.select(F.explode(_terms(F.col("line"))).alias("term")).groupBy("term").count()
    words, n_lines = materialized(counts.where("count > 1")), lines.count()
    telling = F.lit(_telling(templates, _known_weights(words, n_lines, templates)))

    steps = F.split(F.col(path), "/")
    governs = F.element_at(steps, -1).rlike(LICENCE_FILE)
    parts = F.filter(_parts(F.col(text), F.coalesce(governs, F.lit(False))), lambda p: F.arrays_overlap(p["terms"], telling))
    rows = materialized(
        files.select(
            F.col(path),
            F.array_join(F.slice(steps, 1, F.size(steps) - 1), "/").alias("_folder"),
            governs.alias("_governs"),
            F.monotonically_increasing_id().alias("_row"),
            F.when(F.arrays_overlap(_terms(F.col(text)), telling), parts).alias("_parts"),
        )
    )
    licences = _own_licences(rows, words, n_lines, templates)
    own = materialized(rows.drop("_parts").join(bounded(licences), "_row", "left"))
    governed = own.where("_governs and _own is not null").groupBy("_folder").agg(F.max("_own").alias("_given"))

    folders = own.where("_own is null and _folder is not null").select("_folder").distinct()
    steps = F.split("_folder", "/")
    above = folders.select(F.col("_folder").alias("_below"), F.posexplode(F.concat(F.array(F.lit("")), steps)).alias("_depth", "_step"))
    above = above.withColumn("_folder", F.array_join(F.slice(F.split("_below", "/"), F.lit(1), F.col("_depth")), "/"))
    nearest = above.join(governed, "_folder").groupBy("_below").agg(F.max(F.struct("_depth", "_folder", "_given")).alias("_near"))

    found = own.join(bounded(nearest), F.col("_folder") == F.col("_below"), "left")
    inherited = F.col("_own").isNull() & F.col("_near").isNotNull()
    licence = F.coalesce("_own", F.col("_near")["_given"])
    return found.select(
        path,
        licence["licence"].alias("licence"),
        licence["score"].alias("score"),
        F.when(inherited, F.col("_near")["_folder"]).alias("licence_dir"),
    )
