"""Find the licence of each file of a source tree.

Each line of a file, a header notice as well as a line of a licence file, is compared with the notices in ``TEMPLATES``
by the cosine of their TF-IDF vectors. The weights come from how many files hold a word, counted over all files; a word
that no notice has weighs as much as the rarest. A file without a notice of its own gets the licence of the nearest
directory above it that has a licence file.

Null texts and paths are allowed: a file without a path inherits nothing. Ties between notices go to the one that sorts
first, and between several licence files of a directory to the best match. Repeated rows get equal results, and an empty
table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.stored import record_batch, stored
from quarry.llm.textbytes import byte_values, run_hashes, run_starts, slices, text_buffers

# Usual notices by SPDX identifier.
TEMPLATES = {
    "Apache-2.0": ("Licensed under the Apache License, Version 2.0.", "SPDX-License-Identifier: Apache-2.0"),
    "BSD-3-Clause": ("Released under the BSD 3-Clause License.", "SPDX-License-Identifier: BSD-3-Clause"),
    "CC-BY-4.0": ("Licensed under CC BY 4.0.", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    "CC-BY-NC-4.0": ("Licensed under CC BY-NC 4.0.", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."),
    "GPL-3.0": ("This work is licensed under the GNU General Public License, version 3.", "SPDX-License-Identifier: GPL-3.0-only"),
    "LicenseRef-Proprietary": ("All rights reserved.",),
    "MIT": ("Released under the MIT License.", "SPDX-License-Identifier: MIT"),
    "MPL-2.0": ("This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.", "SPDX-License-Identifier: MPL-2.0"),
}
LICENSE_FILES = r"(?i)(^|/)(licen[cs]e|copying|notice)([.-][^/]*)?$"
MIN_SIMILARITY = 0.75
_WORDS = byte_values(bytes(b for b in range(128) if not chr(b).isalnum()))


def _words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of the words, the line that each is in, and the text of each line with words."""
    data, offsets = text_buffers(texts)
    starts = run_starts(_WORDS[data] != 0, offsets)
    lines = np.union1d(offsets[:-1], np.flatnonzero(data == 10) + 1)
    line = np.searchsorted(lines, starts, "right")
    used, line = np.unique(line, return_inverse=True)
    return run_hashes(_WORDS[data], starts), line, np.searchsorted(offsets, lines[used - 1], "right") - 1, starts


class _Notices:
    """The words of all notices, and each notice as a vector over them."""

    def __init__(self) -> None:
        pairs = sorted((name, text) for name, texts in TEMPLATES.items() for text in texts)
        self.names = np.array([name for name, _ in pairs], object)
        hashes, _, _, starts = _words(pa.array([text for _, text in pairs]))
        owner = np.searchsorted(np.cumsum([len(text.encode()) for _, text in pairs]), starts, "right")
        self.words, place = np.unique(hashes, return_inverse=True)
        self.counts = np.zeros((len(self.words), len(pairs)))
        np.add.at(self.counts, (place, owner), 1)

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """The position of each word among those of the notices, or -1."""
        place = np.minimum(np.searchsorted(self.words, hashes), len(self.words) - 1)
        return np.where(self.words[place] == hashes, place, -1)


def _holders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many texts of each slice hold each word of the notices. Number -1 counts all texts."""
    notices = _Notices()
    for batch in slices(batches):
        hashes, line, text_of, _ = _words(batch.column("text"))
        place = notices.find(hashes)
        known = place >= 0
        held = np.unique(text_of[line[known]] * len(notices.words) + place[known]) % len(notices.words)
        counts = np.bincount(held, minlength=len(notices.words))
        yield record_batch(("word", "n"), (np.arange(-1, len(counts)), np.concatenate([[batch.num_rows], counts])))


def match_notices(files: DataFrame) -> DataFrame:
    """All columns of ``files(text, ...)`` but the text, with ``license`` and ``similarity`` of its best line.

    Both are null if no line is similar enough to a notice.
    """
    counts = {r["word"]: r["n"] for r in files.select("text").mapInArrow(_holders, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")).collect()}
    total = counts.pop(-1, 0)  # the others: one for each word of the notices
    weights = files.sparkSession.sparkContext.broadcast(np.log((1 + total) / (1 + np.array([counts.get(k, 0) for k in range(len(_Notices().words))]))) + 1)
    rest = [c for c in files.columns if c != "text"]
    if {"license", "similarity"} & set(rest):
        raise ValueError("files already has a column license or similarity")

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        notices, idf = _Notices(), weights.value
        vectors = notices.counts * idf[:, None]
        vectors /= np.sqrt((vectors**2).sum(0))
        for batch in slices(batches):
            hashes, line, text_of, _ = _words(batch.column("text"))
            place = notices.find(hashes)
            known = place >= 0
            cells, times = np.unique(line[known] * len(idf) + place[known], return_counts=True)
            row, word = np.divmod(cells, len(idf))
            value = times * idf[word]
            square = np.bincount(row, value**2, len(text_of)) + np.bincount(line[~known], minlength=len(text_of)) * idf.max() ** 2
            # Only lines that have half of the needed length within the notices' words can be similar to one.
            near = np.bincount(row, value**2, len(text_of)) >= MIN_SIMILARITY**2 * square
            some = np.flatnonzero(near)
            inside = near[row]
            dots = np.zeros((len(some), vectors.shape[1]))
            np.add.at(dots, np.searchsorted(some, row[inside]), value[inside, None] * vectors[word[inside]])
            cosines = dots / np.sqrt(square[some])[:, None]
            best, score = cosines.argmax(1), cosines.max(1, initial=0)
            found = np.full(batch.num_rows, -1)
            similarity = np.zeros(batch.num_rows)
            order = np.argsort(score, kind="stable")
            found[text_of[some[order]]], similarity[text_of[some[order]]] = best[order], score[order]  # the last one stays
            none = similarity < MIN_SIMILARITY
            yield record_batch((*rest, "license", "similarity"), (
                *map(batch.column, rest), pa.array(np.where(none, None, notices.names[found]), pa.string()), pa.array(similarity, mask=none)))

    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in files.schema.fields if f.name != "text")
    return files.mapInArrow(match, f"{kinds}, license string, similarity double")


def file_licenses(files: DataFrame) -> DataFrame:
    """All columns of ``files(path, text, ...)`` but the text, with ``license``, ``similarity`` and ``inherited_from``.

    ``inherited_from``: the directory whose licence file decides, null for a file with a notice of its own.
    """
    matched = stored(match_notices(files), "matched-files")
    directory = F.regexp_replace("path", "/?[^/]*$", "")
    licensed = (matched.where(F.col("path").rlike(LICENSE_FILES) & F.col("license").isNotNull()).groupBy(directory.alias("above"))
                .agg(F.max_by("license", F.struct("similarity", "license")).alias("from_above")))
    needy = matched.where("license is null and path is not null").select(directory.alias("directory")).distinct()
    parts = F.split("directory", "/")
    above = needy.select("directory", F.explode(F.transform(F.sequence(F.lit(0), F.size(parts)), lambda n: F.array_join(F.slice(parts, 1, n), "/"))).alias("above"))
    nearest = (above.join(licensed, "above").groupBy("directory")
               .agg(F.max_by(F.struct(F.col("above").alias("inherited_from"), "from_above"), F.length("above")).alias("nearest")))
    own = F.col("license").isNotNull()
    return (matched.withColumn("directory", directory).join(nearest, "directory", "left")
            .select(*[c for c in matched.columns if c not in ("license", "similarity")], F.coalesce("license", "nearest.from_above").alias("license"), "similarity",
                    F.when(~own, F.col("nearest.inherited_from")).alias("inherited_from")))
