"""License notices in texts by an exact set-similarity join with templates.

A text is cut into overlapping blocks of words, each a set of words. For every
length of template there are blocks of twice that length, a new one after each
length, so that a notice lies whole in a block wherever it starts. A block
matches a template if it contains enough of the template's words. Words are
ordered by how often they occur in the whole corpus, the rarest first. A block
that contains enough of a template has one of the template's rarest words, so
only blocks with such a word are looked at (prefix filter). Of these, blocks
with too few words (length filter) or too few words left in the order
(positional filter) are dropped, and the others are compared.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import repeat
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moundkit.llm.tables import read_documents
from moundkit.llm.words import plain_words


class Template(NamedTuple):
    label: str
    text: str
    #: Share of the template's words that a block must contain.
    contained: float = 0.8


# Phrases count wherever their words stand in a row.
PHRASES = [
    Template("mit", "under the mit license", 1.0),
    Template("apache-2", "apache license version 2", 1.0),
    Template("cc-by-nc", "cc by nc", 1.0),
]
# Opening or central sentences of common licenses.
NOTICES = [
    Template("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software"),
    Template("gpl", "licensed under the gnu general public license version"),
    Template("lgpl", "gnu lesser general public license as published by the free software foundation"),
    Template("bsd", "redistribution and use in source and binary forms with or without modification are permitted"),
    Template("mpl-2", "subject to the terms of the mozilla public license version 2"),
    Template("cc-by-sa", "creative commons attribution sharealike international license"),
]
# Whole texts of short licenses, without titles and names.
TEXTS = [
    Template("mit", """
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files
(the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge,
publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so,
subject to the following conditions: The above copyright notice and this permission notice shall be included in all copies or
substantial portions of the Software. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT
NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM,
OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""),
    Template("isc", """
Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the
above copyright notice and this permission notice appear in all copies. THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL
WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE
LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS,
WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS
SOFTWARE."""),
    Template("apache-2", """
Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License. You may
obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing,
software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or
implied. See the License for the specific language governing permissions and limitations under the License."""),
]
def _count_words(vocabulary: frozenset[bytes]):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: Counter = Counter()
        for batch in batches:
            for text in batch.column(0):
                total.update(filter(vocabulary.__contains__, plain_words(text.as_py())))
        yield pa.RecordBatch.from_arrays([pa.array(list(total), pa.binary()), pa.array(list(total.values()), pa.int64())], ["word", "n"])
    return count


class TemplateIndex:
    """Templates as sets of word ranks, the rarest word first.

    ``prefixes[length][rank]``: the templates of so many words that have this
    word in their prefix, and its place there.
    """

    def __init__(self, templates: list[Template], frequency: dict[bytes, int]):
        self.templates = templates
        self.words = [plain_words(t.text) for t in templates]
        vocabulary = sorted({w for words in self.words for w in words}, key=lambda w: (frequency.get(w, 0), w))
        self.rank = {word: i for i, word in enumerate(vocabulary)}
        self.ranks = [sorted({self.rank[w] for w in words}) for words in self.words]
        self.needed = [ceil(t.contained * len(r) - 1e-9) for t, r in zip(templates, self.ranks)]
        self.prefixes: dict[int, dict[int, list[tuple[int, int]]]] = defaultdict(lambda: defaultdict(list))
        for n, (words, ranks, needed) in enumerate(zip(self.words, self.ranks, self.needed)):
            for place, rank in enumerate(ranks[:len(ranks) - needed + 1]):
                self.prefixes[len(words)][rank].append((n, place))
        self.in_prefix = {length: np.array([rank in own for rank in range(len(vocabulary))] + [False]) for length, own in self.prefixes.items()}

    def matches(self, ranks: np.ndarray) -> Iterator[tuple[int, int, float]]:
        """Blocks and templates that meet: first word of the block, template, share contained."""
        for length, prefixes in self.prefixes.items():
            rare = np.nonzero(self.in_prefix[length][ranks])[0] // length
            for block in np.unique(np.concatenate([rare, np.maximum(rare - 1, 0)])):
                start = int(block) * length
                own = np.unique(ranks[start:start + 2 * length])
                own = own[own >= 0].tolist()
                seen = set()
                for at, rank in enumerate(own):
                    for n, place in prefixes.get(rank, ()):
                        if n in seen:
                            continue
                        seen.add(n)  # the first shared word: all others come later in both orders
                        needed = self.needed[n]
                        if len(own) < needed or min(len(own) - at, len(self.ranks[n]) - place) < needed:
                            continue
                        common = len(set(own).intersection(self.ranks[n]))
                        if common >= needed:
                            yield start, n, common / len(self.ranks[n])

    def places(self, ranks: np.ndarray, start: int, n: int) -> list[int]:
        """Where the template's words stand in a row within a block."""
        phrase = [self.rank[w] for w in self.words[n]]
        block = ranks[start:start + 2 * len(phrase)]
        last = len(block) - len(phrase) + 1
        if last <= 0:
            return []
        same = np.logical_and.reduce([block[i:i + last] == rank for i, rank in enumerate(phrase)])
        return (start + np.nonzero(same)[0]).tolist()


def scan_licenses(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                  phrases: list[Template] = PHRASES, notices: list[Template] = NOTICES + TEXTS) -> DataFrame:
    """One row per row of ``docs``: places of the phrases, labels, and the largest share of a template found.

    Null text counts as empty. Words are numbered from 0. Phrases and notices may
    have any length. Repeated rows and ids are reported one by one.
    """
    rows = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).cast("string").alias("text"))
    templates = [*phrases, *notices]
    vocabulary = frozenset(w for t in templates for w in plain_words(t.text))
    counts = rows.select("text").mapInArrow(_count_words(vocabulary), "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))
    index = TemplateIndex(templates, {bytes(r["word"]): r["n"] for r in counts.collect()})

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for text in batch.column("text"):
                words = plain_words(text.as_py())
                ranks = np.fromiter(map(index.rank.get, words, repeat(-1)), np.int32, len(words))
                places, base, labels, score = set(), set(), set(), 0.0
                for start, n, share in index.matches(ranks):
                    label = index.templates[n].label
                    if n < len(phrases):
                        found = index.places(ranks, start, n)
                        if not found:
                            continue
                        places.update((at, n) for at in found)
                        base.add(label)
                    labels.add(label)
                    score = max(score, share)
                starts = [at for at, _ in places]
                out.append((len(words), len(places), min(starts, default=None), max(starts, default=None),
                            ",".join(sorted(base)), ",".join(sorted(labels)), score))
            columns = list(zip(*out)) or [()] * 7
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(pa.array(c, pa.int64()) for c in columns[:4]), *(pa.array(c, pa.string()) for c in columns[4:6]),
                 pa.array(columns[6], pa.float64())],
                ["doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"])

    return rows.mapInArrow(scan, f"doc_id {dict(rows.dtypes)['doc_id']}, n_words long, n_base long, first_word long, last_word long, "
                                 "base_labels string, labels string, score double")


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which licenses documents name, and where."""
    return scan_licenses(read_documents(spark, data_dir))
