"""Groups of spelling variants: rare words that differ by one character from a much more frequent one.

Each word, closed by an end mark, is turned through all its rotations.  If two
words differ at one place, the rotations that begin right after it agree in all
but their last character, which is the edited one.  So a sorted list of rotations
holds the neighbours of a word side by side:

* a replacement is the same rotation but for the last character;
* an insertion is a whole rotation of the shorter word, followed by one character.

Each group of equal beginnings is scanned once.  It holds one word per character of
the alphabet at most, and each word in it learns how many neighbours it has there and
which of them is the most frequent.  No pairs are written out.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from deskline.llm.scratch import stored
from deskline.llm.words import hash_spans, mix, small_batches
from deskline.operators.common import global_position

SHORTEST = 7
#: A form is at least this many times as frequent as its variant.
TIMES = 10
#: Distinct words that a task counts before it passes the counts on.
HELD_WORDS = 200_000

_WORD = re.compile("[A-Za-zÀ-ÿ]{%d,}" % SHORTEST)
_LOWER = str.maketrans({c: c + 32 for c in range(65, 91)})


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences of the words of many documents, counted task by task."""
    counts: Counter[str] = Counter()

    def done() -> pa.RecordBatch:
        out = pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())],
                                         names=["word", "n"])
        counts.clear()
        return out

    for batch in small_batches(batches):
        for text in batch["text"].to_pylist():
            counts.update(_WORD.findall((text or "").translate(_LOWER)))
        if len(counts) > HELD_WORDS:
            yield done()
    yield done()


def frequent_words(docs: DataFrame) -> DataFrame:
    """The words of ``docs`` with at least ``SHORTEST`` characters and two occurrences, and their number ``n``.

    A word is a whole run of letters from A to z and from U+00C0 to U+00FF, with
    A-Z as a-z.  A missing text has none.
    """
    return (docs.select("text").mapInArrow(_word_counts, "word string, n long")
            .groupBy("word").agg(F.sum("n").alias("n")).where((F.col("n") >= 2) & (F.length("word") >= SHORTEST)))


def _rotations(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The beginnings of each word's rotations, as two hashes: ``whole`` ones, and those short of their last character.

    A character that can go from several places of a word, such as one of a
    double letter, leaves the same shorter word; only the first such place is
    marked as a ``cut``.
    """
    for batch in small_batches(batches, "word"):
        words = [w + "\0" for w in batch["word"].to_pylist()]
        sizes = np.array([len(w) for w in words], np.int64)
        # Each word stands twice, so that every rotation is a span.
        codes = np.frombuffer("".join(w + w for w in words).encode("utf-32-le"), np.uint32).astype(np.uint64)
        begin = np.cumsum(2 * sizes) - 2 * sizes
        row = np.repeat(np.arange(len(words)), sizes)
        turn = np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        start, size = begin[row] + turn, sizes[row]
        edited = start + size - 1
        letter = np.flatnonzero(codes[edited] != 0)  # the end mark is never edited
        first = (codes[edited] != codes[np.maximum(edited - 1, 0)])[letter]
        rows, starts = np.concatenate((row, row[letter])), np.concatenate((start, start[letter]))
        ends = np.concatenate((start + size, edited[letter]))
        keys = [hash_spans(mix(codes + np.uint64(salt)), starts, ends).view(np.int64) for salt in (1, 1 << 40)]
        whole = np.arange(len(rows)) < len(row)
        own = [pa.array(batch[c].to_numpy()[rows]) for c in ("id", "n")]
        yield pa.RecordBatch.from_arrays(
            [*map(pa.array, keys), *own, pa.array(whole), pa.array(np.concatenate((np.zeros(len(row), bool), first)))],
            names=["key", "check", "id", "n", "whole", "cut"])


def _neighbours(words: DataFrame) -> DataFrame:
    """For each word ``id`` with neighbours: ``n_near``, and the number and id of its most frequent one."""
    rotations = words.select("id", "n", "word").mapInArrow(
        _rotations, "key long, check long, id long, n long, whole boolean, cut boolean")
    group = Window.partitionBy("key", "check")
    line = group.orderBy("id")
    me = F.struct("n", (-F.col("id")).alias("id"))

    def best(which, over=group):
        return F.max(F.when(which, me)).over(over)

    edited = ~F.col("whole")
    others = F.greatest(best(edited, line.rowsBetween(Window.unboundedPreceding, -1)),
                        best(edited, line.rowsBetween(1, Window.unboundedFollowing)))
    n_edited, n_cut, n_whole = (F.count(F.when(c, 1)).over(group) for c in (edited, F.col("cut"), F.col("whole")))
    near = rotations.select(
        "id", F.when(F.col("whole"), n_cut).otherwise(n_edited - 1 + F.when(F.col("cut"), n_whole).otherwise(0)).alias("n_near"),
        F.when(F.col("whole"), best(F.col("cut"))).when(F.col("cut"), F.greatest(others, best(F.col("whole"))))
         .otherwise(others).alias("top"))
    return (near.where("n_near > 0").groupBy("id").agg(F.sum("n_near").alias("n_near"), F.max("top").alias("top"))
            .select("id", "n_near", F.col("top.n").alias("top_n"), (-F.col("top.id")).alias("top_id")))


def _roots(forms: DataFrame) -> DataFrame:
    """Where the chain of forms that starts at each ``id`` ends: ``id``, ``root_id``.

    A form is ``TIMES`` times as frequent as its variant, so chains are short;
    each round doubles the steps taken.
    """
    steps = stored(forms.select("id", F.col("form_id").alias("root_id")), "roots")
    while True:
        onward = steps.select(F.col("id").alias("root_id"), F.col("root_id").alias("next_id"))
        if steps.join(onward, "root_id", "left_semi").isEmpty():
            return steps
        steps = stored(steps.join(onward, "root_id", "left").select("id", F.coalesce("next_id", "root_id").alias("root_id")), "roots")


def group_variants(words: DataFrame) -> DataFrame:
    """Each of the distinct ``words`` (``word``, ``n``) with the word it is probably a variant of.

    Two words are near if one inserted, deleted or replaced character turns one
    into the other.  ``n_near`` counts a word's near words.  ``form`` is the most
    frequent of them (ties: the first in code-point order), if it is at least
    ``TIMES`` times as frequent as the word, and ``form_n`` its number; else both
    are null.  ``root`` is the word that following forms from word to word leads to.

    Words may have any length; an empty table gives an empty table.
    """
    words = stored(global_position(words.select("word", "n"), ["word"], "id"), "words")
    near = _neighbours(words)
    known = stored(words.join(near, "id", "left").select(
        "id", "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        *[F.when(F.col("top_n") >= TIMES * F.col("n"), F.col(c)).alias(name) for c, name in (("top_n", "form_n"), ("top_id", "form_id"))]),
        "near-words")
    roots = _roots(known.where("form_id is not null"))
    names = words.select("id", "word")
    return (known.join(names.select(F.col("id").alias("form_id"), F.col("word").alias("form")), "form_id", "left")
            .join(roots.join(names.select(F.col("id").alias("root_id"), F.col("word").alias("root")), "root_id"), "id", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))


def spelling_variants(docs: DataFrame) -> DataFrame:
    """The words of all texts, each with the more frequent word that it is probably a variant of."""
    return group_variants(frequent_words(docs))
