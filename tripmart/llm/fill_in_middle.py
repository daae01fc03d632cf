"""Training text for filling gaps: documents cut twice at the ends of words, their parts put in another order.

A unit is a word with the white space before it; white space at the end of a text
is a unit of its own. Unit ends are found eight bytes at a time: a block of texts
is seen as 64-bit words, arithmetic on whole words marks every byte that ends a
unit, and the marks are counted word by word. The k-th unit end then lies in the
word that a search in the running counts finds, and a few bit operations give its
byte.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.llm.corpus import let_workers_import, text_or_empty
from tripmart.llm.tokens import blocks

#: Markers before the prefix, the suffix and the middle. A text that holds one of them is left as it is.
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
ONES, TOPS = np.uint64(0x0101010101010101), np.uint64(0x8080808080808080)


class UnitEnds:
    """The ends of all units in a block of texts (joined bytes and the offset of each text)."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray) -> None:
        words = np.zeros(len(data) // 8 + 1, "<u8")
        words.view(np.uint8)[:len(data)] = data
        low = words & ~TOPS
        at_least = lambda n: low + ONES * np.uint64(128 - n)  # sets the top bit of bytes whose low seven bits are n or more
        space = ((at_least(9) & ~at_least(14)) | (at_least(32) & ~at_least(33))) & ~words & TOPS
        before_space = space >> np.uint64(8)
        before_space[:-1] |= space[1:] << np.uint64(56)
        self.marks = ~space & before_space
        self.marks.view(np.uint8)[offsets[1:][np.diff(offsets) > 0] - 1] = 0x80  # a text's last byte always ends a unit
        self.counts = np.zeros(len(words) + 1, np.int64)
        np.cumsum(np.bitwise_count(self.marks), out=self.counts[1:])

    def before(self, places: np.ndarray) -> np.ndarray:
        """How many units end before each byte offset."""
        word, inside = places >> 3, (places & 7).astype(np.uint64) * np.uint64(8)
        below = self.marks[word] & ((np.uint64(1) << inside) - np.uint64(1))
        return self.counts[word] + np.bitwise_count(below)

    def end(self, number: np.ndarray) -> np.ndarray:
        """The offset behind the unit of each number, counted from 1 over the whole block."""
        word = np.searchsorted(self.counts, number) - 1
        marks, left = self.marks[word], number - self.counts[word]
        for _ in range(7):
            marks = np.where(left > 1, marks & (marks - np.uint64(1)), marks)
            left = left - 1
        lowest = marks & (~marks + np.uint64(1))
        return word * 8 + (np.bitwise_count(lowest - np.uint64(1)) >> 3) + 1


def cut_places(texts: pa.Array, one: pa.Array, other: pa.Array) -> pa.Array:
    """(n, first, second) for each text: its units and two offsets of bytes, each behind ``hash % (n + 1)`` units."""
    hashes = np.stack([one.to_numpy(zero_copy_only=False), other.to_numpy(zero_copy_only=False)]).astype(np.int64)
    found = np.zeros((3, len(texts)), np.int64)
    for a, b, data, offsets in blocks(texts):
        ends = UnitEnds(data, offsets)
        passed = ends.before(offsets)
        n = np.diff(passed)
        units = np.sort(hashes[:, a:b] % (n + 1), axis=0)
        at = np.where(units > 0, ends.end(np.maximum(passed[:-1] + units, 1)), offsets[:-1]) if passed[-1] else offsets[:-1] + 0 * units
        found[:, a:b] = n, *(at - offsets[:-1])
    return pa.StructArray.from_arrays([pa.array(x) for x in found], ["n", "first", "second"])


def fill_in_middle(docs: DataFrame, percent: int = 50, suffix_first_percent: int = 80, seed: int = 42) -> DataFrame:
    """``docs`` (doc_id, text, ...) with the columns n_units, form, output, prefix_chars and middle_chars.

    ``percent`` of all documents are reordered, the others keep their text (form
    "plain"). ``suffix_first_percent`` of the reordered ones become suffix, prefix,
    middle (form "spm"), the rest prefix, suffix, middle ("psm"); each part follows
    its marker. Hashes of ``seed`` and doc_id decide everything, so a rerun gives
    the same result. ``restored`` turns an output back into its text.

    A missing text counts as empty. Empty texts and texts that hold a marker stay
    plain, with a NULL length of prefix and middle. Documents without an id are
    cut alike. Columns of ``docs`` with one of the new names are replaced, all
    others are kept.
    """
    let_workers_import(docs.sparkSession)
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    hashes = [F.conv(F.substring(digest, 1 + 8 * i, 8), 16, 10).cast("long") for i in range(4)]
    text = text_or_empty()
    places = F.arrow_udf(cut_places, "n long, first long, second long")(text, hashes[0], hashes[1])
    plain = (text == "") | text.contains(PREFIX) | text.contains(SUFFIX) | text.contains(MIDDLE) | (hashes[2] % 100 >= percent)
    form = F.when(plain, "plain").when(hashes[3] % 100 < suffix_first_percent, "spm").otherwise("psm")
    # The cuts are computed first and kept in a column named like a result, so no other name can clash.
    cut = docs.withColumn("output", F.struct(places.alias("at"), form.alias("form"), text.cast("binary").alias("bytes")))
    at, data = F.col("output.at"), F.col("output.bytes")
    part = lambda begin, end: F.substring(data, (begin + 1).cast("int"), (end - begin).cast("int")).cast("string")
    prefix, middle, suffix = part(F.lit(0), at["first"]), part(at["first"], at["second"]), part(at["second"], F.octet_length(data))
    form, marked = F.col("output.form"), lambda marker, x: F.concat(F.lit(marker), x)
    output = (F.when(form == "plain", data.cast("string"))
              .when(form == "spm", F.concat(marked(SUFFIX, suffix), marked(PREFIX, prefix), marked(MIDDLE, middle)))
              .otherwise(F.concat(marked(PREFIX, prefix), marked(SUFFIX, suffix), marked(MIDDLE, middle))))
    length = lambda x: F.when(form != "plain", F.char_length(x).cast("long"))
    return cut.withColumns({"n_units": at["n"], "form": form, "prefix_chars": length(prefix), "middle_chars": length(middle), "output": output})


def restored(output: Column, form: Column) -> Column:
    """The text that an output of ``fill_in_middle`` was made from."""
    parts = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}", -1)  # what stands before the first marker is empty
    return (F.when(form == "plain", output).when(form == "spm", F.concat(parts[2], parts[3], parts[1]))
            .otherwise(F.concat(parts[1], parts[3], parts[2])))
