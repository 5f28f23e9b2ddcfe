"""Rearrange texts so that a model learns to fill in a gap.

A text is cut into lines. Two places between lines, drawn by a hash of its key, part it into
a prefix, a middle and a suffix, which are written with a marker before each: as prefix,
suffix, middle (``psm``) or suffix, prefix, middle (``spm``). The middle comes last, so a
model that reads from left to right has seen both sides when it gets there.

Whole batches are worked on as Arrow columns: texts are split to lists of lines, the lists
are flattened next to the number of the text they came from, every line gets its place in
the text and from that its role, and the lines of a role are put into lists and joined again.

Edge cases: a null text counts as an empty one. Empty texts, and texts that contain a marker
and so could not be told apart again, stay as they are (``plain``). A null key is hashed as
an empty one. Repeated rows are rearranged alike. The result is a column, so no name of the
input can clash with it.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from pitchlens.llm.parts import bounded_parts

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
RESULT = "n long, form string, prefix_chars long, middle_chars long, output string"


def draws(key: Column, seed: int) -> list[Column]:
    """Four numbers below 2^32 from the SHA-256 of the seed and the key."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256)
    return [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)]


def lines_of(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
    """All lines with their line ends, the text each is from, its place there, and the lines per text."""
    pieces = pc.split_pattern(texts, "\n")
    flat = pc.list_flatten(pieces)
    parent = pc.list_parent_indices(pieces).to_numpy()
    counts = pc.list_value_length(pieces).to_numpy().astype(np.int64)
    place = np.arange(len(flat)) - (np.cumsum(counts) - counts)[parent]
    last = place == counts[parent] - 1
    # What follows the last line end is a line only if there is something.
    real = ~last | pc.greater(pc.binary_length(flat), 0).to_numpy(zero_copy_only=False)
    ends = pc.if_else(pa.array(last), "", "\n")
    lines = pc.binary_join_element_wise(flat, ends, "").filter(pa.array(real))
    return lines, parent[real], place[real], np.bincount(parent[real], minlength=len(texts))


def joined(lines: pa.Array, parent: np.ndarray, chosen: np.ndarray, texts: int) -> pa.Array:
    """The chosen lines of every text as one string each."""
    offsets = np.concatenate([[0], np.cumsum(np.bincount(parent[chosen], minlength=texts))])
    lists = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), lines.filter(pa.array(chosen)))
    return pc.binary_join(lists, "")


def rearranged(texts: pa.Array, first: np.ndarray, second: np.ndarray, third: np.ndarray, fourth: np.ndarray,
               rate: int, suffix_first: int) -> pa.StructArray:
    texts = pc.fill_null(texts, "")
    lines, parent, place, n = lines_of(texts)
    cuts = first % (n + 1), second % (n + 1)
    low, high = np.minimum(*cuts)[parent], np.maximum(*cuts)[parent]
    prefix, middle, suffix = (joined(lines, parent, role, len(texts)) for role in (
        place < low, (place >= low) & (place < high), place >= high))
    marked = (n == 0) | (third % 100 >= rate)
    for marker in (PREFIX, SUFFIX, MIDDLE):
        marked |= pc.match_substring(texts, marker).to_numpy(zero_copy_only=False)
    plain, spm = pa.array(marked), pa.array(fourth % 100 < suffix_first)
    output = pc.if_else(plain, texts, pc.if_else(
        spm, pc.binary_join_element_wise(SUFFIX, suffix, PREFIX, prefix, MIDDLE, middle, ""),
        pc.binary_join_element_wise(PREFIX, prefix, SUFFIX, suffix, MIDDLE, middle, "")))
    size = lambda part: pc.if_else(plain, None, pc.cast(pc.utf8_length(part), pa.int64()))
    return pa.StructArray.from_arrays(
        [pa.array(n, pa.int64()), pc.if_else(plain, "plain", pc.if_else(spm, "spm", "psm")), size(prefix),
         size(middle), output], ["n", "form", "prefix_chars", "middle_chars", "output"])


def fill_in_middle(text: Column, key: Column, seed: int = 7, rate: int = 100, suffix_first: int = 50) -> Column:
    """Struct of ``n`` lines, ``form``, ``prefix_chars``, ``middle_chars`` and the rearranged ``output``.

    ``rate`` is the percentage of texts to rearrange, ``suffix_first`` that of them in ``spm`` form.
    """
    @F.arrow_udf(RESULT)
    def apply(texts: pa.Array, a: pa.Array, b: pa.Array, c: pa.Array, d: pa.Array) -> pa.Array:
        numbers = [x.to_numpy() for x in (a, b, c, d)]
        done = [rearranged(texts.slice(start, n), *[x[start:start + n] for x in numbers], rate, suffix_first)
                for start, n in bounded_parts(texts)]
        return pa.concat_arrays(done) if done else rearranged(texts, *numbers, rate, suffix_first)

    return apply(text, *draws(key, seed))


def restored(output: Column, form: Column) -> Column:
    """The text that ``output`` was made from."""
    first = F.substr(output, F.lit(len(PREFIX) + 1))
    between = F.when(form == "psm", F.lit(SUFFIX)).otherwise(F.lit(PREFIX))
    rest = F.split_part(first, between, F.lit(2))
    a, b = F.split_part(first, between, F.lit(1)), F.split_part(rest, F.lit(MIDDLE), F.lit(1))
    middle = F.split_part(rest, F.lit(MIDDLE), F.lit(2))
    return F.when(form == "plain", output).when(form == "psm", F.concat(a, middle, b)).otherwise(F.concat(b, middle, a))
