"""Fill-in-middle examples: texts whose middle is moved to the end.

A text is a row of units: runs of the letters A to Z in either case, and single other
characters. Two places between units cut it into prefix, middle and suffix, so no English
word is torn. A model trained on the result learns to write the middle from both sides of it.

The texts of a batch are handled together with ``pyarrow.compute``: units are split into
list arrays and flattened with the index of their text, their ordinals tell the role of
each, and the units of one role are put into lists again and joined.

Where a text is cut, and whether it is, depends on a hash of its ``doc_id`` alone, so a
run can be repeated. Forms: ``psm`` is ``<P>`` prefix ``<S>`` suffix ``<M>`` middle; ``spm``
is ``<S>`` suffix ``<P>`` prefix ``<M>`` middle; ``plain`` is the text as it was.

Defined results: null and empty texts, and texts that contain a marker, are plain; a null
text gives an empty one. A null ``doc_id`` draws like an empty one. Repeated rows get equal
results, and an empty table an empty one. Other columns are kept; a column with the name of
a result is replaced.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratingkit.llm.common import STEP_CHARS

# Units in UTF-8 bytes; a byte of 255 never occurs there and can stand between units.
UNIT = rb"([A-Za-z]+|[\x00-@\[-`{-\x7f]|[\xc0-\xf7][\x80-\xbf]*)"
BETWEEN = b"\xff"
MARKERS = "<P>", "<S>", "<M>"
# Of each hundred documents, those that stay plain, and of each hundred others, those that begin with the suffix.
PLAIN_PERCENT = 10
SUFFIX_FIRST_PERCENT = 20


def _remainder(value: pa.Array, divisor: pa.Array) -> pa.Array:
    return pc.subtract(value, pc.multiply(pc.divide(value, divisor), divisor))


def _joined(units: pa.Array, counts: pa.Array) -> pa.Array:
    """The given numbers of units in a row, each joined to one text."""
    ends = np.concatenate(([0], np.cumsum(counts.to_numpy())))
    return pc.binary_join(pa.ListArray.from_arrays(pa.array(ends, pa.int32()), units), b"")


def rearrange(texts: pa.Array, draw1: pa.Array, draw2: pa.Array, form: pa.Array) -> pa.StructArray:
    """``n_units, prefix_chars, middle_chars, output`` for texts without nulls and their draws."""
    raw = texts.cast(pa.binary())
    units = pc.split_pattern(pc.replace_substring_regex(raw, pattern=UNIT, replacement=rb"\1" + BETWEEN), BETWEEN)
    # After the last unit comes an empty one, which counts for the suffix and adds nothing to it.
    size = pc.list_value_length(units).cast(pa.int64())
    cuts = _remainder(draw1, size), _remainder(draw2, size)
    first, second = pc.min_element_wise(*cuts), pc.max_element_wise(*cuts)

    flat, parent = pc.list_flatten(units), pc.list_parent_indices(units)
    begin = pa.array(np.cumsum(size.to_numpy()) - size.to_numpy())
    ordinal = pc.subtract(pa.array(np.arange(len(flat))), begin.take(parent))
    before, after = pc.less(ordinal, first.take(parent)), pc.greater_equal(ordinal, second.take(parent))
    prefix = _joined(flat.filter(before), first)
    middle = _joined(flat.filter(pc.invert(pc.or_(before, after))), pc.subtract(second, first))
    suffix = _joined(flat.filter(after), pc.subtract(size, second))

    p, s, m = (marker.encode() for marker in MARKERS)
    moved = pc.if_else(
        pc.equal(form, "psm"),
        pc.binary_join_element_wise(p, prefix, s, suffix, m, middle, b""),
        pc.binary_join_element_wise(s, suffix, p, prefix, m, middle, b""),
    )
    plain = pc.equal(form, "plain")
    chars = [pc.if_else(plain, None, pc.utf8_length(part.cast(pa.string())).cast(pa.int64())) for part in (prefix, middle)]
    output = pc.if_else(plain, raw, moved).cast(pa.string())
    return pa.StructArray.from_arrays([pc.subtract(size, 1), *chars, output], ["n_units", "prefix_chars", "middle_chars", "output"])


def transform(docs: DataFrame, seed: str = "1") -> DataFrame:
    """``docs`` with ``form, n_units, prefix_chars, middle_chars, output``; the lengths are null where the text is plain."""

    @F.arrow_udf("n_units bigint, prefix_chars bigint, middle_chars bigint, output string")
    def moved(texts: pa.Array, draw1: pa.Array, draw2: pa.Array, form: pa.Array) -> pa.Array:
        # Steps of bounded size; a longer text is a step of its own.
        step = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64)) // STEP_CHARS
        cuts = [0, *(np.flatnonzero(np.diff(step)) + 1).tolist(), len(texts)]
        done = [rearrange(*(c.slice(a, b - a) for c in (texts, draw1, draw2, form))) for a, b in zip(cuts, cuts[1:])]
        return pa.concat_arrays(done)

    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    draws = [F.conv(F.substring(digest, 1 + 8 * i, 8), 16, 10).cast("bigint") for i in range(4)]
    text = F.coalesce("text", F.lit(""))
    marked = F.contains(text, F.lit(MARKERS[0])) | F.contains(text, F.lit(MARKERS[1])) | F.contains(text, F.lit(MARKERS[2]))
    form = (
        F.when((text == "") | marked | (draws[2] % 100 >= 100 - PLAIN_PERCENT), "plain")
        .when(draws[3] % 100 < SUFFIX_FIRST_PERCENT, "spm")
        .otherwise("psm")
    )
    results = ["n_units", "prefix_chars", "middle_chars", "output"]
    kept = [c for c in docs.columns if c not in ("form", *results)]
    rows = docs.select(F.struct(*kept).alias("row"), form.alias("form"), moved(text, draws[0], draws[1], form).alias("new"))
    return rows.select("row.*", "form", *(F.col("new")[c].alias(c) for c in results))


def restore(output: Column, form: Column) -> Column:
    """The text that was rearranged, from ``output`` and its form alone."""
    part = F.split(output, "|".join(MARKERS), -1)
    return (
        F.when(form == "psm", F.concat(part[1], part[3], part[2]))
        .when(form == "spm", F.concat(part[2], part[3], part[1]))
        .otherwise(output)
    )
