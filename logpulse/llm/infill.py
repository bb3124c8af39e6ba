"""Fill-in-the-middle training texts: a text is cut in three, and its middle moves to the end.

A text is read as a row of units, by default code points. One match of the
repeated unit keeps where each repetition ended, which gives the number of
units and the offset of any cut at once.
"""

from __future__ import annotations

import re

import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logpulse.llm.common import whole_text

#: Marks before the prefix, the suffix and the middle.
MARKS = ("<P>", "<S>", "<M>")
#: A unit of text, as a pattern: any code point.
UNIT = r"(?s:.)"
#: Texts in a hundred that are left as they are, and of the others those that start with the suffix.
PLAIN_PERCENT, SUFFIX_FIRST_PERCENT = 10, 20


def unit_cuts(text: str, units: regex.Pattern, one: int, two: int) -> tuple[int, int, int]:
    """Number of units in text, and the offsets of two cuts, in order.

    units: a pattern of one group, repeated. A cut stands after its number modulo
    the units plus one. A text that isn't made of units has none.
    """
    found = units.fullmatch(text)
    ends = [0, *found.ends(1)] if found else [0]
    low, high = sorted((one % len(ends), two % len(ends)))
    return len(ends) - 1, ends[low], ends[high]


def text_cuts(text: Column, one: Column, two: Column, unit: str = UNIT) -> Column:
    """The units and cuts of whole texts as a struct (n, low, high); offsets are in code points."""

    @F.arrow_udf("struct<n:bigint,low:bigint,high:bigint>")
    def cuts(texts: pa.Array, ones: pa.Array, twos: pa.Array) -> pa.Array:
        units = regex.compile(f"({unit})*+")
        rows = [unit_cuts(t.as_py(), units, a.as_py(), b.as_py()) for t, a, b in zip(texts, ones, twos)]
        return pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in (zip(*rows) if rows else ((), (), ()))], ["n", "low", "high"])

    return cuts(F.coalesce(text, F.lit("")), one, two)


def id_numbers(doc_id: Column, seed: int) -> list[Column]:
    """Four numbers of 32 bits that depend on seed and doc_id alone; a missing id counts as an empty one."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256)
    return [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("bigint") for i in range(4)]


def fill_in_middle(docs: DataFrame, seed: int = 1, unit: str = UNIT, marks: tuple[str, str, str] = MARKS) -> DataFrame:
    """Each document as a training text whose middle comes last, so that a model learns to fill gaps.

    Returns doc_id, n (units of the text), form, prefix_chars, middle_chars (code
    points) and output for each row of docs. The form is psm (prefix, suffix,
    middle), spm (suffix first) or plain: the text as it is, without cuts. Plain
    are empty texts, those that hold a mark themselves, those that aren't made
    of units, and PLAIN_PERCENT of the others. Cuts and form depend on seed and
    doc_id, so reruns and repeated rows agree. Null counts as empty. Other
    columns are ignored; an empty table gives an empty result. Matching takes
    about 150 bytes of memory for each unit of the longest text.
    """
    one, two, three, four = id_numbers(F.col("doc_id"), seed)
    rows = docs.select("doc_id", whole_text().alias("text"), three.alias("three"), four.alias("four"), text_cuts(whole_text(), one, two, unit).alias("cuts"))
    marked = F.col("text").rlike("|".join(map(re.escape, marks)))
    form = F.when((F.col("cuts.n") == 0) | marked | (F.col("three") % 100 >= 100 - PLAIN_PERCENT), "plain")
    form = form.when(F.col("four") % 100 < SUFFIX_FIRST_PERCENT, "spm").otherwise("psm")
    rows = rows.select("doc_id", "text", "cuts.*", form.alias("form"))
    length = F.col("high") - F.col("low")
    prefix, suffix, middle = (F.lit(m) for m in marks)
    prefix = F.concat(prefix, F.substring("text", F.lit(1), F.col("low")))
    middle = F.concat(middle, F.substring("text", F.col("low") + 1, length))
    suffix = F.concat(suffix, F.substring("text", F.col("high") + 1, F.length("text")))
    output = F.when(F.col("form") == "psm", F.concat(prefix, suffix, middle)).when(F.col("form") == "spm", F.concat(suffix, prefix, middle))
    cut = F.col("form") != "plain"
    return rows.select(
        "doc_id", "n", "form", F.when(cut, F.col("low")).alias("prefix_chars"), F.when(cut, length).alias("middle_chars"), F.coalesce(output, "text").alias("output")
    )


def restored_text(output: Column, form: Column, marks: tuple[str, str, str] = MARKS) -> Column:
    """The text from which fill_in_middle made an output of this form."""
    parts = F.split(output, "|".join(map(re.escape, marks)), -1)
    cut = F.when(form == "psm", F.concat(parts[1], parts[3], parts[2])).when(form == "spm", F.concat(parts[2], parts[3], parts[1]))
    return F.coalesce(cut, output)
