"""Column expressions on text shared by several operators."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def strip_one_cr(c: Column) -> Column:
    """Remove one trailing carriage return, leaving everything else as it is."""
    return F.when(c.endswith("\r"), c.substr(F.lit(1), F.length(c) - 1)).otherwise(c)


def replace_first(c: Column, old: str, new: str) -> Column:
    """Replace the first occurrence of ``old`` in ``c``; null when absent."""
    pos = F.instr(c, old)
    return F.when(
        pos > 0,
        F.concat(F.substring_index(c, old, 1), F.lit(new), c.substr(pos + len(old), F.length(c))),
    )


def mate_of_file(name: Column) -> Column:
    """1 for a mate-1 file name (holding ``_R1_``), 2 for ``_R2_``, else null."""
    return F.when(F.instr(name, "_R1_") > 0, F.lit(1)).when(F.instr(name, "_R2_") > 0, F.lit(2))


def partner_file(name: Column) -> Column:
    """The partner file: the first ``_R1_`` becomes ``_R2_`` or the reverse."""
    return F.when(F.instr(name, "_R1_") > 0, replace_first(name, "_R1_", "_R2_")).when(
        F.instr(name, "_R2_") > 0, replace_first(name, "_R2_", "_R1_")
    )


def read_qname(name: Column) -> Column:
    """Query name of a read: no leading @, cut at the first blank, no final /1 or /2."""
    bare = F.regexp_extract(name, r"^@?([^ \t]*)", 1)
    return F.regexp_replace(bare, r"/[12]\z", "")


def path_element(path: Column, index: int) -> Column:
    """The ``index``-th (1-based) element of a /-separated path."""
    return F.get(F.split(path, "/"), F.lit(index - 1))


def reverse_complement(seq: Column) -> Column:
    """Reverse complement of an upper-case base string; N stays N."""
    return F.reverse(F.translate(seq, "ACGT", "TGCA"))


def normalize_bases(seq: Column) -> Column:
    """Upper-case bases with every character other than A, C, G, T as N."""
    return F.regexp_replace(F.upper(seq), "[^ACGT]", "N")
