"""Fingerprints of documents as Merkle trees over sections and paragraphs.

A section is a line of the text, a paragraph a part of a section that ends with
a full stop, question or exclamation mark. Each paragraph has a digest, each
section the digest of its paragraphs' digests, and the root that of the
sections'. Equal roots mean equal texts; where two texts differ, so do the
branches above the place, and all others agree.

A fingerprint is written as the root, then ``/`` before each section and ``.``
before each paragraph: ``root/section.paragraph.paragraph/section.paragraph``.
The root has all its digits, the branches the first BRANCH_DIGITS.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

BRANCH_DIGITS = 10


def fingerprint(text: Column) -> Column:
    """The fingerprint of a text; a null text has that of an empty one."""
    sections = F.split(F.coalesce(text, F.lit("")), r"(?<=\n)(?!\z)")
    leaves = F.transform(sections, lambda s: F.transform(F.split(s, r"(?<=[.!?]\s)(?!\z)"), lambda p: F.md5(p.cast("binary"))))
    branches = F.transform(
        leaves,
        lambda own: F.struct(
            F.md5(F.array_join(own, "").cast("binary")).alias("digest"),
            F.array_join(F.transform(own, lambda p: F.substring(p, 1, BRANCH_DIGITS)), ".").alias("paragraphs"),
        ),
    )
    return F.transform(
        F.array(branches),
        lambda b: F.concat(
            F.md5(F.array_join(b["digest"], "").cast("binary")),
            F.lit("/"),
            F.array_join(F.transform(b, lambda s: F.concat_ws(".", F.substring(s["digest"], 1, BRANCH_DIGITS), s["paragraphs"])), "/"),
        ),
    )[0]


def root(print_: Column) -> Column:
    """The root digest, equal for equal texts only."""
    return F.substring_index(print_, "/", 1)


def paragraphs(print_: Column) -> Column:
    """All paragraph digests of a fingerprint, in order."""
    below = F.regexp_replace(print_, r"\A[^/]*|/[^.]*", "")
    return F.split(F.substring(below, 2, 2**31 - 1), r"\.")


def likeness(one: Column, other: Column) -> Column:
    """Share of paragraphs that two fingerprints have in common, from 0 to 1; repeats count once.

    Equal roots give 1 without a look at the branches.
    """
    a, b = F.array_distinct(paragraphs(one)), F.array_distinct(paragraphs(other))
    shared = F.size(F.array_intersect(a, b)) * 2.0 / (F.size(a) + F.size(b))
    return F.when(root(one) == root(other), 1.0).otherwise(shared)


def section_digests(print_: Column) -> Column:
    """The digests of a fingerprint's sections, in order."""
    parts = F.split(print_, "/")
    return F.transform(F.slice(parts, 2, F.size(parts)), lambda s: F.substring_index(s, ".", 1))


def changed_sections(one: Column, other: Column) -> Column:
    """Numbers, from 0, of the sections of ``one`` that ``other`` doesn't have: where the edits are."""
    own = section_digests(one)
    gone = F.array_except(own, section_digests(other))
    return F.filter(F.transform(own, lambda s, i: F.when(F.array_contains(gone, s), i)), lambda i: i.isNotNull())
