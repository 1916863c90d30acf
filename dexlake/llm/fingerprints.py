"""Document fingerprints: a Merkle tree over paragraphs and sections.

A paragraph is a line; a long line counts as several, cut at sentence ends or
after some 120 characters.
Sections are runs of paragraphs that end where a paragraph's own hash says so,
one in sixteen, so an edit moves no border but those next to it.  Paragraph
hashes make up section hashes, and those make up the root.  Equal roots mean
equal texts; where roots differ, the sections that differ hold the edits.

A fingerprint is text: the root, then for each section ``/``, its hash, and its
paragraph hashes after a space each.  All functions are column expressions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Consecutive matches cover a text whole, line breaks included.
PARAGRAPH = r"[^\n]{24}[^.!?\n]{0,100}+[.!?]*+\n*+|[^\n]*+\n++|[^\n]++"
SECTION = r"(?:[1-9a-f][0-9a-f]{15} )*+(?:0[0-9a-f]{15} )?"


def _hash(text: Column) -> Column:
    return F.substring(F.md5(text), 1, 16)


def fingerprint(text: Column) -> Column:
    """Fingerprint of a text; null counts as empty."""
    paragraphs = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(PARAGRAPH), F.lit(0))
    hashes = F.array_join(F.transform(paragraphs, lambda p: F.concat(_hash(p), F.lit(" "))), "")
    sections = F.array_remove(F.regexp_extract_all(hashes, F.lit(SECTION), F.lit(0)), "")
    tree = F.array_join(F.transform(sections, lambda s: F.concat(F.lit("/"), _hash(s), F.lit(" "), F.rtrim(s))), "")
    return F.concat(F.md5(F.regexp_replace(tree, " [^/]*", "")), tree)


def paragraph_hashes(print_: Column) -> Column:
    """Distinct hashes of the paragraphs of a fingerprint."""
    return F.array_distinct(F.regexp_extract_all(print_, F.lit(" ([0-9a-f]{16})"), F.lit(1)))


def likeness(a: Column, b: Column) -> Column:
    """Share of paragraphs that two fingerprints have in common, from 0 to 1; 1 for equal roots."""
    x, y = paragraph_hashes(a), paragraph_hashes(b)
    shared = 2.0 * F.size(F.array_intersect(x, y)) / F.greatest(F.size(x) + F.size(y), F.lit(1))
    return F.when(F.substring(a, 1, 32) == F.substring(b, 1, 32), F.lit(1.0)).otherwise(shared)


def changed_sections(a: Column, b: Column) -> Column:
    """Numbers, from 0, of the sections of ``a`` that ``b`` lacks."""
    hashes = [F.transform(F.slice(F.split(p, "/"), 2, 2**30), lambda s: F.substring(s, 1, 16)) for p in (a, b)]
    marked = F.transform(hashes[0], lambda s, i: F.when(~F.array_contains(hashes[1], s), i))
    return F.filter(marked, lambda i: i.isNotNull())
