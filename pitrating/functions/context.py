"""Decoding the packed financial context of a rating scenario.

A context names the financial spread, the entity version and the statements
a rating used, packed into one string::

    <financialid>:<x>;<entityversion>#<n>#<statementid>:<y>;<statementid>:<y>...

The decoders are column expressions built from ``instr``, ``substring``,
``split`` and higher-order array functions, so a whole table is decoded in
the JVM without a UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pitrating.functions.parsing import to_int

# A context that carries no reference at all.
BLANK_CONTEXTS = ("", "###")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_blank(ctx: Column | str) -> Column:
    """NULL, '' or exactly '###' (a lone space is not blank)."""
    ctx = _col(ctx)
    return ctx.isNull() | ctx.isin(*BLANK_CONTEXTS)


def financial_id(ctx: Column | str) -> Column:
    """The integer before the first ':'; 0 when there is none or it is not an integer."""
    ctx = _col(ctx)
    colon = F.instr(ctx, ":")
    head = F.when(colon > 0, F.substring(ctx, F.lit(1), colon - 1))
    return F.coalesce(to_int(head), F.lit(0))


def entity_version(ctx: Column | str) -> Column:
    """The integer between the first ';' (or the start) and the next '#'.

    NULL for a blank context; 0 when no '#' follows or the text is not an integer.
    """
    ctx = _col(ctx)
    semicolon = F.instr(ctx, ";")
    rest = F.when(semicolon > 0, F.substring(ctx, semicolon + 1, F.length(ctx))).otherwise(ctx)
    hash_pos = F.instr(rest, "#")
    version = F.when(hash_pos > 0, to_int(F.substring(rest, F.lit(1), hash_pos - 1)))
    return F.when(is_blank(ctx), F.lit(None).cast("int")).otherwise(F.coalesce(version, F.lit(0)))


def statement_texts(ctx: Column | str) -> Column:
    """The statement id texts: after the last '#', split on ';', the part before ':'.

    Pieces without ':' are skipped. NULL for a NULL context.
    """
    tail = F.substring_index(_col(ctx), "#", -1)
    pieces = F.split(tail, ";")
    with_colon = F.filter(pieces, lambda piece: F.instr(piece, ":") > 0)
    return F.transform(with_colon, lambda piece: F.substring_index(piece, ":", 1))


def has_bad_statement_id(ctx: Column | str) -> Column:
    """True when some statement id text is not a 32-bit integer."""
    ids = F.transform(statement_texts(ctx), lambda text: to_int(text))
    return F.coalesce(F.exists(ids, lambda x: x.isNull()), F.lit(False))


def statement_ids(ctx: Column | str) -> Column:
    """Distinct statement ids, in first-seen order; empty when any id is malformed.

    One malformed id drops the whole list, as the report never tries a
    partially readable list.
    """
    ids = F.transform(statement_texts(ctx), lambda text: to_int(text))
    bad = F.exists(ids, lambda x: x.isNull())
    return F.when(bad, F.array().cast("array<int>")).otherwise(F.array_distinct(ids))
