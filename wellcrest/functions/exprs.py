"""Column-expression helpers shared by the operators.

Every helper returns a Spark ``Column`` built from built-in functions, so the
expressions stay inside whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TWO_POW_32 = 4294967296


# Characters that fold to one other character, and those that fold to several.
_FOLDED = {c: c.casefold() for c in map(chr, range(0x110000)) if c != c.casefold()}
FOLD_FROM = "".join(c for c, f in _FOLDED.items() if len(f) == 1)
FOLD_TO = "".join(f for f in _FOLDED.values() if len(f) == 1)
FOLD_EXPANSIONS = {c: f for c, f in _FOLDED.items() if len(f) > 1}


def fold(c: Column | str) -> Column:
    """Full Unicode case folding as used for lookups ('ß' folds to 'ss')."""
    c = F.col(c) if isinstance(c, str) else c
    several = F.create_map(*[F.lit(x) for pair in FOLD_EXPANSIONS.items() for x in pair])
    letters = F.transform(F.split(c, ""), lambda x: F.coalesce(F.try_element_at(several, x), x))
    expanded = F.when(c.rlike(f"[{''.join(FOLD_EXPANSIONS)}]"), F.array_join(letters, "")).otherwise(c)
    return F.translate(expanded, FOLD_FROM, FOLD_TO)


def split_pipes(c: Column | str) -> Column:
    """Split a pipe-separated list on the literal '|' character."""
    c = F.col(c) if isinstance(c, str) else c
    return F.split(c, r"\|", -1)


def keyed_hash(text: Column) -> Column:
    """Unsigned integer of the first 8 hex digits of the MD5 of ``text``.

    The value lies in [0, 2^32); equal texts always give equal values, so a
    draw keyed this way does not depend on partitioning or row order.
    """
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint")


def keyed_text(seed: int, tag: str, *keys: Column | str) -> Column:
    """The text '<seed>:<tag>:<key>[:<key>...]' that a keyed draw hashes."""
    parts: list[Column] = [F.lit(f"{seed}:{tag}:")]
    for i, k in enumerate(keys):
        if i:
            parts.append(F.lit(":"))
        parts.append((F.col(k) if isinstance(k, str) else k).cast("string"))
    return F.concat(*parts)


def scaled_draw(h: Column, total: Column) -> Column:
    """floor(h * total / 2^32) computed exactly in decimal arithmetic.

    ``h`` is a keyed hash in [0, 2^32) and ``total`` a non-negative integer
    weight total; the result lies in [0, total).
    """
    prod = h.cast("decimal(38,0)") * total.cast("decimal(38,0)")
    whole = F.lit(TWO_POW_32).cast("decimal(38,0)")
    # The remainder goes first: a decimal quotient would be rounded before the floor.
    return ((prod - prod % whole) / whole).cast("bigint")


def uniform(seed: int, tag: str, *keys: Column | str) -> Column:
    """A repeatable uniform draw in (0, 1) keyed by ``keys``."""
    h = keyed_hash(keyed_text(seed, tag, *keys))
    return (h.cast("double") + F.lit(0.5)) / F.lit(float(TWO_POW_32))


def normal(seed: int, tag: str, sigma: float, *keys: Column | str) -> Column:
    """A repeatable zero-mean normal draw with deviation ``sigma`` (Box-Muller)."""
    u1 = uniform(seed, f"{tag}:u1", *keys)
    u2 = uniform(seed, f"{tag}:u2", *keys)
    z = F.sqrt(F.lit(-2.0) * F.log(u1)) * F.cos(F.lit(2.0 * 3.141592653589793) * u2)
    return z * F.lit(float(sigma))


def clip(c: Column, lo: float, hi: float) -> Column:
    """Clip into [lo, hi]; a null stays null."""
    return F.when(c.isNull(), F.lit(None)).otherwise(F.least(F.greatest(c, F.lit(lo)), F.lit(hi)))


def round_half_even(c: Column, digits: int) -> Column:
    """Round x*10^digits to the nearest integer with halves to even, then scale back.

    The product is taken in double arithmetic: 0.125 gives 0.12, 1.015 gives
    1.01 and 2.675 gives 2.68 at two digits.
    """
    scale = float(10 ** digits)
    return F.rint(c * F.lit(scale)) / F.lit(scale)


def right_closed_bands(c: Column, bands: Sequence[tuple]) -> Column:
    """Label ``c`` by bands (lo exclusive, hi inclusive, label); None hi is open.

    Values outside every band and nulls give null.
    """
    expr = None
    for lo, hi, label in bands:
        cond = c > F.lit(lo)
        if hi is not None:
            cond = cond & (c <= F.lit(hi))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(None).cast("string"))


def map_or_keep(c: Column, mapping: dict[str, str]) -> Column:
    """Recode ``c`` with ``mapping``; unknown codes and nulls keep their value."""
    m = F.create_map(*[x for kv in mapping.items() for x in (F.lit(kv[0]), F.lit(kv[1]))])
    return F.coalesce(F.try_element_at(m, c), c)


def padded(prefix: str, n: Column, width: int) -> Column:
    """prefix + n zero-padded to at least ``width`` digits, never truncated."""
    return F.format_string(f"{prefix}%0{width}d", n.cast("bigint"))


def ordinal_position(values: Sequence[str], c: Column) -> Column:
    """1-based position of ``c`` in ``values``; null when absent (sorts last)."""
    arr = F.array(*[F.lit(v) for v in values])
    return F.nullif(F.array_position(arr, c), F.lit(0))


#: Column of a summary that says how many rows stand behind each of its own.
ROWS = "summary_rows"


def count_rows(data: DataFrame, where: Column | None = None) -> Column:
    """The number of rows of ``data``, or of those that its summary rows stand for."""
    one = F.col(ROWS) if ROWS in data.columns else F.lit(1)
    one = one if where is None else F.when(where, one)
    return F.coalesce(F.sum(one), F.lit(0)).cast("bigint") if ROWS in data.columns else F.count(one).cast("bigint")
