"""Allowing and blocking URLs by lists of hosts and folders of any length.

A list is kept as canonical entries.  Every URL is looked up as itself and as
each domain and folder that contains it, in a blocked Bloom filter: one 64-bit
number for each block, in which every entry sets four bits.  Most of these keys
end there.  Those that may be listed are joined with the list itself, which
removes the ones that passed by chance, so verdicts are exact.  All of it is
plain column expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ENTRIES_PER_BLOCK = 4
LARGEST_FILTER = 1 << 20
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_of(url: Column) -> Column:
    """What lies between the first ``://`` and the next ``/``, ``?`` or ``#``, with A-Z in lower case; empty without ``://``."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), _UPPER, _LOWER)


def path_of(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _block(key: Column, blocks: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(blocks)).cast("int")


def _bits(key: Column) -> Column:
    """The four bits of a key within its block."""
    code = F.xxhash64(key, F.lit(1))
    bits = [F.call_function("shiftleft", F.lit(1).cast("long"), F.shiftrightunsigned(code, 6 * k).bitwiseAND(F.lit(63)).cast("int")) for k in range(4)]
    return bits[0].bitwiseOR(bits[1]).bitwiseOR(bits[2]).bitwiseOR(bits[3])


def _listed(rules: DataFrame) -> DataFrame:
    """One row for each entry that can cover anything, ``(entry, verdict)``; one both allowed and blocked is allowed."""
    host = F.translate(F.substring_index("entry", "/", 1), _UPPER, _LOWER)
    path = F.expr("substr(entry, char_length(substring_index(entry, '/', 1)) + 1)")
    rows = rules.select(F.concat(host, path).alias("entry"), "verdict").where("entry like '_%/%' and entry not like '/%' and verdict is not null")
    return rows.groupBy("entry").agg(F.min("verdict").alias("verdict"))


def _bloom_filter(listed: DataFrame, blocks: int) -> Column:
    """The filter's blocks as one array, at most ``LARGEST_FILTER`` numbers long."""
    empty = listed.sparkSession.range(blocks).select(F.col("id").cast("int").alias("block"), F.lit(0).cast("long").alias("bits"))
    filled = listed.select(_block(F.col("entry"), blocks).alias("block"), _bits(F.col("entry")).alias("bits"))
    table = empty.unionByName(filled).groupBy("block").agg(F.bit_or("bits").alias("bits"))
    return table.agg(F.expr("transform(array_sort(collect_list(struct(block, bits))), b -> b.bits)")).scalar()


def judge_urls(df: DataFrame, rules: DataFrame, url: str = "url") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to every row, replacing columns of those names.

    ``rules`` has an ``entry``, a host and a path written together, and its
    ``verdict``, ``allow`` or ``block``.  An entry covers its host and all
    subdomains: with a ``/`` at its end every path that starts with its own,
    else that path alone.  Of several that cover a URL the longest decides, and
    of equally long ones the one with the longer host.  A URL that is not listed
    has no ``rule`` and is allowed, and so are nulls and texts that are no URL.
    Entries without a host or a ``/``, or without a verdict, cover nothing.
    """
    listed = _listed(rules)
    # Domains and folders deeper than any entry need not be looked up.
    shape = listed.agg(
        F.count("*").alias("entries"),
        F.coalesce(F.max(F.size(F.split(F.substring_index("entry", "/", 1), "[.]"))), F.lit(1)).alias("labels"),
        F.coalesce(F.max(F.size(F.split("entry", "/")) - 1), F.lit(1)).alias("folders"),
    ).first()
    blocks = min(shape["entries"] // ENTRIES_PER_BLOCK + 1, LARGEST_FILTER)

    rows = df.withColumns({"host": host_of(F.col(url)), "path": path_of(F.col(url))}).drop("rule", "verdict")
    domains = f"transform(sequence(1, least({shape['labels']}, size(split(host, '[.]')))), k -> substring_index(host, '.', -k))"
    folders = f"transform(sequence(1, least({shape['folders']}, size(split(path, '/')) - 1)), k -> substring_index(path, '/', k) || '/')"
    keys = F.expr(f"flatten(transform({domains}, d -> transform(array_append({folders}, path), f -> d || f)))")
    looked_up = rows.where("host <> '' and path like '/%'").select("host", "path", F.explode(keys).alias("entry"))
    block = F.element_at(_bloom_filter(listed, blocks), _block(F.col("entry"), blocks) + 1)
    possible = looked_up.where(block.bitwiseAND(_bits(F.col("entry"))) == _bits(F.col("entry"))).distinct()
    longest = F.max(F.struct(F.char_length("entry"), F.char_length(F.substring_index("entry", "/", 1)), "entry", "verdict")).alias("best")
    covered = possible.join(listed, "entry").groupBy("host", "path").agg(longest)
    judged = rows.join(covered, ["host", "path"], "left")
    kept = [F.col(f"`{c}`") for c in rows.columns if c not in ("host", "path")]
    return judged.select(*kept, "host", "path", F.col("best.entry").alias("rule"), F.coalesce("best.verdict", F.lit("allow")).alias("verdict"))
