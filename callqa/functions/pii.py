"""Pattern recogniser for personal data, and redaction built on it.

The recogniser scans left to right.  At each position it takes the first of
the entity patterns below that matches there (each as long as possible) and
continues after it, which is exactly the semantics of one ordered regex
alternation.  Matches are therefore disjoint, and ``split`` on the same
pattern yields the text between them, from which offsets and the redacted
text follow without any Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Entity patterns in priority order.
EMAIL_PATTERN = r"[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}"
URL_PATTERN = r"https?://[^\s]+"
IP_PATTERN = r"[0-9]{1,3}(?:\.[0-9]{1,3}){3}"
NUMBER_PATTERN = r"[0-9]+"
ENTITY_PATTERNS = (
    ("EMAIL_ADDRESS", EMAIL_PATTERN),
    ("URL", URL_PATTERN),
    ("IP_ADDRESS", IP_PATTERN),
    ("NUMBER", NUMBER_PATTERN),
)

# The same alternation tuned for Java's regex engine, with identical matches:
# - URLs stop at Unicode white space, spelled out as a class instead of the
#   global (?U) flag, which slows every other branch;
# - the e-mail local part never gives characters back ('@' is not among
#   them, so backtracking could never find a match it missed).
UNICODE_SPACE = r"\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}"
_LOCAL = r"[A-Za-z0-9._%+-]"
RECOGNIZER_PATTERN = "|".join(
    [
        rf"(?:{_LOCAL}++@[A-Za-z0-9.-]+\.[A-Za-z]{{2,}})",
        rf"(?:https?://[^{UNICODE_SPACE}]+)",
        rf"(?:{IP_PATTERN})",
        rf"(?:{NUMBER_PATTERN})",
    ]
)

def entity_type(match: Column) -> Column:
    """Type of a recogniser match, read from its shape.

    A URL may contain '@', so it is tested first; an e-mail match always has
    '@'; an IP match has dots; what remains is a number.
    """
    return (
        F.when(match.rlike(r"^https?://"), F.lit("URL"))
        .when(match.contains("@"), F.lit("EMAIL_ADDRESS"))
        .when(match.contains("."), F.lit("IP_ADDRESS"))
        .otherwise(F.lit("NUMBER"))
    )


def placeholder(match: Column) -> Column:
    return F.concat(F.lit("<"), entity_type(match), F.lit(">"))


def matches(text: Column) -> Column:
    """All findings' texts, left to right; NULL for NULL text."""
    return F.regexp_extract_all(text, F.lit(RECOGNIZER_PATTERN), 0)


def gaps(text: Column) -> Column:
    """Text between findings: one more element than ``matches``."""
    return F.split(text, RECOGNIZER_PATTERN, -1)


def finding_types(text: Column) -> Column:
    """Entity type of each finding; empty for NULL text."""
    return F.transform(F.coalesce(matches(text), F.array().cast("array<string>")), entity_type)


def finding_count(text: Column) -> Column:
    return F.coalesce(F.size(matches(text)), F.lit(0))


def redact(text: Column) -> Column:
    """Replace every finding by ``<TYPE>`` in one pass; NULL stays NULL."""
    g = gaps(text)
    tail = F.zip_with(
        matches(text),
        F.slice(g, 2, F.size(g) - 1),
        lambda m, after: F.concat(placeholder(m), after),
    )
    return F.when(text.isNotNull(), F.concat(F.get(g, 0), F.array_join(tail, "")))


def pieces(text: Column) -> Column:
    """Findings in order, each with the lengths of the text before, of itself and of the text up to the next."""
    g, m = gaps(text), matches(text)
    return F.zip_with(
        m,
        F.slice(g, 1, F.size(m)),
        lambda match, before: F.struct(entity_type(match).alias("entity_type"), F.length(before).alias("before"), match.alias("text")),
    )


def redact_until_clean(text: Column) -> Column:
    """What replacing the first finding again and again leads to: ``struct(t, n)`` with the number of rounds.

    A placeholder neither starts nor extends a finding, so each round removes
    one finding of the first text, and a single pass gives the same.
    """
    return F.struct(redact(text).alias("t"), finding_count(text).alias("n"))
