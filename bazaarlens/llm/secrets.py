"""Credentials left in text: known forms, and strings that look random."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Known forms: the kind, its pattern, and the group of the match that must
#: have at least so many characters.
FORMS = (
    (
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    ("access", r"AKIA[A-Z0-9]+", 0, 16),
    ("hex", r"[0-9a-f]{32,}", 0, 32),
)

#: Characters in the window that moves over a string, and so the least length
#: of the strings that are tested.
WINDOW = 20
_LETTERS = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"
CANDIDATE = rf"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{{{WINDOW},}}"

#: Character classes, the first that fits a string holding: its pattern, and the
#: entropy in bits a character from which a window counts as random.  About 98 of
#: 100 random strings of 20 characters from each class reach it, and more of the
#: longer ones.  So do some long words, which letters alone can't be told from.
#: Joined words and dates, as in addresses, are in none but the last class, since
#: letters and digits don't alternate in them.  Numbers are never random.
CLASSES = (
    (r"^(?=.*[a-fA-F])([0-9a-f]+|[0-9A-F]+)$", 2.95),
    (r"^([a-z]+|[A-Z]+)$", 3.25),
    (r"^[A-Za-z]+$", 3.6),
    (r"^(?=.*([A-Za-z][0-9]+[A-Za-z]|[0-9][A-Za-z]+[0-9]))([a-z0-9+/_=-]+|[A-Z0-9+/_=-]+)$", 3.4),
    (r"^(?=.*[a-z])(?=.*[A-Z]).*[0-9]", 3.65),
    (r"[0-9]", 3.9),
)

#: Strings known to be harmless, searched for within a candidate.
ALLOWED = (
    r"(?i)example|placeholder|changeme|xxxx|0123456789|abcdefgh",
    r"^[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}$",
)

_SPANS = "array<struct<start:int,order:int,end:int,kind:string,found:string>>"


def _spans(text: Column, order: int, kind: str, pattern: str, group: int, least: int) -> Column:
    """The matches whose ``group`` is long enough, with their places from 0.

    A place follows from the lengths of the matches and of what lies between
    them, so only texts with a match are taken apart.
    """
    pairs = F.arrays_zip(
        F.split(text, pattern, -1).alias("before"),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("found"),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(group)).alias("checked"),
    )

    def add(state: Column, pair: Column) -> Column:
        start = state["at"] + F.length(pair["before"])
        end = start + F.coalesce(F.length(pair["found"]), F.lit(0))
        span = F.struct(
            start.alias("start"),
            F.lit(order).alias("order"),
            end.alias("end"),
            F.lit(kind).alias("kind"),
            pair["found"].alias("found"),
        )
        enough = F.length(pair["checked"]) >= least
        return F.struct(
            end.alias("at"),
            F.when(enough, F.concat(state["spans"], F.array(span))).otherwise(state["spans"]).alias("spans"),
        )

    none = F.array().cast(_SPANS)
    start = F.struct(F.lit(0).alias("at"), none.alias("spans"))
    return F.when(text.rlike(pattern), F.aggregate(pairs, start, add, lambda s: s["spans"])).otherwise(none)


def _highest_entropy(string: Column) -> Column:
    """The largest Shannon entropy, in bits a character, of any window of a string.

    The window moves by one character.  A move changes two counts, and the sum
    of n * log2(n) over the counts by just those two terms.
    """
    letters = F.transform(F.split(string, ""), lambda c: F.instr(F.lit(_LETTERS), c))

    def term(n: Column) -> Column:
        return F.when(n > 1, n * F.log2(n)).otherwise(F.lit(0.0))

    def move(state: Column, i: Column) -> Column:
        into = F.element_at(letters, i)
        out = F.when(i > WINDOW, F.element_at(letters, F.greatest(i - WINDOW, F.lit(1)))).otherwise(F.lit(0))
        n, m = F.element_at(state["counts"], into), F.element_at(state["counts"], F.greatest(out, F.lit(1)))
        change = F.when(into == out, F.lit(0.0)).otherwise(
            term(n + 1) - term(n) + F.when(out > 0, term(m - 1) - term(m)).otherwise(F.lit(0.0))
        )
        total = state["total"] + change
        counts = F.transform(
            state["counts"],
            lambda c, k: c + F.when(k + 1 == into, 1).otherwise(0) - F.when(k + 1 == out, 1).otherwise(0),
        )
        least = F.when(i >= WINDOW, F.least(state["least"], total)).otherwise(state["least"])
        return F.struct(counts.alias("counts"), total.alias("total"), least.alias("least"))

    start = F.struct(
        F.array_repeat(F.lit(0), len(_LETTERS)).alias("counts"),
        F.lit(0.0).alias("total"),
        F.lit(1e9).alias("least"),
    )
    least = F.aggregate(F.sequence(F.lit(1), F.length(string)), start, move, lambda s: s["least"])
    return F.log2(F.lit(float(WINDOW))) - least / WINDOW


def _random(string: Column) -> Column:
    """Whether a string looks random for its character class and isn't allowed."""
    least = F.lit(None)
    for pattern, bits in reversed(CLASSES):
        least = F.when(string.rlike(pattern), F.lit(bits)).otherwise(least)
    allowed = F.lit(False)
    for pattern in ALLOWED:
        allowed = allowed | string.rlike(pattern)
    return least.isNotNull() & ~allowed & (_highest_entropy(string) >= least)


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every place in the whole text of each document that may hold a credential.

    Returns one row per input row: the id and ``secrets``, an array of ``start``,
    ``order``, ``end``, ``kind`` and ``found`` by place.  Places count code
    points from 0, the end excluded.  The kinds are those of ``FORMS``, and
    ``random`` for a string of letters, digits or both in which some window has the
    entropy of random characters of its class; strings on the allow-list are
    left out of that kind only.  A random string may overlap a known form.  Null
    and empty texts have no secrets; ids may be null or repeated.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    docs = docs.select(F.col(id_col).alias("id"), text.alias("text"))
    known = [_spans(F.col("text"), k, *form) for k, form in enumerate(FORMS)]
    random = F.filter(
        _spans(F.col("text"), len(FORMS), "random", CANDIDATE, 0, WINDOW), lambda span: _random(span["found"])
    )
    return docs.select(F.col("id").alias(id_col), F.array_sort(F.concat(*known, random)).alias("secrets"))
