"""Find secrets in texts and mask them.

Three kinds are found by their form: values assigned to names such as
``password``, cloud access keys, and long hexadecimal strings. Other strings
are judged by their randomness: over every candidate string a window slides
with the counts of its characters, and the string is reported if the window's
Shannon entropy reaches the limit of its character class anywhere, unless the
allow-list knows the string's form as harmless.

All of it is column expressions. Spans are positions in code points, end
exclusive.

Defined results: a null text is empty; an empty text has no spans. Repeated
rows get equal results; an empty table gives an empty result. Other columns
are kept.
"""

from __future__ import annotations

from math import comb, log2

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

ASSIGN = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]+"
HEX = r"[0-9a-f]{32,}"
#: Strings that may be secrets by their characters; they need a digit as well.
CANDIDATE = r"[A-Za-z0-9+/_-]{20,}"
#: Order in which kinds with the same start are listed.
KINDS = ("assign", "access", "hex", "entropy")

WINDOW = 20
#: Character classes, narrowest first: form, size of the alphabet, and how many
#: bits a window may stay below what random characters have on average. The
#: last class also holds words joined by marks, so it leaves less room.
CLASSES = (
    (r"^([0-9a-f]+|[0-9A-F]+)$", 16, 0.4),
    (r"^([a-z2-7]+|[A-Z2-7]+)$", 32, 0.4),
    (r"^([a-z0-9]+|[A-Z0-9]+)$", 36, 0.4),
    (r"", 64, 0.2),
)
#: Forms of strings that look random but are none: plain numbers, UUIDs,
#: words joined by marks with a number at most at the end, lower-case words
#: with one number between them.
ALLOWED = (
    r"^[0-9_/+-]+$",
    r"^[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}$",
    r"^[A-Za-z]+([-_/+][A-Za-z]+)*[-_/+]?[0-9]{0,4}$",
    r"^[a-z]{4,}[0-9]{1,4}[a-z]{4,}$",
)
_ALPHABET = "0123456789abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ+/_-"
_NO_SPANS = "cast(array() as array<struct<start:int,kind:int,stop:int>>)"


def _spans(df: DataFrame, text: str, pattern: str, kind: str, into: str) -> DataFrame:
    """Add the spans of all matches, and the matches as ``<into>_found``."""
    df = df.withColumn(f"{into}_found", F.regexp_extract_all(text, F.lit(pattern), F.lit(0)))
    sizes = F.transform(f"{into}_found", F.length)
    gaps = F.transform(F.split(text, pattern, -1), F.length)

    def add(state: Column, step: Column) -> Column:
        start = state["at"] + step["gap"]
        stop = start + step["size"]
        span = F.struct(start.alias("start"), F.lit(KINDS.index(kind)).alias("kind"), stop.alias("stop"))
        return F.struct(stop.alias("at"), F.concat(state["spans"], F.array(span)).alias("spans"))

    steps = F.arrays_zip(F.slice(gaps, 1, F.size(f"{into}_found")).alias("gap"), sizes.alias("size"))
    start = F.struct(F.lit(0).alias("at"), F.expr(_NO_SPANS).alias("spans"))
    spans = F.when(F.size(f"{into}_found") > 0, F.aggregate(steps, start, add, lambda s: s["spans"]))
    return df.withColumn(into, F.coalesce(spans, F.expr(_NO_SPANS)))


def _where(spans: str, good: Column) -> Column:
    """The spans whose entry in the boolean array ``good`` is true."""
    both = F.arrays_zip(F.col(spans).alias("span"), good.alias("good"))
    return F.transform(F.filter(both, lambda x: x["good"]), lambda x: x["span"])


def random_entropy(size: int, window: int = WINDOW) -> float:
    """The mean Shannon entropy, in bits, of ``window`` characters drawn evenly
    from an alphabet of ``size``."""
    repeated = sum(comb(window, n) * (size - 1) ** (window - n) * n * log2(n) for n in range(2, window + 1))
    return log2(window) - repeated / size ** (window - 1) / window


def least_entropy(string: Column) -> Column:
    """The entropy from which a string of its character class is a secret."""
    limits = [(form, random_entropy(size) - room) for form, size, room in CLASSES]
    return F.coalesce(*(F.when(string.rlike(form), limit) for form, limit in limits))


def greatest_entropy(string: Column, window: int = WINDOW) -> Column:
    """The largest Shannon entropy, in bits, of ``window`` characters in a row.

    One pass keeps each character's count in the window and the sum of
    ``n * log2(n)``, which changes only by the character that enters and the
    one that leaves. A string shorter than the window has entropy 0.
    """
    cost = F.array(*(F.lit(n * log2(n) if n else 0.0) for n in range(window + 2)))
    codes = F.transform(F.split(string, ""), lambda c: F.instr(F.lit(_ALPHABET), c))
    leaving = F.concat(F.array_repeat(F.lit(-1), window), codes)
    steps = F.arrays_zip(codes.alias("new"), F.slice(leaving, F.lit(1), F.length(string)).alias("old"))

    def move(state: Column, step: Column) -> Column:
        new, old, counts = step["new"], step["old"], state["counts"]
        more, fewer = F.get(counts, new), F.coalesce(F.get(counts, old), F.lit(1))
        change = F.get(cost, more + 1) - F.get(cost, more) + F.get(cost, fewer - 1) - F.get(cost, fewer)
        total = state["total"] + F.when(new == old, 0.0).otherwise(change)
        after = F.transform(counts, lambda n, i: n + (i == new).cast("int") - (i == old).cast("int"))
        seen = state["seen"] + 1
        least = F.when(seen >= window, F.least(state["least"], total)).otherwise(state["least"])
        return F.struct(after.alias("counts"), total.alias("total"), least.alias("least"), seen.alias("seen"))

    start = F.struct(
        F.array_repeat(F.lit(0), len(_ALPHABET) + 1).alias("counts"),
        F.lit(0.0).alias("total"),
        F.lit(window * log2(window)).alias("least"),
        F.lit(0).alias("seen"),
    )
    return F.aggregate(steps, start, move, lambda s: F.lit(log2(window)) - s["least"] / window)


def find_secrets(docs: DataFrame, text: str = "text", into: str = "secrets") -> DataFrame:
    """Add an array of ``start, kind, stop`` structs, sorted; ``kind`` is the
    position in ``KINDS``. Entropy spans never overlap the others."""
    # The row is carried whole, so that no column of its can be mistaken for one made here.
    df = docs.select(F.struct(*docs.columns).alias("_row"), F.coalesce(F.col(text), F.lit("")).alias("_t"))
    df = _spans(df, "_t", ASSIGN, "assign", "_assign")
    df = df.withColumn("_assign", _where("_assign", F.transform(F.regexp_extract_all("_t", F.lit(ASSIGN), F.lit(1)), lambda v: F.length(v) >= 8)))
    df = _spans(df, "_t", ACCESS, "access", "_access")
    df = df.withColumn("_access", F.filter("_access", lambda s: s["stop"] - s["start"] >= 16))
    df = _spans(df, "_t", HEX, "hex", "_hex")
    df = df.withColumn("_known", F.concat("_assign", "_access", "_hex"))
    df = _spans(df, "_t", CANDIDATE, "entropy", "_random")

    def random(string: Column) -> Column:
        harmless = [string.rlike(form) for form in ALLOWED]
        plain = ~string.rlike("[0-9]")
        for form in harmless:
            plain = plain | form
        return F.when(plain, False).otherwise(greatest_entropy(string) >= least_entropy(string))

    df = df.withColumn("_random", _where("_random", F.transform("_random_found", random)))
    new = F.filter("_random", lambda r: ~F.exists("_known", lambda k: (k["start"] < r["stop"]) & (k["stop"] > r["start"])))
    return df.withColumn("_all", F.array_sort(F.concat("_known", new))).select("_row.*", F.col("_all").alias(into))


def mask_secrets(docs: DataFrame, text: str = "text", mask: str = "[SECRET]") -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``mask``;
    overlapping spans are masked once."""
    found = find_secrets(docs.select(F.struct(*docs.columns).alias("row"), F.col(text).alias("text")))

    def cut(state: Column, span: Column) -> Column:
        fresh = span["start"] >= state["at"]
        before = F.substring(F.col("text"), state["at"] + 1, F.greatest(span["start"] - state["at"], F.lit(0)))
        out = F.when(fresh, F.concat(state["out"], before, F.lit(mask))).otherwise(state["out"])
        return F.struct(F.greatest(state["at"], span["stop"]).alias("at"), out.alias("out"))

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    rest = F.aggregate("secrets", start, cut, lambda s: F.concat(s["out"], F.substring(F.col("text"), s["at"] + 1, F.length("text"))))
    masked = F.when(F.size("secrets") > 0, rest).otherwise(F.col("text"))
    return found.select(*(masked.alias(c) if c == text else F.col("row")[c].alias(c) for c in docs.columns))


def _listed(spans: Column) -> Column:
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["stop"])), ",")


def document_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Counts and positions of the secrets in every document."""
    found = find_secrets(spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text"))

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == KINDS.index(kind))).cast("long")

    base = F.filter("secrets", lambda s: s["kind"] < KINDS.index("entropy"))
    return found.select(
        "doc_id",
        *(count(k).alias(f"n_{k}") for k in KINDS[:3]),
        F.sha2(_listed(base).cast("binary"), 256).alias("base_sha256"),
        _listed(F.col("secrets")).alias("spans"),
    )
