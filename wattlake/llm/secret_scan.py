"""Secrets in texts: known formats, and strings that pass for random.

Passwords and keys after an assignment, access keys and long hexadecimal
strings have formats of their own. Other long strings of letters and digits
are put to a battery of randomness tests for the encoding they seem to be in:
chi-squared for the shares of the alphabet's parts, the number of runs, and the
correlation of neighbours. Ordinary names and words fail them. The joint
p-values are judged per class of length with a false-discovery rate, since
short strings give weaker evidence than long ones; what is not rejected as
ordinary is reported as random.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wattlake.llm.corpus import keyed_rows, read_corpus_table, stored, text_or_empty

ASSIGNMENT = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
# Kinds in their order at equal starts. Runs are maximal, so their least length can stand in the pattern.
KINDS = {
    "assign": ASSIGNMENT,
    "access": r"AKIA[A-Z0-9]{16,}",
    "hex": r"(?<![0-9a-f])[0-9a-f]{24,}",
    # with both letters and digits: numbers and words alone are no keys
    "random": r"(?<![A-Za-z0-9+/_-])(?=[0-9+/_-]*[A-Za-z])(?=[A-Za-z+/_-]*[0-9])[A-Za-z0-9+/_-]{16,}",
}
MIN_ASSIGNED = 6
REJECTION_RATE = 0.05

# Encodings from narrow to wide: pattern of the whole string, the alphabet in
# order, and the parts whose shares are tested, each with its number of symbols.
ENCODINGS = (
    ("^[0-9a-f]+$", "0123456789abcdef", (("[0-4]", 5), ("[5-9]", 5), ("[a-f]", 6))),
    ("^[A-Z2-7]+$", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567", (("[A-M]", 13), ("[N-Z]", 13), ("[2-7]", 6))),
    ("", "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/",
     (("[A-Z]", 26), ("[a-z]", 26), ("[^A-Za-z]", 12))),
)


def _occurrences(kind: str, text: Column) -> Column:
    """All matches with the length of text between each and the one before."""
    pattern = F.lit(KINDS[kind])
    pairs = F.arrays_zip(F.split(text, KINDS[kind], -1).alias("gap"), F.regexp_extract_all(text, pattern, 0).alias("match"))
    rows = F.transform(pairs, lambda x, i: F.struct(
        F.lit(kind).alias("kind"), i.alias("nth"), F.length(x["gap"]).alias("gap"), x["match"].alias("match")))
    return F.when(text.rlike(KINDS[kind]), rows)


def _two_sided(z: Column) -> Column:
    """Tail probability of a standard normal value, to within a few percent."""
    z = F.abs(z)
    return F.exp(-0.717 * z - 0.416 * z * z)


def randomness(value: Column) -> Column:
    """Joint p-value of the three tests under 'every symbol is equally likely'."""
    n = F.length(value).cast("double")
    result = None
    for pattern, alphabet, parts in reversed(ENCODINGS):
        size = len(alphabet)
        chi2 = sum((F.pow(F.regexp_count(value, F.lit(p)) - n * k / size, 2) / (n * k / size) for p, k in parts), F.lit(0.0))
        codes = F.transform(F.split(value, ""), lambda c: (F.instr(F.lit(alphabet), c) - (size + 1) / 2).cast("double"))
        # runs of symbols from the same half of the alphabet
        sides = F.transform(codes, lambda c: c > 0)
        turns = F.size(F.filter(F.arrays_zip(sides.alias("a"), F.slice(sides, 2, F.length(value)).alias("b")),
                                lambda x: x["a"] != x["b"]))
        runs_z = (turns - (n - 1) / 2) / F.sqrt((n - 1) / 4)
        products = F.zip_with(codes, F.slice(codes, 2, F.length(value)), lambda a, b: a * F.coalesce(b, F.lit(0.0)))
        add = lambda xs: F.aggregate(xs, F.lit(0.0), lambda s, x: s + x)
        serial_z = add(products) / F.greatest(add(F.transform(codes, lambda c: c * c)), F.lit(1.0)) * F.sqrt(n)
        # with three parts the chi-squared tail is exp(-x/2); three p-values join by Fisher's sum
        half = chi2 / 2 - F.log(_two_sided(runs_z)) - F.log(_two_sided(serial_z))
        joint = F.exp(-half) * (1 + half + half * half / 2)
        result = joint if result is None else F.when(value.rlike(pattern), joint).otherwise(result)
    return result


def _rejection_limits(tested: DataFrame, rate: float) -> DataFrame:
    """Per length class, the largest binned p-value that Benjamini and
    Hochberg's rule rejects. At most a few hundred bins per class."""
    bins = tested.groupBy("length_class", "bin").count()
    smallest_first = Window.partitionBy("length_class").orderBy(F.desc("bin"))
    whole = Window.partitionBy("length_class")
    rejected = F.exp(-F.col("bin") / 4) <= rate * F.sum("count").over(smallest_first) / F.sum("count").over(whole)
    return (bins.withColumn("rejected", rejected).where("rejected")
            .groupBy("length_class").agg(F.min("bin").alias("limit")))


def find_secrets(docs: DataFrame, rejection_rate: float = REJECTION_RATE) -> DataFrame:
    """One row per input row: doc_id and ``spans``, an array of (start, rank of
    kind, end, kind) in that order; positions are code points, ends exclusive.

    Missing and empty texts have no spans; repeated rows are each scanned.
    """
    text = F.col("text")
    nothing = F.array().cast("array<struct<kind:string,nth:int,gap:int,match:string>>")
    every = F.concat(*[F.coalesce(_occurrences(kind, text), nothing) for kind in KINDS])
    found = (keyed_rows(docs, text_or_empty().alias("text"))
             .select("row", "doc_id", F.explode_outer(every).alias("hit")).select("row", "doc_id", "hit.*"))
    so_far = Window.partitionBy("row", "kind").orderBy("nth")
    end = F.sum(F.col("gap") + F.coalesce(F.length("match"), F.lit(0))).over(so_far)
    value = F.col("match")
    random = F.col("kind") == "random"
    p = F.when(random, randomness(value))
    found = stored(
        found.withColumn("end", end)
        .where(F.col("kind").isNull() | F.col("nth").eqNullSafe(0) | value.isNotNull())
        .select("row", "doc_id", "kind", (F.col("end") - F.length("match")).alias("start"), "end",
                F.when(F.col("kind") == "assign", F.length(F.regexp_extract("match", ASSIGNMENT, 2)) >= MIN_ASSIGNED)
                .otherwise(value.isNotNull()).alias("valid"),
                F.when(random, F.floor(F.log2(F.length("match").cast("double")))).alias("length_class"),
                F.when(random, F.least(F.floor(-4 * F.log(F.greatest(p, F.lit(1e-40)))), F.lit(400))).alias("bin")),
        "secret_scan")
    limits = F.broadcast(_rejection_limits(found.where("bin IS NOT NULL"), rejection_rate))  # a row per length class
    rank = F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind"))
    span = F.when(F.col("valid") & (F.col("bin").isNull() | F.col("limit").isNull() | (F.col("bin") < F.col("limit"))),
                  F.struct("start", rank.alias("rank"), "end", "kind"))
    return (found.join(limits, "length_class", "left").groupBy("row", "doc_id")
            .agg(F.array_sort(F.collect_list(span)).alias("spans")).drop("row"))


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def secret_report(spark: SparkSession, folder: str) -> DataFrame:
    """Number and places of the secrets in every document."""
    spans = F.col("spans")
    kinds = F.transform(spans, lambda s: s["kind"])
    counts = [(F.size(spans) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in KINDS]
    base = F.filter(spans, lambda s: s["kind"] != "random")
    return find_secrets(read_corpus_table(spark, folder, "documents")).select(
        "doc_id", *counts[:3], F.sha2(_listed(base), 256).alias("base_sha256"), _listed(spans).alias("spans"), counts[3])
