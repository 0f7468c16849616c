"""Secrets in texts: known forms, and random-looking strings of no known form.

Known forms are found by pattern.  For the rest, every long run of letters and
digits is put through a battery of randomness tests over the alphabet of the
encoding it seems to use: a chi-squared test of uniform symbol use, a test of
the number of runs above and below the middle of the alphabet, and a test of
serial correlation.  Keys pass all three; ordinary names, words and paths fail.

What counts as a pass depends on length, since short strings pass by luck.
Within each encoding and length band the strings with high p-values show how
many truly random ones there are (random ones spread evenly over p).  That
gives the expected share of false finds above any p, and the lowest p that
keeps this share within ``FALSE_SHARE`` is the band's limit.

Everything is built-in Spark expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlytics.session import new_run_folder
from postlytics.sources.sinks import write_table

ASSIGN = (
    r"(?:[pP][aA][sS][sS][wW][oO][rR][dD]|[pP][aA][sS][sS][wW][dD]|[sS][eE][cC][rR][eE][tT]|[tT][oO][kK][eE][nN]"
    r"|[aA][pP][iI]_?[kK][eE][yY])[\x22\x27]?\x20*[:=]\x20*[\x22\x27]?([A-Za-z0-9+/_.=-]+)"
)
ASSIGN_VALUE = 6
ACCESS = r"AKIA[A-Z0-9]{16,}"
HEX = r"[0-9a-f]{24,}"
# Runs of 20 and more that hold a digit and a letter; no ordinary word does.
# "=" belongs to a run only as padding at its end, so in NAME=value the value stands alone.
RANDOM = (
    r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*[0-9])(?=[0-9+/_-]*[A-Za-z])(?=[A-Za-z0-9+/_=-]{20})"
    r"(?:[A-Za-z0-9+/_-]{20,}(?:={1,6}(?![A-Za-z0-9+/_=-]))?|[A-Za-z0-9+/_-]{14,19}={1,6}(?![A-Za-z0-9+/_=-]))"
)
# The alphabet of each encoding, in the order of its symbol values.
ALPHABETS = {
    "hex": "0123456789abcdef",
    "base32": "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
    "base36": "0123456789abcdefghijklmnopqrstuvwxyz",
    "base64": "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/",
}
KINDS = ("assign", "access", "hex", "random")
FALSE_SHARE = 0.05
P_BINS = 20


def _sql(pattern: str) -> str:
    return f"r'{pattern}'"


def _spans(text: str, pattern: str) -> str:
    """SQL: matches in order as ``(start, end, found)``, in code points.

    The text between the matches gives the positions: a match starts where
    the texts and matches before it end.
    """
    none = "cast(array() as array<struct<start: bigint, end: bigint, found: string>>)"
    found = f"regexp_extract_all({text}, {_sql(pattern)}, 0)"
    return f"""if({text} rlike {_sql(pattern)}, aggregate(
        zip_with({found}, slice(split({text}, {_sql(pattern)}, -1), 1, size({found})), (m, gap) -> struct(length(gap) as gap, m as found)),
        struct(0L as at, {none} as out),
        (acc, x) -> struct(acc.at + x.gap + length(x.found) as at,
            concat(acc.out, array(struct(acc.at + x.gap as start, acc.at + x.gap + length(x.found) as end, x.found as found))) as out),
        acc -> acc.out), {none})"""


def _encoding(token: str) -> str:
    """SQL: the narrowest encoding whose alphabet holds all of ``token``."""
    return f"""case when {token} rlike '^([0-9a-f]+|[0-9A-F]+)$' then 'hex'
        when {token} rlike '^[A-Z2-7]+=*$' then 'base32'
        when {token} rlike '^([0-9a-z]+|[0-9A-Z]+)$' then 'base36' else 'base64' end"""


def _upper_tail(z: str) -> str:
    """SQL: the chance that a standard normal value exceeds ``z`` (to 0.0002)."""
    return f"1 / (1 + exp(least(700D, 1.5976D * ({z}) + 0.07056D * pow({z}, 3))))"


def randomness(tokens: DataFrame, token: str = "token") -> DataFrame:
    """``tokens`` with ``encoding`` and ``p``: how well each passes the battery.

    ``p`` is three times the smallest p-value of the three tests, at most 1;
    for random strings it is at least even odds' worth, for others near 0.
    """
    alphabet = "case encoding " + " ".join(f"when '{k}' then '{v}'" for k, v in ALPHABETS.items()) + " end"
    symbols = (
        f"case encoding when 'hex' then lower({token}) when 'base36' then lower({token}) "
        f"when 'base32' then rtrim('=', {token}) else translate(rtrim('=', {token}), '-_', '+/') end"
    )
    x = tokens.withColumn("encoding", F.expr(_encoding(token))).withColumn("symbols", F.expr(symbols))
    x = x.withColumn("alphabet", F.expr(alphabet)).withColumn("k", F.length("alphabet").cast("double"))
    x = x.withColumn("codes", F.expr("transform(split(symbols, ''), c -> cast(instr(alphabet, c) - 1 as double))"))
    x = x.withColumn("n", F.size("codes").cast("double"))
    x = x.withColumn("squares", F.expr("aggregate(array_distinct(codes), 0D, (s, c) -> s + pow(size(filter(codes, d -> d = c)), 2))"))
    # Mean and variance of the statistic are exact at any length.
    x = x.withColumn("chi", F.expr("(k / n * squares - n - (k - 1)) / sqrt(2 * (k - 1) * (n - 1) / n)"))
    x = x.withColumn("high", F.expr("transform(codes, c -> c >= k / 2)"))
    x = x.withColumn("changes", F.expr("size(filter(sequence(1, cast(n as int) - 1), i -> high[i] <> high[i - 1]))"))
    x = x.withColumn("runs", F.expr("abs(changes - (n - 1) / 2) / sqrt((n - 1) / 4)"))
    x = x.withColumn("products", F.expr(
        "aggregate(sequence(1, cast(n as int) - 1), 0D, (s, i) -> s + (codes[i] - (k - 1) / 2) * (codes[i - 1] - (k - 1) / 2))"))
    x = x.withColumn("serial", F.expr("abs(products) / ((k * k - 1) / 12 * sqrt(n - 1))"))
    p = f"least(1D, 3 * least({_upper_tail('chi')}, 2 * {_upper_tail('runs')}, 2 * {_upper_tail('serial')}))"
    return x.withColumn("p", F.expr(p)).drop("symbols", "alphabet", "k", "codes", "n", "squares", "chi", "high", "changes", "runs", "products", "serial")


def length_band(length: Column) -> Column:
    """Bands that widen with length: half powers of two."""
    return F.floor(F.log2(length) * 2).cast("int")


def band_limits(scored: DataFrame, false_share: float = FALSE_SHARE) -> DataFrame:
    """``(encoding, band, limit)``: the lowest p accepted in each band.

    ``scored`` has ``encoding, band, token, p``; repeated strings count once.
    The upper half of p estimates the random strings of the band; finds beyond
    that estimate count as false, less two standard deviations, so that a band
    of a few strings is not refused by chance.  The lowest bin never passes.
    There are at most a few hundred bands, however large the input.
    """
    once = scored.groupBy("encoding", "band", F.xxhash64("token").alias("of")).agg(F.min("p").alias("p"))
    bins = [F.sum(F.when(F.floor(F.least("p", F.lit(1 - 1e-9)) * P_BINS) == i, 1).otherwise(0)).alias(f"b{i}") for i in range(P_BINS)]
    counts = once.groupBy("encoding", "band").agg(*bins)
    above = [sum(F.col(f"b{j}") for j in range(i, P_BINS)) for i in range(P_BINS)]
    true = 2 * above[P_BINS // 2]
    within = [
        F.when(above[i] - true * (1 - i / P_BINS) <= false_share * above[i] + 2 * F.sqrt(above[i]) + 1, F.lit(i / P_BINS))
        for i in range(1, P_BINS)
    ]
    return counts.select("encoding", "band", F.coalesce(*within).alias("limit")).where("limit is not null")


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id_col, found)``: all spans of every text, ``array<struct<kind, start, end>>``.

    Positions are code points, the end exclusive; spans are ordered by start,
    then by kind as in ``KINDS``.  Matches of one kind do not overlap.  A
    random string that overlaps a known form is not reported again.  Null
    texts count as empty; every row comes back once, repeated rows too.
    """
    folder = new_run_folder(docs.sparkSession, "secrets")
    texts = docs.select(docs[id_col].alias("id"), F.coalesce(docs[text_col], F.lit("")).alias("text"))
    span = "struct('{0}' as kind, x.start as start, x.end as end, '' as token)"
    known = ", ".join(
        f"transform({s}, x -> {span.format(kind)})"
        for kind, s in (
            ("assign", f"filter({_spans('text', ASSIGN)}, x -> length(regexp_extract(x.found, {_sql(ASSIGN)}, 1)) >= {ASSIGN_VALUE})"),
            ("access", _spans("text", ACCESS)),
            ("hex", _spans("text", HEX)),
        )
    )
    found = texts.select("id", F.expr(f"concat({known})").alias("known"), F.expr(_spans("text", RANDOM)).alias("runs"))
    found = write_table(
        found.select(
            F.monotonically_increasing_id().alias("row"), "id", "known",
            F.expr("filter(runs, r -> not exists(known, k -> k.start < r.end and r.start < k.end))").alias("runs"),
        ),
        f"{folder}/found",
    )
    tokens = found.where(F.size("runs") > 0).select("row", F.explode("runs").alias("r")).select("row", "r.start", "r.end", F.col("r.found").alias("token"))
    scored = write_table(randomness(tokens).withColumn("band", length_band(F.length("token"))), f"{folder}/scored")
    passed = scored.join(band_limits(scored), ["encoding", "band"]).where("p >= limit")
    extra = passed.groupBy("row").agg(F.collect_list(F.struct(F.lit("random").alias("kind"), "start", "end", F.lit("").alias("token"))).alias("extra"))
    order = "case {0}.kind " + " ".join(f"when '{k}' then {i}" for i, k in enumerate(KINDS)) + " end"
    spans = f"transform(array_sort(transform(concat(known, coalesce(extra, array())), x -> struct(x.start, {order.format('x')} as o, x.end, x.kind))), x -> struct(x.kind, x.start, x.end))"
    return found.join(extra, "row", "left").select(F.col("id").alias(id_col), F.expr(spans).alias("found"))


def secret_report(found: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Per row: counts of the known forms, their digest, and all spans as text."""
    known = F.expr("filter(found, x -> x.kind <> 'random')")
    joined = lambda spans: F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x.kind, x.start, x.end)), ",")
    counts = [F.expr(f"cast(size(filter(found, x -> x.kind = '{k}')) as bigint)").alias(f"n_{k}") for k in KINDS[:3]]
    return found.select(id_col, *counts, F.sha2(joined(known), 256).alias("base_sha256"), joined(F.col("found")).alias("spans"))
