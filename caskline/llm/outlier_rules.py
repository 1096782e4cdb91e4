"""Quality rules: documents whose statistics are far from those of their language and source.

Each document gets a vector of rates: characters a word, symbols, repeated lines and
repeated phrases. For every language and source a minimum-covariance-determinant
estimate describes the compact three quarters of the documents; it is unmoved by the
rest, however bad they are. The fewer documents a group has, the more its estimate is
drawn towards that of its language, and of all documents. A document is rejected when its Mahalanobis distance from
that centre is beyond what a regular document ever reaches, or when it fails one of
two fixed rules: fewer than 20 words, or more than 30 % of its words in repeated
eight-word phrases.

Everything is built-in DataFrame expressions. The passes of the fit read stored
statistics, never the texts.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caskline.sources.workspace import new_workspace

PHRASE = 8                  # words in a phrase
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
CORE = 0.75                 # share of a group that the estimate describes
STEPS = 3                   # concentration steps; the determinant settles within two or three
TAIL = 1e-7                 # share of regular documents beyond the cut, were their rates normal
STRENGTH = 100              # documents that a wider group's estimate counts as in a narrower one's

STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_BLANK = r"[\x20\x09-\x0D]"

# Rates with, for each, the least standard deviation it is given: where nearly all documents
# show no symbol or repeated line at all, a single one is no outlier.
RATES = ("chars", "symbols", "lines", "phrases")
LEAST_DEVIATION = (0.05, 0.02, 0.03, 0.03)
WIDE_DEVIATION = (0.3, 0.2, 0.2, 0.2)       # what is expected before any document is seen
_PRIOR_WORDS, _PRIOR_CHARS = 50, 5      # added to every document, so that short ones don't stray by chance


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, wherever and however often ``use`` refers to it."""
    return F.transform(F.array(value), use)[0]


def _covered_words(phrases: Column) -> Column:
    """Words in phrases whose hash occurs twice or more, given the hashes in order."""
    def repeated(ranked: Column) -> Column:
        same = lambda x, i: (F.get(ranked, i - 1)["hash"] == x["hash"]) | (F.get(ranked, i + 1)["hash"] == x["hash"])
        return F.sort_array(F.transform(F.filter(ranked, lambda x, i: F.coalesce(same(x, i), F.lit(False))),
                                        lambda x: x["at"]))

    def covered(starts: Column) -> Column:
        widths = F.transform(starts, lambda at, i: F.least(F.lit(PHRASE), F.coalesce(F.get(starts, i + 1) - at,
                                                                                     F.lit(PHRASE))))
        return F.aggregate(widths, F.lit(0), lambda total, width: total + width)

    ranked = F.sort_array(F.transform(phrases, lambda x, i: F.struct(x.alias("hash"), i.alias("at"))))
    return F.when(F.size(F.array_distinct(phrases)) == F.size(phrases), 0).otherwise(
        _let(_let(ranked, repeated), covered))


def _repeated_words(words: Column) -> Column:
    def phrases(hashes: Column) -> Column:
        return F.transform(F.sequence(F.lit(0), F.size(hashes) - PHRASE),
                           lambda i: F.xxhash64(*(F.get(hashes, i + k) for k in range(PHRASE))))

    return F.when(F.size(words) <= PHRASE, 0).otherwise(
        _let(F.transform(words, lambda word: F.xxhash64(word)), lambda hashes: _let(phrases(hashes), _covered_words)))


def with_statistics(docs: DataFrame) -> DataFrame:
    """``docs`` with the columns STATISTICS; a null text has no words.

    Columns of ``docs`` with these names are replaced.
    """
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    counts = _let(F.filter(F.split(text, f"{_BLANK}+"), lambda word: word != ""),
                  lambda words: F.struct(F.size(words).alias("n"), _repeated_words(words).alias("repeated")))
    symbols = F.length(text) - F.length(F.translate(text, "#*$%&|<>", ""))
    return (docs.withColumn("_counts", counts)
            .withColumns({"n_words": F.col("_counts.n").cast("long"),
                          "word_chars": F.length(F.translate(text, " \t\n\v\f\r", "")).cast("long"),
                          "n_symbols": symbols.cast("long"),
                          "n_dup_lines": _let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long"),
                          "n_repeat_words": F.col("_counts.repeated").cast("long")})
            .drop("_counts"))


def _rates() -> dict[str, Column]:
    words = F.col("n_words") + _PRIOR_WORDS
    return {"chars": F.log((F.col("word_chars") + _PRIOR_WORDS * _PRIOR_CHARS) / words),
            "symbols": F.sqrt(F.col("n_symbols") / words), "lines": F.sqrt(F.col("n_dup_lines") / words),
            "phrases": F.col("n_repeat_words") / words}


def chi_square_cdf(x: float, freedom: int) -> float:
    """Distribution function for an even number of degrees of freedom."""
    return 1 - math.exp(-x / 2) * sum((x / 2) ** k / math.factorial(k) for k in range(freedom // 2))


def chi_square_quantile(share: float, freedom: int) -> float:
    low, high = 0.0, 1000.0
    for _ in range(100):
        middle = (low + high) / 2
        low, high = (middle, high) if chi_square_cdf(middle, freedom) < share else (low, middle)
    return high


def _scopes(sizes: DataFrame) -> DataFrame:
    """(lang, source, scopes) from distinct (lang, source): the names of the groups, from narrow to wide, that a document counts in."""
    names = (F.struct("lang", "source"), F.struct("lang"), F.struct(F.lit(True).alias("all")))
    return sizes.select(F.col("lang").alias("_lang"), F.col("source").alias("_source"),
                        F.array(*(F.to_json(name, {"ignoreNullFields": "false"}) for name in names)).alias("_scopes"))


def _distance(rates: dict[str, Column]) -> Column:
    """Squared Mahalanobis distance, from the centre and whitening rows of the document's group."""
    names = list(rates)
    rows = [sum((F.col(f"_w{i}{j}") * (rates[names[j]] - F.col(f"_m{j}")) for j in range(i + 1)), F.lit(0.0))
            for i in range(len(names))]
    return sum((row * row for row in rows), F.lit(0.0))


def _whitened(moments: DataFrame, *keep: str) -> DataFrame:
    """Rows of the inverse Cholesky factor (_wij) of each row's covariance matrix (_cij)."""
    d = range(len(RATES))
    for i in d:
        for j in range(i + 1):
            rest = F.col(f"_c{i}{j}") - sum((F.col(f"_l{i}{k}") * F.col(f"_l{j}{k}") for k in range(j)), F.lit(0.0))
            moments = moments.withColumn(f"_l{i}{j}", F.sqrt(rest) if i == j else rest / F.col(f"_l{j}{j}"))
    for i in d:
        for j in range(i + 1):
            right = F.lit(1.0) if i == j else -sum((F.col(f"_l{i}{k}") * F.col(f"_w{k}{j}") for k in range(j, i)), F.lit(0.0))
            moments = moments.withColumn(f"_w{i}{j}", right / F.col(f"_l{i}{i}"))
    return moments.select(*keep, *(f"_m{i}" for i in d), *(f"_w{i}{j}" for i in d for j in range(i + 1)))


def fit_moments(rates: DataFrame, path: str) -> DataFrame:
    """(_group, n, centre _mi, covariance _cij) of each group of (_group, *RATES); every step is stored under ``path``.

    The start is the median and interquartile range of each rate. A concentration step
    then takes mean and covariance of the CORE share of documents nearest so far, which
    never raises the determinant.
    """
    spark, d = rates.sparkSession, len(RATES)
    quartiles = rates.groupBy("_group").agg(*(
        F.percentile_approx(rate, [0.25, 0.5, 0.75], 1000).alias(f"q{i}") for i, rate in enumerate(RATES)))
    start = quartiles.select("_group", *(F.col(f"q{i}")[1].alias(f"_m{i}") for i in range(d)), *(
        (1 / F.greatest((F.col(f"q{i}")[2] - F.col(f"q{i}")[0]) / 1.349, F.lit(LEAST_DEVIATION[i])) if i == j else F.lit(0.0))
        .alias(f"_w{i}{j}") for i in range(d) for j in range(i + 1)))
    start.write.parquet(f"{path}/0")
    # Covariance within the core is smaller than that of all regular documents, by this factor.
    within = chi_square_cdf(chi_square_quantile(CORE, d), d + 2) / CORE
    for step in range(1, STEPS + 1):
        distances = (rates.join(_whitened(spark.read.parquet(f"{path}/{step - 1}"), "_group") if step > 1
                                else spark.read.parquet(f"{path}/0"), "_group")
                     .select("_group", *RATES, _distance({rate: F.col(rate) for rate in RATES}).alias("distance")))
        # Stored before the join, or a large group's documents would be joined where its reach was found.
        (distances.groupBy("_group").agg(F.percentile_approx("distance", CORE, 1000).alias("reach"))
         .write.parquet(f"{path}/reach/{step}"))
        core = distances.join(spark.read.parquet(f"{path}/reach/{step}"), "_group").where("distance <= reach")
        (core.groupBy("_group").agg(
            F.count(F.lit(1)).alias("n"), *(F.avg(rate).alias(f"_m{i}") for i, rate in enumerate(RATES)),
            *((F.covar_pop(RATES[i], RATES[j]) / within + (LEAST_DEVIATION[i] ** 2 if i == j else 0.0)).alias(f"_c{i}{j}")
              for i in range(d) for j in range(i + 1)))
         .write.parquet(f"{path}/{step}"))
    return spark.read.parquet(f"{path}/{STEPS}")


def _drawn_estimates(scopes: DataFrame, moments: DataFrame) -> DataFrame:
    """(_lang, _source, centre, whitening rows): each group's estimate, drawn towards that of its language and of all.

    An estimate from n documents counts n / (n + STRENGTH) and the wider one the rest, so
    its influence grows smoothly with the group. Where the two centres differ, the spread
    between them counts too. All documents together are drawn towards WIDE_DEVIATION.
    """
    d, drawn = range(len(RATES)), scopes
    pairs = [(i, j) for i in d for j in range(i + 1)]
    for scope in (2, 1, 0):
        own = moments.select(F.col("_group").alias("_g"), F.col("n").alias("_n"), *(F.col(f"_m{i}").alias(f"_a{i}") for i in d),
                             *(F.col(f"_c{i}{j}").alias(f"_b{i}{j}") for i, j in pairs))
        drawn = drawn.join(own, F.col("_scopes")[scope] == F.col("_g"))
        share = F.col("_n") / (F.col("_n") + STRENGTH)
        if scope == 2:
            wider = {f"_m{i}": F.col(f"_a{i}") for i in d} | {
                f"_c{i}{j}": F.lit(WIDE_DEVIATION[i] ** 2 if i == j else 0.0) for i, j in pairs}
        else:
            wider = {name: F.col(name) for name in (*(f"_m{i}" for i in d), *(f"_c{i}{j}" for i, j in pairs))}
        apart = {i: F.col(f"_a{i}") - wider[f"_m{i}"] for i in d}
        drawn = drawn.select("_lang", "_source", "_scopes", *(
            (wider[f"_m{i}"] + share * apart[i]).alias(f"_m{i}") for i in d), *(
            (share * F.col(f"_b{i}{j}") + (1 - share) * wider[f"_c{i}{j}"] + share * (1 - share) * apart[i] * apart[j]).alias(f"_c{i}{j}")
            for i, j in pairs))
    return _whitened(drawn, "_lang", "_source")


def judge(docs: DataFrame) -> DataFrame:
    """``docs``, which carry STATISTICS, with ``base_failed``, ``distance`` and ``kept``.

    ``docs`` is read once for every step of the fit, so pass a stored table. Documents
    that fail a fixed rule are no part of the fit. Null languages and sources are
    values of their own. ``distance`` is null where all documents of a group fail the fixed
    rules. Repeated rows count each. Columns
    of ``docs`` named like the added ones are replaced.
    """
    path = new_workspace(docs.sparkSession, "outlier-fit")
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    docs = docs.withColumn("base_failed", failed)
    regular = docs.where(~F.col("base_failed"))
    _scopes(regular.select("lang", "source").distinct()).write.parquet(f"{path}/scopes")
    scopes = docs.sparkSession.read.parquet(f"{path}/scopes")

    def grouped(frame: DataFrame, groups: DataFrame) -> DataFrame:
        return frame.join(groups, frame["lang"].eqNullSafe(groups["_lang"])
                          & frame["source"].eqNullSafe(groups["_source"]), "left").drop("_lang", "_source")

    moments = fit_moments(grouped(regular, scopes).select(F.explode("_scopes").alias("_group"), *(x.alias(name) for name, x in _rates().items())),
                          f"{path}/steps")
    _drawn_estimates(scopes, moments).write.parquet(f"{path}/estimates")
    cut = chi_square_quantile(1 - TAIL, len(RATES))
    judged = grouped(docs, docs.sparkSession.read.parquet(f"{path}/estimates")).withColumn("distance", _distance(_rates()))
    kept = ~F.col("base_failed") & (F.coalesce("distance", F.lit(0.0)) <= cut)
    return judged.withColumn("kept", kept).select(*(c for c in docs.columns if c not in ("distance", "kept")), "distance", "kept")
