"""Quality rules for text documents, in DataFrame functions only.

``text_statistics`` measures whole texts: words, symbols, repeated lines and
repeated eight-word windows. ``quality_verdicts`` turns them into a keep or reject
decision: two plain rules (too short, too repetitive) and a robust outlier test.

The outlier test describes each document by five transformed statistics and estimates,
for every language and source, the location and scatter of the bulk of documents by
the minimum covariance determinant: two robust starts are refined by concentration
steps, each re-estimating from the documents that lie nearest, just over half of them,
and the estimate of the smaller determinant wins. Junk of one kind therefore stays an
outlier until it makes up nearly half of a source. Documents whose Mahalanobis
distance from that centre exceeds the cut-off are rejected.

Estimates are sums per group with map-side combining, so a source holding a third of
all rows costs no more than any other, and no step moves texts.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loom.session import cut_lineage

SPACE = r"[\x20\x09-\x0D]"
SPACE_CHARS = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
WINDOW = 8
#: Shares of a group that can be its core. Small groups take a larger one, so that the core
#: holds at least three documents more than half, enough for a scatter of five features.
CORE_SHARES = [0.525 + 0.025 * i for i in range(20)]
CORE_EXTRA = 3
CORE_SHRINKING = 1.84  # a covariance over a core of share s is too small by about 1 + 1.84 * (1 - s)
STEPS = 3
CUTOFF = 60.0
#: Compared features, each with the least deviation that counts as ordinary.
FLOORS = {"symbols": 0.08, "capitals": 0.08, "lines": 0.08, "repeats": 0.08, "length": 0.05}


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row, however often it is used."""
    return F.transform(F.array(value), body)[0]


def covered_words(words: Column, window: int = WINDOW) -> Column:
    """Number of words inside a ``window``-word sequence that occurs twice or more in ``words``.

    ``window`` is a power of two: windows are compared by 64-bit hash, built from the
    hashes of their halves. Sorting (hash, position) pairs brings equal
    windows together, so the cost follows the text length, also in repetitive texts.
    """
    def windows(hashes: Column, width: int = 1) -> Column:
        if width == window:
            return F.slice(hashes, 1, F.size(hashes) - window + 1)
        return bind(F.transform(hashes, lambda h, i: F.xxhash64(h, F.get(hashes, i + width))), lambda h: windows(h, 2 * width))

    def positions(pairs: Column) -> Column:
        same = lambda e, i: (e["h"] == F.get(pairs, i - 1)["h"]) | (e["h"] == F.get(pairs, i + 1)["h"])
        return F.sort_array(F.transform(F.filter(pairs, same), lambda e: e["i"]))

    def union_length(starts: Column) -> Column:
        gaps = F.transform(starts, lambda p, i: F.least(F.lit(window), F.coalesce(F.get(starts, i + 1) - p, F.lit(window))))
        return F.aggregate(gaps, F.lit(0), lambda total, gap: total + gap)

    def count(found: Column) -> Column:
        pairs = F.sort_array(F.transform(found, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return F.when(F.size(F.array_distinct(found)) == F.size(found), F.lit(0)).otherwise(
            bind(pairs, lambda p: bind(positions(p), union_length))
        )

    hashed = F.transform(words, lambda w: F.xxhash64(w))
    return F.when(F.size(words) < window, F.lit(0)).otherwise(bind(hashed, lambda h: bind(windows(h), count)))


def text_statistics(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Adds ``n_words``, ``word_chars``, ``n_symbols``, ``n_capitals``, ``n_dup_lines`` and
    ``n_repeat_words``.

    Words are runs of characters other than ASCII white space; a null text has none.
    ``n_dup_lines`` counts lines that hold a word and equal an earlier line.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    trimmed = F.btrim(text, F.lit(SPACE_CHARS))
    words = F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, SPACE + "+"))
    lines = F.filter(F.split(text, "\n"), lambda x: F.btrim(x, F.lit(SPACE_CHARS)) != "")
    counts = bind(words, lambda w: F.struct(F.size(w).cast("long").alias("n"), covered_words(w).cast("long").alias("r")))
    return docs.withColumns({
        "_counts": counts,
        "word_chars": F.length(F.regexp_replace(text, SPACE + "+", "")).cast("long"),
        "n_symbols": (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("long"),
        "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")).cast("long"),
        "n_dup_lines": bind(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long"),
    }).withColumns({"n_words": F.col("_counts.n"), "n_repeat_words": F.col("_counts.r")}).drop("_counts")


def features(stats: DataFrame) -> dict[str, Column]:
    """The statistics that the outlier test compares, transformed so that sound texts
    scatter evenly: square roots of shares, and the logarithm of the mean word length."""
    words = F.greatest(F.col("n_words"), F.lit(1)).cast("double")
    root = lambda c: F.sqrt(F.col(c) / words)
    return {"symbols": root("n_symbols"), "capitals": root("n_capitals"), "lines": root("n_dup_lines"),
            "repeats": root("n_repeat_words"), "length": F.log1p(F.col("word_chars") / words)}


def _lower(size: int) -> list[tuple[int, int]]:
    return [(i, j) for i in range(size) for j in range(i + 1)]


def _scatter(columns: list[Column], weight: Column) -> list[Column]:
    """Aggregates of the mean vector and covariance matrix of the rows where ``weight`` is true."""
    picked = [F.when(weight, c) for c in columns]
    means = [F.avg(p).alias(f"m{i}") for i, p in enumerate(picked)]
    return means + [F.avg(picked[i] * columns[j]).alias(f"p{i}{j}") for i, j in _lower(len(columns))]


def _inverse_factor(moments: DataFrame, floors: list[float], scale: Column) -> DataFrame:
    """Turns moments ``m*`` and ``p*`` into the inverse Cholesky factor ``w*`` of the
    covariance matrix and its log-determinant. ``floors`` are least deviations, which keep
    the matrix regular where a group does not vary."""
    size, out = len(floors), moments
    for i, j in _lower(size):
        covariance = scale * (F.col(f"p{i}{j}") - F.col(f"m{i}") * F.col(f"m{j}"))
        covariance = F.greatest(covariance, F.lit(0.0)) + floors[i] ** 2 if i == j else covariance
        rest = covariance - sum((F.col(f"l{i}{k}") * F.col(f"l{j}{k}") for k in range(j)), F.lit(0.0))
        out = out.withColumn(f"l{i}{j}", F.sqrt(F.greatest(rest, F.lit(floors[i] ** 2 / 4))) if i == j else rest / F.col(f"l{j}{j}"))
    for i in range(size):
        for j in range(i + 1):
            total = sum((F.col(f"l{i}{k}") * F.col(f"w{k}{j}") for k in range(j, i)), F.lit(0.0))
            out = out.withColumn(f"w{i}{j}", (F.lit(1.0 if i == j else 0.0) - total) / F.col(f"l{i}{i}"))
    kept = [c for c in moments.columns if c[0] == "_"] + [f"m{i}" for i in range(size)] + [f"w{i}{j}" for i, j in _lower(size)]
    return out.select(*kept, sum((F.log(F.col(f"l{i}{i}")) for i in range(size)), F.lit(0.0)).alias("_spread"))


def _distance(names: list[str]) -> Column:
    """Squared Mahalanobis distance of the features from the joined estimate."""
    rows = [sum((F.col(f"w{i}{j}") * (F.col(names[j]) - F.col(f"m{j}")) for j in range(i + 1)), F.lit(0.0)) for i in range(len(names))]
    return sum((F.pow(r, 2) for r in rows), F.lit(0.0))


def _core(n: Column) -> Column:
    """Index of the core share of a group of ``n`` documents."""
    return F.least(F.floor(CORE_EXTRA / n / 0.025), F.lit(len(CORE_SHARES) - 1)).cast("int")


def _match(rows: DataFrame, estimates: DataFrame) -> DataFrame:
    """Joins each row to the estimates of its group.

    Rows name their group twice. Joining on one name and aggregating by the other makes
    Spark combine rows inside each task before it moves them, so a large group is never
    brought together."""
    return rows.join(estimates.withColumnRenamed("_group", "_of"), F.col("_key") == F.col("_of")).drop("_of")


def robust_estimates(rows: DataFrame, names: list[str], floors: list[float]) -> DataFrame:
    """Minimum-covariance-determinant estimates of the features ``names`` per ``_group``,
    which ``rows`` repeat as ``_key``.

    One start is the coordinate-wise median with median absolute deviations, the other
    the plain mean and covariance. Both are refined side by side.
    """
    size, columns = len(names), [F.col(n) for n in names]
    plain = rows.groupBy("_group").agg(*_scatter(columns, F.lit(True)), *[F.percentile_approx(c, 0.5, 1000).alias(f"c{i}") for i, c in enumerate(columns)])
    plain = cut_lineage(plain, "quality")
    near = _match(rows, plain.select("_group", *[f"c{i}" for i in range(size)])).groupBy("_group").agg(
        *[F.first(f"c{i}").alias(f"m{i}") for i in range(size)],
        *[F.percentile_approx(F.abs(c - F.col(f"c{i}")), 0.5, 1000).alias(f"d{i}") for i, c in enumerate(columns)])
    median = near.select("_group", *[f"m{i}" for i in range(size)], *[
        (F.col(f"m{i}") * F.col(f"m{j}") + (F.pow(1.4826 * F.col(f"d{i}"), 2) if i == j else F.lit(0.0))).alias(f"p{i}{j}")
        for i, j in _lower(size)])
    starts = median.withColumn("_start", F.lit(0)).unionByName(plain.drop(*[f"c{i}" for i in range(size)]).withColumn("_start", F.lit(1)))
    estimate = cut_lineage(_inverse_factor(starts, floors, F.lit(1.0)), "quality")
    for _ in range(STEPS):
        measured = _match(rows, estimate).select("_group", "_start", *names, _distance(names).alias("_d"))
        reach = measured.groupBy("_group", "_start").agg(
            F.percentile_approx("_d", CORE_SHARES, 1000).alias("_reaches"), F.count(F.lit(1)).alias("_n"))
        reach = reach.select("_group", "_start", F.get("_reaches", _core(F.col("_n"))).alias("_reach"),
                             F.get(F.lit(CORE_SHARES), _core(F.col("_n"))).alias("_share"))
        reach = cut_lineage(estimate.join(reach, ["_group", "_start"]), "quality")
        inside = _match(rows, reach).groupBy("_group", "_start").agg(
            F.first("_share").alias("_share"), *_scatter(columns, _distance(names) <= F.col("_reach")))
        scale = 1 + CORE_SHRINKING * (1 - F.col("_share"))
        estimate = cut_lineage(_inverse_factor(inside, floors, scale).drop("_share"), "quality")
    best = estimate.groupBy("_group").agg(F.min_by("_start", F.struct("_spread", "_start")).alias("_start"))
    return cut_lineage(estimate.join(best, ["_group", "_start"]).drop("_start", "_spread"), "quality")


def quality_verdicts(stats: DataFrame, lang_col: str = "lang", source_col: str = "source") -> DataFrame:
    """Adds ``base_failed``, ``distance`` and ``kept`` to documents with text statistics.

    ``base_failed``: fewer than 20 words, or over 30% of the words in repeated windows.
    Others are kept unless their squared distance from the bulk of their language and
    source exceeds ``CUTOFF``. A missing language or source counts as a value. Groups of
    one or two documents lie at their own centre, so the plain rules decide there.
    """
    group = F.to_json(F.struct(F.col(lang_col).alias("a"), F.col(source_col).alias("b")))
    table = cut_lineage(stats.withColumns({
        "base_failed": (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words")),
        "_group": group,
        "_key": group,
        **{f"_{name}": value for name, value in features(stats).items()},
    }), "quality")
    names = [f"_{name}" for name in FLOORS]
    estimates = robust_estimates(table.where("n_words > 0").select("_group", "_key", *names), names, list(FLOORS.values()))
    judged = table.join(estimates, "_group", "left").withColumn("distance", _distance(names))
    kept = ~F.col("base_failed") & (F.coalesce("distance", F.lit(0.0)) <= CUTOFF)
    return judged.withColumn("kept", kept).select(*stats.columns, "base_failed", "distance", "kept")
