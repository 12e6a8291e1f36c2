"""Quality rules for documents: fixed limits, then robust outliers within each language and source."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayledger.llm.storage import stored

LEAST_WORDS = 20
MOST_REPEATED = 30
WINDOW_WORDS = 8
CORE_SHARE = 0.75
LEAST_FALL = 0.01
CUTOFF = 30.0

#: The core's covariance times this is the whole's, for four normal variables and a core of three quarters.
_CORE_FACTOR = 1.49
_BLANKS = " \t\n\x0b\f\r"
_BLANK_CLASS = r"[\x20\x09-\x0D]"

#: Statistic -> smallest spread it is given, so that a group without any variation rejects nobody for a trifle.
_SPREADS = {"word_length": 0.08, "symbols": 0.05, "repeated_lines": 0.1, "repeated_words": 0.15}
_NAMES = list(_SPREADS)


def text_counts(docs: DataFrame) -> DataFrame:
    """``docs`` (doc_id, lang, source, text) with its text replaced by counts over the whole text.

    n_words, word_chars (code points in words), n_symbols (of ``#*$%&|<>``), n_dup_lines (lines
    with a word that equal an earlier line) and n_repeat_words (words in eight-word windows that
    the text holds twice or more).
    """
    text = F.coalesce("text", F.lit(""))
    trimmed = F.btrim(text, F.lit(_BLANKS))
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(_BLANKS)) != "")
    base = docs.select(
        "doc_id", "lang", "source",
        F.length(F.translate(text, _BLANKS, "")).cast("bigint").alias("word_chars"),
        (F.length(text) - F.length(F.translate(text, "#*$%&|<>", ""))).cast("bigint").alias("n_symbols"),
        lines.alias("lines"),
        F.when(trimmed == "", F.array().cast("array<bigint>")).otherwise(
            F.transform(F.split(trimmed, _BLANK_CLASS + "+"), lambda word: F.xxhash64(word))
        ).alias("words"),
    )
    kept = ["doc_id", "lang", "source", "word_chars", "n_symbols"]
    window = F.transform(
        F.sequence(F.lit(1), F.size("words") - (WINDOW_WORDS - 1)), lambda at: F.xxhash64(F.slice("words", at, WINDOW_WORDS))
    )
    windows = base.select(
        *kept,
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("bigint").alias("n_dup_lines"),
        F.size("words").cast("bigint").alias("n_words"),
        F.when(F.size("words") >= WINDOW_WORDS, window).otherwise(F.array().cast("array<bigint>")).alias("windows"),
    )
    kept += ["n_dup_lines", "n_words"]
    repeats = F.size(F.array_distinct("windows")) < F.size("windows")
    ordered = F.array_sort(F.transform("windows", lambda code, at: F.struct(code.alias("code"), at.alias("at"))))
    sorted_windows = windows.select(*kept, F.when(repeats, ordered).alias("windows"))
    again = F.filter(
        "windows",
        lambda x, k: F.coalesce(F.get("windows", k - 1)["code"] == x["code"], F.lit(False))
        | F.coalesce(F.get("windows", k + 1)["code"] == x["code"], F.lit(False)),
    )
    places = sorted_windows.select(*kept, F.array_sort(F.transform(again, lambda x: x["at"])).alias("places"))
    covered = F.aggregate(
        "places",
        F.struct(F.lit(-WINDOW_WORDS).alias("last"), F.lit(0).alias("words")),
        lambda sofar, at: F.struct(at.alias("last"), (sofar["words"] + F.least(F.lit(WINDOW_WORDS), at - sofar["last"])).alias("words")),
        lambda sofar: sofar["words"],
    )
    return places.select(*kept, F.coalesce(covered, F.lit(0)).cast("bigint").alias("n_repeat_words"))


def _transformed() -> dict[str, Column]:
    """The statistics compared within a group: a logarithm and square roots of shares, each smoothed for short texts."""
    return {
        "word_length": F.log((F.col("word_chars") + 150) / (F.col("n_words") + 30)),
        "symbols": F.sqrt(F.col("n_symbols") / (F.col("word_chars") + 50)),
        "repeated_lines": F.sqrt(F.col("n_dup_lines") / (F.col("n_words") / 5 + 5)),
        "repeated_words": F.sqrt(F.col("n_repeat_words") / (F.col("n_words") + 20)),
    }


def _distance(rows: DataFrame) -> DataFrame:
    """Add ``distance``, the squared Mahalanobis distance to the group's centre, by forward substitution."""
    solved = []
    for i, name in enumerate(_NAMES):
        rest = sum((F.col(f"f_{i}_{j}") * F.col(f"z_{j}") for j in range(i)), F.lit(0.0))
        rows = rows.withColumn(f"z_{i}", (F.col(name) - F.col(f"m_{i}") - rest) / F.col(f"f_{i}_{i}"))
        solved.append(F.pow(f"z_{i}", F.lit(2)))
    parameters = [c for c in rows.columns if c[:2] in ("m_", "f_", "z_")]
    return rows.withColumn("distance", sum(solved, F.lit(0.0))).drop(*parameters)


def _moments() -> list[Column]:
    """Mean ``m_i`` and covariance ``c_i_j`` of the statistics."""
    pairs = [(i, j) for i in range(len(_NAMES)) for j in range(i + 1)]
    return [F.avg(n).alias(f"m_{i}") for i, n in enumerate(_NAMES)] + [F.covar_pop(_NAMES[i], _NAMES[j]).alias(f"c_{i}_{j}") for i, j in pairs]


def _factored(moments: DataFrame, factor: float) -> DataFrame:
    """The estimates of ``moments`` (group, start): centre ``m_i``, Cholesky factor ``f_i_j`` of the
    covariance, and the logarithm of its determinant. One small row for each group and start."""
    rows = moments
    for i, name in enumerate(_NAMES):
        for j in range(i + 1):
            cov = F.coalesce(F.col(f"c_{i}_{j}"), F.lit(0.0)) * factor
            rest = sum((F.col(f"f_{i}_{k}") * F.col(f"f_{j}_{k}") for k in range(j)), F.lit(0.0))
            if i == j:
                value = F.sqrt(F.greatest(cov - rest, F.lit(0.0)) + _SPREADS[name] ** 2)
            else:
                value = (cov - rest) / F.col(f"f_{j}_{j}")
            rows = rows.withColumn(f"f_{i}_{j}", value)
    volume = sum((2 * F.log(f"f_{i}_{i}") for i in range(len(_NAMES))), F.lit(0.0)).alias("volume")
    return rows.select("group", "start", *[c for c in rows.columns if c[:2] in ("m_", "f_")], volume)


def robust_groups(rows: DataFrame) -> DataFrame:
    """Centre and factored covariance per group by the minimum covariance determinant.

    Each group starts twice: from its medians and quartile ranges, and from its mean and covariance.
    A concentration step keeps the three quarters of a group nearest to a centre and takes their
    mean and covariance, which lowers the determinant. Steps go on until none falls any more, and
    the start that ended lower counts. All sums are partial aggregates and the estimates are small
    stored tables that Spark can broadcast, so a group may hold any share of rows.
    """
    quartiles = rows.groupBy("group").agg(*[F.percentile_approx(n, [0.25, 0.5, 0.75], 1000).alias(n) for n in _NAMES])
    size = range(len(_NAMES))
    spread = [F.pow((F.col(n)[2] - F.col(n)[0]) / 1.349, F.lit(2)) for n in _NAMES]
    middle = quartiles.select(
        "group", *[F.col(n)[1].alias(f"m_{i}") for i, n in enumerate(_NAMES)],
        *[(spread[i] if i == j else F.lit(0.0)).alias(f"c_{i}_{j}") for i in size for j in range(i + 1)],
    ).withColumn("start", F.lit(0))
    whole = rows.groupBy("group").agg(*_moments()).withColumn("start", F.lit(1))
    key = ["group", "start"]

    def concentrated(estimates: DataFrame) -> DataFrame:
        limits = _distance(rows.join(estimates.drop("volume"), "group")).groupBy(*key).agg(
            F.percentile_approx("distance", CORE_SHARE, 1000).alias("limit"))
        near = stored(estimates.drop("volume").join(limits, key), "core-limits")
        core = _distance(rows.join(near, "group")).where("distance <= limit")
        return _factored(core.groupBy(*key).agg(*_moments()), _CORE_FACTOR)

    groups = stored(concentrated(stored(_factored(middle.unionByName(whole), 1.0), "group-estimates")), "group-estimates")
    fallen = True
    while fallen:
        both = groups.withColumn("before", F.col("volume")).unionByName(concentrated(groups), allowMissingColumns=True)
        lower = both.groupBy(*key).agg(F.min_by(F.struct(*groups.drop(*key).columns), "volume").alias("e"), F.max("before").alias("before"))
        lower = stored(lower.select(*key, "e.*", "before"), "group-estimates")
        fallen = not lower.where(F.col("before") - F.col("volume") > LEAST_FALL).isEmpty()
        groups = lower.drop("before")
    best = groups.drop("start").groupBy("group").agg(F.min_by(F.struct(*groups.drop(*key).columns), "volume").alias("e"))
    return stored(best.select("group", "e.*").drop("volume"), "group-estimates")


def judged_documents(docs: DataFrame) -> DataFrame:
    """Counts and verdict for every row of ``docs`` (doc_id, text, lang, source).

    ``base_failed`` marks texts of fewer than 20 words, or with over 30 % of their words in repeated
    eight-word windows. ``kept`` also refuses texts whose transformed statistics lie far from those
    of their language and source, by the robust Mahalanobis distance in ``distance``.

    Null and empty texts have no words and fail. A null language or source counts as an empty one.
    Repeated rows are judged alike, each with a row of its own. Other columns are ignored.
    """
    counts = text_counts(docs.select("doc_id", "lang", "source", "text"))
    group = F.concat_ws("\n", F.coalesce("lang", F.lit("")), F.coalesce("source", F.lit("")))
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    rows = stored(
        counts.withColumns({"group": group, "base_failed": failed} | _transformed()).drop("lang", "source"), "text-statistics"
    )
    groups = robust_groups(rows.where(~F.col("base_failed")))
    judged = _distance(rows.join(groups, "group", "left"))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & (F.coalesce("distance", F.lit(0.0)) <= CUTOFF)).alias("kept"), "distance",
    )


def document_verdicts(spark, folder: str) -> DataFrame:
    """The quality rules' verdict on every document of ``folder``."""
    return judged_documents(spark.read.parquet(f"{folder}/documents.parquet"))
