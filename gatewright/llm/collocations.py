"""Find the top collocations per language using best-first branch and bound over a phrase prefix tree.

A phrase is never more frequent than its suffix, so splitting it after a prefix that occurs ``l`` times gives a score
of at most ``SCALE * n / l``. The first word is the most frequent prefix and gives the tightest upper bound, which
also holds for all of a node's descendants.

The frontier is a DataFrame of nodes. Each iteration selects the nodes with the highest bounds and counts their
suffixes and one-word extensions in a single corpus scan, which gives their exact scores and their children. Once a
language has ``top`` scored phrases, the lowest of those scores is the threshold (``bar``), and nodes whose bound is
below it are pruned. The search ends when the frontier is empty. In a large corpus the threshold rises high enough
that common words are never expanded.

Hashes only prefilter what a scan counts. Phrases are counted and compared as text, so the result is exact.
"""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gatewright.llm import phrases
from gatewright.llm.binned_counts import BINNED_COUNTS, COUNTS, find_frequent_keys
from gatewright.llm.frames import run_and_materialize, text_for_python
from gatewright.llm.hash_filter import broadcast_bloom_filter
from gatewright.llm.phrases import TOTAL_WORDS_KEY, KEY_SEPARATOR
from gatewright.plans.joins import lookup
from gatewright.plans.ordered import top_n_per_key
from gatewright.plans.staging import materialize

SCALE = 1000
UNKNOWN_LANGUAGE = "und"
# Each iteration lowers the bound required for expansion by this factor, to limit the number of corpus scans.
ADMISSION_FACTOR = 256
NODE = ["lang", "phrase"]
RANKED = "lang string, phrase string, a long, l long, r long, n long, score long, position int"


def top_collocations(
    documents: DataFrame,
    top: int = 2000,
    min_count: int = 100,
    max_words: int = 5,
    contained_percent: int = 100,
) -> DataFrame:
    """Return the ``top`` phrases per ``lang``, with ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` and ``score``.

    Texts are ASCII-lowercased, split into segments at ``.,;:!?`` and line breaks, then tokenized on spaces and tabs.
    ``n`` is the language's total word count. A candidate is an n-gram of 2 to ``max_words`` words that occurs
    ``a >= min_count`` times within segments, including overlaps. A split into two parts that occur ``l`` and ``r``
    times scores ``floor(1000 * a * n / (l * r))``. The lowest-scoring split is used, with ties going to the earliest.

    A candidate is dropped if a longer one contains it and has at least ``contained_percent`` of its occurrences.
    The rest are ranked by score, then by ``a``, both descending, then by phrase in UTF-8 byte order.

    A null text is treated as empty and a null language as ``und``. Rows are not deduplicated. Other columns are
    ignored, and languages without candidates are omitted.
    """
    if min(top, min_count, max_words - 1) < 1:
        raise ValueError(
            "top and min_count must be at least 1, and max_words at least 2."
        )
    spark = documents.sparkSession
    language = F.coalesce(
        F.make_valid_utf8(F.col("lang").cast("string")), F.lit(UNKNOWN_LANGUAGE)
    )
    texts = documents.select(language.alias("lang"), text_for_python(documents))

    def count_suffixes_and_extensions(nodes: DataFrame) -> DataFrame:
        queries = nodes.select("lang", F.col("phrase").alias("text"))
        queries = broadcast_bloom_filter(
            queries.mapInArrow(partial(phrases.questions, max_words), "question long"),
            "question",
        )
        # Each occurrence of a node has a left and a right extension, and these make up nearly all counted keys.
        max_extensions = 2 * (
            nodes.agg(F.sum(F.element_at("prefixes", -1))).first()[0] or 0
        )
        binned = texts.mapInArrow(
            partial(phrases.count_answers, max_words, queries), BINNED_COUNTS
        )
        counts = _counts_by_node(find_frequent_keys(binned, max_extensions, min_count))
        queries.unpersist()
        return counts

    def search() -> DataFrame:
        words = (
            texts.mapInArrow(phrases.count_words, COUNTS)
            .groupBy("key")
            .agg(F.sum("count").alias("count"))
        )
        words = _counts_by_node(words.filter(F.col("count") >= min_count))
        frontier = materialize(_build_root_nodes(words))
        ranked = spark.createDataFrame([], RANKED).limit(0)
        count_limit = 0
        while min_first_word_count := frontier.agg(F.min(_first_word_count())).first()[
            0
        ]:
            count_limit = min(
                max(count_limit, min_first_word_count) * ADMISSION_FACTOR, 2**63 - 1
            )
            should_expand = _first_word_count() <= count_limit
            to_expand = frontier.filter(should_expand)
            counts = count_suffixes_and_extensions(to_expand)
            candidates = ranked.drop("position").unionByName(
                _score_maximal_phrases(
                    to_expand, counts.union(words), contained_percent
                )
            )
            ranked = materialize(
                top_n_per_key(
                    candidates, ["lang"], [F.desc("score"), F.desc("a"), "phrase"], top
                )
            )
            thresholds = ranked.filter(F.col("position") == top).select(
                "lang", F.col("score").alias("bar")
            )
            frontier = materialize(
                _prune_by_upper_bound(
                    frontier.filter(~should_expand).unionByName(
                        _children(to_expand, counts)
                    ),
                    thresholds,
                )
            )
        return ranked.select(
            "lang",
            F.col("position").cast("long").alias("rank"),
            "phrase",
            "a",
            "l",
            "r",
            "n",
            "score",
        )

    return run_and_materialize(spark, search)


def _counts_by_node(counts: DataFrame) -> DataFrame:
    key_cols = [
        F.split("key", KEY_SEPARATOR, 2)[i].alias(name)
        for i, name in enumerate(["phrase", "lang"])
    ]
    return materialize(counts.select(*key_cols, "count"))


def _build_root_nodes(words: DataFrame) -> DataFrame:
    """Build the single-word nodes. Each node holds ``n`` and the counts of its ``prefixes``, with its own count last."""
    totals = words.filter(F.col("phrase") == TOTAL_WORDS_KEY).select(
        "lang", F.col("count").alias("n")
    )
    roots = lookup(
        words.filter(F.col("phrase") != TOTAL_WORDS_KEY),
        totals,
        "lang",
        "phrase",
        "inner",
    )
    return roots.select(*NODE, "n", F.array("count").alias("prefixes"))


def _children(parents: DataFrame, counts: DataFrame) -> DataFrame:
    extensions = counts.withColumn("parent", _without_last_word()).filter(
        F.col("parent") != ""
    )
    children = lookup(
        extensions,
        parents.withColumnRenamed("phrase", "parent"),
        ["lang", "parent"],
        "phrase",
        "inner",
    )
    return children.select(
        *NODE, "n", F.array_append("prefixes", F.col("count")).alias("prefixes")
    )


def _score_maximal_phrases(
    nodes: DataFrame, counts: DataFrame, contained_percent: int
) -> DataFrame:
    """Return the score and lowest-scoring split of each candidate node not subsumed by a longer candidate.

    Any longer phrase containing a candidate also contains one of its one-word extensions, so only those are checked.
    """
    roles = F.posexplode(
        F.array("phrase", _without_last_word(), _last_words(_length() - 1))
    ).alias("role", "part")
    part_counts = (
        counts.select("lang", "count", roles)
        .groupBy("lang", "part")
        .agg(
            F.max(F.when(F.col("role") == 0, F.col("count"))).alias("r"),
            F.max(F.when(F.col("role") > 0, F.col("count"))).alias("extended"),
        )
    )
    split_pos = F.col("cut")
    splits = (
        nodes.filter(F.size("prefixes") > 1)
        .withColumn("cut", F.explode(F.sequence(F.lit(0), F.size("prefixes") - 1)))
        .select(
            *NODE,
            "n",
            "cut",
            F.element_at("prefixes", -1).alias("a"),
            F.get("prefixes", split_pos - 1).alias("l"),
            _last_words(F.size("prefixes") - split_pos).alias("part"),
        )
    )
    score = _integer_divide(
        _to_wide_decimal("a") * SCALE * _to_wide_decimal("n"),
        _to_wide_decimal("l") * _to_wide_decimal("r"),
    )
    return (
        lookup(splits, part_counts, ["lang", "part"], "phrase", "inner")
        .groupBy(*NODE, "a", "n")
        .agg(
            F.min(
                F.when(
                    split_pos > 0, F.struct(score.alias("score"), split_pos, "l", "r")
                )
            ).alias("lowest"),
            F.max(F.when(split_pos == 0, F.col("extended"))).alias("extended"),
        )
        .filter(
            F.col("extended").isNull()
            | (100 * F.col("extended") < contained_percent * F.col("a"))
        )
        .select(*NODE, "a", "lowest.l", "lowest.r", "n", "lowest.score")
    )


def _prune_by_upper_bound(nodes: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Drop nodes whose upper bound is below the threshold. Equal bounds are kept because they may win a tie-break."""
    upper_bound = _integer_divide(_to_wide_decimal("n") * SCALE, _first_word_count())
    return (
        lookup(nodes, thresholds, "lang", "phrase")
        .filter(F.col("bar").isNull() | (upper_bound >= F.col("bar")))
        .drop("bar")
    )


def _first_word_count() -> Column:
    return F.col("prefixes")[0]


def _length() -> Column:
    return F.size(F.split("phrase", " "))


def _without_last_word() -> Column:
    return F.call_function(
        "substring_index", F.col("phrase"), F.lit(" "), _length() - 1
    )


def _last_words(count: Column) -> Column:
    return F.call_function("substring_index", F.col("phrase"), F.lit(" "), -count)


def _to_wide_decimal(column: str) -> Column:
    """Cast a count to a 38-digit decimal so products do not overflow for corpora of up to 10^17 words."""
    return F.col(column).cast("decimal(38, 0)")


def _integer_divide(numerator: Column, denominator: Column) -> Column:
    return F.call_function("div", numerator, denominator)
