"""Mining collocations: frequent phrases whose parts meet more often than chance explains.

Frequent phrases are found as in Toivonen, "Sampling large databases for association rules" (1996).
A sample, mined with a lowered threshold, proposes phrases. A full pass counts them exactly, along
with their negative border: the phrases that are not proposed although all their parts are. A border
phrase that proves frequent is a failure. It joins the proposal, and another pass counts only what
this adds to the border, until a pass has no failure. Whatever frequent phrase is still missing then
holds a failure of the first pass, so the further passes share one extract of the corpus: the pieces
in which such a failure can grow. The sample never affects the result.

Tasks hold the proposal as a Bloom filter and tell the border from it as they read, so the border is
never listed. A phrase that passes by chance is simply proposed too. A proposal that outgrows the
broadcast limit lets more pass, up to one entry per word and length. That is also what it would cost
to look the phrases up by a join.
"""

import logging
import math
from collections.abc import Iterator
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from flowsieve.functions.aggregates import sum_or_zero
from flowsieve.llm.execution import skew_join_groups, materialize, store_groups
from flowsieve.llm.hash_filter import HashFilter
from flowsieve.llm.phrase_counts import (
    CandidateScope,
    count_phrases,
    phrase_keys,
    filter_pieces_in_scope,
)
from flowsieve.operators.frequencies import top_k_per_group
from flowsieve.session import settings

logger = logging.getLogger(__name__)

UNDETERMINED_LANG = "und"
# Each language is first ranked in this many hash buckets, which bounds the final ranking's input.
_N_TOP_K_BUCKETS = 128


def mine_collocations(
    docs: DataFrame,
    *,
    min_count: int = 100,
    max_words: int = 5,
    absorbing_percent: int = 100,
    top: int = 2000,
    sample_fraction: float = 0.1,
) -> DataFrame:
    """Return the `top` collocations per `lang`: `rank`, `phrase`, `a`, `l`, `r`, `n` and `score`.

    Candidates are the phrases of two or more words from `find_frequent_phrases`. Each occurs `a`
    times among the `n` words of its language. Splitting one in two gives parts with counts `l` and
    `r`, and the exact score floor(1000 a n / (l r)). The lowest-scoring split is used, with ties
    going to the first. A candidate is dropped if a longer one contains it and has at least
    `absorbing_percent` percent of its count. Results are ranked by descending score, then by
    descending count, then by the bytes of the phrase.

    See `find_frequent_phrases` for edge cases. A language without candidates produces no rows.
    """
    frequent = find_frequent_phrases(
        docs, min_count=min_count, max_words=max_words, sample_fraction=sample_fraction
    )
    candidates = frequent.filter("n_words > 1").withColumnRenamed("count", "a")
    scored = _find_weakest_splits(
        _drop_subsumed_phrases(candidates, absorbing_percent), frequent
    )
    sort_keys = F.desc("score"), F.desc("a"), "phrase"
    bucketed = scored.withColumn(
        "heat", F.pmod(F.xxhash64("phrase"), F.lit(_N_TOP_K_BUCKETS))
    )
    top_per_bucket = top_k_per_group(bucketed, ["lang", "heat"], top, *sort_keys)
    ranked = top_k_per_group(top_per_bucket, ["lang"], top, *sort_keys)
    rank = F.col("position").cast("bigint").alias("rank")
    # For limits up to this threshold, Spark prunes each group before shuffling it to one task.
    with settings(
        docs.sparkSession, {"spark.sql.optimizer.windowGroupLimitThreshold": str(top)}
    ):
        return materialize(
            ranked.select("lang", rank, "phrase", "a", "l", "r", "n", "score")
        ).rows


def find_frequent_phrases(
    docs: DataFrame,
    *,
    min_count: int = 100,
    max_words: int = 5,
    sample_fraction: float = 0.1,
    lowering: float = 0.3,
) -> DataFrame:
    """Return `lang`, `phrase`, `n_words` and `count` for phrases seen at least `min_count` times.

    Texts are split into segments at `.,;:!?` and line breaks, then into words at spaces and tabs,
    with A to Z lowercased. A phrase is up to `max_words` consecutive words of a segment, joined by
    spaces, and its occurrences may overlap. The count of the empty phrase is the language's total
    word count. The candidate threshold in the sample is `min_count` scaled by `sample_fraction`
    and `lowering`.

    A null `lang` becomes `und`. Null and empty texts have no words, long texts are not truncated,
    and duplicate rows are each counted. Only `lang` and `text` are read, so ids are ignored and
    other column names cannot collide. Empty input produces no rows.
    """
    if min_count < 1 or max_words < 2 or not 0 <= sample_fraction <= 1:
        raise ValueError(
            "need a count of 1 or more, 2 words or more, and a fraction from 0 to 1"
        )
    texts = docs.select(
        F.coalesce(F.col("lang").cast("string"), F.lit(UNDETERMINED_LANG))
        .cast("binary")
        .alias("lang"),
        F.col("text").cast("string").cast("binary").alias("text"),
    )
    corpus_metrics = Observation()
    observed = texts.observe(
        corpus_metrics, sum_or_zero(F.length("text")).alias("n_bytes")
    )
    sample = materialize(observed.sample(float(sample_fraction), seed=0))
    sample_min_count = max(math.floor(min_count * sample_fraction * lowering), 2)
    # Maximum-length phrases are never extended, so they are counted the same, candidate or not.
    sample_scope = CandidateScope(max_words - 1)
    candidates = materialize(
        count_phrases(sample.rows, sample.n_bytes, sample_scope, sample_min_count)
    )
    candidate_filter = HashFilter.sized_for(docs.sparkSession, candidates.n_rows)
    candidate_filter = candidate_filter.with_keys(candidates.rows, phrase_keys)
    sample.release()
    candidates.release()

    pass_results = _run_counting_passes(
        texts, corpus_metrics.get["n_bytes"], candidate_filter, max_words, min_count
    )
    string_columns = (F.col(name).cast("string") for name in ("lang", "phrase"))
    return reduce(DataFrame.union, pass_results).select(
        *string_columns, "n_words", "count"
    )


def _run_counting_passes(
    texts: DataFrame,
    n_bytes: int,
    candidate_filter: HashFilter,
    max_words: int,
    min_count: int,
) -> Iterator[DataFrame]:
    """The frequent phrases that each pass finds, until the proposal holds them all."""
    broadcast = texts.sparkSession.sparkContext.broadcast
    scopes = [CandidateScope(max_words, broadcast(candidate_filter))]
    while True:
        counts = materialize(count_phrases(texts, n_bytes, scopes[-1], min_count))
        logger.info("pass %d found %d frequent phrases", len(scopes), counts.n_rows)
        frequent = counts.rows.withColumn(
            "n_words", _n_words(F.col("phrase").cast("string"))
        )
        yield frequent
        extensible = frequent.filter(F.col("n_words").between(1, max_words - 1))
        updated_filter = (
            candidate_filter.with_keys(extensible, phrase_keys)
            if counts.n_rows
            else candidate_filter
        )
        if updated_filter == candidate_filter:
            break
        candidate_filter = updated_filter
        scopes.append(
            CandidateScope(
                max_words, broadcast(candidate_filter), earlier=scopes[-1].proposal
            )
        )
        if len(scopes) == 2:
            corpus_subset = materialize(filter_pieces_in_scope(texts, scopes[-1]))
            texts = corpus_subset.rows
            n_bytes = corpus_subset.n_bytes
    for scope in scopes:
        scope.proposal.destroy()


def _n_words(phrase: Column) -> Column:
    return F.regexp_count(phrase, F.lit("[^ ]+"))


def _drop_subsumed_phrases(candidates: DataFrame, percent: int) -> DataFrame:
    """Drop phrases contained in a longer candidate with at least `percent` percent of their count.

    Only candidates one word longer are checked, since longer ones cannot be more frequent.
    """
    signed_length = F.expr("explode(array(n_words - 1, 1 - n_words))").alias("n_kept")
    superphrase_counts = (
        candidates.filter("n_words > 2")
        .select("*", signed_length)
        .groupBy("lang", F.expr("substring_index(phrase, ' ', n_kept)").alias("phrase"))
        .agg(F.max("a").alias("longer"))
    )
    joined = candidates.join(
        superphrase_counts.hint("merge"), ["lang", "phrase"], "left"
    )
    return joined.filter(
        F.isnull("longer") | (100 * F.col("longer") < percent * F.col("a"))
    )


def _find_weakest_splits(candidates: DataFrame, frequent: DataFrame) -> DataFrame:
    """Return the lowest-scoring split of each candidate.

    A single join looks up the counts of both parts and the total word count.
    """
    splits = candidates.selectExpr("*", "explode(sequence(1, n_words - 1)) AS k")
    lookups = materialize(
        splits.selectExpr(
            "lang",
            "phrase",
            "a",
            "k",
            "stack(3, 'l', substring_index(phrase, ' ', k), "
            "'r', substring_index(phrase, ' ', k - n_words), 'n', '') AS (role, part)",
        )
    ).rows
    group_sizes = lookups.groupBy("lang", "part").agg(F.count("*").alias("size"))
    counts = frequent.selectExpr("lang", "phrase AS part", "count").hint("merge")
    part_counts = store_groups(group_sizes.join(counts, ["lang", "part"]))
    count_aggs = (
        F.max(F.when(F.col("role") == role, F.col("count"))).alias(role)
        for role in "lrn"
    )
    joined = skew_join_groups(lookups, part_counts, ["lang", "part"]).repartition(
        "lang", "phrase"
    )
    score = F.expr(
        "(CAST(1000 * a AS decimal(19)) * CAST(n AS decimal(18))) "
        "div (CAST(l AS decimal(18)) * CAST(r AS decimal(18)))"
    )
    return (
        joined.groupBy("lang", "phrase", "a", "k")
        .agg(*count_aggs)
        .groupBy("lang", "phrase", "a")
        .agg(F.min(F.struct(score.alias("score"), "k", "l", "r", "n")).alias("cut"))
        .select("lang", "phrase", "a", "cut.*")
    )
