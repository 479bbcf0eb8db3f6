"""Classify URLs as allowed or blocked using rules, with a naive Bayes fallback.

Hosts and paths are segmented into words (``segmentation``), so 'bestcasinobonus' matches 'casino'
but 'roads' does not match 'ads'. Multinomial naive Bayes then scores these words. The model is
trained on the input URLs: those containing a suspect word are labeled positive, which lets it learn
other words used by such sites. Counts are stored in DataFrames, so the vocabulary is not truncated.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartcast.llm import urls
from cartcast.llm.rows import unwrap_rows, wrap_rows
from cartcast.llm.segmentation import extract_letter_runs, segment_names
from cartcast.operators.frames import literal_frame, splittable_join
from cartcast.runtime import materialize

ALLOW, BLOCK = "allow", "block"
# Words that indicate advertising, adult, gambling, drug-selling, piracy and spam sites.
SUSPECT_WORDS = tuple(
    """ads adserver adult bet bets betting casino escort jackpot malware payday phishing pills poker
    porn roulette slots spam viagra warez xxx""".split()
)
# Pseudocount for each suspect word, so segmentation finds it even if it is not in the corpus.
_SUSPECT_WORD_COUNT = 10
_ADDRESS_KEYS = ["host", "path"]


class UrlRule(NamedTuple):
    """An allow or block rule for a host and its subdomains, matching ``path`` as a prefix."""

    verdict: str
    host: str
    path: str


def classify_urls(
    pages_df: DataFrame,
    rules: Sequence[UrlRule],
    word_counts_df: DataFrame,
    suspect_words: Sequence[str] = SUSPECT_WORDS,
) -> DataFrame:
    """Classify each row's ``url``, using ``word_counts_df`` (word, n) for word segmentation.

    Adds these columns, replacing any existing columns with the same names:
        host, path: both empty if the URL is null or has no '://'.
        rule: host and path of the longest matching rule, or null. Ties resolve to 'block'.
        verdict: the matching rule's verdict. With no match, 'block' if ``block_probability`` > 0.5.
        words: the host's words followed by the path's words, regardless of path length.
        block_probability: the naive Bayes posterior, or the class prior if the URL has no words.

    Duplicate rows are preserved, but each distinct (host, path) counts only once in training.
    """
    parsed_df = wrap_rows(pages_df, host=urls.host("url"), path=urls.path("url"))
    seed_counts = [(word, _SUSPECT_WORD_COUNT) for word in suspect_words]
    lexicon_df = word_counts_df.select("word", "n").union(
        literal_frame(
            pages_df.sparkSession, seed_counts, {"word": "STRING", "n": "BIGINT"}
        )
    )
    is_suspect = F.arrays_overlap(
        "words", F.lit(list(suspect_words)).cast("array<string>")
    )
    addresses_df = _add_url_words(
        parsed_df.select(*_ADDRESS_KEYS).distinct(), lexicon_df
    )
    scored_df = fit_predict_naive_bayes(
        materialize(addresses_df.withColumn("label", is_suspect)), _ADDRESS_KEYS
    )

    matched_rule = _match_longest_rule(rules)
    model_verdict = F.when(F.col("probability") > 0.5, BLOCK).otherwise(ALLOW)
    output_columns = {
        "host": F.col("host"),
        "path": F.col("path"),
        "rule": matched_rule["name"],
        "verdict": F.coalesce(matched_rule["verdict"], model_verdict),
        "words": F.col("words"),
        "block_probability": F.col("probability"),
    }
    return unwrap_rows(
        splittable_join(parsed_df, scored_df, _ADDRESS_KEYS), **output_columns
    )


def fit_predict_naive_bayes(examples_df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Fit on ``examples_df`` (key, words, label) and predict each row's ``probability`` of true.

    Word and class counts use Laplace (add-one) smoothing. Null labels are ignored in training.
    """
    occurrences_df = examples_df.select(*key, "label", F.explode("words").alias("word"))
    label_aggs = F.count_if("label").alias("yes"), F.count_if(~F.col("label")).alias(
        "no"
    )
    counts_df = materialize(
        occurrences_df.groupBy("word").agg(*label_aggs).where("yes + no > 0")
    )
    vocab_size, num_pos_words, num_neg_words = counts_df.agg(
        F.count("*"), F.sum("yes"), F.sum("no")
    ).first()
    num_pos_examples, num_neg_examples = examples_df.agg(*label_aggs).first()

    normalizer = (
        (num_neg_words + vocab_size) / (num_pos_words + vocab_size)
        if vocab_size
        else 1.0
    )
    # Cast to decimal so the sum does not depend on row order.
    log_likelihood_ratio = F.log(
        normalizer * (F.col("yes") + 1) / (F.col("no") + 1)
    ).cast("decimal(18, 12)")
    evidence_df = (
        splittable_join(
            occurrences_df,
            counts_df.select("word", log_likelihood_ratio.alias("weight")),
            ["word"],
        )
        .groupBy(*key)
        .agg(F.sum("weight").cast("double").alias("evidence"))
    )
    neg_odds = (
        (num_neg_examples + 1)
        / (num_pos_examples + 1)
        * F.exp(-F.coalesce("evidence", F.lit(0.0)))
    )
    scored_df = examples_df.join(evidence_df, list(key), "left")
    return scored_df.select(*key, "words", (1 / (1 + neg_odds)).alias("probability"))


def _add_url_words(addresses_df: DataFrame, lexicon_df: DataFrame) -> DataFrame:
    letter_runs = extract_letter_runs(F.concat_ws("/", *_ADDRESS_KEYS))
    names_df = addresses_df.select(
        *_ADDRESS_KEYS, F.posexplode_outer(letter_runs).alias("place", "name")
    )
    segmented_df = segment_names(names_df.dropna(), lexicon_df)
    ordered_words = F.sort_array(F.collect_list(F.struct("place", "words")))["words"]
    return (
        splittable_join(names_df, segmented_df, ["name"], "left")
        .groupBy(*_ADDRESS_KEYS)
        .agg(F.flatten(F.array_compact(ordered_words)).alias("words"))
    )


def _match_longest_rule(rules: Sequence[UrlRule]) -> Column:
    def match_rule(rule: UrlRule) -> Column:
        host_matches = F.concat(F.lit("."), "host").endswith(f".{rule.host}")
        name = F.lit(rule.host + rule.path)
        verdict = F.lit(rule.verdict)
        rule_struct = F.struct(name.alias("name"), verdict.alias("verdict"))
        return F.when(host_matches & F.col("path").startswith(rule.path), rule_struct)

    rules_by_priority = sorted(
        rules, key=lambda r: (-len(r.host + r.path), r.verdict != BLOCK)
    )
    null_rule = F.lit(None).cast("STRUCT<name: STRING, verdict: STRING>")
    return F.coalesce(*map(match_rule, rules_by_priority), null_rule)
