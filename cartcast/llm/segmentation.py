"""Word segmentation of concatenated names, such as 'cheappillsonline', using a unigram model.

The model is a table of arbitrary size. The substrings of each distinct name are joined against
it, and the Viterbi algorithm selects the most probable segmentation.
"""

from collections import Counter
from collections.abc import Iterator, Mapping
from math import log

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartcast.operators.frames import splittable_join

MAX_WORD_LETTERS = 20
# Maximum length of a hostname label. Longer runs of letters are split into multiple names.
MAX_NAME_LETTERS = 63
# An out-of-vocabulary word gets the probability of a word seen once, times this factor per letter.
_UNSEEN_LETTER_PROBABILITY = 0.1


def extract_letter_runs(text: Column | str) -> Column:
    """Extract the lowercased runs of letters from ``text``."""
    return F.regexp_extract_all(
        F.lower(text), F.lit(rf"\p{{L}}{{1,{MAX_NAME_LETTERS}}}"), 0
    )


def count_words(df: DataFrame, text: Column | str) -> DataFrame:
    """Build a unigram model over all texts: one row per ``word`` with its count ``n``."""
    words = df.select(F.explode(extract_letter_runs(text)).alias("word"))
    return words.groupBy("word").agg(F.count("*").alias("n"))


def segment_names(names: DataFrame, word_counts: DataFrame) -> DataFrame:
    """Segment each distinct ``name`` (a run of letters) into an array of ``words``.

    If a word has multiple rows in ``word_counts``, their counts are summed.
    """
    names = names.select("name").distinct()
    # Spark would infer this filter for the join branch only, then compute the counts twice.
    word_counts = word_counts.where("word IS NOT NULL")
    substrings = F.expr(
        f"""array_distinct(flatten(transform(sequence(1, length(name)), start -> transform(
            sequence(1, least({MAX_WORD_LETTERS}, length(name) - start + 1)),
            size -> substr(name, start, size)))))"""
    )
    candidates = names.withColumn("word", F.explode(substrings))
    lattices = (
        splittable_join(candidates, word_counts, ["word"], "left")
        .groupBy("name")
        .agg(
            F.collect_list(F.when(F.col("n") > 0, F.struct("word", "n"))).alias("known")
        )
        .withColumn("total", F.coalesce(word_counts.agg(F.sum("n")).scalar(), F.lit(1)))
    )
    return lattices.mapInArrow(_segment_batches, "name STRING, words ARRAY<STRING>")


def viterbi_segment(name: str, counts: Mapping[str, int], total: int) -> list[str]:
    """Return the most probable segmentation of ``name``, breaking ties by longest last word."""

    def cost(word: str) -> float:
        return log(total / counts.get(word, _UNSEEN_LETTER_PROBABILITY ** len(word)))

    best = [(0.0, 0)]
    for end in range(1, len(name) + 1):
        best.append(
            min((best[start][0] + cost(name[start:end]), start) for start in range(end))
        )
    words, end = [], len(name)
    while end:
        words.append(name[best[end][1] : end])
        end = best[end][1]
    return words[::-1]


def _segment_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        segmentations = []
        for row in batch.to_pylist():
            counts = Counter()
            for entry in row["known"]:
                counts[entry["word"]] += entry["n"]
            segmentations.append(viterbi_segment(row["name"], counts, row["total"]))
        words = pa.array(segmentations, pa.list_(pa.string()))
        yield pa.record_batch({"name": batch["name"], "words": words})
