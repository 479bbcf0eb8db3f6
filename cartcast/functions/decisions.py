"""Decision rules that map the six stage probabilities to the stage the shop acts on."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from cartcast.names import CART_STAGES, STAGES

# A stage is predicted when its probability is strictly greater than this threshold.
THRESHOLD = 0.5
NO_STAGE = "n/a"


def exceeds_threshold(probability: str, threshold: float = THRESHOLD) -> Column:
    """Check whether a probability exceeds the threshold. False for null and NaN."""
    return F.expr(
        f"({probability} > {threshold}D AND NOT isnan({probability})) IS TRUE"
    )


def four_decimals(value: str) -> Column:
    """Round to four decimal places, rounding exact ties to even.

    ``bround`` uses the shortest decimal representation, so it treats 0.12345 as a tie even though
    the double is slightly larger. Instead, split the value into high and low parts that multiply
    by 10000 exactly, and use the sign of the rounding error to break apparent ties.
    """
    scaled = f"({value} * 1e4)"
    high_part = f"double(float({value}))"
    rounding_error = f"({high_part} * 1e4 - {scaled} + ({value} - {high_part}) * 1e4)"
    tie_breaker = f"if(abs({scaled} % 1) = 0.5, sign({rounding_error}) / 4, 0)"
    return F.expr(
        f"if(abs({value}) < 1e11, rint({scaled} + {tie_breaker}) / 1e4, {value})"
    )


def top_probability(threshold: float = THRESHOLD) -> Column:
    """Return the highest stage probability if it exceeds the threshold, otherwise null."""
    max_probability = F.greatest(*(F.expr(f"nanvl({stage}, NULL)") for stage in STAGES))
    return F.when(max_probability > threshold, max_probability)


def get_stage_for_probability(probability: str) -> Column:
    """Return the first stage whose column equals this probability, or 'n/a' if none does."""
    when_clauses = " ".join(f"WHEN {stage} THEN '{stage}'" for stage in STAGES)
    return F.expr(f"CASE {probability} {when_clauses} ELSE '{NO_STAGE}' END")


def decide_stage(top_stage: str) -> Column:
    """Return the stage to act on, or 'n/a'. The shop only acts on add-to-cart and later stages."""
    return F.when(F.col(top_stage).isin(*CART_STAGES), F.col(top_stage)).otherwise(
        NO_STAGE
    )


def select_message(decided_stage: str) -> Column:
    """Return the message type for a decision: 'cart' or 'general'."""
    return F.when(F.col(decided_stage).isin(*CART_STAGES), "cart").otherwise("general")
