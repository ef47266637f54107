"""Column expressions for converting win probabilities to picks and evaluating them."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

# Probabilities are clipped to [epsilon, 1 - epsilon] so that the log loss is always finite.
PROBABILITY_EPSILON = 1e-15

# Log loss of always predicting 0.5, rounded to the three decimals used for reported improvements.
COIN_FLIP_LOSS = 0.693


def pick_favourite(
    prob: str, lower: str = "lower_id", higher: str = "higher_id"
) -> Column:
    """Return `lower` if its win probability is above 0.5, `higher` if below, otherwise null."""
    return expr(
        f"CASE WHEN {prob} > 0.5 THEN {lower} WHEN {prob} < 0.5 THEN {higher} END"
    )


def lower_has_better_record(
    lower: str = "win_pct_lower", higher: str = "win_pct_higher"
) -> Column:
    """Return the baseline pick: 1 if the lower-ID team has the better win rate, otherwise 0.

    Ties return 0. The result is null if either win rate is null.
    """
    return expr(f"CAST({lower} > {higher} AS INT)")


def log_loss(label: str, prob: str) -> Column:
    """Compute the per-row log loss for a binary label, or null if the probability is null."""
    clipped = (
        f"least(greatest({prob}, {PROBABILITY_EPSILON}D), 1 - {PROBABILITY_EPSILON}D)"
    )
    return expr(
        f"IF({prob} IS NULL, NULL, -ln(IF({label} = 1, {clipped}, 1 - {clipped})))"
    )


def improvement_over_coin_flip(loss: str) -> Column:
    """Compute the percentage reduction in log loss relative to a coin flip."""
    return expr(f"({COIN_FLIP_LOSS}D - {loss}) / {COIN_FLIP_LOSS}D * 100")
