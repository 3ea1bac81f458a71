"""Filter, rank and triage high-risk transactions in a scored table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txrisk.functions.times import MICROS_PER_SECOND
from txrisk.operators.cleaning import existing_columns
from txrisk.operators.groups import Groups, Running
from txrisk.operators.joins import SaltedJoin
from txrisk.operators.ordering import (
    asc_nulls_last,
    asc_numeric_ids,
    with_global_row_number,
    rank_top_k_per_group,
)
from txrisk.operators.skew import materialize_if_large
from txrisk.schema import (
    ALERT_COLUMNS,
    ALERT_COUNT,
    HIGH_RISK_THRESHOLD,
    RECEIVER,
    RISK_SCORE,
    SENDER,
    BLOCK_TIMESTAMP,
    TX_HASH,
)


def is_high_risk(threshold: float = HIGH_RISK_THRESHOLD) -> Column:
    """Return whether the risk score is at or above the threshold, or null if the score is null."""
    return F.col(RISK_SCORE) >= threshold


def filter_high_risk(
    scored: DataFrame, threshold: float = HIGH_RISK_THRESHOLD
) -> DataFrame:
    """Return the rows with a risk score at or above the threshold."""
    return scored.filter(is_high_risk(threshold))


def flag_risky(scored: DataFrame, threshold: float = HIGH_RISK_THRESHOLD) -> DataFrame:
    """Add the `is_risky` flag, which is false when the score is null."""
    return scored.withColumn(
        "is_risky", F.coalesce(is_high_risk(threshold), F.lit(False))
    )


def rank_top_alerts(
    scored: DataFrame,
    k: int,
    scope: Sequence[str] = (),
    tiebreak: Sequence[Column] = (),
) -> DataFrame:
    """Return the top `k` rows by score per batch with `alert_rank`, breaking ties by hash first."""
    order = [F.desc(RISK_SCORE), *asc_nulls_last(TX_HASH), *tiebreak]
    candidates = scored.filter(F.col(RISK_SCORE).isNotNull())
    return rank_top_k_per_group(candidates, scope, order, k, "alert_rank")


def top_alerts(
    scored: DataFrame,
    k: int = ALERT_COUNT,
    scope: Sequence[str] = (),
    row_ids: Sequence[str] = (),
) -> DataFrame:
    """Build the alert report: rank, tie-breaking `row_ids`, alert columns and `score_method` if present."""
    output_cols = [
        *row_ids,
        *ALERT_COLUMNS,
        *existing_columns(scored, ["score_method"]),
    ]
    tiebreak = [
        *asc_numeric_ids(*row_ids),
        *asc_nulls_last(BLOCK_TIMESTAMP, "value_eth", SENDER),
    ]
    return rank_top_alerts(
        scored.select(*scope, *output_cols), k, scope, tiebreak
    ).select(*scope, "alert_rank", *output_cols)


def triage_alerts(
    scored: DataFrame,
    labels: DataFrame,
    threshold: float = HIGH_RISK_THRESHOLD,
    severe_above: float | None = None,
    critical_above: float | None = None,
) -> DataFrame:
    """Classify each high-risk transaction as High, Severe or Critical, and rank the open alerts.

    By default the two cutoffs split the range from `threshold` to 100 into equal bands. `labels` holds
    the analyst label for each transaction. `queue_rank` ranks the open alerts, most urgent first.
    """
    score = F.col(RISK_SCORE)
    is_open = F.col("is_illicit").isNull()

    def exceeds_cutoff(cutoff: float | None, thirds: int) -> Column:
        return (
            3 * (score - threshold) > thirds * (100 - threshold)
            if cutoff is None
            else score > cutoff
        )

    severity = F.when(exceeds_cutoff(critical_above, 2), "Critical").when(
        exceeds_cutoff(severe_above, 1), "Severe"
    )
    status = (
        F.when(is_open, "open")
        .when(F.col("is_illicit"), "illicit")
        .otherwise("cleared")
    )
    alerts = (
        filter_high_risk(scored, threshold)
        .groupBy(TX_HASH)
        .agg(
            F.min(BLOCK_TIMESTAMP).alias(BLOCK_TIMESTAMP),
            F.max(RISK_SCORE).alias(RISK_SCORE),
        )
    )
    labelled = materialize_if_large(alerts.join(labels, TX_HASH, "left"))
    queue = with_global_row_number(
        labelled.filter(is_open),
        [score.desc(), *asc_nulls_last(BLOCK_TIMESTAMP, TX_HASH)],
    )
    return queue.unionByName(
        labelled.filter(~is_open), allowMissingColumns=True
    ).select(
        *alerts.columns,
        severity.otherwise("High").alias("severity"),
        status.alias("status"),
        (F.col("position") + 1).alias("queue_rank"),
    )


def find_funding_sources(
    scored: DataFrame, threshold: float = HIGH_RISK_THRESHOLD
) -> DataFrame:
    """For each high-risk row, find the latest payment its sender received strictly before it.

    This is an as-of join. Alerts and incoming payments are unioned and ordered by time per wallet,
    then the latest payment is forward-filled. This avoids joining each alert to every earlier payment.
    """
    alerts = filter_high_risk(scored, threshold).select(
        TX_HASH, SENDER, RISK_SCORE, BLOCK_TIMESTAMP
    )
    # Negate the timestamp so the minimum struct is the latest payment; the other fields break ties.
    payment = F.struct(
        (-F.unix_micros(BLOCK_TIMESTAMP)).alias("age"),
        F.col(TX_HASH).alias("funding_hash"),
        F.col(SENDER).alias("funder_hash"),
        F.col("value_eth").alias("funding_eth"),
    )
    payments = scored.filter(
        (F.col("value_eth") > 0)
        & (F.col(SENDER) != F.col(RECEIVER))
        & F.col(BLOCK_TIMESTAMP).isNotNull()
    ).select(F.col(RECEIVER).alias(SENDER), BLOCK_TIMESTAMP, payment.alias("payment"))
    alert_senders = materialize_if_large(alerts.select(SENDER).distinct())
    candidate_payments = SaltedJoin(payments, [SENDER], BLOCK_TIMESTAMP).join(
        payments, alert_senders, "left_semi"
    )

    is_alert = F.col("payment").isNull()
    events = materialize_if_large(
        alerts.unionByName(candidate_payments, allowMissingColumns=True)
    )
    events_by_wallet = Groups.of(
        events, [SENDER], [F.asc_nulls_first(BLOCK_TIMESTAMP), is_alert.desc()]
    )
    events_with_funding = events_by_wallet.with_preceding(
        {"funding": Running.min(F.col("payment"))}
    ).rows()
    return events_with_funding.filter(is_alert).select(
        TX_HASH,
        SENDER,
        RISK_SCORE,
        "funding.funding_hash",
        "funding.funder_hash",
        "funding.funding_eth",
        (
            (F.unix_micros(BLOCK_TIMESTAMP) + F.col("funding.age")) / MICROS_PER_SECOND
        ).alias("seconds_before"),
    )
