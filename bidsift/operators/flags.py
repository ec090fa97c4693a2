"""Red flags and the risk score. They are statistical indicators for review, not accusations."""

from __future__ import annotations

from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import asc_nulls_last, col, desc, ifnull, lit, when

from bidsift.operators.bloom import BloomFilter
from bidsift.operators.ranking import first_per_group
from bidsift.operators.skew import salted_join

# A bid window under this many days is short, and a tender fee above this amount is high.
SHORT_WINDOW_DAYS = 7
HIGH_FEE_RUPEES = 10_000
# A bidder's deposit (EMD) is low if it is under this share of a contract above this value.
LOW_EMD_SHARE = Decimal("0.005")
LOW_EMD_CONTRACT_RUPEES = 1_000_000


@dataclass(frozen=True)
class Flag:
    """A red flag that counts towards the risk score."""

    column: str
    label: str
    weight: int
    needs_notice: bool

    @property
    def name(self) -> str:
        return self.column.removeprefix("f_")


SCORED_FLAGS = (
    Flag("f_single_bid", "Single bid", weight=3, needs_notice=False),
    Flag("f_zero_bid", "Zero bids", weight=2, needs_notice=False),
    Flag("f_short_window", "Short window", weight=2, needs_notice=True),
    Flag("f_low_emd", "Low EMD", weight=2, needs_notice=True),
    Flag("f_high_fee", "High fee", weight=1, needs_notice=True),
    Flag("f_corrigendum", "Corrigendum", weight=1, needs_notice=True),
)
FLAG_COLUMNS = (
    "f_single_bid",
    "f_zero_bid",
    "f_value_suspect",
    "f_short_window",
    "f_low_emd",
    "f_high_fee",
    "f_corrigendum",
)
NOTICE_TERM_COLUMNS = (
    "bid_window_days",
    "emd_inr",
    "tender_fee_inr",
    "has_corrigendum",
)
FLAG_TABLE_COLUMNS = (
    "internal_id",
    "tender_id",
    "org_id",
    "vendor_id",
    *FLAG_COLUMNS,
    "risk_score",
)


def has_tender_id() -> Column:
    """Check that the ``tender_id`` join key is non-empty. Ids are not normalised, so "NA" and a space both count."""
    return col("tender_id") != ""


def collapse_notices(notices: DataFrame) -> DataFrame:
    """Deduplicate notices by tender id to prevent fan-out when joining to awards.

    Prefers notices with a detail page, then the earliest published, then the smallest id.
    """
    order = [desc("has_detail"), asc_nulls_last("epublished_at"), "internal_id"]
    deduped_notices = first_per_group(
        notices.where(has_tender_id()), ["tender_id"], order
    )
    return deduped_notices.select("tender_id", "internal_id", *NOTICE_TERM_COLUMNS)


def with_flags(
    awards: DataFrame, deduped_notices: DataFrame, hot_tenders: DataFrame | None = None
) -> DataFrame:
    """Add ``FLAG_COLUMNS`` and ``risk_score`` to awards, using each award's notice where there is one."""
    return with_score(with_notice_terms(awards, deduped_notices, hot_tenders))


def with_notice_terms(
    rows: DataFrame, deduped_notices: DataFrame, hot_tenders: DataFrame | None = None
) -> DataFrame:
    """Left join ``NOTICE_TERM_COLUMNS`` on tender id. The join is salted because many awards share placeholder ids."""
    terms = deduped_notices.drop("internal_id")
    return salted_join(
        rows, terms, "tender_id", row_id="internal_id", how="left", hot=hot_tenders
    )


def with_notice_terms_bloom_filtered(
    bucketed_awards: DataFrame,
    deduped_notices: DataFrame,
    bloom_filter: BloomFilter,
    hot_tenders: DataFrame | None = None,
) -> DataFrame:
    """Add notice terms like ``with_notice_terms``, for awards that are bucketed by id and mostly have no notice.

    Only the ids of awards that pass the Bloom filter are shuffled. Matched terms are joined back on the bucket key.
    """
    candidates = bloom_filter.sift(
        bucketed_awards.where(has_tender_id()).select("internal_id", "tender_id")
    )
    terms = deduped_notices.drop("internal_id")
    matches = salted_join(
        candidates, terms, "tender_id", row_id="internal_id", hot=hot_tenders
    )
    return bucketed_awards.join(matches.drop("tender_id"), "internal_id", "left")


def with_score(awards_with_terms: DataFrame) -> DataFrame:
    """Add the flags (null where undetermined) and ``risk_score``, the sum of the weights of the true flags."""
    score = sum(
        when(col(flag.column), flag.weight).otherwise(0) for flag in SCORED_FLAGS
    )
    return awards_with_terms.withColumns(_flag_rules()).withColumn("risk_score", score)


def _flag_rules() -> dict[str, Column]:
    bids = col("bids_received")
    value = col("contract_value_inr")
    deposit = col("emd_inr")
    is_low_deposit = (value > LOW_EMD_CONTRACT_RUPEES) & (
        deposit < value * LOW_EMD_SHARE
    )
    return {
        "f_single_bid": bids == 1,
        "f_zero_bid": bids == 0,
        "f_value_suspect": col("value_is_suspect"),
        "f_short_window": ifnull(
            col("bid_window_days") < SHORT_WINDOW_DAYS, lit(False)
        ),
        "f_low_emd": deposit.isNotNull() & is_low_deposit,
        "f_high_fee": col("tender_fee_inr") > HIGH_FEE_RUPEES,
        "f_corrigendum": ifnull("has_corrigendum", lit(False)),
    }
