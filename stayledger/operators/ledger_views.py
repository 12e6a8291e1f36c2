"""The two derived views every report reads: per-booking costs and the resolved booking row."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayledger.functions.money import money_sum
from stayledger.functions.text import is_blank
from stayledger.model import MONEY, MONEY_SUM, Ledger
from stayledger.operators.settings import is_cancelled


def booking_costs(charges: DataFrame, per_kind: tuple[str, ...] = ()) -> DataFrame:
    """Total, paid and unpaid charges per reservation, whatever the kind, sign or booking state,
    and optionally the amount of each kind in ``per_kind`` (as ``kind_<kind>``) in the same pass.

    A partial (map-side) aggregate per reservation_id, so a booking with many charges never
    concentrates rows before the shuffle.
    """
    amount = F.col("amount")
    return charges.groupBy("reservation_id").agg(
        money_sum(amount).alias("cost_total"),
        money_sum(F.when(F.col("is_paid"), amount).otherwise(F.lit(0))).alias("cost_paid"),
        money_sum(F.when(~F.col("is_paid"), amount).otherwise(F.lit(0))).alias("cost_unpaid"),
        *[money_sum(F.when(F.col("kind") == k, amount)).alias(f"kind_{k}") for k in per_kind],
    )


LEDGER_COLUMNS = (
    "id", "confirmation_code", "listing_id", "listing_name", "status", "guest_name", "start_date",
    "end_date", "booked_date", "payout_received", "payout_date", "currency", "notes", "is_cancelled",
    "guests", "earnings_raw", "nights_raw", "earnings_eligible", "earnings", "earnings_awaiting",
    "nights", "cost_total", "cost_paid", "cost_unpaid", "net", "net_after_pending", "per_night",
)


def reservation_ledger(ledger: Ledger, extra: tuple[str, ...] = ("contact", "adults", "children", "infants"),
                       per_kind: tuple[str, ...] = ()) -> DataFrame:
    """One row per reservation whose listing exists, with cancellation, payout and costs resolved.

    ``earnings`` is what reached the bank (0 until the payout is received, 0 when cancelled);
    ``earnings_awaiting`` is what is still owed; ``nights`` is 0 for a cancelled booking. Costs
    are not zeroed for cancelled bookings: the purge removes such charges from the ledger.
    ``extra`` reservation columns are carried after the standard ones for exports and search;
    ``per_kind`` adds each listed charge kind's amount (``kind_<kind>``) from the same aggregate.
    """
    r = ledger.reservations
    listings = ledger.listings.select(F.col("id").alias("_lid"), F.col("name").alias("listing_name"))
    costs = booking_costs(ledger.booking_charges, per_kind)
    j = r.join(listings, r.listing_id == listings._lid, "inner").join(
        costs, r.id == costs.reservation_id, "left"
    )
    cancelled = is_cancelled(F.col("status"))
    zero = F.lit(0).cast(MONEY)
    eligible = F.when(cancelled, zero).otherwise(F.col("earnings")).cast(MONEY)
    received = F.coalesce(F.col("payout_received"), F.lit(False))
    cost = {c: F.coalesce(F.col(c), F.lit(0)).cast(MONEY_SUM) for c in ("cost_total", "cost_paid", "cost_unpaid")}
    banked = F.when(received, eligible).otherwise(zero).cast(MONEY)
    out = j.select(
        "id", "confirmation_code", "listing_id", "listing_name", "status", "guest_name", "start_date",
        "end_date", "booked_date", "payout_received", "payout_date", "currency", "notes",
        cancelled.alias("is_cancelled"),
        (F.col("adults") + F.col("children") + F.col("infants")).alias("guests"),
        F.col("earnings").alias("earnings_raw"),
        F.col("nights").alias("nights_raw"),
        eligible.alias("earnings_eligible"),
        banked.alias("earnings"),
        F.when(received, zero).otherwise(eligible).cast(MONEY).alias("earnings_awaiting"),
        F.when(cancelled, F.lit(0)).otherwise(F.col("nights")).alias("nights"),
        cost["cost_total"].alias("cost_total"),
        cost["cost_paid"].alias("cost_paid"),
        cost["cost_unpaid"].alias("cost_unpaid"),
        (banked - cost["cost_paid"]).cast(MONEY_SUM).alias("net"),
        (eligible - cost["cost_total"]).cast(MONEY_SUM).alias("net_after_pending"),
        F.when(~cancelled & (F.col("nights") > 0), F.col("earnings").cast("double") / F.col("nights").cast("double"))
        .otherwise(F.lit(0.0)).alias("per_night"),
        *[F.col(c) for c in extra],
        *[F.col(f"kind_{k}") for k in per_kind],
    )
    return out


def reservation_states(ledger_rows: DataFrame) -> DataFrame:
    """Payout and payment state per booking (first match wins), and whether it carries a note."""
    c = F.col("is_cancelled")
    payout = F.when(c, "n/a").when(F.col("payout_received"), "in bank").otherwise("awaiting")
    payment = (
        F.when(c, "n/a")
        .when(F.col("cost_total") == 0, "no costs")
        .when(F.col("cost_unpaid") > F.lit(0.0005), "due")
        .otherwise("paid")
    )
    return ledger_rows.select(
        "id", payout.alias("payout_state"), payment.alias("payment_state"), (~is_blank(F.col("notes"))).alias("has_note")
    )
