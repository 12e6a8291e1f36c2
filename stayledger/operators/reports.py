"""Profit reports: headline summary, period series, per-listing figures, cost and charge views,
receivables and payables.

Every report is a grouped aggregate over the resolved booking rows and the expenses, so Spark
runs partial aggregates before any shuffle and only small, already-aggregated rows move.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stayledger.functions.labels import GRAIN_FORMATS, period_key
from stayledger.functions.money import money_sum, ratio, round_half_up
from stayledger.model import KIND_KEYS, KIND_LABELS, MONEY_SUM, Ledger, Scope
from stayledger.operators.ledger_views import booking_costs, reservation_ledger
from stayledger.operators.ordering import with_position
from stayledger.operators.scope import scope_expenses, scope_reservations
from stayledger.session import materialize

PERIOD_COLUMNS = (
    "earnings", "awaiting", "booking_costs", "expenses", "booking_pending", "expenses_pending",
    "nights", "bookings", "costs", "pending", "net",
)


def kind_label(kind: Column) -> Column:
    """A charge kind's display label, or its raw key when the kind is unknown."""
    return F.coalesce(F.try_element_at(F.create_map(*[F.lit(x) for k in KIND_KEYS for x in (k, KIND_LABELS[k])]), kind), kind)


def _zero(c: str) -> Column:
    return F.coalesce(F.col(c), F.lit(0)).cast(MONEY_SUM)


def _plus(*names: str) -> Column:
    total = F.col(names[0])
    for n in names[1:]:
        total = total + F.col(n)
    return total.cast(MONEY_SUM)


def expense_label(category: Column, detail: Column) -> Column:
    """'Other — <detail>' for an Other expense with a detail, else the category."""
    return F.when(
        (category == "Other") & (F.coalesce(detail, F.lit("")) != ""), F.concat(F.lit("Other — "), detail)
    ).otherwise(category)


def _booking_measures() -> list[Column]:
    c = F.col("is_cancelled")
    return [
        F.count(F.when(~c, 1)).cast("bigint").alias("bookings"),
        F.count(F.when(c, 1)).cast("bigint").alias("cancelled"),
        F.coalesce(F.sum("nights"), F.lit(0)).cast("bigint").alias("nights"),
        money_sum(F.col("earnings")).alias("earnings"),
        money_sum(F.col("earnings_awaiting")).alias("awaiting"),
        money_sum(F.col("earnings_eligible")).alias("earnings_eligible"),
        F.count(F.when(~c & ~F.col("payout_received"), 1)).cast("bigint").alias("awaiting_count"),
        money_sum(F.col("cost_paid")).alias("booking_costs"),
        money_sum(F.col("cost_unpaid")).alias("unpaid_booking"),
        money_sum(F.col("cost_total")).alias("booking_committed"),
    ]


def _expense_measures() -> list[Column]:
    a, paid = F.col("amount"), F.col("is_paid")
    return [
        money_sum(F.when(paid, a)).alias("expenses"),
        money_sum(F.when(~paid, a)).alias("unpaid_expenses"),
        money_sum(a).alias("expenses_committed"),
        F.count(F.lit(1)).cast("bigint").alias("expense_count"),
    ]


def _derived_summary(df: DataFrame) -> DataFrame:
    deducted = _plus("booking_costs", "expenses")
    pending = _plus("unpaid_booking", "unpaid_expenses")
    net = (F.col("earnings") - deducted).cast(MONEY_SUM)
    return df.select(
        "bookings", "cancelled", "nights", "earnings", "awaiting", "earnings_eligible", "awaiting_count",
        "booking_costs", "unpaid_booking", "booking_committed", "expenses", "unpaid_expenses",
        "expenses_committed", "expense_count",
        deducted.alias("deducted"),
        pending.alias("pending"),
        _plus("booking_committed", "expenses_committed").alias("committed"),
        net.alias("net"),
        (F.col("earnings_eligible") - deducted - pending).cast(MONEY_SUM).alias("net_after_pending"),
        ratio(net, F.col("earnings")).alias("margin"),
        ratio(F.col("earnings_eligible"), F.col("nights")).alias("per_night"),
        ratio(net, F.col("nights")).alias("net_per_night"),
        ratio(F.col("earnings_eligible"), F.col("bookings")).alias("avg_booking"),
    )


def summary(ledger: Ledger, scope: Scope = Scope(), rows: DataFrame | None = None) -> DataFrame:
    """One row of the 23 headline measures; zeros on empty input.

    Bookings come from the resolved rows in scope, expenses from the scoped expenses; the
    two one-row aggregates are joined side by side.
    """
    rows = scope_reservations(rows if rows is not None else reservation_ledger(ledger), scope)
    b = rows.agg(*_booking_measures())
    e = scope_expenses(ledger.expenses, scope).agg(*_expense_measures())
    return _derived_summary(b.crossJoin(e))


def _finish_period(df: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    z = _zero
    costs = (z("booking_costs") + z("expenses")).cast(MONEY_SUM)
    return df.select(
        *keys,
        z("earnings").alias("earnings"),
        z("awaiting").alias("awaiting"),
        z("booking_costs").alias("booking_costs"),
        z("expenses").alias("expenses"),
        z("booking_pending").alias("booking_pending"),
        z("expenses_pending").alias("expenses_pending"),
        F.coalesce(F.col("nights"), F.lit(0)).cast("bigint").alias("nights"),
        F.coalesce(F.col("bookings"), F.lit(0)).cast("bigint").alias("bookings"),
        costs.alias("costs"),
        (z("booking_pending") + z("expenses_pending")).cast(MONEY_SUM).alias("pending"),
        (z("earnings") - costs).cast(MONEY_SUM).alias("net"),
    )


def _period_parts(ledger: Ledger, scope: Scope, grain: str, by_listing: bool, rows: DataFrame | None = None, dated: bool = True):
    """Per-period booking and expense aggregates (optionally per listing), before merging; unless
    ``dated``, bookings without a basis date count under the period NULL."""
    rows = scope_reservations(rows if rows is not None else reservation_ledger(ledger), scope)
    key = period_key(F.col(scope.basis), grain).alias("period")
    gb = [F.col("listing_id"), key] if by_listing else [key]
    b = (rows.filter(F.col(scope.basis).isNotNull()) if dated else rows).groupBy(*gb).agg(
        money_sum(F.col("earnings")).alias("earnings"),
        money_sum(F.col("earnings_awaiting")).alias("awaiting"),
        money_sum(F.col("cost_paid")).alias("booking_costs"),
        money_sum(F.col("cost_unpaid")).alias("booking_pending"),
        F.coalesce(F.sum("nights"), F.lit(0)).cast("bigint").alias("nights"),
        F.count(F.when(~F.col("is_cancelled"), 1)).cast("bigint").alias("bookings"),
    )
    exps = scope_expenses(ledger.expenses, scope)
    ekey = period_key(F.col("expense_date"), grain).alias("period")
    paid = F.col("is_paid")
    emeasures = [
        money_sum(F.when(paid, F.col("amount"))).alias("expenses"),
        money_sum(F.when(~paid, F.col("amount"))).alias("expenses_pending"),
    ]
    if not by_listing:
        return b, exps.groupBy(ekey).agg(*emeasures)
    # Own expenses per listing, and shared (NULL listing) ones once per period, to be
    # replicated onto every listing after aggregation rather than before it.
    own = exps.filter(F.col("listing_id").isNotNull()).groupBy("listing_id", ekey).agg(*emeasures)
    shared = exps.filter(F.col("listing_id").isNull()).groupBy(ekey).agg(*emeasures)
    return b, own, shared


def period_report(ledger: Ledger, grain: str = "month", scope: Scope = Scope(), fill: bool | None = None,
                  rows: DataFrame | None = None) -> DataFrame:
    """Profit and loss per period ('month' or 'year'), ascending.

    A booking and its charges belong wholly to the period of its basis date; expenses go by
    expense_date. Monthly output is gap-filled with zero rows from the month of the scope's
    start (or the first month with data) to the month of its end (or the last month with data).
    """
    fill = (grain == "month") if fill is None else fill
    b, e = _period_parts(ledger, scope, grain, False, rows)
    merged = _finish_period(b.join(e, "period", "full"), ("period",))
    if not fill:
        return merged.orderBy("period")
    # One row per period: materialised once, so the calendar bounds and the figures come from
    # the same small result instead of scanning the ledger twice.
    return _without_gaps(materialize(merged), grain, scope)


def _without_gaps(merged: DataFrame, grain: str, scope: Scope) -> DataFrame:
    """The figures of ``merged`` for every period from the scope's start (or the first one) to its end (or the last)."""
    fmt = GRAIN_FORMATS[grain]
    lo = F.lit(scope.date_from).cast("date") if scope.date_from else F.to_date(F.min("period"), fmt)
    hi = F.lit(scope.date_to).cast("date") if scope.date_to else F.to_date(F.max("period"), fmt)
    step = "interval 1 month" if grain == "month" else "interval 1 year"
    bounds = merged.agg(F.trunc(lo, grain).alias("lo"), F.trunc(hi, grain).alias("hi"))
    calendar = bounds.filter(F.col("lo").isNotNull() & F.col("hi").isNotNull() & (F.col("lo") <= F.col("hi"))).select(
        F.explode(F.sequence("lo", "hi", F.expr(step))).alias("d")
    ).select(F.date_format("d", fmt).alias("period"))
    filled = calendar.join(merged, "period", "left")
    return _finish_period(filled, ("period",)).orderBy("period")


def monthly_by_listing(ledger: Ledger, scope: Scope = Scope()) -> DataFrame:
    """The monthly report for every listing at once; each bears its own and every shared expense.

    Shared expenses are aggregated per month once and joined onto each listing's calendar,
    never copied row by row onto every listing before aggregation. Each listing's calendar
    runs from its own first to last month with data.
    """
    scope = Scope(scope.date_from, scope.date_to, None, scope.basis, scope.text)
    b, own, shared = _period_parts(ledger, scope, "month", True)
    # Small per (listing, month) aggregates, each used for the calendar spans and the figures:
    # materialised once rather than recomputed from the ledger for every use.
    b, own, shared = (materialize(x) for x in (b, own, shared))
    listings = ledger.listings.select(F.col("id").alias("listing_id"))
    own_span = (
        b.select("listing_id", "period").unionByName(own.select("listing_id", "period"))
        .groupBy("listing_id").agg(F.min("period").alias("own_lo"), F.max("period").alias("own_hi"))
    )
    shared_span = shared.agg(F.min("period").alias("s_lo"), F.max("period").alias("s_hi"))
    span = (
        listings.join(own_span, "listing_id", "left")
        .crossJoin(shared_span)
        .select(
            "listing_id",
            F.to_date(F.least("own_lo", "s_lo"), "yyyy-MM").alias("lo"),
            F.to_date(F.greatest("own_hi", "s_hi"), "yyyy-MM").alias("hi"),
        )
        .filter(F.col("lo").isNotNull())
    )
    calendar = span.select(
        "listing_id", F.explode(F.sequence("lo", "hi", F.expr("interval 1 month"))).alias("d")
    ).select("listing_id", F.date_format("d", "yyyy-MM").alias("period"))
    ex = (
        calendar.join(own, ["listing_id", "period"], "left")
        .join(
            shared.select(
                "period", F.col("expenses").alias("s_exp"), F.col("expenses_pending").alias("s_pend")
            ),
            "period",
            "left",
        )
        .select(
            "listing_id", "period",
            (F.coalesce("expenses", F.lit(0)) + F.coalesce("s_exp", F.lit(0))).alias("expenses"),
            (F.coalesce("expenses_pending", F.lit(0)) + F.coalesce("s_pend", F.lit(0))).alias("expenses_pending"),
        )
    )
    merged = ex.join(b, ["listing_id", "period"], "left")
    return _finish_period(merged, ("listing_id", "period")).orderBy("listing_id", "period")


def by_listing(ledger: Ledger, scope: Scope = Scope()) -> DataFrame:
    """Headline measures per listing; every shared expense counts in full against each listing.

    Kept when it has bookings, non-zero earnings or non-zero deducted costs.
    """
    scope = Scope(scope.date_from, scope.date_to, None, scope.basis, scope.text)
    rows = scope_reservations(reservation_ledger(ledger), scope)
    b = rows.groupBy("listing_id").agg(*_booking_measures())
    exps = scope_expenses(ledger.expenses, scope)
    paid = F.col("is_paid")
    em = [money_sum(F.when(paid, F.col("amount"))).alias("e_paid"), money_sum(F.when(~paid, F.col("amount"))).alias("e_unpaid")]
    own = exps.filter(F.col("listing_id").isNotNull()).groupBy("listing_id").agg(*em)
    shared = exps.filter(F.col("listing_id").isNull()).agg(
        *[c.alias("s_" + n) for c, n in zip(
            [money_sum(F.when(paid, F.col("amount"))), money_sum(F.when(~paid, F.col("amount")))], ["paid", "unpaid"]
        )]
    )
    l = ledger.listings.select(F.col("id").alias("listing_id"), "name")
    j = l.join(b, "listing_id", "left").join(own, "listing_id", "left").crossJoin(shared)
    z = _zero
    deducted = (z("booking_costs") + z("e_paid") + z("s_paid")).cast(MONEY_SUM)
    pending = (z("unpaid_booking") + z("e_unpaid") + z("s_unpaid")).cast(MONEY_SUM)
    net = (z("earnings") - deducted).cast(MONEY_SUM)
    out = j.select(
        "listing_id", "name",
        F.coalesce("bookings", F.lit(0)).cast("bigint").alias("bookings"),
        F.coalesce("cancelled", F.lit(0)).cast("bigint").alias("cancelled"),
        F.coalesce("nights", F.lit(0)).cast("bigint").alias("nights"),
        z("earnings").alias("earnings"),
        z("awaiting").alias("awaiting"),
        deducted.alias("deducted"),
        pending.alias("pending"),
        net.alias("net"),
        ratio(net, z("earnings")).alias("margin"),
    )
    return out.filter((F.col("bookings") > 0) | (F.col("earnings") != 0) | (F.col("deducted") != 0))


def period_comparison(ledger: Ledger, scope: Scope) -> DataFrame:
    """Net of the scope's window against the window of equal length that ends the day before.

    Both windows are measured in one pass over each table: rows are tagged 'now' or 'before'
    and aggregated conditionally.
    """
    if scope.date_from is None or scope.date_to is None or scope.date_from > scope.date_to:
        raise ValueError("period comparison needs both bounds, in order")
    days = (scope.date_to - scope.date_from).days + 1
    prev_to = scope.date_from - dt.timedelta(days=1)
    prev_from = prev_to - dt.timedelta(days=days - 1)
    wide = Scope(prev_from, scope.date_to, scope.listing_id, scope.basis)
    rows = scope_reservations(reservation_ledger(ledger), wide)
    exps = scope_expenses(ledger.expenses, wide)
    now_r = F.col(scope.basis) >= F.lit(scope.date_from)
    now_e = F.col("expense_date") >= F.lit(scope.date_from)
    b = rows.agg(
        money_sum(F.when(now_r, F.col("earnings") - F.col("cost_paid"))).alias("b_now"),
        money_sum(F.when(~now_r, F.col("earnings") - F.col("cost_paid"))).alias("b_before"),
    )
    e = exps.agg(
        money_sum(F.when(now_e & F.col("is_paid"), F.col("amount"))).alias("e_now"),
        money_sum(F.when(~now_e & F.col("is_paid"), F.col("amount"))).alias("e_before"),
    )
    net_now = (F.col("b_now") - F.col("e_now")).cast(MONEY_SUM)
    net_before = (F.col("b_before") - F.col("e_before")).cast(MONEY_SUM)
    change = F.when(net_before != 0, (net_now - net_before).cast("double") / F.abs(net_before).cast("double") * 100)
    return b.crossJoin(e).select(
        F.lit(scope.date_from).alias("from_date"),
        F.lit(scope.date_to).alias("to_date"),
        F.lit(prev_from).alias("prev_from"),
        F.lit(prev_to).alias("prev_to"),
        net_now.alias("net_now"),
        net_before.alias("net_before"),
        change.alias("change_pct"),
    ).select("*", F.when(F.col("change_pct") >= 0, "up").when(F.col("change_pct") < 0, "down").alias("direction"))


def report_totals(ledger: Ledger, scope: Scope = Scope()) -> DataFrame:
    """The monthly report plus a 'Total' row with the money of the headline summary.

    The total also holds bookings without a basis date. It is added up from the months' figures
    and theirs, so bookings and charges are joined once. Margin is net / earnings on every row,
    the Total's recomputed from its own totals.
    """
    b, e = _period_parts(ledger, scope, "month", False, dated=False)
    figures = materialize(_finish_period(b.join(e, "period", "full"), ("period",)))
    months = _without_gaps(figures.filter(F.col("period").isNotNull()), "month", scope)
    total = figures.agg(*[F.sum(c).alias(c) for c in PERIOD_COLUMNS]).withColumn("period", F.lit("Total"))
    both = months.unionByName(_finish_period(total, ("period",)))
    return both.select("*", ratio(F.col("net"), F.col("earnings")).alias("margin"))


def dashboard(ledger: Ledger, scope: Scope = Scope()) -> DataFrame:
    """The monthly, yearly, listing, cost and charge reports of one scope in one table.

    Each ``section`` numbers its lines by ``position`` in its report's own order. All sections but
    the listings end with a total taken from the headline summary (for charges, from their totals),
    also when they hold no other line. Figures that a section lacks are NULL.
    """
    rows = reservation_ledger(ledger)
    totals = materialize(summary(ledger, scope, rows=rows))
    results = ["bookings", "nights", "earnings", "net", ratio(F.col("net"), F.col("earnings")).alias("margin")]
    spent, deducted = F.col("costs").alias("paid"), F.col("deducted").alias("paid")
    recorded, unpaid = F.col("amount").alias("recorded"), F.col("unpaid").alias("pending")
    unranked = F.lit(0).cast("bigint")
    kind_order = F.array_position(F.array(*map(F.lit, KIND_KEYS)), F.col("kind")).cast("bigint")

    def lines(df: DataFrame, section: str, label: Column, *figures: Column | str, rank: Column = unranked, last: bool = False) -> DataFrame:
        return df.select(F.lit(section).alias("section"), F.lit(last).alias("_last"), rank.alias("_rank"), label.alias("label"), *figures)

    months, years = (period_report(ledger, grain, scope, rows=rows) for grain in ("month", "year"))
    parts = [
        lines(months, "monthly", F.col("period"), *results, spent, "pending"),
        lines(totals, "monthly", F.lit("Total"), *results, deducted, "pending", last=True),
        lines(years, "yearly", F.col("period"), *results, spent, "pending"),
        lines(totals, "yearly", F.lit("All"), *results, deducted, "pending", last=True),
        lines(cost_breakdown(ledger, scope), "costs", F.col("label"), "entries", recorded, "paid", unpaid, rank=F.col("rank").cast("bigint")),
        lines(totals, "costs", F.lit("Total"), F.col("committed").alias("recorded"), deducted, "pending", last=True),
        lines(charge_summary(ledger, scope), "charges", F.col("label"), "entries", recorded, "paid", unpaid, rank=kind_order),
        lines(charge_totals(ledger, scope), "charges", F.lit("Total"), "entries", recorded, "paid", unpaid, last=True),
    ]
    def union(a: DataFrame, b: DataFrame) -> DataFrame:
        return a.unionByName(b, allowMissingColumns=True)

    in_order = Window.partitionBy("section").orderBy("_last", "_rank", "label")
    numbered = reduce(union, parts).withColumn("position", F.row_number().over(in_order).cast("bigint"))
    # Listings are as many as the ledger has, so they aren't numbered in one task.
    listings = lines(by_listing(ledger, scope), "listings", F.col("name"), "listing_id", *results, deducted, "pending")
    return union(numbered, with_position(listings, [F.col("label"), F.col("listing_id")])).select(
        "section", "position", "label", "bookings", "nights", "earnings", "net", "margin", "entries", "recorded", "paid", "pending",
    )


def cost_breakdown(ledger: Ledger, scope: Scope = Scope()) -> DataFrame:
    """Recorded, paid and unpaid cost per charge kind ('Per booking') and per expense category
    ('Anytime', Other split by detail), lines above 0 only, largest first."""
    ids = scope_reservations(ledger.reservations, scope).select(F.col("id").alias("reservation_id"))
    charges = ledger.booking_charges.join(ids, "reservation_id", "left_semi")
    a, paid = F.col("amount"), F.col("is_paid")
    measures = [
        money_sum(a).alias("amount"),
        money_sum(F.when(paid, a)).alias("paid"),
        money_sum(F.when(~paid, a)).alias("unpaid"),
        F.count(F.lit(1)).cast("bigint").alias("entries"),
    ]
    c = charges.groupBy("kind").agg(*measures).select(
        F.lit("Per booking").alias("grp"), kind_label(F.col("kind")).alias("label"), "amount", "paid", "unpaid", "entries"
    )
    exps = scope_expenses(ledger.expenses, scope)
    detail_key = F.when(F.col("category") == "Other", F.coalesce(F.col("detail"), F.lit(""))).otherwise(F.lit(""))
    e = exps.groupBy("category", detail_key.alias("detail")).agg(*measures).select(
        F.lit("Anytime").alias("grp"), expense_label(F.col("category"), F.col("detail")).alias("label"),
        "amount", "paid", "unpaid", "entries",
    )
    lines = c.unionByName(e).filter(F.col("amount") > 0)
    # Labels can repeat across lines ('Other — x' as a category name); merge them.
    lines = lines.groupBy("grp", "label").agg(
        *[money_sum(F.col(x)).alias(x) for x in ("amount", "paid", "unpaid")],
        F.sum("entries").cast("bigint").alias("entries"),
    )
    ranked = with_position(
        lines,
        [F.col("amount").desc(), F.when(F.col("grp") == "Per booking", 0).otherwise(1), F.col("label").asc(), F.col("grp")],
        "rank",
    )
    return ranked.withColumn("rank", F.col("rank").cast("int"))


def _dated_charges(ledger: Ledger, scope: Scope, dating: str) -> DataFrame:
    """Charges above 0 of existing bookings in scope, with ``d`` = the date that places them.

    'accrual' dates a charge by its booking's basis date; 'date_paid' by its paid date and
    keeps only paid, dated charges.
    """
    r = scope_reservations(ledger.reservations, Scope(None, None, scope.listing_id, scope.basis))
    res = r.select(F.col("id").alias("reservation_id"), F.col(scope.basis).alias("_basis_date"), F.col("nights"), F.col("status"))
    ch = ledger.booking_charges.filter(F.col("amount") > 0).join(res, "reservation_id", "inner")
    if dating == "date_paid":
        ch = ch.filter(F.col("is_paid") & F.col("date_paid").isNotNull()).withColumn("d", F.col("date_paid"))
    else:
        ch = ch.withColumn("d", F.col("_basis_date"))
    if scope.date_from is not None:
        ch = ch.filter(F.col("d") >= F.lit(scope.date_from))
    if scope.date_to is not None:
        ch = ch.filter(F.col("d") <= F.lit(scope.date_to))
    return ch


def _known_kinds(spark) -> DataFrame:
    return spark.createDataFrame([(k, KIND_LABELS[k], i) for i, k in enumerate(KIND_KEYS)], "kind string, label string, ord int")


def charge_summary(ledger: Ledger, scope: Scope = Scope(), dating: str = "accrual") -> DataFrame:
    """Per known kind, zero-filled: amount, paid, unpaid, entries and distinct bookings."""
    ch = _dated_charges(ledger, scope, dating).filter(F.col("kind").isin(*KIND_KEYS))
    a, paid = F.col("amount"), F.col("is_paid")
    agg = ch.groupBy("kind").agg(
        money_sum(a).alias("amount"),
        money_sum(F.when(paid, a)).alias("paid"),
        money_sum(F.when(~paid, a)).alias("unpaid"),
        F.count(F.lit(1)).cast("bigint").alias("entries"),
    )
    # A distinct count beside the sums would hold every booking's sums of every kind in memory.
    held = ch.groupBy("reservation_id").agg(*[F.bool_or(F.col("kind") == k).alias(k) for k in KIND_KEYS])
    bookings = held.agg(*[F.count_if(F.col(k)).alias(k) for k in KIND_KEYS]).select(
        F.inline(F.array(*[F.struct(F.lit(k).alias("kind"), F.col(k).alias("bookings")) for k in KIND_KEYS]))
    )
    kinds = F.broadcast(_known_kinds(ledger.reservations.sparkSession))
    z = _zero
    return kinds.join(agg, "kind", "left").join(bookings, "kind").orderBy("ord").select(
        "kind", "label",
        z("amount").cast(MONEY_SUM).alias("amount"),
        z("paid").cast(MONEY_SUM).alias("paid"),
        z("unpaid").cast(MONEY_SUM).alias("unpaid"),
        z("entries").cast("bigint").alias("entries"),
        z("bookings").cast("bigint").alias("bookings"),
    )


def charge_totals(ledger: Ledger, scope: Scope = Scope(), dating: str = "accrual") -> DataFrame:
    """Totals over the per-kind summary, with the nights in scope (by the booking's basis date)."""
    s = charge_summary(ledger, scope, dating).agg(
        money_sum(F.col("amount")).alias("amount"),
        money_sum(F.col("paid")).alias("paid"),
        money_sum(F.col("unpaid")).alias("unpaid"),
        F.coalesce(F.sum("entries"), F.lit(0)).cast("bigint").alias("entries"),
    )
    nights = scope_reservations(reservation_ledger(ledger), scope).agg(
        F.coalesce(F.sum("nights"), F.lit(0)).cast("bigint").alias("nights")
    )
    return s.crossJoin(nights).select("*", ratio(F.col("amount"), F.col("nights")).alias("per_night"))


def charge_share(ledger: Ledger, scope: Scope = Scope(), dating: str = "accrual") -> DataFrame:
    """Each known kind's share of the known-kind total, percent at 1 decimal (halves up)."""
    s = charge_summary(ledger, scope, dating)
    total = s.agg(money_sum(F.col("amount")).alias("_total"))
    pct = F.when(
        F.col("_total") != 0,
        round_half_up((F.col("amount") * F.lit(100)).cast("decimal(38,6)") / F.col("_total"), 1).cast("double"),
    ).otherwise(F.lit(0.0))
    return s.crossJoin(total).select("kind", "amount", pct.alias("share_pct"))


def charge_periods(ledger: Ledger, grain: str = "month", scope: Scope = Scope(), dating: str = "date_paid") -> DataFrame:
    """Charges pivoted by period and kind, with total, paid, unpaid and entries; active periods only.

    The pivot lists the known kinds explicitly, so no discovery job runs; the row totals
    include unknown kinds.
    """
    ch = _dated_charges(ledger, scope, dating).filter(F.col("d").isNotNull())
    a, paid = F.col("amount"), F.col("is_paid")
    return ch.groupBy(period_key(F.col("d"), grain).alias("period")).agg(
        *[money_sum(F.when(F.col("kind") == k, a)).alias(k) for k in KIND_KEYS],
        money_sum(a).alias("total"),
        money_sum(F.when(paid, a)).alias("paid"),
        money_sum(F.when(~paid, a)).alias("unpaid"),
        F.count(F.lit(1)).cast("bigint").alias("entries"),
    ).orderBy("period")


def charge_periods_with_total(ledger: Ledger, grain: str = "month", scope: Scope = Scope(), dating: str = "accrual") -> DataFrame:
    """The charge periods and a 'Total' row from the per-kind summary, which also holds undated charges of known kinds."""
    kinds = charge_summary(ledger, scope, dating)
    total = kinds.agg(
        *[money_sum(F.when(F.col("kind") == k, F.col("amount"))).alias(k) for k in KIND_KEYS],
        money_sum(F.col("amount")).alias("total"), money_sum(F.col("paid")).alias("paid"), money_sum(F.col("unpaid")).alias("unpaid"),
        F.sum("entries").alias("entries"),
    )
    return charge_periods(ledger, grain, scope, dating).unionByName(total.select(F.lit("Total").alias("period"), "*"))


def awaiting_payouts(ledger: Ledger, scope: Scope = Scope()) -> DataFrame:
    """Receivables: uncancelled bookings not yet paid out with an amount above 0, by check-out
    then check-in (NULLs first), then id."""
    rows = scope_reservations(reservation_ledger(ledger), scope).filter(
        ~F.col("is_cancelled") & ~F.col("payout_received") & (F.col("earnings_awaiting") > 0)
    )
    items = rows.select(
        "id", "confirmation_code", "guest_name", "listing_name", "start_date", "end_date",
        F.col("earnings_awaiting").alias("amount"),
    )
    return with_position(items, [F.col("end_date").asc_nulls_first(), F.col("start_date").asc_nulls_first(), F.col("id").asc()])


def awaiting_order() -> list[Column]:
    return [F.col("end_date").asc_nulls_first(), F.col("start_date").asc_nulls_first(), F.col("id").asc()]


def top_items(items: DataFrame, order: list[Column], k: int, amount: str = "amount") -> DataFrame:
    """The first ``k`` rows of a list in ``order`` beside the full list's count and amount total.

    The head is a bounded top-k (no full sort); the count and total are one global aggregate.
    """
    head = items.orderBy(*order).limit(k)
    head = head.select("*", F.row_number().over(Window.orderBy(*order)).cast("bigint").alias("position"))
    totals = items.agg(F.count(F.lit(1)).cast("bigint").alias("n_all"), money_sum(F.col(amount)).alias("total_all"))
    return head.crossJoin(totals)


def outstanding(ledger: Ledger, scope: Scope = Scope()) -> DataFrame:
    """Payables: unpaid charges and expenses above 0, newest first; charges before expenses on
    equal dates. A charge is dated by its booking's check-in whatever the basis."""
    rows = scope_reservations(
        ledger.reservations.join(ledger.listings.select(F.col("id").alias("listing_id"), F.col("name").alias("listing_name")), "listing_id"),
        scope,
    ).select(F.col("id").alias("reservation_id"), "guest_name", "confirmation_code", "listing_name", "start_date")
    ch = ledger.booking_charges.filter(~F.col("is_paid") & (F.col("amount") > 0)).join(rows, "reservation_id", "inner").select(
        F.lit("charge").alias("source"),
        F.col("id").alias("source_id"),
        kind_label(F.col("kind")).alias("what"),
        F.coalesce(F.col("guest_name"), F.col("confirmation_code")).alias("who"),
        F.col("listing_name").alias("listing"),
        F.col("start_date").alias("date"),
        "amount",
    )
    exps = scope_expenses(ledger.expenses, scope).filter(~F.col("is_paid") & (F.col("amount") > 0))
    names = ledger.listings.select(F.col("id").alias("listing_id"), F.col("name").alias("_lname"))
    ex = exps.join(names, "listing_id", "left").select(
        F.lit("expense").alias("source"),
        F.col("id").alias("source_id"),
        expense_label(F.col("category"), F.col("detail")).alias("what"),
        F.lit("—").alias("who"),
        F.when(F.col("listing_id").isNull(), F.lit("All listings")).otherwise(F.col("_lname")).alias("listing"),
        F.col("expense_date").alias("date"),
        "amount",
    )
    items = ch.unionByName(ex)
    return with_position(items, outstanding_order())


def outstanding_order() -> list[Column]:
    return [F.col("date").desc_nulls_last(), F.when(F.col("source") == "charge", 0).otherwise(1), F.col("source_id").asc()]


def listing_counts(ledger: Ledger) -> DataFrame:
    """Reservations per listing, cancelled ones counted, empty listings kept with 0."""
    counts = ledger.reservations.groupBy("listing_id").agg(F.count(F.lit(1)).alias("reservations"))
    return ledger.listings.join(counts, ledger.listings.id == counts.listing_id, "left").select(
        "id", "name", F.coalesce("reservations", F.lit(0)).cast("bigint").alias("reservations")
    )


def statuses(ledger: Ledger) -> DataFrame:
    """Distinct non-empty statuses exactly as stored, in code-point order."""
    d = ledger.reservations.select("status").filter(F.col("status").isNotNull() & (F.col("status") != "")).distinct()
    return with_position(d, [F.col("status").asc()])


def table_counts(ledger: Ledger) -> DataFrame:
    """Row counts of the five data tables, as one row."""
    parts = [
        getattr(ledger, t).agg(F.count(F.lit(1)).cast("bigint").alias(t))
        for t in ("listings", "reservations", "booking_charges", "expenses", "notes")
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.crossJoin(p)
    return out


def booking_costs_report(ledger: Ledger) -> DataFrame:
    return booking_costs(ledger.booking_charges)
