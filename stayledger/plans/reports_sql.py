"""Reference SQL (DuckDB dialect) stating what the report jobs return.

Each constant is a standalone query over the ledger tables registered as views under
their own names (meta, listings, reservations, booking_charges, expenses, notes). The test
suite runs them in DuckDB and compares the rows with the Spark jobs in ``reports.py``.
"""

# The resolved booking rows, shared by the queries below.
RESOLVED_BOOKINGS_CTE = """
WITH costs AS (
  SELECT reservation_id,
         CAST(SUM(amount) AS DECIMAL(38,3)) AS cost_total,
         CAST(SUM(CASE WHEN is_paid THEN amount ELSE 0 END) AS DECIMAL(38,3)) AS cost_paid,
         CAST(SUM(CASE WHEN NOT is_paid THEN amount ELSE 0 END) AS DECIMAL(38,3)) AS cost_unpaid
  FROM booking_charges GROUP BY reservation_id
), base AS (
  SELECT r.id, r.confirmation_code, r.listing_id, l.name AS listing_name, r.status, r.guest_name,
         r.start_date, r.end_date, r.booked_date, r.payout_received, r.payout_date, r.currency, r.notes,
         r.adults, r.children, r.infants, r.earnings AS e_raw, r.nights AS n_raw,
         coalesce(lower(r.status) LIKE '%cancel%', false) AS c,
         coalesce(k.cost_total, 0) AS cost_total, coalesce(k.cost_paid, 0) AS cost_paid,
         coalesce(k.cost_unpaid, 0) AS cost_unpaid
  FROM reservations r JOIN listings l ON l.id = r.listing_id
  LEFT JOIN costs k ON k.reservation_id = r.id
), rl AS (
  SELECT id, confirmation_code, listing_id, listing_name, status, guest_name, start_date, end_date,
         booked_date, payout_received, payout_date, currency, notes,
         c AS is_cancelled,
         adults + children + infants AS guests,
         e_raw AS earnings_raw, n_raw AS nights_raw,
         CASE WHEN c THEN 0 ELSE e_raw END AS earnings_eligible,
         CASE WHEN c OR NOT payout_received THEN 0 ELSE e_raw END AS earnings,
         CASE WHEN c OR payout_received THEN 0 ELSE e_raw END AS earnings_awaiting,
         CASE WHEN c THEN 0 ELSE n_raw END AS nights,
         cost_total, cost_paid, cost_unpaid,
         CAST((CASE WHEN c OR NOT payout_received THEN 0 ELSE e_raw END) - cost_paid AS DECIMAL(38,3)) AS net,
         CAST((CASE WHEN c THEN 0 ELSE e_raw END) - cost_total AS DECIMAL(38,3)) AS net_after_pending,
         CASE WHEN NOT c AND n_raw > 0 THEN CAST(e_raw AS DOUBLE) / n_raw ELSE 0 END AS per_night
  FROM base
)
"""

BOOKING_COSTS_SQL = """
SELECT reservation_id,
       CAST(SUM(amount) AS DECIMAL(38,3)) AS cost_total,
       CAST(SUM(CASE WHEN is_paid THEN amount ELSE 0 END) AS DECIMAL(38,3)) AS cost_paid,
       CAST(SUM(CASE WHEN NOT is_paid THEN amount ELSE 0 END) AS DECIMAL(38,3)) AS cost_unpaid
FROM booking_charges GROUP BY reservation_id
"""

RESERVATION_LEDGER_SQL = RESOLVED_BOOKINGS_CTE + "SELECT * FROM rl"

_PERIOD_SELECT = """
SELECT {key} period,
       CAST(coalesce(b.earnings, 0) AS DECIMAL(38,3)) earnings,
       CAST(coalesce(b.awaiting, 0) AS DECIMAL(38,3)) awaiting,
       CAST(coalesce(b.booking_costs, 0) AS DECIMAL(38,3)) booking_costs,
       CAST(coalesce(e.expenses, 0) AS DECIMAL(38,3)) expenses,
       CAST(coalesce(b.booking_pending, 0) AS DECIMAL(38,3)) booking_pending,
       CAST(coalesce(e.expenses_pending, 0) AS DECIMAL(38,3)) expenses_pending,
       CAST(coalesce(b.nights, 0) AS BIGINT) nights,
       CAST(coalesce(b.bookings, 0) AS BIGINT) bookings,
       CAST(coalesce(b.booking_costs, 0) + coalesce(e.expenses, 0) AS DECIMAL(38,3)) costs,
       CAST(coalesce(b.booking_pending, 0) + coalesce(e.expenses_pending, 0) AS DECIMAL(38,3)) pending,
       CAST(coalesce(b.earnings, 0) - coalesce(b.booking_costs, 0) - coalesce(e.expenses, 0) AS DECIMAL(38,3)) net
"""

_PERIOD_PARTS = """
, b AS (
  SELECT strftime(start_date, '{fmt}') period, SUM(earnings) earnings, SUM(earnings_awaiting) awaiting,
         SUM(cost_paid) booking_costs, SUM(cost_unpaid) booking_pending, SUM(nights) nights,
         COUNT(*) FILTER (WHERE NOT is_cancelled) bookings
  FROM rl WHERE start_date IS NOT NULL GROUP BY 1
), e AS (
  SELECT strftime(expense_date, '{fmt}') period,
         SUM(CASE WHEN is_paid THEN amount ELSE 0 END) expenses,
         SUM(CASE WHEN NOT is_paid THEN amount ELSE 0 END) expenses_pending
  FROM expenses GROUP BY 1
)
"""

# Profit and loss per month, gap-filled between the first and last month with data.
MONTHLY_PROFIT_SQL = (
    RESOLVED_BOOKINGS_CTE
    + _PERIOD_PARTS.format(fmt="%Y-%m")
    + """
, keys AS (SELECT period FROM b UNION SELECT period FROM e)
, cal AS (
  SELECT strftime(unnest(generate_series(min(strptime(period, '%Y-%m')), max(strptime(period, '%Y-%m')),
                                         INTERVAL 1 MONTH)), '%Y-%m') period
  FROM keys HAVING count(*) > 0
)
"""
    + _PERIOD_SELECT.format(key="cal.period")
    + " FROM cal LEFT JOIN b ON b.period = cal.period LEFT JOIN e ON e.period = cal.period"
)

# Profit and loss per calendar year holding data.
YEARLY_PROFIT_SQL = (
    RESOLVED_BOOKINGS_CTE
    + _PERIOD_PARTS.format(fmt="%Y")
    + _PERIOD_SELECT.format(key="coalesce(b.period, e.period)")
    + " FROM b FULL JOIN e ON b.period = e.period"
)

# The 23 headline measures.
HEADLINE_SUMMARY_SQL = RESOLVED_BOOKINGS_CTE + """
, b AS (
  SELECT COUNT(*) FILTER (WHERE NOT is_cancelled) bookings, COUNT(*) FILTER (WHERE is_cancelled) cancelled,
         coalesce(SUM(nights), 0) nights, coalesce(SUM(earnings), 0) earnings,
         coalesce(SUM(earnings_awaiting), 0) awaiting, coalesce(SUM(earnings_eligible), 0) earnings_eligible,
         COUNT(*) FILTER (WHERE NOT is_cancelled AND NOT payout_received) awaiting_count,
         coalesce(SUM(cost_paid), 0) booking_costs, coalesce(SUM(cost_unpaid), 0) unpaid_booking,
         coalesce(SUM(cost_total), 0) booking_committed
  FROM rl
), e AS (
  SELECT coalesce(SUM(CASE WHEN is_paid THEN amount ELSE 0 END), 0) expenses,
         coalesce(SUM(CASE WHEN NOT is_paid THEN amount ELSE 0 END), 0) unpaid_expenses,
         coalesce(SUM(amount), 0) expenses_committed, COUNT(*) expense_count
  FROM expenses
), s AS (
  SELECT *, booking_costs + expenses deducted, unpaid_booking + unpaid_expenses pending,
         booking_committed + expenses_committed committed,
         earnings - booking_costs - expenses net
  FROM b, e
)
SELECT CAST(bookings AS BIGINT) bookings, CAST(cancelled AS BIGINT) cancelled, CAST(nights AS BIGINT) nights,
       CAST(earnings AS DECIMAL(38,3)) earnings, CAST(awaiting AS DECIMAL(38,3)) awaiting,
       CAST(earnings_eligible AS DECIMAL(38,3)) earnings_eligible, CAST(awaiting_count AS BIGINT) awaiting_count,
       CAST(booking_costs AS DECIMAL(38,3)) booking_costs, CAST(unpaid_booking AS DECIMAL(38,3)) unpaid_booking,
       CAST(booking_committed AS DECIMAL(38,3)) booking_committed, CAST(expenses AS DECIMAL(38,3)) expenses,
       CAST(unpaid_expenses AS DECIMAL(38,3)) unpaid_expenses,
       CAST(expenses_committed AS DECIMAL(38,3)) expenses_committed, CAST(expense_count AS BIGINT) expense_count,
       CAST(deducted AS DECIMAL(38,3)) deducted, CAST(pending AS DECIMAL(38,3)) pending,
       CAST(committed AS DECIMAL(38,3)) committed, CAST(net AS DECIMAL(38,3)) net,
       CAST(earnings_eligible - deducted - pending AS DECIMAL(38,3)) net_after_pending,
       CASE WHEN earnings <> 0 THEN CAST(net AS DOUBLE) / CAST(earnings AS DOUBLE) ELSE 0 END margin,
       CASE WHEN nights <> 0 THEN CAST(earnings_eligible AS DOUBLE) / nights ELSE 0 END per_night,
       CASE WHEN nights <> 0 THEN CAST(net AS DOUBLE) / nights ELSE 0 END net_per_night,
       CASE WHEN bookings <> 0 THEN CAST(earnings_eligible AS DOUBLE) / bookings ELSE 0 END avg_booking
FROM s
"""

# Headline measures per listing; each listing bears every shared expense.
PER_LISTING_SQL = RESOLVED_BOOKINGS_CTE + """
, b AS (
  SELECT listing_id, COUNT(*) FILTER (WHERE NOT is_cancelled) bookings, COUNT(*) FILTER (WHERE is_cancelled) cancelled,
         SUM(nights) nights, SUM(earnings) earnings, SUM(earnings_awaiting) awaiting,
         SUM(cost_paid) cost_paid, SUM(cost_unpaid) cost_unpaid
  FROM rl GROUP BY listing_id
), e AS (
  SELECT l.id listing_id,
         coalesce(SUM(CASE WHEN x.is_paid THEN x.amount ELSE 0 END), 0) paid,
         coalesce(SUM(CASE WHEN NOT x.is_paid THEN x.amount ELSE 0 END), 0) unpaid
  FROM listings l LEFT JOIN expenses x ON x.listing_id = l.id OR x.listing_id IS NULL
  GROUP BY l.id
), j AS (
  SELECT l.id listing_id, l.name, coalesce(b.bookings, 0) bookings, coalesce(b.cancelled, 0) cancelled,
         coalesce(b.nights, 0) nights, coalesce(b.earnings, 0) earnings, coalesce(b.awaiting, 0) awaiting,
         coalesce(b.cost_paid, 0) + e.paid deducted, coalesce(b.cost_unpaid, 0) + e.unpaid pending
  FROM listings l LEFT JOIN b ON b.listing_id = l.id JOIN e ON e.listing_id = l.id
)
SELECT listing_id, name, CAST(bookings AS BIGINT) bookings, CAST(cancelled AS BIGINT) cancelled,
       CAST(nights AS BIGINT) nights, CAST(earnings AS DECIMAL(38,3)) earnings,
       CAST(awaiting AS DECIMAL(38,3)) awaiting, CAST(deducted AS DECIMAL(38,3)) deducted,
       CAST(pending AS DECIMAL(38,3)) pending, CAST(earnings - deducted AS DECIMAL(38,3)) net,
       CASE WHEN earnings <> 0 THEN CAST(earnings - deducted AS DOUBLE) / CAST(earnings AS DOUBLE) ELSE 0 END margin
FROM j WHERE bookings > 0 OR earnings <> 0 OR deducted <> 0
"""

# Reservations per listing, empty listings kept.
LISTING_RESERVATION_COUNTS_SQL = """
SELECT l.id, l.name, CAST(COUNT(r.id) AS BIGINT) reservations
FROM listings l LEFT JOIN reservations r ON r.listing_id = l.id GROUP BY l.id, l.name
"""

# Distinct non-empty statuses in code-point order.
DISTINCT_STATUSES_SQL = """
SELECT status, CAST(row_number() OVER (ORDER BY status COLLATE "binary") AS BIGINT) position
FROM (SELECT DISTINCT status FROM reservations WHERE status IS NOT NULL AND status <> '')
"""

# Row counts of the five data tables.
TABLE_ROW_COUNTS_SQL = """
SELECT (SELECT COUNT(*) FROM listings) listings, (SELECT COUNT(*) FROM reservations) reservations,
       (SELECT COUNT(*) FROM booking_charges) booking_charges, (SELECT COUNT(*) FROM expenses) expenses,
       (SELECT COUNT(*) FROM notes) notes
"""

# Earliest and latest check-in or expense date.
DATE_BOUNDS_SQL = """
SELECT min(d) lo, max(d) hi FROM (SELECT start_date d FROM reservations UNION ALL SELECT expense_date FROM expenses)
"""

# Receivables with their position by check-out, check-in (NULLs first) and id.
RECEIVABLES_SQL = RESOLVED_BOOKINGS_CTE + """
SELECT id, confirmation_code, guest_name, listing_name, start_date, end_date, earnings_awaiting amount,
       CAST(row_number() OVER (ORDER BY end_date ASC NULLS FIRST, start_date ASC NULLS FIRST, id) AS BIGINT) position
FROM rl WHERE NOT is_cancelled AND NOT payout_received AND earnings_awaiting > 0
"""

# Per known charge kind, zero-filled, over charges above 0 of existing bookings.
CHARGE_KIND_SUMMARY_SQL = """
WITH k(kind, label, ord) AS (VALUES ('watchman', 'Watchman profit', 0), ('water', 'Water bottles', 1),
                                    ('fruits', 'Fruits', 2), ('drycleaning', 'Dry cleaning', 3)),
c AS (SELECT bc.* FROM booking_charges bc JOIN reservations r ON r.id = bc.reservation_id WHERE bc.amount > 0)
SELECT k.kind, k.label,
       CAST(coalesce(SUM(c.amount), 0) AS DECIMAL(38,3)) amount,
       CAST(coalesce(SUM(CASE WHEN c.is_paid THEN c.amount END), 0) AS DECIMAL(38,3)) paid,
       CAST(coalesce(SUM(CASE WHEN NOT c.is_paid THEN c.amount END), 0) AS DECIMAL(38,3)) unpaid,
       CAST(COUNT(c.id) AS BIGINT) entries, CAST(COUNT(DISTINCT c.reservation_id) AS BIGINT) bookings
FROM k LEFT JOIN c ON c.kind = k.kind GROUP BY k.kind, k.label, k.ord ORDER BY k.ord
"""

# Charges by month paid, pivoted by kind.
CHARGES_BY_MONTH_PAID_SQL = """
SELECT strftime(bc.date_paid, '%Y-%m') period,
       CAST(coalesce(SUM(CASE WHEN kind = 'watchman' THEN amount END), 0) AS DECIMAL(38,3)) watchman,
       CAST(coalesce(SUM(CASE WHEN kind = 'water' THEN amount END), 0) AS DECIMAL(38,3)) water,
       CAST(coalesce(SUM(CASE WHEN kind = 'fruits' THEN amount END), 0) AS DECIMAL(38,3)) fruits,
       CAST(coalesce(SUM(CASE WHEN kind = 'drycleaning' THEN amount END), 0) AS DECIMAL(38,3)) drycleaning,
       CAST(SUM(amount) AS DECIMAL(38,3)) total,
       CAST(coalesce(SUM(CASE WHEN is_paid THEN amount END), 0) AS DECIMAL(38,3)) paid,
       CAST(coalesce(SUM(CASE WHEN NOT is_paid THEN amount END), 0) AS DECIMAL(38,3)) unpaid,
       CAST(COUNT(*) AS BIGINT) entries
FROM booking_charges bc JOIN reservations r ON r.id = bc.reservation_id
WHERE bc.amount > 0 AND bc.is_paid AND bc.date_paid IS NOT NULL
GROUP BY 1
"""

# Payables, newest first, charges before expenses on equal dates.
PAYABLES_SQL = """
WITH items AS (
  SELECT 'charge' source, bc.id source_id,
         CASE bc.kind WHEN 'watchman' THEN 'Watchman profit' WHEN 'water' THEN 'Water bottles'
                      WHEN 'fruits' THEN 'Fruits' WHEN 'drycleaning' THEN 'Dry cleaning' ELSE bc.kind END what,
         coalesce(r.guest_name, r.confirmation_code) who, l.name listing, r.start_date date, bc.amount
  FROM booking_charges bc JOIN reservations r ON r.id = bc.reservation_id JOIN listings l ON l.id = r.listing_id
  WHERE NOT bc.is_paid AND bc.amount > 0
  UNION ALL
  SELECT 'expense', x.id,
         CASE WHEN x.category = 'Other' AND coalesce(x.detail, '') <> '' THEN 'Other — ' || x.detail ELSE x.category END,
         '—', CASE WHEN x.listing_id IS NULL THEN 'All listings' ELSE l.name END, x.expense_date, x.amount
  FROM expenses x LEFT JOIN listings l ON l.id = x.listing_id
  WHERE NOT x.is_paid AND x.amount > 0
)
SELECT *, CAST(row_number() OVER (ORDER BY date DESC NULLS LAST, CASE WHEN source = 'charge' THEN 0 ELSE 1 END,
                                  source_id) AS BIGINT) position
FROM items
"""

# Resolved payout and payment state per booking.
BOOKING_STATES_SQL = RESOLVED_BOOKINGS_CTE + """
SELECT id,
       CASE WHEN is_cancelled THEN 'n/a' WHEN payout_received THEN 'in bank' ELSE 'awaiting' END payout_state,
       CASE WHEN is_cancelled THEN 'n/a' WHEN cost_total = 0 THEN 'no costs'
            WHEN cost_unpaid > 0.0005 THEN 'due' ELSE 'paid' END payment_state,
       coalesce(regexp_replace(notes, '^[\\s\\x{00A0}\\x{FEFF}]+|[\\s\\x{00A0}\\x{FEFF}]+$', '', 'g') <> '', false) has_note
FROM rl
"""

# Bookings checking out from 2024-03-01 to 2024-08-31 on listing 1.
SCOPED_BOOKINGS_SQL = """
SELECT r.id, r.listing_id, r.end_date FROM reservations r JOIN listings l ON l.id = r.listing_id
WHERE r.end_date BETWEEN DATE '2024-03-01' AND DATE '2024-08-31' AND r.listing_id = 1
"""

# Expenses dated 2024-03-01 to 2024-08-31 for listing 1 or shared.
SCOPED_EXPENSES_SQL = """
SELECT id, listing_id, expense_date FROM expenses
WHERE expense_date BETWEEN DATE '2024-03-01' AND DATE '2024-08-31' AND (listing_id = 1 OR listing_id IS NULL)
"""

# Named ranges as of 2025-06-15 and what each keeps.
PRESET_COUNTS_SQL = """
WITH b AS (SELECT min(d) lo, max(d) hi FROM (SELECT start_date d FROM reservations UNION ALL SELECT expense_date FROM expenses)),
r(preset, from_date, to_date) AS (
  VALUES ('month', DATE '2025-06-01', DATE '2025-06-30'), ('year', DATE '2025-01-01', DATE '2025-12-31'),
         ('ytd', DATE '2025-01-01', DATE '2025-06-15'), ('12m', DATE '2024-07-01', DATE '2025-06-15')
  UNION ALL SELECT 'all', lo, hi FROM b)
SELECT preset, from_date, to_date,
       (SELECT COUNT(*) FROM reservations WHERE start_date BETWEEN from_date AND to_date) reservations,
       (SELECT COUNT(*) FROM expenses WHERE expense_date BETWEEN from_date AND to_date) expenses
FROM r
"""

# Net of March 2025 against the 31 days before it.
PERIOD_COMPARISON_SQL = RESOLVED_BOOKINGS_CTE + """
, n AS (
  SELECT (SELECT coalesce(SUM(earnings - cost_paid), 0) FROM rl WHERE start_date BETWEEN DATE '2025-03-01' AND DATE '2025-03-31')
       - (SELECT coalesce(SUM(amount), 0) FROM expenses WHERE is_paid AND expense_date BETWEEN DATE '2025-03-01' AND DATE '2025-03-31') now_net,
         (SELECT coalesce(SUM(earnings - cost_paid), 0) FROM rl WHERE start_date BETWEEN DATE '2025-01-29' AND DATE '2025-02-28')
       - (SELECT coalesce(SUM(amount), 0) FROM expenses WHERE is_paid AND expense_date BETWEEN DATE '2025-01-29' AND DATE '2025-02-28') before_net
)
SELECT DATE '2025-03-01' from_date, DATE '2025-03-31' to_date, DATE '2025-01-29' prev_from, DATE '2025-02-28' prev_to,
       CAST(now_net AS DECIMAL(38,3)) net_now, CAST(before_net AS DECIMAL(38,3)) net_before,
       CASE WHEN before_net <> 0 THEN CAST(now_net - before_net AS DOUBLE) / abs(CAST(before_net AS DOUBLE)) * 100 END change_pct,
       CASE WHEN before_net = 0 THEN NULL WHEN now_net - before_net >= 0 THEN 'up' ELSE 'down' END direction
FROM n
"""

# Totals of the per-kind charge summary with nights and charges per night.
CHARGE_TOTALS_SQL = RESOLVED_BOOKINGS_CTE + """
, c AS (SELECT bc.* FROM booking_charges bc JOIN reservations r ON r.id = bc.reservation_id
        WHERE bc.amount > 0 AND bc.kind IN ('watchman', 'water', 'fruits', 'drycleaning')),
t AS (SELECT coalesce(SUM(amount), 0) amount, coalesce(SUM(CASE WHEN is_paid THEN amount END), 0) paid,
             coalesce(SUM(CASE WHEN NOT is_paid THEN amount END), 0) unpaid, COUNT(*) entries FROM c),
n AS (SELECT coalesce(SUM(nights), 0) nights FROM rl)
SELECT CAST(amount AS DECIMAL(38,3)) amount, CAST(paid AS DECIMAL(38,3)) paid, CAST(unpaid AS DECIMAL(38,3)) unpaid,
       CAST(entries AS BIGINT) entries, CAST(nights AS BIGINT) nights,
       CASE WHEN nights <> 0 THEN CAST(amount AS DOUBLE) / nights ELSE 0 END per_night
FROM t, n
"""

# The first 60 receivables with the full list's count and total.
FIRST_RECEIVABLES_SQL = RESOLVED_BOOKINGS_CTE + """
, items AS (
  SELECT id, earnings_awaiting amount,
         row_number() OVER (ORDER BY end_date ASC NULLS FIRST, start_date ASC NULLS FIRST, id) position
  FROM rl WHERE NOT is_cancelled AND NOT payout_received AND earnings_awaiting > 0)
SELECT CAST(position AS BIGINT) position, id, amount, (SELECT CAST(COUNT(*) AS BIGINT) FROM items) n_all,
       (SELECT CAST(SUM(amount) AS DECIMAL(38,3)) FROM items) total_all
FROM items WHERE position <= 60
"""

# Bookings and net profit per listing name, through the resolved rows.
NET_PER_LISTING_SQL = RESOLVED_BOOKINGS_CTE + """
SELECT listing_name, CAST(COUNT(*) AS BIGINT) n, CAST(SUM(net) AS DECIMAL(38,3)) net FROM rl GROUP BY listing_name
"""

# The monthly report with its Total row taken from the headline summary; margin on every row.
MONTHLY_WITH_TOTAL_SQL = """
WITH m AS (""" + MONTHLY_PROFIT_SQL + """),
s AS (""" + HEADLINE_SUMMARY_SQL + """),
u AS (
  SELECT * FROM m
  UNION ALL
  SELECT 'Total', earnings, awaiting, booking_costs, expenses, unpaid_booking, unpaid_expenses, nights, bookings,
         deducted, pending, net FROM s
)
SELECT *, CASE WHEN earnings <> 0 THEN CAST(net AS DOUBLE) / CAST(earnings AS DOUBLE) ELSE 0 END margin FROM u
"""

# The monthly report as the export sheet, labelled by month with margin percent.
MONTHLY_SHEET_SQL = """
WITH m AS (""" + MONTHLY_PROFIT_SQL + """)
SELECT strftime(strptime(period, '%Y-%m'), '%b %Y') period, bookings, nights, earnings earnings_in_bank,
       awaiting awaiting_bank, booking_costs booking_paid, expenses bills_paid, costs costs_paid, net net_profit,
       pending, CASE WHEN earnings <> 0 THEN round(CAST(net AS DECIMAL(38,9)) * 100 / earnings, 1) ELSE 0 END::DOUBLE margin_pct
FROM m
"""

# The monthly report per listing, each bearing its own and every shared expense.
MONTHLY_PER_LISTING_SQL = RESOLVED_BOOKINGS_CTE + """
, b AS (
  SELECT listing_id, strftime(start_date, '%Y-%m') period, SUM(earnings) earnings, SUM(earnings_awaiting) awaiting,
         SUM(cost_paid) booking_costs, SUM(cost_unpaid) booking_pending, SUM(nights) nights,
         COUNT(*) FILTER (WHERE NOT is_cancelled) bookings
  FROM rl WHERE start_date IS NOT NULL GROUP BY 1, 2
), own AS (
  SELECT listing_id, strftime(expense_date, '%Y-%m') period, SUM(CASE WHEN is_paid THEN amount ELSE 0 END) paid,
         SUM(CASE WHEN NOT is_paid THEN amount ELSE 0 END) unpaid
  FROM expenses WHERE listing_id IS NOT NULL GROUP BY 1, 2
), sh AS (
  SELECT strftime(expense_date, '%Y-%m') period, SUM(CASE WHEN is_paid THEN amount ELSE 0 END) paid,
         SUM(CASE WHEN NOT is_paid THEN amount ELSE 0 END) unpaid
  FROM expenses WHERE listing_id IS NULL GROUP BY 1
), keys AS (
  SELECT listing_id, period FROM b UNION SELECT listing_id, period FROM own
  UNION SELECT l.id, sh.period FROM listings l, sh
), span AS (SELECT listing_id, min(period) lo, max(period) hi FROM keys GROUP BY 1),
cal AS (
  SELECT listing_id, strftime(unnest(generate_series(strptime(lo, '%Y-%m'), strptime(hi, '%Y-%m'), INTERVAL 1 MONTH)), '%Y-%m') period
  FROM span
), j AS (
  SELECT cal.listing_id, cal.period, coalesce(b.earnings, 0) earnings, coalesce(b.awaiting, 0) awaiting,
         coalesce(b.booking_costs, 0) booking_costs, coalesce(own.paid, 0) + coalesce(sh.paid, 0) expenses,
         coalesce(b.booking_pending, 0) booking_pending, coalesce(own.unpaid, 0) + coalesce(sh.unpaid, 0) expenses_pending,
         coalesce(b.nights, 0) nights, coalesce(b.bookings, 0) bookings
  FROM cal LEFT JOIN b ON b.listing_id = cal.listing_id AND b.period = cal.period
  LEFT JOIN own ON own.listing_id = cal.listing_id AND own.period = cal.period
  LEFT JOIN sh ON sh.period = cal.period
)
SELECT listing_id, period, CAST(earnings AS DECIMAL(38,3)) earnings, CAST(awaiting AS DECIMAL(38,3)) awaiting,
       CAST(booking_costs AS DECIMAL(38,3)) booking_costs, CAST(expenses AS DECIMAL(38,3)) expenses,
       CAST(booking_pending AS DECIMAL(38,3)) booking_pending, CAST(expenses_pending AS DECIMAL(38,3)) expenses_pending,
       CAST(nights AS BIGINT) nights, CAST(bookings AS BIGINT) bookings,
       CAST(booking_costs + expenses AS DECIMAL(38,3)) costs, CAST(booking_pending + expenses_pending AS DECIMAL(38,3)) pending,
       CAST(earnings - booking_costs - expenses AS DECIMAL(38,3)) net
FROM j
"""
