"""Reference SQL (DuckDB dialect) for the export sheets and the cost and label reports."""

from stayledger.plans.reports_sql import RESOLVED_BOOKINGS_CTE

# Every expense as the 8-column sheet.
EXPENSE_SHEET_SQL = """
SELECT x.expense_date, x.category, coalesce(x.detail, '') detail, coalesce(l.name, 'All listings') listing,
       CAST(x.amount AS DECIMAL(18,3)) amount, CASE WHEN x.is_paid THEN 'Yes' ELSE 'No' END payment_processed,
       x.date_paid, coalesce(x.note, '') note
FROM expenses x LEFT JOIN listings l ON l.id = x.listing_id
"""

# Every charge of every booking as the 9-column sheet.
CHARGE_SHEET_SQL = """
SELECT r.confirmation_code, l.name listing, coalesce(r.guest_name, '') guest, r.start_date check_in,
       CASE bc.kind WHEN 'watchman' THEN 'Watchman profit' WHEN 'water' THEN 'Water bottles'
                    WHEN 'fruits' THEN 'Fruits' WHEN 'drycleaning' THEN 'Dry cleaning' ELSE bc.kind END charge,
       CAST(bc.amount AS DECIMAL(18,3)) amount, CASE WHEN bc.is_paid THEN 'Yes' ELSE 'No' END payment_processed,
       bc.date_paid, coalesce(bc.note, '') note
FROM booking_charges bc JOIN reservations r ON r.id = bc.reservation_id JOIN listings l ON l.id = r.listing_id
"""

# Every side note, most recently edited first.
NOTES_SHEET_SQL = """
SELECT CAST(row_number() OVER (ORDER BY updated_at DESC NULLS LAST, id DESC) AS BIGINT) position,
       created_at added, updated_at last_edited, body note
FROM notes
"""

_KIND_SUMMARY = """
WITH k(kind, ord) AS (VALUES ('watchman', 0), ('water', 1), ('fruits', 2), ('drycleaning', 3)),
c AS (SELECT bc.* FROM booking_charges bc JOIN reservations r ON r.id = bc.reservation_id WHERE bc.amount > 0),
s AS (SELECT k.kind, coalesce(SUM(c.amount), 0) amount FROM k LEFT JOIN c ON c.kind = k.kind GROUP BY k.kind),
t AS (SELECT SUM(amount) total FROM s)
"""

# Each known kind's share of the known-kind charges, percent at one decimal.
CHARGE_SHARES_SQL = _KIND_SUMMARY + """
SELECT kind, CAST(amount AS DECIMAL(38,3)) amount,
       CASE WHEN total <> 0 THEN round(CAST(amount AS DECIMAL(38,6)) * 100 / total, 1) ELSE 0 END::DOUBLE share_pct
FROM s, t
"""

# Long and short labels of every day, month and year holding a check-in.
PERIOD_LABELS_SQL = """
WITH d AS (SELECT DISTINCT start_date d FROM reservations WHERE start_date IS NOT NULL)
SELECT DISTINCT 'day' grain, strftime(d, '%Y-%m-%d') period, strftime(d, '%-d %b %Y') long_label, strftime(d, '%-d %b') short_label FROM d
UNION ALL
SELECT DISTINCT 'month', strftime(d, '%Y-%m'), strftime(d, '%b %Y'), strftime(d, '%b ''%y') FROM d
UNION ALL
SELECT DISTINCT 'year', strftime(d, '%Y'), strftime(d, '%Y'), strftime(d, '%Y') FROM d
"""

_COST_LINES = """
WITH ch AS (
  SELECT 'Per booking' grp,
         CASE bc.kind WHEN 'watchman' THEN 'Watchman profit' WHEN 'water' THEN 'Water bottles'
                      WHEN 'fruits' THEN 'Fruits' WHEN 'drycleaning' THEN 'Dry cleaning' ELSE bc.kind END label,
         bc.amount, bc.is_paid
  FROM booking_charges bc WHERE bc.reservation_id IN (SELECT id FROM reservations)
), ex AS (
  SELECT 'Anytime' grp,
         CASE WHEN category = 'Other' AND coalesce(detail, '') <> '' THEN 'Other — ' || detail ELSE category END label,
         amount, is_paid, category, CASE WHEN category = 'Other' THEN coalesce(detail, '') ELSE '' END detail_key
  FROM expenses
), lines AS (
  SELECT grp, label, SUM(amount) amount, SUM(CASE WHEN is_paid THEN amount ELSE 0 END) paid,
         SUM(CASE WHEN NOT is_paid THEN amount ELSE 0 END) unpaid, COUNT(*) entries
  FROM ch GROUP BY grp, label
  UNION ALL
  SELECT grp, label, SUM(amount), SUM(CASE WHEN is_paid THEN amount ELSE 0 END),
         SUM(CASE WHEN NOT is_paid THEN amount ELSE 0 END), COUNT(*)
  FROM ex GROUP BY grp, label, category, detail_key
), kept AS (
  SELECT grp, label, SUM(amount) amount, SUM(paid) paid, SUM(unpaid) unpaid, SUM(entries) entries
  FROM lines WHERE amount > 0 GROUP BY grp, label
), ranked AS (
  SELECT *, row_number() OVER (ORDER BY amount DESC, CASE WHEN grp = 'Per booking' THEN 0 ELSE 1 END, label, grp) r
  FROM kept
)
"""

# Cost per charge kind and expense category, largest first.
COST_BREAKDOWN_SQL = _COST_LINES + """
SELECT grp, label, CAST(amount AS DECIMAL(38,3)) amount, CAST(paid AS DECIMAL(38,3)) paid,
       CAST(unpaid AS DECIMAL(38,3)) unpaid, CAST(entries AS BIGINT) entries, CAST(r AS INT) rank
FROM ranked
"""

# The cost breakdown as the export sheet.
COST_BREAKDOWN_SHEET_SQL = _COST_LINES + """
SELECT CAST(r AS INT) position, label "Cost", grp "Type", CAST(entries AS BIGINT) "Entries",
       CAST(amount AS DECIMAL(38,3)) "Amount", CAST(unpaid AS DECIMAL(38,3)) "Unpaid"
FROM ranked
"""

# Every booking as the 28-column sheet.
RESERVATION_SHEET_SQL = RESOLVED_BOOKINGS_CTE + """
, k AS (
  SELECT reservation_id,
         SUM(CASE WHEN kind = 'watchman' THEN amount END) w, SUM(CASE WHEN kind = 'water' THEN amount END) wa,
         SUM(CASE WHEN kind = 'fruits' THEN amount END) f, SUM(CASE WHEN kind = 'drycleaning' THEN amount END) d
  FROM booking_charges GROUP BY reservation_id
)
SELECT rl.confirmation_code, rl.listing_name listing, coalesce(rl.status, '') status,
       CASE WHEN rl.is_cancelled THEN 'Yes' ELSE 'No' END cancelled, coalesce(rl.guest_name, '') guest,
       coalesce(r.contact, '') contact, r.adults, r.children, r.infants, rl.start_date check_in, rl.end_date check_out,
       rl.nights_raw nights, rl.booked_date booked, CAST(rl.earnings_raw AS DECIMAL(18,3)) earnings_airbnb,
       CASE WHEN rl.payout_received THEN 'Yes' ELSE 'No' END payout_received, rl.payout_date,
       CAST(rl.earnings AS DECIMAL(18,3)) earnings_in_bank, CAST(rl.earnings_awaiting AS DECIMAL(18,3)) earnings_awaiting_bank,
       CAST(coalesce(k.w, 0) AS DECIMAL(18,3)) watchman, CAST(coalesce(k.wa, 0) AS DECIMAL(18,3)) water_bottles,
       CAST(coalesce(k.f, 0) AS DECIMAL(18,3)) fruits, CAST(coalesce(k.d, 0) AS DECIMAL(18,3)) dry_cleaning,
       CAST(rl.cost_total AS DECIMAL(18,3)) costs_recorded, CAST(rl.cost_paid AS DECIMAL(18,3)) costs_paid,
       CAST(rl.cost_unpaid AS DECIMAL(18,3)) costs_pending, CAST(rl.net AS DECIMAL(18,3)) net_profit,
       coalesce(rl.currency, (SELECT max(v) FROM meta WHERE k = 'currency'), 'JD') currency, coalesce(rl.notes, '') notes
FROM rl JOIN reservations r ON r.id = rl.id LEFT JOIN k ON k.reservation_id = rl.id
"""
