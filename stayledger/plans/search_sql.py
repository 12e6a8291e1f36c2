"""Reference SQL (DuckDB dialect) for the search jobs, over the ledger tables as views."""

from stayledger.plans.reports_sql import RESOLVED_BOOKINGS_CTE

_BOOKING_HITS = RESOLVED_BOOKINGS_CTE + """
, hits AS (
  SELECT rl.*, r.contact FROM rl JOIN reservations r ON r.id = rl.id
  WHERE cost_unpaid > 0 AND NOT rl.payout_received AND NOT is_cancelled
    AND (rl.guest_name ILIKE '%ha%' OR rl.confirmation_code ILIKE '%ha%' OR r.contact ILIKE '%ha%'
         OR listing_name ILIKE '%ha%' OR rl.notes ILIKE '%ha%')
)
"""

# Bookings with unpaid costs, awaiting payout and 'ha' in their text fields.
BOOKING_SEARCH_SQL = _BOOKING_HITS + "SELECT id FROM hits"

# Totals over that booking search.
BOOKING_SEARCH_TOTALS_SQL = _BOOKING_HITS + """
SELECT CAST(COUNT(*) AS BIGINT) n, CAST(coalesce(SUM(earnings), 0) AS DECIMAL(38,3)) earnings,
       CAST(coalesce(SUM(cost_paid), 0) AS DECIMAL(38,3)) cost_paid, CAST(coalesce(SUM(net), 0) AS DECIMAL(38,3)) net,
       CAST(coalesce(SUM(nights), 0) AS BIGINT) nights, CAST(coalesce(SUM(cost_unpaid), 0) AS DECIMAL(38,3)) pending,
       CAST(coalesce(SUM(earnings_awaiting), 0) AS DECIMAL(38,3)) awaiting
FROM hits
"""

# Every booking's position by listing name ascending, then id descending.
BOOKINGS_BY_LISTING_SQL = RESOLVED_BOOKINGS_CTE + """
SELECT id, CAST(row_number() OVER (ORDER BY listing_name COLLATE "binary" ASC NULLS FIRST, id DESC) AS BIGINT) position FROM rl
"""

_EXPENSE_HITS = """
WITH hits AS (
  SELECT x.*, l.name listing_name FROM expenses x LEFT JOIN listings l ON l.id = x.listing_id
  WHERE x.category = 'Other' AND NOT x.is_paid
    AND (x.category ILIKE '%pa%' OR x.detail ILIKE '%pa%' OR x.note ILIKE '%pa%')
)
"""

# Unpaid 'Other' expenses with 'pa' in their text, newest first.
EXPENSE_SEARCH_SQL = _EXPENSE_HITS + """
SELECT id, listing_name, CAST(row_number() OVER (ORDER BY expense_date DESC, id DESC) AS BIGINT) position FROM hits
"""

# Totals over that expense search.
EXPENSE_SEARCH_TOTALS_SQL = _EXPENSE_HITS + """
SELECT CAST(COUNT(*) AS BIGINT) n, CAST(coalesce(SUM(amount), 0) AS DECIMAL(38,3)) total,
       CAST(coalesce(SUM(CASE WHEN NOT is_paid THEN amount END), 0) AS DECIMAL(38,3)) unpaid
FROM hits
"""

# Side notes holding 'gas', most recently edited first.
NOTES_SEARCH_SQL = """
SELECT id, CAST(row_number() OVER (ORDER BY updated_at DESC NULLS LAST, id DESC) AS BIGINT) position,
       coalesce(date_trunc('minute', created_at) <> date_trunc('minute', updated_at), false) edited
FROM notes WHERE contains(lower(body), 'gas')
"""
