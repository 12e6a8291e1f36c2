"""Reference SQL (DuckDB dialect) for the jobs that check the books, over the ledger tables as views."""

# Money that moved, in order of its day, with the running balance.
CASH_BOOK_SQL = """
WITH booked AS (SELECT r.*, coalesce(lower(r.status) LIKE '%cancel%', false) gone FROM reservations r JOIN listings l ON l.id = r.listing_id),
moved AS (
  SELECT 1 rank, 'payout' source, id source_id, listing_id, payout_date date, earnings amount FROM booked WHERE payout_received AND NOT gone
  UNION ALL SELECT 2, 'charge', c.id, b.listing_id, c.date_paid, -c.amount FROM booking_charges c JOIN booked b ON b.id = c.reservation_id WHERE c.is_paid
  UNION ALL SELECT 3, 'expense', id, listing_id, date_paid, -amount FROM expenses WHERE is_paid)
SELECT source, source_id, listing_id, date, amount, row_number() OVER w AS position, sum(amount) OVER w AS balance
FROM moved WINDOW w AS (ORDER BY date NULLS FIRST, rank, source_id ROWS UNBOUNDED PRECEDING)
"""

# Stored rows that break a rule of the ledger.
BROKEN_RULES_SQL = """
SELECT 'listings' table_name, id row_id, 'repeated key' rule FROM listings WHERE name IN (SELECT name FROM listings GROUP BY name HAVING count(*) > 1)
UNION ALL SELECT 'reservations', id, 'no listing' FROM reservations WHERE listing_id NOT IN (SELECT id FROM listings)
UNION ALL SELECT 'reservations', id, 'repeated key' FROM (SELECT id, count(*) OVER (PARTITION BY listing_id, confirmation_code) n FROM reservations) WHERE n > 1
UNION ALL SELECT 'reservations', id, 'no paid date' FROM reservations WHERE payout_received AND payout_date IS NULL
UNION ALL SELECT 'booking_charges', id, 'no booking' FROM booking_charges WHERE reservation_id NOT IN (SELECT id FROM reservations)
UNION ALL SELECT 'booking_charges', id, 'repeated key' FROM (SELECT id, count(*) OVER (PARTITION BY reservation_id, kind) n FROM booking_charges) WHERE n > 1
UNION ALL SELECT 'booking_charges', id, 'no amount' FROM booking_charges WHERE NOT amount > 0
UNION ALL SELECT 'booking_charges', id, 'no paid date' FROM booking_charges WHERE is_paid AND date_paid IS NULL
UNION ALL SELECT 'booking_charges', id, 'cancelled' FROM booking_charges WHERE reservation_id IN (SELECT id FROM reservations WHERE lower(status) LIKE '%cancel%')
UNION ALL SELECT 'expenses', id, 'no listing' FROM expenses WHERE listing_id IS NOT NULL AND listing_id NOT IN (SELECT id FROM listings)
UNION ALL SELECT 'expenses', id, 'no amount' FROM expenses WHERE NOT amount > 0
UNION ALL SELECT 'expenses', id, 'no paid date' FROM expenses WHERE is_paid AND date_paid IS NULL
UNION ALL SELECT 'expenses', id, 'no detail' FROM expenses WHERE category = 'Other' AND coalesce(regexp_matches(detail, '^\\s*$'), true)
"""

# Booked nights per listing and month, months between the first and the last included.
OCCUPANCY_SQL = """
WITH stays AS (
  SELECT listing_id, start_date, end_date FROM reservations
  WHERE NOT coalesce(lower(status) LIKE '%cancel%', false) AND end_date > start_date AND listing_id IN (SELECT id FROM listings)),
nights AS (SELECT listing_id, unnest(generate_series(start_date::timestamp, end_date - interval 1 day, interval 1 day)) night FROM stays),
booked AS (SELECT listing_id, night, count(*) n FROM nights GROUP BY ALL),
months AS (
  SELECT listing_id, unnest(generate_series(date_trunc('month', min(night)), date_trunc('month', max(night)), interval 1 month)) m
  FROM booked GROUP BY listing_id)
SELECT m.listing_id, strftime(m.m, '%Y-%m') AS period, day(last_day(m.m))::int AS days, count(b.n) AS filled, count(*) FILTER (b.n > 1) AS clashing,
       count(b.n) / day(last_day(m.m)) AS occupancy
FROM months m LEFT JOIN booked b ON b.listing_id = m.listing_id AND date_trunc('month', b.night) = m.m
GROUP BY m.listing_id, m.m
"""

# Recorded charges that differ from their default once the new settings are saved.
CHARGES_OFF_DEFAULT_SQL = """
WITH d AS (
  SELECT c.id, c.reservation_id, c.kind, c.amount, CAST(CASE c.kind
    WHEN 'watchman' THEN CASE WHEN r.nights > 0 THEN 2.5 * r.nights ELSE 0 END
    WHEN 'drycleaning' THEN 22
    WHEN 'water' THEN coalesce((SELECT CAST(v AS DECIMAL(18,3)) FROM meta WHERE k = 'default_water'), 1)
    WHEN 'fruits' THEN coalesce((SELECT CAST(v AS DECIMAL(18,3)) FROM meta WHERE k = 'default_fruits'), 3) END AS DECIMAL(18,3)) default_amount
  FROM booking_charges c JOIN reservations r ON r.id = c.reservation_id WHERE NOT coalesce(lower(r.status) LIKE '%cancel%', false))
SELECT * FROM d WHERE default_amount <> 0 AND abs(amount - default_amount) > 0.0005
"""
