"""Reference SQL (DuckDB dialect) for the upkeep jobs, over the ledger tables as views."""

# Charges of cancelled bookings: what the purge removes.
CANCELLED_BOOKING_CHARGES_SQL = """
SELECT bc.id, bc.reservation_id, bc.kind, bc.amount, bc.is_paid
FROM booking_charges bc JOIN reservations r ON r.id = bc.reservation_id
WHERE coalesce(lower(r.status) LIKE '%cancel%', false)
"""

# Charges and expenses without a positive amount: what the sweep removes.
NONPOSITIVE_ROWS_SQL = """
SELECT 'booking_charges' source_table, id, amount FROM booking_charges WHERE amount IS NULL OR amount <= 0
UNION ALL
SELECT 'expenses', id, amount FROM expenses WHERE amount IS NULL OR amount <= 0
"""

# Bookings marked 'Request withdrawn' and their charges, deleted and remaining per table.
WITHDRAWN_DELETION_SQL = """
WITH gone AS (SELECT id FROM reservations WHERE status = 'Request withdrawn')
SELECT 'reservations' table_name, CAST((SELECT COUNT(*) FROM gone) AS BIGINT) deleted,
       CAST((SELECT COUNT(*) FROM reservations) - (SELECT COUNT(*) FROM gone) AS BIGINT) remaining
UNION ALL
SELECT 'booking_charges', CAST((SELECT COUNT(*) FROM booking_charges WHERE reservation_id IN (SELECT id FROM gone)) AS BIGINT),
       CAST((SELECT COUNT(*) FROM booking_charges WHERE reservation_id NOT IN (SELECT id FROM gone)) AS BIGINT)
"""

# Payout flags and dates after the payout batch.
PAYOUTS_AFTER_BATCH_SQL = """
WITH c AS (SELECT *, COUNT(*) OVER (PARTITION BY id) n FROM payout_changes),
ok AS (SELECT c.id, c.received, c.payout_date FROM c JOIN reservations r ON r.id = c.id
       WHERE c.n = 1 AND NOT coalesce(lower(r.status) LIKE '%cancel%', false))
SELECT r.id,
       CASE WHEN ok.id IS NOT NULL THEN coalesce(ok.received, false) AND ok.payout_date IS NOT NULL ELSE r.payout_received END payout_received,
       CASE WHEN ok.id IS NOT NULL THEN ok.payout_date ELSE r.payout_date END payout_date
FROM reservations r LEFT JOIN ok ON ok.id = r.id
"""

# Every charge patch merged with its stored charge and validated.
VALIDATED_PATCHES_SQL = """
WITH m AS (
  SELECT p.reservation_id, p.kind,
         coalesce(p.amount, s.amount, 0) m_amount,
         coalesce(p.is_paid, s.is_paid, false) m_is_paid,
         CASE WHEN p.set_date_paid THEN p.date_paid ELSE s.date_paid END m_date,
         CASE WHEN p.set_note THEN p.note ELSE s.note END m_note
  FROM charge_patches p LEFT JOIN booking_charges s ON s.reservation_id = p.reservation_id AND s.kind = p.kind
), w AS (
  SELECT *, CASE WHEN m_is_paid AND m_amount <= 0 THEN 'no amount'
                 WHEN m_is_paid AND m_date IS NULL THEN 'no paid date' END warning
  FROM m
)
SELECT reservation_id, kind, CAST(m_amount AS DECIMAL(18,3)) amount, m_is_paid AND warning IS NULL is_paid,
       m_date date_paid,
       nullif(regexp_replace(m_note, '^[\\s\\x{0B}\\p{Z}\\x{FEFF}]+|[\\s\\x{0B}\\p{Z}\\x{FEFF}]+$', '', 'g'), '') note,
       warning
FROM w
"""

# White space as the jobs trim it: ASCII spaces and controls, Unicode separators, U+FEFF.
_TRIM = r"'^[\s\x{0B}\p{Z}\x{FEFF}]+|[\s\x{0B}\p{Z}\x{FEFF}]+$', '', 'g'"

# Every booking's notes after the note batch.
NOTES_AFTER_BATCH_SQL = f"""
WITH c AS (SELECT *, COUNT(*) OVER (PARTITION BY id) n FROM reservation_note_changes),
ok AS (SELECT c.id, nullif(regexp_replace(c.notes, {_TRIM}), '') notes FROM c JOIN reservations r ON r.id = c.id WHERE c.n = 1)
SELECT r.id, CASE WHEN ok.id IS NOT NULL THEN ok.notes ELSE r.notes END notes
FROM reservations r LEFT JOIN ok ON ok.id = r.id
"""

# Every expense save with its first failing rule, text trimmed.
VALIDATED_EXPENSE_SAVES_SQL = f"""
SELECT id, category, nullif(regexp_replace(detail, {_TRIM}), '') detail, listing_id, amount, expense_date, date_paid,
       is_paid, nullif(regexp_replace(note, {_TRIM}), '') note,
       CASE WHEN amount IS NULL OR amount <= 0 THEN 'Enter an amount greater than zero'
            WHEN expense_date IS NULL THEN 'Pick a date for this expense'
            WHEN category = 'Other' AND coalesce(regexp_replace(detail, {_TRIM}), '') = '' THEN 'Say what the "Other" expense was'
            WHEN coalesce(is_paid, false) AND date_paid IS NULL THEN 'Enter the date it was paid, or untick "payment processed"'
       END reject_reason
FROM expense_changes WHERE op = 'save'
"""

_DEFAULTS = """
WITH st AS (
  SELECT coalesce(max(CASE WHEN k = 'watchman_rate' THEN TRY_CAST(trim(v) AS DECIMAL(24,6)) END), 2) watchman,
         coalesce(max(CASE WHEN k = 'default_water' THEN TRY_CAST(trim(v) AS DECIMAL(24,6)) END), 1) water,
         coalesce(max(CASE WHEN k = 'default_fruits' THEN TRY_CAST(trim(v) AS DECIMAL(24,6)) END), 3) fruits,
         coalesce(max(CASE WHEN k = 'default_drycleaning' THEN TRY_CAST(trim(v) AS DECIMAL(24,6)) END), 20) drycleaning
  FROM meta
), live AS (
  SELECT id reservation_id, nights FROM reservations WHERE NOT coalesce(lower(status) LIKE '%cancel%', false)
)
"""

_DEFAULT_AMOUNT = """CAST(round(CASE kind WHEN 'watchman' THEN CASE WHEN nights > 0 THEN st.watchman * nights ELSE 0 END
                               WHEN 'water' THEN st.water WHEN 'fruits' THEN st.fruits ELSE st.drycleaning END, 3) AS DECIMAL(18,3))"""

# Charge slots of the uncancelled bookings the patch batch names.
CHARGE_SLOTS_SQL = _DEFAULTS + f"""
, k(kind, optional) AS (VALUES ('watchman', false), ('water', false), ('fruits', false), ('drycleaning', true))
, slots AS (
  SELECT l.reservation_id, l.nights, k.kind, s.amount, s.is_paid, s.date_paid, s.note, s.id sid
  FROM live l CROSS JOIN k LEFT JOIN booking_charges s ON s.reservation_id = l.reservation_id AND s.kind = k.kind
  WHERE l.reservation_id IN (SELECT reservation_id FROM charge_patches) AND (NOT k.optional OR s.id IS NOT NULL)
)
SELECT reservation_id, kind, CAST(coalesce(amount, 0) AS DECIMAL(18,3)) stored_amount, coalesce(is_paid, false) is_paid,
       date_paid, note, {_DEFAULT_AMOUNT} default_amount,
       abs(coalesce(amount, 0) - {_DEFAULT_AMOUNT}) > 0.0005 differs
FROM slots, st
"""

# Known-kind charges the patch batch names, repriced to the current defaults.
REPRICED_CHARGES_SQL = _DEFAULTS + f"""
, picked AS (
  SELECT s.id, s.reservation_id, s.kind, s.amount, l.nights FROM booking_charges s JOIN live l ON l.reservation_id = s.reservation_id
  WHERE s.kind IN ('watchman', 'water', 'fruits', 'drycleaning')
    AND (s.reservation_id, s.kind) IN (SELECT reservation_id, kind FROM charge_patches)
)
SELECT id, reservation_id, kind, amount old_amount,
       CASE WHEN {_DEFAULT_AMOUNT} = 0 THEN amount ELSE {_DEFAULT_AMOUNT} END new_amount
FROM picked, st
"""

# Legacy tips moved into expenses while the ledger is older than schema version 2.
MOVED_TIPS_SQL = f"""
WITH v AS (SELECT coalesce(max(CASE WHEN k = 'schema_version' THEN TRY_CAST(trim(v) AS INTEGER) END), 1) ver FROM meta)
SELECT bc.id charge_id, 'Watchman Tips' category, CAST(NULL AS VARCHAR) detail, r.listing_id, bc.amount,
       coalesce(bc.date_paid, r.end_date, r.start_date) expense_date, bc.date_paid, bc.is_paid,
       regexp_replace(coalesce(bc.note, '') || ' (moved from booking ' || r.confirmation_code || ')', {_TRIM}) note
FROM booking_charges bc JOIN reservations r ON r.id = bc.reservation_id, v
WHERE bc.kind = 'tips' AND bc.amount > 0 AND v.ver < 2 AND coalesce(bc.date_paid, r.end_date, r.start_date) IS NOT NULL
"""

# Dry cleaning switched on or off for the bookings the patch batch names once.
DRYCLEANING_TOGGLES_SQL = """
WITH p AS (
  SELECT reservation_id, amount, COUNT(*) OVER (PARTITION BY reservation_id, kind) n
  FROM charge_patches WHERE kind = 'drycleaning'
), t AS (
  SELECT p.reservation_id, (p.amount IS NULL OR p.amount > 0) turn_on
  FROM p JOIN reservations r ON r.id = p.reservation_id
  WHERE p.n = 1 AND NOT coalesce(lower(r.status) LIKE '%cancel%', false)
), d AS (
  SELECT CAST(round(coalesce(max(CASE WHEN k = 'default_drycleaning' THEN TRY_CAST(trim(v) AS DECIMAL(24,6)) END), 20), 3)
              AS DECIMAL(18,3)) dflt
  FROM meta
), s AS (SELECT reservation_id, amount FROM booking_charges WHERE kind = 'drycleaning')
SELECT t.reservation_id, 'added' action, d.dflt amount
FROM t LEFT JOIN s ON s.reservation_id = t.reservation_id CROSS JOIN d
WHERE t.turn_on AND s.reservation_id IS NULL AND d.dflt > 0
UNION ALL
SELECT t.reservation_id, 'removed', s.amount FROM t JOIN s ON s.reservation_id = t.reservation_id WHERE NOT t.turn_on
"""
