"""stayledger: short-term rental bookkeeping as Spark DataFrame jobs.

The library reads a ledger (six Parquet tables: meta, listings, reservations,
booking_charges, expenses, notes), folders of raw reservation CSV exports and
batches of bulk changes, and produces profit reports, reconciled imports and
updated ledgers. Every job is a lazy DataFrame plan; nothing is collected to
the Spark driver except tiny, bounded values.
"""

from stayledger.model import Ledger, Scope

__all__ = ["Ledger", "Scope"]
