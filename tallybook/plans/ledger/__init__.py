"""Ledger posting, upserts and reporting.

Each line credits or debits one account. Postings are single-entry, so they need not sum to zero.
Unless documented otherwise, strings are compared exactly and null is treated as a regular value.
"""
