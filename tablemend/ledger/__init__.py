"""Ledger jobs that repair, renumber, audit and profile journal entries, their lines and accounts."""
