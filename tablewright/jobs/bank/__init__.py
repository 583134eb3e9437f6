"""Jobs that post and settle transfers.

Every job deduplicates redelivered transfers. A transfer is valid if its amount is positive and both of its accounts
exist. Invalid transfers never affect balances.
"""
