"""billrun: billing-statement runs as Spark jobs.

From customer and invoice tables the library works out who owes what, matches
each debtor to a statement file, renders and encodes personalised messages into
an outbox table, hands each message to a caller-supplied sender and records the
outcome in an append-only delivery log.  Every step is a DataFrame -> DataFrame
function that composes with ``DataFrame.transform``; only the final dispatch
step runs Python code on the executors.
"""

__all__ = ["schemas", "session"]
