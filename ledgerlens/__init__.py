"""ledgerlens: vendor-spend alerting on Spark.

Turns accounts-payable tables (invoice headers and invoice line items) into a
feed of alerts: vendors that bill again after a long silence, invoices that
cover far-future service periods, months whose spend jumps above the vendor's
trailing-year average, and expected monthly or quarterly invoices that never
arrive.  Every step is a DataFrame function; nothing is collected to the
driver except small, size-checked parameter tables.
"""

__version__ = "0.1.0"
