"""deskflow: Spark jobs and reports for a shared-workspace business.

Members buy membership plans, book spaces, order add-on services, receive
invoices, pay them and badge in at the door.  This package answers the
business questions about that data as Spark DataFrame queries, runs the
daily state jobs (expiry, suspension, late fees, no-shows, admission of
booking requests ...) as set-based batch jobs, and keeps live views of the
door and payment feeds with Structured Streaming.

Every job is a plain function of ``(spark, source, as_of=..., **params)``
returning a DataFrame.  ``source`` is a folder of Parquet tables or a
mapping from table name to DataFrame.  Nothing reads the wall clock: the
business day is always the explicit ``as_of`` parameter, so a run can be
repeated and checked.
"""

from deskflow.sources.tables import Tables, AS_OF

__all__ = ["Tables", "AS_OF"]
