"""Jobs: whole computations over input tables, and the runs that read and write files.

* ``parsing``, ``dimensions``, ``report``, ``occupancy``, ``monitoring`` -- jobs of ``(spark, folder, ...)`` over a
  folder of input tables, each returning a lazy DataFrame.
* ``run``     -- the report run over booking CSV folders and topics, with strict mode (CLI).
* ``tables``  -- writes the hotel, weather, history, marked-stay and quarantine tables (CLI).
* ``merges``  -- merge a batch of topic messages into a stored table in place.
* ``deliveries`` -- takes over booking files and rebuilds the booking store.
* ``revisions`` -- keeps a stored stay report up to date with later messages.
* ``upsert``  -- the bucketed last-write-wins upsert used by merges and streams.
* ``duckdb_sql`` -- the jobs' results stated in DuckDB SQL, for the test-suite.
"""
