"""Reports and batch jobs, organized by business area.

Each takes a Spark session and a source (a folder of tables, or ``Locations``) and returns a DataFrame.
Jobs that write data take an ``output`` folder, which defaults to a new folder in shared storage.

A ``.sql`` file next to a job defines its expected result for the default parameters in DuckDB SQL. It is
an independent reference implementation used by the tests; the jobs never run it.
"""
