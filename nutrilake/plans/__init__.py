"""Composite jobs and the named queries that run them.

* ``weekly``  - build and publish the staging and analytics tables of one week.
* ``jobs``    - the weekly job over a folder with the client export and the food log.
* ``uploads`` - checks, ingestion, one week or every week from the upload landing folder.
* ``files``   - the same from CSV files on storage.
* ``insights`` - quality, insight, sketch, fault, serving, database and model jobs.
* ``reference_sql`` - DuckDB statements of what the exact jobs return, used by the tests.
"""
